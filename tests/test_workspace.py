"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from feedloom.workspace import (
    SHARED_FOLDER_SETTING,
    ScratchSpace,
    materialize,
    get_shared_folder,
)


def make_session_without_shared_dir(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_session_without_shared_dir(master))


def test_local_mode_reuses_one_temporary_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_session_without_shared_dir("local[2]")
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )


def test_scratch_removes_only_its_own_tables(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING), "feedloom")
    paths_before = set(shared_folder.glob("*"))
    with ScratchSpace(spark) as scratch:
        materialized_df = materialize(scratch.save(spark.range(5)), "kept")
        assert len(set(shared_folder.glob("*")) - paths_before) == 2
    assert [
        folder.name[:5] for folder in set(shared_folder.glob("*")) ^ paths_before
    ] == ["kept_"]
    assert materialized_df.count() == 5
