"""Corpus fixtures shared across test modules."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def generated_rows(data_folders):
    """Return (doc_id, text) for every document in the small generated dataset."""
    table = pq.read_table(
        f"{data_folders['small']}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))
