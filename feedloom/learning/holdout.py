"""Holdout split and metric reporting for model evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom import files
from feedloom.entities import KEY

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def held_out() -> Column:
    """Check whether a post is in the holdout set. Splitting by key stops replayed records leaking across splits."""
    return F.col(KEY) % HOLDOUT_MODULUS == 0


def report_score(metrics_df: DataFrame, folder: str) -> None:
    """Log a model's single row of metrics and write it to `score.json` in `folder`."""
    metrics_json = metrics_df.selectExpr("to_json(struct(*))").first()[0]
    files.write_text(metrics_df.sparkSession, f"{folder}/score.json", metrics_json)
    log.info("%s: %s", folder, metrics_json)
