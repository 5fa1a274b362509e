"""Daily batch job that builds the eleven standard report tables from the landing zone files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedloom.reports.facts import SummarisedFacts
from feedloom.reports.posts import STANDARD_RULES, Posts, ReportRules
from feedloom.reports.standard import STANDARD_REPORTS
from feedloom.session import run_concurrently
from feedloom.sources.landing import LandingZone
from feedloom.sources.tables import Warehouse
from feedloom.workspace import ScratchSpace

# Maps each overview column to its data type and its source columns in the reports.
_OVERVIEW_COLUMNS = {
    "country": ("string", {"country"}),
    "category": ("string", {"category"}),
    "age_group": ("string", {"age_group"}),
    "poster_name": ("string", {"poster_name"}),
    "year": ("int", {"year", "post_year"}),
    "amount": (
        "bigint",
        {"category_count", "users_joined", "follower_count", "max_follower_count"},
    ),
    "median_follower_count": ("int", {"median_follower_count"}),
}


def refresh_reports(
    landing_zone: LandingZone, warehouse: Warehouse, rules: ReportRules = STANDARD_RULES
) -> None:
    """Recompute every standard report from all landing zone records and overwrite its table.

    The JSON is parsed once, and no table is modified until all expensive stages have succeeded. The job
    is safe to rerun after a failure because every table is fully overwritten.
    """
    with ScratchSpace(landing_zone.spark) as scratch:
        facts = SummarisedFacts(Posts(landing_zone.load, rules).facts, scratch.save)
        run_concurrently(
            landing_zone.spark,
            lambda name: warehouse.replace(name, STANDARD_REPORTS[name](facts)),
            STANDARD_REPORTS,
        )


def build_report_overview(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Union all stored reports, with a `report` column identifying each row's source."""

    def read_overview_rows(report_name: str) -> DataFrame:
        report_df = warehouse.read(spark, report_name)
        select_exprs = (
            f"CAST({next(iter(source_cols.intersection(report_df.columns)), 'NULL')} AS {data_type}) AS {name}"
            for name, (data_type, source_cols) in _OVERVIEW_COLUMNS.items()
        )
        return report_df.selectExpr(f"'{report_name}' AS report", *select_exprs)

    return reduce(DataFrame.unionByName, map(read_overview_rows, STANDARD_REPORTS))
