"""Command-line interface with one subcommand per scheduled or ad hoc job.

Any argument of the form `@file` is replaced by that file's lines, which keeps passwords out of the
process list.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog import discover_all_queries
from feedloom.entities import DEFAULT_FEED, ENTITIES, GEO, PIN, USER, Entity
from feedloom.operators.cleaning import clean_user
from feedloom.plans.daily import refresh_reports
from feedloom.plans.incremental import CategoryCountsReport, LocationTable
from feedloom.plans.routes import (
    extract_source_tables,
    run_batch_route,
    run_stream_route,
    source_table,
)
from feedloom.plans.sync import SyncedTable
from feedloom.quality.validation import ValidatedRecordStore
from feedloom.reports.posts import ReportRules
from feedloom.reports.standard import STANDARD_REPORTS
from feedloom.session import build_session
from feedloom.sources.database import Database
from feedloom.sources.dataset import MESSAGE_SCHEMA, STREAM_RECORD_SCHEMA
from feedloom.sources.endpoints import Endpoint
from feedloom.sources.generations import GenerationStore
from feedloom.sources.landing import LandingZone
from feedloom.sources.streams import DELIVERY_COLUMNS, publish_to_streams, read_records
from feedloom.sources.tables import Warehouse
from feedloom.sources.topics import publish_to_topics, read_published_messages
from feedloom.streaming import (
    compaction,
    ingest,
    live,
    matching,
    quarantine,
    replays,
    windows,
)
from feedloom.streaming.job import StreamJob, wait_for
from feedloom.workspace import temporary_results

# Per-entity jobs run one query per stream; single-query jobs run one query over the listed streams.
_PER_ENTITY_JOBS = {"ingest": ingest.start_ingest, "screen": quarantine.start_screening}
_SINGLE_QUERY_JOBS = {
    "dedupe": (replays.start_dedupe, [PIN]),
    "upsert": (replays.start_upsert, [PIN]),
    "join": (matching.start_post_join, [PIN, GEO, USER]),
    "unmatched": (matching.start_unmatched_alerts, [PIN, GEO]),
    "category-counts": (live.start_category_counts, [PIN, GEO]),
    "leaderboard": (live.start_leaderboard, [PIN]),
    "punctuality": (live.start_punctuality, [GEO]),
    "trending": (windows.start_trending, [PIN]),
    "sessions": (windows.start_sessions, [PIN]),
}
# Jobs that append to a named table. The others write numbered Parquet directories.
_NAMED_TABLE_JOBS = ("ingest", "dedupe", "join", "unmatched", "sessions")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    with (
        nullcontext()
        if args.run is _list_queries
        else temporary_results(_get_session(args))
    ):
        args.run(args)


def _list_queries(args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_all_queries().items():
        print(f"{name:36}{inspect.getdoc(query)}")


def _run_query(args: Namespace) -> None:
    """Run a built-in query on a data directory."""
    result_df = discover_all_queries()[args.name](_get_session(args), args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(args.rows, truncate=60)


def _extract(args: Namespace) -> None:
    """Extract the three source tables from a database."""
    database = Database(args.url, dict(args.option), args.quote)
    table_names = {entity: getattr(args, f"{entity.name}_table") for entity in ENTITIES}
    extract_source_tables(
        _get_session(args), database, table_names, _get_warehouse(args), args.slices
    )


def _publish(args: Namespace) -> None:
    """Publish the extracted source rows to their topics or streams."""
    source_dfs = _read_sources(args, _get_warehouse(args))
    sink = Endpoint(args.format, args.path, dict(args.option))
    if args.route == "topics":
        publish_to_topics(source_dfs, sink, args.feed)
    else:
        partition_keys = (
            {entity: entity.key for entity in ENTITIES}
            if args.partition_by_key
            else None
        )
        publish_to_streams(source_dfs, sink, partition_keys, args.feed, args.key_column)


def _land(args: Namespace) -> None:
    """Extract records from topic messages and write them to the landing zone."""
    _get_landing_zone(args).land(_read_messages(args), args.partitions)


def _run_batch_pipeline(args: Namespace) -> None:
    """Run the batch pipeline end to end: publish extracted rows to topics, land them and build one report."""
    run_batch_route(
        _get_session(args),
        _read_sources(args, Warehouse(args.source)),
        _get_warehouse(args),
        args.report,
    )


def _run_stream_pipeline(args: Namespace) -> None:
    """Run the streaming pipeline end to end: publish extracted rows to file streams and ingest them."""
    job = StreamJob(_get_session(args), _get_warehouse(args), args.checkpoints)
    run_stream_route(
        _read_sources(args, Warehouse(args.source)),
        Endpoint("text", args.path),
        job,
        args.feed,
    )


def _validate(args: Namespace) -> None:
    """Validate the landed records and quarantine the invalid ones."""
    landing_zone = _get_landing_zone(args)
    store = ValidatedRecordStore(landing_zone.spark, args.table)
    store.screen({entity: landing_zone.load(entity) for entity in ENTITIES})
    store.problem_counts().groupBy("entity", "problem").sum("row_count").show()


def _refresh(args: Namespace) -> None:
    """Rebuild the standard report tables from the landing zone; run this daily."""
    rules = ReportRules(
        dedupe=args.dedupe, magnitudes=args.magnitudes, strict_ages=args.strict_ages
    )
    refresh_reports(_get_landing_zone(args), _get_warehouse(args), rules)


def _merge_locations(args: Namespace) -> None:
    """Merge new topic messages into the stored location table."""
    table = LocationTable(_get_session(args), args.table, args.feed)
    if args.landing:
        table.create(_get_landing_zone(args).load(GEO))
    table.merge(_read_messages(args), args.days_per_load)


def _update_counts(args: Namespace) -> None:
    """Incrementally update the stored counts by country and category from new topic messages."""
    report = CategoryCountsReport(_get_session(args), args.table, args.feed)
    if args.landing:
        report.create(
            _get_landing_zone(args).load(PIN), _get_landing_zone(args).load(GEO)
        )
    report.update(_read_messages(args), args.days_per_load)


def _sync_users(args: Namespace) -> None:
    """Sync the user table with a database snapshot and log the changes."""
    spark = _get_session(args)
    table = SyncedTable(spark, args.table)
    if args.landing:
        table.create(clean_user(_get_landing_zone(args).load(USER)))
    table.sync(clean_user(spark.read.parquet(args.snapshot))).groupBy(
        "action"
    ).count().show()


def _compact(args: Namespace) -> None:
    """Write a compacted copy of the location table that `stream ingest` appends to."""
    spark = _get_session(args)
    geo_df = _get_warehouse(args).read_location(spark, GEO.name)
    compaction.compact_by_year(
        geo_df, GenerationStore(spark, args.table), args.file_bytes
    )


def _run_stream_job(args: Namespace) -> None:
    """Run a streaming job."""
    if args.job not in _NAMED_TABLE_JOBS and (
        args.table_format != "parquet" or args.table_option
    ):
        raise SystemExit(
            f"feedloom: {args.job} keeps Parquet folders and takes no --table-format or --table-option"
        )
    spark = _get_session(args)
    schema = STREAM_RECORD_SCHEMA if args.format == "parquet" else None
    source = Endpoint(args.format, args.path, dict(args.option), schema)
    job = StreamJob(
        spark, _get_warehouse(args), args.checkpoints, args.interval, args.disorder
    )

    def read_entity_stream(entity: Entity) -> DataFrame:
        stream_df = read_records(
            spark, source.named(entity.stream(args.feed)), args.enveloped
        )
        if args.job != "ingest" and not set(DELIVERY_COLUMNS) <= set(stream_df.columns):
            raise SystemExit(
                f"feedloom: {args.job} needs a source whose records have {' and '.join(DELIVERY_COLUMNS)}"
            )
        return stream_df

    if args.job in _PER_ENTITY_JOBS:
        wait_for(
            *_PER_ENTITY_JOBS[args.job](
                {entity: read_entity_stream(entity) for entity in ENTITIES}, job
            )
        )
    else:
        start_query, entities = _SINGLE_QUERY_JOBS[args.job]
        wait_for(start_query(*map(read_entity_stream, entities), job))


def _get_session(args: Namespace) -> SparkSession:
    return build_session(f"feedloom {args.command}")


def _get_landing_zone(args: Namespace) -> LandingZone:
    return LandingZone(_get_session(args), args.landing, args.feed)


def _read_sources(args: Namespace, warehouse: Warehouse) -> dict[Entity, DataFrame]:
    return {
        entity: warehouse.read_location(_get_session(args), source_table(entity))
        for entity in ENTITIES
    }


def _read_messages(args: Namespace) -> DataFrame:
    if args.published:
        return read_published_messages(
            _get_session(args), Endpoint("text", args.published), feed=args.feed
        )
    return _get_session(args).read.schema(MESSAGE_SCHEMA).parquet(args.messages)


def _get_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        args.warehouse, args.table_prefix, args.table_format, dict(args.table_option)
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    option_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }

    feed_args = ArgumentParser(add_help=False)
    feed_args.add_argument(
        "--feed",
        default=DEFAULT_FEED,
        help="the name that topics and streams are named after",
    )
    landing_args = ArgumentParser(add_help=False, parents=[feed_args])
    landing_args.add_argument(
        "--landing", required=True, help="the folder that holds topics/"
    )
    connector_args = ArgumentParser(add_help=False, parents=[feed_args])
    connector_args.add_argument(
        "--format", default="text", help="the Spark format of the topics or streams"
    )
    connector_args.add_argument(
        "--path",
        help="the folder of a file format, with one sub-folder per topic or stream",
    )
    connector_args.add_argument(
        "--option",
        **option_kwargs,
        help="a connector option; {name} is the topic or stream",
    )
    warehouse_args = ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    warehouse_args.add_argument(
        "--table-prefix", default="", help="put in front of table names in the catalog"
    )
    warehouse_args.add_argument("--table-format", default="parquet")
    warehouse_args.add_argument("--table-option", **option_kwargs)

    message_args = ArgumentParser(add_help=False)
    message_source = message_args.add_mutually_exclusive_group(required=True)
    message_source.add_argument(
        "--messages", help="a Parquet table of the messages that a broker received"
    )
    message_source.add_argument(
        "--published", help="the folder that `publish topics` wrote to"
    )
    target_args = ArgumentParser(add_help=False)
    target_args.add_argument(
        "--table", required=True, help="the folder of the table that this job writes"
    )
    incremental_args = ArgumentParser(add_help=False, parents=[feed_args, target_args])
    incremental_args.add_argument(
        "--start-from",
        dest="landing",
        help="on the first run, the landing zone to start from",
    )

    parser = ArgumentParser("feedloom", description=__doc__, fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=discover_all_queries(),
        metavar="NAME",
        help="see `feedloom list`",
    )
    query_parser.add_argument("--data", required=True, help="the data folder")
    query_parser.add_argument(
        "--out", help="write the whole result to this new folder as Parquet"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show when there is no --out"
    )

    extract_parser = add_command("extract", _extract, warehouse_args)
    extract_parser.add_argument("--url", required=True, help="the database's JDBC URL")
    extract_parser.add_argument(
        "--option", **option_kwargs, help="a JDBC option, such as user or password"
    )
    extract_parser.add_argument(
        "--quote",
        help="the quote character for identifiers, if Spark does not know the database",
    )
    extract_parser.add_argument(
        "--slices", type=int, default=8, help="connections per table"
    )
    for entity in ENTITIES:
        extract_parser.add_argument(
            f"--{entity.name}-table", default=source_table(entity)
        )

    publish_parser = add_command("publish", _publish, warehouse_args, connector_args)
    publish_parser.add_argument("route", choices=["topics", "streams"])
    publish_parser.add_argument(
        "--partition-by-key", action="store_true", help="spread each stream by post key"
    )
    publish_parser.add_argument(
        "--key-column",
        help="the column in which the sink expects the key; Kafka's is known",
    )

    pipeline_args = ArgumentParser(add_help=False, parents=[warehouse_args])
    pipeline_args.add_argument(
        "--source",
        required=True,
        help="the folder of Parquet tables that `extract` wrote",
    )
    batch_route_parser = add_command("batch-route", _run_batch_pipeline, pipeline_args)
    batch_route_parser.add_argument(
        "--report", choices=STANDARD_REPORTS, default="top_posters_by_country"
    )
    stream_route_parser = add_command(
        "stream-route", _run_stream_pipeline, pipeline_args, feed_args
    )
    stream_route_parser.add_argument(
        "--path", required=True, help="the folder of the streams"
    )
    stream_route_parser.add_argument(
        "--checkpoints", required=True, help="the folder for the job's checkpoints"
    )

    add_command("land", _land, landing_args, message_args).add_argument(
        "--partitions", type=int, default=8
    )
    add_command("validate", _validate, landing_args, target_args)

    refresh_parser = add_command("refresh", _refresh, landing_args, warehouse_args)
    refresh_parser.add_argument(
        "--dedupe", action="store_true", help="count a replayed record once"
    )
    refresh_parser.add_argument(
        "--magnitudes", action="store_true", help="read 1.5k and 2M as such"
    )
    refresh_parser.add_argument(
        "--strict-ages",
        action="store_true",
        help="keep minors and unknown ages out of 50+",
    )

    for name, handler in (
        ("merge-locations", _merge_locations),
        ("update-counts", _update_counts),
    ):
        add_command(name, handler, incremental_args, message_args).add_argument(
            "--days-per-load", type=int, default=1
        )
    add_command("sync-users", _sync_users, incremental_args).add_argument(
        "--snapshot", required=True, help="a Parquet table"
    )

    stream_parser = add_command(
        "stream", _run_stream_job, warehouse_args, connector_args
    )
    stream_parser.add_argument("job", choices=[*_PER_ENTITY_JOBS, *_SINGLE_QUERY_JOBS])
    stream_parser.add_argument(
        "--checkpoints", required=True, help="the folder for the job's checkpoints"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch this often, such as '30 seconds'"
    )
    stream_parser.add_argument(
        "--disorder",
        default=StreamJob.disorder,
        help="how late a record may be before the job fails",
    )
    stream_parser.add_argument(
        "--enveloped",
        action="store_true",
        help="the source holds whole messages, as publish writes",
    )

    add_command("compact", _compact, warehouse_args, target_args).add_argument(
        "--file-bytes", type=int, default=compaction.FILE_BYTES
    )
    return parser
