"""Tests for publishing, landing, databases and stored tables. The malformed messages are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom import files
from feedloom.entities import ENTITIES, GEO, PIN, USER
from feedloom.operators.cleaning import clean_geo
from feedloom.operators.queries import encode_json
from feedloom.quality.profile import detect_schema_drift
from feedloom.sources import queries
from feedloom.sources.dataset import (
    MESSAGE_SCHEMA,
    read_raw_records,
    source_rows,
    topic_messages,
)
from feedloom.sources.endpoints import Endpoint
from feedloom.sources.generations import GenerationStore
from feedloom.sources.landing import LandingZone
from feedloom.sources.streams import publish_to_streams
from feedloom.sources.tables import (
    YEAR_COLUMN,
    Warehouse,
    with_post_year,
    filter_year_partitions,
)
from feedloom.sources.topics import publish_to_topics, explode_records
from feedloom.workspace import unique_name
from tests.samples import message
from tests.support import (
    FEW_LARGE_EXAMPLES,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    stopped_at,
)

FOLDERS = ["medium", "awkward", "empty"]
ENTITY_OF_TOPIC = {entity.topic(): entity for entity in ENTITIES}


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True)


def collect_with_canonical_json(df):
    """Collect rows, normalizing the whitespace, field order and escapes of the JSON in the last column."""
    return [
        (*row[:-1], to_canonical_json(json.loads(row[-1]))) for row in collect_rows(df)
    ]


def expected_published_records(data_dir):
    for entity in ENTITIES:
        for row in pq.read_table(
            f"{data_dir}/source_{entity.name}.parquet"
        ).to_pylist():
            timestamps = {
                name: row[name] and row[name].strftime("%Y-%m-%d %H:%M:%S")
                for name in entity.time_columns
            }
            yield entity, (
                row[entity.key],
                next(iter(timestamps.values()), None),
                len(row),
            ), row | timestamps


def extract_records(topic, body):
    try:
        elements = json.loads(body)["records"]
    except (ValueError, KeyError, TypeError):
        return []
    if topic not in ENTITY_OF_TOPIC or not isinstance(elements, list):
        return []
    return [
        item["value"]
        for item in elements
        if isinstance(item, dict) and isinstance(item.get("value"), dict)
    ]


def expected_landed_lines(messages_df):
    for _, topic, _, body in collect_rows(messages_df):
        for record in extract_records(topic, body):
            key = record.get(ENTITY_OF_TOPIC[topic].key)
            key = key if type(key) is int and -(2**63) <= key < 2**63 else None
            yield topic, (key or 0) % 8, key, to_canonical_json(record)


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_messages_round_trip_source_rows(spark, data_folders, folder):
    expected = [
        (
            f"feed.{entity.name}",
            *metadata,
            to_canonical_json({"records": [{"value": record}]}),
        )
        for entity, metadata, record in expected_published_records(data_folders[folder])
    ]
    assert_same_rows(
        collect_with_canonical_json(queries.topic_publish(spark, data_folders[folder])),
        expected,
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_messages_round_trip_source_rows(spark, data_folders, folder):
    expected = []
    for entity, metadata, record in expected_published_records(data_folders[folder]):
        stream = f"streaming-feed-{entity.name}"
        key = f"{entity.name}-partition"
        expected.append(
            (
                stream,
                key,
                *metadata,
                to_canonical_json(
                    {"StreamName": stream, "Data": record, "PartitionKey": key}
                ),
            )
        )
    assert_same_rows(
        collect_with_canonical_json(
            queries.stream_publish(spark, data_folders[folder])
        ),
        expected,
    )


def test_encoded_records_round_trip_source_rows(spark, data_folders):
    published = expected_published_records(data_folders["awkward"])
    expected = [
        (record["ind"], to_canonical_json(record))
        for entity, _, record in published
        if entity == USER
    ]
    assert_same_rows(
        collect_with_canonical_json(encode_json(spark, data_folders["awkward"])),
        expected,
    )


def test_partition_key_from_column_is_written_to_sink(spark, tmp_path):
    geo_df = spark.createDataFrame(
        [(1, "Arn"), (2, None)], "ind bigint, country string"
    )
    publish_to_streams(
        {GEO: geo_df},
        Endpoint("parquet", str(tmp_path)),
        {GEO: "country"},
        key_column="shard_key",
    )
    rows = sorted(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/{GEO.stream()}").select(
                "shard_key", "value"
            )
        )
    )
    assert [(key, json.loads(body)["PartitionKey"]) for key, body in rows] == [
        ("Arn",) * 2,
        ("geo-partition",) * 2,
    ]


def test_publish_uses_endpoint_format_and_options(spark, data_folders, tmp_path):
    user_df = source_rows(spark, data_folders["small"], USER)
    publish_to_topics(
        {USER: user_df},
        Endpoint("json", str(tmp_path), {"compression": "gzip"}),
        feed="other",
    )
    assert (
        spark.read.json(f"{tmp_path}/other.user/*.json.gz").count() == user_df.count()
    )


def test_endpoint_without_path_substitutes_name_in_options():
    endpoint = Endpoint("kafka", options={"topic": "{name}"})
    assert endpoint.named("feed.pin") == Endpoint("kafka", None, {"topic": "feed.pin"})


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_writes_one_line_per_valid_record(spark, data_folders, folder):
    expected = list(expected_landed_lines(topic_messages(spark, data_folders[folder])))
    assert_same_rows(
        collect_with_canonical_json(queries.topic_landing(spark, data_folders[folder])),
        expected,
    )


ANY_JSON = st.recursive(
    st.none()
    | st.integers(-9, 9)
    | st.sampled_from([2.0, "x", "{", '{"ind": 1}', '{"value": {}}']),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from(["value", "records", "ind"]), inner),
    max_leaves=6,
)
ELEMENTS = ANY_JSON | st.fixed_dictionaries({"value": ANY_JSON})
RESPONSE_BODIES = ANY_JSON | st.fixed_dictionaries(
    {"records": st.lists(ELEMENTS, max_size=4)}
)


@FEW_LARGE_EXAMPLES
@given(st.lists(RESPONSE_BODIES, min_size=50, max_size=50))
def test_explode_records_matches_stdlib_json(spark, bodies):
    payloads = list(enumerate(map(json.dumps, bodies)))
    df = spark.createDataFrame(
        [message(i, 0, "feed.geo", body) for i, body in payloads], MESSAGE_SCHEMA
    )
    expected = [
        (i, to_canonical_json(record))
        for i, body in payloads
        for record in extract_records("feed.geo", body)
    ]
    assert_same_rows(
        collect_with_canonical_json(explode_records(df).select("message_id", "record")),
        expected,
    )


def test_explode_records_keeps_only_objects_and_preserves_numeric_literals(spark):
    raw_record = (
        r'{"a":12345678901234567.5,"b":[1e400,-0.10,2],"c":"{1.5, \"x\"","{":" {"}'
    )
    cases = {
        '{"records":[{"value":' + raw_record + "}]}": [raw_record],
        '{"records":[7,{"value":' + raw_record + "}]}": [raw_record],
        r'{"x":1,"x":2,"records":[{"value":"{\"ind\":2}"},{"value":{"ind":3}}]}': [
            '{"ind":3}'
        ],
        r'{"x":1,"x":2,"records":[{"value":"{oops\nsecond line"},{"value":"\u007b}"}]}': [],
        r'{"records":["{\"value\":{}}","\n{\"value\":{}}"]}': [],
        '{"records":[{"value":{1.5:2}}]}': [],
        '{"records":[{"value":{"a":01.5}}]}': [],
        '{"records":[{"value":{}}]},{"_end_of_payload":true}': [],
        '{"records":[{"value":{"long":"'
        + r"\"" * 200_000
        + '"}}]}': ['{"long":"' + r"\"" * 200_000 + '"}'],
    }
    df = spark.createDataFrame(
        [message(i, 0, "feed.geo", body) for i, body in enumerate(cases)],
        MESSAGE_SCHEMA,
    )
    expected = [
        (i, record) for i, records in enumerate(cases.values()) for record in records
    ]
    assert_same_rows(explode_records(df).select("message_id", "record"), expected)


def test_skips_regex_rewrite_for_bodies_without_floats_or_json_strings(
    spark, monkeypatch
):
    # A pattern without capture groups fails on any body it is applied to.
    for pattern_name in ("_UP_TO_FRACTION", "_UP_TO_JSON_STRING"):
        monkeypatch.setattr(f"feedloom.sources.topics.{pattern_name}", "records")
    record = {"index": 1, "unique_id": "3e41-77e2", "follower_count": "1.5k"}
    df = spark.createDataFrame([message(1, 0, "feed.pin", [record])], MESSAGE_SCHEMA)
    assert collect_with_canonical_json(explode_records(df).select("record")) == [
        (to_canonical_json(record),)
    ]


def test_detects_single_float_or_json_string_and_tolerates_malformed_bodies(spark):
    def make_body(value):
        return b'{"records":[{"value":' + value + b"}]}"

    cases = {
        None: [],
        b"": [],
        make_body(b'"{}"'): [],
        make_body(rb'"\u007B}"'): [],
        make_body(rb'"\u007b}"'): [],
    }
    cases[make_body(b'{"a":"\xff \xe2\x82"}')] = ['{"a":"\ufffd \ufffd"}']
    for number in ("0.10", "-1E2", "1e+2", "1.50e-02"):
        for template in ('{"a":#}', '{"a":[#]}', '{"a":#,"b":1}'):
            for whitespace in ("", " \t\r\n"):
                cases[
                    make_body(template.replace("#", number + whitespace).encode())
                ] = [template.replace("#", number)]

    df = spark.createDataFrame(enumerate(cases), "message_id bigint, body binary")
    df = df.withColumns(
        {"topic": F.lit("feed.geo"), "body": F.col("body").cast("string")}
    )
    expected = [
        (i, record) for i, records in enumerate(cases.values()) for record in records
    ]
    assert_same_rows(explode_records(df).select("message_id", "record"), expected)


def test_schema_drift_reports_value_beyond_double_range_as_number(spark):
    df = spark.createDataFrame(
        [message(1, 0, "feed.geo", '{"records":[{"value":{"a":1e400}}]}')],
        MESSAGE_SCHEMA,
    )
    assert collect_rows(detect_schema_drift(df).select("field_name", "json_type")) == [
        ("a", "number")
    ]


def test_repeated_landing_appends_only_new_messages(spark, data_folders, tmp_path):
    df = topic_messages(spark, data_folders["awkward"])
    zone = LandingZone(spark, str(tmp_path))
    for predicate in (
        "message_id BETWEEN 100 AND 200",
        "message_id < 150",
        "true",
        "true",
    ):
        zone.land(df.filter(predicate))

    assert_same_rows(
        collect_with_canonical_json(zone.lines()), list(expected_landed_lines(df))
    )
    assert_same_rows(
        zone.set_aside(),
        [row for row in collect_rows(df) if not extract_records(row[1], row[3])],
    )
    landed_files = [
        path.relative_to(tmp_path)
        for path in tmp_path.glob("topics/**/[!.]*")
        if path.is_file()
    ]
    assert all(
        path.match("topics/feed.*/partition=[0-7]/*.json") for path in landed_files
    )


@pytest.mark.parametrize(
    "stop",
    [
        (GenerationStore, "publish", 1, False),
        (GenerationStore, "publish", 1, True),
        (files, "move", 5, False),
    ],
    ids=["before the commit", "after the commit", "while moving files"],
)
def test_interrupted_landing_completes_on_retry(spark, data_folders, tmp_path, stop):
    df = topic_messages(spark, data_folders["small"])
    zone = LandingZone(spark, str(tmp_path))
    with stopped_at(*stop):
        zone.land(df)
    zone.land(df)
    assert_same_rows(
        collect_with_canonical_json(zone.lines()), list(expected_landed_lines(df))
    )


def test_loads_landed_files(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    contents = {
        "partition=0/a.json": '{"ind": 1, "age": 30, "new": 1}\n{oops\n',
        "partition=11/b.json": '{"ind": 2}\n',
    }
    for name, text in (contents | {"partition=0/notes.txt": '{"ind": 3}\n'}).items():
        path = Path(zone.topic_folder(USER), name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)

    assert zone.load(USER).schema == USER.landed_schema
    assert_same_rows(
        zone.load(USER).select("ind", "age"), [(1, 30), (None, None), (2, None)]
    )
    assert collect_rows(zone.load(USER, partitions="11").select("ind")) == [(2,)]
    assert {("ind", "bigint"), ("new", "bigint")} <= set(
        zone.load(USER, infer_schema=True).dtypes
    )


def test_load_returns_no_rows_for_empty_topic_and_raises_for_missing_topic(
    spark, tmp_path
):
    zone = LandingZone(spark, str(tmp_path))
    Path(zone.topic_folder(GEO)).mkdir(parents=True)
    assert (zone.load(GEO).schema, zone.load(GEO).count()) == (GEO.landed_schema, 0)
    with pytest.raises(FileNotFoundError, match="feed.pin"):
        zone.load(PIN)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_table_returns_same_rows_by_name_and_by_location(
    spark, data_folders, tmp_path, table_format
):
    warehouse = Warehouse(str(tmp_path), f"{unique_name('stored')}_", table_format)
    geo_df = with_post_year(
        clean_geo(read_raw_records(spark, data_folders["awkward"], GEO))
    )
    warehouse.replace("geo", geo_df.withColumn(YEAR_COLUMN, F.lit(1900)), [YEAR_COLUMN])
    warehouse.replace("geo", geo_df, [YEAR_COLUMN])

    assert_same_rows(warehouse.read(spark, "geo"), geo_df)
    assert_same_rows(warehouse.read_location(spark, "geo"), geo_df)
    assert "PartitionFilters: [isnotnull(post_year" in get_executed_plan(
        filter_year_partitions(warehouse.read(spark, "geo"), 2018, 2022)
    )


def test_generation_is_visible_only_after_publish(spark, tmp_path):
    store = GenerationStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.latest()
    store.commit(0, spark.range(2))
    store.stage(1, spark.range(100, 200))
    assert_same_rows(store.latest(), [(0,), (1,)])

    store.commit(1, spark.range(5, 6))
    store.commit(1, spark.range(100, 200))
    assert_same_rows(store.all(), [(0,), (1,), (5,)])
    with pytest.raises(FileExistsError):
        store.stage(1, spark.range(1))
