"""Edge-case tests for the column expressions. The malformed payloads are synthetic."""

import json
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.entities import USER
from feedloom.functions import hashes, times, values, wire
from feedloom.operators.cleaning import decode_records, nullify_sentinels
from feedloom.session import overridden
from tests.samples import NULL_SENTINEL
from tests.support import FEW_LARGE_EXAMPLES, collect_rows, parse_utc


@pytest.fixture(
    params=[
        {},
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    ],
    ids=["ansi-utc", "lenient-pacific"],
)
def check(spark, request):
    """Yield a helper that asserts an expression's output per input, in ANSI/UTC and non-ANSI/Pacific sessions."""

    def assert_outputs(expression, cases, schema="a string"):
        df = spark.createDataFrame(
            [case if isinstance(case, tuple) else (case,) for case in cases], schema
        )
        results = [
            row[0]
            for row in collect_rows(df.select(expression(*map(F.col, df.columns))))
        ]
        assert dict(zip(cases, results)) == cases

    with overridden(spark, request.param):
        yield assert_outputs


def test_followers(check):
    valid = {
        "613": 613,
        "25k": 25000,
        "1.5k": 1,
        " 7k ": 7000,
        "-1": -1,
        "+4": 4,
        "2kk": 2000000,
        "k": 0,
        "9.": 9,
    }
    boundaries = {
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "3000000000": None,
    }
    invalid = [
        "2M",
        "5K",
        "",
        " ",
        "1,200",
        "12 k",
        ".5k",
        "1e3",
        "\t5",
        "5\n",
        "٣",
        NULL_SENTINEL,
        None,
    ]
    check(values.followers, valid | boundaries | dict.fromkeys(invalid))


def test_true_followers(check):
    valid = {
        "1.5k": 1500,
        "5K": 5000,
        "2M": 2000000,
        " 1.1m ": 1100000,
        "1.23456k": 1234,
        "-0.5k": -500,
        "7.9": 7,
    }
    boundaries = {
        "3000000000": 3000000000,
        "9223372036854.775807M": 2**63 - 1,
        "9223372036854.775808M": None,
    }
    check(
        values.true_followers,
        valid | boundaries | dict.fromkeys(["k", "2kk", "12 k", "1,200", "", None]),
    )


def test_save_location_strips_every_case_sensitive_prefix_match(check):
    cases = {
        "Local save in /a": "/a",
        "Local save in Local save in /a": "/a",
        "local save in /a": "local save in /a",
    }
    check(values.bare_save_location, cases | {None: None})


def test_coordinates(check):
    cases = {
        (-12.5, 1.0): "-12.5 , 1.0",
        (0.0001, 0.001): "1.0E-4 , 0.001",
        (1e7, 0.0): "1.0E7 , 0.0",
    }
    check(
        values.coordinates,
        cases | {(None, 1.0): None, (1.0, None): None},
        "a double, b double",
    )


def test_full_name(check):
    check(
        values.full_name,
        {("Ann", "Ash"): "Ann Ash", ("", " x"): "  x", (None, "Ash"): None},
        "a string, b string",
    )


def test_age_groups(check):
    buckets = {
        18: "18-24",
        24: "18-24",
        25: "25-35",
        35: "25-35",
        36: "36-50",
        50: "36-50",
        51: "50+",
        999: "50+",
    }
    check(values.age_group, buckets | dict.fromkeys([17, -1, None], "50+"), "a bigint")
    check(
        lambda age: values.age_group(age, strict=True),
        buckets | dict.fromkeys([17, -1, None]),
        "a bigint",
    )
    check(
        lambda age: values.age_group(age, [(13, 19)]),
        {13: "13-19", 20: "19+"},
        "a bigint",
    )


def test_tags(check):
    cases = {
        " a , b,,a, ,A": ["a", "b", "A"],
        "x y,\tz": ["x y", "\tz"],
        "": [],
        " ": [],
        None: None,
    }
    check(
        values.tags,
        cases | {"a" + " " * 100_000 + "b, c": ["a" + " " * 100_000 + "b", "c"]},
    )


def test_parse_timestamp(check):
    same_instant = [
        *(
            "2021-03-14 02:30:00",
            "2021-03-14T02:30:00",
            "2021-03-14 02:30",
            "2021-03-14T02:30Z",
        ),
        *(
            "2021-03-14T04:30:00+02:00",
            "2021-03-14 04:30:00+0200",
            "2021-03-13T23:30-03",
        ),
    ]
    others = {
        "2021-03-14": datetime(2021, 3, 14),
        "2021-03-14 02:30:00.25": datetime(2021, 3, 14, 2, 30, 0, 250000),
    }
    invalid = [
        *(
            "31/12/2020 10:00",
            "0000-00-00 00:00:00",
            "2021-02-30 10:00:00",
            "2021-03-14 25:00:00",
        ),
        *(
            "2021",
            "2021-3-4",
            "12:30:00",
            "now",
            "2021-03-14 02:30:00 PST",
            "",
            NULL_SENTINEL,
            None,
        ),
    ]
    cases = (
        dict.fromkeys(same_instant, datetime(2021, 3, 14, 2, 30))
        | others
        | dict.fromkeys(invalid)
    )
    check(times.parse_timestamp, cases)


def test_timestamps_are_interpreted_in_utc(check):
    new_year = parse_utc("2018-01-01 00:00:00")
    before_epoch = parse_utc("1969-12-31 23:59:59.900")
    pacific_dst_gap = parse_utc("2021-03-14 02:30:00")
    formatted = {
        before_epoch: "1969-12-31 23:59:59",
        pacific_dst_gap: "2021-03-14 02:30:00",
        None: None,
    }
    check(times.format_timestamp, formatted, "a timestamp")
    check(
        times.utc_date,
        {new_year: date(2018, 1, 1), before_epoch: date(1969, 12, 31)},
        "a timestamp",
    )
    check(
        times.utc_year, {new_year: 2018, before_epoch: 1969, None: None}, "a timestamp"
    )


def test_year_ranges_are_inclusive(check):
    inside = dict.fromkeys(
        [parse_utc("2018-01-01"), parse_utc("2022-12-31 23:59:59.999999")], True
    )
    outside = dict.fromkeys(
        [parse_utc("2017-12-31 23:59:59.999999"), parse_utc("2023-01-01")], False
    )
    check(
        lambda ts: times.in_year_range(ts, 2018, 2022),
        inside | outside | {None: None},
        "a timestamp",
    )


def test_json_types(check):
    cases = {
        "null": "null",
        "true": "boolean",
        '"1"': "string",
        "[{}]": "array",
        '{"a": []}': "object",
    }
    check(
        lambda text: wire.json_type(F.parse_json(text)),
        cases | dict.fromkeys(["1", "-1.5", "1e99"], "number"),
    )


def test_only_exact_sentinel_matches_become_null(spark):
    texts = [
        NULL_SENTINEL,
        f"About {NULL_SENTINEL}",
        NULL_SENTINEL.lower(),
        f"{NULL_SENTINEL} ",
        "",
    ]
    df = spark.createDataFrame([(text, 1) for text in texts], "text string, number int")
    assert collect_rows(nullify_sentinels(df)) == [
        (text, 1) for text in [None, *texts[1:]]
    ]


@pytest.mark.parametrize("hashed", [hashes.digest, hashes.checksum])
def test_hashes_distinguish_nulls_and_column_boundaries(spark, hashed):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("", ""),
        ("ab", "c"),
        ("a", "bc"),
    ]
    df = spark.createDataFrame(rows * 2, "x string, y string")
    assert df.select(hashed("x", "y")).distinct().count() == len(rows)


def decode_users(spark, payloads):
    df = spark.createDataFrame([(payload,) for payload in payloads], "data binary")
    return collect_rows(decode_records(df, USER, fields=["ind", "first_name", "age"]))


def test_invalid_value_nulls_only_its_field(spark):
    cases = {
        b'{"age": 30, "extra": [1], "ind": 1099511627776}': (2**40, None, 30),
        b'{"ind": "7", "first_name": 12, "age": 30}': (None, "12", 30),
        b'{"ind": 7.0, "first_name": {"a": [true]}, "age": 2147483648}': (
            None,
            '{"a":[true]}',
            None,
        ),
        b' {"ind": {"ind": 1}, "first_name": "", "age": [1]}\n': (None, "", None),
    }
    assert decode_users(spark, cases) == list(cases.values())


def test_malformed_payloads_decode_to_null_rows(spark):
    truncated = [b'{"ind": 1, "first_name": "A', b'{"ind": 1,', b'{"ind": 1']
    trailing = [
        b'{"ind": 1} x',
        b'{"ind": 1}]',
        b'{"ind": 1}}',
        b'{"ind": 1},{"ind": 2}',
        b'{"ind": 1}{"ind": 2}',
    ]
    non_objects = [
        b"",
        b"null",
        b"42",
        b'[{"ind": 1}]',
        b"{'ind': 1}",
        b'{"ind": 1, "first_name": "\xff"}',
    ]
    payloads = truncated + trailing + non_objects
    assert decode_users(spark, payloads) == [(None, None, None)] * len(payloads)


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('ab"\\{}[],:\n é'),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from(["ind", "age", "x"]), inner),
    max_leaves=4,
)
USER_PAYLOADS = st.dictionaries(
    st.sampled_from(["ind", "first_name", "age", "x"]), JSON_VALUES
)


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.tuples(USER_PAYLOADS, st.none() | st.integers(0, 40)),
        min_size=60,
        max_size=60,
    )
)
def test_decoding_matches_stdlib_json(spark, cases):
    def int_or_none(value, bits):
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    def decode_with_stdlib(text):
        try:
            record = json.loads(text)
        except ValueError:
            record = {}
        name = record.get("first_name")
        if name is not None and not isinstance(name, str):
            name = json.dumps(name, separators=(",", ":"), ensure_ascii=False)
        return (
            int_or_none(record.get("ind"), 63),
            name,
            int_or_none(record.get("age"), 31),
        )

    texts = [json.dumps(record)[:max_length] for record, max_length in cases]
    assert decode_users(spark, [text.encode() for text in texts]) == [
        decode_with_stdlib(text) for text in texts
    ]
