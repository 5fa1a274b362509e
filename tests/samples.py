"""Test dataset builders. All names, text and corrupted payloads are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedloom.entities import ENTITIES, GEO, PIN, USER

NULL_SENTINEL = "User Info Error"
STREAM_START = datetime(2023, 12, 28, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STREAM_RECORD_SCHEMA = pa.schema(
    {
        "sequence_number": pa.int64(),
        "partition_key": pa.string(),
        "arrived_at": _TIMESTAMP_TYPE,
        "data": pa.binary(),
    }
)
SCHEMAS = {
    **{
        f"raw_{entity.name}": to_arrow_schema(entity.landed_schema)
        for entity in ENTITIES
    },
    **{
        f"source_{entity.name}": to_arrow_schema(entity.declared_schema)
        for entity in ENTITIES
    },
    **{f"stream_{entity.name}": _STREAM_RECORD_SCHEMA for entity in ENTITIES},
    "topic_messages": pa.schema(
        {
            "message_id": pa.int64(),
            "topic": pa.string(),
            "arrived_at": _TIMESTAMP_TYPE,
            "body": pa.string(),
        }
    ),
}

_KEYS = [*range(30), 7, 7, 7, 7, -5, -3, 2**31, 2**40 + 4, 2**63 - 1, -(2**63)]
_TIMES = [
    *(
        f"{year}-0{year % 7 + 1}-1{day} 10:00:00"
        for year in range(2014, 2024)
        for day in (1, 2, 8)
    ),
    *(
        "2017-12-31 23:59:59",
        "2018-01-01 00:00:00",
        "2022-12-31T23:59:59Z",
        "2023-01-01T01:00:00+02:00",
    ),
    *(
        "2015-01-01",
        "2020-12-31T23:30:00-01:00",
        "2019-03-04 05:06:07.250",
        "1970-01-01 00:00:00",
        "1969-12-31",
    ),
    *("2023-12-28 01:00:00", "2023-12-28 05:30:00", "2037-01-01 00:00:00"),
    *(
        "31/12/2020 10:00",
        "0000-00-00 00:00:00",
        "2021-02-30 10:00:00",
        "2020",
        "12:30:00",
        "",
        NULL_SENTINEL,
    ),
]
_VALUES = {
    "unique_id": ["u-1", "u-2", NULL_SENTINEL],
    "title": [
        "Plain title",
        'He said "hi"\\',
        "two\nlines\r\n",
        "",
        "🌱 seedlings",
        NULL_SENTINEL,
        f"About {NULL_SENTINEL}",
    ],
    "description": [
        "short",
        "long " * 7000,
        "long " * 7000 + "tail",
        "tab\tand break ",
        NULL_SENTINEL.lower(),
    ],
    "poster_name": [
        "ann",
        "ann",
        "ann",
        "Ann",
        "ann ",
        "bob",
        "cy",
        "Zoë",
        "Zoë",
        "😀",
        "Ａ",
        "",
        NULL_SENTINEL,
    ],
    "follower_count": [
        *(
            "613",
            "25k",
            "25k",
            "1.5k",
            "2M",
            "1.25m",
            "5K",
            " 7k ",
            "1,200",
            "-1",
            "+4",
            "0",
            "007",
            "k",
            "9.",
        ),
        *(
            "2147483647",
            "3000000000",
            "99999999999999999999",
            "12\n",
            "",
            "many",
            NULL_SENTINEL,
        ),
    ],
    "tag_list": [
        "a,b,c",
        " a , b,,a",
        "A,b,d",
        "c,d,e,f",
        "solo",
        " , ",
        "",
        "e,\tf",
        "x y,a",
        f"{NULL_SENTINEL},a",
        NULL_SENTINEL,
    ],
    "is_image_or_video": ["image", "video", "Image", NULL_SENTINEL],
    "image_src": [
        *(f"https://img.example/{number}.jpg" for number in range(400)),
        *[""] * 30,
        *[NULL_SENTINEL] * 30,
    ],
    "downloaded": [0, 1, 1, 2],
    "save_location": [
        "Local save in /data/art",
        "Local save in Local save in /x",
        "local save in /data/diy",
        NULL_SENTINEL,
    ],
    "category": ["art", "art", "diy", "tea", "Art", "", NULL_SENTINEL],
    "timestamp": _TIMES,
    "latitude": [
        -12.5,
        0.0,
        -0.5,
        0.0001,
        0.00012345,
        90.0,
        90.5,
        -90.0,
        45.123456789,
        12345678.5,
    ],
    "longitude": [1.0, 0.0, 180.0, -180.0, -181.25, 0.001, -0.00005],
    "country": ["Arn", "Arn", "Bel", "Île d'Or, The", "arn", "", NULL_SENTINEL],
    "first_name": ["Ann", "Ann Lee", "", " Bo", NULL_SENTINEL],
    "last_name": ["Ash", "Lee Ash", "", NULL_SENTINEL],
    "age": [-1, 0, 17, 18, 24, 25, 35, 36, 50, 51, 100, 999],
    "date_joined": _TIMES,
}
_TYPE_MISMATCH_VALUES = [
    "12",
    NULL_SENTINEL,
    1.5,
    12,
    True,
    {"kind": "tablet"},
    [1, 4],
    2**31,
    2**63,
]
_MALFORMED_PAYLOADS = [
    b"",
    b"ping",
    b"42",
    b"null",
    b"[]",
    b'[{"ind": 1}]',
    b"\xfe\x8b\xff",
    b'{"ind": 1} x',
    b"{'ind': 1}",
    b"{}",
]
_INVALID_RECORD_ELEMENTS = [
    5,
    None,
    {},
    {"value": None},
    {"value": '{"ind": 1}'},
    {"value": [{"ind": 1}]},
]
# These gaps are chosen so that arrivals fall exactly on window and session boundaries.
_ARRIVAL_GAPS_MINUTES = [0, 0, 0, 15, 15, 30, 30, 60]


def write_folder(data_dir, tables):
    """Write each table's rows to Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def stream_record(sequence_number, minutes, payload):
    """Build a record that arrives `minutes` after the stream starts. A dict payload is serialised as JSON."""
    data = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    arrived_at = STREAM_START + timedelta(minutes=minutes)
    return {
        "sequence_number": sequence_number,
        "partition_key": "partition",
        "arrived_at": arrived_at,
        "data": data,
    }


def message(message_id, minutes, topic, body):
    """Build a topic message. If `body` is a list of records, wrap it in the JSON envelope."""
    text = (
        body
        if isinstance(body, str)
        else json.dumps({"records": [{"value": record} for record in body]})
    )
    return {
        "message_id": message_id,
        "topic": topic,
        "arrived_at": STREAM_START + timedelta(minutes=minutes),
        "body": text,
    }


def make_edge_case_tables(seed=1, num_rows=150):
    """Generate all ten tables with many nulls, duplicates, ties, boundary values and malformed payloads."""
    rng = random.Random(seed)
    tables, rows_by_entity = {}, {}
    for entity in ENTITIES:
        rows = rows_by_entity[entity] = [
            _random_row(rng, entity) for _ in range(num_rows)
        ]
        tables[f"raw_{entity.name}"] = rows + rng.choices(rows, k=num_rows // 4) + [{}]
        tables[f"source_{entity.name}"] = [
            _to_source_row(rng, entity, row) for row in rng.choices(rows, k=num_rows)
        ]
        payloads = [_random_payload(rng, row) for row in rng.choices(rows, k=num_rows)]
        tables[f"stream_{entity.name}"] = [
            stream_record(index * 10, minutes, payload)
            for index, (minutes, payload) in enumerate(
                zip(_generate_arrival_minutes(rng), payloads)
            )
        ]
    tables["topic_messages"] = [
        _random_message(rng, message_id, minutes, rows_by_entity)
        for message_id, minutes in zip(
            range(2 * num_rows), _generate_arrival_minutes(rng)
        )
    ]
    return tables


def _random_row(rng, entity):
    return {
        name: (
            None
            if rng.random() < 0.08
            else rng.choice(_KEYS if name == entity.key else _VALUES[name])
        )
        for name in entity.columns
    }


def _to_source_row(rng, entity, row):
    source_row = {
        **row,
        **{name: _parse_timestamp(row[name]) for name in entity.time_columns},
    }
    for name in entity.required:
        if source_row[name] is None:
            source_row[name] = rng.randrange(100, 103) if name == entity.key else "u-0"
    return source_row


def _parse_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _generate_arrival_minutes(rng):
    minutes = 0
    while True:
        minutes += rng.choice(_ARRIVAL_GAPS_MINUTES) + (
            1 / 60_000 if rng.random() < 0.1 else 0
        )
        yield minutes


def _to_wire_record(rng, row):
    fields = rng.sample(list(row.items()), len(row) - (rng.random() < 0.1))
    if rng.random() < 0.2:
        fields.append(
            (rng.choice([*row, "device", "Ind"]), rng.choice(_TYPE_MISMATCH_VALUES))
        )
    return dict(fields)


def _random_payload(rng, row):
    data = json.dumps(
        _to_wire_record(rng, row), ensure_ascii=rng.random() < 0.5
    ).encode()
    return rng.choices(
        [data, data[:-1], data[:25], rng.choice(_MALFORMED_PAYLOADS)], [30, 1, 1, 4]
    )[0]


def _random_message(rng, message_id, minutes, rows_by_entity):
    entity = rng.choice([PIN, GEO, USER])
    elements = [
        {"value": _to_wire_record(rng, row)}
        for row in rng.choices(rows_by_entity[entity], k=rng.choice([0, 1, 1, 1, 3]))
    ]
    if rng.random() < 0.2:
        elements.insert(0, rng.choice(_INVALID_RECORD_ELEMENTS))
    body = json.dumps({"records": elements}, indent=rng.choice([None, 1]))
    malformed_bodies = [
        body[:-1],
        "",
        "[]",
        '{"records": {"value": {"ind": 1}}}',
        body.replace("records", "record", 1),
    ]
    topic = "feed.test" if rng.random() < 0.05 else entity.topic()
    return message(
        message_id,
        minutes,
        topic,
        rng.choice(malformed_bodies) if rng.random() < 0.1 else body,
    )


# Seven posts: key, copies, poster, followers, category, country, timestamp, first name, age and date joined.
_EXAMPLE_POSTS = [
    (
        1,
        1,
        "ann",
        "10k",
        "art",
        "A",
        "2018-01-01 00:00:00",
        "Ann",
        18,
        "2015-01-01 00:00:00",
    ),
    (
        2,
        1,
        "bob",
        "500",
        "art",
        "A",
        "2022-12-31 23:59:59",
        "Bob",
        24,
        "2015-06-01 00:00:00",
    ),
    (
        3,
        1,
        "cy",
        "10k",
        "diy",
        "A",
        "2017-12-31 23:59:59",
        "Cy",
        25,
        "2020-12-31 23:59:59",
    ),
    (
        4,
        1,
        "dee",
        "2M",
        "diy",
        "B",
        "2023-01-01 00:00:00",
        "Dee",
        50,
        "2021-01-01 00:00:00",
    ),
    (
        5,
        1,
        NULL_SENTINEL,
        NULL_SENTINEL,
        "art",
        "C",
        "2020-06-01 12:00:00",
        NULL_SENTINEL,
        17,
        "2016-03-01 00:00:00",
    ),
    (
        6,
        2,
        "eve",
        "40",
        "diy",
        "B",
        "2020-06-01 12:00:00",
        "Eve",
        51,
        "2016-03-01 00:00:00",
    ),
    (7, 1, "fay", "7k", "art", None, None, "Fay", 30, "2017-01-01 00:00:00"),
]
# Expected standard reports for the example posts, calculated by hand.
EXPECTED_EXAMPLE_REPORTS = {
    "category_counts_by_country": [
        ("A", "art", 2),
        ("A", "diy", 1),
        ("B", "diy", 5),
        ("C", "art", 1),
    ],
    "top_category_by_country": [("A", "art", 2), ("B", "diy", 5), ("C", "art", 1)],
    "category_counts_by_year": [
        ("art", 2018, 1),
        ("art", 2020, 1),
        ("diy", 2020, 4),
        ("art", 2022, 1),
    ],
    "top_posters_by_country": [
        ("A", "ann", 10000),
        ("A", "cy", 10000),
        ("B", "eve", 40),
    ],
    "countries_by_max_followers": [("A", 10000), ("B", 40)],
    "top_country_by_followers": [("A", 10000)],
    "top_category_by_age_group": [
        ("18-24", "art", 2),
        ("25-35", "diy", 1),
        ("36-50", "diy", 1),
        ("50+", "diy", 8),
    ],
    "median_followers_by_age_group": [
        ("18-24", 500),
        ("25-35", 10000),
        ("36-50", None),
        ("50+", 40),
    ],
    "users_joined_by_year": [(2015, 2), (2016, 8), (2020, 1)],
    "median_followers_by_join_year": [(2015, 500), (2016, 40), (2020, 10000)],
    "median_followers_by_age_and_year": [
        ("18-24", 2015, 500),
        ("25-35", 2020, 10000),
        ("50+", 2016, 40),
    ],
}


def make_example_tables():
    """Build the raw tables for the seven example posts. The last post has no geo record."""
    pin_rows, geo_rows, user_rows = [], [], []
    for (
        key,
        copies,
        poster,
        followers,
        category,
        country,
        timestamp,
        first_name,
        age,
        date_joined,
    ) in _EXAMPLE_POSTS:
        pin_rows += [
            {
                "index": key,
                "poster_name": poster,
                "follower_count": followers,
                "category": category,
            }
        ] * copies
        geo_rows += [{"ind": key, "country": country, "timestamp": timestamp}] * (
            copies if country else 0
        )
        user_rows += [
            {
                "ind": key,
                "first_name": first_name,
                "last_name": "Ash",
                "age": age,
                "date_joined": date_joined,
            }
        ] * copies
    return {"raw_pin": pin_rows, "raw_geo": geo_rows, "raw_user": user_rows}
