"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import assert_same_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc version spans kept size digest label first seed at word row count position hash values shape "
    "n_words held_out score passages rejected group item_id ids"
).split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa qué ri so tü va wo xa ye zi".split()


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(num_words, seed):
    return " ".join(words(num_words, seed))


def apply_random_edits(text, num_edits, seed):
    """Apply `num_edits` random word substitutions, insertions or deletions to `text`."""
    rng, result = random.Random(seed), text.split()
    for new_word in words(num_edits, f"edits {seed}"):
        index = rng.randrange(len(result))
        edit_type = rng.randrange(3)
        result[index : index + (edit_type > 0)] = [new_word] * (edit_type < 2)
    return " ".join(result)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def make_edge_case_rows():
    """Build rows covering null, blank and long text; null, negative and duplicate IDs; and special characters."""
    shared_text = generate_text(70, "odd")
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "One"),
        (9005, "one\n"),
        (9006, "É\xa0é \x00 \U0001f642 \x1c x"),
        (-5, shared_text),
        (9007, shared_text),
        (9007, shared_text),
        (9007, generate_text(60, "same id")),
        (2**62, shared_text.upper()),
        (None, shared_text + " tail"),
        (None, None),
        (9008, "again " * 400),
        (9009, "\n" + "again " * 150),
        (9010, generate_text(25_000, "long") + "\n" + shared_text),
    ]


def make_documents_table(rows):
    """Build an Arrow table of documents from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return pa.Table.from_pylist(
        [
            dict(zip(DOCUMENT_SCHEMA.names, (*row, len(row[1] or ""))))
            for row in padded_rows
        ],
        DOCUMENT_SCHEMA,
    )


def documents(spark, rows, add_conflicting_columns=True):
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMNS if add_conflicting_columns else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def write_folder(folder, **tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def assert_matches_sql(df, query, data_dir, table="documents"):
    """Assert that `df` matches the result of a DuckDB query, comparing only the query's columns."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        expected = connection.sql(query)
        assert_same_rows(df.select(*expected.columns), expected.fetchall())
