"""Queries that run each operator with its production parameters on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (
    bpe,
    decontamination,
    jaccard,
    lattice,
    quality,
    sharding,
    suffixes,
)
from feedloom.llm.corpus import read_table, resolve_tokenizer_path

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SUBWORD_MODEL_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 256


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings seen in earlier documents, and hash the remaining text."""
    return suffixes.remove_duplicate_substrings(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        _array_sum("spans", lambda span: span["end"] - span["start"]).alias(
            "n_removed"
        ),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the lattice and word-count models, holding out 10%."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    pieces = lattice.load_pieces(resolve_tokenizer_path(SUBWORD_MODEL_FILE))
    return lattice.score_documents(_read_documents(spark, data_dir), pieces, held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it meets the thresholds for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_quality(_read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest id in its near-duplicate cluster."""
    return jaccard.similar_documents(_read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its lookup table slot and assigned shard."""
    return sharding.assign_shards(
        _read_documents(spark, data_dir), sharding.make_uniform_shards(NUM_SHARDS)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    tokenized = bpe.round_trip(
        _read_documents(spark, data_dir),
        bpe.load_vocabulary(resolve_tokenizer_path(BPE_RANKS_FILE)),
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _array_sum(column: str, value_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        column, F.lit(0).cast("bigint"), lambda acc, x: acc + value_fn(x)
    )
