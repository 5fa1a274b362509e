"""Cluster documents by Jaccard similarity of word shingles, using a grouped prefix join (Bouros et al., 2012).

When all sets follow one global order, rarest shingle first, two similar sets must share a shingle in their
prefixes. Documents with the same prefix and set size form one *group*. Group pairs are pruned by size and
positional filters, then expanded into member pairs, which are verified against their full shingle sets.

The result is exact, barring 64-bit shingle hash collisions, yet a cluster of a million near-duplicates is
never expanded into all its pairs. Each member is first verified against one central *pivot*, which connects
most of a cluster in linear time. Only pairs still in different components go through the full join, and a
bitmap filter (Sandes et al., 2020) prunes most of those before any full set is fetched.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm import arrays
from feedloom.llm.buckets import (
    PARCELS,
    ROW_LAYOUT,
    Records,
    plan_buckets,
    partition_by_document,
    find_hot_keys,
    extract_row_keys,
    take,
)
from feedloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    SaveFn,
    broadcast_if_small,
    prepare_for_packing,
    select_keyed_texts,
    map_rows,
    measured_broadcasts,
    stored_steps,
    join_findings,
    exclude_rows,
)
from feedloom.operators.graphs import connected_components
from feedloom.operators.joins import lookup_join
from feedloom.workspace import materialize

# `digest` identifies a shingle set, and `group` identifies its size and prefix. Each prefix `token` has a
# `reach`: the size of the largest set that can still match if that token is the first one in common.
# `shingles` holds the shingles that also occur in another document, and `sketch` is their bitmap summary.
# All five columns are null if the document shares too few shingles to match any other.
_PROFILE = (
    f"doc_id bigint, {ROW_KEY_SCHEMA}, size bigint, digest binary, group binary, "
    "prefix array<struct<token: bigint, reach: bigint>>, shingles array<bigint>, "
    "sketch struct<slack: bigint, bits: array<bigint>>"
)
_SKETCH_WORDS = 16
_TEXT_PER_BUCKET = 2**22
# Repeat pivot rounds while the full join could exceed this many pairs per set and each round halves the count.
_PAIRS_PER_SET = 32


def similar_documents(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5, crowd: int = 1024
) -> DataFrame:
    """Return `doc_id`, the row key, `n_shingles`, `component_id` and `is_first` for every row of `docs`.

    Two documents match if the Jaccard similarity of their shingle sets is at least `percent` percent.
    `component_id` is the smallest id in the connected component, and `is_first` flags that document.
    ASCII letters are lowercased. A text shorter than `shingle_words` words forms a single shingle; a null
    or blank text has no shingles and matches nothing. Each row is evaluated on its own text, regardless
    of its id. A null id is used as `component_id` only if the component has no other id. Other columns
    are ignored. Shingles that occur `crowd` times are treated as hot keys and counted without a shuffle.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    with measured_broadcasts(docs.sparkSession), stored_steps(
        docs.sparkSession
    ) as save:
        profiles = save(
            _build_profiles(
                select_keyed_texts(docs), percent, shingle_words, crowd, save
            )
        )
        matchable = profiles.filter("digest IS NOT NULL")
        sets = save(
            matchable.drop("doc_id", *ROW_KEY_COLUMNS).dropDuplicates(["digest"])
        )
        labels = _label_components(sets, percent, save).select("digest", "label")

        members = save(
            lookup_join(
                matchable.select("doc_id", *ROW_KEY_COLUMNS, "size", "digest"),
                labels,
                "digest",
            )
        )
        doc_key = F.struct(*ROW_KEY_COLUMNS, "doc_id")
        clustered = lookup_join(
            members,
            members.groupBy("label").agg(F.min(doc_key).alias("first")),
            "label",
        )
        singletons = profiles.filter("digest IS NULL").withColumn("first", doc_key)
        result_columns = [
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
        ]
        columns = [
            "doc_id",
            *ROW_KEY_COLUMNS,
            *result_columns,
            (F.col("first") == doc_key).alias("is_first"),
        ]
        return materialize(
            clustered.select(*columns).union(singletons.select(*columns)),
            "similar_documents",
        )


def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Keep one copy of the first document in each `similar_documents` component, with all its columns."""
    components = similar_documents(docs, **settings)
    key_counts = (
        components.filter("is_first AND n_shingles > 0")
        .groupBy(*ROW_KEY_COLUMNS)
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("count > 1").select(*ROW_KEY_COLUMNS), "repeated"
    )
    unique_docs = exclude_rows(
        docs,
        components.filter("NOT is_first")
        .select(*ROW_KEY_COLUMNS)
        .union(duplicate_keys),
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs, key = join_findings(
        docs, broadcast_if_small(duplicate_keys), "inner"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates([key]).drop(key))


def _build_profiles(
    texts: DataFrame, percent: int, words: int, crowd: int, save: SaveFn
) -> DataFrame:
    """Rank shared shingles by document frequency, join the ranks back, and build each document's profile."""
    spark = texts.sparkSession
    texts, size = prepare_for_packing(
        texts.withColumn("whole_version", F.col("version"))
    )
    frequent = find_hot_keys(texts, partial(_iter_shingles, words), save, crowd)
    by_shingle = plan_buckets(
        spark, {**ROW_LAYOUT, "place": "u4", "check": "u4"}, size, _TEXT_PER_BUCKET
    )
    by_doc = plan_buckets(
        spark, {**ROW_LAYOUT, "place": "u4", "rank": "u8"}, size, _TEXT_PER_BUCKET
    )

    occurrences = texts.mapInArrow(
        lambda batches: by_shingle.pack(_emit_occurrences(words, frequent, batches)),
        PARCELS,
    )
    ranked = by_shingle.apply(
        occurrences,
        lambda buckets: by_doc.pack(
            partition_by_document(_rank(bucket)) for bucket in buckets
        ),
        PARCELS,
    )
    ranks = save(
        by_doc.apply(
            ranked,
            _ranks_per_document,
            f"{ROW_KEY_SCHEMA}, places binary, ranks binary",
        )
    )
    return map_rows(
        texts.join(ranks, ROW_KEY_COLUMNS, "left"),
        partial(_profile_batches, percent, words, frequent),
        _PROFILE,
    )


def _label_components(sets: DataFrame, percent: int, save: SaveFn) -> DataFrame:
    """Return `sets` without `shingles`, adding a `label` that identifies each connected component."""

    def merge_components(members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Relabel `members` so that both sides of each verified candidate pair share a label."""
        edges = save(_verified(candidates, sets, percent))
        if edges.isEmpty():
            return members
        label_mapping = connected_components(edges).withColumnRenamed("node", "label")
        relabelled = lookup_join(members, label_mapping, "label", "left").withColumn(
            "label", F.coalesce("component", "label")
        )
        return save(relabelled.drop("component"))

    members = sets.drop("shingles").withColumn("label", F.col("digest"))
    pair_budget = _PAIRS_PER_SET * sets.count()
    prev_pair_count = math.inf
    for iteration in count():
        members = merge_components(members, _build_pivot_pairs(members, iteration))
        labelled_groups = members.drop("digest").dropDuplicates(["group", "label"])
        postings = save(
            labelled_groups.select("group", "label", "size", F.inline("prefix"))
        )
        candidate_components = save(_find_candidate_components(postings))
        pair_count = candidate_components.agg(F.sum("partners")).first()[0] or 0
        if pair_count <= pair_budget or 2 * pair_count > prev_pair_count:
            return (
                merge_components(
                    members,
                    _find_candidate_pairs(
                        members, postings, candidate_components, percent
                    ),
                )
                if pair_count
                else members
            )
        prev_pair_count = pair_count


def _member_struct() -> Column:
    return F.struct("digest", "label")


def _passes_filters(other: str) -> Column:
    """Check the size and positional filters between a posting and the struct column `other`."""
    return (F.col("size") <= F.col(other)["reach"]) & (
        F.col(other)["size"] <= F.col("reach")
    )


def _build_pivot_pairs(members: DataFrame, iteration: int) -> DataFrame:
    """Pair each member with its group's leader, and each leader with the pivot of one of its tokens.

    A token's pivot is the group in whose prefix it appears earliest relative to set size, i.e. the group
    with the smallest fraction of rarer shingles.
    """
    leader_agg = F.min(
        F.struct(_member_struct().alias("leader"), "size", "prefix")
    ).alias("first")
    groups = members.groupBy("group").agg(leader_agg).select("group", "first.*")
    postings = groups.select("leader", "size", F.inline("prefix"))
    pivot_agg = F.max(
        F.struct(F.col("reach") / F.col("size"), "leader", "size", "reach")
    ).alias("pivot")
    with_pivots = lookup_join(
        postings, postings.groupBy("token").agg(pivot_agg), "token"
    )
    candidates = with_pivots.filter(
        (F.col("leader.label") != F.col("pivot.leader.label"))
        & _passes_filters("pivot")
    )
    inter_group = candidates.groupBy("leader").agg(
        F.min_by("pivot.leader", F.xxhash64("token", "leader", F.lit(iteration)))
    )
    intra_group = lookup_join(
        members.select("group", _member_struct().alias("member")),
        groups.select("group", "leader"),
        "group",
    )
    return inter_group.toDF("left", "right").union(
        intra_group.select("member", "leader")
    )


def _filter_index_prefix(postings: DataFrame) -> DataFrame:
    """Keep the postings in the index prefix: the shorter prefix that suffices for the smaller set of a pair."""
    return postings.filter("reach >= size").withColumnRenamed("label", "other_label")


def _passes_filters_with_smaller() -> Column:
    return _passes_filters("other") & (F.col("other.size") <= F.col("size"))


def _find_candidate_components(postings: DataFrame) -> DataFrame:
    """Pair each posting with every other component (`other_label`) that it could match on its token.

    `partners` counts that component's index postings for the token. Joining against one summary row per
    token and component avoids comparing a posting with the many postings of its own component.
    """
    bounds = F.struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
        "other"
    )
    summaries = (
        _filter_index_prefix(postings)
        .groupBy("token", "other_label")
        .agg(bounds, F.count("*").alias("partners"))
    )
    candidate_components = lookup_join(postings, summaries, "token").filter(
        "label <> other_label"
    )
    return candidate_components.filter(_passes_filters_with_smaller()).drop("other")


def _find_candidate_pairs(
    members: DataFrame,
    postings: DataFrame,
    candidate_components: DataFrame,
    percent: int,
) -> DataFrame:
    """Return member pairs from different components that pass the size, positional and bitmap filters."""
    index_postings = _filter_index_prefix(postings).select(
        "token", "other_label", F.struct("group", "size", "reach").alias("other")
    )
    matches = lookup_join(
        candidate_components, index_postings, ["token", "other_label"]
    ).filter(_passes_filters_with_smaller())
    pairs = matches.select(
        "group", "label", F.col("other.group").alias("other_group"), "other_label"
    ).distinct()
    for side, join_keys in (
        ("left", ["group", "label"]),
        ("right", ["other_group", "other_label"]),
    ):
        sketches = members.select("group", "label", _member_struct(), "sketch").toDF(
            *join_keys, side, f"{side}_sketch"
        )
        pairs = lookup_join(pairs, sketches, join_keys)
    left = F.col("left_sketch")
    right = F.col("right_sketch")
    hamming_distance = sum(
        F.bit_count(left["bits"][i].bitwiseXOR(right["bits"][i]))
        for i in range(_SKETCH_WORDS)
    )
    return pairs.filter(
        (100 + percent) * hamming_distance <= left["slack"] + right["slack"]
    ).select("left", "right")


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the `source` and `target` labels of candidate pairs whose full sets meet the Jaccard threshold."""
    ordered_pair = F.least("left", "right").alias("a"), F.greatest(
        "left", "right"
    ).alias("b")
    pairs = (
        candidates.filter("left.label <> right.label")
        .select(*ordered_pair)
        .distinct()
        .select("a.*", "b.*")
    )
    pairs = pairs.toDF("a", "source", "b", "target")
    for side in "ab":
        pairs = lookup_join(
            pairs,
            sets.select("digest", "size", "shingles").toDF(
                side, f"{side}_size", f"{side}_set"
            ),
            side,
        )
    overlap = F.size(F.array_intersect("a_set", "b_set")).cast("bigint")
    is_similar = (100 + percent) * overlap >= percent * (
        F.col("a_size") + F.col("b_size")
    )
    return pairs.filter(is_similar).select("source", "target")


def _build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the shingle count per text."""
    words, counts = arrays.hash_words(texts)
    # Zero-pad short texts to the length of one shingle.
    padding = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    words = np.insert(words, np.repeat(arrays.sizes_to_offsets(counts)[1:], padding), 0)
    shingles = arrays.hash_ngrams(words, size)[
        arrays.count_remaining_words(counts + padding) >= size
    ]
    offsets = arrays.sizes_to_offsets(np.maximum(counts + padding - size + 1, 0))
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], np.diff(
        offsets - np.searchsorted(np.flatnonzero(~is_new), offsets)
    )


def _iter_shingles(words: int, batches: arrays.Batches) -> Iterator[np.ndarray]:
    return (
        _build_shingle_sets(batch["text"], words)[0]
        for batch in arrays.split_batches(batches)
    )


def _emit_occurrences(
    words: int, frequent: Broadcast, batches: arrays.Batches
) -> Iterator[tuple[np.ndarray, Records]]:
    for batch in arrays.split_batches(batches):
        shingles, sizes = _build_shingle_sets(batch["text"], words)
        rows, positions = arrays.spread(sizes)
        is_rare = arrays.search_sorted_keys(frequent.value[0], shingles) < 0
        yield shingles[is_rare], extract_row_keys(batch, rows[is_rare]) | {
            "place": positions[is_rare],
            "check": shingles[is_rare],
        }


def _rank_shingles(documents: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Return positive ranks that order shingles by approximate document frequency, then by signature."""
    return (
        np.minimum(4 * np.log2(documents), 127).astype(np.uint64) << 56
        | signatures >> 8
    )


def _rank(bucket: Records) -> Records:
    """Keep the occurrences of shingles that appear more than once, and add their rank.

    The signature is a hash of the documents that contain the shingle, so all shingles of a copied passage
    get the same rank and act as one token. The join is exact as long as a rank depends only on the
    shingle; a collision in `check` or in signatures only adds candidates.
    """
    order = arrays.stable_argsort(bucket["check"])
    _, sizes = arrays.find_runs(bucket["check"][order])
    shared = take(bucket, order[np.repeat(sizes > 1, sizes)])
    sizes = sizes[sizes > 1]
    signatures = np.add.reduceat(
        partition_by_document(shared)[0], arrays.sizes_to_offsets(sizes)[:-1]
    )
    return shared | {"rank": np.repeat(_rank_shingles(sizes, signatures), sizes)}


def _ranks_per_document(buckets: Iterable[Records]) -> Iterator[pa.RecordBatch]:
    for bucket in buckets:
        bucket = take(
            bucket, np.lexsort([bucket[name] for name in ("place", *ROW_KEY_COLUMNS)])
        )
        bucket = take(
            bucket,
            arrays.find_runs(*(bucket[name] for name in ("place", *ROW_KEY_COLUMNS)))[
                0
            ],
        )
        run_starts, sizes = arrays.find_runs(
            *(bucket[name] for name in ROW_KEY_COLUMNS)
        )
        offsets = arrays.sizes_to_offsets(sizes)
        positions, ranks = (
            arrays.from_flat_bytes(bucket[name], offsets * bucket[name].itemsize)
            for name in ("place", "rank")
        )
        yield pa.record_batch(
            take(bucket, run_starts, ROW_KEY_COLUMNS)
            | {"places": positions, "ranks": ranks}
        )


def _profile_batches(
    percent: int, words: int, frequent: Broadcast, batches: arrays.Batches
) -> Iterator[list[tuple]]:
    frequent_shingles, doc_frequencies = frequent.value
    frequent_ranks = np.append(
        _rank_shingles(doc_frequencies, frequent_shingles), np.uint64(0)
    )
    for batch in arrays.split_batches(batches):
        shingles, sizes = _build_shingle_sets(batch["text"], words)
        all_ranks = frequent_ranks[
            arrays.search_sorted_keys(frequent_shingles, shingles)
        ].view(np.int64)
        columns = (
            batch.select(["places", "ranks", "doc_id", "doc", "whole_version"])
            .to_pydict()
            .values()
        )
        rows = []
        for (start, stop), positions, ranks, *key in zip(
            pairwise(arrays.sizes_to_offsets(sizes).tolist()), *columns
        ):
            doc_ranks = all_ranks[start:stop]
            if positions:
                doc_ranks[np.frombuffer(positions, np.uint32)] = np.frombuffer(
                    ranks, np.int64
                )
            is_matchable = stop > start and 100 * np.count_nonzero(
                doc_ranks
            ) >= percent * len(doc_ranks)
            profile = (
                _build_profile(shingles[start:stop].view(np.int64), doc_ranks, percent)
                if is_matchable
                else [None] * 5
            )
            rows.append((*key, stop - start, *profile))
        yield rows


def _build_profile(shingles: np.ndarray, ranks: np.ndarray, percent: int) -> tuple:
    size = len(shingles)
    prefix = np.argsort(ranks, kind="stable")[: (100 - percent) * size // 100 + 1]
    run_starts, _ = arrays.find_runs(ranks[prefix])
    max_match_sizes = (
        (100 + percent) * (size - run_starts) - percent * size
    ) // percent
    tokens = [
        (token, max_size)
        for token, max_size in zip(
            ranks[prefix[run_starts]].tolist(), max_match_sizes.tolist()
        )
        if token
    ]
    digest, group = (
        sha256(part).digest()[:16]
        for part in (shingles, np.append(shingles[prefix], size))
    )
    shared_shingles = shingles[ranks > 0]
    return (
        digest,
        group,
        tokens,
        shared_shingles,
        _sketch(shared_shingles, size, percent),
    )


def _sketch(
    shared_shingles: np.ndarray, size: int, percent: int
) -> tuple[int, np.ndarray]:
    """Return a set's slack and an XOR bitmap in which each shared shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric difference of
    their shared shingles. For a match, that size times `100 + percent` must not exceed the sum of the slacks.
    """
    flips = np.bincount(
        shared_shingles % (64 * _SKETCH_WORDS), minlength=64 * _SKETCH_WORDS
    )
    return (100 + percent) * len(shared_shingles) - 2 * percent * size, np.packbits(
        flips & 1
    ).view(np.int64)
