"""Score documents by their probability under a unigram model of subword pieces.

A text has many possible segmentations into vocabulary pieces. These form a lattice, and the forward
algorithm sums over all its paths in log space, giving the marginal rather than the Viterbi probability.
No piece spans two words, so a document's lattice is a chain of word lattices, and each distinct word in
the corpus is scored once.

The pieces and their scores come from a pretrained SentencePiece model. The scores are then adapted to
the training documents by expectation maximisation (EM); the vocabulary stays fixed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm import arrays
from feedloom.llm.corpus import SaveFn, stored_steps, text_or_empty
from feedloom.workspace import materialize

# Additive smoothing constant for the word-count baseline.
SMOOTHING = 0.1
# Weight of the pretrained scores, as an equivalent number of pieces of training text.
PRIOR_STRENGTH = 1000.0
# Limits on the number and byte length of words whose scores are broadcast. All other words use a join.
MAX_COMMON_WORDS = 2**21
MAX_COMMON_BYTES = 32

_SUM_COLUMNS = ("n_known", "base_score", "score", "vocabulary_score")
_SLICE_BYTES = 2**23
_LATTICE_BYTES = 2**17


class PieceTrie(NamedTuple):
    """A vocabulary stored as a trie. Edge `i` of `steps`, encoded as `node * 256 + byte`, leads to node `i + 1`.

    `weights` holds the natural log probability of the piece that ends at each edge, or -inf if there is none.
    """

    steps: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, masses: dict[bytes, float]) -> PieceTrie:
        """Build a trie from unnormalised piece probabilities, adding missing single bytes at the lowest one."""
        masses = (
            dict.fromkeys(
                (bytes([byte]) for byte in range(256)),
                min(masses.values(), default=1.0),
            )
            | masses
        )
        prefixes = {piece[:size] for piece in masses for size in range(len(piece) + 1)}
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(
                sorted(prefixes, key=lambda p: (len(p), p))
            )
        }
        transitions = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in node_ids if prefix]
        )
        return cls(
            transitions,
            _log_normalise(
                np.array([masses.get(prefix, 0.0) for prefix in node_ids if prefix])
            ),
        )


def load_pieces(path: str) -> PieceTrie:
    """Load the pieces of a SentencePiece model, lowercasing ASCII letters to match the scored texts.

    A unigram model's scores are log probabilities. A BPE model's scores are negated integer ranks, which
    are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        i: model.get_score(i)
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    }
    scores_are_ranks = all(score.is_integer() for score in scores.values())
    masses: Counter[bytes] = Counter()
    for rank, piece_id in enumerate(sorted(scores, key=scores.get, reverse=True), 1):
        piece_bytes = (
            model.id_to_piece(piece_id)
            .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            .encode()
            .lower()
        )
        masses[piece_bytes] += (
            1 / rank if scores_are_ranks else np.exp(scores[piece_id])
        )
    return PieceTrie.of(dict(masses))


def score_documents(
    docs: DataFrame,
    pieces: PieceTrie,
    held_out: Column,
    passes: int = 2,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Score every row of `docs` after running `passes` EM iterations on the rows that are not `held_out`.

    A text's tokens are its ASCII-lowercased words followed by an end-of-text token. The result has
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and three log10
    probabilities: `base_score` from smoothed word counts, `score` from the adapted lattice, and
    `vocabulary_score` from the lattice with only the pretrained scores.

    A null text is treated as empty and has only the end-of-text token. Duplicate rows are each counted
    and scored, regardless of their ids. A null `held_out` is treated as true. Without training data,
    `score` equals `vocabulary_score`. Other columns are ignored.
    """
    spark = docs.sparkSession
    is_held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), is_held_out, text_or_empty().alias("text")
    )
    with stored_steps(spark) as save:
        partial_counts = texts.mapInArrow(
            _count_tokens, "word binary, seen bigint, trained bigint"
        )
        counts = save(
            partial_counts.groupBy("word").agg(
                F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
            )
        )
        totals = counts.agg(
            F.sum("seen"), F.sum("trained"), F.count_if(F.col("trained") > 0)
        ).first()
        total_tokens, train_tokens, vocab_size = (total or 0 for total in totals)

        models = spark.sparkContext.broadcast(
            (pieces.steps, _fit_weights(pieces, counts, passes), pieces.weights)
        )
        schema = "word binary, seen bigint, trained bigint, score double, vocabulary_score double"
        base_score = F.log10(
            (F.col("trained") + SMOOTHING)
            / (train_tokens + SMOOTHING * (vocab_size + 1))
        )
        scored = counts.mapInArrow(partial(_score_words, models), schema)
        word_scores = save(
            scored.withColumns(
                {"n_known": F.signum("trained"), "base_score": base_score}
            )
        )

        doc_scores = _sum_per_document(
            texts, word_scores, total_tokens / common_words, save
        )
        count_columns = [
            "n_tokens",
            F.col("n_known").cast("bigint"),
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        ]
        return materialize(
            doc_scores.select("doc_id", "held_out", *count_columns, *_SUM_COLUMNS[1:]),
            "scores",
        )


class Lattice:
    """Segmentation lattices for a batch of tokens, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, transitions: np.ndarray, tokens: pa.Array):
        # Prefix each word with a space, and encode the empty end-of-text token as a newline.
        prefixed = pc.binary_join_element_wise(b"", tokens.cast(pa.binary()), b" ")
        data, offsets = arrays.to_flat_bytes(
            pc.if_else(pc.equal(prefixed, b" "), b"\n", prefixed)
        )
        token_ids, bytes_before = arrays.spread(np.diff(offsets))
        bytes_remaining = offsets[1:][token_ids] - np.arange(len(data))

        edges = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            size = len(edges) + 1
            lookup_keys = nodes * 256 + data[starts + size - 1]
            transition_ids = np.minimum(
                np.searchsorted(transitions, lookup_keys), len(transitions) - 1
            )
            is_match = transitions[transition_ids] == lookup_keys
            starts = starts[is_match]
            transition_ids = transition_ids[is_match]
            edges.append((starts, np.full(len(starts), size), transition_ids))
            can_extend = bytes_remaining[starts] > size
            starts = starts[can_extend]
            nodes = transition_ids[can_extend] + 1
        starts, size, self.piece = map(np.concatenate, zip(*edges))

        self.token = token_ids[starts]
        self.tail = starts + self.token
        self.head = self.tail + size
        self.from_start = bytes_before[starts] + size
        self.from_end = bytes_remaining[starts]
        self.first, self.last = (
            bound + np.arange(len(tokens)) for bound in (offsets[:-1], offsets[1:])
        )

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(weights, self.first, self.tail, self.head, self.from_start)[
            self.last
        ]

    def expected_counts(
        self, weights: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighting each path by its posterior probability."""
        forward = self._sweep(
            weights, self.first, self.tail, self.head, self.from_start
        )
        backward = self._sweep(weights, self.last, self.head, self.tail, self.from_end)
        posteriors = np.exp(
            forward[self.tail]
            + weights[self.piece]
            + backward[self.head]
            - forward[self.last][self.token]
        )
        return np.bincount(
            self.piece, posteriors * occurrences[self.token], len(weights)
        )

    def _sweep(
        self,
        weights: np.ndarray,
        origins: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        distance: np.ndarray,
    ) -> np.ndarray:
        """Compute the log probability of reaching each node, batching nodes by `distance` from their origin."""
        edge_weights = weights[self.piece]
        valid_edges = np.flatnonzero(edge_weights > -np.inf)
        order = valid_edges[arrays.stable_argsort(distance[valid_edges])]
        source = source[order]
        target = target[order]
        edge_weights = edge_weights[order]
        log_probs = np.full(self.last[-1] + 1, -np.inf)
        scaled_sums = np.zeros(self.last[-1] + 1)
        log_probs[origins] = 0.0
        for start, stop in pairwise(
            [*arrays.find_runs(distance[order])[0].tolist(), len(order)]
        ):
            nodes = target[start:stop]
            incoming = log_probs[source[start:stop]] + edge_weights[start:stop]
            np.maximum.at(log_probs, nodes, incoming)
            max_incoming = log_probs[nodes]
            np.add.at(scaled_sums, nodes, np.exp(incoming - max_incoming))
            log_probs[nodes] = max_incoming + np.log(scaled_sums[nodes])
        return log_probs


def _fit_weights(pieces: PieceTrie, counts: DataFrame, passes: int) -> np.ndarray:
    """Fit the piece weights to the training words with EM. Each pass collects one sum per piece to the driver."""
    weights = pieces.weights
    for _ in range(passes):
        model = counts.sparkSession.sparkContext.broadcast((pieces.steps, weights))
        partial_counts = counts.filter("trained > 0").mapInArrow(
            partial(_compute_expected_counts, model), "piece bigint, uses double"
        )
        piece_ids, expected_counts = (
            column.to_numpy()
            for column in partial_counts.groupBy("piece").sum("uses").toArrow()
        )
        masses = PRIOR_STRENGTH * np.exp(pieces.weights)
        masses[piece_ids] += expected_counts
        weights = _log_normalise(masses)
    return weights


def _sum_per_document(
    texts: DataFrame, word_scores: DataFrame, min_common_count: float, save: SaveFn
) -> DataFrame:
    """Sum word scores per document, using a broadcast for common words and a join for the rest.

    At most n words can each account for 1/n or more of all tokens. This bounds the broadcast size and
    keeps hot keys out of the join, which handles the rarer words.
    """
    is_common = (F.col("seen") >= min_common_count) & (
        F.length("word") <= MAX_COMMON_BYTES
    )
    common = texts.sparkSession.sparkContext.broadcast(
        word_scores.filter(is_common).select("word", *_SUM_COLUMNS).toArrow()
    )
    sum_fields = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    schema = f"doc_id bigint, held_out boolean, n_tokens bigint, {sum_fields}, rare array<binary>"
    common_sums = texts.mapInArrow(partial(_sum_common_word_scores, common), schema)
    partial_sums = save(common_sums.withColumn("row", F.monotonically_increasing_id()))

    rare_scores = partial_sums.select("row", F.explode("rare").alias("word")).join(
        word_scores, "word"
    )
    rare_sums = rare_scores.groupBy("row").agg(
        F.struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).alias("rest")
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0.0))
        for name in _SUM_COLUMNS
    }
    return partial_sums.drop("rare").join(rare_sums, "row", "left").withColumns(totals)


def _log_normalise(masses: np.ndarray) -> np.ndarray:
    return np.log(
        masses / masses.sum(), out=np.full(len(masses), -np.inf), where=masses > 0
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the dictionary index of each occurrence, and the token count per text."""
    data, offsets = arrays.to_flat_bytes(pc.ascii_lower(texts))
    in_word = ~arrays.is_whitespace(data)
    starts, ends, counts = arrays.find_spans(in_word, offsets)
    sizes = np.insert(ends - starts, arrays.sizes_to_offsets(counts)[1:], 0)
    tokens = arrays.from_flat_bytes(
        data[in_word], arrays.sizes_to_offsets(sizes)
    ).dictionary_encode()
    return tokens.dictionary, tokens.indices.to_numpy().astype(np.intp), counts + 1


def _count_tokens(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, limit=_SLICE_BYTES):
        words, token_ids, counts = _tokenize(batch["text"])
        is_train = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), counts)
        total_counts, train_counts = (
            np.bincount(ids, minlength=len(words))
            for ids in (token_ids, token_ids[is_train])
        )
        yield pa.record_batch(
            {"word": words, "seen": total_counts, "trained": train_counts}
        )


def _compute_expected_counts(
    model: Broadcast, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    transitions, weights = model.value
    counts = np.zeros(len(weights))
    for batch in arrays.split_batches(batches, "word", _LATTICE_BYTES):
        counts += Lattice(transitions, batch["word"]).expected_counts(
            weights, batch["trained"].to_numpy()
        )
    yield pa.record_batch({"piece": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _score_words(
    models: Broadcast, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    transitions, adapted_weights, pretrained_weights = models.value
    for batch in arrays.split_batches(batches, "word", _LATTICE_BYTES):
        lattice = Lattice(transitions, batch["word"])
        for name, weights in (
            ("score", adapted_weights),
            ("vocabulary_score", pretrained_weights),
        ):
            batch = batch.append_column(
                name, pa.array(lattice.log_likelihoods(weights) / np.log(10))
            )
        yield batch


def _sum_common_word_scores(
    common: Broadcast, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    common_words = common.value["word"].combine_chunks().cast(pa.binary())
    scores = {
        name: np.append(common.value[name].to_numpy(), 0.0) for name in _SUM_COLUMNS
    }
    for batch in arrays.split_batches(batches, limit=_SLICE_BYTES):
        words, token_ids, counts = _tokenize(batch["text"])
        score_indices = (
            pc.index_in(words, common_words)
            .fill_null(len(common_words))
            .to_numpy()
            .astype(np.intp)[token_ids]
        )
        doc_starts, is_rare = arrays.sizes_to_offsets(counts)[
            :-1
        ], score_indices == len(common_words)
        sums = {
            name: np.add.reduceat(column[score_indices], doc_starts)
            for name, column in scores.items()
        }
        rare_words = arrays.make_list_array(
            np.add.reduceat(is_rare, doc_starts, dtype=np.int64),
            words.take(token_ids[is_rare]),
        )
        metadata = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": counts,
        }
        yield pa.record_batch(metadata | sums | {"rare": rare_words})
