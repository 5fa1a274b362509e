"""Find benchmark questions in documents, even when their numbers, names and units have been changed.

Both sides are normalised to templates: lowercase tokens without punctuation, with a typed placeholder
(slot) for each number, name and unit. Every sliding window of a document's template is hash-joined to the
benchmark's windows. The slots of each match are then checked for consistency: a re-parameterised question
maps each value to the same replacement throughout, whereas text that merely shares its template does not.
Items shorter than one window have too little structure for template matching and use exact phrase matching.

Only built-in Spark functions are used. As long as the benchmark is small enough to broadcast,
documents are only scanned, and only the matching windows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    text_or_empty,
    total_bytes,
    exclude_rows,
)

# Words treated as units when they follow a number.
UNITS = """
    mm cm m km inch inches ft foot feet yard yards mile miles meter meters metre metres kilometer kilometers
    kilometre kilometres mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons ms s second seconds min minute minutes h hour hours
    day days week weeks month months year years mph kph degree degrees percent cent cents dollar dollars euro euros
""".split()
# Maximum benchmark text size for a broadcast join. Its windows are about 100 times larger than the text.
MAX_BROADCAST_BYTES = 2**20

# A number with its separators, a name of up to four capitalised words, or any other word.
_CAPITALISED = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_TOKEN = rf"{_CAPITALISED}(?: {_CAPITALISED}){{0,3}}|[\p{{L}}\p{{M}}]++|[0-9]++(?:[.,][0-9]++){{0,8}}"
# Eight or more consecutive capitalised words on one line.
_IN_WORD = r"[\p{L}\p{M}'’]"
_TITLE_WORD = rf"\p{{Lu}}(?<!{_IN_WORD}.){_IN_WORD}*+"
_TITLE_CASE = rf"{_TITLE_WORD}(?:[^\p{{L}}\n]++\p{{Lu}}{_IN_WORD}*+){{7,}}+"
# A number or a word in any case. In scripts without spaces, each character counts as a word.
_UNSPACED = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
_WORD = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]++|[\p{{L}}\p{{M}}]|\p{{N}}++(?:[.,]\p{{N}}++){{0,8}}"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row for each occurrence of a `benchmark` item (`item_id`, `text`) in a document.

    Each row has the document's row key, `item_id`, the token `position` in the document, `matched_tokens`,
    `item_tokens` and `changed_slots`. Consistent windows must cover `min_tokens` of the item, or all of
    a shorter item. Items shorter than one `window` must match exactly, ignoring case and punctuation,
    and their rows count words instead of tokens. Texts without words never match.
    Names are not detected in long title-case spans, so a title-case copy must keep the original names.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    # Names cannot be detected in all-lowercase or all-uppercase copies, so add a lowercase variant of each item.
    variants = items.select(
        "item_id", F.explode(F.array("text", F.lower("text"))).alias("text")
    ).distinct()
    item_windows = _build_windows(
        variants.withColumn("reading", F.xxhash64("text")), window
    ).withColumnsRenamed(
        {
            "position": "item_position",
            "values": "item_values",
            "shape": "item_shape",
            "tokens": "item_tokens",
        }
    )
    join_hint = (
        "broadcast" if total_bytes(items) <= max_broadcast_bytes else "shuffle_hash"
    )
    texts = select_keyed_texts(docs).drop("doc_id")

    # A window that is mostly placeholders, such as a table row, only counts if it matches exactly.
    is_distinctive = 2 * F.size(F.filter("item_shape", _is_slot)) <= window
    is_match = (F.col("shape") == F.col("item_shape")) & (
        is_distinctive | ~F.exists(_slot_bindings(), _is_changed)
    )
    matches = (
        _build_windows(texts, window)
        .join(item_windows.hint(join_hint), "hash")
        # A filter would be pushed into the join, copying the tokens of every window instead of only the matches.
        .withColumn("bindings", F.explode(F.when(is_match, F.array(_slot_bindings()))))
        .select(
            *ROW_KEY_COLUMNS,
            "item_id",
            "reading",
            "item_tokens",
            "position",
            "item_position",
            "bindings",
        )
        .distinct()
    )
    candidates = _count_consistent_tokens(_group_occurrences(matches, window), window)
    leaks = candidates.filter(
        F.col("matched_tokens") >= F.least(F.lit(min_tokens), "item_tokens")
    )

    short_items = (
        items.filter(F.size(_tokenize()) < window)
        .select("item_id", _words().alias("phrase"))
        .distinct()
    )
    lengths = sorted(
        length
        for (length,) in short_items.select(F.size("phrase")).distinct().collect()
        if length
    )
    return (
        leaks.unionByName(
            _find_exact_matches(texts, short_items.hint(join_hint), lengths)
        )
        if lengths
        else leaks
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and best-match details for every row of `docs`.

    `matched_tokens` and `reparameterised` describe the best match; ties go to the match with fewer changed
    slots. Rows with null or duplicate ids are evaluated on their own text. Other columns are ignored, and
    an empty benchmark flags nothing. `options` are passed to `find_leaks`.
    """
    leaks = find_leaks(docs, benchmark, **options)
    best = F.max(
        F.struct("matched_tokens", (-F.col("changed_slots")).alias("unchanged"))
    ).alias("best")
    summary = leaks.groupBy(*ROW_KEY_COLUMNS).agg(
        F.size(F.collect_set(F.struct("item_id"))).alias("n_items"), best
    )
    return (select_keyed_texts(docs).join(summary, ROW_KEY_COLUMNS, "left")).select(
        "doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("best.matched_tokens", F.lit(0))
        .cast("bigint")
        .alias("matched_tokens"),
        F.coalesce(F.col("best.unchanged") < 0, F.lit(False)).alias("reparameterised"),
    )


def filter_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows that `flag_contaminated` does not flag, preserving all columns."""
    return exclude_rows(docs, find_leaks(docs, benchmark, **options))


def to_template(tokens: Column) -> Column:
    """Replace numbers, units and names with placeholders and lowercase the rest. Any capitalised word may be a name."""

    def is_number(token: Column) -> Column:
        return token < "A"

    def normalise_token(token: Column, index: Column) -> Column:
        lowercased = F.lower(token)
        return (
            F.when(is_number(token), "<number>")
            .when(
                is_number(F.get(tokens, index - 1)) & lowercased.isin(UNITS), "<unit>"
            )
            .when(token.between("a", "{"), lowercased)
            .when(token.rlike(r"^\p{Lu}\p{Ll}"), "<name>")
            .otherwise(lowercased)
        )

    return F.transform(tokens, normalise_token)


def _lowercase_title_case(text: Column) -> Column:
    """Lowercase the title-case spans in `text`, which would otherwise be tokenised as a sequence of names."""
    plain_spans = F.split(text, _TITLE_CASE)
    title_spans = F.regexp_extract_all(text, F.lit(_TITLE_CASE), 0)
    segments = F.zip_with(
        plain_spans,
        title_spans,
        lambda plain, title: F.concat_ws("", plain, F.lower(title)),
    )
    return F.when(text.rlike(_TITLE_CASE), F.array_join(segments, "")).otherwise(text)


def _tokenize() -> Column:
    return F.regexp_extract_all(_lowercase_title_case(F.col("text")), F.lit(_TOKEN), 0)


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)


def _find_exact_matches(
    texts: DataFrame, items: DataFrame, phrase_lengths: list[int]
) -> DataFrame:
    """Return leaks where an item's `phrase` exactly matches a word n-gram of a text, for n in `phrase_lengths`."""
    position = F.col("position")
    length = F.col("length")
    word_count = F.size("words")
    return (
        texts.select(*ROW_KEY_COLUMNS, _words().alias("words"))
        .withColumn("length", F.explode(F.lit(phrase_lengths)))
        .withColumn(
            "position",
            F.explode(
                F.when(word_count >= length, F.sequence(F.lit(0), word_count - length))
            ),
        )
        .select(
            *ROW_KEY_COLUMNS,
            "position",
            "length",
            F.slice("words", position + 1, length).alias("phrase"),
        )
        .join(items, "phrase")
        .select(
            *ROW_KEY_COLUMNS,
            "item_id",
            "position",
            length.alias("matched_tokens"),
            length.alias("item_tokens"),
        )
        .withColumn("changed_slots", F.lit(0))
        .distinct()
    )


def _build_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each sliding window's `position`, `values`, template (`shape`), `hash` and text length in `tokens`."""
    passthrough_columns = texts.drop("text").columns
    tokenised = texts.select(*passthrough_columns, _tokenize().alias("values"))
    templated = tokenised.withColumns(
        {"shape": to_template(F.col("values")), "tokens": F.size("values")}
    )
    positions = F.when(
        F.col("tokens") >= window, F.sequence(F.lit(0), F.col("tokens") - window)
    )
    position = F.col("position")
    return templated.withColumn("position", F.explode(positions)).select(
        *passthrough_columns,
        "tokens",
        "position",
        F.xxhash64(
            *(F.get("shape", position + offset) for offset in range(window))
        ).alias("hash"),
        *(
            F.slice(name, position + 1, window).alias(name)
            for name in ("values", "shape")
        ),
    )


def _slot_bindings() -> Column:
    """Return the item value (`old`) and document value (`new`) for each slot in a matching window."""
    slots = F.filter(
        F.arrays_zip("shape", "item_values", "values"),
        lambda token: _is_slot(token["shape"]),
    )
    return F.transform(
        slots,
        lambda slot: F.struct(
            F.lower(slot["item_values"]).alias("old"),
            F.lower(slot["values"]).alias("new"),
        ),
    )


def _group_occurrences(matches: DataFrame, window: int) -> DataFrame:
    """Group matching windows into occurrences by offset. Small gaps indicate edits; large gaps, a new occurrence."""
    group_keys = [*ROW_KEY_COLUMNS, "item_id", "reading", "item_tokens"]
    offset = F.col("position") - F.col("item_position")
    window_spec = Window.partitionBy(*group_keys).orderBy("shift")
    return (
        matches.withColumn("shift", offset)
        .withColumn(
            "is_new", F.col("shift") - F.lag("shift").over(window_spec) >= window
        )
        .withColumn("copy", F.count_if("is_new").over(window_spec))
        .groupBy(*group_keys, "copy")
        .agg(
            F.min("position").alias("position"),
            F.collect_list(F.struct("item_position", "bindings")).alias("hits"),
        )
    )


def _count_consistent_tokens(occurrences: DataFrame, window: int) -> DataFrame:
    """Count the item tokens covered by windows whose changed values map one-to-one across the whole occurrence."""

    def is_inconsistent(slot: Column) -> Column:
        has_conflict = F.exists(
            "slots",
            lambda other: (other["old"] == slot["old"])
            != (other["new"] == slot["new"]),
        )
        return _is_changed(slot) & has_conflict

    consistent_matches = F.filter(
        "hits", lambda match: ~F.arrays_overlap(match["bindings"], "broken")
    )
    token_ranges = F.transform(
        consistent_matches["item_position"],
        lambda start: F.sequence(start, start + window - 1),
    )
    return (
        occurrences.withColumn("slots", F.array_distinct(F.flatten("hits.bindings")))
        .withColumn("broken", F.filter("slots", is_inconsistent))
        .select(
            *ROW_KEY_COLUMNS,
            "item_id",
            "position",
            F.size(F.array_distinct(F.flatten(token_ranges))).alias("matched_tokens"),
            "item_tokens",
            F.size(F.filter("slots", _is_changed)).alias("changed_slots"),
        )
    )


def _is_slot(shape: Column) -> Column:
    return shape.startswith("<")


def _is_changed(slot: Column) -> Column:
    return slot["old"] != slot["new"]
