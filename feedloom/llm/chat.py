"""Flatten conversations of typed content parts into training text, using only built-in Spark functions.

A message is a list of parts: text, image, audio or document. A visitor renders each part as a text
segment. Attachments become placeholders, and their references and token counts are recorded in the same
order. A turn is formatted as

    <s>role
    content</s>

Every control string starts with `<`, and `<` and `&` are escaped inside roles and texts. So no message
can end a turn or inject a placeholder, and the original text can always be recovered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.corpus import broadcast_if_small, text_or_empty
from feedloom.workspace import materialize

# Schema of a content part. Fields that do not apply to its type are null or absent.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "bigint",
    "height": "bigint",
    "seconds": "double",
    "pages": "bigint",
}
TURN_START, TURN_END = "<s>", "</s>"

# Escapes are applied in this order. Roles also escape newlines, as they must stay on one line.
_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))
# Sizes above this limit, such as infinity, are treated as invalid.
_MAX_MEDIA_SIZE = 10**9


@dataclass(frozen=True)
class PartVisitor:
    """Converts a part into a struct of `kind`, rendered text (`piece`), `uri` and expanded token count (`tokens`).

    There is one method per part type; a subclass can override one or extend `TYPES`. Null and untyped
    parts are treated as text, and unknown types as generic attachments. An attachment whose size is
    null or not positive falls back to `unsized_tokens`.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    unsized_tokens: int = 256

    TYPES = ("text", "image", "audio", "document")

    def visit(self, part: Column) -> Column:
        kind = F.coalesce(part["type"], F.lit("text"))
        branches = [
            F.when(kind == name, getattr(self, f"visit_{name}")(part))
            for name in self.TYPES
        ]
        return F.coalesce(*branches, self.attachment("attachment", part, F.lit(None)))

    def visit_text(self, part: Column) -> Column:
        return _make_part_struct(
            "text", escape(F.coalesce(part["text"], F.lit(""))), F.lit(None), F.lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            F.ceil(_size(part[dim]) / self.patch_pixels) for dim in ("width", "height")
        )
        return self.attachment("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            "audio", part, F.ceil(_size(part["seconds"]) * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            "document", part, _size(part["pages"]) * self.tokens_per_page
        )

    def attachment(self, kind: str, part: Column, tokens: Column) -> Column:
        return _make_part_struct(
            kind,
            F.lit(f"<{kind}>"),
            part["uri"],
            F.coalesce(tokens, F.lit(self.unsized_tokens)),
        )


def escape(
    text: Column, escapes: tuple[tuple[str, str], ...] = _TEXT_ESCAPES
) -> Column:
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ROLE_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def as_text_parts(messages: DataFrame) -> DataFrame:
    """Convert each message's plain `text` into a `parts` array with a single text part."""
    part = F.struct(F.lit("text").alias("type"), text_or_empty().alias("text"))
    return messages.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_sample: int = 256,
) -> DataFrame:
    """Build training samples from rows of `conv_id`, `turn`, `role` and `parts`.

    A conversation yields one sample per range of `turns_per_sample` turn numbers it uses, so a very long one
    is spread over many tasks. Each sample has `conv_id`, `sample`, the conversation's `n_samples`, `n_turns`,
    `text`, `loss_spans` (the text parts of `trained_role`), `attachments` in placeholder order, and
    `attachment_tokens`. Positions are zero-based code point offsets into `text`.

    Null roles, texts and part lists are treated as empty. Null turn numbers sort last. Rows with duplicate turn
    numbers are all kept, ordered by role and content. Null ids form one conversation. Other columns are ignored.
    """
    sample = (
        F.floor(F.col("turn").cast("decimal(20, 0)") / turns_per_sample)
        .cast("bigint")
        .alias("sample")
    )
    df = messages.select(
        "conv_id",
        sample,
        "turn",
        text_or_empty("role").alias("role"),
        _normalise_parts(messages),
    )
    keys = ["conv_id", "sample", "n_samples"]
    turn_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("turn"), "role", "parts"
    )
    turns = _with_sample_count(df).withColumn(
        "number", F.row_number().over(turn_window)
    )

    header = F.concat(
        F.lit(TURN_START), escape(F.col("role"), _ROLE_ESCAPES), F.lit("\n")
    )
    content = F.coalesce(
        F.transform("parts", lambda part: visitor.visit(part)), F.array()
    )
    flattened = F.concat(
        F.array(_marker(header)), content, F.array(_marker(F.lit(TURN_END)))
    )
    segments = turns.select(
        *keys, "turn", "number", "role", F.posexplode(flattened).alias("place", "flat")
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy("number", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("flat.piece")
    spans = segments.select(
        "*",
        "flat.*",
        length.alias("length"),
        (F.sum(length).over(window) - length).alias("start"),
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(condition & (F.col("length") > 0), F.struct("start", *fields))
            )
        )

    return spans.groupBy(*keys).agg(
        F.max("number").cast("bigint").alias("n_turns"),
        F.array_join(collect_sorted(F.lit(True), "piece")["piece"], "").alias("text"),
        collect_sorted(
            (F.col("kind") == "text") & (F.col("role") == trained_role), "length"
        ).alias("loss_spans"),
        collect_sorted(
            ~F.col("kind").isin("text", "marker"), "turn", "kind", "uri", "tokens"
        ).alias("attachments"),
        F.sum("tokens").alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns, each with its `role` and unescaped `text`."""

    def parse_turn(turn: Column) -> Column:
        role, content = (F.get(F.split(turn, "\n", 2), index) for index in (0, 1))
        role = F.substr(role, F.lit(len(TURN_START) + 1))
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_masked_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, concatenated and unescaped."""
    segments = F.transform(
        loss_spans,
        lambda span: F.substring(text, (span["start"] + 1).cast("int"), span["length"]),
    )
    return unescape(F.array_join(segments, ""))


def _normalise_parts(messages: DataFrame) -> Column:
    """Conform `parts` to the `PART_FIELDS` schema, filling missing fields with null and dropping unknown ones."""
    input_fields = messages.schema["parts"].dataType.elementType.names

    def normalise_part(part: Column) -> Column:
        values = {
            name: part[name] if name in input_fields else F.lit(None)
            for name in PART_FIELDS
        }
        return F.struct(
            *(
                values[name].cast(dtype).alias(name)
                for name, dtype in PART_FIELDS.items()
            )
        )

    return F.transform("parts", normalise_part).alias("parts")


def _with_sample_count(df: DataFrame) -> DataFrame:
    """Add `n_samples`. Counting reads no text, and only the counts of multi-sample conversations are joined."""
    counts = (
        df.select("conv_id", "sample")
        .distinct()
        .groupBy(F.col("conv_id").alias("long_id"))
        .count()
    )
    multi_sample_counts = broadcast_if_small(
        materialize(counts.filter("count > 1"), "long_conversations")
    )
    joined = df.join(
        multi_sample_counts, F.col("conv_id").eqNullSafe(F.col("long_id")), "left"
    )
    return joined.select(*df.columns, F.coalesce("count", F.lit(1)).alias("n_samples"))


def _make_part_struct(kind: str, text: Column, uri: Column, tokens: Column) -> Column:
    fields = {
        "kind": F.lit(kind),
        "piece": text,
        "uri": uri.cast("string"),
        "tokens": tokens.cast("bigint"),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _marker(text: Column) -> Column:
    return _make_part_struct("marker", text, F.lit(None), F.lit(0))


def _size(value: Column) -> Column:
    return F.when((value > 0) & (value <= _MAX_MEDIA_SIZE), value)
