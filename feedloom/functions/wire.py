"""JSON serialisation and deserialisation of message payloads."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StructField,
    StructType,
    TimestampType,
)

from feedloom.functions.times import format_timestamp

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The name is random so that a producer cannot inject the sentinel to terminate a payload early.
_END_SENTINEL = f"_end_{uuid.uuid4().hex}"


def decode_utf8(payload: Column) -> Column:
    """Decode payload bytes to a string. Return null if they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def decode_json_object(text: Column, schema: StructType) -> Column:
    """Parse `text` into a struct with the fields of `schema`. Return null unless it is exactly one JSON object.

    A type mismatch nulls only the affected field. On its own, `from_json` ignores content after the
    first object and cannot distinguish `{}` from a malformed payload, so the text is parsed as the
    first element of an array whose second element must be the end sentinel.
    """
    extended_schema = StructType(
        [*schema.fields, StructField(_END_SENTINEL, BooleanType())]
    )
    json_array = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = F.array(
        F.from_json(json_array, ArrayType(extended_schema), _STRICT_JSON_OPTIONS)
    )
    # Bind the parsed array to a lambda variable so that referencing it twice does not parse it twice.
    return F.transform(
        parsed,
        lambda elements: F.when(F.get(elements, 1)[_END_SENTINEL], F.get(elements, 0)),
    )[0]


def encode_json(value: Column) -> Column:
    """Serialise a struct as single-line JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def to_wire_record(schema: StructType) -> Column:
    """Build the message struct from a source row's columns, formatting timestamps as strings."""

    def encode_field(field: StructField) -> Column:
        value = F.col(field.name)
        return (
            format_timestamp(value).alias(field.name)
            if field.dataType == TimestampType()
            else value
        )

    return F.struct(*map(encode_field, schema))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_names = F.str_to_map(
        F.lit("VOID:null,BOOLEAN:boolean,STRING:string,ARRAY:array,OBJECT:object")
    )
    return F.coalesce(
        type_names[F.substring_index(F.schema_of_variant(value), "<", 1)],
        F.lit("number"),
    )
