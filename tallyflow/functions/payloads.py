"""Strict, Spark-native JSON parsing. Malformed payloads never fail a job or parse partially."""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tallyflow.schemas import STRING, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
    "maxStringLen": str(2**31 - 1),
}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_TEXT_MAP = MapType(STRING, STRING)
_SENTINEL = secrets.token_hex(8)


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines a projected expression into every filter on it, but not a generator's output.
    """
    return df.select("*", F.explode_outer(F.array(expr)).alias(name))


def decode_utf8(column: str) -> Column:
    """Decode the binary `column` as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(F.col(column).cast("string"))


def might_contain(text: Column, values: Sequence[str]) -> Column:
    """Cheaply prefilter JSON `text` for any of the string `values`, with no false negatives.

    Apart from Unicode escapes, a string's trailing word characters have only one JSON encoding.
    """
    condition = text.contains("\\u")
    for value in values:
        condition |= text.contains(re.search(r"\w*\Z", value).group() + '"')
    return condition


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse `text` into a `schema` struct; null unless it is exactly one complete JSON object.

    String fields accept any value, keeping non-strings as JSON text. Numeric fields and numeric
    maps are null on a type mismatch. Nearly all payloads match the schema and are parsed once;
    only the rest fall back to per-field parsing.
    """
    string_schema = struct_of(**dict.fromkeys(schema.names, STRING))
    tagged_schema = struct_of(**{f"s{name}": STRING for name in schema.names})
    parsed_pair = F.array(
        _whole(text, string_schema),
        _whole(_tag_strings(text), tagged_schema).cast(string_schema),
    )

    def parse_fields(pair: Column) -> Column:
        untagged, tagged = pair[0], pair[1]

        def parse_field(field: StructField) -> Column:
            if field.dataType == STRING:
                return untagged[field.name]
            value = _cast_json_value(untagged[field.name], field.dataType)
            return F.when(~tagged[field.name].startswith("s"), value)

        return F.when(
            untagged.isNotNull(), F.struct(*map(parse_field, schema)).cast(schema)
        )

    return F.coalesce(_whole(text, schema), _bind_once(parsed_pair, parse_fields))


def parse_json_fields(text: Column) -> Column:
    """Parse the top-level fields of `text` into a (key, value) array; null unless it is an object.

    Strings are unescaped and other values remain JSON text. Duplicate keys keep their last value.
    """

    def deduplicate_keys(fields: Column) -> Column:
        keys = F.map_keys(fields)
        entries = F.map_entries(fields)
        count = F.size(fields)
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(F.slice(keys, i + 2, count), entry.key),
        )
        return F.when(F.size(F.array_distinct(keys)) < count, deduplicated).otherwise(
            entries
        )

    return _bind_once(_whole(text, _TEXT_MAP), deduplicate_keys)


def explode_field_types(df: DataFrame, text: Column) -> DataFrame:
    """Explode JSON `text` into one row per top-level field, with `field_name` and `json_type`."""
    first_char = F.substring("_value", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    fields = F.inline(parse_json_fields(_tag_strings(text))).alias("_name", "_value")
    return df.select("*", fields).select(
        *df.columns,
        F.substr("_name", F.lit(2)).alias("field_name"),
        json_type.alias("json_type"),
    )


def _whole(text: Column, schema: StructType | MapType) -> Column:
    """Parse `text` strictly; return null unless it is a single JSON object matching `schema`.

    `from_json` stops after the first value and ignores trailing content, so the text is wrapped in
    an envelope as the middle element of a three-element array. The outer elements hold a secret
    sentinel in a string field, which prevents a payload from closing or reopening the envelope.
    """
    fields = (
        schema.fields
        if isinstance(schema, StructType)
        else [StructField("seal", STRING)]
    )
    key = min((field.name for field in fields if field.dataType == STRING), key=len)
    sentinel_json = f'{{"{key}":"{_SENTINEL}"}}'
    envelope_json = F.concat(
        F.lit(f'{{"framed_values":[{sentinel_json},'),
        text,
        F.lit(f",{sentinel_json}]}}"),
    )
    envelope_schema = struct_of(framed_values=ArrayType(schema), misfit=STRING)

    def unwrap(envelope: Column) -> Column:
        values = envelope["framed_values"]
        has_sentinels = (F.get(values, 0)[key] == _SENTINEL) & (
            F.get(values, 2)[key] == _SENTINEL
        )
        return F.when(envelope["misfit"].isNull() & has_sentinels, values[1])

    return _bind_once(
        F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def _tag_strings(text: Column) -> Column:
    """Prefix each JSON key and string with 's', so a value's first character gives its type."""
    return F.regexp_replace(text, _STRING_TOKEN, '"s$1"')


def _cast_json_value(json_text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, MapType):
        entries = F.from_json(json_text, _TEXT_MAP)
        return F.transform_values(
            entries, lambda _, value: value.try_cast(data_type.valueType)
        )
    return json_text.try_cast(data_type)


def _bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]
