"""Extract typed values from JSON text with no guaranteed schema.

A value of the wrong JSON type reads as null: `"5"` is not a number and `5` is not a string.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Disables the non-standard extensions that Spark's JSON reader accepts by default.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for JSON that needs no decoding: integers, literals and strings without escapes.
PLAIN_TEXT = r'[^"\\\x00-\x1f]*+'
PLAIN_INTEGER = r"(?:0|-?[1-9]\d*+)"
PLAIN_SCALAR = rf'(?:"{PLAIN_TEXT}"|{PLAIN_INTEGER}|null|true|false)'

# Maps the first three letters of the SQL type that Spark reports for a variant to its JSON type.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once across all references and branches."""
    return F.get(F.transform(F.array(value), func), 0)


def parse_document(text: Column) -> Column:
    """Parse `text` for `value_at`. Return null unless it is exactly one complete JSON value."""
    wrapped, sentinel = _wrap_with_sentinel(text)

    def validate(parsed: Column) -> Column:
        is_single = F.try_variant_get(parsed, "$.content[1]", "variant").isNull()
        return F.when(
            is_single & (F.try_variant_get(parsed, "$.seal", "bigint") == sentinel),
            parsed,
        )

    return let(F.try_parse_json(wrapped), validate)


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`; null unless it is one complete, fully conforming JSON value."""
    wrapped, sentinel = _wrap_with_sentinel(text)
    schema = f"content array<{data_type}>, seal bigint, misfit string"
    options = STANDARD_JSON | {"columnNameOfCorruptRecord": "misfit"}

    def validate(parsed: Column) -> Column:
        is_complete = (F.size(parsed["content"]) == 1) & (parsed["seal"] == sentinel)
        return F.when(
            is_complete & parsed["misfit"].isNull(), F.get(parsed["content"], 0)
        )

    return let(F.from_json(wrapped, schema, options), validate)


def value_at(parsed: Column, path: str = "", as_type: str = "variant") -> Column:
    """Extract `path` (e.g. `.tickets`) from `parse_document` output; null if not an `as_type`."""
    return F.try_variant_get(parsed, f"$.content[0]{path}", as_type)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    type_map = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    return F.try_element_at(type_map, F.substring(F.schema_of_variant(value), 1, 3))


def as_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a 64-bit JSON integer; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_json_text(value: Column) -> Column:
    """Serialize a variant as compact JSON, mapping JSON null to SQL null."""
    return F.when(~F.is_variant_null(value), F.to_json(value))


def number_member(text: Column, name: str) -> Column:
    """Extract the numeric member `name` from the JSON object in `text` as a double."""
    regex_value = _extract_member_by_regex(text, name, f"({PLAIN_INTEGER}|null)")
    member = F.coalesce(
        regex_value, F.to_json(value_at(parse_document(text), f".{name}"))
    )
    # Handle JSON null first: it is common, and each failed cast throws an exception internally.
    return let(member, lambda value: F.when(value != "null", value)).try_cast("double")


def string_member(text: Column, name: str) -> Column:
    """Extract the string member `name` from the JSON object in `text`."""
    regex_value = _extract_member_by_regex(text, name, f'"({PLAIN_TEXT})"')
    return F.coalesce(
        regex_value, let(value_at(parse_document(text), f".{name}"), as_string)
    )


def _extract_member_by_regex(text: Column, name: str, value_pattern: str) -> Column:
    """Extract a member from a small, flat, compact object without invoking a JSON parser.

    Nearly all ratings and durations have this shape, and a regex match is several times cheaper
    than parsing. Any other input returns null so that the caller can fall back to the parser.
    """
    key = f'"{re.escape(name)}":'
    other = rf'(?!{key})"\w++":{PLAIN_SCALAR}'
    object_pattern = (
        rf"\A\{{(?:{other},){{0,4}}+{key}{value_pattern}(?:,{other}){{0,4}}+\}}\z"
    )
    return F.get(F.regexp_extract_all(text, F.lit(object_pattern), 1), 0)


def _wrap_with_sentinel(text: Column) -> tuple[Column, Column]:
    """Wrap `text` as `{"content":[text],"seal":sentinel}`; return that JSON and the sentinel.

    Spark's parsers stop after one value and ignore the rest, so they accept trailing garbage and
    concatenated responses. The sentinel, a checksum of `text`, is only reached by parsing it all.
    """
    sentinel = F.xxhash64(text)
    return (
        F.concat(F.lit('{"content":['), text, F.lit('],"seal":'), sentinel, F.lit("}")),
        sentinel,
    )
