"""Parse a ticket's custom fields: a JSON array of `{"id", "value"}` entries, or a single entry.

Nearly all arrays are plain: compact, with integer ids and values that need no decoding. Those use
a regex fast path, at about a fifth of the cost. All other input falls back to the JSON parser.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.functions import json_text
from ticketloom.functions.json_text import PLAIN_INTEGER, PLAIN_SCALAR, PLAIN_TEXT, let

_VALUE = rf"{PLAIN_SCALAR}|\[(?:{PLAIN_SCALAR}(?:,{PLAIN_SCALAR}){{0,32}}+)?\]"
_ENTRY = rf'\{{"id":({PLAIN_INTEGER}),"value":({_VALUE})\}}'
_PLAIN_LIST = rf"\A\[{_ENTRY}(?:,{_ENTRY}){{0,64}}+\]\z"
_PARSED_ENTRY = "struct<id:variant,value:variant>"
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^\s"\[\]{},:]++'


def custom_field_value(fields: Column, field_id: int) -> Column:
    """Return the string value of the first entry whose numeric id equals `field_id`.

    Only the first match is used, even if its value is null or not a string. Quoted ids never match.
    """

    def matches_field_id(entry: Column) -> Column:
        is_equal = entry["id"].try_cast("decimal(38,18)") == field_id
        return is_equal & ~F.schema_of_variant(entry["id"]).isin("STRING", "BOOLEAN")

    matches = F.filter(_parse_entries(fields), matches_field_id)
    parsed = let(F.get(matches, 0)["value"], json_text.as_string)
    extracted = F.regexp_extract(
        fields, rf'\{{"id":{field_id:d},"value":("{PLAIN_TEXT}")?', 1
    )
    return F.when(fields.rlike(_PLAIN_LIST), let(extracted, _unquote)).otherwise(parsed)


def custom_field_pairs(fields: Column) -> Column:
    """Return the entries as an array of `(field_id, field_value)` structs, preserving order.

    The id is null unless it is a 64-bit integer. String values are decoded, JSON null becomes SQL
    null, and any other value keeps its raw JSON text with the whitespace between tokens removed.
    """

    def build_pair(field_id: Column, value: Column) -> Column:
        return F.struct(field_id.alias("field_id"), value.alias("field_value"))

    regex_pairs = F.zip_with(
        F.regexp_extract_all(fields, F.lit(_ENTRY), 1),
        F.regexp_extract_all(fields, F.lit(_ENTRY), 2),
        lambda raw_id, value: build_pair(
            raw_id.try_cast("bigint"),
            F.when(value != "null", F.coalesce(_unquote(value), value)),
        ),
    )

    def entry_to_pair(entry: Column, text: Column) -> Column:
        value = F.coalesce(
            json_text.as_string(entry["value"]), F.when(text != "null", text)
        )
        return build_pair(
            json_text.as_integer(entry["id"]), F.when(entry.isNotNull(), value)
        )

    parsed_pairs = F.zip_with(
        _parse_entries(fields), _extract_raw_values(fields), entry_to_pair
    )
    return F.when(fields.rlike(_PLAIN_LIST), regex_pairs).otherwise(parsed_pairs)


def _extract_raw_values(fields: Column) -> Column:
    """Extract each entry's raw `value` text. A parser would round numbers and re-escape strings."""

    def collect_values(tokens: Column) -> Column:
        def consume_token(acc: Column, token: Column) -> Column:
            pos = acc["at"]
            depth = acc["depth"]
            start = acc["start"]
            key = F.try_parse_json(F.get(tokens, pos - 1)).cast("string")
            starts_value = (depth == 2) & (token == ":") & (key == "value")
            ends_value = (depth == 2) & token.isin(",", "}") & (start > 0)
            ends_entry = (depth == 1) & token.isin(",", "]")
            delta = (
                F.when(token.isin("[", "{"), 1)
                .when(token.isin("]", "}"), -1)
                .otherwise(0)
            )
            raw_value = F.array_join(F.slice(tokens, start + 1, pos - start), "")
            values, last = acc["found"], acc["last"]
            return F.struct(
                (pos + 1).alias("at"),
                (depth + delta).alias("depth"),
                F.when(starts_value, pos + 1)
                .when(ends_value, 0)
                .otherwise(start)
                .alias("start"),
                F.when(ends_value, raw_value).when(~ends_entry, last).alias("last"),
                F.when(ends_entry, F.array_append(values, last))
                .otherwise(values)
                .alias("found"),
            )

        initial_fields = "0 AS at, 0 AS depth, 0 AS start, string(NULL) AS last"
        initial_state = F.expr(
            f"struct({initial_fields}, CAST(array() AS array<string>) AS found)"
        )
        return F.aggregate(tokens, initial_state, consume_token)["found"]

    as_array = F.when(fields.rlike(r"\A\s*\["), fields).otherwise(
        F.printf(F.lit("[%s]"), fields)
    )
    return let(F.regexp_extract_all(as_array, F.lit(_JSON_TOKEN), 0), collect_values)


def _parse_entries(fields: Column) -> Column:
    """Parse the entries into `(id, value)` variants. Non-object elements become null."""
    return let(
        json_text.parse_document(fields),
        lambda parsed: F.coalesce(
            json_text.value_at(parsed, as_type=f"array<{_PARSED_ENTRY}>"),
            F.array(json_text.value_at(parsed, as_type=_PARSED_ENTRY)),
        ),
    )


def _unquote(plain_value: Column) -> Column:
    return F.when(plain_value.startswith('"'), F.btrim(plain_value, F.lit('"')))
