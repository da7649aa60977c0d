"""Parse raw export responses into flat change logs.

A value that does not match the schema becomes null; its record and page are still loaded.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from ticketloom.config import ENTITY_KEYS
from ticketloom.functions import json_text
from ticketloom.functions.clock import parse_utc
from ticketloom.functions.reuse import built_once
from ticketloom.operators.skew import fits_broadcast_threshold
from ticketloom.sources.logs import Logs
from ticketloom.sources.schemas import DEFAULT_SCHEMA, ExportSchema

VERDICT_OK = "ok"

# Verdicts for HTTP 200 responses that cannot be loaded; a strict run fails on them.
REJECTED_VERDICTS = ("malformed", "no_tickets")

# Spark would coerce any JSON value to a string, so these are read as variants and type-checked.
_TEXT_MEMBERS = {
    member
    for entity in ENTITY_KEYS
    for member in DEFAULT_SCHEMA.record(entity)
    if member.dataType == StringType()
}


def repartition_pages(pages: DataFrame) -> DataFrame:
    """Repartition a small page table across all cores; a large one already has enough splits.

    Response bodies compress so well that a single small file can take seconds to parse.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    return (
        pages.repartition(cores, "page_no")
        if fits_broadcast_threshold(pages)
        else pages
    )


def judge_pages(
    pages: DataFrame, record_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse and validate each response, adding `verdict`, `next_page` and three record arrays.

    The verdict is 'rate_limited', 'http_error', 'malformed', 'no_tickets' or 'ok'. Only ok pages
    have a link and arrays, and only the others keep their `body`. Missing or non-array values give
    a null array. `record_types` maps each entity to its SQL type; by default only ids are read.
    """
    response = reply(
        **(record_types or dict.fromkeys(ENTITY_KEYS, "struct<id:string>"))
    )
    # The generator blocks predicate pushdown, so Spark does not reparse the body for each filter.
    parsed = pages.withColumn("_reply", F.explode(F.array(response)))
    return parsed.withColumns(_validation_columns()).drop("_reply")


def parse_pages(pages: DataFrame, schema: ExportSchema = DEFAULT_SCHEMA) -> DataFrame:
    """Run `judge_pages`, reading only the record members that `schema` declares."""
    return judge_pages(
        pages, {name: _raw_record_type(schema.record(name)) for name in ENTITY_KEYS}
    )


def page_summaries(validated: DataFrame) -> DataFrame:
    """Replace each page's arrays with record counts, which are null for pages that are not ok."""
    count_entities = {
        "ticket_records": "tickets",
        "user_records": "users",
        "metric_records": "metric_sets",
    }
    is_valid = F.col("verdict") == VERDICT_OK
    counts = {
        name: F.when(is_valid, F.coalesce(F.array_size(entity), F.lit(0))).cast(
            "bigint"
        )
        for name, entity in count_entities.items()
    }
    return validated.withColumns(counts).drop(*ENTITY_KEYS)


def rejected_pages(validated: DataFrame) -> DataFrame:
    """Return the pages that cannot be loaded, each with its verdict and raw body."""
    rejected = validated.where(F.col("verdict") != VERDICT_OK)
    return rejected.select(
        "page_no", "fetched_at", "url", "http_status", "verdict", "body"
    )


def unnest_entities(validated: DataFrame, entity: str) -> DataFrame:
    """Explode an entity's arrays into `(page_no, record_no, fetched_at, record)` rows."""
    element = F.posexplode(entity).alias("record_no", "record")
    records = validated.select("page_no", "fetched_at", element)
    return records.select("page_no", "record_no", "fetched_at", "record")


def records_to_table(records: DataFrame, record_schema: StructType) -> DataFrame:
    """Flatten the records from `parse_pages` into columns; missing or invalid members are null."""
    return records.select(
        "page_no", "record_no", "fetched_at", *map(_member_column, record_schema)
    )


def entity_table(
    parsed: DataFrame, entity: str, schema: ExportSchema = DEFAULT_SCHEMA
) -> DataFrame:
    """Return all records of an entity, including duplicates, with their page and position."""
    return records_to_table(unnest_entities(parsed, entity), schema.record(entity))


def page_logs(parsed: DataFrame, schema: ExportSchema = DEFAULT_SCHEMA) -> Logs:
    """Build change logs sequenced by page and position, dropping records with a null key."""
    return Logs.build(
        lambda entity: entity_table(parsed, entity, schema)
        .where(F.col(ENTITY_KEYS[entity]).isNotNull())
        .withColumn("seq", F.struct("page_no", "record_no"))
    )


@built_once
def reply(**record_types: str) -> Column:
    """Parse `next_page` and the arrays into a struct; null unless HTTP 200 with one JSON object.

    A response that matches the types is parsed in one pass. Any other is parsed without a schema,
    stripped of the arrays and records that would break the typed parser, and reparsed permissively.
    """
    body = F.col("body")
    array_fields = ",".join(
        f"{entity}:array<{record_type}>" for entity, record_type in record_types.items()
    )
    response_type = f"struct<next_page:variant,{array_fields}>"

    def sanitize(parsed: Column) -> Column:
        types = {"next_page": "variant"} | dict.fromkeys(
            record_types, "array<map<string,variant>>"
        )
        fields = [
            json_text.value_at(parsed, f".{name}", types[name]).alias(name)
            for name in types
        ]
        return F.when(parsed.isNotNull(), F.to_json(F.struct(*fields)))

    sanitized = json_text.let(json_text.parse_document(body), sanitize)
    response = F.coalesce(
        json_text.parse_strict(body, response_type),
        F.from_json(sanitized, response_type, json_text.STANDARD_JSON),
    )
    return F.when((F.col("http_status") == 200) & body.rlike(r"\A\s*\{"), response)


@built_once
def _validation_columns() -> dict[str, Column]:
    status = F.col("http_status")
    response = F.col("_reply")
    is_valid = response["tickets"].isNotNull()
    verdict = (
        F.when(status == 429, "rate_limited")
        .when(~status.eqNullSafe(200), "http_error")
        .when(response.isNull(), "malformed")
        .when(~is_valid, "no_tickets")
        .otherwise(VERDICT_OK)
    )
    return {
        "body": F.when(~is_valid, F.col("body")),
        "verdict": verdict,
        "next_page": F.when(is_valid, json_text.as_string(response["next_page"])),
        **{entity: F.when(is_valid, response[entity]) for entity in ENTITY_KEYS},
    }


def _raw_record_type(record_schema: StructType) -> str:
    """Return the SQL type of a raw record, in which timestamps are still strings."""

    def raw_type(member: StructField) -> str:
        if member in _TEXT_MEMBERS:
            return "variant"
        return (
            "string"
            if member.dataType == TimestampNTZType()
            else member.dataType.simpleString()
        )

    fields = ",".join(f"`{member.name}`:{raw_type(member)}" for member in record_schema)
    return f"struct<{fields}>"


@built_once
def _member_column(member: StructField) -> Column:
    value = F.col("record")[member.name]
    if member.dataType == TimestampNTZType():
        value = parse_utc(value)
    elif member.dataType == VariantType():
        value = json_text.as_json_text(value)
    elif member in _TEXT_MEMBERS:
        value = json_text.as_string(value)
    return value.alias(member.name)
