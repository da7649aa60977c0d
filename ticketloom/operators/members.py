"""Propagate all JSON members of tickets and metric sets to the facts, including undeclared ones.

Each record stores its members in a map of JSON strings, so a value keeps its own type even if the
member's type varies. After deduplicating to the latest versions, the maps are flattened into one
column per member, named `<entity>__<member>`.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.config import FREE_TEXT_COLUMNS
from ticketloom.functions import json_text
from ticketloom.operators import pages as page_steps
from ticketloom.operators.facts import ticket_facts
from ticketloom.operators.versions import append_batches
from ticketloom.sources.schemas import ExportSchema

# Each member becomes a column, so a feed that uses data as member names has an unbounded schema.
MAX_MEMBERS = 2_000

_DROPPED_MEMBERS = {"tickets": list(FREE_TEXT_COLUMNS), "metric_sets": []}
_MEMBER_MAP_COLUMNS = {"tickets": "_members", "metric_sets": "metric__members"}
_SAFE_NAME_BYTES = b"abcdefghijklmnopqrstuvwxyz0123456789_"


def parse_with_members(pages: DataFrame, schema: ExportSchema) -> DataFrame:
    """Run `parse_pages` and add a `_members` map to each ticket and metric set."""

    def with_members(entity: str) -> Column:
        def add_member_map(record: Column, raw_record: Column) -> Column:
            members = raw_record.try_cast("map<string,variant>")
            filtered = F.map_filter(
                members, lambda name, _: ~name.isin(_DROPPED_MEMBERS[entity])
            )
            serialized = F.transform_values(
                filtered, lambda _, value: json_text.as_json_text(value)
            )
            return record.withField("_members", serialized)

        return F.zip_with(entity, F.col("_whole")[entity], add_member_map)

    raw_response = page_steps.reply(**dict.fromkeys(_DROPPED_MEMBERS, "variant"))
    parsed = page_steps.parse_pages(pages.withColumn("_whole", raw_response), schema)
    return parsed.withColumns(
        {entity: with_members(entity) for entity in _DROPPED_MEMBERS}
    ).drop("_whole")


def facts_with_members(
    parsed: DataFrame, schema: ExportSchema, start_time: int
) -> DataFrame:
    """Build the ticket facts with a JSON string column for every member in the parsed pages."""
    extended_schema = schema.widen(
        **dict.fromkeys(_DROPPED_MEMBERS, "_members map<string,string>")
    )
    logs = page_steps.page_logs(parsed, extended_schema)
    name_dfs = [
        logs.of(entity).select(
            F.lit(entity).alias("entity"), F.explode(F.map_keys("_members"))
        )
        for entity in _DROPPED_MEMBERS
    ]
    members = sorted(
        append_batches(*name_dfs).distinct().limit(MAX_MEMBERS + 1).collect()
    )
    if len(members) > MAX_MEMBERS:
        raise ValueError(f"the records have more than {MAX_MEMBERS} different members")
    columns = {
        _encode_column_name(entity, name): F.col(_MEMBER_MAP_COLUMNS[entity])[name]
        for entity, name in members
    }
    return (
        ticket_facts(logs, start_time)
        .withColumns(columns)
        .drop(*_MEMBER_MAP_COLUMNS.values())
    )


def member_values(facts: DataFrame) -> DataFrame:
    """Unpivot the member columns of `facts_with_members` and the assignee's name into rows."""

    def member_struct(entity: str, name: str, json_value: Column) -> Column:
        labels = F.lit(entity).alias("entity"), F.lit(name).alias("member_name")
        return F.struct(*labels, json_value.alias("json_value"))

    members = [member_struct("users", "name", F.to_json(F.col("name").cast("variant")))]
    for column in facts.columns:
        entity, separator, name = column.partition("__")
        if separator and entity in _DROPPED_MEMBERS:
            members.append(member_struct(entity, unquote(name), F.col(column)))
    values = facts.select("ticket_id", F.inline(F.array(*members))).dropna(
        subset="json_value"
    )
    return values.withColumn("value", F.parse_json("json_value")).select(
        "ticket_id",
        "entity",
        "member_name",
        json_text.json_type(F.col("value")).alias("json_type"),
        json_text.as_string(F.col("value")).alias("string_value"),
        "json_value",
    )


def _encode_column_name(entity: str, member: str) -> str:
    """Percent-encode unsafe bytes, since Spark ignores case and treats dots as nested paths."""
    encoded = (
        chr(byte) if byte in _SAFE_NAME_BYTES else f"%{byte:02x}"
        for byte in member.encode()
    )
    return f"{entity}__{''.join(encoded)}"
