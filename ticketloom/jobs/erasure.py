"""Erase disabled customers' PII from the full history of the ticket and user logs.

The ids to erase are selected using a few narrow columns, then each log is copied in one pass.
Everything the reports need is preserved: all rows, assignee names and satisfaction scores.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.config import FREE_TEXT_COLUMNS
from ticketloom.functions.json_text import string_member
from ticketloom.functions.ticket_fields import satisfaction_score
from ticketloom.operators.skew import skew_join
from ticketloom.operators.versions import append_batches, latest_users
from ticketloom.session import concurrently
from ticketloom.sources.store import Store

PII_COLUMNS = {
    "tickets": ("requester_id", *FREE_TEXT_COLUMNS),
    "users": ("name", "email"),
}

_RATING = "satisfaction_rating"


def erase_requesters(ticket_log: DataFrame, user_log: DataFrame, root: str) -> Store:
    """Write copies of both logs with the PII of `disabled_customers` redacted.

    In every version of these users, and of each ticket that they ever requested, the
    `PII_COLUMNS` are set to null and a rating keeps only its score. All other values and all rows,
    including duplicates, are preserved, so the redaction is idempotent.

    The copies, `tickets` and `users`, are committed together with the ids in `erased_tickets` and
    `erased_users`. No files are deleted: to complete an erasure, remove the source logs and the
    store's `unused_folders`.
    """
    store = Store(ticket_log.sparkSession, root)
    with store.commit() as draft:
        user_ids = draft.replace(
            "erased_users", disabled_customers(ticket_log, user_log)
        )
        ticket_ids = draft.replace(
            "erased_tickets", _get_requested_ticket_ids(ticket_log, user_ids)
        )
        redacted = {
            "tickets": _redact_log(
                ticket_log,
                ticket_ids,
                _null_replacements("tickets") | {_RATING: _score_only_rating()},
            ),
            "users": _redact_log(user_log, user_ids, _null_replacements("users")),
        }
        concurrently(
            store.spark, (partial(draft.replace, *table) for table in redacted.items())
        )
    return store


def disabled_customers(ticket_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Return the `id` of each currently disabled end user who was never assigned a ticket."""
    disabled = latest_users(user_log).where("user_role = 'end-user' AND NOT active")
    assignees = ticket_log.selectExpr("assignee_id AS id").distinct()
    return disabled.select("id").join(assignees, "id", "left_anti")


def erasure_audit(store: Store) -> DataFrame:
    """Return an erased flag and counts of remaining rows, PII and ratings per ticket and user."""

    def audit_entity(entity: str) -> DataFrame:
        rating = F.col(_RATING) if entity == "tickets" else F.lit(None).cast("string")
        by_key = store.read(entity).groupBy(F.col("id").alias("record_key"))
        counts = by_key.agg(
            F.count("*").alias("row_count"),
            sum(map(F.count, PII_COLUMNS[entity])).alias("personal_values"),
            F.count(satisfaction_score(rating)).alias("scored_rows"),
            F.count(string_member(rating, "comment")).alias("comment_rows"),
        )
        erased = store.read(f"erased_{entity}").selectExpr(
            "id AS record_key", "true AS erased"
        )
        return counts.join(erased, "record_key", "left").select(
            F.lit(entity).alias("entity"),
            "record_key",
            F.col("erased").isNotNull().alias("erased"),
            *counts.columns[1:],
        )

    return append_batches(*map(audit_entity, PII_COLUMNS))


def _get_requested_ticket_ids(ticket_log: DataFrame, user_ids: DataFrame) -> DataFrame:
    requests = ticket_log.select("id", "requester_id")
    requesters = user_ids.toDF("requester_id")
    matched = skew_join(
        requests, requesters, ["requester_id"], ["id"], "left_semi", requests
    )
    return matched.select("id").distinct()


def _redact_log(
    log: DataFrame, ids: DataFrame, replacements: dict[str, Column]
) -> DataFrame:
    """Return the full log with `replacements` applied to every row whose id is in `ids`."""
    flagged = skew_join(
        log, ids.withColumn("_erased", F.lit(True)), ["id"], ["seq"], shaped_like=log
    )
    redacted_columns = {
        name: F.when(F.col("_erased"), value).otherwise(F.col(name))
        for name, value in replacements.items()
    }
    return flagged.withColumns(redacted_columns).select(*log.columns)


def _null_replacements(entity: str) -> dict[str, Column]:
    return dict.fromkeys(PII_COLUMNS[entity], F.lit(None))


def _score_only_rating() -> Column:
    """Return the rating JSON reduced to its score, or null if it has no score."""
    score_struct = F.struct(satisfaction_score(F.col(_RATING)).alias("score"))
    return F.nullif(F.to_json(score_struct, {"ignoreNullFields": "true"}), F.lit("{}"))
