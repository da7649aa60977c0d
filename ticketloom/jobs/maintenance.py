"""Maintain derived tables so that later runs do not have to scan the full history."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.analytics.demand import requester_sketches
from ticketloom.analytics.lifecycle import ticket_state_history
from ticketloom.config import ENTITY_KEYS
from ticketloom.functions.ticket_fields import is_deleted
from ticketloom.operators import facts, versions
from ticketloom.operators.skew import skew_join
from ticketloom.session import concurrently
from ticketloom.sources.keyed_table import KeyedTable
from ticketloom.sources.logs import Logs
from ticketloom.sources.pruning import Ranges
from ticketloom.sources.scratch import Scratch
from ticketloom.sources.store import Draft, Store

FACTS = KeyedTable("current_facts", ("ticket_id",))

# The latest version of every key. Deleted tickets remain as tombstones so that a late-arriving
# older version cannot restore them. Users and metric sets whose ticket has not arrived are kept too.
_LATEST_VERSION_TABLES = {
    entity: KeyedTable(f"seen_{entity}", (key,), versions.VERSION_ORDER)
    for entity, key in ENTITY_KEYS.items()
}


def compact_logs(logs: Logs, root: str) -> Store:
    """Store each log's latest version per key, including deleted tickets, without free text.

    The `rows_dropped` column counts the rows that each stored row supersedes.
    """

    def compact_log(entity: str) -> DataFrame:
        log = versions.drop_free_text(logs.of(entity))
        latest = F.max_by(F.struct(*log.columns), versions.version_rank())
        deduplicated = log.groupBy(ENTITY_KEYS[entity]).agg(
            latest.alias("newest"), (F.count("*") - 1).alias("rows_dropped")
        )
        return deduplicated.select("newest.*", "rows_dropped")

    store = Store(logs.tickets.sparkSession, root)
    with store.commit() as draft:
        concurrently(
            store.spark,
            (partial(draft.replace, e, compact_log(e)) for e in ENTITY_KEYS),
        )
    return store


def read_compacted_logs(spark: SparkSession, root: str) -> Logs:
    """Read the logs written by `compact_logs`, for use where only the latest versions matter."""
    store = Store(spark, root)
    return Logs.build(lambda entity: store.read(entity).drop("rows_dropped"))


def apply_load(store: Store, load: Logs, load_id: str) -> bool:
    """Merge one load into the stored `FACTS`; return False if it was already applied.

    Only affected tickets are rebuilt and written: those with a new version, a new metric set or a
    renamed assignee. Reads are pruned to the id ranges these tickets need, except that a rename
    scans all tickets' assignees. The tables and the list of applied loads are committed
    atomically, so an interrupted load leaves the store unchanged.
    """
    if load_id in store.notes.get("loads", []):
        return False
    with Scratch(store.spark, "load") as scratch, store.commit() as draft:
        upserts = (
            partial(_upsert_latest_versions, draft, name, load.of(name))
            for name in Logs._fields
        )
        updates = Logs(*concurrently(store.spark, upserts))
        tickets, metric_sets = _get_affected_records(store, draft, updates, scratch)
        assignee_ids, id_ranges = _materialize_ids(
            tickets.selectExpr("assignee_id AS id"), scratch
        )
        # Materialize the names so the join is planned on their size, not the full user table's.
        names = scratch.keep(
            facts.user_names(_find_users(draft, assignee_ids, id_ranges))
        )
        with_metrics = facts.join_metrics(tickets, metric_sets)
        rebuilt = facts.join_assignee(with_metrics, names, shaped_like=tickets)
        FACTS.upsert(
            draft,
            rebuilt.withColumn("gone", is_deleted(F.col("status"))),
            remove="gone",
        )
        draft.notes.setdefault("loads", []).append(load_id)
    return True


def apply_monthly_loads(logs: Logs, root: str) -> DataFrame:
    """Backfill a store from archived logs, one load per ingestion month, and return its facts.

    A load id consists of the month and each log's row count and maximum `seq`. A month that was
    already applied is therefore skipped, unless it has gained rows, in which case it is remerged.
    """
    store = Store(logs.tickets.sparkSession, root)
    month = F.trunc(F.col("fetched_at").cast("date"), "month")
    logs_with_month = [
        versions.drop_free_text(log).withColumn("month", month) for log in logs
    ]
    arrivals = versions.append_batches(
        *(
            log.select("month", F.lit(i).alias("log"), "seq")
            for i, log in enumerate(logs_with_month)
        )
    )
    load_ids: dict[date, str] = {}
    monthly_stats = (
        arrivals.groupBy("month", "log").agg(F.count("*"), F.max("seq")).collect()
    )
    for start, i, count, max_seq in sorted(monthly_stats):
        load_ids[start] = (
            load_ids.get(start, f"{start:%Y-%m}")
            + f" {Logs._fields[i]}:{count}:{max_seq}"
        )
    pending = [
        start
        for start, name in load_ids.items()
        if name not in store.notes.get("loads", [])
    ]

    with Scratch(store.spark, "loads") as scratch:
        # Partition by month once, so each load reads its own rows without rescanning the archive.
        filtered = (log.where(F.col("month").isin(pending)) for log in logs_with_month)
        staged = concurrently(
            store.spark, (partial(scratch.keep, log, "month") for log in filtered)
        )
        for start in pending:
            load = Logs(
                *(log.where(F.col("month") == start).drop("month") for log in staged)
            )
            apply_load(store, load, load_ids[start])
    if FACTS.name not in store:
        # Create readable tables even when the archive is empty.
        apply_load(store, logs, "empty")
    return FACTS.read(store)


def store_state_history(ticket_log: DataFrame, root: str) -> DataFrame:
    """Overwrite the stored `ticket_state_history` and return it."""
    with Store(ticket_log.sparkSession, root).commit() as draft:
        return draft.replace("state_history", ticket_state_history(ticket_log))


def store_requester_sketches(tickets: DataFrame, root: str) -> DataFrame:
    """Overwrite the stored `requester_sketches` and return them."""
    with Store(tickets.sparkSession, root).commit() as draft:
        return draft.replace("requester_sketches", requester_sketches(tickets))


def _upsert_latest_versions(draft: Draft, entity: str, log: DataFrame) -> DataFrame:
    latest = versions.latest_per_key(
        versions.drop_free_text(log), [ENTITY_KEYS[entity]]
    )
    return _LATEST_VERSION_TABLES[entity].upsert(draft, latest)


def _materialize_ids(ids: DataFrame, scratch: Scratch) -> tuple[DataFrame, Ranges]:
    """Materialize the distinct ids to keep lookups cheap; return them and their covering ranges."""
    distinct_ids, stats = scratch.keep_measured(ids.distinct(), greatest=F.max("id"))
    return distinct_ids, Ranges.covering(distinct_ids, "id", stats["greatest"])


def _find_users(store: Store, ids: DataFrame, id_ranges: Ranges) -> DataFrame:
    return _LATEST_VERSION_TABLES["users"].find(store, ids, id_ranges.hold("id"))


def _get_affected_records(
    store: Store, draft: Draft, updates: Logs, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the latest versions of the tickets to rebuild, and their metric sets."""
    if FACTS.name not in store:
        # On the initial load there are no existing records to look up.
        return (
            facts.as_ticket_rows(updates.tickets.where("id IS NOT NULL")),
            updates.metric_sets,
        )
    ids, id_ranges = _materialize_ids(
        _get_affected_ticket_ids(store, updates, scratch), scratch
    )
    tickets = _LATEST_VERSION_TABLES["tickets"].find(draft, ids, id_ranges.hold("id"))
    tickets = scratch.keep(facts.as_ticket_rows(tickets))
    ticket_ids = tickets.select("ticket_id")
    return tickets, _LATEST_VERSION_TABLES["metric_sets"].find(
        draft, ticket_ids, id_ranges.hold("ticket_id")
    )


def _get_affected_ticket_ids(
    store: Store, updates: Logs, scratch: Scratch
) -> DataFrame:
    """Return the ids of all tickets whose facts the load may change; false positives are harmless.

    `store` holds the state before the load.
    """
    affected_ids = updates.tickets.select("id").union(
        updates.metric_sets.select("ticket_id")
    )
    user_ids = updates.users.select("id")
    old_names = _find_users(
        store, user_ids, Ranges.covering(user_ids, "id")
    ).selectExpr("id", "name AS was")
    changed = updates.users.join(old_names, "id", "left").where(
        "name IS DISTINCT FROM was"
    )
    renamed, stats = scratch.keep_measured(changed.selectExpr("id AS assignee_id"))
    if not stats["rows"]:
        return affected_ids
    tickets = store.read(_LATEST_VERSION_TABLES["tickets"].name)
    matched = skew_join(
        tickets, renamed, ["assignee_id"], ["id"], "left_semi", shaped_like=tickets
    )
    return affected_ids.union(matched.select("id"))
