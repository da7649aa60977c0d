"""Group linked tickets into follow-up chains and cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.ticket_fields import is_backlog
from ticketloom.operators.graph import connected_components, find_roots
from ticketloom.operators.skew import skew_join, with_group_aggregates
from ticketloom.sources.scratch import materialize


def followup_chains(tickets: DataFrame) -> DataFrame:
    """Resolve each ticket to the root of its follow-up chain.

    A link is valid only if it references a current ticket with a smaller id, which prevents cycles.
    """
    nodes = materialize(tickets.select("ticket_id", "followup_of", "created_at"))
    edges = nodes.where("followup_of < ticket_id").selectExpr(
        "ticket_id AS a", "followup_of AS b"
    )
    node_roots = find_roots(_filter_valid_links(edges, nodes).toDF("node", "parent"))
    followups = node_roots.toDF("ticket_id", "root_id", "depth")

    followup_counts = followups.groupBy("root_id").agg(F.count("*").alias("followers"))
    root_candidates = nodes.selectExpr(
        "ticket_id AS root_id", "created_at AS root_created_at"
    )
    enriched_followups = skew_join(
        followups,
        root_candidates.join(followup_counts, "root_id"),
        ["root_id"],
        ["ticket_id"],
        shaped_like=followups,
    )
    root_tickets = (
        root_candidates.join(
            followups.selectExpr("ticket_id AS root_id"), "root_id", "left_anti"
        )
        .join(followup_counts, "root_id", "left")
        .withColumns({"ticket_id": F.col("root_id"), "depth": F.lit(0)})
    )
    chain_tickets = (F.coalesce("followers", F.lit(0)) + 1).alias("chain_tickets")
    return enriched_followups.unionByName(root_tickets).select(
        "ticket_id", "root_id", "depth", chain_tickets, "root_created_at"
    )


def linked_ticket_cases(tickets: DataFrame) -> DataFrame:
    """Group tickets connected by problem or follow-up links into cases, keyed by minimum id."""
    backlog = is_backlog(F.col("status")).alias("backlog")
    nodes = materialize(
        tickets.select(
            "ticket_id", "problem_id", "followup_of", "requester_id", backlog
        )
    )
    targets = F.explode(F.array_compact(F.array("problem_id", "followup_of")))
    edges = nodes.select(F.col("ticket_id").alias("a"), targets.alias("b"))
    members = connected_components(_filter_valid_links(edges, nodes)).toDF(
        "ticket_id", "case_id"
    )
    roots = members.selectExpr("case_id AS ticket_id", "case_id").distinct()
    linked = with_group_aggregates(
        nodes.join(members.union(roots), "ticket_id").drop("problem_id", "followup_of"),
        ["case_id"],
        ["ticket_id"],
        case_tickets=F.count("*"),
        case_requesters=F.count_distinct("requester_id"),
        case_backlog=F.count_if("backlog"),
    ).drop("requester_id", "backlog")
    # Most tickets have no links, and their cases need no aggregation.
    unlinked = nodes.join(members.union(roots), "ticket_id", "left_anti").selectExpr(
        "ticket_id",
        "ticket_id AS case_id",
        "1L AS case_tickets",
        "bigint(requester_id IS NOT NULL) AS case_requesters",
        "bigint(backlog) AS case_backlog",
    )
    return linked.unionByName(unlinked)


def _filter_valid_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep `(a, b)` edges whose target `b` exists. An outage can make one target a hot key."""
    existing_ids = nodes.select(F.col("ticket_id").alias("b"))
    return skew_join(
        edges, existing_ids, ["b"], ["a"], "left_semi", shaped_like=edges
    ).select("a", "b")
