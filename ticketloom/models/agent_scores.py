"""Agent models: handoff PageRank, adjusted resolution speed, and peer group clustering."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.config import DEFAULT_CONFIG, ReportConfig
from ticketloom.operators.linear import solve_fixed_point, solve_conjugate_gradient
from ticketloom.operators.scorecards import agent_scorecard, completed_only
from ticketloom.operators.skew import skew_join
from ticketloom.session import concurrently
from ticketloom.sources.scratch import materialize

SPEED_FACTORS = ("assignee_id", "group_id", "organization_id")
WORKING_PATTERN = (
    "one_touch_percentage",
    "avg_first_reply_time",
    "avg_requester_wait_time",
    "avg_full_resolution_time",
)


def handoff_rank(
    handoffs: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each assignee's weighted PageRank from `handoff_counts`, to a relative `tolerance`.

    Dangling nodes (agents with no outgoing handoffs) redistribute their score uniformly, as damping
    does. This scales all scores equally, so it is omitted from the system and restored by
    normalization.
    """
    edges = materialize(handoffs.select("from_id", "to_id", "handoffs"))
    agents = materialize(
        edges.selectExpr("to_id AS node", "handoffs AS received", "0 AS passed")
        .union(edges.selectExpr("from_id", "0", "handoffs"))
        .groupBy("node")
        .agg(
            F.sum("received").alias("handoffs_in"),
            F.sum("passed").alias("handoffs_out"),
        )
    )
    out_degrees = agents.selectExpr("node AS from_id", "handoffs_out")
    weights = skew_join(edges, out_degrees, ["from_id"], ["to_id"]).select(
        F.col("to_id").alias("node"),
        F.col("from_id").alias("source"),
        (damping * F.col("handoffs") / F.col("handoffs_out")).alias("weight"),
    )
    # Tighten the tolerance, since normalization adds the error of the sum to each score.
    scores = solve_fixed_point(
        agents.withColumn("base", F.lit(1.0)), weights, tolerance / (2 + tolerance)
    )
    rank_score = F.col("value") / scores.agg(F.sum("value")).scalar()
    return agents.join(scores.hint("merge"), "node").select(
        F.col("node").alias("assignee_id"),
        "handoffs_in",
        "handoffs_out",
        rank_score.alias("rank_score"),
    )


def adjusted_resolution_speed(
    measures: DataFrame, penalty: float = 10.0, tolerance: float = 0.005
) -> DataFrame:
    """Estimate each assignee's resolution time multiplier, raw and adjusted for queue and customer.

    Fits a ridge regression on log hours with one effect per assignee, queue and organization.
    Tickets are aggregated once into the normal equations. Their eigenvalues are at least `penalty`,
    so bounding the solver's residual gives a relative `tolerance` on every factor.
    """
    hours = F.col("full_resolution_hours")
    cells = materialize(
        completed_only(measures)
        .where(F.col("assignee_id").isNotNull() & (hours >= 0))
        .groupBy(*SPEED_FACTORS)
        .agg(F.count("*").alias("tickets"), F.sum(F.log1p(hours)).alias("log_hours"))
    )
    mean_log_hours = cells.agg(F.sum("log_hours") / F.sum("tickets")).first()[0] or 0.0
    effects = F.array(
        *(
            F.struct(F.lit(index).alias("factor"), F.col(name).alias("level"))
            for index, name in enumerate(SPEED_FACTORS)
        )
    )
    cell_effects = cells.withColumn("node", F.explode(effects))
    unknowns = materialize(
        cell_effects.groupBy("node").agg(
            F.sum("tickets").alias("tickets"),
            (F.sum("tickets") + float(penalty)).alias("diagonal"),
            (F.sum("log_hours") - mean_log_hours * F.sum("tickets")).alias("target"),
        )
    )
    cooccurrences = (
        cell_effects.withColumn(
            "source", F.explode(F.array_remove(effects, F.col("node")))
        )
        .groupBy("node", "source")
        .agg(F.sum("tickets").alias("weight"))
    )
    coefficients = solve_conjugate_gradient(
        unknowns, cooccurrences, penalty * math.log1p(tolerance)
    )
    return (
        unknowns.where(F.col("node.factor") == SPEED_FACTORS.index("assignee_id"))
        .join(coefficients, "node")
        .select(
            F.col("node.level").alias("assignee_id"),
            "tickets",
            F.exp(F.col("target") / F.col("tickets")).alias("raw_factor"),
            F.exp("value").alias("adjusted_factor"),
        )
    )


def agent_segments(
    measures: DataFrame,
    num_segments: int = 4,
    min_tickets: int = 5,
    num_restarts: int = 4,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Cluster human agents with k-means on their standardized `WORKING_PATTERN` features.

    K-means can converge to a poor local optimum, so the model with the lowest training cost across
    `num_restarts` seeded runs is used.
    """
    agents = materialize(
        agent_scorecard(measures)
        .select("name", "solved_tickets", *WORKING_PATTERN)
        .where(
            (F.col("name") != config.bot_name)
            & (F.col("solved_tickets") >= min_tickets)
        )
        .dropna()
    )
    num_agents, *feature_stats = agents.agg(
        F.count("*"),
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in WORKING_PATTERN)
    ).first()
    if num_agents < 2:
        return agents.withColumn("segment", F.lit(0))
    standardized = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(WORKING_PATTERN, feature_stats, strict=True)
    ]
    features = agents.withColumn("features", array_to_vector(F.array(*standardized)))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=100, predictionCol="segment")
        for seed in range(num_restarts)
    ]
    models = concurrently(
        agents.sparkSession, (partial(kmeans.fit, features) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
