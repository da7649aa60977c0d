"""Exact top-k maximum inner product search over vectors sorted by norm.

An inner product is at most the product of the two norms, so candidates are sharded by descending
norm. Each query searches the first shard, then only those remaining shards whose maximum norm
could still beat its k-th best score.

Each shard is also scanned by descending norm. Vectors are rotated into the candidates' SVD basis
so that the leading coordinates account for most of each score. The partial inner product over
those, plus the Cauchy-Schwarz bound on the rest, prunes most pairs. The remaining pairs get an
exact integer score, using arbitrary precision for the few that could overflow 64 bits.

Queries and candidates are compared in bounded blocks, so neither side has to fit in memory.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.llm.vectors import as_matrix, is_finite
from ticketloom.llm.workers import Batches, map_batches
from ticketloom.sources.scratch import Scratch, materialize

# The rotation is a square matrix that is computed on the driver and broadcast.
MAX_DIMENSION = 4_096

# Up to this product of two norms, no inner product or partial sum overflows 64 bits.
_MAX_SAFE_PRODUCT = 9e18
_LONG = np.iinfo(np.int64)
_LEVELS_PER_DOUBLING = 8
_LEADING_ENERGY = 0.85
_ROUNDING_MARGIN = 1e-9
_NO_SCORE = -math.inf

_CANDIDATE_BATCH_SIZE = 256
_QUERY_BATCH_SIZE = 1_024
_GATHER_BATCH_SIZE = 2**21


def quantize(vector: Column, scale: float) -> Column:
    """Return `floor(scale * x)` for each component, or null if any component is not finite.

    A component that overflows a long raises an error, since `floor` would silently clamp it.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return F.when(in_range, F.floor(scaled)).otherwise(
            _overflow_error("a quantized component")
        )

    return F.when(is_finite(vector), F.transform(vector, quantize_component))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, 1-based `rank`, candidate id and `score`.

    Ids and components must be integers; see `quantize`. Ties go to the smaller id, and candidates
    with the query's own id are skipped. A query with fewer than `k` candidates returns them all.
    Vectors of different dimensions are zero-padded. Neither input is deduplicated.

    Rows with a null id, vector or component are dropped. Norms may be arbitrarily large; overflow
    fails the search only if a returned score does not fit a long. Other columns are ignored.
    """
    spark = candidates.sparkSession
    with Scratch(spark, "search") as scratch:
        metrics = {"dimension": F.max(F.size("vector"))}
        (query_df, query_stats), (candidate_df, candidate_stats) = (
            scratch.keep_measured(
                _prepare_vectors(df, id_column, vector_column), **metrics
            )
            for df in (queries, candidates)
        )
        dimension = max(
            query_stats["dimension"] or 1, candidate_stats["dimension"] or 1
        )
        searcher = spark.sparkContext.broadcast(
            _BlockSearch(k, *_singular_directions(candidate_df, dimension))
        )
        shards = _Shards.of(candidate_df, block_rows)
        num_blocks = max(1, math.ceil(query_stats["rows"] / block_rows))
        query_df = query_df.withColumn(
            "block", F.pmod(F.hash("row"), F.lit(num_blocks))
        )
        candidate_df = candidate_df.withColumn("shard", shards.shard())
        candidate_df = candidate_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )

        def search_shards(probes: DataFrame, shard_filter: Column) -> DataFrame:
            tile_keys = ("block", "shard")
            cogrouped = probes.groupBy(*tile_keys).cogroup(
                candidate_df.where(shard_filter).groupBy(*tile_keys)
            )
            schema = "row long, query_id long, id long, score long, excess long"
            return cogrouped.applyInArrow(
                lambda left, right: searcher.value.best(left, right), schema
            )

        initial_columns = {"shard": F.lit(0).cast("long"), "floor": F.lit(_NO_SCORE)}
        initial_matches = scratch.keep(
            search_shards(query_df.withColumns(initial_columns), F.col("shard") == 0)
        )
        kth_score = F.when(F.count("*") == k, F.min("score").cast("double")).alias(
            "floor"
        )
        thresholds = query_df.join(
            initial_matches.groupBy("row").agg(kth_score), "row", "left"
        )
        thresholds = thresholds.withColumn(
            "floor", F.coalesce("floor", F.lit(_NO_SCORE))
        )
        pending = thresholds.withColumn("last", shards.last_in_reach()).where(
            "last > 0"
        )
        pending, pending_stats = scratch.keep_measured(pending, last=F.max("last"))
        probes = pending.withColumn("shard", F.explode(F.sequence(F.lit(1), "last")))
        remaining_matches = search_shards(
            probes, F.col("shard").between(1, pending_stats["last"] or 0)
        )

        rank_window = Window.partitionBy("row").orderBy(
            F.desc("score"), F.desc("excess"), "id"
        )
        ranked = initial_matches.unionByName(remaining_matches).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        score = F.when(F.col("excess") == 0, F.col("score")).otherwise(
            _overflow_error("a best score")
        )
        top_k = ranked.where(F.col("rank") <= k).withColumn("score", score)
        return materialize(
            top_k.select("query_id", "rank", F.col("id").alias(id_column), "score")
        )


def _overflow_error(description: str) -> Column:
    return F.raise_error(F.lit(f"{description} does not fit a long"))


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return `(id, vector, length, row, level)`, dropping rows with a null id or norm (`length`).

    A null component makes the norm null.
    """
    element_type = df.select(vector_column).schema[0].dataType.elementType
    if element_type.typeName() not in ("byte", "short", "integer", "long"):
        raise TypeError(f"{vector_column} must hold integers; quantize it first")
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    level = F.floor(F.log2(F.col("length") + 1) * _LEVELS_PER_DOUBLING)
    return (
        df.select(
            F.col(id_column).cast("long"), F.col(vector_column).cast("array<long>")
        )
        .toDF("id", "vector")
        .withColumns(
            {"length": F.sqrt(squared_norm), "row": F.monotonically_increasing_id()}
        )
        .where(F.col("id").isNotNull() & F.col("length").isNotNull())
        .withColumn("level", level)
    )


def _singular_directions(
    candidates: DataFrame, dimension: int
) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors and how many capture most of the energy."""
    if dimension > MAX_DIMENSION:
        raise ValueError(f"vectors may have at most {MAX_DIMENSION} components")

    def compute_partial_gram(batches: Batches) -> Batches:
        gram = np.zeros((dimension, dimension))
        for batch in batches:
            matrix = as_matrix(batch["vector"], dimension)
            gram += matrix.T @ matrix
        yield pa.record_batch({"entry": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = map_batches(
        candidates.select("vector"), compute_partial_gram, "entry long, value double"
    )
    entries = (
        partial_grams.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    )
    gram = np.zeros((dimension, dimension))
    gram.flat[entries["entry"].to_numpy()] = entries["value"].to_numpy()
    _, energies, directions = np.linalg.svd(gram)
    num_leading = (
        np.searchsorted(np.cumsum(energies), _LEADING_ENERGY * energies.sum()) + 1
    )
    return directions.T, int(num_leading)


@dataclass(frozen=True)
class _Shards:
    """Shard layout of the candidates by descending norm, binned into at most a few hundred levels.

    Attributes:
        levels: One struct per level, in descending order: `level`, maximum norm (`longest`),
            start offset (`first`) and row count (`rows`).
        rows: Target number of rows per shard.
    """

    levels: Column
    rows: int

    @classmethod
    def of(cls, candidates: DataFrame, shard_rows: int) -> "_Shards":
        summary = candidates.groupBy("level").agg(F.max("length"), F.count("*"))
        level_stats = sorted(summary.collect(), reverse=True) or [(0, 0.0, 1)]
        offsets = accumulate((count for _, _, count in level_stats), initial=0)
        entries = [
            f"struct({level}L AS level, {max_norm!r}D AS longest, {offset}L AS first, {n}L AS rows)"
            for (level, max_norm, n), offset in zip(level_stats, offsets, strict=False)
        ]
        return cls(F.expr(f"array({', '.join(entries)})"), shard_rows)

    def shard(self) -> Column:
        """Return a candidate's shard, hashing rows within each level to spread out duplicates."""
        level_stats = F.filter(
            self.levels, lambda entry: entry["level"] == F.col("level")
        )[0]
        return F.floor(
            (level_stats["first"] + F.pmod(F.xxhash64("row"), level_stats["rows"]))
            / self.rows
        )

    def last_in_reach(self) -> Column:
        """Return the last shard whose norms could meet a query's score threshold (`floor`)."""
        query_norm = F.col("length") * (1 + _ROUNDING_MARGIN)
        threshold = F.col("floor")
        eligible_levels = F.filter(
            self.levels, lambda entry: entry["longest"] * query_norm >= threshold
        )
        last_level = F.try_element_at(eligible_levels, F.lit(-1))
        return F.floor((last_level["first"] + last_level["rows"] - 1) / self.rows)


@dataclass(frozen=True)
class _Vectors:
    """Parallel arrays: ids, exact components, norms, leading SVD coordinates, residual norms."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    rests: np.ndarray


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search of one query block against one candidate shard."""

    k: int
    directions: np.ndarray
    leading: int

    def best(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query's top `k` candidates that meet its score threshold (`floor`)."""
        candidate_vectors = self._read(
            candidates.sort_by([("length", "descending"), ("id", "ascending")])
        )
        results = [np.zeros((5, 0), np.int64)]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            thresholds = batch["floor"].to_numpy()
            query_idx, scores, overflow, ids = self._scan(
                self._read(batch), thresholds, candidate_vectors
            )
            row_ids = batch["row"].to_numpy()
            query_ids = batch["id"].to_numpy()
            results.append(
                np.stack(
                    [row_ids[query_idx], query_ids[query_idx], ids, scores, overflow]
                )
            )
        return pa.table(
            list(np.hstack(results)), ["row", "query_id", "id", "score", "excess"]
        )

    def _read(self, table: pa.Table) -> _Vectors:
        matrix = as_matrix(
            table["vector"].combine_chunks(), len(self.directions), np.int64
        )
        leading_coords, residuals = np.split(
            matrix @ self.directions, [self.leading], axis=1
        )
        ids = table["id"].to_numpy()
        norms = table["length"].to_numpy()
        return _Vectors(
            ids, matrix, norms, leading_coords, np.linalg.norm(residuals, axis=1)
        )

    def _scan(
        self, queries: _Vectors, thresholds: np.ndarray, candidates: _Vectors
    ) -> np.ndarray:
        """Return top matches as four rows: query indices, scores, overflow signs, candidate ids."""
        thresholds = thresholds.copy()
        top_k = np.zeros((4, 0), np.int64)
        for start in range(0, len(candidates.ids), _CANDIDATE_BATCH_SIZE):
            batch = slice(start, start + _CANDIDATE_BATCH_SIZE)
            norm_bounds = queries.lengths * candidates.lengths[start]
            cutoffs = thresholds - _ROUNDING_MARGIN * norm_bounds
            active = np.flatnonzero(norm_bounds >= cutoffs)
            if not len(active):
                break
            upper_bounds = queries.heads[active] @ candidates.heads[batch].T
            upper_bounds += np.outer(queries.rests[active], candidates.rests[batch])
            rows, columns = np.nonzero(upper_bounds >= cutoffs[active, None])
            query_idx = active[rows]
            candidate_idx = start + columns
            scores, overflow = _exact_scores(
                queries, query_idx, candidates, candidate_idx
            )
            ids = candidates.ids[candidate_idx]
            is_eligible = (scores >= thresholds[query_idx]) & (
                ids != queries.ids[query_idx]
            )

            top_k = np.hstack(
                [top_k, np.stack([query_idx, scores, overflow, ids])[:, is_eligible]]
            )
            top_k = top_k[:, np.lexsort((top_k[3], ~top_k[2], ~top_k[1], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            full_query_idx, kth_scores = top_k[:2, ranks == self.k - 1]
            thresholds[full_query_idx], top_k = kth_scores, top_k[:, ranks < self.k]
        return top_k


def _exact_scores(
    queries: _Vectors,
    query_idx: np.ndarray,
    candidates: _Vectors,
    candidate_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's score clamped to the long range, and its overflow sign (-1, 0 or 1)."""
    scores = np.empty(len(query_idx), np.int64)
    overflow = np.zeros(len(query_idx), np.int64)
    batch_size = _GATHER_BATCH_SIZE // candidates.exact.shape[1]
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.exact[query_idx[batch]],
            candidates.exact[candidate_idx[batch]],
        )
    for pair in np.flatnonzero(
        queries.lengths[query_idx] * candidates.lengths[candidate_idx]
        > _MAX_SAFE_PRODUCT
    ):
        score = queries.exact[query_idx[pair]].astype(object) @ candidates.exact[
            candidate_idx[pair]
        ].astype(object)
        scores[pair] = min(max(score, _LONG.min), _LONG.max)
        overflow[pair] = (score > _LONG.max) - (score < _LONG.min)
    return scores, overflow
