"""Near-duplicate vector detection using a subspace pigeonhole join, with no false negatives.

Two unit vectors have cosine similarity of at least `t` if and only if their squared distance is at
most `2 - 2t`. Vectors are rotated and split into low-dimensional blocks; in at least one block, a
matching pair must be within that block's proportional share of the distance. Each block is
therefore range-joined independently, and candidates are verified by exact cosine similarity.

Each range join is partitioned over a grid that gets finer as the group grows, and oversized cells
are split into tiles. A pair is assigned to the first block in which it is within range, and to the
cell containing its midpoint, so it is verified exactly once. Tasks return link counts and a
spanning forest instead of pairs, and exact duplicates are collapsed into one node up front.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.linking import assign_duplicate_components, tile_buckets
from ticketloom.llm.text import lengths_to_offsets
from ticketloom.llm.vectors import as_matrix, is_finite
from ticketloom.llm.workers import with_arrow_columns
from ticketloom.operators.skew import skew_join
from ticketloom.sources.scratch import Scratch, materialize

# Rotated coordinates are rounded to multiples of 1 / _SCALE. Distances between them are then exact
# in double precision, so all tasks agree on which block and cell a pair belongs to.
_SCALE = 2**20
_ROTATION_SEED = 7
_BATCH_ROWS = 256
_MAX_SPLITS = 32


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = "label",
    blocks: int = 8,
    tile_rows: int = 4_096,
) -> DataFrame:
    """Find near-duplicates and return each row's id, `n_links`, `component_id` and `kept`.

    Two rows are linked if their double-precision cosine similarity is at least `threshold`, their
    vectors have the same dimension and their `group_column`, if given, is equal and not null.
    `n_links` counts directly linked rows, `component_id` is the minimum id in the connected
    component, and `kept` is true if that is the row's own id.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Duplicate rows are preserved and link to each other. A row with a null id is linked normally,
    but is marked `kept` only if all ids in its component are null. Other columns are ignored.
    """
    vector = F.col("vector")
    group = F.col(group_column) if group_column else F.lit(0)
    input_df = vectors.select(id_column, vector_column, group).toDF(
        "id", "vector", "group"
    )
    is_valid = (
        F.col("group").isNotNull()
        & is_finite(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    digest = F.expr(
        "struct(xxhash64(`group`, vector) AS a, xxhash64(vector, `group`, 1) AS b)"
    )
    key_columns = {
        "digest": F.when(is_valid, digest),
        "row": F.monotonically_increasing_id(),
    }
    keyed_df = materialize(input_df.withColumns(key_columns))

    with Scratch(vectors.sparkSession, "vector-dedup") as scratch:
        nodes = scratch.keep(
            keyed_df.where("digest IS NOT NULL")
            .groupBy(
                "digest", F.struct("group", F.size(vector)).alias("space"), "vector"
            )
            .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        tile_links = scratch.keep(
            _link_nodes(nodes, _Join(threshold, blocks, tile_rows), scratch)
        )
        link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
        edges = tile_links.selectExpr("node AS a", "root AS b")
        components = assign_duplicate_components(
            nodes.drop("space", "vector"), edges, scratch
        )
        n_links = "copies - 1 + coalesce(links, 0) AS n_links"
        components = components.join(link_counts, "node", "left").selectExpr(
            "digest", "component_id", n_links
        )
        components = materialize(components)

    component_id = F.coalesce("component_id", "id")
    return skew_join(keyed_df, components, ["digest"], ["row"]).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _link_nodes(nodes: DataFrame, join: "_Join", scratch: Scratch) -> DataFrame:
    """Return `(node, links, root)` for each tile in which a node has links."""
    group_sizes = scratch.keep(nodes.groupBy("space").count())
    with_sizes = skew_join(nodes, group_sizes, ["space"], ["node"])
    with_cells = with_arrow_columns(
        with_sizes, join.place, "cells array<long>", F.col("vector"), F.col("count")
    )
    with_cells = scratch.keep(
        with_cells.select("space", "node", "copies", "vector", "cells")
    )
    cell_entries = with_cells.withColumn("cell", F.explode("cells")).drop("cells")
    tiles = tile_buckets(cell_entries, ["space", "cell"], join.tile_rows, scratch)

    def link_tile(tile: pa.Table) -> pa.Table:
        return join.link_tile(tile)

    by_tile = tiles.groupBy("space", "cell", "low", "high")
    return by_tile.applyInArrow(link_tile, "node long, links long, root long")


@dataclass(frozen=True)
class _Join:
    """Grid partitioning and pair verification for the similarity join.

    A cell is encoded as a leading 1 followed by one bit per split, giving the sign of that
    coordinate in the block. Its global id across blocks is `cell * blocks + block`.
    """

    threshold: float
    blocks: int
    tile_rows: int

    def place(self, vectors: pa.Array, group_sizes: pa.Array) -> dict[str, pa.Array]:
        """Assign each vector to every cell that could contain its midpoint with a near neighbour."""
        dimensions = np.asarray(pc.list_value_length(vectors))
        n_splits = np.ceil(np.log2(2 * np.asarray(group_sizes) / self.tile_rows))
        row_indices, cells = [], []
        for dimension in np.unique(dimensions):
            selected = np.flatnonzero(dimensions == dimension)
            subspaces = self._subspaces(
                _normalize_rows(as_matrix(vectors.take(selected), dimension))
            )
            for block, (points, radius_sq) in enumerate(subspaces):
                rows, block_cells = _find_cells_in_radius(
                    points, radius_sq / 4, n_splits[selected]
                )
                row_indices.append(selected[rows])
                cells.append(block_cells * self.blocks + block)
        row_indices = np.concatenate(row_indices)
        cells = np.concatenate(cells)
        offsets = lengths_to_offsets(np.bincount(row_indices))
        return {
            "cells": pa.ListArray.from_arrays(offsets, cells[np.argsort(row_indices)])
        }

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return the linked row count and union-find root of each node with links in this tile."""
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for a, b in self._verified_pairs(tile):
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            roots = _union_roots(roots, a, b)
        result = pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]})
        return result.filter(link_counts > 0)

    def _verified_pairs(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of the linked pairs assigned to this tile, in bounded batches."""
        cell, block = divmod(tile["cell"][0].as_py(), self.blocks)
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        part = tile["part"].to_numpy()
        unit_vectors = _normalize_rows(
            as_matrix(tile["vector"].combine_chunks(), len(tile["vector"][0]))
        )
        subspaces = self._subspaces(unit_vectors)
        points, radius_sq = subspaces[block]
        for a, b in _sweep(
            points[:, -1], part == low, part == high, np.sqrt(radius_sq)
        ):
            is_candidate = _squared_distances(points[a], points[b]) <= radius_sq
            if low == high:
                is_candidate &= a[:, None] < b
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            a = a[rows]
            b = b[columns]
            is_candidate = is_candidate[np.ix_(rows, columns)]
            for prev_points, prev_radius_sq in subspaces[:block]:
                is_candidate &= (
                    _squared_distances(prev_points[a], prev_points[b]) > prev_radius_sq
                )
            for axis, sign_bit in enumerate(f"{cell:b}"[1:]):
                is_candidate &= (points[a, axis, None] + points[b, axis] >= 0) == int(
                    sign_bit
                )
            rows, columns = np.nonzero(
                is_candidate & (unit_vectors[a] @ unit_vectors[b].T >= self.threshold)
            )
            yield a[rows], b[columns]

    def _subspaces(self, unit_vectors: np.ndarray) -> list[tuple[np.ndarray, float]]:
        """Return each block's coordinates and squared search radius, padded for rounding error."""
        dimension = unit_vectors.shape[1]
        # Unlike matmul, einsum gives bit-identical results for a vector regardless of its batch.
        rotated = np.rint(
            np.einsum("ij,kj->ik", unit_vectors, _random_rotation(dimension)) * _SCALE
        )
        radius_sq = (
            _SCALE * np.sqrt(max(2 - 2 * self.threshold, 0)) + np.sqrt(dimension) + 1
        ) ** 2
        offsets = (
            np.linspace(0, dimension, min(self.blocks, dimension) + 1)
            .round()
            .astype(int)
        )
        return [
            (rotated[:, a:b], radius_sq * (b - a) / dimension)
            for a, b in pairwise(offsets)
        ]


@lru_cache(maxsize=4)
def _random_rotation(dimension: int) -> np.ndarray:
    """Return a seeded random rotation matrix, used to spread variance evenly across blocks."""
    return np.linalg.qr(
        np.random.default_rng(_ROTATION_SEED).normal(size=(dimension,) * 2)
    )[0]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_cells_in_radius(
    points: np.ndarray, radius_sq: float, n_splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of point indices and cells in range, given per-point split counts."""
    rows = np.arange(len(points))
    cells = np.ones(len(points), int)
    dist_sq = np.zeros(len(points))
    for axis in range(min(points.shape[1], int(n_splits.max()), _MAX_SPLITS)):
        coordinates = points[rows, axis]
        is_split = n_splits[rows] > axis
        cells = np.where(is_split, 2 * cells + (coordinates >= 0), cells)
        sibling_dist_sq = dist_sq + coordinates**2
        sibling_in_range = is_split & (sibling_dist_sq <= radius_sq)
        rows = np.append(rows, rows[sibling_in_range])
        cells = np.append(cells, cells[sibling_in_range] ^ 1)
        dist_sq = np.append(dist_sq, sibling_dist_sq[sibling_in_range])
    return rows, cells


def _sweep(
    coordinates: np.ndarray, is_left: np.ndarray, is_right: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left rows sorted on one axis, each with the right rows within `radius`."""
    order = np.argsort(coordinates)
    left = order[is_left[order]]
    right = order[is_right[order]]
    for start in range(0, len(left), _BATCH_ROWS):
        batch = left[start : start + _BATCH_ROWS]
        bounds = coordinates[batch[0]] - radius - 1, coordinates[batch[-1]] + radius + 1
        yield batch, right[slice(*np.searchsorted(coordinates[right], bounds))]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair `(a[i], b[i])` and return the roots after full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
