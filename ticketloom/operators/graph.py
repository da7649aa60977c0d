"""Forest roots and connected components, computed in a logarithmic number of iterations.

Isolated nodes are never processed. Each iteration is checkpointed, so lineage stays short and a
lost executor costs at most one iteration. Joins on a root shared by many nodes are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.skew import skew_join, materialize_if_large
from ticketloom.sources.scratch import IterationCheckpointer


def find_roots(edges: DataFrame) -> DataFrame:
    """Return `(node, root, depth)` for acyclic `(node, parent)` edges with one row per node.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the
    distance covered.
    """
    checkpointer = IterationCheckpointer()
    pointers = materialize_if_large(edges).selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS arrived"
    )
    while True:
        ancestors = pointers.selectExpr(
            "node AS root", "struct(root, depth, arrived) AS further"
        )
        active = pointers.where("NOT arrived")
        updated = skew_join(
            active, ancestors, ["root"], ["node"], shaped_like=active
        ).selectExpr(
            "node",
            "coalesce(further.root, root) AS root",
            "depth + coalesce(further.depth, 0) AS depth",
            "coalesce(further.arrived, true) AS arrived",
        )
        next_pointers = updated.unionByName(pointers.where("arrived"))
        pointers = checkpointer.advance(
            next_pointers, climbing=F.count_if(~F.col("arrived"))
        )
        if not checkpointer.totals["climbing"]:
            return pointers.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for undirected `(a, b)` edges.

    Each component is identified by its smallest node, which gets no row of its own. Each iteration
    hooks every node to its smallest neighbor and contracts the resulting trees to their roots,
    which at least halves the graph every two iterations.
    """
    checkpointer, levels = IterationCheckpointer(), []
    remaining = checkpointer.advance(_canonicalize_edges(edges))
    while checkpointer.totals["rows"]:
        parents = remaining.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = find_roots(parents).drop("depth")
        levels.append(roots)
        remaining = checkpointer.advance(
            _canonicalize_edges(
                _replace_with_roots(
                    _replace_with_roots(remaining, "a", roots), "b", roots
                )
            )
        )

    # Merge levels in reverse, smallest first, so that the largest is joined only once.
    components = (
        levels.pop() if levels else remaining.selectExpr("a AS node", "b AS root")
    )
    for roots in reversed(levels):
        components = checkpointer.advance(
            _replace_with_roots(roots, "root", components).union(components)
        )
    return components.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates.

    The `edge` hash keeps edges distinguishable for salting after their endpoints are merged.
    """
    pairs = edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    return pairs.distinct().withColumn("edge", F.xxhash64("a", "b"))


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the node in `column` with its root, if it has one."""
    joined = skew_join(df, roots.toDF(column, "_root"), [column], df.columns)
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)
