"""Iterative graph algorithms on an undirected edge list, with one row per edge in columns ``a`` and ``b``.

Every step is an aggregation and a join over the edges, so adjacency lists are never collected.
Intermediate results are checkpointed to shared storage, which truncates lineage and survives executor loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.operators.relational import skew_safe_join
from stakewatch.sources.folders import materialize

_STEPS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as ``node`` and ``neighbour``."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(F.inline(F.array(*directions)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours. Preserves ``a > b``."""
    min_neighbours = (
        symmetrize_edges(edges)
        .groupBy(F.col("node").alias("b"))
        .agg(F.min("neighbour").alias("least"))
    )
    return skew_safe_join(edges, min_neighbours, ["b"]).select(
        "a", F.least("b", "least").alias("b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them. Preserves ``a > b``."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("least"))
    src = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    return (
        skew_safe_join(edges, min_neighbours, ["a"])
        .select(src.alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either a single edge to a smaller node, or only edges to larger ones."""
    degrees = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.count_if(F.col("neighbour") < F.col("node")).alias("lesser"),
        )
    )
    return degrees.filter((F.col("lesser") > 0) & (F.col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by the component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The iteration count grows
    logarithmically with component size, so long chains need no iteration limit.
    """
    star_edges = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    while True:
        star_edges = materialize(_small_star(_large_star(star_edges)))
        if _is_star_forest(star_edges):
            break
    return (
        symmetrize_edges(star_edges)
        .select("node", F.least("node", "neighbour").alias("component"))
        .distinct()
    )


def diffuse(
    edges: DataFrame, seeds: DataFrame, *, steps: int, damping: float
) -> DataFrame:
    """Propagate a value of 1 from ``seeds`` (a ``node`` column) along the edges.

    Each step synchronously sets every node to ``damping`` times its neighbours' mean, plus ``1 - damping``
    for seeds. Returns ``node``, ``is_seed`` and ``value`` for every node in ``edges``.

    A *leaf* has a single edge, to a node of higher degree, so each update follows from that node's previous value.
    A node's leaves are therefore collapsed into one row, and a hub's many incidental neighbours add no per-step cost.
    """

    def damped_update(seed_value: Column, neighbour_mean: Column) -> Column:
        return F.coalesce(
            (1 - damping) * seed_value + damping * neighbour_mean, seed_value
        )

    degrees = symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("degree"))
    seed_flags = seeds.select("node", F.lit(True).alias("is_seed")).distinct()
    nodes = materialize(
        skew_safe_join(degrees, seed_flags, ["node"], "left").fillna(False, "is_seed")
    )
    neighbours = nodes.toDF("neighbour", "far_degree", "far_is_seed")
    triplets = materialize(
        skew_safe_join(
            skew_safe_join(symmetrize_edges(edges), nodes, ["node"]),
            neighbours,
            ["neighbour"],
        )
    )
    is_leaf = (F.col("degree") == 1) & (F.col("far_degree") > 1)
    neighbour_is_leaf = (F.col("far_degree") == 1) & (F.col("degree") > 1)
    # Collapse the edges to a node's leaves into a single self-loop.
    source = F.when(neighbour_is_leaf, F.col("node")).otherwise(F.col("neighbour"))
    collapsed_edges = materialize(
        triplets.filter(~is_leaf)
        .groupBy(
            "node",
            "is_seed",
            "degree",
            neighbour_is_leaf.alias("to_leaves"),
            source.alias("neighbour"),
        )
        .agg(
            F.count("*").alias("links"),
            F.avg(F.col("far_is_seed").cast("double")).alias("far_base"),
        )
    )

    seed_value = F.col("is_seed").cast("double")
    previous = F.col("previous")
    is_collapsed = F.col("to_leaves")
    neighbour_value = F.when(
        is_collapsed, damped_update(F.col("far_base"), previous)
    ).otherwise(F.col("value"))
    values = collapsed_edges.select("node", "is_seed").distinct()
    values = values.withColumns(
        {"value": seed_value, "previous": F.lit(None).cast("double")}
    )
    for step in range(1, steps + 1):
        values = (
            collapsed_edges.join(
                values.select(F.col("node").alias("neighbour"), "value", "previous"),
                "neighbour",
            )
            .groupBy("node", "is_seed", "degree")
            .agg(
                damped_update(
                    seed_value,
                    F.sum(F.col("links") * neighbour_value) / F.col("degree"),
                ).alias("value"),
                F.max(F.when(is_collapsed, F.col("value"))).alias("previous"),
            )
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            values = materialize(values)
    leaves = skew_safe_join(
        triplets.filter(is_leaf),
        values.select(F.col("node").alias("neighbour"), "previous"),
        ["neighbour"],
    )
    leaves = leaves.select(
        "node", "is_seed", damped_update(seed_value, previous).alias("value")
    )
    return values.select(*leaves.columns).union(leaves)
