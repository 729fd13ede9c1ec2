"""Connected components of keys linked, directly or transitively, by shared values.

Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and the iteration count is roughly logarithmic
in the length of the longest chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.predicates import non_blank, non_null
from tierhouse.operators.skew import aggregate_for_skew_join
from tierhouse.sources.files import Folder
from tierhouse.sources.scratch import materialize, temporary_folder

# Each extra hop costs one join but saves whole iterations on long chains.
HOPS_PER_ITERATION = 3


def find_connected_components(
    df: DataFrame, key: str, link_cols: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key with its component's minimum key (`group_key`) and size (`group_size`).

    Two keys are linked if they share a non-blank string value in the same column of `link_cols`.
    """
    with temporary_folder(df.sparkSession) as scratch_dir:
        node_values = materialize(
            df.filter(non_null(key))
            .select(F.col(key).alias("node"), *link_cols)
            .distinct(),
            scratch_dir,
        )
        star_edges = collapse_to_stars(
            _build_shared_value_edges(node_values, link_cols), scratch_dir
        )
        sizes = aggregate_for_skew_join(
            star_edges, ["parent"], (F.count("*") + 1).alias("group_size")
        )
        components = (
            node_values.select("node")
            .distinct()
            .join(star_edges, "node", "left")
            .withColumn("parent", F.coalesce("parent", "node"))
            .join(sizes, "parent", "left")
            .fillna(1, ["group_size"])
        )
        return materialize(
            components.select(
                F.col("node").alias(key),
                F.col("parent").alias("group_key"),
                "group_size",
            )
        )


def _explode_edges(*pairs: tuple[str, str]) -> Column:
    """Build a generator expression that emits one (node, parent) row per pair of column names."""
    return F.inline(
        F.array(
            *(
                F.struct(F.col(src).alias("node"), F.col(dst).alias("parent"))
                for src, dst in pairs
            )
        )
    )


def _build_shared_value_edges(df: DataFrame, link_cols: Sequence[str]) -> DataFrame:
    """Connect nodes that share a value to the smallest of them, giving one edge per node instead of per pair."""
    link_values = df.select(
        "node", F.posexplode(F.array(*link_cols)).alias("link", "value")
    ).filter(non_blank("value"))
    node_bounds = aggregate_for_skew_join(
        link_values,
        ["link", "value"],
        F.min("node").alias("parent"),
        F.max("node").alias("greatest"),
    )
    return (
        link_values.join(
            node_bounds.filter(F.col("parent") != F.col("greatest")), ["link", "value"]
        )
        .filter(F.col("node") != F.col("parent"))
        .select("node", "parent")
        .distinct()
    )


def collapse_to_stars(edges: DataFrame, scratch_dir: Folder) -> DataFrame:
    """Rewire distinct edges from `node` to a smaller `parent` until each points to its component's minimum node."""
    while True:
        edges = materialize(edges, scratch_dir)
        min_neighbours = materialize(_find_min_neighbours(edges), scratch_dir)
        if min_neighbours.isEmpty():
            return edges
        edges = _small_star(_large_star(edges, min_neighbours))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node with multiple neighbours, if it is smaller than the node.

    The result is empty once every component has converged to a star.
    """
    symmetric_edges = edges.select(
        _explode_edges(("node", "parent"), ("parent", "node"))
    )
    return (
        aggregate_for_skew_join(
            symmetric_edges,
            ["node"],
            F.min("parent").alias("least"),
            F.max("parent").alias("greatest"),
        )
        .filter(
            (F.col("least") < F.col("node")) & (F.col("least") != F.col("greatest"))
        )
        .select(F.col("node").alias("parent"), "least")
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum neighbour, `HOPS_PER_ITERATION` times."""
    for _ in range(HOPS_PER_ITERATION):
        edges = edges.join(min_neighbours, "parent", "left").select(
            "node", F.coalesce("least", "parent").alias("parent")
        )
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to its minimum parent."""
    return (
        edges.join(
            aggregate_for_skew_join(edges, ["node"], F.min("parent").alias("least")),
            "node",
        )
        .select(_explode_edges(("node", "least"), ("parent", "least")))
        .filter(F.col("node") != F.col("parent"))
        .distinct()
    )
