"""Aggregation that keeps adjacent joins eligible for skew join optimization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` for use in a join on those keys. With no aggregates, return the distinct keys.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides read directly from a
    shuffle. A plain `groupBy` on the join keys shares the join's stage, which sends all rows of a hot key on
    the other side to one task. Grouping on a struct of the keys gives the join its own shuffle, with one row
    per key, and lets Spark measure that side before deciding whether to broadcast it. The leading hash makes
    sorting cheap when the aggregate is sort-based.
    """
    group_cols = [F.xxhash64(*keys).alias("_hash"), F.struct(*keys).alias("_key")]
    grouped = (
        df.groupBy(*group_cols).agg(*aggregates)
        if aggregates
        else df.select(*group_cols).distinct()
    )
    return grouped.select("_key.*", *grouped.columns[len(group_cols) :])
