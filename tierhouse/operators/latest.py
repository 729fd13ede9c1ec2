"""Ranking: the latest rows of each key, and the first rows of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.predicates import ColumnOrName, any_of, as_column, non_null
from tierhouse.operators.rows import union_by_name
from tierhouse.operators.skew import aggregate_for_skew_join


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    contenders: DataFrame | None = None,
    ends_in_id: bool = False,
) -> DataFrame:
    """Each key's top rows by `order`, descending with nulls last. Ties all stay; null is a key like any other.

    The result is that of `rank() = 1`, but no key's rows have to meet in one task, however many of them
    tie: the top rank is found by an aggregate over the narrow columns and then joined back.

    With `contenders`, the top rank is sought among those rows, and the rows of `df` that have it are returned.

    If the order `ends_in_id`, rows that have that id are joined back on it. A table in buckets of the id then stays
    where it is, at the price of a second scan for the rows without one.
    """
    ranks = [
        as_column(column).alias(f"_rank_{position}")
        for position, column in enumerate(order)
    ]
    tops = aggregate_for_skew_join(
        df if contenders is None else contenders,
        keys,
        F.max(F.struct(*ranks)).alias("_best"),
    )
    tops = tops.select(F.struct(*keys, "_best.*").alias("_top"))
    # `between` compares the values exactly without becoming a join key.
    is_top = F.struct(*keys, *ranks).between(F.col("_top"), F.col("_top"))

    def by_hash(rows: DataFrame, sought: DataFrame) -> DataFrame:
        # Key and rank together spread a hot key over all partitions, and one number sorts and probes fastest.
        hashed = rows.withColumn("_hash", F.xxhash64(F.struct(*keys, *ranks)))
        return hashed.join(
            sought, (F.col("_hash") == F.xxhash64("_top")) & is_top, "left_semi"
        ).drop("_hash")

    if not ends_in_id:
        return by_hash(df, tops)
    row_id = as_column(order[-1])
    top_id = F.col(f"_top._rank_{len(order) - 1}")
    by_id = df.filter(row_id.isNotNull()).join(
        tops, (row_id == top_id) & is_top, "left_semi"
    )
    return by_id.union(
        by_hash(df.filter(row_id.isNull()), tops.filter(top_id.isNull()))
    )


def get_latest_or_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sought: DataFrame | None = None,
) -> DataFrame:
    """`latest`, and for each key in `sought` that has no rows, one row of nulls. A null key then has only that row.

    The blank rows enter the ranking below all others, so no further join is needed to tell which keys lack rows.
    """
    if sought is None:
        return latest(df, keys, order)
    real = df.filter(non_null(*keys)).withColumn("_real", F.lit(True))
    return latest(
        union_by_name(real, sought.select(*keys).distinct()), keys, ["_real", *order]
    ).drop("_real")


def get_latest_as_of(
    df: DataFrame, keys: Sequence[str], rank: Column, moments: Sequence[str]
) -> DataFrame:
    """Each key's rows of the greatest non-null `rank` at each of several moments, for about the cost of one.

    `moments` names one boolean column per moment, true for the rows that exist then. In the result it is true
    for those that are on top then, and rows that never are have gone.
    """
    ranked = df.withColumns({"_group": F.struct(*keys), "_rank": rank})
    bests = [
        F.max(F.when(F.col(moment), F.col("_rank"))).alias(f"_best_{moment}")
        for moment in moments
    ]
    on_top = {
        moment: F.col(moment) & (F.col("_rank") == F.col(f"_best_{moment}"))
        for moment in moments
    }
    return (
        ranked.join(
            aggregate_for_skew_join(ranked, ["_group"], *bests), "_group", "left"
        )
        .withColumns(on_top)
        .filter(any_of(map(F.col, moments)))
        .select(*df.columns)
    )


def pivot_latest_values(
    name: str, value: str, order: Sequence[str], columns: Mapping[str, str]
) -> list[Column]:
    """Aggregates that pivot name-value rows: for each entry of `columns`, the latest value under that name.

    Ties in `order` go to the greatest value. A latest value that is null is not replaced by an older one.
    """
    entry = F.struct(*order, value)
    return [
        F.max(F.when(F.col(name) == wanted, entry))[value].alias(alias)
        for alias, wanted in columns.items()
    ]


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str) -> DataFrame:
    """The first `k` rows in `order`, numbered from 1. Each task passes on only its own first `k`."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias(position), "*")
    )


def top_k_ranks_per_key(
    df: DataFrame, keys: Sequence[str], count: str, k: int, rank: str
) -> DataFrame:
    """The rows whose `count` ranks among their key's `k` greatest. Ties share a rank and all stay.

    Ranks are worked out on each key's distinct counts, which are few however many rows tie.
    """
    greater = (
        Window.partitionBy("_group")
        .orderBy(F.desc(count))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    grouped = df.withColumn("_group", F.struct(*keys))
    ranks = (
        grouped.groupBy("_group", count)
        .agg(F.count("*").alias("_ties"))
        .select(
            "_group",
            count,
            (F.coalesce(F.sum("_ties").over(greater), F.lit(0)) + 1).alias(rank),
        )
        .filter(F.col(rank) <= k)
    )
    return grouped.join(ranks, ["_group", count]).select(
        *df.columns, F.col(rank).cast("int")
    )
