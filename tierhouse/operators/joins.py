"""Joins that filter or enrich a large table. Null keys never match unless stated otherwise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.predicates import ColumnOrName, all_of, as_column, non_null
from tierhouse.operators.skew import aggregate_for_skew_join


def lookup(
    df: DataFrame,
    foreign_key: ColumnOrName,
    lookup_df: DataFrame,
    key: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Left join `lookup_df` where its `key` equals `foreign_key`; `columns` maps output names to lookup columns.

    Unmatched rows are kept with nulls, and rows with multiple matches appear once per match. Spark cannot split
    one key's matches across tasks in this join; use `inner_lookup` when the fan-out may be large.
    """
    return df.join(
        _entries(lookup_df, key, columns),
        as_column(foreign_key) == F.col("_entry"),
        "left",
    ).drop("_entry")


def inner_lookup(
    df: DataFrame,
    foreign_key: str,
    lookup_df: DataFrame,
    key: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Like `lookup`, but use a null-safe inner join.

    `lookup_df` must have a row for every `foreign_key` value in `df`, including null, even if it holds only nulls.

    Adaptive query execution (AQE) can split either side of a skewed inner join if both read directly from a shuffle.
    A lookup-specific hash in the join keys forces that shuffle, so the join cannot share an earlier join's stage.
    """
    seed = F.lit(",".join(columns))
    join_key = F.col(foreign_key).cast(lookup_df.schema[key].dataType)
    join_condition = (
        F.xxhash64(seed, join_key) == F.xxhash64(seed, "_entry")
    ) & join_key.eqNullSafe(F.col("_entry"))
    return df.join(_entries(lookup_df, key, columns), join_condition).drop("_entry")


def _entries(lookup_df: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    return lookup_df.select(
        F.col(key).alias("_entry"),
        *(F.col(name).alias(alias) for alias, name in columns.items()),
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key exists in `other`."""
    return _filter_by_keys(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key does not exist in `other`."""
    return _filter_by_keys(df, other, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = aggregate_for_skew_join(
        other.filter(non_null(*keys)), keys
    ).withColumnsRenamed({key: f"_other_{key}" for key in keys})
    return df.join(
        other_keys, all_of(F.col(key) == F.col(f"_other_{key}") for key in keys), how
    )


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `semi_join`, but null keys match each other, as in `groupBy`."""
    return _filter_by_keys_null_safe(df, other, keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `anti_join`, but null keys match each other, as in `groupBy`."""
    return _filter_by_keys_null_safe(df, other, keys, "left_anti")


def _filter_by_keys_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = aggregate_for_skew_join(other, keys).withColumnsRenamed(
        {key: f"_group_{key}" for key in keys}
    )
    return df.join(
        other_keys,
        all_of(F.col(key).eqNullSafe(F.col(f"_group_{key}")) for key in keys),
        how,
    )


def find_keys_exceeding_count(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    """Return the keys that have more than `threshold` rows."""
    return (
        aggregate_for_skew_join(df, keys, F.count("*").alias("_rows"))
        .filter(F.col("_rows") > threshold)
        .drop("_rows")
    )


def with_last_time(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time: str, output_col: str
) -> DataFrame:
    """Add the latest event `time` for each row's key as `output_col`."""
    return df.join(
        aggregate_for_skew_join(events, keys, F.max(time).alias(output_col)),
        list(keys),
        "left",
    ).select(*df.columns, output_col)


def drop_overtaken(
    df: DataFrame,
    activity_time: ColumnOrName,
    deletions: DataFrame,
    keys: Sequence[str],
    time: str,
) -> DataFrame:
    """Drop rows whose `activity_time` is strictly before their key's latest deletion. Null times drop nothing."""
    last_deletions = aggregate_for_skew_join(
        deletions, keys, F.max(time).alias("_deleted_at")
    )
    last_deletions = last_deletions.withColumnsRenamed(
        {key: f"_deleted_{key}" for key in keys}
    )
    keys_match = all_of(F.col(key) == F.col(f"_deleted_{key}") for key in keys)
    precedes_deletion = keys_match & (F.col("_active_at") < F.col("_deleted_at"))
    return (
        df.withColumn("_active_at", as_column(activity_time))
        .join(last_deletions, precedes_deletion, "left_anti")
        .drop("_active_at")
    )


def filter_by_all_children(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    predicate: Column,
    count_col: str,
) -> DataFrame:
    """Keep parents with no child that fails `predicate`, and add their child count as `count_col`.

    Parents without children are kept, and a null predicate result does not count as a failure.
    """
    child_counts = aggregate_for_skew_join(
        children,
        keys,
        F.count("*").alias(count_col),
        F.count_if(~predicate).alias("_failed"),
    )
    return (
        parents.join(child_counts, list(keys), "left")
        .fillna(0, [count_col, "_failed"])
        .filter(F.col("_failed") == 0)
        .drop("_failed")
    )
