"""Row-level transformations that do not require a shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.predicates import is_true

# Metadata columns added on load: the ingestion period and the soft-delete flag.
PERIOD = "etl_time"
DELETED = "record_is_delete"

# The reporting period of a data mart row.
STAT_TIME = "stat_time"


def in_snapshot(period: str) -> str:
    """Return the name of the boolean column that marks the snapshot for `period` in a multi-snapshot DataFrame."""
    return f"in_{period}"


def scan_period(df: DataFrame, period: str) -> DataFrame:
    """Return the rows of one period. On a partitioned table, only that partition is read."""
    return df.filter(F.col(PERIOD) == period)


def through_period(df: DataFrame, period: str) -> DataFrame:
    """Return the rows ingested up to and including `period`."""
    return df.filter(F.col(PERIOD) <= period)


def before_period(df: DataFrame, period: str) -> DataFrame:
    """Return the rows ingested before `period`."""
    return df.filter(F.col(PERIOD) < period)


def mark_not_deleted(df: DataFrame) -> DataFrame:
    """Convert raw rows to detail rows by setting the soft-delete flag to 0."""
    return df.withColumn(DELETED, F.lit(0))


def filter_not_deleted(df: DataFrame) -> DataFrame:
    """Return the detail rows that are not soft-deleted."""
    return df.filter(F.col(DELETED) == 0)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a `label_col` column with each row's source name."""
    return union_by_name(
        *(
            df.select(F.lit(name).alias(label_col), "*")
            for name, df in dfs_by_name.items()
        )
    )


def delete_where(df: DataFrame, condition: Column | str) -> DataFrame:
    """Apply SQL DELETE semantics: drop rows where the condition is true and keep those where it is false or null."""
    return df.filter(~is_true(condition))


def update_where(
    df: DataFrame, condition: Column | str, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply SQL UPDATE semantics: evaluate the condition and assignments on the old values, keeping column types."""
    should_update = is_true(condition)
    return df.withColumns(
        {
            name: F.when(should_update, value.cast(df.schema[name].dataType)).otherwise(
                F.col(name)
            )
            for name, value in assignments.items()
        }
    )
