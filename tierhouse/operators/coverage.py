"""Date coverage of SCD Type 2 histories: range compaction, validation and daily counts.

A sweep-line approach avoids comparing versions pairwise or exploding them into days. Versions are aggregated
by their begin and end dates, and a window runs over those dates. Each window partition contains at most one
row per calendar date, regardless of how many versions a key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierhouse.functions.predicates import is_true
from tierhouse.operators.history import BEGIN, END, is_open


def _is_non_empty_range() -> Column:
    return F.col(BEGIN) < F.col(END)


def _timeline_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_day")


def _count_range_boundaries(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count versions opened and closed per key and boundary date, with a running count of valid versions."""
    endpoints = F.array(
        F.struct(F.col(BEGIN).alias("_day"), F.lit(True).alias("_begins")),
        F.struct(F.col(END).alias("_day"), F.lit(False).alias("_begins")),
    )
    return (
        history.filter(_is_non_empty_range())
        .select(*keys, F.inline(endpoints))
        .groupBy(*keys, "_day")
        .agg(
            F.count_if("_begins").alias("_opened"),
            F.count_if(~F.col("_begins")).alias("_closed"),
        )
        .withColumn(
            "_valid",
            F.sum(F.col("_opened") - F.col("_closed")).over(_timeline_window(keys)),
        )
    )


def merge_ranges(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent date ranges into one row per key and contiguous range."""
    # Sorting on a hash first avoids comparing every key column.
    window = Window.partitionBy("_hash", *keys).orderBy(BEGIN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        history.filter(_is_non_empty_range())
        .groupBy(*keys, BEGIN)
        .agg(F.max(END).alias(END))
        .withColumn("_hash", F.xxhash64(*keys))
        .withColumns(
            {
                "_reached": F.max(END).over(preceding_window),
                "_last": F.max(END).over(full_window),
            }
        )
        .filter(~is_true(F.col(BEGIN) <= F.col("_reached")))
        .select(
            *keys,
            BEGIN,
            F.coalesce(F.lead("_reached").over(window), "_last").alias(END),
        )
    )


def audit_ranges(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total, open, empty and overlapping versions and gap days per key, and add an `is_sound` flag."""
    window = _timeline_window(keys)
    # A version has no overlap if it is the only valid one on its begin date and it ends at the next boundary.
    has_no_overlap = (
        (F.col("_valid") == 1)
        & (F.col("_opened") == 1)
        & (F.lead("_closed").over(window) == 1)
    )
    gap_days = F.when(
        F.col("_valid") == 0, F.datediff(F.lead("_day").over(window), "_day")
    )
    boundaries = _count_range_boundaries(history, keys).select(
        *keys, has_no_overlap.alias("_alone"), gap_days.alias("_gap")
    )
    versions = history.select(
        *keys, is_open().alias("_open"), _is_non_empty_range().alias("_covers")
    )
    is_consistent = (
        (F.col("open_count") <= 1)
        & (F.col("empty_count") == 0)
        & (F.col("overlap_count") == 0)
    )
    return (
        versions.unionByName(boundaries, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("_covers").alias("version_count"),
            F.count_if("_open").alias("open_count"),
            F.count_if(~F.col("_covers")).alias("empty_count"),
            (F.count_if("_covers") - F.count_if("_alone")).alias("overlap_count"),
            F.coalesce(F.sum("_gap"), F.lit(0)).alias("gap_days"),
        )
        .withColumn("is_sound", is_consistent)
    )


def count_keys_by_day(
    history: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count distinct keys with a valid version per group and day in the inclusive range, omitting zero counts."""
    clipped = history.withColumns(
        {
            BEGIN: F.greatest(BEGIN, F.lit(start_date)),
            END: F.least(END, F.lit(end_date + timedelta(days=1))),
        }
    )
    boundaries = _count_range_boundaries(
        merge_ranges(clipped, [*group_cols, *keys]), group_cols
    )
    return (
        boundaries.withColumn(
            "_until", F.date_sub(F.lead("_day").over(_timeline_window(group_cols)), 1)
        )
        .filter(F.col("_valid") > 0)
        .select(
            F.explode(F.sequence("_day", "_until")).alias("day"),
            *group_cols,
            F.col("_valid").alias("key_count"),
        )
    )
