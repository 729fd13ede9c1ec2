"""Data quality checks on load inputs and outputs: keys, referential integrity, volumes and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.periods import period_start_date, periods_between
from tierhouse.functions.predicates import ColumnOrName, as_column, non_null
from tierhouse.operators.rows import DELETED, PERIOD

DAYS_PER_WEEK = 7


def _coalesce_zero(aggregate: Column) -> Column:
    return F.coalesce(aggregate, F.lit(0))


def count_rows_by_period(df: DataFrame) -> DataFrame:
    """Count total and live (non-deleted) rows per period. Without a soft-delete column, all rows are live."""
    is_live = F.col(DELETED) == 0 if DELETED in df.columns else F.lit(True)
    return df.groupBy(PERIOD).agg(
        F.count("*").alias("row_count"), F.count_if(is_live).alias("live_count")
    )


def audit_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of null keys, duplicate keys and duplicates with conflicting values."""
    payload = F.struct(*(name for name in df.columns if name not in (PERIOD, DELETED)))
    has_key = non_null(*keys)
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("_rows"),
            (F.min(payload) != F.max(payload)).alias("_differs"),
        )
        .agg(
            _coalesce_zero(F.sum("_rows")).alias("row_count"),
            _coalesce_zero(F.sum(F.when(~has_key, F.col("_rows")))).alias(
                "null_key_rows"
            ),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if(has_key & (F.col("_rows") > 1)).alias("repeated_keys"),
            F.count_if(has_key & F.col("_differs")).alias("conflicting_keys"),
            _coalesce_zero(F.max(F.when(has_key, F.col("_rows")))).alias(
                "max_rows_per_key"
            ),
        )
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null values of `key`, cast to string, with their row counts."""
    return (
        df.filter(non_null(key))
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.col(key).cast("string").alias("key_value"), "row_count")
    )


def find_orphan_values(
    df: DataFrame, foreign_key: ColumnOrName, reference_df: DataFrame, key: str
) -> DataFrame:
    """Return foreign key values missing from `reference_df`, including null, as strings with their row counts."""
    value_counts = df.groupBy(as_column(foreign_key).alias("missing_value")).agg(
        F.count("*").alias("row_count")
    )
    reference_keys = reference_df.select(F.col(key).alias("missing_value")).distinct()
    return value_counts.join(reference_keys, "missing_value", "left_anti").select(
        F.col("missing_value").cast("string"), "row_count"
    )


def diff_row_counts(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between two DataFrames with the same columns."""
    combined = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    return (
        combined.groupBy(*left.columns)
        .agg(
            F.count_if("_left").alias(left_count_col),
            F.count_if(~F.col("_left")).alias(right_count_col),
        )
        .filter(F.col(left_count_col) != F.col(right_count_col))
    )


def find_changed_groups(old: DataFrame, new: DataFrame, group: Column) -> DataFrame:
    """Return the values of `group` whose rows differ between two DataFrames with the same columns.

    Groups are compared by the sum of their 64-bit row hashes to avoid shuffling the rows themselves.
    """

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        row_hash = F.xxhash64(*old.columns, *map(F.isnull, old.columns))
        return df.select(group, (row_hash.cast("decimal(20, 0)") * sign).alias("_hash"))

    hashes = compute_signed_hashes(old, -1).union(compute_signed_hashes(new, 1))
    return (
        hashes.groupBy(hashes.columns[0])
        .agg(F.sum("_hash").alias("_hash"))
        .filter(F.col("_hash") != 0)
        .drop("_hash")
    )


def compute_merge_stats(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-period insert and update counts for merging the periods in order, without running the merges.

    The partitions of both windows contain at most one row per period.
    """
    has_key = non_null(*keys)
    replaced_count = F.when(
        has_key, F.lag("_rows").over(Window.partitionBy(*keys).orderBy(PERIOD))
    )
    net_row_change = F.col("delta_rows") - F.col("replaced_rows")
    return (
        raw_df.groupBy(*keys, PERIOD)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_replaced", replaced_count)
        .groupBy(PERIOD)
        .agg(
            F.sum("_rows").alias("delta_rows"),
            _coalesce_zero(F.sum(F.when(~has_key, F.col("_rows")))).alias(
                "null_key_rows"
            ),
            F.count_if(has_key & F.col("_replaced").isNull()).alias("inserted_keys"),
            F.count("_replaced").alias("updated_keys"),
            _coalesce_zero(F.sum("_replaced")).alias("replaced_rows"),
        )
        .withColumn("table_rows", F.sum(net_row_change).over(Window.orderBy(PERIOD)))
    )


def find_stale_overwrites(
    raw_df: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Return the keys whose latest period has an older `time` than one of their earlier periods."""
    earliest_first = -F.col(PERIOD).cast("bigint")
    current = F.col("_current")
    newest = F.col("_newest")
    return (
        raw_df.filter(non_null(*keys))
        .groupBy(*keys)
        .agg(
            F.max(F.struct(PERIOD, time)).alias("_current"),
            F.max(F.struct(time, earliest_first, PERIOD)).alias("_newest"),
        )
        .filter(~newest[time].eqNullSafe(current[time]))
        .select(
            *keys,
            current[PERIOD].alias("current_period"),
            current[time].alias(f"current_{time}"),
            newest[PERIOD].alias("newest_period"),
            newest[time].alias(f"newest_{time}"),
        )
    )


def profile_late_arrivals(raw_df: DataFrame, time: str) -> DataFrame:
    """Count rows per daily period, bucketed by the delay in days between event `time` and ingestion."""
    delay = F.col("_delay")
    return (
        raw_df.withColumn(
            "_delay", F.datediff(period_start_date(PERIOD), F.col(time).cast("date"))
        )
        .groupBy(PERIOD)
        .agg(
            F.count_if(delay <= 0).alias("on_time_rows"),
            F.count_if(delay.between(1, DAYS_PER_WEEK)).alias("late_week_rows"),
            F.count_if(delay > DAYS_PER_WEEK).alias("later_rows"),
            F.count_if(delay.isNull()).alias("untimed_rows"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def detect_volume_anomalies(raw_df: DataFrame, factor: int = 2) -> DataFrame:
    """Flag days that are missing or whose row count differs from the prior week's daily mean by over `factor` times.

    The windows contain one row per day.
    """
    counts = raw_df.groupBy(PERIOD).agg(F.count("*").alias("_rows"))
    window = Window.orderBy(PERIOD)
    # Fill in any missing days before each period.
    periods_since_previous = periods_between(F.coalesce("_previous", PERIOD), PERIOD)
    daily_counts = (
        counts.withColumn("_previous", F.lag(PERIOD).over(window))
        .select("*", F.explode(periods_since_previous).alias("_day"))
        .filter(~F.col("_day").eqNullSafe(F.col("_previous")))
        .select(
            F.col("_day").alias(PERIOD),
            F.when(F.col("_day") == F.col(PERIOD), F.col("_rows"))
            .otherwise(0)
            .alias("row_count"),
        )
    )
    row_count = F.col("row_count")
    prior_week_rows = F.col("prior_week_rows")
    trailing_sum = F.when(
        F.row_number().over(window) > DAYS_PER_WEEK,
        F.sum(row_count).over(window.rowsBetween(-DAYS_PER_WEEK, -1)),
    )
    alert = (
        F.when(row_count == 0, "missing")
        .when(DAYS_PER_WEEK * row_count > factor * prior_week_rows, "high")
        .when(factor * DAYS_PER_WEEK * row_count < prior_week_rows, "low")
        .otherwise("ok")
    )
    return daily_counts.withColumn("prior_week_rows", trailing_sum).withColumn(
        "alert", alert
    )
