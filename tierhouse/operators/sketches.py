"""Approximate aggregations using bounded-size sketches. Each takes one pass and shuffles only the sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.periods import Grain
from tierhouse.operators.rows import PERIOD, union_by_name

# 2**14 HyperLogLog registers: about 8 KB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _hash_value(column: str) -> Column:
    """Hash non-null values to 64 bits, because HLL sketches support only a few types and ignore empty strings."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def build_period_sketches(df: DataFrame, column: str) -> DataFrame:
    """Build an HLL sketch (`summary`) of the distinct non-null values of `column` for each period."""
    return df.groupBy(PERIOD).agg(
        F.hll_sketch_agg(_hash_value(column), HLL_LG_CONFIG_K).alias("summary")
    )


def estimate_distinct_counts(sketches: DataFrame, output_col: str) -> DataFrame:
    """Merge daily sketches to estimate distinct counts per day ('D'), per month ('M') and overall ('ALL')."""
    periods_by_grain = {
        "D": F.col(PERIOD),
        "M": F.substring(PERIOD, 1, Grain.MONTH.width),
        "ALL": F.lit("ALL"),
    }
    rollup_levels = [
        F.struct(F.lit(grain).alias("grain"), period.alias("stat_time"))
        for grain, period in periods_by_grain.items()
    ]
    return (
        sketches.select(F.inline(F.array(*rollup_levels)), "summary")
        .groupBy("grain", "stat_time")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).alias(output_col))
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    count: str,
) -> DataFrame:
    """Count non-null values and estimate the named quantiles per key, with a rank error of at most 0.01%."""
    estimates = F.percentile_approx(column, list(quantiles.values()), accuracy=10_000)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias(count),
            *(
                estimates[position].alias(name)
                for position, name in enumerate(quantiles)
            ),
        )
    )


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find the values of `column`, including null, with a relative frequency of about `min_support` or more.

    Every value at or above `min_support` is returned, and none below half of it. A frequent-items sketch with
    m counters has an error below 3.5 / m of the row count; m is sized to limit that to `min_support / 4`.
    """
    max_error = min_support / 4
    num_counters = math.ceil(4 / max_error)
    num_candidates = math.ceil(2 / min_support)
    top_items = F.call_function(
        "approx_top_k", F.col(column), F.lit(num_candidates), F.lit(num_counters)
    )
    return (
        df.agg(top_items.alias("_top"), F.count("*").alias("table_rows"))
        .select(F.inline("_top").alias(column, "row_estimate"), "table_rows")
        .filter(
            F.col("row_estimate") >= (min_support - max_error) * F.col("table_rows")
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: null count, estimated distinct count and, for strings, empty count and max length."""
    string_positions = [
        position
        for position, (_, dtype) in enumerate(df.dtypes, 1)
        if dtype == "string"
    ]
    cells = [
        F.struct(
            F.lit(position).alias("column_position"),
            _hash_value(name).alias("fingerprint"),
            (
                F.length(name)
                if position in string_positions
                else F.lit(None).cast("int")
            ).alias("length"),
        )
        for position, name in enumerate(df.columns, 1)
    ]
    position = F.col("column_position")
    # Append an all-null row, excluded from the counts, so an empty table still produces a group per column.
    padded = union_by_name(df, df.sparkSession.range(1, numPartitions=1).select())
    return (
        padded.select(F.array(*cells).alias("cells"))
        .select(F.inline_outer("cells"))
        .groupBy(position)
        .agg(
            (F.count_if(F.col("fingerprint").isNull()) - 1).alias("null_count"),
            F.when(
                position.isin(string_positions), F.count_if(F.col("length") == 0)
            ).alias("empty_count"),
            F.max("length").alias("max_length"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg("fingerprint", HLL_LG_CONFIG_K)
            ).alias("distinct_estimate"),
        )
        .select(F.element_at(F.lit(df.columns), position).alias("column_name"), "*")
    )
