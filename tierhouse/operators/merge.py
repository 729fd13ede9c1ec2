"""Merge a period's rows (the delta) into a keyed detail table.

A merge replaces whole rows and applies the delta as is, without deduplicating it or comparing its timestamps
with the target's. Only the delta's keys are joined, so the target is not shuffled when those keys are few
enough to broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.predicates import all_of, non_null
from tierhouse.operators.joins import anti_join, with_last_time
from tierhouse.operators.latest import get_latest_as_of
from tierhouse.operators.rows import (
    DELETED,
    PERIOD,
    delete_where,
    in_snapshot,
    through_period,
    update_where,
)
from tierhouse.operators.skew import aggregate_for_skew_join


def upsert(
    target: DataFrame, delta: DataFrame, keys: Sequence[str], *periods: str
) -> DataFrame:
    """Return all rows of a delta covering one or more periods, plus target rows whose key is not in the delta.

    Target rows with a null in their key never match, so they bypass the join and are kept. Those already in one
    of `periods` come from an earlier attempt at this merge and are dropped to keep it idempotent.
    """
    null_key_rows = delete_where(
        target.filter(~non_null(*keys)), F.col(PERIOD).isin(*periods)
    )
    return (
        anti_join(target.filter(non_null(*keys)), delta, keys)
        .union(null_key_rows)
        .unionByName(delta)
    )


def upsert_on(
    target: DataFrame,
    delta: DataFrame,
    condition: str,
    period: str,
    keys: Sequence[str] = (),
    greatest: str | None = None,
) -> DataFrame:
    """Return all delta rows, plus unmatched target rows that were not loaded in `period`.

    A target row `a` matches a delta row `b` if the SQL expressions in `keys` are equal on both and the SQL
    `condition` over `a` and `b` is true. Together they must include at least one equi-join predicate.
    Otherwise Spark would use a nested loop join, so ValueError is raised.

    If the condition is only a lower bound on one delta column, such as `a.time <= b.time`, pass that column
    as `greatest`. Each target row is then compared with the column's maximum instead of every delta row for
    its key, which keeps the work on a hot key linear.
    """
    key_exprs = {f"_match_{position}": F.expr(key) for position, key in enumerate(keys)}
    existing = delete_where(target, F.col(PERIOD) == period).withColumns(key_exprs)
    incoming = delta.withColumns(key_exprs)
    if greatest:
        max_expr = F.max(greatest).alias(greatest)
        incoming = (
            aggregate_for_skew_join(incoming, list(key_exprs), max_expr)
            if key_exprs
            else incoming.agg(max_expr)
        )
    join_condition = all_of(
        [
            *(F.col(f"a.{name}") == F.col(f"b.{name}") for name in key_exprs),
            F.expr(condition),
        ]
    )
    unmatched = existing.alias("a").join(
        incoming.alias("b"), join_condition, "left_anti"
    )
    if not keys and not greatest and _is_nested_loop_join(unmatched):
        raise ValueError(
            f"the condition {condition!r} needs an equality between the old rows and the delta"
        )
    return unmatched.drop(*key_exprs).unionByName(delta)


def _is_nested_loop_join(joined: DataFrame) -> bool:
    """Check whether the outermost join is planned as a nested loop, meaning Spark found no equi-join keys."""
    outermost_join = re.search(
        r"\w+Join", joined._jdf.queryExecution().sparkPlan().toString()
    )
    return bool(outermost_join) and "NestedLoop" in outermost_join[0]


def current_rows(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from its latest period, a single-pass equivalent of merging all periods in order.

    All rows with a null in their key are kept. Joining on both key and period spreads a hot key, and the
    null key, across as many partitions as it has periods.
    """
    period_number = F.col(PERIOD).cast("bigint")
    latest_periods = aggregate_for_skew_join(
        raw_df.filter(non_null(*keys)), keys, F.max(period_number).alias("_newest")
    )
    latest_periods = latest_periods.withColumnsRenamed(
        {key: f"_newest_{key}" for key in keys}
    )
    is_latest = all_of(
        [
            *(F.col(key) == F.col(f"_newest_{key}") for key in keys),
            period_number == F.col("_newest"),
        ]
    )
    return (
        raw_df.join(latest_periods, is_latest, "left")
        .filter(non_null("_newest") | ~non_null(*keys))
        .select(*raw_df.columns)
    )


def current_rows_at(
    raw_df: DataFrame, keys: Sequence[str], periods: Sequence[str]
) -> DataFrame:
    """Compute `current_rows` as of several periods in one pass, with an `in_snapshot` flag column for each."""
    snapshot_flags = {
        in_snapshot(period): F.col(PERIOD) <= period for period in periods
    }
    # Group null-key rows by period so that they all tie and none replaces another.
    null_key_period = F.when(~non_null(*keys), F.col(PERIOD))
    flagged = through_period(raw_df, max(periods)).withColumns(
        {**snapshot_flags, "_keyless": null_key_period}
    )
    return get_latest_as_of(
        flagged, [*keys, "_keyless"], F.col(PERIOD).cast("bigint"), list(snapshot_flags)
    ).drop("_keyless")


def flag_deleted(
    df: DataFrame,
    deletions: DataFrame,
    keys: Sequence[str],
    modified_at_col: str,
    deleted_at_col: str,
) -> DataFrame:
    """Soft-delete rows deleted in the source, unless they are known to have been modified after the deletion."""
    with_deletion_time = with_last_time(
        df, deletions, keys, deleted_at_col, "_deleted_at"
    )
    is_deleted = F.col("_deleted_at") >= F.coalesce(modified_at_col, "_deleted_at")
    return update_where(with_deletion_time, is_deleted, {DELETED: F.lit(1)}).drop(
        "_deleted_at"
    )
