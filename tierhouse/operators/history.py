"""Build and query slowly changing dimension (SCD) Type 2 histories.

A version is valid from its begin date (inclusive) to its end date (exclusive). Attributes are compared with
exact, null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.periods import period_start_date
from tierhouse.functions.predicates import is_true, non_null
from tierhouse.operators.joins import find_keys_exceeding_count, semi_join, anti_join
from tierhouse.operators.latest import get_latest_as_of
from tierhouse.operators.rows import PERIOD, in_snapshot, union_by_name, update_where
from tierhouse.operators.skew import aggregate_for_skew_join

BEGIN = "dw_beg_date"
END = "dw_end_date"
OPEN_END = date(9999, 12, 31)


def is_open() -> Column:
    """True for versions that have not ended."""
    return F.col(END) == OPEN_END


def valid_on(day: Column | date) -> Column:
    """True for versions that are valid on `day`. Empty and reversed ranges are never valid."""
    return (F.col(BEGIN) <= day) & (F.col(END) > day)


def empty_history(snapshot: DataFrame) -> DataFrame:
    """Return an empty history with the snapshot's schema plus the begin and end date columns."""
    return snapshot.limit(0).withColumns({BEGIN: F.lit(OPEN_END), END: F.lit(OPEN_END)})


def roll_back_history(history: DataFrame, day: date) -> DataFrame:
    """Undo the loads from `day` onwards: drop the versions they opened and reopen those they closed."""
    return update_where(
        history.filter(F.col(BEGIN) < day), F.col(END) >= day, {END: F.lit(OPEN_END)}
    )


def find_snapshot_conflicts(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the snapshot rows with a duplicate or null key."""
    duplicate_keys = find_keys_exceeding_count(snapshot, keys, 1)
    return semi_join(snapshot, duplicate_keys, keys).unionByName(
        snapshot.filter(~non_null(*keys))
    )


def apply_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    day: date,
    conflicts: DataFrame | None = None,
) -> DataFrame:
    """Roll back the history to before `day` and merge that day's full snapshot of keys and attributes.

    Open versions that match their key's snapshot row stay open. Those that changed or are missing from the
    snapshot are closed on `day`, and new or changed keys get a new version. Keys in `conflicts` keep their
    rolled-back state; if not supplied, conflicts are computed with `find_snapshot_conflicts`. Closed versions
    pass through without a shuffle.
    """
    conflicts = (
        find_snapshot_conflicts(snapshot, keys) if conflicts is None else conflicts
    )
    state = F.struct(*snapshot.drop(*keys).columns).alias("_state")
    snapshot_states = anti_join(
        snapshot.filter(non_null(*keys)), conflicts, keys
    ).select(*keys, state)
    conflict_keys = aggregate_for_skew_join(conflicts, keys).withColumn(
        "_held", F.lit(True)
    )

    rolled_back = roll_back_history(history, day)
    current = rolled_back.filter(is_open())
    stays_open = is_true(F.col("_held") | (state == F.col("_state")))
    updated = update_where(
        current.join(union_by_name(snapshot_states, conflict_keys), list(keys), "left"),
        ~stays_open,
        {END: F.lit(day)},
    )

    new_versions = anti_join(
        snapshot_states, current.select(*keys, state), [*keys, "_state"]
    )
    new_versions = new_versions.select(
        *keys, "_state.*", F.lit(day).alias(BEGIN), F.lit(OPEN_END).alias(END)
    )
    return (
        rolled_back.filter(~is_open())
        .unionByName(updated.select(*history.columns))
        .unionByName(new_versions)
    )


def get_period_states(
    raw_df: DataFrame, keys: Sequence[str], time: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the latest row per non-null key and period, by `time` then `attributes` (descending, nulls last)."""
    return (
        raw_df.filter(non_null(*keys))
        .groupBy(*keys, PERIOD)
        .agg(F.max(F.struct(time, *attributes)).alias("_top"))
        .select(*keys, PERIOD, "_top.*")
    )


def build_history_from_states(
    states: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Build a gapless history from the output of `get_period_states`, with one version per state change.

    Each key's window partition contains at most one row per daily period.
    """
    window = Window.partitionBy(*keys).orderBy(PERIOD)
    state = F.struct(*attributes)
    return (
        states.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(window)))
        .filter("_changed")
        .withColumn(BEGIN, period_start_date(PERIOD))
        .select(
            *keys,
            *attributes,
            BEGIN,
            F.coalesce(F.lead(BEGIN).over(window), F.lit(OPEN_END)).alias(END),
        )
    )


def snapshots_on(
    history: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    days: Sequence[date],
) -> DataFrame:
    """Return the distinct states valid on each of `days`. Overlapping versions resolve to the latest begin date."""
    dates_by_flag = {in_snapshot(f"{day:%Y%m%d}"): day for day in days}
    flagged = history.withColumns(
        {flag: valid_on(day) for flag, day in dates_by_flag.items()}
    )
    return (
        get_latest_as_of(flagged, keys, F.col(BEGIN), list(dates_by_flag))
        .groupBy(*keys, *attributes)
        .agg(
            F.array(
                *(F.when(F.bool_or(flag), day) for flag, day in dates_by_flag.items())
            ).alias("_days")
        )
        .select(F.explode("_days").alias("snapshot_date"), *keys, *attributes)
        .filter(non_null("snapshot_date"))
    )


def changes_between(
    history: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    from_date: date,
    to_date: date,
) -> DataFrame:
    """Return states valid on only one of two dates, labelled 'removed', 'changed_from', 'changed_to' or 'added'."""
    valid_versions = history.filter(valid_on(from_date) | valid_on(to_date))
    valid_before = F.bool_or(valid_on(from_date))
    valid_after = F.bool_or(valid_on(to_date))
    changed = (
        valid_versions.groupBy(*keys, *attributes)
        .agg(valid_before.alias("_before"), valid_after.alias("_after"))
        .filter(F.col("_before") != F.col("_after"))
    )
    change_type = (
        F.when(F.col("_before") & F.col("_lasts"), "changed_from")
        .when(F.col("_before"), "removed")
        .when(F.col("_lasts"), "changed_to")
        .otherwise("added")
    )
    key_presence = aggregate_for_skew_join(
        valid_versions, keys, (valid_before & valid_after).alias("_lasts")
    )
    return changed.join(key_presence, list(keys)).select(
        *keys, *attributes, change_type.alias("change_type")
    )


def join_point_in_time(
    facts: DataFrame, time: str, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each fact to every version of its key that was valid on the date of `time`.

    Unmatched facts are kept with nulls. The range condition is evaluated only on distinct (key, day) pairs,
    and facts are then equi-joined on those pairs, so a hot key's facts are never paired with all its versions.
    """
    dated_facts = facts.withColumn("_day", F.col(time).cast("date"))
    join_keys = [*keys, "_day"]
    valid_versions = history.join(
        dated_facts.select(*join_keys).distinct(), list(keys)
    ).filter(valid_on(F.col("_day")))
    return dated_facts.join(valid_versions, join_keys, "left").select(
        *facts.columns, *history.drop(*keys).columns
    )
