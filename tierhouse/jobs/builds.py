"""Jobs that build dimensions, history tables and data marts from other tables.

Their rows come from a builder: either a function of the warehouse and the period, or a `SqlQuery`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.periods import (
    PERIOD_PLACEHOLDER,
    Grain,
    substitute_period,
    to_period,
)
from tierhouse.operators.audit import find_changed_groups
from tierhouse.operators.history import (
    apply_snapshot,
    empty_history,
    find_snapshot_conflicts,
)
from tierhouse.operators.joins import semi_join, anti_join
from tierhouse.operators.rows import STAT_TIME, in_snapshot, scan_period, union_by_name
from tierhouse.sources.buckets import BucketedTableWriter
from tierhouse.sources.scratch import materialize, temporary_folder
from tierhouse.sources.warehouse import Warehouse

Builder = Callable[[Warehouse, str], DataFrame]
RangeBuilder = Callable[[Warehouse, Sequence[str]], DataFrame]

MAX_SNAPSHOTS_PER_PASS = 16


@dataclass(frozen=True)
class SqlQuery:
    """A builder that runs a single Spark SQL query from a file.

    The query references the period as `:period`, each of `parameters` as `:name`, and each of `tables` as
    `IDENTIFIER(:name)`. Values are bound, never interpolated into the SQL. An unbound parameter raises an error.
    """

    file: str | Path
    tables: Mapping[str, str] = field(default_factory=dict)
    parameters: Mapping[str, Any] = field(default_factory=dict)

    def __call__(self, warehouse: Warehouse, period: str) -> DataFrame:
        query = Path(self.file).read_text(encoding="utf-8")
        if "${" in query:
            raise ValueError(
                f"{self.file}: write :name, since Spark silently blanks a ${{variable}} that is not set"
            )
        views = {name: f"{name}_{uuid.uuid4().hex}" for name in self.tables}
        with ExitStack() as cleanup:
            for name, table in self.tables.items():
                warehouse.read(substitute_period(table, period)).createTempView(
                    views[name]
                )
                cleanup.callback(warehouse.spark.catalog.dropTempView, views[name])
            return warehouse.spark.sql(
                query, args={**self.parameters, **views, "period": period}
            )


@dataclass(frozen=True)
class Refresh:
    """Fully refresh `target`, creating it if needed. Retains `backups` previous versions (all by default)."""

    rows: Builder
    target: str
    backups: int | None = None

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Commit the new table version and return it."""
        return (
            warehouse.versioned(self.target, self.backups)
            .replace(self.rows(warehouse, period), period)
            .read()
        )


@dataclass(frozen=True)
class Insert:
    """Insert rows into `target`, creating it if needed. Overwrites rows previously inserted under the same `part`."""

    rows: Builder
    target: str
    part: str = PERIOD_PLACEHOLDER

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Insert the period's rows and return the full table."""
        table = warehouse.versioned(self.target)
        return table.append(
            self.rows(warehouse, period), substitute_period(self.part, period)
        ).read()


@dataclass(frozen=True)
class ReloadMart:
    """Clear the partitions of the mart `target` from the period onward, then write the period's aggregates."""

    rows: Builder
    target: str

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Reload the period and return the full mart, with `stat_time` as its first column."""
        stats_df = (
            self.rows(warehouse, period)
            .drop(STAT_TIME)
            .select(F.lit(period).alias(STAT_TIME), "*")
        )
        mart = warehouse.partitioned(self.target).create(stats_df.schema, by=STAT_TIME)
        mart.reload_from(stats_df, period)
        return mart.read()


@dataclass(frozen=True)
class RestateMart:
    """Incrementally refresh the mart `target`, recomputing only the days affected by a merge into `source`.

    `summarise` aggregates detail rows into mart rows, whose `stat_time` must be the day of the `time` column. A day
    is affected if it contains a row loaded in the period, a row the period replaced, or any other row that changed
    in `source` since the version the mart was built from, such as after a redelivery or a rollback. The mart's
    `restated_by` column holds the period that last restated each row, if any.
    """

    source: str
    keys: Sequence[str]
    time: str
    summarise: Callable[[DataFrame], DataFrame]
    target: str

    def rebuild(self, warehouse: Warehouse) -> DataFrame:
        """Recompute every day and return the mart."""
        source = warehouse.versioned(self.source)
        version = source.current()
        mart_df = self.summarise(source.read(version)).withColumn(
            "restated_by", F.lit(None).cast("string")
        )
        return (
            warehouse.versioned(self.target)
            .replace(mart_df, built_from=version.number)
            .read()
        )

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Update the mart to reflect the period's merge and return it.

        Falls back to a full rebuild if the mart does not exist or its source version is no longer retained.
        """
        source = warehouse.versioned(self.source)
        mart = warehouse.versioned(self.target)
        built_from = mart.exists() and mart.current().built_from
        if not built_from or not source.is_stored(base := source.version(built_from)):
            return self.rebuild(warehouse)

        current = source.current()
        old_df = source.read(base)
        new_df = source.read(current)
        delta_df = scan_period(new_df, period)
        day = to_period(self.time).alias(STAT_TIME)
        days = [
            df.select(day)
            for df in (
                delta_df,
                semi_join(old_df, delta_df, self.keys),
                scan_period(old_df, period),
            )
        ]
        is_next_version = (current.parent, current.label) == (base.number, period)
        if current.parts != base.parts and not (
            is_next_version
            and BucketedTableWriter(source, self.keys).stored_count(current)
        ):
            # The source has changes beyond this period's key-based merge, so diff the two versions.
            days.append(find_changed_groups(old_df, new_df, day))
        with temporary_folder(warehouse.spark) as temp_dir:
            affected_days = materialize(union_by_name(*days).distinct(), temp_dir)
            restated_df = self.summarise(
                semi_join(new_df.select("*", day), affected_days, [STAT_TIME]).drop(
                    STAT_TIME
                )
            )
            restated_df = restated_df.withColumn("restated_by", F.lit(period))
            mart.update(
                lambda df: anti_join(df, affected_days, [STAT_TIME]).unionByName(
                    restated_df
                ),
                period,
                current.number,
            )
        return mart.read()


@dataclass(frozen=True)
class ExtendHistory:
    """Roll the SCD Type 2 table `target` back to a day, then apply that day's snapshot.

    The deduplicated snapshot overwrites the `staging` table. Rows that make a key's state ambiguous are written to
    the day's partition of the `quarantine` table, and that key's history stays in its rolled-back state.
    """

    rows: Builder
    keys: Sequence[str]
    attributes: Sequence[str]
    target: str
    staging: str
    quarantine: str

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Atomically commit the rollback and the day's new row versions, and return the history table."""
        self._fold_in(warehouse, period, self.rows(warehouse, period))
        return warehouse.read(self.target)

    def backfill(
        self, warehouse: Warehouse, first: str, last: str, build_snapshots: RangeBuilder
    ) -> DataFrame:
        """Backfill the days from `first` to `last` in order, computing multiple daily snapshots per pass.

        `build_snapshots` returns the same rows as `rows`, with an `in_snapshot` column per period. Each day starts
        with a rollback, so an interrupted backfill can safely be restarted from any day it had reached.
        """
        days = Grain.DAY.span(first, last)
        for start in range(0, len(days), MAX_SNAPSHOTS_PER_PASS):
            periods = days[start : start + MAX_SNAPSHOTS_PER_PASS]
            df = build_snapshots(warehouse, periods).select(
                *self.keys, *self.attributes, *map(in_snapshot, periods)
            )
            with temporary_folder(warehouse.spark) as temp_dir:
                df = materialize(df, temp_dir)
                for period in periods:
                    self._fold_in(warehouse, period, df.filter(in_snapshot(period)))
        return warehouse.read(self.target)

    def _fold_in(self, warehouse: Warehouse, period: str, df: DataFrame) -> None:
        day = Grain.DAY.start(period).date()
        deduplicated_df = df.select(*self.keys, *self.attributes).distinct()
        snapshot_df = (
            warehouse.versioned(self.staging)
            .replace(deduplicated_df, label=period)
            .read()
        )

        conflicts_df = find_snapshot_conflicts(snapshot_df, self.keys).withColumn(
            STAT_TIME, F.lit(period)
        )
        quarantine = warehouse.partitioned(self.quarantine).create(
            conflicts_df.schema, by=STAT_TIME
        )
        quarantine.reload_from(conflicts_df, period)
        quarantined_df = quarantine.read(period)

        history = warehouse.versioned(self.target)
        if not history.exists():
            history.replace(empty_history(snapshot_df))
        history.update(
            lambda old_df: apply_snapshot(
                old_df, snapshot_df, self.keys, day, quarantined_df
            ),
            label=period,
        )
