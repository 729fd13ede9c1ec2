"""Jobs that ingest feeds into the raw layer and load raw partitions into the detail layer."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.periods import substitute_period
from tierhouse.operators.audit import find_changed_groups
from tierhouse.operators.merge import current_rows, upsert_on
from tierhouse.operators.rows import PERIOD, mark_not_deleted
from tierhouse.sources.buckets import BucketedTableWriter
from tierhouse.sources.feeds import (
    Deliveries,
    Feed,
    MissingDeliveryError,
    find_deliveries,
    missing_files,
    read_deliveries,
    read_delivery,
)
from tierhouse.sources.files import Folder
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.loads import LoadedFiles, append_ready_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Land:
    """Overwrite a period's partition of the raw table `target` with the feed's data file in `folder`.

    A missing data or check file raises MissingDeliveryError and nothing is landed. For an `optional` feed, which is
    not expected every period, the error is only logged and downstream load jobs become no-ops for the period.

    A complete delivery in the `corrections` folder takes precedence over the one in `folder`.
    """

    feed: Feed
    folder: str
    target: str
    optional: bool = False
    corrections: str | None = None

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Land one period and return its rows."""
        table = warehouse.partitioned(self.target).create(self.feed.raw_schema())
        folder = Folder(warehouse.spark, self.corrections or self.folder)
        if self.corrections and missing_files(self.feed, folder, period):
            folder = Folder(warehouse.spark, self.folder)
        try:
            table.overwrite(read_delivery(self.feed, folder, period), period)
        except MissingDeliveryError as exc:
            if not self.optional:
                raise
            log.error("%s gets no period %s: %s", self.target, period, exc)
        return table.read(period)

    def run_backlog(self, warehouse: Warehouse) -> Deliveries:
        """Land all ready periods in the folder in one job. Returns the landed and the skipped incomplete periods."""
        table = warehouse.partitioned(self.target).create(self.feed.raw_schema())
        folder = Folder(warehouse.spark, self.folder)
        deliveries = find_deliveries(self.feed, folder)
        if deliveries.incomplete:
            log.warning(
                "%s: passed over incomplete periods %s",
                self.target,
                ", ".join(deliveries.incomplete),
            )
        if deliveries.ready:
            table.overwrite_periods(
                read_deliveries(self.feed, folder, deliveries.ready),
                expected=deliveries.ready,
            )
        return deliveries


def _read_delta(warehouse: Warehouse, source: str, period: str) -> DataFrame | None:
    """Read a raw partition as detail rows, or return None if it was never landed. `source` may contain `${period}`."""
    table_name = substitute_period(source, period)
    raw_df = warehouse.read_period(table_name, period)
    if raw_df is None:
        log.warning("%s has no period %s to load", table_name, period)
        return None
    return mark_not_deleted(raw_df)


@dataclass(frozen=True)
class Merge:
    """Upsert a period of the raw table `source` into the detail table `target`, creating it if needed.

    Without `condition`, rows are matched on `keys` and the table is bucketed by `BucketedTableWriter`. The bucket
    count scales with the table size unless `buckets` is set. For merges with a condition, see `upsert_on`.

    If `backups` is set, older versions are deleted after each merge; see `VersionedTable.retain`.
    """

    source: str
    target: str
    keys: Sequence[str] = ()
    condition: str | None = None
    greatest: str | None = None
    buckets: int | None = None
    backups: int | None = None

    def __post_init__(self) -> None:
        if not self.keys and not self.condition:
            raise ValueError(f"the merge into {self.target} needs keys or a condition")
        if self.buckets and self.condition:
            raise ValueError(
                f"the merge into {self.target} can use buckets only if it matches on keys alone"
            )

    def delta(self, warehouse: Warehouse, period: str) -> DataFrame | None:
        """Return the rows to merge, or None if the period was never landed."""
        return _read_delta(warehouse, self.source, period)

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Commit the merge as a version labelled with the period, and return the table."""
        table = warehouse.versioned(self.target, self.backups)
        delta_df = self.delta(warehouse, period)
        if delta_df is None:
            return table.read()
        if not table.exists():
            table.replace(delta_df.limit(0))
        if self.condition:
            table.update(
                lambda df: upsert_on(
                    df, delta_df, self.condition, period, self.keys, self.greatest
                ),
                period,
            )
        else:
            BucketedTableWriter(table, self.keys, self.buckets).merge(delta_df, period)
        return table.read()


@dataclass(frozen=True)
class Repair:
    """Reprocess already landed periods in a raw table and its detail table, using corrected files from `folder`.

    The detail table `target` ends up as if the corrected files had been delivered originally: rows found only in
    a superseded file are removed, and the rows they replaced are restored. The table must be modified only by the
    merge from `source` on `keys`, and its version from before the earliest correction must still be retained.
    """

    feed: Feed
    folder: str
    source: str
    target: str
    keys: Sequence[str]

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Repair every period whose file differs from the landed data, regardless of `period`, and return the table.

        The raw table is written last, so an interrupted repair detects the same differences when rerun.
        """
        raw = warehouse.partitioned(self.source)
        folder = Folder(warehouse.spark, self.folder)
        landed = raw.create(self.feed.raw_schema()).periods()
        if resent := sorted(
            set(find_deliveries(self.feed, folder).ready) & set(landed)
        ):
            diff_df = find_changed_groups(
                raw.read(*resent),
                read_deliveries(self.feed, folder, resent),
                F.col(PERIOD),
            )
            if stale := sorted(row[PERIOD] for row in diff_df.collect()):
                corrected_df = read_deliveries(self.feed, folder, stale)
                self._merge_again(warehouse, landed, stale, corrected_df)
                raw.overwrite_periods(corrected_df, stale)
        return warehouse.read(self.target)

    def _merge_again(
        self,
        warehouse: Warehouse,
        landed: list[str],
        stale: list[str],
        corrected_df: DataFrame,
    ) -> None:
        """Roll back to the version before the first stale period and replay all later merges in one pass."""
        raw = warehouse.partitioned(self.source)
        table = warehouse.versioned(self.target)
        base = min(map(table.before, stale), key=lambda version: version.number)
        later_versions = list(
            takewhile(lambda version: version != base, table.lineage())
        )
        if to_replay := [
            period
            for period in landed
            if any(version.covers(period) for version in later_versions)
        ]:
            df = raw.read(*to_replay)
            df = df.filter(~df[PERIOD].isin(stale)).unionByName(
                corrected_df.filter(corrected_df[PERIOD].isin(to_replay))
            )
            BucketedTableWriter(table, self.keys).merge(
                mark_not_deleted(current_rows(df, self.keys)), *to_replay, onto=base
            )


@dataclass(frozen=True)
class Append:
    """Append a period of the raw table `source` to the keyless detail table `target`, creating it if needed.

    The load is idempotent: it overwrites the period's partition, and clears it if the write fails.
    """

    source: str
    target: str

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Write the period's partition and return the full table."""
        table = warehouse.partitioned(self.target)
        delta_df = _read_delta(warehouse, self.source, period)
        if delta_df is None:
            return table.read()
        table.create(delta_df.schema)
        try:
            table.overwrite(delta_df, period)
        except Exception:
            table.clear([period])
            raise
        return table.read()


@dataclass(frozen=True)
class AppendReady:
    """Append the feed files that have become ready since the last run to the keyless detail table `target`.

    Intended for near-real-time batches. Rows are partitioned by their file's period rather than the batch's, and
    overwrite any existing rows for that period. If `raw` is set, the files are also landed in that table.
    """

    feed: Feed
    folder: str
    target: str
    raw: str | None = None

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Load the new files and return the full table."""
        table = warehouse.partitioned(self.target)
        raw = self.raw and warehouse.partitioned(self.raw)
        append_ready_files(self.feed, Folder(warehouse.spark, self.folder), table, raw)
        return table.read()

    def reached(self, warehouse: Warehouse) -> str:
        """Return the period of the latest loaded file, or an empty string if there is none."""
        return LoadedFiles(warehouse.partitioned(self.target)).latest
