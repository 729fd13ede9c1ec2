"""Parquet table formats: period-partitioned tables and versioned (snapshot) tables.

A table supports one writer at a time. Its schema is fixed at creation, and columns are resolved by name on write.
Data written by earlier runs is never deleted here: `unused_folders` lists what is safe to remove.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import accumulate, dropwhile, islice
from math import ceil
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierhouse.functions.periods import Grain, substitute_period
from tierhouse.operators.rows import PERIOD
from tierhouse.sources.catalog import CatalogEntry, read_buckets
from tierhouse.sources.files import Folder, CommitLog

log = logging.getLogger(__name__)

# Column holding a row's physical partition value: its period, or its month after compaction.
STORED_PERIOD = "stored_period"


class MissingTableError(LookupError):
    """Raised when a table has not been created or a requested version has been removed."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match `schema`. Raises ValueError on missing columns, extra columns or type mismatches."""
    expected = {field.name: field.dataType.simpleString() for field in schema}
    if mismatches := set(df.dtypes) ^ set(expected.items()):
        raise ValueError(
            f"the rows do not fit the table in these columns: {sorted(mismatches)}"
        )
    return df if df.columns == list(expected) else df.select(*expected)


class CompactionResult(NamedTuple):
    """The months rewritten by a compaction, and the table's data file counts before and after."""

    months: list[str]
    files_before: int
    files_after: int


class PeriodTable:
    """A table partitioned by period, such as `etl_time=20190313`. Used for raw tables, keyless logs and marts.

    Writes overwrite whole periods and leave the others untouched, so loads are idempotent. Each change is staged
    and then committed by a single rename to `_pending`, so a failed write has no effect. The partitions are then
    swapped in. If that is interrupted, this class reads the rest from `_pending` until the next write completes it.
    """

    _LAYOUT, _PENDING, _CLEARED = "_table.json", "_pending", "_cleared.json"

    # A compacted partition lists its periods in a manifest and stores each row's original period in a column.
    _CONTENTS, _OWN_PERIOD = "_periods.json", "_period"

    def __init__(
        self, spark: SparkSession, path: str, catalog_entry: CatalogEntry | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._pending = Folder(spark, self.folder / self._PENDING)
        self._entry = catalog_entry

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.folder.has(self._LAYOUT)

    def create(self, schema: StructType, by: str = PERIOD) -> PeriodTable:
        """Create an empty table partitioned by the string period column `by`, if it does not exist.

        Raises FileExistsError if the directory contains other data, which writes to the table could overwrite.
        """
        if not self.exists():
            if any(not name.startswith("_") for name in self.folder.names()):
                raise FileExistsError(
                    f"{self.folder.path} holds something other than a partitioned table"
                )
            self.folder.write_text(
                self._LAYOUT, json.dumps({"schema": schema.jsonValue(), "by": by})
            )
            self._announce()
        return self

    def periods(self) -> list[str]:
        """Return all written periods in sorted order, including empty ones."""
        periods = (
            period
            for partition, base_dir in self._homes().items()
            for period in self._contents(base_dir, partition) or [partition]
        )
        return sorted(filter(str.isdigit, periods))

    def read(self, *periods: str) -> DataFrame:
        """Read the whole table, or only the given periods without listing any other partitions."""
        return self._read(self._homes(periods or None), periods).drop(STORED_PERIOD)

    def read_with_units(self) -> DataFrame:
        """Read the whole table, with each row's physical partition value in `STORED_PERIOD`."""
        return self._read(self._homes())

    def overwrite(
        self, df: DataFrame, period: str, clearing: Iterable[str] = ()
    ) -> None:
        """Overwrite `period` with `df`, setting its period column, and drop the `clearing` periods in one commit."""
        schema, by = self._layout()
        output_df = conform_to_schema(df.withColumn(by, F.lit(period)), schema).drop(by)
        partition_name = _partition_name(by, period)
        with self.folder.staging() as staging:
            output_df.write.parquet(staging / partition_name)
            self._replace(staging, [period], sorted(set(clearing) - {period}))

    def overwrite_periods(
        self, df: DataFrame, expected: Iterable[str] = ()
    ) -> list[str]:
        """Overwrite every period present in `df` in one job, and write any other `expected` periods as empty.

        Returns all periods written.
        """
        schema, by = self._layout()
        with self.folder.staging() as staging:
            conform_to_schema(df, schema).write.partitionBy(by).parquet(staging.path)
            for period in expected:
                staging.make_folder(_partition_name(by, period))
            written_periods = list(
                filter(str.isdigit, _list_partition_values(staging, by))
            )
            self._replace(staging, written_periods, [])
        return written_periods

    def load(self, df: DataFrame, by: str = PERIOD) -> PeriodTable:
        """Bulk load rows from multiple periods, in any order, creating the table if needed.

        Rows are rebalanced first, so a small period produces one file and a large one is split across tasks.
        A new table is published with a single rename.
        """
        rebalanced_df = df.hint("rebalance", by)
        if self.folder.has(""):
            self.create(df.schema, by).overwrite_periods(rebalanced_df)
            return self
        parent_path, name = posixpath.split(self.folder.path)
        parent_dir = Folder(self.spark, parent_path or ".")
        with parent_dir.staging() as staging:
            PeriodTable(self.spark, staging / name).create(df.schema, by)
            rebalanced_df.write.partitionBy(by).parquet(staging / name, mode="append")
            parent_dir.move_in(staging / name, name)
        self._announce()
        return self

    def clear(self, periods: Iterable[str]) -> None:
        """Drop the given periods. Periods that were never written are ignored."""
        with self.folder.staging() as staging:
            self._replace(staging, [], list(periods))

    def reload_from(self, df: DataFrame, period: str) -> None:
        """Overwrite `period` with `df` and drop all later periods, which were derived from the old data."""
        self.overwrite(
            df, period, clearing=[later for later in self.periods() if later > period]
        )

    def compact(
        self, first_open_month: str, target_file_bytes: int = 256 << 20
    ) -> CompactionResult:
        """Compact each month before `first_open_month` into one partition with files of about `target_file_bytes`.

        Rows are unchanged, and months that are already compacted are skipped. A compacted period can still be
        overwritten or dropped, which rewrites its month. Readers that access the directory directly see the month
        as the period, so tables registered in the catalog are rejected with ValueError.
        """
        if self._entry or not Grain.MONTH.accepts(first_open_month):
            raise ValueError(
                "compaction takes a month, as yyyyMM, and a table without a name in the catalog"
            )
        self._finish()
        base_dirs = self._homes()
        by = self._layout()[1]
        files_before = self._count_data_files()
        uncompacted_partitions = [
            partition
            for partition in base_dirs
            if partition != _period_to_month(partition) < first_open_month
        ]
        months = sorted(set(map(_period_to_month, uncompacted_partitions)))
        if months:
            partitions_to_compact = {
                partition: base_dir
                for partition, base_dir in base_dirs.items()
                if _period_to_month(partition) in months
            }
            bytes_per_month = dict.fromkeys(months, 1)
            for partition in partitions_to_compact:
                bytes_per_month[_period_to_month(partition)] += self.folder.size(
                    _partition_name(by, partition)
                )
            files_per_month = {
                month: ceil(size / target_file_bytes)
                for month, size in bytes_per_month.items()
            }
            with self.folder.staging() as staging:
                periods = [
                    period
                    for period in self.periods()
                    if _period_to_month(period) in files_per_month
                ]
                self._stage_months(
                    staging,
                    _repartition_by_month(
                        self._read(partitions_to_compact), by, files_per_month
                    ),
                    periods,
                )
                self._commit(staging, uncompacted_partitions)
        return CompactionResult(months, files_before, self._count_data_files())

    def unused_folders(self) -> list[str]:
        """List the backups of overwritten and dropped periods, for a retention policy to remove."""
        backups = Folder(self.spark, self.folder / Folder.BACKUPS)
        return [backups / name for name in backups.names()]

    def _layout(self) -> tuple[StructType, str]:
        if not self.exists():
            raise MissingTableError(self.folder.path)
        metadata = json.loads(self.folder.read_text(self._LAYOUT))
        return StructType.fromJson(metadata["schema"]), metadata["by"]

    def _homes(self, periods: Collection[str] | None = None) -> dict[str, Folder]:
        """Map each partition (a period or compacted month) to its base directory, pruned to `periods` if given."""
        by = self._layout()[1]

        def find_partitions(base_dir: Folder) -> dict[str, Folder]:
            if periods is None:
                return dict.fromkeys(_list_partition_values(base_dir, by), base_dir)
            return {
                partition: base_dir
                for partition in {*periods, *map(_period_to_month, periods)}
                if base_dir.has(_partition_name(by, partition))
            }

        base_dirs = find_partitions(self.folder)
        if self._pending.has(""):
            dropped_partitions = set(self._cleared())
            base_dirs = {
                partition: base_dir
                for partition, base_dir in base_dirs.items()
                if partition not in dropped_partitions
            } | find_partitions(self._pending)
        return base_dirs

    def _contents(self, base_dir: Folder, partition: str) -> list[str]:
        """Return the periods in a compacted partition, or an empty list if it is not compacted."""
        if partition == _period_to_month(partition) and base_dir.has(
            manifest_path := f"{self._layout()[1]}={partition}/{self._CONTENTS}"
        ):
            return json.loads(base_dir.read_text(manifest_path))
        return []

    def _cleared(self) -> list[str]:
        return (
            json.loads(self._pending.read_text(self._CLEARED))
            if self._pending.has(self._CLEARED)
            else []
        )

    def _read(
        self, base_dirs: dict[str, Folder], periods: Sequence[str] = ()
    ) -> DataFrame:
        schema, by = self._layout()
        path_groups = defaultdict(list)
        for partition, base_dir in base_dirs.items():
            path_groups[base_dir, bool(self._contents(base_dir, partition))].append(
                base_dir / f"{by}={partition}"
            )
        dfs = []
        for (base_dir, is_compacted), paths in path_groups.items():
            read_schema = StructType(
                [*schema, *[StructField(self._OWN_PERIOD, StringType())] * is_compacted]
            )
            df = (
                self.spark.read.schema(read_schema)
                .option("basePath", base_dir.path)
                .parquet(*paths)
            )
            column_overrides = (
                {by: F.col(self._OWN_PERIOD).alias(by)} if is_compacted else {}
            )
            dfs.append(
                df.select(
                    *(column_overrides.get(name, name) for name in schema.names),
                    df[by].alias(STORED_PERIOD),
                )
            )
        df = (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_dataframe(self.spark, schema.add(STORED_PERIOD, "string"))
        )
        return df.filter(F.col(by).isin(*periods)) if periods else df

    def _stage_months(
        self, staging: Folder, df: DataFrame, periods: Sequence[str]
    ) -> None:
        """Stage the rows of the given periods as one partition per month, each with a manifest."""
        by = self._layout()[1]
        monthly_df = df.withColumns(
            {self._OWN_PERIOD: F.col(by), by: F.left(by, F.lit(Grain.MONTH.width))}
        )
        monthly_df.drop(STORED_PERIOD).write.partitionBy(by).parquet(
            staging.path, mode="append"
        )
        for month in set(map(_period_to_month, periods)):
            month_periods = [
                period for period in periods if _period_to_month(period) == month
            ]
            staging.write_text(
                f"{_partition_name(by, month)}/{self._CONTENTS}",
                json.dumps(month_periods),
            )

    def _replace(
        self, staging: Folder, written_periods: list[str], dropped_partitions: list[str]
    ) -> None:
        """Commit written and dropped periods, rewriting any affected compacted months to exclude them."""
        self._finish()
        changed_periods = {*written_periods, *dropped_partitions}
        for partition, base_dir in self._homes(changed_periods).items():
            compacted_periods = self._contents(base_dir, partition)
            remaining_periods = sorted(set(compacted_periods) - changed_periods)
            if compacted_periods and not remaining_periods:
                dropped_partitions = [*dropped_partitions, partition]
            elif len(remaining_periods) < len(compacted_periods):
                self._stage_months(
                    staging,
                    self._read({partition: base_dir}, remaining_periods),
                    remaining_periods,
                )
        self._commit(staging, dropped_partitions)

    def _commit(self, staging: Folder, dropped_partitions: list[str]) -> None:
        if dropped_partitions:
            staging.write_text(self._CLEARED, json.dumps(dropped_partitions))
        if staging.has(""):
            self.folder.move_in(staging.path, self._PENDING)
            self._finish()

    def _finish(self) -> None:
        """Finish applying a pending commit. Every step is idempotent."""
        if self._pending.has(""):
            by = self._layout()[1]
            for partition in self._cleared():
                self.folder.set_aside(_partition_name(by, partition))
            for name in self._pending.names():
                if name.startswith(f"{by}="):
                    self.folder.swap_in(self._pending / name, name)
            self._announce()
            if not self.folder.remove_own(self._PENDING):
                self.folder.set_aside(self._PENDING)

    def _announce(self) -> None:
        if self._entry:
            self._entry.show_partitions(*self._layout())

    def _count_data_files(self) -> int:
        by = self._layout()[1]
        return sum(
            base_dir.count_data_files(f"{by}={partition}")
            for partition, base_dir in self._homes().items()
        )


def _partition_name(by: str, period: str) -> str:
    """Return a period's partition directory name. Invalid periods are rejected to prevent path traversal."""
    return substitute_period(by + "=${period}", period)


def _list_partition_values(folder: Folder, by: str) -> list[str]:
    """List the partition values in a directory. Rows with a null period are stored under a non-numeric value."""
    return [
        name.removeprefix(f"{by}=")
        for name in folder.names()
        if name.startswith(f"{by}=")
    ]


def _period_to_month(period: str) -> str:
    return period[: Grain.MONTH.width]


def _repartition_by_month(
    df: DataFrame, by: str, files_per_month: dict[str, int]
) -> DataFrame:
    """Repartition so that each month has one Spark partition per target output file."""

    def lookup_by_month(values: Iterable[int]) -> Column:
        return F.map_from_arrays(F.lit(list(files_per_month)), F.lit(list(values)))[
            F.left(by, F.lit(Grain.MONTH.width))
        ]

    partition_id = (
        lookup_by_month(accumulate(files_per_month.values()))
        - 1
        - F.pmod(F.hash(*df.columns), lookup_by_month(files_per_month.values()))
    )
    return df.repartitionById(sum(files_per_month.values()), partition_id)


class BucketSpec(NamedTuple):
    """A hash bucket count and bucketing keys, which also determine the names of a version's two bucketed parts."""

    buckets: int
    keys: tuple[str, ...]

    @property
    def settled(self) -> str:
        """The name of the bucketed base part, which holds most of the rows."""
        return f"{self.buckets} buckets of {', '.join(self.keys)}"

    @property
    def recent(self) -> str:
        """The name of the delta part, whose rows supersede base rows with the same keys."""
        return f"changes to {self.settled}"


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a `VersionedTable`, mapping each named part to its data directory.

    `parent` is the number of the version the change was based on, or 0 if there is none. `label` identifies the
    change, usually by its period or by a `first..last` range. A derived table can record the version of its source
    in `built_from`.
    """

    number: int
    schema: dict[str, Any]
    parts: dict[str, str]
    label: str | None = None
    parent: int = 0
    built_from: int | None = None

    def covers(self, label: str) -> bool:
        """Return whether `label` equals this version's label or falls within its period range."""
        first, _, last = (self.label or "").partition("..")
        return first <= label <= (last or first)

    def bucketing(self) -> BucketSpec | None:
        """Return this version's bucket spec, or None if it is not bucketed."""
        for part in self.parts:
            if match := re.fullmatch(r"(\d+) buckets of (.+)", part):
                return BucketSpec(int(match[1]), tuple(match[2].split(", ")))
        return None


class VersionedTable:
    """A table that commits every change as a new version. Used for keyed detail, dimension and history tables.

    New rows are written to a new directory and become visible through a single commit log entry. Readers therefore
    see a consistent snapshot, a failed or killed write has no effect, a write can read the table it overwrites,
    and earlier versions can be restored without copying data.

    If `backups` is set, older versions are cleaned up after each commit; see `retain`.
    """

    BASE = "base"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalog_entry: CatalogEntry | None = None,
        backups: int | None = None,
    ):
        if backups is not None and backups < 0:
            raise ValueError("the number of backups cannot be negative")
        self.spark = spark
        self.folder = Folder(spark, path)
        self._journal = CommitLog(spark, self.folder / "_versions")
        self._entry = catalog_entry
        self._backups = backups

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._journal.last_number() > 0

    def is_in_catalog(self) -> bool:
        """Return whether the table is registered in the catalog, whose readers scan its data directories as is."""
        return self._entry is not None

    def version(self, version_number: int) -> Version:
        """Return the version with the given number."""
        return Version(
            **{"parent": version_number - 1, **self._journal.read(version_number)}
        )

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return map(self.version, range(self._journal.last_number(), 0, -1))

    def current(self) -> Version:
        """Return the latest committed version."""
        for version in self.versions():
            return version
        raise MissingTableError(self.folder.path)

    def lineage(self) -> Iterator[Version]:
        """Yield the current version and its ancestors, newest first. Rolled-back versions are excluded."""
        version = self.current()
        yield version
        while version.parent:
            version = self.version(version.parent)
            yield version

    def before(self, label: str) -> Version:
        """Return the version preceding the latest change that covers `label`, skipping consecutive reruns of it.

        Falls back to the current version if the lineage has no such version.
        """
        versions_from_match = dropwhile(
            lambda version: not version.covers(label), self.lineage()
        )
        return (
            next(
                dropwhile(lambda version: version.covers(label), versions_from_match),
                None,
            )
            or self.current()
        )

    def is_stored(self, version: Version) -> bool:
        """Return whether all of a version's data directories still exist."""
        return all(map(self.folder.has, version.parts.values()))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. The DataFrame is not affected by later commits."""
        bucketed_dfs, unbucketed_df = self.read_apart(version or self.current())
        return reduce(DataFrame.union, [unbucketed_df, *bucketed_dfs])

    def read_apart(self, version: Version) -> tuple[list[DataFrame], DataFrame]:
        """Return a version's bucketed parts (base rows not superseded, then any delta) and its unbucketed rows."""
        schema = StructType.fromJson(version.schema)
        parts = dict(version.parts)
        bucket_spec = version.bucketing()
        bucketed_part_names = (
            [bucket_spec.settled, bucket_spec.recent] if bucket_spec else []
        )
        bucketed_uris = [
            self.folder.uri(parts.pop(name))
            for name in bucketed_part_names
            if name in parts
        ]
        unbucketed_paths = [self.folder / name for name in parts.values()]
        unbucketed_df = (
            self.spark.read.schema(schema).parquet(*unbucketed_paths)
            if unbucketed_paths
            else empty_dataframe(self.spark, schema)
        )
        bucketed_dfs = [
            read_buckets(self.spark, uri, schema, bucket_spec.keys, bucket_spec.buckets)
            for uri in bucketed_uris
        ]
        if len(bucketed_dfs) < 2:
            return bucketed_dfs, unbucketed_df
        keys, (base_df, delta_df) = list(bucket_spec.keys), bucketed_dfs
        return [
            base_df.join(delta_df.hint("shuffle_hash"), keys, "left_anti").select(
                schema.names
            ),
            delta_df,
        ], unbucketed_df

    def replace(
        self, df: DataFrame, label: str | None = None, built_from: int | None = None
    ) -> VersionedTable:
        """Create or replace the table with the data and schema of `df`."""
        latest_number = self._journal.last_number()
        self.publish(
            Version(
                latest_number + 1,
                df.schema.jsonValue(),
                {self.BASE: self.write(df)},
                label,
                latest_number,
                built_from,
            )
        )
        return self

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
        built_from: int | None = None,
    ) -> VersionedTable:
        """Apply `transform` to the current rows and commit the result as a new version."""
        parent = self.current()
        updated_df = conform_to_schema(
            transform(self.read(parent)), StructType.fromJson(parent.schema)
        )
        self.publish(
            Version(
                parent.number + 1,
                parent.schema,
                {self.BASE: self.write(updated_df)},
                label,
                parent.number,
                built_from,
            )
        )
        return self

    def append(self, df: DataFrame, label: str) -> VersionedTable:
        """Append rows without rewriting existing data. Rows previously appended under the same label are replaced."""
        parent = (
            self.current() if self.exists() else Version(0, df.schema.jsonValue(), {})
        )
        conformed_df = conform_to_schema(df, StructType.fromJson(parent.schema))
        self.publish(
            Version(
                parent.number + 1,
                parent.schema,
                {**parent.parts, label: self.write(conformed_df)},
                label,
                parent.number,
            )
        )
        return self

    def restore(self, version_number: int) -> None:
        """Roll back to an earlier version and its lineage. No data is copied."""
        target_version = self.version(version_number)
        if not self.is_stored(target_version):
            raise MissingTableError(
                f"version {version_number} of {self.folder.path} has been removed"
            )
        self.publish(replace(target_version, number=self._journal.last_number() + 1))

    def new_folder(self) -> str:
        """Generate a name for a new data directory, to be written and committed later."""
        return self.folder.new_name("data")

    def write(self, df: DataFrame) -> str:
        """Write `df` to a new, uncommitted data directory and return its name."""
        name = self.new_folder()
        df.write.parquet(self.folder / name)
        return name

    def publish(self, version: Version) -> None:
        """Commit a written version. Raises FileExistsError if a concurrent writer committed first."""
        self._journal.add(version.number, asdict(version))
        if self._entry:
            self._entry.show_folders(
                StructType.fromJson(version.schema), version.parts.values()
            )
        if unused_paths := self.retain():
            log.warning(
                "%s has %d unused folders of earlier runs, which may be removed",
                self.folder.path,
                len(unused_paths),
            )

    def unused_folders(self, versions_to_keep: int = 2) -> list[str]:
        """List the data directories not referenced by the latest `versions_to_keep` versions in the lineage.

        Call this only while no job is writing to the table, since uncommitted directories count as unused.
        """
        referenced_dirs = {
            name
            for version in islice(self.lineage(), versions_to_keep)
            for name in version.parts.values()
        }
        return [
            self.folder / name
            for name in self.folder.names()
            if name.startswith("data-") and name not in referenced_dirs
        ]

    def retain(self) -> list[str]:
        """Keep the current version and its backups, and delete any other data directories written by this run.

        Returns the unused directories left in place because an earlier run wrote them. If `backups` is None,
        nothing is deleted.
        """
        unused_paths = (
            [] if self._backups is None else self.unused_folders(self._backups + 1)
        )
        return [
            path
            for path in unused_paths
            if not self.folder.remove_own(posixpath.basename(path))
        ]
