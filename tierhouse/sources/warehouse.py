"""Table lookup by name."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.rows import scan_period, union_with_label, union_by_name
from tierhouse.session import apply_defaults
from tierhouse.sources.catalog import CatalogEntry
from tierhouse.sources.files import Folder
from tierhouse.sources.tables import MissingTableError, PeriodTable, VersionedTable

INPUT_LAYER = "input."
CATALOG_LAYER = "catalog."


class ParquetTables:
    """A directory of read-only tables, each a Parquet file or directory named `<name>.parquet`.

    Tables with a declared schema are read without running a schema inference job.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, str] | None = None
    ):
        apply_defaults(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schemas = schemas or {}

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self.schemas[name])
            if name in self.schemas
            else self.spark.read
        )
        return reader.parquet(self._path(name))

    def profile(self, table_names: Iterable[str]) -> DataFrame:
        """Return each table's name, row count, size in bytes and columns, using only file listings and footers."""

        def profile_table(name: str) -> DataFrame:
            table_df = self.spark.read.parquet(self._path(name))
            files_df = self.spark.read.format("binaryFile").load(self._path(name))
            combined_df = union_by_name(
                table_df.select(F.lit(1).alias("row")), files_df.select("length")
            )
            schema_stats = {
                "column_count": F.lit(len(table_df.columns)),
                "column_names": F.lit(",".join(table_df.columns)),
            }
            total_bytes = F.coalesce(F.sum("length"), F.lit(0))
            return combined_df.agg(
                F.count("row").alias("row_count"), total_bytes.alias("byte_size")
            ).withColumns(schema_stats)

        return union_with_label(
            "table_name", {name: profile_table(name) for name in table_names}
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


class Warehouse:
    """The tables under one root directory, named `<layer>.<table>`, such as `ods.work_job` or `dwd.work_job`.

    Two layers refer to read-only, externally managed tables: `input.<table>` for those in `inputs`,
    and `catalog.<database>.<table>` for those in the session catalog, such as a Hive metastore.

    If `schema_prefix` is set, even to an empty string, every table written is also synced to that catalog
    as `<prefix><layer>.<table>`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inputs: ParquetTables | None = None,
        schema_prefix: str | None = None,
    ):
        apply_defaults(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = inputs
        self.schema_prefix = schema_prefix

    def path(self, name: str) -> str:
        """Return a table's directory. The name is validated so that it cannot resolve outside the warehouse."""
        if not re.fullmatch(r"[A-Za-z]\w*\.[A-Za-z0-9]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} is not a name of the form <layer>.<table>")
        return f"{self.root}/{name.replace('.', '/')}"

    def partitioned(self, name: str) -> PeriodTable:
        """Return the named table as a period-partitioned table."""
        return PeriodTable(self.spark, self.path(name), self._entry(name))

    def versioned(self, name: str, backups: int | None = None) -> VersionedTable:
        """Return the named table as a versioned table that retains `backups` earlier versions (all by default)."""
        if self.partitioned(name).exists():
            raise ValueError(f"{name} is a partitioned table")
        return VersionedTable(self.spark, self.path(name), self._entry(name), backups)

    def table(self, name: str) -> PeriodTable | VersionedTable:
        """Return the named table, detecting whether it is partitioned or versioned."""
        partitioned_table = self.partitioned(name)
        return partitioned_table if partitioned_table.exists() else self.versioned(name)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table of any type."""
        if name.startswith(CATALOG_LAYER):
            return self.spark.table(name.removeprefix(CATALOG_LAYER))
        if name.startswith(INPUT_LAYER):
            if self.inputs is None:
                raise MissingTableError(
                    f"{name}: this warehouse was given no input folder"
                )
            return self.inputs[name.removeprefix(INPUT_LAYER)]
        return self.table(name).read()

    def read_period(self, name: str, period: str) -> DataFrame | None:
        """Read one period of a table. Returns None if the table is partitioned and the period was never loaded."""
        if (
            name.startswith((INPUT_LAYER, CATALOG_LAYER))
            or not self.partitioned(name).exists()
        ):
            return scan_period(self.read(name), period)
        table = self.partitioned(name)
        return table.read(period) if period in table.periods() else None

    def _entry(self, name: str) -> CatalogEntry | None:
        if self.schema_prefix is None:
            return None
        layer, table_name = name.split(".")
        # Dropping a schema deletes its directory, so keep that location separate from the table data.
        schema_location = Folder(self.spark, self.root).uri(f"_schemas/{layer}")
        return CatalogEntry(
            self.schema_prefix + layer,
            table_name,
            Folder(self.spark, self.path(name)),
            schema_location,
        )
