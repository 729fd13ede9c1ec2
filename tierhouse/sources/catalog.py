"""Register stored tables in the session catalog so they can be queried with SQL.

Catalog entries do not own their data. A partitioned table is registered as an external table over its folder. A
versioned table is a view over its current version's folders, so a single statement switches it to the next version.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierhouse.sources.files import Folder

_OWNER_PROPERTY = "tierhouse.folder"


class CatalogEntry:
    """Catalog entry `schema.table` for the table in `folder`. The schema is created at `schema_location` if absent."""

    def __init__(self, schema: str, table: str, folder: Folder, schema_location: str):
        self._sql = folder.spark.sql
        self._catalog = folder.spark.catalog
        self._schema = _quote_identifier(schema)
        self._name = f"{_quote_identifier(schema)}.{_quote_identifier(table)}"
        self._folder = folder
        self._schema_location = schema_location
        self._properties = (
            f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {_quote_literal(folder.uri(''))})"
        )

    def show_folders(self, table_schema: StructType, subfolders: Iterable[str]) -> None:
        """Create or update the view as a union of the given subfolders."""
        select_list = ", ".join(map(_quote_identifier, table_schema.names))
        non_empty_folders = [
            name for name in subfolders if self._folder.count_data_files(name)
        ]
        scans = [
            f"SELECT {select_list} FROM parquet.{_quote_identifier(self._folder.uri(name))}"
            for name in non_empty_folders
        ]
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
            for field in table_schema
        )
        query = (
            " UNION ALL ".join(scans) or f"SELECT {', '.join(null_columns)} WHERE false"
        )
        if self._is_taken():
            self._sql(f"ALTER VIEW {self._name} AS {query}")
        else:
            self._sql(f"CREATE VIEW {self._name} {self._properties} AS {query}")

    def show_partitions(self, table_schema: StructType, partition_column: str) -> None:
        """Create the external table if needed and sync its partitions with the folder."""
        if not self._is_taken():
            self._sql(
                f"CREATE TABLE {self._name} ({table_schema.toNullable().toDDL()}) USING parquet "
                f"PARTITIONED BY ({_quote_identifier(partition_column)}) LOCATION {_quote_literal(self._folder.uri(''))} {self._properties}"
            )
        self._sql(f"REPAIR TABLE {self._name} SYNC PARTITIONS")

    def _is_taken(self) -> bool:
        """Return whether the entry exists. Raises FileExistsError if the name belongs to another table."""
        self._sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._schema} LOCATION {_quote_literal(self._schema_location)}"
        )
        if not self._catalog.tableExists(self._name):
            return False
        if dict(self._sql(f"SHOW TBLPROPERTIES {self._name}").collect()).get(
            _OWNER_PROPERTY
        ) != self._folder.uri(""):
            raise FileExistsError(
                f"{self._name} is the catalog's name for another table"
            )
        return True


def read_buckets(
    spark: SparkSession,
    uri: str,
    table_schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of `write_buckets` as a bucketed table, so joins on `keys` do not need to shuffle it."""
    bucket_clause = f"CLUSTERED BY ({', '.join(map(_quote_identifier, keys))}) INTO {num_buckets:d} BUCKETS"
    with _temporary_catalog_entry(spark) as name:
        statement = f"CREATE TABLE {name} ({table_schema.toNullable().toDDL()}) USING parquet {bucket_clause} LOCATION :path"
        spark.sql(statement, args={"path": uri})
        return spark.table(name)


def write_buckets(
    df: DataFrame, uri: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write `df` to a new folder, hashed by `keys` into `num_buckets` buckets."""
    with _temporary_catalog_entry(df.sparkSession) as name:
        df.write.bucketBy(num_buckets, *keys).saveAsTable(name, "parquet", path=uri)


@contextmanager
def _temporary_catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. The table is external, so dropping it keeps its files.
    """
    name = f"tierhouse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
