"""Helpers for building test DataFrames and files, and for comparing results regardless of row order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.functions.periods import Grain
from tierhouse.plans.model import SCHEMAS
from tierhouse.session import run_concurrently
from tierhouse.sources.feeds import Feed

FEED = Feed(
    "thing_${period}.dat",
    "thing_${period}.chk",
    Grain.DAY,
    {"id": "bigint", "name": "string"},
)


def make_df(schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from the given rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return SparkSession.active().createDataFrame(table, struct_type)


def row_counts(rows: DataFrame | list[tuple]) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def with_failing_row(df: DataFrame, column: str) -> DataFrame:
    """Append a row whose string `column` raises an error in the task that evaluates it."""
    error = (
        F.raise_error(F.format_string("made to fail at %d", "id"))
        .cast("string")
        .alias(column)
    )
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(error),
        allowMissingColumns=True,
    )


def write_feed_files(
    folder: Path, period: str, *rows: tuple, data: bool = True, check: bool = True
) -> None:
    """Write the plain-text data and check files for one period of `FEED`."""
    if data:
        (folder / f"thing_{period}.dat").write_text(
            "".join("\x01".join(map(str, row)) + "\n" for row in rows)
        )
    if check:
        (folder / f"thing_{period}.chk").touch()


def data_files(path: str) -> set[Path]:
    """Return the Parquet files under `path` that are visible to readers. Each write generates new file names."""
    files = Path(path).rglob("*.parquet")
    return {
        file
        for file in files
        if not any(part.startswith("_") for part in file.relative_to(path).parts)
    }


def operators_above(plan: str, pattern: str) -> str:
    """Return the ancestor operators of the first plan line that matches `pattern`, starting from the root."""
    lines = plan[: re.search(pattern, plan).end()].splitlines()
    depths = [re.search(r"\w", line).start() for line in lines]
    return "\n".join(
        line for i, line in enumerate(lines[:-1]) if depths[i] < min(depths[i + 1 :])
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `folder` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(
    spark: SparkSession, query: Callable[..., DataFrame], sql: str, *folders: str
) -> None:
    """Assert that `query` and the DuckDB `sql` return the same column names, types and rows for each folder."""

    def run_query(folder: str) -> pa.Table:
        return query(spark, folder).toArrow()

    for folder, result in zip(
        folders,
        run_concurrently(spark, [partial(run_query, folder) for folder in folders]),
    ):
        connection = connect_duckdb(folder)
        connection.register("found", result)
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual = connection.table("found")
        expected = connection.table("expected")
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        extra_rows = connection.sql("FROM found EXCEPT ALL FROM expected").fetchall()
        missing_rows = connection.sql("FROM expected EXCEPT ALL FROM found").fetchall()
        assert (extra_rows[:3], missing_rows[:3]) == ([], []), folder
