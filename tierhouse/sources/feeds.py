"""Read and write feeds: one delimited data file per period, considered ready only once its check file exists.

A data file may also be a folder of Spark part files. The driver only lists file names; the data is
read and written by the executors.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions.delimited import (
    SEPARATOR,
    format_line,
    parse_fields,
    split_line,
)
from tierhouse.functions.periods import PERIOD_PLACEHOLDER, Grain, substitute_period
from tierhouse.operators.audit import diff_row_counts
from tierhouse.operators.rows import PERIOD
from tierhouse.sources.files import Folder


class MissingDeliveryError(FileNotFoundError):
    """Raised when a period's data file or check file is missing."""


@dataclass(frozen=True)
class Feed:
    """A feed's file name templates, with `${period}` as the period placeholder, and its ordered fields."""

    data_file: str
    check_file: str
    grain: Grain
    fields: Mapping[str, str]
    separator: str = SEPARATOR

    def raw_schema(self) -> StructType:
        """Return the schema of the raw table that the feed is loaded into."""
        columns = {**self.fields, PERIOD: "string"}
        return StructType.fromDDL(
            ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
        )

    def name_pattern(self, template: str) -> str:
        """Build a regex that matches file names generated from `template` and captures the period."""
        return f"([0-9]{{{self.grain.width}}})".join(
            map(re.escape, template.split(PERIOD_PLACEHOLDER))
        )

    def parse(
        self, lines_df: DataFrame, text_column: str, *extra_columns: Column
    ) -> DataFrame:
        """Parse every line, even a malformed one, into a row of the feed's fields followed by `extra_columns`."""
        split_df = lines_df.select(
            split_line(text_column, self.separator).alias("_fields"), *extra_columns
        )
        return split_df.select(
            *parse_fields("_fields", self.fields), *split_df.columns[1:]
        )


@dataclass(frozen=True)
class Deliveries:
    """A feed's periods found in a folder: `ready` if both files exist, `incomplete` if only one does."""

    ready: list[str]
    incomplete: list[str]


def find_deliveries(feed: Feed, folder: Folder) -> Deliveries:
    """Find a feed's deliveries in `folder`. File names must match exactly; those with no valid period are ignored."""
    names = folder.names()

    def find_periods(template: str) -> set[str]:
        matches = map(re.compile(feed.name_pattern(template)).fullmatch, names)
        return {match[1] for match in matches if match and feed.grain.accepts(match[1])}

    data_periods = find_periods(feed.data_file)
    check_periods = find_periods(feed.check_file)
    return Deliveries(
        ready=sorted(data_periods & check_periods),
        incomplete=sorted(data_periods ^ check_periods),
    )


def missing_files(feed: Feed, folder: Folder, period: str) -> list[str]:
    """Return the paths of any missing data or check files for `period`."""
    names = (
        substitute_period(template, period)
        for template in (feed.data_file, feed.check_file)
    )
    return [folder / name for name in names if not folder.has(name)]


def read_delivery(feed: Feed, folder: Folder, period: str) -> DataFrame:
    """Read one period. Raises MissingDeliveryError unless both files exist; the check file is not opened."""
    if missing := missing_files(feed, folder, period):
        raise MissingDeliveryError(f"not delivered: {', '.join(missing)}")
    lines_df = folder.spark.read.text(
        folder / substitute_period(feed.data_file, period)
    )
    return feed.parse(lines_df, "value", F.lit(period).alias(PERIOD))


def read_deliveries(feed: Feed, folder: Folder, periods: Sequence[str]) -> DataFrame:
    """Read multiple ready periods, deriving each row's period from its file name."""
    paths = [folder / substitute_period(feed.data_file, period) for period in periods]
    return parse_files(feed, folder.spark.read.text(paths))


def parse_files(feed: Feed, lines_df: DataFrame) -> DataFrame:
    """Parse lines read from a feed's data files by the batch or streaming text source."""
    path_pattern = rf"/{feed.name_pattern(feed.data_file)}(?:/[^/]+)?\z"
    return feed.parse(
        lines_df,
        "value",
        F.regexp_extract("_metadata.file_path", path_pattern, 1).alias(PERIOD),
    )


def export_deliveries(
    df: DataFrame, feed: Feed, folder: Folder, expected_periods: Sequence[str] = ()
) -> None:
    """Export each period of `df` as a data file followed by a check file, in a single job.

    A data file has one part file per task with rows for that period. Any of the `expected_periods` with no rows
    gets an empty data file.

    Existing deliveries are never overwritten, because a consumer may be reading them. If a data file already exists
    with the same lines, only a check file left missing by an interrupted export is written. If the lines differ,
    nothing is exported and FileExistsError is raised: write corrections to another folder.
    """
    lines_df = df.select(format_line(feed.fields, feed.separator), PERIOD)
    prefix = f"{PERIOD}="
    with folder.staging() as staging:
        lines_df.write.partitionBy(PERIOD).text(staging.path)
        written_periods = {
            name.removeprefix(prefix)
            for name in staging.names()
            if name.startswith(prefix)
        }
        for period in set(expected_periods) - written_periods:
            staging.touch(prefix + period)
        existing_files = set(folder.names())
        data_files = {
            period: substitute_period(feed.data_file, period)
            for period in sorted(written_periods.union(expected_periods))
        }
        for period, data_file in data_files.items():
            if data_file in existing_files:
                existing_df, staged_df = map(
                    df.sparkSession.read.text,
                    (folder / data_file, staging / (prefix + period)),
                )
                if not diff_row_counts(existing_df, staged_df, "old", "new").isEmpty():
                    raise FileExistsError(
                        f"{folder / data_file} was delivered with other lines"
                    )
        for period, data_file in data_files.items():
            check_file = substitute_period(feed.check_file, period)
            if data_file not in existing_files:
                folder.move_in(staging / (prefix + period), data_file)
            if check_file not in existing_files:
                folder.touch(check_file)


def dump_text(df: DataFrame, path: str, separator: str = SEPARATOR) -> None:
    """Write all columns of `df` to a folder of delimited text, backing up and replacing any previous dump.

    Raises FileExistsError if the folder contains anything that is not part of a dump.
    """
    is_dump_file = re.compile(r"part-.*\.txt|_SUCCESS").fullmatch
    if unexpected_files := [
        name for name in Folder(df.sparkSession, path).names() if not is_dump_file(name)
    ]:
        raise FileExistsError(
            f"{path} is not an earlier dump: it holds {unexpected_files[0]}"
        )
    parent, name = posixpath.split(path.rstrip("/"))
    folder = Folder(df.sparkSession, parent or ".")
    with folder.staging() as staging:
        df.select(format_line(dict(df.dtypes), separator)).write.text(staging / name)
        folder.swap_in(staging / name, name)
