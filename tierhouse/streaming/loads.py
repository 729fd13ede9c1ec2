"""Streaming loads: append, upsert by key and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.periods import substitute_period
from tierhouse.operators.history import get_period_states, build_history_from_states
from tierhouse.operators.merge import current_rows
from tierhouse.operators.rows import DELETED, mark_not_deleted
from tierhouse.sources.buckets import BucketedTableWriter
from tierhouse.sources.feeds import Feed, find_deliveries, parse_files
from tierhouse.sources.files import Folder, CommitLog
from tierhouse.sources.tables import PeriodTable, VersionedTable, empty_dataframe
from tierhouse.streaming.fold import (
    IncrementalTable,
    get_checkpoint_path,
    commit_batch_once,
    get_uncommitted_batch_label,
    build_stream_writer,
)


class LoadedFiles:
    """Tracks which files still in the landing directory have been loaded, and the `latest` period ever loaded."""

    def __init__(self, table: PeriodTable):
        self._journal = CommitLog(table.spark, table.folder / "_loaded")
        self._number = self._journal.last_number()
        entry = (
            self._journal.read(self._number)
            if self._number
            else {"periods": [], "latest": ""}
        )
        self.periods = set(entry["periods"])
        self.latest = entry["latest"]

    def record(self, periods: list[str]) -> None:
        """Record the given periods as loaded."""
        self._journal.add(
            self._number + 1, {"periods": periods, "latest": max(self.latest, *periods)}
        )


def append_ready_files(
    feed: Feed,
    landing_dir: Folder,
    table: PeriodTable,
    raw_table: PeriodTable | None = None,
) -> None:
    """Append the feed files that have become ready since the last call, writing to `raw_table` first if given.

    Spark's file source cannot wait for a check file and never reprocesses a file. Each call therefore resumes the
    stream with a glob matching only the files that are ready and not yet loaded. These are complete and arrive in
    one micro-batch, which overwrites their periods and is safe to retry after a failure. An empty file produces an
    empty partition.
    """
    spark = landing_dir.spark
    loaded_files = LoadedFiles(table.create(feed.raw_schema().add(DELETED, "integer")))
    ready_periods = find_deliveries(feed, landing_dir).ready
    pending_files = {
        period: substitute_period(feed.data_file, period)
        for period in ready_periods
        if period not in loaded_files.periods
    }
    empty_periods = {
        period for period, name in pending_files.items() if not landing_dir.size(name)
    }

    def write_batch(df: DataFrame, expected_periods: Collection[str] = ()) -> None:
        if raw_table and (
            written_periods := raw_table.create(feed.raw_schema()).overwrite_periods(
                df, expected_periods
            )
        ):
            df = raw_table.read(*written_periods)
        table.overwrite_periods(mark_not_deleted(df), expected_periods)

    if empty_periods:
        write_batch(empty_dataframe(spark, feed.raw_schema()), empty_periods)
    if non_empty_files := [
        name for period, name in pending_files.items() if period not in empty_periods
    ]:
        # The slash makes Hadoop look up each name instead of listing the directory, which a stray file could break.
        glob_pattern = "{" + ",".join(f"{name}/" for name in non_empty_files) + "}"
        # By default Spark ignores files a week older than the newest, which could skip one awaiting its check file.
        lines_df = spark.readStream.option("maxFileAge", "36500d").text(
            landing_dir / glob_pattern
        )
        writer = build_stream_writer(
            parse_files(feed, lines_df), get_checkpoint_path(table), every=None
        )
        writer.foreachBatch(
            lambda batch_df, _: write_batch(batch_df)
        ).start().awaitTermination()
    if pending_files:
        loaded_files.record(ready_periods)


def append_rows(
    stream_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start appending a stream to the Parquet directory `path` with exactly-once semantics."""
    return (
        build_stream_writer(stream_df, f"{path}/_checkpoint", every)
        .format("parquet")
        .start(path)
    )


class _KeyedTable(IncrementalTable):
    """A table maintained by `current_rows`. It only selects rows, so existing bucketed rows need no shuffle."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if label := get_uncommitted_batch_label(self.table, batch_id):
            BucketedTableWriter(self.table, self.keys).merge_newest(batch_df, label)


def keyed_table(table: VersionedTable, keys: Sequence[str]) -> IncrementalTable:
    """Return a table that upserts streamed detail rows by key. A late period never overwrites a newer one."""
    return _KeyedTable(table, keys, partial(current_rows, keys=keys))


class StreamedHistory:
    """An SCD Type 2 history for a stream of daily periods that may arrive out of order.

    A late period can split or merge versions, which cannot be determined from the history alone. A second table
    therefore stores each key's state per period, and history is rebuilt from it for the keys in each micro-batch.
    """

    def __init__(
        self,
        history_table: VersionedTable,
        state_table: VersionedTable,
        keys: Sequence[str],
        time: str,
        attributes: Sequence[str],
    ):
        self.keys = keys
        self.attributes = attributes
        self.history = history_table
        self.states = IncrementalTable(
            state_table,
            keys,
            partial(get_period_states, keys=keys, time=time, attributes=attributes),
        )

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query. The stream must contain the key, `etl_time`, time and attribute columns."""
        return (
            build_stream_writer(stream_df, get_checkpoint_path(self.history), every)
            .foreachBatch(self.absorb)
            .start()
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch. After a failure between the two commits, the retry updates only the history table."""
        self.states.absorb(batch_df, batch_id)
        history_df = build_history_from_states(
            self.states.groups_of(batch_df), self.keys, self.attributes
        )
        commit_batch_once(self.history, self.keys, history_df, batch_id)
