"""Tables that maintain an incremental aggregate of all the data in a stream.

The target table is the stream's only state. Since nothing ever expires, Spark's state store would have to hold a
full second copy of it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierhouse.operators.rows import union_by_name
from tierhouse.sources.buckets import BucketedTableWriter
from tierhouse.sources.scratch import materialize, temporary_folder
from tierhouse.sources.tables import PeriodTable, VersionedTable

Transform = Callable[[DataFrame], DataFrame]

_BATCH_LABEL_PREFIX = "increment "


def build_stream_writer(
    stream_df: DataFrame, checkpoint_path: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with an `availableNow` trigger, or `processingTime` if `every` is set (e.g. '1 minute')."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


@dataclass(frozen=True)
class IncrementalTable:
    """A table holding the result of `fold` over its initial rows and all micro-batches processed so far.

    `fold` must preserve its input's columns and aggregate each `keys` group independently, treating null as a
    regular key value. Pre-aggregating any subset of rows must not change its result, as is true of sums, maxima and
    'latest rows per key'. The result is then independent of batch boundaries and arrival order.

    Only the groups affected by a micro-batch are recomputed. The table is written with `BucketedTableWriter`, so
    the other groups pass through without a shuffle.
    """

    table: VersionedTable
    keys: Sequence[str]
    fold: Transform

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that merges each micro-batch into the table."""
        return (
            build_stream_writer(stream_df, get_checkpoint_path(self.table), every)
            .foreachBatch(self.absorb)
            .start()
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table, unless it was already committed before a failure."""
        existing_dfs = [self.groups_of(batch_df)] if self.table.exists() else []
        commit_batch_once(
            self.table,
            self.keys,
            self.fold(union_by_name(*existing_dfs, batch_df)),
            batch_id,
        )

    def groups_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the existing rows whose keys appear in the micro-batch."""
        return BucketedTableWriter(self.table, self.keys).groups_of(batch_df)


def get_checkpoint_path(table: VersionedTable | PeriodTable) -> str:
    """Return the checkpoint path. It is inside the table's directory, since neither is usable without the other."""
    return table.folder / "_checkpoint"


def get_uncommitted_batch_label(table: VersionedTable, batch_id: int) -> str | None:
    """Return the version label for a micro-batch, or None if the batch is already committed."""
    labels = (version.label or "" for version in table.versions())
    last_batch_id = next(
        (
            int(label.removeprefix(_BATCH_LABEL_PREFIX))
            for label in labels
            if label.startswith(_BATCH_LABEL_PREFIX)
        ),
        -1,
    )
    return f"{_BATCH_LABEL_PREFIX}{batch_id}" if batch_id > last_batch_id else None


def commit_batch_once(
    table: VersionedTable, keys: Sequence[str], updates_df: DataFrame, batch_id: int
) -> None:
    """Upsert the key groups changed by a micro-batch, unless the batch is already committed."""
    if not (label := get_uncommitted_batch_label(table, batch_id)):
        return
    if table.exists():
        with temporary_folder(table.spark) as temp_dir:
            BucketedTableWriter(table, keys).replace_groups(
                materialize(updates_df, temp_dir), label
            )
    else:
        table.replace(updates_df, label)
