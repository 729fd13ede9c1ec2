"""Replay stored tables and files through the streaming loads, for rebuilds or testing."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse.sources.files import Folder
from tierhouse.sources.scratch import temporary_folder

INCREMENTS = 3


def replay_as_streams(
    start_query: Callable[..., StreamingQuery],
    *dfs: DataFrame,
    num_batches: int = INCREMENTS,
) -> None:
    """Replay all rows of `dfs` through a streaming load, calling `start_query` with one stream per DataFrame.

    Rows are assigned to batches by hash, so periods are split across batches and arrive out of order. The query
    stops after each batch and restarts from its checkpoint for the next.
    """
    with temporary_folder(dfs[0].sparkSession) as temp_dir:
        stream_iterators = [
            _stream_in_increments(df, temp_dir / str(index), num_batches)
            for index, df in enumerate(dfs)
        ]
        for stream_dfs in zip(*stream_iterators):
            start_query(*stream_dfs).awaitTermination()


def _stream_in_increments(
    df: DataFrame, path: str, num_batches: int
) -> Iterator[DataFrame]:
    """Add `df` to a source directory one batch at a time, yielding a stream over the directory after each batch."""
    spark = df.sparkSession
    base_dir = Folder(spark, path)
    batched_df = df.withColumn(
        "increment", F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    )
    batched_df.write.partitionBy("increment").parquet(base_dir / "held")
    for batch_id in range(num_batches):
        staged_path = f"held/increment={batch_id}"
        landing_path = f"arrived/{batch_id}"
        if base_dir.has(staged_path):
            base_dir.move_in(base_dir / staged_path, landing_path)
        else:
            df.limit(0).write.parquet(base_dir / landing_path)
        yield spark.readStream.schema(df.schema).parquet(
            base_dir / "arrived", recursiveFileLookup=True
        )


def simulate_file_arrivals(
    source_dir: Folder, landing_dir: Folder, num_batches: int = INCREMENTS
) -> Iterator[list[str]]:
    """Move files from `source_dir` to `landing_dir` in pseudo-random batches, yielding each batch's file names."""
    file_names = sorted(source_dir.names(), key=lambda name: zlib.crc32(name.encode()))
    for batch_id in range(num_batches):
        batch_files = file_names[batch_id::num_batches]
        for name in batch_files:
            landing_dir.move_in(source_dir / name, name)
        yield batch_files
