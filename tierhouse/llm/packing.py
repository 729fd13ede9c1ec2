"""Bin-pack document chunks into training sequences to reduce padding.

Spark computes a histogram of chunk lengths. `cutting_stock` converts it into packing patterns, each specifying
slot sizes and a number of sequences. Chunks are then ranked within each size and assigned to slots by rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.cutting_stock import Pattern, plan_bins
from tierhouse.llm.tokens import ID_TYPE
from tierhouse.sources.scratch import materialize

# The linear program has one row per size, and the plan has at most MAX_DISTINCT_SIZES squared rank ranges.
MAX_DISTINCT_SIZES = 1024

_RUN_COLUMNS = ("size", "first_rank", "end_rank", "first_sequence", "per_sequence")


def pack(
    chunks: DataFrame,
    capacity: int,
    grain: int = 4,
    n_buckets: int = 1024,
    keys: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset`, leaving no gaps within a sequence.

    Each chunk's `length` must be between 1 and `capacity`, or ValueError is raised. For planning, lengths are
    rounded up to multiples of `grain`, which adds less than `grain` padding per chunk. To avoid skew on common
    lengths, chunks of each size are hashed into `n_buckets` buckets and ranked by `keys` within each bucket.

    Every row gets its own slot, including duplicates and rows with null keys. Existing `sequence_id` and `offset`
    columns are replaced.
    """
    if capacity % grain or capacity // grain > MAX_DISTINCT_SIZES:
        raise ValueError(
            f"grain must divide the capacity into at most {MAX_DISTINCT_SIZES} sizes"
        )
    bucketed_chunks = materialize(
        chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            F.coalesce(F.ceil(F.col("length") / grain), F.lit(0)).alias("size"),
            F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).alias("stripe"),
        )
    )
    bucket_counts = materialize(bucketed_chunks.groupBy("size", "stripe").count())
    histogram = dict(
        bucket_counts.groupBy("size").sum("count").take(MAX_DISTINCT_SIZES + 1)
    )
    rank_ranges = np.array(
        list(_rank_ranges(plan_bins(histogram, capacity // grain))), np.int64
    ).reshape(-1, len(_RUN_COLUMNS))
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(rank_ranges.T), _RUN_COLUMNS)
    )

    rank = F.col("rank")
    length = F.col("piece.length")
    cumulative_window = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("size"), rank)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _rank_pieces(bucketed_chunks, bucket_counts, keys)
        .join(F.broadcast(plan), "size")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
        .select(
            "piece",
            "sequence_id",
            (F.sum(length).over(cumulative_window) - length).alias("offset"),
        )
        .select("piece.*", "sequence_id", "offset")
    )


def build_sequences(packed_chunks: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed chunks from `tokenize_into_chunks` into one row per sequence, padding `ids` to `capacity`.

    `lengths` lists the chunk lengths, which tell a trainer where to reset position ids and attention masks.
    """
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        sorted_chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed_chunks.groupBy("sequence_id").agg(
        F.rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        sorted_chunks["length"].alias("lengths"),
    )


def _rank_pieces(
    bucketed_chunks: DataFrame, bucket_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Assign each chunk a zero-based rank within its size, ordered by bucket (`stripe`) and then by `keys`."""
    cumulative_count = F.sum("count").over(Window.partitionBy("size").orderBy("stripe"))
    bucket_offsets = bucket_counts.select(
        "size", "stripe", (cumulative_count - F.col("count")).alias("earlier")
    )
    sort_columns = [F.col("piece")[key] for key in keys]
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("size", "stripe").orderBy(sort_columns)
    )
    return bucketed_chunks.join(bucket_offsets, ["size", "stripe"]).withColumn(
        "rank", F.col("earlier") + rank_in_bucket - 1
    )


def _rank_ranges(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range assigned to each size in each pattern, as tuples matching `_RUN_COLUMNS`."""
    next_rank, next_sequence = Counter(), 0
    for pattern in patterns:
        for size, slots in Counter(pattern.sizes).items():
            first_rank = next_rank[size]
            next_rank[size] += slots * pattern.bins
            yield size, first_rank, next_rank[size], next_sequence, slots
        next_sequence += pattern.bins
