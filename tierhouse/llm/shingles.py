"""Compute shingle sets for texts, and find the shingles that each distinct set shares with another.

Most shingles occur in only one text and cannot contribute to an overlap. Filtering them out is the only step of a
similarity join that has to shuffle every shingle, so they are shuffled as packed arrays rather than as rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from tierhouse.llm.chunks import (
    RaggedArray,
    convert_chunks,
    split_on_whitespace,
    lengths_to_offsets,
    slice_batches,
    window_hashes,
)
from tierhouse.llm.tasks import Batches, map_batches
from tierhouse.sources.files import Folder
from tierhouse.sources.scratch import materialize

# Key columns of a shingle set: the hash of its shingles and the shingle count.
SET_KEY = ["digest", "n_shingles"]

# Shingles are shuffled in this many sequential passes, so that only a fraction is on disk at a time.
_NUM_PASSES = 2

# Every fourth occurrence of a shingle in a batch slice is sampled. The most frequent are hot keys and are salted.
# A shingle ranked below _MOST_HOT has at most about a millionth of all postings, and is counted without salting.
_TALLY_EVERY = 4
_HOT_TALLY = 32
_MOST_HOT = 1 << 20

# A posting records that a set contains a shingle.
_POSTING_DTYPES = {"shingles": np.int64, "digests": np.int64, "sizes": np.int32}
_WEIGHTED_POSTING_DTYPES = {**_POSTING_DTYPES, "frequencies": np.int32}


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words, as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A shorter text has one shingle, or none without words.
    """
    chunks = split_on_whitespace(pc.ascii_lower(texts))
    words = convert_chunks(
        chunks,
        lambda batch: [word and xxh3_64_digest(word) for word in batch],
        np.uint64,
    )
    windows = window_hashes(words.values, width).view(np.int64)
    offsets = words.offsets.tolist()
    sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start < width:
            sets.append(
                window_hashes(words.values[start:end], max(end - start, 1)).view(
                    np.int64
                )
            )
        else:
            sorted_hashes = np.sort(windows[start : end - width + 1])
            sets.append(sorted_hashes[_run_starts(sorted_hashes)])
    return sets


def summarise_sets(texts: DataFrame, width: int) -> DataFrame:
    """Map each (id, text) row to its id, its set key and `tallies`, a downsampled list of frequent shingles."""

    def summarise(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches):
            sets = compute_shingle_sets(batch["text"], width)
            sizes = [len(shingles) for shingles in sets]
            distinct, counts = np.unique(np.concatenate(sets), return_counts=True)
            tallies = np.repeat(distinct, counts // _TALLY_EVERY)
            tally_offsets = lengths_to_offsets([len(tallies)] + [0] * (len(sets) - 1))
            yield batch["id"], _compute_digests(sets), sizes, RaggedArray(
                tallies, tally_offsets
            ).to_arrow()

    return map_batches(
        texts, summarise, "id long, digest long, n_shingles int, tallies array<long>"
    )


def find_shared_shingles(
    texts: DataFrame,
    summary: DataFrame,
    width: int,
    percent: int,
    shingles_per_task: int,
    scratch: Folder,
) -> DataFrame:
    """Return one row per distinct set that shares at least `percent` % of its shingles with other distinct sets.

    Each row has the set key, the shared `shingles` and their `frequencies`, sorted rarest first in a global
    order. The frequency of a hot shingle is an estimate, used only for that ordering.
    """
    spark = texts.sparkSession
    total = summary.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(total / _NUM_PASSES / shingles_per_task),
    )
    hot = spark.sparkContext.broadcast(_find_hot_shingles(summary))
    pass_results = []
    for pass_id in range(_NUM_PASSES):
        postings = map_batches(
            texts,
            partial(_partition_postings, width, pass_id, num_buckets, hot),
            _block_schema(_POSTING_DTYPES),
        )
        filter_shared = partial(_filter_shared_postings, num_buckets * _NUM_PASSES, hot)
        shared = map_batches(
            postings.repartitionById(num_buckets, "bucket"),
            filter_shared,
            _block_schema(_WEIGHTED_POSTING_DTYPES),
        )
        pass_results.append(materialize(shared, scratch))
    by_set = reduce(DataFrame.union, pass_results).repartitionById(
        num_buckets * _NUM_PASSES, "bucket"
    )
    schema = "digest long, n_shingles int, shingles array<long>, frequencies array<int>"
    return map_batches(by_set, partial(_reassemble_sets, percent), schema)


def _find_hot_shingles(summary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hot shingles, sorted by hash, and their estimated frequencies."""
    tallies = (
        summary.select(F.explode("tallies").alias("shingle")).groupBy("shingle").count()
    )
    hot = (
        tallies.filter(F.col("count") >= _HOT_TALLY)
        .orderBy(F.desc("count"), "shingle")
        .limit(_MOST_HOT)
    )
    shingles, counts = (
        column.to_numpy() for column in hot.toArrow().sort_by("shingle").columns
    )
    return shingles, np.minimum(counts * _TALLY_EVERY, np.iinfo(np.int32).max).astype(
        np.int32
    )


def _lookup_hot_frequencies(shingles: np.ndarray, hot: Broadcast) -> np.ndarray:
    """Return the estimated frequency of each hot shingle, and 0 for all other shingles."""
    hot_shingles, frequencies = hot.value
    if not len(hot_shingles):
        return np.zeros(len(shingles), np.int32)
    indices = np.searchsorted(hot_shingles[:-1], shingles)
    return np.where(hot_shingles[indices] == shingles, frequencies[indices], 0)


def _partition_postings(
    width: int, pass_id: int, num_buckets: int, hot: Broadcast, batches: Batches
) -> Iterator[Sequence]:
    """Partition one pass's postings by shingle, or by set for hot shingles. Sets are deduplicated within the task.

    A posting's bucket depends only on the posting, so partitioning is deterministic across task retries.
    """
    seen: set[tuple[int, int]] = set()
    for batch in slice_batches(batches):
        sets = compute_shingle_sets(batch["text"], width)
        keys = zip(_compute_digests(sets).tolist(), map(len, sets))
        new_sets = {
            key: shingles for key, shingles in zip(keys, sets) if key not in seen
        }
        if not new_sets:
            continue
        seen.update(new_sets)
        digests, sizes = np.array(list(new_sets), np.int64).T
        shingles, set_indices = np.concatenate(list(new_sets.values())), np.repeat(
            np.arange(len(new_sets)), sizes
        )
        in_pass = (shingles >> 8) % _NUM_PASSES == pass_id
        shingles, set_indices = shingles[in_pass], set_indices[in_pass]
        partition_keys = np.where(
            _lookup_hot_frequencies(shingles, hot) > 0,
            digests[set_indices],
            shingles >> 16,
        )
        yield _pack_blocks(
            partition_keys % num_buckets,
            shingles,
            digests[set_indices],
            sizes.astype(np.int32)[set_indices],
        )


def _filter_shared_postings(
    num_buckets: int, hot: Broadcast, batches: Batches
) -> Iterator[Sequence]:
    """Count a bucket's shingles, keep those that occur in multiple sets, and partition their postings by set."""
    shingles, digests, sizes = _unpack_blocks(batches, _POSTING_DTYPES)
    order = np.argsort(shingles)
    order = order[
        (_run_lengths(shingles[order]) > 1)
        | (_lookup_hot_frequencies(shingles[order], hot) > 0)
    ]
    order = order[np.lexsort((sizes[order], digests[order], shingles[order]))]
    order = order[_run_starts(shingles[order], digests[order], sizes[order])]
    estimates = _lookup_hot_frequencies(shingles[order], hot)
    frequencies = np.where(
        estimates > 0, estimates, _run_lengths(shingles[order])
    ).astype(np.int32)
    order = order[frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    yield _pack_blocks(
        digests[order] % num_buckets,
        shingles[order],
        digests[order],
        sizes[order],
        frequencies,
    )


def _reassemble_sets(percent: int, batches: Batches) -> Iterator[Sequence]:
    """Group a bucket's postings by set, and keep the sets that share at least `percent` % of their shingles."""
    shingles, digests, sizes, frequencies = _unpack_blocks(
        batches, _WEIGHTED_POSTING_DTYPES
    )
    order = np.lexsort((sizes, digests))
    order = order[
        100 * _run_lengths(digests[order], sizes[order])
        >= percent * sizes[order].astype(np.int64)
    ]
    order = order[
        np.lexsort((shingles[order], frequencies[order], sizes[order], digests[order]))
    ]
    starts = np.flatnonzero(_run_starts(digests[order], sizes[order]))
    arrays = [
        RaggedArray(values[order], np.append(starts, len(order))).to_arrow()
        for values in (shingles, frequencies)
    ]
    yield digests[order[starts]], sizes[order[starts]], *arrays


def _compute_digests(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([xxh3_64_intdigest(shingles) for shingles in sets], np.uint64).view(
        np.int64
    )


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that start a run of equal rows."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return starts


def _run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the length of the run of equal rows that contains it."""
    lengths = np.diff(np.flatnonzero(_run_starts(*columns)), append=len(columns[0]))
    return np.repeat(lengths, lengths)


def _block_schema(dtypes: dict[str, type]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])


def _pack_blocks(bucket_ids: np.ndarray, *columns: np.ndarray) -> Sequence:
    """Pack columns into one row per bucket, with the bucket's slice of each column serialised as bytes."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(_run_starts(bucket_ids[order]))
    split_columns = (
        RaggedArray(column[order], np.append(starts, len(order))).split()
        for column in columns
    )
    return bucket_ids[order[starts]], *(
        [values.tobytes() for values in column] for column in split_columns
    )


def _unpack_blocks(batches: Batches, dtypes: dict[str, type]) -> list[np.ndarray]:
    """Deserialise all blocks of a bucket into one array per column."""
    buffers = {name: bytearray() for name in dtypes}
    for batch in batches:
        for name in dtypes:
            buffers[name] += b"".join(batch[name].to_pylist())
    return [np.frombuffer(buffers[name], dtype) for name, dtype in dtypes.items()]
