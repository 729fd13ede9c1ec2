"""Benchmark decontamination that also detects questions with changed numbers, names or units.

Benchmark items and documents are tokenised both verbatim and as templates (see `canonical`), and their windows are
joined on hash. Template windows match only if they map the item's names and units one-to-one onto the
document's: "Tom gives Ann ... Tom" matches "Raj gives Mei ... Raj", but not "Raj gives Mei ... Mei".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.canonical import WINDOW_COLUMNS, tokenise_texts
from tierhouse.llm.chunks import slice_batches, window_hashes
from tierhouse.llm.expressions import text_of, exclude_ids
from tierhouse.llm.tasks import Batches, map_batches
from tierhouse.sources.scratch import materialize, temporary_folder

# A Bloom filter of the benchmark hashes prunes most document windows before the join. It is capped at 64 MB,
# so a very large benchmark produces more false positives, which the join still removes.
_BITS_PER_WINDOW, _MOST_ADDRESS_BITS = 4096, 29

_SCHEMA = f"id long, width int, hash long, {WINDOW_COLUMNS}"


@dataclass(frozen=True)
class MatchConfig:
    """Leak thresholds: matching windows must cover at least `min_tokens`, or `min_share`, of an item's tokens.

    Each window has `width` tokens. Shorter items form one window; those below `min_width` are too generic to match.
    """

    width: int = 8
    min_width: int = 5
    min_tokens: int = 13
    min_share: float = 0.6


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row for each pair of a document and a `benchmark` item (`item_id`, `text`) that it leaks.

    Each row has both integer ids, the item's `covered_tokens`, their fraction as `coverage`, and `reparameterised`,
    which is true if template matches cover tokens that verbatim matches miss. Null and empty texts never match,
    rows with a null id are dropped, and rows with the same id are treated as one.
    """
    with temporary_folder(docs.sparkSession) as temp_dir:
        item_windows = materialize(
            _item_windows(
                _select_texts(benchmark, "item_id", "text").distinct(), config
            ),
            temp_dir,
        )
        candidates = _candidate_windows(
            _select_texts(docs, id_column, text_column), item_windows
        )
        leaks = _score_alignments(_find_alignments(candidates, item_windows), config)
        return materialize(leaks.withColumnRenamed("id", id_column))


def flag_contaminated(
    docs: DataFrame, leaks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return a `contaminated` flag, the leaked item count and the highest-coverage item for each row of `docs`."""
    best_match = F.max(
        F.struct(
            "coverage", (-F.col("item_id")).alias("order"), "item_id", "reparameterised"
        )
    )
    leak_summary = leaks.groupBy(id_column).agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return (
        docs.select(id_column)
        .join(leak_summary, id_column, "left")
        .select(
            id_column,
            F.isnotnull("best").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
            "best.item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of `docs` whose id is reported by `find_leaks`, leaving the others unchanged."""
    return exclude_ids(
        docs, find_leaks(docs, benchmark, config, id_column, text_column), id_column
    )


def _select_texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return df.select(
        F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text")
    ).dropna()


def _item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    def generate_windows(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches):
            for tokenised in tokenise_texts(batch["text"]):
                lengths = np.diff(tokenised.symbols.offsets)
                widths = np.repeat(np.minimum(lengths, config.width), lengths)
                for width in range(config.min_width, config.width + 1):
                    hashes = window_hashes(tokenised.symbols.values, width).view(
                        np.int64
                    )
                    starts = np.flatnonzero(widths[: len(hashes)] == width)
                    valid, row_indices, columns = tokenised.describe(starts, width)
                    yield batch["id"].take(row_indices), np.full(
                        len(row_indices), width
                    ), hashes[starts[valid]], *columns

    return map_batches(items, generate_windows, _SCHEMA)


def _candidate_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass the Bloom filter, for each width present in `item_windows`."""
    width_counts = dict(item_windows.groupBy("width").count().collect())
    address_bits = min(
        max(sum(width_counts.values()) * _BITS_PER_WINDOW, 64).bit_length(),
        _MOST_ADDRESS_BITS,
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, address_bits)
    )

    def probe_bloom_filter(hashes: np.ndarray) -> np.ndarray:
        addresses = (hashes >> np.uint64(64 - address_bits)).view(np.int64)
        starts = np.flatnonzero(bloom_filter.value[addresses >> 3])
        return starts[
            (bloom_filter.value[addresses[starts] >> 3] >> (addresses[starts] & 7)) & 1
            == 1
        ]

    def generate_windows(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches):
            for tokenised in tokenise_texts(batch["text"]):
                for width in width_counts:
                    hashes = window_hashes(tokenised.symbols.values, width)
                    starts = probe_bloom_filter(hashes)
                    valid, row_indices, columns = tokenised.describe(starts, width)
                    candidate_hashes = hashes[starts[valid]].view(np.int64)
                    yield batch["id"].take(row_indices), np.full(
                        len(row_indices), width
                    ), candidate_hashes, *columns

    return map_batches(docs, generate_windows, _SCHEMA)


def _build_bloom_filter(item_windows: DataFrame, address_bits: int) -> np.ndarray:
    """Build a byte array with one bit set per hash, addressed by the hash's top `address_bits` bits."""
    addresses = item_windows.select(
        F.shiftrightunsigned("hash", 64 - address_bits).alias("address")
    )
    words = addresses.groupBy(F.shiftright("address", 6)).agg(
        F.expr("bit_or(shiftleft(1L, int(address & 63)))")
    )
    word_indices, bitmasks = (column.to_numpy() for column in words.toArrow().columns)
    bitmap = np.zeros(1 << (address_bits - 6), "<i8")
    bitmap[word_indices] = bitmasks
    return bitmap.view(np.uint8)


def _find_alignments(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect the covered item `tokens` per document and shift, keeping alignments whose slots map one-to-one.

    Each occurrence of an item has its own shift, so a document may repeat a template with different values.
    """
    matches = candidates.alias("doc").join(
        item_windows.alias("item"), ["hash", "width", "verbatim"]
    )
    shift = (F.col("doc.place") - F.col("item.place")).alias("shift")
    slot_pairs = F.zip_with(
        "item.slots",
        "doc.slots",
        lambda old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    alignments = matches.groupBy(
        "doc.id", F.col("item.id").alias("item_id"), "item.n_tokens", "verbatim", shift
    ).agg(
        _array_union_agg(F.sequence("item.first_token", "item.last_token")).alias(
            "tokens"
        ),
        _array_union_agg(slot_pairs).alias("pairs"),
    )
    is_one_to_one = F.least(
        *(F.size(F.array_distinct(f"pairs.{side}")) for side in ("old", "new"))
    ) == F.size("pairs")
    return alignments.filter(is_one_to_one)


def _score_alignments(alignments: DataFrame, config: MatchConfig) -> DataFrame:
    n_covered = F.col("covered_tokens")
    return (
        alignments.groupBy("id", "item_id")
        .agg(
            F.size(_array_union_agg(F.col("tokens"))).alias("covered_tokens"),
            F.size(_array_union_agg(F.when(F.col("verbatim"), F.col("tokens")))).alias(
                "verbatim_tokens"
            ),
            F.max("n_tokens").alias("n_tokens"),
        )
        .withColumn("coverage", n_covered / F.col("n_tokens"))
        .filter(
            (n_covered >= config.min_tokens) | (F.col("coverage") >= config.min_share)
        )
        .select(
            "id",
            "item_id",
            n_covered,
            "coverage",
            (n_covered > F.col("verbatim_tokens")).alias("reparameterised"),
        )
    )


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate a group's arrays into a single array of distinct elements."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
