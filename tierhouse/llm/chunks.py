"""Vectorised conversion of texts to numeric arrays, avoiding a Python call per word.

Texts are split into roughly word-sized chunks and dictionary-encoded. Each distinct chunk is converted once, and
Arrow gathers the results back into text order.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierhouse.llm.tasks import BATCH_BYTES, Batches

ChunkConverter = Callable[[list[bytes]], list[bytes]]

# The multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class RaggedArray(NamedTuple):
    """Variable-length sequences stored contiguously. The sequence for text i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray | pa.Array
    offsets: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in `values` to the indices of the texts that contain them."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def split(self) -> list[np.ndarray]:
        """Return a list with one array per text."""
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def to_arrow(self) -> pa.ListArray:
        """Convert the sequences to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_batches(batches: Batches, text_column: str = "text") -> Batches:
    """Slice batches to a few megabytes of text each to bound memory use. Individual texts are never split."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[text_column]).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(ends // BATCH_BYTES, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def as_single_chunks(texts: pa.Array) -> RaggedArray:
    """Wrap each text as a single chunk."""
    return RaggedArray(texts.cast(pa.binary()), np.arange(len(texts) + 1))


def split_on_whitespace(texts: pa.Array) -> RaggedArray:
    """Split texts on ASCII whitespace. The first and last chunks of a text may be empty."""
    words = pc.ascii_split_whitespace(texts)
    return RaggedArray(words.flatten().cast(pa.binary()), words.offsets.to_numpy())


def split_on_word_boundaries(texts: pa.Array) -> RaggedArray:
    """Split texts losslessly at boundaries that no word, number or byte-level BPE token can span.

    Splits occur before the last space or line feed preceding visible text, after such a line feed, and between an
    ASCII letter and a following ASCII non-letter.
    """
    data, text_offsets = _get_bytes_and_offsets(texts.cast(pa.binary()))
    # In UTF-8, non-ASCII whitespace has a lead byte of C2, or E1 to E3.
    is_visible = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    # Don't treat one text's trailing whitespace as preceding the next text.
    is_visible[text_offsets[text_offsets < len(data)]] = False
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_line_feed = (data[:-1] == ord("\n")) & is_visible[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_line_feed | (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_line_feed | is_letter[:-1] & ~is_letter[1:] & (
        data[1:] < 0x80
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return RaggedArray(
        pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
        np.searchsorted(offsets, text_offsets),
    )


def convert_chunks(
    chunks: RaggedArray,
    convert: ChunkConverter | CachedConverter,
    dtype: np.dtype | type | str,
) -> RaggedArray:
    """Convert each distinct chunk once, concatenate the results per text and view them as `dtype`."""
    encoded = chunks.values.dictionary_encode()
    distinct = encoded.dictionary
    converted = (
        convert.results_of(distinct)
        if isinstance(convert, CachedConverter)
        else _apply_converter(distinct, convert)
    )
    data, offsets = _get_bytes_and_offsets(converted.take(encoded.indices))
    return RaggedArray(
        data.view(dtype),
        offsets[chunks.offsets].astype(np.int64) // np.dtype(dtype).itemsize,
    )


class CachedConverter:
    """A converter that caches up to `entries` results, for chunks of at most `longest` bytes.

    The cache is stored in two Arrow arrays, which use a fraction of the memory of a dict of Python objects.
    """

    def __init__(
        self, convert: ChunkConverter, entries: int = 700_000, longest: int = 32
    ):
        self._convert = convert
        self._entries = entries
        self._longest = longest
        self._chunks = self._results = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self._chunks)

    def results_of(self, distinct_chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Return the result for each distinct chunk in input order, converting only the cache misses."""
        match_indices = pc.index_in(self._chunks, value_set=distinct_chunks)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        new_chunks = distinct_chunks.take(miss_indices)
        cached = self._results.filter(match_indices.is_valid())
        computed = _apply_converter(new_chunks, self._convert)
        self._remember(new_chunks, computed)
        return pa.concat_arrays([cached, computed]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _remember(self, chunks: pa.BinaryArray, results: pa.BinaryArray) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(chunks).to_numpy() <= self._longest
        )[: self._entries]
        # Frequent chunks tend to appear early, so evict the newest entries first.
        n_retained = self._entries - len(cacheable)
        self._chunks = pa.concat_arrays(
            [self._chunks[:n_retained], chunks.take(cacheable)]
        )
        self._results = pa.concat_arrays(
            [self._results[:n_retained], results.take(cacheable)]
        )


def _apply_converter(chunks: pa.BinaryArray, convert: ChunkConverter) -> pa.BinaryArray:
    return pa.array(
        convert(chunks.to_numpy(zero_copy_only=False).tolist()), pa.binary()
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of `width` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for shift in range(1, width):
        windows *= _STEP
        windows += hashes[shift : shift + n_windows]
    windows ^= windows >> np.uint64(31)
    windows *= _MIX
    return windows


def _get_bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the values' offsets into those bytes."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
