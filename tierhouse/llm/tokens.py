"""Tokenising documents with a `tokenizers` file, and cutting their ids into pieces that fit a sequence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tierhouse.llm.chunks import (
    RaggedArray,
    CachedConverter,
    convert_chunks,
    split_on_word_boundaries,
    slice_batches,
    as_single_chunks,
)
from tierhouse.llm.expressions import text_of
from tierhouse.llm.tasks import Batches, as_columns, get_worker_cached, map_batches

# Ids are stored end to end, as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


def tokenizer_file(name: str) -> Path:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer: Path,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each document's ids, followed by `end_id`, in pieces of `capacity` ids and one of what is left over.

    A piece has the document's integer id, its `start` among the document's ids, its `length`, the document's
    `doc_tokens` and the `ids` as bytes of `ID_TYPE`. The spelling of a special token in a text is ordinary text.
    A null or empty text gives `end_id` alone, and a repeated row gives its pieces again.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer).read_text(encoding="utf-8")
    )
    end = np.array([end_id], ID_TYPE)

    def pieces(batches: Batches) -> Iterator[tuple]:
        encoder = get_worker_cached(CachingEncoder, definition.value)
        for batch in slice_batches(batches):
            for doc_id, encoded in zip(
                batch["id"].to_pylist(), encoder.encode(batch["text"]).split()
            ):
                ids = np.concatenate([encoded, end])
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    yield doc_id, start, len(piece), len(ids), piece.tobytes()

    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text")
    )
    schema = "id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        texts, lambda batches: as_columns(pieces(batches)), schema
    ).withColumnRenamed("id", id_column)


class CachingEncoder:
    """A tokenizer that encodes each distinct word once, where its ids cannot depend on the words around it."""

    _CHUNKS_AT_ONCE = 4096

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cut = (
            split_on_word_boundaries
            if self._splits_at_word_edges()
            else as_single_chunks
        )
        self._convert = CachedConverter(self._encode_chunks)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text."""
        return convert_chunks(self._cut(texts), self._convert, np.uint32)

    def _splits_at_word_edges(self) -> bool:
        splitter = self._tokenizer.pre_tokenizer
        return (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _encode_chunks(self, chunks: Sequence[bytes]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for some in batched(map(bytes.decode, chunks), self._CHUNKS_AT_ONCE)
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
        ]
