"""Canonicalise texts into templates for window hashing, replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

import struct
import unicodedata
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from tierhouse.llm.chunks import (
    RaggedArray,
    CachedConverter,
    convert_chunks,
    split_on_word_boundaries,
    lengths_to_offsets,
)
from tierhouse.llm.stop_words import ALL_STOP_WORDS
from tierhouse.llm.tasks import get_worker_cached

# English number words, units of measure, and gendered pronouns, which change when a name is substituted.
NUMBER_WORDS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million "
    "billion dozen".split()
)
UNITS = frozenset(
    "mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot ft yard mile "
    "mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon quart pint cup acre hectare "
    "second minute hour day week month year mph kph degree ° percent % cent dollar euro yen rupee $ € £ ¥".split()
)
IRREGULAR_PLURALS = {"inches": "inch", "feet": "foot"}
PRONOUNS = frozenset("he she him her his hers himself herself".split())

_TOKEN = regex.compile(
    r"\d+(?:[.,]\d+)*|\p{Han}|[[\p{L}\p{M}]--\p{Han}]+|[°%$€£¥]", regex.VERSION1
)
_TOKEN_TYPE = np.dtype([("value", "<u8"), ("kind", "u1")])
_pack_token = struct.Struct("<QB").pack


class TokenKind(IntEnum):
    """Token categories. Every kind except `WORD` is a slot, which a template replaces with a placeholder."""

    WORD = 0
    NUMBER = 1
    PRONOUN = 2
    NAME = 3
    UNIT = 4


# Slots of this kind or higher have identifying values. Matching numbers in a question are usually coincidental.
_IDENTIFYING_KIND = TokenKind.NAME


class TokenisedTexts(NamedTuple):
    """A batch of texts encoded as sequences of `symbols`, in either verbatim or template form.

    For each symbol, `kinds` holds its kind, `values` the hash of its content, and `edges` its first token's offset.
    """

    verbatim: bool
    symbols: RaggedArray
    kinds: np.ndarray
    values: np.ndarray
    edges: np.ndarray

    def describe(
        self, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Return a validity mask for the windows at `starts`, plus the valid ones' text indices and `WINDOW_COLUMNS`.

        A valid window lies within one text and is at least half words, as placeholders alone do not indicate a match.
        """
        text_ids = self.symbols.owners(starts)
        positions = starts[:, None] + np.arange(width)
        in_bounds = starts + width <= self.symbols.offsets[text_ids + 1]
        is_valid = in_bounds & (
            2 * (self.kinds[positions] == TokenKind.WORD).sum(axis=1) >= width
        )
        starts = starts[is_valid]
        text_ids = text_ids[is_valid]
        positions = positions[is_valid]
        text_starts = self.symbols.offsets[text_ids]
        slot_mask = self.kinds[positions] >= _IDENTIFYING_KIND
        columns = [
            np.full(len(starts), self.verbatim),
            starts - text_starts,
            self.edges[starts] - self.edges[text_starts],
            self.edges[starts + width] - self.edges[text_starts] - 1,
            self.edges[self.symbols.offsets[text_ids + 1]] - self.edges[text_starts],
            RaggedArray(
                self.values[positions][slot_mask].view(np.int64),
                lengths_to_offsets(slot_mask.sum(axis=1)),
            ).to_arrow(),
        ]
        return is_valid, text_ids, columns


# Window schema: symbol offset (`place`), token span, token count of the full text, and identifying slot hashes.
WINDOW_COLUMNS = "verbatim boolean, place long, first_token long, last_token long, n_tokens long, slots array<long>"


def tokenise_texts(texts: pa.Array) -> Iterator[TokenisedTexts]:
    """Yield the tokenised texts in verbatim form, then in template form. Both ignore case, punctuation and whitespace.

    In template form, adjacent slots of the same kind collapse into one placeholder, so "Mary Jane" matches "Tom".
    """
    tokens = convert_chunks(
        split_on_word_boundaries(texts),
        get_worker_cached(CachedConverter, _tokenise_all),
        _TOKEN_TYPE,
    )
    hashes, kinds = (
        np.ascontiguousarray(tokens.values[field]) for field in _TOKEN_TYPE.names
    )
    yield TokenisedTexts(
        True,
        RaggedArray(hashes, tokens.offsets),
        np.zeros_like(kinds),
        hashes,
        np.arange(len(hashes) + 1),
    )

    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] == TokenKind.WORD) | (kinds[1:] != kinds[:-1])
    is_boundary[tokens.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    hashes = np.diff(prefix_sums[bounds])
    kinds = kinds[bounds[:-1]]
    symbols = np.where(kinds == TokenKind.WORD, ~hashes, kinds)
    yield TokenisedTexts(
        False,
        RaggedArray(symbols, np.searchsorted(bounds, tokens.offsets)),
        kinds,
        hashes,
        bounds,
    )


def classify(token: str) -> tuple[TokenKind, str]:
    """Return a token's kind and normalised form. A name is a capitalised word that is not all caps or a stop word."""
    normalised = token.casefold()
    if normalised[0].isdigit() or normalised in NUMBER_WORDS:
        return TokenKind.NUMBER, normalised
    singular = IRREGULAR_PLURALS.get(normalised) or normalised.removesuffix("s")
    if singular in UNITS:
        return TokenKind.UNIT, singular
    if normalised in PRONOUNS:
        return TokenKind.PRONOUN, normalised
    if token[0].isupper() and not token.isupper() and normalised not in ALL_STOP_WORDS:
        return TokenKind.NAME, normalised
    return TokenKind.WORD, normalised


def _tokenise(chunk: bytes) -> bytes:
    text = chunk.decode().lstrip()
    tokens = (
        [text]
        if text.isascii() and text.isalpha()
        else _TOKEN.findall(unicodedata.normalize("NFKC", text))
    )
    return b"".join(
        [
            _pack_token(xxh3_64_intdigest(normalised), kind)
            for kind, normalised in map(classify, tokens)
        ]
    )


def _tokenise_all(chunks: list[bytes]) -> list[bytes]:
    return list(map(_tokenise, chunks))
