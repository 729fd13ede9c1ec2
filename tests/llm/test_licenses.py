"""Tests for license templates and their automata. The copyright holders are fictional."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    prose,
    with_columns_named,
)
from tierhouse.llm.automata import Automaton, split_words
from tierhouse.llm.licenses import scan_licenses

NOTICE = """/* Copyright 2020 Zoë Example Ltd
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use these files except in compliance with the License. */"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

# Markup fragments paired with their equivalent regular expressions over single-letter words.
LEAVES = [
    ("a", "a"),
    ("b", "b"),
    ('<<var;name="x";words="0-2">>', ".{0,2}"),
    ('<<var;name="y";match="a b|c">>', "(ab|c)"),
]


def join_pieces(pieces):
    return " ".join(markup for markup, _ in pieces), "".join(
        pattern for _, pattern in pieces
    )


def optional(pieces):
    markup, pattern = join_pieces(pieces)
    return f"<<beginOptional>> {markup} <<endOptional>>", f"({pattern})?"


PIECE = st.recursive(
    st.sampled_from(LEAVES), lambda inner: st.lists(inner).map(optional), max_leaves=4
)
PIECES = st.lists(PIECE, max_size=3)


@settings(deadline=None, max_examples=300, database=None)
@given(PIECES, PIECES, st.text("abc", max_size=10))
def test_automaton_matches_equivalent_regex(prefix, suffix, letters):
    markup, pattern = join_pieces([*prefix, ("c", "c"), *suffix])
    matches = Automaton(markup).find([letter.encode() for letter in letters])
    assert bool(matches) == bool(re.search(pattern, letters))
    assert all(
        re.fullmatch(pattern, letters[match.start : match.end]) and 0 < match.score <= 1
        for match in matches
    )


@given(st.text())
@settings(database=None)
def test_splits_words_on_non_alphanumeric_ascii(text):
    assert split_words(text.encode()) == re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower()
    )


@pytest.mark.parametrize(
    "template",
    ["", "a <<beginOptional>> b", "a <<endOptional>>", "a <<other>>", LEAVES[2][0]],
)
def test_rejects_invalid_markup(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_requires_mandatory_wording_and_allows_variation_elsewhere(spark):
    cases = {
        ISC: ["isc"],
        ISC.replace("and/or", "and").upper(): ["isc"],
        ISC.replace("any purpose", "any noncommercial purpose"): [],
        ISC.replace("with or without", "without"): [],
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl-3"
        ],
        "thunder the MIT license, CC BY-NCX": [],
        f"CC BY-NC {prose(1, 100_000)} under the MIT License cc_by_nc": [
            "cc-by-nc",
            "mit",
            "cc-by-nc",
        ],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    actual = collect_by_id(
        scan_licenses(with_columns_named(make_corpus(*cases), "matches", "id"))
    )
    assert [
        [match.label for match in actual[doc_id].matches]
        for doc_id in range(len(cases))
    ] == list(cases.values())


def test_match_reports_span_variables_and_completeness_score(spark):
    docs = make_corpus(f"Two words {NOTICE}")
    first_row, second_row = scan_licenses(docs.union(docs)).collect()
    notice = first_row.matches[0]
    assert (notice.start, notice.end, first_row) == (2, first_row.n_words, second_row)
    assert notice.variables == {"holder": "2020 zoë example ltd", "work": "these files"}
    assert 0.2 < notice.score < 0.5


def test_empty_input(spark):
    assert scan_licenses(make_corpus()).isEmpty()
