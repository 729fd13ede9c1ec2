"""Tests for the quality rules, with counts checked against a Python reference implementation."""

import re
from random import Random

import pytest

from tests.helpers import row_counts
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    get_physical_plan,
    prose,
    with_columns_named,
)
from tests.llm.plain import reference_counts
from tierhouse.llm.quality import Rule, assess_quality, filter_by_quality


def test_counts_match_reference_implementation(spark):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("ab😀A#<  \n\n\r\x0b\x1c\u00a0", k=rng.randrange(80)))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x x x",
        "x x x x",
        "go " * 50_000,
        prose(1, 100_000),
    ]
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    expected = [
        (doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert row_counts(
        assess_quality(make_corpus(*texts)).select("doc_id", *count_columns)
    ) == row_counts(expected)


def test_low_quality_texts_fail_expected_rules(spark):
    words = prose(2).split()
    failing_texts = {
        "n_words": prose(2, 49),
        "repeated_word_share": prose(2, 40) * 3,
        "symbols_per_word": " | ".join(words),
        "stop_word_share": "!! ".join(words).upper(),
        "mean_word_length": " ".join(word * 3 for word in words),
        "duplicate_line_share": prose(2) + "\nSign in" * 9,
        "bullet_line_share": "- " + prose(2).replace("\n", "\n  • "),
        "ellipsis_line_share": prose(2).replace("\n", "..\r\n"),
        "words_per_line": "\n".join(words),
    }
    actual = collect_by_id(
        assess_quality(make_corpus(*failing_texts.values(), prose(2, 50)))
    )
    assert all(
        rule in actual[doc_id].failed_rules and not actual[doc_id].kept
        for doc_id, rule in enumerate(failing_texts)
    )
    assert actual[len(failing_texts)].kept


def test_applies_custom_rules_and_rejects_unknown_metrics(spark):
    docs = make_corpus(None, "a b", "a b c", "a b c d")
    assert sorted(collect_by_id(filter_by_quality(docs, [Rule("n_words", 2, 3)]))) == [
        1,
        2,
    ]
    assert filter_by_quality(docs, []).count() == 4
    with pytest.raises(ValueError):
        Rule("beauty")


def test_filter_preserves_duplicates_and_extra_columns(spark):
    docs = with_columns_named(
        make_corpus(prose(3), *EDGE_CASE_TEXTS), "kept", "n_words"
    )
    assert row_counts(filter_by_quality(docs.union(docs))) == row_counts(
        [(0, prose(3), "my kept", "my n_words")] * 2
    )
    assert assess_quality(docs.limit(0)).isEmpty()


def test_rules_run_in_single_pass_without_python_udfs_or_shuffle(spark, sample):
    plan = get_physical_plan(
        assess_quality(spark.read.parquet(f"{sample}/documents.parquet")).filter("kept")
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("sort_array") <= 1
