"""Tests for benchmark decontamination, using synthetic questions."""

from random import Random

import pytest

from tests.helpers import row_counts, make_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    prose,
    with_columns_named,
)
from tierhouse.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)

QUESTION_TEMPLATE = (
    "{} carried {} {} of flour to {} and then {} walked home with {} {} left."
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", 12, "kg", "Ann", "Tom", 12, "kg")


def items(*texts):
    return make_df("item_id long, text string", *enumerate(texts))


@pytest.fixture(scope="module")
def benchmark(spark):
    return items(
        BENCHMARK_ITEM,
        "Which river flows through ancient Rome?",
        "What is it?",
        None,
        "",
        "1 + 2 + 3 + 4 m = 10 m",
    )


def test_flags_verbatim_and_reparameterised_items_but_not_near_misses(benchmark):
    verbatim = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower().replace(" ", ",\n "),
        "which river flows through ancient rome",
    ]
    reparameterised = [
        QUESTION_TEMPLATE.format(
            "Mary Jane", "1,250.5", "pounds", "Raj", "Mary Jane", "twenty one", "pound"
        ),
        "Which river flows through ancient Thebes?",
    ]
    clean = [
        QUESTION_TEMPLATE.format("Raj", 7, "lb", "Mei", "Mei", 3, "lb"),
        QUESTION_TEMPLATE.format("Raj", 7, "lb", "Mei", "Raj", 3, "hours"),
        "of flour to Ann and then Tom walked",
        "What is it? 5 + 6 + 7 + 8 km = 26 km",
    ]
    passages = [*verbatim, *reparameterised, *clean]
    docs = make_corpus(
        *(
            f"{prose(i, 500)} {passage} {prose(i + 50)}"
            for i, passage in enumerate(passages)
        ),
        *EDGE_CASE_TEXTS,
    )
    actual = collect_by_id(flag_contaminated(docs, find_leaks(docs, benchmark)))
    expected = (
        [(True, False)] * 4
        + [(True, True)] * 2
        + [(False, False)] * (len(clean) + len(EDGE_CASE_TEXTS))
    )
    assert [
        (row.contaminated, row.reparameterised) for _, row in sorted(actual.items())
    ] == expected
    assert (actual[4].item_id, actual[4].coverage) == (0, 1.0)


def test_covered_tokens_match_brute_force(spark):
    rng = Random(1)
    vocabulary = ["ba", "de", "fi", "go"]
    questions = [rng.choices(vocabulary, k=rng.randrange(2, 15)) for _ in range(20)]
    texts = [rng.choices(vocabulary, k=rng.randrange(40)) for _ in range(60)]
    expected = []
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(questions):
            width = min(len(item), 5)
            ngrams = {tuple(words[i : i + width]) for i in range(len(words))}
            match_starts = [
                i
                for i in range(len(item) - width + 1)
                if tuple(item[i : i + width]) in ngrams
            ]
            if match_starts and width >= 3:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        len(
                            {
                                i + offset
                                for i in match_starts
                                for offset in range(width)
                            }
                        ),
                    )
                )
    config = MatchConfig(width=5, min_width=3, min_tokens=1)
    leaks = find_leaks(
        make_corpus(*map(" ".join, texts)), items(*map(" ".join, questions)), config
    )
    assert row_counts(
        leaks.select("doc_id", "item_id", "covered_tokens")
    ) == row_counts(expected)


def test_drop_contaminated_scans_full_text_and_preserves_duplicates_and_extra_columns(
    benchmark,
):
    docs = with_columns_named(
        make_corpus(None, f"{prose(1, 200_000)} {BENCHMARK_ITEM}"),
        "item_id",
        "coverage",
    )
    clean_docs = drop_contaminated(docs.union(docs), benchmark.union(benchmark))
    assert row_counts(clean_docs) == row_counts(
        [(0, None, "my item_id", "my coverage")] * 2
    )


def test_empty_inputs(benchmark):
    assert find_leaks(make_corpus(), benchmark).isEmpty()
    assert drop_contaminated(make_corpus(BENCHMARK_ITEM), items()).count() == 1
