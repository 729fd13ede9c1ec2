"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from random import Random

import pytest

from tests.helpers import row_counts, make_df
from tests.llm.helpers import EDGE_CASE_TEXTS, make_corpus, prose, with_columns_named
from tests.llm.plain import brute_force_clusters
from tierhouse.llm import jaccard
from tierhouse.llm.jaccard import drop_near_duplicates, cluster_near_duplicates


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], ["new"], [f"word{rng.randrange(1000)}", words[i]]]
        )
    return " ".join(words)


def test_clusters_match_brute_force_for_variants_chains_and_shared_passages(spark):
    rng = Random(1)
    variants = [
        apply_random_edits(prose(1, 100), rng, rng.randrange(4)) for _ in range(300)
    ]
    edit_chain = [prose(2, 80)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 1))
    shared_passage_texts = [
        f"{prose(100 + i, i % 25)} {prose(3, 60)}" for i in range(200)
    ]
    long_pair = [prose(4, 20_000), apply_random_edits(prose(4, 20_000), rng, 300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *variants,
        *edit_chain,
        *shared_passage_texts,
        *long_pair,
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert row_counts(
        cluster_near_duplicates(make_corpus(*texts), count_links=True, group_size=32)
    ) == row_counts(expected)
    assert row_counts(
        cluster_near_duplicates(make_corpus(*texts), group_size=32)
    ) == row_counts([row[:3] for row in expected])


@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(1, 80, True), (1, 80, False), (2, 50, False)]
)
def test_short_texts_match_brute_force_including_at_threshold(
    spark, width, percent, count_links
):
    rng = Random(2)
    texts = [
        " ".join(rng.choices("abcdefghijklmn", k=rng.randrange(12))) for _ in range(300)
    ]
    texts += ["p q r s", "p q r s t"]
    actual = cluster_near_duplicates(
        make_corpus(*texts), width, percent, count_links, group_size=8
    )
    assert row_counts(actual) == row_counts(
        [row[: 3 + count_links] for row in brute_force_clusters(texts, width, percent)]
    )


def test_searches_each_group_once_in_large_near_duplicate_cluster(spark, monkeypatch):
    pair_counts, original_search = [], jaccard._search

    def search_spy(matrix, pairs, percent):
        pair_counts.append(pairs.count())
        return original_search(matrix, pairs, percent)

    monkeypatch.setattr(jaccard, "_search", search_spy)
    actual = cluster_near_duplicates(
        make_corpus(*(f"{prose(1)} page {i}" for i in range(2000))), group_size=20
    )
    assert row_counts(actual.select("component_id")) == row_counts([(0,)] * 2000)
    assert sum(pair_counts) <= 2000 / 20


def test_deduplication_keeps_all_rows_with_lowest_id_and_preserves_columns(spark):
    rows = [
        (7, prose(1)),
        (-3, prose(1) + " more"),
        (-3, prose(1) + " more"),
        (None, prose(1)),
        (8, None),
        (9, None),
    ]
    docs = with_columns_named(
        make_df("doc_id long, text string", *rows), "component_id", "id"
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert row_counts(deduplicated_docs) == row_counts(
        [(*row, "my component_id", "my id") for row in rows[1:]]
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(make_corpus()).isEmpty()
