"""Test PII detection against reference regexes, and sanitisation of disclosing terms. All PII is synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    get_physical_plan,
    prose,
    with_columns_named,
)
from tests.llm.plain import PII_TYPES, reference_spans
from tierhouse.llm.expressions import text_of
from tierhouse.llm.identifiers import find_pii_spans
from tierhouse.llm.sanitisation import (
    REDACTED,
    SanitisationPolicy,
    find_disclosing_terms,
    sanitise,
    find_sensitive_spans,
)


def collect_spans(texts):
    rows_by_id = collect_by_id(
        make_corpus(*texts).select("doc_id", find_pii_spans(text_of("text")))
    )
    return [
        [tuple(span[:4]) for span in rows_by_id[doc_id][1]]
        for doc_id in range(len(texts))
    ]


def test_pii_spans_match_reference_regexes(spark):
    rng = Random(1)
    fragments = [
        *"a _ @ . - + ( ) 1 25 256 000 😀 é a@b.c 1.2 4111111111111111 +1 555 000000000000012".split(),
        " ",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=40)) for _ in range(1000)),
    ]
    expected = [reference_spans(text or "") for text in texts]
    assert {span[3] for spans in expected for span in spans} == set(PII_TYPES)
    assert collect_spans(texts) == expected


def test_long_inputs_and_many_matches_run_in_linear_time_without_stack_overflow(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "x@y" + ".z" * 100_000,
        "é 10.0.0.1 " * 20_000,
    ]
    assert list(map(len, collect_spans(texts))) == [0, 0, 1, 20_000]


@pytest.fixture(scope="module")
def texts():
    """Return texts in which a surname, an occupation and a postcode co-occur with one email address.

    Only the occupation and the postcode prefix are common in the rest of the corpus.
    """
    disclosing_texts = [
        f"{prose(i)} Zorblatt, baker, 94107, zq@example.com {prose(i + 10)}"
        for i in range(9)
    ]
    background_texts = [f"{prose(i + 20)} baker {94110 + i}" for i in range(60)]
    duplicates = ["Quenby met 10.1.2.3"] * 5
    return [
        *disclosing_texts,
        "😀 Ask ZORBLATT.",
        *duplicates,
        *background_texts,
        *EDGE_CASE_TEXTS,
    ]


def test_disclosing_terms_are_generalised_or_redacted_across_corpus(spark, texts):
    docs = with_columns_named(make_corpus(*texts), "spans", "row", "rest")
    sanitised = sanitise(docs)
    actual = collect_by_id(sanitised)
    assert actual[0].text == f"{prose(0)} {REDACTED}, baker, 941**, [EMAIL] {prose(10)}"
    assert actual[9].text == f"😀 Ask {REDACTED}."
    assert tuple(actual[10]) == (10, "Quenby met [IP]", "my spans", "my row", "my rest")
    assert [actual[doc_id].text for doc_id in range(15, len(texts))] == texts[15:]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sanitised))


def test_policy_applies_custom_alpha_threshold_and_taxonomy(spark, texts):
    def generalise_term(term):
        return F.when(term.isin("94107", "baker"), F.array(F.lit("something local")))

    terms = find_disclosing_terms(
        make_corpus(*texts), SanitisationPolicy(alpha=1, generalise=generalise_term)
    )
    assert row_counts(terms) == row_counts([("94107", "something local")])


def test_redacts_protected_entity_and_its_disclosing_terms(spark):
    cases = [
        f"{prose(i)} takes Zentrava for Morb's Disease {prose(i + 10)}"
        for i in range(4)
    ]
    policy = SanitisationPolicy(protected=["Morb", "morb's disease"])
    actual = collect_by_id(
        sanitise(make_corpus(*cases, *["takes nothing for Morbs"] * 9), policy)
    )
    assert actual[0].text == f"{prose(0)} takes {REDACTED} for [NAME] {prose(10)}"
    assert actual[4].text == "takes nothing for Morbs"


def test_overlapping_identifiers_are_fully_redacted(spark):
    cases = {
        "\N{BOM}😀 +378282246310005 \N{BOM}": "\N{BOM}😀 [PHONE] \N{BOM}",
        "1.2.3.4@b.cd, 1.2.3.4111111111111111": "[EMAIL], 1.2.3.[CARD]",
        "+1 (555) 010-0199@b.cd": "[PHONE][EMAIL]",
    }
    docs = make_corpus(*cases)
    assert row_counts(sanitise(docs.union(docs)).select("text")) == row_counts(
        [(text,) for text in cases.values()] * 2
    )


def test_handles_empty_table(spark):
    assert find_sensitive_spans(make_corpus()).isEmpty()
