"""Test the jobs and the pipeline on the sample tables against SQL and Python reference implementations."""

import hashlib
import html
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import row_counts, make_df
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_by_id, prose, with_columns_named
from tests.llm.plain import (
    PII_TYPES,
    brute_force_clusters,
    reference_counts,
    reference_token_ids,
    reference_spans,
)
from tierhouse.llm import queries, queries_sql
from tierhouse.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def read_column_by_id(folder, table, column):
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


@pytest.fixture(scope="module")
def texts(sample):
    return read_column_by_id(sample, "documents", "text")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.quality_verdicts, queries_sql.WORD_COUNTS_SQL),
    ],
    ids=["archived_pages", "quality_verdicts"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    connection = duckdb.connect()
    for table in ("pages", "documents"):
        connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
    expected = connection.sql(sql)
    assert row_counts(query(spark, sample).select(expected.columns)) == row_counts(
        expected.fetchall()
    )


def test_extract_main_texts_returns_article_text(spark, sample):
    actual = collect_by_id(queries.extract_main_texts(spark, sample))
    for page_id, page in read_column_by_id(sample, "pages", "html").items():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (actual[page_id].text, actual[page_id].n_chars) == (text, len(text))


def test_detect_benchmark_leaks_flags_long_ngram_overlaps(spark, sample, texts):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[shift:] for shift in range(n))))

    def find_overlapping_docs(n):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(item, n)
                for item in read_column_by_id(sample, "benchmark", "text").values()
            )
        )
        return {
            doc_id
            for doc_id, text in texts.items()
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    assert (
        set()
        < find_overlapping_docs(13)
        <= set(
            collect_by_id(
                queries.detect_benchmark_leaks(spark, sample).filter("contaminated")
            )
        )
        <= find_overlapping_docs(8)
    )


def test_pack_documents_includes_each_token_once_with_little_padding(
    spark, sample, texts
):
    token_ids_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    sequence_lengths = defaultdict(int)
    packed_counts = defaultdict(int)
    for segment in (
        queries.pack_documents(spark, sample).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = token_ids_by_doc[segment.doc_id]
        assert (segment.offset, segment.doc_tokens) == (
            sequence_lengths[segment.sequence_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        sequence_lengths[segment.sequence_id] += segment.length
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_detect_licenses_finds_all_base_phrase_occurrences(spark, sample, texts):
    for row in queries.detect_licenses(spark, sample).collect():
        words = [
            word.decode()
            for word in re.findall(
                rb"[a-z0-9\x80-\xff]+", texts[row.doc_id].encode().lower()
            )
        ]
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for start in range(len(words))
            for n in (3, 4)
        )
        matches = {
            start: LICENSE_PHRASES[ngram]
            for start, ngram in ngrams
            if ngram in LICENSE_PHRASES
        }
        expected = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            ",".join(sorted({*matches.values()})),
        )
        assert row[1:6] == (len(words), *expected)
        assert {*matches.values()} <= {*row.labels.split(",")} and 0 <= row.score <= 1


def test_near_duplicate_clusters_match_brute_force(spark, sample, texts):
    assert row_counts(
        queries.find_near_duplicate_clusters(spark, sample)
    ) == row_counts([row[:3] for row in brute_force_clusters(texts.values())])


def test_quality_assessment_agrees_with_labels(spark, sample, texts):
    actual = collect_by_id(queries.quality_verdicts(spark, sample))
    labels = read_column_by_id(sample, "labels", "quality")
    for doc_id, text in texts.items():
        counts = reference_counts(text)
        assert actual[doc_id][1:7] == (
            *counts,
            counts[0] < 50 or 2 * counts[4] > counts[0],
        )
    matches_label = [
        actual[doc_id].kept == label
        for doc_id, label in labels.items()
        if not actual[doc_id].base_failed
    ]
    assert np.mean(matches_label) > 0.99


def test_pii_span_summary_matches_reference_regexes(spark, sample, texts):
    for row in queries.summarise_pii_spans(spark, sample).collect():
        spans = reference_spans(texts[row.doc_id])
        formatted_spans = [
            f"{pii_type}:{start}:{end}" for start, _, end, pii_type in spans
        ]
        counts = [sum(span[3] == pii_type for span in spans) for pii_type in PII_TYPES]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(tuple(PII_TYPES))
        ] == formatted_spans


def write_tables(folder, texts, benchmark_text):
    rows = [
        (doc_id, text, None, "test", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    with_columns_named(make_df(DOCUMENTS_SCHEMA, *rows), "kept", "spans").write.parquet(
        str(folder / "documents.parquet")
    )
    make_df("item_id long, text string", (0, benchmark_text)).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    # The email address is synthetic.
    texts = [
        prose(0),
        prose(0) + " again",
        f"{prose(2)} {prose(9, 30)}",
        f"{prose(3)} ann@example.com",
        *EDGE_CASE_TEXTS,
    ]
    folder = write_tables(tmp_path, texts, prose(9, 30))
    docs = input_docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, ([0, 1, 2, 3], [0, 2, 3], [0, 3], [0, 3])
    ):
        docs = materialize(stage(spark, docs, folder))
        assert (docs.dtypes, sorted(collect_by_id(docs))) == (
            input_docs.dtypes,
            expected_ids,
        )
    expected_texts = {0: prose(0), 3: f"{prose(3)} [EMAIL]"}
    assert row_counts(docs.select("doc_id", "text", "n_chars")) == row_counts(
        [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    )
    token_counts = [
        (doc_id, len(reference_token_ids(text)) + 1)
        for doc_id, text in expected_texts.items()
    ]
    assert row_counts(
        corpus_pipeline.run(spark, folder).select("doc_id", "length")
    ) == row_counts(token_counts)


def test_pipeline_completes_when_all_documents_are_filtered_out(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, EDGE_CASE_TEXTS, None)
    ).isEmpty()
