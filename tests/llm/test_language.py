"""Tests for language identification, using held-out accuracy and small synthetic languages."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df
from tests.llm.helpers import collect_by_id, make_corpus, with_columns_named
from tierhouse.llm.language import UNDETERMINED, TrainingConfig, fit, predict
from tierhouse.llm.queries import predict_languages

SYLLABLES = {
    "latin": "ka ki ku ta ti tu",
    "cyrillic": "ка ки ку та ти ту",
    "other": "sho mel ron vez ka ti",
}


def generate_text(style, seed, n_words=80):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[style].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    lang_by_style = {"latin": "kk", "cyrillic": "kk", "other": "oo"}
    rows = [
        (generate_text(style, seed), lang)
        for style, lang in lang_by_style.items()
        for seed in range(70)
    ]
    edge_case_rows = [
        (None, "kk"),
        ("123", "zz"),
        (generate_text("other", 0), None),
        *rows[:5],
    ]
    return fit(
        with_columns_named(
            make_df("text string, lang string", *rows, *edge_case_rows), "lot"
        ),
        TrainingConfig(sample_size=100),
    )


def test_held_out_accuracy_on_sample_data(spark, sample):
    ground_truth = spark.read.parquet(f"{sample}/documents.parquet")
    held_out = (
        predict_languages(spark, sample).filter("held_out").join(ground_truth, "doc_id")
    )
    assert (
        held_out.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[
            0
        ]
        >= 0.95
    )


def test_each_script_of_a_language_has_a_nearby_centroid(model):
    texts = [
        *(generate_text(style, 999).upper() for style in SYLLABLES),
        generate_text("other", 1, 99_999),
    ]
    predictions = sorted(
        predict(
            with_columns_named(make_corpus(*texts), "score", "language"), model
        ).collect()
    )
    assert [row.nearest for row in predictions] == ["kk", "kk", "oo", "oo"]
    assert min(row.score for row in predictions) > 0.9


def test_outliers_and_texts_without_letters_are_undetermined(model):
    predictions = collect_by_id(
        predict(
            make_corpus(
                "Ξένη γλώσσα εδώ",
                None,
                "",
                "12 + 3 😀 \u0301",
                generate_text("other", 998),
            ),
            model,
        )
    )
    assert (
        predictions[0].nearest in ("kk", "oo"),
        predictions[0].language,
        predictions[4].language,
    ) == (True, UNDETERMINED, "oo")
    assert {tuple(predictions[doc_id][1:]) for doc_id in (1, 2, 3)} == {
        (UNDETERMINED, 0.0, True, UNDETERMINED)
    }


def test_fit_learns_language_from_identical_documents(spark):
    duplicate_docs = spark.range(5000).select(
        F.lit(generate_text("latin", 1)).alias("text"), F.lit("kk").alias("lang")
    )
    assert fit(duplicate_docs, TrainingConfig(sample_size=5)).languages == ["kk"]


def test_empty_inputs(spark, model):
    assert predict(make_corpus(), model).isEmpty()
    assert (
        predict(make_corpus("words"), fit(make_df("text string, lang string")))
        .first()
        .nearest
        == UNDETERMINED
    )
