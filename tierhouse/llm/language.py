"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of character 1- to 3-grams. Spherical k-means fits
several centroids per language, so different scripts, dialects or genres need not be averaged together. A text is
assigned the language of the centroid with the highest cosine similarity, unless it is outside that cluster's radius.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.expressions import text_of
from tierhouse.llm.tasks import Batches, as_columns, as_rows, map_batches, map_rows
from tierhouse.sources.files import Folder
from tierhouse.sources.scratch import materialize, temporary_folder

UNDETERMINED = "und"

# Number of hashed n-gram features. Together with the centroid limit, this caps the model size at 256 MB.
DIMENSIONS = 1 << 16
MAX_CENTROIDS = 1024

_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
_SAMPLE_HASH_RANGE = 1 << 62

# Number of additional texts a language needs for each additional centroid.
_MIN_CLUSTER_SIZE = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a model.

    Training samples up to `sample_size` texts per language by hash and fits up to `centroids` clusters for each.
    A cluster's radius is `margin` times the given `quantile` of its members' distances to the centroid.
    """

    sample_size: int = 2000
    centroids: int = 4
    quantile: float = 0.95
    margin: float = 1.25


class SparseVector(NamedTuple):
    """The indices and values of a text's nonzero features."""

    dimensions: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Model:
    """A fitted model: an `idf` weight per feature, and a language and radius for each column of `centroids`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    radii: Sequence[float]

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest centroid's language and cosine similarity, and whether the text is outside its radius."""
        ngram_counts = count_ngrams(text)
        if not len(ngram_counts.dimensions) or not self.languages:
            return UNDETERMINED, 0.0, True
        similarities = _cosine_similarities(
            _apply_tfidf(ngram_counts, self.idf), self.centroids
        )
        nearest = similarities.argmax()
        score = min(float(similarities[nearest]), 1.0)
        return self.languages[nearest], score, 1 - score > self.radii[nearest]


def fit(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> Model:
    """Fit a model on labelled rows that contain a letter. If there are none, it always predicts `UNDETERMINED`."""
    labelled = docs.select(
        F.col(label_column).cast("string").alias("lang"),
        text_of(text_column).alias("text"),
    )
    labelled = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    with temporary_folder(docs.sparkSession) as scratch:
        sample = _sample_per_language(labelled, config, scratch)
        schema = "lang string, lot long, dimensions array<int>, counts array<int>"
        ngram_counts = materialize(map_rows(sample, _vectorise_row, schema), scratch)
        n_texts, n_languages = ngram_counts.agg(
            F.count("*"), F.count_distinct("lang")
        ).first()
        idf = _compute_idf(ngram_counts, n_texts)
        by_language = ngram_counts.repartition(
            max(n_languages, 1), "lang"
        ).sortWithinPartitions("lang", "lot")
        fit_clusters = partial(_cluster_languages, idf, config)
        clusters = map_batches(
            by_language,
            fit_clusters,
            "lang string, radius double, centroid array<float>",
        ).toArrow()
    clusters = clusters.sort_by([("lang", "ascending"), ("radius", "ascending")])
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, DIMENSIONS)
    )
    return Model(
        idf,
        np.ascontiguousarray(centroids.T),
        clusters["lang"].to_pylist(),
        clusters["radius"].to_pylist(),
    )


def predict(
    docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the integer id, `nearest`, `score`, `rejected` and `language` for each row, including duplicates.

    `score` is the cosine similarity to the nearest centroid, with ties broken by language order. `language` is
    `nearest`, or `UNDETERMINED` if rejected. Null texts and texts without letters get `UNDETERMINED` as `nearest`
    and a score of 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_column).cast("long"), text_of(text_column))
    schema = "id long, nearest string, score double, rejected boolean"
    predictions = map_rows(
        texts,
        lambda doc_id, text: [(doc_id, *broadcast_model.value.classify(text))],
        schema,
    )
    language = F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest"))
    return predictions.withColumn("language", language).withColumnRenamed(
        "id", id_column
    )


def count_ngrams(text: str) -> SparseVector:
    """Count hashed character n-grams in the full text, ignoring case and collapsing word separators to one space."""
    if not any(map(str.isalpha, text)):
        return SparseVector(np.zeros(0, np.int32), np.zeros(0, np.int32))
    codepoints = _build_lowercase_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ]
    codepoints = codepoints[
        np.append(True, (codepoints[1:] != ord(" ")) | (codepoints[:-1] != ord(" ")))
    ]
    hashes = [codepoints * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append(
            (hashes[-1][:-1] ^ (hashes[-1][:-1] >> np.uint32(15)) ^ codepoints[length:])
            * _HASH_MULTIPLIER
        )
    buckets = np.sort(
        (np.concatenate(hashes) >> np.uint32(16)).astype(np.uint16), kind="stable"
    )
    run_ends = np.append(np.flatnonzero(buckets[1:] != buckets[:-1]), len(buckets) - 1)
    return SparseVector(
        buckets[run_ends].astype(np.int32),
        (run_ends - np.append(-1, run_ends[:-1])).astype(np.int32),
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalised = (
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in characters
    )
    return np.fromiter(map(ord, normalised), np.uint32)


def _apply_tfidf(ngram_counts: SparseVector, idf: np.ndarray) -> SparseVector:
    weights = (1 + np.log(ngram_counts.values, dtype=np.float32)) * idf.take(
        ngram_counts.dimensions
    )
    return SparseVector(ngram_counts.dimensions, weights / np.sqrt(weights @ weights))


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    return vector.values @ centroids.take(vector.dimensions, axis=0)


def _sample_per_language(
    labelled: DataFrame, config: TrainingConfig, scratch: Folder
) -> DataFrame:
    """Sample up to `sample_size` distinct texts per language, taking those with the lowest hash (`lot`).

    Each language is prefiltered to about twice the sample size, so no task has to rank a language's entire corpus.
    """
    hashed_texts = labelled.select(
        "lang",
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_HASH_RANGE)).alias("lot"),
        "text",
    )
    distinct_hashes = materialize(
        hashed_texts.select("lang", "lot").distinct(), scratch
    )
    counts = distinct_hashes.groupBy("lang").count().take(MAX_CENTROIDS + 1)
    if len(counts) * config.centroids > MAX_CENTROIDS:
        raise ValueError(
            f"the languages would have more than {MAX_CENTROIDS} centroids"
        )
    n_texts = F.create_map(*map(F.lit, chain(*counts))).cast("map<string, long>")[
        F.col("lang")
    ]
    sample_keys = (
        distinct_hashes.filter(
            F.col("lot") / _SAMPLE_HASH_RANGE < 2 * config.sample_size / n_texts
        )
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(F.col("rank") <= config.sample_size)
    )
    return hashed_texts.join(
        materialize(sample_keys.drop("rank"), scratch), ["lang", "lot"], "left_semi"
    ).distinct()


def _vectorise_row(lang: str, lot: int, text: str) -> Iterator[tuple]:
    ngram_counts = count_ngrams(text)
    if len(ngram_counts.dimensions):
        yield lang, lot, *ngram_counts


def _compute_idf(ngram_counts: DataFrame, n_texts: int) -> np.ndarray:
    dimensions, counts = (
        ngram_counts.select(F.explode("dimensions").alias("at"))
        .groupBy("at")
        .count()
        .toArrow()
        .columns
    )
    doc_frequencies = np.zeros(DIMENSIONS)
    doc_frequencies[dimensions.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)


def _cluster_languages(
    idf: np.ndarray, config: TrainingConfig, batches: Batches
) -> Iterator[Sequence]:
    for lang, rows in groupby(as_rows(batches), key=lambda row: row[0]):
        vectors = [
            _apply_tfidf(
                SparseVector(np.array(indices, np.uint16), np.array(counts)), idf
            )
            for _, _, indices, counts in rows
        ]
        yield from as_columns(
            (lang, radius, centroid)
            for radius, centroid in _spherical_kmeans(vectors, config)
        )


def _spherical_kmeans(
    vectors: list[SparseVector], config: TrainingConfig
) -> Iterator[tuple[float, np.ndarray]]:
    """Run spherical k-means with random-partition initialisation and yield each cluster's radius and centroid."""
    n_clusters = max(min(config.centroids, len(vectors) // _MIN_CLUSTER_SIZE), 1)
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((n_clusters, DIMENSIONS), np.float32)
        for cluster, vector in zip(assignments, vectors):
            sums[cluster][vector.dimensions] += vector.values
        centroids = np.ascontiguousarray(sums.T) / np.maximum(
            np.linalg.norm(sums, axis=1), 1e-9
        )
        similarities = np.array(
            [_cosine_similarities(vector, centroids) for vector in vectors]
        )
        previous_assignments = assignments
        assignments = similarities.argmax(axis=1)
        if (previous_assignments == assignments).all():
            break
    for cluster in np.unique(assignments):
        distances = 1 - similarities[assignments == cluster, cluster]
        yield config.margin * float(np.quantile(distances, config.quantile)), centroids[
            :, cluster
        ].copy()
