"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of Parquet tables. Every stage except
the last preserves the schema of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.llm import decontamination, jaccard, quality, queries, sanitisation
from tierhouse.sources.scratch import materialize, temporary_folder
from tierhouse.sources.warehouse import ParquetTables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the prose quality rules. Null, empty and short texts are dropped."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, verbatim or re-parameterised."""
    return decontamination.drop_contaminated(
        docs, ParquetTables(spark, sf_dir)["benchmark"]
    )


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact identifiers and the terms that disclose them, and update `n_chars`. No documents are dropped."""
    return sanitisation.sanitise(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk to a sequence and offset."""
    return queries.compute_packing_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = ParquetTables(spark, sf_dir)["documents"]
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_folder(spark) as scratch_dir:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))
