"""Runnable jobs that apply the operators to a directory of Parquet tables using standard parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm import (
    decontamination,
    extraction,
    jaccard,
    language,
    licenses,
    packing,
    quality,
    sanitisation,
    tokens,
    warc,
)
from tierhouse.llm.expressions import count_where
from tierhouse.llm.identifiers import PII_TYPES
from tierhouse.sources.scratch import scratch_folder, temporary_folder
from tierhouse.sources.warehouse import ParquetTables

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1

# Licenses whose first template (a short phrase naming the license) is reported separately.
BASE_LICENSES = ("mit", "apache-2", "cc-by-nc")

FOLDS = 5


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as plain text, along with its length."""
    texts = extraction.extract_main_text(ParquetTables(spark, data_dir)["pages"])
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "by_consensus",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise the archives, and read each payload back through the index."""
    archive_dir = scratch_folder(spark)
    with temporary_folder(spark) as staging_dir:
        warc.write_pages(ParquetTables(spark, data_dir)["pages"], staging_dir.path)
        warc.normalise(spark, staging_dir.path, archive_dir)
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = (
        warc.read_records(warc.read_index(spark, archive_dir), archive_dir)
        .withColumns(payload_stats)
        .drop("payload")
    )
    return warc.resolve_revisits(records, list(payload_stats)).select(
        F.col("page_id").cast("long"),
        *payload_stats,
        "record_type",
        F.col("original_page_id").cast("long").alias("refers_to"),
    )


def detect_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    tables = ParquetTables(spark, data_dir)
    docs = tables["documents"]
    return decontamination.flag_contaminated(
        docs, decontamination.find_leaks(docs, tables["benchmark"])
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return compute_packing_layout(ParquetTables(spark, data_dir)["documents"])


def compute_packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a checksum."""
    chunks = tokens.tokenize_into_chunks(
        docs, tokens.tokenizer_file(TOKENIZER), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    checksummed_chunks = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack(checksummed_chunks, SEQUENCE_LENGTH)


def detect_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, highest match score and base license mention positions."""
    base_matches = F.filter(
        "matches",
        lambda match: match["label"].isin(*BASE_LICENSES) & (match["template"] == 0),
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return licenses.scan_licenses(ParquetTables(spark, data_dir)["documents"]).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def find_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    return jaccard.cluster_near_duplicates(ParquetTables(spark, data_dir)["documents"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, whether it fails any base rule, and whether it passes all prose rules."""
    results = quality.assess_quality(ParquetTables(spark, data_dir)["documents"])
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.measure for rule in quality.BASE_RULES])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept", failed_rules
    )


def summarise_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its PII spans, and all of its sensitive spans."""
    pii_kinds = [pii_type.kind for pii_type in PII_TYPES]

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            count_where(F.col("spans"), lambda span: span["kind"] == kind)
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitisation.find_sensitive_spans(
        ParquetTables(spark, data_dir)["documents"]
    ).select(
        "doc_id",
        *map(count_spans, pii_kinds),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"].isin(pii_kinds))),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with about 20% of the documents held out."""
    docs = ParquetTables(spark, data_dir)["documents"]
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    return language.predict(docs, language.fit(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )
