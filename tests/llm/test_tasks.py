"""Test caching and memory limits in Python workers."""

import weakref

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierhouse.llm import tasks
from tierhouse.llm.chunks import CachedConverter


@settings(deadline=None)
@given(st.lists(st.lists(st.text("ab", max_size=4).map(str.encode), unique=True)))
def test_cached_converter_returns_correct_results_and_limits_cache_size(batches):
    converter = CachedConverter(
        lambda chunks: [chunk * 2 for chunk in chunks], entries=5, longest=3
    )
    for chunks in batches:
        assert converter.results_of(pa.array(chunks, pa.binary())).to_pylist() == [
            chunk * 2 for chunk in chunks
        ]
        assert len(converter) <= 5


def test_converts_only_uncached_and_oversized_chunks():
    converted = []

    def convert(chunks):
        converted.append(chunks)
        return chunks

    converter = CachedConverter(convert, longest=3)
    for chunks in ([b"a", b"long", b"b"], [b"b", b"c", b"long", b"a"]):
        converter.results_of(pa.array(chunks))
    assert converted[1] == [b"c", b"long"]


def test_worker_cache_frees_object_on_new_step_despite_reference_cycle():
    class SelfReferencing:
        def __init__(self):
            self.itself = self

    tasks._reset_cache_on_new_step("first")
    cached_ref = weakref.ref(tasks.get_worker_cached(SelfReferencing))
    tasks._reset_cache_on_new_step("first")
    assert tasks.get_worker_cached(SelfReferencing) is cached_ref()
    tasks._reset_cache_on_new_step("second")
    assert cached_ref() is None


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    texts = spark.range(200, numPartitions=1).select(
        F.lpad(F.col("id").cast("string"), 100_000, "x").alias("text")
    )
    batch_sizes = tasks.map_batches(
        texts, lambda batches: ([[len(batch)]] for batch in batches), "texts long"
    )
    counts = [row.texts for row in batch_sizes.collect()]
    assert sum(counts) == 200 and (max(counts) - 1) * 100_000 <= tasks.BATCH_BYTES
