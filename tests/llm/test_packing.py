"""Tests for tokenisation, cutting-stock planning and round-tripping token IDs through packed sequences."""

from collections import Counter, defaultdict
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import make_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    prose,
    with_columns_named,
)
from tests.llm.plain import reference_token_ids
from tierhouse.llm.cutting_stock import plan_bins
from tierhouse.llm.packing import pack, build_sequences
from tierhouse.llm.queries import TOKENIZER
from tierhouse.llm.tokens import (
    ID_TYPE,
    CachingEncoder,
    tokenize_into_chunks,
    tokenizer_file,
)

FRAGMENTS = [
    *"a Z 1 é 漢 😀 . ' 's 'll <|endoftext|>".split(),
    *" \n\r\t\x1c\x7f\x85\xa0\u2003\u3000",
    "  ",
]


@cache
def load_encoder(name):
    return CachingEncoder(tokenizer_file(name).read_text())


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
@example(
    texts=[
        "A blank line ends this.\n\n",
        "",
        "The next text must not change its ids.\n\n",
        "a",
    ]
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    actual = load_encoder(name).encode(pa.array(["left out", *texts])[1:]).split()
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(text, name) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 50) | st.integers(1, 10**11)))
def test_bin_plan_covers_histogram_exactly(histogram):
    planned_counts = Counter()
    for pattern in plan_bins(histogram, 40):
        assert sum(pattern.sizes) <= 40 and pattern.bins > 0
        planned_counts.update(
            {
                size: count * pattern.bins
                for size, count in Counter(pattern.sizes).items()
            }
        )
    assert planned_counts == histogram


def test_column_generation_uses_fewer_bins_than_first_fit_decreasing():
    # The textbook worst case for first-fit decreasing, which needs 11,000 bins.
    assert (
        sum(
            pattern.bins
            for pattern in plan_bins({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
        )
        == 9000
    )


def test_token_ids_round_trip_through_packed_sequences(spark):
    capacity = 64
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(size, size) for size in range(150)),
        prose(1, 5000),
    ]
    docs = with_columns_named(make_corpus(*texts), "ids", "length")
    packed = pack(
        tokenize_into_chunks(docs, tokenizer_file(TOKENIZER), capacity, end_id=1),
        capacity,
        grain=1,
    )
    sequences = collect_by_id(build_sequences(packed, capacity, pad_id=7))
    tokens_by_sequence = {
        sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for sequence_id, row in sequences.items()
    }
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(packed.drop("ids").collect()):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        tokens_by_doc[chunk.doc_id] += tokens_by_sequence[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]

    assert list(tokens_by_doc.values()) == [
        [*reference_token_ids(text or ""), 1] for text in texts
    ]
    for sequence_id, row in sequences.items():
        assert tokens_by_sequence[sequence_id][sum(row.lengths) :] == [7] * (
            capacity - sum(row.lengths)
        )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * ceil(
        sum(map(len, tokens_by_doc.values())) / capacity
    )


def test_assigns_unique_positions_with_duplicate_rows_null_keys_and_equal_lengths(
    spark,
):
    doc_id = F.nullif(F.col("id") % 500, F.lit(0)).alias("doc_id")
    chunks = spark.range(3000).select(
        doc_id, F.lit(0).alias("start"), F.lit(8).alias("length")
    )
    packed = pack(
        with_columns_named(chunks, "offset", "size", "rank", "piece"), 24
    ).collect()
    assert sorted((row.sequence_id, row.offset) for row in packed) == [
        (i // 3, i % 3 * 8) for i in range(3000)
    ]
    assert {(row.size, row.rank, row.piece) for row in packed} == {
        ("my size", "my rank", "my piece")
    }


@pytest.mark.parametrize("length", [None, 0, 25])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError):
        pack(make_df("doc_id long, start long, length long", (1, 0, length)), 24)


def test_empty_input(spark):
    assert pack(
        tokenize_into_chunks(make_corpus(), tokenizer_file(TOKENIZER), 64, 1), 64
    ).isEmpty()
