"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import make_df

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
_FUNCTION_WORDS = "the of and to in is that it for was".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words\n",
    "\x00",
    "é\u00a0ß\u2003İ 😀 漢字",
    "...",
    "a b c a b c",
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words and English function words, three sentences per line."""
    rng = Random(seed)

    def generate_word(position: int) -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        separator = (
            ".\n" if position % 30 == 29 else ". " if position % 10 == 9 else " "
        )
        return (
            rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        ) + separator

    return "".join(map(generate_word, range(n_words))).strip()


def make_corpus(*texts: str | None) -> DataFrame:
    """Create a two-partition DataFrame of the texts, with sequential IDs starting at 0."""
    return make_df("doc_id long, text string", *enumerate(texts)).repartition(
        2, "doc_id"
    )


def with_columns_named(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns to test for name collisions with an operator's own columns."""
    return df.withColumns({name: F.lit(f"my {name}") for name in names})


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
