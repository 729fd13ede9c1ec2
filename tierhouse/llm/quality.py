"""Threshold-based text quality rules, compiled into a single projection of built-in Spark functions.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.expressions import count_where, expand_struct, let, text_of
from tierhouse.llm.stop_words import ALL_STOP_WORDS

_OTHER_WHITESPACE = "\t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_BULLETS = ("-", "*", "•", "‣", "▪", "·")
_WINDOW_SIZE = 3


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: F.coalesce(
        F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
    )


# Metrics available to rules, computed from a text's counts. A ratio is 0 when its denominator is 0.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "stop_word_share": _ratio("n_stop_words", "n_words"),
    "repeated_word_share": _ratio("n_repeat_words", "n_words"),
    "duplicate_line_share": _ratio("n_dup_lines", "n_lines"),
    "bullet_line_share": _ratio("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": _ratio("n_ellipsis_lines", "n_lines"),
    "words_per_line": _ratio("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """A quality rule that passes when the metric named by `measure` is between `low` and `high`, inclusive."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"{self.measure!r} is none of the measures {', '.join(METRICS)}"
            )

    def broken_by(self, counts: Column) -> Column:
        """Return a boolean column that is true when `counts` violates this rule."""
        return ~METRICS[self.measure](counts).between(float(self.low), float(self.high))


# Rules that apply to all text, regardless of content type or language.
BASE_RULES = (
    Rule("n_words", low=50),
    Rule("repeated_word_share", high=0.5),
)

PROSE_RULES = (
    *BASE_RULES,
    Rule("mean_word_length", low=3, high=10),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.08),
    Rule("duplicate_line_share", high=0.5),
    Rule("bullet_line_share", high=0.9),
    Rule("ellipsis_line_share", high=0.3),
    Rule("words_per_line", low=3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, text counts, `failed_rules` and `kept` for each row of `docs`, including duplicates.

    Words are split on ASCII whitespace. Lines are split on LF, and blank lines are ignored. The counts are
    `n_words`, `word_chars` (code points), `n_symbols`, `n_stop_words` (case-insensitive whole-word matches),
    `n_repeat_words` (words in a trigram that occurs more than once), `n_lines`, `n_dup_lines` (duplicates of
    an earlier line), `n_bullet_lines` and `n_ellipsis_lines`. All counts are 0 for null or blank text.
    """
    return docs.select(
        id_column,
        expand_struct(_evaluate_rules(text_of(text_column), rules, stop_words)),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` whose text passes every rule, with all columns unchanged."""
    return docs.filter(_evaluate_rules(text_of(text_column), rules, stop_words)["kept"])


def _evaluate_rules(
    text: Column, rules: Sequence[Rule], stop_words: Collection[str]
) -> Column:
    """Compile the rules into a single struct of text counts, `failed_rules` and the `kept` flag."""

    def apply_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(rule.broken_by(counts), rule.measure) for rule in rules)
        ).cast("array<string>")
        failed_rules = F.array_compact(violations)
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return let(
        let(text, lambda bound_text: _compute_counts(bound_text, stop_words)),
        apply_rules,
    )


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(_replace_chars(text, _SYMBOLS, "")),
            "n_stop_words": count_where(
                words, lambda word: F.lower(word).isin(sorted(stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_where(
                lines, lambda line: F.ltrim(line).substr(1, 1).isin(*_BULLETS)
            ),
            "n_ellipsis_lines": count_where(lines, _ends_in_ellipsis),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.array_remove(
        F.split(_replace_chars(text, _OTHER_WHITESPACE, " "), " "), ""
    )
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _replace_chars(text: Column, characters: str, replacement: str) -> Column:
    """Replace each character using its own byte search, which is much faster than `translate` or a character class."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(replacement))
    return text


def _ends_in_ellipsis(line: Column) -> Column:
    return F.right(F.rtrim(line), F.lit(4)).rlike(r"(\.\.\.|…)\r?\z")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""
    n_trigrams = F.size(words) - (_WINDOW_SIZE - 1)

    def is_same_trigram(left: Column, right: Column) -> Column:
        return (
            (left["0"] == right["0"])
            & (left["1"] == right["1"])
            & (left["2"] == right["2"])
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(sorted_trigrams) - 1)
        duplicates = F.filter(
            indices,
            lambda i: is_same_trigram(sorted_trigrams[i - 1], sorted_trigrams[i]),
        )
        starts = F.flatten(
            F.transform(
                duplicates,
                lambda i: F.array(sorted_trigrams[i - 1]["3"], sorted_trigrams[i]["3"]),
            )
        )
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        starts, lambda pos: F.sequence(pos, pos + (_WINDOW_SIZE - 1))
                    )
                )
            )
        )

    shifted_words = [
        F.slice(words, offset + 1, n_trigrams) for offset in range(_WINDOW_SIZE)
    ]
    trigrams = F.arrays_zip(*shifted_words, F.sequence(F.lit(1), n_trigrams))
    return F.when(
        n_trigrams > 1, let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)
