"""License detection by matching each text against automata compiled from license templates. Requires no shuffle."""

from __future__ import annotations

import tomllib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.automata import Automaton, split_words
from tierhouse.llm.expressions import text_of
from tierhouse.llm.tasks import map_rows

_MATCH_TYPE = "struct<start: long, end: long, label: string, template: int, score: double, variables: map<string, string>>"


def load_common_templates() -> dict[str, list[str]]:
    """Load the bundled templates for widely used licenses, keyed by label."""
    return tomllib.loads(
        resources.files(__package__)
        .joinpath("license_templates.toml")
        .read_text("utf-8")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, `n_words` and sorted license `matches` for each row of `docs`, including duplicates.

    `templates` maps each label to its templates and defaults to `load_common_templates()`. Invalid markup raises
    ValueError immediately. Each match contains the `label`, the `template` index within that label, and the fields
    of `automata.Match`. Matches from different templates may overlap. Null or empty texts have no words or matches.
    """
    scanner = _Scanner(load_common_templates() if templates is None else templates)
    texts = docs.select(
        F.col(id_column).cast("long"), text_of(text_column).cast("binary")
    )
    scan_results = map_rows(
        texts, scanner.scan, f"id long, n_words long, matches array<{_MATCH_TYPE}>"
    )
    return scan_results.withColumnRenamed("id", id_column)


class _Scanner:
    """Finds all template anchors in one Aho-Corasick pass, then runs only the automata with a matching anchor."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self._automata = {
            (label, index): Automaton(template)
            for label, variants in templates.items()
            for index, template in enumerate(variants)
        }
        if not self._automata:
            raise ValueError("there is no template")
        keys_by_anchor = defaultdict(list)
        for key, automaton in self._automata.items():
            for anchor in automaton.anchors:
                keys_by_anchor[_join_words(anchor)].append(key)
        self._anchors = ahocorasick.Automaton()
        for anchor, keys in keys_by_anchor.items():
            self._anchors.add_word(anchor, keys)
        self._anchors.make_automaton()

    def scan(self, doc_id: int, text: bytes) -> Iterator[tuple]:
        words = split_words(text)
        candidate_keys = {
            key for _, keys in self._anchors.iter(_join_words(words)) for key in keys
        }
        matches = [
            (match.start, match.end, *key, match.score, match.variables)
            for key in candidate_keys
            for match in self._automata[key].find(words)
        ]
        yield doc_id, len(words), sorted(matches, key=lambda match: match[:4])


def _join_words(words: Sequence[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "
