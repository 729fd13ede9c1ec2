"""Compile templates with optional and variable regions into word-level finite automata.

The markup is based on the SPDX license list's template syntax:

- `<<beginOptional>> ... <<endOptional>>` marks an optional region. Optional regions can be nested.
- `<<var;name="holder";words="1-20">>` matches any word sequence whose length is in the given range.
- `<<var;name="version";match="version 3|v3">>` matches one of the listed alternatives.

All other text is required and must match word for word. A word is a run of ASCII letters, digits and non-ASCII
characters, with A to Z lowercased, so punctuation, line breaks and comment markers are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_NORMALISATION_TABLE = bytes(
    ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(128)
) + bytes(range(128, 256))

_ANY_WORD = b""


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into normalised words."""
    return text.translate(_NORMALISATION_TABLE).split()


class Match(NamedTuple):
    """A template match spanning word positions `start` (inclusive) to `end` (exclusive).

    `score` is the fraction of the template's literal words, required and optional, that matched. `variables` maps
    variable names to their captured text.
    """

    start: int
    end: int
    score: float
    variables: dict[str, str]


class _Transition(NamedTuple):
    """A transition on a word: its target state, capturing variable (if any) and matched word count increment."""

    state: int
    variable: str | None
    wording: int


class _Thread(NamedTuple):
    """One path through the NFA: its matched word count, start position and captured (variable, position) pairs."""

    wording: int
    start: int
    replaced: tuple[tuple[str, int], ...]


class Automaton:
    """A template compiled to a nondeterministic finite automaton (NFA), with states numbered in topological order.

    Every match contains at least one of the phrases in `anchors`, so they can be used to prefilter texts.
    """

    def __init__(self, template: str):
        self._steps: list[dict[bytes, list[_Transition]]] = [defaultdict(list)]
        self._skips: list[set[int]] = [set()]
        self._wording = 0
        self.anchors: list[list[bytes]] = [[]]
        optional_starts = []
        for index, part in enumerate(re.split(r"<<(.*?)>>", template, flags=re.DOTALL)):
            if index % 2 == 0:
                self._add_choice(
                    [split_words(part.encode())], None, not optional_starts
                )
            elif part == "beginOptional":
                optional_starts.append(self._last)
            elif part == "endOptional" and optional_starts:
                self._skips[optional_starts.pop()].add(self._last)
            else:
                self._add_variable(part, not optional_starts)
        if optional_starts or not self.anchors[0]:
            raise ValueError(
                f"a template needs mandatory wording, and an end to each region: {template[:60]!r}"
            )
        for state in reversed(range(len(self._skips))):
            self._skips[state] = {state}.union(
                *(self._skips[target] | {target} for target in self._skips[state])
            )
        self._openers = {
            word for state in self._skips[0] for word in self._steps[state]
        }

    def find(self, words: Sequence[bytes]) -> list[Match]:
        """Return the matches from left to right, keeping the highest-scoring one where they overlap."""
        matches: list[tuple[_Thread, int]] = []
        for thread, end in self._accepted(words):
            if not matches or thread.start >= matches[-1][1]:
                matches.append((thread, end))
            elif thread.wording > matches[-1][0].wording:
                matches[-1] = thread, end
        return [
            Match(t.start, end, t.wording / self._wording, _extract_variables(t, words))
            for t, end in matches
        ]

    def _accepted(self, words: Sequence[bytes]) -> Iterator[tuple[_Thread, int]]:
        """Simulate the NFA and yield accepting threads. Keeping only the best thread per state gives linear time."""
        threads: dict[int, _Thread] = {}
        starts_with_wildcard = _ANY_WORD in self._openers
        for position, word in enumerate(words):
            if starts_with_wildcard or word in self._openers:
                threads = (
                    dict.fromkeys(self._skips[0], _Thread(0, position, ())) | threads
                )
            if threads:
                threads = self._advance(threads, word, position)
                if self._last in threads:
                    yield threads[self._last], position + 1

    def _advance(
        self, threads: dict[int, _Thread], word: bytes, position: int
    ) -> dict[int, _Thread]:
        next_threads: dict[int, _Thread] = {}
        for state, (matched_count, start, captures) in threads.items():
            for transition in (
                *self._steps[state].get(word, ()),
                *self._steps[state].get(_ANY_WORD, ()),
            ):
                new_captures = (
                    ((transition.variable, position),) if transition.variable else ()
                )
                thread = _Thread(
                    matched_count + transition.wording, start, captures + new_captures
                )
                for next_state in self._skips[transition.state]:
                    next_threads[next_state] = max(
                        next_threads.get(next_state, thread), thread
                    )
        return next_threads

    @property
    def _last(self) -> int:
        return len(self._steps) - 1

    def _add_step(
        self, from_state: int, word: bytes, variable: str | None, weight: int
    ) -> int:
        self._steps.append(defaultdict(list))
        self._skips.append(set())
        self._steps[from_state][word].append(_Transition(self._last, variable, weight))
        return self._last

    def _add_choice(
        self, alternatives: list[list[bytes]], variable: str | None, required: bool
    ) -> None:
        """Add one branch per alternative. A variable's alternative scores as one word, regardless of its length."""
        start_state, end_states = self._last, []
        for phrase in alternatives:
            state = start_state
            for position, word in enumerate(phrase):
                state = self._add_step(
                    state, word, variable, not variable or position == 0
                )
            end_states.append(state)
        for state in end_states:
            self._skips[state].add(self._last)
        self._wording += 1 if variable else len(alternatives[0])
        if required:
            self.anchors = max(
                self.anchors,
                alternatives,
                key=lambda phrases: min(len(b" ".join(p)) for p in phrases),
            )

    def _add_variable(self, markup: str, required: bool) -> None:
        match = re.fullmatch(
            r'var;name="(\w+)";(?:match="([^"]*)"|words="(\d+)-(\d+)")', markup
        )
        if not match:
            raise ValueError(f"unknown or misplaced markup <<{markup}>>")
        name, alternatives, min_words, max_words = match.groups()
        if alternatives is not None:
            self._add_choice(
                [split_words(phrase.encode()) for phrase in alternatives.split("|")],
                name,
                required,
            )
            return
        start_state = self._last
        for _ in range(int(max_words)):
            self._add_step(self._last, _ANY_WORD, name, 0)
        for state in range(start_state + int(min_words), self._last):
            self._skips[state].add(self._last)


def _extract_variables(thread: _Thread, words: Sequence[bytes]) -> dict[str, str]:
    captures = defaultdict(list)
    for name, position in thread.replaced:
        captures[name].append(words[position].decode())
    return {name: " ".join(captured_words) for name, captured_words in captures.items()}
