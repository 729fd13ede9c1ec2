"""PII detection for email addresses, IP addresses, card numbers and phone numbers, using Spark built-in functions.

A span is a struct of `start` and `end` (zero-based code point offsets, end exclusive), the `kind` of match, that
kind's `rank`, the matched `value`, and the `substitute` that replaces it during redaction.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.llm.expressions import let, prefix_scan


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.regexp_extract_all(
        F.reverse(_extract_digits(value)), F.lit("."), 0
    )
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, luhn_term),
        F.lit(0),
        lambda total, term: total + term,
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class PiiType(NamedTuple):
    """A PII type: `pattern` finds matches, `valid` validates them and `plain` normalises them for comparison."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    plain: Callable[[Column], Column]


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows without changing the results.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    PiiType("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip, F.lower),
    PiiType("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    PiiType("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits),
)

_PII_PREFILTER_PATTERN = "[0-9@]"

SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string, value: string, substitute: string>>"


def matches(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each leftmost non-overlapping match. Matches must be non-empty."""

    def add_offsets(values: Column) -> Column:
        segment_lengths = F.zip_with(
            F.split(text, pattern),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        return F.zip_with(
            values,
            prefix_scan(F.slice(segment_lengths, 1, F.size(values)), add),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def span(
    match: Column, rank: int, kind: str, value: Column, substitute: Column
) -> Column:
    """Build a span struct from an element returned by `matches`."""
    fields = {
        "start": match["start"],
        "rank": rank,
        "end": match["end"],
        "kind": kind,
        "value": value,
    }
    return F.struct(
        *(F.lit(field).alias(name) for name, field in fields.items()),
        substitute.alias("substitute"),
    )


def find_pii_spans(text: Column, names: Collection[str] = ()) -> Column:
    """Return the spans of valid PII matches, sorted by start and then rank. Spans of different kinds may overlap.

    Case-insensitive, whole-word matches of any of `names` are reported with the kind `name`.
    """

    def find_spans(rank: int, pii_type: PiiType) -> Column:
        valid_matches = F.filter(
            matches(text, pii_type.pattern),
            lambda match: pii_type.valid(match["value"]),
        )
        kind = pii_type.kind
        tag = F.lit(f"[{pii_type.kind.upper()}]")
        return F.transform(
            valid_matches,
            lambda match: span(match, rank, kind, pii_type.plain(match["value"]), tag),
        )

    spans = F.concat(
        *(find_spans(rank, pii_type) for rank, pii_type in enumerate(PII_TYPES))
    )
    spans = F.when(text.rlike(_PII_PREFILTER_PATTERN), spans).otherwise(
        F.array().cast(SPANS_TYPE)
    )
    if any(names):
        names_pattern = "|".join(
            map(re.escape, sorted(filter(None, names), key=len, reverse=True))
        )
        name_type = PiiType(
            "name", rf"(?iU)(?<!\w)(?:{names_pattern})(?!\w)", F.isnotnull, F.lower
        )
        spans = F.concat(spans, find_spans(len(PII_TYPES), name_type))
    return F.sort_array(spans)


def to_code_points(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point), so `slice_code_points` can index it without scanning."""
    return F.encode(text, "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Return the substring from `start` to `end` (exclusive) of text encoded by `to_code_points`."""
    byte_order_mark = F.lit(b"\x00\x00\xfe\xff")
    return F.decode(
        F.concat(
            byte_order_mark, F.substring(code_points, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its substitute. Spans must be sorted; nested ones are removed with the enclosing span."""
    return _replace_spans(
        text,
        spans,
        lambda current_span, length: F.when(length > 0, current_span["substitute"]),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace every character in the sorted `spans` with a space, preserving the offsets of the remaining text."""
    return _replace_spans(text, spans, lambda _, length: F.repeat(F.lit(" "), length))


def _replace_spans(
    text: Column, spans: Column, replacer: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with `replacer(span, length)`, where `length` excludes any overlap with earlier spans."""

    def rebuild(code_points: Column, max_ends: Column) -> Column:
        def build_segment(current_span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            start = F.greatest(current_span["start"], prev_end)
            return F.concat_ws(
                "",
                slice_code_points(code_points, prev_end, start),
                replacer(current_span, max_ends[index] - start),
            )

        suffix = slice_code_points(
            code_points, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    ends = prefix_scan(spans["end"], F.greatest)
    rebuilt = let(
        to_code_points(text),
        lambda code_points: let(ends, lambda max_ends: rebuild(code_points, max_ends)),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
