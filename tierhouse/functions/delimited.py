r"""Parse and serialize the feed format: U+0001-delimited, `\N` for null, no header, quoting or escaping.

Spark's CSV source cannot distinguish null from the empty string in this format, so lines are read as plain
text and parsed here. Type names follow Spark SQL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.predicates import ColumnOrName, as_column

SEPARATOR = "\x01"
NULL_TEXT = r"\N"

_INTEGER = r"-?[0-9]+"
_FRACTIONAL = rf"{_INTEGER}(\.[0-9]+)?([eE][-+]?[0-9]+)?|NaN|-?Infinity"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"

# Required format for each type. A cast alone would also accept ' 7', '+7' and '2019-3'.
_TYPE_PATTERNS = {
    "tinyint": _INTEGER,
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "float": _FRACTIONAL,
    "double": _FRACTIONAL,
    "date": _DATE,
    "timestamp": _TIMESTAMP,
    "timestamp_ntz": _TIMESTAMP,
}


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


def split_line(line: ColumnOrName, separator: str = SEPARATOR) -> Column:
    """Split a line into an array of fields. An empty line yields one empty field.

    Leading byte-order marks are stripped from every line, since the file reader strips one from the first.
    """
    stripped_line = F.ltrim(line, F.lit("\N{BOM}"))
    # A single unescaped character lets the JVM use its non-regex fast path.
    return F.split(
        stripped_line,
        _escape_regex_char(separator) if separator.isprintable() else separator,
        -1,
    )


def parse_field(raw_value: Column, type_name: str) -> Column:
    r"""Parse a field as `type_name`, returning null if it is missing, `\N` or malformed."""
    if type_name in _TYPE_PATTERNS:
        return F.when(
            raw_value.rlike(rf"^(?:{_TYPE_PATTERNS[type_name]})\z"),
            raw_value.try_cast(type_name),
        )
    return F.when(raw_value != NULL_TEXT, raw_value.try_cast(type_name))


def parse_fields(raw_values: ColumnOrName, fields: Mapping[str, str]) -> list[Column]:
    """Parse a split line into one named, typed column per declared field. Extra fields are ignored."""
    return [
        parse_field(F.get(raw_values, position), type_name).alias(name)
        for position, (name, type_name) in enumerate(fields.items())
    ]


def first_unparseable_field(
    raw_values: ColumnOrName, fields: Mapping[str, str]
) -> Column:
    """Return the name of the first non-null field in a split line that fails to parse, or null if none does."""
    parse_errors = []
    for position, (name, type_name) in enumerate(fields.items()):
        raw_value = F.get(raw_values, position)
        parse_errors.append(
            F.when(
                (raw_value != NULL_TEXT) & parse_field(raw_value, type_name).isNull(),
                name,
            )
        )
    return F.coalesce(*parse_errors)


def format_field(
    value: ColumnOrName, type_name: str, separator: str = SEPARATOR
) -> Column:
    """Serialize a value as a delimited field.

    Line breaks and separators are removed from strings. Fractional seconds are padded to six digits.
    """
    text = as_column(value).cast("string")
    if type_name.startswith("timestamp"):
        text = F.when(
            text.contains("."), F.rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
        ).otherwise(text)
    elif type_name not in _TYPE_PATTERNS:
        for character in ("\r", "\n", separator):
            text = F.replace(text, F.lit(character))
    return F.coalesce(text, F.lit(NULL_TEXT))


def format_line(fields: Mapping[str, str], separator: str = SEPARATOR) -> Column:
    """Serialize the columns named in `fields` as one delimited line."""
    return F.concat_ws(
        separator,
        *(
            format_field(name, type_name, separator)
            for name, type_name in fields.items()
        ),
    )
