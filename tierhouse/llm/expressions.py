"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_of(column: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark otherwise inlines an expression at every reference and, inside a lambda, re-evaluates it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns. Unlike `.*`, this avoids re-evaluating it for each later filter or projection."""
    return F.inline(F.array(struct))


def count_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy `condition`."""
    return F.size(F.filter(values, condition))


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative integers, by stride doubling in O(n log n)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, index: combine(
                x, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(numbers.cast("array<int>"), scan)


def exclude_ids(docs: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Anti-join `docs` against `ids` on `id_column`, preserving the column order."""
    return docs.join(ids.select(id_column), id_column, "left_anti").select(
        *map(quote_identifier, docs.columns)
    )


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"
