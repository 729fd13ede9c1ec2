"""Column predicates and null-handling helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def is_true(condition: ColumnOrName) -> Column:
    """Treat null as false in a condition (a Column or SQL string) so that it can be safely negated."""
    return F.coalesce(
        F.expr(condition) if isinstance(condition, str) else condition, F.lit(False)
    )


def non_blank(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null and non-empty. Whitespace does not count as blank."""
    return all_of(as_column(column) != "" for column in columns)


def non_null(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)
