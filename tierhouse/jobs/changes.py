"""Row-level DELETE and UPDATE jobs for versioned tables. Their SQL expressions may contain `${period}`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.periods import substitute_period
from tierhouse.operators.rows import delete_where, update_where
from tierhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Delete:
    """Delete the rows of `target` that match `condition`."""

    target: str
    condition: str

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Commit the delete and return the remaining rows."""
        condition = substitute_period(self.condition, period)
        return (
            warehouse.versioned(self.target)
            .update(lambda df: delete_where(df, condition), period)
            .read()
        )


@dataclass(frozen=True)
class Update:
    """Update the rows of `target` that match `condition`. `assignments` maps column names to SQL expressions."""

    target: str
    condition: str
    assignments: Mapping[str, str]

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Commit the update and return the table. A rerun reapplies the assignments to rows that still match."""
        condition = substitute_period(self.condition, period)
        assignments = {
            name: F.expr(substitute_period(expr, period))
            for name, expr in self.assignments.items()
        }
        table = warehouse.versioned(self.target)
        return table.update(
            lambda df: update_where(df, condition, assignments), period
        ).read()
