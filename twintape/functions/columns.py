"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column as is, like Spark's built-in functions."""
    return F.col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_as_false(condition: Column) -> Column:
    """Return the condition with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def evaluate_once(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every downstream filter on its result.

    Filters can't be pushed below the generator that produces their column. Use at most once per `select`.
    """
    return F.explode(F.array(expr))


def explode_with_total(label: ColumnOrName) -> Column:
    """Emit each row under its own label and under 'all', so one aggregation yields per-label and overall results."""
    return F.explode(F.array(label, F.lit("all")))
