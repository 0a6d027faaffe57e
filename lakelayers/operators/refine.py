"""Silver: ordered SQL column expressions, followed by filters."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.errors import DefinitionError


class Assignment(NamedTuple):
    """A SQL expression and its target column."""

    sql: str
    column: str


def apply_expressions(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Apply `<sql> AS <name>` expressions in order, so each can reference earlier results.

    Existing columns are replaced in place, and new columns are appended.
    """
    return apply_assignments(df, resolve_expressions(df, expressions))


def resolve_expressions(df: DataFrame, expressions: Iterable[str]) -> list[Assignment]:
    """Resolve each expression's target column. Spark parses it, so any alias syntax works."""
    assignments: list[Assignment] = []
    for sql in expressions:
        df = apply_assignments(df, assignments[-1:])
        columns = df.selectExpr(sql).columns
        if len(columns) != 1:
            raise DefinitionError(
                f"{sql!r} must give exactly one column, but gives {columns}"
            )
        assignments.append(Assignment(sql, columns[0]))
    return assignments


def apply_assignments(df: DataFrame, assignments: Iterable[Assignment]) -> DataFrame:
    """Apply already resolved expressions in order. See `apply_expressions`."""
    for sql, column_name in assignments:
        df = df.withColumn(column_name, F.expr(sql))
    return df


def filter_passing_rows(df: DataFrame, predicates: Iterable[str]) -> DataFrame:
    """Return the rows for which every SQL predicate is true."""
    return df.where(_combine_predicates(predicates))


def filter_failing_rows(df: DataFrame, predicates: Iterable[str]) -> DataFrame:
    """Return the rows that `filter_passing_rows` drops, where any predicate is false or null."""
    return df.where(~_combine_predicates(predicates).eqNullSafe(True))


def _combine_predicates(predicates: Iterable[str]) -> Column:
    return reduce(operator.and_, map(F.expr, predicates), F.lit(True))
