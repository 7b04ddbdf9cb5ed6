"""Helpers for column references and aliases. Column names from input files may contain accents, spaces and dots."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column named exactly ``name``, without treating dots as struct field access."""
    return F.col(quote_identifier(name))


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword, for use in ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def with_pushdown_barrier(*expressions: Column) -> Column:
    """Wrap expensive aliased expressions in a generator so that a downstream filter does not re-evaluate them.

    Predicate pushdown inlines a projection's expressions into the filter, but stops at a generator.
    """
    return F.inline(F.array(F.struct(*expressions)))
