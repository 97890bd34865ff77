"""Column expressions shared by the jobs. All use built-in Spark functions and run in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a column expression builder per SparkContext. Its arguments must be hashable.

    Each step of an expression requires a Py4J call to the JVM, and a wide mart needs thousands of them.
    """
    cached_build = cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


_column_named = built_once(F.col)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return _column_named(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return whether the condition is true, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column with its keyword, for use in ``select``, ``agg`` or ``struct``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct from the given fields. Structs are compared field by field, in the order given."""
    return F.struct(*alias_columns(**fields))
