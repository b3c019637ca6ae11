"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expression so downstream filters and projections reuse it instead of inlining it."""
    return F.explode(F.array(value))
