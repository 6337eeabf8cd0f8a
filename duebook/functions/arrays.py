"""Helpers for Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Catalyst inlines an expression at every reference, so inside a higher-order function it would otherwise be
    re-evaluated for each element.
    """
    return transform(array(value), lambda bound: func(bound))[0]
