"""Helpers for building column expressions."""

import functools
from collections.abc import Callable
from typing import ParamSpec, TypeVar

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize, per SparkContext, an expression built from column names and numbers.

    Each Column operation is a JVM call, so building a large expression can take longer than
    running it on a small batch. Calls with a Column argument bypass the cache.
    """
    cached_build = functools.lru_cache(
        lambda spark_context, *args, **kwargs: build(*args, **kwargs)
    )

    @functools.wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        if any(isinstance(arg, Column) for arg in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return cached_build(SparkSession.active().sparkContext, *args, **kwargs)

    return wrapper


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def first_matching_label(
    cases: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
