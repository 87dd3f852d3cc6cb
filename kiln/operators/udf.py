"""Named, parameterised per-group user functions.

A group function maps the rows of one group (one pandas Series per input
column) to one value. Registering it binds its parameters and declares it as
a grouped-aggregate pandas UDF, so SQL and the DataFrame API can call it by
name inside a ``GROUP BY``. Spark hands each whole group to Python: keep groups
bounded (one ticker's daily quotes, say) and prefer native aggregates where
they can express the same thing.
"""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf


def _series_to_scalar(fn: Callable[..., object], arity: int) -> Callable[..., object]:
    """A wrapper whose type hints (n Series -> scalar) mark it as a grouped aggregate."""

    def grouped(*cols: pd.Series):
        return fn(*cols)

    names = [f"c{i}" for i in range(arity)]
    grouped.__signature__ = inspect.Signature(
        [inspect.Parameter(n, inspect.Parameter.POSITIONAL_OR_KEYWORD, annotation=pd.Series) for n in names],
        return_annotation=float,
    )
    grouped.__annotations__ = {**{n: pd.Series for n in names}, "return": float}
    return grouped


def register_group_function(
    spark: SparkSession,
    name: str,
    fn: Callable[..., object],
    return_type: str,
    **params: object,
):
    """Registers ``fn(*series, **params)`` as grouped-aggregate UDF ``name`` and returns it.

    The positional parameters of ``fn`` that are not bound by ``params`` are
    the input columns.
    """
    free = [p for p in inspect.signature(fn).parameters if p not in params]
    udf = pandas_udf(_series_to_scalar(functools.partial(fn, **params), len(free)), return_type)
    return spark.udf.register(name, udf)


def growth_of_group(date: pd.Series, open_: pd.Series, start: int, end: int) -> float | None:
    """Largest open on the last date in [start, end] over the smallest open on the first."""
    keep = date.notna() & open_.notna() & (date >= start) & (date <= end)
    d, o = date[keep], open_[keep]
    if d.empty:
        return None
    first = o[d == d.min()].min()
    last = o[d == d.max()].max()
    if first == 0:
        return None
    return float(last / first)
