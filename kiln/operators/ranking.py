"""Top-k reports and per-group winners.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as a single
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge. A per-group winner is a min over a struct, so the work
is a partial (map-side) aggregate and a hot group never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def top_k(df: DataFrame, k: int, metric: str, tiebreak: str | Sequence[str]) -> DataFrame:
    """The k rows with the largest ``metric``; nulls last, ties to the smallest tiebreak."""
    order = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in _cols(tiebreak)]
    return df.orderBy(*order).limit(k)


def best_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    metric: str,
    tiebreak: str,
    largest: bool = True,
) -> DataFrame:
    """One row per group: the row with the largest (or smallest) non-null ``metric``.

    Ties go to the smallest ``tiebreak``. Implemented as ``min(struct(...))``,
    an ordinary aggregate with a map-side partial step.
    """
    signed: Column = -F.col(metric) if largest else F.col(metric)
    best = F.min(F.struct(signed.alias("m"), F.col(tiebreak).alias("t"))).alias("best")
    out = df.where(F.col(metric).isNotNull()).groupBy(*_cols(group)).agg(best)
    value = -F.col("best.m") if largest else F.col("best.m")
    return out.select(*_cols(group), F.col("best.t").alias(tiebreak), value.cast(df.schema[metric].dataType).alias(metric))


def top_n_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    n: int,
    metric: str,
    tiebreak: str,
    rank_col: str = "rank",
) -> DataFrame:
    """The n best rows of every group, numbered 1..n with no ties.

    Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so each
    task forwards at most n rows per group.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(F.col(metric).desc_nulls_last(), F.col(tiebreak).asc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
