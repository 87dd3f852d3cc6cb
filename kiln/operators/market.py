"""Opening-price growth of tickers over date ranges, and the rows it cannot use.

Dates are ``yyyyMMdd`` integers. For one ticker and range, growth is the
largest open on the last trading day divided by the smallest open on the
first. Both ends come from one aggregate: ``min(struct(date, open))`` and
``max(struct(date, open))`` order by date and then by price, so repeated
dates resolve without a join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.ranking import best_per_group, top_k

DEFAULT_START = 19900101
DEFAULT_END = 20000103
DEFAULT_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Rows with a date and an opening price."""
    return quotes.where(F.col("date").isNotNull() & F.col("open").isNotNull())


def rejected_quotes(quotes: DataFrame) -> DataFrame:
    """Rows the growth jobs drop, with the reason: ``no_date`` or else ``no_open``."""
    reason = F.when(F.col("date").isNull(), F.lit("no_date")).otherwise(F.lit("no_open"))
    return quotes.where(F.col("date").isNull() | F.col("open").isNull()).withColumn("reason", reason)


def _ratio(last_open: Column, first_open: Column) -> Column:
    return F.when(first_open != 0, last_open / first_open)


def _growth(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    first = F.min(F.struct(F.col("date").alias("d"), F.col("open").alias("o"))).alias("first")
    last = F.max(F.struct(F.col("date").alias("d"), F.col("open").alias("o"))).alias("last")
    return rows.groupBy(*keys).agg(first, last)


def growth_factors(quotes: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Per ticker with data in [start, end]: first and last dates and the growth of the open."""
    rows = usable_quotes(quotes).where(F.col("date").between(start, end)).select("ticker", "date", "open")
    g = _growth(rows, ["ticker"])
    return g.select(
        "ticker",
        F.col("first.d").alias("first_date"),
        F.col("last.d").alias("last_date"),
        _ratio(F.col("last.o"), F.col("first.o")).alias("growth"),
    )


def top_growth(quotes: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END, k: int = 1) -> DataFrame:
    """The k tickers with the highest growth; null growth ranks last."""
    return top_k(growth_factors(quotes, start, end), k, "growth", "ticker").select("ticker", "growth")


def yearly_growth(quotes: DataFrame) -> DataFrame:
    """Growth of each ticker within every calendar year it traded."""
    in_year = (F.col("date") % 10000).between(101, 1231)
    rows = usable_quotes(quotes).where(in_year).select("ticker", F.expr("CAST(date DIV 10000 AS INT)").alias("year"), "date", "open")
    g = _growth(rows, ["ticker", "year"])
    return g.select(
        "ticker",
        "year",
        F.col("first.d").alias("first_date"),
        F.col("last.d").alias("last_date"),
        _ratio(F.col("last.o"), F.col("first.o")).alias("growth"),
    )


def best_growth_per_year(quotes: DataFrame) -> DataFrame:
    """For each year, the ticker with the highest non-null growth (ties to the smaller ticker)."""
    return best_per_group(yearly_growth(quotes), "year", "growth", "ticker").select("year", "ticker", "growth")


def drawdowns(quotes: DataFrame) -> DataFrame:
    """Per ticker: the deepest fall of the open from an earlier day to a later one, and the days of its peak and trough.

    Of equal falls the earliest trough counts, with the latest peak before it. A ticker
    that never fell has drawdown 0 and no days. Rows are first reduced to the highest
    and lowest open of a day. The highest open so far is found within each year and then
    across the years' peaks, so a long series is not one task's work.
    """
    rows = quotes.where(F.col("date").isNotNull() & (F.col("open") > 0)).select("ticker", "date", F.expr("date DIV 10000").alias("year"), "open")
    days = rows.groupBy("ticker", "year", "date").agg(F.max(F.struct("open", "date")).alias("high"), F.min("open").alias("low"))
    peaks = days.groupBy("ticker", "year").agg(F.max("high").alias("high"))
    earlier_rows = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = peaks.select("ticker", "year", F.max("high").over(earlier_rows(["ticker"], "year")).alias("before_year"))
    in_year = days.withColumn("in_year", F.max("high").over(earlier_rows(["ticker", "year"], "date")))
    seen = in_year.join(earlier, ["ticker", "year"]).withColumn("peak", F.greatest("before_year", "in_year"))
    fall = 1 - F.col("low") / F.col("peak.open")
    # The smallest of these is the deepest fall, and of equal ones the earliest.
    deepest = F.min(F.when(fall > 0, F.struct((-fall).alias("f"), F.col("date").alias("trough"), F.col("peak.date").alias("peak")))).alias("d")
    found = seen.groupBy("ticker").agg(deepest)
    return found.select("ticker", F.coalesce(-F.col("d.f"), F.lit(0.0)).alias("drawdown"), F.col("d.peak").alias("peak_date"), F.col("d.trough").alias("trough_date"))


def growth_percentiles(
    quotes: DataFrame,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    percentiles: Sequence[float] = DEFAULT_PERCENTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles of the non-null growth values (rank error at most 1/accuracy)."""
    g = growth_factors(quotes, start, end).where(F.col("growth").isNotNull())
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    v = g.agg(F.percentile_approx("growth", ps, accuracy).alias("v"))
    zipped = v.select(F.explode(F.arrays_zip(ps.alias("percentile"), F.col("v").alias("growth"))).alias("z"))
    return zipped.select(F.col("z.percentile").alias("percentile"), F.col("z.growth").alias("growth"))
