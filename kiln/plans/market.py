"""Market jobs over ``stock_quotes`` and ``purchases``: price growth and tiered discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import market as ops
from kiln.operators import purchases as pur
from kiln.operators.udf import growth_of_group, register_group_function
from kiln.sources.tables import read_table
from kiln.sources.text import read_delimited, write_delimited

START, END = ops.DEFAULT_START, ops.DEFAULT_END

# Columns of a comma-separated quote line.
QUOTE_SCHEMA = "ticker string, date int, open double, high double, low double, close double, volume bigint"


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_quotes")


def growth_factors(spark: SparkSession, tables_dir: str, start: int = START, end: int = END) -> DataFrame:
    """Opening-price growth of every ticker between the first and last trading days in range."""
    return ops.growth_factors(_quotes(spark, tables_dir), start, end)


def top_growth_ticker(spark: SparkSession, tables_dir: str, start: int = START, end: int = END, k: int = 1) -> DataFrame:
    """The ticker whose opening price grew most over the range."""
    return ops.top_growth(_quotes(spark, tables_dir), start, end, k)


def growth_factor_udf(spark: SparkSession, tables_dir: str, start: int = START, end: int = END) -> DataFrame:
    """Growth per ticker through the registered group function ``growth_factor``.

    The range is bound when the function is registered; the same range also
    filters the scan. The function only looks at a ticker's first and last
    in-range dates, so only the rows of those two dates reach Python: a
    ticker holding a large share of all quotes still sends two days of rows.
    """
    register_group_function(spark, "growth_factor", growth_of_group, "double", start=start, end=end)
    rows = ops.usable_quotes(_quotes(spark, tables_dir)).where(F.col("date").between(start, end))
    dates = rows.groupBy("ticker").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    ends = rows.join(dates, "ticker").where((F.col("date") == F.col("first_date")) | (F.col("date") == F.col("last_date")))
    growth = ends.groupBy("ticker").agg(F.call_function("growth_factor", F.col("date"), F.col("open")).alias("growth"))
    return dates.join(growth, "ticker").select("ticker", "first_date", "last_date", "growth")


def yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of each ticker within every calendar year."""
    return ops.yearly_growth(_quotes(spark, tables_dir))


def best_growth_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-growing ticker of each calendar year."""
    return ops.best_growth_per_year(_quotes(spark, tables_dir))


def approx_growth_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of growth across tickers."""
    return ops.growth_percentiles(_quotes(spark, tables_dir))


def rejected_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote rows without a date or an opening price, with the reason."""
    return ops.rejected_quotes(_quotes(spark, tables_dir))


def top_growth_job(spark: SparkSession, quotes_path: str, out_path: str, start: int = START, end: int = END,
                   k: int = 1, rejected_path: str | None = None, overwrite: bool = False) -> None:
    """Reads comma-separated quotes (bad fields null), drops unusable rows and writes the top-k growth.

    Unusable rows go to ``rejected_path`` when given.
    """
    quotes = read_delimited(spark, quotes_path, QUOTE_SCHEMA, ",")
    write_delimited(ops.top_growth(quotes, start, end, k), out_path, sep="\t", parts=1, overwrite=overwrite)
    if rejected_path:
        ops.rejected_quotes(quotes).write.mode("overwrite" if overwrite else "errorifexists").parquet(rejected_path)


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def purchase_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with its customer name and tiered discount."""
    return pur.tiered_discount(_purchases(spark, tables_dir))


def discount_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every discounted purchase as one JSON text record."""
    return pur.discount_records(_purchases(spark, tables_dir))


def customer_discount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: purchases, total purchase and total discount."""
    return pur.customer_totals(pur.tiered_discount(_purchases(spark, tables_dir)))


def customer_value_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customers by what they bought, with the few who bring most of the sales marked A."""
    return pur.value_classes(customer_discount_totals(spark, tables_dir))


def discount_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per discount rate: purchases, total purchase and total discount."""
    return pur.tier_summary(_purchases(spark, tables_dir))


def ticker_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker's deepest fall from an earlier day to a later one."""
    return ops.drawdowns(_quotes(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_IN_RANGE = "SELECT * FROM stock_quotes WHERE date IS NOT NULL AND open IS NOT NULL AND date BETWEEN 19900101 AND 20000103"

GROWTH_FACTORS_SQL = f"""
WITH q AS ({_IN_RANGE}),
     b AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM q GROUP BY ticker),
     f AS (SELECT ticker, date, min(open) AS o FROM q GROUP BY ticker, date),
     l AS (SELECT ticker, date, max(open) AS o FROM q GROUP BY ticker, date)
SELECT b.ticker, b.first_date, b.last_date, l.o / NULLIF(f.o, 0) AS growth
FROM b JOIN f ON f.ticker = b.ticker AND f.date = b.first_date JOIN l ON l.ticker = b.ticker AND l.date = b.last_date
"""

TOP_GROWTH_TICKER_SQL = f"SELECT ticker, growth FROM ({GROWTH_FACTORS_SQL}) ORDER BY growth DESC NULLS LAST, ticker LIMIT 1"

YEARLY_GROWTH_SQL = """
WITH q AS (SELECT ticker, CAST(date // 10000 AS INT) AS year, date, open FROM stock_quotes WHERE date IS NOT NULL AND open IS NOT NULL),
     b AS (SELECT ticker, year, min(date) AS first_date, max(date) AS last_date FROM q GROUP BY ALL),
     f AS (SELECT ticker, date, min(open) AS o FROM q GROUP BY ALL),
     l AS (SELECT ticker, date, max(open) AS o FROM q GROUP BY ALL)
SELECT b.ticker, b.year, b.first_date, b.last_date, l.o / NULLIF(f.o, 0) AS growth
FROM b JOIN f ON f.ticker = b.ticker AND f.date = b.first_date JOIN l ON l.ticker = b.ticker AND l.date = b.last_date
"""

BEST_GROWTH_PER_YEAR_SQL = f"""
SELECT year, ticker, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY growth DESC, ticker) AS r
  FROM ({YEARLY_GROWTH_SQL}) WHERE growth IS NOT NULL) WHERE r = 1
"""

REJECTED_QUOTES_SQL = """
SELECT *, CASE WHEN date IS NULL THEN 'no_date' ELSE 'no_open' END AS reason
FROM stock_quotes WHERE date IS NULL OR open IS NULL
"""

PURCHASE_DISCOUNTS_SQL = """
SELECT id AS customer_id, concat_ws(' ', first, last) AS customer_name, purchase AS customer_purchase,
       purchase * CASE WHEN purchase > 1000 THEN 0.05::DOUBLE WHEN purchase > 500 THEN 0.02::DOUBLE
                       WHEN purchase > 250 THEN 0.01::DOUBLE ELSE 0.0::DOUBLE END AS customer_discount
FROM purchases
"""

CUSTOMER_DISCOUNT_TOTALS_SQL = f"""
SELECT customer_id, count(*) AS purchases, CAST(sum(customer_purchase) AS BIGINT) AS total_purchase,
       sum(customer_discount) AS total_discount
FROM ({PURCHASE_DISCOUNTS_SQL}) GROUP BY customer_id
"""

CUSTOMER_VALUE_CLASSES_SQL = f"""
WITH placed AS (
    SELECT customer_id, row_number() OVER by_total AS place, total_purchase, CAST(sum(total_purchase) OVER by_total AS BIGINT) AS running_total,
           sum(total_purchase) OVER () AS sales
    FROM ({CUSTOMER_DISCOUNT_TOTALS_SQL}) WHERE total_purchase > 0
    WINDOW by_total AS (ORDER BY total_purchase DESC, customer_id ROWS UNBOUNDED PRECEDING)
)
SELECT customer_id, place, total_purchase, running_total,
       CASE WHEN 100 * (running_total - total_purchase) < 80 * sales THEN 'A' WHEN 100 * (running_total - total_purchase) < 95 * sales THEN 'B' ELSE 'C' END AS value_class
FROM placed
"""

DISCOUNT_TIER_SUMMARY_SQL = """
SELECT rate, count(*) AS purchases, CAST(sum(purchase) AS BIGINT) AS total_purchase, sum(purchase * rate) AS total_discount
FROM (SELECT purchase, CASE WHEN purchase > 1000 THEN 0.05::DOUBLE WHEN purchase > 500 THEN 0.02::DOUBLE
                            WHEN purchase > 250 THEN 0.01::DOUBLE ELSE 0.0::DOUBLE END AS rate
      FROM purchases WHERE purchase IS NOT NULL)
GROUP BY rate
"""

TICKER_DRAWDOWNS_SQL = """
WITH d AS (SELECT ticker, date, max(open) AS high, min(open) AS low FROM stock_quotes WHERE date IS NOT NULL AND open > 0 GROUP BY ALL),
     f AS (SELECT a.ticker, a.date AS peak_date, b.date AS trough_date, 1 - b.low / a.high AS fall
           FROM d a JOIN d b ON a.ticker = b.ticker AND a.date < b.date AND b.low < a.high)
SELECT d.ticker, coalesce(max(fall), 0) AS drawdown,
       max_by(peak_date, (fall, -trough_date, peak_date)) AS peak_date, max_by(trough_date, (fall, -trough_date, peak_date)) AS trough_date
FROM (SELECT DISTINCT ticker FROM d) d LEFT JOIN f USING (ticker) GROUP BY d.ticker
"""
