"""Tiered purchase discounts and their totals.

The rate applies to the whole amount: 5% above 1000, 2% above 500, 1% above
250, else nothing. Bounds are strict and nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import checkpoint_root

# Discount tiers as (exclusive lower bound, rate), highest first.
DEFAULT_TIERS = ((1000, 0.05), (500, 0.02), (250, 0.01))


def discount_rate(purchase: str | Column = "purchase", tiers=DEFAULT_TIERS) -> Column:
    """The rate of the highest tier whose bound the amount exceeds; 0.0 below all tiers."""
    p = F.col(purchase) if isinstance(purchase, str) else purchase
    rate = None
    for bound, r in tiers:
        rate = (F.when(p > bound, F.lit(float(r))) if rate is None else rate.when(p > bound, F.lit(float(r))))
    return F.lit(0.0) if rate is None else rate.otherwise(F.lit(0.0))


def tiered_discount(purchases: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """customer_id, customer_name (first, space, last; null parts left out), purchase and discount."""
    return purchases.select(
        F.col("id").alias("customer_id"),
        F.concat_ws(" ", F.col("first"), F.col("last")).alias("customer_name"),
        F.col("purchase").alias("customer_purchase"),
        (F.col("purchase") * discount_rate("purchase", tiers)).alias("customer_discount"),
    )


def discount_records(purchases: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Each discounted purchase as one JSON text; null values leave their key out."""
    d = tiered_discount(purchases, tiers)
    return d.select(F.to_json(F.struct(*[F.col(c) for c in d.columns])).alias("record"))


def customer_totals(discounted: DataFrame) -> DataFrame:
    """Per customer: purchase rows, total purchase (64-bit) and total discount."""
    return discounted.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("customer_purchase").cast("bigint")).alias("total_purchase"),
        F.sum("customer_discount").alias("total_discount"),
    )


def tier_summary(purchases: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Per discount rate: purchases, their total and their total discount."""
    p = purchases.where(F.col("purchase").isNotNull())
    rate = discount_rate("purchase", tiers)
    return (
        p.select(rate.alias("rate"), F.col("purchase"), (F.col("purchase") * rate).alias("discount"))
        .groupBy("rate")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(F.col("purchase").cast("bigint")).alias("total_purchase"),
            F.sum("discount").alias("total_discount"),
        )
    )


def value_classes(totals: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Customers by falling ``total_purchase`` with their place, running total and class; those without a positive total are left out.

    Class A are the first ones, who bring ``a_percent`` of all sales, B the next
    up to ``b_percent``, C the rest. Customers are sorted into ranges that are
    numbered each by itself and moved on by the ranges before, so no task holds
    them all, even where most totals are equal.
    """
    order = [F.col("total_purchase").desc(), F.col("customer_id")]
    buyers = totals.where(F.col("total_purchase") > 0).select("customer_id", "total_purchase")
    checkpoint_root(totals.sparkSession)
    # The ranges come from a sample, so they are stored: another run could draw other ones.
    ranges = buyers.repartitionByRange(*order).select("*", F.spark_partition_id().alias("range")).checkpoint()
    # One row per range.
    every, before = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("total_purchase").alias("total"))
    so_far = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    sums = sums.select("range", so_far("n").alias("places_before"), so_far("total").alias("total_before"), F.sum("total").over(every).alias("sales"))
    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranges.select("*", F.row_number().over(Window.partitionBy("range").orderBy(*order)).alias("n"), F.sum("total_purchase").over(inside).alias("total"))
    placed = placed.join(F.broadcast(sums), "range").withColumn("running_total", F.col("total_before") + F.col("total"))
    share = (F.col("running_total") - F.col("total_purchase")).cast("decimal(20,0)") * 100
    below = lambda percent: share < F.col("sales").cast("decimal(20,0)") * percent
    return placed.select(
        "customer_id", (F.col("places_before") + F.col("n")).alias("place"), "total_purchase", "running_total",
        F.when(below(a_percent), "A").when(below(b_percent), "B").otherwise("C").alias("value_class"),
    )
