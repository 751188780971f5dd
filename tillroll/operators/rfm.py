"""RFM (recency, frequency, monetary) scoring and segmentation.

Scores are exact NTILE(5) quintiles over all customers, computed with the
distributed positions of ``tillroll.operators.tiles``.  By default the
sorts are recency ascending, frequency and spend descending, which gives
the *best* customers score 1 while the labels below treat 5 as best; this
reproduces the published scoring.  ``best_is_high=True`` reverses the three
sorts so that the best customers score 5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import calendar, money
from tillroll.operators import tiles
from tillroll.operators.customers import latest_sale_date

# Segment rules, first match wins: (label, min R, max R, min F, max F, min M).
# "Cannot Lose Them" can never match because "At Risk" covers it first.
SEGMENT_RULES: list[tuple[str, int | None, int | None, int | None, int | None, int | None]] = [
    ("Champions", 4, None, 4, None, 4),
    ("Loyal Customers", 3, None, 3, None, None),
    ("New Customers", 4, None, None, 2, None),
    ("Promising", 3, None, None, 2, None),
    ("At Risk", None, 2, 3, None, None),
    ("Cannot Lose Them", 1, 1, 4, None, None),
]
FALLBACK_SEGMENT = "Lost Customers"


def rfm_values(sales: DataFrame) -> DataFrame:
    """Per customer: first and last purchase, days from it to the table's latest date, rows and exact spend."""
    anchor = latest_sale_date(sales)
    per_customer = sales.groupBy("customer_id").agg(
        F.min("sale_date").alias("_first_purchase_date"),
        F.max("sale_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("frequency"),
        money.exact_sum("total_sale").alias("_monetary"),
    )
    return per_customer.withColumn("recency_days", F.datediff(anchor, F.col("last_purchase_date")))


def _score(df: DataFrame, key, name: str) -> DataFrame:
    return tiles.ntile(df, [key, F.col("customer_id").asc()], 5, name)


def rfm_scores(sales: DataFrame, best_is_high: bool = False) -> DataFrame:
    """Per customer recency, frequency, monetary and their three quintile scores."""
    return _scored(sales, best_is_high).drop("_monetary", "_first_purchase_date")


def _scored(sales: DataFrame, best_is_high: bool) -> DataFrame:
    values = rfm_values(sales)
    if best_is_high:
        keys = (
            F.col("recency_days").desc(),
            F.col("frequency").asc(),
            F.col("_monetary").asc_nulls_first(),
        )
    else:
        keys = (
            F.col("recency_days").asc(),
            F.col("frequency").desc(),
            F.col("_monetary").desc_nulls_first(),
        )
    scored = _score(values, keys[0], "r_score")
    scored = _score(scored, keys[1], "f_score")
    scored = _score(scored, keys[2], "m_score")
    return scored.select(
        "customer_id",
        "last_purchase_date",
        "recency_days",
        "frequency",
        money.as_double("_monetary").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).alias("rfm_total"),
        "_monetary",
        "_first_purchase_date",
    )


def segment_label(rules: Sequence = SEGMENT_RULES, fallback: str = FALLBACK_SEGMENT):
    """First matching rule on r_score, f_score and m_score."""
    expr = None
    for label, r_min, r_max, f_min, f_max, m_min in rules:
        cond = F.lit(True)
        if r_min is not None:
            cond = cond & (F.col("r_score") >= r_min)
        if r_max is not None:
            cond = cond & (F.col("r_score") <= r_max)
        if f_min is not None:
            cond = cond & (F.col("f_score") >= f_min)
        if f_max is not None:
            cond = cond & (F.col("f_score") <= f_max)
        if m_min is not None:
            cond = cond & (F.col("m_score") >= m_min)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def customer_segments(sales: DataFrame, best_is_high: bool = False) -> DataFrame:
    """Per customer: scores plus ``customer_segment``."""
    return _scored(sales, best_is_high).withColumn("customer_segment", segment_label())


def rfm_segments(sales: DataFrame, best_is_high: bool = False) -> DataFrame:
    """Per segment: customers, mean recency and frequency, mean and total spend."""
    return (
        customer_segments(sales, best_is_high)
        .groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            money.rounded(money.ratio(F.sum("recency_days"), F.count("recency_days")), 1).alias("avg_recency_days"),
            money.rounded(money.ratio(F.sum("frequency"), F.count("frequency")), 1).alias("avg_frequency"),
            money.rounded(money.ratio(F.sum("_monetary"), F.count("_monetary"))).alias("avg_monetary"),
            money.rounded(F.sum("_monetary")).alias("total_revenue_contribution"),
        )
        .orderBy(F.col("total_revenue_contribution").desc_nulls_first())
    )


def rfm_segment_by_cohort(sales: DataFrame) -> DataFrame:
    """Customers and revenue per first-purchase month and RFM segment."""
    cohort = calendar.month_text("_first_purchase_date").alias("cohort")
    return (
        customer_segments(sales)
        .groupBy(cohort, "customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            money.rounded(F.sum("_monetary")).alias("revenue"),
        )
    )


def segment_category_revenue(sales: DataFrame) -> DataFrame:
    """Orders, customers and revenue per RFM segment and category, with the category's share.

    Rows are first reduced to (customer, category), so the join with the
    customer segments is between two customer-level tables and the busiest
    customer brings only a few rows to it.
    """
    per_pair = sales.groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("_orders"),
        money.exact_sum("total_sale").alias("_revenue"),
    )
    segments = customer_segments(sales).select("customer_id", "customer_segment")
    grouped = (
        per_pair.join(segments, "customer_id")
        .groupBy("customer_segment", "category")
        .agg(
            F.sum("_orders").cast(T.LongType()).alias("orders"),
            F.count(F.lit(1)).alias("customers"),
            F.sum("_revenue").alias("_revenue"),
        )
    )
    segment_total = F.sum("_revenue").over(Window.partitionBy("customer_segment"))
    return grouped.select(
        "customer_segment",
        "category",
        "orders",
        "customers",
        money.rounded("_revenue").alias("revenue"),
        money.rounded(money.percent(F.col("_revenue"), segment_total)).alias("revenue_share_pct"),
    )
