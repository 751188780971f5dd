"""Reports over time: monthly growth, running totals, daily anomalies, active customers.

Windows here run over aggregated rows (one per month or day, optionally per
category), whose number is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import calendar, money


def _monthly(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys, calendar.month_start().alias("_month")).agg(
        money.exact_sum("total_sale").alias("_revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def _growth(revenue: str, previous) -> F.Column:
    return money.rounded(
        F.try_multiply(F.try_divide(money.as_double(F.col(revenue) - previous), money.as_double(previous)), F.lit(100.0))
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Per month present: revenue, orders, change from the previous month present, rank in its year."""
    monthly = _monthly(sales)
    previous = F.lag("_revenue").over(Window.orderBy("_month"))
    in_year = Window.partitionBy(F.year("_month")).orderBy(F.col("_revenue").desc())
    return monthly.select(
        F.year("_month").alias("yr"),
        calendar.month_label("_month").alias("month_label"),
        money.as_double("_revenue").alias("monthly_revenue"),
        "orders",
        _growth("_revenue", previous).alias("mom_growth_pct"),
        F.rank().over(in_year).alias("rnk"),
        "_month",
    ).orderBy("_month").drop("_month")


def best_month_per_year(sales: DataFrame) -> DataFrame:
    """The highest-revenue month(s) of each year, with growth over the month before."""
    return monthly_growth(sales).filter(F.col("rnk") == 1)


def monthly_growth_by_category(sales: DataFrame) -> DataFrame:
    """Monthly revenue per category with change from that category's previous month present."""
    monthly = _monthly(sales, "category")
    previous = F.lag("_revenue").over(Window.partitionBy("category").orderBy("_month"))
    in_year = Window.partitionBy("category", F.year("_month")).orderBy(F.col("_revenue").desc())
    return monthly.select(
        "category",
        calendar.month_text("_month").alias("month"),
        money.as_double("_revenue").alias("monthly_revenue"),
        "orders",
        _growth("_revenue", previous).alias("mom_growth_pct"),
        F.rank().over(in_year).alias("rnk"),
    )


def cumulative_revenue(sales: DataFrame) -> DataFrame:
    """Monthly revenue and its running total, summed exactly before rounding."""
    running = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _monthly(sales)
        .select(
            calendar.month_text("_month").alias("month"),
            money.rounded("_revenue").alias("monthly_revenue"),
            money.rounded(F.sum("_revenue").over(running)).alias("cumulative_revenue"),
        )
        .orderBy("month")
    )


def cumulative_revenue_by_category(sales: DataFrame) -> DataFrame:
    """Running revenue total per category across months."""
    running = Window.partitionBy("category").orderBy("_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _monthly(sales, "category").select(
        "category",
        calendar.month_text("_month").alias("month"),
        money.rounded("_revenue").alias("monthly_revenue"),
        money.rounded(F.sum("_revenue").over(running)).alias("cumulative_revenue"),
    )


def _anomalies(daily: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    over = Window.partitionBy(*keys)
    value = money.as_double("_revenue")
    mean = F.avg(value).over(over)
    sd = F.stddev_samp(value).over(over)
    z = F.try_divide(value - mean, F.when(sd != 0, sd))
    return daily.select(
        *keys,
        "sale_date",
        money.rounded("_revenue").alias("daily_revenue"),
        z.alias("_z"),
    ).select(
        *keys,
        "sale_date",
        "daily_revenue",
        money.rounded("_z").alias("z_score"),
        F.when(F.abs("_z") > F.lit(float(threshold)), F.lit("ANOMALY")).otherwise(F.lit("Normal")).alias("flag"),
        F.abs("_z").alias("_abs_z"),
    )


def daily_anomalies(sales: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Z-score of each trading day's revenue against all days (sample deviation)."""
    daily = sales.groupBy("sale_date").agg(money.exact_sum("total_sale").alias("_revenue"))
    return (
        _anomalies(daily, [], threshold)
        .orderBy(F.col("_abs_z").desc_nulls_last(), "sale_date")
        .drop("_abs_z")
    )


def daily_anomalies_by_category(sales: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Daily revenue z-scores computed separately within each category."""
    daily = sales.groupBy("category", "sale_date").agg(money.exact_sum("total_sale").alias("_revenue"))
    return _anomalies(daily, ["category"], threshold).drop("_abs_z")


def monthly_active_customers(sales: DataFrame) -> DataFrame:
    """Per month: orders, distinct active customers, new and returning customers.

    Rows are first reduced to one per (customer, month), so the busiest
    customer contributes one row per month to the window that finds each
    customer's first month.
    """
    per_month = sales.groupBy("customer_id", calendar.month_start().alias("_month")).agg(
        F.count(F.lit(1)).alias("_orders")
    )
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    tagged = per_month.withColumn("_new", (F.col("_month") == first).cast("long"))
    return tagged.groupBy("_month").agg(
        F.sum("_orders").cast(T.LongType()).alias("orders"),
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("_new").cast(T.LongType()).alias("new_customers"),
    ).select(
        calendar.month_text("_month").alias("month"),
        "orders",
        "active_customers",
        "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
    )


PERIOD_SCHEMA = T.StructType(
    [
        T.StructField("starts_on", T.DateType()),
        T.StructField("ends_on", T.DateType()),
        T.StructField("days", T.LongType()),
        T.StructField("mean_revenue", T.DoubleType()),
    ]
)


def level_starts(values: np.ndarray) -> list[int]:
    """Where each period starts when ``values`` are cut into periods of steady level.

    The cut has the least sum of squared differences from the periods' means
    plus ``2 * variance * ln(n)`` for each period, and then the fewest periods.
    Every place of the last period's start is tried for each end, so it is the best of all cuts.
    """
    n = len(values)
    spread = values.std(ddof=1) if n > 1 else 0.0
    if spread <= 1e-12 * np.abs(values).max(initial=0.0):
        return [0]
    # On one scale for all data, so that a fixed difference tells equal costs from different ones.
    scaled = (values - values.mean()) / spread
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (scaled, scaled**2))
    cost, periods, last = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        starts = np.arange(end)
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - starts)
        costs = cost[:end] + within + 2 * np.log(n)
        best = np.flatnonzero(costs <= costs.min() + 1e-9)
        last[end] = best[np.argmin(periods[best])]
        cost[end], periods[end] = costs[last[end]], periods[last[end]] + 1
    found, end = [], n
    while end:
        end = int(last[end])
        found.append(end)
    return found[::-1]


def revenue_change_points(sales: DataFrame) -> DataFrame:
    """Periods in which daily revenue kept its level, by the best cut of all days with revenue.

    The search needs all days in order.  It gets one row per day, so its one
    task grows with the calendar and not with the sales.
    """

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("sale_date")
        revenue = days["revenue"].to_numpy()
        starts = level_starts(revenue)
        ends = [*starts[1:], len(days)]
        dates = days["sale_date"].tolist()
        rows = [(dates[a], dates[b - 1], b - a, revenue[a:b].mean()) for a, b in zip(starts, ends, strict=True)]
        return pd.DataFrame(rows, columns=PERIOD_SCHEMA.names)

    daily = sales.groupBy("sale_date").agg(money.as_double(money.exact_sum("total_sale")).alias("revenue"))
    return daily.filter("revenue IS NOT NULL").groupBy().applyInPandas(cut, PERIOD_SCHEMA)
