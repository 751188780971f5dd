"""Exploration and business reports over the loaded sales table.

Every report is a grouped aggregation; money is summed exactly and rounded
half away from zero (see ``tillroll.functions.money``).  Shares of a grand
total use a window over the aggregated rows, which are bounded by the
number of groups (categories, shifts, tiers), never over transactions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import bands, calendar, money
from tillroll.operators import tiles

PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.95)
PERCENTILE_NAMES = ("p25", "median", "p75", "p90", "p95")


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _margin():
    return money.row_margin()


def dataset_overview(sales: DataFrame) -> DataFrame:
    """One row: counts, date range, mean sale, revenue, profit and mean margin."""
    # Counted apart, as a second distinct count beside the sums would multiply the rows.
    customers = sales.select(F.count_distinct("customer_id")).scalar()
    overview = sales.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("category").alias("categories"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        money.rounded(money.mean("total_sale"), 2).alias("avg_transaction_value"),
        money.rounded(money.exact_sum("total_sale"), 2).alias("total_revenue"),
        money.rounded(money.exact_sum("total_sale", "cogs"), 2).alias("total_profit"),
        money.rounded(money.mean(_margin()), 2).alias("avg_profit_margin_pct"),
    )
    return overview.select("total_transactions", customers.alias("unique_customers"), *overview.columns[1:])


def sale_percentiles(sales: DataFrame, ps: Sequence[float] = PERCENTILES, names: Sequence[str] = PERCENTILE_NAMES) -> DataFrame:
    """Exact interpolated percentiles of ``total_sale``; not rounded."""
    return tiles.exact_percentiles(sales, "total_sale", ps, names)


def approx_sale_percentiles(
    sales: DataFrame,
    ps: Sequence[float] = PERCENTILES,
    names: Sequence[str] = PERCENTILE_NAMES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Percentiles from a mergeable quantile sketch; rank error about n / accuracy."""
    q = F.percentile_approx("total_sale", list(ps), accuracy)
    return sales.agg(q.alias("_q")).select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def on_day(day: str | dt.date) -> Column:
    return F.col("sale_date") == F.lit(_date(day))


def day_sales_share(sales: DataFrame, day: str | dt.date = "2022-11-05") -> DataFrame:
    """Each sale of one day with its percent of that day's revenue."""
    rows = sales.filter(on_day(day))
    # Grouped by the one filtered day: at most one row, so the broadcast is bounded.
    day_total = rows.groupBy("sale_date").agg(money.exact_sum("total_sale").alias("_day_total"))
    return (
        rows.join(F.broadcast(day_total), "sale_date")
        .select(
            *[c for c in sales.columns if c in _SALES_ORDER],
            money.rounded(money.percent(F.col("total_sale"), F.col("_day_total")), 2).alias("pct_of_day_total"),
        )
        .select(*_SALES_ORDER, "pct_of_day_total")
    )


_SALES_ORDER = [
    "transactions_id",
    "sale_date",
    "sale_time",
    "customer_id",
    "gender",
    "age",
    "category",
    "quantity",
    "price_per_unit",
    "cogs",
    "total_sale",
]


def large_orders(categories: Sequence[str], month: str, min_quantity: int) -> Column:
    """Sales of some categories in a month with at least ``min_quantity`` units."""
    start = dt.date.fromisoformat(month + "-01")
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    in_month = (F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end))
    return F.col("category").isin(list(categories)) & in_month & (F.col("quantity") >= min_quantity)


def monthly_unit_rank(
    sales: DataFrame,
    categories: Sequence[str] = ("Clothing",),
    month: str = "2022-11",
    min_quantity: int = 4,
) -> DataFrame:
    """Units and revenue per month and category over large-quantity sales, ranked by units in the month."""
    picked = sales.filter(large_orders(categories, month, min_quantity))
    grouped = picked.groupBy(calendar.month_text().alias("month"), "category").agg(
        F.sum("quantity").cast(T.LongType()).alias("total_units"),
        money.as_double(money.exact_sum("total_sale")).alias("total_revenue"),
    )
    return grouped.withColumn(
        "quantity_rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("total_units").desc()))
    )


def category_performance(sales: DataFrame) -> DataFrame:
    """Per category: orders, units, revenue, cost, profit, mean margin and revenue share."""
    grouped = sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").cast(T.LongType()).alias("total_units_sold"),
        money.exact_sum("total_sale").alias("_revenue"),
        money.exact_sum("cogs").alias("_cogs"),
        money.exact_sum("total_sale", "cogs").alias("_profit"),
        money.mean(_margin()).alias("_margin"),
    )
    grand = F.sum("_revenue").over(Window.partitionBy())
    return grouped.select(
        "category",
        "total_orders",
        "total_units_sold",
        money.rounded("_revenue").alias("total_revenue"),
        money.rounded("_cogs").alias("total_cogs"),
        money.rounded("_profit").alias("total_profit"),
        money.rounded("_margin").alias("avg_profit_margin_pct"),
        money.rounded(money.percent(F.col("_revenue"), grand)).alias("revenue_share_pct"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), "category")


def demographic_spend(sales: DataFrame) -> DataFrame:
    """Count, mean age and spend per category, age group and gender."""
    return (
        sales.groupBy("category", bands.age_group().alias("age_group"), "gender")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            money.rounded(money.ratio(F.sum("age"), F.count("age")), 1).alias("avg_age"),
            money.rounded(money.mean("total_sale")).alias("avg_spend"),
            money.rounded(money.exact_sum("total_sale")).alias("total_spend"),
        )
        .orderBy("category", F.col("total_spend").desc_nulls_first())
    )


def above_total(amount: float) -> Column:
    return F.col("total_sale") > F.lit(float(amount))


def high_value_sales(sales: DataFrame, above: float = 1000, tiles_count: int = 4) -> DataFrame:
    """Sales strictly above ``above`` with profit, margin and their quartile among those sales."""
    picked = sales.filter(above_total(above)).select(
        "transactions_id",
        "customer_id",
        "sale_date",
        "category",
        "total_sale",
        money.row_profit().alias("profit"),
        _margin().alias("profit_margin"),
    )
    return tiles.ntile(
        picked,
        [F.col("total_sale").asc(), F.col("transactions_id").asc()],
        tiles_count,
        "sales_quartile",
    )


def gender_category_mix(sales: DataFrame) -> DataFrame:
    """Per category and gender: transactions, revenue and percent of the category's transactions."""
    grouped = sales.groupBy("category", "gender").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money.rounded(money.exact_sum("total_sale")).alias("total_revenue"),
    )
    in_category = F.sum("total_transactions").over(Window.partitionBy("category"))
    return grouped.select(
        "category",
        "gender",
        "total_transactions",
        "total_revenue",
        money.rounded(money.ratio(F.col("total_transactions") * 100, in_category)).alias("pct_within_category"),
    ).orderBy("category", F.col("total_revenue").desc_nulls_first())


def shift_of(sales_time: str = "sale_time"):
    return bands.shift(calendar.sale_hour(sales_time))


def shift_performance(sales: DataFrame) -> DataFrame:
    """Orders, revenue, mean order, profit and mean margin per time-of-day shift."""
    return (
        sales.groupBy(shift_of().alias("shift"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            money.rounded(money.exact_sum("total_sale")).alias("total_revenue"),
            money.rounded(money.mean("total_sale")).alias("avg_order_value"),
            money.rounded(money.exact_sum("total_sale", "cogs")).alias("total_profit"),
            money.rounded(money.mean(_margin())).alias("avg_profit_margin_pct"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_first())
    )


def shift_category_matrix(sales: DataFrame) -> DataFrame:
    """Orders, revenue, mean order and mean margin per shift and category."""
    return sales.groupBy(shift_of().alias("shift"), "category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money.rounded(money.exact_sum("total_sale")).alias("total_revenue"),
        money.rounded(money.mean("total_sale")).alias("avg_order_value"),
        money.rounded(money.mean(_margin())).alias("avg_profit_margin_pct"),
    )


def weekday_revenue(sales: DataFrame) -> DataFrame:
    """Orders, revenue and mean order per weekday; Sunday is `` 0``."""
    return (
        sales.groupBy(
            calendar.weekday_name().alias("day_of_week"),
            calendar.weekday_number_text().alias("day_num"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            money.rounded(money.exact_sum("total_sale")).alias("total_revenue"),
            money.rounded(money.mean("total_sale")).alias("avg_order_value"),
        )
        .orderBy("day_num")
    )


def weekday_category_heatmap(sales: DataFrame) -> DataFrame:
    """Orders and revenue per weekday and category."""
    return sales.groupBy(
        calendar.weekday_name().alias("day_of_week"),
        calendar.weekday_number().alias("day_num"),
        "category",
    ).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money.rounded(money.exact_sum("total_sale")).alias("total_revenue"),
    )


def weekday_hour_heatmap(sales: DataFrame) -> DataFrame:
    """Orders, revenue and mean order per weekday number and hour of day."""
    return sales.groupBy(
        calendar.weekday_number().alias("day_num"),
        calendar.sale_hour().alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        money.rounded(money.exact_sum("total_sale")).alias("revenue"),
        money.rounded(money.mean("total_sale")).alias("avg_order_value"),
    )


def price_tier_performance(sales: DataFrame) -> DataFrame:
    """Count, units, mean quantity, revenue and mean margin per price tier and category."""
    return (
        sales.groupBy(bands.price_tier().alias("price_tier"), "category")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("quantity").cast(T.LongType()).alias("units_sold"),
            money.rounded(money.ratio(F.sum("quantity"), F.count("quantity"))).alias("avg_qty_per_order"),
            money.rounded(money.exact_sum("total_sale")).alias("total_revenue"),
            money.rounded(money.mean(_margin())).alias("avg_margin_pct"),
        )
        .orderBy("price_tier", F.col("total_revenue").desc_nulls_first())
    )


def price_tier_by_month(sales: DataFrame) -> DataFrame:
    """Transactions, units and revenue per month and price tier."""
    return sales.groupBy(calendar.month_text().alias("month"), bands.price_tier().alias("price_tier")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast(T.LongType()).alias("units_sold"),
        money.rounded(money.exact_sum("total_sale")).alias("total_revenue"),
    )


def executive_summary(sales: DataFrame) -> DataFrame:
    """Per month and category: orders, units, revenue, profit, mean margin and distinct customers."""
    summary = sales.groupBy(calendar.month_start().alias("month"), "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast(T.LongType()).alias("units_sold"),
        money.rounded(money.exact_sum("total_sale")).alias("revenue"),
        money.rounded(money.exact_sum("total_sale", "cogs")).alias("profit"),
        money.rounded(money.mean(_margin())).alias("avg_margin_pct"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return summary.withColumn("month", calendar.month_text("month"))


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Orders, units, revenue, profit and distinct customers at every level of month, category and gender.

    A column that a level adds up over is null.  Rows are reduced to one per
    customer, month, category and gender first.  Sums combine before they are
    shuffled.  Customers are counted from the set of what each one bought, so
    no row is shuffled once per level.
    """
    levels = ["month", "category", "gender"]
    sales = sales.withColumn("month", calendar.month_text())
    reduced = sales.groupBy(*levels, "customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        money.exact_sum("total_sale").alias("revenue"),
        money.exact_sum("total_sale", "cogs").alias("profit"),
    )
    sums = reduced.cube(*levels).agg(
        F.grouping_id().cast("int").alias("_level"),
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        money.rounded(F.sum("revenue")).alias("revenue"),
        money.rounded(F.sum("profit")).alias("profit"),
    )
    counts = _customers_by_level(reduced, levels)
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in ["_level", *levels]]
    return sums.join(counts, same, "left").select(
        *levels,
        "orders",
        "units",
        "revenue",
        "profit",
        F.coalesce("unique_customers", F.lit(0).cast("long")).alias("unique_customers"),
    )


def _customers_by_level(reduced: DataFrame, levels: list[str]) -> DataFrame:
    """Distinct customers at each level of the cube over ``levels``, keyed by its ``grouping_id`` and values."""
    bought = reduced.filter("customer_id IS NOT NULL").groupBy("customer_id")
    bought = bought.agg(F.collect_set(F.struct(*levels)).alias("_bought"))

    def at_level(level: int) -> Column:
        summed = {c: level >> (len(levels) - 1 - i) & 1 for i, c in enumerate(levels)}
        return F.array_distinct(
            F.transform(
                "_bought",
                lambda x: F.struct(
                    F.lit(level).alias("_of__level"),
                    *[F.when(F.lit(not summed[c]), x[c]).alias(f"_of_{c}") for c in levels],
                ),
            )
        )

    values = F.flatten(F.array(*[at_level(level) for level in range(2 ** len(levels))]))
    keys = [f"_of_{c}" for c in ["_level", *levels]]
    return bought.select(F.inline(values)).groupBy(*keys).agg(F.count(F.lit(1)).alias("unique_customers"))


def apply_band_rules(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Age group, shift and price tier of each sale, taken from a rules table.

    An unmatched value gets null, so a gap in the rules shows up instead of
    falling into a default band.
    """
    sales = sales.withColumn("_rules", bands.listed_rules(rules))
    age = bands.band_by_rules("age", F.col("_rules"), "age_group")
    shift = bands.band_by_rules(calendar.sale_hour(), F.col("_rules"), "shift")
    tier = bands.band_by_rules("price_per_unit", F.col("_rules"), "price_tier")
    return sales.select("transactions_id", age.alias("age_group"), shift.alias("shift"), tier.alias("price_tier"))
