"""Customer-level reports: lifetime value, buyer segments, cohorts, affinity, 360 view.

The walk-in account holds a large share of all rows, so every report here
first reduces rows to one per (customer, something small) with an
aggregation that combines map-side; later steps then see at most a few
rows per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import bands, calendar, money


def latest_sale_date(sales: DataFrame):
    """The table's latest sale date as a scalar subquery (evaluated once)."""
    return sales.select(F.max("sale_date")).scalar()


def top_customers(sales: DataFrame, n: int = 5) -> DataFrame:
    """Top (customer, gender) groups by rounded lifetime value, with loyalty profile and rank.

    The limit is taken before ranking: a distributed top-n keeps n rows per
    partition and merges them, and ranks are unchanged because every better
    group is kept.
    """
    groups = sales.groupBy("customer_id", "gender").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money.rounded(money.exact_sum("total_sale")).alias("lifetime_value"),
        money.rounded(money.mean("total_sale")).alias("avg_order_value"),
        F.min("sale_date").alias("first_purchase"),
        F.max("sale_date").alias("last_purchase"),
        F.count_distinct("category").alias("categories_bought"),
    )
    top = groups.orderBy(
        F.col("lifetime_value").desc_nulls_first(), F.col("customer_id").asc(), F.col("gender").asc_nulls_first()
    ).limit(n)
    return top.select(
        "customer_id",
        "gender",
        "total_orders",
        "lifetime_value",
        "avg_order_value",
        "first_purchase",
        "last_purchase",
        F.datediff("last_purchase", "first_purchase").alias("customer_lifespan_days"),
        "categories_bought",
        F.rank().over(Window.orderBy(F.col("lifetime_value").desc_nulls_first())).alias("ltv_rank"),
    ).orderBy(F.col("lifetime_value").desc_nulls_first(), "customer_id", "gender")


def purchases_per_customer(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("category").alias("categories"),
    )


def buyer_segments(sales: DataFrame, segment_bands: list[bands.Band] = bands.BUYER_SEGMENTS) -> DataFrame:
    """Customers by purchase count: size, mean categories explored, share of customers."""
    per_customer = purchases_per_customer(sales)
    grouped = per_customer.groupBy(bands.band("purchases", segment_bands).alias("buyer_segment")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        money.rounded(money.ratio(F.sum("categories"), F.count("categories"))).alias("avg_categories_explored"),
    )
    everyone = F.sum("customer_count").over(Window.partitionBy())
    return grouped.select(
        "buyer_segment",
        "customer_count",
        "avg_categories_explored",
        money.rounded(money.ratio(F.col("customer_count") * 100, everyone)).alias("pct_of_customers"),
    ).orderBy("buyer_segment")


def buyer_segment_by_age_group(sales: DataFrame, segment_bands: list[bands.Band] = bands.BUYER_SEGMENTS) -> DataFrame:
    """Purchase-count segments broken down by the age group of each purchase."""
    per_group = sales.groupBy("customer_id", bands.age_group().alias("age_group")).agg(
        F.count(F.lit(1)).alias("_orders"),
        money.exact_sum("total_sale").alias("_revenue"),
    )
    purchases = F.sum("_orders").over(Window.partitionBy("customer_id"))
    tagged = per_group.withColumn("buyer_segment", bands.band(purchases, segment_bands))
    return tagged.groupBy("buyer_segment", "age_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_orders").cast(T.LongType()).alias("orders"),
        money.rounded(F.sum("_revenue")).alias("revenue"),
    )


def _customer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer, month with a purchase), plus the customer's first month."""
    months = sales.groupBy("customer_id", calendar.month_start().alias("_month")).agg(F.count(F.lit(1)).alias("_rows"))
    return months.withColumn("_cohort", F.min("_month").over(Window.partitionBy("customer_id")))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Distinct active customers per cohort and offset in 30-day months, rounded half up."""
    months = _customer_months(sales)
    offset = F.floor((F.datediff("_month", "_cohort") + 15) / 30).cast(T.IntegerType())
    return (
        months.groupBy(calendar.month_text("_cohort").alias("cohort"), offset.alias("months_since_first_purchase"))
        .agg(F.count_distinct("customer_id").alias("active_customers"))
        .orderBy("cohort", "months_since_first_purchase")
    )


def cohort_retention_calendar(sales: DataFrame) -> DataFrame:
    """Distinct active customers per cohort and true calendar months since the first purchase."""
    months = _customer_months(sales)
    offset = (
        (F.year("_month") - F.year("_cohort")) * 12 + F.month("_month") - F.month("_cohort")
    ).cast(T.IntegerType())
    return months.groupBy(
        calendar.month_text("_cohort").alias("cohort"), offset.alias("months_since_first_purchase")
    ).agg(F.count(F.lit(1)).alias("active_customers"))


def cohort_retention_rates(sales: DataFrame) -> DataFrame:
    """Calendar cohort counts with the cohort size and the percent still active."""
    counts = cohort_retention_calendar(sales)
    size = F.max(F.when(F.col("months_since_first_purchase") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort")
    )
    return counts.withColumn("cohort_size", size).withColumn(
        "retention_pct", money.rounded(money.ratio(F.col("active_customers") * 100, F.col("cohort_size")))
    )


def _category_sets(sales: DataFrame) -> DataFrame:
    """Number of customers per distinct set of categories bought.

    (customer, category) pairs are deduplicated first; a customer's set has
    at most as many entries as there are category values, and customers
    sharing a set are counted together, so pairs are generated once per
    distinct set instead of once per customer.
    """
    return _customer_sets(sales).groupBy("_set").agg(F.count(F.lit(1)).alias("_customers"))


def _customer_sets(sales: DataFrame) -> DataFrame:
    pairs = sales.filter(F.col("category").isNotNull()).select("customer_id", "category").distinct()
    return pairs.groupBy("customer_id").agg(F.sort_array(F.collect_list("category")).alias("_set"))


def _pairs_of(sets: DataFrame, weight: str) -> DataFrame:
    pair_list = F.flatten(
        F.transform(
            F.col("_set"),
            lambda a, i: F.transform(
                F.slice(F.col("_set"), i + 2, F.greatest(F.size("_set") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
            ),
        )
    )
    exploded = sets.filter(F.size("_set") > 1).select(F.explode(pair_list).alias("_p"), F.col(weight))
    return exploded.select("_p.category_a", "_p.category_b", weight)


def category_affinity(sales: DataFrame, more_than: int = 5) -> DataFrame:
    """Category pairs a < b with the customers who ever bought both, above ``more_than``."""
    pairs = _pairs_of(_category_sets(sales), "_customers")
    return (
        pairs.groupBy("category_a", "category_b")
        .agg(F.sum("_customers").cast(T.LongType()).alias("customers_bought_both"))
        .filter(F.col("customers_bought_both") > more_than)
        .orderBy(F.col("customers_bought_both").desc(), "category_a", "category_b")
    )


def customer_360(sales: DataFrame) -> DataFrame:
    """Per customer, gender and age group: orders, value, dates, categories, days since last purchase."""
    anchor = latest_sale_date(sales)
    return sales.groupBy("customer_id", "gender", bands.age_group().alias("age_group")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money.rounded(money.exact_sum("total_sale")).alias("lifetime_value"),
        money.rounded(money.mean("total_sale")).alias("avg_order_value"),
        F.max("sale_date").alias("last_purchase_date"),
        F.min("sale_date").alias("first_purchase_date"),
        F.count_distinct("category").alias("categories_purchased"),
    ).withColumn("days_since_last_purchase", F.datediff(anchor, F.col("last_purchase_date")))


def approx_unique_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and HyperLogLog++ distinct customers per month and category."""
    return sales.groupBy(calendar.month_text().alias("month"), "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def approx_top_customers(sales: DataFrame, share: float = 0.0075) -> DataFrame:
    """Customers holding more than ``share`` of all rows, with their row counts.

    Counting is a map-side-combined aggregation (bounded memory per task,
    spilling if needed); the row total is a scalar subquery.
    """
    total = sales.select(F.count(F.lit(1))).scalar()
    counts = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.filter(F.col("est_rows") > total * F.lit(share))


def approx_category_affinity(sales: DataFrame, more_than: int = 5, rsd: float = 0.01) -> DataFrame:
    """Category pairs with sketch-estimated counts of the customers buying both.

    Customers are grouped by their set of categories and each set's
    customers are counted with HyperLogLog++; a pair's estimate is the sum
    over the sets containing it.  Pairs come from distinct sets only.
    """
    sets = _customer_sets(sales).groupBy("_set").agg(F.approx_count_distinct("customer_id", rsd).alias("_customers"))
    return (
        _pairs_of(sets, "_customers")
        .groupBy("category_a", "category_b")
        .agg(F.sum("_customers").cast(T.LongType()).alias("approx_customers"))
        .filter(F.col("approx_customers") > more_than)
    )


def profile_days(sales: DataFrame) -> DataFrame:
    """Gender and age group of each customer's last sale on each day, and whether they equal those of the day before it.

    Rows are reduced to one per customer and day, so even the walk-in account
    has no more than the calendar.
    """
    last = F.max(F.struct("sale_time", "transactions_id", "gender", bands.age_group().alias("age_group")))
    days = sales.groupBy("customer_id", "sale_date").agg(last.alias("last"))
    days = days.select("customer_id", "sale_date", "last.gender", "last.age_group")
    in_order = Window.partitionBy("customer_id").orderBy("sale_date")
    same = F.lag("gender").over(in_order).eqNullSafe(F.col("gender")) & F.lag("age_group").over(in_order).eqNullSafe(
        F.col("age_group")
    )
    return days.withColumn("_same", same)


def customer_history(sales: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Versions of each customer's gender and age group with validity dates, for joins as of a sale.

    A day counts with its last sale.  ``days`` are the ``profile_days`` of the sales, if they are stored.
    """
    days = profile_days(sales) if days is None else days
    starts = days.filter(~F.col("_same")).withColumnRenamed("sale_date", "valid_from")
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return starts.select(
        "customer_id",
        "valid_from",
        F.date_sub(following, 1).alias("valid_to"),
        "gender",
        "age_group",
        following.isNull().alias("is_current"),
    )


def sales_with_profile(sales: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Each sale with the version of its customer that is valid on its day: ``profile_from, profile_gender, profile_age_group``.

    The version is found once for each customer and day, so sales are joined by
    equal keys and never paired with all versions of their customer.  ``days``
    are the ``profile_days`` of the sales, if they are stored.
    """
    so_far = Window.partitionBy("customer_id").orderBy("sale_date")
    start = F.last(F.when(~F.col("_same"), F.col("sale_date")), ignorenulls=True).over(so_far)
    days = profile_days(sales) if days is None else days
    days = days.select(
        "customer_id",
        "sale_date",
        start.alias("profile_from"),
        F.col("gender").alias("profile_gender"),
        F.col("age_group").alias("profile_age_group"),
    )
    # Stored days compress so well that the size of their files would have them broadcast, however many they are.
    return sales.join(days.hint("merge"), ["customer_id", "sale_date"])


def customer_value_by_category_tier(sales: DataFrame) -> DataFrame:
    """Each customer's orders, units and lifetime value per category and price tier, with the tier's share."""
    values = sales.groupBy("customer_id", "category", bands.price_tier().alias("price_tier")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast(T.LongType()).alias("units"),
        money.exact_sum("total_sale").alias("_value"),
    )
    in_category = F.sum("_value").over(Window.partitionBy("customer_id", "category"))
    return values.select(
        "customer_id",
        "category",
        "price_tier",
        "orders",
        "units",
        money.rounded("_value").alias("lifetime_value"),
        money.rounded(money.percent(F.col("_value"), in_category)).alias("category_share_pct"),
    )


def cross_sell_targets(
    sales: DataFrame, categories: tuple[str, ...] = ("Beauty", "Clothing", "Electronics"), min_customers: int = 6
) -> DataFrame:
    """For each customer the ``categories`` not yet bought, with the best likelihood among those who share one.

    The likelihood of b given a is the share of the buyers of a who also bought
    b, if at least ``min_customers`` did.  Customers are counted by the set of
    categories they bought, and all further work is on these few sets.
    """
    name = F.initcap(F.trim("category"))
    bought = F.sort_array(F.collect_set("category")).alias("bought")
    customers = (
        sales.select("customer_id", name.alias("category"))
        .filter(F.col("category").isin(list(categories)))
        .groupBy("customer_id")
        .agg(bought)
    )
    sets = customers.groupBy("bought").agg(F.count(F.lit(1)).alias("n"))
    owned = sets.select("bought", "n", F.explode("bought").alias("based_on"))
    buyers = owned.groupBy("based_on").agg(F.sum("n").alias("buyers"))
    both = owned.select("based_on", "n", F.explode("bought").alias("category")).groupBy("based_on", "category")
    likely = (
        both.agg(F.sum("n").alias("both"))
        .filter((F.col("both") >= min_customers) & (F.col("based_on") != F.col("category")))
        .join(buyers, "based_on")
        .select("based_on", "category", money.ratio("both", "buyers").alias("likelihood"))
    )
    missing = owned.join(likely, "based_on").filter(~F.array_contains("bought", F.col("category")))
    best = missing.groupBy("bought", "category").agg(F.min(F.struct((-F.col("likelihood")).alias("less"), "based_on")).alias("best"))
    # At most one row per set of the given categories and category outside it.
    return customers.join(F.broadcast(best), "bought").select(
        "customer_id", "category", "best.based_on", (-F.col("best.less")).alias("likelihood")
    )
