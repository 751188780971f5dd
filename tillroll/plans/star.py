"""The dashboard layer: sales as a fact table with date, category and customer dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar, money
from tillroll.operators import customers
from tillroll.operators.quality import CANONICAL_CATEGORIES
from tillroll.plans.profiles import CUSTOMER_HISTORY_SQL
from tillroll.plans.reports import loaded_sales
from tillroll.session import warehouse_for
from tillroll.sources import versioned

# Catalog views of the fact table and the dimensions, with the columns that identify a row of a dimension.
FACTS = "sales_facts"
DIMENSIONS = {
    "sales_dates": ["sale_date"],
    "sales_categories": ["category"],
    "sales_customers": ["customer_id", "profile_from"],
}


class DimensionError(ValueError):
    """Raised when a sale has no row or several rows in a dimension."""


def category_name() -> Column:
    """The category without outer spaces, in the usual spelling if it is one of the known ones."""
    name = F.trim("category")
    return F.when(F.initcap(name).isin(CANONICAL_CATEGORIES), F.initcap(name)).otherwise(name)


def sales_facts(sales: DataFrame, days: DataFrame | None = None) -> DataFrame:
    return customers.sales_with_profile(sales, days).select(
        "transactions_id",
        "sale_date",
        "customer_id",
        "profile_from",
        "profile_gender",
        "profile_age_group",
        category_name().alias("category"),
        "quantity",
        "cogs",
        "total_sale",
        money.row_profit().alias("profit"),
    )


def date_dimension(facts: DataFrame) -> DataFrame:
    """One row per calendar day from the first sale to the last."""
    span = facts.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).filter("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("sale_date"))
    return days.select(
        "sale_date",
        F.year("sale_date").alias("year"),
        F.quarter("sale_date").alias("quarter"),
        calendar.month_text().alias("month"),
        calendar.weekday_name().alias("weekday"),
    )


def check_keys(facts: DataFrame, dimension: DataFrame, keys: list[str]) -> None:
    """Make sure that every fact has exactly one row in ``dimension``."""
    rows = dimension.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    bad = facts.select(*keys).distinct().join(rows, keys, "left").filter("rows IS NULL OR rows > 1").first()
    if bad:
        raise DimensionError(f"{bad['rows'] or 0} rows of the dimension for {bad.asDict()}")


def sales_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact table and its dimensions, check their keys and publish all as catalog views.

    The facts and the customer dimension both read the cleaned sales and the
    profile of each customer and day, so these are worked out once and stored.
    """
    target = warehouse_for(spark, source_dir) + "/star"
    sales = spark.read.parquet(versioned.write_version(loaded_sales(spark, source_dir), f"{target}/cleaned"))
    days = spark.read.parquet(versioned.write_version(customers.profile_days(sales), f"{target}/profile_days"))
    paths = {FACTS: versioned.write_version(sales_facts(sales, days), f"{target}/{FACTS}")}
    facts = spark.read.parquet(paths[FACTS])
    history = customers.customer_history(sales, days).withColumnRenamed("valid_from", "profile_from")
    tables = {
        "sales_dates": date_dimension(facts),
        "sales_categories": facts.select("category", F.col("category").isin(CANONICAL_CATEGORIES).alias("known")).distinct(),
        "sales_customers": history,
    }
    for name, table in tables.items():
        paths[name] = versioned.write_version(table, f"{target}/{name}")
        check_keys(facts, spark.read.parquet(paths[name]), DIMENSIONS[name])
    for name, path in paths.items():
        versioned.point_view(spark, name, path)
    return facts


SALES_STAR_SCHEMA_SQL = f"""{CUSTOMER_HISTORY_SQL.replace("SELECT customer_id, sale_date AS valid_from", ", history AS (SELECT customer_id, sale_date AS valid_from", 1)}
)
SELECT transactions_id, sale_date, customer_id, valid_from AS profile_from, h.gender AS profile_gender,
       h.age_group AS profile_age_group,
       CASE upper(trim(category, ' ')) WHEN 'CLOTHING' THEN 'Clothing' WHEN 'BEAUTY' THEN 'Beauty'
            WHEN 'ELECTRONICS' THEN 'Electronics' ELSE trim(category, ' ') END AS category,
       quantity, cogs, total_sale, total_sale - cogs AS profit
FROM s JOIN history h USING (customer_id)
WHERE sale_date >= valid_from AND (valid_to IS NULL OR sale_date <= valid_to)
"""
