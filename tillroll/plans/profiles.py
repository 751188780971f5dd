"""Jobs that describe single customers: their history, value and next categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers
from tillroll.plans.reports import loaded_sales
from tillroll.plans.sqltext import AGE_GROUP, PRICE_TIER, r, with_clean, xs


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's recorded gender and age group over time."""
    return customers.customer_history(loaded_sales(spark, source_dir))


CUSTOMER_HISTORY_SQL = with_clean(f"""
, days AS (
  SELECT customer_id, sale_date, gender, {AGE_GROUP} AS age_group FROM s
  QUALIFY row_number() OVER (PARTITION BY customer_id, sale_date ORDER BY sale_time DESC, transactions_id DESC) = 1
),
starts AS (
  SELECT * FROM days
  WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date)
  QUALIFY (lag(gender) OVER w, lag(age_group) OVER w) IS DISTINCT FROM (gender, age_group)
)
SELECT customer_id, sale_date AS valid_from,
       CAST(lead(sale_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, gender, age_group,
       lead(sale_date) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date)
""")


def customer_value_by_category_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's lifetime value by price tier within category."""
    return customers.customer_value_by_category_tier(loaded_sales(spark, source_dir))


CUSTOMER_VALUE_BY_CATEGORY_TIER_SQL = with_clean(f"""
, v AS (
  SELECT customer_id, category, {PRICE_TIER} AS price_tier, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS units,
         {xs('total_sale')} AS value
  FROM s GROUP BY 1, 2, 3
),
c AS (SELECT customer_id, category, {xs('total_sale')} AS whole FROM s GROUP BY 1, 2)
SELECT customer_id, category, price_tier, orders, units, {r('value')} AS lifetime_value,
       {r('value::DOUBLE / nullif(whole, 0)::DOUBLE * 100.0')} AS category_share_pct
FROM v JOIN c USING (customer_id, category)
""")


def cross_sell_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign list: categories each customer has not bought yet, with their likelihood."""
    return customers.cross_sell_targets(loaded_sales(spark, source_dir))


CROSS_SELL_TARGETS_SQL = with_clean("""
, b AS (
  SELECT DISTINCT customer_id, CASE lower(trim(category)) WHEN 'clothing' THEN 'Clothing' WHEN 'beauty' THEN 'Beauty'
    WHEN 'electronics' THEN 'Electronics' END AS category
  FROM s WHERE lower(trim(category)) IN ('clothing', 'beauty', 'electronics')
),
l AS (
  SELECT x.category AS based_on, y.category,
         count(*)::DOUBLE / (SELECT count(*) FROM b WHERE b.category = x.category) AS likelihood
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.category <> y.category
  GROUP BY 1, 2 HAVING count(*) > 5
)
SELECT b.customer_id, l.category, l.based_on, l.likelihood
FROM b JOIN l ON b.category = l.based_on
WHERE NOT EXISTS (SELECT 1 FROM b o WHERE o.customer_id = b.customer_id AND o.category = l.category)
QUALIFY row_number() OVER (PARTITION BY b.customer_id, l.category ORDER BY l.likelihood DESC, l.based_on) = 1
""")
