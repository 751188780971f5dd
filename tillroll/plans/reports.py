"""Report jobs over the loaded sales rows (exploration, business questions, analytics, views)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, prepare, reports, rfm, trends
from tillroll.plans.sqltext import AGE_GROUP, DAY_NUM, MONTH, PRICE_TIER, SHIFT, margin, mean, r, with_clean, xs
from tillroll.session import warehouse_for
from tillroll.sources import read_sales, versioned

# Parameters the published reports use with this data: a day and a month that
# occur in the two-year history, and one of the main categories.
REPORT_DAY = "2022-11-05"
REPORT_MONTH = "2022-11"
REPORT_CATEGORIES = ("Clothing",)


def loaded_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded rows of the raw table in ``source_dir``."""
    return prepare.clean_sales(read_sales(spark, source_dir))


COLS11 = (
    "transactions_id, sale_date, sale_time, customer_id, gender, age, category, quantity, "
    "price_per_unit, cogs, total_sale"
)
PROFIT_SUM = "sum(TRY_CAST(total_sale AS DECIMAL(24,6)) - TRY_CAST(cogs AS DECIMAL(24,6)))"
MARGIN_MEAN = f"(sum(TRY_CAST(({margin()}) AS DECIMAL(24,6))))::DOUBLE / nullif(count({margin()}), 0)"


def dataset_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row overview of the loaded table."""
    return reports.dataset_overview(loaded_sales(spark, source_dir))


DATASET_OVERVIEW_SQL = with_clean(f"""
SELECT count(*)::BIGINT AS total_transactions, count(DISTINCT customer_id)::BIGINT AS unique_customers,
       count(DISTINCT category)::BIGINT AS categories, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       {r(mean('total_sale'))} AS avg_transaction_value, {r(xs('total_sale'))} AS total_revenue,
       {r(PROFIT_SUM)} AS total_profit, {r(MARGIN_MEAN)} AS avg_profit_margin_pct
FROM s
""")


def sale_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact 25th, 50th, 75th, 90th and 95th percentiles of sale totals."""
    return reports.sale_percentiles(loaded_sales(spark, source_dir))


def _percentile_sql(p: float, name: str) -> str:
    lo = "max(CASE WHEN pos = floor(h) THEN v END)"
    hi = "max(CASE WHEN pos = floor(h) + 1 THEN v END)"
    return (
        f"(SELECT {lo} + max(h - floor(h)) * (coalesce({hi}, {lo}) - {lo}) "
        f"FROM (SELECT *, {p} * (n - 1) AS h FROM ranked)) AS {name}"
    )


SALE_PERCENTILES_SQL = with_clean(
    """,
ranked AS (
  SELECT total_sale AS v, row_number() OVER (ORDER BY total_sale, transactions_id) - 1 AS pos,
         count(*) OVER () AS n
  FROM s WHERE total_sale IS NOT NULL
)
SELECT """
    + ", ".join(
        _percentile_sql(p, n)
        for p, n in zip(reports.PERCENTILES, reports.PERCENTILE_NAMES)
    )
)


def approx_sale_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based percentiles of sale totals with bounded rank error."""
    return reports.approx_sale_percentiles(loaded_sales(spark, source_dir))


def day_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale of the report day with its percent of that day's revenue."""
    sales = prepare.clean_sales_where(read_sales(spark, source_dir), reports.on_day(REPORT_DAY))
    return reports.day_sales_share(sales, REPORT_DAY)


DAY_SALES_SHARE_SQL = with_clean(f"""
, day AS (SELECT * FROM s WHERE sale_date = DATE '{REPORT_DAY}'),
tot AS (SELECT {xs('total_sale')} AS t FROM day)
SELECT {COLS11}, {r("total_sale / nullif(t, 0)::DOUBLE * 100.0")} AS pct_of_day_total FROM day, tot
""")


def monthly_unit_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue of large-quantity sales per month and category, ranked by units."""
    wanted = reports.large_orders(REPORT_CATEGORIES, REPORT_MONTH, 4)
    sales = prepare.clean_sales_where(read_sales(spark, source_dir), wanted)
    return reports.monthly_unit_rank(sales, REPORT_CATEGORIES, REPORT_MONTH, 4)


MONTHLY_UNIT_RANK_SQL = with_clean(f"""
, g AS (
  SELECT {MONTH} AS month, category, sum(quantity)::BIGINT AS total_units, ({xs('total_sale')})::DOUBLE AS total_revenue
  FROM s WHERE category IN ({", ".join(f"'{c}'" for c in REPORT_CATEGORIES)}) AND {MONTH} = '{REPORT_MONTH}'
       AND quantity >= 4
  GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY total_units DESC) AS INTEGER) AS quantity_rank FROM g
""")


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: orders, units, revenue, cost, profit, mean margin and share of revenue."""
    return reports.category_performance(loaded_sales(spark, source_dir))


CATEGORY_PERFORMANCE_SQL = with_clean(f"""
, g AS (
  SELECT category, count(*)::BIGINT AS total_orders, sum(quantity)::BIGINT AS total_units_sold,
         {xs('total_sale')} AS rev, {xs('cogs')} AS cg, {PROFIT_SUM} AS pr, {MARGIN_MEAN} AS mg
  FROM s GROUP BY category
)
SELECT category, total_orders, total_units_sold, {r('rev')} AS total_revenue, {r('cg')} AS total_cogs,
       {r('pr')} AS total_profit, {r('mg')} AS avg_profit_margin_pct,
       {r('rev::DOUBLE / nullif((sum(rev) OVER ())::DOUBLE, 0) * 100.0')} AS revenue_share_pct
FROM g
""")


def demographic_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean age and spend per category, age group and gender."""
    return reports.demographic_spend(loaded_sales(spark, source_dir))


DEMOGRAPHIC_SPEND_SQL = with_clean(f"""
SELECT category, {AGE_GROUP} AS age_group, gender, count(*)::BIGINT AS transactions,
       {r('sum(age)::DOUBLE / nullif(count(age), 0)', 1)} AS avg_age,
       {r(mean('total_sale'))} AS avg_spend, {r(xs('total_sale'))} AS total_spend
FROM s GROUP BY 1, 2, 3
""")


def high_value_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales above 1000 with profit, margin and their quartile among those sales."""
    sales = prepare.clean_sales_where(read_sales(spark, source_dir), reports.above_total(1000))
    return reports.high_value_sales(sales, 1000, 4)


def ntile_sql(pos: str, n: str, k: int) -> str:
    """NTILE bucket of a 0-based position: the first n mod k buckets take one extra row."""
    q = f"({n} // {k})"
    rem = f"({n} % {k})"
    return (
        f"CAST(CASE WHEN {pos} < {rem} * ({q} + 1) THEN {pos} // ({q} + 1) + 1 "
        f"ELSE {rem} + ({pos} - {rem} * ({q} + 1)) // greatest({q}, 1) + 1 END AS INTEGER)"
    )


HIGH_VALUE_SALES_SQL = with_clean(f"""
, hv AS (
  SELECT transactions_id, customer_id, sale_date, category, total_sale, total_sale - cogs AS profit,
         {margin()} AS profit_margin,
         row_number() OVER (ORDER BY total_sale, transactions_id) - 1 AS pos, count(*) OVER () AS n
  FROM s WHERE total_sale > 1000
)
SELECT transactions_id, customer_id, sale_date, category, total_sale, profit, profit_margin,
       {ntile_sql('pos', 'n', 4)} AS sales_quartile
FROM hv
""")


def gender_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category and gender: transactions, revenue and percent of the category's transactions."""
    return reports.gender_category_mix(loaded_sales(spark, source_dir))


GENDER_CATEGORY_MIX_SQL = with_clean(f"""
, g AS (SELECT category, gender, count(*)::BIGINT AS total_transactions, {r(xs('total_sale'))} AS total_revenue
        FROM s GROUP BY 1, 2)
SELECT *, {r('(total_transactions * 100)::DOUBLE / (sum(total_transactions) OVER (PARTITION BY category))::DOUBLE')}
       AS pct_within_category
FROM g
""")


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: revenue, orders, change from the previous month present and rank in its year."""
    return trends.monthly_growth(loaded_sales(spark, source_dir))


_MONTHLY = f"""
, m AS (SELECT date_trunc('month', sale_date)::DATE AS mo, {xs('total_sale')} AS rev, count(*)::BIGINT AS orders
        FROM s GROUP BY 1),
g AS (
  SELECT CAST(year(mo) AS INTEGER) AS yr, strftime(mo, '%b %Y') AS month_label, rev::DOUBLE AS monthly_revenue,
         orders,
         {r("(rev - lag(rev) OVER (ORDER BY mo))::DOUBLE / nullif((lag(rev) OVER (ORDER BY mo))::DOUBLE, 0) * 100.0")}
           AS mom_growth_pct,
         CAST(rank() OVER (PARTITION BY year(mo) ORDER BY rev DESC) AS INTEGER) AS rnk
  FROM m
)"""

MONTHLY_GROWTH_SQL = with_clean(_MONTHLY + "\nSELECT * FROM g")


def best_month_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest-revenue month of each year with its growth over the month before."""
    return trends.best_month_per_year(loaded_sales(spark, source_dir))


BEST_MONTH_PER_YEAR_SQL = with_clean(_MONTHLY + "\nSELECT * FROM g WHERE rnk = 1")


def monthly_growth_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category with change from the category's previous month present."""
    return trends.monthly_growth_by_category(loaded_sales(spark, source_dir))


MONTHLY_GROWTH_BY_CATEGORY_SQL = with_clean(f"""
, m AS (SELECT category, date_trunc('month', sale_date)::DATE AS mo, {xs('total_sale')} AS rev,
               count(*)::BIGINT AS orders FROM s GROUP BY 1, 2)
SELECT category, strftime(mo, '%Y-%m') AS month, rev::DOUBLE AS monthly_revenue, orders,
       {r("(rev - lag(rev) OVER w)::DOUBLE / nullif((lag(rev) OVER w)::DOUBLE, 0) * 100.0")} AS mom_growth_pct,
       CAST(rank() OVER (PARTITION BY category, year(mo) ORDER BY rev DESC) AS INTEGER) AS rnk
FROM m WINDOW w AS (PARTITION BY category ORDER BY mo)
""")


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five customers by lifetime value with their loyalty profile."""
    return customers.top_customers(loaded_sales(spark, source_dir), 5)


TOP_CUSTOMERS_SQL = with_clean(f"""
, g AS (
  SELECT customer_id, gender, count(*)::BIGINT AS total_orders, {r(xs('total_sale'))} AS lifetime_value,
         {r(mean('total_sale'))} AS avg_order_value, min(sale_date) AS first_purchase, max(sale_date) AS last_purchase,
         CAST(datediff('day', min(sale_date), max(sale_date)) AS INTEGER) AS customer_lifespan_days,
         count(DISTINCT category)::BIGINT AS categories_bought
  FROM s GROUP BY 1, 2
  ORDER BY lifetime_value DESC NULLS FIRST, customer_id, gender NULLS FIRST LIMIT 5
)
SELECT *, CAST(rank() OVER (ORDER BY lifetime_value DESC NULLS FIRST) AS INTEGER) AS ltv_rank FROM g
""")


_SEGMENT = (
    "CASE WHEN purchases = 1 THEN '1 - One-time buyer' WHEN purchases BETWEEN 2 AND 3 THEN '2-3 - Occasional buyer' "
    "WHEN purchases BETWEEN 4 AND 6 THEN '4-6 - Regular buyer' ELSE '7+ - Loyal buyer' END"
)


def buyer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers grouped by purchase count with size, mean categories and share."""
    return customers.buyer_segments(loaded_sales(spark, source_dir))


BUYER_SEGMENTS_SQL = with_clean(f"""
, c AS (SELECT customer_id, count(*) AS purchases, count(DISTINCT category) AS cats FROM s GROUP BY 1),
g AS (SELECT {_SEGMENT} AS buyer_segment, count(*)::BIGINT AS customer_count,
             {r('sum(cats)::DOUBLE / nullif(count(cats), 0)')} AS avg_categories_explored FROM c GROUP BY 1)
SELECT *, {r('(customer_count * 100)::DOUBLE / (sum(customer_count) OVER ())::DOUBLE')} AS pct_of_customers FROM g
""")


def buyer_segment_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase-count segments broken down by the age group of each purchase."""
    return customers.buyer_segment_by_age_group(loaded_sales(spark, source_dir))


BUYER_SEGMENT_BY_AGE_GROUP_SQL = with_clean(f"""
, c AS (SELECT customer_id, count(*) AS purchases FROM s GROUP BY 1)
SELECT {_SEGMENT} AS buyer_segment, {AGE_GROUP} AS age_group, count(DISTINCT s.customer_id)::BIGINT AS customers,
       count(*)::BIGINT AS orders, {r(xs('total_sale'))} AS revenue
FROM s JOIN c USING (customer_id) GROUP BY 1, 2
""")


def shift_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue, mean order, profit and mean margin per time-of-day shift."""
    return reports.shift_performance(loaded_sales(spark, source_dir))


SHIFT_PERFORMANCE_SQL = with_clean(f"""
SELECT {SHIFT} AS shift, count(*)::BIGINT AS total_orders, {r(xs('total_sale'))} AS total_revenue,
       {r(mean('total_sale'))} AS avg_order_value, {r(PROFIT_SUM)} AS total_profit,
       {r(MARGIN_MEAN)} AS avg_profit_margin_pct
FROM s GROUP BY 1
""")


def shift_category_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue, mean order and mean margin per shift and category."""
    return reports.shift_category_matrix(loaded_sales(spark, source_dir))


SHIFT_CATEGORY_MATRIX_SQL = with_clean(f"""
SELECT {SHIFT} AS shift, category, count(*)::BIGINT AS total_orders, {r(xs('total_sale'))} AS total_revenue,
       {r(mean('total_sale'))} AS avg_order_value, {r(MARGIN_MEAN)} AS avg_profit_margin_pct
FROM s GROUP BY 1, 2
""")


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM quintile scores as published (best customers score 1)."""
    return rfm.rfm_scores(loaded_sales(spark, source_dir))


def rfm_scores_best_high(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM quintile scores with the sorts reversed so the best customers score 5."""
    return rfm.rfm_scores(loaded_sales(spark, source_dir), best_is_high=True)


def _rfm_sql(best_is_high: bool) -> str:
    if best_is_high:
        orders = ("recency_days DESC", "frequency ASC", "monetary ASC NULLS FIRST")
    else:
        orders = ("recency_days ASC", "frequency DESC", "monetary DESC NULLS FIRST")
    return f"""
, c AS (
  SELECT customer_id, max(sale_date) AS last_purchase_date,
         CAST(datediff('day', max(sale_date), (SELECT max(sale_date) FROM s)) AS INTEGER) AS recency_days,
         count(*)::BIGINT AS frequency, {xs('total_sale')} AS mon
  FROM s GROUP BY 1
),
p AS (
  SELECT *, mon::DOUBLE AS monetary, count(*) OVER () AS n,
         row_number() OVER (ORDER BY {orders[0]}, customer_id) - 1 AS rp,
         row_number() OVER (ORDER BY {orders[1]}, customer_id) - 1 AS fp,
         row_number() OVER (ORDER BY {orders[2].replace('monetary', 'mon')}, customer_id) - 1 AS mp
  FROM c
),
sc AS (
  SELECT customer_id, last_purchase_date, recency_days, frequency, monetary, mon,
         {ntile_sql('rp', 'n', 5)} AS r_score, {ntile_sql('fp', 'n', 5)} AS f_score, {ntile_sql('mp', 'n', 5)} AS m_score
  FROM p
)"""


def _scores_select() -> str:
    return (
        "SELECT customer_id, last_purchase_date, recency_days, frequency, monetary, r_score, f_score, m_score, "
        "r_score + f_score + m_score AS rfm_total FROM sc"
    )


RFM_SCORES_SQL = with_clean(_rfm_sql(False) + "\n" + _scores_select())
RFM_SCORES_BEST_HIGH_SQL = with_clean(_rfm_sql(True) + "\n" + _scores_select())

_LABEL = (
    "CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions' "
    "WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers' "
    "WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers' "
    "WHEN r_score >= 3 AND f_score <= 2 THEN 'Promising' "
    "WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk' "
    "WHEN r_score = 1 AND f_score >= 4 THEN 'Cannot Lose Them' ELSE 'Lost Customers' END"
)


def _segments_sql(best_is_high: bool) -> str:
    return with_clean(
        _rfm_sql(best_is_high)
        + f"""
SELECT {_LABEL} AS customer_segment, count(*)::BIGINT AS customer_count,
       {r('sum(recency_days)::DOUBLE / nullif(count(recency_days), 0)', 1)} AS avg_recency_days,
       {r('sum(frequency)::DOUBLE / nullif(count(frequency), 0)', 1)} AS avg_frequency,
       {r('sum(mon)::DOUBLE / nullif(count(mon), 0)')} AS avg_monetary,
       {r('sum(mon)')} AS total_revenue_contribution
FROM sc GROUP BY 1
"""
    )


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers labelled by the RFM rules on the published scores, summarised per label."""
    return rfm.rfm_segments(loaded_sales(spark, source_dir))


def rfm_segments_best_high(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM segment summary on the corrected scores where 5 is best."""
    return rfm.rfm_segments(loaded_sales(spark, source_dir), best_is_high=True)


RFM_SEGMENTS_SQL = _segments_sql(False)
RFM_SEGMENTS_BEST_HIGH_SQL = _segments_sql(True)


def rfm_segment_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and revenue of each RFM segment within each first-purchase cohort."""
    return rfm.rfm_segment_by_cohort(loaded_sales(spark, source_dir))


RFM_SEGMENT_BY_COHORT_SQL = with_clean(
    _rfm_sql(False)
    + f"""
, co AS (SELECT customer_id, strftime(min(sale_date), '%Y-%m') AS cohort FROM s GROUP BY 1)
SELECT cohort, {_LABEL} AS customer_segment, count(*)::BIGINT AS customer_count, {r('sum(mon)')} AS revenue
FROM sc JOIN co USING (customer_id) GROUP BY 1, 2
"""
)


def segment_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per RFM segment and category with the category's share of the segment."""
    return rfm.segment_category_revenue(loaded_sales(spark, source_dir))


SEGMENT_CATEGORY_REVENUE_SQL = with_clean(
    _rfm_sql(False)
    + f"""
, lab AS (SELECT customer_id, {_LABEL} AS customer_segment FROM sc),
g AS (SELECT customer_segment, category, count(*)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers,
             {xs('total_sale')} AS rev
      FROM s JOIN lab USING (customer_id) GROUP BY 1, 2)
SELECT customer_segment, category, orders, customers, {r('rev')} AS revenue,
       {r('rev::DOUBLE / nullif((sum(rev) OVER (PARTITION BY customer_segment))::DOUBLE, 0) * 100.0')}
         AS revenue_share_pct
FROM g
"""
)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per cohort and offset in the published 30-day months."""
    return customers.cohort_retention(loaded_sales(spark, source_dir))


_COHORT_MONTHS = """
, cm AS (SELECT DISTINCT customer_id, date_trunc('month', sale_date)::DATE AS mo FROM s),
cc AS (SELECT customer_id, mo, min(mo) OVER (PARTITION BY customer_id) AS co FROM cm)"""

COHORT_RETENTION_SQL = with_clean(
    _COHORT_MONTHS
    + """
SELECT strftime(co, '%Y-%m') AS cohort, CAST((datediff('day', co, mo) + 15) // 30 AS INTEGER)
       AS months_since_first_purchase, count(DISTINCT customer_id)::BIGINT AS active_customers
FROM cc GROUP BY 1, 2
"""
)


def cohort_retention_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per cohort and true calendar months since first purchase."""
    return customers.cohort_retention_calendar(loaded_sales(spark, source_dir))


_CALENDAR = """
SELECT strftime(co, '%Y-%m') AS cohort,
       CAST((year(mo) - year(co)) * 12 + month(mo) - month(co) AS INTEGER) AS months_since_first_purchase,
       count(DISTINCT customer_id)::BIGINT AS active_customers
FROM cc GROUP BY 1, 2"""

COHORT_RETENTION_CALENDAR_SQL = with_clean(_COHORT_MONTHS + _CALENDAR)


def cohort_retention_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each cohort active in each later calendar month."""
    return customers.cohort_retention_rates(loaded_sales(spark, source_dir))


COHORT_RETENTION_RATES_SQL = with_clean(
    _COHORT_MONTHS
    + f"""
, k AS ({_CALENDAR}),
z AS (SELECT *, max(CASE WHEN months_since_first_purchase = 0 THEN active_customers END)
                OVER (PARTITION BY cohort) AS cohort_size FROM k)
SELECT cohort, months_since_first_purchase, active_customers, cohort_size::BIGINT AS cohort_size,
       {r('(active_customers * 100)::DOUBLE / nullif(cohort_size, 0)::DOUBLE')} AS retention_pct
FROM z
"""
)


def category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category pairs bought by the same customers, kept above five customers."""
    return customers.category_affinity(loaded_sales(spark, source_dir), 5)


CATEGORY_AFFINITY_SQL = with_clean("""
, cc AS (SELECT DISTINCT customer_id, category FROM s)
SELECT a.category AS category_a, b.category AS category_b, count(DISTINCT a.customer_id)::BIGINT AS customers_bought_both
FROM cc a JOIN cc b ON a.customer_id = b.customer_id AND a.category < b.category
GROUP BY 1, 2 HAVING count(DISTINCT a.customer_id) > 5
""")


def approx_category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category pairs with sketch-estimated counts of customers buying both."""
    return customers.approx_category_affinity(loaded_sales(spark, source_dir), 5)


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and mean order per day of week."""
    return reports.weekday_revenue(loaded_sales(spark, source_dir))


WEEKDAY_REVENUE_SQL = with_clean(f"""
SELECT dayname(sale_date) AS day_of_week, ' ' || CAST(dayofweek(sale_date) AS VARCHAR) AS day_num,
       count(*)::BIGINT AS total_orders, {r(xs('total_sale'))} AS total_revenue, {r(mean('total_sale'))} AS avg_order_value
FROM s GROUP BY 1, 2
""")


def weekday_category_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per weekday and category."""
    return reports.weekday_category_heatmap(loaded_sales(spark, source_dir))


WEEKDAY_CATEGORY_HEATMAP_SQL = with_clean(f"""
SELECT dayname(sale_date) AS day_of_week, {DAY_NUM} AS day_num, category, count(*)::BIGINT AS total_orders,
       {r(xs('total_sale'))} AS total_revenue
FROM s GROUP BY 1, 2, 3
""")


def weekday_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and mean order per weekday number and hour."""
    return reports.weekday_hour_heatmap(loaded_sales(spark, source_dir))


WEEKDAY_HOUR_HEATMAP_SQL = with_clean(f"""
SELECT {DAY_NUM} AS day_num, TRY_CAST(substr(sale_time, 1, 2) AS INTEGER) AS hour, count(*)::BIGINT AS orders,
       {r(xs('total_sale'))} AS revenue, {r(mean('total_sale'))} AS avg_order_value
FROM s GROUP BY 1, 2
""")


def cumulative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and its running total."""
    return trends.cumulative_revenue(loaded_sales(spark, source_dir))


CUMULATIVE_REVENUE_SQL = with_clean(f"""
, m AS (SELECT {MONTH} AS month, {xs('total_sale')} AS rev FROM s GROUP BY 1)
SELECT month, {r('rev')} AS monthly_revenue,
       {r('sum(rev) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS cumulative_revenue
FROM m
""")


def cumulative_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running revenue total per category across months."""
    return trends.cumulative_revenue_by_category(loaded_sales(spark, source_dir))


CUMULATIVE_REVENUE_BY_CATEGORY_SQL = with_clean(f"""
, m AS (SELECT category, {MONTH} AS month, {xs('total_sale')} AS rev FROM s GROUP BY 1, 2)
SELECT category, month, {r('rev')} AS monthly_revenue,
       {r('sum(rev) OVER (PARTITION BY category ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')}
         AS cumulative_revenue
FROM m
""")


def daily_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-score of each day's revenue against all days, flagging beyond two deviations."""
    return trends.daily_anomalies(loaded_sales(spark, source_dir), 2.0)


def _anomaly_sql(keys: str) -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    group = f"{keys}, sale_date" if keys else "sale_date"
    return with_clean(f"""
, d AS (SELECT {group}, {xs('total_sale')} AS rev FROM s GROUP BY {group}),
z AS (SELECT *, (rev::DOUBLE - avg(rev::DOUBLE) OVER ({part}))
                / nullif(stddev_samp(rev::DOUBLE) OVER ({part}), 0) AS zz FROM d)
SELECT {sel}sale_date, {r('rev')} AS daily_revenue, {r('zz')} AS z_score,
       CASE WHEN abs(zz) > 2 THEN 'ANOMALY' ELSE 'Normal' END AS flag
FROM z
""")


DAILY_ANOMALIES_SQL = _anomaly_sql("")


def daily_anomalies_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue z-scores computed within each category."""
    return trends.daily_anomalies_by_category(loaded_sales(spark, source_dir), 2.0)


DAILY_ANOMALIES_BY_CATEGORY_SQL = _anomaly_sql("category")


def price_tier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, units, mean quantity, revenue and mean margin per price tier and category."""
    return reports.price_tier_performance(loaded_sales(spark, source_dir))


PRICE_TIER_PERFORMANCE_SQL = with_clean(f"""
SELECT {PRICE_TIER} AS price_tier, category, count(*)::BIGINT AS transactions, sum(quantity)::BIGINT AS units_sold,
       {r('sum(quantity)::DOUBLE / nullif(count(quantity), 0)')} AS avg_qty_per_order,
       {r(xs('total_sale'))} AS total_revenue, {r(MARGIN_MEAN)} AS avg_margin_pct
FROM s GROUP BY 1, 2
""")


def price_tier_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, units and revenue per month and price tier."""
    return reports.price_tier_by_month(loaded_sales(spark, source_dir))


PRICE_TIER_BY_MONTH_SQL = with_clean(f"""
SELECT {MONTH} AS month, {PRICE_TIER} AS price_tier, count(*)::BIGINT AS transactions,
       sum(quantity)::BIGINT AS units_sold, {r(xs('total_sale'))} AS total_revenue
FROM s GROUP BY 1, 2
""")


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact active, new and returning customers per month."""
    return trends.monthly_active_customers(loaded_sales(spark, source_dir))


MONTHLY_ACTIVE_CUSTOMERS_SQL = with_clean(f"""
, f AS (SELECT customer_id, {MONTH.replace('sale_date', 'min(sale_date)')} AS first_month FROM s GROUP BY 1),
g AS (SELECT {MONTH} AS month, count(*)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS active_customers,
             count(DISTINCT CASE WHEN {MONTH} = first_month THEN customer_id END)::BIGINT AS new_customers
      FROM s JOIN f USING (customer_id) GROUP BY 1)
SELECT *, active_customers - new_customers AS returning_customers FROM g
""")


def approx_unique_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact orders and estimated distinct customers per month and category."""
    return customers.approx_unique_customers_by_month(loaded_sales(spark, source_dir))


def approx_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy-hitter customers by purchase count."""
    return customers.approx_top_customers(loaded_sales(spark, source_dir))


def published(table: DataFrame, source_dir: str, name: str) -> DataFrame:
    """Store the dashboard ``table``, and let the view ``vw_<name>`` show it unless that already follows a snapshot.

    Loads and merges move the view to their new snapshot.  A report over the raw
    table must not take it back to the state before a merge.
    """
    spark, root = table.sparkSession, warehouse_for(table.sparkSession, source_dir)
    path, shown = versioned.write_version(table, f"{root}/{name}"), versioned.shown_path(spark, f"vw_{name}") or ""
    if not shown.startswith(f"{root}/") or shown.startswith(f"{root}/{name}/"):
        versioned.point_view(spark, f"vw_{name}", path)
    return spark.read.parquet(path)


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and category: orders, units, revenue, profit, mean margin and distinct customers."""
    return published(reports.executive_summary(loaded_sales(spark, source_dir)), source_dir, "executive_summary")


EXECUTIVE_SUMMARY_BODY = f"""
SELECT {MONTH} AS month, category, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS units_sold,
       {r(xs('total_sale'))} AS revenue, {r(PROFIT_SUM)} AS profit, {r(MARGIN_MEAN)} AS avg_margin_pct,
       count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM s GROUP BY 1, 2"""

EXECUTIVE_SUMMARY_SQL = with_clean(EXECUTIVE_SUMMARY_BODY)


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals and distinct customers at every level of month, category and gender."""
    return reports.revenue_cube(loaded_sales(spark, source_dir))


REVENUE_CUBE_SQL = with_clean(f"""
SELECT {MONTH} AS month, category, gender, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS units,
       {r(xs('total_sale'))} AS revenue, {r(PROFIT_SUM)} AS profit, count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM s GROUP BY CUBE (1, 2, 3)
""")


def revenue_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which daily revenue kept its level."""
    return trends.revenue_change_points(loaded_sales(spark, source_dir))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, gender and age group: orders, value, dates, categories and days since last purchase."""
    return published(customers.customer_360(loaded_sales(spark, source_dir)), source_dir, "customer_360")


CUSTOMER_360_BODY = f"""
SELECT customer_id, gender, {AGE_GROUP} AS age_group, count(*)::BIGINT AS total_orders,
       {r(xs('total_sale'))} AS lifetime_value, {r(mean('total_sale'))} AS avg_order_value,
       max(sale_date) AS last_purchase_date, min(sale_date) AS first_purchase_date,
       count(DISTINCT category)::BIGINT AS categories_purchased,
       CAST(datediff('day', max(sale_date), (SELECT max(sale_date) FROM s)) AS INTEGER) AS days_since_last_purchase
FROM s GROUP BY 1, 2, 3"""

CUSTOMER_360_SQL = with_clean(CUSTOMER_360_BODY)
