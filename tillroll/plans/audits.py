"""Audit and preparation jobs over the raw sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import labels, prepare, quality, reports
from tillroll.plans.sqltext import AGE_GROUP, COMPLETE, INCOMPLETE, margin, r, with_clean
from tillroll.sources import read_band_rules, read_sales

COLS11 = (
    "transactions_id, sale_date, sale_time, customer_id, gender, age, category, quantity, "
    "price_per_unit, cogs, total_sale"
)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids occurring more than once in the raw table, with their count."""
    return quality.duplicate_keys(read_sales(spark, source_dir))


DUPLICATE_KEYS_SQL = """
SELECT transactions_id, count(*)::BIGINT AS cnt FROM retail_sales
WHERE transactions_id IS NOT NULL GROUP BY transactions_id HAVING count(*) > 1
"""


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows missing any required field."""
    return quality.null_audit(read_sales(spark, source_dir))


NULL_AUDIT_SQL = f"SELECT {COLS11} FROM retail_sales WHERE {INCOMPLETE}"


def rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows breaking a business rule (negative total, non-positive quantity or price, bad age)."""
    return quality.rule_violations(read_sales(spark, source_dir))


RULE_VIOLATIONS_SQL = f"""
SELECT {COLS11} FROM retail_sales
WHERE coalesce(total_sale < 0, false) OR coalesce(quantity <= 0, false) OR coalesce(price_per_unit <= 0, false)
   OR coalesce(age < 0, false) OR coalesce(age > 120, false)
"""


def reconcile_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose total differs from quantity x unit price by more than 1."""
    return quality.reconcile_totals(read_sales(spark, source_dir))


RECONCILE_TOTALS_SQL = f"""
SELECT transactions_id, total_sale,
       {r('quantity * price_per_unit')} AS calculated_sale,
       {r('abs(total_sale - quantity * price_per_unit)')} AS discrepancy
FROM retail_sales
WHERE abs(total_sale - quantity * price_per_unit) > 1.0
"""


def drop_incomplete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows without the ones the null audit reports."""
    return prepare.drop_incomplete(read_sales(spark, source_dir))


DROP_INCOMPLETE_SQL = f"SELECT {COLS11} FROM retail_sales WHERE {COMPLETE}"


def enrich_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row with profit, margin, age group and padded weekday name appended."""
    return prepare.enrich(read_sales(spark, source_dir))


ENRICH_SQL_COLUMNS = f"""{COLS11},
       total_sale - cogs AS profit,
       {margin()} AS profit_margin,
       {AGE_GROUP} AS age_group,
       rpad(dayname(sale_date), 9, ' ') AS day_of_week"""

ENRICH_SALES_SQL = f"SELECT {ENRICH_SQL_COLUMNS} FROM retail_sales"


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count and percent of rows per column of the raw table."""
    return quality.null_profile(read_sales(spark, source_dir))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"{r(f'(count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / nullif(count(*), 0) * 100.0')} AS null_pct "
    "FROM retail_sales"
    for c in COLS11.split(", ")[1:]
)


def category_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct category and gender spellings with counts, a canonical flag and a trimmed lower form."""
    return quality.category_label_audit(read_sales(spark, source_dir))


CATEGORY_LABEL_AUDIT_SQL = """
SELECT 'category' AS field, category AS value, count(*)::BIGINT AS rows,
       category IN ('Clothing', 'Beauty', 'Electronics') AS canonical, lower(trim(category, ' ')) AS trimmed_lower
FROM retail_sales WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'gender', gender, count(*)::BIGINT, gender IN ('Male', 'Female'), lower(trim(gender, ' '))
FROM retail_sales WHERE gender IS NOT NULL GROUP BY gender
"""


def label_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category and gender spelling with the label proposed for it."""
    return labels.label_clusters(read_sales(spark, source_dir))


def key_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null, repeated and conflicting transaction ids, and whether a strict load may proceed."""
    return quality.key_integrity_check(read_sales(spark, source_dir))


KEY_INTEGRITY_CHECK_SQL = """
WITH per_key AS (
  SELECT transactions_id, count(*) AS n, count(DISTINCT (sale_date, sale_time, customer_id, gender, age, category,
         quantity, price_per_unit, cogs, total_sale)) AS versions
  FROM retail_sales GROUP BY transactions_id
)
SELECT coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (WHERE transactions_id IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE transactions_id IS NOT NULL AND n > 1)::BIGINT AS repeated_keys,
       count(*) FILTER (WHERE transactions_id IS NOT NULL AND versions > 1)::BIGINT AS conflicting_keys,
       (coalesce(sum(n) FILTER (WHERE transactions_id IS NULL), 0) = 0
        AND count(*) FILTER (WHERE transactions_id IS NOT NULL AND n > 1) = 0) AS ok
FROM per_key
"""


def data_quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row summarising every audit and the rows the load keeps."""
    return quality.data_quality_scorecard(read_sales(spark, source_dir))


DATA_QUALITY_SCORECARD_SQL = with_clean(f"""
SELECT (SELECT count(*) FROM retail_sales)::BIGINT AS raw_rows,
       (SELECT count(*) FROM versions)::BIGINT AS distinct_rows,
       (SELECT count(*) FROM (SELECT transactions_id FROM retail_sales WHERE transactions_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))::BIGINT AS repeated_ids,
       (SELECT count(*) FROM retail_sales WHERE {INCOMPLETE})::BIGINT AS incomplete_rows,
       (SELECT count(*) FROM retail_sales WHERE coalesce(total_sale < 0, false) OR coalesce(quantity <= 0, false)
           OR coalesce(price_per_unit <= 0, false) OR coalesce(age < 0, false) OR coalesce(age > 120, false))::BIGINT
           AS rule_breach_rows,
       (SELECT count(*) FROM retail_sales WHERE abs(total_sale - quantity * price_per_unit) > 1.0)::BIGINT
           AS mismatch_rows,
       (SELECT count(*) FROM s)::BIGINT AS loaded_rows
""")


def customer_attribute_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of the loaded table whose gender or age group differs between purchases."""
    return quality.customer_attribute_drift(prepare.clean_sales(read_sales(spark, source_dir)))


CUSTOMER_ATTRIBUTE_DRIFT_SQL = with_clean(f"""
SELECT customer_id, count(DISTINCT gender)::BIGINT AS gender_count,
       count(DISTINCT {AGE_GROUP})::BIGINT AS age_group_count,
       min(age) AS min_age, max(age) AS max_age, count(*)::BIGINT AS rows
FROM s GROUP BY customer_id
HAVING count(DISTINCT gender) > 1 OR count(DISTINCT {AGE_GROUP}) > 1
""")


def apply_band_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age group, shift and price tier of each loaded sale, from the stored band rules."""
    sales = prepare.clean_sales(read_sales(spark, source_dir))
    return reports.apply_band_rules(sales, read_band_rules(spark, source_dir))


def _rule_label(kind: str, value: str) -> str:
    return (
        f"(SELECT label FROM (SELECT DISTINCT label, lower_bound, upper_bound, rule_order FROM band_rules "
        f"WHERE kind = '{kind}') b WHERE (b.lower_bound IS NULL OR {value} >= b.lower_bound) "
        f"AND (b.upper_bound IS NULL OR {value} < b.upper_bound) ORDER BY rule_order, label LIMIT 1)"
    )


APPLY_BAND_RULES_SQL = with_clean(f"""
SELECT transactions_id,
       {_rule_label('age_group', 's.age')} AS age_group,
       {_rule_label('shift', 'TRY_CAST(substr(s.sale_time, 1, 2) AS INTEGER)')} AS shift,
       {_rule_label('price_tier', 's.price_per_unit')} AS price_tier
FROM s
""")
