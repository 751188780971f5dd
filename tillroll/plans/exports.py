"""Jobs over the raw CSV lines of store export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import ledger, quality
from tillroll.plans.load import LOADED_COLUMNS_SQL, read_snapshot, split_load
from tillroll.plans.sqltext import COMPLETE, r
from tillroll.schema import SALES_COLUMNS
from tillroll.session import warehouse_for
from tillroll.sources import exports, read_export_lines, versioned


def ingest_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the valid export data lines, stored as a table; rejects go to quarantine."""
    target = warehouse_for(spark, source_dir) + "/exports"
    parsed = exports.parse_export_lines(read_export_lines(spark, source_dir))
    versioned.write_version(exports.rejected_lines(parsed), f"{target}/line_rejects")
    rows = versioned.write_version(exports.valid_rows(parsed), f"{target}/lines")
    return spark.read.parquet(rows)


def export_line_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export data lines failing validation, with one reason each."""
    rejects = exports.rejected_lines(exports.parse_export_lines(read_export_lines(spark, source_dir)))
    return spark.read.parquet(versioned.write_version(rejects, f"{warehouse_for(spark, source_dir)}/line_quarantine"))


def export_resend_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export files whose content repeats another file line for line."""
    return exports.resend_audit(read_export_lines(spark, source_dir))


def load_sales_from_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole job from export lines to the enriched snapshot, with both quarantines stored."""
    target = warehouse_for(spark, source_dir) + "/exports_load"
    parsed = exports.parse_export_lines(read_export_lines(spark, source_dir))
    versioned.write_version(exports.rejected_lines(parsed), f"{target}/line_rejects")
    snapshot = split_load(exports.valid_rows(parsed).select(*SALES_COLUMNS), target)
    return read_snapshot(spark, snapshot)


PARSED_LINES = r"""
x AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM export_lines
),
y AS (
  SELECT *, string_split(t, ',') AS f FROM x
  WHERE trim(t, ' ') <> ''
    AND t <> 'transactions_id,sale_date,sale_time,customer_id,gender,age,category,quantity,price_per_unit,cogs,total_sale'
),
z AS (
  SELECT file_name, line_no, line, len(f) AS n,
         nullif(trim(f[1], ' '), '') AS a1, nullif(trim(f[2], ' '), '') AS a2, nullif(trim(f[3], ' '), '') AS a3,
         nullif(trim(f[4], ' '), '') AS a4, nullif(trim(f[5], ' '), '') AS a5, nullif(trim(f[6], ' '), '') AS a6,
         nullif(trim(f[7], ' '), '') AS a7, nullif(trim(f[8], ' '), '') AS a8, nullif(trim(f[9], ' '), '') AS a9,
         nullif(trim(f[10], ' '), '') AS a10, nullif(trim(f[11], ' '), '') AS a11
  FROM y
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(a1, '-?[0-9]+') THEN TRY_CAST(a1 AS BIGINT) END AS transactions_id,
    CASE WHEN regexp_full_match(a2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(a2 AS DATE) END AS sale_date,
    CASE WHEN regexp_full_match(a3, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN a3 END AS sale_time,
    CASE WHEN regexp_full_match(a4, '-?[0-9]+') THEN TRY_CAST(a4 AS BIGINT) END AS customer_id,
    CASE WHEN length(a5) <= 10 THEN a5 END AS gender,
    CASE WHEN regexp_full_match(a6, '-?[0-9]+') THEN TRY_CAST(a6 AS INTEGER) END AS age,
    CASE WHEN length(a7) <= 35 THEN a7 END AS category,
    CASE WHEN regexp_full_match(a8, '-?[0-9]+') THEN TRY_CAST(a8 AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(a9, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(a9 AS DOUBLE) END AS price_per_unit,
    CASE WHEN regexp_full_match(a10, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(a10 AS DOUBLE) END AS cogs,
    CASE WHEN regexp_full_match(a11, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(a11 AS DOUBLE) END AS total_sale
  FROM z
),
q AS (
  SELECT *, CASE WHEN n <> 11 THEN 'field_count' WHEN a1 IS NULL THEN 'missing_id'
    WHEN (a1 IS NOT NULL AND transactions_id IS NULL) OR (a2 IS NOT NULL AND sale_date IS NULL)
      OR (a3 IS NOT NULL AND sale_time IS NULL) OR (a4 IS NOT NULL AND customer_id IS NULL)
      OR (a5 IS NOT NULL AND gender IS NULL) OR (a6 IS NOT NULL AND age IS NULL)
      OR (a7 IS NOT NULL AND category IS NULL) OR (a8 IS NOT NULL AND quantity IS NULL)
      OR (a9 IS NOT NULL AND price_per_unit IS NULL) OR (a10 IS NOT NULL AND cogs IS NULL)
      OR (a11 IS NOT NULL AND total_sale IS NULL) THEN 'bad_value' END AS reason
  FROM p
)"""

INGEST_EXPORT_LINES_SQL = f"""WITH {PARSED_LINES}
SELECT file_name, line_no, transactions_id, sale_date, sale_time, customer_id, gender, age, category, quantity,
       price_per_unit, cogs, total_sale
FROM q WHERE reason IS NULL
"""

EXPORT_LINE_REJECTS_SQL = f"WITH {PARSED_LINES}\nSELECT file_name, line_no, line, reason FROM q WHERE reason IS NOT NULL"

EXPORT_RESEND_AUDIT_SQL = r"""
WITH c AS (
  SELECT file_name, count(*)::BIGINT AS lines,
         count(*) FILTER (WHERE trim(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ' ') <> ''
             AND CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END <>
             'transactions_id,sale_date,sale_time,customer_id,gender,age,category,quantity,price_per_unit,cogs,total_sale')::BIGINT
           AS data_lines,
         string_agg(line_no::VARCHAR || ':' || line, chr(10) ORDER BY line_no) AS content
  FROM export_lines GROUP BY file_name
)
SELECT a.file_name, a.lines, a.data_lines,
       (SELECT min(b.file_name) FROM c b WHERE b.file_name <> a.file_name AND b.content = a.content) AS duplicate_of
FROM c a
"""

LOAD_SALES_FROM_EXPORTS_SQL = f"""WITH {PARSED_LINES},
versions AS (SELECT DISTINCT transactions_id, sale_date, sale_time, customer_id, gender, age, category, quantity,
             price_per_unit, cogs, total_sale FROM q WHERE reason IS NULL),
single AS (SELECT transactions_id FROM versions GROUP BY transactions_id HAVING count(*) = 1),
s AS (SELECT v.* FROM versions v JOIN single USING (transactions_id)
      WHERE sale_date IS NOT NULL AND sale_time IS NOT NULL AND customer_id IS NOT NULL AND gender IS NOT NULL
        AND age IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL AND price_per_unit IS NOT NULL
        AND cogs IS NOT NULL)
SELECT {LOADED_COLUMNS_SQL} FROM s
"""


def store_day_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close each store's day from its export files: what arrived, what was rejected and what was sold."""
    target = warehouse_for(spark, source_dir) + "/ledger"
    stored = versioned.write_version(exports.parse_export_lines(read_export_lines(spark, source_dir)), f"{target}/parsed_lines")
    parsed = spark.read.parquet(stored)
    versioned.write_version(exports.rejected_lines(parsed), f"{target}/line_rejects")
    rejects = quality.load_rejects(exports.valid_rows(parsed).select(*SALES_COLUMNS))
    versioned.write_version(rejects, f"{target}/quarantine")
    return spark.read.parquet(versioned.write_version(ledger.store_day_ledger(parsed), f"{target}/days"))


STORE_DAY_LEDGER_SQL = f"""WITH {PARSED_LINES},
names AS (
  SELECT DISTINCT file_name, regexp_extract(file_name, '^exports/([^/]+)/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})_[^/]*[.]csv$', 1) AS st,
         TRY_CAST(regexp_extract(file_name, '^exports/([^/]+)/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})_[^/]*[.]csv$', 2) AS DATE) AS d
  FROM export_lines
),
f AS (SELECT file_name, CASE WHEN d IS NOT NULL THEN st END AS store, d AS file_date FROM names),
lines AS (SELECT file_name, count(*) AS data_lines, count(reason) AS rejected FROM q GROUP BY 1),
versions AS (SELECT {", ".join(SALES_COLUMNS)}, min(file_name) AS file_name FROM q WHERE reason IS NULL GROUP BY ALL),
sold AS (
  SELECT *, TRY_CAST(total_sale AS DECIMAL(24,6)) AS t, TRY_CAST(cogs AS DECIMAL(24,6)) AS c FROM versions
  WHERE {COMPLETE} AND transactions_id IN (SELECT transactions_id FROM versions GROUP BY 1 HAVING count(*) = 1)
),
sums AS (SELECT file_name, count(*) AS orders, sum(t) AS revenue, sum(t - c) AS profit FROM sold GROUP BY 1)
SELECT store, file_date, count(*)::BIGINT AS files, coalesce(sum(data_lines), 0)::BIGINT AS data_lines,
       coalesce(sum(rejected), 0)::BIGINT AS rejected_lines, coalesce(sum(orders), 0)::BIGINT AS orders,
       {r("sum(revenue)")} AS revenue, {r("sum(profit)")} AS profit
FROM f LEFT JOIN lines USING (file_name) LEFT JOIN sums USING (file_name) GROUP BY 1, 2
"""
