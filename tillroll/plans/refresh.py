"""Jobs that bring every source into one clean sales table and explain what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import conform, feed
from tillroll.plans.exports import PARSED_LINES
from tillroll.plans.load import LATEST_FEED, LOADED_COLUMNS_SQL, load_and_merge, publish_views, read_snapshot
from tillroll.plans.reports import COLS11, loaded_sales
from tillroll.plans.sqltext import CLEAN_SALES, MONTH, r, xs
from tillroll.schema import SALES_COLUMNS
from tillroll.session import warehouse_for
from tillroll.sources import exports, read_export_lines, read_feed, read_sales, versioned


def conform_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows that fit the sales schema; the others go to a quarantine that names the column."""
    raw = read_sales(spark, source_dir)
    versioned.write_version(conform.misfit_rows(raw), f"{warehouse_for(spark, source_dir)}/schema_quarantine")
    return conform.fitting_rows(raw)


_FITS = r"""transactions_id IS NOT NULL
  AND (sale_time IS NULL OR regexp_full_match(sale_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
  AND (gender IS NULL OR length(rtrim(gender, ' ')) <= 10) AND (category IS NULL OR length(rtrim(category, ' ')) <= 35)
  AND (price_per_unit IS NULL OR isfinite(price_per_unit)) AND (cogs IS NULL OR isfinite(cogs))
  AND (total_sale IS NULL OR isfinite(total_sale))"""
_CUT = "* REPLACE (left(gender, 10) AS gender, left(category, 35) AS category)"

CONFORM_SALES_SQL = f"SELECT {_CUT} FROM retail_sales WHERE {_FITS}"


def consolidated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the sales table from the till batch, the store exports and the change feed.

    Whatever breaks the schema is quarantined with a reason first.  The table is
    stored as a new version, and the dashboard views move to it at the end.
    """
    target = warehouse_for(spark, source_dir) + "/consolidated"
    # Every line is parsed once: the quarantine and the sales both read the stored result.
    parsed = exports.parse_export_lines(read_export_lines(spark, source_dir))
    lines = spark.read.parquet(versioned.write_version(parsed, f"{target}/parsed_lines"))
    changes = read_feed(spark, source_dir)
    pool = read_sales(spark, source_dir).unionByName(exports.valid_rows(lines).select(*SALES_COLUMNS))
    versioned.write_versions(
        {
            f"{target}/line_quarantine": exports.rejected_lines(lines),
            f"{target}/schema_quarantine": conform.misfit_rows(pool),
            f"{target}/feed_quarantine": conform.misfit_rows(changes),
        }
    )
    _, snapshot, _ = load_and_merge(conform.fitting_rows(pool), conform.fitting_rows(changes), target)
    publish_views(spark, snapshot)
    return read_snapshot(spark, snapshot)


CONSOLIDATED_SALES_SQL = f"""WITH {PARSED_LINES},
pool AS (SELECT {COLS11} FROM retail_sales UNION ALL SELECT {COLS11} FROM q WHERE reason IS NULL),
fitting AS (SELECT {_CUT} FROM pool WHERE {_FITS}),
fitting_feed AS (SELECT {_CUT} FROM txn_feed WHERE {_FITS}),
{CLEAN_SALES.replace("FROM retail_sales", "FROM fitting")},{LATEST_FEED.replace("FROM txn_feed", "FROM fitting_feed")}
SELECT {LOADED_COLUMNS_SQL} FROM m
"""


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's reported orders and revenue changed on every day that feed records arrived."""
    return feed.revenue_restatements(loaded_sales(spark, source_dir), read_feed(spark, source_dir))


# The figures of every month at the end of every arrival day, worked out anew for each day.
REVENUE_RESTATEMENTS_SQL = f"""WITH {CLEAN_SALES},
f AS (SELECT DISTINCT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS arrived FROM txn_feed),
ends AS (SELECT DISTINCT arrived AS d FROM f),
latest AS (
  SELECT ends.d, f.* FROM ends JOIN f ON f.arrived <= ends.d
  QUALIFY row_number() OVER (PARTITION BY ends.d, transactions_id ORDER BY ingested_at DESC, feed_id DESC) = 1
),
parts AS (
  SELECT d, {MONTH} AS month, 1 AS n, total_sale FROM latest
  WHERE op <> 'D' AND sale_date IS NOT NULL AND sale_time IS NOT NULL AND customer_id IS NOT NULL AND gender IS NOT NULL
    AND age IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL AND price_per_unit IS NOT NULL AND cogs IS NOT NULL
  UNION ALL
  SELECT latest.d, strftime(s.sale_date, '%Y-%m'), -1, -s.total_sale FROM latest JOIN s USING (transactions_id)
),
changes AS (SELECT d, month, sum(n) AS n, coalesce({xs('total_sale')}, 0) AS total FROM parts GROUP BY 1, 2),
opening AS (SELECT {MONTH} AS month, count(*) AS n, coalesce({xs('total_sale')}, 0) AS total FROM s GROUP BY 1),
months AS (SELECT month FROM changes UNION SELECT month FROM opening),
figures AS (
  SELECT ends.d, month, coalesce(o.n, 0) + coalesce(c.n, 0) AS orders, coalesce(o.total, 0) + coalesce(c.total, 0) AS revenue
  FROM ends CROSS JOIN months LEFT JOIN opening o USING (month) LEFT JOIN changes c USING (d, month)
  UNION ALL
  SELECT NULL, month, coalesce(n, 0), coalesce(total, 0) FROM months LEFT JOIN opening USING (month)
),
steps AS (
  SELECT d AS restated_on, month, CAST(lag(orders) OVER w AS BIGINT) AS orders_before, CAST(orders AS BIGINT) AS orders_after,
         {r('lag(revenue) OVER w')} AS revenue_before, {r('revenue')} AS revenue_after
  FROM figures WINDOW w AS (PARTITION BY month ORDER BY d NULLS FIRST)
)
SELECT * FROM steps
WHERE restated_on IS NOT NULL AND (orders_before <> orders_after OR revenue_before <> revenue_after)
"""
