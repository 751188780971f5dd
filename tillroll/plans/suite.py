"""The whole reporting run: load the raw table, then write every report to its own table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.operators import customers, reports, rfm, trends
from tillroll.plans.load import point_views, read_snapshot, run_load
from tillroll.session import warehouse_for
from tillroll.plans.reports import REPORT_CATEGORIES, REPORT_DAY, REPORT_MONTH
from tillroll.schema import SALES_COLUMNS
from tillroll.sources import read_sales, versioned

# Reports computed from the loaded snapshot, by the name of the table each is written to.
REPORTS = {
    "dataset_overview": reports.dataset_overview,
    "sale_percentiles": reports.sale_percentiles,
    "day_sales_share": lambda s: reports.day_sales_share(s, REPORT_DAY),
    "monthly_unit_rank": lambda s: reports.monthly_unit_rank(s, REPORT_CATEGORIES, REPORT_MONTH, 4),
    "category_performance": reports.category_performance,
    "demographic_spend": reports.demographic_spend,
    "high_value_sales": reports.high_value_sales,
    "gender_category_mix": reports.gender_category_mix,
    "monthly_growth": trends.monthly_growth,
    "top_customers": customers.top_customers,
    "buyer_segments": customers.buyer_segments,
    "shift_performance": reports.shift_performance,
    "rfm_segments": rfm.rfm_segments,
    "cohort_retention": customers.cohort_retention,
    "category_affinity": customers.category_affinity,
    "weekday_revenue": reports.weekday_revenue,
    "cumulative_revenue": trends.cumulative_revenue,
    "daily_anomalies": trends.daily_anomalies,
    "price_tier_performance": reports.price_tier_performance,
    "executive_summary": reports.executive_summary,
    "customer_360": customers.customer_360,
}

SUITE_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def write_reports(spark: SparkSession, snapshot: str, target: str, concurrency: int = 4) -> list[tuple[str, str, int]]:
    """Write each report over ``snapshot`` as a new version under ``target``; return names, paths and numbers of rows.

    Most reports reduce the snapshot to a few rows and leave executors idle
    in their final stages, so up to ``concurrency`` of them are submitted at
    once from separate threads.  Each writes its own table, and the listing
    keeps the order of ``REPORTS``.
    """
    sales = read_snapshot(spark, snapshot).select(*SALES_COLUMNS)

    def write(item):
        name, build = item
        path = versioned.write_version(build(sales), f"{target}/{name}")
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        return list(pool.map(write, REPORTS.items()))


def run_report_suite(spark: SparkSession, snapshot: str, target: str, concurrency: int = 4) -> DataFrame:
    """``write_reports``, with what was written as a table."""
    return spark.createDataFrame(write_reports(spark, snapshot, target, concurrency), SUITE_SCHEMA)


def business_report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw table (audits and quarantine included), then run and store every report.

    Both dashboards are among the reports, and their stored tables are the ones published.
    """
    target = warehouse_for(spark, source_dir) + "/suite"
    loaded = run_load(read_sales(spark, source_dir), target)
    written = write_reports(spark, loaded.snapshot, target + "/reports")
    shown = versioned.shown_path(spark, "vw_executive_summary") or ""
    if not shown.startswith(warehouse_for(spark, source_dir) + "/"):  # else they follow a load or merge of this source
        paths = {name: path for name, path, _ in written}
        point_views(spark, paths["executive_summary"], paths["customer_360"])
    audits = [(f"audit:{name}", path, spark.read.parquet(path).count()) for name, path in loaded.audits.items()]
    return spark.createDataFrame([*audits, *written], SUITE_SCHEMA)
