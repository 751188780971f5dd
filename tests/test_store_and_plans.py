"""Versioned tables, published views and the shape of the physical plans."""

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import rows_of
from tillroll.operators import customers, journeys, prepare, quality, reports, rfm
from tillroll.plans import star, suite
from tillroll.plans import reports as plan_reports
from tillroll.plans.reports import loaded_sales
from tillroll.schema import SALES_COLUMNS, SALES_SCHEMA
from tillroll.sources import read_sales, versioned


def test_versions_are_new_and_prior_ones_stay_readable(spark):
    table = tempfile.mkdtemp(prefix="table-") + "/t"
    first = versioned.write_version(spark.range(3), table)
    second = versioned.write_version(spark.range(5), table)
    assert [versioned.version_number(p) for p in versioned.version_paths(spark, table)] == [1, 2]
    assert versioned.version_paths(spark, table)[-1] == second
    assert spark.read.parquet(first).count() == 3 and versioned.read_latest(spark, table).count() == 5


def test_parallel_writers_each_get_a_complete_version(spark):
    table = tempfile.mkdtemp(prefix="table-") + "/t"
    with ThreadPoolExecutor(4) as pool:
        paths = list(pool.map(lambda n: versioned.write_version(spark.range(1000 + n), table), range(4)))
    assert [spark.read.parquet(p).count() for p in paths] == [1000, 1001, 1002, 1003]
    assert sorted(paths) == versioned.version_paths(spark, table)


def test_reports_publish_where_nothing_was_loaded(spark):
    source = tempfile.mkdtemp(prefix="source-")
    raw = read_sales(spark, data_dir("sf0.001"))
    for share in (0.5, 1.0):
        raw.sample(share, seed=1).write.mode("overwrite").parquet(f"{source}/retail_sales.parquet")
        found = plan_reports.executive_summary(spark, source)
        assert rows_of(spark.table("vw_executive_summary")) == rows_of(found)


def test_suite_publishes_the_dashboards_it_reports(spark):
    source = tempfile.mkdtemp(prefix="source-")
    read_sales(spark, data_dir("sf0.001")).write.parquet(f"{source}/retail_sales.parquet")
    paths = {r.report: r.path for r in suite.business_report_suite(spark, source).collect()}
    for name in ("executive_summary", "customer_360"):
        assert versioned.shown_path(spark, f"vw_{name}") == paths[name]


def test_overview_does_not_multiply_rows(spark):
    assert "Expand" not in _plan(reports.dataset_overview(read_sales(spark, data_dir("sf0.001"))))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark):
    sales = loaded_sales(spark, data_dir("sf0.001"))
    for df in (
        reports.category_performance(sales),
        reports.executive_summary(sales),
        customers.customer_360(sales),
        customers.category_affinity(sales),
        prepare.enrich(sales),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_cleaning_uses_hash_aggregation(spark):
    sales = read_sales(spark, data_dir("sf0.001"))
    plan = sales.select("category").filter("category = 'Beauty'")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Beauty)]" in plan
    assert "ReadSchema: struct<category:string>" in plan
    cleaned = _plan(prepare.clean_sales(sales))
    # Hash tables of whole rows would hold a task's input in memory again, beside the sort.
    assert "SortAggregate" in cleaned and "HashAggregate" not in cleaned
    assert cleaned.count("Sort [") == 1


def test_tiles_do_not_use_a_single_partition_window(spark):
    sales = loaded_sales(spark, data_dir("sf0.001"))
    plan = _plan(rfm.rfm_scores(sales))
    assert "ntile" not in plan.lower()


def test_cleaning_shuffles_each_row_once(spark):
    sales = read_sales(spark, data_dir("sf0.001"))
    for rows in (prepare.clean_sales(sales), quality.row_versions(sales)):
        assert _plan(rows).count("Exchange ") == 1


def test_versions_of_rows_are_counted_with_one_sort(spark):
    columns = "transactions_id long, category string, quantity int"
    # Made up: copies, conflicting versions, missing values and a missing id.
    rows = [(1, "a", 1), (1, "a", 1), (2, "a", 1), (2, "b", 1), (2, "b", 1), (3, None, 2), (3, None, 2), (4, "c", 3), (None, "a", 1), (None, "a", 1)]
    raw = spark.createDataFrame(rows, columns)
    raw = raw.select(*[F.col(c) if c in raw.columns else F.lit(None).cast(SALES_SCHEMA[c].dataType).alias(c) for c in SALES_COLUMNS])
    found = quality.row_versions(raw)
    assert "Aggregate" not in _plan(found) and _plan(found).count("Sort [") == 1
    counted = {(r.transactions_id, r.category, r.quantity, r["_copies"], r["_versions"]) for r in found.collect()}
    assert counted == {(1, "a", 1, 2, 1), (2, "a", 1, 1, 2), (2, "b", 1, 2, 2), (3, None, 2, 2, 1), (4, "c", 3, 1, 1), (None, "a", 1, 2, 1)}
    assert found.count() == len(counted)
    kept = prepare.single_version_rows(raw).select("transactions_id", "category", "quantity")
    assert rows_of(kept) == rows_of(spark.createDataFrame([(1, "a", 1), (3, None, 2), (4, "c", 3), (None, "a", 1)], columns))


def test_segments_by_cohort_read_the_sales_for_the_scores_only(spark):
    sales = loaded_sales(spark, data_dir("sf0.001"))
    assert "FileScan parquet" not in _plan(rfm.rfm_segment_by_cohort(sales))  # the stored scores hold the first purchase too


def test_purchase_sequences_shuffle_customers_once(spark):
    sales = spark.read.parquet(data_dir("sf0.001") + "/retail_sales.parquet")
    exchanges = [line for line in _plan(journeys.purchase_sequences(sales)).splitlines() if "Exchange hashpartitioning(" in line]
    assert exchanges and not any("sale_date" in line for line in exchanges)


def test_cube_counts_customers_without_repeating_them_for_each_level(spark):
    columns = "sale_date date, category string, gender string, customer_id bigint, quantity int, total_sale double, cogs double"
    rows = [(dt.date(2022, 1 + i % 3, 1), "ab"[i % 2], [None, "x", "y"][i % 5 % 3], [None, 1, 2, 3][i % 7 % 4], 1, 2.0, 1.0) for i in range(60)]
    sales = spark.createDataFrame(rows, columns)
    cube = reports.revenue_cube(sales)
    assert not [line for line in _plan(cube).splitlines() if "Expand" in line and "customer_id" in line]
    levels = ["month", "category", "gender"]
    plain = sales.withColumn("month", F.date_format("sale_date", "yyyy-MM")).cube(*levels)
    expected = plain.agg(F.count("*").alias("orders"), F.count_distinct("customer_id").alias("unique_customers"))
    assert rows_of(cube.select(*levels, "orders", "unique_customers")) == rows_of(expected)


def test_facts_and_customer_versions_share_stored_profile_days(spark):
    sales = loaded_sales(spark, data_dir("sf0.001"))
    days = spark.read.parquet(versioned.write_version(customers.profile_days(sales), tempfile.mkdtemp(prefix="days-")))
    assert rows_of(star.sales_facts(sales, days)) == rows_of(star.sales_facts(sales))
    assert rows_of(customers.customer_history(sales, days)) == rows_of(customers.customer_history(sales))
    assert _plan(customers.customer_history(sales, days)).count("Scan parquet") == 1
    assert "BroadcastHashJoin" not in _plan(star.sales_facts(sales, days))
