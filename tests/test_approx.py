"""Approximate reports stay inside their stated error bounds."""

import bisect

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import customers, reports
from tillroll.plans.reports import loaded_sales


@pytest.fixture(scope="module")
def sales(spark):
    return loaded_sales(spark, data_dir("sf0.01"))


def test_approx_percentiles_have_bounded_rank_error(sales):
    values = sorted(r.total_sale for r in sales.select("total_sale").collect() if r.total_sale is not None)
    n = len(values)
    row = reports.approx_sale_percentiles(sales).first()
    for p, v in zip(reports.PERCENTILES, row):
        rank = bisect.bisect_right(values, v)
        assert abs(rank - p * n) <= 0.01 * n


def test_approx_distinct_customers_within_five_percent(sales):
    exact = {
        (r.month, r.category): r.c
        for r in sales.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"), "category")
        .agg(F.count_distinct("customer_id").alias("c"))
        .collect()
    }
    approx = {(r.month, r.category): r.approx_customers for r in customers.approx_unique_customers_by_month(sales).collect()}
    assert approx.keys() == exact.keys()
    for key, value in exact.items():
        assert abs(approx[key] - value) <= 0.05 * value


def test_heavy_hitters(sales):
    n = sales.count()
    counts = {r.customer_id: r["count"] for r in sales.groupBy("customer_id").count().collect()}
    found = {r.customer_id: r.est_rows for r in customers.approx_top_customers(sales).collect()}
    assert 999999 in found
    for cid, c in counts.items():
        if c > 0.01 * n:
            assert cid in found
        if c <= 0.005 * n:
            assert cid not in found
    for cid, est in found.items():
        assert abs(est - counts[cid]) <= 0.005 * n


def test_approx_affinity_bounds(sales):
    exact = {(r.category_a, r.category_b): r.customers_bought_both for r in customers.category_affinity(sales, more_than=0).collect()}
    approx = {(r.category_a, r.category_b): r.approx_customers for r in customers.approx_category_affinity(sales).collect()}
    for pair, count in exact.items():
        if count > 6:
            assert pair in approx and abs(approx[pair] - count) <= 0.05 * count
        if count <= 4:
            assert pair not in approx
