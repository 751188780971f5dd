"""Approximate RFM scores, k-means segments and the revenue forecast."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import models, rfm
from tillroll.plans.reports import loaded_sales


@pytest.fixture(scope="module")
def sales(spark):
    return loaded_sales(spark, data_dir("sf0.01"))


def test_approx_rfm_within_one_and_monotone(sales):
    approx = {r.customer_id: r for r in models.approx_rfm_scores(sales).collect()}
    exact = {r.customer_id: r for r in rfm.rfm_scores(sales).collect()}
    assert approx.keys() == exact.keys()
    for cid, e in exact.items():
        a = approx[cid]
        for s in ("r_score", "f_score", "m_score"):
            assert abs(getattr(a, s) - getattr(e, s)) <= 1, (cid, s)
    rows = list(approx.values())
    by_recency = sorted(rows, key=lambda r: r.recency_days)
    for lo, hi in zip(by_recency, by_recency[1:]):
        if lo.recency_days < hi.recency_days:
            assert lo.r_score <= hi.r_score
    by_frequency = sorted(rows, key=lambda r: -r.frequency)
    for hi, lo in zip(by_frequency, by_frequency[1:]):
        if hi.frequency > lo.frequency:
            assert hi.f_score <= lo.f_score


def test_kmeans_is_a_fixed_point(sales):
    clustered = models.rfm_kmeans(sales, k=4).collect()
    cols = ("recency_z", "frequency_z", "monetary_z")
    members = {}
    for r in clustered:
        members.setdefault(r.cluster, []).append([getattr(r, c) for c in cols])
    assert sorted(members) == [0, 1, 2, 3]
    centroids = {k: [sum(v[j] for v in vs) / len(vs) for j in range(3)] for k, vs in members.items()}
    assert [centroids[k][2] for k in range(4)] == sorted(centroids[k][2] for k in range(4))
    for r in clustered:
        point = [getattr(r, c) for c in cols]
        dist = {k: math.dist(point, c) for k, c in centroids.items()}
        best = min(dist.values())
        assert dist[r.cluster] <= best + 1e-9


def test_forecast_beats_the_mean_on_a_held_out_month(sales):
    train = sales.filter(F.col("sale_date") < "2023-12-01")
    held = models.daily_revenue(sales.filter(F.col("sale_date") >= "2023-12-01"))
    forecast = models.forecast_daily_revenue(train)
    assert forecast.count() == 31
    joined = forecast.join(held, "sale_date").collect()
    mean = models.daily_revenue(train).agg(F.avg("revenue")).first()[0]
    model_error = sum(abs(r.forecast_revenue - r.revenue) for r in joined)
    naive_error = sum(abs(mean - r.revenue) for r in joined)
    assert len(joined) == 31 and model_error < naive_error


def test_forecast_reads_the_sales_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(total):
        read.add(1)
        return total

    days = [(dt.date(2023, 1, 1) + dt.timedelta(i), float(i % 7)) for i in range(59)]
    sales = spark.createDataFrame(days, "sale_date date, total_sale double")
    found = models.forecast_daily_revenue(sales.withColumn("total_sale", F.udf(seen, "double")("total_sale")))
    assert found.count() == 31 and read.value == len(days)
