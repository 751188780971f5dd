"""Distributed NTILE and percentiles against the single-partition window and brute force."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import tiles


@pytest.mark.parametrize("parts", [1, 3, 8])
@pytest.mark.parametrize("k", [4, 5])
def test_ntile_equals_window_ntile(spark, parts, k):
    df = spark.range(0, 203).select(
        F.col("id"), (F.col("id") * 7919 % 13).alias("v")
    ).repartition(parts)
    got = tiles.ntile(df, [F.col("v").desc(), F.col("id").asc()], k, "t")
    want = df.withColumn("t", F.ntile(k).over(Window.orderBy(F.col("v").desc(), F.col("id").asc())))
    assert sorted(got.select("id", "t").collect()) == sorted(want.select("id", "t").collect())


@pytest.mark.parametrize("n", [1, 2, 3, 17])
def test_ntile_small_counts(spark, n):
    df = spark.range(0, n).select("id")
    got = tiles.ntile(df, [F.col("id").asc()], 5, "t")
    want = df.withColumn("t", F.ntile(5).over(Window.orderBy("id")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_percentiles_equal_interpolation(spark):
    values = [float((i * 37) % 101) for i in range(250)] + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double").repartition(5)
    ps = (0.25, 0.5, 0.75, 0.9, 0.95)
    got = tiles.exact_percentiles(df, "v", ps, ["a", "b", "c", "d", "e"]).first()
    expected = np.percentile([v for v in values if v is not None], [p * 100 for p in ps])
    assert list(got) == pytest.approx(list(expected))
