"""Exact sums and margins, whichever way their rows take."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tillroll.functions import money


def test_sums_are_exact_for_all_amounts(spark):
    amounts = [0.1, 0.2, -0.07, 1.005, 1 / 3, 9_999_999.99, 10_000_000.01, 123_456_789_012.34, 2.5e-7, 7.5e-7, -0.0]
    rows = [(x, y) for x in [*amounts, None, float("nan"), float("inf")] for y in (0.1, 1 / 7, 2e9, None)]
    found = spark.createDataFrame(rows, "a double, b double").agg(
        money.exact_sum("a"), money.exact_sum("a", "b"), money.mean("a"), money.exact_sum(F.lit(None).cast("double"))
    )
    exact = {x: Decimal(repr(x)).quantize(Decimal("0.000001"), ROUND_HALF_UP) for x in [*amounts, 0.1, 1 / 7, 2e9]}
    total = 4 * sum(exact[x] for x in amounts)
    less = sum(exact[x] - exact[y] for x, y in rows if x in exact and y is not None)
    assert tuple(found.first()) == (total, less, float(total) / (4 * len(amounts)), None)


def test_margins_round_like_decimals(spark):
    sales = spark.range(200_000).select((F.col("id") % 400 * 2.5).alias("total_sale"), (F.col("id") * 0.005).alias("cogs"))
    margin = (F.col("total_sale") - F.col("cogs")) / F.nullif("total_sale", F.lit(0.0)) * 100
    wanted = F.coalesce(money.rounded(margin), F.lit(0.0))
    assert sales.filter(~money.row_margin().eqNullSafe(wanted)).isEmpty()
