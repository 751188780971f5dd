"""Learned and approximate customer models: sketch-based RFM, k-means segments, revenue forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import calendar, money
from tillroll.operators.rfm import rfm_values
from tillroll.session import ensure_checkpoint_dir

CUTS = (0.2, 0.4, 0.6, 0.8)


def _approx_score(df: DataFrame, key: Column, name: str, accuracy: int) -> DataFrame:
    """Quintile score from approximate cut points of (key, customer_id), in ascending order.

    Cut values come from a quantile sketch.  Where a cut falls inside a block
    of equal keys, the exact block size and the count below it place the cut
    inside the block, and a second sketch over that block's customer ids
    finds the id there, so a large block of ties is split the way NTILE
    splits it.  Only a dozen numbers reach the driver; the score is 1 plus
    the cuts a row is at or past, hence monotone in (key, customer_id).
    """
    keyed = df.withColumn("_k", key)
    first = keyed.agg(F.percentile_approx("_k", list(CUTS), accuracy).alias("c"), F.count(F.lit(1)).alias("n")).first()
    n = first["n"]
    if not n:
        return keyed.withColumn(name, F.lit(None).cast(T.IntegerType())).drop("_k")
    cuts = [float(v) for v in first["c"]]
    counts = keyed.agg(
        *[F.count(F.when(F.col("_k") < F.lit(v), 1)).alias(f"b{i}") for i, v in enumerate(cuts)],
        *[F.count(F.when(F.col("_k") == F.lit(v), 1)).alias(f"e{i}") for i, v in enumerate(cuts)],
    ).first()
    fractions = [
        min(max((p * n - counts[f"b{i}"]) / max(counts[f"e{i}"], 1), 0.0), 1.0) for i, p in enumerate(CUTS)
    ]
    ids_row = keyed.agg(
        *[
            F.percentile_approx(F.when(F.col("_k") == F.lit(v), F.col("customer_id")), f, accuracy).alias(f"i{i}")
            for i, (v, f) in enumerate(zip(cuts, fractions))
        ]
    ).first()
    passed = F.lit(0)
    for i, v in enumerate(cuts):
        boundary_id = ids_row[f"i{i}"]
        at_or_past = (F.col("_k") > F.lit(v)) | (
            (F.col("_k") == F.lit(v)) & (F.col("customer_id") >= F.lit(boundary_id if boundary_id is not None else 0))
        )
        passed = passed + F.coalesce(at_or_past, F.lit(False)).cast("int")
    return keyed.withColumn(name, (passed + 1).cast(T.IntegerType())).drop("_k")


def approx_rfm_scores(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """RFM quintile scores in the published directions (best customers 1) from approximate cut points."""
    ensure_checkpoint_dir(sales.sparkSession)
    # Several small passes read the per-customer table; materialise it once.
    values = rfm_values(sales).withColumn("monetary", money.as_double("_monetary")).checkpoint(eager=True)
    low = F.lit(float("-inf"))
    scored = _approx_score(values, F.col("recency_days").cast("double"), "r_score", accuracy)
    scored = _approx_score(scored, -F.col("frequency").cast("double"), "f_score", accuracy)
    scored = _approx_score(scored, F.coalesce(-F.col("monetary"), low), "m_score", accuracy)
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def rfm_standardized(sales: DataFrame) -> DataFrame:
    """Per customer recency, frequency and spend, each standardised with the population deviation."""
    ensure_checkpoint_dir(sales.sparkSession)
    values = rfm_values(sales).select(
        "customer_id",
        F.col("recency_days").cast("double").alias("r"),
        F.col("frequency").cast("double").alias("f"),
        money.as_double("_monetary").alias("m"),
    ).checkpoint(eager=True)
    stats = values.select(
        *[F.avg(c).alias(f"{c}_mean") for c in "rfm"], *[F.stddev_pop(c).alias(f"{c}_sd") for c in "rfm"]
    ).first()
    out = [F.col("customer_id")]
    for c, name in zip("rfm", ("recency_z", "frequency_z", "monetary_z")):
        sd = stats[f"{c}_sd"]
        if sd is None or sd == 0:
            out.append(F.lit(0.0).alias(name))
        else:
            # A customer whose totals are all missing has no spend; it is placed at the mean.
            out.append(F.coalesce((F.col(c) - F.lit(stats[f"{c}_mean"])) / F.lit(sd), F.lit(0.0)).alias(name))
    return values.select(*out).checkpoint(eager=True)


Z = ("recency_z", "frequency_z", "monetary_z")


def _nearest(centers: list[tuple[float, float, float]]) -> Column:
    """Index of the nearest center by Euclidean distance; ties go to the lower index."""
    dists = [sum((F.col(z) - F.lit(c[j])) * (F.col(z) - F.lit(c[j])) for j, z in enumerate(Z)) for c in centers]
    best, best_d = F.lit(0), dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best


def _means(assigned: DataFrame, k: int) -> dict[int, tuple[float, float, float]]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in Z]).collect()
    return {r["cluster"]: tuple(r[z] for z in Z) for r in rows if r["cluster"] < k}


def _distance_to_own_center(centers: list[tuple[float, float, float]]) -> Column:
    own = F.lit(0.0)
    for i, c in enumerate(centers):
        d = sum((F.col(z) - F.lit(c[j])) * (F.col(z) - F.lit(c[j])) for j, z in enumerate(Z))
        own = F.when(F.col("cluster") == i, d).otherwise(own)
    return own


def rfm_kmeans(sales: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Customers clustered on standardised RFM values, refined to an exact k-means fixed point.

    MLlib's k-means|| gives the starting centers; Lloyd rounds then run as
    Spark aggregations (k centers reach the driver per round) until every
    customer is in the cluster of its nearest centroid and each centroid is
    its members' mean.  An emptied cluster is re-seeded with the customer
    farthest from its centroid.  Clusters are numbered by centroid
    ``monetary_z`` ascending.
    """
    z = rfm_standardized(sales)
    vectors = VectorAssembler(inputCols=list(Z), outputCol="_v").transform(z)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50, tol=0.0).fit(vectors)
    centers = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(centers[-1])
    while True:
        assigned = z.withColumn("cluster", _nearest(centers))
        means = _means(assigned, k)
        if len(means) < k:
            for missing in [i for i in range(k) if i not in means]:
                far = (
                    assigned.withColumn("_d", _distance_to_own_center(centers))
                    .orderBy(F.col("_d").desc(), "customer_id")
                    .select(*Z)
                    .first()
                )
                means[missing] = tuple(far[c] for c in Z) if far else centers[missing]
        new_centers = [means[i] for i in range(k)]
        changed = z.filter(_nearest(centers) != _nearest(new_centers)).limit(1).count()
        centers = new_centers
        if changed == 0:
            break
    order = sorted(range(k), key=lambda i: (centers[i][2], i))
    renumber = {old: new for new, old in enumerate(order)}
    label = F.lit(None).cast(T.IntegerType())
    nearest = _nearest(centers)
    for old, new in renumber.items():
        label = F.when(nearest == old, F.lit(new)).otherwise(label)
    return z.withColumn("cluster", label.cast(T.IntegerType()))


def daily_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sale_date").agg(money.as_double(money.exact_sum("total_sale")).alias("revenue"))


def _calendar_features(df: DataFrame, start: dt.date) -> DataFrame:
    cols = [F.datediff("sale_date", F.lit(start)).cast("double").alias("t")]
    cols += [(calendar.weekday_number() == d).cast("double").alias(f"wd{d}") for d in range(1, 7)]
    cols += [(F.month("sale_date") == m).cast("double").alias(f"mo{m}") for m in range(2, 13)]
    return df.select("*", *cols)


FEATURES = ["t"] + [f"wd{d}" for d in range(1, 7)] + [f"mo{m}" for m in range(2, 13)]


def forecast_daily_revenue(sales: DataFrame, horizon_days: int | None = None) -> DataFrame:
    """Daily revenue forecast for the calendar month after the last sale date.

    A linear model of revenue on trend, weekday and month of year is fitted
    to the daily history with Spark ML; the horizon rows are generated by
    Spark from the last date, so nothing is fixed in advance.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    # One row per day, read by every step below; the sales are read once.
    history = daily_revenue(sales).checkpoint()
    bounds = history.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).first()
    if bounds["first"] is None:
        return sales.sparkSession.createDataFrame([], "sale_date date, day_of_week string, forecast_revenue double")
    start, last = bounds["first"], bounds["last"]
    train = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_calendar_features(history, start))
    model = LinearRegression(featuresCol="features", labelCol="revenue", solver="normal").fit(train)
    end = (
        F.date_sub(F.add_months(F.trunc(F.date_add(F.lit(last), 1), "month"), 1), 1)
        if horizon_days is None
        else F.date_add(F.lit(last), horizon_days)
    )
    days = history.agg(F.max("sale_date").alias("_last")).select(
        F.explode(F.sequence(F.date_add("_last", 1), end)).alias("sale_date")
    )
    future = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_calendar_features(days, start))
    return model.transform(future).select(
        "sale_date",
        calendar.weekday_name().alias("day_of_week"),
        money.rounded(F.greatest(F.col("prediction"), F.lit(0.0))).alias("forecast_revenue"),
    )
