"""What customers do from one purchase to the next: visits, waits and moves between categories.

Rows are worked on per customer and day, or a part of it, first, and only what
is left is put in order per customer.  So an account with a large share of all
sales is spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import calendar, money
from tillroll.schema import SALE_TIME_PATTERN

MOVE_SCHEMA = T.StructType(
    [
        T.StructField("from_category", T.StringType()),
        T.StructField("to_category", T.StringType()),
        T.StructField("moves", T.LongType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("long_run_share", T.DoubleType()),
    ]
)


def shopping_sprees(sales: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each customer's visits: sales with at most ``pause_minutes`` between one and the next, across midnight too.

    Rows without a valid time of day take no part.  A customer's sales within
    one slot as long as the pause always belong together, so they are summed up
    by slot and category first.  Only these sums are put in order, and their
    number is bounded by the calendar.
    """
    pause = pause_minutes * 60
    timed = sales.filter(F.col("sale_time").rlike(SALE_TIME_PATTERN)).select(
        "customer_id", "category", "total_sale", calendar.epoch_seconds_utc("sale_date", "sale_time").alias("moment")
    )
    slots = timed.groupBy("customer_id", F.floor(F.col("moment") / max(pause, 1)).alias("slot"), "category").agg(
        F.min("moment").alias("first"),
        F.max("moment").alias("last"),
        F.count(F.lit(1)).alias("purchases"),
        money.exact_sum("total_sale").alias("revenue"),
    )
    in_order = Window.partitionBy("customer_id").orderBy("first", "last")
    # Categories of one slot overlap, so the sale before may be in any row before.
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") - before > pause, F.lit(False))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = slots.withColumn("apart", apart).withColumn("visit", F.count_if("apart").over(so_far))
    return numbered.groupBy("customer_id", "visit").agg(
        F.timestamp_seconds(F.min("first")).alias("started_at"),
        F.timestamp_seconds(F.max("last")).alias("ended_at"),
        F.sum("purchases").alias("purchases"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        money.rounded(F.sum("revenue")).alias("revenue"),
    ).drop("visit")


def customer_survival(sales: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of the days until a customer's next day with a purchase.

    The wait after a customer's last day is still open at the latest sale.  All
    waits are counted by their length first, so the curve is worked out on one
    row per number of days.
    """
    days = sales.select("customer_id", "sale_date").distinct()
    following = F.lead("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    waits = days.select("sale_date", following.alias("following")).groupBy("sale_date", "following").agg(F.count("*").alias("n"))
    latest = F.max("sale_date").over(Window.partitionBy())
    length = F.date_diff(F.coalesce("following", latest), "sale_date")
    lengths = waits.withColumn("days", length).groupBy("days")
    lengths = lengths.agg(
        F.sum("n").alias("waits"), F.coalesce(F.sum(F.when(F.col("following").isNotNull(), F.col("n"))), F.lit(0)).alias("returned")
    )
    longer = Window.orderBy(F.desc("days"))
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = lengths.withColumn("at_risk", F.sum("waits").over(longer)).filter("returned > 0")
    return risk.select(
        "days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("still_away")
    )


def category_moves(sales: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """How often a customer's next purchase after ``from_category`` is of ``to_category``, among ``categories``."""
    name = F.initcap(F.trim("category"))
    sales = sales.select("customer_id", "sale_date", "sale_time", "transactions_id", name.alias("category"))
    sales = sales.filter(F.col("category").isin(list(categories)))
    order = F.struct("sale_time", "transactions_id")
    in_day = F.lead("category").over(Window.partitionBy("customer_id", "sale_date").orderBy(order))
    within = sales.select(F.col("category").alias("from_category"), in_day.alias("to_category"))
    days = sales.groupBy("customer_id", "sale_date").agg(
        F.min_by("category", order).alias("opens"), F.max_by("category", order).alias("from_category")
    )
    next_day = F.lead("opens").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    between = days.select("from_category", next_day.alias("to_category"))
    moves = within.unionByName(between).filter(F.col("to_category").isNotNull())
    return moves.groupBy("from_category", "to_category").agg(F.count("*").alias("moves"))


def long_run_shares(moves: Mapping[tuple[str, str], int]) -> dict[str, float] | None:
    """The one set of shares that ``moves`` leave as they are; ``None`` if there is none or more than one."""
    names = sorted({name for pair in moves for name in pair})
    reached = {name: {name} for name in names}
    for _ in names:
        for a, b in moves:
            reached[a] = reached[a] | reached[b]
    # Purchases settle in groups of categories that they never leave.
    groups = {frozenset(to) for name, to in reached.items() if all(name in reached[other] for other in to)}
    groups = [sorted(group) for group in groups if any(a in group for a, _ in moves)]
    if len(groups) != 1:
        return None
    (group,) = groups
    counts = np.array([[moves.get((a, b), 0) for b in group] for a in group], float)
    step = counts / counts.sum(1, keepdims=True)
    equations = np.vstack([step.T - np.eye(len(group)), np.ones(len(group))])
    shares = np.linalg.lstsq(equations, np.array([0.0] * len(group) + [1.0]), rcond=None)[0]
    return dict.fromkeys(names, 0.0) | dict(zip(group, shares.tolist(), strict=True))


def category_migration(sales: DataFrame, categories: tuple[str, ...] = ("Beauty", "Clothing", "Electronics")) -> DataFrame:
    """Moves between ``categories`` from one purchase to the next, their probability and where purchases settle.

    The table has a row for each pair of the given categories, so it is finished
    on the driver.
    """
    moves = {(a, b): n for a, b, n in category_moves(sales, categories).collect()}
    leaving = {name: sum(n for (a, _), n in moves.items() if a == name) for name, _ in moves}
    shares = long_run_shares(moves) or {}
    rows = [(a, b, n, n / leaving[a], shares.get(b)) for (a, b), n in sorted(moves.items())]
    return sales.sparkSession.createDataFrame(rows, MOVE_SCHEMA)


def purchase_sequences(
    sales: DataFrame,
    categories: tuple[str, ...] = ("Beauty", "Clothing", "Electronics"),
    shortest: int = 3,
    longest: int = 4,
    least_support: float = 0.05,
) -> DataFrame:
    """Orders of ``categories`` that at least the share ``least_support`` of all customers follow.

    A customer follows a sequence of ``shortest`` to ``longest`` purchases by
    making them on different days in that order, with any others in between.
    ``continued`` is the share of those who followed all but the last purchase
    and went on to make it too.

    A customer is reduced to the days of each category first, so the largest
    account is as small as the calendar.  For each sequence only the earliest
    day on which it can be complete is kept, as a later one never allows more.
    """
    name = F.initcap(F.trim("category"))
    bought = sales.select("customer_id", "sale_date", name.alias("category")).filter(F.col("category").isin(list(categories)))
    days = [F.collect_set(F.when(F.col("category") == c, F.col("sale_date"))) for c in categories]
    customers = bought.groupBy("customer_id").agg(F.array(*days).alias("offered"))
    # A sequence is counted as a number with a digit for each purchase, from 1, which is its category's place.
    base = len(categories) + 1

    def next_step(followed: Column, days: Column, place: Column) -> Column:
        later = F.filter(days, lambda day: followed["day"].isNull() | (day > followed["day"]))
        number = followed["number"] * base + place + 1
        return F.struct(number.alias("number"), (followed["purchases"] + 1).alias("purchases"), F.array_min(later).alias("day"))

    def with_longer(found: Column, length: Column) -> Column:
        last = F.filter(found, lambda x: x["purchases"] == length - 1)
        steps = F.flatten(F.transform(last, lambda x: F.transform("offered", lambda days, place: next_step(x, days, place))))
        return F.concat(found, F.filter(steps, lambda x: x["day"].isNotNull()))

    # All customers follow the empty sequence, so its count is their number.
    none = F.struct(F.lit(0).cast("long").alias("number"), F.lit(0).alias("purchases"), F.lit(None).cast("date").alias("day"))
    followed = F.aggregate(F.sequence(F.lit(1), F.lit(longest)), F.array(none), with_longer)
    numbers = customers.select(F.inline(followed)).groupBy("number", "purchases").agg(F.count("*").alias("customers"))

    def category(purchase: Column) -> Column:
        digit = F.floor(F.col("number") / F.pow(F.lit(base), F.col("purchases") - purchase)) % base
        return F.element_at(F.array(*map(F.lit, categories)), digit.cast("int"))

    sequence = F.when(F.col("purchases") > 0, F.transform(F.sequence(F.lit(1), F.col("purchases")), category))
    counted = numbers.select(F.coalesce(sequence, F.array().cast("array<string>")).alias("sequence"), "customers")
    before = counted.select(F.col("sequence").alias("before"), F.col("customers").alias("began"))
    shares = counted.withColumn("support", F.col("customers") / F.max("customers").over(Window.partitionBy()))
    purchases = F.size("sequence")
    kept = shares.filter((purchases >= shortest) & (F.col("support") >= least_support))
    return kept.join(before, F.slice("sequence", 1, purchases - 1) == F.col("before")).select(
        "sequence", purchases.alias("purchases"), "customers", "support", (F.col("customers") / F.col("began")).alias("continued")
    )
