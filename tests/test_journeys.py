"""Visits, waits, moves between categories, levels of revenue and the chance to buy again."""

import itertools
import math

import numpy as np
import pytest
from tests.helpers import sales_frame
from tillroll.operators import journeys, trends
from tillroll.plans import star

HEADER = "transactions_id,sale_date,sale_time,customer_id,gender,age,category,quantity,price_per_unit,cogs,total_sale\n"


def sale(number, date, customer, category="Beauty", time="10:00:00", total=10):
    return f"{number},{date},{time},{customer},Male,30,{category},1,{total},1,{total}"


def test_visits_cross_midnight_and_end_after_half_an_hour(spark):
    rows = [
        sale(1, "2023-01-01", 1, time="23:20:00", total=1), sale(2, "2023-01-01", 1, "Clothing", "23:50:00", 2),
        sale(3, "2023-01-02", 1, time="00:20:00", total=4), sale(4, "2023-01-02", 1, time="00:50:01", total=8),
        sale(5, "2023-01-02", 2, time="00:30:00"), sale(6, "2023-01-02", 2, time="24:30:00"),
    ]
    found = journeys.shopping_sprees(sales_frame(spark, HEADER + "\n".join(rows))).orderBy("customer_id", "started_at")
    assert [(r.customer_id, r.purchases, r.categories, r.revenue) for r in found.collect()] == [
        (1, 3, ["Beauty", "Clothing"], 7.0), (1, 1, ["Beauty"], 8.0), (2, 1, ["Beauty"], 10.0),
    ]


def test_visits_go_on_after_any_sale_of_the_slot_before(spark):
    rows = [
        sale(1, "2023-01-01", 1, "Beauty", "10:00:00"), sale(2, "2023-01-01", 1, "Clothing", "10:01:00"),
        sale(3, "2023-01-01", 1, "Beauty", "10:29:00"), sale(4, "2023-01-01", 1, "Clothing", "10:59:00"),
    ]
    visits = journeys.shopping_sprees(sales_frame(spark, HEADER + "\n".join(rows)))
    assert [(r.purchases, r.categories, r.revenue) for r in visits.collect()] == [(4, ["Beauty", "Clothing"], 40.0)]
    # Categories are listed once, for whole visits, after sales were summed up.
    plan = visits._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ObjectHashAggregate(") == 2


def test_survival_counts_open_waits(spark):
    days = {1: [1, 3, 10], 2: [3], 3: [8, 9], 4: [10]}  # waits of 2, 7 and 1 days; open ones of 0, 7, 1 and 0 days
    rows = [sale(c * 100 + d, f"2023-01-{d:02}", c) for c, found in days.items() for d in found] + [sale(1, "2023-01-10", 1)]
    found = journeys.customer_survival(sales_frame(spark, HEADER + "\n".join(rows))).orderBy("days").collect()
    assert [tuple(r) for r in found] == [(1, 5, 1, 0.8), (2, 3, 1, pytest.approx(0.8 * 2 / 3)), (7, 2, 1, pytest.approx(0.8 / 3))]


def test_sequences_equal_a_count_of_all_choices_of_days(spark):
    chance, names = np.random.default_rng(5), ("Beauty", "Clothing", "Electronics")
    bought = {c: [(int(chance.integers(1, 9)), names[chance.integers(3)]) for _ in range(c % 8)] for c in range(1, 25)}
    rows = [sale(c * 100 + i, f"2023-01-0{d}", c, name) for c, own in bought.items() for i, (d, name) in enumerate(own)]
    rows += [sale(1, "2023-01-01", 99, " beauty"), sale(2, "2023-01-01", 98, "Toys")]  # one more customer, and one of none
    bought[99] = [(1, "Beauty")]
    held = [
        {tuple(n for _, n in way) for k in range(4) for way in itertools.combinations(sorted(own), k)
         if all(a[0] < b[0] for a, b in itertools.pairwise(way))}
        for own in bought.values() if own
    ]
    count = {s: sum(s in own for own in held) for s in set().union(*held)}
    wanted = {s: (len(s), n, n / len(held), n / count[s[:-1]]) for s, n in count.items() if len(s) > 1 and n / len(held) >= 0.2}
    sales = sales_frame(spark, HEADER + "\n".join(rows))
    found = journeys.purchase_sequences(sales, shortest=2, longest=3, least_support=0.2).collect()
    assert {tuple(r.sequence): tuple(r)[1:] for r in found} == wanted
    assert len(found) == len(wanted) > 5
    assert journeys.purchase_sequences(sales.limit(0)).collect() == []


def test_long_run_shares():
    moves = {("a", "a"): 1, ("a", "b"): 1, ("b", "a"): 3, ("b", "c"): 1, ("c", "a"): 5}
    shares = journeys.long_run_shares(moves)
    assert sum(shares.values()) == pytest.approx(1)
    for name in "abc":
        inflow = sum(shares[a] * n / sum(m for (x, _), m in moves.items() if x == a) for (a, b), n in moves.items() if b == name)
        assert inflow == pytest.approx(shares[name])
    assert journeys.long_run_shares({("a", "b"): 1, ("b", "b"): 2}) == {"a": 0.0, "b": pytest.approx(1)}
    assert journeys.long_run_shares({("a", "a"): 1, ("b", "b"): 2}) is None  # every mixture stays
    assert journeys.long_run_shares({("a", "b"): 1}) is None  # nothing follows b
    assert journeys.long_run_shares({}) is None


def best_cut(values):
    """The cheapest cut among all, then the shortest."""
    n, spread = len(values), np.var(values, ddof=1) if len(values) > 1 else 0.0
    for count in range(n):
        for inner in itertools.combinations(range(1, n), count):
            starts = [0, *inner]
            parts = [values[a:b] for a, b in zip(starts, [*inner, n], strict=True)]
            cost = sum(((part - part.mean()) ** 2).sum() for part in parts) + 2 * spread * math.log(n) * len(parts)
            yield round(cost, 9), len(parts), starts


def test_levels_are_the_best_of_all_cuts():
    random = np.random.default_rng(1)
    for _ in range(40):
        levels = np.repeat(random.integers(0, 60, 3), random.integers(1, 5, 3)).astype(float)
        values = levels + random.normal(0, 1, len(levels))
        assert trends.level_starts(values) == min(best_cut(values))[2]
        assert trends.level_starts(values * 1e7) == trends.level_starts(values)
    assert trends.level_starts(np.array([5.0] * 30)) == trends.level_starts(np.array([3.0])) == [0]


def test_periods_cover_every_day_with_revenue(spark):
    levels = [10] * 12 + [90] * 10 + [10] * 6
    rows = [sale(d, f"2023-01-{d + 1:02}", 1, total=total) for d, total in enumerate(levels)] + [sale(99, "2023-01-30", 1, total="")]
    found = trends.revenue_change_points(sales_frame(spark, HEADER + "\n".join(rows))).orderBy("starts_on").collect()
    assert [(str(r.starts_on), str(r.ends_on), r.days, r.mean_revenue) for r in found] == [
        ("2023-01-01", "2023-01-12", 12, 10.0), ("2023-01-13", "2023-01-22", 10, 90.0), ("2023-01-23", "2023-01-28", 6, 10.0),
    ]
    assert trends.revenue_change_points(sales_frame(spark, HEADER)).collect() == []


def test_sales_without_a_dimension_row_stop_the_load(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b")], "id int, category string")
    star.check_keys(facts, facts, ["category"])
    for dimension in (facts.filter("id = 1"), facts.unionByName(facts)):
        with pytest.raises(star.DimensionError):
            star.check_keys(facts, dimension, ["category"])
