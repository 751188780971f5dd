"""Eight hand-made sales on the band edges, with answers worked out by hand."""

import datetime as dt

import pytest

from tests.helpers import sales_frame
from tillroll.functions import bands
from tillroll.operators import customers, prepare, reports, rfm, trends

# Made-up sales for the test: edges of the age, shift and price bands.
GOLDEN = """
transactions_id,sale_date,sale_time,customer_id,gender,age,category,quantity,price_per_unit,cogs,total_sale
1,2022-11-05,11:59:59,1,Female,24,Clothing,4,50,80,200
2,2022-11-05,12:00:00,2,Male,40,Beauty,2,300,150,600
3,2022-11-06,17:59:59,1,Female,25,Beauty,1,49.99,60,49.99
4,2022-11-30,18:00:00,3,Male,41,Clothing,4,300,400,1200
5,2022-12-01,00:00:00,2,Male,40,Electronics,2,500,250,1000
6,2023-02-01,23:59:59,4,Female,56,Electronics,3,500,1500,1500
7,2023-03-01,09:00:00,4,Female,57,Clothing,3,150,90,450
8,2025-11-01,13:00:00,1,Female,27,Clothing,1,100,40,100
"""


@pytest.fixture(scope="module")
def sales(spark):
    return sales_frame(spark, GOLDEN)


def by_id(df, col):
    return {r["transactions_id"]: r[col] for r in df.collect()}


def test_margins_and_age_groups(sales):
    enriched = prepare.enrich(sales)
    assert by_id(enriched, "profit_margin") == {1: 60.0, 2: 75.0, 3: -20.02, 4: 66.67, 5: 75.0, 6: 0.0, 7: 80.0, 8: 60.0}
    groups = by_id(enriched, "age_group")
    assert [i for i in sorted(groups) if groups[i] == "Gen Z (< 25)"] == [1]
    assert [i for i in sorted(groups) if groups[i] == "Millennial (25-40)"] == [2, 3, 5, 8]
    assert [i for i in sorted(groups) if groups[i] == "Gen X (41-56)"] == [4, 6]
    assert [i for i in sorted(groups) if groups[i] == "Boomer (57+)"] == [7]
    assert by_id(enriched, "day_of_week")[1] == "Saturday "


def test_overview_and_percentiles(sales):
    row = reports.dataset_overview(sales).first()
    assert (row.total_transactions, row.unique_customers, row.categories) == (8, 4, 3)
    assert (row.avg_transaction_value, row.total_revenue, row.total_profit) == (637.5, 5099.99, 2529.99)
    assert row.avg_profit_margin_pct == 49.58
    p = reports.sale_percentiles(sales).first()
    assert [p.p25, p.median, p.p75, p.p90, p.p95] == pytest.approx([175, 525, 1050, 1290, 1395])


def test_day_share_and_unit_rank(sales):
    share = reports.day_sales_share(sales, "2022-11-05").collect()
    assert [(r.transactions_id, r.pct_of_day_total) for r in share] in (
        [(2, 75.0), (1, 25.0)],
        [(1, 25.0), (2, 75.0)],
    )
    ranked = reports.monthly_unit_rank(sales, ("Clothing",), "2022-11", 4).collect()
    assert [(r.total_units, r.total_revenue, r.quantity_rank) for r in ranked] == [(8, 1400.0, 1)]


def test_high_value_quartiles(sales):
    tiles = by_id(reports.high_value_sales(sales, 1000, 4), "sales_quartile")
    assert tiles == {6: 2, 4: 1}


def test_monthly_growth_and_running_total(sales):
    growth = trends.monthly_growth(sales).collect()
    assert [r.mom_growth_pct for r in growth] == [None, -51.22, 50.0, -70.0, -77.78]
    assert [r.rnk for r in growth] == [1, 2, 1, 2, 1]
    running = trends.cumulative_revenue(sales).collect()
    assert [r.cumulative_revenue for r in running] == [2049.99, 3049.99, 4549.99, 4999.99, 5099.99]


def test_customer_reports(sales):
    top = customers.top_customers(sales, 5).collect()
    assert [(r.customer_id, r.lifetime_value) for r in top] == [(4, 1950.0), (2, 1600.0), (3, 1200.0), (1, 349.99)]
    segments = {r.buyer_segment: (r.customer_count, r.pct_of_customers) for r in customers.buyer_segments(sales).collect()}
    assert segments == {"1 - One-time buyer": (1, 25.0), "2-3 - Occasional buyer": (3, 75.0)}
    shifts = {r.shift: (r.total_revenue, r.total_orders) for r in reports.shift_performance(sales).collect()}
    assert shifts == {"Evening": (2700.0, 2), "Morning": (1650.0, 3), "Afternoon": (749.99, 3)}
    assert customers.customer_360(sales).count() == 6


def test_rfm_scores_and_labels(sales):
    scores = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in rfm.rfm_scores(sales).collect()}
    assert scores == {1: (1, 1, 4), 2: (3, 2, 2), 3: (4, 4, 3), 4: (2, 3, 1)}
    labels = {r.customer_id: r.customer_segment for r in rfm.customer_segments(sales).collect()}
    assert labels == {1: "Lost Customers", 2: "Promising", 3: "Loyal Customers", 4: "At Risk"}


def test_cohorts_and_affinity(sales):
    cells = {(r.cohort, r.months_since_first_purchase): r.active_customers for r in customers.cohort_retention(sales).collect()}
    assert cells == {("2022-11", 0): 3, ("2022-11", 1): 1, ("2022-11", 37): 1, ("2023-02", 0): 1, ("2023-02", 1): 1}
    assert customers.category_affinity(sales).count() == 0
    pairs = customers.category_affinity(sales, more_than=0).collect()
    assert len(pairs) == 3 and all(r.customers_bought_both == 1 for r in pairs)


def test_price_tiers(sales):
    labels = {r.transactions_id: r.t for r in sales.select("transactions_id", bands.price_tier().alias("t")).collect()}
    assert [i for i in sorted(labels) if labels[i] == "Budget (< £50)"] == [3]
    assert [i for i in sorted(labels) if labels[i] == "Mid-range (£50-£150)"] == [1, 8]
    assert [i for i in sorted(labels) if labels[i] == "Premium (£150-£300)"] == [7]
    assert [i for i in sorted(labels) if labels[i] == "Luxury (£300+)"] == [2, 4, 5, 6]
    tiers = {(r.price_tier, r.category): r.transactions for r in reports.price_tier_performance(sales).collect()}
    assert sum(tiers.values()) == 8


def test_single_day_and_zero_month(spark):
    one_day = sales_frame(spark, GOLDEN.strip().splitlines()[0] + "\n" + GOLDEN.strip().splitlines()[1])
    row = trends.daily_anomalies(one_day).first()
    assert row.z_score is None and row.flag == "Normal"
    # Made-up months for the test: the middle month sums to zero.
    zero = sales_frame(
        spark,
        """
transactions_id,sale_date,sale_time,customer_id,gender,age,category,quantity,price_per_unit,cogs,total_sale
1,2022-01-05,10:00:00,1,Male,30,Beauty,1,10,5,10
2,2022-02-05,10:00:00,1,Male,30,Beauty,1,10,5,0
3,2022-03-05,10:00:00,1,Male,30,Beauty,1,10,5,10
""",
    )
    assert [r.mom_growth_pct for r in trends.monthly_growth(zero).collect()] == [None, -100.0, None]


def test_empty_input(spark):
    empty = sales_frame(spark, GOLDEN.strip().splitlines()[0])
    assert reports.dataset_overview(empty).first().total_transactions == 0
    assert reports.sale_percentiles(empty).first().median is None
    assert reports.category_performance(empty).count() == 0


def test_tie_for_fifth_and_null_totals_first(spark):
    # Made-up customers for the test: 5 and 6 tie for fifth place, 7 has only null totals.
    rows = ["transactions_id,sale_date,sale_time,customer_id,gender,age,category,quantity,price_per_unit,cogs,total_sale"]
    for i, value in enumerate([500, 400, 300, 200, 100, 100], start=1):
        rows.append(f"{i},2022-01-0{i},10:00:00,{i},Male,30,Beauty,1,{value},1,{value}")
    rows.append("7,2022-01-07,10:00:00,7,Male,30,Beauty,1,10,1,")
    top = customers.top_customers(sales_frame(spark, "\n".join(rows)), 5).collect()
    assert [r.customer_id for r in top] == [7, 1, 2, 3, 4]
    assert [r.ltv_rank for r in top] == [1, 2, 3, 4, 5]
    assert dt.date(2022, 1, 7) == top[0].first_purchase
