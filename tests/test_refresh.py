"""Hand-worked rows for schema enforcement, restatements and the customer jobs."""

import datetime as dt

from tests.helpers import sales_frame
from tillroll.operators import conform, customers
from tillroll.schema import SALES_SCHEMA

HEADER = "transactions_id,sale_date,sale_time,customer_id,gender,age,category,quantity,price_per_unit,cogs,total_sale\n"
DAY = dt.date(2023, 1, 5)


def sale(**changes):
    row = dict(zip(SALES_SCHEMA.names, (1, DAY, "10:00:00", 7, "Male", 30, "Beauty", 1, 10.0, 4.0, 10.0), strict=True))
    return tuple((row | changes).values())


def test_rows_that_break_the_schema_are_set_apart_with_their_column(spark):
    # Made-up rows, one defect each.
    rows = [
        sale(),
        sale(transactions_id=2, gender="Male" + " " * 20, total_sale=None, sale_time=None),
        sale(transactions_id=None),
        sale(transactions_id=3, sale_time="24:00:00"),
        sale(transactions_id=4, sale_time="9:00:00"),
        sale(transactions_id=5, gender="Not recorded"),
        sale(transactions_id=6, category="x" * 36),
        sale(transactions_id=7, cogs=float("nan")),
        sale(transactions_id=8, total_sale=float("-inf")),
        sale(transactions_id=9, category="é" * 35),
    ]
    raw = spark.createDataFrame(rows, SALES_SCHEMA)
    kept = {r.transactions_id: r for r in conform.fitting_rows(raw).collect()}
    assert set(kept) == {1, 2, 9} and kept[2].gender == "Male" + " " * 6
    reasons = {r.transactions_id: r.reason for r in conform.misfit_rows(raw).collect()}
    assert reasons == {
        None: "transactions_id", 3: "sale_time", 4: "sale_time", 5: "gender", 6: "category", 7: "cogs", 8: "total_sale",
    }


def test_customer_history_starts_a_version_when_values_change(spark):
    sales = sales_frame(spark, HEADER + """1,2023-01-01,10:00:00,7,Male,24,Beauty,1,10,4,10
2,2023-01-01,11:00:00,7,Male,25,Beauty,1,10,4,10
3,2023-01-05,10:00:00,7,Male,26,Beauty,1,10,4,10
4,2023-01-09,10:00:00,7,male,26,Beauty,1,10,4,10
5,2023-01-12,10:00:00,7,Male,26,Beauty,1,10,4,10""")
    rows = sorted(tuple(r) for r in customers.customer_history(sales).collect())
    day, group = (lambda n: dt.date(2023, 1, n)), "Millennial (25-40)"
    assert rows == [
        (7, day(1), day(8), "Male", group, False),
        (7, day(9), day(11), "male", group, False),
        (7, day(12), None, "Male", group, True),
    ]


def test_cross_sell_needs_six_shared_customers(spark):
    rows = [sale(transactions_id=10 * c + i, customer_id=c, category=name) for c in range(6) for i, name in enumerate(("Beauty", " clothing"))]
    rows += [sale(transactions_id=100, customer_id=50), sale(transactions_id=101, customer_id=51, category="Electronics")]
    targets = customers.cross_sell_targets(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    assert [tuple(r) for r in targets] == [(50, "Clothing", "Beauty", 6 / 7)]
