"""Audits and cleaning on made-up dirty rows with known defects."""

import pytest

from tests.helpers import rows_of, sales_frame
from tillroll.operators import prepare, quality

# Made-up rows for the test: copies, a conflicting id, nulls and rule breaches.
DIRTY = """
transactions_id,sale_date,sale_time,customer_id,gender,age,category,quantity,price_per_unit,cogs,total_sale
1,2022-01-01,10:00:00,1,Male,30,Beauty,2,10,5,20
1,2022-01-01,10:00:00,1,Male,30,Beauty,2,10,5,20
1,2022-01-01,10:00:00,1,Male,30,Beauty,2,10,5,20
2,2022-01-02,10:00:00,2,Female,40,Clothing,1,50,20,50
2,2022-01-02,10:00:00,2,Female,40,Clothing,2,50,20,100
3,,10:00:00,3,Male,30,Beauty,1,10,5,10
4,2022-01-04,10:00:00,4,Male,30,Beauty,1,10,5,
5,2022-01-05,10:00:00,5,Male,-1,Beauty,1,10,5,10
6,2022-01-06,10:00:00,6,Male,120,Beauty,0,10,5,11
7,2022-01-07,10:00:00,7,Male,0,Beauty,1,10,5,11
8,2022-01-08,10:00:00,8,Male,30,Beauty,1,10,5,11.01
9,2022-01-09,10:00:00,9,Male,30,Beauty,1,0,5,-3
10,2022-01-10,10:00:00,10,Male,,Beauty,1,10,5,10
"""


@pytest.fixture(scope="module")
def raw(spark):
    return sales_frame(spark, DIRTY)


def test_duplicate_keys(raw):
    assert {(r.transactions_id, r.cnt) for r in quality.duplicate_keys(raw).collect()} == {(1, 3), (2, 2)}


def test_null_audit_and_drop_incomplete_partition_the_input(raw):
    audit = quality.null_audit(raw)
    kept = prepare.drop_incomplete(raw)
    assert sorted(r.transactions_id for r in audit.collect()) == [3, 10]
    assert rows_of(audit) + rows_of(kept) == rows_of(raw)


def test_rule_violations(raw):
    ids = sorted(r.transactions_id for r in quality.rule_violations(raw).collect())
    assert ids == [5, 6, 9]


def test_reconcile_totals(raw):
    found = {r.transactions_id: r.discrepancy for r in quality.reconcile_totals(raw).collect()}
    # A difference of exactly 1 passes; 1.01 is reported.
    assert 7 not in found and found[8] == 1.01
    assert found[6] == 11.0 and found[9] == 3.0


def test_clean_sales_drops_conflicting_ids_and_keeps_one_copy(raw):
    ids = sorted(r.transactions_id for r in prepare.clean_sales(raw).collect())
    assert ids == [1, 4, 5, 6, 7, 8, 9]


def test_key_integrity_and_strict_load(raw):
    row = quality.key_integrity_check(raw).first()
    assert (row.total_rows, row.null_keys, row.repeated_keys, row.conflicting_keys, row.ok) == (13, 0, 2, 1, False)
    with pytest.raises(quality.KeyIntegrityError):
        quality.enforce_primary_key(raw)
    clean = prepare.clean_sales(raw)
    assert quality.enforce_primary_key(clean) is clean


def test_scorecard(raw):
    row = quality.data_quality_scorecard(raw).first()
    assert row.raw_rows == 13 and row.distinct_rows == 11 and row.repeated_ids == 2
    assert row.incomplete_rows == 2 and row.rule_breach_rows == 3 and row.loaded_rows == 7


def test_load_rejects_complete_the_loaded_rows(raw):
    rejects = quality.load_rejects(raw)
    reasons = {r.transactions_id: r.reason for r in rejects.collect()}
    assert reasons == {2: "conflicting_key", 3: "incomplete", 10: "incomplete"}
    assert rejects.count() + prepare.clean_sales(raw).count() == raw.distinct().count()


def test_repartitioning_changes_nothing(raw):
    base = rows_of(prepare.clean_sales(raw))
    for n in (1, 3, 7):
        assert rows_of(prepare.clean_sales(raw.repartition(n))) == base
