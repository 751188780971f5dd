"""Audits of the raw sales table.

Each audit reads the raw rows as loaded (copies included) and reports
without changing anything.  The checks are independent filters or one
aggregation on the key, so they run as a scan plus at most one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import bands, money
from tillroll.operators.prepare import VALUE_COLUMNS, clean_sales, complete, incomplete
from tillroll.schema import REQUIRED_COLUMNS, SALES_COLUMNS

# Category and gender spellings that count as canonical.
CANONICAL_CATEGORIES = ["Clothing", "Beauty", "Electronics"]
CANONICAL_GENDERS = ["Male", "Female"]


def duplicate_keys(raw: DataFrame, key: str = "transactions_id") -> DataFrame:
    """Ids occurring in more than one row, with their row count."""
    return (
        raw.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > 1)
    )


def null_audit(raw: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows missing any required field; the complement of ``drop_incomplete``."""
    return raw.select(*SALES_COLUMNS).filter(incomplete(required))


def rule_breach(max_age: int = 120) -> Column:
    """A negative total, a non-positive quantity or price, or an age outside 0..max_age.

    A null value fails none of the tests.
    """
    tests = [
        F.col("total_sale") < 0,
        F.col("quantity") <= 0,
        F.col("price_per_unit") <= 0,
        F.col("age") < 0,
        F.col("age") > max_age,
    ]
    cond = F.lit(False)
    for test in tests:
        cond = cond | F.coalesce(test, F.lit(False))
    return cond


def rule_violations(raw: DataFrame, max_age: int = 120) -> DataFrame:
    return raw.select(*SALES_COLUMNS).filter(rule_breach(max_age))


def total_mismatch(tolerance: float = 1.0) -> Column:
    """Total differing from quantity x unit price by strictly more than ``tolerance``."""
    diff = F.abs(F.col("total_sale") - F.col("quantity") * F.col("price_per_unit"))
    return F.coalesce(diff > F.lit(float(tolerance)), F.lit(False))


def reconcile_totals(raw: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Rows whose total disagrees with quantity x price, tested before rounding."""
    calc = F.col("quantity") * F.col("price_per_unit")
    return raw.filter(total_mismatch(tolerance)).select(
        "transactions_id",
        "total_sale",
        money.rounded(calc, 2).alias("calculated_sale"),
        money.rounded(F.abs(F.col("total_sale") - calc), 2).alias("discrepancy"),
    )


def null_profile(raw: DataFrame, columns: list[str] = SALES_COLUMNS[1:]) -> DataFrame:
    """Null count and share of rows per column, in one pass."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns],
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.col("_rows"), F.expr(f"stack({len(columns)}, {stacked}) as (column_name, null_count)")
    ).select(
        "column_name",
        F.col("null_count").cast(T.LongType()).alias("null_count"),
        money.rounded(money.percent(F.col("null_count"), F.col("_rows")), 2).alias("null_pct"),
    )


def category_label_audit(raw: DataFrame) -> DataFrame:
    """Distinct category and gender spellings with counts and a canonical flag."""

    def spellings(field: str, canonical: list[str]) -> DataFrame:
        return (
            raw.filter(F.col(field).isNotNull())
            .groupBy(F.col(field).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(field).alias("field"),
                "value",
                "rows",
                F.col("value").isin(canonical).alias("canonical"),
                F.lower(F.trim(F.col("value"))).alias("trimmed_lower"),
            )
        )

    return spellings("category", CANONICAL_CATEGORIES).unionByName(spellings("gender", CANONICAL_GENDERS))


def key_integrity_check(raw: DataFrame, key: str = "transactions_id") -> DataFrame:
    """One row: rows, null keys, repeated keys, keys with conflicting versions, and ok.

    Copies of a row combine first, then the versions of a key are counted, and
    a global aggregate sums the facts; all of them hash aggregations.
    """
    versions = raw.groupBy(key, *VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy(key).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    has_key = F.col(key).isNotNull()
    summary = per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast(T.LongType()).alias("total_rows"),
        F.coalesce(F.sum(F.when(~has_key, F.col("rows"))), F.lit(0)).cast(T.LongType()).alias("null_keys"),
        F.count(F.when(has_key & (F.col("rows") > 1), F.lit(1))).alias("repeated_keys"),
        F.count(F.when(has_key & (F.col("versions") > 1), F.lit(1))).alias("conflicting_keys"),
    )
    return summary.withColumn("ok", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


class KeyIntegrityError(ValueError):
    """Raised by a strict load when the key is null or repeated."""


def enforce_primary_key(raw: DataFrame, key: str = "transactions_id") -> DataFrame:
    """Return ``raw`` unchanged if its key is never null and never repeated, else raise."""
    row = key_integrity_check(raw, key).first()
    if not row["ok"]:
        raise KeyIntegrityError(
            f"{key}: {row['null_keys']} null keys, {row['repeated_keys']} repeated keys "
            f"({row['conflicting_keys']} with conflicting versions)"
        )
    return raw


def data_quality_scorecard(raw: DataFrame, max_age: int = 120, tolerance: float = 1.0) -> DataFrame:
    """One row summarising every audit and what the load keeps.

    Two aggregation levels: distinct rows (copies combine map-side), then
    per key, then a global sum.  Every raw-row count is carried as
    ``copies x flag`` so the raw table is read once.
    """
    flags = raw.select(
        *SALES_COLUMNS,
        incomplete().cast("long").alias("_incomplete"),
        rule_breach(max_age).cast("long").alias("_breach"),
        total_mismatch(tolerance).cast("long").alias("_mismatch"),
        complete().alias("_complete"),
    )
    distinct_rows = flags.groupBy(*SALES_COLUMNS, "_incomplete", "_breach", "_mismatch", "_complete").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_key = distinct_rows.groupBy("transactions_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.col("_copies") * F.col("_incomplete")).alias("incomplete"),
        F.sum(F.col("_copies") * F.col("_breach")).alias("breach"),
        F.sum(F.col("_copies") * F.col("_mismatch")).alias("mismatch"),
        F.min(F.col("_complete").cast("int")).alias("all_complete"),
    )
    z = F.lit(0)
    return per_key.agg(
        F.coalesce(F.sum("rows"), z).cast(T.LongType()).alias("raw_rows"),
        F.coalesce(F.sum("versions"), z).cast(T.LongType()).alias("distinct_rows"),
        F.count(F.when(F.col("transactions_id").isNotNull() & (F.col("rows") > 1), F.lit(1))).alias("repeated_ids"),
        F.coalesce(F.sum("incomplete"), z).cast(T.LongType()).alias("incomplete_rows"),
        F.coalesce(F.sum("breach"), z).cast(T.LongType()).alias("rule_breach_rows"),
        F.coalesce(F.sum("mismatch"), z).cast(T.LongType()).alias("mismatch_rows"),
        F.count(F.when((F.col("versions") == 1) & (F.col("all_complete") == 1), F.lit(1))).alias("loaded_rows"),
    )


def customer_attribute_drift(sales: DataFrame) -> DataFrame:
    """Customers of the loaded table whose gender or age group varies between purchases."""
    keyed = sales.select("customer_id", "gender", "age", bands.age_group("age").alias("age_group"))
    return (
        keyed.groupBy("customer_id")
        .agg(
            F.count_distinct("gender").alias("gender_count"),
            F.count_distinct("age_group").alias("age_group_count"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter((F.col("gender_count") > 1) | (F.col("age_group_count") > 1))
    )


def row_versions(raw: DataFrame) -> DataFrame:
    """Each different row once, with its ``_copies`` and the ``_versions`` of its transaction id.

    Rows are shuffled once, by the id, and sorted once for both counts, so a
    task holds its rows in memory once at most, and spills what does not fit.
    """
    same = Window.partitionBy(*SALES_COLUMNS).orderBy("transactions_id")
    copies = F.count(F.lit(1)).over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = raw.repartition("transactions_id").select(
        *SALES_COLUMNS, copies.alias("_copies"), F.row_number().over(same).alias("_copy")
    )
    versions = F.count(F.lit(1)).over(Window.partitionBy("transactions_id"))
    return rows.filter("_copy = 1").drop("_copy").withColumn("_versions", versions)


def rejected_versions(versions: DataFrame) -> DataFrame:
    """The rows that the load drops, for the result of ``row_versions``, each with its reason.

    ``conflicting_key`` when the id has more than one distinct version,
    else ``incomplete`` for a missing required field.
    """
    return versions.filter((F.col("_versions") > 1) | incomplete()).select(
        *SALES_COLUMNS,
        F.when(F.col("_versions") > 1, F.lit("conflicting_key")).otherwise(F.lit("incomplete")).alias("reason"),
    )


def load_rejects(raw: DataFrame) -> DataFrame:
    """Distinct raw rows the load drops, each with its reason."""
    return rejected_versions(row_versions(raw))


__all__ = [
    "category_label_audit",
    "clean_sales",
    "customer_attribute_drift",
    "data_quality_scorecard",
    "duplicate_keys",
    "enforce_primary_key",
    "key_integrity_check",
    "load_rejects",
    "null_audit",
    "null_profile",
    "reconcile_totals",
    "rule_violations",
]
