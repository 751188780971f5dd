"""Enforcing the declared sales schema on rows from any source.

A row fits when its id is present and every other value is null or valid.
Rows that do not fit are set apart with the name of the offending column, so
no bad value is stored and none silently turns into null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import MAX_CATEGORY_LENGTH, MAX_GENDER_LENGTH, SALE_TIME_PATTERN

TEXT_LIMITS = {"gender": MAX_GENDER_LENGTH, "category": MAX_CATEGORY_LENGTH}


def offending_column() -> Column:
    """Name of the first column whose value breaks the schema; null where the row fits.

    Spaces past a text's limit do not count against it.
    """
    tests = {"transactions_id": F.col("transactions_id").isNull(), "sale_time": ~F.col("sale_time").rlike(SALE_TIME_PATTERN)}
    tests |= {c: F.length(F.rtrim(c)) > limit for c, limit in TEXT_LIMITS.items()}
    tests |= {c: ~(F.abs(c) < F.lit(float("inf"))) for c in ("price_per_unit", "cogs", "total_sale")}
    return F.coalesce(*[F.when(broken, F.lit(c)) for c, broken in tests.items()])


def fitting_rows(rows: DataFrame) -> DataFrame:
    """The rows that fit, with spaces past the text limits cut off; other columns stay as they are."""
    cut = {c: F.substring(c, 1, limit) for c, limit in TEXT_LIMITS.items()}
    return rows.filter(offending_column().isNull()).withColumns(cut)


def misfit_rows(rows: DataFrame) -> DataFrame:
    """The rows that break the schema, unchanged, with the offending column as ``reason``."""
    return rows.withColumn("reason", offending_column()).filter(F.col("reason").isNotNull())
