"""Cleaning and enrichment of the raw sales table.

The loaded table keeps, per transaction id, the single version of the row:
exact copies collapse to one row and ids that carry two different
versions are removed altogether, because neither version can be trusted.
Rows missing a required field are then dropped (a missing ``total_sale``
is allowed).  Enrichment appends profit, margin, age group and weekday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import bands, calendar, money
from tillroll.schema import REQUIRED_COLUMNS, SALES_COLUMNS

VALUE_COLUMNS = SALES_COLUMNS[1:]


def complete(columns: list[str] = REQUIRED_COLUMNS) -> Column:
    """True when none of ``columns`` is null (NaN counts as a value)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def incomplete(columns: list[str] = REQUIRED_COLUMNS) -> Column:
    """True when at least one of ``columns`` is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def single_version_rows(raw: DataFrame, key: str = "transactions_id") -> DataFrame:
    """One row per key whose rows are all identical; keys with two versions are dropped.

    Rows are shuffled once, by their key, so the copies and the versions of a
    key meet in one task, which sorts them by the key and keeps the least and
    the greatest version of each.  Where these are equal, there is no other.
    So a task holds its rows in memory once at most, and spills what does not fit.
    All columns are shuffled, whichever are read later, so several uses of the
    result in one query share the shuffle.
    """
    row = F.struct(*[F.col(c) for c in raw.columns])
    versions = raw.repartition(key).groupBy(key).agg(F.min(row).alias("_least"), F.max(row).alias("_greatest"))
    return versions.filter(F.col("_least").eqNullSafe(F.col("_greatest"))).select("_least.*")


def _only_versions(versions: DataFrame, key: str = "transactions_id") -> DataFrame:
    """The rows of ``versions``, which are all different, whose key has no other version."""
    count = F.count(F.lit(1)).over(Window.partitionBy(key))
    return versions.withColumn("_versions", count).filter(F.col("_versions") == 1).drop("_versions")


def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows with every required field present; other defects stay."""
    return df.filter(complete(required))


def clean_sales(raw: DataFrame) -> DataFrame:
    """The loaded sales rows: single-version ids only, complete rows only."""
    return drop_incomplete(single_version_rows(raw.select(*SALES_COLUMNS)))


def clean_versions(versions: DataFrame) -> DataFrame:
    """The loaded rows among sales without copies; further columns stay."""
    return drop_incomplete(_only_versions(versions))


def clean_sales_where(raw: DataFrame, wanted: Column) -> DataFrame:
    """The loaded sales rows for which ``wanted`` holds, without cleaning the whole table.

    The condition reaches the scan.  A row with the same id for which it does
    not hold is another version, so of all other rows only the ids are read.
    """
    found = clean_sales(raw.filter(wanted))
    others = raw.filter(~F.coalesce(wanted, F.lit(False))).select(F.col("transactions_id").alias("_id"))
    return found.join(others, F.col("transactions_id").eqNullSafe(F.col("_id")), "left_anti")


def enrich(df: DataFrame, age_bands: list[bands.Band] = bands.AGE_GROUPS) -> DataFrame:
    """Append profit, profit_margin, age_group and day_of_week in one projection."""
    return df.select(
        *[F.col(c) for c in SALES_COLUMNS],
        money.row_profit().alias("profit"),
        money.row_margin().alias("profit_margin"),
        bands.band("age", age_bands).alias("age_group"),
        calendar.padded_weekday_name("sale_date").alias("day_of_week"),
    )
