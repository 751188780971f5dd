"""What each store's export files of a day brought in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.prepare import clean_versions
from tillroll.schema import SALES_COLUMNS
from tillroll.sources import exports

FILE_NAME = r"^exports/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})_[^/]*\.csv\z"


def store_day_ledger(parsed: DataFrame) -> DataFrame:
    """Files, lines and loaded sales per store and date of the file name, for parsed export lines.

    A sale that several files brought belongs to the first of their names, so
    sending a file again under a later name changes no sums.  Files with
    another kind of name share one row without store and date.
    """
    data = F.col("kind") == "data"
    files = parsed.groupBy("file_name").agg(
        F.count_if(data).alias("data_lines"), F.count_if(data & F.col("reason").isNotNull()).alias("rejected_lines")
    )
    versions = exports.valid_rows(parsed).groupBy(*SALES_COLUMNS).agg(F.min("file_name").alias("file_name"))
    sold = clean_versions(versions).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("orders"),
        money.exact_sum("total_sale").alias("revenue"),
        money.exact_sum("total_sale", "cogs").alias("profit"),
    )
    both = files.withColumn("files", F.lit(1)).unionByName(sold, allowMissingColumns=True)
    date = F.regexp_extract("file_name", FILE_NAME, 2).try_cast("date")
    store = F.when(date.isNotNull(), F.regexp_extract("file_name", FILE_NAME, 1))

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return both.groupBy(store.alias("store"), date.alias("file_date")).agg(
        *[total(c) for c in ("files", "data_lines", "rejected_lines", "orders")],
        money.rounded(F.sum("revenue")).alias("revenue"),
        money.rounded(F.sum("profit")).alias("profit"),
    )
