"""Table readers.

Every reader passes a declared schema, so nothing is inferred and a column
pruned by a query is never read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.schema import (
    BAND_RULES_SCHEMA,
    EXPORT_LINES_SCHEMA,
    FEED_SCHEMA,
    SALES_SCHEMA,
)


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_sales(spark: SparkSession, source_dir: str, name: str = "retail_sales") -> DataFrame:
    """The raw 11-column sales table, exactly as loaded."""
    return read_table(spark, source_dir, name, SALES_SCHEMA)


def read_feed(spark: SparkSession, source_dir: str, name: str = "txn_feed") -> DataFrame:
    """The change feed: one row per delivery of an insert, correction or void."""
    return read_table(spark, source_dir, name, FEED_SCHEMA)


def read_export_lines(spark: SparkSession, source_dir: str, name: str = "export_lines") -> DataFrame:
    """Raw CSV lines of store export files, one row per stored line."""
    return read_table(spark, source_dir, name, EXPORT_LINES_SCHEMA)


def read_band_rules(spark: SparkSession, source_dir: str, name: str = "band_rules") -> DataFrame:
    """Labelling rules of the reports (age groups, shifts, price tiers, buyer segments)."""
    return read_table(spark, source_dir, name, BAND_RULES_SCHEMA)
