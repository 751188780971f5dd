"""Parsing raw CSV lines of store export files into typed sales rows.

Validation is by the declared sales schema and runs in JVM expressions
(split, trim, regular expressions, ``try_cast``), so parsing stays inside
whole-stage code generation; no Python touches a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import MAX_CATEGORY_LENGTH, MAX_GENDER_LENGTH, SALE_TIME_PATTERN, SALES_COLUMNS

HEADER = ",".join(SALES_COLUMNS)

_INTEGER = r"^-?[0-9]+\z"
_AMOUNT = r"^-?[0-9]+(\.[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _integer(text: Column, kind: T.DataType) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast(kind))


def _amount(text: Column) -> Column:
    return F.when(text.rlike(_AMOUNT), text.try_cast(T.DoubleType()))


def _date(text: Column) -> Column:
    return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _time(text: Column) -> Column:
    return F.when(text.rlike(SALE_TIME_PATTERN), text)


def _bounded(text: Column, limit: int) -> Column:
    return F.when(F.length(text) <= limit, text)


_PARSERS = {
    "transactions_id": lambda t: _integer(t, T.LongType()),
    "sale_date": _date,
    "sale_time": _time,
    "customer_id": lambda t: _integer(t, T.LongType()),
    "gender": lambda t: _bounded(t, MAX_GENDER_LENGTH),
    "age": lambda t: _integer(t, T.IntegerType()),
    "category": lambda t: _bounded(t, MAX_CATEGORY_LENGTH),
    "quantity": lambda t: _integer(t, T.IntegerType()),
    "price_per_unit": _amount,
    "cogs": _amount,
    "total_sale": _amount,
}


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every stored line.

    Output columns: file_name, line_no, line (as stored), ``kind`` ('blank',
    'header' or 'data'), ``reason`` (null for a valid data line, else
    'field_count', 'missing_id' or 'bad_value') and the 11 typed fields.
    """
    text = strip_carriage_return(F.col("line"))
    staged = lines.select(
        "file_name",
        "line_no",
        "line",
        text.alias("_text"),
    ).select(
        "*",
        F.when(F.trim("_text") == "", F.lit("blank"))
        .when(F.col("_text") == HEADER, F.lit("header"))
        .otherwise(F.lit("data"))
        .alias("kind"),
        # The split comes out of a one-row generator, so filters on the parsed
        # fields cannot be pushed below it and re-split the line per reference.
        F.explode(F.array(F.split("_text", ",", -1))).alias("_fields"),
    )
    raw_fields = {
        c: F.when(F.size("_fields") == len(SALES_COLUMNS), F.nullif(F.trim(F.col("_fields")[i]), F.lit("")))
        for i, c in enumerate(SALES_COLUMNS)
    }
    with_text = staged.select(
        "file_name", "line_no", "line", "kind", F.size("_fields").alias("_count"),
        *[raw_fields[c].alias(f"_t_{c}") for c in SALES_COLUMNS],
    )
    parsed = {c: _PARSERS[c](F.col(f"_t_{c}")) for c in SALES_COLUMNS}
    bad = F.lit(False)
    for c in SALES_COLUMNS:
        bad = bad | (F.col(f"_t_{c}").isNotNull() & parsed[c].isNull())
    reason = (
        F.when(F.col("kind") != "data", F.lit(None).cast("string"))
        .when(F.col("_count") != len(SALES_COLUMNS), F.lit("field_count"))
        .when(F.col("_t_transactions_id").isNull(), F.lit("missing_id"))
        .when(bad, F.lit("bad_value"))
    )
    # Another one-row generator: the valid/rejected filters then read the
    # computed reason instead of re-evaluating every field check.
    result = F.struct(reason.alias("reason"), *[parsed[c].alias(c) for c in SALES_COLUMNS])
    return with_text.select(
        "file_name", "line_no", "line", "kind", F.explode(F.array(result)).alias("_parsed")
    ).select("file_name", "line_no", "line", "kind", "_parsed.*")


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid data lines, with their file and line number."""
    return parsed.filter((F.col("kind") == "data") & F.col("reason").isNull()).select(
        "file_name", "line_no", *SALES_COLUMNS
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Data lines that fail validation, with the original text and the first failing reason."""
    return parsed.filter((F.col("kind") == "data") & F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def _line_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("line_no"), F.col("line")).cast(T.DecimalType(20, 0))


def resend_audit(lines: DataFrame) -> DataFrame:
    """Per export file: stored lines, data lines and the smallest other file with identical content.

    A file's content is fingerprinted by its line count and two independent
    order-sensitive 64-bit hashes of (line number, line) summed exactly, so
    no file is ever gathered into one task; files are then grouped by
    fingerprint, which holds one row per file.
    """
    text = strip_carriage_return(F.col("line"))
    is_data = (F.trim(text) != "") & (text != HEADER)
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_data, F.lit(1))).alias("data_lines"),
        F.sum(_line_hash(17)).alias("_h1"),
        F.sum(_line_hash(91)).alias("_h2"),
        F.min("line_no").alias("_first"),
        F.max("line_no").alias("_last"),
    )
    fingerprint = ["lines", "_h1", "_h2", "_first", "_last"]
    smallest = per_file.groupBy(*fingerprint).agg(F.min("file_name").alias("_min1"))
    with_min = per_file.join(smallest, fingerprint)
    second = (
        with_min.filter(F.col("file_name") != F.col("_min1"))
        .groupBy(*fingerprint)
        .agg(F.min("file_name").alias("_min2"))
    )
    return with_min.join(second, fingerprint, "left").select(
        "file_name",
        "lines",
        "data_lines",
        F.when(F.col("file_name") == F.col("_min1"), F.col("_min2")).otherwise(F.col("_min1")).alias("duplicate_of"),
    )
