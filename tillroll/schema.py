"""Column names and declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# The eleven columns of a sales row, in table order.
SALES_COLUMNS = [
    "transactions_id",
    "sale_date",
    "sale_time",
    "customer_id",
    "gender",
    "age",
    "category",
    "quantity",
    "price_per_unit",
    "cogs",
    "total_sale",
]

# Columns a row must have to be loaded: all but the key and total_sale.
REQUIRED_COLUMNS = [
    "sale_date",
    "sale_time",
    "customer_id",
    "gender",
    "age",
    "category",
    "quantity",
    "price_per_unit",
    "cogs",
]

# Columns the enrichment step appends to a loaded row.
DERIVED_COLUMNS = ["profit", "profit_margin", "age_group", "day_of_week"]

ENRICHED_COLUMNS = SALES_COLUMNS + DERIVED_COLUMNS

# Longest text the till accepts in these fields.
MAX_GENDER_LENGTH = 10
MAX_CATEGORY_LENGTH = 35

# A time of day as HH:mm:ss, two digits each.
SALE_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

SALES_FIELDS = [
    T.StructField("transactions_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("sale_time", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price_per_unit", T.DoubleType()),
    T.StructField("cogs", T.DoubleType()),
    T.StructField("total_sale", T.DoubleType()),
]

SALES_SCHEMA = T.StructType(SALES_FIELDS)

ENRICHED_SCHEMA = T.StructType(
    SALES_FIELDS
    + [
        T.StructField("profit", T.DoubleType()),
        T.StructField("profit_margin", T.DoubleType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
    ]
)

FEED_COLUMNS = ["feed_id", "ingested_at", "op"] + SALES_COLUMNS

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
    ]
    + SALES_FIELDS
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BAND_RULES_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
        T.StructField("rule_order", T.IntegerType()),
    ]
)
