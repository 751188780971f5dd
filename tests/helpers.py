import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

from tillroll.schema import SALES_SCHEMA


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return tuple(v) if isinstance(v, list) else v


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(v) for v in r) for r in rel.fetchall())


def sales_frame(spark, csv_text: str) -> DataFrame:
    """Sales rows from CSV text with the 11 sales columns (empty field = null)."""
    lines = [ln for ln in csv_text.strip().splitlines()[1:]]
    rows = []
    for ln in lines:
        f = [x if x != "" else None for x in ln.split(",")]
        rows.append(
            (
                int(f[0]) if f[0] else None,
                dt.date.fromisoformat(f[1]) if f[1] else None,
                f[2],
                int(f[3]) if f[3] else None,
                f[4],
                int(f[5]) if f[5] else None,
                f[6],
                int(f[7]) if f[7] else None,
                float(f[8]) if f[8] else None,
                float(f[9]) if f[9] else None,
                float(f[10]) if f[10] else None,
            )
        )
    return spark.createDataFrame(rows, SALES_SCHEMA)
