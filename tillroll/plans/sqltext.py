"""SQL fragments for the DuckDB oracles, following the same money recipe as the jobs."""

REQUIRED = [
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

COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED)
INCOMPLETE = " OR ".join(f"{c} IS NULL" for c in REQUIRED)


def r(x: str, places: int = 2) -> str:
    """Round half away from zero via DECIMAL(38,9), as a double."""
    return f"round(TRY_CAST(({x}) AS DECIMAL(38,9)), {places})::DOUBLE"


def xs(c: str) -> str:
    """Exact sum of an amount column."""
    return f"sum(TRY_CAST({c} AS DECIMAL(24,6)))"


def mean(c: str) -> str:
    return f"({xs(c)})::DOUBLE / nullif(count({c}), 0)"


def margin(t: str = "total_sale", c: str = "cogs") -> str:
    return (
        f"CASE WHEN {t} IS NULL THEN NULL WHEN {t} = 0 THEN 0.0 "
        f"ELSE {r(f'({t} - {c}) / {t} * 100.0')} END"
    )


AGE_GROUP = (
    "CASE WHEN age < 25 THEN 'Gen Z (< 25)' WHEN age >= 25 AND age < 41 THEN 'Millennial (25-40)' "
    "WHEN age >= 41 AND age < 57 THEN 'Gen X (41-56)' ELSE 'Boomer (57+)' END"
)
HOUR = "TRY_CAST(substr(sale_time, 1, 2) AS INTEGER)"
SHIFT = f"CASE WHEN {HOUR} < 12 THEN 'Morning' WHEN {HOUR} >= 12 AND {HOUR} < 18 THEN 'Afternoon' ELSE 'Evening' END"
PRICE_TIER = (
    "CASE WHEN price_per_unit < 50 THEN 'Budget (< £50)' WHEN price_per_unit < 150 THEN 'Mid-range (£50-£150)' "
    "WHEN price_per_unit < 300 THEN 'Premium (£150-£300)' ELSE 'Luxury (£300+)' END"
)
MONTH = "strftime(sale_date, '%Y-%m')"
DAY_NUM = "CAST(dayofweek(sale_date) AS INTEGER)"

# The loaded rows: exact copies once, ids with two versions removed, incomplete rows removed.
CLEAN_SALES = f"""
versions AS (SELECT DISTINCT * FROM retail_sales),
single AS (SELECT transactions_id FROM versions GROUP BY transactions_id HAVING count(*) = 1),
s AS (
  SELECT v.* FROM versions v JOIN single USING (transactions_id)
  WHERE {COMPLETE}
)"""


def with_clean(body: str) -> str:
    """A full query over the loaded rows ``s``; ``body`` may start with more CTEs after a comma."""
    return f"WITH {CLEAN_SALES}\n{body}"
