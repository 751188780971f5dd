"""Bands that label rows: age group, shift, price tier and buyer segment.

A band list is ordered; the first band whose half-open range
``[lower, upper)`` holds the value wins, and a missing bound is unbounded.
The fixed lists below are the labels the reports publish; the same rules
are also stored in the ``band_rules`` table and can be read from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Band = tuple[str, float | None, float | None]

# Age groups (years): under 25, 25-40, 41-56, 57 and over.
AGE_GROUPS: list[Band] = [
    ("Gen Z (< 25)", None, 25),
    ("Millennial (25-40)", 25, 41),
    ("Gen X (41-56)", 41, 57),
    ("Boomer (57+)", 57, None),
]

# Shifts by hour of sale: before noon, noon to 17:59:59, from 18:00.
SHIFTS: list[Band] = [
    ("Morning", None, 12),
    ("Afternoon", 12, 18),
    ("Evening", 18, None),
]

# Price tiers by unit price in pounds.
PRICE_TIERS: list[Band] = [
    ("Budget (< £50)", None, 50),
    ("Mid-range (£50-£150)", 50, 150),
    ("Premium (£150-£300)", 150, 300),
    ("Luxury (£300+)", 300, None),
]

# Buyer segments by number of purchases.
BUYER_SEGMENTS: list[Band] = [
    ("1 - One-time buyer", 1, 2),
    ("2-3 - Occasional buyer", 2, 4),
    ("4-6 - Regular buyer", 4, 7),
    ("7+ - Loyal buyer", 7, None),
]


def _in_band(value: Column, lower: float | None, upper: float | None) -> Column:
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (value >= F.lit(lower))
    if upper is not None:
        cond = cond & (value < F.lit(upper))
    return cond


def band(value: Column | str, bands: Sequence[Band], last_is_default: bool = True) -> Column:
    """Label of the first matching band.

    With ``last_is_default`` the last band also catches everything the
    earlier ones miss, nulls included, like a ``CASE ... ELSE`` chain;
    otherwise an unmatched value gets null.
    """
    v = F.col(value) if isinstance(value, str) else value
    if not bands:
        return F.lit(None).cast("string")
    body = bands[:-1] if last_is_default else bands
    expr = None
    for label, lower, upper in body:
        cond = _in_band(v, lower, upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if last_is_default:
        last = F.lit(bands[-1][0])
        return last if expr is None else expr.otherwise(last)
    return expr.otherwise(F.lit(None).cast("string"))


def age_group(age: Column | str = "age") -> Column:
    return band(age, AGE_GROUPS)


def shift(hour: Column) -> Column:
    return band(hour, SHIFTS)


def price_tier(price: Column | str = "price_per_unit") -> Column:
    return band(price, PRICE_TIERS)


def buyer_segment(purchases: Column | str) -> Column:
    return band(purchases, BUYER_SEGMENTS)


def listed_rules(rules: DataFrame) -> Column:
    """All band rules (kind, label, lower_bound, upper_bound, rule_order) as one sorted array, read once per job."""
    rule = F.struct("rule_order", "label", "kind", "lower_bound", "upper_bound")
    return rules.select(F.sort_array(F.collect_set(rule))).scalar()


def band_by_rules(value: Column | str, rules: Column, kind: str) -> Column:
    """Label of the first rule of ``kind`` that holds for the value; null if none does."""
    v = F.col(value) if isinstance(value, str) else value

    def holds(rule: Column) -> Column:
        above = rule.lower_bound.isNull() | (v >= rule.lower_bound)
        return (rule.kind == kind) & above & (rule.upper_bound.isNull() | (v < rule.upper_bound))

    return F.get(F.filter(rules, holds), 0).label
