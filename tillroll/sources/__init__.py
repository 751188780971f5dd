"""Readers for the input tables, always with a declared schema."""

from tillroll.sources.tables import (
    read_band_rules,
    read_export_lines,
    read_feed,
    read_sales,
    read_table,
)

__all__ = [
    "read_band_rules",
    "read_export_lines",
    "read_feed",
    "read_sales",
    "read_table",
]
