"""Approximate and learned customer models over the loaded sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import models
from tillroll.plans.reports import loaded_sales


def approx_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM quintile scores from approximate cut points, within one of the exact scores."""
    return models.approx_rfm_scores(loaded_sales(spark, source_dir))


def rfm_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers clustered into four groups on standardised recency, frequency and spend."""
    return models.rfm_kmeans(loaded_sales(spark, source_dir), k=4)


def daily_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue forecast for the month after the history."""
    return models.forecast_daily_revenue(loaded_sales(spark, source_dir))
