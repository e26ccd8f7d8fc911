"""Queries that fit the models to the `raw_orders` table in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallymill.models import forecast, late_delivery, segments
from tallymill.plans.orders.customers import compute_rfm
from tallymill.plans.orders.dimensions import parse_orders
from tallymill.plans.orders.queries import EXTRACT_DATE
from tallymill.sources.tables import load_table

# The last six months of the extract are held out from training.
TRAINING_CUTOFF = dt.date(2024, 7, 1)
# The last two weeks of the extract are held out to backtest the forecast.
FORECAST_CUTOFF = EXTRACT_DATE - dt.timedelta(days=14)


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_orders(load_table(spark, data_dir, "raw_orders"))


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict late delivery risk for orders on or after `cutoff`, training on the earlier orders."""
    return late_delivery.backtest(_load_orders(spark, data_dir), cutoff)


def late_delivery_calibration(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and observed late delivery rates per probability bin to assess calibration."""
    return late_delivery.compute_calibration(
        late_delivery_model(spark, data_dir, cutoff)
    )


def revenue_forecast(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Forecast each department's daily revenue for the next `days` days."""
    return forecast.forecast_revenue(_load_orders(spark, data_dir), days)


def revenue_forecast_errors(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF
) -> DataFrame:
    """Backtest each department's revenue forecast, by default on the last two weeks of the extract."""
    return forecast.backtest(_load_orders(spark, data_dir), cutoff)


def customer_segments(
    spark: SparkSession, data_dir: str, report_date: dt.date = EXTRACT_DATE
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        compute_rfm(_load_orders(spark, data_dir), report_date)
    )
