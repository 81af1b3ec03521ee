"""Prediction and anomaly detection queries based on historical usage."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import anomalies, forecast, late_risk
from tallybook.sources.tables import USAGE_EVENTS
from tallybook.sources.warehouse import open_tables


def month_end_usage_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast the first open month's usage from its first ten days, with actuals for comparison."""
    tables = open_tables(spark, location)
    events = tables.read(USAGE_EVENTS)
    period = tables.calendar().upcoming().period
    return forecast.with_actuals(
        forecast.forecast_month(events, period), events, period
    )


def late_usage_risk(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's late usage probability as of the latest close, with the actual outcome."""
    tables = open_tables(spark, location)
    events = tables.read(USAGE_EVENTS)
    calendar = tables.calendar()
    latest_close = calendar.latest
    probabilities = late_risk.predict_late_usage(events, calendar.closes)
    return late_risk.with_outcomes(probabilities, events, latest_close)


def usage_anomaly_review(spark: SparkSession, location: str) -> DataFrame:
    """Flag daily anomalies that suggest a faulty counter or runaway usage, for review before a close."""
    return anomalies.detect_daily_anomalies(
        open_tables(spark, location).read(USAGE_EVENTS)
    )
