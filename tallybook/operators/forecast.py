"""Forecast a month's usage from its first days."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    date_add,
    day,
    expr,
    greatest,
    last_day,
    lit,
    try_divide,
    when,
)

from tallybook.functions.cutoffs import received_by, occurred_in_months
from tallybook.functions.money import total
from tallybook.operators import regression
from tallybook.operators.groups import preceding_rows_window
from tallybook.operators.rollup import METER_MONTH_KEY, monthly_usage
from tallybook.periods import Period
from tallybook.sources.scratch import materialize

OBSERVED_DAYS = 10
# Per-month exponential decay factor for weighting history in the customer's baseline usage rate.
MONTHLY_DECAY = 0.7
PRIOR_STRENGTH = 20.0

# The target is log growth, ln(1 + final) - ln(1 + seen), and the features use the same scale.
_FEATURES = {
    "straight_growth": "log1p(seen * days / days_seen) - log1p(seen)",
    "blended_growth": "log1p(seen + usual_size * usual_rate * (days - days_seen)) - log1p(seen)",
    "size_surprise": "log1p(usual_size) - log1p(seen / seen_events)",
    "log_events": "ln(seen_events)",
    "has_history": "double(past_events > 0)",
    "is_new_customer": "double(past_months = 0)",
}


def forecast_month(
    events: DataFrame, period: Period, observed_days: int = OBSERVED_DAYS
) -> DataFrame:
    """Return ``seen_quantity`` after ``observed_days`` days and a month-end forecast per customer and meter.

    Only events received by then are used. A ridge regression trained on earlier months learns how
    to weight the month-to-date run rate against the customer's baseline rate. The coefficients are
    regularized toward a simple blend of the two rates, and deviate from that prior only as far as
    the training data supports.
    """
    cutoff = period.start + timedelta(days=observed_days, microseconds=-1)
    known_events = events.filter(
        received_by(cutoff) & (col("usage_month") <= period.first_day)
    )
    features = materialize(_build_month_features(known_events, period, observed_days))
    is_current = col("usage_month") == period.first_day
    training = features.filter(~is_current)
    current = features.filter(is_current)

    prior = dict.fromkeys(["1", *_FEATURES], 0.0) | {"blended_growth": 1.0}
    predicted = current.withColumn(
        "prediction", regression.fit(training, "growth", prior, PRIOR_STRENGTH)
    )
    return predicted.selectExpr(
        "customer_id",
        "meter",
        "seen_quantity",
        "seen + (1 + seen) * expm1(greatest(prediction, 0)) as forecast_quantity",
    )


def with_actuals(forecasts: DataFrame, events: DataFrame, period: Period) -> DataFrame:
    """Add ``actual_quantity`` per customer and meter to evaluate the forecasts after the month ends."""
    actuals = monthly_usage(events.filter(occurred_in_months(period)))
    join_keys = ["customer_id", "meter"]
    return forecasts.join(
        actuals.selectExpr(*join_keys, "quantity as actual_quantity"), join_keys
    )


def _build_month_features(
    events: DataFrame, period: Period, observed_days: int
) -> DataFrame:
    """Build each month's features as of day ``observed_days``, labelled with the subsequent ``growth``."""

    def received_by_observation_cutoff(month_offset: int):
        cutoff_day = date_add(add_months("usage_month", month_offset), observed_days)
        return col("received_day") < cutoff_day

    is_observed = received_by_observation_cutoff(0)
    is_settled = received_by_observation_cutoff(1)
    usage = monthly_usage(
        events,
        total(when(is_observed, col("quantity"))).alias("seen_quantity"),
        count_if(is_observed).alias("seen_events"),
        total(when(is_settled, col("quantity"))).cast("double").alias("settled"),
        count_if(is_settled).alias("settled_events"),
    ).withColumn("month_no", expr("year(usage_month) * 12 + month(usage_month)"))
    weight = F.pow(
        lit(MONTHLY_DECAY), period.year * 12 + period.month - col("month_no")
    )
    tenure_months = col("month_no") - F.min("month_no").over(
        Window.partitionBy("customer_id")
    )

    def decayed_history_sum(name: str) -> Column:
        weighted_sum = F.sum(col(name) * weight).over(
            preceding_rows_window(["customer_id", "meter"], ["month_no"])
        )
        return coalesce(try_divide(weighted_sum, weight * MONTHLY_DECAY), lit(0))

    with_history = usage.repartition("customer_id").withColumns(
        {
            "seen": col("seen_quantity").cast("double"),
            "days_seen": lit(observed_days),
            "days": greatest(day(last_day("usage_month")), lit(observed_days)),
            "past": decayed_history_sum("settled"),
            "past_events": decayed_history_sum("settled_events"),
            "past_months": (1 - F.pow(lit(MONTHLY_DECAY), tenure_months))
            / (1 - MONTHLY_DECAY),
        }
    )
    return (
        with_history.filter("seen_events > 0")
        .selectExpr(
            "*",
            "(seen + past) / (seen_events + past_events) as usual_size",
            "(seen_events + past_events) / (days_seen + 30 * past_months) as usual_rate",
        )
        .selectExpr(
            *METER_MONTH_KEY,
            "seen_quantity",
            "seen",
            "log1p(quantity) - log1p(seen) as growth",
            *(f"{sql} as {name}" for name, sql in _FEATURES.items()),
        )
    )
