"""Predict at close time which customers will have late-arriving usage for the month."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tallybook.functions.cutoffs import billing_month, covered_by, occurred_in_months
from tallybook.operators import regression
from tallybook.operators.groups import preceding_rows_window, running_window
from tallybook.periods import Close
from tallybook.sources.literal import create_literal_df
from tallybook.sources.scratch import materialize

PRIOR_STRENGTH = 2.0

# Most features estimate this month's delayed event count from the customer's historical delay rate.
_FEATURES = {
    "log_events": "ln(on_time_events)",
    "hour_slow": "log1p(on_time_events * hour_slow_so_far / events_so_far)",
    "day_slow": "log1p(on_time_events * day_slow_so_far / events_so_far)",
    "missed_before": "log1p(on_time_events * late_before / (events_so_far - on_time_events + 5))",
    "slower_than_grace": "log1p(slower_than_grace)",
    "log_grace": "log1p(grace_seconds / 3600)",
}
# The prior assumes late usage is rare, but more likely for customers with high event volume or arrival lag.
_PRIOR = dict.fromkeys(_FEATURES, 0.5) | {"1": -4.0, "log_grace": 0.0}


def predict_late_usage(events: DataFrame, closes: Sequence[Close]) -> DataFrame:
    """Predict the probability of late usage for the last close's month, per customer billed on time in it.

    Only events received by that close's cutoff are used. A logistic regression trained on earlier
    closes relates each customer's arrival lag to whether they went on to send late usage. The prior
    allows customers to be ranked even at the first close, when there is no training data.
    """
    latest_close = closes[-1]
    features = materialize(
        _build_close_features(events.filter(covered_by(latest_close)), closes)
    )
    is_current = col("usage_month") == latest_close.period.first_day
    training = features.filter(~is_current)
    current = features.filter(is_current)

    probability = regression.fit(
        training, "label", _PRIOR, PRIOR_STRENGTH, logistic=True
    )
    return current.select(
        "customer_id", "on_time_events", probability.alias("late_probability")
    )


def with_outcomes(
    probabilities: DataFrame, events: DataFrame, close: Close
) -> DataFrame:
    """Add ``had_late_usage`` to evaluate the predictions after the late events have arrived."""
    late_events = events.filter(occurred_in_months(close.period) & ~covered_by(close))
    late_customers = late_events.select(
        "customer_id", lit(True).alias("had_late_usage")
    ).distinct()
    return probabilities.join(late_customers, "customer_id", "left").fillna(
        False, ["had_late_usage"]
    )


def _build_close_features(events: DataFrame, closes: Sequence[Close]) -> DataFrame:
    """Build features per customer and closed month as of cutoff, labelled by whether late usage followed."""
    grace_periods = create_literal_df(
        events.sparkSession,
        [
            (c.period.first_day, (c.cutoff - c.period.end) // timedelta(seconds=1))
            for c in closes
        ],
        "usage_month date, grace_seconds bigint",
    )
    monthly_stats = (
        events.join(grace_periods, "usage_month")
        .withColumns(
            {
                "billing_month": billing_month(closes),
                "lag": (col("received_at") - col("occurred_at")).cast("long"),
            }
        )
        .withColumn("on_time", col("billing_month") == col("usage_month"))
        .groupBy("customer_id", "usage_month", "grace_seconds")
        .agg(
            expr("count_if(on_time) as on_time_events"),
            expr("count_if(on_time and lag > 3600) as hour_slow"),
            expr("count_if(on_time and lag > 86400) as day_slow"),
            expr("count_if(on_time and lag > grace_seconds) as slower_than_grace"),
            expr("count_if(billing_month = add_months(usage_month, 1)) as billed_next"),
            expr("double(not bool_and(on_time)) as label"),
        )
    )
    cumulative_window = running_window(["customer_id"], ["usage_month"])
    preceding_window = preceding_rows_window(["customer_id"], ["usage_month"])
    with_history = monthly_stats.withColumns(
        {
            "events_so_far": F.sum("on_time_events").over(cumulative_window),
            "hour_slow_so_far": F.sum("hour_slow").over(cumulative_window),
            "day_slow_so_far": F.sum("day_slow").over(cumulative_window),
            "late_before": coalesce(
                F.sum("billed_next").over(preceding_window), lit(0)
            ),
        }
    )
    return with_history.filter("on_time_events > 0").selectExpr(
        "customer_id",
        "usage_month",
        "on_time_events",
        "label",
        *(f"double({sql}) as {name}" for name, sql in _FEATURES.items()),
    )
