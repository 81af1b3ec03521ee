"""Detect anomalous daily usage for review before billing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    median,
    percentile_approx,
    try_divide,
)

from tallybook.operators.groups import running_window
from tallybook.operators.rollup import METER_DAY_KEY, daily_totals
from tallybook.sources.scratch import materialize

MIN_SCORE = 3.5
MIN_BASELINE_RATIO = 5
# Weight of the peer baseline (all of a meter's customers), in days of a customer's own history.
PEER_WEIGHT_DAYS = 1

_SERIES_KEY = ["customer_id", "meter"]
# Factors that convert a median absolute deviation and an interquartile range to a standard deviation.
_MAD_TO_SIGMA = 1.4826
_IQR_TO_SIGMA = 0.7413
# Floor on the spread, so that even a constant series tolerates about 25% variation.
_MIN_SPREAD = 0.25


def detect_daily_anomalies(
    events: DataFrame,
    min_score: float = MIN_SCORE,
    min_baseline_ratio: float = MIN_BASELINE_RATIO,
) -> DataFrame:
    """Return the days on which a customer's meter spikes or is stuck at zero, with the likely cause.

    The baseline is the log-scale median of the days with usage, which makes it robust to outliers. It is a
    weighted average of the customer's baseline (by ``own_weight``) and that of all the meter's customers.
    ``score`` is the number of robust standard deviations above the baseline. A spike is a ``faulty_counter``
    if event size explains more of the excess than event count does, and ``runaway_use`` otherwise.

    A day whose events are all zero is ``stuck_at_zero`` if the meter has usage on other days and the day is
    part of an improbably long run of zeros. Its score expresses that probability in standard deviations.
    The windows run over daily totals, one row per calendar day.
    """
    daily_usage = materialize(
        daily_totals(events, count_if(col("quantity") == 0).alias("zeros")).selectExpr(
            *METER_DAY_KEY,
            "quantity",
            "events",
            "ln(quantity) as level",
            "if(quantity > 0, ln(events), null) as pace",
            "if(quantity > 0, events, 0) as events_in_use",
            "if(quantity > 0, zeros, 0) as zeros_in_use",
            "zeros",
        )
    )
    weighted_baselines = {
        f"normal_{name}": expr(
            f"own_weight * own_{name} + (1 - own_weight) * peer_{name}"
        )
        for name in ("level", "pace", "spread", "zero_share")
    }
    scored = (
        _with_customer_baseline(daily_usage)
        .join(_compute_peer_baseline(daily_usage), "meter")
        .withColumns(weighted_baselines)
        .withColumn("excess", col("level") - col("normal_level"))
        .selectExpr(
            *METER_DAY_KEY,
            "quantity",
            "events",
            "own_weight",
            "exp(normal_level) as normal_quantity",
            "if(quantity = 0, 0, exp(excess)) as times_normal",
            "if(quantity = 0, sqrt(-2 * zeros_in_a_row * ln(greatest(normal_zero_share, peer_zero_share))),"
            f" excess / greatest(normal_spread, {_MIN_SPREAD})) as score",
            "case when quantity = 0 then 'stuck_at_zero'"
            " when pace - normal_pace < excess / 2 then 'faulty_counter'"
            " else 'runaway_use' end as likely_cause",
        )
    )
    is_spike_or_zero = (col("times_normal") >= min_baseline_ratio) | (
        col("quantity") == 0
    )
    return scored.filter(
        (col("score") >= min_score)
        & is_spike_or_zero
        & col("normal_quantity").isNotNull()
    )


def _with_customer_baseline(daily_usage: DataFrame) -> DataFrame:
    """Add baseline statistics per customer and meter.

    A day cannot serve as its own baseline, so ``own_weight`` is zero when there is only one day of usage.
    """
    series_window = Window.partitionBy(_SERIES_KEY)
    other_day_count = greatest(count("level").over(series_window) - 1, lit(0))
    with_median = daily_usage.withColumns(
        {
            "own_level": median("level").over(series_window),
            "days_in_use": count("level").over(
                running_window(_SERIES_KEY, ["usage_day"])
            ),
        }
    )
    zero_run_window = Window.partitionBy(*_SERIES_KEY, "days_in_use")
    zero_share_cols = ("zeros_in_use", "events_in_use")
    return with_median.withColumns(
        {
            "own_weight": other_day_count / (other_day_count + PEER_WEIGHT_DAYS),
            "own_pace": median("pace").over(series_window),
            "own_spread": median(F.abs(col("level") - col("own_level"))).over(
                series_window
            )
            * _MAD_TO_SIGMA,
            "own_zero_share": try_divide(
                *(F.sum(name).over(series_window) for name in zero_share_cols)
            ),
            "zeros_in_a_row": F.sum(col("events") - col("events_in_use")).over(
                zero_run_window
            ),
        }
    )


def _compute_peer_baseline(daily_usage: DataFrame) -> DataFrame:
    quartiles = percentile_approx("level", [0.25, 0.5, 0.75])
    return daily_usage.groupBy("meter").agg(
        quartiles[1].alias("peer_level"),
        percentile_approx("pace", 0.5).alias("peer_pace"),
        ((quartiles[2] - quartiles[0]) * _IQR_TO_SIGMA).alias("peer_spread"),
        ((F.sum("zeros") + 1) / (F.sum("events") + 2)).alias("peer_zero_share"),
    )
