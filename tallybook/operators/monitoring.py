"""Monitoring metrics for the event store: arrival lag, active customers and usage distribution.

The approximate reports use fixed-size, mergeable sketches that each task builds from its own
partition, so they need a single scan and minimal shuffling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from tallybook.functions.times import day_of, micros_between, format_period
from tallybook.operators.percentiles import exact_percentiles

# A quantile's rank error is at most 1 / accuracy of the group's size.
QUANTILE_ACCURACY = 10_000
# 2**14 HyperLogLog registers keep a distinct count's standard error under 1%.
SKETCH_BITS = 14
TRAILING_DAYS = 30


def arrival_lag() -> Column:
    """Return microseconds from event time to arrival; negative if the producer's clock runs ahead."""
    return micros_between(col("occurred_at"), col("received_at"))


def lag_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of arrival lag per meter and arrival month."""
    return exact_percentiles(events, ["meter", "received_month"], arrival_lag()).select(
        "meter",
        format_period("received_month").alias("received_period"),
        col("count").alias("events"),
        *(col(name).alias(f"{name}_us") for name in ("p50", "p95", "p99", "max")),
    )


def daily_lag_sketch(events: DataFrame) -> DataFrame:
    """Compute approximate percentiles of arrival lag per arrival day."""
    lags = events.select("received_day", arrival_lag().alias("lag"))
    return lags.groupBy("received_day").agg(
        count("*").alias("events"),
        *_approximate_percentiles(col("lag"), (50, 95, 99), "us"),
        F.max("lag").alias("max_us"),
    )


def usage_distribution(usage: DataFrame) -> DataFrame:
    """Compute approximate percentiles of ``monthly_usage`` per meter."""
    return usage.groupBy("meter").agg(
        count("*").alias("customer_months"),
        *_approximate_percentiles(
            col("quantity").cast("double"), (50, 90, 99), "quantity"
        ),
        F.max("quantity").alias("max_quantity"),
    )


def active_customers(
    events: DataFrame, trailing_days: int = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct customers per meter for each day and for the trailing window ending on that day."""
    daily_sketches = events.groupBy(
        "meter", day_of("occurred_at").alias("usage_day")
    ).agg(
        count("*").alias("events"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )
    meter_window = Window.partitionBy("meter").orderBy(unix_date("usage_day"))
    trailing_sketch = hll_union_agg("sketch").over(
        meter_window.rangeBetween(1 - trailing_days, 0)
    )
    return daily_sketches.select(
        "meter",
        "usage_day",
        "events",
        hll_sketch_estimate("sketch").alias("day_customers"),
        hll_sketch_estimate(trailing_sketch).alias("trailing_customers"),
    )


def rollup_freshness(freshness_log: DataFrame) -> DataFrame:
    """Compute daily latency percentiles, in milliseconds, from event storage to rollup stream visibility."""
    commits = freshness_log.filter("events > 0").withColumn(
        "stored_day", day_of("stored_at")
    )
    latency = micros_between(col("stored_at"), col("visible_at"))
    return exact_percentiles(commits, ["stored_day"], latency, col("events")).select(
        "stored_day",
        col("count").alias("events"),
        *(
            (col(name) / 1000).cast("double").alias(f"{name}_ms")
            for name in ("p50", "p95", "max")
        ),
    )


def _approximate_percentiles(
    value: Column, percentiles: tuple[int, ...], unit: str
) -> list[Column]:
    quantiles = percentile_approx(
        value, [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percent}_{unit}")
        for index, percent in enumerate(percentiles)
    ]
