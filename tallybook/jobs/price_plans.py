"""Load price plan versions. Stored versions are immutable."""

from pyspark.sql import DataFrame

from tallybook.functions.times import utc_now
from tallybook.operators.price_plans import (
    default_submissions,
    classify_submissions,
    new_versions,
)
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import PRICE_PLANS, REFUSED_PLANS
from tallybook.sources.warehouse import Warehouse


def load_submissions(warehouse: Warehouse, submissions: DataFrame) -> DataFrame:
    """Store valid new versions, quarantine invalid ones and return the outcome of each submission."""
    base = warehouse.snapshot()
    plans = base.read(PRICE_PLANS)
    classified = materialize(classify_submissions(submissions, plans))
    warehouse.commit(
        base,
        add={
            PRICE_PLANS: new_versions(classified, plans, utc_now()),
            REFUSED_PLANS: classified.filter("outcome = 'invalid'"),
        },
    )
    return classified


def seed_defaults(warehouse: Warehouse) -> int:
    """Insert any missing default plans and return the number inserted."""
    classified = load_submissions(warehouse, default_submissions(warehouse.spark))
    return classified.filter("outcome = 'inserted'").count()
