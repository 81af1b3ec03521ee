"""A separate Spark application that commits to the warehouse given on the command line."""

import sys

from tallybook.session import get_session
from tallybook.sources.warehouse import Warehouse

NUM_COMMITS = 100


def increment_counter(warehouse: Warehouse) -> None:
    warehouse.retrying(
        lambda snapshot: warehouse.commit(
            snapshot, marks={"count": snapshot.marks.get("count", 0) + 1}
        )
    )


if __name__ == "__main__":
    shared = Warehouse(get_session({"spark.master": "local[1]"}), sys.argv[1])
    for _ in range(NUM_COMMITS):
        increment_counter(shared)
