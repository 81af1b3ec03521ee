"""Routing of late events, which arrive after their billing month has been closed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.cutoffs import received_after
from tallybook.operators.invoicing import late_events
from tallybook.sources.tables import LATE_EVENTS, USAGE_EVENTS
from tallybook.sources.warehouse import TableChanges, Snapshot, Warehouse
from tallybook.streaming import runner

_STREAM_NAME = "late_event_stream"


def start_late_routing(
    warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Write stored events that missed their billing period's cutoff to ``LATE_EVENTS``.

    A period close is committed after its cutoff, so events that were already processed may become late.
    After each close, events received since its cutoff are re-evaluated.
    """

    def build_changes(batch_df: DataFrame, snapshot: Snapshot) -> TableChanges:
        closes = snapshot.calendar().closes
        late_df = late_events(batch_df, closes)
        if _STREAM_NAME in snapshot.marks:
            prev_snapshot = warehouse.snapshot(snapshot.marks[_STREAM_NAME]["version"])
            if new_closes := closes[len(prev_snapshot.calendar().closes) :]:
                events_to_recheck = prev_snapshot.read(
                    USAGE_EVENTS, received_after(new_closes[0].cutoff)
                )
                late_df = late_df.union(late_events(events_to_recheck, closes))
        return {LATE_EVENTS: late_df}

    return runner.follow(warehouse, _STREAM_NAME, build_changes, interval)
