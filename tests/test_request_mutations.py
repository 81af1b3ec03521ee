"""Fuzz request validation with randomly mutated valid bodies, using Python's strict JSON parser as the reference."""

import json
import random
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from tallybook.functions.times import as_utc
from tallybook.operators.requests import validate_requests, deliveries
from tallybook.sources.tables import INGEST_REQUESTS
from tests.builders import make_table_df, make_request, sent_event, to_sorted_tuples

MUTATION_TOKENS = [
    *'"\\{}[],:.-+eE0159 \n\tZT\0\x0c\ufeff٣',
    "null",
    "true",
    "NaN",
    "\\u0041",
    '\\"',
    "e-7",
    *[""] * 8,
]


def name(value, pattern):
    if not (isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)):
        raise ValueError(value)
    return value


def quantity(value):
    if not isinstance(value, Decimal):
        value = Decimal(name(value, r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"))
    if value and not (
        Decimal("0.000001") <= value < 10**14 and Fraction(value) * 10**6 % 1 == 0
    ):
        raise ValueError(value)
    return value


def typed(event):
    if not isinstance(event, dict) or event.keys() != sent_event().keys():
        raise ValueError(event)
    occurred_at = name(
        event["occurred_at"],
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)",
    )
    return (
        name(event["event_id"], r"[\w.:-]{1,200}"),
        name(event["customer_id"], r"[\w.-]{1,64}"),
        name(event["meter"], r"[\w.-]{1,64}"),
        quantity(event["quantity"]),
        as_utc(datetime.fromisoformat(occurred_at)),
    )


def parse_expected_events(row):
    try:
        match row["endpoint"], json.loads(
            row["body"], parse_float=Decimal, parse_int=Decimal
        ):
            case "single", event:
                return [typed(event)]
            case "batch", {"events": list(events), **others} if not others:
                return list(map(typed, events))
    except ValueError:
        pass
    return []


def make_mutated_request(rng, request_id):
    def make_random_event():
        occurred_at = rng.choice(
            ["2024-02-29T23:59:59.123Z", "2026-10-31T10:00:00+05:30"]
        )
        return sent_event(
            "a:1",
            quantity=rng.choice(["1.5", 12.25, "1e2", 10**14 - 1]),
            occurred_at=occurred_at,
        )

    row = make_request(
        request_id,
        rng.choice([make_random_event(), [make_random_event(), make_random_event()]]),
    )
    offset = rng.randrange(len(row["body"]) + 1)
    return row | {
        "body": row["body"][:offset]
        + rng.choice(MUTATION_TOKENS)
        + row["body"][offset + rng.randrange(3) :]
    }


def test_accepted_events_match_reference_parser(spark):
    rng = random.Random(5)
    rows = [make_mutated_request(rng, request_id) for request_id in range(10_000)]
    expected = {
        row["request_id"]: events
        for row in rows
        if (events := parse_expected_events(row))
    }

    accepted = deliveries(
        validate_requests(make_table_df(spark, INGEST_REQUESTS, rows))
    )
    actual = defaultdict(list)
    for request_id, _, *event in to_sorted_tuples(
        accepted, "request_id", "event_no", *sent_event()
    ):
        actual[request_id].append(tuple(event))
    assert len(expected) > 500
    assert actual == expected
