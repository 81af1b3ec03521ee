"""Test request validation with synthetic bodies, most of which are intentionally invalid."""

import json
from decimal import Decimal

import pytest

from tallybook.operators.requests import (
    validate_requests,
    deliveries,
    explode_validation_errors,
)
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import INGEST_REQUESTS
from tests.builders import at, make_table_df, make_request, sent_event, to_sorted_tuples

VALID_EVENT_JSON = json.dumps(sent_event())


def make_event_with_raw_field(field, raw_json):
    return json.dumps(sent_event(**{field: "@"})).replace('"@"', raw_json)


def make_nested_json(inner_json, num_wrappers=1100):
    return '[1,{"]\\"":' * num_wrappers + inner_json + ',"b":{}},[]]' * num_wrappers


VALID_QUANTITIES = {
    "0.1": "0.1",
    "12345678901234.000001": "12345678901234.000001",
    '"99999999999999.999999"': "99999999999999.999999",
    "1.2345678901234000001e13": "12345678901234.000001",
    '"1E+2"': "100",
    "100e-8": "0.000001",
    "1." + "0" * 60: "1",
    "-0.0": "0",
    "0e99999999999999999999": "0",
    '"\\u0031"': "1",
}
INVALID_QUANTITIES = [
    *(
        "-1",
        "0.0000001",
        "1e14",
        "99999999999999.9999995",
        "1." + "0" * 60 + "1",
        "1e-999999999",
    ),
    *("1.0000000000000000001e0", "true", "null", "[1]"),
    *('"NaN"', '""', '" 1"', '"+1"', '"01"', '"1."', '".5"'),
]
VALID_TIMESTAMPS = {
    "2026-01-10T12:00:00.1234569999999Z": "2026-01-10 12:00:00.123456",
    "2026-01-01T00:00:00+05:30": "2025-12-31 18:30",
    "2024-02-29T23:59:59.5-23:59": "2024-03-01 23:58:59.5",
    "2026-03-08T02:30:00-00:00": "2026-03-08 02:30",
}
INVALID_TIMESTAMPS = [
    *(
        "2026-01-10T12:00:00",
        "2026-01-10 12:00:00Z",
        "2026-01-10T12:00Z",
        "2026-01-10T12:00:00z",
    ),
    *(
        "2026-02-29T12:00:00Z",
        "2026-01-10T24:00:00Z",
        "2026-01-10T12:00:60Z",
        "2026-01-10T12:00:00.Z",
    ),
    *(
        "2026-01-10T12:00:00+0530",
        "2026-01-10T12:00:00Z\n",
        "9999-12-31T23:59:59-01:00",
    ),
]
INVALID_IDS = [17, "", "a b", "a\n", "é", "a" * 201]
SINGLE_REQUEST_CASES = {
    **{
        body: [(0, "body")]
        for body in (
            None,
            "",
            "null",
            "7",
            f"[{VALID_EVENT_JSON}]",
            VALID_EVENT_JSON[:-1],
            VALID_EVENT_JSON[:-1] + ",}",
        )
    },
    **{
        VALID_EVENT_JSON + suffix: [(0, "body")]
        for suffix in (" x", VALID_EVENT_JSON, "]", ",1]", "\0")
    },
    **{
        make_event_with_raw_field("quantity", raw): [(0, "body")]
        for raw in ("NaN", "01", "1.", "+1", "0x1")
    },
    **{
        make_event_with_raw_field("meter", raw): [(0, "body")]
        for raw in ("'m'", '"a\tb"', '"\\x41"')
    },
    **{make_event_with_raw_field("quantity", raw): [] for raw in VALID_QUANTITIES},
    **{
        make_event_with_raw_field("quantity", raw): [(1, "quantity")]
        for raw in INVALID_QUANTITIES
    },
    **{
        make_event_with_raw_field("occurred_at", json.dumps(text)): []
        for text in VALID_TIMESTAMPS
    },
    **{
        make_event_with_raw_field("occurred_at", json.dumps(text)): [(1, "occurred_at")]
        for text in INVALID_TIMESTAMPS
    },
    **{
        make_event_with_raw_field("event_id", json.dumps(event_id)): [(1, "event_id")]
        for event_id in INVALID_IDS
    },
    make_event_with_raw_field("event_id", json.dumps(":" * 200)): [],
    make_event_with_raw_field("customer_id", '"a:b"'): [(1, "customer_id")],
    make_event_with_raw_field("meter", json.dumps("m" * 65)): [(1, "meter")],
    make_event_with_raw_field("note", "null"): [(1, "unknown_field")],
    make_event_with_raw_field("note", json.dumps('"quantity": 5,')): [
        (1, "unknown_field")
    ],
    make_event_with_raw_field("note", "1" * 1100 + "." + "2" * 1100): [
        (1, "unknown_field")
    ],
    make_event_with_raw_field("note", "[" * 900 + "]" * 900): [(1, "unknown_field")],
    **{
        make_event_with_raw_field("note", "[" * n + "]" * n): [(1, "unknown_field")]
        for n in (998, 999, 1100, 50_000)
    },
    **{
        make_event_with_raw_field("note", "[" * 1100 + "]" * n): [(0, "body")]
        for n in (0, 1000, 1099, 1101, 1300)
    },
    **{
        make_event_with_raw_field("note", make_nested_json(inner_json)): [
            (1, "unknown_field")
        ]
        for inner_json in ("null", '"[{"', make_nested_json("1", 49))
    },
    **{
        make_event_with_raw_field("note", make_nested_json(inner_json)): [(0, "body")]
        for inner_json in ("", "01", "[}", "[][]", "[1,]", '"')
    },
    **{
        make_event_with_raw_field(
            "note", "[" * n + make_nested_json("1") * 2 + "]" * n
        ): [(0, "body")]
        for n in (97, 98, 99)
    },
    make_event_with_raw_field("note", '"' + '\\"' * 200_000): [(0, "body")],
    make_event_with_raw_field("meter", make_nested_json("1")): [(1, "meter")],
    make_event_with_raw_field("meter", "1" * 1100): [(1, "meter")],
    VALID_EVENT_JSON.replace("customer_id", "meter"): [(0, "body")],
    VALID_EVENT_JSON.replace("{", '{"meter": "calls", '): [(0, "body")],
    VALID_EVENT_JSON.replace("meter", "Meter"): [(1, "meter"), (1, "unknown_field")],
    f"\n {VALID_EVENT_JSON}\r\n": [],
    "{}": [(1, field) for field in sorted(sent_event())],
}
BATCH_REQUEST_CASES = {
    **{
        body: [(0, "body")]
        for body in (
            VALID_EVENT_JSON,
            "{}",
            '{"events":[]}',
            '{"events":null}',
            '{"events":"[1]"}',
        )
    },
    f'{{"events":{VALID_EVENT_JSON}}}': [(0, "body")],
    f'{{"events":[{VALID_EVENT_JSON}],"source":null}}': [(0, "body")],
    f'{{"events":[{VALID_EVENT_JSON},]}}': [(0, "body")],
    '{"events":[null]}': [(1, "not_object")],
    f'{{"events":[{VALID_EVENT_JSON},{make_nested_json("1")},{VALID_EVENT_JSON}]}}': [
        (2, "not_object")
    ],
    f'{{"events":[{VALID_EVENT_JSON},[],{json.dumps(VALID_EVENT_JSON)}]}}': [
        (2, "not_object"),
        (3, "not_object"),
    ],
    f'{{ "ev\\u0065nts" : [ {VALID_EVENT_JSON} , {VALID_EVENT_JSON} ] }}': [],
}
CASES = [("single", *case) for case in SINGLE_REQUEST_CASES.items()] + [
    ("batch", *case) for case in BATCH_REQUEST_CASES.items()
]
BODIES = [body for _, body, _ in CASES]


@pytest.fixture(scope="module", params=["plain keys", "escaped keys"])
def checked(request, spark):
    """Validate all cases. Escaped keys are equivalent JSON, but force every body onto the slow parsing path."""
    key = '"quantity":' if request.param == "plain keys" else '"qua\\u006Etity":'
    rows = [
        {
            "request_id": request_id,
            "received_at": at("2026-01-11"),
            "endpoint": endpoint,
        }
        | {"body": body and body.replace('"quantity":', key)}
        for request_id, (endpoint, body, _) in enumerate(CASES)
    ]
    return materialize(validate_requests(make_table_df(spark, INGEST_REQUESTS, rows)))


def test_each_body_produces_expected_validation_errors(checked):
    errors = to_sorted_tuples(explode_validation_errors(checked))
    actual = [
        (*case[:2], [e[1:] for e in errors if e[0] == request_id])
        for request_id, case in enumerate(CASES)
    ]
    assert [case for case in actual if case not in CASES] == []


def test_valid_quantities_and_timestamps_parse_to_expected_values(checked):
    events = {BODIES[row.request_id]: row for row in deliveries(checked).collect()}
    assert {
        raw: events[make_event_with_raw_field("quantity", raw)].quantity
        for raw in VALID_QUANTITIES
    } == {raw: Decimal(value) for raw, value in VALID_QUANTITIES.items()}
    assert {
        text: events[
            make_event_with_raw_field("occurred_at", json.dumps(text))
        ].occurred_at
        for text in VALID_TIMESTAMPS
    } == {text: at(utc) for text, utc in VALID_TIMESTAMPS.items()}


def test_batch_is_atomic_and_limited_to_5000_events(spark):
    full_batch = [sent_event(f"e{i}") for i in range(5000)]
    bodies = [
        full_batch,
        full_batch + [sent_event()],
        full_batch + [sent_event("")],
        [sent_event(), sent_event("")],
    ]
    rows = [make_request(i, body) for i, body in enumerate(bodies)] + [
        make_request(4, VALID_EVENT_JSON, endpoint="other")
    ]
    validated_df = materialize(
        validate_requests(make_table_df(spark, INGEST_REQUESTS, rows))
    )
    outcomes = [
        outcome
        for _, outcome in to_sorted_tuples(validated_df, "request_id", "outcome")
    ]
    assert outcomes == ["ok", "too_large", "invalid", "invalid", "invalid"]
    assert deliveries(validated_df).count() == 5000
