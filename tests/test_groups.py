"""Test skew-safe operators against brute-force results, with tasks small enough to force group splitting."""

import hashlib
import itertools
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tallybook.operators.digest import compute_bucket_checksums, compute_set_digests
from tallybook.operators.groups import first_per_key, last_per_key, running_sum
from tallybook.operators.percentiles import exact_percentiles
from tallybook.sources.literal import create_literal_df
from tests.builders import to_sorted_tuples


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    keys = (
        ["hot"] * 300
        + ["warm"] * 51
        + ["pair"] * 2
        + ["alone"]
        + [f"k{n % 9}" for n in range(99)]
    )
    amounts = [0, 0, 7, 7, 7, -1, 2**55, -(2**55)] * 15 + list(
        range(10**6, 10**6 + 500)
    )
    rows = [(key, i, rng.choice(amounts)) for i, key in enumerate(keys)]
    return rng.sample(rows, len(rows))


def make_amounts_df(spark, rows):
    return create_literal_df(spark, rows, "key string, turn int, amount bigint")


def group_amounts_by_key(rows):
    return {
        key: [row[2] for row in group]
        for key, group in itertools.groupby(sorted(rows), lambda row: row[0])
    }


@pytest.mark.parametrize("rows_per_task", [20, 1000])
def test_running_sum_is_independent_of_group_splitting(spark, skewed, rows_per_task):
    result = running_sum(
        make_amounts_df(spark, skewed),
        ["key"],
        ["turn"],
        "amount",
        "so_far",
        rows_per_task,
    )
    expected = [
        total
        for amounts in group_amounts_by_key(skewed).values()
        for total in itertools.accumulate(amounts)
    ]
    assert [
        row[-1] for row in to_sorted_tuples(result, "key", "turn", "so_far")
    ] == expected


def test_first_and_last_rows_per_key(spark, skewed):
    df = make_amounts_df(spark, skewed)
    groups = group_amounts_by_key(skewed).items()
    assert to_sorted_tuples(first_per_key(df, ["key"], ["turn"]), "key", "amount") == [
        (k, v[0]) for k, v in groups
    ]
    assert to_sorted_tuples(last_per_key(df, ["key"], ["turn"]), "key", "amount") == [
        (k, v[-1]) for k, v in groups
    ]


@pytest.mark.parametrize("copies", [1, 3])
def test_exact_percentiles_match_brute_force(spark, skewed, copies):
    expected = []
    for key, amounts in group_amounts_by_key(skewed).items():
        values = sorted(amounts * copies)
        percentiles = [
            values[round(Fraction(percent, 100) * (len(values) - 1))]
            for percent in (95, 99)
        ]
        expected.append(
            (
                key,
                len(values),
                statistics.median(map(Fraction, values)),
                *percentiles,
                values[-1],
            )
        )

    df = make_amounts_df(spark, skewed)
    result = exact_percentiles(
        df, ["key"], col("amount"), lit(copies), rows_per_task=25
    )
    assert to_sorted_tuples(result) == expected


def make_invoices_df(spark, rows):
    return create_literal_df(
        spark, rows, "billing_period string, invoice_id string, content_hash string"
    )


def test_blockwise_digest_matches_single_pass_digest(spark, skewed):
    rows = sorted(
        (key, f"{key} {'aZé_'[i % 4]}{i}", str(amount)) for key, i, amount in skewed
    )
    expected = []
    for name, group in itertools.chain(
        [("all", rows)], itertools.groupby(rows, lambda row: row[0])
    ):
        lines = [
            f"{invoice_id}={content_hash}\n" for _, invoice_id, content_hash in group
        ]
        expected.append(
            (name, len(lines), hashlib.sha256("".join(lines).encode()).hexdigest())
        )

    assert to_sorted_tuples(
        compute_set_digests(make_invoices_df(spark, rows[::-1]), block_lines=100)
    ) == sorted(expected)
    assert to_sorted_tuples(compute_set_digests(make_invoices_df(spark, []))) == [
        ("all", 0, hashlib.sha256(b"").hexdigest())
    ]


def test_one_changed_invoice_changes_one_bucket_checksum(spark):
    rows = [("2026-01", f"inv{i}", "hash") for i in range(50)]
    edited = [("2026-01", "inv0", "other"), *reversed(rows[1:])]
    before, after = (
        set(to_sorted_tuples(compute_bucket_checksums(make_invoices_df(spark, r), 8)))
        for r in (rows, edited)
    )
    assert len(before - after) == len(after - before) == 1
