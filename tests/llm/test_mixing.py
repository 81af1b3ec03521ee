"""Test source mixing against a reference water-filling implementation."""

import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tallybook.llm import queries
from tallybook.llm.mixing import named_weights, plan_mixture
from tests.llm.corpus import (
    get_final_plan,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    make_docs_df,
    words,
)


def make_sized_rows(**sizes_by_source):
    pairs = [
        (size, source) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (doc_id, "w " * size, source)
        for doc_id, (size, source) in enumerate(pairs, start=100)
    ]


def compute_expected_targets(sizes, weights, budget):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            over_cap := {
                source
                for source in uncapped
                if level * weights[source] > 2 * sizes[source]
            }
        ):
            return targets | {source: level * weights[source] for source in uncapped}
        targets |= {source: 2 * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def test_query_meets_source_targets_within_half_a_document(spark, folder_of):
    rng = random.Random(7)
    doc_sizes_by_source = {
        name: [rng.randrange(400) for _ in range(rng.randrange(5, 200))]
        for name in "aBcdé😀￮"
    }
    rows = make_edge_case_rows() + make_sized_rows(
        hot=[40] * 3000, silent=[0, 0], **doc_sizes_by_source
    )
    source_sizes, max_doc_sizes = Counter(), Counter()
    for (_, text, source), copies in Counter(rows).items():
        source_sizes[source] += copies * len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], copies * len(words(text)))
    weights = dict(zip([*sorted(source_sizes.keys() - {None}), None], cycle((5, 2, 1))))
    targets = compute_expected_targets(
        source_sizes, weights, 1.5 * source_sizes.total()
    )

    result_df = queries.source_mixture(spark, folder_of(rows))
    sampled_sizes = defaultdict(int)
    assert collect_sorted_rows(result_df, "doc_id", "size") == sort_rows(
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    )
    for row in result_df.collect():
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in targets
    )
    assert not re.search("Python|Arrow|hashpartitioning", get_final_plan(result_df))


def test_redistributes_excess_until_no_cap_is_exceeded(spark):
    docs_df = make_docs_df(
        spark, make_sized_rows(a=[10], b=[60], c=[10] * 23, unwanted=[100])
    )
    weight_fn = named_weights({"a": 6, "b": 2, "c": 2})
    assert collect_sorted_rows(
        plan_mixture(docs_df, weight_fn, 1.0, 2).sources, "source", "target"
    ) == [
        ("a", 20),
        ("b", 120),
        ("c", 260),
        ("unwanted", 0),
    ]
    assert collect_sorted_rows(
        plan_mixture(docs_df, weight_fn, 9.0, 2.5).sources, "target"
    ) == [(0,), (25,), (150,), (575,)]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_docs_df(spark, make_sized_rows(a=[5] * 200, b=[5] * 200))

    def count_sampled_docs(df, seed):
        mixture = plan_mixture(df, named_weights({"a": 3, "b": 1}), 1.0, 2, seed)
        return Counter(collect_sorted_rows(mixture.sample(df), "source", "doc_id"))

    baseline = count_sampled_docs(docs_df, 1)
    assert Counter((source, copies) for (source, _), copies in baseline.items()) == {
        ("a", 2): 100,
        ("a", 1): 100,
        ("b", 1): 100,
    }
    assert (
        baseline
        == count_sampled_docs(docs_df.repartition(11), 1)
        != count_sampled_docs(docs_df, 2)
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="at least 0"):
        named_weights({"a": -1})
