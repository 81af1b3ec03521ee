"""Test SimHash fingerprints, the Gray-order index and connected components against brute force."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
import xxhash

from tallybook.llm import queries
from tallybook.llm.components import connected_components
from tallybook.llm.gray_index import find_hamming_edges
from tallybook.llm.simhash import drop_near_duplicates
from tallybook.sources.literal import create_literal_df
from tests.llm.corpus import (
    find_connected_components,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    make_docs_df,
    words,
)


def fingerprint(text):
    tokens = words((text or "").encode().lower().decode())
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_by_hamming_distance(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(3, 2048), (3, 7), (6, 50), (0, 50)]
)
def test_index_components_match_all_pairs_comparison(spark, max_distance, page_size):
    rng = random.Random(page_size)

    def flip_random_bits(center):
        return center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))

    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    unsigned = [flip_random_bits(center) for center in centers * 5 + [centers[2]] * 500]
    fingerprints = [value - 2**64 * (value >> 63) for value in unsigned]
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in fingerprints], "bits long"
    )
    edges = find_hamming_edges(fingerprints_df, max_distance, page_size).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, max_distance)


def test_dense_cluster_does_not_emit_all_pairs(spark):
    cluster_rows = [((1 << a) | (1 << b),) for a, b in combinations(range(63), 2)]
    n_pairs = sum(
        (a ^ b).bit_count() <= 3 for (a,), (b,) in combinations(cluster_rows, 2)
    )
    assert (
        find_hamming_edges(
            create_literal_df(spark, cluster_rows, "bits long"), 3
        ).count()
        < n_pairs / 10
    )


def test_connected_components_merges_chain_and_star_graphs_across_tasks(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(range(300)),
        *((1000, 1001 + leaf) for leaf in range(200)),
        (-1, -1),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    rng.shuffle(edges)
    nodes_by_root = defaultdict(set)
    for node, root in connected_components(
        create_literal_df(spark, edges, "a long, b long"), 40
    ).collect():
        nodes_by_root[root].add(node)
    assert set(map(frozenset, nodes_by_root.values())) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_query_matches_brute_force(spark, folder_of):
    near_duplicates = [
        f"{generate_text(seed % 6, 400)} {generate_text(-seed, seed % 7)}".replace(
            " a ", " A\n"
        )
        for seed in range(60)
    ]
    texts = [*near_duplicates, "a b", "A  B", "É", "é"]
    rows = make_edge_case_rows() + [
        (100 + i, text, "web") for i, text in enumerate(texts)
    ]
    fingerprints = [fingerprint(text) for _, text, _ in rows]
    cluster_by_fingerprint = {
        value: cluster
        for cluster in cluster_by_hamming_distance(fingerprints, 3)
        for value in cluster
    }
    assert any(len(cluster) > 2 for cluster in cluster_by_fingerprint.values())

    def get_min_doc_id(value):
        doc_ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in cluster_by_fingerprint[value] and row[0] is not None
        ]
        return min(doc_ids, default=None)

    result_df = queries.simhash_components(spark, folder_of(rows))
    expected = [
        (row[0], f"{value:016x}", get_min_doc_id(value))
        for row, value in zip(rows, fingerprints)
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)
    assert result_df.filter("kept").count() == len(set(cluster_by_fingerprint.values()))


def test_keeps_one_row_per_cluster(spark):
    text = generate_text("copied", 600)
    rows = [(3, text, "b"), (3, text, "a"), (None, text, "a"), (9, f"{text} More", "a")]
    rows.append((None, "Alone", None))
    assert collect_sorted_rows(drop_near_duplicates(make_docs_df(spark, rows))) == [
        (3, text, "a"),
        (None, "Alone", None),
    ]
