"""Test substring deduplication against a brute-force reference and on synthetic near-duplicates."""

import random
import time
from collections import Counter

import numpy as np
import pytest

from tallybook.llm import crowds, occurrences, queries, substring_dedup
from tallybook.llm.compact_windows import PassageSearch, cartesian_nodes
from tallybook.llm.passages import passages_match, flag_matching_passages
from tallybook.llm.substring_dedup import dedup_substrings
from tallybook.sources.literal import create_literal_df
from tests.llm.corpus import (
    documents,
    get_final_plan,
    sort_rows,
    count_join_output_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    make_docs_df,
    words,
)
from tests.specification import get_sample_tables_path

RESULT_COLUMNS = ("doc_id", "text", "n_repeated_words", "n_removed_words", "source_ids")


def find_duplicate_word_positions(texts, length):
    """Return, for each text, the word positions in passages that appear verbatim in an earlier text."""
    seen, positions = set(), []
    for tokens in map(words, texts):
        passages = [
            " ".join(tokens[i : i + length]) for i in range(len(tokens) - length + 1)
        ]
        starts = [i for i, passage in enumerate(passages) if passage in seen]
        positions.append({i for start in starts for i in range(start, start + length)})
        seen.update(passages)
    return positions


def get_removed_word_positions(text, spans):
    return {
        i
        for start, end in spans
        for i in range(len(words(text[:start])), len(words(text[:end])))
    }


def test_each_passage_maps_to_window_of_its_leftmost_minimum():
    rng, span = np.random.default_rng(1), 7
    for values in (rng.integers(0, high, 300) for high in (1, 3, 20, 10**9)):
        nodes = cartesian_nodes(
            values, np.array([0, 100, 104]), np.array([100, 104, 300]), span
        ).T.tolist()
        assignments = [
            (start, root)
            for left, root, right in nodes
            for start in range(max(left, root - span + 1), min(root, right - span) + 1)
        ]
        starts = [*range(100 - span + 1), *range(104, 300 - span + 1)]
        assert sorted(assignments) == [
            (start, start + values[start : start + span].argmin()) for start in starts
        ]


def test_passages_match_by_shingle_similarity():
    original = np.arange(50, dtype=np.uint32)
    one_edit, two_edits, boundary_edit = (
        np.where(np.isin(original, positions), 99, original)
        for positions in ([20], [15, 30], [0])
    )
    candidates = (original, one_edit, two_edits, boundary_edit)
    matches = [
        flag_matching_passages(original, candidate, np.array([0]), PassageSearch())[0]
        for candidate in candidates
    ]
    assert matches == [True, True, False, False]


def test_overlapping_passage_matches_agree_with_set_based_jaccard():
    rng = np.random.default_rng(2)
    search = PassageSearch()
    original = rng.integers(0, 2**63, 70, np.uint64)[rng.integers(0, 70, 9000)]
    candidate = np.where(rng.random(9000) < 0.15, np.roll(original, 500), original)
    starts = np.flatnonzero(rng.random(9000 - search.span) < 0.8)
    expected = []
    for a, b in (
        (original[i : i + search.span], candidate[i : i + search.span]) for i in starts
    ):
        endpoints_shared = all(a[end] in b or b[end] in a for end in (0, -1))
        expected.append(
            endpoints_shared
            and len({*a} & {*b}) / len({*a, *b}) >= search.min_similarity
        )
    assert 0.1 < np.mean(expected) < 0.9
    assert (
        passages_match(original, candidate, starts, starts, search).tolist() == expected
    )


@pytest.mark.parametrize("hot_sample_share", [0.0, 1.0])
def test_finds_all_exact_duplicates_despite_signature_collisions(
    spark, monkeypatch, hot_sample_share
):
    """With a three-word vocabulary, the first document containing a shingle is rarely the true source."""
    monkeypatch.setattr(substring_dedup, "HOT_SAMPLE_SHARE", hot_sample_share)
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(120))) for _ in range(200)]
    texts += ["a " * 40, "a b " * 30] * 2
    search = PassageSearch(min_words=11, shingle_words=3, min_similarity=1.0)
    results = collect_sorted_rows(
        dedup_substrings(documents(spark, texts), search), "doc_id", "removed_spans"
    )
    expected = find_duplicate_word_positions(texts, 11)
    assert sum(map(bool, expected)) > 20
    assert all(
        duplicates <= get_removed_word_positions(texts[doc_id], spans)
        for duplicates, (doc_id, spans) in zip(expected, results)
    )


def test_removes_exact_duplicate_spans_and_keeps_first_occurrence(spark):
    passage = generate_text("shared", 60)
    short_passage = generate_text("too short", 49)
    texts = [
        f"{generate_text(0, 30)} {passage} {generate_text(1, 30)} {short_passage}",
        f"Éé {generate_text(2, 10)}\n{passage.upper()}\n{generate_text(3, 70)}",
        passage,
        f"{generate_text(4, 20)} {short_passage} {generate_text(5, 20)}",
        f"{passage} {generate_text(6, 12)} {passage}",
        " ".join([generate_text("own", 60)] * 3),
    ]
    result = dedup_substrings(documents(spark, texts))
    start = texts[1].index("\n") + 1
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [
        (0, texts[0], 60, 0, []),
        (1, f"Éé {generate_text(2, 10)}\n{generate_text(3, 70)}", 60, 60, [0]),
        (2, "", 60, 60, [0]),
        (3, texts[3], 0, 0, []),
        (4, f"{generate_text(6, 12)} ", 120, 120, [0]),
        (5, texts[5], 0, 0, []),
    ]
    assert result.filter("doc_id = 1").first().removed_spans == [
        (start, start + len(passage))
    ]


def test_finds_near_duplicate_passages(spark):
    """The edit leaves no run of 50 matching words, so only the similarity search can find these."""
    originals = [words(generate_text(seed, 80)) for seed in range(90)]
    edits = (["changed"], [], ["changed", "twice"])
    copies = [
        [*tokens[:40], *edits[i % 3], *tokens[41:]]
        for i, tokens in enumerate(originals)
    ]
    texts = [
        f"{generate_text(-i - 1, 25)} {' '.join(tokens)}"
        for i, tokens in enumerate(originals + copies)
    ]
    result = dedup_substrings(documents(spark, texts))
    duplicates = collect_sorted_rows(
        result.filter("n_removed_words > 0"), "doc_id", "source_ids"
    )
    assert all(sources == [doc_id - 90] for doc_id, sources in duplicates)
    assert [doc_id for doc_id, _ in duplicates] == list(range(90, 180))


def test_long_passage_similarity_uses_full_length(spark):
    """Replacing one word with two gives a similarity of 0.806 for 60 words, 0.8 for 58 and 0.797 for 57."""
    lengths = [57, 58, 60, 200]
    originals = [words(generate_text(length, length)) for length in lengths]
    copies = [[*tokens[:29], "changed", "twice", *tokens[31:]] for tokens in originals]
    result = dedup_substrings(documents(spark, map(" ".join, originals + copies)))
    expected = [(i, n, n * (i >= 4)) for i, n in enumerate([0, *lengths[1:]] * 2)]
    assert (
        collect_sorted_rows(result, "doc_id", "n_repeated_words", "n_removed_words")
        == expected
    )


def test_keeps_unique_passage_between_two_duplicates(spark):
    before = generate_text("before", 400)
    after = generate_text("after", 400)
    unique = generate_text("new", 50)
    result = dedup_substrings(
        documents(spark, [f"{before} {after}", f"{before} {unique} {after}"])
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS)[1] == (
        1,
        f"{unique} ",
        800,
        800,
        [0],
    )


def changed(tokens, positions, replacement):
    return " ".join(
        replacement if i in positions else token for i, token in enumerate(tokens)
    )


def test_earlier_variant_does_not_mask_near_duplicate(spark):
    """Most shingles first occur in the variant, but it is not similar enough to either later text."""
    originals = [words(generate_text(seed, 50)) for seed in range(100)]
    edits = [(10, 25, 40), (), (18,)]
    texts = [
        changed(tokens, positions, "changed")
        for positions in edits
        for tokens in originals
    ]
    result = dedup_substrings(documents(spark, texts)).filter("n_removed_words > 0")
    duplicates = collect_sorted_rows(result, *RESULT_COLUMNS)
    assert len(duplicates) == 100
    assert duplicates == [(i + 100, "", 50, 50, [i]) for i in range(100, 200)]


def test_finds_source_when_its_shingles_occur_in_many_earlier_documents(spark):
    template = words(generate_text("template", 50))
    variants = [
        changed(template, range(i % 16, 50, 16), f"slot{i}") for i in range(160)
    ]
    texts = [*variants, " ".join(template), changed(template, [18], "changed")]
    result = dedup_substrings(documents(spark, texts)).filter("n_removed_words > 0")
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [(161, "", 50, 50, [160])]


def test_candidate_pruning_matches_all_pairs_result_with_fewer_pairs(
    spark, monkeypatch
):
    """The variants are made up for the test: one word in 40 of a template is changed, dropped or doubled."""
    rng = random.Random(5)
    verify = substring_dedup._verify
    pair_counts = []
    template = words(
        f"{generate_text('head', 70)} {'loop ' * 12} {generate_text('tail', 60)} {generate_text('head', 20)}"
    )

    def mutate_token(token, replacement):
        return (
            rng.choice([replacement, "", f"{token} {token}"])
            if rng.random() < 0.025
            else token
        )

    texts = [
        " ".join(mutate_token(token, f"slot{i}") for token in template)
        for i in range(200)
    ]
    docs = make_docs_df(
        spark, [(i // 2 or None, text, "web") for i, text in enumerate(texts)]
    )
    columns = ("doc_id", "text", "n_repeated_words", "n_removed_words", "removed_spans")

    def count_and_verify(pairs, *args):
        """Record the pair count of the last round, which compares against all occurrences."""
        pair_counts[-1] = pairs.count()
        return verify(pairs, *args)

    def run_dedup():
        pair_counts.append(0)
        return collect_sorted_rows(dedup_substrings(docs), *columns)

    monkeypatch.setattr(substring_dedup, "_verify", count_and_verify)
    pruned_result = run_dedup()
    monkeypatch.setattr(crowds, "FEW_HOLDERS", 10**9)
    assert pruned_result == run_dedup()
    assert pair_counts[0] < pair_counts[1] / 3


def test_unique_text_does_not_emit_a_row_per_window(spark, monkeypatch):
    texts = [generate_text(seed, 5000) for seed in range(40)] + [
        generate_text("shared", 60)
    ] * 2
    docs = documents(spark, texts).coalesce(2)
    n_rows = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs).mapInArrow

    def map_with_row_count(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                n_rows.add(len(batch))
                yield batch

        return map_in_arrow(df, count_output_rows, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", map_with_row_count)
    result = dedup_substrings(docs).filter("n_removed_words > 0")
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [(41, "", 60, 60, [40])]
    assert 0 < n_rows.value < 5000


@pytest.mark.parametrize(
    ("few_in_chunk", "hot"), [(10**6, []), (10**6, [0, 1, 2]), (1, [])]
)
def test_duplicates_do_not_depend_on_hot_key_selection(
    spark, monkeypatch, few_in_chunk, hot
):
    monkeypatch.setattr(occurrences, "FEW_IN_CHUNK", few_in_chunk)
    rng, expected = random.Random(6), []
    positions = [
        (doc_id, digest, word)
        for doc_id in (-3, 0, 7, None)
        for digest in (-1, 1)
        for word in range(40)
    ]
    rows = [
        (int(rng.paretovariate(0.3)) - 1, rng.randrange(len(positions)))
        for _ in range(900)
    ]
    for hash_value, i in rows:
        indices = sorted(j for other_hash, j in rows if other_hash == hash_value)
        if any(j % 5 == 0 and j != indices[0] for j in indices):
            expected.append(
                (
                    hash_value,
                    *positions[i],
                    i % 5 == 0,
                    positions[indices[0]],
                    len(indices),
                    i != indices[0],
                )
            )
    schema = "hash long, doc_id long, digest long, word long, open boolean"
    df = create_literal_df(
        spark,
        [(hash_value, *positions[i], i % 5 == 0) for hash_value, i in rows],
        schema,
    )
    result = occurrences.Buckets(5).repeats(
        df.repartition(3), iter, hot=hot, name_earliest=True
    )
    assert Counter(map(tuple, result.rows.collect())) == Counter(expected)


@pytest.mark.parametrize("n_tasks", [2, 40])
def test_frequent_hashes_keep_all_occurrences_without_a_join_row_for_each(
    spark, n_tasks
):
    """With two tasks the hashes are handled separately as hot keys; with forty they are grouped by bucket."""
    n_texts = 1200
    columns = ("id % 3 AS hash", "id div 3 AS doc_id", "7L AS digest", "id % 3 AS word")
    df = spark.range(3 * n_texts, numPartitions=n_tasks).selectExpr(
        *columns, "true AS open"
    )
    result = occurrences.Buckets(5).repeats(df, iter)
    positions = [
        (hash_value, doc_id, 7, hash_value)
        for hash_value in range(3)
        for doc_id in range(n_texts)
    ]
    assert collect_sorted_rows(result.rows) == [
        (*position, True, n_texts, position[1] > 0) for position in positions
    ]
    assert 0 < count_join_output_rows(result.rows) < len(positions) / 100
    assert collect_sorted_rows(result.hashes) == [
        (hash_value, n_texts, (0, 7, hash_value)) for hash_value in range(3)
    ]
    posting_lists = result.places.collect()
    assert (
        sort_rows(
            (hash_value, *position)
            for hash_value, postings in posting_lists
            for position in postings
        )
        == positions
    )
    assert (
        max(len(postings) for _, postings in posting_lists) == occurrences.MAX_LIST_ROWS
    )


def test_materialized_steps_clean_up_shuffle_files(spark, monkeypatch):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    materialize = occurrences.materialize

    def list_shuffle_files():
        return {
            name
            for name in disk_manager.getAllBlocks().mkString(" ").split()
            if name.startswith("shuffle_")
        }

    def materialize_and_check_cleanup(df):
        existing_files = list_shuffle_files()
        materialized_df = materialize(df)
        deadline = time.monotonic() + 5
        while list_shuffle_files() - existing_files:
            assert time.monotonic() < deadline
            time.sleep(0.2)
        return materialized_df

    monkeypatch.setattr(occurrences, "materialize", materialize_and_check_cleanup)
    original_value = spark.conf.get(conf_key)
    result = dedup_substrings(documents(spark, [generate_text("shared", 60)] * 2))
    assert spark.conf.get(conf_key) == original_value
    assert collect_sorted_rows(result, "doc_id", "n_removed_words") == [(0, 0), (1, 60)]


def test_common_passage_is_attributed_to_first_document(spark):
    texts = [
        f"{generate_text(seed, 12)} {seed} {generate_text('everywhere', 55)}"
        for seed in range(900)
    ]
    result = dedup_substrings(documents(spark, texts).repartition(7))
    expected = [(i, f"{generate_text(i, 12)} {i} ", 55, 55, [0]) for i in range(1, 900)]
    assert collect_sorted_rows(result, *RESULT_COLUMNS)[1:] == expected


def test_heavily_duplicated_row_triggers_skew_join(
    spark, folder_of, with_small_partitions
):
    unique_rows = [(i, generate_text(i, 60), "web") for i in range(40)]
    docs = queries.read_table(
        spark, folder_of(unique_rows + [(None, generate_text(7, 60), "web")] * 3000)
    )
    result = dedup_substrings(docs.repartition(8)).select(
        "doc_id", "text", "n_removed_words"
    )
    assert "skew=true" in get_final_plan(result)
    expected = {(doc_id, text, 0): 1 for doc_id, text, _ in unique_rows} | {
        (None, "", 60): 3000
    }
    assert Counter(map(tuple, result.collect())) == expected


def test_preserves_edge_case_rows_and_deduplicates_copy_with_null_id(spark):
    rows = [*make_edge_case_rows(), (None, generate_text("twice", 80), "web")]
    expected = [
        (i, text, 80 * (i == 4), 0, []) for i, text, _ in make_edge_case_rows()
    ] + [(None, "", 80, 80, [4])]
    assert collect_sorted_rows(
        dedup_substrings(make_docs_df(spark, rows)), *RESULT_COLUMNS
    ) == sort_rows(expected)


def test_query_removes_sample_duplicates_with_few_false_positives(spark):
    location = get_sample_tables_path("sf0.01")
    texts = [
        text
        for _, text in collect_sorted_rows(
            queries.read_table(spark, location), "doc_id", "text"
        )
    ]
    spans = collect_sorted_rows(
        queries.repeated_passages(spark, location), "doc_id", "removed_spans"
    )
    removed = [
        get_removed_word_positions(texts[doc_id], doc_spans)
        for doc_id, doc_spans in spans
    ]
    duplicates = find_duplicate_word_positions(texts, 50)
    assert all(expected <= actual for expected, actual in zip(duplicates, removed))
    assert all(
        shared or not actual
        for shared, actual in zip(find_duplicate_word_positions(texts, 20), removed)
    )
