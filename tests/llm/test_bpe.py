"""Test BPE against the tokenizers library and a naive merge loop, and check that round trips are lossless."""

import hashlib
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallybook.llm import bpe, queries
from tallybook.llm.merge_tree import MAX_VECTORIZED_WIDTH, Merges, merge_pieces
from tallybook.sources.literal import create_literal_df
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    get_final_plan,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
)
from tests.specification import get_sample_tables_path

# Synthetic fragments that exercise edge cases in pre-tokenization.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　\0as1.!'é中😀—²́՘࢏",
    *("  ", "ll", "The", "'s", "23", "<|endoftext|>", "<|", "|>"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_production_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY_FILE)
    )


def encode_with_reference(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_token_ids_match_reference_and_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(20_000)
    ]
    texts += [text for _, text, _ in make_edge_case_rows()] + [
        " " * 300,
        "ab" * 3000 + "é",
    ]
    result_df = bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
    expected = zip(
        range(len(texts)),
        encode_with_reference(library, texts),
        (text or "" for text in texts),
    )
    assert collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded") == list(
        expected
    )


@pytest.mark.parametrize(
    "longest", [2, 9, MAX_VECTORIZED_WIDTH, 4 * MAX_VECTORIZED_WIDTH]
)
def test_merge_tree_merges_leftmost_lowest_rank_pair_first(longest):
    rng = random.Random(longest)
    pairs = list(
        dict.fromkeys(
            (rng.randrange(2 + n // 3), rng.randrange(2 + n // 3)) for n in range(60)
        )
    )
    ranks = {pair: rank for rank, pair in enumerate(pairs)}

    def merge_naively(piece):
        while candidates := [
            (ranks[pair], i) for i, pair in enumerate(pairwise(piece)) if pair in ranks
        ]:
            rank, i = min(candidates)
            piece = [*piece[:i], rank + 2, *piece[i + 2 :]]
        return piece

    pieces = [rng.choices([0, 1], k=rng.randint(0, longest)) for _ in range(60)] + [
        [0] * longest
    ]
    merges = Merges.of([(*pair, rank + 2) for pair, rank in ranks.items()])
    merged = merge_pieces(
        np.array(sum(pieces, [])), np.array(list(map(len, pieces))), merges
    )
    assert merged.to_pylist() == list(map(merge_naively, pieces))


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary, library):
    truncated_ids = library.encode("😀").ids[:1]
    rows = list(
        enumerate([None, [], [64, None, -1, 10**6, 65], truncated_ids, [50256]])
    )
    tokens_df = create_literal_df(spark, rows, "doc_id long, token_ids array<int>")
    assert collect_by_doc_id(bpe.decode(tokens_df, vocabulary), "decoded") == [
        "",
        "",
        "ab",
        "�",
        "<|endoftext|>",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        bpe.Vocabulary.from_file(
            Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
        )


def test_query_hashes_match_reference_without_shuffle(spark, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(
        *collect_sorted_rows(
            queries.read_table(spark, get_sample_tables_path("sf0.01")),
            "doc_id",
            "text",
        )
    )
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(",".join(map(str, token_ids))),
            sha256_hex(library.decode(token_ids, skip_special_tokens=False)),
        )
        for doc_id, token_ids in zip(doc_ids, encode_with_reference(library, texts))
    ]
    result_df = queries.bpe_round_trip(spark, get_sample_tables_path("sf0.01"))
    assert collect_sorted_rows(result_df) == sort_rows(expected)
    assert "Exchange" not in get_final_plan(result_df)
