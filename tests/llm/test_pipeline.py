"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import hashlib
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import generate_text, words


def test_pipeline_applies_every_stage(spark, folder_of):
    clean_texts = {doc_id: generate_text(doc_id, 2000) for doc_id in range(30)}
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in clean_texts.items()]
    rows += [
        (100 + i, " ".join(f"{word}$$$" for word in words(generate_text(-i, 80))), "a")
        for i in range(6)
    ]
    rows += [
        (200, clean_texts[1].replace(". ", ".\n"), "a"),
        (201, f"{clean_texts[2]} Thanks.", "a"),
        (202, None, None),
    ]

    results = corpus_pipeline.run(spark, folder_of(rows)).collect()
    assert {row.doc_id for row in results} <= clean_texts.keys()
    # With a 45-document budget and 5:2:1 weights, the first source is capped at 20 and the rest is split 2:1.
    assert Counter(row.source for row in results) == {"a": 20, "b": 17, "c": 8}
    for row in results:
        assert (
            row.decoded_sha256
            == hashlib.sha256(clean_texts[row.doc_id].encode()).hexdigest()
        )
        assert row.n_tokens == len(row.token_ids) > 2000


def test_empty_corpus_produces_no_rows(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).count() == 0
