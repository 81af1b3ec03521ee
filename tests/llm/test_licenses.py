"""Test license scanning against a brute-force search. All file headers are synthetic."""

import random
import re

import pytest

from tallybook.llm import queries
from tallybook.llm.license_templates import NOTICE_TEMPLATES, TEMPLATES, LicenseTemplate
from tallybook.llm.licenses import build_index, scan_licenses
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    get_final_plan,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def brute_force_license_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def run_license_scan(spark, *texts):
    docs_df = documents(spark, texts)
    return collect_by_doc_id(scan_licenses(docs_df, build_index(docs_df)), "licenses")


def test_index_finds_every_base_phrase(spark, folder_of):
    rng = random.Random(2)
    parts = "MIT mit License license licenses Apache general Public the é 2 MİT".split()
    separators = [" ", " ", " ", "\n", "_", "-/", " ", ""]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(size % 60))
        for size in range(500)
    ]
    rows = make_edge_case_rows() + [
        (100 + i, text, "web") for i, text in enumerate([*texts, "MIT License " * 5000])
    ]
    result_df = queries.license_scan(spark, folder_of(rows))
    base_columns = (
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
    )
    assert collect_sorted_rows(result_df, *base_columns) == sort_rows(
        (doc_id, *brute_force_license_scan(text)) for doc_id, text, _ in rows
    )
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1 if row.labels else 0)
    assert not re.search("Python|Arrow|Exchange", get_final_plan(result_df))


def test_every_template_matches_itself_at_correct_offset(spark):
    results = run_license_scan(
        spark,
        *(
            f"{generate_text(1, 20)} {template.text.upper()} {generate_text(2, 20)}"
            for template in TEMPLATES
        ),
    )
    for template_id, (template, matches) in enumerate(zip(TEMPLATES, results)):
        assert (template_id, template.label, 20, 1.0) in matches


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    notice = NOTICE_TEMPLATES[0].text
    edited_notice = notice.replace("any person", "anyone at all who is").replace(
        " and associated", "\n * and"
    )
    edited_matches, missing_phrase_matches, phrases_only_matches = run_license_scan(
        spark,
        edited_notice,
        notice.replace("without restriction", "with restrictions"),
        f"Permission is hereby granted {generate_text(3, 22)} without restriction",
    )
    assert [(match.label, 0.7 <= match.score < 1) for match in edited_matches] == [
        ("mit", True)
    ]
    assert missing_phrase_matches == phrases_only_matches == []


def test_templates_are_indexed_by_rarest_words_in_corpus(spark):
    docs_df = documents(
        spark, ["general terms", "the general public", "general", "public license"]
    )
    index = build_index(docs_df, [LicenseTemplate("gpl", "General Public License")])
    assert set(index.postings) == {"license", "public"}


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="not in its template"):
        build_index(
            documents(spark, []),
            [LicenseTemplate("own", "Use it freely", ("never sell it",))],
        )
