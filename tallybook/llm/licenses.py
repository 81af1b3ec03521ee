"""Licence scanning with a positional index of rare words, in built-in functions only.

Each template is indexed under the words of its rarest key phrase that have the highest inverse document
frequency (IDF) in the corpus, with their positions. A file looks up only those words. Each posting votes
for a place where its template would start, a place that all of a template's postings vote for is a
candidate, and a candidate is a match if its key phrases and enough of its other words are there. As a key
phrase is mandatory, looking up only its rare words misses no match.

The index is as small as the templates, so it is part of the plan and scanning needs no shuffle.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tallybook.llm.expressions import evaluate_once, typed_literal, text_or_empty
from tallybook.llm.license_templates import TEMPLATES, LicenseTemplate
from tallybook.llm.rows import with_struct_fields

# Runs of ASCII letters, digits and any characters beyond ASCII.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
N_RARE_WORDS = 2
# Edits may move a part of a notice this many words from where its template has it.
SLACK_WORDS = 8
MIN_SCORE = 0.7

POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
ENTRIES_TYPE = """array<struct<
    label: string, length: int, n_postings: int,
    phrases: array<struct<words: array<string>, offset: int, slack: int>>,
    shares: array<struct<word: string, share: double>>>>"""


@dataclass(frozen=True)
class LicenseIndex:
    """``postings`` by rare word, and one of ``entries`` per template, in the layouts above."""

    postings: Mapping[str, list[dict]]
    entries: Sequence[dict]


def build_index(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> LicenseIndex:
    """Index the templates by their words' IDF over all of ``docs``. One count per such word is collected."""
    idf = _compute_idf(
        docs, sorted({word for t in templates for word in _tokenize_template(t.text)})
    )
    postings, entries = defaultdict(list), []
    for number, template in enumerate(templates):
        words = _tokenize_template(template.text)
        places = [
            _locate_phrase(phrase, words)
            for phrase in template.key_phrases or (template.text,)
        ]
        anchor = max(places, key=lambda place: max(idf[words[at]] for at in place))
        rarest = sorted(anchor, key=lambda at: -idf[words[at]])[:N_RARE_WORDS]
        for at in rarest:
            postings[words[at]].append({"template": number, "offset": at})
        phrases = [
            {
                "words": words[p.start : p.stop],
                "offset": p.start,
                "slack": 0 if p == anchor else SLACK_WORDS,
            }
            for p in places
        ]
        total = math.fsum(idf[word] for word in set(words))
        shares = [
            {"word": word, "share": idf[word] / total} for word in sorted(set(words))
        ]
        sizes = {"length": len(words), "n_postings": len(rarest)}
        entries.append(
            {"label": template.label, **sizes, "phrases": phrases, "shares": shares}
        )
    return LicenseIndex(dict(postings), entries)


def scan_licenses(
    docs: DataFrame, index: LicenseIndex, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, every match in the whole text, by template and place.

    A match has the ``template`` number, its ``label``, the ``start`` word, counted from 0, and a ``score``:
    the IDF-weighted share of the template's words that stand there. Matches may overlap. Case (A-Z) and ASCII
    punctuation are ignored. A null or empty text has no words and no matches. Repeated rows each get their
    result, an empty table stays empty, and result columns replace their namesakes.
    """

    def scan(words: Column) -> Column:
        entries = typed_literal(index.entries, ENTRIES_TYPE)
        votes = _lookup_postings(words, index)
        candidates = evaluate_once(
            votes, lambda votes: _intersect_postings(votes, entries)
        )
        verified = F.filter(
            candidates,
            lambda c: _has_key_phrases(words, entries[c["template"]], c["start"]),
        )
        matches = transform(
            verified, lambda c: _score_candidate(words, entries[c["template"]], c)
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            F.filter(matches, lambda match: match["score"] >= min_score).alias(
                "licenses"
            ),
        )

    return with_struct_fields(docs, evaluate_once(_tokenize_file(), scan))


def _lookup_postings(words: Column, index: LicenseIndex) -> Column:
    """For each posting of each rare word of the file, the template and where it would start. Sorted."""
    postings = typed_literal(index.postings, POSTINGS_TYPE)
    places = array_compact(
        transform(words, lambda word, at: when(word.isin(*index.postings), at))
    )

    def votes_from(at: Column) -> Column:
        def vote(posting: Column) -> Column:
            return struct(
                posting["template"].alias("template"),
                (at - posting["offset"]).alias("start"),
            )

        return transform(postings[words[at]], vote)

    return sort_array(flatten(transform(places, votes_from)))


def _intersect_postings(votes: Column, entries: Column) -> Column:
    """The intersection of each template's postings: a vote that was cast once by each of them."""

    def is_unanimous(vote: Column, at: Column) -> Column:
        return vote == get(votes, at + entries[vote["template"]]["n_postings"] - 1)

    return F.filter(votes, is_unanimous)


def _has_key_phrases(words: Column, entry: Column, start: Column) -> Column:
    def stands_at(phrase: Column, first: Column) -> Column:
        places = sequence(lit(0), size(phrase) - 1)
        return forall(places, lambda at: phrase[at].eqNullSafe(get(words, first + at)))

    def is_near(phrase: Column) -> Column:
        expected = start + phrase["offset"]
        firsts = sequence(expected - phrase["slack"], expected + phrase["slack"])
        return exists(firsts, lambda first: stands_at(phrase["words"], first))

    return forall(entry["phrases"], is_near)


def _score_candidate(words: Column, entry: Column, candidate: Column) -> Column:
    start = candidate["start"]
    places = sequence(start - SLACK_WORDS, start + entry["length"] - 1 + SLACK_WORDS)

    def score(nearby: Column) -> Column:
        present = F.filter(
            entry["shares"], lambda item: array_contains(nearby, item["word"])
        )
        return F.round(
            aggregate(present, lit(0.0), lambda total, item: total + item["share"]), 6
        )

    return struct(
        candidate["template"].alias("template"),
        entry["label"].alias("label"),
        greatest(start, lit(0)).cast("long").alias("start"),
        evaluate_once(transform(places, lambda at: get(words, at)), score).alias(
            "score"
        ),
    )


def _compute_idf(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """The empty word, added to every document, counts the documents in the same pass."""
    present = array_append(
        array_intersect(_tokenize_file(), typed_literal(vocabulary, "array<string>")),
        "",
    )
    counts = dict(
        docs.select(explode(present).alias("word")).groupBy("word").count().collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _tokenize_file() -> Column:
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(LICENSE_WORD_PATTERN), 0)


def _tokenize_template(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


def _locate_phrase(phrase: str, words: list[str]) -> range:
    wanted = _tokenize_template(phrase)
    for start in range(len(words)):
        if wanted and words[start : start + len(wanted)] == wanted:
            return range(start, start + len(wanted))
    raise ValueError(f"the key phrase {phrase!r} is not in its template")
