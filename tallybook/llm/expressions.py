"""Column expressions over document text."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    shiftrightunsigned,
    transform,
    xxhash64,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def without(text: Column, characters: str) -> Column:
    """Remove all of ``characters`` from ``text``. Faster than a regex for a small set of characters."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` or its lambdas reference it."""
    return transform(array(value), lambda x: func(x))[0]


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the DDL type ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)


def seeded_random(seed: int) -> Column:
    """Return a pseudorandom number from 0 to 2**63 - 1 per document, stable across runs and partitionings."""
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1)
