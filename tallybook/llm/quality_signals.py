"""Inputs to the quality classifier: heuristic labeller votes and hashed word features."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tallybook.llm.batches import Words, splitmix64

GOOD, ABSTAIN, BAD = 1, 0, -1
# Byte classes, as bit flags. Non-ASCII bytes count as uncased letters.
LOWER, UPPER, UNCASED, DIGIT, STOP, PUNCTUATION, EXCLAMATION, SYMBOL = (
    1 << bit for bit in range(8)
)
LETTER = LOWER | UPPER | UNCASED
# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was with as on be by this are from "
    "der die und das den von zu mit ist nicht ein eine auf im dem sich für als "
    "de la le et les des un une du est que pour dans qui pas sur au avec en "
    "el y los las del por con una para se no su al lo"
)


class WordSignals:
    """Per-word features for a batch of UTF-8 texts."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = words = Words.of(texts)
        byte_classes = _build_byte_class_table()[words.data]
        self.kinds = np.bitwise_or.reduceat(byte_classes, words.starts)
        self.first_kind = byte_classes[words.starts]
        self.last_kind = byte_classes[words.ends - 1]
        self.lengths = words.ends - words.starts
        self.repeats_phrase = words.starts_repeat(3)
        self.repeats_word = (np.diff(words.codes, prepend=0) == 0) & (
            np.diff(words.owners, prepend=-1) == 0
        )

    def has(self, class_mask: int) -> np.ndarray:
        return self.kinds & class_mask != 0

    def is_stop_word(self) -> np.ndarray:
        return (
            np.isin(self.words.codes, Words.of([STOP_WORDS.encode()]).codes)
            & ~self.repeats_word
        )

    def ends_sentence(self) -> np.ndarray:
        return (self.last_kind == STOP) & ~self.repeats_word

    def is_plain(self) -> np.ndarray:
        return (
            self.has(LOWER | UNCASED) & ~self.has(SYMBOL | DIGIT) & ~self.repeats_word
        )


@dataclass(frozen=True)
class Labeller:
    """A labelling function based on the fraction of a text's words that satisfy the ``trait`` predicate.

    It votes good at or beyond the ``good`` threshold, and bad at or beyond the ``bad`` threshold in the
    opposite direction. It abstains between the two and on texts with fewer than ``min_words`` words.
    """

    name: str
    trait: Callable[[WordSignals], np.ndarray]
    good: float
    bad: float
    min_words: int = 1

    def vote(self, signals: WordSignals) -> np.ndarray:
        severity = (signals.words.mean_per_text(self.trait(signals)) - self.good) / (
            self.bad - self.good
        )
        conditions = [
            signals.words.counts < self.min_words,
            severity <= 0,
            severity >= 1,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)


LABELLERS = (
    Labeller("symbols", lambda s: s.has(SYMBOL), good=0.05, bad=0.25),
    Labeller("letters", lambda s: s.has(LETTER), good=0.9, bad=0.7),
    Labeller(
        "shouting",
        lambda s: s.has(UPPER) & ~s.has(LOWER) & (s.lengths > 2),
        good=0.15,
        bad=0.5,
    ),
    Labeller("exclamations", lambda s: s.has(EXCLAMATION), good=0.05, bad=0.25),
    Labeller("stutter", lambda s: s.repeats_word, good=0.1, bad=0.4, min_words=4),
    Labeller(
        "repeated_phrases", lambda s: s.repeats_phrase, good=0.2, bad=0.6, min_words=10
    ),
    Labeller("stop_words", WordSignals.is_stop_word, good=0.12, bad=0.05, min_words=20),
    Labeller("sentences", WordSignals.ends_sentence, good=0.02, bad=0.01, min_words=50),
    Labeller("plain_words", WordSignals.is_plain, good=0.8, bad=0.6),
)


def apply_labellers(signals: WordSignals, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    return np.column_stack([labeller.vote(signals) for labeller in labellers]).astype(
        np.int8
    )


def hash_features(signals: WordSignals, n_slots: int) -> np.ndarray:
    """Return each word's hashed feature indices, one row per feature: word, byte classes, shape and repetition."""
    length_bucket = np.log2(signals.lengths).astype(np.int64)
    features = (
        signals.words.codes,
        signals.kinds,
        (length_bucket << 16)
        | (signals.first_kind.astype(np.int64) << 8)
        | signals.last_kind,
        2 * signals.repeats_phrase + signals.repeats_word,
    )
    return np.stack(
        [splitmix64(values, seed) % n_slots for seed, values in enumerate(features)]
    ).view(np.int64)


def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, SYMBOL, np.uint8)
    table[128:] = UNCASED
    chars_by_class = {
        0: string.whitespace,
        LOWER: string.ascii_lowercase,
        UPPER: string.ascii_uppercase,
        DIGIT: string.digits,
        STOP: ".?",
        PUNCTUATION: ",;:'\"()-",
        EXCLAMATION: "!",
    }
    for byte_class, chars in chars_by_class.items():
        table[list(chars.encode())] = byte_class
    return table
