"""Format-preserving encryption of digit strings as a column expression, using a mixed-radix Feistel network."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat_ws,
    conv,
    length,
    lit,
    pmod,
    position,
    regexp_extract_all,
    sequence,
    sha2,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tallybook.llm.expressions import evaluate_once

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation keyed by ``secret`` and ``domain``. Set ``inverse`` to decrypt."""

    secret: str = field(repr=False)
    domain: str
    inverse: bool = False

    def digits(self, digits: Column, radices: Column) -> Column:
        """Encrypt or decrypt an array of digits, each less than the radix at its position.

        Rounds alternate between even and odd positions. Each round adds to one half, modulo its radices, a
        keyed SHA-256 of the other half, so it is invertible and preserves the format.
        """
        key = hashlib.sha256(f"{self.domain}\0{self.secret}".encode()).hexdigest()
        first, last, sign = (ROUNDS - 1, 0, -1) if self.inverse else (0, ROUNDS - 1, 1)

        def shift_active_half(
            state: Column, round_idx: Column, radices: Column, seed: Column
        ) -> Column:
            def shift_digit(digit: Column, pos: Column) -> Column:
                offset = conv(
                    substring(sha2(concat_ws("|", seed, pos), 256), 1, 15), 16, 10
                )
                shifted = pmod(digit + sign * offset.cast("long"), radices[pos]).cast(
                    "int"
                )
                return when((pos + round_idx) % 2 == 0, shifted).otherwise(digit)

            return transform(state, shift_digit)

        def apply_all_rounds(radices: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                fixed_half = F.filter(state, lambda _, pos: (pos + round_idx) % 2 == 1)
                message = concat_ws(
                    "|",
                    lit(key),
                    round_idx,
                    radices.cast("string"),
                    fixed_half.cast("string"),
                )
                return evaluate_once(
                    sha2(message, 256),
                    lambda seed: shift_active_half(state, round_idx, radices, seed),
                )

            return aggregate(
                sequence(lit(first), lit(last)), digits.cast("array<int>"), apply_round
            )

        return evaluate_once(radices, apply_all_rounds)

    def symbols(self, text: Column, alphabets: Sequence[str]) -> Column:
        """Encrypt or decrypt a string, keeping each character in its alphabet. ``alphabets`` must be disjoint."""

        def find_alphabet(char: Column) -> Column:
            return coalesce(
                *(
                    when(lit(alphabet).contains(char), alphabet)
                    for alphabet in alphabets
                )
            )

        def permute(char_alphabets: Column) -> Column:
            digits = zip_with(
                split_characters(text),
                char_alphabets,
                lambda c, alphabet: position(c, alphabet) - 1,
            )
            permuted = self.digits(
                digits, transform(char_alphabets, lambda alphabet: length(alphabet))
            )
            chars = zip_with(
                permuted,
                char_alphabets,
                lambda digit, alphabet: substr(alphabet, digit + 1, lit(1)),
            )
            return array_join(chars, "")

        return evaluate_once(transform(split_characters(text), find_alphabet), permute)


def split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)
