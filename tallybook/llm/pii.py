"""Format-preserving pseudonyms for personal data, in built-in functions only.

Each value that is found and passes its format's validation is replaced by another valid value of the same
format, chosen by a keyed permutation. So equal values get equal pseudonyms in every document and every run,
however they are spaced or capitalised, different values get different ones, and no table of values is kept.
It is a map without a shuffle. One exception to the linking: a date such as 25/12/1990 needs a pseudonym that
also reads day first, which for two dates in five is not the one that the same day gets in other spellings.

Keys derived from the secret are part of the query plan, so protect plans and event logs like the secret.
"""

import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    floor,
    format_string,
    isnotnull,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    try_to_date,
    upper,
    when,
    zip_with,
)

from tallybook.llm.expressions import evaluate_once, text_or_empty
from tallybook.llm.feistel import FeistelCipher, split_characters
from tallybook.llm.rows import with_struct_fields

# A value is not part of a longer word or number.
BOUNDARY_TEMPLATE = (
    r"(?<![\w\p{{L}}])(?<!\d[.-](?=\d))(?:{})(?:(?![\w\p{{L}}]|[.-]\d)|(?=T\d\d:))"
)
DIGITS = (string.digits,)
HEX_DIGITS = (string.digits + "abcdef",)
ALPHANUMERIC = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
# The 73,049 days of the years 1900 to 2099 are permuted as two digits with these radices.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
SHORT_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# Spellings of dates with their patterns. The first that matches applies.
DATE_PATTERNS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "MMMM d, yyyy": rf"{MONTH_PATTERN} \d\d?, \d{{4}}",
    "MMM d, yyyy": rf"{SHORT_MONTH_PATTERN} \d\d?, \d{{4}}",
    "d MMMM yyyy": rf"\d\d? {MONTH_PATTERN} \d{{4}}",
    "d MMM yyyy": rf"\d\d? {SHORT_MONTH_PATTERN} \d{{4}}",
}
DAY_FIRST_DATE_PATTERNS = {
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/M/yyyy": r"\d\d/\d/\d{4}",
}
# Three days in five come after the 12th, so a walk of this many steps misses them with a chance of 1e-26.
MAX_CYCLE_WALK_STEPS = 64
HEX_GROUP = "[0-9a-fA-F]{1,4}+"
# How well-known services begin their access tokens.
TOKEN_PREFIX = "AKIA|gh[opsur]_|sk-|[ps]k_(?:live|test)_"
# What stands before a credential in a setting such as DB_PASSWORD="...".
SECRET_ASSIGNMENT_PATTERN = r"""(?:[A-Za-z]{1,20}+_){0,3}(?i:password|passwd|pwd|secret|token|api[_-]?key) ?= ?["']?+"""


@dataclass(frozen=True)
class PiiFormat:
    """How values of a ``kind`` are found, validated and permuted. Formats of a kind share a permutation."""

    kind: str
    pattern: str
    permute: Callable[[Column, FeistelCipher], Column]
    is_valid: Callable[[Column], Column] = isnotnull


def _strip_formatting(value: Column, alphabets: Sequence[str]) -> Column:
    """The characters that carry the value, in lower case and without separators."""
    return lower(regexp_replace(value, _non_alphabet_pattern(alphabets), ""))


def _non_alphabet_pattern(alphabets: Sequence[str]) -> str:
    letters = "".join(alphabets)
    return f"[^{letters}{letters.upper()}]"


def _restore_formatting(bare: Column, like: Column, alphabets: Sequence[str]) -> Column:
    """Give ``bare`` characters the separators and the capitals of the value ``like``."""

    def dress(bare: Column) -> Column:
        def replacement(old: Column, place: Column) -> Column:
            new = substr(
                bare,
                length(_strip_formatting(left(like, place + 1), alphabets)),
                lit(1),
            )
            capital = (old != lower(old)) | (
                (like == upper(like)) & (like != lower(like))
            )
            return (
                when(old.rlike(_non_alphabet_pattern(alphabets)), old)
                .when(capital, upper(new))
                .otherwise(new)
            )

        return array_join(transform(split_characters(like), replacement), "")

    return evaluate_once(bare, dress)


def _make_infix_permuter(
    prefix: str, letters: Sequence[str], suffix: str = ""
) -> Callable[[Column, FeistelCipher], Column]:
    """Permute the ``letters`` that lie between the patterns ``prefix`` and ``suffix``."""

    def permute(value: Column, cipher: FeistelCipher) -> Column:
        head, body, tail = (
            regexp_extract(value, f"^({prefix})(.*?)({suffix})$", i) for i in (1, 2, 3)
        )
        moved = evaluate_once(
            body,
            lambda old: _restore_formatting(
                cipher.symbols(_strip_formatting(old, letters), letters), old, letters
            ),
        )
        return concat(head, moved, tail)

    return permute


def _luhn_remainder(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return when(
            place % 2 == 1, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit)

    terms = transform(split_characters(reverse(digits)), weighted)
    return aggregate(terms, lit(0), lambda total, term: total + term.cast("int")) % 10


def _permute_card(value: Column, cipher: FeistelCipher) -> Column:
    """The first digit, which names the card scheme, stays, and the check digit is computed anew."""

    def with_check_digit(body: Column) -> Column:
        return concat_ws(
            "", body, pmod(-_luhn_remainder(concat(body, lit("0"))), lit(10))
        )

    digits = _strip_formatting(value, DIGITS)
    body = concat(
        left(digits, lit(1)),
        cipher.symbols(regexp_extract(digits, "^.(.*).$", 1), DIGITS),
    )
    return _restore_formatting(evaluate_once(body, with_check_digit), value, DIGITS)


def _iban_remainder(bare: Column) -> Column:
    def append(remainder: Column, symbol: Column) -> Column:
        number = conv(symbol, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    return aggregate(
        split_characters(regexp_replace(bare, "^(.{4})(.*)$", "$2$1")), lit(0), append
    )


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    bare = _strip_formatting(value, ALPHANUMERIC)
    country = left(bare, lit(2))

    def with_check_digits(account: Column) -> Column:
        check = 98 - _iban_remainder(concat(country, lit("00"), account))
        return format_string("%s%02d%s", country, check, account)

    account = cipher.symbols(substr(bare, lit(5)), ALPHANUMERIC)
    return _restore_formatting(
        evaluate_once(account, with_check_digits), value, ALPHANUMERIC
    )


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d+"), 0).cast("array<int>")


def _permute_ip(value: Column, cipher: FeistelCipher) -> Column:
    return array_join(
        cipher.digits(_extract_numbers(value), lit([256] * 4)).cast("array<string>"),
        ".",
    )


def _permute_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Areas run from 1 to 899 without 666, groups from 1 to 99 and serials from 1 to 9999."""
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    digits = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def spell(new: Column) -> Column:
        new_area = new[0] + when(new[0] > 664, 2).otherwise(1)
        return format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    return evaluate_once(cipher.digits(digits, lit([898, 99, 9999])), spell)


def _date_format(spellings: Mapping[str, str], min_day_of_month: int = 1) -> PiiFormat:
    """Dates from ``min_day_of_month`` on. The permutation is repeated until it reaches such a date again."""
    high, low = DAY_RADICES

    def by_spelling(value: Column, use: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(value.rlike(f"^{shape}$"), use(own))
                for own, shape in spellings.items()
            )
        )

    def number_of(value: Column) -> Column:
        return datediff(
            by_spelling(value, lambda own: try_to_date(value, own)), lit(FIRST_DAY)
        )

    def date_of(number: Column) -> Column:
        return date_add(lit(FIRST_DAY), number)

    def is_allowed(number: Column) -> Column:
        return number.between(0, high * low - 1) & (
            dayofmonth(date_of(number)) >= min_day_of_month
        )

    def permute(value: Column, cipher: FeistelCipher) -> Column:
        def step(number: Column) -> Column:
            moved = cipher.digits(
                array(floor(number / low), number % low), lit([high, low])
            )
            return evaluate_once(moved, lambda digits: digits[0] * low + digits[1])

        def walk(reached: Column, _: Column) -> Column:
            further = evaluate_once(coalesce(reached, number_of(value)), step)
            return when(is_allowed(reached), reached).otherwise(further)

        moved = date_of(
            aggregate(
                array_repeat(lit(0), MAX_CYCLE_WALK_STEPS), lit(None).cast("int"), walk
            )
        )
        return evaluate_once(
            moved, lambda day: by_spelling(value, lambda own: date_format(day, own))
        )

    # One look at the first character spares most words all the spellings.
    pattern = f"(?=[0-9A-Z])(?:{'|'.join(spellings.values())})"
    return PiiFormat(
        "date",
        pattern,
        permute,
        lambda value: evaluate_once(number_of(value), is_allowed),
    )


def _is_ipv6(value: Column) -> Column:
    """Short forms such as a::b are more often names in source code than addresses."""
    n_groups = regexp_count(value, lit(HEX_GROUP))
    return when(value.contains("::"), n_groups.between(3, 7)).otherwise(n_groups == 8)


PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\w\p{L}][\w\p{L}.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _make_infix_permuter("", ALPHANUMERIC, suffix=r"\.[A-Za-z]+"),
    ),
    PiiFormat("secret", "[0-9a-fA-F]{32,128}", _make_infix_permuter("", HEX_DIGITS)),
    PiiFormat(
        "secret",
        f"(?:{TOKEN_PREFIX})[A-Za-z0-9]{{16,128}}",
        _make_infix_permuter(TOKEN_PREFIX, ALPHANUMERIC),
    ),
    PiiFormat(
        "secret",
        rf"{SECRET_ASSIGNMENT_PATTERN}(?![0-9a-fA-F]{{32}}|{TOKEN_PREFIX})[\w+/-]{{8,128}}",
        _make_infix_permuter(SECRET_ASSIGNMENT_PATTERN, ALPHANUMERIC),
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: \d[A-Z0-9]{0,2})?)",
        _permute_iban,
        lambda value: _iban_remainder(_strip_formatting(value, ALPHANUMERIC)) == 1,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _permute_card,
        lambda value: _luhn_remainder(_strip_formatting(value, DIGITS)) == 0,
    ),
    PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        _permute_ssn,
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    ),
    PiiFormat(
        "ip",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        _permute_ip,
        lambda value: array_max(_extract_numbers(value)) < 256,
    ),
    PiiFormat(
        "ip",
        rf"{HEX_GROUP}:(?:(?:{HEX_GROUP}:){{6}}{HEX_GROUP}|(?:{HEX_GROUP}:){{0,5}}(?::{HEX_GROUP}){{1,6}})",
        _make_infix_permuter("", HEX_DIGITS),
        _is_ipv6,
    ),
    PiiFormat(
        "mac",
        "[0-9a-fA-F]{2}(?::[0-9a-fA-F]{2}){5}",
        _make_infix_permuter("", HEX_DIGITS),
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9]\d{0,2}(?: \(\d{1,4}\))?(?:[ -]?\d){6,12}",
        _make_infix_permuter(r"\+[17]|\+\d\d|1-|", DIGITS),
        lambda value: length(_strip_formatting(value, DIGITS)).between(8, 15),
    ),
    _date_format(DATE_PATTERNS),
    # With slashes, only a day after the 12th shows that it stands first, so its pseudonym must be one too.
    _date_format(DAY_FIRST_DATE_PATTERNS, min_day_of_month=13),
)


def pseudonymise(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace the personal data in the whole ``text``. Adds ``n_pii`` and ``pii_kinds`` (distinct, sorted).

    Everything else stays as it is: a value that fails validation, such as a number with a wrong check digit
    or a day that does not exist, and the letters beyond Latin-1 in an address. A null text stays null, with
    nothing found. Repeated rows each get their result, an empty table stays empty, and result columns replace
    their namesakes.
    """
    return _replace_pii(docs, secret, formats, inverse=False)


def reidentify(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Undo ``pseudonymise``, given the same secret.

    A date comes back in the longer spelling where its pseudonym fits two, as 10/20/1984 and 5 May 1984 do.
    """
    return _replace_pii(docs, secret, formats, inverse=True)


def _replace_pii(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not secret:
        raise ValueError("pseudonyms need a secret")
    any_value = BOUNDARY_TEMPLATE.format(
        "|".join(f"(?:{form.pattern})" for form in formats)
    )

    def attempt(value: Column, form: PiiFormat) -> Column:
        pseudonym = form.permute(value, FeistelCipher(secret, form.kind, inverse))
        outcome = struct(lit(form.kind).alias("kind"), pseudonym.alias("value"))
        return when(
            value.rlike(f"^(?:{form.pattern})$"), when(form.is_valid(value), outcome)
        )

    def replace(value: Column) -> Column:
        unchanged = struct(lit(None).cast("string").alias("kind"), value.alias("value"))
        return coalesce(*(attempt(value, form) for form in formats), unchanged)

    def assemble(found: Column) -> Column:
        pieces = zip_with(
            split("text", any_value), found["value"], lambda a, b: concat_ws("", a, b)
        )
        kinds = array_compact(found["kind"])
        return struct(
            when(size(kinds) > 0, array_join(pieces, ""))
            .otherwise(col("text"))
            .alias("text"),
            size(kinds).cast("long").alias("n_pii"),
            sort_array(array_distinct(kinds)).alias("pii_kinds"),
        )

    found = transform(regexp_extract_all(text_or_empty(), lit(any_value), 0), replace)
    return with_struct_fields(docs, evaluate_once(found, assemble))
