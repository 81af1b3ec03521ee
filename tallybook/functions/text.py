"""Column expressions for string matching and formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, substr, substring, upper


def full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches ``pattern``. Anchoring with ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Return null if any column is null."""
    return concat(*map(lit, parts))


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, unlike ``initcap``, which capitalizes each word."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))
