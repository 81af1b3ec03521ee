"""Heuristic quality rules as a short-circuit cascade, in built-in functions only.

A document is kept if it breaks no rule. Testing stops at the first rule it breaks, so the cheapest order
puts first the rules that reject the most per unit of cost. Both figures are estimated on a sample. The
sample only decides the order: every document faces every rule until one rejects it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    reflect,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallybook.llm.expressions import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    evaluate_once,
    seeded_random,
    text_or_empty,
    without,
    word_count,
    split_words,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
SAMPLE_ROWS = 2000


@dataclass(frozen=True, eq=False)
class Rule:
    """``broken`` is true for a document that the rule rejects. Null counts as false."""

    name: str
    broken: Column


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with the share it rejected of the sample that reached it, and its time per row."""

    rule: Rule
    rejection: float
    nanoseconds: float


def text_metrics(text: Column) -> dict[str, Column]:
    """Counts over a whole non-null text, all 0 for an empty one."""
    counts = {
        "n_words": word_count(text),
        "word_chars": length(without(text, WHITESPACE_CHARS)),
        "n_symbols": octet_length(text) - octet_length(without(text, SYMBOLS)),
        "n_dup_lines": _duplicate_lines(text),
        "n_repeat_words": _repeated_words(text),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def base_rules(measures: Mapping[str, Column]) -> list[Rule]:
    """Under ten words, or over a fifth of the words in five-word windows that occur twice."""
    return [
        Rule("too_short", measures["n_words"] < 10),
        Rule(
            "repeated_phrases",
            100 * measures["n_repeat_words"] > 20 * measures["n_words"],
        ),
    ]


def standard_rules(measures: Mapping[str, Column] | None = None) -> list[Rule]:
    """Rules for prose in any language that puts spaces between words.

    ``measures`` names the columns that already hold ``text_measures``. By default each rule measures the
    text for itself, so a rule that is not reached costs nothing.
    """
    text = text_or_empty()
    measures = measures or text_metrics(text)
    n_words = measures["n_words"]
    n_lines = regexp_count(text, lit(rf"{WORD_PATTERN}[^\n]*"))
    capitalised = regexp_count(text, lit(r"\p{Lu}{2,}+(?!\p{Ll})"))
    letterless = regexp_count(concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)"))
    return [
        *base_rules(measures),
        Rule("symbols", 10 * measures["n_symbols"] > n_words),
        Rule(
            "word_length", ~try_divide(measures["word_chars"], n_words).between(2, 15)
        ),
        # One repeated line, such as a title that is also the footer, says nothing even of a short text.
        Rule(
            "duplicate_lines",
            evaluate_once(
                measures["n_dup_lines"], lambda n: (n > 1) & (100 * n > 30 * n_lines)
            ),
        ),
        Rule("shouting", 2 * capitalised > n_words),
        Rule("few_letters", 100 * letterless > 40 * n_words),
    ]


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> list[CascadeStep]:
    """Order the rules by rejection per cost, as measured on about ``sample_rows`` documents.

    Rules overlap, so each is rated on the documents that the rules before it let through. Ties, as with an
    empty table, go to the cheaper rule and then to the given order.
    """
    share = min(sample_rows / max(docs.count(), 1), 1.0)
    trials = array(*(_timed_rule_result(rule.broken) for rule in rules))
    outcomes = (
        docs.filter(seeded_random(seed) <= share * 2.0**63)
        .select(trials.alias("trials"))
        .groupBy(col("trials.broken").alias("broken"))
        .agg(
            F.count("*").alias("rows"),
            array(
                *(F.sum(col("trials")[i]["nanoseconds"]) for i in range(len(rules)))
            ).alias("times"),
        )
        .collect()
    )
    n_sampled = max(sum(outcome.rows for outcome in outcomes), 1)
    costs = {
        i: max(sum(outcome.times[i] for outcome in outcomes) / n_sampled, 1)
        for i in range(len(rules))
    }
    steps = []
    while costs:
        n_reaching = max(sum(outcome.rows for outcome in outcomes), 1)
        shares = {
            i: sum(rows for broken, rows, _ in outcomes if broken[i]) / n_reaching
            for i in costs
        }
        best = min(costs, key=lambda i: (-shares[i] / costs[i], costs[i]))
        steps.append(CascadeStep(rules[best], shares[best], costs.pop(best)))
        outcomes = [outcome for outcome in outcomes if not outcome.broken[best]]
    return steps


def apply_cascade(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Add ``rejected_by``, the first rule of the cascade that a row breaks or null, and ``kept``.

    ``kept`` does not depend on the order. Under the standard rules, null and empty texts are too short.
    Repeated rows each get their result, an empty table stays empty, and result columns replace their
    namesakes.
    """
    rejections = [when(step.rule.broken, step.rule.name) for step in cascade]
    judged = docs.withColumn(
        "rejected_by", coalesce(*rejections, lit(None).cast("string"))
    )
    return judged.withColumn("kept", col("rejected_by").isNull())


def _timed_rule_result(broken: Column) -> Column:
    """The verdict and the executor's time for it. Nesting makes the clock be read before and after."""

    def clock() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def report(verdict: Column, start: Column) -> Column:
        return struct(verdict.alias("broken"), (clock() - start).alias("nanoseconds"))

    return evaluate_once(
        clock(),
        lambda start: evaluate_once(
            broken.eqNullSafe(True), lambda verdict: report(verdict, start)
        ),
    )


def _duplicate_lines(text: Column) -> Column:
    """The lines with a word that equal an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _repeated_words(text: Column) -> Column:
    """The words within windows that occur more than once. Windows are compared by their 64-bit hashes."""

    def window_hashes(words: Column) -> Column:
        firsts = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
        return transform(
            firsts,
            lambda _, at: xxhash64(*(words[at + i] for i in range(REPEAT_WINDOW))),
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                get(ordered, at - 1)["hash"], get(ordered, at + 1)["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        whole = lit(REPEAT_WINDOW)
        gains = transform(
            starts, lambda start, at: least(start - get(starts, at - 1), whole)
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    def count(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda value, at: struct(value.alias("hash"), at.alias("start"))
        )
        all_differ = size(array_distinct(hashes)) == size(hashes)
        return when(all_differ, 0).otherwise(
            evaluate_once(evaluate_once(sort_array(windows), repeated_starts), covered)
        )

    return evaluate_once(evaluate_once(split_words(text), window_hashes), count)
