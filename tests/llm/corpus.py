"""Small test corpora and shared test helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tallybook.sources.literal import create_literal_df

LETTERS = "aeioudlmnrst"
STOP_WORDS = "the of and to a in is that it for was with".split()
# Names that collide with the operators' internal or output columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key rank best group root bits word length content draw origin result link marks cut others place "
    "carried_0 KEPT size keep_id token_ids n_words n_pii quality_score a.b x`y"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of random words and stop words. Different seeds share no passages."""
    rng = random.Random(str(seed))
    tokens = [
        (
            rng.choice(STOP_WORDS)
            if i % 3 == 1
            else "".join(rng.choices(LETTERS, k=rng.randint(3, 9)))
        )
        for i in range(n_words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 11]).capitalize() + "." for i in range(0, n_words, 11)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_docs_df(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def make_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string, source string")


def make_edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "web"),
        (4, generate_text("twice", 80), "books"),
        (4, generate_text("twice", 80), "books"),
        (5, generate_text("one id", 70), "web"),
        (5, generate_text("two texts", 90), None),
        (None, generate_text("no id", 60), "books"),
        (None, None, None),
        (6, generate_text("long", 30_000), "web"),
        (7, "x" * 50_000, "web"),
        (-8, "Ünï çödé 中文 😀\x00 İK", "Web"),
        (2**62, "one", "web"),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return docs_df.select(
        "*", *extra_columns, create_map(lit(1), lit(2)).alias("unordered")
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls last."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [value for _, value in collect_sorted_rows(df, "doc_id", column)]


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_text_shuffles(df: DataFrame) -> int:
    """Execute ``df`` and count the shuffles that include the ``text`` column."""

    def count_shuffles(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffles(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffles(node.plan())
        is_text_shuffle = (
            node.nodeName() == "Exchange" and "text" in node.schema().fieldNames()
        )
        return is_text_shuffle + sum(
            count_shuffles(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_shuffles(df._jdf.queryExecution().executedPlan())


def count_join_output_rows(df: DataFrame) -> int:
    """Sum the output row counts of all joins in ``df``, which must have been collected once."""

    def count_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_rows(node.plan())
        n_rows = (
            node.metrics().apply("numOutputRows").value()
            if "Join" in node.nodeName()
            else 0
        )
        return n_rows + sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    return count_rows(df._jdf.queryExecution().executedPlan())


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {frozenset(component) for component in components.values()}
