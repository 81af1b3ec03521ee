"""Helpers for passing input rows through an operator, regardless of column names or duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallybook.operators.groups import top_per_group
from tallybook.sources.scratch import materialize


class PassthroughColumns:
    """Input columns, temporarily aliased to avoid name collisions with an operator's working columns."""

    def __init__(self, df: DataFrame, leave_out: tuple[str, ...] = ()):
        self._rows = df
        included = [name for name in df.columns if name.lower() not in leave_out]
        self._names = {f"carried_{i}": name for i, name in enumerate(included)}

    @property
    def aliases(self) -> list[str]:
        return list(self._names)

    def beside(self, **working_cols: Column) -> DataFrame:
        """Select the aliased passthrough columns and the given working columns."""
        passthrough = {
            alias: col(f"`{name.replace('`', '``')}`")
            for alias, name in self._names.items()
        }
        return self._rows.select(
            *(
                column.alias(name)
                for name, column in (passthrough | working_cols).items()
            )
        )

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the original column names and add ``result_cols``, replacing columns of the same name."""
        columns = {name: col(alias).alias(name) for alias, name in self._names.items()}
        columns |= {name: col(name) for name in result_cols}
        order = [
            name.lower() if name.lower() in result_cols else name
            for name in self._rows.columns
        ]
        return df.select(
            *(
                columns[name]
                for name in dict.fromkeys([*order, *result_cols])
                if name in columns
            )
        )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column. The struct is computed once per row."""
    passthrough = PassthroughColumns(df)
    struct_df = passthrough.beside(result=struct_col)
    fields = struct_df.schema["result"].dataType.names
    return passthrough.restore(
        struct_df.select(*passthrough.aliases, "result.*"), *fields
    )


def row_key() -> Column:
    """Build a key that distinguishes rows with duplicate or null ids. Rows with equal id and text share a key.

    The fields are nullable to match a materialized key's schema. Otherwise, joining the two adds a shuffle.
    """
    return struct("doc_id", xxhash64("text")).cast("struct<doc_id: long, digest: long>")


def select_canonical_rows(
    df: DataFrame, group_col: str, *order_by: Column
) -> DataFrame:
    """Choose one canonical row per group and add ``keep_id``, ``group_size`` and ``kept`` to all rows.

    ``df`` must have its ``row_key`` in the ``key`` column. Rows are ranked by ``order_by``, then by id with
    nulls last, both ascending. Groups are partially aggregated before the shuffle. Both sides of the final
    join are materialized, so adaptive query execution can split the partition of a skewed group.
    """
    doc_id = col("key.doc_id")
    sort_cols = [*order_by, doc_id.isNull(), doc_id.alias("doc_id"), col("key.digest")]
    ranked = materialize(
        df.withColumn("rank", struct(*sort_cols, monotonically_increasing_id()))
    )
    groups = ranked.groupBy(group_col).agg(
        F.min("rank").alias("best"), count("*").alias("members")
    )
    duplicate_groups = materialize(groups.filter(col("members") > 1))
    best_rank = coalesce("best", "rank")
    return ranked.join(duplicate_groups, group_col, "left").withColumns(
        {
            "keep_id": best_rank["doc_id"],
            "group_size": coalesce("members", lit(1)),
            "kept": best_rank == col("rank"),
        }
    )


def filter_canonical_rows(docs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each row of ``labelled_df`` that ``select_canonical_rows`` kept."""
    passthrough = PassthroughColumns(docs, leave_out=("text",))
    keyed_df = passthrough.beside(key=row_key(), text=col("text"))
    keyed_df = keyed_df.withColumn(
        "others", struct(*passthrough.aliases).cast("string")
    )
    deduped_df = top_per_group(keyed_df, ["key"], ["others"], 1, "place")
    canonical_df = deduped_df.join(
        labelled_df.filter("kept").select("key"), "key", "left_semi"
    )
    return passthrough.restore(canonical_df, "text")
