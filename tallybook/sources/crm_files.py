"""CSV files for the CRM's bulk upload: one folder per entity, every file with a header."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from tallybook.functions.csv_text import split_csv_fields, csv_line, unquoted
from tallybook.sources.entities import ENTITIES, Entity

UPLOAD_LIMIT_BYTES = 150_000_000

_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_upload_files(
    records_df: DataFrame, folder: str, max_bytes: int = UPLOAD_LIMIT_BYTES
) -> None:
    """Write ledger records as CSV to a new folder.

    The row limit per file is based on each entity's longest line, so no file exceeds ``max_bytes``.
    """
    line_col = coalesce(
        *(when(col("entity") == e.name, _build_csv_line(e)) for e in ENTITIES)
    )
    max_line_bytes = dict(
        records_df.groupBy("entity").agg(F.max(octet_length(line_col))).collect()
    )
    for entity in ENTITIES:
        available_bytes = max_bytes - len(_build_csv_header(entity)) - 1
        rows_per_file = available_bytes // (max_line_bytes.get(entity.name, 0) + 1)
        if rows_per_file < 1:
            raise ValueError(
                f"a single {entity.name} record does not fit in {max_bytes} bytes"
            )
        entity_df = records_df.filter(col("entity") == entity.name).select(
            *entity.fields.values()
        )
        writer = entity_df.toDF(*entity.fields).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.options(**_RFC_4180_OPTIONS).csv(f"{folder}/{entity.name}")


def read_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every data line from the upload files, with its entity and external ID."""

    def read_entity_lines(entity: Entity) -> DataFrame:
        line_col = col("value")
        return (
            spark.read.text(f"{folder}/{entity.name}")
            .filter(line_col != _build_csv_header(entity))
            .select(
                lit(entity.name).alias("entity"),
                unquoted(split_csv_fields(line_col)[0]).alias("external_id"),
                line_col.alias("csv_line"),
            )
        )

    return reduce(DataFrame.union, map(read_entity_lines, ENTITIES))


def _build_csv_header(entity: Entity) -> str:
    return ",".join(entity.fields)


def _build_csv_line(entity: Entity) -> Column:
    return csv_line(*map(col, entity.fields.values()))
