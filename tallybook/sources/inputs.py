"""Batch and streaming readers for external input files."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.tables import Table, to_ddl

LINE_ORDER_COLUMNS = ("source_file", "block_start", "line_counter")


def read_input(
    spark: SparkSession, table: Table, path: str, format: str = "parquet"
) -> DataFrame:
    """Read files using the schema of ``table``. A row that does not match the schema fails the job."""
    df = spark.read.load(path, format, to_ddl(table.columns), mode="FAILFAST")
    return table.conform(df)


def stream_input(
    spark: SparkSession,
    table: Table,
    folder: str,
    format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they arrive in ``folder`` or its subfolders, oldest first."""
    reader = spark.readStream.options(recursiveFileLookup=True, mode="FAILFAST")
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return table.conform(reader.load(folder, format, to_ddl(table.columns)))


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``line`` of JSON Lines files with its ``LINE_ORDER_COLUMNS``, skipping blank lines.

    A single task reads each file block sequentially, so the counter follows line order within a block.
    Its values may change when a task is retried, but their order does not.
    """
    return (
        spark.read.schema("line string")
        .text(path)
        .filter("trim(line) != ''")
        .selectExpr(
            "_metadata.file_path as source_file",
            "_metadata.file_block_start as block_start",
            "monotonically_increasing_id() as line_counter",
            "line",
        )
    )
