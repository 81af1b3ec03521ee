"""Digests and checksums of invoice sets, for checking whether two ledgers are identical.

A set's digest is the SHA-256 of one ``<invoice_id>=<content_hash>`` line per invoice, sorted by id.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, conv, explode, lit, sha2, substring

from tallybook.functions.text import concat_text
from tallybook.periods import ALL_MONTHS
from tallybook.sources.literal import create_literal_df

# About 100 KB per block, to keep Arrow batches of blocks small.
LINES_PER_BLOCK = 1000


def compute_set_digests(
    invoices: DataFrame, by_month: bool = True, block_lines: int = LINES_PER_BLOCK
) -> DataFrame:
    """Compute the invoice count and ``set_digest`` for ``billing_period`` "all" and, if ``by_month``, per month.

    Lines are sorted once, in parallel, and packed into text blocks. SHA-256 is sequential, so each set's blocks
    are then hashed in a single task, with the sets running in parallel. Invoice ids start with the month, so
    each month's lines are contiguous. The ``mapInArrow`` functions are nested so that they are pickled by
    value and executors do not need this package installed.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = []
            for month in batch["billing_period"].unique():
                month_rows = batch.filter(pc.equal(batch["billing_period"], month))
                for chunk in (
                    month_rows.slice(start, block_lines)
                    for start in range(0, len(month_rows), block_lines)
                ):
                    text = "".join(chunk["line"].to_pylist()).encode()
                    blocks.append(
                        (
                            month.as_py(),
                            chunk["invoice_id"][0].as_py(),
                            len(chunk),
                            text,
                        )
                    )
            yield pa.record_batch(
                list(zip(*blocks)), ["billing_period", "first_id", "lines", "text"]
            )

    def hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        )
        for period, period_blocks in groupby(
            blocks, lambda block: block["billing_period"]
        ):
            count, sha = 0, hashlib.sha256()
            for block in period_blocks:
                count += block["lines"]
                sha.update(block["text"])
            row = {
                "billing_period": period,
                "invoices": count,
                "set_digest": sha.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([row])

    block_schema = "billing_period string, first_id string, lines bigint, text binary"
    lines = invoices.select(
        "billing_period", "invoice_id", _digest_line().alias("line")
    ).orderBy("invoice_id")
    set_keys = array(lit(ALL_MONTHS), *(["billing_period"] if by_month else []))
    return (
        lines.mapInArrow(pack_blocks, block_schema)
        .withColumn("billing_period", explode(set_keys))
        .union(
            create_literal_df(
                invoices.sparkSession, [(ALL_MONTHS, "", 0, b"")], block_schema
            )
        )
        .repartition("billing_period")
        .sortWithinPartitions("billing_period", "first_id")
        .mapInArrow(
            hash_sets, "billing_period string, invoices bigint, set_digest string"
        )
    )


def compute_bucket_checksums(invoices: DataFrame, num_buckets: int = 256) -> DataFrame:
    """Compute the invoice count and checksum per month and invoice id hash bucket.

    The checksum sums 80 bits of each line's SHA-256. Addition is order-independent, so this is a single
    fully parallel aggregation, and mismatched buckets narrow down where two ledgers differ. It detects
    accidental changes but does not protect against deliberate collisions.
    """
    sha = sha2(_digest_line(), 256)
    high_bits, low_bits = (
        conv(substring(sha, pos, 10), 16, 10).cast("decimal(13,0)") for pos in (1, 11)
    )
    bucket = (
        conv(substring(sha2("invoice_id", 256), 1, 7), 16, 10).cast("int") % num_buckets
    )
    return invoices.groupBy("billing_period", bucket.alias("bucket")).agg(
        F.count("*").alias("invoices"),
        F.sum(high_bits * 2**40 + low_bits).cast("decimal(38,0)").alias("checksum"),
    )


def _digest_line() -> Column:
    return concat_text(col("invoice_id"), "=", col("content_hash"), "\n")
