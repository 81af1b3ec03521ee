"""Find duplicate hashes in a corpus without shuffling one row per occurrence.

A kilobyte of text yields dozens of hash occurrences, most of them unique. Tasks therefore pack them into one
binary block per hash bucket, Spark groups the blocks by bucket, and only duplicates are expanded into rows.

To keep a hot key from skewing its bucket, each chunk sends only the key's earliest occurrence there, as a
representative. The other occurrences are deferred: they are salted across all buckets and resolved by a join.

To avoid skew in that join too, duplicates are materialized and joined as per-hash lists, then exploded.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, posexplode, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.llm.batches import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    splitmix64,
    unpack_binary,
)
from tallybook.sources.scratch import materialize

# A bucket must fit in memory, so use one per BUCKET_BYTES of text, and at least BUCKETS_PER_TASK per task.
BUCKET_BYTES, BUCKETS_PER_TASK = 1 << 22, 4
# Occurrences are packed in chunks of about CHUNK_ROWS. A hash with over FEW_IN_CHUNK in a chunk is a hot key.
CHUNK_ROWS, FEW_IN_CHUNK = 1 << 18, 32
# Deferred hot key occurrences are shuffled in blocks of this many rows.
HOT_KEY_CHUNK_ROWS = 256
# A hash with more occurrences than this is split across multiple lists.
MAX_LIST_ROWS = 256

POSITION_TYPE = pa.struct([(name, pa.int64()) for name in ("doc_id", "digest", "word")])
OCCURRENCE_SCHEMA = pa.schema(
    [("hash", pa.int64()), *POSITION_TYPE, ("open", pa.bool_())]
)
SUMMARY_SCHEMA = pa.schema(
    [("hash", pa.int64()), ("holders", pa.int64()), ("earliest", POSITION_TYPE)]
)
ORDER = ("unnamed", "doc_id", "digest", "word")

Batches = Iterator[pa.RecordBatch]


class RepeatedHashes(NamedTuple):
    """Hashes with an occurrence flagged ``open`` at a position other than their earliest.

    ``rows`` holds all their occurrences, with the occurrence count (``holders``) and whether each is ``later``
    than the earliest. ``hashes`` has one row per hash with ``holders`` and ``earliest``. ``places`` maps each
    ``hash`` in ``rows``, plus some additional hot keys, to one or more lists of positions (``places``).
    """

    rows: DataFrame
    hashes: DataFrame
    places: DataFrame


@dataclass(frozen=True)
class Buckets:
    """Partitions the occurrences in a corpus into ``count`` buckets, by hash or by document."""

    count: int

    @classmethod
    def for_corpus(cls, spark: SparkSession, n_bytes: int) -> "Buckets":
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(max(n_bytes // BUCKET_BYTES, BUCKETS_PER_TASK * n_tasks))

    def repeats(
        self,
        texts: DataFrame,
        extract_occurrences: Callable[[Batches], Batches],
        schema: pa.Schema = OCCURRENCE_SCHEMA,
        hot: Sequence[int] = (),
        name_earliest: bool = False,
    ) -> RepeatedHashes:
        """Find duplicate hashes among the occurrences extracted from ``texts``.

        ``schema`` describes the occurrences and may extend ``OCCURRENCE_SCHEMA``. Hashes in ``hot`` are
        treated as hot keys in every chunk. ``name_earliest`` adds the ``earliest`` column to each row.
        """
        record_dtype, hot, n_buckets = (
            _record_dtype(schema),
            np.array(hot, np.int64),
            self.count,
        )
        detail_type = pa.struct(
            [
                field
                for field in schema
                if field.name not in ("hash", *POSITION_TYPE.names)
            ]
        )
        list_fields = ("places", pa.list_(POSITION_TYPE)), (
            "details",
            pa.list_(detail_type),
        )
        output_schema = pa.schema(
            [*SUMMARY_SCHEMA, ("continued", pa.bool_()), *list_fields]
        )

        def pack_partition(batches: Batches) -> Batches:
            for rows in _iter_chunks(extract_occurrences(batches), record_dtype):
                yield from _pack_buckets(rows, hot, n_buckets)

        def reduce_blocks(blocks: pa.Table) -> pa.Table:
            return _reduce_bucket(
                unpack_binary(blocks["block"], record_dtype)[0], output_schema
            )

        blocks = texts.mapInArrow(pack_partition, "bucket long, block binary")
        reduced = materialize(
            blocks.groupBy("bucket").applyInArrow(
                reduce_blocks, from_arrow_schema(output_schema)
            )
        )
        first_lists = reduced.where("holders > 0")
        overflow = reduced.where("holders = 0").select("hash", "places", "details")
        overflow = overflow.join(
            materialize(first_lists.where("continued").select(*SUMMARY_SCHEMA.names)),
            "hash",
        )
        rows = (
            first_lists.drop("continued")
            .unionByName(overflow)
            .select(
                *SUMMARY_SCHEMA.names,
                "details",
                posexplode("places").alias("at", "place"),
            )
            .withColumns(
                {"detail": expr("details[at]"), "later": expr("earliest != place")}
            )
            .select(
                "hash",
                "place.*",
                "detail.*",
                *["earliest"] * name_earliest,
                "holders",
                "later",
            )
        )
        return RepeatedHashes(
            rows,
            first_lists.select(*SUMMARY_SCHEMA.names),
            reduced.select("hash", "places"),
        )

    def by_text(
        self, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Bucket rows by document and apply ``func`` to each bucket, deduplicated and sorted by all columns."""
        columns = df.columns

        def process_bucket(bucket: pa.Table) -> pa.Table:
            bucket = (
                bucket.select(columns)
                .combine_chunks()
                .sort_by([(name, "ascending") for name in columns])
            )
            return func(bucket.filter(changes(bucket, columns)))

        return (
            df.withColumn("bucket", self._of_text())
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )

    def lists(self, df: DataFrame, output_col: str, item_dtype: np.dtype) -> DataFrame:
        """Return each document's ``key``, with its distinct rows sorted and packed into ``output_col``."""

        def pack_by_document(bucket: pa.Table) -> pa.Table:
            starts = np.flatnonzero(changes(bucket, ("doc_id", "digest")))
            items = np.empty(len(bucket), item_dtype)
            for field in item_dtype.names:
                items[field] = bucket[field]
            keys = bucket.select(["doc_id", "digest"]).take(starts).to_struct_array()
            return pa.table(
                {
                    "key": keys,
                    output_col: pack_binary(items, np.append(starts, len(items))),
                }
            )

        schema = f"key struct<doc_id: long, digest: long>, {output_col} binary"
        return self.by_text(
            df.select("doc_id", "digest", *item_dtype.names), pack_by_document, schema
        )

    def _of_text(self) -> Column:
        return pmod(xxhash64("doc_id", "digest"), lit(self.count))


def changes(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any of ``columns``."""
    is_changed = np.arange(len(table)) == 0
    for column in table.select(columns).columns:
        for component in (
            (column.is_null(), column.fill_null(0)) if column.null_count else (column,)
        ):
            values = component.to_numpy()
            is_changed[1:] |= values[1:] != values[:-1]
    return is_changed


def build_occurrence_batch(
    keys: pa.Array, hashes: np.ndarray, word: np.ndarray, **extra_cols: np.ndarray
) -> pa.RecordBatch:
    doc_id, digest = keys.flatten()
    return pa.record_batch(
        dict(
            hash=hashes.view(np.int64),
            doc_id=doc_id,
            digest=digest,
            word=word,
            **extra_cols,
        )
    )


def _record_dtype(schema: pa.Schema) -> np.dtype:
    """Build the structured dtype for packed occurrences.

    ``weight`` is the number of occurrences a record represents, and ``asked`` is set if a later one among
    them is flagged ``open``. ``unnamed`` marks a null ``doc_id``.
    """
    schema_fields = [(field.name, field.type.to_pandas_dtype()) for field in schema]
    return np.dtype(
        [*schema_fields, ("unnamed", bool), ("asked", bool), ("weight", np.int32)],
        align=True,
    )


def _iter_chunks(batches: Batches, record_dtype: np.dtype) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for batch in batches:
        rows = np.zeros(len(batch), record_dtype)
        for name, column in zip(batch.column_names, batch.columns):
            rows[name] = column.fill_null(0) if column.null_count else column
        rows["unnamed"], rows["weight"] = batch["doc_id"].is_null(), 1
        buffer += rows.view(np.uint8).data
        if len(buffer) >= CHUNK_ROWS * record_dtype.itemsize:
            yield np.frombuffer(buffer, record_dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, record_dtype)


def _pack_buckets(rows: np.ndarray, hot: np.ndarray, n_buckets: int) -> Batches:
    # MinHash values are all small, so rehash them before range partitioning into buckets.
    keys = splitmix64(rows["hash"])
    order = np.argsort(keys)
    rows, keys = rows.take(order), keys[order]
    starts, sizes = _find_equal_runs(keys)
    is_hot = sizes > FEW_IN_CHUNK
    is_hot[sizes > 1] |= np.isin(rows["hash"][starts[sizes > 1]], hot)
    hot_idx = np.flatnonzero(np.repeat(is_hot, sizes))
    sizes = sizes[is_hot]
    earliest, has_later_open = _find_earliest_rows(rows.take(hot_idx), sizes)
    rows["weight"][hot_idx] = 0
    rows["weight"][hot_idx[earliest]], rows["asked"][hot_idx[earliest]] = (
        sizes,
        has_later_open,
    )

    is_weighted = rows["weight"] > 0
    buckets = (keys[is_weighted] >> 32) * n_buckets >> 32
    starts, _ = _find_equal_runs(buckets)
    yield _blocks(rows.compress(is_weighted), starts, buckets[starts])
    if len(deferred := rows.compress(~is_weighted)):
        starts = np.arange(0, len(deferred), HOT_KEY_CHUNK_ROWS)
        salts = starts + deferred["digest"][starts] + deferred["doc_id"][starts]
        yield _blocks(deferred, starts, splitmix64(salts) % n_buckets)


def _blocks(
    rows: np.ndarray, starts: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    blocks = pack_binary(rows, np.append(starts, len(rows)))
    return pa.record_batch({"bucket": buckets.view(np.int64), "block": blocks})


def _reduce_bucket(rows: np.ndarray, schema: pa.Schema) -> pa.Table:
    """Reduce a bucket to per-hash lists: duplicates with a later ``open`` occurrence, then deferred rows.

    Only the first list of a hash carries its occurrence count (``holders``), its ``earliest`` position and
    whether it is ``continued`` in overflow lists. Overflow lists have ``holders`` set to 0 until the join.
    """
    deferred = np.flatnonzero(rows["weight"] == 0)
    weighted = np.flatnonzero(rows["weight"] > 0)
    weighted = weighted[np.argsort(rows["hash"][weighted])]
    run_starts, sizes = _find_equal_runs(rows["hash"][weighted])
    totals = np.add.reduceat(rows["weight"][weighted], run_starts, dtype=np.int64)
    weighted = weighted[np.repeat(totals > 1, sizes)]
    sizes = sizes[totals > 1]
    totals = totals[totals > 1]
    earliest, keep = _find_earliest_rows(rows.take(weighted), sizes)

    deferred = deferred[np.argsort(rows["hash"][deferred])]
    output_idx = np.append(weighted[np.repeat(keep, sizes)], deferred)
    starts = sizes_to_offsets(sizes[keep])[:-1]
    bounds = _list_bounds(
        np.append(sizes[keep], _find_equal_runs(rows["hash"][deferred])[1])
    )
    summary_idx = output_idx[bounds[:-1]]
    counts = np.zeros_like(bounds[:-1])
    first_lists = bounds.searchsorted(starts)
    summary_idx[first_lists], counts[first_lists] = (
        weighted[earliest[keep]],
        totals[keep],
    )
    summary = (
        rows["hash"][summary_idx],
        counts,
        _to_struct_array(rows.take(summary_idx), POSITION_TYPE),
    )
    items = rows.take(output_idx)
    detail_type = schema.field("details").type.value_type
    lists = (
        pa.ListArray.from_arrays(bounds, _to_struct_array(items, dtype))
        for dtype in (POSITION_TYPE, detail_type)
    )
    return pa.table([*summary, counts > np.diff(bounds), *lists], schema=schema)


def _list_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return offsets that split consecutive groups of these ``sizes`` into lists of at most ``MAX_LIST_ROWS``."""
    idx_in_group = concat_ranges(np.zeros_like(sizes), sizes)
    return np.append(
        np.flatnonzero(idx_in_group % MAX_LIST_ROWS == 0), len(idx_in_group)
    )


def _to_struct_array(rows: np.ndarray, struct_type: pa.StructType) -> pa.StructArray:
    null_masks = {"doc_id": rows["unnamed"].copy()}
    columns = [
        pa.array(rows[name].copy(), mask=null_masks.get(name))
        for name in struct_type.names
    ]
    return pa.StructArray.from_arrays(columns, struct_type.names)


def _find_equal_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(
        np.append(len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1])
    )
    return starts, np.diff(starts, append=len(sorted_values))


def _find_earliest_rows(
    rows: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's earliest row index and a mask of groups with an ``open`` row at a later position."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    candidates = np.arange(len(rows))
    for sort_key in ORDER:
        values, (starts, n_candidates) = rows[sort_key][candidates], _find_equal_runs(
            group_ids[candidates]
        )
        candidates = candidates[
            values == np.repeat(np.minimum.reduceat(values, starts), n_candidates)
        ]
    is_later = np.ones(len(rows), bool)
    has_later_open = np.zeros(len(sizes), bool)
    is_later[candidates] = False
    has_later_open[group_ids[is_later & rows["open"] | rows["asked"]]] = True
    return candidates[_find_equal_runs(group_ids[candidates])[0]], has_later_open
