"""Parquet tables with atomic multi-table commits.

Plain Parquet supports neither row updates nor multi-table transactions, but a month's invoices must be
published together with their lines and cutoff. Spark therefore writes every change to a new folder, and
a small versioned manifest lists the folders that make up each table::

    <root>/<table>/write_no=3/attempt=<random>/<partitions>/part-*.parquet
    <root>/versions/0000000007.json

Readers use the latest manifest. A job that fails before committing leaves only unreferenced folders.
Files are never modified or deleted.
"""

from __future__ import annotations

import dataclasses
import json
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by

from tallybook.errors import LocationError, WriteConflictError
from tallybook.functions.times import utc_now
from tallybook.periods import CloseCalendar
from tallybook.sources.files import HadoopFileSystem
from tallybook.sources.literal import create_literal_df
from tallybook.sources.scratch import create_scratch_folder
from tallybook.sources.skipping import InListFilter
from tallybook.sources.tables import BILLING_PERIODS, INPUT_TABLES, Table, to_ddl
from tallybook.threads import run_concurrently

TableChanges = Mapping[Table, DataFrame]

_WRITE_FOLDER_PATTERN = re.compile(
    r"(?P<table>.*)/write_no=(?P<number>[0-9]+)/attempt=[^/]+"
)


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """All tables as of one version. ``marks`` holds job progress markers, such as watermarks."""

    spark: SparkSession
    root: str
    version: int
    folders: dict[str, list[str]]
    marks: dict[str, Any]

    def read(self, table: Table, predicate: Column | None = None) -> DataFrame:
        """Return the table's current rows, including derived columns. Empty if it has never been written.

        ``predicate`` is applied before upserts are merged, so on a keyed table it may reference only the key.
        """
        return self._current(
            table, lambda df: df if predicate is None else df.filter(predicate)
        )

    def lookup(
        self, table: Table, keys: DataFrame, file_filter: InListFilter | None = None
    ) -> DataFrame:
        """Return the rows matching ``keys``. Prunes files using ``file_filter``, or the keys by default."""
        predicate = (file_filter or InListFilter(keys)).may_match(table.stored_columns)
        return self._current(
            table, lambda df: df.filter(predicate).join(keys, keys.columns, "left_semi")
        )

    def position(self, table: Table) -> int:
        """Return the table's latest write number, for use with ``added_since``."""
        return max(map(write_no, self.folders_of(table)), default=-1)

    def added_since(self, table: Table, position: int) -> DataFrame:
        """Return the rows written after ``position``, plus any older rows compacted together with them."""
        new_folders = [
            folder for folder in self.folders_of(table) if write_no(folder) > position
        ]
        return read_folders(self.spark, table, new_folders).drop("write_no")

    def calendar(self) -> CloseCalendar:
        return CloseCalendar.read(self.read(BILLING_PERIODS))

    def folders_of(self, table: Table) -> list[str]:
        return self.folders.get(table.name, [])

    def _current(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest row for each key (merge-on-read).

        The oldest folder holds most of the table's data. It is not shuffled as long as the keys in later
        writes are few enough for Spark to broadcast.
        """
        folders = self.folders_of(table)
        columns = list(table.stored_columns)
        if not table.key or len(folders) < 2:
            return filter_fn(read_folders(self.spark, table, folders)).selectExpr(
                *columns
            )
        base, delta = (
            filter_fn(read_folders(self.spark, table, paths))
            for paths in (folders[:1], folders[1:])
        )
        key = list(dict.fromkeys([*table.key, *table.partitions]))
        unchanged = base.join(delta, key, "left_anti")
        if len(folders) > 2:
            latest = [
                max_by(column, "write_no").alias(column)
                for column in columns
                if column not in key
            ]
            delta = delta.groupBy(key).agg(*latest)
        return unchanged.selectExpr(*columns).union(delta.selectExpr(*columns))


class Warehouse:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)
        self.versions_folder = f"{self.root}/versions"
        self.is_trial = False
        self._turn = threading.RLock()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        source: str | None = None,
        tables: Sequence[Table] = INPUT_TABLES,
    ) -> Warehouse:
        """Create a warehouse, either empty or as a shallow clone of some or all input tables at ``source``.

        The clone references the source's files instead of copying them, so its cost is independent of
        data size. The source is never written to and must not be moved. Derived tables and job
        progress are not cloned, so every job starts from scratch.
        """
        warehouse = cls(spark, root)
        folders = {}
        if source is not None:
            if not _exists(spark, source):
                raise LocationError(f"{source} does not exist")
            snapshot = open_tables(spark, source)
            source_folders = {
                t.name: snapshot.folders_of(t)
                for t in _with_indexes(dict.fromkeys(tables))
            }
            folders = {
                name: paths
                for name, paths in source_folders.items()
                if paths and _exists(spark, paths[0])
            }
        if not warehouse._publish(
            Snapshot(spark, warehouse.root, 1, folders, {}), added=folders
        ):
            raise LocationError(f"{root} already holds a warehouse")
        return warehouse

    def exists(self) -> bool:
        return self._files.exists(self._version_file(1))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, by default the latest. It is isolated from later commits."""
        if not self.exists():
            raise LocationError(f"{self.root} holds no warehouse")
        manifest = self._state(version or self._newest_version())
        return Snapshot(
            self.spark,
            self.root,
            manifest["version"],
            manifest["folders"],
            manifest["marks"],
        )

    def additions(self, version: int) -> dict[str, list[str]]:
        """Return the folders added by a commit, keyed by table name."""
        return self._state(version)["added"]

    def retrying[T](self, transaction: Callable[[Snapshot], T]) -> T:
        """Run ``transaction`` on the latest snapshot, retrying on conflict. One writer always succeeds."""
        while True:
            with suppress(WriteConflictError):
                return transaction(self.snapshot())

    def retrying_in_turn[T](self, transaction: Callable[[Snapshot], T]) -> T:
        """Like ``retrying``, but serialize retries across threads with a lock.

        Only one concurrent retry could succeed, so n writers make about 2n attempts instead of n^2/2.
        """
        with suppress(WriteConflictError):
            return transaction(self.snapshot())
        with self._turn:
            return self.retrying(transaction)

    def commit(
        self,
        base: Snapshot,
        *,
        add: TableChanges | None = None,
        replace: TableChanges | None = None,
        marks: Mapping[str, Any] | None = None,
        stale: Callable[[Snapshot, Snapshot], bool] | None = None,
    ) -> Snapshot:
        """Atomically commit changes computed from ``base``.

        ``add`` appends rows, or upserts them if the table has a key; ``replace`` overwrites whole
        tables. Jobs that write to different tables may run concurrently. If any of these tables or
        marks has changed since ``base``, or ``stale(base, head)`` reports that their inputs have,
        nothing is committed and ``WriteConflictError`` is raised.
        """
        add, replace, marks = (
            _with_indexes(add or {}),
            _with_indexes(replace or {}),
            dict(marks or {}),
        )
        changes = {**add, **replace}
        writes = [
            partial(self._write, t, changes[t], base.position(t) + 1, t in replace)
            for t in changes
        ]
        new_folders = dict(
            zip(changes, run_concurrently(self.spark, *writes), strict=True)
        )

        def resolve_folders(head: Snapshot) -> dict[Table, list[str]]:
            conflicts = [
                table.name
                for table in changes
                if head.position(table) != base.position(table)
            ]
            conflicts += [
                name for name in marks if head.marks.get(name) != base.marks.get(name)
            ]
            if conflicts or (stale and head is not base and stale(base, head)):
                raise WriteConflictError(
                    f"another job changed {', '.join(conflicts) or 'the input'}; run again"
                )
            existing = {table: head.folders_of(table) for table in add}
            return {
                table: [*existing.get(table, []), folder]
                for table, folder in new_folders.items()
            }

        return self._advance(
            base,
            resolve_folders,
            marks,
            {table.name: [new_folders[table]] for table in add},
        )

    def compact(self, table: Table, after: int = -1) -> Snapshot:
        """Compact a table's writes, or those ``after`` a write number, into one folder of well-sized files.

        Compaction does not change the table's rows, so other jobs may add to it concurrently.
        """
        base = self.snapshot()
        input_folders = [
            folder for folder in base.folders_of(table) if write_no(folder) > after
        ]
        if not input_folders:
            return base
        df = dataclasses.replace(base, folders={table.name: input_folders}).read(table)
        folder = self._write(table, df, base.position(table), rewrite=True)

        def resolve_folders(head: Snapshot) -> dict[Table, list[str]]:
            current_folders = set(head.folders_of(table))
            if not current_folders.issuperset(input_folders):
                raise WriteConflictError(f"another job rewrote {table.name}")
            return {
                table: sorted(
                    [folder, *current_folders.difference(input_folders)], key=write_no
                )
            }

        return self._advance(base, resolve_folders, marks={}, added={})

    def _write(
        self, table: Table, df: DataFrame, write_number: int, rewrite: bool
    ) -> str:
        folder = (
            f"{self.root}/{table.name}/write_no={write_number}/attempt={uuid.uuid4()}"
        )
        df = table.conform(df)
        if table.sorted_by and (table.clustered or rewrite):
            df = df.repartitionByRange(*table.partitions, *table.sorted_by)
        elif rewrite:
            df = df.hint("rebalance", *table.partitions)
        if table.sorted_by:
            df = df.sortWithinPartitions(*table.partitions, *table.sorted_by)
        df.write.partitionBy([*table.partitions]).parquet(folder, compression="zstd")
        return folder

    def _advance(
        self,
        head: Snapshot,
        resolve_folders: Callable[[Snapshot], dict[Table, list[str]]],
        marks: dict[str, Any],
        added: dict[str, list[str]],
    ) -> Snapshot:
        """Publish the version after ``head``, rebasing and retrying if another writer commits first."""
        while True:
            folders = head.folders | {
                table.name: paths for table, paths in resolve_folders(head).items()
            }
            new_snapshot = Snapshot(
                self.spark, self.root, head.version + 1, folders, head.marks | marks
            )
            if self._publish(new_snapshot, added):
                return new_snapshot
            head = self.snapshot()

    def _publish(self, snapshot: Snapshot, added: dict[str, list[str]]) -> bool:
        manifest = {
            "version": snapshot.version,
            "committed_at": utc_now().isoformat(),
            "added": added,
            "folders": snapshot.folders,
            "marks": snapshot.marks,
        }
        return self._files.publish_text(
            self._version_file(snapshot.version), json.dumps(manifest)
        )

    def _state(self, version: int) -> dict[str, Any]:
        return json.loads(self._files.read_text(self._version_file(version)))

    def _version_file(self, version: int) -> str:
        return f"{self.versions_folder}/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids a large file listing."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._version_file(version))

        upper_bound = 2
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing)
            - 1
        )


def read_folders(
    spark: SparkSession, table: Table, folders: Sequence[str]
) -> DataFrame:
    """Read all rows in ``folders``, including superseded ones, each with its folder's ``write_no``."""
    dfs, folders_by_base_path = [], {}
    for folder in folders:
        if match := _WRITE_FOLDER_PATTERN.fullmatch(folder):
            folders_by_base_path.setdefault(match["table"], []).append(folder)
        else:
            raw_df = spark.read.schema(to_ddl(table.columns)).parquet(folder)
            dfs.append(table.conform(raw_df).selectExpr("*", "0L as write_no"))
    columns = table.stored_columns | {"write_no": "bigint"}
    for base_path, paths in folders_by_base_path.items():
        reader = spark.read.schema(to_ddl(columns)).option("basePath", base_path)
        dfs.append(reader.parquet(*paths).selectExpr(*columns))
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else create_literal_df(spark, [], to_ddl(columns))
    )


def write_no(folder: str) -> int:
    """Parse the write number from a folder path. Returns 0 for a table's initial plain Parquet files."""
    match = _WRITE_FOLDER_PATTERN.fullmatch(folder)
    return int(match["number"]) if match else 0


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Return a snapshot of ``location``, either a warehouse or a plain folder of ``<table>.parquet`` files.

    A plain Parquet file also serves as its own index table until a warehouse compacts the index.
    """
    warehouse = Warehouse(spark, location)
    if warehouse.exists():
        return warehouse.snapshot()
    files = _with_indexes(
        {table: f"{warehouse.root}/{table.name}.parquet" for table in INPUT_TABLES}
    )
    return Snapshot(
        spark,
        warehouse.root,
        0,
        {table.name: [path] for table, path in files.items()},
        {},
    )


def create_working_copy(
    spark: SparkSession,
    location: str | None = None,
    tables: Sequence[Table] = INPUT_TABLES,
) -> Warehouse:
    """Create a scratch warehouse for dry runs, either empty or cloned from the tables at ``location``."""
    warehouse = Warehouse.create(
        spark, create_scratch_folder(spark, "warehouse"), location, tables
    )
    warehouse.is_trial = True
    return warehouse


def _with_indexes[T](by_table: Mapping[Table, T]) -> dict[Table, T]:
    return {
        **by_table,
        **{table.index: value for table, value in by_table.items() if table.index},
    }


def _exists(spark: SparkSession, path: str) -> bool:
    return HadoopFileSystem(spark, path).exists(path)
