"""Parquet tables that jobs update between runs, with atomic multi-table commits.

Every write goes to a new directory (a part), and a journal record then lists the parts that make up each table.
Readers see the previous version until that record exists, so a job can safely fail at any point. An update writes
only its changed rows, and nothing is overwritten.

A table may be hash-partitioned on some of its key columns. Lookups then prune partitions by key, and only
partitions that have accumulated many updates are compacted.
"""

import copy
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill import workspace
from reelmill.sources.journal import Journal
from reelmill.workspace import materialize, remove_dirs, create_local_df

# A partition with more parts than this is compacted into one to keep reads cheap.
MAX_PARTS = 16

# Skip partition pruning when the keys cover about this fraction of the partitions: it isn't worth rescanning the keys.
_NEAR_TOTAL_FRACTION = 0.9

# Captures the partition directories, such as ``_user_id=7/``, that precede the file name in a path.
_PARTITION = re.compile(r"/((?:_\w+=\w+/)+)[^/]+$")

Combine = Callable[[DataFrame], DataFrame]
Expand = Callable[[DataFrame], DataFrame]


class StagedBatch(NamedTuple):
    """Materialized ``rows``, whether they are ``few`` enough to broadcast, and the ``partitions`` to scan for them."""

    rows: DataFrame
    few: bool
    partitions: list[str]


class TableStore:
    """The tables under ``root`` as of the last successful commit. ``notes`` holds metadata about their contents."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._journal = Journal(spark, f"{self.root}/commits")
        self._committing, self._written = False, set()
        self._load()

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def bind(self, **metadata: object) -> None:
        """Record ``metadata``, such as the tables' source, with the next commit. Raise if an existing value differs."""
        for name, value in metadata.items():
            if self.notes.setdefault(name, value) != value:
                raise ValueError(
                    f"the tables in {self.root} have {name} {self.notes[name]!r}, not {value!r}"
                )

    def read(self, table: str) -> DataFrame:
        """Return the table's current rows. Small updates are merged on read without shuffling the base data."""
        return self._current(table, self._depths(table))

    def lookup(
        self,
        table: str,
        keys_df: DataFrame,
        partitions: Collection[str] | None = None,
        expand: Expand | None = None,
    ) -> DataFrame:
        """Return the current rows that match ``keys_df``, whose columns are all or part of the table's key.

        Unless ``partitions`` is given, ``keys_df`` is scanned one extra time to prune partitions.
        ``expand`` may emit each stored row under several keys, so that a single scan matches any of them.
        """
        partitions = (
            self.partitions_of(table, keys_df) if partitions is None else partitions
        )
        key = self._tables[table]["key"]
        parts = self._scans(table, sorted(partitions))
        stored = _union_parts(parts)
        matched = (expand(stored) if expand else stored).join(
            keys_df, keys_df.columns, "left_semi"
        )
        return (
            _get_latest_records(matched, key) if key and len(parts) > 1 else matched
        ).select(*parts[0].columns)

    def partitions_of(self, table: str, keys_df: DataFrame) -> list[str]:
        """Return the partitions that may contain a match for ``keys_df``."""
        bucket_cols = {
            name: bucket
            for name, bucket in self._levels(table).items()
            if name[1:] in keys_df.columns
        }
        targets = (
            set(map(tuple, keys_df.select(*bucket_cols.values()).distinct().collect()))
            if bucket_cols
            else {()}
        )
        buckets = {
            partition: dict(re.findall(r"(\w+)=(\d+)", partition))
            for partition in self._depths(table)
        }
        return [
            path
            for path, ids in buckets.items()
            if tuple(int(ids[name]) for name in bucket_cols) in targets
        ]

    def stage(self, table: str, rows: DataFrame, label: str) -> StagedBatch:
        """Materialize ``rows`` for a lookup in ``table``. They must include the table's partition columns.

        The write collects the row count and the approximate number of partitions touched. It doesn't collect the
        partitions themselves, since every task would send its own list.
        """
        stats = Observation()
        num_partitions = math.prod(self._tables[table]["buckets"].values())
        tagged = rows.withColumn(
            "_partition", F.xxhash64(*self._levels(table).values())
        )
        tagged = tagged.observe(
            stats,
            F.count("*").alias("size"),
            F.approx_count_distinct("_partition").alias("reach"),
        )
        rows = materialize(tagged.drop("_partition"), label)
        skip_pruning = stats.get["reach"] >= _NEAR_TOTAL_FRACTION * num_partitions
        partitions = (
            list(self._depths(table))
            if skip_pruning
            else self.partitions_of(table, rows)
        )
        return StagedBatch(
            rows, stats.get["size"] <= workspace.BROADCAST_ROWS, partitions
        )

    def with_stored(self, table: str, staged: StagedBatch, value: Column) -> DataFrame:
        """Left join the staged rows to ``table`` on its key, adding ``value`` from the current row or null."""
        key = self._tables[table]["key"]
        part_counts = self._depths(table)
        rows, is_small, partitions = staged
        if not is_small and all(
            part_counts[partition] == 1 for partition in partitions
        ):
            # The stored rows are shuffled anyway and none is superseded, so a lookup would only add a redundant join.
            return rows.hint("shuffle_hash").join(
                self._current(table, partitions).select(*key, value), key, "left"
            )
        matched = self.lookup(
            table,
            rows.select(*key).hint("broadcast" if is_small else "shuffle_hash"),
            partitions,
        )
        return rows.join(matched.select(*key, value).hint("shuffle_hash"), key, "left")

    def snapshot(self) -> "TableStore":
        """Return a snapshot of the tables that is isolated from later writes."""
        snapshot = copy.copy(self)
        snapshot._tables, snapshot._committing = copy.deepcopy(self._tables), False
        return snapshot

    @contextmanager
    def commit(self, **notes) -> Iterator[None]:
        """Atomically commit the block's writes along with ``notes``, or roll back if the block raises."""
        self._committing = True
        try:
            yield
            self.notes = {**self.notes, **notes}
            self._journal.append({"tables": self._tables, "notes": self.notes})
        except BaseException:
            self._load()
            raise
        finally:
            self._committing = False

    def replace(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``rows``. Like the other writes, return a scan of the written data.

        With ``partition_by``, the partition count is fixed at roughly the session's number of shuffle partitions.
        """
        self._require_commit()
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = {
            column: math.ceil(num_partitions ** (1 / len(partition_by)))
            for column in partition_by
        }
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "key": list(key),
            "buckets": buckets,
            "parts": {},
        }
        return self._write(table, rows)

    def replace_divided(
        self, rows: DataFrame, destination: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Split ``rows`` across ``tables`` (table name to columns), replacing them in one pass and in its own commit.

        ``destination`` gives each row's target table. Rows with a null destination are dropped.
        """
        part = self._new_part("-".join(tables))
        routed = rows.withColumn("_table", destination).dropna(subset="_table")
        tables_by_col = {
            column: [table for table in tables if column in tables[table]]
            for column in rows.columns
        }
        exprs = (
            F.when(F.col("_table").isin(names), F.col(c)).alias(c)
            for c, names in tables_by_col.items()
            if names
        )
        with self.commit():
            routed.select("_table", *exprs).write.partitionBy("_table").parquet(
                f"{self.root}/{part}"
            )
            for table, columns in tables.items():
                self._tables[table] = {
                    "schema": rows.select(*columns).schema.jsonValue(),
                    "key": [],
                    "buckets": {},
                }
                has_rows = (partition := f"_table={table}/") in _list_partitions(
                    self._scan(table, [part])
                )
                self._tables[table]["parts"] = {part: [partition]} if has_rows else {}

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Insert ``rows``, replacing stored rows with the same key. Keys must be unique and not null."""
        return self._add(table, rows, key, partition_by)

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        combine: Combine | None = None,
    ) -> DataFrame:
        """Append ``rows`` to a table without a key. ``combine`` optionally aggregates rows during compaction."""
        return self._add(table, rows, (), partition_by, combine)

    def remove_replaced(self) -> None:
        """Delete parts this instance wrote that the last commit doesn't reference. This invalidates earlier reads."""
        if self._committing:
            raise RuntimeError(
                "finish the commit first, since it may still fall back on what it replaces"
            )
        unreferenced = self._written - {
            part for table in self._tables.values() for part in table["parts"]
        }
        remove_dirs(self.spark, [f"{self.root}/{part}" for part in unreferenced])
        self._written -= unreferenced

    def _require_commit(self) -> None:
        if not self._committing:
            raise RuntimeError("write to a store inside 'with store.commit():'")

    def _add(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str],
        combine: Combine | None = None,
    ) -> DataFrame:
        self._require_commit()
        if table not in self:
            return self.replace(table, rows, key, partition_by)
        written_df = self._write(table, rows)
        if to_compact := {
            partition
            for partition, num_parts in self._depths(table).items()
            if num_parts > MAX_PARTS
        }:
            merged = self._current(table, to_compact)
            parts = self._tables[table]["parts"]
            self._tables[table]["parts"] = {
                p: rest for p in parts if (rest := sorted({*parts[p]} - to_compact))
            }
            self._write(table, combine(merged) if combine else merged)
        return written_df

    def _new_part(self, table_dir: str) -> str:
        self._written.add(
            part := f"{table_dir}/{self._journal.length + 1:06d}-{uuid.uuid4().hex[:8]}"
        )
        return part

    def _write(self, table: str, rows: DataFrame) -> DataFrame:
        part = self._new_part(table)
        bucket_cols = self._levels(table)
        if bucket_cols:
            # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
            rows = rows.withColumns(bucket_cols).hint("rebalance", *bucket_cols)
        rows.write.partitionBy(*bucket_cols).parquet(f"{self.root}/{part}")
        written_df = self._scan(table, [part])
        if partitions := _list_partitions(written_df) if bucket_cols else {""}:
            self._tables[table]["parts"][part] = sorted(partitions)
        return written_df

    def _levels(self, table: str) -> dict[str, Column]:
        buckets = self._tables[table]["buckets"]
        return {
            f"_{column}": F.pmod(
                F.xxhash64(F.col(column).cast("string")), buckets[column]
            )
            for column in buckets
        }

    def _depths(self, table: str) -> Counter[str]:
        """Count the parts that hold data for each partition."""
        return Counter(
            partition
            for partitions in self._tables[table]["parts"].values()
            for partition in partitions
        )

    def _scan(self, table: str, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.root}/{path}" for path in paths))

    def _scans(self, table: str, partitions: Collection[str]) -> list[DataFrame]:
        """Return one or more scans: the first covers each partition's oldest part, the next its second oldest, etc."""
        partition_paths = {partition: [] for partition in partitions}
        for part, stored_partitions in self._tables[table]["parts"].items():
            for partition in filter(partition_paths.__contains__, stored_partitions):
                partition_paths[partition].append(f"{part}/{partition}")
        layers = list(zip_longest(*partition_paths.values())) or [()]
        return [self._scan(table, list(filter(None, layer))) for layer in layers]

    def _current(self, table: str, partitions: Collection[str]) -> DataFrame:
        key, (base, *updates) = self._tables[table]["key"], self._scans(
            table, partitions
        )
        if not key or not updates:
            return reduce(DataFrame.union, updates, base)
        latest_updates = (
            updates[0]
            if len(updates) == 1
            else _get_latest_records(_union_parts(updates), key)
        )
        return (
            base.join(_union_parts(updates), key, "left_anti")
            .unionByName(latest_updates)
            .select(*base.columns)
        )

    def _load(self) -> None:
        record = self._journal.latest() or {"tables": {}, "notes": {}}
        self._tables, self.notes = record["tables"], record["notes"]


def _list_partitions(df: DataFrame) -> set[str]:
    return {_PARTITION.search(file)[1] for file in df.inputFiles()}


def _union_parts(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (part.selectExpr("*", f"{index} AS _part") for index, part in enumerate(parts)),
    )


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    value_cols = [column for column in df.columns if column not in (*key, "_part")]
    if not value_cols:
        return df.select(*key).distinct()
    return df.groupBy(*key).agg(
        *(F.max_by(column, "_part").alias(column) for column in value_cols)
    )
