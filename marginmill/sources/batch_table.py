"""An incrementally updated Parquet table whose update cost scales with batch size rather than table size.

Each data file covers a key range, and a small manifest lists those ranges. Key lookups skip files whose
range contains none of the keys, and compaction rewrites only the matching files. Order systems assign
sequential IDs, so a daily batch mostly falls into the latest ranges.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginmill import files
from marginmill.operators.joins import filter_by_keys
from marginmill.session import create_literal_df

SNAPSHOT_EVERY = 20
ROWS_PER_FILE = 5_000_000

_MANIFEST = "_ranges.json"


class KeyRange(NamedTuple):
    """A manifest entry: table-relative ``file`` path, min and max key as strings, and max counter value (``peak``)."""

    file: str
    low: str
    high: str
    peak: int


def _count_bounds_up_to(key: Column, bounds: Sequence[str]) -> Column:
    """Count the sorted ``bounds`` less than or equal to ``key`` using binary search."""
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<string>")
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return F.when(F.get(bounds_array, acc + step - 1) <= key, acc + step).otherwise(
            acc
        )

    return F.aggregate(steps, F.lit(0), advance)


def _find_matching_ranges(
    ranges: Sequence[KeyRange], keys: DataFrame
) -> list[KeyRange]:
    """Return the ranges that may contain any of ``keys``. Only bucket indices are collected to the driver."""
    if len(ranges) < 2:
        return list(ranges)
    intervals = [(entry.low, entry.high + "\0") for entry in ranges]
    bounds = sorted({bound for interval in intervals for bound in interval})
    buckets = (
        keys.select(_count_bounds_up_to(keys[0].cast("string"), bounds))
        .distinct()
        .collect()
    )
    bucket_starts = sorted(bounds[bucket - 1] for [bucket] in buckets if bucket)
    return [
        entry
        for entry, (start, end) in zip(ranges, intervals)
        if bisect_left(bucket_starts, start) < bisect_left(bucket_starts, end)
    ]


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table with one directory per batch of changes, which ``combine`` merges into current rows.

    ``key`` is the primary key, and its first column is the lookup key. Rewriting a batch overwrites its
    directory, and a batch reads only earlier batches, so replaying one after an interruption is idempotent.
    ``combine`` must accept its own output mixed with later changes: every ``SNAPSHOT_EVERY`` batches, the changed
    ranges are compacted into a snapshot. The manifest also records the maximum value of the ``counter`` column.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    counter: str | None = None

    def _finished(self, part_type: str, max_batch_id: float) -> list[int]:
        manifest_paths = files.glob(
            self.spark, f"{self.folder}/{part_type}-*/{_MANIFEST}"
        )
        batch_ids = (
            int(path.split("/")[-2].removeprefix(f"{part_type}-"))
            for path in manifest_paths
        )
        return sorted(batch_id for batch_id in batch_ids if batch_id <= max_batch_id)

    def _parts(self, max_batch_id: float) -> list[str]:
        snapshot_id = max(self._finished("snapshot", max_batch_id), default=-1)
        batch_parts = [
            f"batch-{batch_id}"
            for batch_id in self._finished("batch", max_batch_id)
            if batch_id > snapshot_id
        ]
        return (
            batch_parts
            if snapshot_id < 0
            else [f"snapshot-{snapshot_id}", *batch_parts]
        )

    def _ranges(self, *parts: str) -> list[KeyRange]:
        manifests = (
            files.read_json(self.spark, f"{self.folder}/{part}/{_MANIFEST}")
            for part in parts
        )
        return [KeyRange(*entry) for manifest in manifests for entry in manifest]

    def _read(self, relative_paths: Sequence[str]) -> DataFrame:
        if not relative_paths:
            return create_literal_df(self.spark, [], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.folder}/{path}" for path in relative_paths]
        )

    def _write(
        self, part: str, df: DataFrame, unchanged_ranges: Sequence[KeyRange] = ()
    ) -> None:
        """Write rows sorted by key. The manifest is written last and acts as the commit marker."""
        sorted_df = df.to(StructType.fromDDL(self.schema)).orderBy(*self.key)
        sorted_df.write.mode("overwrite").option(
            "maxRecordsPerFile", ROWS_PER_FILE
        ).parquet(f"{self.folder}/{part}")
        lookup_key = F.col(self.key[0]).cast("string")
        file_stats = (
            self._read([part])
            .groupBy(F.concat(F.lit(f"{part}/"), "_metadata.file_name"))
            .agg(F.min(lookup_key), F.max(lookup_key), F.max(self.counter or F.lit(0)))
        )
        files.write_json(
            self.spark,
            f"{self.folder}/{part}/{_MANIFEST}",
            [*unchanged_ranges, *file_stats.collect()],
        )

    def _compact(self, max_batch_id: int) -> None:
        base_part, *batch_parts = self._parts(max_batch_id)
        ranges = self._ranges(base_part)
        affected_ranges = _find_matching_ranges(
            ranges, self._read(batch_parts).select(self.key[0])
        )
        affected_df = self._read(
            [*[entry.file for entry in affected_ranges], *batch_parts]
        )
        self._write(
            f"snapshot-{max_batch_id}",
            self.combined(affected_df),
            sorted(set(ranges) - set(affected_ranges)),
        )

    def last_batch(self) -> int:
        """Return the zero-based ID of the last committed batch, or -1 if there is none."""
        return max(self._finished("batch", math.inf), default=-1)

    def write(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Write and return a batch's changes, one row per key. All earlier batches must be final."""
        if (
            batch_id
            and batch_id % SNAPSHOT_EVERY == 0
            and batch_id - 1 not in self._finished("snapshot", batch_id)
        ):
            self._compact(batch_id - 1)
        self._write(f"batch-{batch_id}", changes)
        return self.written_in(batch_id)

    def written_in(self, batch_id: int) -> DataFrame:
        return self._read([f"batch-{batch_id}"])

    def combined(
        self, df: DataFrame, new_changes: DataFrame | None = None
    ) -> DataFrame:
        """Merge ``df`` and any ``new_changes`` into the current rows."""
        return self.combine(
            df if new_changes is None else df.unionByName(new_changes)
        ).select(df.columns)

    def _changes(self, parts: Sequence[str], keys: DataFrame | None) -> DataFrame:
        ranges = self._ranges(*parts)
        if keys is None:
            return self._read([entry.file for entry in ranges])
        df = self._read([entry.file for entry in _find_matching_ranges(ranges, keys)])
        lookup_keys = keys.toDF(self.key[0])
        if len(self.key) > 1:
            return filter_by_keys(df, lookup_keys)
        # A full primary key has one row per part and can't be skewed, so ``combine`` can reuse this join's partitioning.
        return df.join(lookup_keys, self.key[0], "left_semi")

    def changes(
        self, max_batch_id: float = math.inf, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the unmerged rows up to a batch, a superset of the current rows; see ``read`` for ``keys``."""
        return self._changes(self._parts(max_batch_id), keys)

    def read(
        self, max_batch_id: float = math.inf, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of a batch, optionally filtered by ``keys``, a single-column DataFrame of lookup keys."""
        parts = self._parts(max_batch_id)
        df = self._changes(parts, keys)
        return self.combined(df) if len(parts) > 1 else df

    def read_in_order(self) -> DataFrame:
        """Read the full table range-partitioned by key, so adjacent keys stay together and compress well."""
        parts = self._parts(math.inf)
        df = self._changes(parts, None)
        return self.combined(df.repartitionByRange(*self.key)) if len(parts) > 1 else df

    def changes_near(self, max_batch_id: float, keys: DataFrame) -> DataFrame:
        """Return unmerged rows from all files that may contain any of ``keys``; the caller's join filters the rows."""
        return self._read(
            [
                entry.file
                for entry in _find_matching_ranges(
                    self._ranges(*self._parts(max_batch_id)), keys
                )
            ]
        )

    def peak(self, max_batch_id: float = math.inf) -> int:
        """Return the maximum value of ``counter`` as of a batch, or 0 if there are no rows."""
        return max(
            (entry.peak for entry in self._ranges(*self._parts(max_batch_id))),
            default=0,
        )

    def live_files(self) -> list[str]:
        """List the data files the table still references. Other files may be expired, but nothing is deleted here."""
        return [
            f"{self.folder}/{entry.file}"
            for entry in self._ranges(*self._parts(math.inf))
        ]


def last_write_wins(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that keeps the latest row per key by ``batch``, dropping it if ``is_deleted`` is set."""

    def combine(changes: DataFrame) -> DataFrame:
        value_columns = [name for name in changes.columns if name not in key_columns]
        latest_df = changes.groupBy(*key_columns).agg(
            F.max_by(F.struct(*value_columns), "batch").alias("latest")
        )
        return latest_df.select(*key_columns, "latest.*").filter(~F.col("is_deleted"))

    return combine


def sum_deltas(key_columns: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that sums signed deltas per key and drops keys whose measures all sum to zero."""

    def combine(changes: DataFrame) -> DataFrame:
        measure_types = {
            name: data_type
            for name, data_type in changes.dtypes
            if name not in key_columns
        }
        sums = [
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in measure_types.items()
        ]
        return (
            changes.groupBy(*key_columns)
            .agg(*sums)
            .filter(" OR ".join(f"{name} != 0" for name in measure_types))
        )

    return combine


def compute_deltas(
    after: DataFrame, before: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Compute signed deltas per key by subtracting the ``before`` totals from the ``after`` totals."""
    negated_df = before.withColumns(
        {name: -F.col(name) for name in before.columns if name not in key_columns}
    )
    return sum_deltas(key_columns)(after.unionByName(negated_df))
