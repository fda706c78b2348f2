"""Merge deliveries into stored tables incrementally, so daily changes don't require a full reload.

Only changed rows are written, and only the key ranges affected by a delivery are read.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.jobs.views import ViewInputs
from marginmill.operators.cleansing import latest_versions, stage_latest_records
from marginmill.operators.facts import FACT_COLUMNS, build_sales_fact
from marginmill.operators.joins import union_all
from marginmill.operators.ordering import with_surrogate_key
from marginmill.schemas import (
    CUSTOMERS,
    DIMENSIONS,
    FOREIGN_KEYS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    RECEIVED_AT,
    REGIONS,
    TIMES_RECEIVED,
    WAREHOUSE_SOURCES,
    Dimension,
    Source,
)
from marginmill.scratch import materialize, scratch_scope
from marginmill.session import run_concurrently, disk_saving_mode, apply_tuning
from marginmill.sources.batch_table import BatchTable, last_write_wins
from marginmill.sources.extracts import Extracts
from marginmill.sources.warehouse import FACT, FACT_SCHEMA


def staging_table(spark: SparkSession, root: str, source: Source) -> BatchTable:
    """Return a source's staging table, where upserted batches resolve to the latest version of each key."""
    folder = f"{root}/{source.staging_table}"
    return BatchTable(
        spark,
        folder,
        source.staged_schema,
        [source.key],
        partial(latest_versions, source=source),
    )


class ChildIndex:
    """A reverse foreign key index of all orders and lines that have ever referenced a record, to avoid full scans."""

    def __init__(
        self, spark: SparkSession, root: str, links: Sequence[tuple[Source, Source]]
    ):
        self.links = links
        schema = "parent string, child_id string"
        self.table = BatchTable(
            spark,
            f"{root}/children",
            schema,
            ["parent", "child_id"],
            lambda df: df.distinct(),
        )

    @staticmethod
    def _entry(parent: Source) -> Column:
        return F.concat(F.lit(f"{parent.name} "), parent.key).alias("parent")

    def add(self, batch_id: int, staged: Mapping[Source, DataFrame]) -> None:
        entries = [
            staged[child].select(self._entry(parent), child.key)
            for child, parent in self.links
        ]
        self.table.write(
            batch_id, union_all(df.toDF(*self.table.key) for df in entries)
        )

    def children(
        self, as_of_batch: int, child: Source, parents: Mapping[Source, DataFrame]
    ) -> DataFrame:
        """Return the ids of ``child`` records that have ever referenced any of ``parents``; may contain duplicates."""
        parent_keys = union_all(
            df.select(self._entry(parent)) for parent, df in parents.items()
        )
        return self.table.changes(as_of_batch, parent_keys).select(
            F.col("child_id").alias(child.key)
        )


def _diff_by_key(
    before: DataFrame, after: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    """Return each key's ``before`` and ``after`` values as structs, with the resulting ``merge_action``."""
    old, new = F.col("before"), F.col("after")
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
        .otherwise("unchanged")
    )
    return (
        before.select(key, F.struct(*columns).alias("before"))
        .join(after.select(key, F.struct(*columns).alias("after")), key, "full")
        .withColumn("merge_action", action)
    )


class StoredDimension:
    """An SCD Type 1 dimension with stable surrogate keys. Updates overwrite values; members are never deleted."""

    def __init__(self, spark: SparkSession, root: str, dimension: Dimension):
        self.source = dimension.source
        self.key = dimension.key
        self.table = BatchTable(
            spark,
            f"{root}/{dimension.table}",
            f"{self.key} bigint, {self.source.clean_schema}, {RECEIVED_AT} timestamp_ntz",
            [self.source.key],
            partial(latest_versions, source=self.source, carry=[self.key]),
            counter=self.key,
        )

    def keys(self, as_of_batch: int, df: DataFrame) -> DataFrame:
        """Look up the natural and surrogate keys of the members referenced by ``df``, as of a batch."""
        members = self.table.changes(as_of_batch, df.select(self.source.key).distinct())
        return members.select(self.source.key, self.key).distinct()

    def upsert(self, raw: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert raw rows as the next batch and return the new members, whose keys continue from the current maximum.

        Idempotent: only new members and newer versions are written, so replaying the same rows writes nothing.
        """
        batch_id = self.table.last_batch() + 1 if batch_id is None else batch_id
        natural_key = self.source.key
        max_key = self.table.peak(batch_id - 1)
        version = F.struct(RECEIVED_AT, *self.source.columns[1:])
        with scratch_scope(raw.sparkSession):
            incoming = materialize(
                stage_latest_records(raw, self.source).drop(TIMES_RECEIVED)
            )
            existing = self.table.read(batch_id - 1, incoming.select(natural_key))
            joined = incoming.join(
                existing.select(natural_key, self.key, version.alias("stored")),
                natural_key,
                "left",
            )
            changed = materialize(
                joined.filter(F.isnull("stored") | (version > F.col("stored"))).drop(
                    "stored"
                )
            )
            inserts = with_surrogate_key(
                changed.filter(F.isnull(self.key)).drop(self.key), natural_key, self.key
            )
            inserts = inserts.withColumn(self.key, F.col(self.key) + max_key)
            written = self.table.write(
                batch_id, changed.filter(F.isnotnull(self.key)).unionByName(inserts)
            )
        return written.filter(F.col(self.key) > max_key)

    def changes_in(self, batch_id: int) -> DataFrame:
        """Return every member as of a batch, with its previous surrogate key and merge action."""
        attributes = self.source.columns[1:]
        before = self.table.read(batch_id - 1)
        after = self.table.read(batch_id)
        return _diff_by_key(
            before, after, self.source.key, [self.key, *attributes]
        ).select(
            self.source.key,
            f"after.{self.key}",
            F.col(f"before.{self.key}").alias("previous_key"),
            *[f"after.{name}" for name in attributes],
            "merge_action",
        )


class IncrementalFact:
    """An incrementally maintained fact table that matches a full reload of all deliveries after every merge.

    Staged orders and lines are also persisted, because a late-arriving order header or dimension row can add
    much older lines to the fact table. The fact batch is written last and acts as the commit: an interrupted
    merge is retried with the same batch id, overwriting any partial output.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_tuning(spark)
        self.dimensions = {
            dimension.source: StoredDimension(spark, root, dimension)
            for dimension in DIMENSIONS
        }
        self.staging = {
            source: staging_table(spark, root, source)
            for source in (ORDERS, ORDER_LINES)
        }
        schema = f"{FACT_SCHEMA}, batch bigint, is_deleted boolean"
        self.fact = BatchTable(
            spark,
            f"{root}/{FACT}",
            schema,
            ["order_line_id"],
            last_write_wins("order_line_id"),
        )
        self.index = ChildIndex(spark, root, FOREIGN_KEYS)

    def read(self) -> DataFrame:
        return self.fact.read().select(*FACT_COLUMNS)

    def view_inputs(self) -> ViewInputs:
        """Return the fact and dimension tables as of the last committed merge, for ``views.build_views``."""
        batch_id = self.fact.last_batch()
        dimensions = [
            dim.table.read(batch_id).select(dim.key, *dim.source.columns)
            for dim in self.dimensions.values()
        ]
        return ViewInputs(
            *run_concurrently(
                self.spark, materialize, [self.fact.read(batch_id), *dimensions]
            )
        )

    def merge(self, extracts: Extracts) -> int:
        """Apply the inserts, updates and deletes resulting from a delivery, and return its batch id."""
        batch_id = self.fact.last_batch() + 1

        def upsert_source(source: Source) -> DataFrame:
            if source in self.dimensions:
                return self.dimensions[source].upsert(extracts[source], batch_id)
            return self.staging[source].write(
                batch_id, stage_latest_records(extracts[source], source, in_order=True)
            )

        with scratch_scope(self.spark), disk_saving_mode(self.spark):
            deltas = dict(
                zip(
                    WAREHOUSE_SOURCES,
                    run_concurrently(self.spark, upsert_source, WAREHOUSE_SOURCES),
                )
            )
            self.index.add(batch_id, deltas)
            changes = (
                self._changes(batch_id, self._affected_lines(batch_id, deltas))
                if batch_id
                else self._first_load()
            )
            self.fact.write(batch_id, changes.withColumn("batch", F.lit(batch_id)))
        return batch_id

    def _first_load(self) -> DataFrame:
        tables = [
            self.staging[ORDER_LINES],
            self.staging[ORDERS],
            *[dim.table for dim in self.dimensions.values()],
        ]
        return build_sales_fact(*[table.read(0) for table in tables]).withColumn(
            "is_deleted", F.lit(False)
        )

    def _affected_lines(
        self, batch_id: int, deltas: dict[Source, DataFrame]
    ) -> DataFrame:
        """Return the ids of lines that are in the batch, belong to an order in it, or have a new dimension member.

        Superseded versions may add ids of unchanged lines; reprocessing these is cheaper than filtering them out.
        """

        def find_affected_ids(
            child: Source, parents: dict[Source, DataFrame]
        ) -> DataFrame:
            child_ids = self.index.children(batch_id - 1, child, parents)
            return materialize(
                deltas[child].select(child.key).union(child_ids).distinct()
            )

        order_ids = find_affected_ids(
            ORDERS, {CUSTOMERS: deltas[CUSTOMERS], REGIONS: deltas[REGIONS]}
        )
        return find_affected_ids(
            ORDER_LINES, {ORDERS: order_ids, PRODUCTS: deltas[PRODUCTS]}
        )

    def _changes(self, batch_id: int, line_ids: DataFrame) -> DataFrame:
        lines = materialize(self.staging[ORDER_LINES].read(batch_id, line_ids))
        orders = materialize(
            self.staging[ORDERS].read(batch_id, lines.select("order_id").distinct())
        )

        def lookup_keys(dimension: StoredDimension) -> DataFrame:
            return dimension.keys(
                batch_id, lines if dimension.source == PRODUCTS else orders
            )

        before = self.fact.read(batch_id - 1, line_ids)
        after = build_sales_fact(
            lines,
            orders,
            *run_concurrently(self.spark, lookup_keys, self.dimensions.values()),
        )
        return (
            _diff_by_key(before, after, "order_line_id", list(FACT_COLUMNS[1:]))
            .filter(F.col("merge_action") != "unchanged")
            .select("order_line_id", "after.*", F.isnull("after").alias("is_deleted"))
        )

    def changes_in(self, batch_id: int) -> DataFrame:
        """Return every line in the fact table before or after a batch, with its merge action."""
        columns = (
            "order_date",
            "customer_id",
            "region_id",
            "net_revenue",
            "gross_profit",
        )
        before = self.fact.read(batch_id - 1).select(
            "order_line_id", F.struct(*columns).alias("before")
        )
        written = self.fact.written_in(batch_id).select(
            "order_line_id", "is_deleted", F.struct(*columns).alias("written")
        )
        action = (
            F.when(F.isnull("written"), "unchanged")
            .when(F.isnull("before"), "insert")
            .when(F.col("is_deleted"), "delete")
            .otherwise("update")
        )
        return before.join(written, "order_line_id", "full").select(
            "order_line_id",
            action.alias("merge_action"),
            *[F.coalesce("written", "before")[name].alias(name) for name in columns],
            F.col("before.net_revenue").alias("previous_net_revenue"),
        )
