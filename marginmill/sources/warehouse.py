"""Parquet warehouse with five staging tables, four dimensions and the sales fact table.

A warehouse directory has blue and green slots and a journal that records the active one. A load writes
to the inactive slot and then switches, so readers always see tables and views from a single load.
"""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marginmill.errors import MissingInputError
from marginmill.files import Journal
from marginmill.functions.dates import month_key
from marginmill.functions.pricing import FACT_AMOUNT_TYPE, MEASURES
from marginmill.operators.joins import lookup_join
from marginmill.schemas import DIMENSIONS, ORDERS, WAREHOUSE_SOURCES, Dimension, Source
from marginmill.session import apply_tuning

FACT = "fact_sales"
DATE_DIM = "dim_date"

FACT_SCHEMA = f"""
    order_line_id string, order_id string, date_key int,
    customer_key bigint, product_key bigint, region_key bigint,
    quantity int, unit_price decimal(12,2), unit_cost decimal(12,2), discount_percent decimal(5,2),
    {", ".join(f"{name} {FACT_AMOUNT_TYPE}" for name in MEASURES)},
    order_date date, customer_id string, product_id string, region_id string
"""
_DATE_SCHEMA = """
    date_key int, full_date date, year int, quarter int, month int, month_name string,
    day_of_month int, day_of_week int, day_name string, is_weekend int
"""

TABLES = {
    **{source.staging_table: source.staged_schema for source in WAREHOUSE_SOURCES},
    **{dim.table: f"{dim.key} bigint, {dim.source.clean_schema}" for dim in DIMENSIONS},
    DATE_DIM: _DATE_SCHEMA,
    FACT: f"{FACT_SCHEMA}, year_month_key int",
}


def write_fact(fact_df: DataFrame, path: str) -> None:
    """Write the fact table partitioned by month and sorted by order. Expects input arranged by ``facts.by_month``."""
    keyed_df = fact_df.withColumn("year_month_key", month_key("order_date"))
    sorted_df = keyed_df.sortWithinPartitions(
        "year_month_key", "order_id", "order_line_id"
    )
    writer = sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "STATIC"
    )
    writer.partitionBy("year_month_key").parquet(path)


def _get_load_journal(spark: SparkSession, root: str) -> Journal:
    return Journal(spark, f"{root}/loads")


class Warehouse:
    """The tables of a single load and the schemas of its materialized ``views``.

    Each table's files are listed once and the listing is reused across queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        slot: str,
        views: Mapping[str, StructType] | None = None,
    ):
        self.spark = apply_tuning(spark)
        self.root = root
        self.slot = slot
        self.views = dict(views or {})
        self._tables: dict[str, DataFrame] = {}
        self._listing = Lock()

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return _get_load_journal(spark, root).latest() is not None

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Return the latest published load."""
        latest_load = _get_load_journal(spark, root).latest()
        if latest_load is None:
            raise MissingInputError(f"no warehouse has been loaded at {root}")
        views = {
            name: StructType.fromJson(schema)
            for name, schema in latest_load.get("views", {}).items()
        }
        return cls(spark, root, latest_load["slot"], views)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Return the latest published load, registering it for SQL queries if it has deployed views."""
        warehouse = cls.current(spark, root)
        if warehouse.views:
            warehouse.register()
        return warehouse

    @classmethod
    def draft(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Return a warehouse that points at the inactive slot."""
        latest_load = _get_load_journal(spark, root).latest()
        return cls(
            spark,
            root,
            "green" if latest_load and latest_load["slot"] == "blue" else "blue",
        )

    def publish(self) -> None:
        views = {name: schema.jsonValue() for name, schema in self.views.items()}
        _get_load_journal(self.spark, self.root).append(slot=self.slot, views=views)

    def register(self) -> None:
        """Register this load's tables and materialized views as temp views."""
        for name in (*TABLES, *self.views):
            self.table(name).createOrReplaceTempView(name)

    def path(self, table: str) -> str:
        return f"{self.root}/{self.slot}/{table}"

    def quarantine_path(self, source: Source) -> str:
        return self.path(f"quarantine/{source.name}")

    def write(self, table: str, df: DataFrame) -> None:
        """Overwrite a table. A name that isn't in ``TABLES`` is written as a materialized view."""
        if table not in TABLES:
            self.views[table] = df.schema
        if table == FACT:
            write_fact(df, self.path(table))
        else:
            df.write.mode("overwrite").parquet(self.path(table))
        self._tables.pop(table, None)

    def table(self, name: str) -> DataFrame:
        with self._listing:
            if name not in self._tables:
                self._tables[name] = self.spark.read.schema(
                    (TABLES | self.views)[name]
                ).parquet(self.path(name))
            return self._tables[name]

    def staged(self, source: Source) -> DataFrame:
        return self.table(source.staging_table)

    @property
    def staging(self) -> dict[Source, DataFrame]:
        return {source: self.staged(source) for source in WAREHOUSE_SOURCES}

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.table(dimension.table)

    def sales(self, *attributes: str) -> DataFrame:
        """Enrich the fact table with attributes such as ``category``, joining only the tables needed."""
        sales_df = self.table(FACT)
        for source in (*[dimension.source for dimension in DIMENSIONS], ORDERS):
            if columns := [
                name
                for name in attributes
                if name in source.columns and name not in sales_df.columns
            ]:
                sales_df = lookup_join(
                    sales_df,
                    self.staged(source).select(source.key, *columns),
                    source.key,
                )
        return sales_df
