"""Star schema interface for the named queries, backed by raw extracts or a loaded warehouse."""

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.errors import MissingInputError
from marginmill.functions.pricing import MEASURES
from marginmill.operators import facts
from marginmill.operators.cleansing import stage_latest_records
from marginmill.operators.dimensions import build_master_dimension
from marginmill.schemas import (
    DIMENSIONS,
    ORDER_LINES,
    ORDERS,
    WAREHOUSE_SOURCES,
    Dimension,
    Source,
)
from marginmill.scratch import materialize
from marginmill.session import run_concurrently
from marginmill.sources.extracts import read_extract
from marginmill.sources.warehouse import FACT, Warehouse


class Star:
    """Builds staging tables, dimensions and sales from the rows that ``read_raw`` returns for each source.

    Plans are lazy, so each query reads only the sources and columns that it needs. To run many
    queries against the same data, load a warehouse once instead.
    """

    def __init__(self, read_raw: Callable[[Source], DataFrame]):
        self.raw = cache(read_raw)
        self._staged: dict[Source, DataFrame] = {}

    @staticmethod
    def read(spark: SparkSession, data_dir: str) -> "Star":
        """Read from the warehouse in ``data_dir`` if there is one, otherwise from its Parquet extracts."""
        if Warehouse.exists(spark, data_dir):
            return _WarehouseStar(Warehouse.current(spark, data_dir))
        return Star(partial(read_extract, spark, data_dir))

    def staged(self, source: Source) -> DataFrame:
        if source not in self._staged:
            self._staged[source] = stage_latest_records(self.raw(source), source)
        return self._staged[source]

    @property
    def staging(self) -> dict[Source, DataFrame]:
        return {source: self.staged(source) for source in WAREHOUSE_SOURCES}

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Build a dimension. Key assignment takes two passes, so staged rows are materialized and kept for reuse."""
        source = dimension.source
        self._staged[source] = materialize(self.staged(source))
        return build_master_dimension(self._staged[source], dimension)

    def sales_with(self, dimension: Dimension) -> tuple[DataFrame, DataFrame]:
        """Return ``sales`` and a dimension, staging the dimension's source once for both."""
        dimension_df = self.dimension(dimension)
        return self.sales, dimension_df

    def narrow_sales(self) -> DataFrame:
        """Materialize the IDs and measures of ``sales`` for queries that scan them more than once."""
        id_cols = ("order_id", "customer_id", "product_id", "region_id")
        return materialize(
            self.sales.select(
                *id_cols, "order_date", "quantity", "discount_percent", *MEASURES
            )
        )

    def _transactions(self) -> tuple[DataFrame, DataFrame]:
        return self.staged(ORDER_LINES), self.staged(ORDERS)

    def _master_data(self) -> list[DataFrame]:
        return [self.staged(dimension.source) for dimension in DIMENSIONS]

    @cached_property
    def sales(self) -> DataFrame:
        """Denormalized fact rows, with descriptive attributes in place of surrogate keys."""
        return facts.build_sales_lines(*self._transactions(), *self._master_data())

    @cached_property
    def wide(self) -> DataFrame:
        """Order lines with unrounded measures, for the summary reports."""
        return facts.build_wide_sales(*self._transactions(), *self._master_data())

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table, clustered by month to match its storage layout."""
        lines_df, orders_df = self._transactions()
        dimension_dfs = run_concurrently(
            lines_df.sparkSession, self.dimension, DIMENSIONS
        )
        return facts.build_sales_fact(
            lines_df, orders_df, *dimension_dfs, facts.by_month
        )


def _raise_raw_unavailable(source: Source) -> DataFrame:
    raise MissingInputError(
        f"this query needs the raw {source.name}, which a warehouse doesn't keep"
    )


class _WarehouseStar(Star):
    """Reads the persisted warehouse tables, so cleansing and staging aren't repeated."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(_raise_raw_unavailable)
        self._warehouse = warehouse

    def staged(self, source: Source) -> DataFrame:
        return (
            self._warehouse.staged(source)
            if source in WAREHOUSE_SOURCES
            else self.raw(source)
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._warehouse.dimension(dimension)

    def narrow_sales(self) -> DataFrame:
        return self.fact

    @cached_property
    def sales(self) -> DataFrame:
        """Denormalized fact rows. Grouping each lookup by its join key lets Spark eliminate unused outer joins."""
        sales_df = self.fact.drop(
            "date_key", *[dimension.key for dimension in DIMENSIONS]
        )
        for source in (*[dimension.source for dimension in DIMENSIONS], ORDERS):
            attributes = [
                F.first(name).alias(name)
                for name in source.columns
                if name not in sales_df.columns
            ]
            sales_df = sales_df.join(
                self.staged(source).groupBy(source.key).agg(*attributes),
                source.key,
                "left",
            )
        return sales_df

    @cached_property
    def fact(self) -> DataFrame:
        return self._warehouse.table(FACT).select(*facts.FACT_COLUMNS)
