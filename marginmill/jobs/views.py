"""Publish the six metric views and seven marts so that analysts can query them by name."""

from collections.abc import Callable, Collection, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.functions.money import zero_if_null, total
from marginmill.operators import customers, metrics, pricing, products, regions
from marginmill.operators.joins import lookup_join
from marginmill.schemas import DIMENSIONS, ORDER_LINES
from marginmill.scratch import materialize, scratch_scope
from marginmill.session import run_concurrently, create_literal_df, disk_saving_mode
from marginmill.sources.warehouse import Warehouse
from marginmill.star import Star


class ViewInputs(NamedTuple):
    """The materialized input tables shared by all views."""

    fact: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_region: DataFrame
    by_product: products.ProductMonths | None = None

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "ViewInputs":
        return cls(warehouse.sales(), *map(warehouse.dimension, DIMENSIONS))

    @classmethod
    def from_star(cls, star: Star) -> "ViewInputs":
        """Materialize only the data the views need, so that staging and joins run once for all of them."""
        spark = star.staging[ORDER_LINES].sparkSession
        dimensions = run_concurrently(
            spark, lambda dimension: materialize(star.dimension(dimension)), DIMENSIONS
        )
        return cls(star.narrow_sales(), *dimensions)

    def prepared_for(self, names: Collection[str]) -> "ViewInputs":
        """Return the inputs with the shared product aggregates added, if any of the named views need them."""
        if _PRODUCT_MARTS.isdisjoint(names):
            return self
        return self._replace(by_product=products.ProductMonths.of(self.fact))

    def fact_with_category(self) -> DataFrame:
        return lookup_join(
            self.fact, self.dim_product.select("product_id", "category"), "product_id"
        )


_MONTHLY_VIEW = "vw_metric_sales_monthly"
_PRODUCT_MARTS = {
    "mart_product_profitability",
    "mart_loss_making_products",
    "mart_loss_making_products_monthly",
}

_TABLE_VIEW_BUILDERS: dict[str, Callable[[ViewInputs], DataFrame]] = {
    _MONTHLY_VIEW: lambda inputs: materialize(
        metrics.sales_monthly(inputs.fact, is_stored=True)
    ),
    "mart_product_profitability": lambda inputs: products.product_profitability(
        inputs.by_product, inputs.dim_product
    ),
    "mart_region_profitability": lambda inputs: regions.region_profitability(
        inputs.fact, inputs.dim_region
    ),
    "mart_customer_profitability": lambda inputs: customers.customer_profitability(
        inputs.fact, inputs.dim_customer
    ),
    "mart_discount_impact": lambda inputs: pricing.discount_impact(
        inputs.fact_with_category()
    ),
    "mart_loss_making_products": lambda inputs: products.loss_making_products(
        inputs.by_product, inputs.dim_product
    ),
    "mart_loss_making_products_monthly": lambda inputs: products.loss_making_product_months(
        inputs.by_product, inputs.dim_product
    ),
}

_MONTHLY_VIEW_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "vw_metric_revenue": lambda monthly_df: monthly_df,
    "vw_metric_profit_margin": metrics.profit_margin,
    "vw_metric_aov": metrics.average_order_value,
    "vw_metric_mom_growth": metrics.mom_growth,
    "vw_metric_yoy_growth": metrics.yoy_growth,
    "mart_monthly_trends": metrics.monthly_trends,
}

VIEWS = (*_TABLE_VIEW_BUILDERS, *_MONTHLY_VIEW_BUILDERS)
MARTS = tuple(name for name in VIEWS if name.startswith("mart_"))


def build_views(
    inputs: ViewInputs, names: Collection[str] = VIEWS
) -> dict[str, DataFrame]:
    """Build the named views. Monthly aggregates and aggregates used for ranking are computed eagerly, once."""
    inputs = inputs.prepared_for(names)
    base_names = sorted(
        {_MONTHLY_VIEW if name in _MONTHLY_VIEW_BUILDERS else name for name in names}
    )
    base_views = dict(
        zip(
            base_names,
            run_concurrently(
                inputs.fact.sparkSession,
                lambda name: _TABLE_VIEW_BUILDERS[name](inputs),
                base_names,
            ),
        )
    )
    return {
        name: (
            base_views[name]
            if name in base_views
            else _MONTHLY_VIEW_BUILDERS[name](base_views[_MONTHLY_VIEW])
        )
        for name in names
    }


def get_or_build_views(
    warehouse: Warehouse, names: Collection[str]
) -> dict[str, DataFrame]:
    """Read the named views of a load if they have been deployed; otherwise build them for this session."""
    if warehouse.views:
        return {name: warehouse.table(name) for name in names}
    return build_views(ViewInputs.from_warehouse(warehouse), names)


def materialize_views(warehouse: Warehouse) -> None:
    """Write all 13 views to the load's storage slot. Loads are immutable, so the views can't become stale."""

    def write_view(inputs: ViewInputs, name: str) -> None:
        view_df = (
            _TABLE_VIEW_BUILDERS[name](inputs)
            if name in _TABLE_VIEW_BUILDERS
            else _MONTHLY_VIEW_BUILDERS[name](warehouse.table(_MONTHLY_VIEW))
        )
        warehouse.write(name, view_df)

    with scratch_scope(warehouse.spark), disk_saving_mode(warehouse.spark):
        prepared_inputs = ViewInputs.from_warehouse(warehouse).prepared_for(VIEWS)
        for names in (_TABLE_VIEW_BUILDERS, _MONTHLY_VIEW_BUILDERS):
            run_concurrently(
                warehouse.spark, partial(write_view, prepared_inputs), names
            )


def deploy_views(
    warehouse: Warehouse, database: str | None = None
) -> dict[str, DataFrame]:
    """Persist the 13 views in the warehouse, and register them and the ten tables in this session.

    Once deployed, they are registered in every session that opens the warehouse, and every load refreshes the views
    before it is published. Deployment is idempotent. If ``database`` is given, a snapshot of each view is also
    saved as a table in that catalog database, for tools that can only read from the catalog.
    """
    warehouse = Warehouse.current(warehouse.spark, warehouse.root)
    if set(warehouse.views) != set(VIEWS):
        materialize_views(warehouse)
        warehouse.publish()
    warehouse.register()
    views = get_or_build_views(warehouse, VIEWS)

    def save_to_catalog(name: str) -> None:
        views[name].write.mode("overwrite").saveAsTable(f"{database}.{name}")

    if database:
        warehouse.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        run_concurrently(warehouse.spark, save_to_catalog, views)
    return views


def build_view_report(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Query each view by name and report its row count, column count and total net revenue."""

    def summarize_view(name: str) -> tuple:
        view_df = spark.sql("SELECT * FROM IDENTIFIER(:name)", {"name": name})
        revenue_col = (
            "net_revenue" if "net_revenue" in view_df.columns else "total_spend"
        )
        row_count, net_revenue = view_df.agg(
            F.count("*"), zero_if_null(total(revenue_col))
        ).first()
        return name, row_count, len(view_df.columns), net_revenue

    schema = "view_name string, row_count bigint, column_count int, net_revenue decimal(24,2)"
    return create_literal_df(
        spark, run_concurrently(spark, summarize_view, names), schema
    )
