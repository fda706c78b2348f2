"""Write the profitability summary of a data delivery, along with its five report sections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginmill.operators import reports
from marginmill.operators.facts import build_wide_sales
from marginmill.schemas import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, REGIONS
from marginmill.scratch import materialize, overwrite_table
from marginmill.session import run_concurrently
from marginmill.star import Star

_REPORT_COLUMNS = (
    "order_id",
    "product_id",
    "category",
    "segment",
    "region_name",
    "order_date",
    "sales_month",
    "quantity",
    "net_revenue",
    "gross_profit",
)


def write_summary(
    spark: SparkSession, star: Star, output_dir: str
) -> dict[str, DataFrame]:
    """Write the summary and each section to subdirectories of ``output_dir``, running staging and joins only once."""
    sources = (ORDER_LINES, ORDERS, CUSTOMERS, PRODUCTS, REGIONS)
    staged_dfs = run_concurrently(
        spark,
        lambda source: materialize(star.staged(source).select(source.columns)),
        sources,
    )
    products_df = staged_dfs[sources.index(PRODUCTS)]
    sales_df = materialize(build_wide_sales(*staged_dfs).select(*_REPORT_COLUMNS))
    builders = {
        "summary": partial(reports.profitability_summary, sales_df, *staged_dfs),
        "category_profitability": partial(reports.category_profitability, sales_df),
        "top_regions": partial(reports.top_regions, sales_df),
        "worst_products": partial(reports.worst_products, sales_df, products_df),
        "high_volume_products": partial(
            reports.high_volume_products, sales_df, products_df
        ),
        "segment_performance": partial(reports.segment_performance, sales_df),
    }
    report_dfs = run_concurrently(
        spark,
        lambda name: overwrite_table(builders[name](), f"{output_dir}/{name}"),
        builders,
    )
    return dict(zip(builders, report_dfs))
