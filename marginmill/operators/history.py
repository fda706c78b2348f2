"""Point-in-time history: SCD Type 2 customer versions, and each month's sales as of its close."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.dates import month_index, order_month, clamp_date
from marginmill.functions.money import zero_if_null, total, sum_columns
from marginmill.operators.facts import build_sales_lines
from marginmill.operators.joins import as_of_join, lookup_join
from marginmill.operators.metrics import order_totals
from marginmill.schemas import (
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    RECEIVED_AT,
    REGIONS,
    Source,
)

_AMOUNT_COLUMNS = ("net_revenue", "gross_profit")


def build_customer_scd2(customers: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions, effective from ``valid_from`` to ``valid_to``, from all valid customer rows.

    Timestamp ties are broken by the greatest attribute values. A row starts a new version if it differs from the
    previous row, even if it reverts to older values. Consecutive duplicates are first dropped within each day, so
    that the sort for a frequently re-sent customer is distributed across many tasks.
    """

    def drop_unchanged_rows(df: DataFrame, *partition_cols: Column) -> DataFrame:
        previous = F.lag("account").over(
            Window.partitionBy("customer_id", *partition_cols).orderBy("valid_from")
        )
        return df.withColumn("previous", previous).filter("NOT account <=> previous")

    deduplicated = customers.groupBy(
        "customer_id", F.col(RECEIVED_AT).alias("valid_from")
    ).agg(F.max(F.struct(*CUSTOMERS.columns[1:])).alias("account"))
    version_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return drop_unchanged_rows(
        drop_unchanged_rows(deduplicated, F.col("valid_from").cast("date"))
    ).select(
        "customer_id",
        F.row_number().over(version_window).alias("version_no"),
        "account.*",
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
    )


def with_sales_by_version(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Attribute each order to the customer version in effect at the end of its order date, defaulting to the first."""
    by_day = versions.groupBy(
        "customer_id", clamp_date(F.col("valid_from").cast("date")).alias("valid_from")
    )
    daily_sales = (
        order_totals(sales, "customer_id", "order_date")
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("order_count"), *sum_columns(*_AMOUNT_COLUMNS))
    )
    version_totals = (
        as_of_join(
            daily_sales,
            by_day.agg(F.max("version_no").alias("version_no")),
            "customer_id",
            "order_date",
            "version_no",
        )
        .fillna({"version_no": 1})
        .groupBy("customer_id", "version_no")
        .agg(F.sum("order_count").alias("order_count"), *sum_columns(*_AMOUNT_COLUMNS))
    )
    zero_fill_exprs = {
        name: zero_if_null(name) for name in ("order_count", *_AMOUNT_COLUMNS)
    }
    return versions.join(
        version_totals, ["customer_id", "version_no"], "left"
    ).withColumns(zero_fill_exprs)


def get_closed_and_current_lines(
    valid_dfs: Mapping[Source, DataFrame], close_day: int = 6
) -> DataFrame:
    """Return the lines that counted as sales at their month's close (``is_closed``) or do now (``is_current``).

    A month closes at 00:00 on ``close_day`` of the following month.

    ``valid_dfs`` holds all valid rows of the five sources. To avoid rebuilding each month separately, each version
    is assigned the range of monthly closes at which it was current, so a single join covers all months.
    """
    if not 1 <= close_day <= 28:
        raise ValueError("a month closes on one of the first 28 days of the next")
    first_close = month_index(
        F.date_sub(F.col(RECEIVED_AT).cast("date"), close_day - 1)
    )
    month = month_index("order_date")
    current_at_close = (F.col("since") <= month) & ~(
        F.col("until") <= month
    ).eqNullSafe(True)

    def build_versions(source: Source) -> DataFrame:
        latest = F.max(F.struct(RECEIVED_AT, *source.columns[1:])).alias("latest")
        until = (
            F.lead("since")
            .over(Window.partitionBy(source.key).orderBy("since"))
            .alias("until")
        )
        latest_per_close = (
            valid_dfs[source]
            .groupBy(source.key, first_close.alias("since"))
            .agg(latest)
        )
        return latest_per_close.select(source.key, "latest.*", "since", until).drop(
            RECEIVED_AT
        )

    def get_first_close_per_key(parent: Source) -> DataFrame:
        return (
            valid_dfs[parent]
            .groupBy(parent.key)
            .agg(F.min(first_close).alias(f"{parent.name}_known"))
        )

    parents = (CUSTOMERS, PRODUCTS, REGIONS)
    orders = build_versions(ORDERS).withColumns(
        {"is_closed": current_at_close, "is_current": F.isnull("until")}
    )
    is_closed_or_current = F.col("is_closed") | F.col("is_current")
    # A line version is identified by its id and validity range.
    lines = build_versions(ORDER_LINES).withColumn(
        "order_line_id", F.struct("order_line_id", "since", "until")
    )
    parents_known_from = F.greatest(
        *[f"{parent.name}_known" for parent in parents]
    ).alias("known")
    return (
        build_sales_lines(
            lines,
            orders.filter(is_closed_or_current).drop("since", "until"),
            *map(get_first_close_per_key, parents),
        )
        .select(
            "order_line_id.*",
            "order_date",
            *_AMOUNT_COLUMNS,
            "is_closed",
            "is_current",
            parents_known_from,
        )
        .withColumn(
            "is_closed",
            F.col("is_closed") & current_at_close & (F.col("known") <= month),
        )
        .withColumn("is_current", F.col("is_current") & F.isnull("until"))
        .filter(is_closed_or_current)
        .drop("since", "until", "known")
    )


def compare_with_close(closed: DataFrame, current: DataFrame) -> DataFrame:
    """Compare closed and current amounts per month and line. ``change`` is the change type, or null if unchanged."""

    def select_amounts(lines: DataFrame, prefix: str) -> DataFrame:
        amounts = F.col("net_revenue").alias(f"{prefix}_revenue"), F.col(
            "gross_profit"
        ).alias(f"{prefix}_profit")
        return lines.select(order_month(), "order_line_id", *amounts)

    change_type = (
        F.when(F.isnull("closed_revenue"), "added")
        .when(F.isnull("current_revenue"), "removed")
        .when(
            F.expr(
                "closed_revenue != current_revenue OR closed_profit != current_profit"
            ),
            "changed",
        )
    )
    joined = select_amounts(closed, "closed").join(
        select_amounts(current, "current"),
        ["month_start_date", "order_line_id"],
        "full",
    )
    return joined.withColumn("change", change_type)


def restatement_by_month(comparison: DataFrame) -> DataFrame:
    """Reconcile each month's closed revenue to its current revenue by added, removed and changed lines."""
    adjustments = {
        "added": F.col("current_revenue"),
        "removed": F.col("closed_revenue"),
        "changed": F.col("current_revenue") - F.col("closed_revenue"),
    }
    amount_cols = (
        "closed_revenue",
        "closed_profit",
        "current_revenue",
        "current_profit",
    )
    return comparison.groupBy("month_start_date").agg(
        *[zero_if_null(total(name)).alias(name) for name in amount_cols],
        *[
            F.count_if(F.col("change") == kind).alias(f"{kind}_lines")
            for kind in adjustments
        ],
        *[
            zero_if_null(
                total(F.when(F.col("change") == kind, adjustments[kind]))
            ).alias(f"{kind}_revenue")
            for kind in adjustments
        ],
    )
