"""Customer value, concentration, retention and cohorts.

Windows partitioned by customer run over monthly aggregates, which limits skew: even the largest account
has at most one row per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.dates import complete_months, month_index, order_month
from marginmill.functions.money import to_money, percent, ratio, sum_columns
from marginmill.functions.pricing import margin_pct
from marginmill.operators.metrics import order_totals
from marginmill.operators.ordering import top_n_rows, with_running_totals
from marginmill.scratch import materialize

VALUE_TIERS = ("High Value", "Medium Value", "Low Value")


def customer_metrics(sales: DataFrame) -> DataFrame:
    """Aggregate lifetime metrics for every customer with sales."""
    return (
        order_totals(sales, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("order_count"),
            F.countDistinct(month_index("order_date")).alias("active_months"),
            F.sum("quantity").alias("units"),
            *sum_columns("net_revenue", "gross_profit", "discount_amount"),
            ratio(F.sum("discount_percent"), F.sum("order_line_count")).alias(
                "avg_discount_pct"
            ),
        )
        .withColumn("profit_margin_pct", margin_pct())
    )


def customer_profitability(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Compute lifetime value, order frequency, margin and value tier for every customer with sales.

    Tenure runs from the first order to the last. Tiers are tertiles by spend, with any remainder
    assigned to the higher tiers and ties broken by customer id.
    """
    lifetime_metrics = customer_metrics(sales).drop("avg_discount_pct")
    ranked = with_running_totals(
        lifetime_metrics, [F.desc("net_revenue"), "customer_id"], {"place": F.lit(1)}
    )
    tertile = F.expr("int((place - 1) * 3 div final_place) + 1")
    tenure_months = complete_months("first_order_date", "last_order_date") + 1
    return ranked.join(dim_customer, "customer_id").select(
        "customer_key",
        "customer_id",
        "customer_name",
        F.col("segment").alias("customer_segment"),
        "join_date",
        "first_order_date",
        "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("customer_tenure_days"),
        F.col("order_count").alias("total_orders"),
        F.col("net_revenue").alias("total_spend"),
        F.col("gross_profit").alias("total_profit_contribution"),
        F.col("discount_amount").alias("total_discount_received"),
        F.col("units").alias("total_units_purchased"),
        "active_months",
        ratio("net_revenue", "order_count").alias("average_order_value"),
        F.col("net_revenue").alias("customer_lifetime_value_approx"),
        ratio("gross_profit", "order_count").alias("avg_profit_per_order"),
        ratio("order_count", tenure_months).alias("orders_per_month"),
        "profit_margin_pct",
        F.element_at(F.lit(list(VALUE_TIERS)), tertile).alias("customer_value_segment"),
        tertile.alias("value_tertile"),
    )


def top_customers(
    sales: DataFrame, customers: DataFrame, count: int = 100
) -> DataFrame:
    """Return the ``count`` most profitable customers, with their share of total profit."""
    metric_cols = ("order_count", "net_revenue", "gross_profit")
    lifetime_metrics = materialize(
        customer_metrics(sales).select("customer_id", *metric_cols)
    )
    profit_share = percent(
        "gross_profit", lifetime_metrics.agg(F.sum("gross_profit")).scalar()
    )
    return (
        top_n_rows(lifetime_metrics, [F.desc("gross_profit"), "customer_id"], count)
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "place",
            "customer_name",
            "segment",
            *metric_cols,
            profit_share.alias("profit_share_pct"),
        )
    )


def profit_concentration(sales: DataFrame) -> DataFrame:
    """Compute cumulative profit from the most to the least profitable customer.

    The cumulative share can exceed 100% before unprofitable customers are included.
    """
    curve = with_running_totals(
        sales.groupBy("customer_id").agg(*sum_columns("gross_profit")),
        [F.desc("gross_profit"), "customer_id"],
        {"place": F.lit(1), "cumulative_profit": F.col("gross_profit")},
    )
    return curve.select(
        "customer_id",
        "place",
        "gross_profit",
        to_money("cumulative_profit").alias("cumulative_profit"),
        percent("place", "final_place").alias("customer_pct"),
        percent("cumulative_profit", "final_cumulative_profit").alias(
            "cumulative_profit_pct"
        ),
    )


def _customer_months(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id", order_month()).agg(
        *sum_columns("net_revenue", "gross_profit")
    )


def retention(sales: DataFrame) -> DataFrame:
    """Compute the share of each month's buyers who buy again the next month; null for the latest month."""
    month_col = "month_start_date"
    customer_window = Window.partitionBy("customer_id").orderBy(month_col)
    has_later_month = F.lead(month_col).over(Window.orderBy(month_col)).isNotNull()
    return (
        _customer_months(sales)
        .select(
            month_col,
            F.lag(month_col).over(customer_window).isNull().alias("is_new"),
            (
                F.lead(month_col).over(customer_window) == F.add_months(month_col, 1)
            ).alias("returns"),
        )
        .groupBy(month_col)
        .agg(
            F.count("*").alias("buyers"),
            F.count_if("is_new").alias("new_buyers"),
            F.count_if("returns").alias("retained_buyers"),
        )
        .withColumn(
            "retained_buyers", F.when(has_later_month, F.col("retained_buyers"))
        )
        .withColumn("retention_pct", percent("retained_buyers", "buyers"))
    )


def cohort_lifetime_value(sales: DataFrame) -> DataFrame:
    """Compute monthly activity and cumulative value per customer for cohorts defined by first purchase month."""
    first_month = F.min("month_start_date").over(Window.partitionBy("customer_id"))
    months_since = month_index("month_start_date") - month_index("cohort_month")
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        _customer_months(sales)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            *sum_columns("net_revenue", "gross_profit"),
        )
        .withColumn("cohort_size", F.first("active_customers").over(cumulative_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("active_pct"),
            "net_revenue",
            "gross_profit",
            ratio(F.sum("net_revenue").over(cumulative_window), "cohort_size").alias(
                "revenue_per_customer"
            ),
            ratio(F.sum("gross_profit").over(cumulative_window), "cohort_size").alias(
                "profit_per_customer"
            ),
        )
    )
