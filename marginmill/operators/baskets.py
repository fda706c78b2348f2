"""Market basket analysis: loss leaders, frequent product pairs and bundles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.money import MONEY, to_money, zero_if_null, total, sum_columns
from marginmill.functions.pricing import line_measures
from marginmill.operators.components import connected_components
from marginmill.operators.joins import lookup_join, filter_by_keys, disable_broadcast
from marginmill.scratch import materialize

# Baskets with more products than this are split into blocks of about this size for pair generation.
BLOCK_SIZE = 32

_PAIR_COLUMNS = ["product_a", "product_b"]


def loss_leader_baskets(sales: DataFrame) -> DataFrame:
    """For each unprofitable product, return the revenue and profit of the other products in its orders.

    Subtracting the product's own amounts from the order totals avoids generating pairs of lines.
    """
    items = materialize(
        sales.groupBy("order_id", "product_id").agg(
            *sum_columns("net_revenue", "gross_profit")
        )
    )
    baskets = items.groupBy("order_id").agg(
        F.count("*").alias("basket_size"),
        total("net_revenue").alias("basket_revenue"),
        total("gross_profit").alias("basket_profit"),
    )
    loss_leaders = (
        items.groupBy("product_id")
        .agg(F.sum("gross_profit").alias("profit"))
        .filter("profit < 0")
    )
    return (
        lookup_join(
            filter_by_keys(items, loss_leaders.select("product_id")),
            baskets,
            "order_id",
        )
        .groupBy("product_id")
        .agg(
            total("gross_profit").alias("own_profit"),
            F.count("*").alias("order_count"),
            F.count_if(F.col("basket_size") == 1).alias("solo_orders"),
            to_money(F.sum("basket_revenue") - F.sum("net_revenue")).alias(
                "attached_revenue"
            ),
            to_money(F.sum("basket_profit") - F.sum("gross_profit")).alias(
                "attached_profit"
            ),
            (F.sum("basket_profit") > 0).alias("pays_off"),
        )
    )


def _join_product_values(
    pairs: DataFrame, product_values: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Add ``<column>_a`` and ``<column>_b``, the column's value for each product of a pair."""
    for side in "ab":
        lookup = product_values.select(
            F.col("product_id").alias(f"product_{side}"),
            F.col(column).alias(f"{column}_{side}"),
        )
        pairs = lookup_join(pairs, lookup, f"product_{side}", how)
    return pairs


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    """Pair each product with the preceding products in its block."""
    exploded = blocks.select("products", F.posexplode("products").alias("place", "one"))
    return exploded.select(
        "one", F.explode(F.slice("products", 1, F.col("place"))).alias("other")
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Pair each product with those in later blocks of its basket. Joining on block pairs bounds the work per key."""
    replicated = blocks.filter("blocks > 1").withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    join_key = [
        "order_id",
        F.least("block", "facing").alias("low"),
        F.greatest("block", "facing").alias("high"),
    ]
    earlier = replicated.filter("block < facing").select(*join_key, "products")
    later = replicated.filter("block > facing").select(
        *join_key, F.col("products").alias("others")
    )
    return (
        earlier.join(disable_broadcast(later), ["order_id", "low", "high"])
        .select(F.explode("products").alias("one"), "others")
        .select("one", F.explode("others").alias("other"))
    )


def _count_pairs_by_block(items: DataFrame, block_size: int) -> DataFrame:
    """Count co-occurrences, generating each pair once per basket."""
    blocks = (
        items.withColumn("blocks", F.ceil(F.col("basket_size") / block_size))
        .groupBy(
            "order_id",
            "blocks",
            F.pmod(F.xxhash64("product_id"), "blocks").alias("block"),
        )
        .agg(F.collect_list("product_id").alias("products"))
    )
    return (
        _pairs_within_blocks(blocks)
        .union(_pairs_across_blocks(blocks))
        .groupBy(
            F.least("one", "other").alias("product_a"),
            F.greatest("one", "other").alias("product_b"),
        )
        .agg(F.count("*").alias("orders_together"))
    )


def find_frequent_pairs(
    items: DataFrame, min_orders: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all product pairs that co-occur in at least ``min_orders`` orders, with exact ``orders_together``.

    ``items`` must be unique on ``order_id`` and ``product_id``. To avoid exploding very large baskets, candidate
    generation excludes each product from its ``min_orders - 1`` largest baskets above ``block_size``, as in the
    prefix filter of set-similarity joins (Chaudhuri et al., ICDE 2006). A frequent pair is still generated from
    its smallest shared basket. Candidates are then verified against the baskets excluded for either product.
    """
    basket_sizes = (
        items.groupBy("order_id")
        .agg(F.count("*").alias("basket_size"))
        .filter("basket_size > 1")
    )
    basket_items = materialize(lookup_join(items, basket_sizes, "order_id"))
    is_large = F.col("basket_size") > block_size
    large_baskets = basket_items.filter(is_large)
    size_window = Window.partitionBy("product_id").orderBy(
        F.desc("basket_size"), "order_id"
    )
    excluded = materialize(
        large_baskets.withColumn("place", F.row_number().over(size_window)).filter(
            F.col("place") < min_orders
        )
    )

    prefix_items = basket_items.filter(~is_large).unionByName(
        large_baskets.join(excluded, ["order_id", "product_id"], "left_anti")
    )
    excluded_orders = excluded.groupBy("product_id").agg(
        F.collect_list("order_id").alias("held")
    )
    candidates = _join_product_values(
        _count_pairs_by_block(prefix_items, block_size), excluded_orders, "held", "left"
    )

    # A product with no excluded orders is in no large basket, so its pairs get a null union and need no check.
    unchecked_orders = F.array_union("held_a", "held_b")
    max_extra_orders = F.least(
        zero_if_null(F.array_size("held_a")), zero_if_null(F.array_size("held_b"))
    )
    probes = candidates.filter(
        F.col("orders_together") + max_extra_orders >= min_orders
    ).select(
        *_PAIR_COLUMNS,
        "orders_together",
        F.explode_outer(unchecked_orders).alias("order_id"),
    )
    for product_col in _PAIR_COLUMNS:
        members = large_baskets.select(
            "order_id",
            F.col("product_id").alias(product_col),
            F.lit(True).alias(f"has_{product_col}"),
        )
        probes = probes.join(members, ["order_id", product_col], "left")
    extra_orders = F.count_if(F.col("has_product_a") & F.col("has_product_b"))
    return (
        probes.groupBy(_PAIR_COLUMNS)
        .agg((F.max("orders_together") + extra_orders).alias("orders_together"))
        .filter(F.col("orders_together") >= min_orders)
    )


def _pair_statistics(items: DataFrame, min_orders: int) -> DataFrame:
    """Return frequent pairs with each product's order count and the total order count, ``all_orders``."""
    frequent_products = (
        items.groupBy("product_id")
        .agg(F.count("*").alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )
    pairs = find_frequent_pairs(
        filter_by_keys(items, frequent_products.select("product_id")), min_orders
    )
    total_orders = items.agg(F.countDistinct("order_id")).scalar()
    return _join_product_values(pairs, frequent_products, "orders").withColumn(
        "all_orders", total_orders
    )


def pair_affinity(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return frequent product pairs with ``lift``, their co-occurrence relative to that expected by chance."""
    items = materialize(lines.select("order_id", "product_id").distinct())
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * F.col("all_orders") / expected
    return _pair_statistics(items, min_orders).select(
        *_PAIR_COLUMNS, "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def find_bundle_groups(
    lines: DataFrame, min_orders: int = 5, min_lift: int = 3
) -> DataFrame:
    """Assign every product to its connected component of high-lift pairs, with that group's size and profit."""
    priced_lines = lines.withColumns(line_measures(MONEY))
    items = materialize(
        priced_lines.groupBy("order_id", "product_id").agg(*sum_columns("gross_profit"))
    )
    observed = F.col("orders_together").cast("decimal(19,0)") * F.col("all_orders")
    expected = F.col("orders_a").cast("decimal(19,0)") * F.col("orders_b")
    edges = _pair_statistics(items, min_orders).filter(observed >= expected * min_lift)
    components = connected_components(edges, *_PAIR_COLUMNS).toDF(
        "product_id", "group_id"
    )
    products = (
        items.groupBy("product_id")
        .agg(total("gross_profit").alias("product_profit"))
        .join(components, "product_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
    )
    groups = products.groupBy("group_id").agg(
        F.count("*").alias("group_size"), total("product_profit").alias("group_profit")
    )
    return lookup_join(products, groups, "group_id").select(
        "product_id", "group_id", "group_size", "product_profit", "group_profit"
    )
