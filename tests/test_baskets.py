import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marginmill.operators.baskets import find_frequent_pairs
from marginmill.operators.components import connected_components
from tests.support import as_text, make_df

ITEMS_SCHEMA = "order_id string, product_id string"


@pytest.mark.parametrize("min_orders", [1, 2, 5])
def test_frequent_pairs_match_brute_force_counts(spark, min_orders):
    rng = random.Random(min_orders)
    products = [f"P{n:02}" for n in range(40)]
    baskets = [
        sorted(rng.sample(products, size))
        for size in [1, 2, 3, 4] * 40 + [5, 6, 9, 15, 15, 25, 25, 30]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    items_df = make_df(
        spark,
        [(f"O{n}", product) for n, basket in enumerate(baskets) for product in basket],
        ITEMS_SCHEMA,
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_orders
    ]
    assert expected
    assert sorted(
        map(tuple, find_frequent_pairs(items_df, min_orders, block_size=4).collect())
    ) == sorted(expected)


def test_large_baskets_are_fully_counted_without_generating_all_pairs(spark):
    """Expanding four baskets of 100,000 products each would generate twenty billion pairs."""
    large_baskets_df = spark.range(100_000).select(
        F.explode(F.lit(list("ABCD"))), F.col("id").cast("string")
    )
    items_df = make_df(spark, [("small", "1"), ("small", "2")], ITEMS_SCHEMA).union(
        large_baskets_df
    )
    assert as_text(find_frequent_pairs(items_df, 5)) == ["1 2 5"]


def test_connected_components_on_long_chains_stars_and_random_edges(spark):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2000, 2050)] + [
        tuple(rng.sample(range(3000, 3100), 2)) for _ in range(60)
    ]
    edges = [(f"{a:04}", f"{b:04}") for a, b in edges + edges[:5]]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    actual_df = connected_components(
        make_df(spark, edges, "a string, b string"), "a", "b"
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        (node, min(component)) for node, component in components.items()
    )
