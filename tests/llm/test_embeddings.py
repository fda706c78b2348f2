import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marginmill.llm.embeddings import (
    PivotIndex,
    group_by_cosine_similarity,
    estimate_link_recall,
    max_quantization_angles,
    sketches_of,
)
from marginmill.llm.linking import TileComparator
from tests.llm.support import (
    collect_sorted_by_key,
    connected_components,
    table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_vectors_with_duplicates(dimensions, num_base_vectors):
    """Generate random vectors, pairs just above and below the threshold, a near-duplicate cluster and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    base = l2_normalize(rng.normal(size=(num_base_vectors, dimensions)))
    near_duplicates = make_vectors_at_cosine(
        rng, np.repeat(base[-1:], 200, axis=0), 0.95
    )
    exact_duplicates = np.repeat(base[:1], 40, axis=0)
    parts = [
        base,
        3 * make_vectors_at_cosine(rng, base[:300], 0.905),
        make_vectors_at_cosine(rng, base[300:400], 0.895),
        near_duplicates,
        exact_duplicates,
    ]
    return np.concatenate(parts).astype(np.float32)


@pytest.mark.parametrize(("dimensions", "singles"), [(64, 3000), (3, 400)])
def test_links_have_no_false_positives_and_90_percent_recall_near_threshold(
    spark, dimensions, singles
):
    vectors = make_vectors_with_duplicates(dimensions, singles)
    unit_vectors = l2_normalize(vectors.astype(float))
    expected_degrees, expected_components = np.transpose(
        connected_components(
            len(vectors), np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1))
        )
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    groups_df = group_by_cosine_similarity(vectors_df)
    ids, link_counts, components, kept = np.transpose(collect_sorted_by_key(groups_df))
    assert (link_counts <= expected_degrees).all() and (
        expected_components[components] == expected_components
    ).all()
    assert (kept == (ids == components)).all()
    assert link_counts.sum() >= 0.9 * expected_degrees.sum()
    assert (components == expected_components)[singles : singles + 300].mean() >= 0.9
    assert estimate_link_recall(
        vectors_df, groups_df, queries=len(vectors)
    ) == pytest.approx(link_counts.sum() / expected_degrees.sum())
    assert (
        estimate_link_recall(
            vectors_df, groups_df.withColumn("n_links", F.lit(0)), queries=200
        )
        == 0
    )


def test_chunking_posting_lists_does_not_change_groups(spark):
    vectors_df = table(
        spark, enumerate(make_vectors_with_duplicates(16, 400).tolist()), VECTORS_SCHEMA
    )
    assert collect_sorted_by_key(
        group_by_cosine_similarity(
            vectors_df, index=PivotIndex(chunk_components=16 * 70)
        )
    ) == collect_sorted_by_key(group_by_cosine_similarity(vectors_df))


@pytest.mark.parametrize("dimensions", [1, 2, 64, 70_000])
def test_quantization_angle_stays_within_bound(dimensions):
    worst_case = [127] + [0.499] * (dimensions - 1)
    vectors = np.vstack(
        [np.random.default_rng(0).standard_cauchy((20, dimensions)), worst_case]
    )
    sketches = np.stack(
        sketches_of(pa.array(list(vectors))).to_numpy(zero_copy_only=False)
    ).astype(float)
    assert (
        (l2_normalize(vectors) * l2_normalize(sketches)).sum(axis=1)
        >= np.cos(max_quantization_angles(sketches))
    ).all()


def test_full_vectors_are_shuffled_and_compared_only_for_borderline_pairs(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    compared_ids = []
    original_all_links = TileComparator.all_links

    def spy_all_links(comparator, postings):
        compared_ids.extend(row.id for row in postings.collect())
        return original_all_links(comparator, postings)

    monkeypatch.setattr(TileComparator, "all_links", spy_all_links)
    base = l2_normalize(rng.normal(size=(500, 64)))
    vectors = np.concatenate(
        [
            base,
            make_vectors_at_cosine(rng, base[:50], 0.9 + 1e-9),
            make_vectors_at_cosine(rng, base[50:100], 0.9 - 1e-9),
        ]
    )
    vectors_df = table(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    # With a single pivot every pair is a candidate, so only the sketches could cause a false negative.
    link_counts = [
        row.n_links
        for row in collect_sorted_by_key(
            group_by_cosine_similarity(vectors_df, index=PivotIndex(max_pivots=1))
        )
    ]
    assert link_counts == [1] * 50 + [0] * 450 + [1] * 50 + [0] * 50
    assert sorted(compared_ids) == [*range(100), *range(500, 600)]


def test_handles_edge_case_vectors_ties_null_keys_duplicates_and_conflicting_columns(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0, -0.0, 0, 0],
        [1, None, 0, 0],
        [1, math.nan, 0, 0],
        [math.inf, 0, 0, 0],
    ] * 2
    axis_vector = [1, 0, 0, 0]
    threshold_vector = [9, 3, 3, 1]
    valid_rows = [
        (20, axis_vector),
        (20, axis_vector),
        (21, threshold_vector),
        (22, [1e300, 0, 0]),
        (23, [1e-300, 0, 0]),
    ]
    valid_rows += [(24, [1] * 5000), (None, axis_vector)]
    vectors_df = table(
        spark,
        [*enumerate(invalid_vectors), *valid_rows],
        "vec_id long, embedding array<double>",
    )
    assert collect_sorted_by_key(
        group_by_cosine_similarity(
            with_conflicting_columns(vectors_df, "kept", "vector")
        )
    ) == [
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 2, 20, True)] * 2,
        (21, 2, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
        (24, 0, 24, True),
        (None, 0, None, True),
    ]


def test_handles_empty_input(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    groups_df = group_by_cosine_similarity(empty_df)
    assert (groups_df.columns, groups_df.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )
    assert estimate_link_recall(empty_df, groups_df) == 1
