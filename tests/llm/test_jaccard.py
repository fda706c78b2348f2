import random
import string
from itertools import combinations

import numpy as np
import pytest

from marginmill.llm.count_tree import Node, build_count_vectors, may_meet_threshold
from marginmill.llm.jaccard import (
    drop_near_duplicates,
    prefix_probes,
    group_by_jaccard_similarity,
)
from marginmill.llm.linking import TileComparator
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    apply_random_edits,
    connected_components,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_dedup(texts, width=5, percent=80):
    tokenized_texts = [
        split_words((text or "").translate(ASCII_LOWERCASE_MAP)) for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    links = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    components = connected_components(len(texts), links)
    return [
        (n, len(shingle_sets[n]), component_id, degree, n == component_id)
        for n, (degree, component_id) in enumerate(components)
    ]


@pytest.fixture(scope="module")
def texts():
    """Return exact and near duplicates, similarity chains, boilerplate, and pairs at and just below the threshold."""
    rng = random.Random(3)
    boilerplate = prose(1, 60)
    chain_words = prose(2, 400).split()
    long_text = prose(3, 20_000)
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *("two  WORDS", "É b c d e f", "é B c d e f", "echo " * 5),
        *[prose(4)] * 30,
        *[
            apply_random_edits(prose(5, 200), n, rng.randrange(1, 6))
            for n in range(150)
        ],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)],
        *[
            f"{boilerplate} {prose(100 + n, rng.choice((1, 4, 7, 8, 50)))}"
            for n in range(80)
        ],
        *[
            prose(seed, num_words)
            for seed, sizes in ((6, (104, 84)), (7, (104, 83)), (8, (9, 8)))
            for num_words in sizes
        ],
        *[" ".join(rng.choices("ab", k=rng.randrange(1, 60))) for _ in range(80)],
        *(
            long_text,
            apply_random_edits(long_text, 1, 300),
            f"{prose(3, 3000)} {prose(9, 3000)}",
        ),
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("similarity", "tuning"),
    [
        ({}, {}),
        ({}, {"recurring_shingles": 0, "chunk_shingles": 9000}),
        ({"width": 2, "percent": 55}, {"recurring_shingles": 40}),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, texts, similarity, tuning):
    actual = collect_sorted_by_key(
        group_by_jaccard_similarity(documents(spark, texts), **similarity, **tuning)
    )
    assert actual == brute_force_jaccard_dedup(texts, **similarity)


@pytest.mark.parametrize("chunk_shingles", [1000, 500_000])
def test_disabling_link_counts_does_not_change_groups(spark, texts, chunk_shingles):
    actual = collect_sorted_by_key(
        group_by_jaccard_similarity(
            documents(spark, texts), count_links=False, chunk_shingles=chunk_shingles
        )
    )
    assert actual == [(*row[:3], row[4]) for row in brute_force_jaccard_dedup(texts)]


def test_boilerplate_and_exact_duplicates_do_not_inflate_posting_lists(
    spark, monkeypatch
):
    posting_counts = []
    original_all_links = TileComparator.all_links

    def spy_all_links(comparator, postings):
        posting_counts.extend(postings.groupBy("list").count().collect())
        return original_all_links(comparator, postings)

    monkeypatch.setattr(TileComparator, "all_links", spy_all_links)
    texts = [f"{prose(1, 40)} {prose(10 + n)}" for n in range(300)] + [prose(2)] * 300
    assert (
        group_by_jaccard_similarity(documents(spark, texts)).filter("kept").count()
        == 301
    )
    assert max(row["count"] for row in posting_counts) <= 3


@pytest.mark.parametrize("percent", [51, 67, 80, 100])
def test_all_similar_sets_share_a_probe(percent):
    universe = np.random.default_rng(0).integers(1, 2**63, 10)
    sets = [
        frozenset(members)
        for size in range(1, 11)
        for members in combinations(range(10), size)
    ]
    probes = {
        members: set(prefix_probes(universe[sorted(members)], percent).tolist())
        for members in sets
    }
    assert all(
        probes[a] & probes[b]
        for a in sets
        for b in sets
        if 100 * len(a & b) >= percent * len(a | b)
    )


def test_count_tree_and_similarity_bound_prune_without_false_negatives():
    rng = np.random.default_rng(1)
    sets = [
        rng.integers(-(2**63), 2**63 - 1, size)
        for size in np.geomspace(20, 3000, 300).astype(int)
    ]
    count_vectors = build_count_vectors(
        [*sets, *[tokens[len(tokens) // 5 :] for tokens in sets]]
    )
    tree = Node.build(count_vectors, np.arange(600))
    leaf_pairs = [
        (leaf, neighbor)
        for leaf in tree.leaves()
        for neighbor in tree.leaves_near(leaf, 80)
    ]
    assert len(leaf_pairs) < 0.7 * len(list(tree.leaves())) ** 2
    candidate_pairs = {
        (leaf.rows[i], neighbor.rows[j])
        for leaf, neighbor in leaf_pairs
        for i, j in np.argwhere(
            may_meet_threshold(
                count_vectors[leaf.rows], count_vectors[neighbor.rows], 80
            )
        )
    }
    assert candidate_pairs >= {(n, n + 300) for n in range(300)}
    assert len(candidate_pairs) < 1500


def test_handles_null_keys_duplicates_and_conflicting_columns(spark):
    text, other_text = prose(1), prose(2)
    rows = [
        (None, text),
        (None, text),
        (3, text),
        (3, text),
        (5, apply_random_edits(text, 1, 1)),
        (7, other_text),
        (7, None),
        (8, None),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "kept", "lists"
    )
    groups_df = group_by_jaccard_similarity(input_df)
    assert sorted(map(tuple, groups_df.collect()), key=str) == [
        *[(3, 116, 3, 2, True)] * 2,
        (5, 116, 3, 2, False),
        (7, 0, 7, 0, True),
        (7, 116, 7, 0, True),
        (8, 0, 8, 0, True),
        *[(None, 116, None, 0, True)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(input_df, groups_df)
    assert (
        deduplicated_df.columns,
        [row.doc_id for row in collect_sorted_by_key(deduplicated_df)],
    ) == (input_df.columns, [3, 7, 8, None, None])


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert collect_sorted_by_key(
        group_by_jaccard_similarity(documents(spark, texts))
    ) == brute_force_jaccard_dedup(texts)
