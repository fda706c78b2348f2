"""Find near-duplicate vectors with a pivot-permutation index (Chávez et al., 2008; Tellez et al., 2011).

A vector's signature is its ranked list of nearest pivots, and it is added to the posting lists of the first few.
Two vectors in a posting list are candidates if their signatures share enough pivots, and are linked if their exact
cosine similarity meets the threshold. There are no false positives; ``estimate_link_recall`` measures recall.

The index stores only *sketches*: vectors quantized to int8. They prune candidates that are too far apart even
allowing for quantization error, so a full vector is shuffled only to the posting lists where it may have a link.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.llm.frames import bounded_sample, fingerprint, quoted
from marginmill.llm.linking import (
    TileComparator,
    Pairs,
    ShortLists,
    Tile,
    deduplicate_items,
    prefilter_postings,
    with_groups,
)
from marginmill.llm.texts import as_numpy, lengths_to_offsets, configure_workers
from marginmill.scratch import materialize, materialize_steps

# Maximum number of vectors per block in a matrix multiplication.
_BLOCK_ROWS = 512
# Absolute value of a sketch's largest component.
_QUANTIZATION_MAX = 127


@dataclass(frozen=True)
class PivotIndex:
    """Index settings. Pivots are chosen from a sample of ``pivot_factor * sqrt(n)`` of the n distinct vectors.

    ``max_pivots`` caps the sample size, and therefore the broadcast size. A vector's signature is its ``described``
    nearest pivots, and it is indexed under the first ``posted``. Candidates must share at least ``min_shared``
    signature pivots. Each task holds two chunks of a posting list, of about ``chunk_components`` values each.
    """

    pivot_factor: float = 4.0
    max_pivots: int = 32_768
    described: int = 16
    posted: int = 6
    min_shared: int = 3
    chunk_components: int = 2_000_000


def _prepare_vectors(vectors_df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector``, and add a ``fingerprint`` for rows with an ID and a finite, nonzero vector."""
    df = vectors_df.select(
        quoted(id_col).cast("long").alias("id"), quoted(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return df.withColumn("fingerprint", F.when(is_valid, fingerprint(F.col("vector"))))


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _BLOCK_ROWS] for start in range(0, len(rows), _BLOCK_ROWS)
    ]


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling each by a power of two so squares can't overflow."""
    values = (
        as_numpy(pc.list_flatten(vectors)).astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(abs(values).max(axis=1, keepdims=True))[1])


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, scaled matrix) for each distinct vector dimension."""
    dims = as_numpy(pc.list_value_length(vectors))
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        yield dim, rows, _to_scaled_matrix(vectors.take(rows))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def sketches_of(vectors: pa.Array) -> pa.Array:
    """Quantize each vector to int8, scaled to ``_QUANTIZATION_MAX``. Vectors must be finite and nonzero."""
    values = as_numpy(pc.list_flatten(vectors)).astype(np.float64)
    lengths = as_numpy(pc.list_value_length(vectors))
    offsets = lengths_to_offsets(lengths)
    max_abs = np.repeat(np.maximum.reduceat(abs(values), offsets[:-1]), lengths)
    return pa.ListArray.from_arrays(
        offsets, np.rint(values / max_abs * _QUANTIZATION_MAX).astype(np.int8)
    )


def max_quantization_angles(sketches: np.ndarray) -> np.ndarray:
    """Return an upper bound on each sketch's angular error, given a rounding error of at most 0.5 per component."""
    return np.arcsin(
        np.minimum(
            math.sqrt(sketches.shape[1]) / 2 / np.linalg.norm(sketches, axis=1), 1
        )
    )


def _select_diverse_vectors(sample: np.ndarray, max_cosine: float) -> np.ndarray:
    """Normalize the sample and greedily select vectors with pairwise cosine similarity below ``max_cosine``."""
    unit_vectors = (sample / np.linalg.norm(sample, axis=1, keepdims=True)).astype(
        np.float32
    )
    num_selected = 0
    for unit_vector in unit_vectors:
        if (unit_vectors[:num_selected] @ unit_vector < max_cosine).all():
            unit_vectors[num_selected] = unit_vector
            num_selected += 1
    return unit_vectors[:num_selected]


def _choose_pivots(
    items_df: DataFrame, index: PivotIndex, threshold: float
) -> dict[int, np.ndarray]:
    """Choose pivots for each vector dimension, separated by at least twice the threshold angle.

    If a cluster of near-duplicates had many pivots, noise would decide their ranking and links would be missed.
    """
    sample_size = min(
        index.max_pivots, math.ceil(index.pivot_factor * math.sqrt(items_df.count()))
    )
    sample = (
        bounded_sample(items_df, F.col("fingerprint.high"), sample_size)
        .select("sketch")
        .toArrow()["sketch"]
    )
    return {
        dim: _select_diverse_vectors(matrix, 2 * threshold**2 - 1)
        for dim, _, matrix in _group_by_dimension(sample)
    }


def _nearest_pivots(
    vectors: pa.Array, pivots: Mapping[int, np.ndarray], k: int
) -> pa.Array:
    """Return the indices of each vector's ``k`` nearest pivots, nearest first.

    If a dimension has fewer than ``k`` pivots, the results for all its vectors are padded with the same unused indices.
    """
    nearest = np.tile(np.arange(k, dtype=np.int32), (len(vectors), 1))
    for dim, rows, matrix in _group_by_dimension(vectors):
        if dim not in pivots:
            continue
        effective_k = min(k, len(pivots[dim]))
        for block in _split_into_blocks(np.arange(len(rows))):
            neg_scores = -matrix[block].astype(np.float32) @ pivots[dim].T
            top_k = np.argpartition(neg_scores, effective_k - 1, axis=1)[
                :, :effective_k
            ]
            order = np.take_along_axis(neg_scores, top_k, axis=1).argsort(axis=1)
            nearest[rows[block], :effective_k] = np.take_along_axis(
                top_k, order, axis=1
            )
    return pa.FixedSizeListArray.from_arrays(nearest.ravel(), k).cast(
        pa.list_(pa.int32())
    )


def _iter_block_pairs(tile: Tile) -> Iterator[Pairs]:
    """Yield the row and column indices of the block matrix products that cover a tile."""
    for rows, columns in product(
        _split_into_blocks(tile.left), _split_into_blocks(tile.right)
    ):
        if not tile.is_one_chunk or rows[0] < columns[-1]:
            yield rows, columns


def _filter_pairs(
    rows: np.ndarray,
    columns: np.ndarray,
    mask: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Pairs:
    """Return the pairs selected by ``mask`` that satisfy ``predicate``, skipping rows and columns with none selected."""
    active_rows = mask.any(axis=1)
    active_columns = mask.any(axis=0)
    rows = rows[active_rows]
    columns = columns[active_columns]
    left, right = np.nonzero(
        mask[active_rows][:, active_columns] & predicate(rows, columns)
    )
    return rows[left], columns[right]


def _flag_link_candidates(tile: Tile, min_shared: int, threshold: float) -> np.ndarray:
    """Flag the items with a candidate whose sketch is close enough that the full vectors could meet the threshold."""
    sketches = (
        as_numpy(pc.list_flatten(tile.items["sketch"]))
        .astype(np.float64)
        .reshape(len(tile.items), -1)
    )
    signatures = ShortLists(tile.items["pivots"])
    flagged = np.zeros(len(tile.items), bool)
    # Unit vectors link within a distance of sqrt(2 - 2 * threshold); quantization moves each by less than its angular error.
    radii = math.sqrt(2 - 2 * threshold) / 2 + max_quantization_angles(sketches)

    def is_within_radius(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return (
            2 - 2 * _cosine_similarities(sketches[rows], sketches[columns])
            <= (radii[rows, None] + radii[columns]) ** 2
        )

    for rows, columns in _iter_block_pairs(tile):
        if not (flagged[rows].all() and flagged[columns].all()):
            candidates = tile.owns(rows, columns) & (
                signatures.shared(rows, columns) >= min_shared
            )
            left, right = _filter_pairs(rows, columns, candidates, is_within_radius)
            flagged[left] = flagged[right] = True
    return flagged


def _find_links(tile: Tile, threshold: float) -> Iterator[Pairs]:
    matrix = _to_scaled_matrix(tile.items["vector"])

    def is_similar(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return _cosine_similarities(matrix[rows], matrix[columns]) >= threshold

    for rows, columns in _iter_block_pairs(tile):
        yield _filter_pairs(rows, columns, tile.owns(rows, columns), is_similar)


def group_by_cosine_similarity(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    index: PivotIndex = PivotIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group vectors by linking index candidates with a double-precision cosine similarity of at least ``threshold``.

    Return one row per vector: the integer ``id_col``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the lowest ID in the connected component) and ``kept`` (whether this row has that ID).

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked. Rows with a
    null ID aren't linked either; they are kept, with a null ``component_id``. Vectors of different dimensions
    never link. The threshold is inclusive. Repeated rows count as duplicates of each other, and all are returned.
    Empty input gives empty output. All other columns are dropped, regardless of their names.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = vectors_df.sparkSession
    configure_workers(spark)
    prepared_df = _prepare_vectors(vectors_df, id_col, vector_col)

    def build_groups() -> DataFrame:
        sketch = F.arrow_udf(sketches_of, "array<tinyint>")("vector")
        items_df = materialize(
            deduplicate_items(
                prepared_df.dropna(subset="fingerprint").withColumn("sketch", sketch),
                "sketch",
            )
        )
        pivots = spark.sparkContext.broadcast(
            _choose_pivots(items_df, index, threshold)
        )

        @F.arrow_udf("array<int>")
        def compute_signatures(batch: pa.Array) -> pa.Array:
            return _nearest_pivots(batch, pivots.value, index.described)

        signatures_df = materialize(
            items_df.withColumns(
                {"pivots": compute_signatures("sketch"), "load": F.size("sketch")}
            )
        )
        # Each vector dimension has its own pivots, and therefore its own posting lists.
        list_ids = F.transform(
            F.slice("pivots", 1, index.posted),
            lambda pivot: F.col("load") * 2**32 + pivot,
        )
        postings_df = prefilter_postings(
            signatures_df.withColumn("lists", list_ids).withColumn(
                "list", F.explode("lists")
            ),
            partial(
                _flag_link_candidates, min_shared=index.min_shared, threshold=threshold
            ),
            index.chunk_components,
        )
        comparator = TileComparator(
            prepared_df,
            partial(_find_links, threshold=threshold),
            index.chunk_components,
        )
        grouped_df = with_groups(
            prepared_df.drop("vector"), items_df, comparator.all_links(postings_df)
        )
        return grouped_df.select(
            F.col("id").alias(id_col), "n_links", "component_id", "kept"
        )

    return materialize_steps(spark, build_groups)


def estimate_link_recall(
    vectors_df: DataFrame,
    groups_df: DataFrame,
    threshold: float = 0.9,
    queries: int = 2000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Estimate the link recall of ``groups_df`` from at most ``queries`` vectors, sampled by a hash of their ID.

    Each query vector is compared with every vector by brute force. If there are no true links, the recall is 1.
    """
    configure_workers(vectors_df.sparkSession)
    valid_df = _prepare_vectors(vectors_df, id_col, vector_col).dropna()
    link_counts_df = groups_df.groupBy(quoted(id_col).alias("id")).agg(
        F.max("n_links").alias("n_links")
    )
    sample = (
        bounded_sample(valid_df, F.xxhash64("id"), queries)
        .join(link_counts_df, "id")
        .toArrow()
    )
    query_vectors = vectors_df.sparkSession.sparkContext.broadcast(
        {dim: matrix for dim, _, matrix in _group_by_dimension(sample["vector"])}
    )

    @F.arrow_udf("long")
    def count_matching_queries(batch: pa.Array) -> pa.Array:
        counts = np.zeros(len(batch), np.int64)
        for dim, rows, matrix in _group_by_dimension(batch):
            if dim in query_vectors.value:
                for block in _split_into_blocks(np.arange(len(rows))):
                    counts[rows[block]] = (
                        _cosine_similarities(matrix[block], query_vectors.value[dim])
                        >= threshold
                    ).sum(axis=1)
        return pa.array(counts)

    # Subtract each query's self-match.
    true_links = (
        valid_df.agg(F.sum(count_matching_queries("vector"))).first()[0] or 0
    ) - len(sample)
    return pc.sum(sample["n_links"]).as_py() / true_links if true_links > 0 else 1.0
