"""Exact Jaccard similarity self-join on word shingles: count-vector R-trees generate candidates for verification.

A single tree over the whole corpus would neither fit in a task nor prune well, so documents are first blocked into
posting lists, with no loss of recall, and a tree is built for each chunk of a list. Given a global shingle order,
a *probe* is a pair of adjacent shingles in a set, and two similar sets must share one of their leading probes.
This is the prefix filter of Chaudhuri et al. (ICDE 2006) applied to adjacent pairs, which unrelated documents share
far less often than single shingles. Each probe maps to the posting list of the lowest document id that contains it,
so near-duplicates co-occur in a few lists rather than once per probe. Frequent shingles are ordered last, which
keeps boilerplate out of the prefixes.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginmill.llm.count_tree import (
    Node,
    build_count_vectors,
    may_meet_threshold,
    meets_jaccard_threshold,
)
from marginmill.llm.frames import wrap_rows, fingerprint, quoted, unwrap_rows
from marginmill.llm.linking import (
    TileComparator,
    Pairs,
    Tile,
    deduplicate_items,
    with_groups,
)
from marginmill.llm.texts import (
    ROLLING_HASH_BASE,
    Tokens,
    as_numpy,
    lengths_to_offsets,
    configure_workers,
    iter_text_slices,
    with_text_metrics,
)
from marginmill.operators.joins import lookup_join, filter_by_keys
from marginmill.scratch import materialize, materialize_steps

# Minimum load per document, so that chunking bounds a tile's document count as well as its shingle count.
_MIN_LOAD = 128


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def _search_sorted(sorted_values: np.ndarray, values: np.ndarray) -> Pairs:
    """Return a mask of the ``values`` found in ``sorted_values``, and the positions of the matches."""
    if not len(sorted_values):
        return np.zeros(len(values), bool), np.zeros(0, np.int64)
    positions = np.searchsorted(sorted_values, values)
    found = sorted_values.take(positions, mode="clip") == values
    return found, positions[found]


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``width`` words is one shingle."""
    words = Tokens.words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles don't cross text boundaries.
    padded = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * (width - 1)] = words.hashes()
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= ROLLING_HASH_BASE
        hashes += padded[offset : offset + len(hashes)]
    starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
    ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start:end].view(np.int64))
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[_run_starts(shingles)] for shingles in sorted_hashes]


@dataclass(frozen=True)
class _FrequentShingles:
    """Sorted hashes of frequent ``shingles``, with their observed document frequencies in ``documents``."""

    shingles: np.ndarray
    documents: np.ndarray


def _find_frequent_shingles(df: DataFrame, width: int, limit: int) -> _FrequentShingles:
    """Scan all texts and return up to ``limit`` shingles that repeat most often within batch slices.

    This finds every shingle that could overload a task without shuffling the others. It only affects performance:
    the links are the same whichever shingles are found.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for [texts] in iter_text_slices(batch["text"]):
                shingles = np.sort(np.concatenate(build_shingle_sets(texts, width)))
                starts = _run_starts(shingles)
                counts = np.diff(starts, append=len(shingles))
                yield pa.record_batch(
                    {"shingle": shingles[starts], "documents": counts}
                ).filter(counts > 1)

    configure_workers(df.sparkSession)
    counts = materialize(
        df.select("text")
        .mapInArrow(count_shingles, "shingle long, documents long")
        .groupBy("shingle")
        .agg(F.sum("documents").alias("documents"))
    )
    # Derive the cut-off from a histogram. A top-k sort would send ``limit`` rows from every task to a single one.
    bucket = F.floor(8 * F.log2("documents"))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        b
        for (b, _), total in zip(histogram, accumulate(size for _, size in histogram))
        if total <= limit
    ]
    return _FrequentShingles(
        *map(
            as_numpy,
            counts.filter(bucket.isin(top_buckets))
            .toArrow()
            .sort_by("shingle")
            .columns,
        )
    )


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(list(map(len, arrays))), np.concatenate(arrays)
    )


def prefix_probes(ordered_shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hash enough of a set's leading adjacent pairs to include the first pair shared with any similar set.

    Up to ``100 - percent`` percent of the shingles may be missing from the other set, and each breaks two pairs.
    Shingles unique to the other set count against the same mismatch budget, but break fewer pairs.
    """
    num_probes = 2 * len(ordered_shingles) * (100 - percent) // 100 + 1
    prefix = np.append(ordered_shingles, 0)[: num_probes + 1].view(np.uint64)
    return (prefix[:-1] ^ prefix[1:] * ROLLING_HASH_BASE).view(np.int64)


def _build_probe_profiles(
    texts: pa.Array, width: int, percent: int, frequent: _FrequentShingles
) -> dict[str, pa.Array]:
    """Return each text's shingle count and probes, split into ``rare`` (containing a rare shingle) and ``common``."""
    shingle_sets = build_shingle_sets(texts, width)
    rare, common = [], []
    for shingles in shingle_sets:
        is_frequent, positions = _search_sorted(frequent.shingles, shingles)
        suffix = shingles[is_frequent][
            np.argsort(frequent.documents[positions], kind="stable")
        ]
        probes = prefix_probes(
            np.concatenate([shingles[~is_frequent], suffix]), percent
        )
        rare.append(probes[: len(shingles) - len(suffix)])
        common.append(probes[len(shingles) - len(suffix) :])
    return {
        "n_shingles": pa.array(map(len, shingle_sets)),
        "rare": _to_list_array(rare),
        "common": _to_list_array(common),
    }


def _build_postings(profiles: DataFrame, items: DataFrame) -> DataFrame:
    """Assign each item to its posting lists.

    A rare probe occurs in few documents, so a window finds the minimum id in a single shuffle. A common probe may
    occur in a large share of the corpus, so those are aggregated first and then joined to avoid skew.
    """
    rare, common = (
        profiles.select("id", F.explode(kind).alias("probe"))
        for kind in ("rare", "common")
    )
    aggregates = {"list": F.min("id"), "holders": F.count("*")}
    rare = rare.withColumns(
        {
            name: expr.over(Window.partitionBy("probe"))
            for name, expr in aggregates.items()
        }
    )
    probe_stats = common.groupBy("probe").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    postings = (
        rare.unionByName(lookup_join(common, probe_stats, "probe"))
        .filter("holders > 1")
        .select("id", "list")
        .distinct()
    )
    return postings.join(items, "id").withColumn(
        "load", F.greatest("n_shingles", F.lit(_MIN_LOAD))
    )


def _count_overlaps(
    shingle_sets: Sequence[np.ndarray], rows: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size between each of a leaf's ``rows`` and each of ``candidates``."""
    row_sets = [shingle_sets[row] for row in rows]
    shingles, positions = np.unique(np.concatenate(row_sets), return_inverse=True)
    membership = np.zeros((len(shingles), len(rows)), bool)
    membership[positions, np.repeat(np.arange(len(rows)), list(map(len, row_sets)))] = (
        True
    )
    return np.column_stack(
        [
            membership[_search_sorted(shingles, shingle_sets[i])[1]].sum(axis=0)
            for i in candidates
        ]
    )


def _find_links(tile: Tile, width: int, percent: int) -> Iterator[Pairs]:
    if not len(tile.left) or not len(tile.right):
        return
    shingle_sets = build_shingle_sets(tile.items["text"].combine_chunks(), width)
    vectors = build_count_vectors(shingle_sets)
    sizes = vectors.sum(axis=1)
    tree = Node.build(vectors, tile.right)
    for leaf in (
        tree if tile.is_one_chunk else Node.build(vectors, tile.left)
    ).leaves():
        if not (
            nearby_rows := [other.rows for other in tree.leaves_near(leaf, percent)]
        ):
            continue
        rows, columns = leaf.rows, np.concatenate(nearby_rows)
        is_candidate = np.hstack(
            [
                may_meet_threshold(vectors[rows], vectors[other], percent)
                for other in nearby_rows
            ]
        )
        is_candidate &= tile.owns(rows, columns)
        if (column_mask := is_candidate.any(axis=0)).any():
            candidates = columns[column_mask]
            similar = meets_jaccard_threshold(
                _count_overlaps(shingle_sets, rows, candidates),
                sizes[rows, None],
                sizes[candidates],
                percent,
            )
            row_idx, candidate_idx = np.nonzero(similar & is_candidate[:, column_mask])
            yield rows[row_idx], candidates[candidate_idx]


def group_by_jaccard_similarity(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    recurring_shingles: int = 500_000,
    chunk_shingles: int = 500_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link all documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Text is tokenised on ASCII whitespace and ASCII-lowercased. Returns one row per document: the integer ``key``,
    ``n_shingles``, ``component_id`` (the minimum key in its connected component), ``n_links`` (the number of other
    rows linked directly) and ``kept`` (whether its key is that minimum). ``recurring_shingles`` limits the broadcast
    size, at 16 bytes per shingle, and ``chunk_shingles`` limits task memory; neither changes the result.

    Exact duplicates are collapsed before comparison, but counting the links in a near-duplicate cluster requires
    comparing all its pairs. Disabling ``count_links`` avoids that cost and omits ``n_links``; the groups are the same.

    Null, empty or blank texts have no shingles and are never linked. Rows with a null key are never linked either,
    and are kept with a null component. Long texts are not truncated, and the threshold is inclusive.
    Repeated rows count as exact duplicates and are all returned. Empty input gives empty output. All other columns
    are dropped, regardless of name.
    """
    if width < 1 or not 50 < percent <= 100:
        raise ValueError("width must be positive, and percent above 50 and at most 100")
    spark = documents.sparkSession
    df = documents.select(
        quoted(key).cast("long").alias("id"), quoted(text).cast("string").alias("text")
    )
    df = df.withColumn("fingerprint", fingerprint(F.col("text")))

    def build_groups() -> DataFrame:
        frequent_broadcast = spark.sparkContext.broadcast(
            _find_frequent_shingles(df, width, recurring_shingles)
        )
        metrics_df = with_text_metrics(
            df,
            lambda texts: _build_probe_profiles(
                texts, width, percent, frequent_broadcast.value
            ),
            "n_shingles long, rare array<long>, common array<long>",
            "text",
        )
        can_link = F.isnotnull("id") & (F.col("n_shingles") > 0)
        profiles = materialize(
            metrics_df.drop("text").withColumn(
                "fingerprint", F.when(can_link, F.col("fingerprint"))
            )
        )
        items = materialize(deduplicate_items(profiles, "n_shingles"))
        postings = materialize(_build_postings(profiles.filter(can_link), items))
        comparator = TileComparator(
            df, partial(_find_links, width=width, percent=percent), chunk_shingles
        )
        reports = (
            comparator.all_links(postings)
            if count_links
            else comparator.connecting_links(postings)
        )
        grouped = with_groups(
            profiles.select("id", "fingerprint", "n_shingles"), items, reports
        )
        return grouped.select(
            F.col("id").alias(key),
            "n_shingles",
            "component_id",
            *["n_links"] * count_links,
            "kept",
        )

    return materialize_steps(spark, build_groups)


def drop_near_duplicates(
    documents: DataFrame, groups: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Keep the document with the lowest key in each of the ``groups``, preserving all columns.

    If several rows share that key, one is chosen by content hash. All rows with a null key are kept.
    """
    key_stats = groups.groupBy(quoted(key).alias("id")).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_keys = key_stats.filter("id IS NOT NULL AND (NOT kept OR rows > 1)")
    wrapped_df = wrap_rows(documents, id=quoted(key))
    deduped_df = lookup_join(wrapped_df, duplicate_keys, "id", "left_anti")
    if not (tied_keys := duplicate_keys.filter("kept")).isEmpty():
        first_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduped_df = deduped_df.unionByName(
            filter_by_keys(wrapped_df, tied_keys.select("id"))
            .groupBy("id")
            .agg(first_row)
        )
    return unwrap_rows(deduped_df)
