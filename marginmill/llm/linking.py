"""From inverted lists to duplicate groups, for any measure of similarity, without ever writing out the pairs.

Rows of equal content are one *item*: an ``id`` (their lowest), a ``fingerprint`` and a number of ``copies``.
An index puts each item on a few lists, and only items on a common list are compared. A long list is cut into
chunks, and each pair of chunks is a *tile* of bounded size that a task compares on its own. A tile reports, per
item, how many links it found and the lowest id that they lead to; connected components do the rest.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marginmill.llm.frames import get_shuffle_partitions
from marginmill.llm.texts import as_numpy, lengths_to_offsets, configure_workers
from marginmill.operators.components import connected_components
from marginmill.operators.joins import lookup_join
from marginmill.scratch import materialize

Pairs = tuple[np.ndarray, np.ndarray]

_ITEM_COLUMNS = ["id", "fingerprint"]
_POSTING_COLUMNS = [*_ITEM_COLUMNS, "copies", "load", "list"]
_FINGERPRINT_TYPE = pa.struct({"high": pa.int64(), "low": pa.int64()})
_REPORT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "fingerprint": _FINGERPRINT_TYPE,
        "root": pa.int64(),
        "links": pa.int64(),
    }
)


class ShortLists:
    """A short list of distinct numbers for each row of a tile."""

    def __init__(self, lists: pa.ChunkedArray, below: int | None = None):
        values = as_numpy(pc.list_flatten(lists))
        owners = as_numpy(pc.list_parent_indices(lists))
        if below is not None:
            values, owners = values[values < below], owners[values < below]
        distinct, self._codes = np.unique(values, return_inverse=True)
        self._distinct = len(distinct)
        self._lengths = np.bincount(owners, minlength=len(lists))
        self._starts = lengths_to_offsets(self._lengths)

    def _by_place(self, rows: np.ndarray) -> Iterator[Pairs]:
        """For each place in the lists, which of ``rows`` have an entry there, and those entries."""
        lengths = self._lengths[rows]
        starts = self._starts[rows]
        for place in range(lengths.max(initial=0)):
            filled = np.flatnonzero(lengths > place)
            yield filled, self._codes[starts[filled] + place]

    def shared(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """How many entries each of ``rows`` has in common with each of ``columns``."""
        count_type = np.min_scalar_type(self._lengths.max(initial=0))
        holders = np.zeros((self._distinct, len(columns)), count_type)
        for filled, entries in self._by_place(columns):
            holders[entries, filled] = 1
        counts = np.zeros((len(rows), len(columns)), count_type)
        for filled, entries in self._by_place(rows):
            counts[filled] += holders[entries]
        return counts


@dataclass(frozen=True)
class Tile:
    """The ``items`` of two chunks of a list, by id. ``left`` and ``right`` index them, and may be the same chunk."""

    items: pa.Table
    left: np.ndarray
    right: np.ndarray
    is_one_chunk: bool
    earlier_lists: ShortLists

    @classmethod
    def of(cls, items: pa.Table) -> "Tile":
        items = items.sort_by("id")
        number, low, high = (items[name][0].as_py() for name in ("list", "low", "high"))
        left, right = (
            np.flatnonzero(as_numpy(items["chunk"]) == chunk) for chunk in (low, high)
        )
        return cls(
            items, left, right, low == high, ShortLists(items["lists"], below=number)
        )

    def owns(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Which pairs are this tile's to compare. Each pair belongs to the first list that holds both items."""
        owned = self.earlier_lists.shared(rows, columns) == 0
        return owned & (rows[:, None] < columns) if self.is_one_chunk else owned


def _union_roots(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Union-find on arrays: afterwards, linked rows have the lowest row that they can reach as their root."""
    while (apart := roots[one] != roots[other]).any():
        one = roots[one[apart]]
        other = roots[other[apart]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(above := roots[roots], roots):
            roots[:] = above


def _summarize_tile(
    tile: Tile, find_links: Callable[[Tile], Iterator[Pairs]]
) -> pa.Table:
    items = tile.items
    copies = as_numpy(items["copies"])
    roots = np.arange(len(items))
    links = np.zeros(len(items), np.int64)
    for one, other in find_links(tile):
        np.add.at(links, one, copies[other])
        np.add.at(links, other, copies[one])
        _union_roots(roots, one, other)
    report = pa.table(
        [items["id"], items["fingerprint"], items["id"].take(roots), links],
        schema=_REPORT_SCHEMA,
    )
    return report.filter(links > 0)


def deduplicate_items(rows: DataFrame, *numbers: str) -> DataFrame:
    """The items among ``rows``. ``numbers`` are further columns on which all copies agree."""
    return (
        rows.where(F.isnotnull("fingerprint"))
        .groupBy("fingerprint", *numbers)
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )


def _find_components(reports: DataFrame) -> DataFrame:
    return connected_components(reports, "id", "root").withColumnRenamed("node", "id")


def _find_shared_posting_lists(postings: DataFrame, chunk_load: int) -> DataFrame:
    """The lists of two or more items, with the number of ``chunks`` into which each is cut."""
    return (
        postings.groupBy("list")
        .agg(
            F.count("*").alias("items"),
            F.ceil(F.sum("load") / chunk_load).alias("chunks"),
        )
        .where("items > 1")
        .select("list", F.least("items", "chunks").alias("chunks"))
    )


def _with_chunk(postings: DataFrame, shared_lists: DataFrame) -> DataFrame:
    return lookup_join(postings, shared_lists, "list").withColumn(
        "chunk", F.pmod(F.xxhash64("fingerprint"), "chunks")
    )


def _group_by_tile(routed: DataFrame) -> GroupedData:
    """Send each posting to the tiles of its chunk with the chunks ``first`` to ``last`` of its list."""
    configure_workers(routed.sparkSession)
    return (
        routed.withColumn("facing", F.explode(F.sequence("first", "last")))
        .withColumns(
            {"low": F.least("chunk", "facing"), "high": F.greatest("chunk", "facing")}
        )
        .drop("first", "last", "facing")
        # A tile's work is out of proportion to its bytes, so small partitions must not be merged.
        .repartition(get_shuffle_partitions(routed), "list", "low", "high")
        .groupBy("list", "low", "high")
    )


def prefilter_postings(
    postings: DataFrame, may_link: Callable[[Tile], np.ndarray], chunk_load: int
) -> DataFrame:
    """The postings that are worth a ``Comparison``: those that ``may_link`` flags in any tile.

    Here a posting carries all its item's ``lists``, and a sketch that is much smaller than the content. No link is
    lost as long as ``may_link`` flags both ends of every link that its tile owns.
    """

    def flagged(items: pa.Table) -> pa.Table:
        tile = Tile.of(items)
        return tile.items.select(_POSTING_COLUMNS).filter(may_link(tile))

    # Once stored, the lists have a known size. If that is small, the sketches aren't shuffled for this join.
    chunked = _with_chunk(
        postings, materialize(_find_shared_posting_lists(postings, chunk_load))
    )
    tiles = _group_by_tile(
        chunked.withColumns({"first": F.lit(0), "last": F.col("chunks") - 1}).drop(
            "chunks"
        )
    )
    return materialize(
        tiles.applyInArrow(flagged, postings.select(_POSTING_COLUMNS).schema).distinct()
    )


@dataclass(frozen=True)
class TileComparator:
    """Runs ``find_links`` on tiles, and stores what they report.

    Its methods take ``postings``, a row per item and ``list`` with the item's ``load``; the loads in a chunk add
    up to about ``chunk_load`` at most. ``contents`` has ``id``, ``fingerprint`` and what ``find_links`` needs,
    and only goes to the tiles for items that share a list.
    """

    contents: DataFrame
    find_links: Callable[[Tile], Iterator[Pairs]]
    chunk_load: int

    def _chunked(self, postings: DataFrame) -> DataFrame:
        return _with_chunk(
            postings, _find_shared_posting_lists(postings, self.chunk_load)
        )

    def _run(self, chunked: DataFrame, first: Column, last: Column) -> DataFrame:
        """Compare each posting with those in the chunks ``first`` to ``last`` of its list."""
        route = F.struct("list", "chunk", first.alias("first"), last.alias("last"))
        routes = chunked.groupBy(*_ITEM_COLUMNS).agg(
            F.max("copies").alias("copies"), F.collect_list(route).alias("routes")
        )
        tiles = _group_by_tile(
            self.contents.join(routes, _ITEM_COLUMNS)
            .dropDuplicates(_ITEM_COLUMNS)
            .select(
                *self.contents.columns,
                "copies",
                F.col("routes.list").alias("lists"),
                F.inline("routes"),
            )
        )
        find_links = self.find_links
        schema = from_arrow_schema(_REPORT_SCHEMA)
        return materialize(
            tiles.applyInArrow(
                lambda items: _summarize_tile(Tile.of(items), find_links), schema
            )
        )

    def all_links(self, postings: DataFrame) -> DataFrame:
        """Find every link once. For a crowd of near copies, that takes work in the square of its size."""
        return self._run(self._chunked(postings), F.lit(0), F.col("chunks") - 1)

    def connecting_links(self, postings: DataFrame) -> DataFrame:
        """Find enough links to give the same groups as ``all_links``, with work in proportion to a crowd's size.

        Each chunk first meets only its neighbours, which connects most of a crowd. A list's largest group then
        has nothing more to gain from itself, so only the items outside it go on to meet all others.
        """
        chunk, chunks, spare = map(F.col, ("chunk", "chunks", "spare"))
        chunked = materialize(self._chunked(postings))
        reports = self._run(
            chunked, F.greatest(chunk - 1, F.lit(0)), F.least(chunk + 1, chunks - 1)
        )
        if (unfinished := chunked.where(chunks > 2)).isEmpty():
            return reports
        labelled = unfinished.join(_find_components(reports), "id", "left")
        labelled = labelled.withColumn("group", F.coalesce("component", "id"))
        outside = F.ceil((F.sum("load") - F.max("load")) / self.chunk_load).alias(
            "spare"
        )
        crowds = (
            labelled.groupBy("list", "group")
            .agg(F.sum("load").alias("load"))
            .groupBy("list")
            .agg(F.max_by("group", F.struct("load", "group")).alias("crowd"), outside)
            .where(spare > 0)
        )
        in_crowd = F.col("group") == F.col("crowd")
        moved = F.when(in_crowd, chunk).otherwise(
            chunks + F.pmod(F.xxhash64("fingerprint"), spare)
        )
        regrouped = lookup_join(labelled, crowds, "list").withColumn("chunk", moved)
        return reports.union(
            self._run(
                regrouped, F.when(in_crowd, chunks).otherwise(0), chunks + spare - 1
            )
        )


def with_groups(rows: DataFrame, items: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``rows``. A row without a fingerprint stands alone."""
    links = reports.groupBy("fingerprint").agg(F.sum("links").alias("links"))
    verdicts = (
        items.join(links, "fingerprint", "left")
        .join(_find_components(reports), "id", "left")
        .select(
            "fingerprint",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linkable = lookup_join(
        rows.where(F.isnotnull("fingerprint")), verdicts, "fingerprint"
    )
    alone = rows.where(F.isnull("fingerprint")).withColumns(
        {"n_links": F.lit(0), "component_id": F.col("id")}
    )
    return linkable.unionByName(alone).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    )
