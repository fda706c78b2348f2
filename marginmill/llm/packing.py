"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

The algorithm follows Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
Each task packs its partition in a streaming pass, which avoids a shuffle and roughly preserves input order.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginmill.llm.frames import quoted
from marginmill.llm.texts import lengths_to_offsets, configure_workers, iter_text_slices
from marginmill.llm.tokenizing import encoder_for, pack_token_ids
from marginmill.scratch import materialize

_PIECE_SCHEMA = (
    "piece int, start long, length long, ids binary, sequence_id long, offset long"
)
_SEQUENCES_PER_TASK = 1 << 36


class OpenBins:
    """Tracks up to ``max_open_bins`` partially filled sequences, indexed by free space.

    Bit ``n`` of the ``_spaces`` bitmask is set when an open bin has room for exactly ``n`` more tokens, so the
    best fit for a piece is the lowest set bit at or above its length.
    """

    def __init__(self, capacity: int, max_open_bins: int, first_id: int = 0):
        self._capacity = capacity
        self._limit = max_open_bins
        self._next_id = first_id
        self._by_space: dict[int, list[int]] = {}
        self._spaces = self._count = 0

    def _take_tightest(self, min_space: int) -> tuple[int, int]:
        candidate_mask = self._spaces >> min_space
        free_space = min_space + (candidate_mask & -candidate_mask).bit_length() - 1
        bins = self._by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._count -= 1
        return bins.pop(), free_space

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        if self._count == self._limit:
            # Permanently close the fullest bin to stay within the limit.
            self._take_tightest(1)
        self._by_space.setdefault(free_space, []).append(bin_id)
        self._spaces |= 1 << free_space
        self._count += 1

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting bin, or a new bin if none fits, and return the bin ID and offset."""
        if self._spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            bin_id, free_space = self._next_id, self._capacity
            self._next_id += 1
        if free_space > length:
            self._keep_open(bin_id, free_space - length)
        return bin_id, self._capacity - free_space


def _cut(doc_lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Return each piece's document index, piece index, start and length. Only a first piece can be partial."""
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return doc_indices, piece_indices.astype(np.int32), starts, ends - starts


def _place_longest_first(bins: OpenBins, lengths: np.ndarray) -> np.ndarray:
    """Place pieces longest first so short ones fill the gaps. Return a 2 x N array of sequence IDs and offsets."""
    order = np.argsort(-lengths, kind="stable")
    placements = np.empty((2, len(lengths)), np.int64)
    placements[:, order] = np.transpose(
        [bins.place(length) for length in lengths[order].tolist()]
    )
    return placements


def default_tokenizer_path() -> Path:
    """Return the path to the 50k byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = 1024,
    open_bins: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than ``capacity`` are split:
    the first piece holds the remainder and the rest are full. The output columns are ``key``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length``, ``ids`` (little-endian 32-bit),
    ``sequence_id`` and ``offset`` (contiguous from 0). Each sequence is built by a single task, so a task retry
    replaces whole sequences.

    Null or empty text is encoded as just ``end_id``. Null keys and duplicate rows are packed normally; pieces of
    equal length are placed in input order. Empty input produces empty output. All other columns are dropped,
    regardless of name.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    configure_workers(documents.sparkSession)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_broadcast.value)
        bins = OpenBins(
            capacity, open_bins, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        )
        for batch in batches:
            for texts, keys in iter_text_slices(*batch.columns):
                token_ids, offsets = encoder.encode(texts)
                token_ids = np.insert(token_ids, offsets[1:], end_id)
                doc_indices, piece_indices, starts, lengths = _cut(
                    np.diff(offsets) + 1, capacity
                )
                pieces = pack_token_ids(token_ids, lengths_to_offsets(lengths)).cast(
                    pa.binary()
                )
                columns = [
                    keys.take(doc_indices),
                    piece_indices,
                    starts,
                    lengths,
                    pieces,
                    *_place_longest_first(bins, lengths),
                ]
                yield pa.record_batch(columns, schema.names)

    input_df = documents.select(quoted(text).cast("string"), quoted(key))
    schema = StructType([input_df.schema[1], *StructType.fromDDL(_PIECE_SCHEMA)])
    return input_df.mapInArrow(pack_partition, schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, ``ids`` and the ``offsets`` where attention should reset.

    Pieces are materialized first so the shuffle cannot mix output from two attempts of a task whose input order
    changed.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (
        materialize(pieces.select("sequence_id", "offset", "ids"))
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
