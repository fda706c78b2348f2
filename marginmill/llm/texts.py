"""Utilities for processing text with NumPy inside Spark tasks, in slices of a few megabytes."""

import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# Intermediate arrays use roughly 20 times the memory of the text slice they are built from.
SLICE_BYTES = 3 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Odd multiplier for the polynomial rolling hash over words, modulo 2 ** 64.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def configure_workers(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``SLICE_BYTES``, unless the session already sets a limit.

    Also add this package to the workers' ``PYTHONPATH``, in case it runs from a shared checkout and is not installed.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_text_slices(
    texts: pa.Array, *other_columns: pa.Array
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield row-aligned column slices with about ``SLICE_BYTES`` of whole texts. Null texts become empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    slice_ids = (
        lengths_to_offsets(as_numpy(pc.binary_length(texts)))[:-1] // SLICE_BYTES
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    ):
        yield tuple(column[start:end] for column in (texts, *other_columns))


def with_text_metrics(
    df: DataFrame,
    compute_metrics: Callable[..., Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    *input_columns: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_metrics`` to each slice of ``input_columns`` (text first).

    Only the input columns are sent to Python, and only once, regardless of downstream filters on the new columns.
    """
    configure_workers(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_batch_metrics(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for column_slices in iter_text_slices(*columns):
            metrics = compute_metrics(*column_slices)
            values = [
                pa.array(metrics[field.name]).cast(field.type) for field in fields
            ]
            chunks.append(pa.StructArray.from_arrays(values, fields=fields))
        return pa.concat_arrays(chunks)

    return df.select(
        "*",
        F.inline(
            F.array(F.arrow_udf(compute_batch_metrics, return_type)(*input_columns))
        ),
    )


@dataclass(frozen=True)
class Tokens:
    """The dictionary-encoded words or lines of a batch of texts, in order.

    Token ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. Values that depend only on the
    token string are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def _of(cls, token_lists: pa.Array) -> "Tokens":
        encoded = token_lists.flatten().dictionary_encode()
        codes = as_numpy(encoded.indices)
        text_indices = as_numpy(pc.list_parent_indices(token_lists))
        is_blank = (
            as_numpy(pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)))
            == 0
        )
        if is_blank.any():
            non_blank_mask = ~is_blank[codes]
            codes = codes[non_blank_mask]
            text_indices = text_indices[non_blank_mask]
        return cls(
            encoded.dictionary,
            codes,
            text_indices,
            np.searchsorted(text_indices, np.arange(len(token_lists) + 1)),
        )

    @classmethod
    def words(cls, texts: pa.Array) -> "Tokens":
        """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
        return cls._of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Tokens":
        """Split texts on line feeds, dropping blank lines."""
        return cls._of(pc.split_pattern(texts, "\n"))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Look up each token's value in an array with one value per vocabulary entry."""
        return as_numpy(vocabulary_values)[self.codes]

    def lengths(self) -> np.ndarray:
        return self.spread(pc.utf8_length(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is deterministic across tasks."""
        vocabulary_bytes = as_numpy(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary_bytes), np.uint64, len(vocabulary_bytes)
        )[self.codes]

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(token_values)[self.offsets])

    def total_at(
        self, token_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the tokens at ``token_indices`` for each text, or sum their ``weights`` if given."""
        return np.bincount(
            self.owners[token_indices], weights, len(self.offsets) - 1
        ).astype(np.int64)
