"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

import json
import string
from base64 import b64decode, b64encode
from collections import defaultdict
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginmill.files import read_json, write_json
from marginmill.llm.frames import wrap_rows, is_sample_candidate, quoted, unwrap_rows
from marginmill.llm.texts import as_numpy, lengths_to_offsets, with_text_metrics

UNDETERMINED = "und"

# Compress in windows; otherwise a long text would mostly back-reference itself rather than the dictionary.
_WINDOW_BYTES = 4096
# zstandard stores a block uncompressed unless it saves enough bytes, so very short texts would tie in all languages.
# This padding makes every window compressible, and costs the same with any dictionary.
_PADDING = b" " + bytes(64)
_PASSAGE_CHARS = 1024
_IGNORED_BYTES = (string.digits + string.punctuation).encode()
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and strip digits and punctuation, which carry little language signal."""
    lowercased = as_numpy(pc.utf8_lower(texts).cast(pa.large_binary()))
    return [
        text.translate(_WHITESPACE_TO_SPACES, _IGNORED_BYTES) for text in lowercased
    ]


def train_dictionaries(
    labelled_df: DataFrame,
    sample_rows: int = 256,
    dictionary_bytes: int = 128 << 10,
    max_languages: int = 500,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language from passages of at most ``sample_rows`` of its documents.

    Documents and passage offsets are sampled by hash, and duplicates count once. Languages are ordered by
    descending frequency, then by name. Rows with a null language or no letters are skipped, and the result is
    empty if no usable rows remain. To bound the broadcast size, raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    df = labelled_df.select(
        quoted(key), quoted(language).cast("string"), quoted(text)
    ).toDF("key", "language", "text")
    df = df.dropna(subset="language")
    counts = dict(df.groupBy("language").count().limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(f"{language} has more than {max_languages} values")
    language_row_count = F.from_json(F.lit(json.dumps(counts)), "map<string, long>")[
        F.col("language")
    ]
    start = (
        F.pmod(
            "draw", F.greatest(F.length("text") - _PASSAGE_CHARS + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    sample = (
        df.filter(
            is_sample_candidate(
                F.xxhash64("key", "text"), sample_rows, language_row_count
            )
            & F.col("text").rlike(r"\p{L}")
        )
        .withColumn("draw", F.xxhash64("text"))
        .select(
            "language",
            "draw",
            F.substring("text", start, _PASSAGE_CHARS).alias("passage"),
        )
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("language").orderBy("draw", "passage")
            ),
        )
        .filter(F.col("place") <= sample_rows)
        .collect()
    )
    sample.sort()
    passages = defaultdict(list)
    for row, passage in zip(
        sample, _normalize_texts(pa.array([row.passage for row in sample], pa.string()))
    ):
        passages[row.language].append(passage)
    sorted_languages = sorted(passages, key=lambda name: (-counts[name], name))
    return {
        name: b" ".join(passages[name])[:dictionary_bytes] for name in sorted_languages
    }


def save_dictionaries(
    spark: SparkSession, dictionaries: Mapping[str, bytes], path: str
) -> None:
    """Write dictionaries to a new JSON file, preserving order, for reuse on datasets without language labels."""
    write_json(
        spark,
        path,
        {name: b64encode(content).decode() for name, content in dictionaries.items()},
    )


def load_dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {
        name: b64decode(content) for name, content in read_json(spark, path).items()
    }


@lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[bytes, ...],
) -> list[zstandard.ZstdCompressor]:
    # Parameters depend on dictionary size, so use those of the largest to give all compressors equal search effort.
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_WINDOW_BYTES,
        dict_size=max(map(len, dictionaries)),
        min_match=4,
        write_content_size=False,
    )
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    return compressors


def _compressed_sizes(
    texts: list[bytes], dictionaries: tuple[bytes, ...]
) -> np.ndarray:
    """Return compressed sizes in bytes, with one row per text and one column per dictionary."""
    starts = [range(0, len(text), _WINDOW_BYTES) for text in texts]
    windows = [
        text[start : start + _WINDOW_BYTES] + _PADDING
        for text, offsets in zip(texts, starts)
        for start in offsets
    ]
    bounds = lengths_to_offsets(list(map(len, starts)))
    window_sizes = (
        [len(compressor.compress(window)) for window in windows]
        for compressor in _build_compressors(dictionaries)
    )
    return np.column_stack(
        [np.diff(lengths_to_offsets(sizes)[bounds]) for sizes in window_sizes]
    )


def _classify(
    texts: pa.Array, dictionaries: Mapping[str, bytes]
) -> dict[str, np.ndarray]:
    if not dictionaries:
        return {
            "lang_pred": np.full(len(texts), UNDETERMINED),
            "score": np.zeros(len(texts)),
        }
    # Include an empty dictionary as a baseline; otherwise text in an unknown language could get a margin by chance.
    sizes = _compressed_sizes(_normalize_texts(texts), (*dictionaries.values(), b""))
    lang_sizes = sizes[:, :-1]
    runner_up_size = np.partition(sizes, 1, axis=1)[:, 1]
    has_letter = as_numpy(pc.match_substring_regex(texts, r"\pL"))
    return {
        "lang_pred": np.where(
            has_letter,
            np.array(list(dictionaries), object)[lang_sizes.argmin(axis=1)],
            UNDETERMINED,
        ),
        "score": has_letter
        * (runner_up_size - lang_sizes.min(axis=1))
        / np.maximum(runner_up_size, 1),
    }


def identify_language(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every document.

    ``lang_pred`` is the language whose dictionary compresses the full text to the fewest bytes. ``score`` is its
    margin, from 0 to 1: the fraction of bytes saved over the runner-up, which may be the empty-dictionary baseline. A
    margin below ``min_margin`` is not ``accepted``, as with evenly mixed texts and those that no dictionary helps
    compress. For very short texts, a single byte is enough of a margin, so they may be accepted by chance.

    If a text is null, empty or has no letters, or there are no dictionaries, the result is ``und`` with
    score 0 and is not accepted. Ties resolve to the first listed language, with score 0. Duplicate rows are
    classified independently, and empty input gives empty output. Other columns pass through, including nulls,
    unless overwritten by an output column of the same name.
    """
    dictionaries_broadcast = documents.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )
    classified = with_text_metrics(
        wrap_rows(documents, text=quoted(text)),
        lambda texts: _classify(texts, dictionaries_broadcast.value),
        "lang_pred string, score double",
        "text",
    )
    accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_margin)
    return unwrap_rows(
        classified.withColumn("accepted", accepted), "lang_pred", "score", "accepted"
    )
