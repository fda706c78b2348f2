"""Repetition quality rules based on how much of a text is covered by duplicate n-grams and lines.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. Each row is processed independently.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.llm.frames import wrap_rows, quoted, unwrap_rows
from marginmill.llm.texts import (
    ROLLING_HASH_BASE,
    Tokens,
    lengths_to_offsets,
    with_text_metrics,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy.

    The two base rules use word counts: a text needs at least ``min_words`` words, with at most
    ``max_repeat_percent`` percent of them in repeated n-grams of length ``window``. ``max_coverage`` maps n-gram
    length to the maximum fraction of word characters covered by repeated n-grams. Every occurrence counts,
    including the first, so a header repeated as a footer is counted twice; the defaults allow for this.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.8, 3: 0.6, 5: 0.4, 10: 0.35}
    )
    max_line_coverage: float = 0.2

    def __post_init__(self):
        if min([self.window, *self.max_coverage]) < 2:
            raise ValueError("an n-gram has two words or more")


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    same_as_next = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[same_as_next]] = is_duplicate[order[same_as_next + 1]] = True
    return is_duplicate


def _find_repeated_ngrams(
    words: Tokens, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length from 2 to ``max_length`` with the start indices of n-grams repeated within their text.

    Hashes are seeded with the text index, so a single sort handles all texts. A repeated n-gram must have a
    repeated prefix, so each iteration extends the rolling hash only for the previous iteration's matches.
    """
    word_hashes = words.hashes()
    starts = np.arange(len(word_hashes))
    text_ends = words.offsets[1:][words.owners]
    rolling_hashes = words.owners.astype(np.uint64) * ROLLING_HASH_BASE + word_hashes
    for length in range(2, max_length + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * ROLLING_HASH_BASE
            + word_hashes[starts + (length - 1)]
        )
        is_duplicate = _duplicate_mask(rolling_hashes)
        starts = starts[is_duplicate]
        rolling_hashes = rolling_hashes[is_duplicate]
        yield length, starts


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Tokens.lines(texts)
    lengths = lines.lengths()
    is_duplicate = np.ones(len(lengths), bool)
    is_duplicate[
        np.unique(
            lines.owners * len(lines.vocabulary) + lines.codes, return_index=True
        )[1]
    ] = False
    return {
        "n_dup_lines": lines.total(is_duplicate),
        "line_coverage": lines.total(lengths * is_duplicate)
        / np.maximum(lines.total(lengths), 1),
    }


def _compute_repetition_metrics(
    texts: pa.Array, window: int, lengths: Sequence[int]
) -> dict[str, np.ndarray]:
    words = Tokens.words(texts)
    char_offsets = lengths_to_offsets(words.lengths())
    word_chars = np.diff(char_offsets[words.offsets])
    symbol_counts = words.spread(
        pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.total(symbol_counts),
    }
    for length, starts in _find_repeated_ngrams(words, max([window, *lengths])):
        # Truncate each n-gram at the start of the next to avoid double-counting overlapping words.
        ends = np.minimum(starts + length, np.append(starts[1:], len(words.codes)))
        if length == window:
            metrics["n_repeat_words"] = words.total_at(starts, ends - starts)
        if length in lengths:
            covered_chars = words.total_at(
                starts, char_offsets[ends] - char_offsets[starts]
            )
            metrics[f"coverage_{length}"] = covered_chars / np.maximum(word_chars, 1)
    return metrics | _compute_line_metrics(texts)


def _first_failed_rule(rules: Mapping[str, Column]) -> Column:
    return F.coalesce(*[F.when(failed, name) for name, failed in rules.items()])


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics and a pass/fail result to every document.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and ``SYMBOL_PATTERN`` matches.
    ``n_dup_lines`` counts lines that duplicate an earlier line, and ``line_coverage`` is their fraction of the
    characters. See ``RepetitionRules`` for ``n_repeat_words`` and ``coverage_<n>``. ``base_failed`` is true if a
    base rule fails, ``reason`` names the first failed rule, and ``kept`` is true if all rules pass.

    Null or empty text scores 0 on every metric and fails as ``too_short``. Long texts are not truncated. A metric
    equal to its threshold passes. Duplicate rows are evaluated independently, and empty input produces empty
    output. Other columns, including their nulls, are preserved unless overwritten by a result column.
    """
    thresholds = {"line_coverage": rules.max_line_coverage}
    thresholds |= {
        f"coverage_{length}": threshold
        for length, threshold in sorted(rules.max_coverage.items())
    }
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in thresholds),
        ]
    )
    compute_metrics = partial(
        _compute_repetition_metrics,
        window=rules.window,
        lengths=tuple(rules.max_coverage),
    )
    base_rules = {
        "too_short": F.col("n_words") < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * F.col("n_words"),
    }
    reason = _first_failed_rule(
        base_rules
        | {name: F.col(name) > threshold for name, threshold in thresholds.items()}
    )
    evaluated_df = with_text_metrics(
        wrap_rows(documents, text=quoted(text)), compute_metrics, schema, "text"
    ).withColumns(
        {
            "base_failed": _first_failed_rule(base_rules).isNotNull(),
            "kept": reason.isNull(),
            "reason": reason,
        }
    )
    return unwrap_rows(
        evaluated_df, *COUNT_COLUMNS, "base_failed", "kept", "reason", *thresholds
    )
