import random
import re
from collections import Counter

import pytest

from marginmill.llm.repetition import RepetitionRules, evaluate_repetition
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_key,
    documents,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)


def words_in_repeated_ngrams(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [words[position] for position in positions]


def reference_repetition_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_chars = len("".join(words))
    line_chars = len("".join(lines))
    n_repeat_words = len(words_in_repeated_ngrams(words, 8))
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
        "line_coverage": (line_chars - len("".join(set(lines)))) / max(line_chars, 1),
        **{
            f"coverage_{n}": len("".join(words_in_repeated_ngrams(words, n)))
            / max(word_chars, 1)
            for n in (2, 3, 5, 10)
        },
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "bé ", "a\n", "#c\t", "\n"]
    noisy_texts = [
        "".join(rng.choices(fragments, [9, 3, 1, 1, 1], k=rng.randrange(150)))
        for _ in range(200)
    ]
    long_text = f"{prose(1, 60_000)} {'y' * 4_000_000} {prose(1, 500)}"
    texts = [*EDGE_CASE_TEXTS, long_text, *noisy_texts, noisy_texts[-1]]
    for row, text in zip(
        collect_sorted_by_key(
            evaluate_repetition(documents(spark, texts)).drop("text")
        ),
        texts,
        strict=True,
    ):
        expected = reference_repetition_metrics(text)
        assert {name: row[name] for name in expected} == expected
        assert not (row.kept and row.base_failed)


def test_reports_failed_rule_and_accepts_metrics_at_threshold(spark):
    phrase = prose(2, 15)
    long_line = "-".join(prose(3, 40).split())
    expected_reasons = {
        prose(4, 20): None,
        prose(4, 19): "too_short",
        None: "too_short",
        f"{phrase} {prose(5, 70)} {phrase}": None,
        f"{phrase} {prose(5, 69)} {phrase}": "repeated_words",
        f"{long_line}\n{prose(6, 30)}\n{long_line}": "line_coverage",
        " ".join(f"{n} click somewhere" for n in range(20)): "coverage_2",
        " ".join(
            f"{prose(n, 3)} buy these cheap things now" for n in range(9)
        ): "coverage_5",
    }
    rows = collect_sorted_by_key(
        evaluate_repetition(documents(spark, expected_reasons))
    )
    assert [(row.reason, row.kept) for row in rows] == [
        (reason, not reason) for reason in expected_reasons.values()
    ]


def test_thresholds_and_ngram_sizes_are_configurable(spark):
    rules = RepetitionRules(
        min_words=1, window=3, max_repeat_percent=100, max_coverage={4: 0.5}
    )
    [row] = evaluate_repetition(
        documents(spark, ["a b c d x a b c d"]), rules
    ).collect()
    assert (row.n_repeat_words, row.coverage_4, row.reason) == (8, 8 / 9, "coverage_4")
    with pytest.raises(ValueError, match="two words"):
        RepetitionRules(max_coverage={1: 0.5})


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None), *[(1, prose(1), "aa", "web")] * 2]]
)
def test_handles_empty_input_nulls_duplicates_and_conflicting_columns(spark, rows):
    input_df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "kept", "n_words"
    )
    assert_passed_through(evaluate_repetition(input_df), input_df, "kept", "n_words")


def test_filtering_on_kept_evaluates_udf_once_without_shuffle(spark):
    plan = (
        evaluate_repetition(documents(spark, ["a"]))
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
