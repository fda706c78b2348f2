"""Rule-based licence detection by sentence matching, using only built-in DataFrame functions.

The method is that of German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification" (ASE 2010): legal sentences are normalised and replaced by ids, and the sequence of ids is
matched against rules. Patterns and rules are defined in ``license_rules``. Each row is processed independently.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.llm.frames import wrap_rows, quoted, unwrap_rows
from marginmill.llm.license_rules import (
    CATEGORIES,
    LEGAL_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    SHORT_NAME_PATTERN,
    NORMALIZATION_RULES,
    VERSION_PATTERN,
    Rule,
)

# Don't split on a single line break, since licence texts are usually wrapped, or on the dot in "v. 2.0".
_SENTENCE_END = r"[.!?](?<!\sv\.)[\"')]?\s|\n[ \t\r]*\n"


def _normalize_sentence(sentence: Column) -> Column:
    return reduce(
        lambda text, rule: F.regexp_replace(text, *rule), NORMALIZATION_RULES, sentence
    )


def _identify_sentence(phrase: Column, sentences: Mapping[str, str]) -> Column:
    """Return the id of a known sentence, with a version suffix if it states one, e.g. ``Gpl-2.0-or-later``."""
    sentence_id = F.coalesce(
        *[
            F.when(phrase.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in sentences.items()
        ]
    )
    version = F.regexp_extract(phrase, VERSION_PATTERN, 1)
    or_later = F.when(phrase.rlike(r"later|\+"), "-or-later").otherwise("")
    suffix = F.concat(
        F.lit("-"), version, F.when(version.contains("."), "").otherwise(".0"), or_later
    )
    versioned_ids = [
        name for name, pattern in sentences.items() if VERSION_PATTERN in pattern
    ]
    return F.concat(
        sentence_id,
        F.when(sentence_id.isin(versioned_ids) & (version != ""), suffix).otherwise(""),
    )


def _extract_sentence_ids(
    text: Column, sentences: Mapping[str, str], legal_words: Sequence[str] | None
) -> Column:
    """Return the ids of the known sentences in a lowercased text, in order of appearance."""
    combined_pattern = F.lit(r"\b(?:" + "|".join(sentences.values()) + r")(?![a-z0-9])")

    def is_candidate(passage: Column) -> Column:
        if legal_words is not None:
            return reduce(
                Column.__or__, map(passage.contains, legal_words)
            ) | passage.rlike(SHORT_NAME_PATTERN)
        return passage.isNotNull()

    candidates = F.filter(
        F.split(F.when(is_candidate(text), text).otherwise(""), _SENTENCE_END),
        is_candidate,
    )
    phrases = F.transform(
        candidates,
        lambda sentence: F.regexp_extract_all(
            _normalize_sentence(sentence), combined_pattern, 0
        ),
    )
    return F.transform(
        F.flatten(phrases), lambda phrase: _identify_sentence(phrase, sentences)
    )


def _match_license_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Return ``<category index>:<licence>`` for each match. Matched ids are consumed, so later rules skip them."""

    def apply_rule(sequence: Column, rule: Rule) -> Column:
        finding = f"<{CATEGORIES.index(rule.category)}:{rule.license}>"
        return F.regexp_replace(sequence, rf"(?<!\S){rule.sequence}(?!\S)", finding)

    sequence = F.nullif(F.array_join(sentence_ids, " "), F.lit(""))
    findings = F.regexp_extract_all(
        reduce(apply_rule, rules, sequence), F.lit("<([^>]+)>"), 1
    )
    return F.coalesce(F.array_distinct(findings), F.array())


def scan_licenses(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    legal_words: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Annotate each document with the licences detected in its full text.

    ``sentence_ids`` lists the matched sentences in order, and ``licenses`` the distinct licences that the rules derive
    from them. ``license`` is the one in the most restrictive ``category``, with ties broken by name. A grant
    of an unrecognised licence, or a partial licence text, gives ``unknown``.

    A keyword prefilter skips passages that can't contain a built-in sentence, without affecting results. Custom
    ``sentences`` disable it unless ``legal_words`` are given, in which case each sentence must contain one of them.

    Texts without a notice, including null or empty ones, get empty arrays, a null ``license`` and the category
    ``none``. Duplicate rows are scanned independently, and empty input gives empty output. Other columns pass
    through, including nulls, unless overwritten by an output column of the same name.
    """
    if legal_words is None and sentences == SENTENCE_PATTERNS:
        legal_words = LEGAL_KEYWORDS
    most_restrictive = F.array_min("findings")
    category = F.get(
        F.lit(list(CATEGORIES)), F.substring_index(most_restrictive, ":", 1).cast("int")
    )
    scanned = (
        wrap_rows(documents, text=F.lower(quoted(text)))
        .select(
            "row",
            _extract_sentence_ids(F.col("text"), sentences, legal_words).alias(
                "sentence_ids"
            ),
        )
        .withColumn("findings", _match_license_rules(F.col("sentence_ids"), rules))
        .withColumns(
            {
                "license": F.substring_index(most_restrictive, ":", -1),
                "category": F.coalesce(category, F.lit("none")),
                "licenses": F.transform(
                    "findings", lambda finding: F.substring_index(finding, ":", -1)
                ),
            }
        )
    )
    return unwrap_rows(scanned, "license", "category", "licenses", "sentence_ids")
