"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression.

A seed lexicon is supplemented with word and stem lexicons learned from the labels, so the model is language
agnostic. Features for labelled texts use out-of-fold lexicons to prevent target leakage. Otherwise the trees
would overfit to terms that occur only in the text itself.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.files import read_json, write_json
from marginmill.llm.boosting import Booster, fit_calibration
from marginmill.llm.frames import bounded_sample, wrap_rows, quoted, unwrap_rows
from marginmill.llm.texts import Tokens, as_numpy, with_text_metrics
from marginmill.scratch import materialize, scratch_scope

# Common English insults and obscenities.
INSULTS = tuple("""
    asshole bastard bitch clown creep cretin disgusting dumb fool fuck fucking idiot idiots imbecile jerk loser
    losers moron morons pathetic scum scumbag shit stupid trash ugly worthless
    """.split())
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = tuple(
    "you your yours yourself youre dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros".split()
)
# Leetspeak substitutions used to evade filters.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”…"
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|(?:\pL[._-]){3}"
_STEM_LENGTHS = range(3, 8)
_NEARBY_WORDS = 5

# The last fold is held out from tree training for calibration. Unlabelled texts use fold ``_NUM_FOLDS``.
_NUM_FOLDS = 4
# A text gives a term one vote per distinct word containing it, up to this cap. A stem with many inflections
# therefore needs fewer labels to learn than a single word, and one long text can't dominate the counts.
_MAX_VOTES = 3
# Minimum toxic vote ratios for weak and strong terms. Each term is smoothed with two non-toxic pseudo-counts,
# so the grades require at least 3 and 18 toxic votes respectively.
_WEAK_SHARE, _STRONG_SHARE, _DOUBT = 0.6, 0.9, 2

_LEXICONS = (
    "given",
    "weak_word",
    "strong_word",
    "weak_stem",
    "strong_stem",
    "strong",
    "any",
)
FEATURES = (
    *(f"{lexicon}_density" for lexicon in _LEXICONS),
    *("words", "hits", "strong_hits", "distinct_hits", "distinct_density"),
    *("second_person_rate", "second_person_proximity", "addressed_hits"),
    *("capitals_rate", "punctuation_rate", "obfuscation_rate"),
)


@dataclass(frozen=True)
class Lexicon:
    """Learned terms; stems end in ``-``. The out-of-fold ``grades[term, fold]`` is 0, 1 (weak) or 2 (strong)."""

    given: Sequence[str]
    terms: pa.Array
    grades: np.ndarray

    @classmethod
    def of(
        cls, given: Sequence[str], terms: Sequence[str], grades: Sequence[Sequence[int]]
    ) -> "Lexicon":
        return cls(
            tuple(given),
            pa.array(terms, pa.large_string()),
            np.array(grades, np.int8).reshape(-1, _NUM_FOLDS + 1),
        )

    def grade(
        self, forms: Sequence[pa.Array], words: Tokens, folds: np.ndarray
    ) -> np.ndarray:
        """Return each word's highest grade. Each array in ``forms`` has one term, or null, per vocabulary entry."""
        grades = np.zeros(len(words.codes), np.int8)
        for terms in forms:
            term_indices = as_numpy(pc.index_in(terms, self.terms).fill_null(-1))
            matches = np.flatnonzero((term_indices >= 0)[words.codes])
            matched_grades = self.grades[
                term_indices[words.codes[matches]], folds[words.owners[matches]]
            ]
            grades[matches] = np.maximum(grades[matches], matched_grades)
        return grades


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    booster: Booster
    calibration: IsotonicRegressionModel

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later batches are scored on the same scale."""
        self.calibration.save(f"{path}/calibration")
        learned_lexicon = {
            "terms": self.lexicon.terms.to_pylist(),
            "grades": self.lexicon.grades.tolist(),
        }
        write_json(
            spark,
            f"{path}/lexicon.json",
            {"given": self.lexicon.given} | learned_lexicon,
        )
        self.booster.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        lexicon = Lexicon.of(**read_json(spark, f"{path}/lexicon.json"))
        return cls(
            lexicon,
            Booster.load(spark, path),
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def _deobfuscate_words(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return lowercased, deobfuscated words (``Id10t`` becomes ``idiot``) and a mask of the obfuscated ones."""
    lowercased = pc.utf8_lower(words)
    non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    candidates = decoded = lowercased.filter(non_alpha)
    obfuscated = pc.match_substring_regex(candidates, _OBFUSCATION_PATTERN)
    for lookalike, letter in LOOKALIKES.items():
        decoded = pc.replace_substring(decoded, lookalike, letter)
    letters = pc.replace_substring_regex(
        pc.if_else(obfuscated, decoded, candidates), r"[^\pL\pM]+", ""
    )
    return pc.replace_with_mask(lowercased, non_alpha, letters), pc.replace_with_mask(
        non_alpha, non_alpha, obfuscated
    )


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return one array of word prefixes per stem length, with null for words that are too short."""
    lengths = pc.utf8_length(words)
    return [
        pc.if_else(
            pc.less(lengths, stem_length),
            None,
            pc.utf8_replace_slice(words, stem_length, 2**31, "-"),
        )
        for stem_length in _STEM_LENGTHS
    ]


def _count_code_occurrences(
    doc_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (document index, 32-bit code) pairs and their counts."""
    pairs, counts = np.unique(doc_ids << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def term_votes(texts: pa.Array) -> dict[str, pa.Array]:
    """Return each text's words and stems with their capped vote counts."""
    words = Tokens.words(texts)
    normalized = _deobfuscate_words(pc.utf8_trim(words.vocabulary, _PUNCTUATION))[
        0
    ].dictionary_encode()
    doc_ids, word_codes, _ = _count_code_occurrences(
        words.owners, words.spread(normalized.indices)
    )
    forms = [normalized.dictionary, *_extract_stems(normalized.dictionary)]
    terms = pa.concat_arrays(forms).dictionary_encode()
    codes = as_numpy(terms.indices.fill_null(-1)).reshape(len(forms), -1)[:, word_codes]
    doc_ids, codes, counts = _count_code_occurrences(
        np.broadcast_to(doc_ids, codes.shape)[codes >= 0], codes[codes >= 0]
    )
    votes = pa.StructArray.from_arrays(
        [terms.dictionary.take(codes), counts.clip(max=_MAX_VOTES)], ["term", "votes"]
    )
    return {
        "terms": pa.LargeListArray.from_arrays(
            np.searchsorted(doc_ids, np.arange(len(texts) + 1)), votes
        )
    }


def _learn_lexicon(
    sample: DataFrame, seed_terms: Sequence[str], max_terms: int
) -> Lexicon:
    def grade_out_of_fold(fold: int) -> Column:
        votes = F.when(F.col("fold") != fold, F.col("votes")).otherwise(0)
        toxic_ratio = F.sum(votes * F.col("label")) / (F.sum(votes) + _DOUBT)
        return (toxic_ratio >= _WEAK_SHARE).cast("int") + (
            toxic_ratio >= _STRONG_SHARE
        ).cast("int")

    term_rows = (
        with_text_metrics(
            sample, term_votes, "terms array<struct<term: string, votes: int>>", "text"
        )
        .select(F.inline("terms"), "label", "fold")
        .groupBy("term")
        .agg(
            F.array(*map(grade_out_of_fold, range(_NUM_FOLDS + 1))).alias("grades"),
            F.sum("label").alias("support"),
        )
        .filter(F.array_max("grades") > 0)
        .orderBy(F.desc("support"), "term")
        .limit(max_terms)
        .collect()
    )
    return Lexicon.of(
        seed_terms, [row.term for row in term_rows], [row.grades for row in term_rows]
    )


def _nearest_marker_distances(
    words: Tokens, positions: np.ndarray, markers: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest marker in its text, or infinity if none."""
    distances = np.full(len(positions), np.inf)
    if len(markers):
        next_indices = np.searchsorted(markers, positions)
        for nearest in markers.take([next_indices - 1, next_indices], mode="clip"):
            same_text = words.owners[nearest] == words.owners[positions]
            distances = np.where(
                same_text, np.minimum(distances, abs(nearest - positions)), distances
            )
    return distances


def describe(
    texts: pa.Array, folds: pa.Array, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute ``FEATURES`` for a batch of texts. Densities and rates are per word."""
    words = Tokens.words(texts)
    trimmed = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    normalized, is_obfuscated = _deobfuscate_words(trimmed)

    def match_terms(terms: Sequence[str]) -> np.ndarray:
        return words.spread(pc.is_in(normalized, pa.array(terms, normalized.type)))

    def compute_rate(mask: np.ndarray) -> np.ndarray:
        return words.total_at(np.flatnonzero(mask)) / np.maximum(words.counts, 1)

    is_seed = match_terms(lexicon.given)
    word_grade, stem_grade = (
        lexicon.grade(forms, words, as_numpy(folds))
        for forms in ([normalized], _extract_stems(normalized))
    )
    is_strong = is_seed | (word_grade == 2) | (stem_grade == 2)
    is_hit = is_seed | (word_grade > 0) | (stem_grade > 0)
    lexicon_masks = (
        is_seed,
        word_grade == 1,
        word_grade == 2,
        stem_grade == 1,
        stem_grade == 2,
        is_strong,
        is_hit,
    )

    hits = np.flatnonzero(is_hit)
    is_second_person = match_terms(SECOND_PERSON)
    distances = _nearest_marker_distances(words, hits, np.flatnonzero(is_second_person))
    proximity = np.zeros(len(texts))
    np.maximum.at(proximity, words.owners[hits], 1 / np.maximum(distances, 1))

    # One repeated word may be a false positive, so it is a weaker signal than several distinct matches.
    first_occurrences = np.unique(
        words.owners[hits] * len(trimmed) + words.codes[hits], return_index=True
    )[1]
    distinct_hits = words.total_at(hits[first_occurrences])

    is_all_caps = pc.and_(
        pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1)
    )
    punctuation_counts = words.spread(
        pc.subtract(pc.utf8_length(words.vocabulary), pc.utf8_length(trimmed))
    )
    return {
        f"{name}_density": compute_rate(mask)
        for name, mask in zip(_LEXICONS, lexicon_masks)
    } | {
        "words": words.counts,
        "hits": words.total_at(hits),
        "strong_hits": words.total_at(np.flatnonzero(is_strong)),
        "distinct_hits": distinct_hits,
        "distinct_density": distinct_hits / np.maximum(words.counts, 1),
        "second_person_rate": compute_rate(is_second_person),
        "second_person_proximity": proximity,
        "addressed_hits": words.total_at(hits[distances <= _NEARBY_WORDS]),
        "capitals_rate": compute_rate(words.spread(is_all_caps)),
        "punctuation_rate": words.total(punctuation_counts)
        / np.maximum(words.counts, 1),
        "obfuscation_rate": compute_rate(words.spread(is_obfuscated)),
    }


def _with_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    lexicon_bc = df.sparkSession.sparkContext.broadcast(lexicon)
    schema = ", ".join(f"{name} double" for name in FEATURES)
    return with_text_metrics(
        df,
        lambda texts, folds: describe(texts, folds, lexicon_bc.value),
        schema,
        "text",
        "fold",
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    lexicon: Sequence[str] = INSULTS,
    sample_rows: int = 20_000,
    max_terms: int = 50_000,
    rounds: int = 20,
    depth: int = 3,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` labelled documents, sampled by a hash of ``key_col``.

    Learns at most ``max_terms`` terms, ranked by the number of toxic texts containing them. Labels with a null key
    or value are ignored. Texts are deduplicated and count as toxic if any duplicate is labelled toxic. Without
    examples of both classes, every text is scored as the only label seen, or 0 if there are no labels.
    """
    targets = labels.select(
        quoted(key_col).alias("key"),
        (quoted(label_col).cast("int") != 0).cast("int").alias("label"),
    )
    sampled_targets = bounded_sample(
        targets.dropna(), F.xxhash64("key", "label"), sample_rows
    )
    with scratch_scope(documents.sparkSession):
        sample = materialize(
            documents.select(
                quoted(key_col).alias("key"), quoted(text_col).alias("text")
            )
            .join(F.broadcast(sampled_targets), "key")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)))
        )
        learned_lexicon = _learn_lexicon(sample, lexicon, max_terms)
        examples = materialize(_with_features(sample, learned_lexicon).drop("text"))
        holdout = F.col("fold") == _NUM_FOLDS - 1
        booster = Booster.fit(examples.filter(~holdout), FEATURES, rounds, depth)
        return ToxicityModel(
            learned_lexicon,
            booster,
            fit_calibration(booster.with_estimate(examples.filter(holdout))),
        )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, the calibrated probability that a whole text is toxic, and ``predicted``, 1 if >= ``threshold``.

    The calibration curve has flat steps, so the raw tree estimate is blended in at a weight of 0.001 to break
    ties within a step. Scores depend only on the text: identical texts tie, and null is scored as an empty
    string, whose features are all 0. Duplicate rows are scored independently and empty input gives empty output.
    Other columns pass through unchanged, including nulls, unless an output column has the same name.
    """
    features_df = _with_features(
        wrap_rows(documents, text=quoted(text_col), fold=F.lit(_NUM_FOLDS)),
        model.lexicon,
    )
    scored_df = (
        model.calibration.transform(model.booster.with_estimate(features_df))
        .withColumn(
            "score",
            F.col("calibrated") + (F.col("estimate") - F.col("calibrated")) / 1000,
        )
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
    return unwrap_rows(scored_df, "score", "predicted")
