import random

import numpy as np
import pyarrow as pa
import pytest

from marginmill.llm.boosting import fit_calibration
from marginmill.llm.toxicity import (
    INSULTS,
    Lexicon,
    ToxicityModel,
    describe,
    score_toxicity,
    term_votes,
    train_toxicity,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_key,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def abusive(seed, words=120):
    """Generate text containing inflections of a synthetic insult that is not in any predefined lexicon."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for index in rng.sample(range(words), words // 30):
        tokens[index] = "grub" + "".join(rng.choices("aeilnrst", k=3))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [abusive(n) if n % 5 == 0 else prose(n) for n in range(400)]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (400, 0),
        (401, 0),
        (0, 1),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    train_df = with_conflicting_columns(
        documents(spark, [*texts, None, ""]), "label", "toxic"
    )
    return train_toxicity(train_df, table(spark, labels, LABELS_SCHEMA), rounds=4)


def test_flags_unseen_inflections_of_learned_stem_without_false_positives(spark, model):
    toxic_with_clean_prefix = f"{prose(7, 5000)} {abusive(8, 20_000)}"
    toxic_texts = [
        *map(abusive, range(1000, 1030)),
        abusive(5).upper(),
        toxic_with_clean_prefix,
    ]
    clean_texts = [*map(prose, range(2000, 2100)), prose(6, 30_000), *EDGE_CASE_TEXTS]
    scored_rows = collect_sorted_by_key(
        score_toxicity(documents(spark, toxic_texts + clean_texts), model).drop("text")
    )
    assert [row.predicted for row in scored_rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs_df = documents(
        spark, [*map(abusive, range(1000, 1005)), *map(prose, range(2000, 2005)), None]
    )
    model.save(spark, str(tmp_path))
    loaded_model = ToxicityModel.load(spark, str(tmp_path))
    assert collect_sorted_by_key(
        score_toxicity(docs_df, loaded_model)
    ) == collect_sorted_by_key(score_toxicity(docs_df, model))


def test_features_match_hand_computed_values():
    # A synthetic toxic text, then texts checking that pronoun-insult proximity does not cross document boundaries.
    texts = pa.array(
        ["YOU are an id10t!! a s.c.u.m, grubs too", "thank you", "idiot", ""],
        pa.large_string(),
    )
    lexicon = Lexicon(
        INSULTS,
        pa.array(["grub-"], pa.large_string()),
        np.array([[0, 1, 1, 1, 2]], np.int8),
    )
    features = {
        name: list(values)
        for name, values in describe(texts, pa.array([4] * 4), lexicon).items()
    }
    assert features["given_density"] == [2 / 8, 0, 1, 0]
    assert features["strong_stem_density"] == [1 / 8, 0, 0, 0]
    assert features["second_person_rate"] == [1 / 8, 1 / 2, 0, 0]
    assert features["second_person_proximity"] == [1 / 3, 0, 0, 0]
    assert features["addressed_hits"] == [2, 0, 0, 0]
    assert [
        features[f"{name}_rate"][0]
        for name in ("capitals", "punctuation", "obfuscation")
    ] == [1 / 8, 3 / 8, 2 / 8]
    assert describe(texts, pa.array([0] * 4), lexicon)["any_density"][0] == 2 / 8


def test_stem_votes_count_distinct_words_capped_at_three_per_text():
    texts = pa.array(
        ["Grub grub, grubs", "", "gruba grubb grubc grubd of"], pa.large_string()
    )
    two_word_votes, empty_votes, four_word_votes = (
        dict(map(dict.values, row)) for row in term_votes(texts)["terms"].to_pylist()
    )
    assert two_word_votes == {"grub": 1, "grubs": 1, "gru-": 2, "grub-": 2, "grubs-": 1}
    assert empty_votes == {}
    assert [four_word_votes.get(term) for term in ("grub-", "grubd-", "of", "of-")] == [
        3,
        1,
        1,
        None,
    ]


def test_learns_long_stem_with_common_prefix_from_twelve_examples(spark):
    def make_toxic_text(seed):
        # A synthetic insult whose first four letters are two common syllables.
        return abusive(seed).replace("grub", "kamizz")

    train_df = documents(
        spark, [*map(make_toxic_text, range(12)), *map(prose, range(12, 150))]
    )
    trained_model = train_toxicity(
        train_df,
        table(spark, [(n, int(n < 12)) for n in range(150)], LABELS_SCHEMA),
        rounds=2,
    )
    holdout_df = documents(
        spark,
        [*map(make_toxic_text, range(1000, 1020)), *map(prose, range(2000, 2050))],
    )
    assert [
        row.predicted
        for row in collect_sorted_by_key(score_toxicity(holdout_df, trained_model))
    ] == [1] * 20 + [0] * 50


def test_calibration_matches_observed_positive_rates(spark):
    points = [(0.2, 0)] * 9 + [(0.2, 1)] + [(0.4, 1)] * 4 + [(0.6, 1), (0.6, 0)] * 2
    estimates_df = table(spark, points, "estimate double, label int")
    calibrated_df = (
        fit_calibration(estimates_df)
        .transform(estimates_df)
        .select("estimate", "calibrated")
    )
    assert dict(calibrated_df.collect()) == pytest.approx(
        {0.2: 0.1, 0.4: 0.75, 0.6: 0.75}
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [prose(1), abusive(2), None])
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert [row[-2:] for row in scored_df.collect()] == [(score, score)] * 3


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None), *[(1, "", "aa", "web")] * 2]]
)
def test_handles_empty_input_nulls_duplicates_and_conflicting_columns(
    spark, model, rows
):
    input_df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "score", "probability"
    )
    scored_df = score_toxicity(input_df, model)
    assert_passed_through(scored_df, input_df, "score")
    assert len({row.score for row in scored_df.collect()}) <= 1
