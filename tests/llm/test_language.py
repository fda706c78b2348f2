import random
from string import ascii_lowercase

import pytest

from marginmill.llm.language import (
    identify_language,
    train_dictionaries,
    load_dictionaries,
    save_dictionaries,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    assert_passed_through,
    collect_sorted_by_key,
    documents,
    prose,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, prose(n, 300, lang), lang, None)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    invalid_rows = [
        (None, None, None, None),
        (90, None, "dd", None),
        (91, "123", "dd", None),
        (92, prose(1), None, None),
    ]
    return with_conflicting_columns(
        table(spark, rows + rows[:3] + invalid_rows, DOCUMENTS_SCHEMA),
        "language",
        "passage",
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_dictionaries(labelled)


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, dictionaries):
    cases = [
        (prose(1000 + num_words, num_words, lang), lang)
        for lang in SYLLABLES
        for num_words in (15, 40, 200, 50_000)
    ]
    cases += [(text.upper().replace(" ", "!! "), lang) for text, lang in cases]
    predictions = collect_sorted_by_key(
        identify_language(
            documents(spark, [text for text, _ in cases]), dictionaries
        ).drop("text")
    )
    assert [(row.lang_pred, row.accepted) for row in predictions] == [
        (lang, True) for _, lang in cases
    ]
    assert all(0 < row.score < 1 for row in predictions)


def test_prediction_uses_full_text_not_just_prefix(spark, dictionaries):
    text = f"{prose(500, 3000, 'aa')} {prose(501, 30_000, 'bb')}"
    assert (
        identify_language(documents(spark, [text]), dictionaries).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined_and_low_margins_are_rejected(
    spark, dictionaries
):
    predictions = collect_sorted_by_key(
        identify_language(
            documents(spark, [None, "", "12 + 3 = 15 \N{EURO SIGN}", "字"]),
            dictionaries,
        )
    )
    assert [row[-3:] for row in predictions] == [("und", 0, False)] * 3 + [
        ("aa", 0, False)
    ]


def test_identifies_most_two_word_texts(spark, dictionaries):
    texts, labels = zip(
        *[
            (prose(seed, 2, lang), lang)
            for lang in SYLLABLES
            for seed in range(800, 830)
        ]
    )
    predictions = collect_sorted_by_key(
        identify_language(documents(spark, texts), dictionaries)
    )
    assert (
        sum(
            row.accepted and row.lang_pred == lang
            for row, lang in zip(predictions, labels)
        )
        >= 85
    )


def test_rejects_random_letters(spark, dictionaries):
    rng = random.Random(0)
    texts = [
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(40))
        for _ in range(200)
    ]
    assert (
        identify_language(documents(spark, texts), dictionaries)
        .filter("accepted")
        .count()
        <= 2
    )


def test_ties_resolve_to_most_common_language(spark):
    rows = [
        (n, prose(n, 50, lang), lang, None) for n, lang in enumerate(["aa", "bb", "bb"])
    ]
    trained_dictionaries = train_dictionaries(table(spark, rows, DOCUMENTS_SCHEMA))
    assert identify_language(documents(spark, ["字"]), trained_dictionaries).first()[
        -3:
    ] == ("bb", 0, False)


def test_handles_one_or_zero_languages(spark, dictionaries):
    docs_df = documents(spark, [prose(700), "字" * 50])
    assert [
        row[-3::2]
        for row in collect_sorted_by_key(
            identify_language(docs_df, {"aa": dictionaries["aa"]})
        )
    ] == [
        ("aa", True),
        ("aa", False),
    ]
    assert train_dictionaries(docs_df) == {}
    assert {row[-3:] for row in identify_language(docs_df, {}).collect()} == {
        ("und", 0, False)
    }


def test_dictionaries_are_bounded_and_deterministic(labelled, dictionaries):
    assert list(dictionaries) == list(SYLLABLES)
    assert train_dictionaries(labelled.repartition(5)) == dictionaries
    assert set(
        map(len, train_dictionaries(labelled, dictionary_bytes=3000).values())
    ) == {3000}
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(labelled, max_languages=2)


def test_saved_dictionaries_round_trip_in_order_and_are_not_overwritten(
    spark, dictionaries, tmp_path
):
    path = str(tmp_path / "languages.json")
    reordered = dict(reversed(dictionaries.items()))
    save_dictionaries(spark, reordered, path)
    with pytest.raises(OSError):
        save_dictionaries(spark, {}, path)
    assert list(load_dictionaries(spark, path).items()) == list(reordered.items())


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None), *[(1, prose(1), "aa", "web")] * 2]]
)
def test_handles_empty_input_nulls_duplicates_and_conflicting_columns(
    spark, dictionaries, rows
):
    input_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA), "score")
    assert_passed_through(identify_language(input_df, dictionaries), input_df, "score")
