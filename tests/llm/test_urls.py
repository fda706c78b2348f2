import random

import pytest

from marginmill.llm.queries import URL_RULES
from marginmill.llm.urls import (
    UrlModel,
    apply_rules,
    filter_urls,
    train_url_model,
    add_url_features,
)
from tests.llm.support import (
    assert_passed_through,
    collect_sorted_by_key,
    prose,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string"

# Synthetic URLs mapped to their expected host, path, rule and verdict.
URL_RULE_CASES = {
    "https://Shop.EXAMPLE.net/en/A?q=/de/#x": (
        "shop.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "ftp://net/": ("net", "/", "net/", "block"),
    "http://a.example.com/de/1": ("a.example.com", "/de/1", "example.com/de/", "block"),
    "http://example.com/DE/1": ("example.com", "/DE/1", None, None),
    "://É.org/fr/line\nbreak": ("É.org", "/fr/line\nbreak", "org/fr/", "allow"),
    "http://example.net": ("example.net", "", None, None),
    "http://example.net?/en/": ("example.net", "", None, None),
    "http://example.net:80/": ("example.net:80", "/", None, None),
    "http://planet/?to=http://example.net/": ("planet", "/", None, None),
    "example.net/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def made_up_url(number):
    """Generate a labeled URL: a normal page, a low-reputation TLD, or a random host with tracking parameters."""
    rng, (site, *path) = random.Random(number), prose(number, 3).split()
    if number % 4 == 0:
        return f"https://{site}.invalid/{'/'.join(path)}", "block"
    if number % 4 == 1:
        return (
            f"https://{rng.getrandbits(60):x}.example/{site}?a={rng.getrandbits(20)}&b=1&c=2",
            "block",
        )
    return (
        f"https://{site}.example/{'/'.join(path)}{rng.choice(['', '?page=2'])}",
        "allow",
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        *map(made_up_url, range(400)),
        made_up_url(0),
        (None, "block"),
        ("https://unlabelled.example/", None),
    ]
    return train_url_model(
        with_conflicting_columns(
            table(spark, examples, "url string, verdict string"), "label"
        ),
        rounds=3,
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    pages_df = table(spark, enumerate(URL_RULE_CASES), PAGES_SCHEMA)
    assert [
        row[2:] for row in collect_sorted_by_key(apply_rules(pages_df, URL_RULES))
    ] == list(URL_RULE_CASES.values())
    for row, (*parts, verdict) in zip(
        collect_sorted_by_key(filter_urls(pages_df, URL_RULES, model)),
        URL_RULE_CASES.values(),
        strict=True,
    ):
        assert row[2:6] == (
            *parts,
            verdict or ("block" if row.block_score >= 0.5 else "allow"),
        )


def test_block_takes_precedence_for_equal_length_rules(spark):
    pages_df = table(spark, [(1, "http://a.test/ab")], PAGES_SCHEMA)
    assert (
        apply_rules(pages_df, {"a.test/": "allow", "test/ab": "block"}).first().rule
        == "test/ab"
    )
    with pytest.raises(ValueError, match="allow or block"):
        apply_rules(pages_df, {"test/": "maybe"})


def test_classifies_unseen_urls_by_structure_and_suffix(spark, model):
    urls, verdicts = zip(*map(made_up_url, range(1000, 1200)))
    predictions = collect_sorted_by_key(
        filter_urls(table(spark, enumerate(urls), PAGES_SCHEMA), {}, model)
    )
    assert (
        sum(row.verdict == verdict for row, verdict in zip(predictions, verdicts))
        >= 196
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    pages_df = table(
        spark, [(n, made_up_url(n)[0]) for n in range(1000, 1020)], PAGES_SCHEMA
    )
    model.save(spark, str(tmp_path))
    assert collect_sorted_by_key(
        filter_urls(pages_df, {}, UrlModel.load(spark, str(tmp_path)))
    ) == collect_sorted_by_key(filter_urls(pages_df, {}, model))


def test_features_match_hand_computed_values(spark, model):
    row = add_url_features(
        table(spark, [(1, "x://a-1.invalid/b/c.html?d=2&e#f")], PAGES_SCHEMA), model
    ).first()
    assert (
        row.url_length,
        row.host_depth,
        row.path_depth,
        row.parameters,
        row.host_hyphens,
    ) == (32, 2, 2, 2, 1)
    assert (row.url_digit_ratio, row.host_digit_ratio) == (2 / 32, 1 / 11)
    assert row.host_entropy == pytest.approx(3.0958, abs=1e-4)
    assert (row.top_level_block_rate, row.domain_block_rate) == pytest.approx(
        (105 / 110, 0.5)
    )


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], "allow"), ([made_up_url(0)], "block")]
)
def test_model_is_constant_with_fewer_than_two_classes(
    spark, examples, verdict, tmp_path
):
    constant_model = train_url_model(
        table(spark, examples, "url string, verdict string")
    )
    constant_model.save(spark, str(tmp_path))
    for url_model in (constant_model, UrlModel.load(spark, str(tmp_path))):
        predictions_df = filter_urls(
            table(spark, enumerate(URL_RULE_CASES), PAGES_SCHEMA), {}, url_model
        )
        assert {row.verdict for row in predictions_df.collect()} == {verdict}


@pytest.mark.parametrize(
    "rows", [[], [(None, None), *[(1, "http://a.test/" + "é1/" * 100_000)] * 2]]
)
def test_handles_empty_input_nulls_long_urls_duplicates_and_conflicting_columns(
    spark, model, rows
):
    input_df = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "verdict", "suffix"
    )
    assert_passed_through(filter_urls(input_df, URL_RULES, model), input_df, "verdict")
