"""Rule-based URL filtering, falling back to gradient-boosted trees on lexical features when no rule matches."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.files import escape_glob, read_json, write_json
from marginmill.llm.boosting import Booster
from marginmill.llm.frames import bounded_sample, wrap_rows, quoted, unwrap_rows
from marginmill.operators.joins import lookup_join
from marginmill.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SUFFIX_TYPES = ("top_level", "domain", "extension")

# Labelled URLs use out-of-fold suffix statistics. Other URLs are assigned fold ``_NUM_FOLDS`` and use all folds.
_NUM_FOLDS = 4
# Weight of the prior, in URLs, when smoothing a suffix's block rate towards the global rate.
_PRIOR_URLS = 10


def _parts(url: Column) -> dict[str, Column]:
    full_url = F.coalesce(url, F.lit(""))
    host, path, query = (
        F.regexp_extract(full_url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return {
        "url": full_url,
        "host": F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        "path": path,
        "query": query,
    }


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = F.try_divide(
            F.length(text) - F.length(F.replace(text, character)), F.length(text)
        )
        return acc - probability * F.log2(probability)

    return F.coalesce(
        F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term),
        F.lit(0.0),
    )


def _digit_ratio(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\d")) / F.greatest(F.length(text), F.lit(1))


def _lexical_features() -> dict[str, Column]:
    url, host, path, query = map(F.col, ("url", "host", "path", "query"))
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "parameters": F.regexp_count(query, F.lit("[^&;]+")),
        "url_digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }


def _extract_suffixes() -> list[Column]:
    """Extract the top-level domain, the last two host labels and the file extension, each prefixed with its type."""
    host = F.regexp_replace("host", r":\d*$", "")
    values = (
        F.substring_index(host, ".", -1),
        F.substring_index(host, ".", -2),
        F.regexp_extract("path", r"\.\w+$", 0),
    )
    return [
        F.concat(F.lit(f"{suffix_type} "), F.lower(value))
        for suffix_type, value in zip(_SUFFIX_TYPES, values)
    ]


@dataclass(frozen=True)
class SuffixStatistics:
    """Counts of labelled URLs ``seen`` and ``blocked`` per ``suffix``, as arrays indexed by held-out fold."""

    counts: DataFrame
    block_rate: float

    @classmethod
    def of(cls, labelled_df: DataFrame) -> "SuffixStatistics":
        def count_out_of_fold(condition: Column) -> Column:
            return F.array(
                *[
                    F.count_if(condition & (F.col("fold") != fold))
                    for fold in range(_NUM_FOLDS + 1)
                ]
            )

        counts = (
            labelled_df.select(
                F.explode(F.array(*_extract_suffixes())).alias("suffix"),
                "label",
                "fold",
            )
            .groupBy("suffix")
            .agg(
                count_out_of_fold(F.lit(True)).alias("seen"),
                count_out_of_fold(F.col("label") == 1).alias("blocked"),
            )
        )
        return cls(
            materialize(counts), labelled_df.agg(F.avg("label")).first()[0] or 0.0
        )

    def describe(self, urls: DataFrame) -> DataFrame:
        """Add all feature columns. The counts are joined because there can be one row per domain."""
        seen, blocked = (
            F.coalesce(F.col(name)[F.col("fold")], F.lit(0))
            for name in ("seen", "blocked")
        )
        rate = (blocked + _PRIOR_URLS * self.block_rate) / (seen + _PRIOR_URLS)
        scaled_count = F.when(
            F.col("fold") < _NUM_FOLDS, seen * _NUM_FOLDS / (_NUM_FOLDS - 1)
        ).otherwise(seen)
        for suffix_type, suffix in zip(_SUFFIX_TYPES, _extract_suffixes()):
            counts = self.counts.filter(F.col("suffix").startswith(suffix_type))
            urls = lookup_join(
                urls.withColumn("suffix", suffix), counts, "suffix", "left"
            ).select(
                *urls.columns,
                rate.alias(f"{suffix_type}_block_rate"),
                F.floor(F.log1p(scaled_count)).alias(f"{suffix_type}_use"),
            )
        return urls.withColumns(_lexical_features())


@dataclass(frozen=True)
class UrlModel:
    suffixes: SuffixStatistics
    booster: Booster

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Unsaved suffix statistics are lost when the Spark application ends."""
        self.suffixes.counts.write.parquet(f"{path}/suffixes")
        write_json(spark, f"{path}/block_rate.json", self.suffixes.block_rate)
        self.booster.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UrlModel":
        counts = spark.read.parquet(escape_glob(f"{path}/suffixes"))
        return cls(
            SuffixStatistics(counts, read_json(spark, f"{path}/block_rate.json")),
            Booster.load(spark, path),
        )


def _with_rule(urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the matching ``rule`` and its ``verdict``."""
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")

    def matches_url(rule: Column) -> Column:
        host = F.substring_index(rule, "/", 1)
        host_matches = F.concat(F.lit("."), "host").endswith(F.concat(F.lit("."), host))
        return host_matches & F.col("path").startswith(
            F.substr(rule, F.length(host) + 1)
        )

    ordered = sorted(rules, key=lambda rule: (-len(rule), rules[rule] == ALLOW, rule))
    names, verdicts = (
        F.lit(values).cast("array<string>")
        for values in (ordered, [rules[rule] for rule in ordered])
    )
    return urls.withColumn("rule", F.get(F.filter(names, matches_url), 0)).withColumn(
        "verdict", F.try_element_at(F.map_from_arrays(names, verdicts), F.col("rule"))
    )


def apply_rules(
    pages: DataFrame, rules: Mapping[str, str], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and its ``verdict`` (both null if no rule matches).

    The host follows the first ``://`` and is lowercased (ASCII only). Host and path are empty if the URL is null or
    has no ``://``. ``rules`` maps a host and path prefix such as ``example.org/docs/`` to ``allow`` or ``block``.
    A rule matches that prefix on the host and its subdomains. The longest match wins, and ``block`` wins ties.
    """
    return unwrap_rows(
        _with_rule(wrap_rows(pages, **_parts(quoted(url_col))), rules),
        "host",
        "path",
        "rule",
        "verdict",
    )


def train_url_model(
    labelled_df: DataFrame,
    sample_rows: int = 20_000,
    rounds: int = 15,
    depth: int = 4,
    url_col: str = "url",
    verdict_col: str = "verdict",
) -> UrlModel:
    """Fit a model on URLs whose ``verdict_col`` is ``allow`` or ``block``, ignoring other rows and null URLs.

    Suffix statistics use all of these URLs, while the trees use a hash-based sample of at most ``sample_rows``.
    URLs are deduplicated and count as blocked if any duplicate is blocked. With only one class, the model always
    predicts that class; with no labels, it allows everything.
    """
    deduplicated_df = materialize(
        labelled_df.filter(
            quoted(url_col).isNotNull() & quoted(verdict_col).isin(ALLOW, BLOCK)
        )
        .groupBy(quoted(url_col).alias("url"))
        .agg(F.max((quoted(verdict_col) == BLOCK).cast("int")).alias("label"))
    )
    fold = F.pmod(F.hash("url"), F.lit(_NUM_FOLDS))
    parsed_df = deduplicated_df.withColumns(_parts(F.col("url")) | {"fold": fold})
    suffix_stats = SuffixStatistics.of(parsed_df)
    examples = materialize(
        suffix_stats.describe(bounded_sample(parsed_df, F.xxhash64("url"), sample_rows))
    )
    feature_cols = [name for name in examples.columns if name not in parsed_df.columns]
    return UrlModel(suffix_stats, Booster.fit(examples, feature_cols, rounds, depth))


def add_url_features(
    pages: DataFrame, model: UrlModel, url_col: str = "url"
) -> DataFrame:
    """Add the model's input features, to help explain a URL's score."""
    parsed_df = wrap_rows(pages, fold=F.lit(_NUM_FOLDS), **_parts(quoted(url_col)))
    return unwrap_rows(model.suffixes.describe(parsed_df), *model.booster.features)


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add the ``apply_rules`` columns and ``block_score``, the predicted probability of a block.

    If no rule matches, ``verdict`` is ``block`` for scores >= ``threshold`` and ``allow`` otherwise. Null URLs are
    scored as empty strings, and long URLs are not truncated. Duplicate rows are scored independently and empty
    input gives empty output. Other columns pass through unchanged, including nulls, unless an output column has
    the same name.
    """
    parsed_df = wrap_rows(pages, fold=F.lit(_NUM_FOLDS), **_parts(quoted(url_col)))
    scored_df = _with_rule(
        model.booster.with_estimate(model.suffixes.describe(parsed_df)), rules
    )
    prediction = F.when(F.col("estimate") >= threshold, BLOCK).otherwise(ALLOW)
    result_df = scored_df.withColumns(
        {"verdict": F.coalesce("verdict", prediction), "block_score": F.col("estimate")}
    )
    return unwrap_rows(result_df, "host", "path", "rule", "verdict", "block_score")
