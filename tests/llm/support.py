"""Test data and reference implementations for the corpus tests. All texts, hosts and languages are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka mi to na ru se yo ha ki mo".split(),
    "bb": "sch ung ber ein öl keit ach ver pf lich".split(),
    "cc": "жа ло ни ска ре ду пр ов ты ще".split(),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "12 34 -- !!",
    "\n\nsame\n \nsame\n \nsame\r\n",
    "no\N{NO-BREAK SPACE}break \x1cfile\x1fmarks \x85next \0nul \N{GRINNING FACE} İß",
    "#*$%&|<> a|b",
    "echo " * 9,
    "x" * 100_000,
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0 and a null language and source."""
    return table(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with the operators' temporary columns and, case-insensitively, ``output_cols``."""
    temp_cols = "row id key fingerprint fold features estimate size slice draw lane query findings a.b".split()
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in (*temp_cols, *map(str.upper, output_cols))
        ],
    )


def assert_passed_through(
    result_df: DataFrame, input_df: DataFrame, *output_cols: str
) -> None:
    """Assert that ``result_df`` preserves every input row and all columns not replaced by ``output_cols``."""
    columns = [name for name in input_df.columns if name.lower() not in output_cols]
    assert result_df.columns[: len(columns)] == columns
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    expected, actual = (
        sorted(map(repr, df.toArrow().select(columns).to_pylist()))
        for df in (input_df, result_df)
    )
    assert expected == actual


def prose(seed: int, words: int = 120, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return each node's degree and component label, which is the lowest node ID in its component."""
    degrees, labels = [0] * num_nodes, list(range(num_nodes))
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return list(zip(degrees, labels))


def collect_sorted_by_key(df: DataFrame) -> list:
    """Collect all rows sorted by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )
