from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from marginmill.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("vocabulary")

CLEAN_DOCS = [
    (n, prose(n, 150, lang), lang, "hot" if n < 90 else "rare")
    for n, lang in enumerate(["aa", "bb"] * 50)
]
DIRTY_DOCS = [
    (100, None, None, None),
    (101, "1234 " * 50, "aa", "rare"),
    (102, f"{prose(200, 30)} " * 5, "aa", "rare"),
    (103, prose(201, 19), "aa", "rare"),
    (104, CLEAN_DOCS[0][1], "aa", "rare"),
    (105, apply_random_edits(CLEAN_DOCS[2][1], 1, 1), None, "rare"),
    CLEAN_DOCS[4],
]


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    docs_df = with_conflicting_columns(
        table(spark, CLEAN_DOCS + DIRTY_DOCS, DOCUMENTS_SCHEMA),
        "kept",
        "accepted",
        "slot",
        "score",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    schema, dropped_by_stage = docs_df.dtypes, []
    for _, stage in STAGES[:-1]:
        before = Counter(docs_df.collect())
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        after = Counter(docs_df.collect())
        assert docs_df.dtypes == schema and after <= before
        dropped_by_stage.append(list((before - after).elements()))

    assert [sorted(row.doc_id for row in rows) for rows in dropped_by_stage[:3]] == [
        [100, 101],
        [102, 103],
        [4, 104, 105],
    ]
    assert Counter(row.source for row in after) == {"hot": 76, "rare": 10}
    assert {row.doc_id for row in run(spark, str(tmp_path)).collect()} == {
        row.doc_id for row in after
    }


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_empty_and_edge_case_input(spark, name, stage):
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), "").count() == 0
    edge_case_df = table(
        spark,
        [(None, text, None, None) for text in EDGE_CASE_TEXTS[:-1]] * 2,
        DOCUMENTS_SCHEMA,
    )
    assert stage(spark, edge_case_df, "").count() == (
        0 if name in ("language_id", "quality_rules") else 20
    )
