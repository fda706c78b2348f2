"""Test the named corpus queries against the sample tables."""

import zlib

import pandas as pd
import pytest

from marginmill.llm import queries


@pytest.fixture
def result(spark, sample_data):
    """Return a helper that runs a query, checks its schema and keys, and joins the output to the input table."""

    def run_query(query, table_name, schema_prefix):
        result_df = query(spark, str(sample_data / "sf0.01"))
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
        input_pdf = pd.read_parquet(sample_data / "sf0.01" / f"{table_name}.parquet")
        result_pdf = result_df.toArrow().to_pandas()
        assert set(result_pdf.iloc[:, 0]) == set(input_pdf.iloc[:, 0])
        return result_pdf.merge(input_pdf)

    return run_query


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_quality_rules_reject_few_documents_beyond_base_rules(result):
    count_fields = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    schema = f"doc_id bigint, {count_fields}, base_failed boolean, kept boolean"
    pdf = result(queries.repetition_quality, "documents", schema)
    assert (
        not pdf.kept[pdf.base_failed].any() and pdf.kept[~pdf.base_failed].mean() > 0.98
    )


def test_packed_sequences_are_nearly_full(result):
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    pdf = result(
        queries.best_fit_packing,
        "documents",
        f"{schema}, sequence_id bigint, offset bigint",
    )
    assert pdf.length.sum() / (1024 * pdf.sequence_id.nunique()) > 0.98


def test_toxicity_is_predicted_for_held_out_documents(result, sample_data):
    pdf = result(
        queries.toxicity_scores,
        "documents",
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert (pdf.held_out == pdf.doc_id.map(is_held_out)).all()
    held_out_pdf = pdf[pdf.held_out].merge(
        pd.read_parquet(sample_data / "sf0.01" / "labels.parquet")
    )
    assert (
        held_out_pdf.predicted == held_out_pdf.toxic
    ).mean() > 0.95 and held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.7


def test_every_page_is_allowed_or_blocked(result):
    schema = "page_id bigint, host string, path string, rule string, verdict string"
    pdf = result(queries.url_verdicts, "pages", schema)
    matched_pdf = pdf.dropna()
    assert (
        set(pdf.verdict) == {"allow", "block"}
        and (matched_pdf.verdict == matched_pdf.rule.map(queries.URL_RULES)).all()
    )


def test_equal_sources_are_interleaved_round_robin(result):
    pdf = result(
        queries.source_mixture,
        "documents",
        "doc_id bigint, source string, target_weight double",
    )
    assert (
        pdf.selected.all()
        and (pdf.groupby(pdf.slot // 20).source.nunique() == 20).all()
    )


def test_every_vector_is_assigned_to_a_component(result):
    schema = "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    pdf = result(queries.embedding_duplicates, "embeddings", schema)
    assert (pdf.kept == (pdf.vec_id == pdf.component_id)).all()


def test_shards_preserve_texts_and_rebalancing_moves_rows_only_to_new_shard(result):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    pdf = result(queries.document_shards, "documents", schema)
    text_bytes = pdf.text.str.encode("utf-8")
    assert (pdf["size"] == text_bytes.map(len) + 8).all() and (
        pdf.text_crc32 == text_bytes.map(zlib.crc32)
    ).all()
    assert set(pdf.shard) == set(range(24)) and set(
        pdf.grown_shard[pdf.grown_shard != pdf.shard]
    ) == {24}


def test_languages_are_predicted_for_held_out_documents(result):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    pdf = result(queries.document_languages, "documents", schema)
    assert (pdf.held_out == pdf.doc_id.map(is_held_out)).all()
    assert (pdf.lang_pred == pdf.lang)[
        pdf.held_out
    ].mean() > 0.96 and pdf.accepted.mean() > 0.98


def test_every_declared_license_is_detected(result):
    pdf = result(
        queries.document_licenses,
        "documents",
        "doc_id bigint, license string, category string",
    )
    assert (pdf.license.notna() == pdf.text.str.contains("Licen|rights reserved")).all()
    assert "unknown" not in set(pdf.license)


def test_identical_texts_share_a_component(result):
    pdf = result(
        queries.text_duplicates,
        "documents",
        "doc_id bigint, n_shingles bigint, component_id bigint",
    )
    assert (pdf.groupby("text").component_id.nunique() == 1).all()
    assert pdf.kept.sum() < pdf.text.nunique()
