"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.llm import (
    embeddings,
    jaccard,
    language,
    licenses,
    mixing,
    packing,
    repetition,
    sharding,
    toxicity,
    urls,
)
from marginmill.scratch import scratch_path
from marginmill.sources.extracts import read_table

END_OF_DOCUMENT = 2
SHARDS = 24
# Size of a record's key in bytes, counted in addition to its text.
RECORD_OVERHEAD = 8
DOCUMENTS_PER_BLOCK = 4
URL_RULES = {
    "net/": urls.BLOCK,
    "example.net/en/": urls.ALLOW,
    "example.com/de/": urls.BLOCK,
    "org/fr/": urls.ALLOW,
}


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Flag the 20% holdout set, which is excluded from training so it can be used to measure model accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition.evaluate_repetition(_read_texts(spark, data_dir)).drop("text")


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's checksum, placement and token IDs."""
    pieces_df = packing.pack_documents(
        documents, packing.default_tokenizer_path(), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in the training sequences."""
    return build_packed_pieces(_read_texts(spark, data_dir)).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on ``labels``, excluding the holdout set."""
    documents = _read_texts(spark, data_dir)
    model = toxicity.train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    scored_df = toxicity.score_toxicity(documents, model)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. Pages matched by ``URL_RULES`` are the training data for classifying the rest."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = urls.train_url_model(urls.apply_rules(pages_df, URL_RULES))
    return urls.filter_urls(pages_df, URL_RULES, model).drop("url")


def build_mixture_schedule(documents: DataFrame) -> DataFrame:
    """Schedule documents in a mixture that weights large sources by the square root of their size."""
    return mixing.mix_sources(
        documents,
        mixing.build_temperature_recipe(documents, block_size=DOCUMENTS_PER_BLOCK),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block and slot, and whether it is selected for the mixture."""
    return build_mixture_schedule(
        read_table(spark, data_dir, "documents").select("doc_id", "source")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine similarity threshold of 0.9."""
    return embeddings.group_by_cosine_similarity(
        read_table(spark, data_dir, "embeddings")
    )


def document_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write documents to 24 equally weighted shards in ``target`` or a scratch directory, and return a manifest.

    ``grown_shard`` is the document's shard if one more shard were added. Null text counts as zero bytes.
    """
    assigned_df = sharding.assign_shards(_read_texts(spark, data_dir), [1] * SHARDS)
    content = F.coalesce("text", F.lit(""))
    return sharding.write_shards(
        assigned_df, target or scratch_path(spark, "shards")
    ).select(
        "doc_id",
        (F.octet_length(content).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(F.col("doc_id"), [1] * (SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with dictionaries trained on documents outside the holdout set."""
    dictionaries = language.train_dictionaries(
        read_table(spark, data_dir, "documents").filter(~_is_held_out())
    )
    predictions_df = language.identify_language(
        _read_texts(spark, data_dir), dictionaries
    )
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return licenses.scan_licenses(_read_texts(spark, data_dir)).drop("text")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate links and group at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.group_by_jaccard_similarity(_read_texts(spark, data_dir))
