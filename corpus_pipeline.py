"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last return a
subset of their input rows with the schema unchanged, including any extra columns. The first stage drops null,
empty and letterless texts, and the third removes duplicate rows. Empty input yields empty output at every stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.llm import jaccard, language, queries, repetition
from marginmill.llm.frames import wrap_rows, unwrap_rows
from marginmill.scratch import materialize, materialize_steps
from marginmill.sources.extracts import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as a language found in ``lang``; drop all if it has no labels."""
    identified = language.identify_language(
        wrap_rows(docs, text=F.col("text")), language.train_dictionaries(docs)
    )
    return unwrap_rows(identified.filter("accepted"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return unwrap_rows(
        repetition.evaluate_repetition(wrap_rows(docs, text=F.col("text"))).filter(
            "kept"
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.group_by_jaccard_similarity(docs, count_links=False)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources, dropping documents in excess of each source's target."""
    scheduled = queries.build_mixture_schedule(
        wrap_rows(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    )
    return unwrap_rows(scheduled.filter("selected").orderBy("slot", "position"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks and assign each a position in a 1,024-token sequence."""
    return queries.build_packed_pieces(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet for the next stage."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *earlier_stages, (_, final_stage) = STAGES
        for _, stage in earlier_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_steps(spark, run_stages)
