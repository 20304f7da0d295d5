"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and `sf_dir`
is the directory containing the `documents`, `labels` and `benchmark` tables. All stages except the last
preserve their input columns, and every stage returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kindred.llm.decontamination import drop_contaminated
from kindred.llm.jaccard_join import drop_near_duplicates
from kindred.llm.quality import drop_low_quality
from kindred.llm.queries import pack_texts, train_quality_ranker, read_table
from kindred.llm.substring_dedup import drop_repeated_passages
from kindred.plans.scratch import materialize_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a ranker trained on the labelled documents in `sf_dir`.

    Rows are scored on text only, with null treated as empty. All rows are kept if either label class is missing.
    """
    return drop_low_quality(docs, train_quality_ranker(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group; texts with no words form one group.

    Rows with a null id are dropped. For duplicate ids, only the row with the maximum text value is considered.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id, and update `n_chars`.

    Documents with all words removed are dropped; those with none removed keep their text, even if null or empty.
    Null and duplicate ids are handled as in the previous stage.
    """
    cleaned = drop_repeated_passages(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept; ids are handled as above."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens and EOS token into a training sequence; null or empty text yields only EOS.

    Rows with a null id are dropped. For duplicate ids, the longest document is packed.
    """
    return pack_texts(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
