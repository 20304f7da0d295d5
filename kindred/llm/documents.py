"""Shared helpers for operators that identify documents by `doc_id`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, max_by, struct

from kindred.llm.words import BATCH_BYTES
from kindred.plans.joins import broadcast_if_small, fits_broadcast
from kindred.plans.partitioning import repartition_if_few_files
from kindred.plans.scratch import materialize_with_count

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _select_preferred_rows(docs: DataFrame, prefer: str) -> DataFrame:
    rows = docs.select("doc_id", struct("*").alias("row"))
    preferred_row = max_by("row", struct(col("row")[prefer], col("row").cast("string")))
    return rows.groupBy("doc_id").agg(preferred_row.alias("row")).select("row.*")


def deduplicate_by_id(docs: DataFrame, prefer: str = "text") -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row with the greatest `prefer` value and dropping null ids.

    If the duplicate ids are few enough to broadcast, only their rows are shuffled in full.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids, duplicate_count = materialize_with_count(duplicate_ids)
    if not fits_broadcast(duplicate_count):
        return _select_preferred_rows(valid_docs, prefer)
    join_condition = valid_docs["doc_id"] == duplicate_ids["doc_id"]
    unique_docs, duplicate_docs = (
        valid_docs.join(broadcast(duplicate_ids), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_docs.union(_select_preferred_rows(duplicate_docs, prefer))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that the operators expect."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def limit_python_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at `BATCH_BYTES`, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, so Spark's default uses hundreds of megabytes.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def prepare_for_python_tasks(docs: DataFrame, *partition_keys: str) -> DataFrame:
    """Limit the Arrow batch size and repartition if needed so that Python tasks use all cores."""
    limit_python_batches(docs.sparkSession)
    return repartition_if_few_files(docs, *partition_keys)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` with `rejected` on `doc_id`. A small id set is broadcast to avoid shuffling text."""
    rejected_ids, rejected_count = materialize_with_count(rejected.select("doc_id"))
    return docs.join(
        broadcast_if_small(rejected_ids, rejected_count),
        docs["doc_id"] == rejected_ids["doc_id"],
        "left_anti",
    )
