"""Helpers that control parallelism, partitioning and where expressions are evaluated in a plan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from kindred.session import is_local_mode
from kindred.sources.files import input_file_count


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is compute-heavy relative to its input size.

    Adaptive query execution sizes partitions by bytes, so it would coalesce such a stage into too few
    tasks. A cluster may scale up later, so outside local mode the shuffle partition count is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_across_tasks(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition `df` across all tasks, by `keys` if given and round-robin otherwise."""
    return df.repartition(parallelism(df.sparkSession), *keys)


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` if it has too few input files to use every core; otherwise return it unchanged."""
    if input_file_count(df) >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return repartition_across_tasks(df, *keys)


def sort_without_recompute(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort an expensive DataFrame without computing it twice.

    A global sort first samples its input. Shuffling beforehand lets the sampling pass and the sort
    read the same shuffle output instead of recomputing the rows.
    """
    return df.repartition(*df.columns).orderBy(*order)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is not re-evaluated by downstream filters.

    Catalyst inlines a projected expression into every filter above it, but does not inline generator output.
    """
    return df.withColumn(name, explode(array(expr)))
