"""CSV files of similar pairs, with the header `pid_a,pid_b,jaccard`."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, regexp_extract, sort_array

from kindred.plans.partitioning import with_column_computed_once
from kindred.sources import files

PAIR_SCHEMA = "pid_a bigint, pid_b bigint, jaccard double"

# Matches a line starting with two integer fields, each optionally double-quoted. Groups 2 and 4 capture the IDs.
_ID_PAIR_PATTERN = r'^("?)([+-]?[0-9]+)\1,("?)([+-]?[0-9]+)\3(?:,|\z)'


def ground_truth_folder(root: str, threshold: float) -> str:
    """Return the path of the ground truth pairs for a threshold."""
    return f"{root}/ground_truth_{float(threshold)}"


def write_pairs(pairs: DataFrame, folder: str) -> None:
    """Write scored pairs at full precision, replacing any existing output.

    The new files are swapped in only after the write completes. The previous output is kept in a
    hidden sibling folder with the suffix `.replaced`.
    """
    spark = pairs.sparkSession
    parent, name = posixpath.split(folder.rstrip("/"))
    hidden_prefix = posixpath.join(parent, f".{name}.{uuid.uuid4().hex}")
    pairs.select("pid_a", "pid_b", "jaccard").write.csv(
        f"{hidden_prefix}.draft", header=True
    )
    if files.exists(spark, folder):
        files.rename(spark, folder, f"{hidden_prefix}.replaced")
    files.rename(spark, f"{hidden_prefix}.draft", folder)


def read_scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scored pairs written by `write_pairs`."""
    return spark.read.csv(folder, schema=PAIR_SCHEMA, header=True, mode="FAILFAST")


def read_pair_ids(
    spark: SparkSession, path: str, per_folder: bool = False
) -> DataFrame:
    """Read distinct pairs (`pid_a <= pid_b`) from possibly malformed files, optionally per source `folder`.

    A line is valid if it starts with two IDs that fit in 64 bits, regardless of later fields. All other
    lines, including headers, are skipped. Files are read as plain text so that an unbalanced quote cannot
    affect the parsing of subsequent lines.
    """
    first_id, second_id = (
        regexp_extract("value", _ID_PAIR_PATTERN, group).try_cast("bigint")
        for group in (2, 4)
    )
    folder = files.scanned_path_part(-2, files.names_are_encoded(spark, path))
    lines = spark.read.text(path, recursiveFileLookup=True).withColumn("folder", folder)
    pairs = (
        with_column_computed_once(lines, "ids", sort_array(array(first_id, second_id)))
        .selectExpr("folder", "ids[0] AS pid_a", "ids[1] AS pid_b")
        .dropna()
    )
    return (pairs if per_folder else pairs.drop("folder")).distinct()
