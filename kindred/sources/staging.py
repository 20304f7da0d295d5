"""Export tables to the file layouts that the jobs read, without adding or dropping rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string, md5, substring_index, when

from kindred.plans.partitioning import repartition_if_few_files
from kindred.plans.scratch import evaluate_and_count, new_scratch_path
from kindred.settings import COMPRESSION
from kindred.sources import files
from kindred.sources.corpus import read_corpus, write_corpus

# Default number of micro-batches when replaying a table as a stream.
REPLAY_BATCHES = 3

# Longer text files are split into parts so that no task has to hold an entire file in memory.
LINES_PER_FILE = 100_000


def stage_corpus(playlists: DataFrame) -> DataFrame:
    """Write playlists as NDJSON files and read them back as a corpus."""
    folder = new_scratch_path(playlists.sparkSession, "corpus")
    write_corpus(
        repartition_if_few_files(playlists.select("pid", "tracks"), "pid"), folder
    )
    return read_corpus(playlists.sparkSession, folder)


def _write_staged_files(files_df: DataFrame) -> tuple[str, int]:
    folder = new_scratch_path(files_df.sparkSession, "files")
    files.mark_names_encoded(files_df.sparkSession, folder)
    return folder, evaluate_and_count(
        files.write_files(files_df.toDF("path", "content"), folder)
    )


def stage_files(
    df: DataFrame, name_column: str, content_column: str
) -> tuple[str, int]:
    """Write one file per row from the name and content columns; return the folder and the file count."""
    return _write_staged_files(
        repartition_if_few_files(df, name_column).select(
            files.encode_name(name_column), col(content_column).cast("binary")
        )
    )


def stage_pair_lines(lines: DataFrame) -> str:
    """Write lines as CSV files, grouped by the top-level folder of `file_name`; return the staging root.

    A file with no parent folder is written to a folder named after it under `loose`.
    """
    # Embedded line breaks would split a line. Replace them with spaces, which are equally invalid in an ID.
    sorted_lines_expr = r"sort_array(collect_list(struct(line_no, translate(line, '\r\n', '  ') AS line))).line"
    parts_df = lines.groupBy(
        "file_name", expr(f"line_no div {LINES_PER_FILE} AS part")
    ).agg(expr(rf"binary(array_join({sorted_lines_expr}, '\n') || '\n') AS content"))
    folder = files.encode_name(substring_index("file_name", "/", 1))
    parent = when(col("file_name").contains("/"), "").otherwise("loose/")
    path = format_string("%s%s/%s-%d.csv", parent, folder, md5("file_name"), "part")
    return _write_staged_files(parts_df.select(path, "content"))[0]


def files_per_batch(file_count: int, batches: int = REPLAY_BATCHES) -> int:
    """Return the `maxFilesPerTrigger` needed to read `file_count` files in at most `batches` micro-batches."""
    return max(1, math.ceil(file_count / batches))


def replay_as_stream(df: DataFrame, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a DataFrame as a file stream over several micro-batches. Row order is not guaranteed."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "feed")
    source_file_count = files.input_file_count(df)
    min_files = max(spark.sparkContext.defaultParallelism // 2, 1)
    if source_file_count > min_files:
        # The scan already has enough parallelism, so each task can split its rows into files without a shuffle.
        writer = df.write.option(
            "maxRecordsPerFile", max(df.count() // (batches * source_file_count), 1)
        )
    else:
        writer = df.repartition(batches * min_files).write
    writer.parquet(folder, compression=COMPRESSION)
    file_count = files.input_file_count(spark.read.schema(df.schema).parquet(folder))
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch(file_count, batches)
    )
    return reader.parquet(folder)
