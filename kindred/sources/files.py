"""Utilities for reading and writing individual files on shared storage.

Small control files use the session's Hadoop file system. Data files are read and written by
tasks using Arrow's file systems (local, HDFS, S3 and Google Cloud Storage).
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    element_at,
    expr,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    try_url_decode,
    url_encode,
    when,
)

# Placeholder file name for the empty string. No other string encodes to this value.
_NO_NAME = "%"

# File systems limit name length, so long names are split across subfolders. Encoded text never contains a tilde.
_NAME_LENGTH = 200
_CONTINUED = "~/~"

# Marker file for folders whose names were produced by `encode_name`. Without it, names are read as is.
_ENCODED_MARK = "_encoded_names"

# Matches this module's internal files: the marker, uncommitted temp files, and their Hadoop checksums.
_BOOKKEEPING = re.compile(rf"\.?{_ENCODED_MARK}(\.crc)?|\.[0-9a-f]{{32}}\.draft")

# Number of characters, or of listed files, that a task buffers before emitting a batch.
_BATCH_CHARACTERS = 1 << 24
_BATCH_FILES = 10_000


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def input_file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each name from the JVM as `inputFiles` does."""
    return len(df._jdf.inputFiles())


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves identically on every node."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder; fail if the destination exists."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    _, destination = _get_hadoop_fs_and_path(spark, new_path)
    if fs.exists(destination) or not fs.rename(hadoop_path, destination):
        raise FileExistsError(new_path)


def _create_unique_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent.rstrip('/')}/kindred-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    folder = _create_unique_folder(spark, parent)
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on uniquely named folders that the caller created in this run."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` that is deleted when the context exits."""
    folder = _create_unique_folder(spark, parent)
    try:
        yield folder
    finally:
        remove_temp_folder(spark, folder)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file; fail if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def get_arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI from `as_uri` or a file scan."""
    return FileSystem.from_uri(
        quote(unquote(uri), safe=":/@").replace("s3a://", "s3://", 1)
    )


def encode_name(name: Column | str) -> Column:
    """Percent-encode any string as a file name that Spark will not treat as hidden, a glob pattern or a path."""
    encoded = url_encode(name)
    for pattern, escape in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"^\.", "%2E"),
        ("^_", "%5F"),
        ("^$", _NO_NAME),
    ):
        encoded = regexp_replace(encoded, pattern, escape)
    return regexp_replace(encoded, f".{{{_NAME_LENGTH}}}", f"$0{_CONTINUED}")


def mark_names_encoded(spark: SparkSession, folder: str) -> None:
    """Write a marker telling readers that all names under `folder` come from `encode_name` and need decoding."""
    publish_text(spark, f"{folder}/{_ENCODED_MARK}", "")


def names_are_encoded(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the marker written by `mark_names_encoded`."""
    return exists(spark, f"{folder}/{_ENCODED_MARK}")


def _percent_decode(text: Column | str) -> Column:
    return try_url_decode(regexp_replace(text, r"\+", "%2B"))


def _path_parts(path: Column | str, encoded: bool) -> Column:
    """Split a path into segments, decoding them if `encoded` is true."""
    if not encoded:
        return split(path, "/")
    parts = split(replace(path, lit(_CONTINUED)), "/")
    return transform(
        parts, lambda part: when(part != _NO_NAME, _percent_decode(part)).otherwise("")
    )


def _scanned_path() -> Column:
    return _percent_decode(
        regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?/", "")
    )


def scanned_path_part(place: int, encoded: bool) -> Column:
    """Return the input file's path segment at index `place` (-1 is the last), decoding it if `encoded` is true."""
    return element_at(_path_parts(_scanned_path(), encoded), place)


def _with_file_name(files_df: DataFrame, source: str) -> DataFrame:
    """Convert each `path` relative to `source` to a `file_name`, and flag empty or hidden files as `overlooked`."""
    name = array_join(
        _path_parts("path", names_are_encoded(files_df.sparkSession, source)), "/"
    )
    return files_df.select(
        "uri",
        name.alias("file_name"),
        expr("size = 0 OR path RLIKE '(^|/)[._]' AS overlooked"),
    )


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """List the `uri` and `file_name` of a file, or of all files under a folder, without reading them.

    Unlike Spark's own listing, this includes empty files and names starting with a dot or an underscore,
    flagged as `overlooked`. One task lists the root folder, then its subfolders are listed in parallel.
    """
    if not exists(spark, source):
        raise FileNotFoundError(f"there is nothing at {source}")
    root_uri = as_uri(spark, source).rstrip("/")
    schema = pa.schema({"uri": pa.string(), "path": pa.string(), "size": pa.int64()})

    def list_entries(path: str) -> Iterator[dict]:
        fs, root_path = get_arrow_file_system(root_uri)
        path_info = fs.get_file_info(f"{root_path}/{path}".rstrip("/"))
        for info in (
            [path_info]
            if path_info.is_file
            else fs.get_file_info(FileSelector(path_info.path, recursive=bool(path)))
        ):
            relative_path = info.path.removeprefix(root_path)
            if info.is_file and not _BOOKKEEPING.fullmatch(info.base_name):
                yield {
                    "uri": root_uri + quote(relative_path),
                    "path": relative_path[1:] or info.base_name,
                    "size": info.size,
                }
            elif info.type == FileType.Directory and not path:
                yield {"path": relative_path[1:]}

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        entries = (
            entry
            for row in rows
            for entry in ([row] if row["uri"] else list_entries(row["path"]))
        )
        for chunk in batched(entries, _BATCH_FILES):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    root_df = spark.sql("SELECT string(null) AS uri, '' AS path, bigint(null) AS size")
    top_level_df = root_df.mapInArrow(expand_folders, root_df.schema)
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return _with_file_name(
        repartitioned_df.mapInArrow(expand_folders, root_df.schema), source
    )


def stream_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Return a stream of incoming files with the same columns as `list_files`, excluding `overlooked` files."""
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", files_per_batch
    )
    reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    depth = urlsplit(as_uri(spark, folder)).path.rstrip("/").count("/")
    relative_path = regexp_replace(_scanned_path(), f"^([^/]*/){{{depth}}}", "")
    files_df = reader.load(folder, recursiveFileLookup=True).select(
        "_metadata.file_path", relative_path, "length"
    )
    return _with_file_name(files_df.toDF("uri", "path", "size"), folder).filter(
        "NOT overlooked"
    )


def with_file_bodies(
    files_df: DataFrame, read_bodies: Callable[[list[dict]], Iterable[str | None]]
) -> DataFrame:
    """Add a `body` column by calling `read_bodies` on each batch of rows. Tasks buffer only a few bodies at a time."""

    def add_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, buffered_chars = [], 0
            for rows_read, body in enumerate(read_bodies(batch.to_pylist()), 1):
                bodies.append(body)
                buffered_chars += len(body or "")
                if buffered_chars >= _BATCH_CHARACTERS or rows_read == len(batch):
                    yield batch[rows_read - len(bodies) : rows_read].append_column(
                        "body", pa.array(bodies, pa.string())
                    )
                    bodies, buffered_chars = [], 0

    return files_df.mapInArrow(
        add_bodies, files_df.selectExpr("*", "string(null) AS body").schema
    )


def output_file_exists(spark: SparkSession, folder: str, path: Column | str) -> Column:
    """Return whether each `path` under `folder` is a file. Tasks check paths directly, without listing the folder."""
    uri = as_uri(spark, folder)

    @arrow_udf("boolean")
    def file_exists(paths: pa.Array) -> pa.Array:
        fs, root_path = get_arrow_file_system(uri)
        file_infos = fs.get_file_info(
            [f"{root_path}/{name}" for name in paths.to_pylist()]
        )
        return pa.array([info.is_file for info in file_infos], pa.bool_())

    return file_exists.asNondeterministic()(path)


def write_file_atomically(
    folder_uri: str, path: str, content: bytes | pa.Buffer
) -> None:
    """Write a file atomically, so that task failures and retries are safe."""
    fs, root_path = get_arrow_file_system(folder_uri)
    parent = f"{root_path}/{path}".rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{root_path}/{path}")


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's binary `content` to its `path` under `folder`, and return the rows without `content`.

    No file is written for null content. Writes are lazy and run when the result is evaluated.
    """
    make_folder(files_df.sparkSession, folder)
    uri = as_uri(files_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if content.is_valid:
                    write_file_atomically(uri, path, content.as_buffer())
            yield batch.drop_columns(["content"])

    return files_df.mapInArrow(write_batches, files_df.drop("content").schema)
