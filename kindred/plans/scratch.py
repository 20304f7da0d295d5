"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and lets each
reader scan only the columns it needs.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kindred.session import is_local_mode
from kindred.settings import COMPRESSION
from kindred.sources import files

_run_folders: dict[tuple[str, str], str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kindred-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, created on first use and deleted when the application ends."""
    shared_folder = _get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        _run_folders[run_key] = files.create_temp_folder(spark, shared_folder)
    return _run_folders[run_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the enclosing `scratch_folder` block, or to the application if there is none."""
    return f"{_block_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Write a `with` block's intermediates to a new folder deleted on exit, so long runs do not accumulate them."""
    with files.temporary_folder(spark, _get_run_folder(spark)) as folder:
        token = _block_folder.set(folder)
        try:
            yield folder
        finally:
            _block_folder.reset(token)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet table and return a DataFrame that reads it."""
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to a scratch table and return that table."""
    return write_table(df, new_scratch_path(df.sparkSession, "table"))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it created."""
    path = new_scratch_path(spark, "table")
    with scratch_folder(spark):
        return write_table(build(), path)


def observe_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregate metrics that are computed during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        df.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        observation,
    )


def materialize_with_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with SQL aggregate metrics computed in the same pass."""
    observed, observation = observe_metrics(df, **metrics)
    return materialize(observed), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count."""
    table, metrics = materialize_with_metrics(df, rows="count(*)")
    return table, metrics["rows"]


def evaluate_and_count(df: DataFrame) -> int:
    """Evaluate every row and column of `df` by writing to the noop sink, and return the row count."""
    observed, observation = observe_metrics(df, rows="count(*)")
    observed.write.format("noop").save(mode="append")
    return observation.get["rows"]
