"""Jobs that load, update and deduplicate a stored corpus."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kindred.operators.clustering import choose_survivors
from kindred.operators.updates import get_latest_updates
from kindred.plans.partitioning import repartition_if_few_files
from kindred.plans.scratch import materialize, write_table
from kindred.settings import THRESHOLD
from kindred.sources.corpus import check_lines, last_versions, write_corpus
from kindred.sources.shards import ShardLayout
from kindred.sources.slices import flatten_slices, only_slices, parse_slices
from kindred.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# At a few kilobytes per playlist, each shard is tens of megabytes.
CORPUS_LAYOUT = ShardLayout(("pid",), shard_rows=25_000, group_rows=32)


def corpus_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a corpus table that supports upserts; `update_id` identifies the update that produced each row.

    The table is bucketed by pid, so a search can fetch any number of candidates without shuffling other playlists.
    """
    schema = "pid bigint, name string, tracks array<string>, update_id bigint"
    return VersionedTable(spark, path, schema, key=["pid"], layout=CORPUS_LAYOUT)


def flatten_documents(documents: DataFrame, rejected_path: str) -> DataFrame:
    """Flatten valid slices in (`file_name`, `body`) rows into playlists; list invalid slices at `rejected_path`."""
    parsed = materialize(
        parse_slices(
            repartition_if_few_files(only_slices(documents), "file_name")
        ).drop("body")
    )
    parsed.filter("NOT good").select("file_name").write.json(rejected_path)
    return flatten_slices(parsed)


def load_corpus(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate NDJSON lines and load them into `output_dir/corpus`, keeping the last valid line per pid.

    Invalid lines are written to `output_dir/quarantine` with their file name, line number and rejection reason.
    """
    validated = materialize(
        check_lines(lines).selectExpr(
            "* EXCEPT (line)", "if(fault IS NULL, null, line) AS line"
        )
    )
    invalid_lines = validated.filter("fault IS NOT NULL").selectExpr(
        "file_name", "line_no", "fault AS reason", "line"
    )
    invalid_lines.write.parquet(f"{output_dir}/quarantine")
    corpus = last_versions(
        validated.select("pid", "tracks", "file_name", "line_no"),
        "file_name",
        "line_no",
    )
    return write_table(corpus, f"{output_dir}/corpus")


def merge_updates(corpus: VersionedTable, updates: DataFrame) -> dict[str, int]:
    """Atomically apply the latest update per pid; return the `inserted`, `replaced` and `deleted` counts."""
    latest_updates = materialize(get_latest_updates(updates))
    counts_df = latest_updates.join(
        corpus.read().selectExpr("pid", "true AS stored"), "pid", "left"
    ).selectExpr(
        "count_if(NOT deleted AND stored IS NULL) AS inserted",
        "count_if(NOT deleted AND stored) AS replaced",
        "count_if(deleted AND stored) AS deleted",
    )
    counts = counts_df.first().asDict()
    corpus.upsert(
        latest_updates.filter("NOT deleted").select(
            "pid", "name", "tracks", "update_id"
        ),
        retires=latest_updates,
    )
    corpus.compact_if_fragmented()
    log.info("merged updates into %s: %s", corpus.path, counts)
    return counts


def deduplicate(
    playlists: DataFrame, output_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one playlist per near-duplicate cluster; return each playlist's `survivor_pid` and `kept` flag.

    Retained playlists are written unchanged as NDJSON to `output_dir/corpus`. The table `output_dir/removed`
    maps each removed pid to its cluster's representative.
    """
    assignments = materialize(choose_survivors(playlists, threshold))
    removed = assignments.filter("NOT kept").drop("kept")
    removed.write.parquet(f"{output_dir}/removed")
    write_corpus(
        repartition_if_few_files(playlists, "pid").join(removed, "pid", "left_anti"),
        f"{output_dir}/corpus",
    )
    return assignments
