"""Resumable pipeline that builds an index from a directory of slices and reports on its quality."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs.extract import extract_slice_files
from kindred.jobs.ground_truth import evaluate_index, save_ground_truth
from kindred.jobs.index import build_index
from kindred.operators.distinct_sets import DistinctSets, eligible
from kindred.settings import THRESHOLD
from kindred.sources import files
from kindred.sources.corpus import CORPUS_SCHEMA, last_versions
from kindred.sources.pair_files import ground_truth_folder, read_pair_ids
from kindred.sources.slices import read_stored_slices
from kindred.sources.stored_index import StoredIndex
from kindred.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

REPORT_SCHEMA = "playlists bigint, index_rows bigint, true_pairs bigint, found_pairs bigint, recall double"


class EndToEndPipeline:
    """Runs extraction, indexing, ground truth and evaluation on the slices in `source`, writing under `work_dir`.

    Each completed stage writes a marker file to `work_dir/finished`. Interrupted stages are safe to rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        work_dir: str,
        threshold: float = THRESHOLD,
    ):
        self.spark = spark
        self.source = source
        self.work = work_dir
        self.threshold = float(threshold)
        self.corpus = VersionedTable(spark, f"{work_dir}/corpus", CORPUS_SCHEMA)
        self.index = StoredIndex(spark, f"{work_dir}/index")
        self.report = VersionedTable(
            spark, f"{work_dir}/report_{self.threshold}", REPORT_SCHEMA
        )

    def run(self) -> DataFrame:
        """Run any incomplete stages and return the single-row report."""
        stages = {
            "extract": self.extract,
            "index": self.build_index,
            f"ground_truth_{self.threshold}": self.save_ground_truth,
            f"report_{self.threshold}": self.evaluate,
        }
        for name, stage in stages.items():
            marker_path = f"{self.work}/finished/{name}"
            if files.exists(self.spark, marker_path):
                log.info("stage %s is already finished", name)
            else:
                stage()
                files.publish_text(self.spark, marker_path, "")
        return self.report.read()

    @cached_property
    def _eligible_sets(self) -> DistinctSets:
        return DistinctSets.of(
            eligible(self.corpus.read()), self.index.banding.num_hashes
        )

    def extract(self) -> None:
        """Extract the slices to NDJSON and store the last record per pid, ordered by slice name and position."""
        extract_slice_files(self.spark, self.source, f"{self.work}/slices")
        records = read_stored_slices(
            self.spark, f"{self.work}/slices", with_line_order=True
        )
        self.corpus.replace(
            last_versions(records, "slice_name", "line_order").select("pid", "tracks")
        )

    def build_index(self) -> None:
        """Rebuild the index from the full corpus."""
        build_index(self.corpus.read(), self.index, fresh=True)

    def save_ground_truth(self) -> None:
        """Save the ground-truth pairs as CSV."""
        save_ground_truth(self._eligible_sets, self.work, self.threshold)

    def evaluate(self) -> None:
        """Evaluate the index against the saved ground truth and store the report."""
        true_pairs = read_pair_ids(
            self.spark, ground_truth_folder(self.work, self.threshold)
        )
        report_df = evaluate_index(
            self._eligible_sets, self.index, true_pairs, self.threshold
        ).selectExpr(
            f"{self.corpus.read().count()}L AS playlists",
            f"{self.index.read().count()}L AS index_rows",
            "tp + fn AS true_pairs",
            "tp + fp AS found_pairs",
            "recall",
        )
        self.report.replace(report_df)
