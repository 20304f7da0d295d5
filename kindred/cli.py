"""Command-line interface with one subcommand per job. Run `python -m kindred --help` to list them."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs import index as index_jobs
from kindred.jobs.corpus import corpus_table, deduplicate, load_corpus, merge_updates
from kindred.jobs.end_to_end import EndToEndPipeline
from kindred.jobs.extract import extract_archives
from kindred.jobs.ground_truth import evaluate_index, save_ground_truth
from kindred.jobs.scaling import measure_scaling
from kindred.jobs.search import search_by_tracks, search_index
from kindred.operators import diagnostics
from kindred.operators.distinct_sets import DistinctSets, eligible
from kindred.operators.nearest import nearest_playlists
from kindred.operators.search import (
    UnknownPlaylistError,
    search_one,
    search_one_exhaustively,
)
from kindred.plans.pruning import Table, read_all_rows
from kindred.session import get_session
from kindred.settings import (
    DEFAULT_BANDING,
    MIN_ENTRIES,
    SLICES_PER_ARCHIVE,
    THRESHOLD,
    TOP_K,
    Banding,
)
from kindred.sources.corpus import read_corpus, read_lines
from kindred.sources.database import DatabaseIndex
from kindred.sources.pair_files import ground_truth_folder, read_pair_ids
from kindred.sources.stored_index import Index, StoredIndex

INDEX_REPORTS = {
    "summary": diagnostics.summary,
    "preview": diagnostics.preview,
    "most-entries": diagnostics.most_entries,
    "most-hashes": diagnostics.most_distinct_hashes,
    "hot-buckets": diagnostics.hot_buckets,
    "shared-buckets": diagnostics.most_shared_entries,
    "histogram": diagnostics.entry_histogram,
    "isolated": diagnostics.isolated_playlists,
    "band-load": diagnostics.band_load,
}


def _parse_banding(text: str) -> Banding:
    bands, rows = text.split("x")
    return Banding(int(bands), int(rows))


ARGUMENTS = {
    "source": {"help": "the file or folder to read"},
    "output": {"help": "the folder to write"},
    "corpus": {
        "help": "the corpus: an NDJSON file or folder, or a table written by `store`"
    },
    "table": {"help": "the folder of the stored corpus"},
    "index": {
        "help": "the folder of the stored index; build, searches, evaluate and inspect also take a JDBC address"
    },
    "truth": {
        "help": "the folder that holds one ground_truth_<threshold> folder per threshold"
    },
    "updates": {"help": "a Parquet change feed"},
    "requests": {
        "help": "a Parquet table of searches: request_id, and pid or else tracks"
    },
    "url": {"help": "the JDBC address of the database"},
    "pid": {"type": int, "help": "the playlist to search for"},
    "report": {"choices": INDEX_REPORTS},
    "--n-files": {
        "type": int,
        "default": SLICES_PER_ARCHIVE,
        "help": "slices per archive (default %(default)s)",
    },
    "--all": {"action": "store_true", "help": "take all slices"},
    "--fresh": {
        "action": "store_true",
        "help": "replace the index instead of adding to it",
    },
    "--banding": {
        "type": _parse_banding,
        "help": "BANDSxROWS (default: the index's own, or 16x8)",
    },
    "--table-options": {
        "help": "SQL that keys a new database table (default: an index on band and hash)"
    },
    "--threshold": {
        "type": float,
        "default": THRESHOLD,
        "help": "the least score (default %(default)s)",
    },
    "--min-entries": {
        "type": int,
        "default": MIN_ENTRIES,
        "help": "the size filter (default %(default)s)",
    },
    "-k": {
        "type": int,
        "default": TOP_K,
        "help": "neighbours per playlist (default %(default)s)",
    },
    "--inclusive": {
        "action": "store_true",
        "help": "also keep scores equal to the threshold",
    },
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _open_existing_index(spark: SparkSession, args: Namespace) -> StoredIndex:
    index = StoredIndex(spark, args.index, getattr(args, "banding", None))
    if not index.table.version:
        raise FileNotFoundError(f"there is no index at {args.index}")
    return index


def _open_database_index(
    spark: SparkSession, args: Namespace, url: str, banding: Banding | None
) -> DatabaseIndex:
    table_options = getattr(args, "table_options", None)
    return DatabaseIndex(
        spark,
        url,
        banding or DEFAULT_BANDING,
        options={"createTableOptions": table_options} if table_options else {},
    )


def _open_index(
    spark: SparkSession, args: Namespace, may_be_new: bool = False
) -> Index:
    if args.index.startswith("jdbc:"):
        return _open_database_index(spark, args, args.index, args.banding)
    return (
        StoredIndex(spark, args.index, args.banding)
        if may_be_new
        else _open_existing_index(spark, args)
    )


def _open_corpus(spark: SparkSession, args: Namespace) -> Table:
    table = corpus_table(spark, args.corpus)
    return table if table.version else read_corpus(spark, args.corpus)


def _read_corpus_df(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_all_rows(_open_corpus(spark, args))


@_register_command("extract", "source", "output", "--n-files", "--all")
def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract ZIP deliveries into the NDJSON corpus, skipping the slices already done."""
    return extract_archives(
        spark, args.source, args.output, None if args.all else args.n_files
    )


@_register_command("load", "source", "output")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load damaged NDJSON files into a table with unique ids, and quarantine the bad lines."""
    load_corpus(read_lines(spark, args.source), args.output)


@_register_command("store", "corpus", "table")
def _store(spark: SparkSession, args: Namespace) -> None:
    """Store a corpus bucketed by pid, so that a search reads only the playlists that it needs."""
    corpus_table(spark, args.table).replace(_read_corpus_df(spark, args))


@_register_command("merge", "updates", "table")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Apply changed, new and deleted playlists to a stored corpus."""
    merge_updates(corpus_table(spark, args.table), spark.read.parquet(args.updates))


@_register_command(
    "build", "corpus", "index", "--fresh", "--banding", "--table-options"
)
def _build(spark: SparkSession, args: Namespace) -> None:
    """Add a corpus to the index."""
    index = _open_index(spark, args, may_be_new=True)
    index_jobs.build_index(_read_corpus_df(spark, args), index, args.fresh)
    if isinstance(index, StoredIndex):
        index.table.compact_if_fragmented()


@_register_command("update", "updates", "index")
def _update(spark: SparkSession, args: Namespace) -> None:
    """Apply changed, new and deleted playlists to the index."""
    index_jobs.upsert_index(
        spark.read.parquet(args.updates), _open_existing_index(spark, args)
    )


@_register_command("compact", "index")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the index without repeated entries."""
    index_jobs.compact_index(_open_existing_index(spark, args))


@_register_command("inspect", "index", "report", "--banding")
def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one of the reports on the index; the preview also shows its columns."""
    entries = _open_index(spark, args).read()
    if args.report == "preview":
        entries.printSchema()
    return INDEX_REPORTS[args.report](entries)


@_register_command("publish", "index", "url", "--table-options")
def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the index into a SQL database, in place of what its table holds."""
    index = _open_existing_index(spark, args)
    return index_jobs.load_database(
        index.read(), _open_database_index(spark, args, args.url, index.banding)
    )


@_register_command("search", "corpus", "index", "pid", "--threshold", "--banding")
def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the playlists similar to one through the index."""
    index = _open_index(spark, args)
    hits, candidates = search_one(
        _open_corpus(spark, args), index, args.pid, args.threshold, index.banding
    )
    print(f"candidates: {candidates}")
    return hits


@_register_command("search-exact", "corpus", "pid", "--threshold", "--inclusive")
def _search_exact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find all playlists that score above the threshold with one, without an index."""
    return search_one_exhaustively(
        _read_corpus_df(spark, args), args.pid, args.threshold, args.inclusive
    )


@_register_command(
    "search-batch", "corpus", "index", "requests", "--threshold", "--banding"
)
def _search_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a table of search requests through the index."""
    search_args = (
        spark.read.parquet(args.requests),
        _open_corpus(spark, args),
        _open_index(spark, args),
    )
    return search_index(*search_args, args.threshold).union(
        search_by_tracks(*search_args, args.threshold)
    )


@_register_command("nearest", "corpus", "requests", "-k")
def _nearest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the exact nearest playlists of each requested one, however low their scores."""
    corpus = DistinctSets.of(_read_corpus_df(spark, args))
    return nearest_playlists(
        corpus.restricted_to(spark.read.parquet(args.requests)), corpus, args.k
    )


@_register_command("scaling", "corpus", "requests", "output", "--threshold")
def _scaling(spark: SparkSession, args: Namespace) -> DataFrame:
    """Time the index build and both kinds of search on growing parts of the corpus, and save the times as CSV."""
    return measure_scaling(
        spark.read.parquet(args.requests),
        _read_corpus_df(spark, args),
        args.output,
        args.threshold,
    )


@_register_command("ground-truth", "corpus", "truth", "--threshold", "--min-entries")
def _ground_truth(spark: SparkSession, args: Namespace) -> None:
    """Save all truly similar pairs as CSV."""
    corpus = DistinctSets.of(eligible(_read_corpus_df(spark, args), args.min_entries))
    save_ground_truth(corpus, args.truth, args.threshold)


@_register_command(
    "evaluate", "corpus", "index", "truth", "--threshold", "--min-entries", "--banding"
)
def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure the index against the saved ground truth."""
    index = _open_index(spark, args)
    true_pairs = read_pair_ids(spark, ground_truth_folder(args.truth, args.threshold))
    corpus = DistinctSets.of(
        eligible(_read_corpus_df(spark, args), args.min_entries),
        index.banding.num_hashes,
    )
    return evaluate_index(corpus, index, true_pairs, args.threshold)


@_register_command("dedup", "corpus", "output", "--threshold")
def _dedup(spark: SparkSession, args: Namespace) -> None:
    """Write the corpus without its near copies, and the map from removed playlists to survivors."""
    deduplicate(_read_corpus_df(spark, args), args.output, args.threshold)


@_register_command("report", "source", "output", "--threshold")
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract, index and evaluate a folder of slices; a restart skips the finished stages."""
    return EndToEndPipeline(spark, args.source, args.output, args.threshold).run()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kindred", description="Find similar playlists with Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=1000,
        help="result rows to print (default %(default)s)",
    )
    parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of printing it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kindred").setLevel(logging.INFO)
    try:
        result = args.run(get_session(), args)
    except (UnknownPlaylistError, FileNotFoundError) as exc:
        print(*exc.args, file=sys.stderr)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
