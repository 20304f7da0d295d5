"""Integration tests for the pipeline and queries, run against directories of Parquet tables."""

import zlib
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from kindred.llm import queries
from kindred.plans.scratch import materialize
from tests.llm.texts import replace_random_words, make_edge_case_rows, generate_text

PASSAGE = generate_text(800, 60)
ITEM = generate_text(801, 25)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 100 + 5 * doc_id) for doc_id in range(60)}
# Generate low-quality documents by corrupting clean text.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 150).replace(" ", "$$$ ")
    for doc_id in range(100, 115)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: replace_random_words(CLEAN_DOCS[30], 0, 2),
    202: f"{generate_text(202, 100)} {PASSAGE}",
    203: f"{PASSAGE} {generate_text(203, 100)}",
    204: f"{generate_text(204, 100)} {ITEM}",
    205: " ".join(CLEAN_DOCS[50].split()[:120]),
}


def write_folder(spark, data_dir: Path, texts: list[tuple]) -> str:
    tables = {
        "documents": [
            (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts
        ],
        "labels": [
            (doc_id, int(doc_id in CLEAN_DOCS))
            for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        ],
        "benchmark": [(1, ITEM)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, queries.SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_folder(
        spark, tmp_path, list((CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items())
    )
    docs_df = queries.read_table(spark, data_dir, "documents").selectExpr(
        "*", "1 AS score", "2 AS n_tokens", "3 AS rest"
    )
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs_df = output_df
    assert removed_ids == [set(LOW_QUALITY_DOCS), {200, 201}, {205}, {204}]
    expected = CLEAN_DOCS | {202: INJECTED_DOCS[202], 203: generate_text(203, 100)}
    assert sorted(docs_df["doc_id", "text", "n_chars"].collect()) == [
        (i, text, len(text)) for i, text in expected.items()
    ]
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    } == set(expected)


@pytest.mark.parametrize(
    "texts", [[], make_edge_case_rows(300)], ids=["no rows", "odd rows"]
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, texts):
    packed_df = corpus_pipeline.run(spark, write_folder(spark, tmp_path, texts))
    assert {row.doc_id for row in packed_df.collect()} == {
        doc_id for doc_id, _ in texts
    } - {None, 301, 302}


def test_repeated_passages_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL)
        actual_df = queries.repeated_passages(spark, sample_dir)
        assert (actual_df.columns, sorted(actual_df.collect())) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_quality_ranking_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_labels = {
        doc_id: quality
        for doc_id, quality in labels_df.collect()
        if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    scored = sorted(queries.quality_ranking(spark, sample_dir).collect())
    is_correct = [
        row.predicted == held_out_labels[row.doc_id]
        for row in scored
        if row.held_out and row.doc_id in held_out_labels
    ]
    assert len(is_correct) == len(held_out_labels)
    assert sum(is_correct) >= 0.9 * len(is_correct)

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    labels_df.filter(~labels_df.doc_id.isin(list(held_out_labels))).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert sorted(queries.quality_ranking(spark, str(tmp_path)).collect()) == scored
