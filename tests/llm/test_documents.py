from kindred.llm.documents import deduplicate_by_id
from tests.llm.texts import get_texts_by_id, documents, make_edge_case_rows


def test_keeps_row_with_max_text_per_id(spark, any_limits):
    rows = make_edge_case_rows(100) + [
        (doc_id, text) for doc_id in range(10) for text in (None, "b", "a", "b")
    ]
    docs = documents(spark, rows)
    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(deduplicated["doc_id", "text", "row"].collect()) == [
        (*row, "own row") for row in get_texts_by_id(rows).items()
    ]


def test_duplicate_id_does_not_shuffle_other_rows(spark):
    docs = spark.range(200, numPartitions=5).selectExpr(
        "greatest(id, 1) AS doc_id", "string(id) AS text"
    )
    deduplicated = (
        deduplicate_by_id(docs).selectExpr("doc_id", "spark_partition_id()").collect()
    )
    assert sorted(row for row in deduplicated if row.doc_id > 1) == [
        (doc_id, doc_id // 40) for doc_id in range(2, 200)
    ]
