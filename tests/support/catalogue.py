"""Registry of queries by name, with helpers to validate their results."""

import inspect
from functools import cache
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

from pyspark.sql import SparkSession

from kindred.queries import corpus, evaluation, families, index, pairs
from tests.support import quality
from tests.support.brute_force import Expected, expected_for
from tests.support.compare import assert_same_rows, collect_rows, run_sql

QUERIES = {
    name: function
    for module in (
        corpus,
        index,
        pairs,
        evaluation,
        families,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@cache
def promised_columns() -> dict[str, list[str]]:
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()[1:]
    return {
        name: columns.split(", ")
        for name, columns in (line.split(": ") for line in lines)
    }


def check_query(spark: SparkSession, name: str, data_dir: str) -> None:
    """Validate a query's schema, key uniqueness and rows.

    Rows are checked against the reference SQL, if any, and against either the brute-force result or the quality bounds.
    """
    result_df = QUERIES[name](spark, data_dir)
    columns = promised_columns()[name]
    rows = collect_rows(result_df)
    key_indices = [i for i, column in enumerate(columns) if column.startswith("*")]
    assert result_df.dtypes == [tuple(column.lstrip("*").split()) for column in columns]
    assert not key_indices or len(
        {tuple(row[i] for i in key_indices) for row in rows}
    ) == len(rows)
    if sql := get_reference_sql(name):
        sql_columns, sql_rows = run_sql(sql, data_dir)
        assert result_df.columns == sql_columns
        assert_same_rows(rows, sql_rows)
    if hasattr(Expected, name):
        assert_same_rows(rows, getattr(expected_for(data_dir), name)())
    else:
        getattr(quality, name)(rows, expected_for(data_dir))
