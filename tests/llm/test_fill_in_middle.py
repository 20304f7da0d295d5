import hashlib
import re
from collections import Counter
from itertools import accumulate

import duckdb
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from kindred.llm.fill_in_middle import (
    UNIT_PATTERNS,
    FimConfig,
    _find_unit_end_offsets,
    fill_in_middle,
    restore_text,
)
from kindred.llm.queries import INFILLED_DOCUMENTS_SQL, infilled_documents
from tests.llm.texts import documents, make_edge_case_rows, generate_text

# Synthetic edge cases: complete and partial sentinels, line endings, and multi-code-point graphemes.
EDGE_CASE_TEXTS = [
    "a<P>b",
    "<S>",
    "x <M>",
    "<<S<M<PP>S>M>" * 3,
    "\n\none\r\ntwo\n",
    "\U0001f1eb\U0001f1f7e\N{COMBINING TILDE}" * 9,
]
ROWS = [
    *enumerate(
        [generate_text(n, n % 30) for n in range(300)] + EDGE_CASE_TEXTS * 8, -20
    ),
    (2**63 - 1, "far"),
    *make_edge_case_rows(1000),
]

SPLITTERS = {
    "code_point": list,
    "grapheme": regex.compile(r"\X").findall,
    "word": lambda text: [part for part in regex.split(r"(?<=\s)(?=\S)", text) if part],
    "line": lambda text: [part for part in re.split("(?<=\n)", text) if part],
}


def brute_force(doc_id: int | None, text: str | None, unit: str) -> tuple:
    text = text or ""
    units = SPLITTERS[unit](text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[start : start + 8], 16) for start in range(0, 32, 8))
    if doc_id is None or not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    middle_start, middle_end = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if h4 % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
        text,
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_output_matches_brute_force_and_round_trips(spark, unit):
    infilled_df = fill_in_middle(documents(spark, ROWS), FimConfig(unit))
    actual = infilled_df.withColumn(
        "restored", restore_text("output", "form")
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force(*row, unit) for row in ROWS
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert any(row.middle_chars == 0 for row in actual)


@settings(deadline=None)
@given(
    st.sampled_from(list(UNIT_PATTERNS)),
    st.text("ab \r\n\N{COMBINING TILDE}\N{ZWJ}\U0001f1eb\U0001f469"),
    st.integers(1, 6),
)
def test_chunked_matching_preserves_unit_boundaries(unit, text, match_chars):
    assert list(_find_unit_end_offsets(unit, text, match_chars)) == list(
        accumulate(map(len, SPLITTERS[unit](text)))
    )


def test_multi_chunk_text_matches_brute_force(spark):
    row = (3, "é\U0001f600 x\n" * 700_000)
    assert [
        tuple(actual) for actual in fill_in_middle(documents(spark, [row])).collect()
    ] == [brute_force(*row, "code_point")[:-1]]


def test_round_trips_with_custom_sentinels_and_rates(spark):
    config = FimConfig(
        "line",
        seed=7,
        fim_percent=100,
        spm_percent=100,
        sentinels=("[pre]", "[suf]", "[mid]"),
    )
    infilled_df = fill_in_middle(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))), config
    )
    actual = infilled_df.select(
        "doc_id", "form", restore_text("output", "form", config)
    ).collect()
    assert sorted(actual) == [
        (doc_id, "spm", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


@pytest.mark.parametrize(
    "sentinels",
    [
        ("<P>", "<P>", "<M>"),
        ("<P>", "", "<M>"),
        ("##", "<S>", "<M>"),
        ("ab", "bc", "d"),
    ],
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="ambiguous"):
        FimConfig(sentinels=sentinels)


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


def test_infilled_documents_matches_reference_sql(spark, tmp_path):
    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
        )
        expected = connection.execute(INFILLED_DOCUMENTS_SQL).fetchall()
    actual_df = infilled_documents(spark, str(tmp_path))
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)
