"""Synthetic documents for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

VOCABULARY = [
    a + b + c
    for a in "bdklmnprst"
    for b in ("a", "e", "i", "ou", "é")
    for c in ("", "n", "ra", "lost")
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text with Zipf-like word frequencies."""
    weights = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]
    return " ".join(random.Random(seed).choices(VOCABULARY, weights, k=num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly selected words replaced."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty and blank texts, unusual characters, a very long word and text, and null and duplicate IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "a\u00a0b\u2003c\x0bd\x1fe \U0001f600 e\u0301",
        "x" * 5000,
        generate_text(99, 30_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_id = first_id + 20
    conflicting_id = first_id + 21
    duplicate_rows = [(duplicate_id, generate_text(97, 70))] * 2 + [
        (conflicting_id, "aa " + generate_text(96, 70)),
        (conflicting_id, "zz " + generate_text(95, 70)),
    ]
    return [*rows, *duplicate_rows, (None, generate_text(98, 70)), (None, None)]


def get_texts_by_id(rows: list[tuple[int | None, str | None]]) -> dict[int, str | None]:
    """Map each non-null ID to its text, sorted by ID. Duplicate IDs keep the greatest text in UTF-8 byte order."""
    rows_with_ids = [row for row in rows if row[0] is not None]
    return dict(
        sorted(rows_with_ids, key=lambda row: (row[0], (row[1] or "").encode()))
    )


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those used by the operators."""
    colliding_columns = [
        "score",
        "n_words",
        "n_removed",
        "class_id",
        "spans",
        "start",
        "piece",
        "row",
        "rest",
        "count",
        "key",
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in colliding_columns)
    )
