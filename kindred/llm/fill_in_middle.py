"""Rearranging texts so that a left-to-right model learns to fill in a gap (Bavarian et al., 2022).

A text is cut twice, between units such as code points, words or lines, and its middle moves to the
end. The `regex` library keeps every repetition of a group, so one match of `(unit)*` gives the number
of units and where each of them ends. Only that match runs in Python. Drawing the cuts, building the
output and restoring the text are built-in expressions, and no step needs a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    substring_index,
    when,
)

from kindred.llm.documents import prepare_for_python_tasks, select_id_and_text
from kindred.llm.words import map_chunks

# The pattern of each kind of unit. Any text is a sequence of such units.
UNIT_PATTERNS = {
    "code_point": r"(?s:.)",
    "grapheme": r"\X",
    "word": r"\S+\s*|\s+",
    "line": r"[^\n]+\n?|\n",
}

# The code points in one match. The matcher keeps about 200 bytes per repetition, so a longer text takes several.
MATCH_CHARS = 500_000

_SPLIT_POINTS_TYPE = pa.struct(
    {"n": pa.int64(), "first": pa.int32(), "second": pa.int32()}
)


@dataclass(frozen=True)
class FimConfig:
    """How texts are cut and marked.

    Of 100 documents, `fim_percent` are rearranged, and of 100 of those, `spm_percent` have their suffix
    first. The `sentinels` go in front of the prefix, the suffix and the middle. All draws depend only on
    `seed` and the document's id, so a task that runs again gives the same rows.
    """

    unit: str = "code_point"
    seed: int = 1
    fim_percent: int = 90
    spm_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(
                f"the unit must be one of {', '.join(UNIT_PATTERNS)}, not {self.unit}"
            )
        nested = any(one in other for one, other in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if nested or any(
            other.startswith(one[cut:])
            for one, other in pairs
            for cut in range(1, len(one))
        ):
            raise ValueError(
                f"sentinels that can overlap would make an output ambiguous: {self.sentinels}"
            )


def _find_unit_end_offsets(unit: str, text: str, match_chars: int) -> Sequence[int]:
    """The offset at which each unit of a text ends."""
    units = regex.compile(f"({UNIT_PATTERNS[unit]})*")
    if len(text) <= match_chars:
        return units.fullmatch(text).ends(1)
    stretches, start, reach = [], 0, match_chars
    while start + reach < len(text):
        # The last unit of a stretch may go on behind it, so the next stretch begins with that unit.
        whole = units.fullmatch(text, start, start + reach).ends(1)[:-1]
        stretches.append(np.array(whole, np.int32))
        start, reach = (
            (whole[-1], match_chars) if whole else (start, reach + match_chars)
        )
    return np.concatenate(
        [*stretches, units.fullmatch(text, start).ends(1)], dtype=np.int32
    )


def _choose_split_points(
    unit: str, match_chars: int, texts: pa.Array, *draws: pa.Array
) -> pa.Array:
    """Per text its `n` units, and the offsets of the `first` and `second` cut that two draws choose."""
    rows = []
    for text, *drawn in zip(
        texts.to_pylist(), *(column.to_pylist() for column in draws)
    ):
        ends = _find_unit_end_offsets(unit, text, match_chars)
        counts = sorted(draw % (len(ends) + 1) for draw in drawn)
        rows.append((len(ends), *(ends[count - 1] if count else 0 for count in counts)))
    return pa.array(rows, _SPLIT_POINTS_TYPE)


def _with_seeded_hashes(texts: DataFrame, seed: int) -> DataFrame:
    """Add `h1` to `h4`, the first 32-bit groups of the SHA-256 of `<seed>:<doc_id>`; 0 without an id."""
    groups = (
        f"coalesce(bigint(conv(substr(digest, {8 * n + 1}, 8), 16, 10)), 0) AS h{n + 1}"
        for n in range(4)
    )
    return texts.selectExpr(
        "*", f"sha2('{int(seed)}:' || doc_id, 256) AS digest"
    ).selectExpr(*texts.columns, *groups)


def _choose_format(settings: FimConfig) -> Column:
    stays = expr(f"doc_id IS NULL OR text = '' OR h3 % 100 >= {settings.fim_percent}")
    for sentinel in settings.sentinels:
        stays |= col("text").contains(sentinel)
    return (
        when(stays, "plain")
        .when(col("h4") % 100 < settings.spm_percent, "spm")
        .otherwise("psm")
    )


def fill_in_middle(docs: DataFrame, settings: FimConfig = FimConfig()) -> DataFrame:
    """Per row its `doc_id`, its `n` units, its `form`, `prefix_chars`, `middle_chars` and the `output`.

    The form `psm` is prefix, suffix, middle, and `spm` is suffix, prefix, middle. A text stays `plain`,
    with null lengths, if the draw says so, or if it is empty, holds a sentinel or has no id. A null text
    counts as empty. Equal cuts give an empty middle. Repeated rows all come back, cut alike. Other
    columns are ignored, and an empty table gives no rows.
    """
    texts = _with_seeded_hashes(
        prepare_for_python_tasks(select_id_and_text(docs).fillna("", ["text"])),
        settings.seed,
    )
    cuts = partial(_choose_split_points, settings.unit, MATCH_CHARS)
    matched = arrow_udf(
        lambda texts, h1, h2: map_chunks(cuts, texts, h1, h2),
        "n long, first int, second int",
    )
    cut = texts.select(
        "doc_id",
        "text",
        _choose_format(settings).alias("form"),
        matched("text", "h1", "h2").alias("cut"),
    )
    parts = (
        "left(text, first)",
        "substr(text, second + 1)",
        "substr(text, first + 1, second - first)",
    )
    prefix, suffix, middle = (
        concat(lit(mark), expr(part)) for mark, part in zip(settings.sentinels, parts)
    )
    output = (
        when(col("form") == "psm", concat(prefix, suffix, middle))
        .when(col("form") == "spm", concat(suffix, prefix, middle))
        .otherwise(col("text"))
    )
    return cut.select("*", "cut.*").select(
        "doc_id",
        "n",
        "form",
        expr("if(form = 'plain', null, bigint(first)) AS prefix_chars"),
        expr("if(form = 'plain', null, bigint(second - first)) AS middle_chars"),
        output.alias("output"),
    )


def restore_text(output: str, form: str, settings: FimConfig = FimConfig()) -> Column:
    """The original text, rebuilt from nothing but the columns with an output of `fill_in_middle` and its form."""
    before_prefix, before_suffix, before_middle = settings.sentinels

    def between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, closing, 1), opening, -1)

    middle = substring_index(output, before_middle, -1)
    from_psm = concat(
        between(before_prefix, before_suffix),
        middle,
        between(before_suffix, before_middle),
    )
    from_spm = concat(
        between(before_prefix, before_middle),
        middle,
        between(before_suffix, before_prefix),
    )
    return (
        when(col(form) == "psm", from_psm)
        .when(col(form) == "spm", from_spm)
        .otherwise(col(output))
    )
