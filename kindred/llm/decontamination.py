"""Finding benchmark items in documents, even with other numbers, names and units, by their templates.

Every window of every document's template is hash-joined with the windows of the benchmark. Matches at
the same offset form an alignment, which counts only if it fills the slots consistently, as a
re-parameterised question does. The template of a short item says little and is easily broken by the
words around it, so short items are also searched word for word, in the same way.

Everything is a built-in expression. No text is shuffled, only hashes and slot values.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    every,
    expr,
    initcap,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    upper,
)

from kindred.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    exclude_documents,
)
from kindred.llm.text_templates import NAME, literal_templates, templates, tokens
from kindred.plans.joins import fits_broadcast, salted_join, prefilter_by_keys
from kindred.plans.partitioning import (
    repartition_across_tasks,
    repartition_if_few_files,
    with_column_computed_once,
)
from kindred.plans.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_UNSEARCHABLE_CONDITION = "NOT (by_template OR word_for_word)"

# A way to turn texts into templates, such as `templates`.
_TemplateFunction = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class MatchConfig:
    """When a document holds an item.

    Windows have `window` tokens, or all tokens of a shorter item. One with fewer than `min_literals`
    plain words says too little as a template, so it must match with its values, or lie in a longer
    stretch of matching template that has so many plain words. Consistent windows must cover `min_tokens`
    of the item's tokens, or the share `min_coverage`. In a consistent alignment at least the share
    `min_consistency` of the slots raises no conflict. An item of fewer than `min_tokens` tokens is short.
    It is searched word for word too, if its tokens have `min_chars` characters.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.8
    min_chars: int = 12


def _explode_window_ranges(
    templated: DataFrame, widths: str, matching: MatchConfig
) -> DataFrame:
    """Add one row per run of windows: their `width`, and their `lowest` and `highest` place.

    For each of the `widths`, an SQL array, one run spans the text. Where plain words are sparse, any
    `min_literals` successive ones, from `first_plain` to `last_plain`, get a run over the slots around them.
    """
    window = matching.window
    literals = matching.min_literals
    plain = "array_append(filter(sequence(0, size(values) - 1), at -> values[at] = ''), size(values)) AS plain"
    whole = f"""transform({widths}, width -> struct(
        width, 1 AS lowest, size(template) - width AS highest, int(null) AS first_plain, int(null) AS last_plain))"""
    sparse = f"filter(sequence(0, size(plain) - 1), n -> get(plain, n + {literals + 1}) - plain[n] > {window + 1})"
    around = f"""transform({sparse}, n -> struct(
        {window} AS width, plain[n] + 1 AS lowest, plain[n + {literals + 1}] - {window} AS highest,
        plain[n + 1] AS first_plain, plain[n + {literals}] AS last_plain))"""
    # For an inner generator Catalyst would add a filter on the runs, and compute the templates again in it.
    return (
        templated.selectExpr("*", plain)
        .selectExpr(*templated.columns, f"concat({whole}, {around}) AS runs")
        .selectExpr(*templated.columns, "inline_outer(runs)")
    )


def _explode_windows(
    templated: DataFrame, widths: str, matching: MatchConfig
) -> DataFrame:
    """Add one row per window and hash `key`: its `width`, the `place` of its first token and its `slots`' values.

    A key stands for a `span` of tokens. A window with too few plain words has one key for itself with
    its values, and one for each shortest stretch of the template around it that has enough of them.
    """
    places = "explode(if(lowest <= highest, sequence(lowest, highest), null)) AS place"
    hashed = templated.selectExpr(
        "*",
        "transform(template, token -> xxhash64(token)) AS hashes",
        "transform(values, old -> old = '') AS is_plain",
    )
    literals = "size(array_remove(slice(is_plain, place + 1, width), false))"
    slots = "array_remove(slice(values, place + 1, width), '')"
    fixed_values = (
        f"if(span = width AND {literals} < {matching.min_literals}, {slots}, null)"
    )
    key = f"xxhash64(slice(hashes, start + 1, span), place - start, {fixed_values})"
    return (
        _explode_window_ranges(hashed, widths, matching)
        .selectExpr("*", places)
        .selectExpr("*", "least(place, first_plain) AS start")
        .selectExpr("*", "greatest(place + width, last_plain + 1) - start AS span")
        .filter("first_plain IS NULL OR span > width")
        .selectExpr("*", f"{key} AS key", f"{slots} AS slots")
    )


def _generate_text_variants(items: DataFrame) -> DataFrame:
    """Each item's `text` as it is, in lower and title case, with either first letter, and without TeX's `$`.

    Names are told by their capitals, so each of these copies may have a template of its own. Added
    capitals make plain words look like names; such a `spelling` has `fixed_names`, which no other may replace.
    """
    first, rest = (
        regexp_extract("text", r"(?s)^(\P{L}*+\p{L}?)(.*)", part) for part in (1, 2)
    )
    plain_formulas = regexp_replace("text", r"\$([^$]*+)(?<=\S)\$(?!\d)", " $1 ")
    by_fixed_names = {
        False: [col("text"), lower("text"), concat(lower(first), rest), plain_formulas],
        True: [initcap("text"), concat(upper(first), rest)],
    }
    spellings = [
        struct(
            struct("item", lit(fixed).alias("fixed_names")).alias("spelling"),
            text.alias("text"),
        )
        for fixed, texts in by_fixed_names.items()
        for text in texts
    ]
    return items.select(inline(array(spellings)))


def _prepare_benchmark_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """The distinct benchmark texts, and whether each is searched `by_template` and `word_for_word`.

    An `item` is the smallest id of a text, and the text's hash.
    """
    items = benchmark.groupBy("text").agg(
        expr("struct(min(bigint(item_id)) AS id, xxhash64(text)) AS item")
    )
    has_substance = f"length(array_join(tokens, '')) >= {matching.min_chars}"
    return items.withColumn("tokens", tokens("text")).selectExpr(
        "item",
        "text",
        f"size(tokens) >= {matching.min_literals} AS by_template",
        f"size(tokens) < {matching.min_tokens} AND {has_substance} AS word_for_word",
    )


def unsearchable_items(
    benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The `item_id` and `text` of the items that are never found, because like "Yes." they occur anywhere by chance.

    They have both fewer than `min_literals` tokens and fewer than `min_chars` characters; null and empty ones too.
    """
    return (
        _prepare_benchmark_items(benchmark, matching)
        .filter(_UNSEARCHABLE_CONDITION)
        .selectExpr("item.id AS item_id", "text")
    )


def _build_item_windows(
    items: DataFrame, templating: _TemplateFunction, matching: MatchConfig
) -> DataFrame:
    """The windows of all spellings of the items."""
    templated = templating(
        _generate_text_variants(repartition_across_tasks(items, "item")), "spelling"
    )
    templated = templated.selectExpr("*", "size(template) - 1 AS item_tokens")
    windows = _explode_windows(
        templated, f"array(least(item_tokens, {matching.window}))", matching
    )
    slots = "transform(sequence(place, place + width - 1), at -> struct(at, template[at] AS kind, values[at] AS old))"
    return (
        windows.filter(f"width >= {matching.min_literals}")
        .withColumn("item_slots", expr(f"filter({slots}, slot -> slot.old != '')"))
        .groupBy(
            "key",
            "spelling.item",
            "item_tokens",
            "width",
            col("place").alias("item_place"),
            "item_slots",
        )
        .agg(
            every("spelling.fixed_names").alias("fixed_names"),
            F.max("span").alias("span"),
        )
    )


def _match_windows(
    docs: DataFrame,
    items: DataFrame,
    templating: _TemplateFunction,
    matching: MatchConfig,
) -> DataFrame:
    """Join all windows of the documents with those of the benchmark, in one pass over the texts.

    A small benchmark is broadcast. A larger one screens the windows, so that only likely matches are shuffled.
    """
    measures = {
        "rows": "count(*)",
        "content_bytes": "sum(octet_length(string(item_slots)))",
    }
    index, size = materialize_with_metrics(
        _build_item_windows(items, templating, matching), **measures
    )
    longest = dict(index.groupBy("width").max("span").collect()) or {
        matching.window: matching.window
    }
    templated = templating(repartition_if_few_files(docs, "doc_id"), "doc_id")
    windows = _explode_windows(
        templated, f"array({', '.join(map(str, longest))})", matching
    )
    # A span longer than any of the benchmark's cannot match, so it is not hashed.
    windows = windows.filter(f"span <= {max(longest.values())}")[
        "doc_id", "place", "slots", "key"
    ]
    if fits_broadcast(**size):
        return windows.join(broadcast(index), "key")
    likely = materialize(prefilter_by_keys(windows, index.select("key"), size["rows"]))
    return salted_join(likely, index, "key", "doc_id, place")


def _find_consistent_positions(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Per alignment, the item's `places` that it covers, and its `changed_slots`.

    A conflict is a value of the item that is replaced in a second way, or a name that replaces a
    second one. Of an alignment with too many, only the windows with unchanged values count.
    """
    bindings = expr(
        "zip_with(item_slots, slots, (slot, new) -> struct(slot.at, slot.kind, slot.old, new))"
    )
    # Pushed into the join, the filter would keep it out of generated code, where only matching windows cut their slots.
    bound = with_column_computed_once(matches, "bindings", bindings)
    bound = bound.filter(
        f"NOT fixed_names OR forall(bindings, slot -> slot.kind != '{NAME}' OR slot.old = slot.new)"
    )
    bound = bound.selectExpr(
        "*", "sequence(item_place, item_place + width - 1) AS places"
    )
    alignments = bound.groupBy(
        "doc_id", "item", "item_tokens", expr("place - item_place")
    ).agg(
        expr("flatten(collect_set(places)) AS all_places"),
        expr(
            "flatten(collect_set(if(item_slots.old = slots, places, null))) AS verbatim_places"
        ),
        expr("array_distinct(flatten(collect_set(bindings))) AS bindings"),
    )
    replaced = alignments.selectExpr(
        "*",
        "array_distinct(transform(bindings, slot -> struct(slot.kind, slot.old, slot.new))) AS swaps",
    ).selectExpr("*", f"filter(swaps, swap -> swap.kind = '{NAME}') AS names")
    conflicts = "size(swaps) - size(array_distinct(swaps.old)) + size(names) - size(array_distinct(names.new))"
    judged = replaced.selectExpr(
        "*",
        f"size(bindings) - ({conflicts}) >= {min_consistency} * size(bindings) AS fits",
    )
    return judged.selectExpr(
        "doc_id",
        "item",
        "item_tokens",
        "sort_array(array_distinct(if(fits, all_places, verbatim_places))) AS places",
        "if(fits, size(filter(bindings, slot -> slot.old != slot.new)), 0) AS changed_slots",
    )


def _compute_coverage(
    docs: DataFrame,
    items: DataFrame,
    templating: _TemplateFunction,
    matching: MatchConfig,
) -> DataFrame:
    """How much of each item a document holds. Spellings that cut an item into more or fewer tokens count apart."""
    alignments = _find_consistent_positions(
        _match_windows(docs, items, templating, matching), matching.min_consistency
    )
    covered = alignments.groupBy("doc_id", "item", "item_tokens").agg(
        expr("size(array_distinct(flatten(collect_set(places)))) AS matched_tokens"),
        F.max("changed_slots").alias("changed_slots"),
    )
    return covered.selectExpr("*", "matched_tokens / item_tokens AS coverage")


def _detect_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    measures = {
        "short": "count_if(word_for_word)",
        "unsearchable": f"count_if({_UNSEARCHABLE_CONDITION})",
    }
    items, counts = materialize_with_metrics(
        _prepare_benchmark_items(benchmark, matching), **measures
    )
    if counts["unsearchable"]:
        log.warning(
            "%d benchmark items are too short to search; unsearchable_items lists them",
            counts["unsearchable"],
        )
    covered = _compute_coverage(docs, items.filter("by_template"), templates, matching)
    if counts["short"]:
        any_length = replace(matching, min_literals=1)
        covered = covered.union(
            _compute_coverage(
                docs, items.filter("word_for_word"), literal_templates, any_length
            )
        )
    leaks = covered.filter(
        f"matched_tokens >= {matching.min_tokens} OR coverage >= {matching.min_coverage}"
    )
    fullest = "max_by(struct(matched_tokens, coverage, changed_slots), struct(coverage, -changed_slots, -item_tokens))"
    leaks = leaks.groupBy("doc_id", "item").agg(expr(f"{fullest} AS leak"))
    return leaks.selectExpr("doc_id", "item.id AS item_id", "leak.*")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row per document and item of `benchmark` (`item_id`, `text`) that it holds.

    The columns are `doc_id`, `item_id`, the item's `matched_tokens`, their share `coverage`, and
    `changed_slots`, which is 0 for a literal copy. Null and empty texts match nothing. Items with the
    same text count once, under their smallest id. Documents without an id are left out, those that
    share one count once, with the greatest text, and other columns are ignored. If either table is
    empty there are no rows. The number of `unsearchable_items` is logged as a warning.
    """
    return _detect_leaks(
        deduplicate_by_id(select_id_and_text(docs)), benchmark, matching
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row per document: `doc_id`, `contaminated`, `n_items`, and the columns of `find_leaks` for its longest leak.

    Of equally long leaks, that of the smallest item counts. A clean document has a null `item_id` and zeros.
    """
    longest = "min_by(struct(item_id, matched_tokens, coverage, changed_slots), struct(-matched_tokens, item_id))"
    leaky = find_leaks(docs, benchmark, matching).groupBy("doc_id")
    leaky = leaky.agg(count("*").alias("n_items"), expr(f"{longest} AS leak"))
    report = (
        select_id_and_text(docs)
        .select("doc_id")
        .dropna()
        .distinct()
        .join(leaky, "doc_id", "left")
    )
    report = report.selectExpr(
        "doc_id", "n_items IS NOT NULL AS contaminated", "n_items", "leak.*"
    )
    return report.fillna(0, ["n_items", "matched_tokens", "coverage", "changed_slots"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The documents, with all their columns, in which `find_leaks` finds no item."""
    return exclude_documents(
        deduplicate_by_id(docs), find_leaks(docs, benchmark, matching)
    )
