"""Judging URLs by hand-written rules, and where no rule fits, by a learned tree of path templates.

Each host's paths form a tree of segments. Numbers and identifiers are generalised at once. Then,
fork by fork, sibling branches are merged into a wildcard if they are one of many variable values
or are labelled alike, and their subtrees merge with them. A template is rejected if the smoothed
share of bad pages among its labelled ones is high, which also decides its unlabelled URLs.

Everything is a built-in expression. The tree is grown on counts per distinct path shape, and all
totals are salted, so a host may hold any share of the URLs.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from kindred.plans.joins import salted_join, with_group_totals
from kindred.plans.scratch import materialize, materialize_with_metrics

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Parts of a path that are variable by their looks: UUIDs and long hexadecimal ids, then numbers.
_VARIABLE_PARTS = [
    (r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}+", "{id}"),
    ("[0-9]+", "{n}"),
]

# What is not a page's own text: comments, the elements around its content, tags, and character references.
_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(title|script|style|nav|header|footer|aside)\b.*?(?:</\1\s*+>|\z)|[a-z/!][^>]*+>?)"
    r"|&#?\w++;"
)

_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """Fits `host` and all its subdomains, if the URL's path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """How templates are grown and judged.

    A branch is variable if it has less than one `fan_out`-th of its parent's URLs. From `min_labels`
    labels on, it is compared with its siblings, and differs if its bad pages are more than `z_limit`
    standard deviations off. Smoothing adds `smoothing` labels at the host's share of bad pages to a
    template, and as many at `prior` to a host. A template is rejected from a share of `reject_from` on.
    """

    fan_out: int = 8
    min_labels: int = 3
    z_limit: float = 2.0
    smoothing: float = 2.0
    prior: float = 0.1
    reject_from: float = 0.7


def split_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set each `url`'s `host` and `path`, and the name (`rule`) and `rule_verdict` of the longest rule that fits.

    The host follows the first `://`, up to `/`, `?` or `#`, with A to Z in lower case; the path goes
    on up to `?` or `#`. Both are empty for a null URL or one without `://`. Of equally long rules, the first wins.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, part), lit(""))
        for part in (1, 2)
    )
    split = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    names, verdicts = [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        fits = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        names.append(when(fits, rule.host + rule.path))
        verdicts.append(when(fits, rule.verdict))
    none = lit(None).cast("string")
    return split.withColumns(
        {"rule": coalesce(*names, none), "rule_verdict": coalesce(*verdicts, none)}
    )


def is_junk(
    html: Column | str, min_letters: int = 100, min_letter_share: float = 0.75
) -> Column:
    """A weak label for fetched pages, from their content alone: whether it is thin or full of symbols.

    It is thin with fewer than `min_letters` letters and digits, and full of symbols if those are less than
    the share `min_letter_share` of its visible characters. The label is null for a null page.
    """
    visible = regexp_replace(html, rf"{_BOILERPLATE_PATTERN}|\s++", "")

    def falls_short(text: Column) -> Column:
        letters = length(regexp_replace(text, r"[^\p{L}\p{M}\p{N}]++", ""))
        return letters < greatest(lit(min_letters), min_letter_share * length(text))

    # As the only element of an array, the visible text is computed once.
    return exists(array(visible), falls_short)


def _normalize_path(path: Column | str) -> Column:
    """A path without empty segments, and with its variable parts generalised."""
    shape = array_join(array_remove(F.split(path, "/"), ""), "/")
    for pattern, placeholder in _VARIABLE_PARTS:
        shape = regexp_replace(shape, pattern, placeholder)
    return shape


def _with_pool_stats(
    branches: DataFrame, keys: list[str], settings: TemplateTreeConfig
) -> DataFrame:
    """Add the `branches` and `all_urls` of each branch's pool, and whether the branch `differs` from the rest of it."""
    totals = {f"all_{name}": ("sum", name) for name in _COUNT_COLUMNS}
    pooled = with_group_totals(
        materialize(branches), keys, "segment", branches=("sum", "1"), **totals
    )
    # Were the pool's bad labels dealt at random, a branch's number of them would be hypergeometric.
    rate = "try_divide(all_bad, all_labelled)"
    variance = f"labelled * {rate} * (1 - {rate}) * try_divide(all_labelled - labelled, all_labelled - 1)"
    far_off = (
        f"abs(bad - labelled * {rate}) > {settings.z_limit} * sqrt({variance}) + 1e-9"
    )
    differs = f"labelled >= {settings.min_labels} AND ({far_off}) IS TRUE AS differs"
    return pooled.selectExpr(*branches.columns, "branches", "all_urls", differs)


def _merge_sibling_branches(
    branches: DataFrame, settings: TemplateTreeConfig
) -> DataFrame:
    """The branches that merge with siblings, each with its `wildcard`.

    Those that are like their siblings merge into `*`. Those that differ may merge with others that
    differ in the same way, into `*0` to `*3` by the quarter in which their share of bad pages lies.
    """
    wildcard = "if(differs, '*' || least(4 * bad div labelled, 3), '*') AS wildcard"
    mergeable = f"branches > 1 AND (labelled >= {settings.min_labels} OR urls * {settings.fan_out} < all_urls)"
    sorted_out = (
        _with_pool_stats(branches, ["template"], settings)
        .filter(mergeable)
        .selectExpr(*branches.columns, wildcard)
    )
    return _with_pool_stats(sorted_out, ["template", "wildcard"], settings).filter(
        "branches > 1 AND NOT differs"
    )


def _advance_leaves(leaves: DataFrame, labels: str, steps: str) -> DataFrame:
    """Extend each `template` by some labels, and take so many of its `segments` off. Both are SQL."""
    template = f"concat_ws('/', template, {labels})"
    segments = f"slice(segments, {steps} + 1, size(segments))"
    return leaves.selectExpr(
        "host",
        "leaf",
        f"{segments} AS segments",
        f"{template} AS template",
        *_COUNT_COLUMNS,
    )


def _advance_to_branch_point(leaves: DataFrame) -> DataFrame:
    """Move the leaves of each template down to where they first differ, or else to their ends."""
    placed = leaves.selectExpr(
        "template", "posexplode(segments) AS (level, segment)"
    ).groupBy("template", "level")
    forked = placed.agg(
        expr("min(xxhash64(segment)) < max(xxhash64(segment)) AS forked")
    ).filter("forked")
    forks = forked.groupBy("template").agg(F.min("level").alias("fork"))
    steps = "coalesce(fork, size(segments))"
    return _advance_leaves(
        salted_join(leaves, forks, "template", "leaf", "left"),
        f"slice(segments, 1, {steps})",
        steps,
    )


def _advance_past_branch_point(
    leaves: DataFrame, settings: TemplateTreeConfig
) -> DataFrame:
    """Move every leaf one segment down, into its own branch or the wildcard that this merges into."""
    at_fork = leaves.selectExpr(
        "*", "get(segments, 0) AS segment", "template || '/' || segment AS branch"
    )
    branches = at_fork.filter("segment IS NOT NULL").groupBy(
        "template", "segment", "branch"
    )
    merged = _merge_sibling_branches(
        branches.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)), settings
    )
    renamed = salted_join(
        at_fork, merged["branch", "wildcard"], "branch", "leaf", "left"
    )
    return _advance_leaves(renamed, "coalesce(wildcard, segment)", "1")


def build_path_templates(
    urls: DataFrame, settings: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Grow the trees over rows (`host`, `path`, `is_bad`), where `is_bad` is null for an unlabelled URL.

    There is one row per `leaf`, which is a host with a path shape: its `template`, and the template's
    smoothed `bad_share`. Paths may have any depth; the steps are as many as the most forks on one.
    """
    counts = (
        "count(*) AS urls",
        "count(is_bad) AS labelled",
        "count_if(is_bad) AS bad",
    )
    shapes = urls.groupBy("host", _normalize_path("path").alias("shape")).agg(
        *map(expr, counts)
    )
    segments = "array_remove(split(shape, '/'), '') AS segments"
    leaves = shapes.selectExpr(
        "host",
        "host || '/' || shape AS leaf",
        segments,
        "host AS template",
        *_COUNT_COLUMNS,
    )
    while True:
        leaves, tree = materialize_with_metrics(
            _advance_to_branch_point(materialize(leaves)),
            forks="bool_or(size(segments) > 0)",
        )
        if not tree["forks"]:
            break
        leaves = _advance_past_branch_point(leaves, settings)

    judged = leaves.select(
        "host",
        "leaf",
        "template",
        "labelled",
        "bad",
        lit(settings.prior).alias("bad_share"),
    )
    smoothed = expr(
        f"(all_bad + {settings.smoothing}D * bad_share) / (all_labelled + {settings.smoothing}D)"
    )
    for scope in ("host", "template"):
        totalled = with_group_totals(
            judged,
            [scope],
            "leaf",
            all_labelled=("sum", "labelled"),
            all_bad=("sum", "bad"),
        )
        judged = materialize(
            totalled.withColumn("bad_share", smoothed).select(judged.columns)
        )
    return judged.select("leaf", "template", "bad_share")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Judge every row (`page_id`, `url`, `is_bad`): by its rule if one fits, and else by its template.

    `is_bad` is a page's label, or null. The result has `page_id`, `host`, `path` and `rule` as in
    `split_urls`, the `verdict` (allow or block), the `template` and its `bad_share`. Without any label
    nearby a URL is allowed. Null and malformed URLs share the empty host. Repeated rows all count
    and all come back, whatever their ids, and other columns are ignored. An empty table gives no rows.
    """
    urls = materialize(
        split_urls(pages.select("page_id", "url", "is_bad"), rules).drop("url")
    )
    placed = urls.withColumn("leaf", concat_ws("/", "host", _normalize_path("path")))
    verdict = f"coalesce(rule_verdict, if(bad_share >= {settings.reject_from}, 'block', 'allow')) AS verdict"
    judged = salted_join(
        placed, build_path_templates(urls, settings), "leaf", "page_id, path"
    )
    return judged.selectExpr(
        "page_id", "host", "path", "rule", verdict, "template", "bad_share"
    )
