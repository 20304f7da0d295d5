import math
import random
from collections import defaultdict

import pytest

from kindred.llm.queries import SCHEMAS, URL_RULES, url_verdicts
from kindred.llm.url_filter import Rule, filter_urls, is_junk, split_urls
from tests.llm.texts import VOCABULARY, generate_text

SLUGS = VOCABULARY[:40]


def pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    df = spark.createDataFrame(
        rows_with_ids, "page_id long, url string, is_bad boolean"
    )
    return df.selectExpr("*", "1 AS host", "2 AS template", "3 AS verdict", "4 AS leaf")


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    expected = {
        "https://WWW.Example.com/en/1?x=/y#z": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "x://net/es/a://b": ("net", "/es/a://b", "net/es/", "block"),
        "http://ÉA.net/fr": ("Éa.net", "/fr", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    parsed_df = split_urls(pages(spark, [(url, None) for url in expected]), URL_RULES)
    assert {
        row.url: (row.host, row.path, row.rule, row.rule_verdict)
        for row in parsed_df.collect()
    } == expected


def test_templates_generalise_merge_and_classify_unlabelled_urls(spark):
    rows = [
        (f"http://a.org/{segment}/{slug}", False)
        for segment in ("news", "blog")
        for slug in SLUGS
    ]
    rows += [
        (f"http://a.org/{segment}/{slug}", True)
        for segment in ("ads", "promo")
        for slug in SLUGS[:15]
    ]
    rows += [
        (f"http://b.org/{slug}/{segment}", segment == "buy")
        for slug in SLUGS
        for segment in ("buy", "read")
    ]
    rows += [
        (f"http://c.org/item-{number}.html", number % 2 == 0) for number in range(40)
    ]
    rows += [("http://d.org/once/1", True)] + [
        (f"http://e.com/x/{number}", True) for number in range(20)
    ]
    rows += [(f"http://f.org/x/{number}", True) for number in range(20)]
    expected = {
        "http://a.org/news/fresh": ("a.org/*0/*", "allow"),
        "http://a.org/promo/fresh/": ("a.org/*3/*", "block"),
        "http://b.org/newcomer/buy": ("b.org/*/buy", "block"),
        "http://b.org/newcomer/read": ("b.org/*/read", "allow"),
        "http://c.org/item-777.html": ("c.org/item-{n}.html", "allow"),
        "http://d.org/once/2": ("d.org/once/{n}", "allow"),
        "http://e.com/x/99": ("e.com/x/{n}", "allow"),
        "http://f.org/": ("f.org", "block"),
        "http://g.org/123e4567-e89b-12d3-a456-426614174000": ("g.org/{id}", "allow"),
    }
    rows += [(url, None) for url in expected]
    results_by_url = {
        rows[row.page_id][0]: row
        for row in filter_urls(pages(spark, rows), URL_RULES).collect()
    }
    assert {
        url: (results_by_url[url].template, results_by_url[url].verdict)
        for url in expected
    } == expected
    assert results_by_url["http://e.com/x/99"].bad_share > 0.9
    assert (
        results_by_url["http://d.org/once/2"].bad_share
        == (1 + 2 * ((1 + 2 * 0.1) / 3)) / 3
    )


def test_preserves_rows_with_edge_case_and_duplicate_urls(spark, any_limits):
    rows = [
        (None, None),
        ("", False),
        ("://", None),
        ("http://a.org" + "/deep" * 5000, None),
    ]
    rows += [("http://a.org" + "/deep" * 4000 + "/end", None)]
    rows += [("http://hot.org/1", True)] * 30
    pages_df = pages(spark, rows).selectExpr(
        "if(page_id > 20, null, page_id % 7) AS page_id", "url", "is_bad"
    )
    verdicts_df = filter_urls(pages_df)
    assert sorted(verdicts_df.groupBy("host", "verdict").count().collect()) == [
        ("", "allow", 3),
        ("a.org", "allow", 2),
        ("hot.org", "block", 30),
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert filter_urls(pages(spark, []), URL_RULES).collect() == []


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/x/")]
    for ordered_rules in (rules, rules[::-1]):
        assert (
            split_urls(pages(spark, [("http://a.org/x/", None)]), ordered_rules)
            .first()
            .rule_verdict
            == ordered_rules[0].verdict
        )


def test_is_junk_evaluates_only_main_content(spark):
    # Synthetic junk is generated by corrupting clean text.
    expected = {
        f"<p>{generate_text(1, 60)}</p><footer>$$$ casino.example.org $$$</footer>": False,
        f"<p>{generate_text(1, 60).replace(' ', '$$$ ')}": True,
        f"<NAV>{generate_text(1, 60)}</nav><!-- {generate_text(2, 60)} --><p>Soon&hellip;<script>{generate_text(3, 60)}": True,
        "": True,
        None: None,
    }
    html_df = spark.createDataFrame(zip(expected), "html string")
    assert dict(html_df.select("html", is_junk("html")).collect()) == expected


def test_url_verdicts_blocks_deep_junk_branch_without_matching_rule(spark, tmp_path):
    # Synthetic junk is generated by corrupting clean text. The last page of each branch has not been fetched.
    bodies = {
        "guides": generate_text(1, 80),
        "offers": generate_text(1, 80).replace(" ", "$$$ "),
    }
    rows = [
        (
            page_id,
            f"https://a.example.org/a/b/c/d/e/f/g/{branch}/{slug}",
            f"<p>{body}" if page_id < 19 else None,
        )
        for branch, body in bodies.items()
        for page_id, slug in enumerate(SLUGS[:20])
    ]
    spark.createDataFrame(rows, SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdict_counts_df = (
        url_verdicts(spark, str(tmp_path))
        .groupBy("template", "rule", "verdict")
        .count()
    )
    assert sorted(verdict_counts_df.collect()) == [
        ("a.example.org/a/b/c/d/e/f/g/guides/*", None, "allow", 20),
        ("a.example.org/a/b/c/d/e/f/g/offers/*", None, "block", 20),
    ]


def get_labels(urls) -> list[bool]:
    return [is_bad for _, _, is_bad in urls if is_bad is not None]


def differs(branch, pool) -> bool:
    branch_labels = get_labels(branch)
    pool_labels = get_labels(sum(pool, []))
    if len(branch_labels) < 3:
        return False
    bad_rate = sum(pool_labels) / len(pool_labels)
    variance = (
        len(branch_labels)
        * bad_rate
        * (1 - bad_rate)
        * (len(pool_labels) - len(branch_labels))
        / (len(pool_labels) - 1)
    )
    return (
        abs(sum(branch_labels) - len(branch_labels) * bad_rate)
        > 2 * math.sqrt(variance) + 1e-9
    )


def expand_template_tree(
    template: str, urls: list[tuple[int, list[str], bool | None]]
) -> dict[str, list]:
    """Recursively map each template in the subtree rooted at `template` to its URLs (id, segments, label)."""
    urls_by_template = {template: []}
    branches = defaultdict(list)
    pools = defaultdict(dict)
    children = defaultdict(list)
    for page_id, segments, is_bad in urls:
        (branches[segments[0]] if segments else urls_by_template[template]).append(
            (page_id, segments[1:], is_bad)
        )
    for segment, branch in branches.items():
        if len(labels := get_labels(branch)) >= 3 or 8 * len(branch) < sum(
            map(len, branches.values())
        ):
            rate_bucket = (
                min(4 * sum(labels) // len(labels), 3)
                if differs(branch, branches.values())
                else ""
            )
            pools[f"*{rate_bucket}"][segment] = branch
    for segment, branch in branches.items():
        candidate_pools = (
            name for name, pool in pools.items() if segment in pool and len(pool) > 1
        )
        children[
            next(
                (
                    name
                    for name in candidate_pools
                    if not differs(branch, pools[name].values())
                ),
                segment,
            )
        ] += branch
    for name, branch in children.items():
        urls_by_template |= expand_template_tree(f"{template}/{name}", branch)
    return urls_by_template


def test_random_sites_match_recursive_reference_implementation(spark):
    rng, rows, expected = random.Random(2), [], {}
    for host in ("a.org", "b.org", "c.org"):
        urls = []
        for _ in range(300):
            segment_choices = [SLUGS[:4], ["same"], SLUGS[:25], SLUGS[:2]][
                : rng.randint(0, 6)
            ]
            segments = [rng.choice(names) for names in segment_choices]
            bad_probability = 0.9 if {SLUGS[0], SLUGS[9]} & set(segments) else 0.1
            urls.append(
                (
                    len(rows),
                    segments,
                    rng.choice([None, *[rng.random() < bad_probability] * 3]),
                )
            )
            rows.append((f"http://{host}/{'/'.join(segments)}", urls[-1][2]))
        host_bad_share = (sum(get_labels(urls)) + 2 * 0.1) / (len(get_labels(urls)) + 2)
        for template, members in expand_template_tree(host, urls).items():
            bad_share = (sum(get_labels(members)) + 2 * host_bad_share) / (
                len(get_labels(members)) + 2
            )
            verdict = (
                template,
                pytest.approx(bad_share),
                "block" if bad_share >= 0.7 else "allow",
            )
            expected |= {page_id: verdict for page_id, _, _ in members}
    results = filter_urls(pages(spark, rows)).collect()
    assert {
        row.page_id: (row.template, row.bad_share, row.verdict) for row in results
    } == expected
    assert {row.verdict for row in results} == {"allow", "block"}
