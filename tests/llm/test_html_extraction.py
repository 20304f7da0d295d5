import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kindred.llm.boosted_trees import BoostingConfig, fit_trees, predict_log_odds
from kindred.llm.dom import parse_pages
from kindred.llm.dom_features import DomForest, compute_node_features
from kindred.llm.html_extraction import (
    TrainingConfig,
    select_content_nodes,
    extract_main_text,
    generate_synthetic_pages,
    train_extractor,
)
from kindred.llm.page_layouts import generate_labelled_page
from kindred.llm.queries import page_texts, read_table
from tests.llm.sites import MAIN_TEXT, SITES, ARTICLE_PARAGRAPHS
from tests.llm.texts import VOCABULARY

# Markup fragments used to generate malformed pages.
HTML_FRAGMENTS = '<p> </p> <div </div> <li> <a> </a> <svg> </svg> <br> <h1> </h2> <!-- --> <script> </script> < > =" & x &#'.split()


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        generate_synthetic_pages(
            spark.createDataFrame([(" ".join(VOCABULARY),), (None,)], "html string")
        )
    )


def extract_texts(spark, model, pages: list[str | None]) -> list[str]:
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    )
    return [row.text for row in sorted(extract_main_text(pages_df, model).collect())]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;amp; &eacute;&#x1F600;&nbsp;d </p>",
            ["a bc &amp; é\U0001f600 d"],
        ),
        (
            "<P>one<br>two<hr/>three<div>four</DIV>five</p>six",
            ["one", "two", "three", "four", "five", "six"],
        ),
        (
            'a<script>x = "</p><p>"</script>b<style>p{}</style><!-- <p>no --><svg><text>no</svg>c',
            ["abc"],
        ),
        (
            '<title>no</title><a title="1 > 0" href=x>1 < 2</a><select><option>no</select><?pi no?>',
            ["1 < 2"],
        ),
        ("<div><button>no</div>yes<svg/> too<script>never closed <p>no", ["yes too"]),
        (
            "&#" + "9" * 5000 + ";&#000000000065;<div class='cut",
            ["\N{REPLACEMENT CHARACTER}A"],
        ),
        (None, []),
    ],
)
def test_parser_extracts_visible_text_blocks(page, blocks):
    assert [node.text for node in parse_pages([page]) if node.text] == blocks


def test_parser_handles_omitted_end_tags_and_drops_empty_elements():
    nodes = parse_pages(
        ['<ul id="mainNav x-2" hidden><li>a<li><p>b<li></ul><div><input></div>']
    )
    assert [(node.tag or node.text, node.parent) for node in nodes] == [
        *[("html", 0), ("ul", 0), ("li", 1), ("a", 2)],
        *[("li", 1), ("p", 4), ("b", 5)],
    ]
    assert (nodes[1].tokens, nodes[0].controls) == (("main", "nav", "x", "hidden"), 1)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS)).map(" ".join)
        | st.sampled_from(list(SITES.values())),
        min_size=1,
    )
)
def test_arbitrary_markup_yields_valid_trees_and_batch_independent_features(pages):
    forest = DomForest(parse_pages(pages))
    assert (forest.parent <= forest.places).all() and (
        forest.end <= forest.end[forest.parent]
    ).all()
    assert ((forest.total(forest.is_text) > 0) | forest.is_root).all()
    batch_features = compute_node_features(forest, {"nav": -1.0})
    assert np.isfinite(batch_features).all()
    assert (
        batch_features
        == np.vstack(
            [
                compute_node_features(DomForest(parse_pages([page])), {"nav": -1.0})
                for page in pages
            ]
        )
    ).all()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 8), st.integers(-5, 5)), min_size=1, max_size=9)
)
def test_node_selection_matches_brute_force(node_specs):
    parents = [
        raw_parent % (node + 1) for node, (raw_parent, _) in enumerate(node_specs)
    ]
    log_odds = [value for _, value in node_specs]

    def is_consistent(mask) -> bool:
        child_masks = [
            [
                mask[child]
                for child, parent in enumerate(parents)
                if parent == node != child
            ]
            for node in range(len(mask))
        ]
        return all(
            is_selected == any(child_mask)
            for is_selected, child_mask in zip(mask, child_masks)
            if child_mask
        )

    valid_masks = filter(is_consistent, product([False, True], repeat=len(log_odds)))
    selected = select_content_nodes(parents, log_odds)
    assert is_consistent(selected)
    assert np.dot(selected, log_odds) == max(
        np.dot(mask, log_odds) for mask in valid_masks
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = (features[:, 0] > 0) ^ (features[:, 3] > 0.5)
    trees = fit_trees(
        features[:4000],
        labels[:4000],
        BoostingConfig(trees=30, depth=3, feature_share=0.8),
    )
    assert (
        np.mean((predict_log_odds(trees, features[4000:]) > 0) == labels[4000:]) > 0.97
    )


def test_extracts_exact_article_from_handwritten_sites(spark, model):
    assert dict(
        zip(SITES, extract_texts(spark, model, list(SITES.values())))
    ) == dict.fromkeys(SITES, MAIN_TEXT)


def test_held_out_layouts_are_extracted_accurately(spark, model):
    pages, texts = zip(
        *(
            generate_labelled_page(" ".join(ARTICLE_PARAGRAPHS).split(), seed)
            for seed in range(500)
        )
    )
    actual, expected = (
        Counter(
            (page_id, line)
            for page_id, text in enumerate(main_texts)
            for line in text.splitlines()
        )
        for main_texts in (extract_texts(spark, model, pages), texts)
    )
    assert (actual & expected).total() > 0.97 * max(actual.total(), expected.total())


def test_extracts_full_text_from_long_deeply_nested_and_minimal_pages(spark, model):
    lines = [f"{ARTICLE_PARAGRAPHS[i % 4]} {i}" for i in range(20_000)]
    cases = {
        SITES["semantic"].replace(
            "</article>", "<p>" + "<p>".join(lines) + "</article>", 1
        ): [MAIN_TEXT, *lines],
        "<div>" * 50_000 + SITES["semantic"]: [MAIN_TEXT],
        f"<article><p>{'word ' * 500_000}": [" ".join(["word"] * 500_000)],
        ARTICLE_PARAGRAPHS[0]: ARTICLE_PARAGRAPHS[:1],
        f"<p>{ARTICLE_PARAGRAPHS[1]}</p>": ARTICLE_PARAGRAPHS[1:2],
        "<nav><a href='/'>Home</a></nav><footer>All rights reserved.</footer>": [],
    }
    assert extract_texts(spark, model, list(cases)) == [
        "\n".join(blocks) for blocks in cases.values()
    ]


def test_preserves_edge_case_rows_duplicates_and_extra_columns(spark, model):
    rows = [
        (1, SITES["named"]),
        (1, SITES["named"]),
        (None, None),
        (3, ""),
        (4, " <p> "),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "1 AS text", "2 AS draw"
    )
    actual_df = extract_main_text(pages_df, model)
    assert actual_df.columns == ["page_id", "text", "draw"]
    assert Counter(map(tuple, actual_df.collect())) == {
        (1, MAIN_TEXT, 2): 2,
        (None, "", 2): 1,
        (3, "", 2): 1,
        (4, "", 2): 1,
    }


def test_training_on_custom_labels_is_independent_of_partitioning(spark):
    rows = [
        (f'<div class="yin">a {n}</div><div class="yang">b {n}</div>', f"b {n}")
        for n in range(40)
    ]
    rows += [
        (f'<div class="yang">b {n}</div><div class="yin">a {n}</div>', f" b  {n}")
        for n in range(40)
    ]
    labelled_df = spark.createDataFrame(
        [*rows, *rows[:5], (None, "x"), ("<p>x", None)], "html string, main_text string"
    )
    config = TrainingConfig(
        sample_pages=60, sample_nodes=250, boosting=BoostingConfig(trees=20, depth=2)
    )
    model_a, model_b = (
        train_extractor(labelled_df.repartition(n_partitions), config)
        for n_partitions in (1, 7)
    )
    assert model_a.leanings == model_b.leanings and all(
        (a.leaves == b.leaves).all() for a, b in zip(model_a.trees, model_b.trees)
    )
    assert extract_texts(
        spark, model_a, ['<div class="yin">c 1</div><div class="yang">d 1</div>']
    ) == ["d 1"]


def test_empty_input_yields_no_rows_and_a_model_that_keeps_all_text(spark):
    pages_df = spark.createDataFrame([], "page_id long, html string")
    untrained_model = train_extractor(generate_synthetic_pages(pages_df))
    assert extract_main_text(pages_df, untrained_model).collect() == []
    assert extract_texts(spark, untrained_model, ["<nav>a</nav><p>b"]) == ["a\nb"]


def test_page_texts_returns_article_for_every_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(page_texts(spark, sample_dir).collect()) == sorted(expected)
