"""Vectorized DOM node features for separating main content from boilerplate across a batch of pages.

No feature depends on the words in the text, so a trained model transfers to any language.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import cache

import numpy as np

from kindred.llm.arrays import lengths_to_offsets
from kindred.llm.dom import HEADING_TAGS, Node

# Each tag group yields two features: one for membership and one for the nearest enclosing element in the group.
_TAG_GROUPS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl menu li dt dd",
    "table tr td th caption",
    "blockquote pre",
    "figure figcaption",
    "section",
    "article",
    "main",
    "nav",
    "aside dialog",
    "header",
    "footer address",
    "form fieldset search",
)
_TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}

_SENTENCE_TERMINATORS = tuple('.!?…。！？؟।"”»')

# Minimum length, in characters, used to identify an article's lead paragraph.
_LEAD_CHARS = 60

# Minimum absolute polarity for a token to count as a strong signal.
_STRONG_POLARITY_THRESHOLD = 0.6

# Prefix and suffix lengths tried when matching an unknown token to known ones, e.g. "nav" in "navbox".
_STEM_LENGTHS = range(12, 2, -1)


class DomForest:
    """Columnar representation of the nodes in a batch of pages."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.places = np.arange(len(nodes))
        self.parent, self.end, self.depth = (
            self.own(name) for name in ("parent", "end", "depth")
        )
        self.is_root = self.parent == self.places
        self.root = np.maximum.accumulate(self.places * self.is_root)
        self.text_chars = self.of(len(node.text) for node in nodes)
        self.is_text = self.text_chars > 0

    def of(self, values: Iterable[int]) -> np.ndarray:
        """Build an int64 array from one value per node."""
        return np.fromiter(values, np.int64, len(self.nodes))

    def own(self, field: str) -> np.ndarray:
        """Return the given field of every node as an array."""
        return self.of(getattr(node, field) for node in self.nodes)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, or its root if there is none."""
        ancestors = np.where(mask, self.places, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring node on each node's page, breaking ties by document order."""
        return np.lexsort((-scores, self.root))[self.root]


def _group_sums(groups: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    group_ids = np.unique(groups, return_inverse=True)[1]
    return np.bincount(group_ids, values)[group_ids]


def _token_polarity_range(
    nodes: list[Node], polarities: Mapping[str, float]
) -> np.ndarray:
    """Return the min and max polarity of each node's known tokens as two rows, using 0 if it has none."""

    @cache
    def get_polarity_range(tokens: tuple[str, ...]) -> tuple[float, float]:
        scores = []
        for token in tokens:
            stems = (
                stem
                for length in _STEM_LENGTHS
                for stem in (token[:length], token[-length:])
            )
            scores += (
                [polarities[token]]
                if token in polarities
                else [polarities[stem] for stem in stems if stem in polarities]
            )
        return min(scores, default=0.0), max(scores, default=0.0)

    return np.array([get_polarity_range(node.tokens) for node in nodes]).T


class _FeatureBuilder:
    """Builder of node features. Each public method yields the columns of one feature group."""

    def __init__(self, forest: DomForest):
        self.forest = forest
        self.own_plain = forest.text_chars - forest.own("link_chars")
        self.chars, self.plain, self.blocks = map(
            forest.total, (forest.text_chars, self.own_plain, forest.is_text)
        )
        self.page_plain = self.plain[forest.root] + 1
        self.share = self.plain / self.page_plain
        self.link_density = 1 - self.plain / np.maximum(self.chars, 1)
        # Map each text node to its enclosing element.
        self.element = np.where(forest.is_text, forest.parent, forest.places)
        self.kind = forest.of(_TAG_TO_GROUP.get(node.tag, -1) for node in forest.nodes)
        path_hashes: list[int] = []
        for index, node in enumerate(forest.nodes):
            segment = (node.tag, node.tokens) if node.tag else ()
            path_hashes.append(
                index
                if node.parent == index
                else hash((path_hashes[node.parent], segment))
            )
        self.path = forest.of(path_hashes)
        self.path_share = _group_sums(self.path, self.plain) / self.page_plain

        in_heading = forest.of(node.tag in HEADING_TAGS for node in forest.nodes)[
            forest.parent
        ]
        prominence = (
            2 * forest.own("in_title")
            + (self.kind[self.element] == _TAG_TO_GROUP["h1"])
            + in_heading
        )
        length_score = (1 - self.link_density) * (
            1 + np.minimum(forest.text_chars, 80) / 100
        )
        self.headline = forest.best(
            forest.is_text * (prominence + (prominence > 1) * length_score)
        )
        after_headline = (forest.places > self.headline) & (in_heading == 0)
        self.lead = forest.best(
            after_headline * np.minimum(self.own_plain, _LEAD_CHARS)
        )
        self.core = forest.best(forest.is_text * self.path_share)

    def _holds(self, anchor: np.ndarray) -> np.ndarray:
        return (self.forest.places <= anchor) & (anchor < self.forest.end)

    def _around(self, mask: np.ndarray) -> np.ndarray:
        """Return the text share of the nearest ancestor-or-self in `mask` (+1 if it contains the lead); -1 if none."""
        nearest = self.forest.nearest(mask)
        return np.where(
            mask[nearest], (self.share + self._holds(self.lead))[nearest], -1
        )

    def _with_ancestors(self, columns: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        parent = self.forest.parent
        return (
            feature
            for column in columns
            for feature in (column, column[parent], column[parent[parent]])
        )

    def tags(self) -> Iterator[np.ndarray]:
        yield self.forest.is_text
        for group_id in range(len(_TAG_GROUPS)):
            yield from (
                self.kind[self.element] == group_id,
                self._around(self.kind == group_id),
            )

    def attribute_tokens(self, polarities: Mapping[str, float]) -> Iterator[np.ndarray]:
        min_polarity, max_polarity = _token_polarity_range(
            self.forest.nodes, polarities
        )
        is_negative = min_polarity <= -_STRONG_POLARITY_THRESHOLD
        is_positive = max_polarity >= _STRONG_POLARITY_THRESHOLD
        nearest = self.forest.nearest(is_negative | is_positive)
        yield from (
            min_polarity[self.element],
            max_polarity[self.element],
            min_polarity[nearest],
            max_polarity[nearest],
        )
        yield from (self._around(is_negative), self._around(is_positive & ~is_negative))

    def density(self) -> Iterator[np.ndarray]:
        forest = self.forest
        blocks = np.maximum(self.blocks, 1)
        sentences = forest.total(
            forest.of(
                node.text.endswith(_SENTENCE_TERMINATORS) for node in forest.nodes
            )
        )
        tags = forest.total(forest.own("inline_tags") + ~forest.is_text)
        controls = forest.total(forest.own("controls"))
        yield from (
            np.log1p(self.chars),
            np.log1p(self.chars / (tags + 1)),
            sentences / blocks,
        )
        yield from self._with_ancestors(
            (
                self.share,
                self.link_density,
                np.log1p(self.chars / blocks),
                np.log(blocks),
                np.log1p(controls / blocks),
            )
        )

    def siblings(self) -> Iterator[np.ndarray]:
        forest = self.forest
        parent = forest.parent
        num_siblings = _group_sums(forest.parent)
        num_same_path = _group_sums(self.path + (parent - forest.root))
        yield from self._with_ancestors(
            (
                np.log(num_same_path),
                num_same_path / num_siblings,
                self.plain / (self.plain[parent] + 1),
            )
        )
        yield from (
            np.log(num_siblings),
            self.path_share,
            self._around((num_same_path > 1) & (self.blocks > 1)),
        )
        yield from (
            (forest.places == parent + 1)[self.element],
            (forest.end == forest.end[parent])[self.element],
        )
        candidates = np.flatnonzero(forest.is_text | forest.is_root)
        for neighbour in (
            np.searchsorted(candidates, forest.places) - 1,
            np.searchsorted(candidates, forest.end),
        ):
            block = candidates[neighbour % len(candidates)]
            on_page = (
                forest.is_text[block]
                & (forest.root[block] == forest.root)
                & ~forest.is_root
            )
            yield from (
                np.where(on_page, column[block], -1)
                for column in (np.log1p(self.chars), self.link_density)
            )

    def position(self) -> Iterator[np.ndarray]:
        forest = self.forest
        chars_before = lengths_to_offsets(self.own_plain)
        blocks_before = lengths_to_offsets(self.forest.is_text)
        yield from (
            np.log1p(forest.depth),
            forest.own("in_title"),
            self.path == self.path[self.lead],
        )
        yield from (np.log1p(self.blocks[forest.root]), np.log1p(self.page_plain))
        yield (chars_before[:-1] - chars_before[forest.root]) / self.page_plain
        yield (
            chars_before[forest.end[forest.root]] - chars_before[forest.end]
        ) / self.page_plain
        for anchor in (self.headline, self.lead, self.core):
            common_ancestor = forest.nearest(self._holds(anchor))
            yield from (
                np.log1p(depth - forest.depth[common_ancestor])
                for depth in (forest.depth, forest.depth[anchor])
            )
            yield from (
                self.share[common_ancestor],
                np.arcsinh(blocks_before[:-1] - blocks_before[anchor]),
            )
        article_ancestor = forest.nearest(
            self._holds(self.headline) & self._holds(self.lead)
        )
        yield article_ancestor == article_ancestor[self.lead]


def compute_node_features(
    forest: DomForest, polarities: Mapping[str, float]
) -> np.ndarray:
    """Return a feature matrix with one row per node. Each row depends only on the node's own page.

    `polarities` maps attribute tokens to scores from -1 (never marks main content) to 1 (always does).
    """
    builder = _FeatureBuilder(forest)
    groups = (
        builder.tags(),
        builder.attribute_tokens(polarities),
        builder.density(),
        builder.siblings(),
        builder.position(),
    )
    return np.array(
        [column.astype(np.float16) for group in groups for column in group]
    ).T
