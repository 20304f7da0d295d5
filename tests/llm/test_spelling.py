import random
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import pytest

from kindred.llm import trie_frontier
from kindred.llm.spelling import SpellingConfig, extract_words, find_spelling_variants
from kindred.llm.trie_frontier import find_single_edit_pairs
from tests.llm.texts import documents


def are_near(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def brute_force(
    counts: dict[str, int], config: SpellingConfig = SpellingConfig()
) -> list[tuple]:
    words = {
        word: n
        for word, n in counts.items()
        if len(word) >= config.min_length and n >= config.min_count
    }
    neighbors = {
        word: sorted((-n, other) for other, n in words.items() if are_near(word, other))
        for word in words
    }
    forms = {
        word: ranked[0][1]
        for word, ranked in neighbors.items()
        if ranked and -ranked[0][0] >= config.dominance * words[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), words.get(forms.get(w)))
        for w, n in words.items()
    )


def make_occurrences_df(spark, counts: dict):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n long")
    return counts_df.selectExpr(
        "word",
        "explode(sequence(1, n)) AS n",
        "'own' AS form",
        "0 AS root",
        "0 AS node",
    )


def test_extract_words_matches_maximal_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "Élan's CAFÉ x2y\N{MULTIPLICATION SIGN}z Āb"),
        (2, None),
        (3, ""),
        (None, "No"),
        (None, "No"),
    ]
    actual = Counter(map(tuple, extract_words(documents(spark, rows)).collect()))
    assert actual == Counter(
        [(1, word) for word in ("Élan", "s", "cafÉ", "x", "y×z", "b")]
        + [(None, "no")] * 2
    )
    assert sorted(
        row.word for row in extract_words(documents(spark, rows), 4).collect()
    ) == ["cafÉ", "Élan"]


@pytest.mark.parametrize(
    ("letters", "shortest", "longest"), [("ab", 1, 7), ("abÿ", 7, 8)]
)
def test_finds_each_single_edit_pair_exactly_once(spark, letters, shortest, longest):
    rng = random.Random(shortest)
    words = sorted(
        {
            "".join(rng.choices(letters, k=rng.randint(shortest, longest)))
            for _ in range(900)
        }
    )
    pairs = find_single_edit_pairs(
        spark.createDataFrame(enumerate(words), "n long, word string"), shortest
    ).collect()
    assert all(
        (words[row.n_a], words[row.n_b]) == (row.word_a, row.word_b) for row in pairs
    )
    expected = [pair for pair in combinations(words, 2) if are_near(*pair)]
    assert sorted(tuple(sorted((row.word_a, row.word_b))) for row in pairs) == expected


def test_forms_tie_breaks_and_roots_match_brute_force(spark, any_limits):
    chain = {
        "spelling": 20_000,
        "speling": 2_000,
        "spelinq": 200,
        "xspelinq": 20,
        "xspelinqs": 2,
    }
    tied = {
        "colours": 2,
        "colourz": 20,
        "colourÀ": 20,
        "dolours": 19,
        "clolours": 1,
        "colour": 900,
    }
    isolated = {"receive": 50, "recieve": 2, "nothing": 2}
    counts = chain | tied | isolated
    actual = sorted(
        find_spelling_variants(
            make_occurrences_df(spark, counts | {None: 5, "": 5, "spel ling": 5})
        ).collect()
    )
    assert actual == brute_force(counts)
    assert {row.root for row in actual if row.word in chain} == {"spelling"}
    assert [row.form for row in actual if row.word == "colours"] == ["colourz"]


def test_very_long_words_need_few_frontier_iterations(spark, monkeypatch):
    long_word = "".join(random.Random(0).choices("abc", k=100_000))
    counts = {
        long_word: 30,
        long_word[1:]: 2,
        long_word + "z": 3,
        long_word[:70_000] + "é" + long_word[70_001:]: 4,
        long_word[2:] + "z": 2,
    }
    calls = []
    original_advance = trie_frontier._advanced
    monkeypatch.setattr(
        trie_frontier,
        "_advanced",
        lambda frontier: calls.append(1) or original_advance(frontier),
    )
    assert sorted(
        find_spelling_variants(make_occurrences_df(spark, counts)).collect()
    ) == brute_force(counts)
    assert len(calls) < 6


def test_empty_input_returns_no_rows(spark):
    assert find_spelling_variants(extract_words(documents(spark, []))).collect() == []


def test_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError, match="dominance"):
        SpellingConfig(dominance=1)
