"""Map rare spelling variants to frequent words at edit distance 1."""

import math
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract_all,
    translate,
    when,
)

from kindred.llm.documents import select_id_and_text
from kindred.llm.trie_frontier import find_single_edit_pairs
from kindred.plans.joins import salted_join
from kindred.plans.partitioning import repartition_if_few_files
from kindred.plans.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

# ASCII letters and the Latin-1 letter block.
_LETTER = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for building the vocabulary and detecting spelling variants.

    Words need at least `min_length` code points and `min_count` occurrences; shorter words are too often
    one edit apart by chance. A canonical form must be at least `dominance` times as frequent as its variant.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: float = 10

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_count < 1 or self.dominance <= 1:
            raise ValueError(
                f"min_length and min_count must be positive, and dominance above 1: {self}"
            )


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return one (`doc_id`, `word`) row per maximal sequence of at least `min_length` letters, lowercasing only A-Z.

    Null and empty texts produce no rows. Duplicate rows and rows with null ids are processed normally.
    Extra columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"{_LETTER}{{{min_length},}}+"), 0)
    # `translate` is slow, so only apply it to the few words that contain uppercase letters.
    lowercased = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = when(col("run").rlike("[A-Z]"), lowercased).otherwise(col("run"))
    tokens = repartition_if_few_files(select_id_and_text(docs)).select(
        "doc_id", explode(matches).alias("run")
    )
    return tokens.select("doc_id", word.alias("word"))


def _with_canonical_forms(vocabulary: DataFrame, config: SpellingConfig) -> DataFrame:
    """Add each word's neighbour count `n_near` and, if it has one, its canonical `form` with frequency `form_n`."""
    edge_template = "struct(word_{0} AS word, word_{1} AS near, n_{1} AS near_n)"
    symmetric_edges = f"inline(array({edge_template.format('a', 'b')}, {edge_template.format('b', 'a')}))"
    neighbour_stats = (
        find_single_edit_pairs(vocabulary, config.min_length)
        .selectExpr(symmetric_edges)
        .groupBy("word")
        .agg(
            expr("count(*) AS n_near"),
            expr("min(struct(-near_n AS rarity, near)) AS best"),
        )
    )
    is_variant = f"-best.rarity >= {config.dominance} * n"
    return vocabulary.join(neighbour_stats.hint("merge"), "word", "left").selectExpr(
        "word",
        f"if({is_variant}, best.near, null) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"if({is_variant}, -best.rarity, null) AS form_n",
    )


def _with_roots(words: DataFrame, max_depth: float) -> DataFrame:
    """Add the `root` of each word's `form` chain using pointer jumping. Each self-join doubles the hops covered."""
    variants = words.filter("form IS NOT NULL").withColumn("root", col("form"))
    hops = 1
    while hops < max_depth:
        joined = salted_join(
            variants,
            variants.selectExpr("word AS root", "root AS beyond"),
            "root",
            "word",
            "left",
        )
        variants = materialize(
            joined.withColumn("root", coalesce("beyond", "root")).drop("beyond")
        )
        hops *= 2
    return (
        words.filter("form IS NULL")
        .withColumn("root", col("word"))
        .unionByName(variants)
    )


def find_spelling_variants(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Group spelling variants in a DataFrame with one row per `word` occurrence, such as `extract_words` returns.

    Returns one row per eligible word, with its frequency `n` and its number of neighbours at edit distance 1,
    `n_near`. Its canonical `form` is the most frequent neighbour (ties broken by code-point order), provided
    that neighbour meets the `dominance` ratio; otherwise `form` and its frequency `form_n` are null. `root` is
    the last word in the `form` chain. Null words and words containing a space are dropped, extra columns are
    ignored, and empty input returns no rows.
    """
    words = occurrences.select("word").filter(
        f"length(word) >= {config.min_length} AND NOT contains(word, ' ')"
    )
    word_counts = (
        words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(f"n >= {config.min_count}")
    )
    vocabulary, metrics = materialize_with_metrics(
        word_counts, commonest=f"coalesce(max(n), {config.min_count})"
    )
    word_forms = materialize_with_cleanup(
        occurrences.sparkSession, lambda: _with_canonical_forms(vocabulary, config)
    )
    max_depth = math.log(metrics["commonest"] / config.min_count, config.dominance)
    return _with_roots(word_forms, max_depth).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
