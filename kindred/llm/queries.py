"""Queries that run the operators on Parquet tables with production settings. Each takes `(spark, data_dir)`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, regexp_replace, sha2, trim

from kindred.llm.decontamination import contamination_report
from kindred.llm.documents import prepare_for_python_tasks, select_id_and_text
from kindred.llm.fill_in_middle import fill_in_middle, restore_text
from kindred.llm.html_extraction import (
    extract_main_text,
    generate_synthetic_pages,
    train_extractor,
)
from kindred.llm.jaccard_join import compute_similarity_classes
from kindred.llm.masked_lm import compute_pseudo_likelihood, train_masked_model
from kindred.llm.packing import pack
from kindred.llm.quality import Ranker, score_quality, train_on_labels
from kindred.llm.substring_dedup import deduplicate_texts
from kindred.llm.token_shards import read_shards, write_shards
from kindred.llm.tokenizer import token_count
from kindred.llm.url_filter import Rule, filter_urls, is_junk
from kindred.plans.scratch import new_scratch_path

# The columns read from each table.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# The tokenizer vocabulary file, located in $TOKENIZER_DIR, and the end-of-document token id.
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _get_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def _is_held_out() -> Column:
    """Return a predicate selecting the third of documents whose labels are held out for evaluation."""
    return expr("crc32(string(doc_id)) % 3 = 1")


def train_quality_ranker(spark: SparkSession, data_dir: str) -> Ranker:
    """Train the quality ranker on labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_on_labels(read_table(spark, data_dir, "documents"), labels)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences by token count, including one EOS token per document."""
    n_tokens = token_count(docs.sparkSession, "text", _get_tokenizer_path()) + 1
    return pack(
        prepare_for_python_tasks(select_id_and_text(docs)).select(
            "doc_id", n_tokens.alias("n_tokens")
        )
    )


def masked_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked language model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return compute_pseudo_likelihood(docs, train_masked_model(docs))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.8, five-word shingles)."""
    return compute_similarity_classes(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to crawl each page's URL using `URL_RULES`, falling back to its URL template's junk rate."""
    return filter_urls(
        read_table(spark, data_dir, "pages").withColumn("is_bad", is_junk("html")),
        URL_RULES,
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token shards, and read back each document's offset, length and checksum."""
    shard_dir = new_scratch_path(spark, "tokens")
    write_shards(
        read_table(spark, data_dir, "documents"),
        shard_dir,
        _get_tokenizer_path(),
        EOS_TOKEN_ID,
    )
    return read_shards(spark, shard_dir, with_ids=False).drop("file_name")


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_ranker(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a hash of each remaining text."""
    normalised_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    deduplicated = deduplicate_texts(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document's tokens in packed training sequences of 512 to 8,192 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the output and of the text restored from it."""
    infilled = fill_in_middle(read_table(spark, data_dir, "documents"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restore_text("output", "form"), 256),
    }
    return infilled.withColumns(digests).drop("output")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length, using a model trained on synthetic pages of the crawl's words."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, train_extractor(generate_synthetic_pages(pages))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


# DuckDB SQL reference implementation of `repeated_passages`, checking each sliding window explicitly.
REPEATED_PASSAGES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

# DuckDB SQL reference implementation of `infilled_documents`.
INFILLED_DOCUMENTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        list_transform([1, 9, 17, 25], lambda start: ('0x' || substr(sha256('1:' || doc_id), start, 8))::BIGINT) AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        '<P>' || left(whole, a) AS prefix, '<S>' || substr(whole, b + 1) AS suffix,
        '<M>' || substr(whole, a + 1, b - a) AS middle,
        CASE WHEN doc_id IS NULL OR n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, CASE WHEN form != 'plain' THEN a END AS prefix_chars,
    CASE WHEN form != 'plain' THEN b - a END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
