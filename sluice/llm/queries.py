"""The corpus jobs applied to the tables of a folder, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import byte_pairs, cover_tree, html_text, language_id, lexical_search, line_dedup, metric_search, packing, quality, simhash, toxicity, url_rules
from sluice.llm.url_rules import UrlRule
from sluice.session import read_table

#: Folder of public tokenizer files; every job that needs one also takes it as an argument.
TOKENIZER_DIR = "TOKENIZER_DIR"

URL_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that the environment names."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_pages(read_table(spark, tables_dir, "pages"))


def pack_training_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token pieces with their places in full training sequences."""
    with open(tokenizer_file("word_bpe_49k.json", tokenizers), encoding="utf-8") as tokenizer:
        return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer.read())


def encode_byte_pairs(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document's byte-level BPE ids and of the text they decode to."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    return byte_pairs.encode_documents(read_table(spark, tables_dir, "documents"), ranks, keep_ids=False)


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def remove_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that many sites share."""
    return line_dedup.remove_boilerplate(read_table(spark, tables_dir, "documents"))


def search_top_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    return metric_search.top_inner_products(read_table(spark, tables_dir, "embeddings"))


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors."""
    return cover_tree.vector_duplicates(read_table(spark, tables_dir, "embeddings"))


def search_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, where leaked benchmark text would stand."""
    return lexical_search.search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identify_languages(read_table(spark, tables_dir, "documents"))
