"""The corpus jobs over a folder of tables: each reads its whole table and returns its full result.

Every function takes the session and the folder that holds the tables as
``<name>.parquet``.  Vocabulary files are looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (collocations, decontamination, html_text, language_id, license_scan, ngram_join, source_mix, token_counts,
                          token_files, url_filter, vector_search)
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it exceeds 4,096 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), _vocabulary("piece_bpe_32k.model"))


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones that are not held out."""
    return language_id.identify_languages(read_table(spark, tables_dir, "documents"))


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files, read them back, and report place, length and checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"), path)
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words of every document stand in a 10-word window of a benchmark item, and in which items."""
    return decontamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by 85% of shared 4-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with every source replicated to an equal share of the corpus, in random order."""
    return source_mix.mix_sources(read_table(spark, tables_dir, "documents"))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence texts and notices found in every document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


# Addresses that are allowed or blocked whatever their words.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's address."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents"))
