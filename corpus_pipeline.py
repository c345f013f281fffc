"""The training-corpus pipeline: from raw documents to token files, one stage after another.

Each stage takes (spark, docs, tables_dir), works on everything its predecessor kept and
returns a DataFrame; ``run`` writes it as Parquet to the shared folder and reads it again
for the next one.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, language_id, ngram_join, source_mix, token_files
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table

BROADCAST_ROWS = 200_000
LEAST_WORDS = 10          # of a benchmark item, in a row, that remove a document


def _without(docs: DataFrame, unwanted: DataFrame, name: str) -> DataFrame:
    """Drop the rows whose ``doc_id`` is listed; a short list is sent to the documents."""
    path = new_work_dir(docs.sparkSession, name)
    unwanted.select("doc_id").distinct().write.parquet(path)
    unwanted = docs.sparkSession.read.parquet(path)
    return docs.join(F.broadcast(unwanted) if unwanted.count() <= BROADCAST_ROWS else unwanted, "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every learned language."""
    return language_id.keep_languages(docs, language_id.train_prototypes(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near duplicates keep the document of least id.

    Documents link when they share 80% of their five-word sequences.
    """
    groups = ngram_join.near_duplicates(docs, size=5, percent=80)
    return _without(docs, groups.where("component_id <> doc_id"), "near-duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten words or more of a benchmark item."""
    # a shorter item would match as a whole, so one of two common words would remove most texts
    items = read_table(spark, tables_dir, "benchmark").where(F.size(decontamination.words()) >= LEAST_WORDS)
    found = decontamination.find_contamination(docs, items, LEAST_WORDS)
    return _without(docs, found.where("contaminated"), "contaminated")


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents at random so that every source has an equal share."""
    return source_mix.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and return each document's place, length and checksum in them."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mix", balance_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"stage-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
