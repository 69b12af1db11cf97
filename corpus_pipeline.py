"""A pipeline from raw documents to packed training sequences.

Each stage takes what the one before it kept.  All but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pubweave.llm import jobs, mixing, ngram_join, packing, secret_scan, toxicity
from pubweave.runtime import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score is 0.3 or more."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, docs, sf_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    return secret_scan.mask_secrets(docs, secret_scan.scan_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of the sources at their target weights, some more than once."""
    return mixing.take_mixed(docs, mixing.mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written below the checkpoint folder and read again."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
