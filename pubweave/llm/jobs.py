"""Jobs of ``(spark, base_dir)`` that run the training-data operators over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.llm import automaton_search, host_rules, lattice_join, license_scan, mixing, ngram_join, packing, posting_lists, repeated_passages, secret_scan, toxicity
from pubweave.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


def judge_documents_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measures of every document and whether it stays after its host is judged."""
    judged = host_rules.judge_by_host(read(spark, base_dir, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", *host_rules.MEASURES, "base_failed", "kept", "source", "host_rate")


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 1, 2 and 3 takes."""
    docs = read(spark, base_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "passes", "source")


def scan_documents_for_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every secret candidate in the documents with its score."""
    found = secret_scan.scan_secrets(read(spark, base_dir, "documents").select("doc_id", "source", "text"))
    return found.select("doc_id", "path", "finding", "before", "score", "is_secret")


def scan_documents_for_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read(spark, base_dir, "documents").select("doc_id", "text"))


def is_held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents whose labels no model may see."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, base_dir: str) -> toxicity.ToxicityModel:
    labels = read(spark, base_dir, "labels").select("doc_id", "toxic").where(~is_held_out())
    return toxicity.fit_toxicity(docs, labels)


def score_documents_for_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted outside the held-out quarter."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, base_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages"
    )


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 per cent alike."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return ngram_join.near_duplicate_groups(docs, n=4, percent=85)


def pack_all_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, by the tokenizer file in ``$TOKENIZER_DIR``."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def link_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more."""
    return lattice_join.link_vectors(read(spark, base_dir, "embeddings").select("vec_id", "embedding"))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes that occur more than once."""
    return repeated_passages.remove_repeated(read(spark, base_dir, "documents").select("doc_id", "text"))


def rank_documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return automaton_search.search_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def find_nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return posting_lists.nearest_vectors(read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
