"""One identity for a work whose records spell its title differently or lack its DOI."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.functions.text import col_, repair_title, utrim
from pubweave.operators.components import connected_components
from pubweave.runtime import checkpoint_root


def title_key(repaired) -> Column:
    """Letters and digits of a repaired title in lower case, other characters as single spaces.

    Null with fewer than three words: titles like 'Editorial' don't identify a work.
    """
    words = F.trim(F.regexp_replace(F.lower(col_(repaired)), r"[^\p{L}\p{Nd}]+", " "))
    return F.when(words.rlike("^[^ ]+ [^ ]+ [^ ]"), words)


def doi_key(doi) -> Column:
    """The DOI trimmed and in lower case; null if it doesn't start like one."""
    key = F.lower(utrim(col_(doi)))
    return F.when(key.startswith("10."), key)


def with_work(records: DataFrame, title: str = "title", doi: str = "doi") -> DataFrame:
    """Add ``repaired`` (the title), ``title_key``, ``doi_key`` and ``work`` to ``records``.

    Records with an equal title or DOI key are one work, also through other records.  Links run between the distinct pairs
    of keys, not between records, so a title that very many records share adds a single link.  ``work`` is null for a
    record without a key.  The keyed records are stored, so that adaptive execution can split common keys.
    """
    checkpoint_root(records.sparkSession)
    keyed = records.withColumn("repaired", repair_title(title)).withColumn("title_key", title_key("repaired")).withColumn("doi_key", doi_key(doi)).checkpoint()
    of_title, of_doi = F.concat(F.lit("title "), "title_key"), F.concat(F.lit("doi "), "doi_key")
    links = keyed.where("title_key is not null and doi_key is not null").select(of_title.alias("a"), of_doi.alias("b")).distinct()
    groups = connected_components(links, "a", "b")
    named = keyed.withColumn("key", F.coalesce(of_doi, of_title))
    return named.join(groups, F.col("key") == F.col("node"), "left").withColumn("work", F.coalesce("component", "key")).drop("key", "node", "component")


def link_works(records: DataFrame) -> DataFrame:
    """``source, source_ord, work_source, work_ord, records, sources`` for each row of ``records``.

    ``records`` has ``source, source_rank, source_ord, title, doi``.  A work is named by its first record, by rank and order.
    """
    found = with_work(records).select(
        "source", "source_rank", "source_ord", F.coalesce("work", F.concat_ws(" ", F.lit("row"), "source", "source_ord")).alias("work")).checkpoint()
    works = found.groupBy("work").agg(
        F.min(F.struct("source_rank", "source_ord", "source")).alias("first"), F.count(F.lit(1)).alias("records"),
        F.size(F.collect_set("source")).alias("sources")).checkpoint()
    return found.join(works, "work").select(
        "source", "source_ord", F.col("first.source").alias("work_source"), F.col("first.source_ord").alias("work_ord"), "records", "sources")
