"""The dashboard's data source: curated works per author."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.functions.text import is_blank
from pubweave.operators import cleaning
from pubweave.operators.keywords import keyword_rows
from pubweave.operators.vocabulary import first_two_way_match
from pubweave.plans.keyword_jobs import category_vocab
from pubweave.plans.merge_jobs import write_table
from pubweave.plans.work_jobs import with_author
from pubweave.runtime import checkpoint_root
from pubweave.sources.tables import read_table


def first_value(value: str, allowed: Column | None = None) -> Column:
    """The non-null ``value`` of the first row in master order, among the ``allowed`` ones."""
    usable = F.col(value).isNotNull() if allowed is None else F.col(value).isNotNull() & allowed
    return F.min(F.when(usable, F.struct("master_ord", value)))[value]


def publish_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one row per author and work for the dashboard as a new table, and return it as read back.

    Missing-value tokens, hidden rows and implausible dates are removed first.  A work is a distinct (title, doi).  What
    describes it comes from all its rows, so co-authors see the same title, metrics, keywords and categories.
    """
    checkpoint_root(spark)
    master = cleaning.curation_rules(cleaning.nullify_tokens(read_table(spark, base_dir, "pub_master"))).where("title is not null")
    rows = with_author(master).withColumn("work", F.struct("title", "doi")).select(
        "master_ord", "author", "work", "title", "journal", "publication_date", "dimensions_citations", "attention_score",
        "keywords", "clean_title", "clean_data_flag").checkpoint()
    checked = (F.col("clean_data_flag") == 1) & ~is_blank("clean_title")
    works = rows.groupBy("work").agg(
        first_value("clean_title", checked).alias("checked_title"),
        first_value("journal").alias("journal"),
        first_value("publication_date").alias("publication_date"),
        F.max("dimensions_citations").alias("citations"),
        F.max(F.when(~F.isnan("attention_score"), F.col("attention_score"))).alias("attention_score"),
    )
    tagged = keyword_rows(rows, keep=("work",)).select("work", "keyword").distinct().checkpoint()
    categories = first_two_way_match(tagged, "keyword", category_vocab(spark, base_dir))
    terms = tagged.join(categories, "keyword").groupBy("work").agg(
        F.array_sort(F.collect_set("keyword")).alias("keywords"), F.array_sort(F.collect_set("category")).alias("categories"))
    none = F.array().cast("array<string>")
    published = rows.select("author", "work").distinct().join(works.join(terms, "work", "left"), "work").select(
        "author", "work.title", "work.doi", F.coalesce("checked_title", "work.title").alias("display_title"), "journal",
        "publication_date", "citations", "attention_score",
        F.coalesce("keywords", none).alias("keywords"), F.coalesce("categories", none).alias("categories"))
    return write_table(spark, published, "dashboard")
