"""Keyword tables and dashboard counts over the master's keyword column."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubweave.functions.text import year_of
from pubweave.operators import keywords as kw
from pubweave.operators import merge
from pubweave.operators import vocabulary as voc
from pubweave.plans.merge_jobs import write_table
from pubweave.sources.tables import read_table

log = logging.getLogger(__name__)


def _master(spark: SparkSession, base_dir: str, *cols) -> DataFrame:
    df = read_table(spark, base_dir, "pub_master")
    return df.select(*cols) if cols else df


def keyword_bridge_table(spark: SparkSession, base_dir: str, write: bool = True) -> DataFrame:
    """(article_index, position, title, keyword), written as a new table."""
    bridge = kw.keyword_bridge_table(_master(spark, base_dir, "master_ord", "title", "keywords"))
    return write_table(spark, bridge, "keyword-bridge") if write else bridge


def explode_keywords(spark: SparkSession, base_dir: str, delimiter: str = ",", carry: bool = False) -> DataFrame:
    pubmed = read_table(spark, base_dir, "pubmed_export").select("pubmed_ord", "title", "keywords")
    return kw.explode_keywords(pubmed, "pubmed_ord", delimiter=delimiter, carry=carry)


def keyword_counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = kw.keyword_rows(_master(spark, base_dir, "title", "keywords", "publication_date"),
                           keep=("title", "publication_date"))
    return rows.groupBy("keyword", year_of("publication_date").alias("year")).agg(
        F.count_distinct("title").alias("publications"), F.count(F.lit(1)).alias("rows")
    )


def keyword_publication_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = kw.keyword_rows(_master(spark, base_dir, "name", "title", "keywords"), keep=("name", "title"))
    return keyword_counts(rows)


def keyword_counts(rows: DataFrame) -> DataFrame:
    """Distinct publications and authors and row count per keyword.

    One grouped aggregate with two distinct counts: Spark expands each row once
    per distinct column and combines (keyword, value) map-side before the
    shuffle, so the rows are scanned once and a hot keyword is never gathered
    whole.
    """
    return rows.groupBy("keyword").agg(
        F.count_distinct("title").alias("publications"),
        F.count_distinct("name").alias("authors"),
        F.count(F.lit(1)).alias("rows"),
    )


def author_top_keywords(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    master = _master(spark, base_dir, "name", "title", "keywords").where(
        F.col("name").isNotNull() & F.col("title").isNotNull())
    rows = kw.keyword_rows(master, keep=("name", "title"))
    counts = rows.groupBy("name", "keyword").agg(F.count_distinct("title").alias("publications"))
    # row_number() <= k plans a partial per-partition limit before the shuffle.
    w = Window.partitionBy("name").orderBy(F.desc("publications"), F.asc("keyword"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("name", F.col("rank").cast("int"), "keyword", "publications")


def author_top_keywords_by_year(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each author's ``k`` most frequent keywords per publication year, to show how interests move.

    Frequency is the number of distinct titles; ties go to the smaller keyword.  Rows without a known year form
    a year of their own (null).
    """
    master = _master(spark, base_dir, "name", "title", "keywords", "publication_date").where(
        F.col("name").isNotNull() & F.col("title").isNotNull()).withColumn("year", year_of("publication_date"))
    counts = kw.keyword_rows(master, keep=("name", "title", "year")).groupBy("name", "year", "keyword").agg(
        F.count_distinct("title").alias("publications"))
    w = Window.partitionBy("name", "year").orderBy(F.desc("publications"), F.asc("keyword"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("name", "year", F.col("rank").cast("int"), "keyword", "publications")


def approx_distinct_authors_per_keyword(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Exact row counts and an HLL estimate of distinct authors per keyword."""
    rows = kw.keyword_rows(_master(spark, base_dir, "name", "title", "keywords"), keep=("name",))
    return rows.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_k)).alias("approx_authors"),
    ).select("keyword", "rows", F.coalesce("approx_authors", F.lit(0)).cast("long").alias("approx_authors"))


def approx_top_keywords(spark: SparkSession, base_dir: str, k: int = 20, tracked: int = 10000) -> DataFrame:
    """One-pass frequent-items sketch over all keyword rows."""
    rows = kw.keyword_rows(_master(spark, base_dir, "name", "title", "keywords"), keep=())
    top = rows.agg(F.expr(f"approx_top_k(keyword, {int(k)}, {int(tracked)})").alias("__top"))
    return top.select(F.explode("__top").alias("__t")).select(
        F.col("__t.item").alias("keyword"), F.col("__t.count").cast("long").alias("approx_rows")
    )


def mesh_vocab_from_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return voc.vocab_from_lines(read_table(spark, base_dir, "mesh_lines"))


def category_vocab(spark: SparkSession, base_dir: str) -> DataFrame:
    return voc.vocab_from_table(read_table(spark, base_dir, "mesh_categories"))


def tag_titles_by_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    vocab = mesh_vocab_from_lines(spark, base_dir)
    master = _master(spark, base_dir, "master_ord", "title")
    return voc.tag_by_vocabulary(master, "master_ord", "title", vocab).select("master_ord", "terms")


def categorize_keywords(spark: SparkSession, base_dir: str, write: bool = True) -> DataFrame:
    rows = kw.keyword_rows(_master(spark, base_dir, "title", "keywords"), keep=())
    cats = voc.first_two_way_match(rows, "keyword", category_vocab(spark, base_dir))
    return write_table(spark, cats, "keyword-categories") if write else cats


def keyword_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = kw.keyword_rows(_master(spark, base_dir, "title", "keywords"), keep=())
    cats = categorize_keywords(spark, base_dir)
    per_kw = rows.groupBy("keyword").agg(F.count(F.lit(1)).alias("__n"))
    counts = per_kw.join(cats, "keyword").where(F.col("category").isNotNull()).groupBy("category").agg(
        F.sum("__n").alias("count"))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("category"))).cast("int"))
    return write_table(spark, ranked.select("category", "count", "rank"), "category-counts")


def merged_keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword publication, author and row counts over the master as the next
    merge would leave it (new export rows appended, deduplicated)."""
    merged, _ = merge.merge_rows(*[
        read_table(spark, base_dir, name) for name in ("pub_master", "element_exports", "scrape_rows", "altmetric_rows")])
    return keyword_counts(kw.keyword_rows(merged, keep=("name", "title")))


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]"
_TRIM = "regexp_replace({c}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
_KEYWORD_ROWS = f"""
p AS (
  SELECT *, [{_TRIM.replace('{c}', 'x')} for x in string_split(coalesce(keywords, ''), ',') if {_TRIM.replace('{c}', 'x')} <> '']
         AS pieces
  FROM pub_master
  WHERE keywords IS NULL OR {_TRIM.replace('{c}', 'keywords')} NOT IN ('!ERROR', 'NA')),
k AS (
  SELECT *, [CASE WHEN i > 1 AND NOT regexp_full_match(pieces[i], '[0-9]+') AND regexp_full_match(pieces[i - 1], '[0-9]+')
                  THEN pieces[i - 1] || ',' || pieces[i] ELSE pieces[i] END
             for i in range(1, len(pieces) + 1)
             if NOT regexp_full_match(pieces[i], '[0-9]+') OR i = len(pieces)] AS kws
  FROM p),
rows AS (SELECT name, title, publication_date, unnest(kws) AS keyword FROM k)
"""

KEYWORD_PUBLICATION_COUNTS_SQL = f"""
WITH {_KEYWORD_ROWS}
SELECT keyword, count(DISTINCT title) AS publications, count(DISTINCT name) AS authors, count(*) AS rows
FROM rows GROUP BY keyword
"""

KEYWORD_COUNTS_BY_YEAR_SQL = f"""
WITH {_KEYWORD_ROWS}
SELECT keyword,
  CASE WHEN regexp_full_match(substr(publication_date, 1, 4), '[0-9]{{4}}') THEN substr(publication_date, 1, 4)::INT END
    AS year,
  count(DISTINCT title) AS publications, count(*) AS rows
FROM rows GROUP BY ALL
"""

CATEGORY_VOCAB_SQL = """
SELECT mesh AS term, arg_max_null(category, cat_ord) AS category,
  (row_number() OVER (ORDER BY min(cat_ord)) - 1)::INT AS term_ord
FROM mesh_categories GROUP BY mesh
"""

KEYWORD_BRIDGE_TABLE_SQL = f"""
WITH a AS (SELECT *, (row_number() OVER (ORDER BY master_ord) - 1)::BIGINT AS article_index FROM pub_master),
p AS (
  SELECT article_index, title,
    [{_TRIM.replace('{c}', 'x')} for x in string_split(coalesce(keywords, ''), ',') if {_TRIM.replace('{c}', 'x')} <> '']
      AS pieces
  FROM a WHERE keywords IS NULL OR {_TRIM.replace('{c}', 'keywords')} NOT IN ('!ERROR', 'NA')),
k AS (
  SELECT *, [CASE WHEN i > 1 AND NOT regexp_full_match(pieces[i], '[0-9]+') AND regexp_full_match(pieces[i - 1], '[0-9]+')
                  THEN pieces[i - 1] || ',' || pieces[i] ELSE pieces[i] END
             for i in range(1, len(pieces) + 1)
             if NOT regexp_full_match(pieces[i], '[0-9]+') OR i = len(pieces)] AS kws
  FROM p)
SELECT article_index, unnest(range(len(kws)))::INT AS position, title, unnest(kws) AS keyword FROM k
"""

EXPLODE_KEYWORDS_SQL = f"""
WITH a AS (SELECT *, (row_number() OVER (ORDER BY pubmed_ord) - 1)::BIGINT AS article_index FROM pubmed_export),
p AS (
  SELECT article_index, title,
    [{_TRIM.replace('{c}', 'x')} for x in string_split(coalesce(keywords, ''), ',') if {_TRIM.replace('{c}', 'x')} <> '']
      AS pieces
  FROM a),
k AS (
  SELECT *, [CASE WHEN i > 1 AND NOT regexp_full_match(pieces[i], '[0-9]+') AND regexp_full_match(pieces[i - 1], '[0-9]+')
                  THEN pieces[i - 1] || ',' || pieces[i] ELSE pieces[i] END
             for i in range(1, len(pieces) + 1)
             if NOT regexp_full_match(pieces[i], '[0-9]+') OR i = len(pieces)] AS kws
  FROM p)
SELECT article_index, unnest(range(len(kws)))::INT AS position, title, unnest(kws) AS keyword FROM k
"""

MESH_VOCAB_FROM_LINES_SQL = f"""
WITH k AS (SELECT line_no, {_TRIM.replace('{c}', 'line')} AS t FROM mesh_lines),
n AS (SELECT t, row_number() OVER (ORDER BY line_no) - 1 AS i FROM k WHERE t <> ''),
p AS (SELECT i // 2 AS pair, max(t) FILTER (WHERE i % 2 = 0) AS term, max(t) FILTER (WHERE i % 2 = 1) AS code
      FROM n GROUP BY i // 2 HAVING count(*) = 2)
SELECT term, arg_max_null(code, pair) AS code, (row_number() OVER (ORDER BY min(pair)) - 1)::INT AS term_ord
FROM p GROUP BY term
"""

AUTHOR_TOP_KEYWORDS_SQL = f"""
WITH {_KEYWORD_ROWS},
c AS (SELECT name, keyword, count(DISTINCT title) AS publications FROM rows
      WHERE name IS NOT NULL AND title IS NOT NULL GROUP BY name, keyword)
SELECT name, rank::INT AS rank, keyword, publications FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY publications DESC, keyword) AS rank FROM c)
WHERE rank <= 5
"""

AUTHOR_TOP_KEYWORDS_BY_YEAR_SQL = f"""
WITH {_KEYWORD_ROWS},
y AS (SELECT *, CASE WHEN regexp_full_match(substr(publication_date, 1, 4), '[0-9]{{4}}')
                THEN substr(publication_date, 1, 4)::INT END AS year FROM rows),
c AS (SELECT name, year, keyword, count(DISTINCT title) AS publications FROM y
      WHERE name IS NOT NULL AND title IS NOT NULL GROUP BY name, year, keyword)
SELECT name, year, rank::INT AS rank, keyword, publications FROM (
  SELECT *, row_number() OVER (PARTITION BY name, year ORDER BY publications DESC, keyword) AS rank FROM c)
WHERE rank <= 5
"""
