"""Jobs that read a folder of publication tables and integrate, clean or number rows.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet table
per name, and returns a DataFrame.  Jobs that must persist a result write a new
table below the session's checkpoint folder and return it as read back.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubweave.functions.names import first_last, match_key, with_clean_name
from pubweave.functions.text import has_mojibake, repair_title
from pubweave.operators import cleaning, merge
from pubweave.operators.ordering import dense_index
from pubweave.runtime import checkpoint_root, new_output_dir
from pubweave.sources import csv_io
from pubweave.sources.tables import REQUIRED, SCHEMAS, read_table, require_columns

log = logging.getLogger(__name__)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


EXPORT_COLUMNS = ["export_ord", "name", "title", "journal", "publication_date", "doi", "pub_type"]


def new_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows whose (name, merged title) is not in the master."""
    exports = merge.with_merged_title(_t(spark, base_dir, "element_exports"))
    return merge.new_records(exports, _t(spark, base_dir, "pub_master")).select(*EXPORT_COLUMNS)


def refresh_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    master = _t(spark, base_dir, "pub_master").select("master_ord", "title", *merge.SCRAPE_COLUMNS)
    out = merge.refresh_columns(master, _t(spark, base_dir, "scrape_rows"))
    return out.select("master_ord", "title", *merge.SCRAPE_COLUMNS)


def attach_metrics(spark: SparkSession, base_dir: str, keys=None) -> DataFrame:
    master = _t(spark, base_dir, "pub_master")
    metrics = _t(spark, base_dir, "altmetric_rows")
    out, used = merge.attach_metrics(master, metrics, keys=keys)
    log.info("attach_metrics keys: %s", used)
    return out.select(
        "master_ord", "title", "authors_at_institution", "publication_date", "doi", "news_mentions",
        "x_mentions", "mendeley_readers", "dimensions_citations", "attention_score", "journal_collection_title",
    )


def propagate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    master = _t(spark, base_dir, "pub_master").select("master_ord", "name", "orcid", "scopus_id")
    return merge.propagate_ids(master)


def dedupe_keep_first(spark: SparkSession, base_dir: str, keys=("title",)) -> DataFrame:
    master = _t(spark, base_dir, "pub_master").select("master_ord", "name", "title", "doi")
    return merge.dedupe_keep_first(master, keys)


def dedupe_prefer_metadata(spark: SparkSession, base_dir: str, keys=("title",), meta=("doi",)) -> DataFrame:
    cols = list(dict.fromkeys(["master_ord", "title", "doi", *keys, *meta]))
    master = _t(spark, base_dir, "pub_master").select(*cols)
    return merge.dedupe_prefer_metadata(master, keys, meta).select("master_ord", "title", "doi")


def article_index(spark: SparkSession, base_dir: str) -> DataFrame:
    master = _t(spark, base_dir, "pub_master").select("master_ord")
    return dense_index(master, "master_ord", out="article_index")


MERGED_COLUMNS = [
    "row_index", "master_ord", "export_ord", "name", "title", "journal", "article_affiliation", "orcid",
    "scopus_id", "abstract", "authors_at_institution", "publication_date", "doi", "news_mentions",
    "x_mentions", "mendeley_readers", "dimensions_citations", "attention_score", "keywords", "clean_title",
    "clean_data_flag", "hide_row", "pub_type",
]


def merge_master(spark: SparkSession, base_dir: str, with_exports=True, with_scrape=True,
                 with_metrics=True) -> tuple[DataFrame, list[str]]:
    """The merged master as a lazy plan, plus the merge keys."""
    out, keys = merge.incremental_merge(
        _t(spark, base_dir, "pub_master"),
        _t(spark, base_dir, "element_exports") if with_exports else None,
        _t(spark, base_dir, "scrape_rows") if with_scrape else None,
        _t(spark, base_dir, "altmetric_rows") if with_metrics else None,
    )
    return with_merged_columns(out), keys


def with_merged_columns(merged: DataFrame) -> DataFrame:
    if "pub_type" not in merged.columns:
        merged = merged.withColumn("pub_type", F.lit(None).cast("string"))
    return merged.select(*MERGED_COLUMNS)


def write_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new Parquet table below the checkpoint folder and read it back."""
    path = new_output_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge exports, scrape and metrics into the master, write it as a new table."""
    merged, keys = merge_master(spark, base_dir)
    log.info("incremental_merge keys: %s", keys)
    written = write_table(spark, merged, "merged-master")
    log.info("incremental_merge rows written: %d", written.count())
    return written


def merge_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the merge of the exports, scrape and metrics did to every master and export row, for curators."""
    merged, keys = merge_master(spark, base_dir)
    merged = write_table(spark, merged, "merged-master")
    return merge.change_report(_t(spark, base_dir, "pub_master"), _t(spark, base_dir, "element_exports"), merged, keys)


class MergedFile(NamedTuple):
    """Where a merged master was written, its number of rows, and the merge keys used."""

    path: str
    rows: int
    keys: list[str]


def read_csv_table(spark: SparkSession, name: str, path: str, encoding: str) -> DataFrame:
    """CSV of the table ``name`` with its declared types; fails if a required column is missing."""
    rows = csv_io.read_records(spark, path, encoding)
    require_columns(rows, REQUIRED[name], path)
    return csv_io.typed(rows, SCHEMAS[name])


def merge_csv_exports(spark: SparkSession, files: dict[str, tuple[str, str]], out_path: str) -> MergedFile:
    """Merge CSV exports into the master and write the new master as headed CSV to ``out_path``.

    ``files`` gives path and encoding (UTF-8 or Windows-1252) of ``pub_master`` and any of ``element_exports``, ``scrape_rows``
    and ``altmetric_rows``.  Missing-value tokens count as null.  ``out_path`` must be new and apart from all inputs.
    """
    target = out_path.rstrip("/") + "/"
    for path, _ in files.values():
        source = path.rstrip("/") + "/"
        if target.startswith(source) or source.startswith(target):
            raise ValueError(f"{out_path} overlaps the input {path}")
    tables = {name: read_csv_table(spark, name, *file) for name, file in files.items()}
    merged, keys = merge.incremental_merge(*[tables.get(n) for n in ("pub_master", "element_exports", "scrape_rows", "altmetric_rows")])
    csv_io.write_csv(with_merged_columns(merged), out_path)
    rows = csv_io.read_records(spark, out_path).count()
    log.info("merged master: %d rows at %s, keys %s", rows, out_path, keys)
    return MergedFile(out_path, rows, keys)


def read_merged_csv(spark: SparkSession, path: str) -> DataFrame:
    """A merged master as :func:`merge_csv_exports` wrote it."""
    master = {f.name: f.dataType for f in SCHEMAS["pub_master"]} | {"row_index": T.LongType(), "export_ord": T.LongType()}
    return csv_io.typed(csv_io.read_records(spark, path), T.StructType([T.StructField(c, master.get(c, T.StringType())) for c in MERGED_COLUMNS]))


def distinct_author_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    master = _t(spark, base_dir, "pub_master")
    pairs = master.groupBy("name", "title").agg(
        F.min("master_ord").alias("first_ord"), F.count(F.lit(1)).alias("rows")
    )
    return dense_index(pairs, "first_ord", out="pair_index")


def validate_exports(spark: SparkSession, base_dir: str, quarantine: bool = True) -> DataFrame:
    """Reason per export row (null when valid); rows with a reason go to a quarantine table."""
    exports = _t(spark, base_dir, "element_exports")
    checked = exports.withColumn("reason", cleaning.export_problems(exports))
    if quarantine:
        written = write_table(spark, checked.where(F.col("reason").isNotNull()), "export-quarantine")
        log.info("quarantined export rows: %d", written.count())
    return checked.select("export_ord", "reason")


def curation_rules(spark: SparkSession, base_dir: str, min_year: int = 1950) -> DataFrame:
    master = _t(spark, base_dir, "pub_master").select("master_ord", "title", "publication_date", "hide_row")
    return cleaning.curation_rules(master, min_year).select("master_ord", "title", "publication_date")


def filter_identified(spark: SparkSession, base_dir: str, require: str = "either") -> DataFrame:
    master = _t(spark, base_dir, "pub_master").select("master_ord", "name", "title", "orcid", "scopus_id")
    return cleaning.filter_identified(master, require)


def null_tokens_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.nullify_tokens(_t(spark, base_dir, "pub_master"))


def pending_keyword_rows(spark: SparkSession, base_dir: str, retry_errors: str = "after_first_blank") -> DataFrame:
    master = _t(spark, base_dir, "pub_master").select("master_ord", "keywords")
    return cleaning.pending_keywords(master, retry_errors)


def pending_title_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    master = _t(spark, base_dir, "pub_master").select("master_ord", "title", "clean_title", "clean_data_flag")
    return cleaning.pending_titles(master)


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    pubmed = _t(spark, base_dir, "pubmed_export")
    return cleaning.fill_defaults(pubmed).select(
        "pubmed_ord", "full_name", "title", "journal", "year", "keywords", "doi"
    )


def repair_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    ex = _t(spark, base_dir, "element_exports").select(
        F.lit("element_exports").alias("source"), F.col("export_ord").alias("source_ord"), "title")
    pm = _t(spark, base_dir, "pubmed_export").select(
        F.lit("pubmed_export").alias("source"), F.col("pubmed_ord").alias("source_ord"), "title")
    titles = ex.unionByName(pm).where(F.col("title").isNotNull())
    return titles.withColumn("repaired", repair_title("title"))


def clean_master_names(spark: SparkSession, base_dir: str) -> DataFrame:
    master = _t(spark, base_dir, "pub_master").select("master_ord", "name")
    return with_clean_name(master, "name", "clean_name")


def mojibake_report(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = []
    for source in ("pub_master", "element_exports", "pubmed_export"):  # a total has a row for an empty table too
        parts.append(_t(spark, base_dir, source).agg(
            F.count("title").alias("titles"), F.count_if(has_mojibake("title")).alias("suspect")
        ).select(F.lit(source).alias("source"), "titles", "suspect"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn(
        "share", F.when(F.col("titles") > 0, F.col("suspect") / F.col("titles"))
    )


def standardize_author_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names equal up to middle names, case and punctuation share the short form of
    their first row.  The choice per key is stored before it is joined back, so that
    adaptive execution can split the rows of a prolific author over many tasks."""
    checkpoint_root(spark)
    master = _t(spark, base_dir, "pub_master").select("master_ord", "name")
    keyed = master.withColumn("__short", first_last("name")).withColumn("__key", match_key("__short"))
    firsts = keyed.groupBy("__key").agg(F.min(F.struct("master_ord", "__short"))["__short"].alias("standardized_name")).checkpoint()
    return keyed.join(firsts, "__key").select("master_ord", "name", "standardized_name")


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
# WS is Python's white space as an RE2 class.
WS = r"[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]"


def _trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


ARTICLE_INDEX_SQL = """
SELECT master_ord, (row_number() OVER (ORDER BY master_ord) - 1)::BIGINT AS article_index FROM pub_master
"""

DEDUPE_KEEP_FIRST_SQL = """
SELECT master_ord, name, title, doi FROM pub_master
QUALIFY row_number() OVER (PARTITION BY title ORDER BY master_ord) = 1
"""

DEDUPE_PREFER_METADATA_SQL = """
SELECT master_ord, title, doi FROM pub_master
QUALIFY row_number() OVER (PARTITION BY title ORDER BY (doi IS NULL), master_ord) = 1
"""

PROPAGATE_IDS_SQL = """
SELECT master_ord, name,
  CASE WHEN name IS NULL THEN orcid ELSE coalesce(orcid,
    last_value(orcid IGNORE NULLS) OVER (PARTITION BY name ORDER BY master_ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(orcid IGNORE NULLS) OVER (PARTITION BY name ORDER BY master_ord ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) END AS orcid,
  CASE WHEN name IS NULL THEN scopus_id ELSE coalesce(scopus_id,
    last_value(scopus_id IGNORE NULLS) OVER (PARTITION BY name ORDER BY master_ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(scopus_id IGNORE NULLS) OVER (PARTITION BY name ORDER BY master_ord ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) END AS scopus_id
FROM pub_master
"""

NEW_RECORDS_SQL = f"""
WITH e AS (
  SELECT export_ord, name,
    CASE WHEN title IS NULL THEN NULL
         WHEN subtitle IS NOT NULL AND {_trim_sql('subtitle')} <> '' AND lower({_trim_sql('subtitle')}) <> 'nan'
         THEN {_trim_sql('title')} || ': ' || {_trim_sql('subtitle')}
         ELSE {_trim_sql('title')} END AS title,
    journal, publication_date, doi, pub_type
  FROM element_exports)
SELECT * FROM e WHERE NOT EXISTS (
  SELECT 1 FROM pub_master m WHERE m.name IS NOT DISTINCT FROM e.name AND m.title IS NOT DISTINCT FROM e.title)
"""

REFRESH_COLUMNS_SQL = """
WITH s AS (SELECT * FROM scrape_rows QUALIFY row_number() OVER (PARTITION BY title ORDER BY scrape_ord) = 1)
SELECT m.master_ord, m.title, s.article_affiliation, s.orcid, s.scopus_id, s.abstract
FROM pub_master m LEFT JOIN s ON m.title IS NOT DISTINCT FROM s.title
"""

DISTINCT_AUTHOR_TITLES_SQL = """
SELECT name, title, min(master_ord) AS first_ord, count(*) AS rows,
  (row_number() OVER (ORDER BY min(master_ord)) - 1)::BIGINT AS pair_index
FROM pub_master GROUP BY name, title
"""

CURATION_RULES_SQL = """
SELECT master_ord, title,
  CASE WHEN regexp_full_match(substr(publication_date, 1, 4), '[0-9]{4}')
        AND substr(publication_date, 1, 4)::INT < 1950 THEN NULL ELSE publication_date END AS publication_date
FROM pub_master WHERE hide_row IS DISTINCT FROM 1
"""

_ID_PRESENT = "({c} IS NOT NULL AND {t} <> '' AND lower({t}) <> 'nan')"

FILTER_IDENTIFIED_SQL = f"""
SELECT master_ord, name, title, orcid, scopus_id FROM pub_master
WHERE {_ID_PRESENT.format(c='orcid', t=_trim_sql('orcid'))} OR {_ID_PRESENT.format(c='scopus_id', t=_trim_sql('scopus_id'))}
"""

PENDING_TITLE_ROWS_SQL = """
SELECT master_ord, title, clean_title, clean_data_flag FROM pub_master
WHERE clean_data_flag IS NULL OR clean_data_flag = 0
"""

PENDING_KEYWORD_ROWS_SQL = f"""
WITH k AS (SELECT master_ord, keywords,
             keywords IS NULL OR {_trim_sql('keywords')} = '' AS blank,
             coalesce({_trim_sql('keywords')} = '!ERROR', false) AS err FROM pub_master)
SELECT master_ord, keywords FROM k
WHERE (blank OR err) AND master_ord >= (SELECT min(master_ord) FROM k WHERE blank)
"""

MOJIBAKE_REPORT_SQL = """
WITH t AS (
  SELECT 'pub_master' AS source, title FROM pub_master UNION ALL
  SELECT 'element_exports', title FROM element_exports UNION ALL
  SELECT 'pubmed_export', title FROM pubmed_export)
SELECT source, count(title) AS titles,
  count(*) FILTER (WHERE regexp_matches(title, 'Œ|‚Ä|â€|Ã|Î|Ï')) AS suspect,
  CASE WHEN count(title) > 0 THEN (count(*) FILTER (WHERE regexp_matches(title, 'Œ|‚Ä|â€|Ã|Î|Ï')))::DOUBLE / count(title) END AS share
FROM t GROUP BY source
"""

VALIDATE_EXPORTS_SQL = f"""
SELECT export_ord,
  CASE WHEN name IS NULL OR {_trim_sql('name')} = '' THEN 'missing_name'
       WHEN title IS NULL OR {_trim_sql('title')} = '' THEN 'missing_title'
       WHEN publication_date IS NOT NULL AND NOT regexp_full_match(publication_date,
            '[0-9]{{4}}(-(0[1-9]|1[0-2])(-(0[1-9]|[12][0-9]|3[01]))?)?') THEN 'bad_date' END AS reason
FROM element_exports
"""

ATTACH_METRICS_SQL = """
WITH a AS (SELECT * FROM altmetric_rows QUALIFY row_number() OVER (
  PARTITION BY title, authors_at_institution, publication_date, doi, news_mentions, x_mentions, mendeley_readers,
  dimensions_citations, attention_score ORDER BY metric_ord) = 1)
SELECT m.master_ord, m.title, m.authors_at_institution, m.publication_date, m.doi, m.news_mentions, m.x_mentions,
  m.mendeley_readers, m.dimensions_citations, m.attention_score, a.journal_collection_title
FROM pub_master m LEFT JOIN a ON m.title IS NOT DISTINCT FROM a.title
  AND m.authors_at_institution IS NOT DISTINCT FROM a.authors_at_institution
  AND m.publication_date IS NOT DISTINCT FROM a.publication_date AND m.doi IS NOT DISTINCT FROM a.doi
  AND m.news_mentions IS NOT DISTINCT FROM a.news_mentions AND m.x_mentions IS NOT DISTINCT FROM a.x_mentions
  AND m.mendeley_readers IS NOT DISTINCT FROM a.mendeley_readers
  AND m.dimensions_citations IS NOT DISTINCT FROM a.dimensions_citations
  AND m.attention_score IS NOT DISTINCT FROM a.attention_score
"""

STANDARDIZE_AUTHOR_NAMES_SQL = f"""
WITH w AS (SELECT master_ord, name, regexp_extract_all(name, '[^{WS[1:-1]}]+') AS words
           FROM pub_master WHERE name IS NOT NULL),
s AS (SELECT master_ord, name,
        CASE WHEN len(words) > 2 THEN words[1] || ' ' || words[len(words)] ELSE name END AS short FROM w),
k AS (SELECT *, {_trim_sql("regexp_replace(lower(short), '[^\\p{L}\\p{Nd}_]', ' ', 'g')")} AS key FROM s)
SELECT master_ord, name, first_value(short) OVER (PARTITION BY key ORDER BY master_ord) AS standardized_name FROM k
"""
