"""Declared schemas of the publication tables and a reader that enforces them.

Tables are read with their declared schema (never inferred), and a table whose
file lacks a required column fails while the plan is built, not at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "pub_master": _schema(
        ("master_ord", _L), ("name", _S), ("title", _S), ("journal", _S),
        ("article_affiliation", _S), ("orcid", _S), ("scopus_id", _S), ("abstract", _S),
        ("authors_at_institution", _S), ("publication_date", _S), ("doi", _S),
        ("news_mentions", _L), ("x_mentions", _L), ("mendeley_readers", _L),
        ("dimensions_citations", _L), ("attention_score", _D), ("keywords", _S),
        ("clean_title", _S), ("clean_data_flag", _I), ("hide_row", _I),
    ),
    "element_exports": _schema(
        ("export_ord", _L), ("name", _S), ("title", _S), ("subtitle", _S), ("journal", _S),
        ("publication_date", _S), ("doi", _S), ("pub_type", _S),
    ),
    "scrape_rows": _schema(
        ("scrape_ord", _L), ("title", _S), ("article_affiliation", _S), ("orcid", _S),
        ("scopus_id", _S), ("abstract", _S),
    ),
    "altmetric_rows": _schema(
        ("metric_ord", _L), ("title", _S), ("authors_at_institution", _S),
        ("publication_date", _S), ("doi", _S), ("journal_collection_title", _S),
        ("news_mentions", _L), ("x_mentions", _L), ("mendeley_readers", _L),
        ("dimensions_citations", _L), ("attention_score", _D),
    ),
    "pubmed_export": _schema(
        ("pubmed_ord", _L), ("full_name", _S), ("title", _S), ("journal", _S), ("year", _S),
        ("keywords", _S), ("doi", _S),
    ),
    "faculty_roster": _schema(
        ("roster_ord", _L), ("first_middle", _S), ("last_name", _S), ("orcid_id", _S),
        ("scopus_id", _S),
    ),
    "api_responses": _schema(
        ("resp_id", _L), ("source", _S), ("request_key", _S), ("page", _I), ("status", _I),
        ("body", _S), ("fetched_at", _TS),
    ),
    "enrich_log": _schema(
        ("log_id", _L), ("master_ord", _L), ("task", _S), ("attempt", _I), ("status", _S),
        ("answer", _S), ("model", _S), ("logged_at", _TS),
    ),
    "mesh_lines": _schema(("line_no", _L), ("line", _S)),
    "mesh_categories": _schema(("cat_ord", _L), ("mesh", _S), ("category", _S)),
    "word_vectors": _schema(("word_no", _L), ("word", _S), ("is_stop", T.BooleanType()), ("vector", T.ArrayType(T.FloatType()))),
}

#: Columns without which a job cannot run; checked against the file's own schema.
REQUIRED: dict[str, tuple[str, ...]] = {
    "pub_master": ("master_ord", "name", "title"),
    "element_exports": ("export_ord", "name", "title"),
    "scrape_rows": ("scrape_ord", "title"),
    "altmetric_rows": ("metric_ord", "title"),
    "pubmed_export": ("pubmed_ord", "title"),
    "faculty_roster": ("roster_ord", "first_middle", "last_name"),
    "api_responses": ("resp_id", "source", "request_key", "status", "body", "fetched_at"),
    "enrich_log": ("log_id", "master_ord", "task", "status", "answer", "logged_at"),
    "mesh_lines": ("line_no", "line"),
    "mesh_categories": ("cat_ord", "mesh", "category"),
    "word_vectors": ("word_no", "word", "is_stop", "vector"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with the declared schema.

    Fails when a required column is absent from the file.  Columns of the
    declared schema that the file lacks read as null, which is how optional
    columns (for example a master that was never enriched) are handled.
    """
    path = table_path(base_dir, name)
    schema = SCHEMAS[name]
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in REQUIRED.get(name, ()) if c not in present]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    return spark.read.schema(schema).parquet(path)


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Raise while building the plan when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}")
