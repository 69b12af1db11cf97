"""Row filters and value defaults applied to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubweave.functions.text import id_present, is_blank, null_tokens_to_null, utrim, year_of

RETRY_POLICIES = ("after_first_blank", "never", "always")
ERROR_MARK = "!ERROR"


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def nullify_tokens(df: DataFrame) -> DataFrame:
    """CSV missing-value tokens in every text column become null; idempotent."""
    return df.withColumns({c: null_tokens_to_null(c) for c in string_columns(df)})


def keywords_blank(c: str = "keywords"):
    return is_blank(c)


def keywords_error(c: str = "keywords"):
    return F.coalesce(utrim(c) == F.lit(ERROR_MARK), F.lit(False))


def pending_keywords(df: DataFrame, retry_errors: str = "after_first_blank", keywords: str = "keywords",
                     order: str = "master_ord") -> DataFrame:
    """Rows whose keywords still need enrichment.

    'never' selects blank rows, 'always' blank or error rows, and
    'after_first_blank' blank or error rows from the first blank row on (none if
    no row is blank).  The start is one scalar aggregate; as a literal bound it
    also reaches the scan as a pushed filter.
    """
    if retry_errors not in RETRY_POLICIES:
        raise ValueError(f"retry_errors must be one of {RETRY_POLICIES}")
    blank, error = keywords_blank(keywords), keywords_error(keywords)
    if retry_errors == "never":
        return df.where(blank)
    if retry_errors == "always":
        return df.where(blank | error)
    start = df.where(blank).agg(F.min(order)).first()[0]
    if start is None:
        return df.where(F.lit(False))
    return df.where((F.col(order) >= F.lit(start)) & (blank | error))


def pending_titles(df: DataFrame, flag: str = "clean_data_flag") -> DataFrame:
    """Rows whose clean flag is null or numerically 0."""
    return df.where(F.col(flag).isNull() | (F.col(flag).cast("double") == 0))


def decimal_year(c) -> F.Column:
    """Text read as a decimal number, truncated to an integer; anything else gives 0."""
    t = utrim(c)
    numeric = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    d = t.try_cast("double")
    return F.when(numeric & (F.abs(d) < F.lit(2.0**31)), d.cast("int")).otherwise(F.lit(0))


def fill_defaults(df: DataFrame, year: str = "year", doi: str = "doi", sentinel: str = "DOI not found") -> DataFrame:
    """Integer year (0 when unknown), '' for other missing text, blanked DOI
    sentinels; rows of unknown year are dropped."""
    text_cols = [c for c in string_columns(df) if c != year]
    out = df.withColumn(year, decimal_year(year)).withColumns(
        {c: F.coalesce(F.col(c), F.lit("")) for c in text_cols}
    )
    if doi in df.columns:
        out = out.withColumn(doi, F.when(F.col(doi).contains(sentinel), F.lit("")).otherwise(F.col(doi)))
    return out.where(F.col(year) != 0)


def filter_identified(df: DataFrame, require: str = "either", orcid: str = "orcid",
                      scopus: str = "scopus_id") -> DataFrame:
    if require == "either":
        return df.where(id_present(orcid) | id_present(scopus))
    if require == "scopus":
        return df.where(id_present(scopus))
    if require == "orcid":
        return df.where(id_present(orcid))
    raise ValueError("require must be 'either', 'scopus' or 'orcid'")


def curation_rules(df: DataFrame, min_year: int = 1950, hide: str = "hide_row",
                   date: str = "publication_date") -> DataFrame:
    """Drop rows hidden by curators; null dates whose year is below ``min_year``."""
    y = year_of(date)
    return df.where(~F.col(hide).eqNullSafe(1)).withColumn(
        date, F.when(y.isNotNull() & (y < min_year), F.lit(None).cast("string")).otherwise(F.col(date))
    )


DATE_SHAPE = r"^[0-9]{4}(-(0[1-9]|1[0-2])(-(0[1-9]|[12][0-9]|3[01]))?)?\z"


def export_problems(df: DataFrame, name: str = "name", title: str = "title", date: str = "publication_date"):
    """The first problem of an export row, or null: missing name, missing title, bad date."""
    return (
        F.when(is_blank(name), F.lit("missing_name"))
        .when(is_blank(title), F.lit("missing_title"))
        .when(F.col(date).isNotNull() & ~F.col(date).rlike(DATE_SHAPE), F.lit("bad_date"))
    )
