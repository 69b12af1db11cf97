"""Jobs over the log of fetched API responses.

Fetching is outside this library: crawlers land raw responses as rows of
(resp_id, source, request_key, page, status, body, fetched_at).  These functions
flatten those bodies with Spark's JSON and VARIANT functions, so parsing runs in
the JVM, in parallel, over whole bodies.  VARIANT keeps the difference between a
key that is absent and a key that holds JSON null, which some payload rules need.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubweave.functions.text import col_, utrim
from pubweave.operators.ordering import first_per_key

OK = 200


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per resp_id (rows logged twice are copies)."""
    return first_per_key(responses, ["resp_id"], "fetched_at")


def from_source(responses: DataFrame, source: str, ok_only: bool = True) -> DataFrame:
    df = distinct_responses(responses.where(F.col("source") == source))
    return df.where(F.col("status") == OK) if ok_only else df


def latest_per_request(responses: DataFrame, keys=("source", "request_key", "page")) -> DataFrame:
    """The latest response (fetched_at, then higher resp_id) per request, with
    fetch and failure counts per request."""
    keys = list(keys)
    dist = distinct_responses(responses)
    latest = F.max(F.struct("fetched_at", "resp_id", "status", F.length("body").alias("chars")))
    agg = dist.groupBy(*keys).agg(
        latest.alias("__l"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") != OK).alias("failures"),
    )
    return agg.select(
        *keys,
        F.col("__l.resp_id").alias("resp_id"),
        F.col("__l.status").alias("status"),
        F.col("__l.fetched_at").alias("fetched_at"),
        F.col("__l.chars").cast("long").alias("body_chars"),
        "fetches",
        "failures",
    )


def _vget(v: Column, path: str, typ: str = "variant") -> Column:
    return F.try_variant_get(v, path, typ)


def _is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


# ---------------------------------------------------------------- ORCID works

def orcid_works(responses: DataFrame) -> DataFrame:
    """One row per ``group[].work-summary[]`` element of status-200 ORCID responses.

    An absent key gives a 'No ... found' default; a JSON null at an object level
    (title, title.title, journal-title, publication-date, publication-date.year)
    or a summary that is not an object drops the work; a null final value is null.
    """
    df = from_source(responses, "orcid_works").select(
        "resp_id", F.col("request_key").alias("orcid"), F.try_parse_json("body").alias("__v")
    )
    groups = df.select(
        "resp_id", "orcid", F.posexplode(_vget(F.col("__v"), "$.group", "array<variant>")).alias("group_pos", "__g")
    )
    works = groups.select(
        "resp_id", "orcid", "group_pos",
        F.posexplode(_vget(F.col("__g"), "$['work-summary']", "array<variant>")).alias("summary_pos", "__w"),
    )
    w = F.col("__w")

    def level(path: str) -> Column:
        return _vget(w, path)

    title_o, title_t = level("$.title"), level("$.title.title")
    jour_o = level("$['journal-title']")
    date_o, year_o = level("$['publication-date']"), level("$['publication-date'].year")
    dropped = (
        ~_is_object(w)
        | _is_json_null(title_o) | _is_json_null(title_t) | _is_json_null(jour_o)
        | _is_json_null(date_o) | _is_json_null(year_o)
    )

    def leaf(parents: list[Column], path: str, default: str) -> Column:
        present = level(path)
        value = _vget(w, path, "string")
        absent = F.lit(False)
        for p in parents:
            absent = absent | p.isNull()
        absent = absent | present.isNull()
        return F.when(absent, F.lit(default)).when(_is_json_null(present), F.lit(None).cast("string")).otherwise(value)

    return works.where(~dropped).select(
        "resp_id", "orcid", F.col("group_pos").cast("int"), F.col("summary_pos").cast("int"),
        leaf([title_o, title_t], "$.title.title.value", "No title found").alias("title"),
        leaf([jour_o], "$['journal-title'].value", "No journal title found").alias("journal_title"),
        leaf([date_o, year_o], "$['publication-date'].year.value", "No year found").alias("year"),
    )


# ---------------------------------------------------------------- Scopus

def scopus_entries(responses: DataFrame) -> DataFrame:
    """One row per ``search-results.entry[]`` element, 'N/A' for absent or null fields."""
    df = from_source(responses, "scopus_search").select(
        "resp_id", F.col("request_key").alias("author_scopus_id"), F.try_parse_json("body").alias("__v")
    )
    entries = df.select(
        "resp_id", "author_scopus_id",
        F.posexplode(_vget(F.col("__v"), "$['search-results'].entry", "array<variant>")).alias("entry_pos", "__e"),
    )
    e = F.col("__e")

    def field(path: str) -> Column:
        return F.coalesce(_vget(e, path, "string"), F.lit("N/A"))

    ident = _vget(e, "$['dc:identifier']", "string")
    cover = _vget(e, "$['prism:coverDate']", "string")
    return entries.select(
        "resp_id", "author_scopus_id", F.col("entry_pos").cast("int"),
        field("$['dc:title']").alias("title"),
        field("$.affiliation[0].affilname").alias("affiliation"),
        field("$['prism:publicationName']").alias("journal"),
        field("$['prism:doi']").alias("doi"),
        F.coalesce(F.substring(cover, 1, 4), F.lit("N/A")).alias("year"),
        field("$.subtypeDescription").alias("pub_type"),
        F.when(ident.isNotNull() & (ident != ""), F.try_element_at(F.split(ident, ":", -1), F.lit(2))).alias("record_id"),
    )


def scopus_abstracts(responses: DataFrame) -> DataFrame:
    """Abstract and author keywords of each Scopus abstract response.

    Keywords: a list gives its elements' '$' values joined by '; ' ('' for an
    element without one); one object gives its '$' or ''; anything else ''.
    A failed response gives nulls for both.
    """
    df = from_source(responses, "scopus_abstract", ok_only=False)
    v = F.try_parse_json("body")
    head = "$['abstracts-retrieval-response'].item.bibrecord.head"
    kw = _vget(v, f"{head}['citation-info']['author-keywords']['author-keyword']")
    kw_list = _vget(kw, "$", "array<variant>")
    from_list = F.array_join(
        F.transform(kw_list, lambda x: F.coalesce(_vget(x, "$['$']", "string"), F.lit(""))), "; "
    )
    from_obj = F.when(_is_object(kw), F.coalesce(_vget(kw, "$['$']", "string"), F.lit("")))
    keywords = F.coalesce(F.when(kw_list.isNotNull(), from_list), from_obj, F.lit(""))
    ok = F.col("status") == OK
    return df.select(
        "resp_id", F.col("request_key").alias("record_id"), "status",
        F.when(ok, _vget(v, f"{head}.abstracts", "string")).alias("abstract"),
        F.when(ok, keywords).alias("keywords"),
    )


# ---------------------------------------------------------------- author search

def author_first_hit(responses: DataFrame) -> DataFrame:
    """Per searched name, the authorId of the first hit of its first status-200 response."""
    dist = from_source(responses, "author_search", ok_only=False)
    names = dist.select(F.col("request_key").alias("name")).distinct()
    first_ok = first_per_key(
        dist.where(F.col("status") == OK).select("request_key", "resp_id", "body"), ["request_key"], "resp_id"
    )
    hits = first_ok.select(
        F.col("request_key").alias("__k"),
        _vget(F.try_parse_json("body"), "$.data[0].authorId", "string").alias("author_id"),
    )
    return names.join(hits, names["name"] == hits["__k"], "left").select("name", "author_id")


def author_papers(responses: DataFrame) -> DataFrame:
    """One row per ``data[]`` paper of status-200 author-paper responses."""
    df = from_source(responses, "author_papers").select(
        "resp_id", F.col("request_key").alias("author_id"), F.try_parse_json("body").alias("__v")
    )
    papers = df.select(
        "resp_id", "author_id", F.posexplode(_vget(F.col("__v"), "$.data", "array<variant>")).alias("paper_pos", "__p")
    )
    p = F.col("__p")
    y = _vget(p, "$.year", "double")
    year = F.when(y.isNotNull() & (y == F.floor(y)) & (F.abs(y) < 2**31), y.cast("int"))
    return papers.select(
        "resp_id", "author_id", F.col("paper_pos").cast("int"),
        _vget(p, "$.title", "string").alias("title"),
        year.alias("year"),
        F.coalesce(_vget(p, "$.venue", "string"), F.lit("N/A")).alias("venue"),
    )


# ---------------------------------------------------------------- listing pages

H2_PATTERN = r"""(?s)<(?i:h2)\b[^>]*?\s(?i:class)\s*=\s*(["'])node__title node-title\1[^>]*>(.*?)</(?i:h2)\s*>"""
TAG_PATTERN = r"(?s)<[^>]*>"


def _text_of(inner: str) -> str:
    parts = (html.unescape(t).strip() for t in re.split(TAG_PATTERN, inner))
    return "".join(p for p in parts if p)


@F.pandas_udf(T.StringType())
def _decode_text(s: pd.Series) -> pd.Series:
    return s.map(_text_of, na_action="ignore")


def element_text(inner) -> Column:
    """Text nodes of an HTML fragment, each trimmed, joined without separator.

    Fragments without character references stay in the JVM; those with one go
    through Python's HTML decoder in a vectorised helper.
    """
    inner = col_(inner)
    nodes = F.filter(
        F.transform(F.split(inner, TAG_PATTERN, -1), lambda t: utrim(t)), lambda t: t != F.lit("")
    )
    return F.coalesce(_decode_text(F.when(inner.contains("&"), inner)), F.array_join(nodes, ""))


def listing_names(responses: DataFrame) -> DataFrame:
    """One row per ``<h2 class="node__title node-title">`` of each status-200 listing page."""
    df = from_source(responses, "listing_page").select(
        "resp_id", F.col("request_key").alias("listing"), "page",
        F.regexp_extract_all("body", F.lit(H2_PATTERN), 2).alias("__h"),
    )
    return df.select("resp_id", "listing", "page", F.posexplode("__h").alias("name_pos", "__inner")).select(
        "resp_id", "listing", "page", F.col("name_pos").cast("int"), element_text("__inner").alias("name")
    )


# ---------------------------------------------------------------- tagging service

MESH_BLOCK = r"(?s)-- MeSH Terms --(.*?)--"


def service_terms(body) -> Column:
    """Trimmed non-empty lines between '-- MeSH Terms --' and the next '--'; null
    when either marker is missing."""
    body = col_(body)
    has_block = body.rlike(MESH_BLOCK)
    block = F.regexp_extract(body, MESH_BLOCK, 1)
    lines = F.transform(F.split(block, r"\r\n|[\n\x0B\f\r\x{85}\x{2028}\x{2029}]", -1), lambda x: utrim(x))
    return F.when(has_block, F.filter(lines, lambda x: x != F.lit("")))


def mesh_response_terms(responses: DataFrame) -> DataFrame:
    df = from_source(responses, "mesh_service").select(
        "resp_id", F.col("request_key").try_cast("bigint").alias("master_ord"),
        service_terms("body").alias("__t"),
    )
    return df.select("resp_id", "master_ord", F.posexplode("__t").alias("term_pos", "term")).select(
        "resp_id", "master_ord", F.col("term_pos").cast("int"), "term"
    )


__all__ = [
    "author_first_hit", "author_papers", "distinct_responses", "element_text", "from_source",
    "latest_per_request", "listing_names", "mesh_response_terms", "orcid_works", "scopus_abstracts",
    "scopus_entries", "service_terms",
]
