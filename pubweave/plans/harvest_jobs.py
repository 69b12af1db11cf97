"""Jobs that turn the log of fetched responses into publication tables."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubweave.functions.keywords import clean_keyword_list, join_nonempty, list_text
from pubweave.functions.names import capwords, citation_name, first_last, match_key, name_words, with_clean_name
from pubweave.functions.text import fix_punctuation, id_present, repair_title, strip_leading_symbols, utrim
from pubweave.operators import cleaning
from pubweave.operators import vocabulary as voc
from pubweave.operators.ordering import first_per_key
from pubweave.operators.outer_join import first_joined, full_join
from pubweave.plans.merge_jobs import write_table
from pubweave.runtime import checkpoint_root
from pubweave.sources import payloads
from pubweave.sources.tables import read_table

log = logging.getLogger(__name__)


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def latest_api_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.latest_per_request(_responses(spark, base_dir))


def fetch_failure_report(spark: SparkSession, base_dir: str, write_retry: bool = True) -> DataFrame:
    """Outcomes per (source, status), with the number of keys whose latest response failed."""
    dist = payloads.distinct_responses(_responses(spark, base_dir))
    outcomes = dist.groupBy("source", "status").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("request_key").alias("keys"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"),
    )
    latest = dist.groupBy("source", "request_key").agg(
        F.max(F.struct("fetched_at", "resp_id", "status"))["status"].alias("latest_status"))
    failed = latest.where(F.col("latest_status") != payloads.OK)
    if write_retry:
        written = write_table(spark, failed, "retry-keys")
        log.info("keys to retry: %d", written.count())
    per_source = failed.groupBy("source").agg(F.count(F.lit(1)).alias("failed_keys"))
    return outcomes.join(per_source, "source", "left").select(
        "source", "status", "responses", "keys", "first_at", "last_at",
        F.coalesce("failed_keys", F.lit(0)).alias("failed_keys"),
    )


def parse_orcid_works(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.orcid_works(_responses(spark, base_dir))


def parse_scopus_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.scopus_entries(_responses(spark, base_dir))


def parse_scopus_abstracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.scopus_abstracts(_responses(spark, base_dir))


def author_first_hit(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.author_first_hit(_responses(spark, base_dir))


def parse_author_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.author_papers(_responses(spark, base_dir))


def listing_page_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.listing_names(_responses(spark, base_dir))


def mesh_response_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.mesh_response_terms(_responses(spark, base_dir))


def listing_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names from listing pages 0, 1, ... of each listing up to the first failed or
    empty page, each with its citation form."""
    resp = _responses(spark, base_dir)
    pages = payloads.from_source(resp, "listing_page", ok_only=False)
    latest = pages.groupBy("request_key", "page").agg(
        F.max(F.struct("fetched_at", "resp_id", "status")).alias("__l")
    ).select("request_key", "page", F.col("__l.resp_id").alias("resp_id"), F.col("__l.status").alias("status"))
    names = payloads.listing_names(resp)
    counts = names.groupBy("resp_id").agg(F.count(F.lit(1)).alias("__n"))
    good = latest.join(counts, "resp_id", "left").where(
        (F.col("status") == payloads.OK) & (F.coalesce("__n", F.lit(0)) > 0))
    # A page is read only when every earlier page of its listing was read.
    w = Window.partitionBy("request_key").orderBy("page")
    readable = good.withColumn("__rank", F.row_number().over(w) - 1).where(F.col("page") == F.col("__rank"))
    kept = names.join(readable.select("resp_id"), "resp_id")
    return kept.select(F.col("name").alias("full_name"), citation_name("name").alias("formatted_name"))


def _vocab_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return voc.vocab_from_lines(read_table(spark, base_dir, "mesh_lines"))


def orcid_publications(spark: SparkSession, base_dir: str, with_order: bool = False) -> DataFrame:
    """ORCID works of roster authors, tagged with the vocabulary terms in each title."""
    roster = read_table(spark, base_dir, "faculty_roster").where(F.col("orcid_id").isNotNull())
    authors = roster.groupBy("orcid_id").agg(F.min(F.struct(
        "roster_ord", F.concat(F.col("first_middle"), F.lit(" "), F.col("last_name")).alias("author")
    )).alias("__a")).select("orcid_id", F.col("__a.roster_ord").alias("roster_ord"), F.col("__a.author").alias("author"))
    works = payloads.orcid_works(_responses(spark, base_dir))
    joined = works.join(authors, works["orcid"] == authors["orcid_id"]).withColumn(
        "__id", F.concat_ws(":", "resp_id", "group_pos", "summary_pos"))
    tagged = voc.tag_by_vocabulary(joined, "__id", "title", _vocab_terms(spark, base_dir), out="keywords")
    cols = ["title", "author", "journal_title", "year", "keywords"]
    if with_order:
        cols += ["roster_ord", "resp_id", "group_pos", "summary_pos"]
    return tagged.select(*cols)


def _scopus_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    roster = read_table(spark, base_dir, "faculty_roster")
    sid = F.replace(F.col("scopus_id"), F.lit(".0"), F.lit(""))
    return roster.select(
        "roster_ord",
        capwords(F.concat(F.col("first_middle"), F.lit(" "), F.col("last_name"))).alias("name"),
        F.col("orcid_id").alias("orcid"),
        sid.alias("scopus_id"),
    ).where(id_present("scopus_id"))


def scopus_publications(spark: SparkSession, base_dir: str, with_order: bool = False) -> DataFrame:
    """The eleven-column Scopus table: roster authors' search entries with abstracts."""
    resp = _responses(spark, base_dir)
    roster = _scopus_roster(spark, base_dir)
    entries = payloads.scopus_entries(resp)
    per_author = roster.join(entries, roster["scopus_id"] == entries["author_scopus_id"])
    firsts = first_per_key(per_author, ["roster_ord", "title"], ["resp_id", "entry_pos"])
    abstracts = payloads.scopus_abstracts(resp).where(F.col("status") == payloads.OK)
    first_abs = abstracts.groupBy(F.col("record_id").alias("__rid")).agg(
        F.min(F.struct("resp_id", "abstract", "keywords")).alias("__a"))
    ok = F.col("__a").isNotNull()
    joined = firsts.join(first_abs, firsts["record_id"] == first_abs["__rid"], "left")
    has_id = F.col("record_id").isNotNull()
    abstract = F.when(~has_id, F.lit("N/A")).when(ok, F.col("__a.abstract"))
    keywords = F.when(~has_id, F.lit("N/A")).when(ok, F.col("__a.keywords"))
    cols = [
        "name", "orcid", "scopus_id", fix_punctuation("title").alias("title"),
        F.col("affiliation").alias("article_affiliation"), "journal", "year", "pub_type", "doi",
        keywords.alias("keywords"), strip_leading_symbols(abstract).alias("abstract"),
    ]
    if with_order:
        cols += ["roster_ord", "resp_id", "entry_pos"]
    return joined.select(*cols)


def roster_search_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """``roster_ord, name``: the names under which roster members are searched, first and last name without credentials."""
    roster = read_table(spark, base_dir, "faculty_roster").where(
        F.col("first_middle").isNotNull() & F.col("last_name").isNotNull())
    first_word = F.get(name_words("first_middle"), 0)
    name = F.substring_index(utrim(F.concat(F.coalesce(first_word, F.lit("")), F.lit(" "), F.col("last_name"))), ",", 1)
    return roster.select("roster_ord", name.alias("name"))


def plan_fetches(spark: SparkSession, base_dir: str, refresh_before: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Requests for faculty works that were never sent, failed last time or are out of date, written as a table for the fetcher.

    ``reason`` is ``new``, ``failed`` or ``old`` (last fetched before ``refresh_before``; abstracts and author searches don't
    change).  ``failures`` counts the failed responses so far.  Response bodies are only read to find ids.
    """
    resp = _responses(spark, base_dir)
    roster = read_table(spark, base_dir, "faculty_roster")
    names = roster_search_names(spark, base_dir).where("name <> ''").select("name").distinct()
    hits = payloads.author_first_hit(resp).where("author_id is not null")
    wanted = {
        "orcid_works": roster.where(id_present("orcid_id")).select("orcid_id"),
        "scopus_search": _scopus_roster(spark, base_dir).select("scopus_id"),
        "scopus_abstract": payloads.scopus_entries(resp).where("record_id is not null").select("record_id"),
        "author_search": names,
        "author_papers": hits.join(names, "name", "left_semi").select("author_id"),
    }
    requests = None
    for source, keys in wanted.items():
        keys = keys.toDF("request_key").distinct().select(F.lit(source).alias("source"), "request_key")
        requests = keys if requests is None else requests.unionByName(keys)
    sent = resp.groupBy("source", "request_key").agg(
        F.max(F.struct("fetched_at", "resp_id", "status")).alias("last"),
        F.count_distinct(F.when(F.col("status") != payloads.OK, F.col("resp_id"))).alias("failures"))
    ages = ~F.col("source").isin("scopus_abstract", "author_search")
    reason = F.when(F.col("last").isNull(), "new").when(F.col("last.status") != payloads.OK, "failed").when(
        ages & (F.col("last.fetched_at") < F.lit(refresh_before)), "old")
    due = requests.join(sent, ["source", "request_key"], "left").withColumn("reason", reason).where("reason is not null")
    return write_table(spark, due.select("source", "request_key", "reason", F.coalesce("failures", F.lit(0)).alias("failures")), "fetch-plan")


def recent_publications(spark: SparkSession, base_dir: str, as_of_year: int = 2026,
                        with_order: bool = False) -> DataFrame:
    """Works of the last six calendar years of each roster author resolved by name."""
    resp = _responses(spark, base_dir)
    names = roster_search_names(spark, base_dir)
    hits = payloads.author_first_hit(resp).where(F.col("author_id").isNotNull()).withColumnRenamed("name", "__n")
    resolved = names.join(hits, names["name"] == hits["__n"]).drop("__n")
    papers_src = payloads.from_source(resp, "author_papers")
    first_resp = papers_src.groupBy("request_key").agg(F.min("resp_id").alias("resp_id"))
    papers = payloads.author_papers(resp).join(first_resp.select("resp_id"), "resp_id")
    recent = papers.where(F.col("year").isNotNull() & (F.col("year") >= as_of_year - 5))
    out = resolved.join(recent, "author_id")
    cols = ["name", "author_id", "title", "year", "venue"]
    if with_order:
        cols += ["roster_ord", "paper_pos"]
    return out.select(*cols)


PUBMED_COLUMNS = ["full_name", "title", "journal", "year", "keywords", "doi"]


def combine_pubmed_orcid(spark: SparkSession, base_dir: str) -> DataFrame:
    """PubMed rows, then ORCID works, one row per title (PubMed first), keywords as
    semicolon lists."""
    pubmed = read_table(spark, base_dir, "pubmed_export").select(
        *PUBMED_COLUMNS, F.lit(0).alias("__src"), F.struct(F.col("pubmed_ord").alias("a")).alias("__ord"))
    # Stack order: PubMed rows by line, then ORCID works by roster, response and position.
    orcid = orcid_publications(spark, base_dir, with_order=True).select(
        F.col("author").alias("full_name"), "title", F.col("journal_title").alias("journal"), "year",
        list_text("keywords").alias("keywords"), F.lit(None).cast("string").alias("doi"), F.lit(1).alias("__src"),
        F.struct(F.col("roster_ord").alias("a"), "resp_id", "group_pos", "summary_pos").alias("__ord"),
    )
    cols = [*PUBMED_COLUMNS, "__src", "__a", "__b", "__c", "__d"]
    pub = pubmed.select(*PUBMED_COLUMNS, "__src", F.col("__ord.a").alias("__a"), F.lit(0).cast("long").alias("__b"),
                        F.lit(0).alias("__c"), F.lit(0).alias("__d"))
    orc = orcid.select(*PUBMED_COLUMNS, "__src", F.col("__ord.a").alias("__a"), F.col("__ord.resp_id").alias("__b"),
                       F.col("__ord.group_pos").alias("__c"), F.col("__ord.summary_pos").alias("__d"))
    both = pub.select(*cols).unionByName(orc.select(*cols))
    firsts = first_per_key(both, ["title"], ["__src", "__a", "__b", "__c", "__d"])
    return firsts.select(*[clean_keyword_list("keywords").alias("keywords") if c == "keywords" else c
                           for c in PUBMED_COLUMNS])


OUTER_COLUMNS = ["title", "name", "journal", "year", "doi", "pub_type", "abstract", "article_affiliation",
                 "orcid", "scopus_id", "author_id", "keywords"]


def outer_merge(spark: SparkSession, base_dir: str, firsts: bool = False) -> DataFrame:
    """Full outer join of PubMed, Scopus and author-paper rows on raw title (null
    equal to null, many to many); each field from the first source that has it.

    With ``firsts``, rows that come after another one with the same title, name and year may be left out, and
    ``__ord`` is added: PubMed rows first, then Scopus, then author-paper rows, each in its own order.

    The rows parsed from responses are stored, because the join reads the titles
    first to find common ones."""
    p = read_table(spark, base_dir, "pubmed_export").select(
        F.col("title").alias("p_title"), F.col("full_name").alias("p_name"), F.col("journal").alias("p_journal"),
        F.col("year").alias("p_year"), F.col("doi").alias("p_doi"), F.col("keywords").alias("p_keywords"),
        F.col("pubmed_ord").alias("p_ord"))
    s = scopus_publications(spark, base_dir, with_order=True).select(
        *[F.col(c).alias(f"s_{c}") for c in ("title", "name", "journal", "year", "doi", "pub_type", "abstract",
                                             "article_affiliation", "orcid", "scopus_id", "keywords")],
        F.struct("roster_ord", "resp_id", "entry_pos").alias("s_ord"))
    s = write_table(spark, s, "scopus-rows")
    g = recent_publications(spark, base_dir, with_order=True).select(
        F.col("title").alias("g_title"), F.col("name").alias("g_name"), F.col("venue").alias("g_venue"),
        F.col("year").cast("string").alias("g_year"), F.col("author_id").alias("g_author_id"),
        F.struct("roster_ord", "paper_pos").alias("g_ord"))
    g = write_table(spark, g, "author-paper-rows")
    pubmed_first = F.struct(F.col("p_ord").isNull(), "p_ord", F.col("s_ord").isNull(), "s_ord")
    shared = {"__t": F.coalesce("p_title", "s_title"), "__name": F.coalesce("p_name", "s_name"), "__year": F.coalesce("p_year", "s_year")}
    if firsts:
        ps = first_joined(p, s, "p_title", "s_title", F.col("p_ord"), F.col("s_ord"), {"p_name": "s_name", "p_year": "s_year"})
        psg = first_joined(ps.withColumns(shared), g, "__t", "g_title", pubmed_first, F.col("g_ord"), {"__name": "g_name", "__year": "g_year"})
    else:
        ps = full_join(p, s, "p_title", "s_title", F.col("p_ord"), F.col("s_ord"))
        psg = full_join(ps.withColumns(shared), g, "__t", "g_title", F.struct("p_ord", "s_ord"), F.col("g_ord"))
    cols = [
        F.coalesce("__t", "g_title").alias("title"),
        F.coalesce("__name", "g_name").alias("name"),
        F.coalesce("p_journal", "s_journal", "g_venue").alias("journal"),
        F.coalesce("__year", "g_year").alias("year"),
        F.coalesce("p_doi", "s_doi").alias("doi"),
        F.col("s_pub_type").alias("pub_type"), F.col("s_abstract").alias("abstract"),
        F.col("s_article_affiliation").alias("article_affiliation"), F.col("s_orcid").alias("orcid"),
        F.col("s_scopus_id").alias("scopus_id"), F.col("g_author_id").alias("author_id"),
        join_nonempty("; ", "p_keywords", "s_keywords").alias("keywords"),
    ]
    if firsts:
        cols.append(F.struct(
            F.col("p_ord").isNull(), "p_ord", F.col("s_ord").isNull(), "s_ord", F.col("g_ord").isNull(), "g_ord").alias("__ord"))
    return psg.select(*cols)


def outer_merge_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return outer_merge(spark, base_dir)


def consolidate_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final twelve-column table with a standardized name.

    Outer merge of the three sources; integer year (unknown years dropped), empty
    text for missing values and blanked DOI sentinels; repaired titles and cleaned
    names; the first row per (title, name); rows with an author id kept; and a
    standardized name shared by names equal up to middle names, case and
    punctuation (the short form of the first such row).
    """
    checkpoint_root(spark)
    filled = cleaning.fill_defaults(outer_merge(spark, base_dir, firsts=True))
    cleaned = with_clean_name(filled.withColumn("title", repair_title("title")), "name", "name")
    firsts = first_per_key(cleaned, ["title", "name"], "__ord")
    identified = cleaning.filter_identified(firsts)
    keyed = identified.withColumn("__short", first_last("name")).withColumn("__key", match_key("__short")).checkpoint()
    std = keyed.groupBy("__key").agg(
        F.min(F.struct("__ord", "__short"))["__short"].alias("standardized_name")).checkpoint()
    return keyed.join(std, "__key").select(*OUTER_COLUMNS, "standardized_name")


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
LATEST_API_RESPONSES_SQL = """
WITH d AS (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY resp_id ORDER BY fetched_at) = 1)
SELECT source, request_key, page,
  arg_max(resp_id, (fetched_at, resp_id)) AS resp_id, arg_max(status, (fetched_at, resp_id)) AS status,
  max(fetched_at) AS fetched_at, arg_max(length(body), (fetched_at, resp_id))::BIGINT AS body_chars,
  count(*) AS fetches, count(*) FILTER (WHERE status <> 200) AS failures
FROM d GROUP BY source, request_key, page
"""

FETCH_FAILURE_REPORT_SQL = """
WITH d AS (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY resp_id ORDER BY fetched_at) = 1),
l AS (SELECT source, request_key, arg_max(status, (fetched_at, resp_id)) AS st FROM d GROUP BY source, request_key),
f AS (SELECT source, count(*) AS failed_keys FROM l WHERE st <> 200 GROUP BY source)
SELECT d.source, d.status, count(*) AS responses, count(DISTINCT d.request_key) AS keys,
  min(d.fetched_at) AS first_at, max(d.fetched_at) AS last_at, coalesce(any_value(f.failed_keys), 0) AS failed_keys
FROM d LEFT JOIN f ON d.source = f.source GROUP BY d.source, d.status
"""
