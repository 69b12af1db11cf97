import datetime as dt
import json

from pubweave.sources import payloads

SCHEMA = "resp_id long, source string, request_key string, page int, status int, body string, fetched_at timestamp"
T0 = dt.datetime(2025, 1, 1)


def _responses(spark, rows):
    return spark.createDataFrame([(i, s, k, p, st, b, T0 + dt.timedelta(hours=i)) for i, s, k, p, st, b in rows],
                                 SCHEMA)


def test_orcid_absent_keys_default_and_null_objects_drop(spark):
    # Made-up ORCID bodies for the test.
    body = json.dumps({"group": [
        {"work-summary": [{"title": {"title": {"value": "A"}}, "journal-title": {"value": "J"},
                           "publication-date": {"year": {"value": "2020"}}}]},
        {"work-summary": [{}]},
        {"work-summary": [{"title": None}]},
        {"work-summary": [{"title": {"title": {"value": None}}, "publication-date": {"year": None}}]},
        {"work-summary": ["not an object"]},
        {"other": 1},
    ]})
    resp = _responses(spark, [(1, "orcid_works", "0000-1", None, 200, body),
                              (1, "orcid_works", "0000-1", None, 200, body),
                              (2, "orcid_works", "0000-2", None, 200, "not json"),
                              (3, "orcid_works", "0000-3", None, 500, body)])
    got = sorted(tuple(r) for r in payloads.orcid_works(resp).collect())
    assert got == [
        (1, "0000-1", 0, 0, "A", "J", "2020"),
        (1, "0000-1", 1, 0, "No title found", "No journal title found", "No year found"),
    ]


def test_scopus_entries_and_abstract_keyword_shapes(spark):
    search = json.dumps({"search-results": {"entry": [
        {"dc:title": "T", "dc:identifier": "SCOPUS_ID:85", "affiliation": [], "prism:coverDate": "2021-05-01"},
        {"dc:title": None, "affiliation": [{"affilname": "U"}], "dc:identifier": ""},
    ]}})
    kw_list = {"abstracts-retrieval-response": {"item": {"bibrecord": {"head": {
        "abstracts": "Abs", "citation-info": {"author-keywords": {"author-keyword": [{"$": "a"}, {"x": 1}, {"$": "b"}]}}}}}}}
    kw_obj = {"abstracts-retrieval-response": {"item": {"bibrecord": {"head": {
        "citation-info": {"author-keywords": {"author-keyword": {"$": "solo"}}}}}}}}
    kw_str = {"abstracts-retrieval-response": {"item": {"bibrecord": {"head": {
        "citation-info": {"author-keywords": {"author-keyword": "text"}}}}}}}
    resp = _responses(spark, [
        (1, "scopus_search", "98", None, 200, search),
        (2, "scopus_abstract", "85", None, 200, json.dumps(kw_list)),
        (3, "scopus_abstract", "86", None, 200, json.dumps(kw_obj)),
        (4, "scopus_abstract", "87", None, 200, json.dumps(kw_str)),
        (5, "scopus_abstract", "88", None, 404, "{}"),
        (6, "scopus_abstract", "89", None, 200, "<html>"),
    ])
    entries = sorted(tuple(r) for r in payloads.scopus_entries(resp).collect())
    assert entries == [
        (1, "98", 0, "T", "N/A", "N/A", "N/A", "2021", "N/A", "85"),
        (1, "98", 1, "N/A", "U", "N/A", "N/A", "N/A", "N/A", None),
    ]
    abstracts = {r.record_id: (r.abstract, r.keywords) for r in payloads.scopus_abstracts(resp).collect()}
    assert abstracts == {"85": ("Abs", "a; ; b"), "86": (None, "solo"), "87": (None, ""), "88": (None, None),
                         "89": (None, "")}


def test_listing_names_and_service_terms(spark):
    # A made-up listing page for the test.
    page = ('<h2 class="node__title node-title"><a href="/p/1">\n  Ana &amp; Bo O&#039;Neil\n</a></h2>'
            '<h2 class="other">Skip</h2><h2 class="node__title node-title"> <span>Li</span> Wei </h2>')
    mesh = "x\n-- MeSH Terms --\n  Asthma \r\n\nCough\n--\n-- Citations --\n1\n--"
    resp = _responses(spark, [(1, "listing_page", "u", 0, 200, page), (2, "mesh_service", "7", None, 200, mesh),
                              (3, "mesh_service", "x8", None, 200, "no marker"), (4, "listing_page", "u", 1, 500, page)])
    names = [(r.name_pos, r.name) for r in payloads.listing_names(resp).orderBy("name_pos").collect()]
    assert names == [(0, "Ana & Bo O'Neil"), (1, "LiWei")]
    terms = sorted(tuple(r) for r in payloads.mesh_response_terms(resp).collect())
    assert terms == [(2, 7, 0, "Asthma"), (2, 7, 1, "Cough")]


def test_author_first_hit_uses_first_ok_response(spark):
    resp = _responses(spark, [
        (1, "author_search", "Ana", None, 429, "{}"),
        (2, "author_search", "Ana", None, 200, json.dumps({"data": [{"authorId": 31}, {"authorId": 32}]})),
        (3, "author_search", "Ana", None, 200, json.dumps({"data": [{"authorId": 99}]})),
        (4, "author_search", "Bo", None, 200, json.dumps({"data": []})),
    ])
    got = {r.name: r.author_id for r in payloads.author_first_hit(resp).collect()}
    assert got == {"Ana": "31", "Bo": None}
