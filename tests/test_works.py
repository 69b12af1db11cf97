"""Works and collaborators against plain Python versions over whole tables."""

import os
from collections import defaultdict
from datetime import timezone

import pandas as pd
import pytest
from pubweave.operators import overlap
from pubweave.plans import harvest_jobs
from pubweave.sources.tables import read_table


def test_planned_fetches(spark, sf001):
    last, failures = {}, defaultdict(set)
    for r in read_table(spark, sf001, "api_responses").drop("body").collect():
        last[r.source, r.request_key] = max(last.get((r.source, r.request_key), (r.fetched_at, r.resp_id, r.status)), (r.fetched_at, r.resp_id, r.status))
        if r.status != 200:
            failures[r.source, r.request_key].add(r.resp_id)
    roster, names, wanted = read_table(spark, sf001, "faculty_roster").collect(), set(), set()
    present = lambda v: v is not None and v.strip().lower() not in ("", "nan")
    for r in roster:
        wanted |= {("orcid_works", r.orcid_id)} if present(r.orcid_id) else set()
        wanted |= {("scopus_search", r.scopus_id.replace(".0", ""))} if present(r.scopus_id) else set()
        if r.first_middle is not None and r.last_name is not None:
            names.add(" ".join([*r.first_middle.split()[:1], r.last_name]).strip().split(",")[0])
    names.discard("")
    wanted |= {("author_search", n) for n in names}
    wanted |= {("author_papers", r.author_id) for r in harvest_jobs.author_first_hit(spark, sf001).collect() if r["name"] in names and r.author_id is not None}
    wanted |= {("scopus_abstract", r.record_id) for r in harvest_jobs.parse_scopus_entries(spark, sf001).collect() if r.record_id is not None}
    expected = []
    for key in wanted:
        at, _, status = last.get(key, (None, None, None))
        old = at is not None and at.astimezone(timezone.utc).year < 2026 and key[0] not in ("scopus_abstract", "author_search")
        reason = "new" if at is None else "failed" if status != 200 else "old" if old else None
        expected += [(*key, reason, len(failures[key]))] if reason else []
    found = sorted(tuple(r) for r in harvest_jobs.plan_fetches(spark, sf001).collect())
    assert found == sorted(expected) and {r[2] for r in found} == {"new", "failed", "old"}


def best_by_hand(groups, excluded, most):
    expected = []
    for a, own in groups.items():
        others = sorted((-len(own & theirs), b) for b, theirs in groups.items() if a != b and own & theirs and (a, b) not in excluded)
        expected += [(a, rank + 1, b, -n) for rank, (n, b) in enumerate(others[:most])]
    return sorted(expected)


@pytest.mark.parametrize("rare", [0, 3, 1000])
def test_most_shared_skips_common_groups(spark, rare):
    groups = {f"m{i:02}": {"everyone", f"a{i % 7}", f"b{i % 5}", f"c{i % 3}", *(["half"] * (i % 2))} for i in range(40)} | {"alone": {"x"}}
    excluded = {(f"m{i:02}", f"m{(i + 35) % 40:02}") for i in range(40)}
    rows = spark.createDataFrame([(m, g) for m, own in groups.items() for g in own], "member string, group string")
    found = overlap.most_shared(rows, spark.createDataFrame(list(excluded), "member string, other string"), 5, rare)
    assert sorted(tuple(r) for r in found.collect()) == best_by_hand(groups, excluded, 5)


def test_a_group_of_half_the_members_is_cut_into_blocks(spark):
    rows = spark.createDataFrame([(i, 0) for i in range(90)] + [(i, i % 9) for i in range(90) if i % 9], "member long, group long")
    found = {(r.member, r.other): r.shared for r in overlap.shared_groups(rows, rows, block=10).collect()}
    assert found == {(a, b): 1 + (a % 9 == b % 9 != 0) for a in range(90) for b in range(90) if a != b}


def test_members_of_a_common_group_apart_do_not_count(spark):
    """A group of all members costs no stored pairs, whether it brings them together or keeps them apart."""
    groups = {f"m{i:02}": {"everyone", f"a{i % 7}", f"b{i % 5}"} for i in range(40)}
    apart = {name: {f"w{i % 4}", f"own {i}"} for i, name in enumerate(groups)}
    rows = lambda of: spark.createDataFrame([(m, g) for m, own in of.items() for g in own], "member string, group string")
    excluded = {(a, b) for a in groups for b in groups if apart[a] & apart[b]}
    found = overlap.most_shared(rows(groups), None, 5, 15, apart=rows(apart))
    assert sorted(tuple(r) for r in found.collect()) == best_by_hand(groups, excluded, 5)
