"""Approximate queries within their error bounds; clusters and copies by brute force."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq

from carespark.operators import reference_sql
from carespark.plans import jobs
from tests.conftest import duck_rows
from tests.test_replays import WS


def _kept(root):
    return duck_rows(root, "WITH " + reference_sql("triage_kept")
                     + " SELECT request_id, user_id, ts, symptom_id FROM kept_rows")


def test_distinct_patients_estimate(spark, medium):
    exact = defaultdict(set)
    for _, user, _, sid in _kept(medium):
        exact.setdefault(sid, set())
        if user is not None:
            exact[sid].add(user)
    got = {r.symptom_id: r.patients_estimate
           for r in jobs.approx_distinct_patients_per_symptom(spark, medium).collect()}
    assert set(got) == set(exact)
    for sid, users in exact.items():
        n = len(users)
        assert abs(got[sid] - n) <= (0.05 * n if n >= 1000 else 50)


def test_token_quantiles_rank_error(spark, medium):
    rows = duck_rows(medium, """
        WITH r AS (SELECT DISTINCT request_id, symptoms_input, ts FROM symptom_requests)
        SELECT CAST(ts AS DATE) AS day, request_id, symptoms_input FROM r""")
    per_day = defaultdict(list)
    for day, _, text in rows:
        per_day[day].append(sum(1 for p in (text or "").split(",") if p.strip(WS)))
    got = {r.day: r for r in jobs.approx_tokens_per_request_quantiles(spark, medium).collect()}
    assert set(got) == set(per_day)
    for day, counts in per_day.items():
        counts.sort()
        n = len(counts)
        assert got[day].requests == n
        for q, value in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            below = sum(c < value for c in counts)
            at_or_below = sum(c <= value for c in counts)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1


def test_monthly_top_symptoms(spark, medium):
    exact = defaultdict(lambda: defaultdict(set))
    requests = defaultdict(set)
    for rid, _, ts, sid in _kept(medium):
        month = ts.date().replace(day=1)
        exact[month][sid].add(rid)
        requests[month].add(rid)
    got = defaultdict(list)
    for r in jobs.approx_top_symptoms(spark, medium).collect():
        got[r.month].append(r)
    assert set(got) == set(exact)
    for month, per in exact.items():
        rows = sorted(got[month], key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(10, len(per)) + 1))
        n = len(requests[month])
        counts = sorted((len(v) for v in per.values()), reverse=True)
        tenth = counts[min(10, len(counts)) - 1]
        for r in rows:
            true = len(per[r.symptom_id])
            assert abs(r.count_estimate - true) <= 0.01 * n
            assert true >= tenth - 0.02 * n


def test_symptom_clusters_by_union_find(spark, medium):
    sym = {r[0] for r in duck_rows(medium, "SELECT symptom_id FROM symptoms")}
    spec = {r[0] for r in duck_rows(medium, "SELECT specialty_id FROM specialties")}
    parent = {s: s for s in sym}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_spec = defaultdict(list)
    for s, p in duck_rows(medium, "SELECT symptom_id, specialty_id FROM symptom_specialties"):
        if s in sym and p in spec:
            by_spec[p].append(s)
    for members in by_spec.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for s in sym:
        groups[find(s)].append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r.symptom_id: (r.component_id, r.component_size)
           for r in jobs.symptom_specialty_components(spark, medium).collect()}
    assert got == want


def test_delivery_copies_by_counting(spark, odd):
    got = {r.table_name: r for r in jobs.delivery_duplicates(spark, odd).collect()}
    for name, key in (("symptom_requests", "request_id"), ("web_requests", "request_id"),
                      ("disease_cases", "case_id")):
        rows = pq.read_table(os.path.join(odd, f"{name}.parquet")).to_pylist()
        versions = defaultdict(set)
        for r in rows:
            versions[r[key]].add(repr(sorted(r.items())))
        r = got[name]
        assert (r.total_rows, r.distinct_ids) == (len(rows), len(versions))
        assert r.repeated_rows == len(rows) - len(versions)
        assert r.conflicting_ids == sum(len(v) > 1 for v in versions.values())
