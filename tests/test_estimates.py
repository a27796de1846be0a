"""Estimates stay within their stated error against exact counts; the veto model ranks well."""

from __future__ import annotations

import math

from logsift.functions import FREQUENCY_KEYWORDS
from logsift.operators import clients
from logsift.plans import jobs, reports


def exact_counts(spark, folder):
    return clients.keyword_counts(jobs.job_records(spark, folder, FREQUENCY_KEYWORDS), FREQUENCY_KEYWORDS)


def test_approx_keyword_reach_within_5_percent(spark, sf001):
    exact = {r.keyword: r.n_clients for r in reports.keyword_reach(spark, sf001).collect()}
    est = {r.keyword: r.n_clients_est for r in reports.approx_keyword_reach(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_approx_daily_reach_within_5_percent(spark, sf001):
    from pyspark.sql import functions as F

    from logsift.functions import log_day

    recs = jobs.job_records(spark, sf001, FREQUENCY_KEYWORDS, keep=("file_name",))
    exact_df = recs.groupBy(log_day("file_name").alias("d")).agg(F.count_distinct("client_id").alias("n"))
    exact = {r.d: r.n for r in exact_df.collect()}
    est = {r.log_day: r.n_clients_est for r in reports.approx_daily_reach(spark, sf001).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_heavy_clients_bounds(spark, sf001):
    recs = jobs.job_records(spark, sf001, FREQUENCY_KEYWORDS)
    per_client = {r.client_id: r["count"] for r in recs.groupBy("client_id").count().collect()}
    total = sum(per_client.values())
    out = {r.client_id: r.n_records_est for r in reports.approx_top_clients(spark, sf001).collect()}
    for c, n in per_client.items():
        if n >= 0.01 * total:
            assert c in out and abs(out[c] - n) <= 0.02 * n
        if n < 0.005 * total:
            assert c not in out


def test_quantile_ranks(spark, sf001):
    counts = exact_counts(spark, sf001).collect()
    by_kw: dict[str, list[int]] = {}
    for r in counts:
        by_kw.setdefault(r.keyword, []).append(r.n_records)
    for r in reports.approx_client_count_quantiles(spark, sf001).collect():
        values = sorted(by_kw[r.keyword])
        m = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - q * m) for rank in ranks) <= 0.01 * m + 1e-9


def test_sampled_totals_error_bound(spark, sf001):
    exact = {r.keyword: r.n_records for r in reports.keyword_reach(spark, sf001).collect()}
    est = reports.sampled_keyword_totals(spark, sf001).collect()
    again = reports.sampled_keyword_totals(spark, sf001).collect()
    assert sorted(map(tuple, est)) == sorted(map(tuple, again))
    for r in est:
        x = exact[r.keyword]
        assert abs(r.n_records_est - x) <= 4 * math.sqrt(100 * x) + 100


def test_veto_propensity_ranks_held_out_clients(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored = reports.veto_propensity(spark, folder)
    rows = [r for r in scored.collect() if r.client_id[-1] not in "0123456789AB"]
    assert all(0.0 <= r.p_veto <= 1.0 for r in scored.collect())
    pos = [r.p_veto for r in rows if r.is_vetoed]
    neg = [r.p_veto for r in rows if not r.is_vetoed]
    if len(rows) >= 200 and pos and neg:
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert wins / (len(pos) * len(neg)) >= 0.6


def test_client_segments_cover_every_client(spark, sf001):
    seg = reports.client_segments(spark, sf001)
    profile = reports.client_keyword_profile(spark, sf001)
    assert seg.count() == profile.count()
    assert seg.select("client_id").distinct().count() == seg.count()
