"""Release intervals and merge credits against a brute-force range join."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from repopulse.operators.releases import release_intervals, release_timeline

AS_OF = dt.datetime(2026, 1, 10)
BASE = dt.datetime(2026, 1, 1)
# Times on a coarse grid (6 hours) so that equal times and same-day events are common.
times = st.integers(0, 40).map(lambda k: BASE + dt.timedelta(hours=6 * k))

releases_st = st.lists(st.tuples(st.sampled_from(["a/x", "b/y"]), times), max_size=8)
merges_st = st.lists(st.tuples(st.sampled_from(["a/x", "b/y"]), times), max_size=25)


def brute_force(releases, merges, as_of, start):
    rel = sorted((r for r in releases if r[2] >= start), key=lambda r: (r[1], r[2], r[0]))
    out = {}
    for rid, repo, created in rel:
        later = [r for r in rel if r[1] == repo and (r[2], r[0]) > (created, rid)]
        end = min((r[2] for r in later), default=as_of)
        n = sum(1 for m_repo, m_at in merges
                if m_repo == repo and created <= m_at < end and start <= m_at < as_of)
        out[rid] = (repo, created, end, n)
    return out


@settings(max_examples=25, deadline=None)
@given(releases_st, merges_st, st.sampled_from([None, 5]))
def test_release_timeline_equals_a_range_join(spark, releases, merges, days):
    rel_rows = [(i + 1, repo, f"v{i}", f"r{i}", t) for i, (repo, t) in enumerate(releases)]
    pr_rows = [(100 + i, repo, i, t) for i, (repo, t) in enumerate(merges)]
    rel = spark.createDataFrame(rel_rows, "id bigint, repo string, tag_name string, name string, created_at timestamp")
    prs = spark.createDataFrame(pr_rows, "id bigint, repo string, number bigint, merged_at timestamp")
    start = dt.datetime.min if days is None else AS_OF - dt.timedelta(days=days)
    want = brute_force([(r[0], r[1], r[4]) for r in rel_rows], merges, AS_OF, start)

    got_iv = {r.id: (r.repo, r.start_at, r.end_at) for r in release_intervals(rel, as_of=AS_OF, days=days).collect()}
    assert got_iv == {k: v[:3] for k, v in want.items()}
    got = {r.id: (r.repo, r.release_date, r.merged_pr_count)
           for r in release_timeline(rel, prs, as_of=AS_OF, days=days).collect()}
    assert got == {k: (v[0], v[1], v[3]) for k, v in want.items()}
