"""A small repository worked out by hand: every figure for all time and for 30 days.

One repository in 2024, as_of 03-01 (the 30-day window starts on 01-31):

    PR 1     merged  ann  created 01-01, merged 01-02, updated 01-03, +40 -10
    PR 2     merged  bob  created 01-31, merged 02-03, updated 02-03, +5 -null
    PR 3     closed  ann  created 02-05, closed 02-06, updated 02-06, +900 -100
    PR 4     open    cy   created 02-20,               updated 02-20, no diff counts
    issue 5  closed  dee  created 01-02, closed 01-06
    issue 6  open    bob  created 01-31,               updated 02-02

Comments: PR 1 by changeset-bot at 01-01 01:00 and by bob at 12:00; PR 2 by bob at
01-31 06:00; issue 5 by changeset-bot on 01-03; issue 6 by eve on 02-02. Reviews: PR 1
by cy at 01-01 18:00, PR 3 by cy on 02-06. Releases v1 01-02, v2 02-03, v3 02-10.
"""

from __future__ import annotations

import datetime as dt

import pytest

from repopulse import schemas
from repopulse.operators import distributions, metrics, releases, responses, scorecards, trends

AS_OF = dt.datetime(2024, 3, 1)
R = "team/app"


def d(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, hour)


def frame(spark, schema, rows: list[dict]):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


@pytest.fixture(scope="module")
def repo(spark):
    prs = frame(spark, schemas.PULL_REQUESTS, [
        dict(id=1, repo=R, number=1, title="One", state="merged", created_at=d(1, 1), merged_at=d(1, 2),
             closed_at=d(1, 2), updated_at=d(1, 3), user_login="ann", additions=40, deletions=10, labels=[]),
        dict(id=2, repo=R, number=2, title="Two", state="merged", created_at=d(1, 31), merged_at=d(2, 3),
             closed_at=d(2, 3), updated_at=d(2, 3), user_login="bob", additions=5, labels=[]),
        dict(id=3, repo=R, number=3, title="Three", state="closed", created_at=d(2, 5), closed_at=d(2, 6),
             updated_at=d(2, 6), user_login="ann", additions=900, deletions=100, labels=[]),
        dict(id=4, repo=R, number=4, title="Four", state="open", created_at=d(2, 20), updated_at=d(2, 20),
             user_login="cy", labels=[]),
    ])
    issues = frame(spark, schemas.ISSUES, [
        dict(id=5, repo=R, number=5, title="Five", state="closed", created_at=d(1, 2), closed_at=d(1, 6),
             updated_at=d(1, 6), user_login="dee", labels=[]),
        dict(id=6, repo=R, number=6, title="Six", state="open", created_at=d(1, 31), updated_at=d(2, 2),
             user_login="bob", labels=[]),
    ])
    comments = frame(spark, schemas.COMMENTS, [
        dict(id=11, repo=R, pr_number=1, user_login="changeset-bot", created_at=d(1, 1, 1), comment_type="pr"),
        dict(id=12, repo=R, pr_number=1, user_login="bob", created_at=d(1, 1, 12), comment_type="pr"),
        dict(id=13, repo=R, pr_number=2, user_login="bob", created_at=d(1, 31, 6), comment_type="pr"),
        dict(id=14, repo=R, issue_number=5, user_login="changeset-bot", created_at=d(1, 3), comment_type="issue"),
        dict(id=15, repo=R, issue_number=6, user_login="eve", created_at=d(2, 2), comment_type="issue"),
    ])
    reviews = frame(spark, schemas.REVIEWS, [
        dict(id=21, repo=R, pr_number=1, reviewer_login="cy", state="APPROVED", submitted_at=d(1, 1, 18)),
        dict(id=22, repo=R, pr_number=3, reviewer_login="cy", state="COMMENTED", submitted_at=d(2, 6)),
    ])
    rels = frame(spark, schemas.RELEASES, [
        dict(id=31, repo=R, tag_name="v1", name="v1", created_at=d(1, 2), draft=False, prerelease=False),
        dict(id=32, repo=R, tag_name="v2", name="v2", created_at=d(2, 3), draft=False, prerelease=False),
        dict(id=33, repo=R, tag_name="v3", name="v3", created_at=d(2, 10), draft=False, prerelease=False),
    ])
    return dict(prs=prs, issues=issues, comments=comments, reviews=reviews, releases=rels)


def one(df, *cols):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0][c] for c in cols)


@pytest.mark.parametrize("days,expected", [
    (None, dict(active=(1, 1, 2), engagement=(6, 13), throughput=3, releases=(3, 2), merge_days=2.0,
                pr_response=0.5, merge_rate=50.0, close_days=4.0, issue_response=1.5, close_rate=50.0)),
    (30, dict(active=(1, 1, 2), engagement=(4, 7), throughput=1, releases=(2, 1), merge_days=3.0,
              pr_response=0.625, merge_rate=100 / 3, close_days=0.0, issue_response=2.0, close_rate=0.0)),
])
def test_scalar_metrics(repo, days, expected):
    w = dict(as_of=AS_OF, days=days)
    p, i, c, v, r = repo["prs"], repo["issues"], repo["comments"], repo["reviews"], repo["releases"]
    assert one(metrics.active_items(p, i, **w), "open_prs", "open_issues", "total") == expected["active"]
    assert one(metrics.community_engagement(p, i, c, v, **w),
               "unique_contributors", "total_engagements") == expected["engagement"]
    assert one(metrics.throughput(p, i, **w), "throughput") == (expected["throughput"],)
    assert one(metrics.release_totals(r, p, **w), "releases", "churn") == expected["releases"]
    assert one(metrics.median_merge_time(p, **w), "median_merge_days") == (expected["merge_days"],)
    assert one(responses.median_pr_first_response(p, c, v, **w),
               "median_pr_response_days") == pytest.approx((expected["pr_response"],))
    assert one(metrics.pr_merge_rate(p, **w), "merge_rate") == pytest.approx((expected["merge_rate"],))
    assert one(metrics.median_issue_close_time(i, **w), "median_close_days") == (expected["close_days"],)
    assert one(responses.median_issue_first_response(i, c, **w),
               "median_issue_response_days") == (expected["issue_response"],)
    assert one(metrics.issue_close_rate(i, **w), "close_rate") == (expected["close_rate"],)


@pytest.mark.parametrize("days,merge,size,age", [
    (None, {"1-3d", "3-7d"}, {"50-200", ">1000"}, {"1-3m"}),
    (30, {"3-7d"}, {">1000"}, {"1-3m"}),
])
def test_histograms(repo, days, merge, size, age):
    w = dict(as_of=AS_OF, days=days)

    def filled(df):
        return {r.bucket: r["count"] for r in df.collect() if r["count"]}

    assert filled(distributions.merge_time_histogram(repo["prs"], **w)) == {b: 1 for b in merge}
    assert filled(distributions.pr_size_histogram(repo["prs"], **w)) == {b: 1 for b in size}
    assert filled(distributions.issue_age_histogram(repo["issues"], **w)) == {b: 1 for b in age}


@pytest.mark.parametrize("days,expected", [(None, {31: 1, 32: 1, 33: 0}), (30, {32: 1, 33: 0})])
def test_release_credits(repo, days, expected):
    got = releases.release_timeline(repo["releases"], repo["prs"], as_of=AS_OF, days=days).collect()
    assert {r.id: r.merged_pr_count for r in got} == expected


def test_backlog_series(repo):
    p, i = repo["prs"], repo["issues"]
    trend = trends.backlog_trend(p, i, as_of=AS_OF, days=None).orderBy("date").collect()
    assert [(r.date.strftime("%m-%d"), r.backlog) for r in trend] == [
        ("01-01", 1), ("01-02", 2), ("01-03", 1), ("01-06", 0), ("01-31", 2), ("02-03", 1), ("02-05", 2),
        ("02-06", 1), ("02-20", 2)]
    weekly = trends.backlog_resampled(p, i, as_of=AS_OF, days=None).orderBy("period_date").collect()
    assert [(r.period_date.strftime("%m-%d"), r.opened, r.closed, r.backlog) for r in weekly] == [
        ("01-01", 1, 0, 1), ("01-08", 1, 2, 0), ("02-05", 3, 1, 2), ("02-12", 0, 1, 1), ("02-26", 1, 0, 2)]


def test_churn_series(repo):
    weekly = trends.churn_resampled(repo["prs"], as_of=AS_OF, days=None).orderBy("period_date").collect()
    assert len(weekly) == 9 and weekly[0].period_date == dt.date(2024, 1, 1)
    assert weekly[-1].period_date == dt.date(2024, 2, 26)
    assert {r.period_date.strftime("%m-%d"): (r.additions, r.deletions)
            for r in weekly if r.additions or r.deletions} == {"01-01": (40, 10), "02-05": (905, 100)}


def test_health_report_repeats_the_single_metrics(repo):
    report = scorecards.health_report(repo["prs"], repo["issues"], repo["comments"], repo["reviews"],
                                      repo["releases"], as_of=AS_OF)
    rows = {r.period: r for r in report.collect()}
    assert set(rows) == {"all", "90", "60", "30"}
    assert (rows["all"].unique_contributors, rows["all"].total_engagements, rows["all"].throughput) == (6, 13, 3)
    assert (rows["30"].unique_contributors, rows["30"].total_engagements, rows["30"].throughput) == (4, 7, 1)
    assert rows["all"].median_pr_response_days == 0.5 and rows["30"].median_pr_response_days == 0.625
    assert rows["all"].median_issue_response_days == 1.5 and rows["30"].median_close_days == 0.0
