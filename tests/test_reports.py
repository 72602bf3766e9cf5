"""Jobs that combine other queries, and the references that issue triage reads from texts."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from repopulse import jobs
from repopulse.functions.classify import ISSUE_REFERENCE_PATTERN
from repopulse.operators import distributions, enrich, trends
from repopulse.sources.tables import Tables
from tests.compare import normalized
from tests.conftest import data_dir
from tests.reference_ingest import rows_of


def test_charts_hold_every_row_of_their_queries(spark):
    root, as_of = data_dir("odd"), "2026-02-20"
    plotted = {
        "backlog_resampled": ("period_date", ["backlog"]), "churn_resampled": ("period_date", ["additions", "deletions"]),
        "release_timeline": ("release_date", ["merged_pr_count"]), "merge_time_histogram": ("bucket", ["count"]),
        "pr_size_histogram": ("bucket", ["count"]), "issue_age_histogram": ("bucket", ["count"]),
        "open_issue_types": ("issue_type", ["count"]),
    }
    expected = []
    for chart, (x, series) in plotted.items():
        for period, days in (("all", None), ("30", 30)):
            for row in getattr(jobs, chart)(spark, root, as_of=as_of, days=days).collect():
                place = row[x].strftime("%Y-%m-%d") if isinstance(row[x], dt.date) else row[x]
                release = row["id"] if chart == "release_timeline" else None
                expected += [(row["repo"], period, chart, s, place, release, row[s]) for s in series]
    got = jobs.report_charts(spark, root, as_of=as_of).where("period IN ('all', '30')")
    assert normalized(got.collect()) == normalized(expected)


def test_triage_lists_the_merged_pull_requests_that_name_an_issue(spark):
    root = data_dir("odd")
    links = {}
    for pull in rows_of(root, "pull_requests"):
        if pull["state"] == "merged":
            for number in re.findall(ISSUE_REFERENCE_PATTERN, (pull["body"] or "").lower()):
                links.setdefault((pull["repo"], int(number)), set()).add(pull["number"])
    got = jobs.issue_triage(spark, root).collect()
    assert any(row.merged_prs for row in got)
    numbers = {issue["id"]: issue["number"] for issue in rows_of(root, "issues")}
    for row in got:
        assert row.merged_prs == sorted(links.get((row.repo, numbers[row.id]), ()))


def test_rules_edges_and_closing_times_are_arguments(spark):
    t = Tables(spark, data_dir("odd"))
    pulls = rows_of(data_dir("odd"), "pull_requests")
    typed = enrich.classify_pull_requests(t.pull_requests, rules=[("any", [], [""])], default="none")
    assert {r.pr_type for r in typed.collect()} == {"any"}

    sizes = distributions.pr_size_histogram(t.pull_requests, days=None, edges=[0, 100], labels=["small", "large"])
    counted = {r.bucket: r.n for r in sizes.groupBy("bucket").agg(F.sum("count").alias("n")).collect()}
    lines = [p["additions"] + p["deletions"] for p in pulls if None not in (p["additions"], p["deletions"])]
    assert counted == {"small": sum(n < 100 for n in lines), "large": sum(n >= 100 for n in lines)}

    events = trends.lifecycle_events(t.pull_requests, t.issues, days=None, pr_closed_at=F.coalesce("merged_at", "closed_at"))
    left = {r.id: r.date for r in events.where("kind = 'pr' AND event = 'closed'").collect()}
    ended = {p["id"]: p["merged_at"] or p["closed_at"] for p in pulls if p["state"] in ("closed", "merged")}
    assert left == {i: at.date() for i, at in ended.items() if at}
