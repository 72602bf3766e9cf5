"""Hand-worked cases for the classifiers, flags and look-back windows."""

from __future__ import annotations

import datetime as dt

import pytest

from repopulse.operators import enrich, metrics

LABELS = "array<string>"


def one_column(spark, rows, schema, fn, column):
    df = spark.createDataFrame(rows, schema)
    return [r[column] for r in fn(df).orderBy("id").collect()]


@pytest.mark.parametrize("title,labels,expected", [
    ("Add thing", ["Bug"], "bugfix"),
    ("Rename prefix", [], "bugfix"),
    ("Update address parser", [], "feature"),
    ("Version Packages", [], "feature"),
    ("Tidy", ["refactor"], "maintenance"),
    ("Tidy", [" refactor"], "feature"),
    ("README typo", None, "docs"),
    ("Cleanup", [None, "docs"], "docs"),
    (None, None, "feature"),
])
def test_pr_type(spark, title, labels, expected):
    got = one_column(spark, [(1, "o/r", title, labels)], f"id long, repo string, title string, labels {LABELS}",
                     enrich.classify_pull_requests, "pr_type")
    assert got == [expected]


@pytest.mark.parametrize("title,labels,expected", [
    ("Bug in timer", ["help"], "question"),
    ("Feature request: issue list", [], "bug"),
    ("Padding wrong", [], "feature"),
    ("Show docs", [], "question"),
    ("Docker image", [], "documentation"),
    ("Crash", ["ENHANCEMENT"], "feature"),
    ("Thanks", [], "question"),
])
def test_issue_type(spark, title, labels, expected):
    got = one_column(spark, [(1, "o/r", title, labels)], f"id long, repo string, title string, labels {LABELS}",
                     enrich.classify_issues, "issue_type")
    assert got == [expected]


@pytest.mark.parametrize("labels,expected", [
    (["Important", "low"], "high"),
    (["normal", "minor"], "medium"),
    ([], "medium"),
    (["high-priority"], "critical"),
    (["Low"], "low"),
    (None, "medium"),
])
def test_priority(spark, labels, expected):
    got = one_column(spark, [(1, "o/r", labels)], f"id long, repo string, labels {LABELS}",
                     enrich.prioritize_issues, "priority")
    assert got == [expected]


@pytest.mark.parametrize("title,body,labels,expected", [
    ("Non-breaking change", None, [], True),
    ("breaking-change", None, [], False),
    ("Bump", "", ["Major"], True),
    ("Drop API", "Removed deprecated helpers", [], True),
    ("Backward  incompatible", None, [], True),
    ("Major", "version bump", [], True),
    ("Docs", None, None, False),
])
def test_breaking_prs(spark, title, body, labels, expected):
    got = one_column(spark, [(1, "o/r", title, body, labels)],
                     f"id long, repo string, title string, body string, labels {LABELS}",
                     enrich.flag_breaking_prs, "is_breaking_change")
    assert got == [expected]


@pytest.mark.parametrize("name,body,expected", [
    ("Non-breaking fixes", None, True),
    ("Big break", "ing news", True),
    (None, "BREAKING: api", True),
    ("v1.2.3", None, False),
    (None, None, False),
])
def test_breaking_releases(spark, name, body, expected):
    got = one_column(spark, [(1, "o/r", name, body)], "id long, repo string, name string, body string",
                     enrich.flag_breaking_releases, "is_breaking")
    assert got == [expected]


def test_window_is_inclusive_and_unbounded_above(spark):
    as_of = dt.datetime(2026, 7, 1)
    rows = [(1, "o/r", 1, dt.datetime(2026, 6, 1)),             # exactly as_of - 30 days: kept
            (2, "o/r", 2, dt.datetime(2026, 5, 31, 23, 59, 59)),  # one second earlier: dropped
            (3, "o/r", 3, dt.datetime(2026, 8, 1)),             # after as_of: kept
            (4, "o/r", 4, None)]                                # no time: dropped when windowed
    prs = spark.createDataFrame(rows, "id long, repo string, number long, created_at timestamp")
    assert sorted(r.id for r in metrics.scan_window(prs, as_of=as_of, days=30).collect()) == [1, 3]
    assert sorted(r.id for r in metrics.scan_window(prs, as_of=as_of, days=None).collect()) == [1, 2, 3, 4]


def test_state_summary_counts_the_whole_cutoff_day(spark):
    as_of = dt.datetime(2026, 7, 1, 15, 0)
    rows = [(1, "o/r", dt.datetime(2026, 6, 21, 0, 0, 1), "open"),   # cutoff day 2026-06-21, before 15:00
            (2, "o/r", dt.datetime(2026, 6, 20, 23, 59), "merged"),
            (3, "o/r", dt.datetime(2026, 6, 30), "closed")]
    prs = spark.createDataFrame(rows, "id long, repo string, created_at timestamp, state string")
    got = metrics.pr_state_summary(prs, as_of=as_of, days=10).collect()
    assert [(r.total, r.open, r.closed, r.merged) for r in got] == [(2, 1, 1, 0)]
    everything = metrics.pr_state_summary(prs, as_of=as_of, days=0).collect()
    assert [(r.total, r.merged) for r in everything] == [(3, 1)]
