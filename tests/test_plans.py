"""Physical plans: filters and column pruning reach the scan, and no plan has a slow shape."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest

from repopulse import jobs
from tests.conftest import data_dir

AS_OF = dt.datetime(2025, 6, 1)

READ_ONLY_JOBS = [
    "classify_pull_requests", "classify_issues", "prioritize_issues", "flag_breaking_prs", "flag_breaking_releases",
    "issue_references", "hours_to_merge", "hours_to_close", "scan_window", "contributors", "active_items",
    "community_engagement", "throughput", "release_totals", "merge_times", "pr_sizes", "open_issue_ages",
    "median_merge_time", "median_issue_close_time", "pr_merge_rate", "pr_backlog", "issue_close_rate",
    "issue_backlog", "open_issue_types", "pr_state_summary", "issue_state_summary", "table_stats",
    "pr_first_response", "issue_first_response", "median_pr_first_response", "median_issue_first_response",
    "release_intervals", "release_timeline", "lifecycle_events", "daily_flow", "backlog_trend",
    "activity_timeline", "code_churn", "backlog_resampled", "churn_resampled", "merge_time_histogram",
    "pr_size_histogram", "issue_age_histogram", "overview_scorecard", "pr_scorecard", "issue_scorecard",
    "health_report", "reviews_for_prs", "latest_pull_requests", "latest_issues", "normalize_pull_requests",
    "normalize_issues", "normalize_reviews", "normalize_comments", "normalize_releases",
    "drop_prs_from_issue_feed", "filter_feed_by_state", "route_comments", "attach_diff_stats",
    "refresh_diff_stats", "sync_ledger_state", "data_freshness", "changed_since",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> collections.Counter:
    return collections.Counter(re.findall(r"/(\w+)\.parquet\]", plan))


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_slow_plan_shapes(spark, name):
    plan = physical(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for shape in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert shape not in plan, shape
    # A window with no partitioning (or any other single-task step) would need this exchange.
    assert "SinglePartition" not in plan


def test_window_start_and_columns_reach_the_scan(spark):
    plan = physical(jobs.merge_times(spark, data_dir("sf0.001"), as_of=AS_OF, days=30))
    scan = next(line for line in plan.splitlines() if "pull_requests.parquet" in line)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "body" not in read_schema and "title" not in read_schema
    assert set(re.findall(r"(\w+):", read_schema)) == {"repo", "number", "created_at", "merged_at"}


@pytest.mark.parametrize("name,tables", [
    ("health_report", ["pull_requests", "issues", "comments", "reviews", "releases"]),
    ("overview_scorecard", ["pull_requests", "issues", "comments", "reviews", "releases"]),
    ("community_engagement", ["pull_requests", "issues", "comments", "reviews"]),
    ("release_timeline", ["pull_requests"]),
    ("backlog_trend", ["pull_requests", "issues"]),
])
def test_each_table_is_scanned_once(spark, name, tables):
    counts = scans(physical(getattr(jobs, name)(spark, data_dir("sf0.001"))))
    for table in tables:
        assert counts[table] == 1, (table, counts)
