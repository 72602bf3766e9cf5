"""Reference SQL for DuckDB, per query, over the tables registered as views.

Each statement states what a query returns with its default parameters, in a
different form from the Spark plan where one exists (range join instead of
as-of join, correlated subqueries instead of conditional aggregation, exact
``median``). The tests compare every query with its statement.
"""

from __future__ import annotations

from repopulse.operators import (
    distributions, enrich, history, integrity, metrics, releases, responses, scorecards,
    trends, triage,
)

ORACLE_SQL = {
    "classify_pull_requests": enrich.CLASSIFY_PULL_REQUESTS_SQL,
    "classify_issues": enrich.CLASSIFY_ISSUES_SQL,
    "prioritize_issues": enrich.PRIORITIZE_ISSUES_SQL,
    "flag_breaking_releases": enrich.FLAG_BREAKING_RELEASES_SQL,
    "hours_to_merge": enrich.HOURS_TO_MERGE_SQL,
    "hours_to_close": enrich.HOURS_TO_CLOSE_SQL,
    "scan_window": metrics.SCAN_WINDOW_SQL,
    "contributors": metrics.CONTRIBUTORS_SQL,
    "active_items": metrics.ACTIVE_ITEMS_SQL,
    "community_engagement": metrics.COMMUNITY_ENGAGEMENT_SQL,
    "throughput": metrics.THROUGHPUT_SQL,
    "release_totals": metrics.RELEASE_TOTALS_SQL,
    "merge_times": metrics.MERGE_TIMES_SQL,
    "pr_sizes": metrics.PR_SIZES_SQL,
    "open_issue_ages": metrics.OPEN_ISSUE_AGES_SQL,
    "median_merge_time": metrics.MEDIAN_MERGE_TIME_SQL,
    "median_issue_close_time": metrics.MEDIAN_ISSUE_CLOSE_TIME_SQL,
    "pr_merge_rate": metrics.PR_MERGE_RATE_SQL,
    "pr_backlog": metrics.PR_BACKLOG_SQL,
    "issue_close_rate": metrics.ISSUE_CLOSE_RATE_SQL,
    "issue_backlog": metrics.ISSUE_BACKLOG_SQL,
    "open_issue_types": metrics.OPEN_ISSUE_TYPES_SQL_TEMPLATE.format(
        issue_type=enrich.ISSUE_TYPE_SQL_CASE, start=metrics.SQL_START_30),
    "pr_state_summary": metrics.PR_STATE_SUMMARY_SQL,
    "issue_state_summary": metrics.ISSUE_STATE_SUMMARY_SQL,
    "table_stats": metrics.TABLE_STATS_SQL,
    "pr_first_response": responses.PR_FIRST_RESPONSE_SQL,
    "issue_first_response": responses.ISSUE_FIRST_RESPONSE_SQL,
    "median_pr_first_response": responses.MEDIAN_PR_FIRST_RESPONSE_SQL,
    "median_issue_first_response": responses.MEDIAN_ISSUE_FIRST_RESPONSE_SQL,
    "release_intervals": releases.RELEASE_INTERVALS_SQL,
    "release_timeline": releases.RELEASE_TIMELINE_SQL,
    "lifecycle_events": trends.LIFECYCLE_EVENTS_SQL,
    "daily_flow": trends.DAILY_FLOW_SQL,
    "backlog_trend": trends.BACKLOG_TREND_SQL,
    "backlog_resampled": trends.BACKLOG_RESAMPLED_SQL,
    "activity_timeline": trends.ACTIVITY_TIMELINE_SQL,
    "code_churn": trends.CODE_CHURN_SQL,
    "churn_resampled": trends.CHURN_RESAMPLED_SQL,
    "merge_time_histogram": distributions.MERGE_TIME_HISTOGRAM_SQL,
    "pr_size_histogram": distributions.PR_SIZE_HISTOGRAM_SQL,
    "issue_age_histogram": distributions.ISSUE_AGE_HISTOGRAM_SQL,
    "check_stored_tables": integrity.BROKEN_RULES_SQL,
    "mark_first_responses": responses.MARK_FIRST_RESPONSES_SQL,
    "release_changelog": releases.RELEASE_CHANGELOG_SQL,
    "issue_triage": triage.ISSUE_TRIAGE_SQL,
    "monthly_history": history.MONTHLY_HISTORY_SQL,
    "contributor_retention": history.CONTRIBUTOR_RETENTION_SQL,
    "overview_scorecard": scorecards.OVERVIEW_SCORECARD_SQL,
    "pr_scorecard": scorecards.PR_SCORECARD_SQL,
    "issue_scorecard": scorecards.ISSUE_SCORECARD_SQL,
    "health_report": scorecards.HEALTH_REPORT_SQL,
}
