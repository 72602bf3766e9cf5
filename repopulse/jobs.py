"""Ready-to-run jobs: each takes a Spark session and the folder of stored tables.

Every job reads ``<root>/<table>.parquet`` for the tables it needs, applies the
library operators and returns a lazy DataFrame. Windowed jobs pass keyword
arguments on to their operator: ``as_of`` (default 2026-07-01 UTC) and ``days``
(default 30, ``None`` for all time; scorecards take ``as_of`` only).
Jobs that write (merges, syncs, flat exports) put their output in a fresh
folder under the session's ``spark.checkpoint.dir`` and return a DataFrame over
what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import (
    charts, diffstats, distributions, enrich, history, ingest, integrity, ledger, lookups, metrics, releases,
    responses, routing, scorecards, trends, triage,
)
from repopulse.plans import sync
from repopulse.session import configure_session, new_run_dir
from repopulse.sources import api_pages, flat
from repopulse.sources.store import Store
from repopulse.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    configure_session(spark)
    return Tables(spark, root)


# Enrichment -------------------------------------------------------------------

def classify_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    return enrich.classify_pull_requests(_tables(spark, root).pull_requests)


def classify_issues(spark: SparkSession, root: str) -> DataFrame:
    return enrich.classify_issues(_tables(spark, root).issues)


def prioritize_issues(spark: SparkSession, root: str) -> DataFrame:
    return enrich.prioritize_issues(_tables(spark, root).issues)


def flag_breaking_prs(spark: SparkSession, root: str) -> DataFrame:
    return enrich.flag_breaking_prs(_tables(spark, root).pull_requests)


def flag_breaking_releases(spark: SparkSession, root: str) -> DataFrame:
    return enrich.flag_breaking_releases(_tables(spark, root).releases)


def issue_references(spark: SparkSession, root: str) -> DataFrame:
    return enrich.issue_references(_tables(spark, root).pull_requests)


def hours_to_merge(spark: SparkSession, root: str) -> DataFrame:
    return enrich.hours_to_merge(_tables(spark, root).pull_requests)


def hours_to_close(spark: SparkSession, root: str) -> DataFrame:
    return enrich.hours_to_close(_tables(spark, root).issues)


# Windowed metrics -------------------------------------------------------------

def scan_window(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.scan_window(_tables(spark, root).pull_requests, **window)


def contributors(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return metrics.contributors(t.pull_requests, t.issues, t.comments, t.reviews, **window)


def active_items(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return metrics.active_items(t.pull_requests, t.issues, **window)


def community_engagement(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return metrics.community_engagement(t.pull_requests, t.issues, t.comments, t.reviews, **window)


def throughput(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return metrics.throughput(t.pull_requests, t.issues, **window)


def release_totals(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return metrics.release_totals(t.releases, t.pull_requests, **window)


def merge_times(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.merge_times(_tables(spark, root).pull_requests, **window)


def pr_sizes(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.pr_sizes(_tables(spark, root).pull_requests, **window)


def open_issue_ages(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.open_issue_ages(_tables(spark, root).issues, **window)


def median_merge_time(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.median_merge_time(_tables(spark, root).pull_requests, **window)


def median_issue_close_time(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.median_issue_close_time(_tables(spark, root).issues, **window)


def pr_merge_rate(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.pr_merge_rate(_tables(spark, root).pull_requests, **window)


def pr_backlog(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.pr_backlog(_tables(spark, root).pull_requests, **window)


def issue_close_rate(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.issue_close_rate(_tables(spark, root).issues, **window)


def issue_backlog(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.issue_backlog(_tables(spark, root).issues, **window)


def open_issue_types(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.open_issue_types(_tables(spark, root).issues, **window)


def pr_state_summary(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.pr_state_summary(_tables(spark, root).pull_requests, **window)


def issue_state_summary(spark: SparkSession, root: str, **window) -> DataFrame:
    return metrics.issue_state_summary(_tables(spark, root).issues, **window)


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return metrics.table_stats(t.pull_requests, t.issues, t.reviews, t.comments, t.releases)


# Responses and releases -------------------------------------------------------

def pr_first_response(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return responses.pr_first_response(t.pull_requests, t.comments, t.reviews, **window)


def issue_first_response(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return responses.issue_first_response(t.issues, t.comments, **window)


def median_pr_first_response(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return responses.median_pr_first_response(t.pull_requests, t.comments, t.reviews, **window)


def median_issue_first_response(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return responses.median_issue_first_response(t.issues, t.comments, **window)


def release_intervals(spark: SparkSession, root: str, **window) -> DataFrame:
    return releases.release_intervals(_tables(spark, root).releases, **window)


def release_timeline(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return releases.release_timeline(t.releases, t.pull_requests, **window)


# Series -----------------------------------------------------------------------

def lifecycle_events(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return trends.lifecycle_events(t.pull_requests, t.issues, **window)


def daily_flow(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return trends.daily_flow(t.pull_requests, t.issues, **window)


def backlog_trend(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return trends.backlog_trend(t.pull_requests, t.issues, **window)


def activity_timeline(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return trends.activity_timeline(t.pull_requests, t.issues, **window)


def code_churn(spark: SparkSession, root: str, **window) -> DataFrame:
    return trends.code_churn(_tables(spark, root).pull_requests, **window)


def backlog_resampled(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return trends.backlog_resampled(t.pull_requests, t.issues, **window)


def churn_resampled(spark: SparkSession, root: str, **window) -> DataFrame:
    return trends.churn_resampled(_tables(spark, root).pull_requests, **window)


def backlog_resampled_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The backlog of all time at the end of each week with an event."""
    return backlog_resampled(spark, root, days=None)


def churn_resampled_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The code churn of all time per week."""
    return churn_resampled(spark, root, days=None)


# Distributions ----------------------------------------------------------------

def merge_time_histogram(spark: SparkSession, root: str, **window) -> DataFrame:
    return distributions.merge_time_histogram(_tables(spark, root).pull_requests, **window)


def pr_size_histogram(spark: SparkSession, root: str, **window) -> DataFrame:
    return distributions.pr_size_histogram(_tables(spark, root).pull_requests, **window)


def issue_age_histogram(spark: SparkSession, root: str, **window) -> DataFrame:
    return distributions.issue_age_histogram(_tables(spark, root).issues, **window)


# Scorecards -------------------------------------------------------------------

def overview_scorecard(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return scorecards.overview_scorecard(t.pull_requests, t.issues, t.comments, t.reviews, t.releases, **window)


def pr_scorecard(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return scorecards.pr_scorecard(t.pull_requests, t.comments, t.reviews, **window)


def issue_scorecard(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return scorecards.issue_scorecard(t.issues, t.comments, **window)


def health_report(spark: SparkSession, root: str, **window) -> DataFrame:
    t = _tables(spark, root)
    return scorecards.health_report(t.pull_requests, t.issues, t.comments, t.reviews, t.releases, **window)


def report_charts(spark: SparkSession, root: str, as_of="2026-03-03") -> DataFrame:
    t = _tables(spark, root)
    return charts.report_charts(t.pull_requests, t.issues, t.releases, as_of)


# History and worklists --------------------------------------------------------

def monthly_history(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.monthly_history(t.pull_requests, t.issues, t.comments, t.reviews)


def contributor_retention(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.contributor_retention(t.pull_requests, t.issues, t.comments, t.reviews)


def release_changelog(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return releases.release_changelog(t.pull_requests, t.releases)


def issue_triage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return triage.issue_triage(t.issues, t.comments, t.pull_requests, as_of)


def mark_first_responses(spark: SparkSession, root: str) -> DataFrame:
    """Write pull requests, issues and comments with their first responses marked; returns the marks."""
    t = _tables(spark, root)
    store = Store(spark, new_run_dir(spark, "first-responses"))
    marks = []
    for name, rows in responses.mark_first_responses(t.pull_requests, t.issues, t.comments, t.reviews).items():
        store.write(name, rows)
        at, is_first = F.lit(None).cast("timestamp"), F.lit(None).cast("boolean")
        if name == "comments":
            is_first = F.col("is_first_response")
        else:
            at = F.col("first_response_at")
        marks.append(store.read(name).select(F.lit(name).alias("table_name"), "id", "repo", at.alias("first_response_at"),
                                             is_first.alias("is_first_response")))
    return marks[0].unionByName(marks[1]).unionByName(marks[2])


# Lookups ----------------------------------------------------------------------

def reviews_for_prs(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return lookups.reviews_for_prs(t.reviews, t.pull_requests).select(
        "id", "repo", "pr_number", "reviewer_login", "state", "submitted_at")


def latest_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    return lookups.latest_pull_requests(_tables(spark, root).pull_requests)


def latest_issues(spark: SparkSession, root: str) -> DataFrame:
    return lookups.latest_issues(_tables(spark, root).issues)


def latest_pull_requests_all(spark: SparkSession, root: str) -> DataFrame:
    return lookups.latest_pull_requests(_tables(spark, root).pull_requests, limit=0)


def latest_issues_all(spark: SparkSession, root: str) -> DataFrame:
    return lookups.latest_issues(_tables(spark, root).issues, limit=0)


def check_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return integrity.broken_rules(t.pull_requests, t.issues, t.reviews, t.comments, t.releases)


# Landed pages -----------------------------------------------------------------

def read_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Records of the landed files; files that are not valid JSON go to a quarantine table."""
    pages = _tables(spark, root).api_pages
    api_pages.invalid_files(pages).write.parquet(new_run_dir(spark, "invalid-pages"))
    return api_pages.read_api_pages(pages)


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records, also written to a quarantine table under the shared folder."""
    out = new_run_dir(spark, "quarantine")
    ingest.validate_records(_tables(spark, root).api_pages).write.parquet(out)
    return spark.read.parquet(out).select("path", "position", "feed", "reasons")


def normalize_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_pull_requests(_tables(spark, root).api_pages)


def normalize_issues(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_issues(_tables(spark, root).api_pages)


def normalize_reviews(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_reviews(_tables(spark, root).api_pages)


def normalize_comments(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_comments(_tables(spark, root).api_pages)


def normalize_releases(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_releases(_tables(spark, root).api_pages)


def drop_prs_from_issue_feed(spark: SparkSession, root: str) -> DataFrame:
    return ingest.drop_prs_from_issue_feed(_tables(spark, root).api_pages)


def filter_feed_by_state(spark: SparkSession, root: str) -> DataFrame:
    return ingest.filter_feed_by_state(_tables(spark, root).api_pages)


def route_comments(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return routing.route_comments(t.api_pages, t.pull_requests)


def reroute_early_comments(spark: SparkSession, root: str) -> DataFrame:
    """The corrected comments table, written under the shared folder."""
    t = _tables(spark, root)
    out = new_run_dir(spark, "comments")
    routing.reroute_early_comments(t.comments, t.pull_requests).write.parquet(out)
    return spark.read.parquet(out).select("id", "repo", "issue_number", "pr_number", "comment_type")


def attach_diff_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return diffstats.attach_diff_stats(t.pull_requests, t.api_pages)


def refresh_diff_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return diffstats.refresh_diff_stats(t.pull_requests, t.api_pages)


# Ledger -----------------------------------------------------------------------

def sync_ledger_state(spark: SparkSession, root: str) -> DataFrame:
    return ledger.sync_ledger_state(_tables(spark, root).sync_ledger)


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    return ledger.data_freshness(_tables(spark, root).sync_ledger)


def changed_since(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return sync.changed_since(t.api_pages, t.sync_ledger)


# Merges and syncs ---------------------------------------------------------------

def _stored(t: Tables, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in (names or sync.TABLES)}


def _merged_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Merge the landed pages into one stored table and write it to a new folder.

    Only the feeds that the table needs are parsed, once, into a staging table in the
    same folder; the merge then starts from that table instead of the raw text.
    """
    t = _tables(spark, root)
    store = Store(spark, new_run_dir(spark, name))
    needed = [name, "pull_requests"] if name == "comments" else [name]
    feeds = [feed for table in needed for feed in sync.TABLE_FEEDS[table]]
    checked = sync.stage_records(t.api_pages, f"{store.folder}/_staging/records", feeds)
    valid = checked.where(F.size("reasons") == 0)
    store.write(name, sync.merge_pages(_stored(t, needed), valid, [name])[name])
    return store.read(name)


def upsert_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    return _merged_table(spark, root, "pull_requests").select(
        "id", "repo", "number", "state", "updated_at", "title", "additions", "deletions", "pr_type",
        "is_breaking_change")


def upsert_issues(spark: SparkSession, root: str) -> DataFrame:
    return _merged_table(spark, root, "issues").select(
        "id", "repo", "number", "state", "updated_at", "closed_at", "comments_count", "issue_type", "priority")


def upsert_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _merged_table(spark, root, "reviews").select(
        "id", "repo", "pr_number", "reviewer_login", "state", "submitted_at")


def upsert_comments(spark: SparkSession, root: str) -> DataFrame:
    return _merged_table(spark, root, "comments").select(
        "id", "repo", "issue_number", "pr_number", "comment_type", "updated_at", "body")


def upsert_releases(spark: SparkSession, root: str) -> DataFrame:
    return _merged_table(spark, root, "releases").select(
        "id", "repo", "tag_name", "created_at", "draft", "prerelease", "is_breaking")


def full_sync(spark: SparkSession, root: str) -> DataFrame:
    """Full load of every landed page; tables, quarantine and ledger go to a new folder."""
    t = _tables(spark, root)
    return sync.full_sync(spark, t.api_pages, _stored(t), t.sync_ledger, new_run_dir(spark, "full-sync"))


def refresh_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """From new files to figures: a full load into a new folder, then the report of its tables."""
    t = _tables(spark, root)
    folder = new_run_dir(spark, "refresh")
    sync.full_sync(spark, t.api_pages, _stored(t), t.sync_ledger, folder)
    store = Store(spark, folder)
    tables = [store.read(name) for name in ("pull_requests", "issues", "comments", "reviews", "releases")]
    return scorecards.health_report(*tables, as_of=as_of)


def incremental_sync(spark: SparkSession, root: str) -> DataFrame:
    """Incremental load from the stored cursors; output goes to a new folder."""
    t = _tables(spark, root)
    return sync.incremental_sync(spark, t.api_pages, _stored(t), t.sync_ledger,
                                 new_run_dir(spark, "incremental-sync"))


# Flat text layout -------------------------------------------------------------

def export_flat_table(spark: SparkSession, root: str) -> DataFrame:
    """The PR table in flat text form, written as CSV under the shared folder."""
    out = new_run_dir(spark, "flat-pull-requests")
    flat.write_flat_table(flat.export_flat_table(_tables(spark, root).pull_requests), out)
    return flat.read_flat_table(spark, out).select("id", "repo", "labels", "assignees", "created_at", "merged_at") \
        .withColumn("id", F.col("id").cast("bigint"))
