"""Per-repository metrics over a look-back window.

Windowed metrics describe items created in the window by their current state:
``created_at >= as_of - days`` with no upper bound, ``days=None`` meaning all
time. Every scalar metric returns one row per repository present in its input
tables, windowed or not, zero-filled. Presence and the windowed counts come from
one conditional aggregation over each table, so each table is scanned once and
only partial aggregates are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions import classify
from repopulse.functions.time import (
    as_utc, cutoff_midnight, days_between, keep_since, since, window_start,
)
from repopulse.operators.stats import exact_median

DEFAULT_DAYS = 30


def _state(value: str) -> Column:
    return F.coalesce(F.col("state") == F.lit(value), F.lit(False))


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part * F.lit(100.0), whole.cast("double")), F.lit(0.0))


def scan_window(pull_requests: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``id, repo, number, created_at`` of pull requests created in the window."""
    start = window_start(as_of, days)
    return keep_since(pull_requests, "created_at", start).select("id", "repo", "number", "created_at")


def contributors(pull_requests: DataFrame, issues: DataFrame, comments: DataFrame,
                 reviews: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, login``: distinct authors, commenters and reviewers active in the window."""
    start = window_start(as_of, days)
    logins = (
        keep_since(pull_requests, "created_at", start).select("repo", F.col("user_login").alias("login"))
        .unionByName(keep_since(issues, "created_at", start).select("repo", F.col("user_login").alias("login")))
        .unionByName(keep_since(comments, "created_at", start).select("repo", F.col("user_login").alias("login")))
        .unionByName(keep_since(reviews, "submitted_at", start).select("repo", F.col("reviewer_login").alias("login")))
    )
    return logins.where(F.col("login").isNotNull()).distinct()


def active_items(pull_requests: DataFrame, issues: DataFrame, as_of=None,
                 days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, open_prs, open_issues, total`` among items created in the window."""
    start = window_start(as_of, days)
    rows = pull_requests.select(
        "repo", (since("created_at", start) & _state("open")).alias("_pr"), F.lit(False).alias("_is"),
    ).unionByName(issues.select(
        "repo", F.lit(False).alias("_pr"), (since("created_at", start) & _state("open")).alias("_is"),
    ))
    agg = rows.groupBy("repo").agg(F.count_if("_pr").alias("open_prs"), F.count_if("_is").alias("open_issues"))
    return agg.withColumn("total", F.col("open_prs") + F.col("open_issues"))


def community_engagement(pull_requests: DataFrame, issues: DataFrame, comments: DataFrame,
                         reviews: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, unique_contributors, total_engagements`` in the window.

    Two partial aggregations: per (repo, login), then per repo, so a busy
    repository never lands in one task before being combined.
    """
    start = window_start(as_of, days)
    rows = (
        pull_requests.select("repo", F.col("user_login").alias("login"), since("created_at", start).alias("_w"))
        .unionByName(issues.select("repo", F.col("user_login").alias("login"), since("created_at", start).alias("_w")))
        .unionByName(comments.select("repo", F.col("user_login").alias("login"), since("created_at", start).alias("_w")))
        .unionByName(reviews.select("repo", F.col("reviewer_login").alias("login"), since("submitted_at", start).alias("_w")))
    )
    per_login = rows.groupBy("repo", "login").agg(F.count_if("_w").alias("_n"))
    return per_login.groupBy("repo").agg(
        F.count_if(F.col("login").isNotNull() & (F.col("_n") > 0)).alias("unique_contributors"),
        F.sum("_n").alias("total_engagements"),
    )


def throughput(pull_requests: DataFrame, issues: DataFrame, as_of=None,
               days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, throughput``: windowed closed issues plus windowed merged PRs."""
    start = window_start(as_of, days)
    rows = pull_requests.select("repo", (since("created_at", start) & _state("merged")).alias("_done")).unionByName(
        issues.select("repo", (since("created_at", start) & _state("closed")).alias("_done"))
    )
    return rows.groupBy("repo").agg(F.count_if("_done").alias("throughput"))


def release_totals(releases: DataFrame, pull_requests: DataFrame, as_of=None,
                   days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, releases, churn``: windowed releases and windowed merged PRs."""
    start = window_start(as_of, days)
    rows = releases.select("repo", since("created_at", start).alias("_rel"), F.lit(False).alias("_mrg")).unionByName(
        pull_requests.select("repo", F.lit(False).alias("_rel"), (since("created_at", start) & _state("merged")).alias("_mrg"))
    )
    return rows.groupBy("repo").agg(F.count_if("_rel").alias("releases"), F.count_if("_mrg").alias("churn"))


def merge_times(pull_requests: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, number, merge_time_days`` for windowed PRs with a merge time."""
    start = window_start(as_of, days)
    return keep_since(pull_requests, "created_at", start).where(F.col("merged_at").isNotNull()).select(
        "repo", "number", days_between("created_at", "merged_at").alias("merge_time_days"))


def pr_sizes(pull_requests: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, number, size = additions + deletions`` (null if either is null)."""
    start = window_start(as_of, days)
    return keep_since(pull_requests, "created_at", start).select(
        "repo", "number", (F.col("additions") + F.col("deletions")).alias("size"))


def open_issue_ages(issues: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, number, age_days`` at ``as_of`` of windowed open issues."""
    start = window_start(as_of, days)
    return keep_since(issues, "created_at", start).where(_state("open")).select(
        "repo", "number", days_between(F.col("created_at"), F.lit(as_utc(as_of))).alias("age_days"))


def issue_close_days(issues: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, number, close_days`` of windowed closed issues with a close time."""
    start = window_start(as_of, days)
    return keep_since(issues, "created_at", start).where(_state("closed") & F.col("closed_at").isNotNull()).select(
        "repo", "number", days_between("created_at", "closed_at").alias("close_days"))


def median_per_repo(repos: DataFrame, values: DataFrame, value: str, out: str) -> DataFrame:
    """Exact median of ``value`` for every repo in ``repos``; 0.0 when it has none."""
    med = exact_median(values, ["repo"], value, out)
    return repos.join(med, "repo", "left").select("repo", F.coalesce(F.col(out), F.lit(0.0)).alias(out))


def _repos(df: DataFrame) -> DataFrame:
    return df.select("repo").distinct()


def median_merge_time(pull_requests: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, median_merge_days``."""
    return median_per_repo(_repos(pull_requests), merge_times(pull_requests, as_of, days),
                           "merge_time_days", "median_merge_days")


def median_issue_close_time(issues: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, median_close_days``."""
    return median_per_repo(_repos(issues), issue_close_days(issues, as_of, days), "close_days", "median_close_days")


def pr_merge_rate(pull_requests: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, merge_rate, total_merged, total_prs``; open and draft PRs count in the total."""
    start = window_start(as_of, days)
    w = since("created_at", start)
    agg = pull_requests.groupBy("repo").agg(
        F.count_if(w & _state("merged")).alias("total_merged"), F.count_if(w).alias("total_prs"))
    return agg.select("repo", _ratio(F.col("total_merged"), F.col("total_prs")).alias("merge_rate"),
                      "total_merged", "total_prs")


def pr_backlog(pull_requests: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, pr_backlog``: windowed PRs still open."""
    start = window_start(as_of, days)
    return pull_requests.groupBy("repo").agg(
        F.count_if(since("created_at", start) & _state("open")).alias("pr_backlog"))


def issue_close_rate(issues: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, close_rate, total_closed, total_issues``."""
    start = window_start(as_of, days)
    w = since("created_at", start)
    agg = issues.groupBy("repo").agg(
        F.count_if(w & _state("closed")).alias("total_closed"), F.count_if(w).alias("total_issues"))
    return agg.select("repo", _ratio(F.col("total_closed"), F.col("total_issues")).alias("close_rate"),
                      "total_closed", "total_issues")


def issue_backlog(issues: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, issue_backlog``: windowed issues still open."""
    start = window_start(as_of, days)
    return issues.groupBy("repo").agg(F.count_if(since("created_at", start) & _state("open")).alias("issue_backlog"))


def open_issue_types(issues: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, issue_type, count`` of windowed open issues, largest first."""
    start = window_start(as_of, days)
    open_issues = keep_since(issues, "created_at", start).where(_state("open"))
    return (open_issues.groupBy("repo", classify.issue_type().alias("issue_type"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("repo", F.desc("count"), "issue_type"))


def pr_state_summary(pull_requests: DataFrame, as_of=None, days: float | None = None) -> DataFrame:
    """``repo, total, open, closed, merged`` since midnight of the cutoff day (all time by default)."""
    c = since("created_at", cutoff_midnight(as_of, days))
    return pull_requests.groupBy("repo").agg(
        F.count_if(c).alias("total"),
        F.count_if(c & _state("open")).alias("open"),
        F.count_if(c & _state("closed")).alias("closed"),
        F.count_if(c & _state("merged")).alias("merged"),
    )


def issue_state_summary(issues: DataFrame, as_of=None, days: float | None = None) -> DataFrame:
    """``repo, total, open, closed`` since midnight of the cutoff day (all time by default)."""
    c = since("created_at", cutoff_midnight(as_of, days))
    return issues.groupBy("repo").agg(
        F.count_if(c).alias("total"),
        F.count_if(c & _state("open")).alias("open"),
        F.count_if(c & _state("closed")).alias("closed"),
    )


def table_stats(pull_requests: DataFrame, issues: DataFrame, reviews: DataFrame,
                comments: DataFrame, releases: DataFrame) -> DataFrame:
    """Row counts of the five tables and first/last PR and issue creation, per repo."""
    def tag(df: DataFrame, kind: str, ts: str | None) -> DataFrame:
        t = F.col(ts) if ts else F.lit(None).cast("timestamp")
        return df.select("repo", F.lit(kind).alias("_k"), t.alias("_t"))

    rows = (tag(pull_requests, "pr", "created_at").unionByName(tag(issues, "issue", "created_at"))
            .unionByName(tag(reviews, "review", None)).unionByName(tag(comments, "comment", None))
            .unionByName(tag(releases, "release", None)))
    k = F.col("_k")
    return rows.groupBy("repo").agg(
        F.count_if(k == "pr").alias("prs"),
        F.count_if(k == "issue").alias("issues"),
        F.count_if(k == "review").alias("reviews"),
        F.count_if(k == "comment").alias("comments"),
        F.count_if(k == "release").alias("releases"),
        F.min(F.when(k == "pr", F.col("_t"))).alias("pr_first_created"),
        F.max(F.when(k == "pr", F.col("_t"))).alias("pr_last_created"),
        F.min(F.when(k == "issue", F.col("_t"))).alias("issue_first_created"),
        F.max(F.when(k == "issue", F.col("_t"))).alias("issue_last_created"),
    )


# Reference SQL (DuckDB) for the default window: as_of 2026-07-01 UTC, 30 days.
SQL_AS_OF = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
SQL_START_30 = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"

SCAN_WINDOW_SQL = f"""
SELECT id, repo, number, timezone('UTC', created_at) AS created_at
FROM pull_requests WHERE created_at >= {SQL_START_30}"""

CONTRIBUTORS_SQL = f"""
SELECT DISTINCT repo, login FROM (
  SELECT repo, user_login AS login FROM pull_requests WHERE created_at >= {SQL_START_30}
  UNION ALL SELECT repo, user_login FROM issues WHERE created_at >= {SQL_START_30}
  UNION ALL SELECT repo, user_login FROM comments WHERE created_at >= {SQL_START_30}
  UNION ALL SELECT repo, reviewer_login FROM reviews WHERE submitted_at >= {SQL_START_30}
) WHERE login IS NOT NULL"""

ACTIVE_ITEMS_SQL = f"""
WITH r AS (SELECT repo FROM pull_requests UNION SELECT repo FROM issues),
p AS (SELECT repo, count(*) AS n FROM pull_requests WHERE created_at >= {SQL_START_30} AND state = 'open' GROUP BY repo),
i AS (SELECT repo, count(*) AS n FROM issues WHERE created_at >= {SQL_START_30} AND state = 'open' GROUP BY repo)
SELECT r.repo, coalesce(p.n, 0)::BIGINT AS open_prs, coalesce(i.n, 0)::BIGINT AS open_issues,
       (coalesce(p.n, 0) + coalesce(i.n, 0))::BIGINT AS total
FROM r LEFT JOIN p USING (repo) LEFT JOIN i USING (repo)"""

COMMUNITY_ENGAGEMENT_SQL = f"""
WITH w AS (
  SELECT repo, user_login AS login FROM pull_requests WHERE created_at >= {SQL_START_30}
  UNION ALL SELECT repo, user_login FROM issues WHERE created_at >= {SQL_START_30}
  UNION ALL SELECT repo, user_login FROM comments WHERE created_at >= {SQL_START_30}
  UNION ALL SELECT repo, reviewer_login FROM reviews WHERE submitted_at >= {SQL_START_30}),
r AS (SELECT repo FROM pull_requests UNION SELECT repo FROM issues UNION SELECT repo FROM comments
      UNION SELECT repo FROM reviews),
a AS (SELECT repo, count(DISTINCT login) AS u, count(*) AS e FROM w GROUP BY repo)
SELECT r.repo, coalesce(a.u, 0)::BIGINT AS unique_contributors, coalesce(a.e, 0)::BIGINT AS total_engagements
FROM r LEFT JOIN a USING (repo)"""

THROUGHPUT_SQL = f"""
WITH r AS (SELECT repo FROM pull_requests UNION SELECT repo FROM issues),
d AS (SELECT repo FROM pull_requests WHERE created_at >= {SQL_START_30} AND state = 'merged'
      UNION ALL SELECT repo FROM issues WHERE created_at >= {SQL_START_30} AND state = 'closed')
SELECT r.repo, (SELECT count(*) FROM d WHERE d.repo = r.repo)::BIGINT AS throughput FROM r"""

RELEASE_TOTALS_SQL = f"""
WITH r AS (SELECT repo FROM pull_requests UNION SELECT repo FROM releases)
SELECT r.repo,
  (SELECT count(*) FROM releases x WHERE x.repo = r.repo AND x.created_at >= {SQL_START_30})::BIGINT AS releases,
  (SELECT count(*) FROM pull_requests p WHERE p.repo = r.repo AND p.created_at >= {SQL_START_30}
     AND p.state = 'merged')::BIGINT AS churn
FROM r"""

MERGE_TIMES_SQL = f"""
SELECT repo, number, (epoch_us(merged_at) - epoch_us(created_at)) / 86400e6 AS merge_time_days
FROM pull_requests WHERE created_at >= {SQL_START_30} AND merged_at IS NOT NULL"""

PR_SIZES_SQL = f"""
SELECT repo, number, additions + deletions AS size FROM pull_requests WHERE created_at >= {SQL_START_30}"""

OPEN_ISSUE_AGES_SQL = f"""
SELECT repo, number, (epoch_us({SQL_AS_OF}) - epoch_us(created_at)) / 86400e6 AS age_days
FROM issues WHERE created_at >= {SQL_START_30} AND state = 'open'"""

MEDIAN_MERGE_TIME_SQL = f"""
SELECT r.repo, coalesce(m.v, 0.0) AS median_merge_days
FROM (SELECT DISTINCT repo FROM pull_requests) r LEFT JOIN (
  SELECT repo, median((epoch_us(merged_at) - epoch_us(created_at)) / 86400e6) AS v FROM pull_requests
  WHERE created_at >= {SQL_START_30} AND merged_at IS NOT NULL GROUP BY repo) m USING (repo)"""

MEDIAN_ISSUE_CLOSE_TIME_SQL = f"""
SELECT r.repo, coalesce(m.v, 0.0) AS median_close_days
FROM (SELECT DISTINCT repo FROM issues) r LEFT JOIN (
  SELECT repo, median((epoch_us(closed_at) - epoch_us(created_at)) / 86400e6) AS v FROM issues
  WHERE created_at >= {SQL_START_30} AND state = 'closed' AND closed_at IS NOT NULL GROUP BY repo) m USING (repo)"""

PR_MERGE_RATE_SQL = f"""
SELECT repo,
  coalesce(100.0::DOUBLE * count(*) FILTER (WHERE created_at >= {SQL_START_30} AND state = 'merged')
           / nullif(count(*) FILTER (WHERE created_at >= {SQL_START_30}), 0), 0.0) AS merge_rate,
  count(*) FILTER (WHERE created_at >= {SQL_START_30} AND state = 'merged')::BIGINT AS total_merged,
  count(*) FILTER (WHERE created_at >= {SQL_START_30})::BIGINT AS total_prs
FROM pull_requests GROUP BY repo"""

PR_BACKLOG_SQL = f"""
SELECT repo, count(*) FILTER (WHERE created_at >= {SQL_START_30} AND state = 'open')::BIGINT AS pr_backlog
FROM pull_requests GROUP BY repo"""

ISSUE_CLOSE_RATE_SQL = f"""
SELECT repo,
  coalesce(100.0::DOUBLE * count(*) FILTER (WHERE created_at >= {SQL_START_30} AND state = 'closed')
           / nullif(count(*) FILTER (WHERE created_at >= {SQL_START_30}), 0), 0.0) AS close_rate,
  count(*) FILTER (WHERE created_at >= {SQL_START_30} AND state = 'closed')::BIGINT AS total_closed,
  count(*) FILTER (WHERE created_at >= {SQL_START_30})::BIGINT AS total_issues
FROM issues GROUP BY repo"""

ISSUE_BACKLOG_SQL = f"""
SELECT repo, count(*) FILTER (WHERE created_at >= {SQL_START_30} AND state = 'open')::BIGINT AS issue_backlog
FROM issues GROUP BY repo"""

PR_STATE_SUMMARY_SQL = """
SELECT repo, count(*)::BIGINT AS total, count(*) FILTER (WHERE state = 'open')::BIGINT AS open,
       count(*) FILTER (WHERE state = 'closed')::BIGINT AS closed,
       count(*) FILTER (WHERE state = 'merged')::BIGINT AS merged
FROM pull_requests GROUP BY repo"""

ISSUE_STATE_SUMMARY_SQL = """
SELECT repo, count(*)::BIGINT AS total, count(*) FILTER (WHERE state = 'open')::BIGINT AS open,
       count(*) FILTER (WHERE state = 'closed')::BIGINT AS closed
FROM issues GROUP BY repo"""

TABLE_STATS_SQL = """
WITH r AS (SELECT repo FROM pull_requests UNION SELECT repo FROM issues UNION SELECT repo FROM reviews
           UNION SELECT repo FROM comments UNION SELECT repo FROM releases)
SELECT r.repo,
  (SELECT count(*) FROM pull_requests x WHERE x.repo = r.repo)::BIGINT AS prs,
  (SELECT count(*) FROM issues x WHERE x.repo = r.repo)::BIGINT AS issues,
  (SELECT count(*) FROM reviews x WHERE x.repo = r.repo)::BIGINT AS reviews,
  (SELECT count(*) FROM comments x WHERE x.repo = r.repo)::BIGINT AS comments,
  (SELECT count(*) FROM releases x WHERE x.repo = r.repo)::BIGINT AS releases,
  (SELECT timezone('UTC', min(created_at)) FROM pull_requests x WHERE x.repo = r.repo) AS pr_first_created,
  (SELECT timezone('UTC', max(created_at)) FROM pull_requests x WHERE x.repo = r.repo) AS pr_last_created,
  (SELECT timezone('UTC', min(created_at)) FROM issues x WHERE x.repo = r.repo) AS issue_first_created,
  (SELECT timezone('UTC', max(created_at)) FROM issues x WHERE x.repo = r.repo) AS issue_last_created
FROM r"""

OPEN_ISSUE_TYPES_SQL_TEMPLATE = """
SELECT repo, {issue_type} AS issue_type, count(*)::BIGINT AS count FROM issues
WHERE created_at >= {start} AND state = 'open' GROUP BY ALL"""
