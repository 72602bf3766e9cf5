"""First responses to pull requests and issues.

Responses are aggregated to the earliest time per ``(repo, number)`` first (a
partial aggregation), then joined to the items on that same key: no per-item
rescans and no join on ``repo`` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.time import days_between, keep_since, window_start
from repopulse.operators.metrics import DEFAULT_DAYS, _repos, median_per_repo

IGNORED_LOGINS = ("changeset-bot",)


def pr_responses(comments: DataFrame, reviews: DataFrame, ignored_logins=IGNORED_LOGINS) -> DataFrame:
    """``repo, number, ts``: PR comments and reviews, minus the ignored logins."""
    resp = comments.where(F.col("pr_number").isNotNull()).select(
        "repo", F.col("pr_number").alias("number"), F.col("created_at").alias("ts"),
        F.col("user_login").alias("login"),
    ).unionByName(reviews.select(
        "repo", F.col("pr_number").alias("number"), F.col("submitted_at").alias("ts"),
        F.col("reviewer_login").alias("login"),
    ))
    if ignored_logins:
        resp = resp.where(F.coalesce(~F.col("login").isin(list(ignored_logins)), F.lit(True)))
    return resp.select("repo", "number", "ts")


def issue_responses(comments: DataFrame) -> DataFrame:
    """``repo, number, ts``: issue comments by anyone."""
    return comments.where(F.col("issue_number").isNotNull()).select(
        "repo", F.col("issue_number").alias("number"), F.col("created_at").alias("ts"))


def _first_response(items: DataFrame, responses: DataFrame) -> DataFrame:
    first = responses.groupBy("repo", "number").agg(F.min("ts").alias("first_response_at"))
    return items.join(first, ["repo", "number"]).select(
        "repo", "number", "first_response_at",
        days_between("created_at", "first_response_at").alias("response_days"),
    )


def pr_first_response(pull_requests: DataFrame, comments: DataFrame, reviews: DataFrame, as_of=None,
                      days: float | None = DEFAULT_DAYS, ignored_logins=IGNORED_LOGINS) -> DataFrame:
    """``repo, number, first_response_at, response_days`` for answered windowed PRs."""
    start = window_start(as_of, days)
    items = keep_since(pull_requests, "created_at", start).select("repo", "number", "created_at")
    resp = pr_responses(keep_since(comments, "created_at", start), keep_since(reviews, "submitted_at", start),
                        ignored_logins)
    return _first_response(items, resp)


def issue_first_response(issues: DataFrame, comments: DataFrame, as_of=None,
                         days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, number, first_response_at, response_days`` for answered windowed issues."""
    start = window_start(as_of, days)
    items = keep_since(issues, "created_at", start).select("repo", "number", "created_at")
    return _first_response(items, issue_responses(keep_since(comments, "created_at", start)))


def median_pr_first_response(pull_requests: DataFrame, comments: DataFrame, reviews: DataFrame,
                             as_of=None, days: float | None = DEFAULT_DAYS,
                             ignored_logins=IGNORED_LOGINS) -> DataFrame:
    """``repo, median_pr_response_days``; negative delays included, 0.0 when none."""
    values = pr_first_response(pull_requests, comments, reviews, as_of, days, ignored_logins)
    return median_per_repo(_repos(pull_requests), values, "response_days", "median_pr_response_days")


def median_issue_first_response(issues: DataFrame, comments: DataFrame, as_of=None,
                                days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, median_issue_response_days``; 0.0 when none."""
    values = issue_first_response(issues, comments, as_of, days)
    return median_per_repo(_repos(issues), values, "response_days", "median_issue_response_days")


def mark_first_responses(pull_requests: DataFrame, issues: DataFrame, comments: DataFrame, reviews: DataFrame,
                         ignored_logins=IGNORED_LOGINS) -> dict[str, DataFrame]:
    """The tables with ``first_response_at`` of items and ``is_first_response`` of comments filled.

    Replies are those of :func:`pr_responses` and :func:`issue_responses` to the item
    itself, whenever they were written. A comment is the first response when no reply
    to its item is earlier and no comment of the same time has a smaller id; a review
    of the same time takes nothing from it. Each comment is looked up by its own id
    among the first ones, so an item with many comments never gathers in one task.
    """
    on_pr = F.col("pr_number").isNotNull()
    counted = ~on_pr | F.coalesce(~F.col("user_login").isin(list(ignored_logins)), F.lit(True))
    number = F.coalesce("pr_number", "issue_number")
    replies = comments.where(counted & number.isNotNull()).select(
        "repo", on_pr.alias("on_pr"), number.alias("number"), F.col("created_at").alias("ts"), "id"
    ).unionByName(pr_responses(comments.limit(0), reviews, ignored_logins).select(
        "repo", F.lit(True).alias("on_pr"), "number", "ts", F.lit(None).cast("bigint").alias("id")))
    comment = F.when(F.col("id").isNotNull(), F.struct("ts", "id"))
    first = replies.groupBy("repo", "on_pr", "number").agg(F.min("ts").alias("at"), F.min(comment).alias("comment"))

    def answered(items: DataFrame, is_pr: bool) -> DataFrame:
        times = first.where(F.col("on_pr") == is_pr).select("repo", "number", F.col("at").alias("_at"))
        joined = items.join(times, ["repo", "number"], "left").withColumn("first_response_at", F.col("_at"))
        return joined.select(items.columns)

    marks = first.where(F.col("comment.ts") == F.col("at")).select("repo", "comment.id", F.lit(True).alias("_first"))
    marked = comments.join(marks, ["repo", "id"], "left").withColumn(
        "is_first_response", F.coalesce("_first", F.lit(False)))
    return {"pull_requests": answered(pull_requests, True), "issues": answered(issues, False),
            "comments": marked.select(comments.columns)}


# Reference SQL (DuckDB) for the default window: as_of 2026-07-01 UTC, 30 days.
_START = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"
_PR_RESPONSES = f"""
  SELECT repo, pr_number AS number, created_at AS ts, user_login AS login FROM comments
  WHERE pr_number IS NOT NULL AND created_at >= {_START}
  UNION ALL SELECT repo, pr_number, submitted_at, reviewer_login FROM reviews WHERE submitted_at >= {_START}"""

PR_FIRST_RESPONSE_SQL = f"""
SELECT p.repo, p.number, timezone('UTC', min(x.ts)) AS first_response_at,
       (epoch_us(min(x.ts)) - epoch_us(p.created_at)) / 86400e6 AS response_days
FROM pull_requests p JOIN ({_PR_RESPONSES}) x ON x.repo = p.repo AND x.number = p.number
WHERE p.created_at >= {_START} AND x.login IS DISTINCT FROM 'changeset-bot'
GROUP BY p.id, p.repo, p.number, p.created_at"""

ISSUE_FIRST_RESPONSE_SQL = f"""
SELECT i.repo, i.number, timezone('UTC', min(c.created_at)) AS first_response_at,
       (epoch_us(min(c.created_at)) - epoch_us(i.created_at)) / 86400e6 AS response_days
FROM issues i JOIN comments c ON c.repo = i.repo AND c.issue_number = i.number AND c.created_at >= {_START}
WHERE i.created_at >= {_START}
GROUP BY i.id, i.repo, i.number, i.created_at"""

MEDIAN_PR_FIRST_RESPONSE_SQL = f"""
SELECT r.repo, coalesce(median(f.response_days), 0.0) AS median_pr_response_days
FROM (SELECT DISTINCT repo FROM pull_requests) r LEFT JOIN ({PR_FIRST_RESPONSE_SQL}) f USING (repo)
GROUP BY r.repo"""

MEDIAN_ISSUE_FIRST_RESPONSE_SQL = f"""
SELECT r.repo, coalesce(median(f.response_days), 0.0) AS median_issue_response_days
FROM (SELECT DISTINCT repo FROM issues) r LEFT JOIN ({ISSUE_FIRST_RESPONSE_SQL}) f USING (repo)
GROUP BY r.repo"""

MARK_FIRST_RESPONSES_SQL = """
WITH replies AS (
  SELECT repo, pr_number AS number, true AS on_pr, created_at AS ts, id FROM comments
  WHERE pr_number IS NOT NULL AND user_login IS DISTINCT FROM 'changeset-bot'
  UNION ALL SELECT repo, pr_number, true, submitted_at, NULL FROM reviews WHERE reviewer_login IS DISTINCT FROM 'changeset-bot'
  UNION ALL SELECT repo, issue_number, false, created_at, id FROM comments WHERE pr_number IS NULL AND issue_number IS NOT NULL),
ranked AS (
  SELECT id, repo, rank() OVER (PARTITION BY repo, on_pr, number ORDER BY ts) = 1
    AND row_number() OVER (PARTITION BY repo, on_pr, number, id IS NULL ORDER BY ts, id) = 1 AS is_first
  FROM replies)
SELECT 'pull_requests' AS table_name, id, repo,
  (SELECT timezone('UTC', min(ts)) FROM replies r WHERE on_pr AND r.repo = p.repo AND r.number = p.number) AS first_response_at,
  NULL::BOOLEAN AS is_first_response FROM pull_requests p
UNION ALL SELECT 'issues', id, repo,
  (SELECT timezone('UTC', min(ts)) FROM replies r WHERE NOT on_pr AND r.repo = i.repo AND r.number = i.number), NULL
FROM issues i
UNION ALL SELECT 'comments', c.id, c.repo, NULL, coalesce(r.is_first, false)
FROM comments c LEFT JOIN ranked r ON r.id = c.id AND r.repo = c.repo"""
