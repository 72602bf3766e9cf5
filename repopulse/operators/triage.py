"""A worklist of open issues: what they are, whether anyone answered, and what may have settled them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import classify
from repopulse.functions.time import as_utc, days_between
from repopulse.operators.enrich import ISSUE_TYPE_SQL_CASE, PRIORITY_SQL_CASE, issue_references


def issue_triage(issues: DataFrame, comments: DataFrame, pull_requests: DataFrame, as_of=None) -> DataFrame:
    """Every open issue with type, priority, age, first answer and merged pull requests that refer to it.

    ``first_response_at`` is the earliest comment by anyone, null when unanswered.
    ``merged_prs`` holds the numbers of merged pull requests of the same repository whose
    text links the issue, ascending. Both are combined per issue number before the join.
    """
    answers = comments.where("pr_number IS NULL AND issue_number IS NOT NULL").groupBy(
        "repo", F.col("issue_number").alias("number")).agg(F.min("created_at").alias("first_response_at"))
    links = issue_references(pull_requests.where(F.col("state") == "merged")).groupBy(
        "repo", F.col("referenced_number").cast("bigint").alias("_issue")).agg(F.sort_array(F.collect_set("number")).alias("merged_prs"))
    links = links.withColumnRenamed("_issue", "number")
    worklist = issues.where(F.col("state") == "open").select(
        "id", "repo", "number", classify.issue_type().alias("issue_type"), classify.priority().alias("priority"),
        days_between("created_at", F.lit(as_utc(as_of))).alias("age_days"))
    return worklist.join(answers, ["repo", "number"], "left").join(links, ["repo", "number"], "left").select(
        "id", "repo", "number", "issue_type", "priority", "age_days", "first_response_at",
        F.coalesce("merged_prs", F.array().cast("array<bigint>")).alias("merged_prs"))


# Reference SQL (DuckDB), as_of 2026-07-01 UTC; without the references, which plain Python checks.
ISSUE_TRIAGE_SQL = f"""
SELECT id, repo, number, {ISSUE_TYPE_SQL_CASE} AS issue_type, {PRIORITY_SQL_CASE} AS priority,
  (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(created_at)) / 86400e6 AS age_days,
  (SELECT timezone('UTC', min(c.created_at)) FROM comments c
   WHERE c.repo = issues.repo AND c.issue_number = issues.number AND c.pr_number IS NULL) AS first_response_at
FROM issues WHERE state = 'open'"""
