"""Spark schemas of the stored tables, the sync ledger and the landing table."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _B, _TS = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType()
_ARR = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PULL_REQUESTS = _schema(
    ("id", _L), ("repo", _S), ("number", _L), ("title", _S), ("body", _S), ("state", _S),
    ("created_at", _TS), ("updated_at", _TS), ("closed_at", _TS), ("merged_at", _TS),
    ("user_login", _S), ("user_type", _S), ("base_branch", _S), ("head_branch", _S),
    ("additions", _L), ("deletions", _L), ("changed_files", _L), ("commits_count", _L),
    ("labels", _ARR), ("assignees", _ARR), ("draft", _B), ("mergeable", _B),
    ("first_response_at", _TS), ("last_fetched_at", _TS),
)

ISSUES = _schema(
    ("id", _L), ("repo", _S), ("number", _L), ("title", _S), ("body", _S), ("state", _S),
    ("created_at", _TS), ("updated_at", _TS), ("closed_at", _TS), ("user_login", _S),
    ("user_type", _S), ("assignee_login", _S), ("labels", _ARR), ("comments_count", _L),
    ("first_response_at", _TS), ("is_external_user", _B), ("last_fetched_at", _TS),
)

REVIEWS = _schema(
    ("id", _L), ("repo", _S), ("pr_number", _L), ("reviewer_login", _S), ("state", _S),
    ("submitted_at", _TS), ("body", _S), ("commit_sha", _S), ("last_fetched_at", _TS),
)

COMMENTS = _schema(
    ("id", _L), ("repo", _S), ("issue_number", _L), ("pr_number", _L), ("user_login", _S),
    ("body", _S), ("created_at", _TS), ("updated_at", _TS), ("comment_type", _S),
    ("is_first_response", _B), ("last_fetched_at", _TS),
)

RELEASES = _schema(
    ("id", _L), ("repo", _S), ("tag_name", _S), ("name", _S), ("body", _S),
    ("created_at", _TS), ("published_at", _TS), ("draft", _B), ("prerelease", _B),
    ("author_login", _S), ("tarball_url", _S), ("zipball_url", _S), ("last_fetched_at", _TS),
)

SYNC_LEDGER = _schema(
    ("entry_id", _L), ("repo", _S), ("key", _S), ("value", _S), ("updated_at", _TS),
)

API_PAGES = _schema(("path", _S), ("landed_at", _TS), ("content", _S))

# Columns the merge adds to the stored tables: the classifications of each row.
PULL_REQUEST_ENRICHMENT = _schema(("pr_type", _S), ("is_breaking_change", _B))
ISSUE_ENRICHMENT = _schema(("issue_type", _S), ("priority", _S))
RELEASE_ENRICHMENT = _schema(("is_breaking", _B))

STORED = {
    "pull_requests": PULL_REQUESTS,
    "issues": ISSUES,
    "reviews": REVIEWS,
    "comments": COMMENTS,
    "releases": RELEASES,
}
