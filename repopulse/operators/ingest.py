"""Validation and normalization of landed API records into typed rows.

Records come from :func:`repopulse.sources.api_pages.landed_records` as VARIANT
values. Validation lists, per record, the required fields that are absent, null,
of the wrong JSON type or (for times) not ISO-8601; a bad record is quarantined
with its reasons while the rest of its page loads. Normalizers flatten the
nested API shapes into the stored columns. Everything is column expressions on
one pass over the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions import classify
from repopulse.functions import json as J
from repopulse.functions.time import parse_api_time
from repopulse.sources.api_pages import landed_records

# Required fields per feed, in the order reasons are reported.
REQUIRED_FIELDS = {
    "pulls": ["id", "number", "title", "state", "created_at", "updated_at", "user.login", "base.ref", "head.ref"],
    "pull_detail": ["id", "number", "title", "state", "created_at", "updated_at", "user.login", "base.ref", "head.ref"],
    "issues": ["id", "number", "title", "state", "created_at", "updated_at", "user.login"],
    "reviews": ["id", "user.login", "state", "submitted_at"],
    "comments": ["id", "issue_url", "user.login", "body", "created_at", "updated_at"],
    "releases": ["id", "tag_name", "created_at"],
}
_INTEGER_FIELDS = {"id", "number"}
_TIME_FIELDS = {"created_at", "updated_at", "submitted_at"}


def _time(rec: Column, path: str) -> Column:
    return parse_api_time(J.text(rec, path))


def _parent_number(rec: Column) -> Column:
    return F.substring_index(J.text(rec, "$.issue_url"), "/", -1).try_cast("bigint")


def _field_ok(rec: Column, field: str) -> Column:
    path = "$." + field
    if field in _INTEGER_FIELDS:
        return J.is_integer(rec, path)
    if field == "issue_url":  # its last part is the number of the comment's parent
        return F.coalesce(J.is_string(rec, path) & _parent_number(rec).isNotNull(), F.lit(False))
    if field in _TIME_FIELDS:
        return F.coalesce(_time(rec, path).isNotNull(), F.lit(False))
    return J.is_string(rec, path)


def _reasons(rec: Column, feed: Column) -> Column:
    expr = None
    for name, fields in REQUIRED_FIELDS.items():
        failing = F.array_compact(F.array(*[F.when(~_field_ok(rec, f), F.lit(f)) for f in fields]))
        expr = F.when(feed == name, failing) if expr is None else expr.when(feed == name, failing)
    return expr


def is_pr_in_issue_feed(rec: Column, feed: Column) -> Column:
    """An issue-feed record carrying a ``pull_request`` key, whatever its value."""
    return (feed == F.lit("issues")) & J.has_key(rec, "$.pull_request")


def checked_records(pages: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """Landed records of the known feeds with ``reasons`` (empty when valid), once per copy of their file.

    Issue-feed records that are pull requests are left out here: they are neither
    issues nor rejects. A file that is not valid JSON is one record without a
    position, rejected for the reason ``page``.
    """
    recs = landed_records(pages, feeds)
    known = F.col("feed").isin(list(REQUIRED_FIELDS)) & ~is_pr_in_issue_feed(F.col("rec"), F.col("feed"))
    reasons = F.when(F.col("invalid"), F.array(F.lit("page"))).otherwise(_reasons(F.col("rec"), F.col("feed")))
    return recs.where(F.col("invalid") | known).withColumn("reasons", reasons).drop("invalid")


def valid_records(pages: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    return checked_records(pages, feeds).where(F.size("reasons") == 0)


def _one_per_occurrence(pages: DataFrame, feeds: list[str], versions, columns: list[str]) -> DataFrame:
    """Normalized rows of the given feeds, one per record occurrence.

    Records are normalized from every copy of a file that landed several times
    and the (identical) rows are combined afterwards, so only the flat rows are
    shuffled, never the raw file content.
    """
    return versions(valid_records(pages, feeds)).select(*columns).dropDuplicates(["path", "position"])


def rejected_records(checked: DataFrame) -> DataFrame:
    """The rejects among checked records, each occurrence once, the record as JSON text."""
    return checked.where(F.size("reasons") > 0).select(
        "path", "position", "repo", "feed", "landed_at", "reasons", F.to_json("rec").alias("record"),
    ).dropDuplicates(["path", "position"])


def validate_records(pages: DataFrame) -> DataFrame:
    """``path, position, feed, reasons, repo`` of every rejected record occurrence.

    A file that is not valid JSON gives one row with a null position and the
    reason ``page``.
    """
    return rejected_records(checked_records(pages)).select("path", "position", "feed", "reasons", "repo")


_ORIGIN = ["path", "position", "repo", "feed", "batch", "page", "landed_at"]


def pull_request_versions(records: DataFrame) -> DataFrame:
    """Typed PR rows from valid ``pulls`` and ``pull_detail`` records, with origin columns."""
    recs = records.where(F.col("feed").isin("pulls", "pull_detail"))
    r = F.col("rec")
    merged_at = _time(r, "$.merged_at")
    return recs.select(
        *_ORIGIN,
        J.integer(r, "$.id").alias("id"),
        J.integer(r, "$.number").alias("number"),
        J.text(r, "$.title").alias("title"),
        J.text(r, "$.body").alias("body"),
        F.when(merged_at.isNotNull(), F.lit("merged")).otherwise(J.text(r, "$.state")).alias("state"),
        _time(r, "$.created_at").alias("created_at"),
        _time(r, "$.updated_at").alias("updated_at"),
        _time(r, "$.closed_at").alias("closed_at"),
        merged_at.alias("merged_at"),
        J.text(r, "$.user.login").alias("user_login"),
        J.text(r, "$.user.type").alias("user_type"),
        J.text(r, "$.base.ref").alias("base_branch"),
        J.text(r, "$.head.ref").alias("head_branch"),
        J.integer(r, "$.additions").alias("additions"),
        J.integer(r, "$.deletions").alias("deletions"),
        J.integer(r, "$.changed_files").alias("changed_files"),
        J.integer(r, "$.commits").alias("commits_count"),
        J.string_list(r, "$.labels", "name").alias("labels"),
        J.string_list(r, "$.assignees", "login").alias("assignees"),
        F.coalesce(J.boolean(r, "$.draft"), F.lit(False)).alias("draft"),
        J.boolean(r, "$.mergeable").alias("mergeable"),
    )


NORMALIZED_PR_COLUMNS = [
    "path", "position", "repo", "batch", "id", "number", "title", "body", "state", "created_at",
    "updated_at", "closed_at", "merged_at", "user_login", "user_type", "base_branch", "head_branch",
    "additions", "deletions", "changed_files", "commits_count", "labels", "assignees", "draft", "mergeable",
]


def normalize_pull_requests(pages: DataFrame) -> DataFrame:
    """Typed, flat PR rows from landed list and detail records."""
    return _one_per_occurrence(pages, ["pulls", "pull_detail"], pull_request_versions, NORMALIZED_PR_COLUMNS)


def issue_versions(records: DataFrame) -> DataFrame:
    recs = records.where(F.col("feed") == "issues")
    r = F.col("rec")
    return recs.select(
        *_ORIGIN,
        J.integer(r, "$.id").alias("id"),
        J.integer(r, "$.number").alias("number"),
        J.text(r, "$.title").alias("title"),
        J.text(r, "$.body").alias("body"),
        J.text(r, "$.state").alias("state"),
        _time(r, "$.created_at").alias("created_at"),
        _time(r, "$.updated_at").alias("updated_at"),
        _time(r, "$.closed_at").alias("closed_at"),
        J.text(r, "$.user.login").alias("user_login"),
        J.text(r, "$.user.type").alias("user_type"),
        J.text(r, "$.assignee.login").alias("assignee_login"),
        J.string_list(r, "$.labels", "name").alias("labels"),
        F.coalesce(J.integer(r, "$.comments"), F.lit(0)).alias("comments_count"),
        F.coalesce(J.text(r, "$.user.type") == F.lit("User"), F.lit(False)).alias("is_external_user"),
    )


NORMALIZED_ISSUE_COLUMNS = [
    "path", "position", "repo", "batch", "id", "number", "title", "body", "state", "created_at",
    "updated_at", "closed_at", "user_login", "user_type", "assignee_login", "labels",
    "comments_count", "is_external_user",
]


def normalize_issues(pages: DataFrame) -> DataFrame:
    """Typed, flat issue rows; records that are pull requests are left out."""
    return _one_per_occurrence(pages, ["issues"], issue_versions, NORMALIZED_ISSUE_COLUMNS)


def review_versions(records: DataFrame) -> DataFrame:
    recs = records.where(F.col("feed") == "reviews")
    r = F.col("rec")
    return recs.select(
        *_ORIGIN,
        J.integer(r, "$.id").alias("id"),
        F.col("pr_number"),
        J.text(r, "$.user.login").alias("reviewer_login"),
        J.text(r, "$.state").alias("state"),
        _time(r, "$.submitted_at").alias("submitted_at"),
        J.text(r, "$.body").alias("body"),
        J.text(r, "$.commit_id").alias("commit_sha"),
    )


def normalize_reviews(pages: DataFrame) -> DataFrame:
    """Typed review rows; ``pr_number`` comes from the file's path."""
    return _one_per_occurrence(pages, ["reviews"], review_versions, [
        "path", "position", "repo", "id", "pr_number", "reviewer_login", "state", "submitted_at",
        "body", "commit_sha"])


def comment_versions(records: DataFrame) -> DataFrame:
    recs = records.where(F.col("feed") == "comments")
    r = F.col("rec")
    return recs.select(
        *_ORIGIN,
        J.integer(r, "$.id").alias("id"),
        _parent_number(r).alias("parent_number"),
        J.text(r, "$.user.login").alias("user_login"),
        J.text(r, "$.body").alias("body"),
        _time(r, "$.created_at").alias("created_at"),
        _time(r, "$.updated_at").alias("updated_at"),
    )


def normalize_comments(pages: DataFrame) -> DataFrame:
    """Typed comment rows with the parent number taken from ``issue_url``."""
    return _one_per_occurrence(pages, ["comments"], comment_versions, [
        "path", "position", "repo", "id", "parent_number", "user_login", "body", "created_at",
        "updated_at"])


def release_versions(records: DataFrame) -> DataFrame:
    recs = records.where(F.col("feed") == "releases")
    r = F.col("rec")
    name, body = J.text(r, "$.name"), J.text(r, "$.body")
    return recs.select(
        *_ORIGIN,
        J.integer(r, "$.id").alias("id"),
        J.text(r, "$.tag_name").alias("tag_name"),
        name.alias("name"),
        body.alias("body"),
        _time(r, "$.created_at").alias("created_at"),
        _time(r, "$.published_at").alias("published_at"),
        F.coalesce(J.boolean(r, "$.draft"), F.lit(False)).alias("draft"),
        F.coalesce(J.boolean(r, "$.prerelease"), F.lit(False)).alias("prerelease"),
        J.text(r, "$.author.login").alias("author_login"),
        J.text(r, "$.tarball_url").alias("tarball_url"),
        J.text(r, "$.zipball_url").alias("zipball_url"),
        classify.breaking_release(name, body).alias("is_breaking"),
    )


def normalize_releases(pages: DataFrame) -> DataFrame:
    """Typed release rows with the breaking flag."""
    return _one_per_occurrence(pages, ["releases"], release_versions, [
        "path", "position", "repo", "id", "tag_name", "name", "body", "created_at", "published_at",
        "draft", "prerelease", "author_login", "tarball_url", "zipball_url", "is_breaking"])


def drop_prs_from_issue_feed(pages: DataFrame) -> DataFrame:
    """``path, position, repo, id`` of issue-feed records that are real issues.

    A record with a ``pull_request`` key is dropped whatever the value,
    explicit null included; records that are not JSON objects are dropped.
    """
    r = F.col("rec")
    keep = J.is_object(r) & ~J.has_key(r, "$.pull_request")
    issues = landed_records(pages, ["issues"]).where(keep)
    return issues.select("path", "position", "repo", J.integer(r, "$.id").alias("id")).dropDuplicates(["path", "position"])


def filter_feed_by_state(pages: DataFrame, feed: str | None = None, state: str = "all") -> DataFrame:
    """``path, position, repo, id, raw_state`` of PR or issue records in one API state.

    It acts on raw records, before merged PRs get state 'merged', so 'closed'
    keeps merged PRs. ``feed`` is 'pulls' or 'issues' (None: both).
    """
    feeds = [feed] if feed else ["pulls", "issues"]
    recs = landed_records(pages, feeds).where(F.col("position").isNotNull())
    r, f = F.col("rec"), F.col("feed")
    real = (f != F.lit("issues")) | (J.is_object(r) & ~J.has_key(r, "$.pull_request"))
    out = recs.where(real).select("path", "position", "repo", J.integer(r, "$.id").alias("id"),
                                  J.text(r, "$.state").alias("raw_state")).dropDuplicates(["path", "position"])
    if state != "all":
        out = out.where(F.col("raw_state") == F.lit(state))
    return out
