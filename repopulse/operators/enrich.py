"""Table-wide enrichment: classifications, breaking flags, references, durations.

Each function maps one stored table to one row per item with native Spark
expressions only, so the work stays inside whole-stage codegen and scales with
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import classify
from repopulse.functions.time import hours_between


def classify_pull_requests(pull_requests: DataFrame, rules=classify.PR_TYPE_RULES,
                           default: str = classify.PR_TYPE_DEFAULT) -> DataFrame:
    """``id, repo, pr_type``: bugfix, feature, docs or maintenance.

    ``rules`` are (result, labels, title words) in order of precedence.
    """
    return pull_requests.select("id", "repo", classify.pr_type(rules=rules, default=default).alias("pr_type"))


def classify_issues(issues: DataFrame, rules=classify.ISSUE_TYPE_RULES,
                    default: str = classify.ISSUE_TYPE_DEFAULT) -> DataFrame:
    """``id, repo, issue_type``: bug, feature, question or documentation; ``rules`` as for pull requests."""
    return issues.select("id", "repo", classify.issue_type(rules=rules, default=default).alias("issue_type"))


def prioritize_issues(issues: DataFrame, rules=classify.PRIORITY_RULES,
                      default: str = classify.PRIORITY_DEFAULT) -> DataFrame:
    """``id, repo, priority``: critical, high, medium or low; ``rules`` are (result, labels)."""
    return issues.select("id", "repo", classify.priority(rules=rules, default=default).alias("priority"))


def flag_breaking_prs(pull_requests: DataFrame) -> DataFrame:
    """``id, repo, is_breaking_change`` from labels or title and body wording."""
    return pull_requests.select("id", "repo", classify.breaking_pr().alias("is_breaking_change"))


def flag_breaking_releases(releases: DataFrame) -> DataFrame:
    """``id, repo, is_breaking``: 'breaking' occurs in the name or the notes."""
    return releases.select("id", "repo", classify.breaking_release().alias("is_breaking"))


def issue_references(pull_requests: DataFrame) -> DataFrame:
    """Link table ``id, repo, number, position, referenced_number``.

    One row per linking keyword + '#digits' found in the lower-cased body, in
    order of mention, duplicates kept.
    """
    return pull_requests.where(F.col("body").isNotNull()).select(
        "id", "repo", "number",
        F.posexplode(classify.issue_reference_numbers("body")).alias("position", "referenced_number"),
    )


def hours_to_merge(pull_requests: DataFrame) -> DataFrame:
    """``id, repo, hours`` from creation to merge; null when unmerged."""
    return pull_requests.select("id", "repo", hours_between("created_at", "merged_at").alias("hours"))


def hours_to_close(issues: DataFrame) -> DataFrame:
    """``id, repo, hours`` from creation to close; null when not closed."""
    return issues.select("id", "repo", hours_between("created_at", "closed_at").alias("hours"))


# Reference SQL (DuckDB) for the classifications, used to test the expressions above.
def _sql_has_label(names: list[str]) -> str:
    quoted = ", ".join(f"'{n}'" for n in names)
    return f"coalesce(list_has_any(list_transform(coalesce(labels, []), lambda x: lower(x)), [{quoted}]), false)"


def _sql_title(words: list[str]) -> str:
    return "(" + " OR ".join(f"contains(lower(coalesce(title, '')), '{w}')" for w in words) + ")"


def _sql_case(rules, default: str, with_title: bool = True) -> str:
    arms = [f"WHEN {_sql_has_label(r[1])} THEN '{r[0]}'" for r in rules]
    if with_title:
        arms += [f"WHEN {_sql_title(r[2])} THEN '{r[0]}'" for r in rules]
    return "CASE " + " ".join(arms) + f" ELSE '{default}' END"


PR_TYPE_SQL_CASE = _sql_case(classify.PR_TYPE_RULES, classify.PR_TYPE_DEFAULT)
ISSUE_TYPE_SQL_CASE = _sql_case(classify.ISSUE_TYPE_RULES, classify.ISSUE_TYPE_DEFAULT)
PRIORITY_SQL_CASE = _sql_case([(n, lab) for n, lab in classify.PRIORITY_RULES], classify.PRIORITY_DEFAULT, False)

CLASSIFY_PULL_REQUESTS_SQL = f"SELECT id, repo, {PR_TYPE_SQL_CASE} AS pr_type FROM pull_requests"
CLASSIFY_ISSUES_SQL = f"SELECT id, repo, {ISSUE_TYPE_SQL_CASE} AS issue_type FROM issues"
PRIORITIZE_ISSUES_SQL = f"SELECT id, repo, {PRIORITY_SQL_CASE} AS priority FROM issues"
FLAG_BREAKING_RELEASES_SQL = """
SELECT id, repo, contains(lower(coalesce(name, '') || coalesce(body, '')), 'breaking') AS is_breaking
FROM releases"""
HOURS_TO_MERGE_SQL = """
SELECT id, repo, (epoch_us(merged_at) - epoch_us(created_at)) / 3600e6 AS hours FROM pull_requests"""
HOURS_TO_CLOSE_SQL = """
SELECT id, repo, (epoch_us(closed_at) - epoch_us(created_at)) / 3600e6 AS hours FROM issues"""
