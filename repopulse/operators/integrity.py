"""Rules that stored tables must obey across loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _repeated(table: DataFrame, name: str, key: str, rule: str) -> DataFrame:
    """Rows that share repo and ``key`` with another row."""
    repeated = table.where(F.col(key).isNotNull()).groupBy("repo", key).count().where("count > 1")
    return _listed(table.join(repeated, ["repo", key], "left_semi"), name, rule)


def _orphans(children: DataFrame, name: str, number: str, parents: DataFrame) -> DataFrame:
    """Rows whose ``number`` is no stored parent of their repository."""
    parents = parents.select("repo", F.col("number").alias(number))
    return _listed(children.join(parents, ["repo", number], "left_anti"), name, "missing_parent")


def _listed(rows: DataFrame, name: str, rule: str) -> DataFrame:
    return rows.select(F.lit(name).alias("table_name"), "id", "repo", F.lit(rule).alias("rule"))


def broken_rules(
    pull_requests: DataFrame, issues: DataFrame, reviews: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """``table_name, id, repo, rule`` of every stored row that breaks a rule, once per rule.

    ``duplicate_number`` and ``duplicate_tag``: another row of the table has the same
    repo and number or tag. ``one_parent``: a comment has both or neither of its two
    parent numbers. ``missing_parent``: a review or a comment names an item that is
    not stored.
    """
    def has(column: str) -> Column:
        return F.col(column).isNotNull()

    return reduce(DataFrame.union, [
        _repeated(pull_requests, "pull_requests", "number", "duplicate_number"),
        _repeated(issues, "issues", "number", "duplicate_number"),
        _repeated(releases, "releases", "tag_name", "duplicate_tag"),
        _listed(comments.where(has("issue_number") == has("pr_number")), "comments", "one_parent"),
        _orphans(reviews, "reviews", "pr_number", pull_requests),
        _orphans(comments.where(has("pr_number") & ~has("issue_number")), "comments", "pr_number", pull_requests),
        _orphans(comments.where(has("issue_number") & ~has("pr_number")), "comments", "issue_number", issues),
    ]).distinct()


BROKEN_RULES_SQL = """
SELECT 'pull_requests' AS table_name, id, repo, 'duplicate_number' AS rule FROM pull_requests
QUALIFY count(*) OVER (PARTITION BY repo, number) > 1
UNION SELECT 'issues', id, repo, 'duplicate_number' FROM issues QUALIFY count(*) OVER (PARTITION BY repo, number) > 1
UNION SELECT 'releases', id, repo, 'duplicate_tag' FROM releases QUALIFY count(*) OVER (PARTITION BY repo, tag_name) > 1
UNION SELECT 'comments', id, repo, 'one_parent' FROM comments WHERE (issue_number IS NULL) = (pr_number IS NULL)
UNION SELECT 'reviews', id, repo, 'missing_parent' FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM pull_requests p WHERE p.repo = r.repo AND p.number = r.pr_number)
UNION SELECT 'comments', id, repo, 'missing_parent' FROM comments c
WHERE (issue_number IS NULL) <> (pr_number IS NULL)
AND NOT EXISTS (SELECT 1 FROM pull_requests p WHERE p.repo = c.repo AND p.number = c.pr_number)
AND NOT EXISTS (SELECT 1 FROM issues i WHERE i.repo = c.repo AND i.number = c.issue_number)"""
