"""Classifications and flags agree with a plain Python reading of the rules."""

from __future__ import annotations

import re

import pytest

from repopulse import jobs
from tests import reference_ingest as R
from tests.conftest import data_dir
from tests.test_ingest_reference import same

SCALES = ["sf0.001", "odd"]
REFERENCE = re.compile(r"(fix|fixes|close|closes|resolve|resolves|reference|references)\s*#([0-9]+)")


def references(body: str | None) -> list[int]:
    if body is None:
        return []
    out = []
    for m in REFERENCE.finditer(body.lower()):
        n = int(m.group(2))
        if n < 2**63:
            out.append(n)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_flag_breaking_prs(spark, scale):
    root = data_dir(scale)
    expected = [{"id": p["id"], "repo": p["repo"], "is_breaking_change": R.breaking_pr(p)}
                for p in R.rows_of(root, "pull_requests")]
    same(jobs.flag_breaking_prs(spark, root), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_classifiers(spark, scale):
    root = data_dir(scale)
    prs, issues = R.rows_of(root, "pull_requests"), R.rows_of(root, "issues")
    same(jobs.classify_pull_requests(spark, root),
         [{"id": p["id"], "repo": p["repo"], "pr_type": R.pr_type(p)} for p in prs])
    same(jobs.classify_issues(spark, root),
         [{"id": i["id"], "repo": i["repo"], "issue_type": R.issue_type(i)} for i in issues])
    same(jobs.prioritize_issues(spark, root),
         [{"id": i["id"], "repo": i["repo"], "priority": R.priority(i)} for i in issues])


@pytest.mark.parametrize("scale", SCALES)
def test_issue_references(spark, scale):
    root = data_dir(scale)
    expected = []
    for p in R.rows_of(root, "pull_requests"):
        for pos, n in enumerate(references(p["body"])):
            expected.append({"id": p["id"], "repo": p["repo"], "number": p["number"], "position": pos,
                             "referenced_number": n})
    assert expected
    same(jobs.issue_references(spark, root), expected)


def test_issue_reference_examples(spark):
    rows = [(1, "Fixes #12, closes#7, fixes #12"), (2, "fixed #3 and fixes: #4"), (3, "prefix #9"),
            (4, None), (5, "resolves #99999999999999999999 then closes #5"), (6, "CLOSES　#8")]
    prs = spark.createDataFrame(rows, "id bigint, body string").selectExpr(
        "id", "'o/r' AS repo", "id AS number", "body")
    from repopulse.operators.enrich import issue_references
    got = {}
    for r in issue_references(prs).collect():
        got.setdefault(r.id, []).append((r.position, r.referenced_number))
    assert got == {1: [(0, 12), (1, 7), (2, 12)], 3: [(0, 9)], 5: [(0, 5)], 6: [(0, 8)]}
