"""The ingest jobs return exactly what the record-at-a-time Python reference computes."""

from __future__ import annotations

import json

import pytest

from repopulse import jobs
from tests import reference_ingest as R
from tests.compare import normalized
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def same(spark_df, expected: list[dict], columns: list[str] | None = None) -> None:
    cols = columns or spark_df.columns
    got = normalized([tuple(r[c] for c in cols) for r in spark_df.collect()])
    want = normalized([tuple(r[c] for c in cols) for r in expected])
    if got != want:
        only_spark = [r for r in got if r not in want][:5]
        only_ref = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} Spark rows vs {len(want)} reference rows\n"
                             f"only in Spark: {only_spark}\nonly in reference: {only_ref}")


@pytest.mark.parametrize("scale", SCALES)
def test_read_api_pages(spark, scale):
    root = data_dir(scale)
    records, _ = R.landed(root)
    got = {(r.path, r.position): r for r in jobs.read_api_pages(spark, root).collect()}
    assert len(got) == len(records)
    for rec in records:
        row = got[(rec["path"], rec["position"])]
        assert json.loads(row.record) == rec["rec"]
        assert (row.repo, row.feed, row.batch, row.pr_number, row.page) == (
            rec["repo"], rec["feed"], rec["batch"], rec["pr_number"], rec["page"])


@pytest.mark.parametrize("scale", SCALES)
def test_validate_records(spark, scale):
    root = data_dir(scale)
    _, rejected, _ = R.checked(root)
    if scale == "odd":
        assert rejected, "the odd tables carry invalid records"
    same(jobs.validate_records(spark, root), rejected)


NORMALIZED = [
    ("normalize_pull_requests", ("pulls", "pull_detail")),
    ("normalize_issues", ("issues",)),
    ("normalize_reviews", ("reviews",)),
    ("normalize_comments", ("comments",)),
    ("normalize_releases", ("releases",)),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,feeds", NORMALIZED)
def test_normalize(spark, scale, name, feeds):
    root = data_dir(scale)
    valid, _, _ = R.checked(root)
    df = getattr(jobs, name)(spark, root)
    same(df, R.normalized(valid, feeds), df.columns)


@pytest.mark.parametrize("scale", SCALES)
def test_drop_prs_from_issue_feed(spark, scale):
    root = data_dir(scale)
    records, _ = R.landed(root)
    expected = [{"path": r["path"], "position": r["position"], "repo": r["repo"], "id": R.integer(r["rec"], "id")}
                for r in records
                if r["feed"] == "issues" and isinstance(r["rec"], dict) and "pull_request" not in r["rec"]]
    same(jobs.drop_prs_from_issue_feed(spark, root), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_route_comments(spark, scale):
    root = data_dir(scale)
    valid, _, _ = R.checked(root)
    prs = {(p["repo"], p["number"]) for p in R.rows_of(root, "pull_requests")}
    expected = []
    for c in R.normalized(valid, ("comments",)):
        is_pr = (c["repo"], c["parent_number"]) in prs
        expected.append({"path": c["path"], "position": c["position"], "repo": c["repo"], "id": c["id"],
                         "issue_number": None if is_pr else c["parent_number"],
                         "pr_number": c["parent_number"] if is_pr else None,
                         "comment_type": "pr" if is_pr else "issue"})
    same(jobs.route_comments(spark, root), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_attach_diff_stats(spark, scale):
    root = data_dir(scale)
    valid, _, _ = R.checked(root)
    details = {}
    for r in R.normalized(valid, ("pull_detail",)):
        order = (r["updated_at"], r["batch"], r["_landed_at"], r["_page"], r["position"], r["path"])
        k = (r["repo"], r["number"])
        if k not in details or order > details[k][0]:
            details[k] = (order, r)
    cols = ["additions", "deletions", "changed_files", "commits_count"]
    expected = []
    for p in R.rows_of(root, "pull_requests"):
        d = details.get((p["repo"], p["number"]))
        values = {c: (d[1][c] or 0) for c in cols} if d else {c: p[c] for c in cols}
        expected.append({"id": p["id"], "repo": p["repo"], "number": p["number"], **values})
    same(jobs.attach_diff_stats(spark, root), expected)


MERGES = [
    ("upsert_pull_requests", R.merged_pull_requests),
    ("upsert_issues", R.merged_issues),
    ("upsert_reviews", R.merged_reviews),
    ("upsert_comments", R.merged_comments),
    ("upsert_releases", R.merged_releases),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,reference", MERGES)
def test_upsert_matches_sequential_insert_or_replace(spark, scale, name, reference):
    root = data_dir(scale)
    same(getattr(jobs, name)(spark, root), reference(root))


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_invalid_files(spark, scale):
    from repopulse.sources.api_pages import invalid_files
    from repopulse.sources.tables import Tables
    root = data_dir(scale)
    _, invalid = R.landed(root)
    expected = [{"path": f["path"], "feed": f["feed"], "repo": f["repo"]} for f in invalid]
    if scale == "sf0.1":
        assert expected, "the largest table set holds a file that is not valid JSON"
    same(invalid_files(Tables(spark, root).api_pages).select("path", "feed", "repo"), expected)
