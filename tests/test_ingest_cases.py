"""Hand-made landed pages that exercise each ingest rule once.

The pages, logins and texts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.operators import ingest
from tests.compare import normalized

REPO = "acme/tool"
ENC = "acme%2Ftool"
URL = "https://api.example.test/repos/acme/tool/issues/"


def pr(id_, number, updated, state="open", **extra):
    rec = {"id": id_, "number": number, "title": f"Change {number}", "body": None, "state": state,
           "created_at": "2023-12-01T00:00:00Z", "updated_at": updated, "user": {"login": "ann", "type": "User"},
           "base": {"ref": "main"}, "head": {"ref": f"topic-{number}"}, "labels": [{"name": "bug"}]}
    rec.update(extra)
    return rec


def comment(id_, number, user="bob", body="Looks good"):
    return {"id": id_, "issue_url": f"{URL}{number}", "user": None if user is None else {"login": user},
            "body": body, "created_at": "2024-01-02T00:00:00Z", "updated_at": "2024-01-02T00:00:00Z"}


def release(id_, tag, name=None, body=None):
    return {"id": id_, "tag_name": tag, "name": name, "body": body, "created_at": "2024-01-01T00:00:00Z"}


PAGES = {
    f"pulls/repo={ENC}/batch=1/1.json": [
        pr(101, 1, "2024-01-05T00:00:00Z", state="closed", merged_at="2024-01-04T00:00:00Z"),
        pr(102, 2, "2024-01-03T00:00:00Z"),
        pr(103, 3, "2023-12-01T00:00:00Z"),
    ],
    f"pull_detail/repo={ENC}/batch=1/1.json": pr(104, 4, "2024-01-02T00:00:00Z", deletions=3, commits=2),
    f"issues/repo={ENC}/batch=1/1.json": [
        {"id": 201, "number": 10, "title": "How do I start?", "state": "open", "created_at": "2024-01-01 10:00:00",
         "updated_at": "2024-01-01 10:00:00", "user": {"login": "eve", "type": "User"}},
        {"id": 202, "number": 11, "title": "A PR", "state": "open", "created_at": "2024-01-01T00:00:00Z",
         "updated_at": "2024-01-01T00:00:00Z", "user": {"login": "eve"}, "pull_request": None},
    ],
    f"comments/repo={ENC}/batch=1/1.json": [
        comment(301, 99), comment(302, 10, user=None), comment(303, 10, body=None), comment(304, 2),
        comment(306, "latest"),
    ],
    f"comments/repo={ENC}/batch=1/2.json": "[{\"id\": 305, \"issue_url\": ",
    f"reviews/repo={ENC}/batch=1/pr_number=2/1.json": [
        {"id": 401, "user": {"login": "cy"}, "state": "APPROVED"},
        {"id": 402, "user": {"login": "cy"}, "state": "COMMENTED", "submitted_at": "2024-01-02T08:00:00+02:00"},
    ],
    f"releases/repo={ENC}/batch=1/1.json": [
        release(1, "a"), release(2, "a"), release(3, "c", name=None, body="Non-breaking fixes"),
    ],
    f"releases/repo={ENC}/batch=2/1.json": [release(2, "b")],
}


@pytest.fixture(scope="module")
def pages(spark):
    landed = dt.datetime(2024, 1, 6)
    rows = [(path, landed, body if isinstance(body, str) else json.dumps(body)) for path, body in PAGES.items()]
    return spark.createDataFrame(rows, schemas.API_PAGES)


@pytest.fixture(scope="module")
def stored(spark):
    def empty(name):
        return spark.createDataFrame([], schemas.STORED[name])

    names = schemas.PULL_REQUESTS.fieldNames()
    rows = [dict(id=102, repo=REPO, number=2, title="stored two", state="open", created_at=dt.datetime(2023, 12, 1),
                 updated_at=dt.datetime(2024, 1, 1), user_login="ann", additions=7, deletions=8, labels=[]),
            dict(id=103, repo=REPO, number=3, title="stored three", state="open",
                 created_at=dt.datetime(2023, 12, 1), updated_at=dt.datetime(2024, 1, 1), user_login="ann",
                 additions=1, deletions=1, labels=[])]
    prs = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.PULL_REQUESTS)
    return {"pull_requests": prs, **{n: empty(n) for n in ("issues", "reviews", "comments", "releases")}}


def test_rejects_are_listed_and_the_rest_of_the_page_loads(pages):
    got = {(r.feed, r.position): list(r.reasons) for r in ingest.validate_records(pages).collect()}
    assert got == {("comments", 1): ["user.login"], ("comments", 2): ["body"], ("comments", 4): ["issue_url"], ("comments", None): ["page"],
                   ("reviews", 0): ["submitted_at"]}
    loaded = {r.id for r in ingest.normalize_comments(pages).collect()}
    assert loaded == {301, 304}


def test_normalized_records(pages):
    prs = {r.id: r for r in ingest.normalize_pull_requests(pages).collect()}
    assert prs[101].state == "merged" and prs[102].state == "open"
    assert prs[104].additions is None and prs[104].deletions == 3
    issues = {r.id: r for r in ingest.normalize_issues(pages).collect()}
    assert set(issues) == {201}
    assert issues[201].created_at == dt.datetime(2024, 1, 1, 10) and issues[201].comments_count == 0
    reviews = {r.id: r for r in ingest.normalize_reviews(pages).collect()}
    assert reviews[402].pr_number == 2 and reviews[402].submitted_at == dt.datetime(2024, 1, 2, 6)
    rel = {r.id: r.is_breaking for r in ingest.normalize_releases(pages).collect()}
    assert rel[3] is True and rel[1] is False
