"""A slow, obviously-correct Python version of the ingest path, for tests only.

It reads the landed pages and stored tables into plain Python objects and
applies the documented rules one record at a time: split files into records,
check required fields, normalize, route comments and merge with sequential
"insert or replace" semantics. The Spark jobs must return the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import unquote

import duckdb

UTC = dt.timezone.utc
PATH = re.compile(r"^([^/]+)/repo=([^/]+)/batch=([0-9]+)/(?:pr_number=([0-9]+)/)?([0-9]+)\.json$")
ZONED = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
SPACE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$")

REQUIRED = {
    "pulls": ["id", "number", "title", "state", "created_at", "updated_at", "user.login", "base.ref", "head.ref"],
    "pull_detail": ["id", "number", "title", "state", "created_at", "updated_at", "user.login", "base.ref",
                    "head.ref"],
    "issues": ["id", "number", "title", "state", "created_at", "updated_at", "user.login"],
    "reviews": ["id", "user.login", "state", "submitted_at"],
    "comments": ["id", "issue_url", "user.login", "body", "created_at", "updated_at"],
    "releases": ["id", "tag_name", "created_at"],
}


def rows_of(root: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{root}/{table}.parquet')")
    cols = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        d = dict(zip(cols, r))
        for k, v in d.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                d[k] = v.astimezone(UTC).replace(tzinfo=None)
        out.append(d)
    return out


# Values -------------------------------------------------------------------------

def get(rec, dotted: str):
    cur = rec
    for part in dotted.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return None
        cur = cur[part]
    return cur


def text(rec, dotted):
    v = get(rec, dotted)
    return v if isinstance(v, str) else None


def integer(rec, dotted):
    v = get(rec, dotted)
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def boolean(rec, dotted):
    v = get(rec, dotted)
    return v if isinstance(v, bool) else None


def api_time(value) -> dt.datetime | None:
    """Naive UTC datetime of accepted ISO text, else None."""
    if not isinstance(value, str):
        return None
    try:
        if ZONED.match(value):
            t = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
            return t.astimezone(UTC).replace(tzinfo=None)
        if SPACE.match(value):
            return dt.datetime.fromisoformat(value)
    except ValueError:
        return None
    return None


def names(rec, dotted, field):
    items = get(rec, dotted)
    if not isinstance(items, list):
        return []
    return [x.get(field) if isinstance(x, dict) and isinstance(x.get(field), str) else None for x in items]


# Files and records ------------------------------------------------------------------

def landed(root: str) -> tuple[list[dict], list[dict]]:
    """(records, invalid files); a file that landed several times counts once."""
    files = {}
    for row in rows_of(root, "api_pages"):
        files.setdefault(row["path"], row)
    records, invalid = [], []
    for path, row in files.items():
        m = PATH.match(path)
        origin = {
            "path": path, "feed": m.group(1), "repo": unquote(m.group(2)), "batch": int(m.group(3)),
            "pr_number": int(m.group(4)) if m.group(4) else None, "page": int(m.group(5)),
            "landed_at": row["landed_at"],
        }
        try:
            doc = json.loads(row["content"])
        except ValueError:
            invalid.append(origin)
            continue
        for i, rec in enumerate(doc if isinstance(doc, list) else [doc]):
            records.append({**origin, "position": i, "rec": rec})
    return records, invalid


def is_issue_feed_pr(r: dict) -> bool:
    return r["feed"] == "issues" and isinstance(r["rec"], dict) and "pull_request" in r["rec"]


def reasons(r: dict) -> list[str]:
    out = []
    for field in REQUIRED[r["feed"]]:
        if field in ("id", "number"):
            ok = integer(r["rec"], field) is not None
        elif field in ("created_at", "updated_at", "submitted_at"):
            ok = api_time(get(r["rec"], field)) is not None
        elif field == "issue_url":
            ok = parent_number(text(r["rec"], field)) is not None
        else:
            ok = text(r["rec"], field) is not None
        if not ok:
            out.append(field)
    return out


def checked(root: str) -> tuple[list[dict], list[dict], list[dict]]:
    """(valid records, rejected rows, invalid files)."""
    records, invalid = landed(root)
    valid, rejected = [], []
    for r in records:
        if r["feed"] not in REQUIRED or is_issue_feed_pr(r):
            continue
        why = reasons(r)
        if why:
            rejected.append({"path": r["path"], "position": r["position"], "feed": r["feed"], "reasons": why})
        else:
            valid.append(r)
    rejected += [{"path": f["path"], "position": None, "feed": f["feed"], "reasons": ["page"]} for f in invalid]
    return valid, rejected, invalid


# Normalizers ------------------------------------------------------------------------

def norm_pr(r: dict) -> dict:
    x = r["rec"]
    merged_at = api_time(get(x, "merged_at"))
    return {
        "path": r["path"], "position": r["position"], "repo": r["repo"], "batch": r["batch"],
        "id": integer(x, "id"), "number": integer(x, "number"), "title": text(x, "title"), "body": text(x, "body"),
        "state": "merged" if merged_at is not None else text(x, "state"),
        "created_at": api_time(get(x, "created_at")), "updated_at": api_time(get(x, "updated_at")),
        "closed_at": api_time(get(x, "closed_at")), "merged_at": merged_at,
        "user_login": text(x, "user.login"), "user_type": text(x, "user.type"),
        "base_branch": text(x, "base.ref"), "head_branch": text(x, "head.ref"),
        "additions": integer(x, "additions"), "deletions": integer(x, "deletions"),
        "changed_files": integer(x, "changed_files"), "commits_count": integer(x, "commits"),
        "labels": names(x, "labels", "name"), "assignees": names(x, "assignees", "login"),
        "draft": bool(boolean(x, "draft")), "mergeable": boolean(x, "mergeable"),
    }


def norm_issue(r: dict) -> dict:
    x = r["rec"]
    comments = integer(x, "comments")
    return {
        "path": r["path"], "position": r["position"], "repo": r["repo"], "batch": r["batch"],
        "id": integer(x, "id"), "number": integer(x, "number"), "title": text(x, "title"), "body": text(x, "body"),
        "state": text(x, "state"), "created_at": api_time(get(x, "created_at")),
        "updated_at": api_time(get(x, "updated_at")), "closed_at": api_time(get(x, "closed_at")),
        "user_login": text(x, "user.login"), "user_type": text(x, "user.type"),
        "assignee_login": text(x, "assignee.login"), "labels": names(x, "labels", "name"),
        "comments_count": 0 if comments is None else comments,
        "is_external_user": text(x, "user.type") == "User",
    }


def norm_review(r: dict) -> dict:
    x = r["rec"]
    return {
        "path": r["path"], "position": r["position"], "repo": r["repo"], "id": integer(x, "id"),
        "pr_number": r["pr_number"], "reviewer_login": text(x, "user.login"), "state": text(x, "state"),
        "submitted_at": api_time(get(x, "submitted_at")), "body": text(x, "body"),
        "commit_sha": text(x, "commit_id"),
    }


def parent_number(url: str | None) -> int | None:
    if url is None:
        return None
    tail = url.rsplit("/", 1)[-1].strip()
    if not re.fullmatch(r"[+-]?[0-9]+", tail):
        return None
    n = int(tail)
    return n if -2**63 <= n < 2**63 else None


def norm_comment(r: dict) -> dict:
    x = r["rec"]
    return {
        "path": r["path"], "position": r["position"], "repo": r["repo"], "id": integer(x, "id"),
        "parent_number": parent_number(text(x, "issue_url")), "user_login": text(x, "user.login"),
        "body": text(x, "body"), "created_at": api_time(get(x, "created_at")),
        "updated_at": api_time(get(x, "updated_at")),
    }


def norm_release(r: dict) -> dict:
    x = r["rec"]
    name, body = text(x, "name"), text(x, "body")
    return {
        "path": r["path"], "position": r["position"], "repo": r["repo"], "id": integer(x, "id"),
        "tag_name": text(x, "tag_name"), "name": name, "body": body,
        "created_at": api_time(get(x, "created_at")), "published_at": api_time(get(x, "published_at")),
        "draft": bool(boolean(x, "draft")), "prerelease": bool(boolean(x, "prerelease")),
        "author_login": text(x, "author.login"), "tarball_url": text(x, "tarball_url"),
        "zipball_url": text(x, "zipball_url"), "is_breaking": "breaking" in ((name or "") + (body or "")).lower(),
    }


NORMALIZERS = {"pulls": norm_pr, "pull_detail": norm_pr, "issues": norm_issue, "reviews": norm_review,
               "comments": norm_comment, "releases": norm_release}


def normalized(valid: list[dict], feeds: tuple[str, ...]) -> list[dict]:
    out = []
    for r in valid:
        if r["feed"] in feeds:
            row = NORMALIZERS[r["feed"]](r)
            row.setdefault("batch", r["batch"])
            row.update({"_feed": r["feed"], "_page": r["page"], "_landed_at": r["landed_at"]})
            out.append(row)
    return out


# Classifiers --------------------------------------------------------------------------

PR_LABEL_RULES = [("bugfix", ["bug", "bugfix", "fix"]), ("feature", ["feature", "enhancement", "new-feature"]),
                  ("docs", ["documentation", "docs"]), ("maintenance", ["maintenance", "refactor", "cleanup"])]
PR_TITLE_RULES = [("bugfix", ["fix", "bug", "patch", "hotfix"]), ("feature", ["add", "feature", "implement", "new"]),
                  ("docs", ["doc", "readme", "documentation"]),
                  ("maintenance", ["refactor", "cleanup", "maintenance", "update"])]
ISSUE_LABEL_RULES = [("bug", ["bug", "error", "broken"]), ("feature", ["feature", "enhancement", "feature-request"]),
                     ("question", ["question", "help", "support"]), ("documentation", ["documentation", "docs"])]
ISSUE_TITLE_RULES = [("bug", ["bug", "error", "broken", "issue", "problem"]),
                     ("feature", ["feature", "request", "add", "implement"]), ("question", ["how", "question", "?"]),
                     ("documentation", ["doc", "documentation", "readme"])]
PRIORITY_RULES = [("critical", ["critical", "urgent", "high-priority"]), ("high", ["high", "important"]),
                  ("medium", ["medium", "normal"]), ("low", ["low", "minor"])]
BREAKING_PATTERNS = [r"breaking\s*change", r"breaking\s*api", r"backwards?\s*incompatible", r"major\s*version",
                     r"removed?\s+deprecated", r"api\s*change"]


def classify(title, labels, label_rules, title_rules, default):
    low = [x.lower() for x in (labels or []) if x is not None]
    for result, words in label_rules:
        if any(x in words for x in low):
            return result
    t = (title or "").lower()
    for result, words in title_rules:
        if any(w in t for w in words):
            return result
    return default


def pr_type(row):
    return classify(row["title"], row["labels"], PR_LABEL_RULES, PR_TITLE_RULES, "feature")


def issue_type(row):
    return classify(row["title"], row["labels"], ISSUE_LABEL_RULES, ISSUE_TITLE_RULES, "question")


def priority(row):
    return classify(None, row["labels"], PRIORITY_RULES, [], "medium")


def breaking_pr(row):
    low = [x.lower() for x in (row["labels"] or []) if x is not None]
    if any(x in ("breaking", "breaking-change", "major") for x in low):
        return True
    t = ((row["title"] or "") + " " + (row["body"] or "")).lower()
    return any(re.search(p, t) for p in BREAKING_PATTERNS)


# Sequential merge ---------------------------------------------------------------------

def _sortable(v):
    return (0, v) if v is not None else (-1, 0)


def insert_or_replace(versions: list[tuple[tuple, dict]], keys: list[tuple[str, ...]]) -> dict[int, dict]:
    """Apply versions in order; each one removes every row sharing any key with it."""
    rows: dict[int, dict] = {}
    index: dict[tuple, int] = {}
    for _, row in sorted(versions, key=lambda v: v[0]):
        for key in keys:
            k = (key,) + tuple(row[c] for c in key)
            old = index.get(k)
            if old is not None and old in rows:
                gone = rows.pop(old)
                for key2 in keys:
                    index.pop((key2,) + tuple(gone[c] for c in key2), None)
        rows[row["id"]] = row
        for key in keys:
            index[(key,) + tuple(row[c] for c in key)] = row["id"]
    return rows


def landed_order(row, time_col):
    head = (_sortable(row[time_col]),) if time_col else ()
    return head + (1, row["batch"], row["_page"], row["position"], row["path"], row["id"])


def stored_order(row, time_col):
    head = (_sortable(row[time_col]),) if time_col else ()
    return head + (0, -1, -1, -1, "", row["id"])


def merged_pull_requests(root: str) -> list[dict]:
    valid, _, _ = checked(root)
    stored = rows_of(root, "pull_requests")
    batch = normalized(valid, ("pulls", "pull_detail"))
    versions = [(stored_order(r, "updated_at"), dict(r, _src="stored")) for r in stored]
    versions += [(landed_order(r, "updated_at"), dict(r, _src="landed")) for r in batch]
    rows = insert_or_replace(versions, [("id",), ("repo", "number")])
    details = {}
    for r in batch:
        if r["_feed"] == "pull_detail":
            order = (r["updated_at"], r["batch"], r["_landed_at"], r["_page"], r["position"], r["path"])
            k = (r["repo"], r["number"])
            if k not in details or order > details[k][0]:
                details[k] = (order, r)
    stored_by_id = {r["id"]: r for r in stored}
    out = []
    for row in rows.values():
        diff = {c: row[c] for c in ("additions", "deletions")}
        d = details.get((row["repo"], row["number"]))
        if d is not None:
            diff = {c: d[1][c] or 0 for c in diff}
        elif row["id"] in stored_by_id:
            diff = {c: stored_by_id[row["id"]][c] for c in diff}
        out.append({"id": row["id"], "repo": row["repo"], "number": row["number"], "state": row["state"],
                    "updated_at": row["updated_at"], "title": row["title"], **diff, "pr_type": pr_type(row),
                    "is_breaking_change": breaking_pr(row)})
    return out


def merged_issues(root: str) -> list[dict]:
    valid, _, _ = checked(root)
    stored = rows_of(root, "issues")
    batch = normalized(valid, ("issues",))
    versions = [(stored_order(r, "updated_at"), r) for r in stored]
    versions += [(landed_order(r, "updated_at"), r) for r in batch]
    rows = insert_or_replace(versions, [("id",), ("repo", "number")])
    return [{"id": r["id"], "repo": r["repo"], "number": r["number"], "state": r["state"],
             "updated_at": r["updated_at"], "closed_at": r["closed_at"],
             "comments_count": r["comments_count"] if r["comments_count"] is not None else 0,
             "issue_type": issue_type(r), "priority": priority(r)} for r in rows.values()]


def merged_reviews(root: str) -> list[dict]:
    valid, _, _ = checked(root)
    versions = [(stored_order(r, None), r) for r in rows_of(root, "reviews")]
    versions += [(landed_order(r, None), r) for r in normalized(valid, ("reviews",))]
    rows = insert_or_replace(versions, [("id",)])
    return [{k: r[k] for k in ("id", "repo", "pr_number", "reviewer_login", "state", "submitted_at")}
            for r in rows.values()]


def merged_comments(root: str) -> list[dict]:
    valid, _, _ = checked(root)
    pr_keys = {(r["repo"], r["number"]) for r in rows_of(root, "pull_requests")}
    pr_keys |= {(r["repo"], r["number"]) for r in normalized(valid, ("pulls", "pull_detail"))}
    versions = [(stored_order(r, "updated_at"), r) for r in rows_of(root, "comments")]
    for r in normalized(valid, ("comments",)):
        is_pr = (r["repo"], r["parent_number"]) in pr_keys
        routed = dict(r, issue_number=None if is_pr else r["parent_number"],
                      pr_number=r["parent_number"] if is_pr else None, comment_type="pr" if is_pr else "issue")
        versions.append((landed_order(routed, "updated_at"), routed))
    rows = insert_or_replace(versions, [("id",)])
    return [{k: r[k] for k in ("id", "repo", "issue_number", "pr_number", "comment_type", "updated_at", "body")}
            for r in rows.values()]


def merged_releases(root: str) -> list[dict]:
    valid, _, _ = checked(root)
    versions = [(stored_order(r, None), r) for r in rows_of(root, "releases")]
    versions += [(landed_order(r, None), r) for r in normalized(valid, ("releases",))]
    rows = insert_or_replace(versions, [("id",), ("repo", "tag_name")])
    return [{"id": r["id"], "repo": r["repo"], "tag_name": r["tag_name"], "created_at": r["created_at"],
             "draft": bool(r["draft"]), "prerelease": bool(r["prerelease"]),
             "is_breaking": "breaking" in ((r["name"] or "") + (r["body"] or "")).lower()}
            for r in rows.values()]
