"""Keyword classifiers of pull requests, issues and releases, as native expressions.

Inputs are lower-cased. Labels match whole (no trimming), title words match as
substrings, so 'prefix' contains 'fix'. All label rules are tried, in order,
before any title rule, and the first hit wins. Null labels, null label elements
and null titles match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pull-request type: (result, labels that match whole, title substrings).
PR_TYPE_RULES = [
    ("bugfix", ["bug", "bugfix", "fix"], ["fix", "bug", "patch", "hotfix"]),
    ("feature", ["feature", "enhancement", "new-feature"], ["add", "feature", "implement", "new"]),
    ("docs", ["documentation", "docs"], ["doc", "readme", "documentation"]),
    ("maintenance", ["maintenance", "refactor", "cleanup"], ["refactor", "cleanup", "maintenance", "update"]),
]
PR_TYPE_DEFAULT = "feature"

# Issue type: (result, labels that match whole, title substrings).
ISSUE_TYPE_RULES = [
    ("bug", ["bug", "error", "broken"], ["bug", "error", "broken", "issue", "problem"]),
    ("feature", ["feature", "enhancement", "feature-request"], ["feature", "request", "add", "implement"]),
    ("question", ["question", "help", "support"], ["how", "question", "?"]),
    ("documentation", ["documentation", "docs"], ["doc", "documentation", "readme"]),
]
ISSUE_TYPE_DEFAULT = "question"

# Issue priority from labels only: (result, labels that match whole).
PRIORITY_RULES = [
    ("critical", ["critical", "urgent", "high-priority"]),
    ("high", ["high", "important"]),
    ("medium", ["medium", "normal"]),
    ("low", ["low", "minor"]),
]
PRIORITY_DEFAULT = "medium"

# Breaking-change labels, and patterns searched in lower(title + ' ' + body).
BREAKING_LABELS = ["breaking", "breaking-change", "major"]
BREAKING_PATTERNS = [
    r"breaking\s*change",
    r"breaking\s*api",
    r"backwards?\s*incompatible",
    r"major\s*version",
    r"removed?\s+deprecated",
    r"api\s*change",
]

# Issue-linking keywords followed by optional white space, '#' and digits.
ISSUE_REFERENCE_PATTERN = r"(?:fix(?:es)?|close(?:s)?|resolve(?:s)?|reference(?:s)?)\s*#(\d+)"


def unicode_regex(pattern: str) -> str:
    """Make ``\\s`` match any Unicode white space, as in Python, not only ASCII."""
    return "(?U)" + pattern.replace(r"\s", r"[\s\x1c-\x1f]").replace(r"\d", "[0-9]")


def label_matches(labels: str | Column, names: list[str]) -> Column:
    """True when any lower-cased label equals one of ``names``; never null."""
    c = F.col(labels) if isinstance(labels, str) else labels
    hit = F.exists(c, lambda x: F.coalesce(F.lower(x).isin(names), F.lit(False)))
    return F.coalesce(hit, F.lit(False))


def title_contains(title: str | Column, words: list[str]) -> Column:
    c = F.lower(F.col(title) if isinstance(title, str) else title)
    hit = None
    for w in words:
        cond = c.contains(w)
        hit = cond if hit is None else (hit | cond)
    return F.coalesce(hit, F.lit(False))


def _rule_chain(rules, default: str, labels: str | Column, title: str | Column | None) -> Column:
    expr = None
    branches = [(name, label_matches(labels, lab)) for name, lab, *_ in rules]
    if title is not None:
        branches += [(name, title_contains(title, words)) for name, _, words in rules]
    for name, cond in branches:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def pr_type(title: str | Column = "title", labels: str | Column = "labels", rules=PR_TYPE_RULES,
            default: str = PR_TYPE_DEFAULT) -> Column:
    """bugfix, feature, docs or maintenance, unless other rules are given."""
    return _rule_chain(rules, default, labels, title)


def issue_type(title: str | Column = "title", labels: str | Column = "labels", rules=ISSUE_TYPE_RULES,
               default: str = ISSUE_TYPE_DEFAULT) -> Column:
    """bug, feature, question or documentation, unless other rules are given."""
    return _rule_chain(rules, default, labels, title)


def priority(labels: str | Column = "labels", rules=PRIORITY_RULES, default: str = PRIORITY_DEFAULT) -> Column:
    """critical, high, medium or low, from labels only, unless other rules are given."""
    return _rule_chain(rules, default, labels, None)


def breaking_pr(title: str | Column = "title", body: str | Column = "body",
                labels: str | Column = "labels") -> Column:
    """A breaking label, or a breaking pattern in lower(title + ' ' + body)."""
    t = F.col(title) if isinstance(title, str) else title
    b = F.col(body) if isinstance(body, str) else body
    text = F.lower(F.concat(F.coalesce(t, F.lit("")), F.lit(" "), F.coalesce(b, F.lit(""))))
    pattern = unicode_regex("|".join(f"(?:{p})" for p in BREAKING_PATTERNS))
    return label_matches(labels, BREAKING_LABELS) | text.rlike(pattern)


def breaking_release(name: str | Column = "name", body: str | Column = "body") -> Column:
    """'breaking' occurs in lower(name || body), no separator, nulls as empty."""
    n = F.col(name) if isinstance(name, str) else name
    b = F.col(body) if isinstance(body, str) else body
    text = F.lower(F.concat(F.coalesce(n, F.lit("")), F.coalesce(b, F.lit(""))))
    return text.contains("breaking")


def issue_reference_numbers(body: str | Column = "body") -> Column:
    """Referenced numbers in order of mention; numbers beyond bigint are skipped."""
    b = F.col(body) if isinstance(body, str) else body
    found = F.regexp_extract_all(F.lower(b), F.lit(unicode_regex(ISSUE_REFERENCE_PATTERN)), 1)
    as_numbers = F.transform(found, lambda s: s.try_cast("bigint"))
    return F.filter(as_numbers, lambda n: n.isNotNull())
