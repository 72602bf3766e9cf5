"""Scorecards: the report figures for all time and the last 90, 60 and 30 days.

Instead of re-running every metric once per period, each table is scanned once:
the look-back windows are nested, so a row carries one flag per period and a
single conditional aggregation produces the counts of all periods. Medians of
all periods and all metrics go through one batched exact-median pass keyed by
``(repo, period, metric)``. The result is unpivoted to one row per
``(repo, period)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.time import days_between, since, window_start
from repopulse.operators.responses import IGNORED_LOGINS, issue_responses, pr_responses
from repopulse.operators.stats import exact_median

PERIODS = [("all", None), ("90", 90), ("60", 60), ("30", 30)]

OVERVIEW_COLUMNS = ["open_prs", "open_issues", "total", "unique_contributors", "total_engagements",
                    "throughput", "releases", "churn"]
PR_COLUMNS = ["median_merge_days", "median_pr_response_days", "merge_rate", "total_merged", "total_prs",
              "pr_backlog"]
ISSUE_COLUMNS = ["median_close_days", "median_issue_response_days", "close_rate", "total_closed",
                 "total_issues", "issue_backlog"]
HEALTH_COLUMNS = OVERVIEW_COLUMNS + [
    "median_merge_days", "median_pr_response_days", "merge_rate", "pr_backlog",
    "median_close_days", "median_issue_response_days", "close_rate", "issue_backlog",
]


def _starts(as_of) -> list[tuple[str, object]]:
    return [(label, window_start(as_of, days)) for label, days in PERIODS]


def _is(col: str, value: str) -> Column:
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


# The columns that hold each table's author, time and state.
_SOURCES = {
    "pr": ("user_login", "created_at", "state"),
    "issue": ("user_login", "created_at", "state"),
    "comment": ("user_login", "created_at", None),
    "review": ("reviewer_login", "submitted_at", None),
    "release": (None, "created_at", None),
}


def _period_counts(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """One row per repo with every count of every period, plus table presence.

    ``tables`` holds the tables to count, by their names in ``_SOURCES``; the counts
    of others are 0.
    """
    def narrow(name: str) -> DataFrame:
        login, ts, state = (F.lit(None).cast("string") if c is None else F.col(c) for c in _SOURCES[name])
        return tables[name].select("repo", login.alias("login"), F.lit(name).alias("kind"), ts.alias("ts"),
                                   state.alias("state"))

    rows = reduce(DataFrame.unionByName, [narrow(name) for name in tables])
    kind = F.col("kind")
    engaged = kind.isin("pr", "issue", "comment", "review")
    first: list[Column] = [F.count_if(kind == k).alias(f"has_{k}") for k in ("pr", "issue", "comment", "review", "release")]
    for label, start in _starts(as_of):
        w = since("ts", start)
        first += [
            F.count_if(w & engaged).alias(f"eng_{label}"),
            F.count_if(w & (kind == "pr")).alias(f"prs_{label}"),
            F.count_if(w & (kind == "pr") & _is("state", "open")).alias(f"pr_open_{label}"),
            F.count_if(w & (kind == "pr") & _is("state", "merged")).alias(f"pr_merged_{label}"),
            F.count_if(w & (kind == "issue")).alias(f"issues_{label}"),
            F.count_if(w & (kind == "issue") & _is("state", "open")).alias(f"issue_open_{label}"),
            F.count_if(w & (kind == "issue") & _is("state", "closed")).alias(f"issue_closed_{label}"),
            F.count_if(w & (kind == "release")).alias(f"rel_{label}"),
        ]
    per_login = rows.groupBy("repo", "login").agg(*first)
    sums = [F.sum(c).alias(c) for c in per_login.columns if c not in ("repo", "login")]
    uniques = [F.count_if(F.col("login").isNotNull() & (F.col(f"eng_{label}") > 0)).alias(f"uniq_{label}")
               for label, _ in PERIODS]
    return per_login.groupBy("repo").agg(*sums, *uniques)


def _unpivot(counts: DataFrame) -> DataFrame:
    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part) * F.lit(100.0), F.col(whole).cast("double")), F.lit(0.0))

    rows = []
    for label, _ in PERIODS:
        rows.append(F.struct(
            F.lit(label).alias("period"),
            F.col(f"pr_open_{label}").alias("open_prs"),
            F.col(f"issue_open_{label}").alias("open_issues"),
            (F.col(f"pr_open_{label}") + F.col(f"issue_open_{label}")).alias("total"),
            F.col(f"uniq_{label}").alias("unique_contributors"),
            F.col(f"eng_{label}").alias("total_engagements"),
            (F.col(f"issue_closed_{label}") + F.col(f"pr_merged_{label}")).alias("throughput"),
            F.col(f"rel_{label}").alias("releases"),
            F.col(f"pr_merged_{label}").alias("churn"),
            ratio(f"pr_merged_{label}", f"prs_{label}").alias("merge_rate"),
            F.col(f"pr_merged_{label}").alias("total_merged"),
            F.col(f"prs_{label}").alias("total_prs"),
            F.col(f"pr_open_{label}").alias("pr_backlog"),
            ratio(f"issue_closed_{label}", f"issues_{label}").alias("close_rate"),
            F.col(f"issue_closed_{label}").alias("total_closed"),
            F.col(f"issues_{label}").alias("total_issues"),
            F.col(f"issue_open_{label}").alias("issue_backlog"),
        ))
    presence = [F.col(f"has_{k}") > 0 for k in ("pr", "issue")]
    return counts.select("repo", presence[0].alias("_has_pr"), presence[1].alias("_has_issue"),
                         F.inline(F.array(*rows)))


def _in_periods(ts: str, as_of) -> Column:
    """The labels of the periods an item created at ``ts`` belongs to."""
    return F.filter(F.array(*[F.when(since(ts, s), F.lit(label)) for label, s in _starts(as_of)]),
                    lambda p: p.isNotNull())


def _first_by_period(items: DataFrame, responses: DataFrame, as_of, metric: str) -> DataFrame:
    """Response delays per period: responses are windowed like the items they answer."""
    starts = _starts(as_of)
    firsts = responses.groupBy("repo", "number").agg(*[
        F.min(F.when(since("ts", s), F.col("ts"))).alias(f"_f_{label}") for label, s in starts])
    joined = items.select("repo", "number", "created_at").join(firsts, ["repo", "number"])
    per_period = F.array(*[
        F.when(since("created_at", s) & F.col(f"_f_{label}").isNotNull(),
               F.struct(F.lit(label).alias("period"), days_between("created_at", f"_f_{label}").alias("value")))
        for label, s in starts])
    return joined.select("repo", F.inline(F.filter(per_period, lambda x: x.isNotNull()))).withColumn(
        "metric", F.lit(metric))


def _period_values(df: DataFrame, ts: str, value: Column, keep: Column, as_of, metric: str) -> DataFrame:
    return df.where(keep).select("repo", F.explode(_in_periods(ts, as_of)).alias("period"),
                                 value.alias("value"), F.lit(metric).alias("metric"))


def _medians(pull_requests, issues, comments, reviews, as_of, metrics: list[str],
             ignored_logins=IGNORED_LOGINS) -> DataFrame:
    parts = []
    if "median_merge_days" in metrics:
        parts.append(_period_values(pull_requests, "created_at", days_between("created_at", "merged_at"),
                                    F.col("merged_at").isNotNull(), as_of, "median_merge_days"))
    if "median_pr_response_days" in metrics:
        parts.append(_first_by_period(pull_requests, pr_responses(comments, reviews, ignored_logins), as_of,
                                      "median_pr_response_days"))
    if "median_close_days" in metrics:
        parts.append(_period_values(issues, "created_at", days_between("created_at", "closed_at"),
                                    _is("state", "closed") & F.col("closed_at").isNotNull(), as_of,
                                    "median_close_days"))
    if "median_issue_response_days" in metrics:
        parts.append(_first_by_period(issues, issue_responses(comments), as_of, "median_issue_response_days"))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    med = exact_median(values, ["repo", "period", "metric"], "value", "median")
    return med.groupBy("repo", "period").pivot("metric", metrics).agg(F.first("median"))


def _assemble(counted: dict[str, DataFrame], med: DataFrame, as_of, metrics) -> DataFrame:
    counts = _unpivot(_period_counts(counted, as_of))
    out = counts.join(med, ["repo", "period"], "left")
    for m in metrics:
        out = out.withColumn(m, F.coalesce(F.col(m), F.lit(0.0)))
    return out


def overview_scorecard(pull_requests, issues, comments, reviews, releases, as_of=None) -> DataFrame:
    """Overview figures per repo present in any table, for each period."""
    tables = {"pr": pull_requests, "issue": issues, "comment": comments, "review": reviews, "release": releases}
    return _unpivot(_period_counts(tables, as_of)).select("repo", "period", *OVERVIEW_COLUMNS)


def pr_scorecard(pull_requests, comments, reviews, as_of=None) -> DataFrame:
    """Pull-request figures per repo present in pull_requests, for each period."""
    metrics = ["median_merge_days", "median_pr_response_days"]
    medians = _medians(pull_requests, None, comments, reviews, as_of, metrics)
    out = _assemble({"pr": pull_requests}, medians, as_of, metrics)
    return out.where("_has_pr").select("repo", "period", *PR_COLUMNS)


def issue_scorecard(issues, comments, as_of=None) -> DataFrame:
    """Issue figures per repo present in issues, for each period."""
    metrics = ["median_close_days", "median_issue_response_days"]
    out = _assemble({"issue": issues}, _medians(None, issues, comments, None, as_of, metrics), as_of, metrics)
    return out.where("_has_issue").select("repo", "period", *ISSUE_COLUMNS)


def health_report(pull_requests, issues, comments, reviews, releases, as_of=None) -> DataFrame:
    """All scorecards of every repository in one table, keyed by ``(repo, period)``.

    PR figures are null for a repository with no pull requests and issue
    figures null for one with no issues, as in a join of the three scorecards.
    """
    metrics = ["median_merge_days", "median_pr_response_days", "median_close_days", "median_issue_response_days"]
    tables = {"pr": pull_requests, "issue": issues, "comment": comments, "review": reviews, "release": releases}
    out = _assemble(tables, _medians(pull_requests, issues, comments, reviews, as_of, metrics), as_of, metrics)
    pr_cols = {"median_merge_days", "median_pr_response_days", "merge_rate", "pr_backlog"}
    issue_cols = {"median_close_days", "median_issue_response_days", "close_rate", "issue_backlog"}
    cols = []
    for c in HEALTH_COLUMNS:
        if c in pr_cols:
            cols.append(F.when(F.col("_has_pr"), F.col(c)).alias(c))
        elif c in issue_cols:
            cols.append(F.when(F.col("_has_issue"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select("repo", "period", *cols)


# Reference SQL (DuckDB) for as_of 2026-07-01 UTC: per-period aggregates joined on (repo, period).
_PERIODS_SQL = """per(period, s) AS (VALUES ('all', TIMESTAMPTZ '1900-01-01 00:00:00+00'),
  ('90', TIMESTAMPTZ '2026-04-02 00:00:00+00'), ('60', TIMESTAMPTZ '2026-05-02 00:00:00+00'),
  ('30', TIMESTAMPTZ '2026-06-01 00:00:00+00'))"""

_COUNTS_SQL = f"""{_PERIODS_SQL},
pr AS (SELECT p.repo, per.period, count(*) FILTER (WHERE state = 'open') AS po,
         count(*) FILTER (WHERE state = 'merged') AS pm, count(*) AS pn
       FROM pull_requests p JOIN per ON p.created_at >= per.s GROUP BY ALL),
iss AS (SELECT i.repo, per.period, count(*) FILTER (WHERE state = 'open') AS io,
          count(*) FILTER (WHERE state = 'closed') AS ic, count(*) AS inn
        FROM issues i JOIN per ON i.created_at >= per.s GROUP BY ALL),
com AS (SELECT c.repo, per.period, count(*) AS cn FROM comments c JOIN per ON c.created_at >= per.s GROUP BY ALL),
rev AS (SELECT v.repo, per.period, count(*) AS vn FROM reviews v JOIN per ON v.submitted_at >= per.s GROUP BY ALL),
rel AS (SELECT r.repo, per.period, count(*) AS rn FROM releases r JOIN per ON r.created_at >= per.s GROUP BY ALL),
who AS (SELECT x.repo, per.period, count(DISTINCT x.login) AS un FROM (
          SELECT repo, user_login AS login, created_at AS ts FROM pull_requests
          UNION ALL SELECT repo, user_login, created_at FROM issues
          UNION ALL SELECT repo, user_login, created_at FROM comments
          UNION ALL SELECT repo, reviewer_login, submitted_at FROM reviews) x
        JOIN per ON x.ts >= per.s GROUP BY ALL),
resp AS (SELECT repo, pr_number AS number, created_at AS ts, user_login AS login FROM comments
         WHERE pr_number IS NOT NULL
         UNION ALL SELECT repo, pr_number, submitted_at, reviewer_login FROM reviews),
prf AS (SELECT p.repo, per.period, (epoch_us(min(x.ts)) - epoch_us(p.created_at)) / 86400e6 AS d
        FROM pull_requests p JOIN per ON p.created_at >= per.s
        JOIN resp x ON x.repo = p.repo AND x.number = p.number AND x.ts >= per.s
                   AND x.login IS DISTINCT FROM 'changeset-bot'
        GROUP BY p.id, p.repo, per.period, p.created_at),
isf AS (SELECT i.repo, per.period, (epoch_us(min(c.created_at)) - epoch_us(i.created_at)) / 86400e6 AS d
        FROM issues i JOIN per ON i.created_at >= per.s
        JOIN comments c ON c.repo = i.repo AND c.issue_number = i.number AND c.created_at >= per.s
        GROUP BY i.id, i.repo, per.period, i.created_at),
med AS (SELECT g.repo, g.period,
          (SELECT median((epoch_us(merged_at) - epoch_us(created_at)) / 86400e6) FROM pull_requests p
            WHERE p.repo = g.repo AND p.created_at >= g.s AND p.merged_at IS NOT NULL) AS mm,
          (SELECT median(d) FROM prf WHERE prf.repo = g.repo AND prf.period = g.period) AS mpr,
          (SELECT median((epoch_us(closed_at) - epoch_us(created_at)) / 86400e6) FROM issues i
            WHERE i.repo = g.repo AND i.created_at >= g.s AND i.state = 'closed' AND i.closed_at IS NOT NULL) AS mc,
          (SELECT median(d) FROM isf WHERE isf.repo = g.repo AND isf.period = g.period) AS mir
        FROM (SELECT r.repo, per.period, per.s FROM (
                SELECT repo FROM pull_requests UNION SELECT repo FROM issues UNION SELECT repo FROM comments
                UNION SELECT repo FROM reviews UNION SELECT repo FROM releases) r, per) g),
card AS (SELECT med.repo, med.period,
  coalesce(po, 0)::BIGINT AS open_prs, coalesce(io, 0)::BIGINT AS open_issues,
  (coalesce(po, 0) + coalesce(io, 0))::BIGINT AS total, coalesce(un, 0)::BIGINT AS unique_contributors,
  (coalesce(pn, 0) + coalesce(inn, 0) + coalesce(cn, 0) + coalesce(vn, 0))::BIGINT AS total_engagements,
  (coalesce(ic, 0) + coalesce(pm, 0))::BIGINT AS throughput, coalesce(rn, 0)::BIGINT AS releases,
  coalesce(pm, 0)::BIGINT AS churn,
  coalesce(mm, 0.0) AS median_merge_days, coalesce(mpr, 0.0) AS median_pr_response_days,
  coalesce(100.0::DOUBLE * pm / nullif(pn, 0), 0.0) AS merge_rate,
  coalesce(pm, 0)::BIGINT AS total_merged, coalesce(pn, 0)::BIGINT AS total_prs, coalesce(po, 0)::BIGINT AS pr_backlog,
  coalesce(mc, 0.0) AS median_close_days, coalesce(mir, 0.0) AS median_issue_response_days,
  coalesce(100.0::DOUBLE * ic / nullif(inn, 0), 0.0) AS close_rate,
  coalesce(ic, 0)::BIGINT AS total_closed, coalesce(inn, 0)::BIGINT AS total_issues,
  coalesce(io, 0)::BIGINT AS issue_backlog,
  med.repo IN (SELECT repo FROM pull_requests) AS has_pr, med.repo IN (SELECT repo FROM issues) AS has_issue
  FROM med LEFT JOIN pr USING (repo, period) LEFT JOIN iss USING (repo, period) LEFT JOIN com USING (repo, period)
  LEFT JOIN rev USING (repo, period) LEFT JOIN rel USING (repo, period) LEFT JOIN who USING (repo, period))"""

OVERVIEW_SCORECARD_SQL = f"""WITH {_COUNTS_SQL}
SELECT repo, period, open_prs, open_issues, total, unique_contributors, total_engagements, throughput,
       releases, churn FROM card"""

PR_SCORECARD_SQL = f"""WITH {_COUNTS_SQL}
SELECT repo, period, median_merge_days, median_pr_response_days, merge_rate, total_merged, total_prs, pr_backlog
FROM card WHERE has_pr"""

ISSUE_SCORECARD_SQL = f"""WITH {_COUNTS_SQL}
SELECT repo, period, median_close_days, median_issue_response_days, close_rate, total_closed, total_issues,
       issue_backlog FROM card WHERE has_issue"""

HEALTH_REPORT_SQL = f"""WITH {_COUNTS_SQL}
SELECT repo, period, open_prs, open_issues, total, unique_contributors, total_engagements, throughput, releases,
  churn,
  CASE WHEN has_pr THEN median_merge_days END AS median_merge_days,
  CASE WHEN has_pr THEN median_pr_response_days END AS median_pr_response_days,
  CASE WHEN has_pr THEN merge_rate END AS merge_rate, CASE WHEN has_pr THEN pr_backlog END AS pr_backlog,
  CASE WHEN has_issue THEN median_close_days END AS median_close_days,
  CASE WHEN has_issue THEN median_issue_response_days END AS median_issue_response_days,
  CASE WHEN has_issue THEN close_rate END AS close_rate, CASE WHEN has_issue THEN issue_backlog END AS issue_backlog
FROM card"""
