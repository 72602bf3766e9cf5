"""Daily and weekly series: lifecycle events, flow, backlog, activity and churn.

Every series is first aggregated to one row per ``(repo, day)``; running totals
and weekly resampling then work on that calendar, whose size per repository is
bounded by the number of days, not by the number of items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.time import cutoff_midnight, keep_since, utc_day, week_ending_monday, window_start
from repopulse.operators.metrics import DEFAULT_DAYS

RESAMPLE_DAILY_UP_TO = 60
PR_CLOSED_AT = "updated_at"  # so a later update of a closed pull request moves its date


def _events(df: DataFrame, kind: str, closed_at: Column, is_closed: Column) -> DataFrame:
    opened = F.struct(F.lit("opened").alias("event"), F.col("created_at").alias("ts"))
    closed = F.when(is_closed & closed_at.isNotNull(),
                    F.struct(F.lit("closed").alias("event"), closed_at.alias("ts")))
    both = F.filter(F.array(opened, closed), lambda e: e.isNotNull())
    return df.select("repo", F.lit(kind).alias("kind"), "id", F.inline(both)).select(
        "repo", "kind", "id", "event", utc_day("ts").alias("date"))


def lifecycle_events(pull_requests: DataFrame, issues: DataFrame, as_of=None,
                     days: float | None = DEFAULT_DAYS, pr_closed_at: str | Column = PR_CLOSED_AT) -> DataFrame:
    """``repo, kind, id, event, date``: opened and closed events of windowed items.

    A closed or merged PR leaves the backlog at ``pr_closed_at``, a column or an
    expression; an issue at its ``closed_at``. Each table is scanned once; each row yields one or two events.
    """
    start = window_start(as_of, days)
    prs = keep_since(pull_requests, "created_at", start)
    iss = keep_since(issues, "created_at", start)
    pr_closed = F.coalesce(F.col("state").isin("closed", "merged"), F.lit(False))
    is_closed = F.coalesce(F.col("state") == F.lit("closed"), F.lit(False))
    return _events(prs, "pr", F.col(pr_closed_at) if isinstance(pr_closed_at, str) else pr_closed_at, pr_closed).unionByName(
        _events(iss, "issue", F.col("closed_at"), is_closed))


def daily_flow(pull_requests: DataFrame, issues: DataFrame, as_of=None,
               days: float | None = DEFAULT_DAYS, pr_closed_at: str | Column = PR_CLOSED_AT) -> DataFrame:
    """``repo, date, opened, closed`` for days with at least one event."""
    ev = lifecycle_events(pull_requests, issues, as_of, days, pr_closed_at)
    return ev.groupBy("repo", "date").agg(
        F.count_if(F.col("event") == "opened").alias("opened"),
        F.count_if(F.col("event") == "closed").alias("closed"),
    )


def backlog_trend(pull_requests: DataFrame, issues: DataFrame, as_of=None,
                  days: float | None = DEFAULT_DAYS, pr_closed_at: str | Column = PR_CLOSED_AT) -> DataFrame:
    """``repo, date, opened, closed, backlog``: running opened minus closed from 0."""
    flow = daily_flow(pull_requests, issues, as_of, days, pr_closed_at)
    running = Window.partitionBy("repo").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flow.withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(running))


def activity_timeline(pull_requests: DataFrame, issues: DataFrame, as_of=None,
                      days: float | None = 90) -> DataFrame:
    """``repo, date, type, state, count``: items created per UTC day, type and state.

    Counts from midnight UTC of the cutoff day; ``days`` 0 or None means all time.
    """
    start = cutoff_midnight(as_of, days)
    rows = keep_since(pull_requests, "created_at", start).select("repo", "created_at", "state", F.lit("PR").alias("type")) \
        .unionByName(keep_since(issues, "created_at", start).select("repo", "created_at", "state", F.lit("Issue").alias("type")))
    return rows.groupBy("repo", utc_day("created_at").alias("date"), "type", "state").agg(
        F.count(F.lit(1)).alias("count"))


def code_churn(pull_requests: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``repo, date, additions, deletions`` summed by UTC creation day, nulls as 0."""
    prs = keep_since(pull_requests, "created_at", window_start(as_of, days))
    return prs.groupBy("repo", utc_day("created_at").alias("date")).agg(
        F.coalesce(F.sum("additions"), F.lit(0)).alias("additions"),
        F.coalesce(F.sum("deletions"), F.lit(0)).alias("deletions"),
    )


def _daily(days: float | None) -> bool:
    return days is not None and days <= RESAMPLE_DAILY_UP_TO


def backlog_resampled(pull_requests: DataFrame, issues: DataFrame, as_of=None,
                      days: float | None = DEFAULT_DAYS, pr_closed_at: str | Column = PR_CLOSED_AT) -> DataFrame:
    """The backlog as plotted: daily up to 60 days, else weeks ending Monday.

    Weekly rows sum opened and closed and keep the backlog of the week's last
    day; weeks without daily rows are absent.
    """
    trend = backlog_trend(pull_requests, issues, as_of, days, pr_closed_at)
    if _daily(days):
        return trend.select("repo", F.col("date").alias("period_date"), "opened", "closed", "backlog")
    return trend.groupBy("repo", week_ending_monday("date").alias("period_date")).agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"),
        F.max_by("backlog", "date").alias("backlog"))


def churn_resampled(pull_requests: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """Code churn as plotted: daily up to 60 days, else weekly with empty weeks as 0."""
    churn = code_churn(pull_requests, as_of, days)
    if _daily(days):
        return churn.select("repo", F.col("date").alias("period_date"), "additions", "deletions")
    weekly = churn.groupBy("repo", week_ending_monday("date").alias("period_date")).agg(
        F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions"))
    calendar = weekly.groupBy("repo").agg(F.min("period_date").alias("_a"), F.max("period_date").alias("_b")).select(
        "repo", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("period_date"))
    return calendar.join(weekly, ["repo", "period_date"], "left").select(
        "repo", "period_date",
        F.coalesce("additions", F.lit(0)).alias("additions"),
        F.coalesce("deletions", F.lit(0)).alias("deletions"))


# Reference SQL (DuckDB) for the default window: as_of 2026-07-01 UTC, 30 days.
_START = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"
LIFECYCLE_EVENTS_SQL = f"""
SELECT repo, 'pr' AS kind, id, 'opened' AS event, CAST(timezone('UTC', created_at) AS DATE) AS date
FROM pull_requests WHERE created_at >= {_START}
UNION ALL
SELECT repo, 'pr', id, 'closed', CAST(timezone('UTC', updated_at) AS DATE)
FROM pull_requests WHERE created_at >= {_START} AND state IN ('closed', 'merged') AND updated_at IS NOT NULL
UNION ALL
SELECT repo, 'issue', id, 'opened', CAST(timezone('UTC', created_at) AS DATE)
FROM issues WHERE created_at >= {_START}
UNION ALL
SELECT repo, 'issue', id, 'closed', CAST(timezone('UTC', closed_at) AS DATE)
FROM issues WHERE created_at >= {_START} AND state = 'closed' AND closed_at IS NOT NULL"""

DAILY_FLOW_SQL = f"""
SELECT repo, date, count(*) FILTER (WHERE event = 'opened')::BIGINT AS opened,
       count(*) FILTER (WHERE event = 'closed')::BIGINT AS closed
FROM ({LIFECYCLE_EVENTS_SQL}) GROUP BY repo, date"""

BACKLOG_TREND_SQL = f"""
SELECT repo, date, opened, closed,
       (sum(opened - closed) OVER (PARTITION BY repo ORDER BY date))::BIGINT AS backlog
FROM ({DAILY_FLOW_SQL})"""

BACKLOG_RESAMPLED_SQL = f"""
SELECT repo, date AS period_date, opened, closed, backlog FROM ({BACKLOG_TREND_SQL})"""

ACTIVITY_TIMELINE_SQL = """
SELECT repo, CAST(timezone('UTC', created_at) AS DATE) AS date, type, state, count(*)::BIGINT AS count FROM (
  SELECT repo, created_at, state, 'PR' AS type FROM pull_requests
  UNION ALL SELECT repo, created_at, state, 'Issue' FROM issues)
WHERE created_at >= TIMESTAMPTZ '2026-04-02 00:00:00+00' GROUP BY ALL"""

CODE_CHURN_SQL = f"""
SELECT repo, CAST(timezone('UTC', created_at) AS DATE) AS date,
       coalesce(sum(additions), 0)::BIGINT AS additions, coalesce(sum(deletions), 0)::BIGINT AS deletions
FROM pull_requests WHERE created_at >= {_START} GROUP BY ALL"""

CHURN_RESAMPLED_SQL = f"SELECT repo, date AS period_date, additions, deletions FROM ({CODE_CHURN_SQL})"

# Reference SQL (DuckDB) for the weekly branches, over all time (days null). A day
# belongs to the week ending on the first Monday on or after it.
_ALL_TIME_FLOW = """
SELECT repo, date, count(*) FILTER (WHERE event = 'opened')::BIGINT AS opened,
       count(*) FILTER (WHERE event = 'closed')::BIGINT AS closed FROM (
  SELECT repo, 'opened' AS event, CAST(timezone('UTC', created_at) AS DATE) AS date FROM pull_requests
  UNION ALL SELECT repo, 'closed', CAST(timezone('UTC', updated_at) AS DATE) FROM pull_requests
    WHERE state IN ('closed', 'merged') AND updated_at IS NOT NULL
  UNION ALL SELECT repo, 'opened', CAST(timezone('UTC', created_at) AS DATE) FROM issues
  UNION ALL SELECT repo, 'closed', CAST(timezone('UTC', closed_at) AS DATE) FROM issues
    WHERE state = 'closed' AND closed_at IS NOT NULL)
GROUP BY repo, date"""

_WEEK_END = "CAST(date + ((8 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE)"

BACKLOG_RESAMPLED_WEEKLY_SQL = f"""
WITH t AS (SELECT repo, date, opened, closed,
                  sum(opened - closed) OVER (PARTITION BY repo ORDER BY date) AS backlog
           FROM ({_ALL_TIME_FLOW})),
w AS (SELECT *, {_WEEK_END} AS period_date FROM t)
SELECT repo, period_date, sum(opened)::BIGINT AS opened, sum(closed)::BIGINT AS closed,
       arg_max(backlog, date)::BIGINT AS backlog
FROM w GROUP BY repo, period_date"""

CHURN_RESAMPLED_WEEKLY_SQL = f"""
WITH c AS (SELECT repo, CAST(timezone('UTC', created_at) AS DATE) AS date,
                  coalesce(sum(additions), 0) AS additions, coalesce(sum(deletions), 0) AS deletions
           FROM pull_requests GROUP BY ALL),
w AS (SELECT repo, {_WEEK_END} AS period_date,
             additions, deletions FROM c),
weeks AS (SELECT repo, period_date, sum(additions) AS additions, sum(deletions) AS deletions FROM w GROUP BY ALL),
span AS (SELECT repo, min(period_date) AS a, max(period_date) AS b FROM weeks GROUP BY repo),
cal AS (SELECT repo, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS period_date FROM span)
SELECT cal.repo, cal.period_date, coalesce(weeks.additions, 0)::BIGINT AS additions,
       coalesce(weeks.deletions, 0)::BIGINT AS deletions
FROM cal LEFT JOIN weeks USING (repo, period_date)"""
