"""The history of every repository by calendar month, in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.time import days_between, utc_day
from repopulse.operators.stats import exact_median


def month_of(ts: str) -> Column:
    """The first day of a time's month."""
    return F.trunc(utc_day(ts), "month")


def activity(pull_requests: DataFrame, issues: DataFrame, comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """``repo, month, login`` of every created item and comment and every review."""
    parts = [(pull_requests, "user_login", "created_at"), (issues, "user_login", "created_at"),
             (comments, "user_login", "created_at"), (reviews, "reviewer_login", "submitted_at")]
    rows = [table.select("repo", month_of(ts).alias("month"), F.col(login).alias("login")) for table, login, ts in parts]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3]).where("month IS NOT NULL")


def monthly_history(pull_requests: DataFrame, issues: DataFrame, comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per repository and month, from its first to its last with any event.

    Everything counts in the month in which it happened. ``open_prs`` and
    ``open_issues`` are what was open at the month's end.
    """
    def events(table: DataFrame, kind: str, ts: str, state: str | None = None) -> DataFrame:
        rows = table if state is None else table.where(F.col("state") == state)
        return rows.select("repo", month_of(ts).alias("month"), F.lit(kind).alias("kind")).where("month IS NOT NULL")

    kinds = ["opened_prs", "merged_prs", "closed_prs", "opened_issues", "closed_issues"]
    happened = (events(pull_requests, "opened_prs", "created_at")
                .unionByName(events(pull_requests, "merged_prs", "merged_at", "merged"))
                .unionByName(events(pull_requests, "closed_prs", "closed_at", "closed"))
                .unionByName(events(issues, "opened_issues", "created_at"))
                .unionByName(events(issues, "closed_issues", "closed_at", "closed")))
    counts = happened.groupBy("repo", "month").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])
    people = activity(pull_requests, issues, comments, reviews).groupBy("repo", "month", "login").agg(F.lit(1)).groupBy(
        "repo", "month").agg(F.count("login").alias("active_contributors"))
    known = counts.join(people, ["repo", "month"], "full")
    calendar = known.groupBy("repo").agg(F.min("month").alias("a"), F.max("month").alias("b")).select(
        "repo", F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    merges = pull_requests.where(F.col("state") == "merged").select(
        "repo", month_of("merged_at").alias("month"), days_between("created_at", "merged_at").alias("days")).where("month IS NOT NULL")
    medians = exact_median(merges, ["repo", "month"], "days", "median_merge_days")
    rows = calendar.join(known, ["repo", "month"], "left").join(medians, ["repo", "month"], "left").fillna(
        0, [*kinds, "active_contributors", "median_merge_days"])
    # A repository has one row a month here, however large it is.
    so_far = Window.partitionBy("repo").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "repo", "month", "opened_prs", "merged_prs", "closed_prs",
        F.sum(F.expr("opened_prs - merged_prs - closed_prs")).over(so_far).alias("open_prs"),
        "opened_issues", "closed_issues",
        F.sum(F.expr("opened_issues - closed_issues")).over(so_far).alias("open_issues"),
        "median_merge_days", "active_contributors")


def contributor_retention(pull_requests: DataFrame, issues: DataFrame, comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """How many newcomers of each month (``cohort``) were active in that and each later month.

    Months in which nobody of a cohort was active give no row.
    """
    active = activity(pull_requests, issues, comments, reviews).where("login IS NOT NULL")
    people = active.groupBy("repo", "login").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    counts = people.select("repo", "cohort", F.explode("months").alias("month")).groupBy("repo", "cohort", "month").agg(
        F.count(F.lit(1)).alias("active"))
    newcomers = F.first("active").over(Window.partitionBy("repo", "cohort").orderBy("month"))
    return counts.withColumn("newcomers", newcomers).select(
        "repo", "cohort", "month", "newcomers", "active", (F.col("active") / F.col("newcomers")).alias("share"))


# Reference SQL (DuckDB).
_ACTIVITY = """
  SELECT repo, user_login AS login, created_at AS ts FROM pull_requests
  UNION ALL SELECT repo, user_login, created_at FROM issues
  UNION ALL SELECT repo, user_login, created_at FROM comments
  UNION ALL SELECT repo, reviewer_login, submitted_at FROM reviews"""
_MONTH = "CAST(date_trunc('month', timezone('UTC', {})) AS DATE)"
CONTRIBUTOR_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT repo, login, {_MONTH.format("ts")} AS month FROM ({_ACTIVITY}) WHERE login IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY repo, login) AS cohort FROM a),
n AS (SELECT repo, cohort, count(DISTINCT login) AS newcomers FROM c GROUP BY ALL)
SELECT repo, cohort, month, newcomers, count(*) AS active, count(*) / newcomers AS share
FROM c JOIN n USING (repo, cohort) GROUP BY repo, cohort, month, newcomers"""
MONTHLY_HISTORY_SQL = f"""
WITH e AS (
  SELECT repo, created_at AS ts, 'po' AS kind, NULL AS days FROM pull_requests
  UNION ALL SELECT repo, merged_at, 'pm', (epoch_us(merged_at) - epoch_us(created_at)) / 86400e6 FROM pull_requests WHERE state = 'merged'
  UNION ALL SELECT repo, closed_at, 'pc', NULL FROM pull_requests WHERE state = 'closed'
  UNION ALL SELECT repo, created_at, 'io', NULL FROM issues
  UNION ALL SELECT repo, closed_at, 'ic', NULL FROM issues WHERE state = 'closed'
  UNION ALL SELECT repo, ts, login, -1 FROM ({_ACTIVITY})),
m AS (SELECT *, {_MONTH.format("ts")} AS month FROM e WHERE ts IS NOT NULL),
r AS (SELECT repo, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m GROUP BY repo)
SELECT r.repo, r.month,
  count(*) FILTER (m.month = r.month AND kind = 'po' AND days IS NULL) AS opened_prs,
  count(*) FILTER (m.month = r.month AND kind = 'pm' AND days IS DISTINCT FROM -1) AS merged_prs,
  count(*) FILTER (m.month = r.month AND kind = 'pc' AND days IS NULL) AS closed_prs,
  count(*) FILTER (kind = 'po' AND days IS NULL) - count(*) FILTER (kind IN ('pm', 'pc') AND days IS DISTINCT FROM -1) AS open_prs,
  count(*) FILTER (m.month = r.month AND kind = 'io' AND days IS NULL) AS opened_issues,
  count(*) FILTER (m.month = r.month AND kind = 'ic' AND days IS NULL) AS closed_issues,
  count(*) FILTER (kind = 'io' AND days IS NULL) - count(*) FILTER (kind = 'ic' AND days IS NULL) AS open_issues,
  coalesce(median(days) FILTER (m.month = r.month AND kind = 'pm' AND days <> -1), 0.0) AS median_merge_days,
  count(DISTINCT kind) FILTER (m.month = r.month AND days = -1) AS active_contributors
FROM r JOIN m ON m.repo = r.repo AND m.month <= r.month GROUP BY r.repo, r.month"""
