"""Release intervals and the merged pull requests credited to each release.

Both need "the next release" or "the latest release at or before a time" within
a repository. A window over a whole repository would sort all of its rows in one
task, so both are solved in two levels:

1. within ``(repo, UTC day)``, where a window only sees one day of activity;
2. across days, on a per-repository calendar with at most one row per day that
   has activity, which stays small however large the repository grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import classify
from repopulse.functions.time import as_utc, days_between, keep_since, utc_day, window_start
from repopulse.operators.metrics import DEFAULT_DAYS

_ALL_BEFORE = (Window.unboundedPreceding, Window.currentRow)


def next_start(releases: DataFrame) -> DataFrame:
    """Adds ``next_at``: the ``created_at`` of the next release of the same repo.

    Order is ``created_at`` then ``id``; the last release gets null.
    """
    r = releases.withColumn("_day", utc_day("created_at"))
    in_day = Window.partitionBy("repo", "_day").orderBy("created_at", "id")
    r = r.withColumn("_next_same_day", F.lead("created_at").over(in_day))
    days = r.groupBy("repo", "_day").agg(F.min("created_at").alias("_first"))
    calendar = Window.partitionBy("repo").orderBy("_day")
    days = days.select("repo", "_day", F.lead("_first").over(calendar).alias("_next_day_first"))
    return (r.join(days, ["repo", "_day"])
            .withColumn("next_at", F.coalesce("_next_same_day", "_next_day_first"))
            .drop("_day", "_next_same_day", "_next_day_first"))


def release_intervals(releases: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``id, repo, tag_name, start_at, end_at`` of each windowed release.

    A release covers the time up to the next release of its repository; the
    last one ends at ``as_of``. Drafts and prereleases count.
    """
    windowed = keep_since(releases, "created_at", window_start(as_of, days)).select(
        "id", "repo", "tag_name", "created_at")
    return next_start(windowed).select(
        "id", "repo", "tag_name", F.col("created_at").alias("start_at"),
        F.coalesce(F.col("next_at"), F.lit(as_utc(as_of))).alias("end_at"))


def count_by_latest_mark(events: DataFrame, marks: DataFrame) -> DataFrame:
    """Counts events per latest mark: ``repo, mark, n`` for each mark with events.

    ``events`` has ``repo, t``; ``marks`` has ``repo, mark, mark_t``. An event
    belongs to the greatest ``(mark_t, mark)`` with ``mark_t <= t`` in its repo;
    events with no such mark are not counted. Events are counted per
    ``(repo, day, mark)`` within their day first; a count with no mark earlier
    that day takes the last mark of an earlier day along a per-repository
    calendar of such counts, so no step orders a whole repository's events.
    """
    ev = events.select("repo", "t", utc_day("t").alias("_day"), F.lit(1).alias("_kind"),
                       F.lit(None).cast("long").alias("_mark"))
    mk = marks.select("repo", F.col("mark_t").alias("t"), utc_day("mark_t").alias("_day"),
                      F.lit(0).alias("_kind"), F.col("mark").alias("_mark"))
    same_day = Window.partitionBy("repo", "_day").orderBy("t", "_kind", "_mark").rowsBetween(*_ALL_BEFORE)
    per_day = (ev.unionByName(mk)
               .withColumn("_cand", F.last("_mark", ignorenulls=True).over(same_day))
               .where(F.col("_kind") == 1)
               .groupBy("repo", "_day", "_cand").agg(F.count(F.lit(1)).alias("n")))
    # Calendar rows: every (day, same-day mark) count, plus each day's last mark.
    counted = per_day.select("repo", "_day", "_cand", "n", F.lit(None).cast("long").alias("_mark"),
                             F.lit(0).alias("_k"))
    day_last = marks.groupBy("repo", utc_day("mark_t").alias("_day")).agg(
        F.max_by("mark", F.struct("mark_t", "mark")).alias("_mark")).select(
        "repo", "_day", F.lit(None).cast("long").alias("_cand"), F.lit(None).cast("long").alias("n"), "_mark",
        F.lit(1).alias("_k"))
    across = Window.partitionBy("repo").orderBy("_day", "_k").rowsBetween(*_ALL_BEFORE)
    return (counted.unionByName(day_last)
            .withColumn("_prev", F.last("_mark", ignorenulls=True).over(across))
            .where(F.col("_k") == 0)
            .select("repo", F.coalesce("_cand", "_prev").alias("mark"), "n")
            .where(F.col("mark").isNotNull())
            .groupBy("repo", "mark").agg(F.sum("n").alias("n")))


def release_changelog(pull_requests: DataFrame, releases: DataFrame) -> DataFrame:
    """Each merged pull request with the release that shipped it first.

    That is the earliest release of its repository created at or after the merge, of
    equally early ones that with the smaller id. ``release_id``, ``tag_name`` and
    ``days_to_release`` are null for work that is still unreleased. The release is
    looked for among those of the merge's own day, then on the next day with any.
    """
    merged = pull_requests.where((F.col("state") == "merged") & F.col("merged_at").isNotNull())
    work = merged.select(
        "id", "repo", "number", F.col("merged_at").alias("t"), classify.pr_type().alias("pr_type"),
        classify.breaking_pr().alias("is_breaking_change"), F.lit(None).cast("struct<at:timestamp,id:bigint,tag:string>").alias("release"))
    shipped = F.struct(F.col("created_at").alias("at"), "id", F.col("tag_name").alias("tag"))
    marks = releases.select("repo", F.col("created_at").alias("t"), shipped.alias("release"))
    rows = work.unionByName(marks, allowMissingColumns=True).withColumn("day", utc_day("t"))
    later_that_day = Window.partitionBy("repo", "day").orderBy("t", F.col("release.id").asc_nulls_first()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    placed = rows.withColumn("same_day", F.first("release", ignorenulls=True).over(later_that_day)).where("release IS NULL")

    later_days = Window.partitionBy("repo").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    calendar = rows.groupBy("repo", "day").agg(F.min("release").alias("earliest")).select(
        "repo", "day", F.first("earliest", ignorenulls=True).over(later_days).alias("later"))
    release = F.coalesce("same_day", "later")
    return placed.join(calendar, ["repo", "day"]).select(
        "id", "repo", "number", release["id"].alias("release_id"), release["tag"].alias("tag_name"),
        days_between(F.col("t"), release["at"]).alias("days_to_release"), "pr_type", "is_breaking_change")


def release_timeline(releases: DataFrame, pull_requests: DataFrame, as_of=None,
                     days: float | None = DEFAULT_DAYS) -> DataFrame:
    """``id, repo, release, release_date, merged_pr_count`` per windowed release.

    A merged PR counts for the release whose interval holds its merge time, i.e.
    the latest release created at or before the merge. Merges are windowed on
    ``merged_at`` (from the window start, before ``as_of``); merges before the
    first windowed release count nowhere. Releases with no merge show 0.
    """
    start = window_start(as_of, days)
    end = as_utc(as_of)
    windowed = keep_since(releases, "created_at", start).select("id", "repo", "name", "created_at")
    merges = keep_since(pull_requests.where(F.col("merged_at").isNotNull()), "merged_at", start).where(
        F.col("merged_at") < F.lit(end)).select("repo", F.col("merged_at").alias("t"))
    counts = count_by_latest_mark(
        merges, windowed.select("repo", F.col("id").alias("mark"), F.col("created_at").alias("mark_t"))
    ).withColumnRenamed("n", "merged_pr_count")
    return windowed.join(counts, (windowed.repo == counts.repo) & (windowed.id == counts.mark), "left").select(
        windowed.id, windowed.repo, windowed.name.alias("release"), windowed.created_at.alias("release_date"),
        F.coalesce(counts.merged_pr_count, F.lit(0)).alias("merged_pr_count"))


# Reference SQL (DuckDB) for the default window, as a plain range join.
_AS_OF = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
_START = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"
_INTERVALS = f"""
  SELECT id, repo, tag_name, name, created_at AS s,
         coalesce(lead(created_at) OVER (PARTITION BY repo ORDER BY created_at, id), {_AS_OF}) AS e
  FROM releases WHERE created_at >= {_START}"""

RELEASE_INTERVALS_SQL = f"""
SELECT id, repo, tag_name, timezone('UTC', s) AS start_at, timezone('UTC', e) AS end_at FROM ({_INTERVALS})"""

RELEASE_TIMELINE_SQL = f"""
SELECT iv.id, iv.repo, iv.name AS release, timezone('UTC', iv.s) AS release_date,
       count(p.merged_at)::BIGINT AS merged_pr_count
FROM ({_INTERVALS}) iv LEFT JOIN pull_requests p
  ON p.repo = iv.repo AND p.merged_at >= iv.s AND p.merged_at < iv.e
 AND p.merged_at >= {_START} AND p.merged_at < {_AS_OF}
GROUP BY iv.id, iv.repo, iv.name, iv.s"""

# All but the type and the breaking flag, which have their own queries.
RELEASE_CHANGELOG_SQL = """
SELECT p.id, p.repo, p.number, r.id AS release_id, r.tag_name,
  (epoch_us(r.created_at) - epoch_us(p.merged_at)) / 86400e6 AS days_to_release
FROM pull_requests p LEFT JOIN releases r ON r.repo = p.repo AND r.created_at >= p.merged_at
WHERE p.state = 'merged' AND p.merged_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY r.created_at, r.id) = 1"""
