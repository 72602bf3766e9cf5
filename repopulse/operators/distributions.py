"""Fixed-bucket histograms of merge times, PR sizes and open-issue ages.

Buckets are ``[low, high)``, the last unbounded; nulls and values below the
first edge fall in none. Every repository of the input table gets every bucket,
zero-filled, from a single conditional aggregation. The lower edges of the buckets
and their labels are arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.time import as_utc, days_between, since, window_start
from repopulse.operators.metrics import DEFAULT_DAYS
from repopulse.operators.stats import bucket_counts

# Lower edges and labels of the plotted buckets.
MERGE_TIME_EDGES = [0, 1, 3, 7, 14, 30]
MERGE_TIME_LABELS = ["<1d", "1-3d", "3-7d", "7-14d", "14-30d", ">30d"]
PR_SIZE_EDGES = [0, 50, 200, 500, 1000]
PR_SIZE_LABELS = ["<50", "50-200", "200-500", "500-1000", ">1000"]
ISSUE_AGE_EDGES = [0, 30, 90, 180, 365, 730, 1825]
ISSUE_AGE_LABELS = ["<1m", "1-3m", "3-6m", "6-12m", "1-2y", "2-5y", ">5y"]


def merge_time_histogram(pull_requests: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS,
                         edges=tuple(MERGE_TIME_EDGES), labels=tuple(MERGE_TIME_LABELS)) -> DataFrame:
    """``repo, bucket_index, bucket, count`` of windowed merge times in days."""
    w = since("created_at", window_start(as_of, days)) & F.col("merged_at").isNotNull()
    return bucket_counts(pull_requests, ["repo"], days_between("created_at", "merged_at"),
                         list(edges), list(labels), counted=w)


def pr_size_histogram(pull_requests: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS,
                      edges=tuple(PR_SIZE_EDGES), labels=tuple(PR_SIZE_LABELS)) -> DataFrame:
    """``repo, bucket_index, bucket, count`` of windowed PR sizes in lines."""
    w = since("created_at", window_start(as_of, days))
    return bucket_counts(pull_requests, ["repo"], F.col("additions") + F.col("deletions"),
                         list(edges), list(labels), counted=w)


def issue_age_histogram(issues: DataFrame, as_of=None, days: float | None = DEFAULT_DAYS,
                        edges=tuple(ISSUE_AGE_EDGES), labels=tuple(ISSUE_AGE_LABELS)) -> DataFrame:
    """``repo, bucket_index, bucket, count`` of windowed open-issue ages in days."""
    w = since("created_at", window_start(as_of, days)) & F.coalesce(F.col("state") == "open", F.lit(False))
    return bucket_counts(issues, ["repo"], days_between(F.col("created_at"), F.lit(as_utc(as_of))),
                         list(edges), list(labels), counted=w)


# Reference SQL (DuckDB) for the default window: as_of 2026-07-01 UTC, 30 days.
def _histogram_sql(table: str, value: str, keep: str, edges: list, labels: list) -> str:
    grid = ", ".join(f"({i}, '{lab}', {edges[i]}, {edges[i + 1] if i + 1 < len(edges) else 'NULL'})"
                     for i, lab in enumerate(labels))
    return f"""
WITH b(bucket_index, bucket, lo, hi) AS (VALUES {grid}),
v AS (SELECT repo, {value} AS x FROM {table}
      WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND {keep})
SELECT r.repo, b.bucket_index::INT AS bucket_index, b.bucket,
       (SELECT count(*) FROM v WHERE v.repo = r.repo AND v.x >= b.lo AND (b.hi IS NULL OR v.x < b.hi))::BIGINT AS count
FROM (SELECT DISTINCT repo FROM {table}) r, b"""


MERGE_TIME_HISTOGRAM_SQL = _histogram_sql(
    "pull_requests", "(epoch_us(merged_at) - epoch_us(created_at)) / 86400e6", "merged_at IS NOT NULL",
    MERGE_TIME_EDGES, MERGE_TIME_LABELS)
PR_SIZE_HISTOGRAM_SQL = _histogram_sql(
    "pull_requests", "additions + deletions", "true", PR_SIZE_EDGES, PR_SIZE_LABELS)
ISSUE_AGE_HISTOGRAM_SQL = _histogram_sql(
    "issues", "(epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(created_at)) / 86400e6",
    "state = 'open'", ISSUE_AGE_EDGES, ISSUE_AGE_LABELS)
