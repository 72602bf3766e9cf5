"""Every chart of the report pages as one table of plotted values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.operators import distributions, metrics, releases, trends
from repopulse.operators.scorecards import PERIODS


def report_charts(pull_requests: DataFrame, issues: DataFrame, released: DataFrame, as_of=None) -> DataFrame:
    """``repo, period, chart, series, x, release_id, value`` for all time and the last 90, 60 and 30 days.

    ``x`` is the value's place on the axis as text: a day, a bucket or a type.
    ``release_id`` tells releases of one day apart and is null in other charts.
    """
    def plotted(rows: DataFrame, chart: str, series: list[str], x: Column, release_id: Column | None = None) -> DataFrame:
        values = F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("bigint").alias("value")) for s in series])
        key = F.lit(None).cast("bigint") if release_id is None else release_id
        return rows.select("repo", F.lit(chart).alias("chart"), x.cast("string").alias("x"), key.alias("release_id"),
                           F.inline(values))

    parts = []
    for period, days in PERIODS:
        window = {"as_of": as_of, "days": days}
        charts = [
            plotted(trends.backlog_resampled(pull_requests, issues, **window), "backlog_resampled", ["backlog"], F.col("period_date")),
            plotted(trends.churn_resampled(pull_requests, **window), "churn_resampled", ["additions", "deletions"], F.col("period_date")),
            plotted(releases.release_timeline(released, pull_requests, **window), "release_timeline", ["merged_pr_count"],
                    F.to_date("release_date"), F.col("id")),
            plotted(distributions.merge_time_histogram(pull_requests, **window), "merge_time_histogram", ["count"], F.col("bucket")),
            plotted(distributions.pr_size_histogram(pull_requests, **window), "pr_size_histogram", ["count"], F.col("bucket")),
            plotted(distributions.issue_age_histogram(issues, **window), "issue_age_histogram", ["count"], F.col("bucket")),
            plotted(metrics.open_issue_types(issues, **window), "open_issue_types", ["count"], F.col("issue_type")),
        ]
        parts += [chart.withColumn("period", F.lit(period)) for chart in charts]
    return reduce(DataFrame.unionByName, parts).select("repo", "period", "chart", "series", "x", "release_id", "value")
