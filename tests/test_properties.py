"""Properties that tie the queries together."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from repopulse.operators import distributions, metrics, scorecards, trends
from repopulse.sources.tables import Tables
from tests.compare import normalized
from tests.conftest import data_dir

ROOT = "odd"


def test_final_all_time_backlog_counts_the_items_still_open(spark):
    t = Tables(spark, data_dir(ROOT))
    prs, issues = t.pull_requests, t.issues
    trend = trends.backlog_trend(prs, issues, days=None)
    last = {r.repo: r.backlog for r in trend.groupBy("repo").agg(F.max_by("backlog", "date").alias("backlog")).collect()}
    still_open = {}
    for r in prs.where(~F.col("state").isin("closed", "merged")).groupBy("repo").count().collect():
        still_open[r.repo] = still_open.get(r.repo, 0) + r["count"]
    done = (F.col("state") == "closed") & F.col("closed_at").isNotNull()
    for r in issues.where(~done).groupBy("repo").count().collect():
        still_open[r.repo] = still_open.get(r.repo, 0) + r["count"]
    assert {k: v for k, v in last.items() if v} == {k: v for k, v in still_open.items() if v}


@pytest.mark.parametrize("days", [None, 400])
def test_histogram_buckets_sum_to_the_valid_values(spark, days):
    t = Tables(spark, data_dir(ROOT))
    as_of = dt.datetime(2026, 3, 3)
    hist = distributions.pr_size_histogram(t.pull_requests, as_of=as_of, days=days)
    sizes = metrics.pr_sizes(t.pull_requests, as_of=as_of, days=days)
    counted = {r.repo: r.n for r in hist.groupBy("repo").agg(F.sum("count").alias("n")).collect()}
    valid = {r.repo: r.n for r in sizes.groupBy("repo").agg(
        F.count_if(F.col("size").isNotNull() & (F.col("size") >= 0)).alias("n")).collect()}
    assert {k: v for k, v in counted.items() if v} == {k: v for k, v in valid.items() if v}


def test_other_repositories_do_not_change_a_repository_s_figures(spark):
    t = Tables(spark, data_dir(ROOT))
    tables = [t.pull_requests, t.issues, t.comments, t.reviews, t.releases]
    busiest = t.pull_requests.groupBy("repo").count().orderBy(F.desc("count"), "repo").first().repo
    alone = [df.where(F.col("repo") == busiest) for df in tables]
    as_of = dt.datetime(2026, 3, 3)
    everyone = scorecards.health_report(*tables, as_of=as_of).where(F.col("repo") == busiest).collect()
    only = scorecards.health_report(*alone, as_of=as_of).collect()
    assert normalized(everyone) == normalized(only)
