"""Exact medians and bucket counts against plain Python."""

from __future__ import annotations

import random
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from repopulse.operators.stats import _pick_middle, bucket_counts, exact_median

groups = st.dictionaries(
    st.sampled_from(["a", "b", "c", "hot"]),
    st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e3, 1e3, allow_nan=False)),
             min_size=0, max_size=40),
    min_size=1, max_size=4)


@settings(max_examples=15, deadline=None)
@given(groups)
def test_exact_median_matches_python(spark, data):
    rows = [(g, v) for g, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    want = {g: statistics.median([v for v in vs if v is not None]) for g, vs in data.items()
            if any(v is not None for v in vs)}
    assert got.keys() == want.keys()
    for g in want:
        assert abs(got[g] - want[g]) <= 1e-9 * max(1.0, abs(want[g]))


def test_exact_median_of_a_large_skewed_group(spark):
    rnd = random.Random(7)
    values = [rnd.choice([rnd.random(), 0.5, rnd.expovariate(0.1)]) for _ in range(20_001)]
    rows = [("hot", v) for v in values] + [("tail", 1.0), ("tail", 4.0)]
    got = {r.g: r.m for r in exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "m").collect()}
    assert got == {"hot": statistics.median(values), "tail": 2.5}


def test_a_band_that_misses_the_middle_gives_no_row(spark):
    # Ranks 0..4 below the band (null value), band values cover ranks 5..6; the middle of 9 values is rank 4.
    cells = spark.createDataFrame([("g", 4, 4, None, 5), ("g", 4, 4, 10.0, 1), ("g", 4, 4, 11.0, 1)],
                                  "g string, _k1 long, _k2 long, _bv double, _m long")
    assert _pick_middle(cells, ["g"], "_bv", "m").count() == 0


def test_bucket_counts_zero_fill_and_edges(spark):
    df = spark.createDataFrame([("r", -1.0), ("r", 0.0), ("r", 0.999), ("r", 1.0), ("r", 30.0), ("r", None),
                                ("s", None)], "repo string, x double")
    rows = bucket_counts(df, ["repo"], "x", [0, 1, 3, 7, 14, 30], ["<1d", "1-3d", "3-7d", "7-14d", "14-30d", ">30d"])
    got = sorted((r.repo, r.bucket_index, r.bucket, r["count"]) for r in rows.collect())
    assert got == [("r", 0, "<1d", 2), ("r", 1, "1-3d", 1), ("r", 2, "3-7d", 0), ("r", 3, "7-14d", 0),
                   ("r", 4, "14-30d", 0), ("r", 5, ">30d", 1)] + [
                      ("s", i, lab, 0) for i, lab in enumerate(["<1d", "1-3d", "3-7d", "7-14d", "14-30d", ">30d"])]


def test_a_wrong_sketch_band_still_gives_the_exact_median(spark, monkeypatch):
    from pyspark.sql import functions as F
    from repopulse.operators import stats

    def band_at_the_top(col, percentages, accuracy):
        return F.array(F.max(col), F.max(col))

    monkeypatch.setattr(stats.F, "percentile_approx", band_at_the_top)
    rows = [("a", float(v)) for v in (5, 1, 4, 2, 3)] + [("b", float(v)) for v in (10, 2, 2, 7)] + [("c", 9.0)]
    got = {r.g: r.m for r in exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "m").collect()}
    assert got == {"a": 3.0, "b": 4.5, "c": 9.0}
