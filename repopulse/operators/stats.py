"""Exact medians and fixed-bucket histograms that stay safe under skew.

Spark's ``median`` keeps every value of a group in one aggregation buffer, and a
window over a whole group sorts it in one task. One repository may hold a third
of all rows, so neither is used on raw values here.

``exact_median`` narrows each group to a thin band around the median with a
mergeable quantile sketch, counts the values below the band in a partial
aggregation, and ranks only the band (collapsed to distinct values with their
multiplicities). The band is verified exactly; a group whose band misses the
middle ranks falls back to ranking all of its distinct values, so the result is
always exact. The values are written once (see :func:`materialized`), so the
passes never re-run the scans and joins that produced them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PARTS = 16  # in which the values of a group are joined with its statistics


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` when the session names one.

    Values that several passes read (the medians below) are derived from scans
    and joins of the largest tables; writing them once keeps those scans to one
    and cuts the lineage. Without a checkpoint folder the plan stays lazy.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            return df
        context.setCheckpointDir(configured)
    return df.checkpoint(eager=True)


def exact_median(values: DataFrame, keys: list[str], value: str, out: str,
                 accuracy: int = 10_000) -> DataFrame:
    """``keys + [out]``: the exact median of ``value`` per group of ``keys``.

    Null values are ignored; groups with no value give no row. For an even
    count the median is the mean of the two middle values.

    Passes over the values: one aggregation for the count and a quantile sketch
    per group; one aggregation that collapses everything below the sketch's band
    into a single count and the band into distinct values with multiplicities;
    a running sum over those few rows per group. A group whose band misses the
    middle ranks is redone over all of its distinct values.
    """
    v = materialized(values.where(F.col(value).isNotNull())
                     .select(*keys, F.col(value).cast("double").alias("_v")))
    margin = 2.0 / accuracy
    stats = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"),
    ).select(
        *keys,
        F.col("_q")[0].alias("_lo"),
        F.col("_q")[1].alias("_hi"),
        F.floor((F.col("_n") - 1) / 2).alias("_k1"),
        F.ceil((F.col("_n") - 1) / 2).alias("_k2"),
    )
    # A group with most of the values is joined in parts.
    salted = stats.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    spread = v.withColumn("_part", F.monotonically_increasing_id() % PARTS)
    # Below the band: one row with a null value; in the band: one row per distinct value.
    cells = (spread.join(salted, [*keys, "_part"]).where(F.col("_v") <= F.col("_hi"))
             .groupBy(*keys, "_k1", "_k2", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_bv"))
             .agg(F.count(F.lit(1)).alias("_m")))
    found = _pick_middle(cells, keys, "_bv", out)
    missed = stats.select(*keys, "_k1", "_k2").join(found.select(*keys), keys, "left_anti")
    redo = (v.join(missed, keys).groupBy(*keys, "_k1", "_k2", "_v").agg(F.count(F.lit(1)).alias("_m")))
    return found.unionByName(_pick_middle(redo, keys, "_v", out))


def _pick_middle(cells: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Median from rows ``keys, _k1, _k2, value, _m`` that hold a group's values in order.

    A null ``value`` stands for values below all others. Ranks are 0-based; a
    group gives a row only when both middle ranks fall on non-null values.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = cells.withColumn("_last", F.sum("_m").over(w) - 1).withColumn("_first", F.col("_last") - F.col("_m") + 1)

    def covers(k: str) -> Column:
        return (F.col("_first") <= F.col(k)) & (F.col(k) <= F.col("_last")) & F.col(value).isNotNull()

    picked = ranked.where(covers("_k1") | covers("_k2")).groupBy(*keys).agg(
        F.max(F.when(covers("_k1"), F.col(value))).alias("_a"), F.max(F.when(covers("_k2"), F.col(value))).alias("_b"))
    return picked.where(F.col("_a").isNotNull() & F.col("_b").isNotNull()).select(
        *keys, ((F.col("_a") + F.col("_b")) / 2.0).alias(out))


def bucket_index(value: str | Column, edges: list[float]) -> Column:
    """Index of the ``[low, high)`` bucket holding the value; the last is unbounded.

    Null values and values below the first edge fall in no bucket (null).
    """
    c = F.col(value) if isinstance(value, str) else value
    expr = None
    for i in range(len(edges) - 1, -1, -1):
        cond = c >= F.lit(edges[i])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def bucket_counts(df: DataFrame, group: list[str], value: str | Column, edges: list[float],
                  labels: list[str], counted: Column | None = None) -> DataFrame:
    """``group + [bucket_index, bucket, count]`` with every bucket of every group.

    One partial aggregation computes a count column per bucket; ``stack``-style
    unpivoting then yields zero-filled rows without joining to a bucket grid.
    ``counted`` restricts which rows count while every group in ``df`` still
    gets its rows.
    """
    idx = bucket_index(value, edges)
    if counted is not None:
        idx = F.when(counted, idx)
    tagged = df.select(*group, idx.alias("_b"))
    agg = tagged.groupBy(*group).agg(
        *[F.count_if(F.col("_b") == F.lit(i)).alias(f"_c{i}") for i in range(len(edges))]
    )
    rows = F.array(*[
        F.struct(F.lit(i).alias("bucket_index"), F.lit(labels[i]).alias("bucket"), F.col(f"_c{i}").alias("count"))
        for i in range(len(edges))
    ])
    return agg.select(*group, F.inline(rows))
