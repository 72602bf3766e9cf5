"""Intermediate tables written once to the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from repopulse.session import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that survive a lost executor, several
    steps can share one computation, and joins on the result carry no leftover
    partitioning, so Spark can split a hot key's partition between tasks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
