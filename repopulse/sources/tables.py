"""Stored tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from repopulse import schemas

TABLE_SCHEMAS = {
    **schemas.STORED,
    "sync_ledger": schemas.SYNC_LEDGER,
    "api_pages": schemas.API_PAGES,
}


def table_path(root: str, name: str) -> str:
    """``<root>/<name>.parquet``; a stored table may be a single file or a folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; a table that does not exist yet reads as empty.

    The schema comes from the Parquet footer, so only the columns a query
    selects are decoded and filters on them are pushed to the scan.
    """
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException as error:  # the path's own file system knows whether it exists
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TABLE_SCHEMAS[name])


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
