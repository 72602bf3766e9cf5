"""Keep the stored tables current from landed API files with Structured Streaming.

Landed files (rows of ``path, landed_at, content``, as in the landing table)
arrive in a folder as Parquet files, in any order. Every micro-batch writes its
checked records, rejects included, to one Parquet table with a partition for each
batch. A batch that Spark delivers again after a failure replaces its own partition,
so nothing is lost or counted twice. The stored tables are the newest versions among
the tables that the stream started from and all records so far. Versions are ordered
by their content, never by arrival, so these tables equal those of a full sync over
the same files, whatever the order, split, replays or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse import schemas
from repopulse.functions.time import iso_text
from repopulse.operators import ledger as L
from repopulse.operators.ingest import checked_records, rejected_records
from repopulse.plans.sync import TABLES, merge_pages, with_values
from repopulse.sources.store import Store

# Time column reported as a table's freshness.
FRESHNESS_COLUMN = {
    "pull_requests": "updated_at", "issues": "updated_at", "comments": "updated_at",
    "reviews": "submitted_at", "releases": "created_at",
}


class LandingStream:
    """A restartable stream from a landing folder into the tables of ``folder``.

    ``stored`` are the activity tables to start from and ``ledger`` the sync ledger,
    which is copied when the stream first starts.
    """

    def __init__(self, spark: SparkSession, landing: str, folder: str, stored: dict[str, DataFrame], ledger: DataFrame):
        self.spark, self.landing, self.stored, self.start_entries = spark, landing, stored, ledger
        self.store = Store(spark, folder)
        self.records_path = f"{self.store.folder}/records"
        none = spark.createDataFrame([], schemas.API_PAGES)
        self.no_records = with_values(checked_records(none)).withColumn("batch_id", F.lit(0).cast("bigint"))

    def records(self) -> DataFrame:
        """The checked records of all micro-batches, once per copy of their file."""
        return self.spark.read.schema(self.no_records.schema).parquet(self.records_path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, then its cursors; a replay replaces both."""
        checked = with_values(checked_records(batch)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        checked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            self.records_path)
        self.store.append_ledger(self._cursors(batch_id), f"stream-batch-{batch_id}")

    def _cursors(self, batch_id: int) -> DataFrame:
        """``<feed>_cursor`` entries of a batch: the greatest ``updated_at`` of its valid records.

        A cursor never goes back: a batch of older records repeats the one before.
        """
        valid = self.records().where((F.col("batch_id") == batch_id) & (F.size("reasons") == 0))
        newest = valid.where(F.col("feed").isin(list(L.CURSOR_FEEDS))).groupBy("repo", "feed").agg(
            F.max("updated_value").alias("newest"), F.max("landed_at").alias("updated_at"))
        before = L.own_cursors(self.store.ledger(), list(L.CURSOR_FEEDS))
        latest = self.store.ledger().groupBy("repo").agg(F.max("updated_at").alias("latest"))
        return newest.join(before, ["repo", "feed"], "left").join(latest, "repo", "left").select(
            "repo", F.concat("feed", F.lit("_cursor")).alias("key"),
            iso_text(F.greatest("newest", "cursor")).alias("value"),
            F.greatest("updated_at", "latest").alias("updated_at"))

    def tables(self) -> dict[str, DataFrame]:
        """The stored tables as of the newest micro-batch."""
        return merge_pages(self.stored, self.records().where(F.size("reasons") == 0))

    def write_tables(self) -> None:
        """Write the current tables to the stream's folder."""
        for name, rows in self.tables().items():
            self.store.write(name, rows)

    def quarantined(self) -> DataFrame:
        """The rejected records so far with their reasons, each occurrence once however often its file landed."""
        return rejected_records(self.records())

    def start(self, checkpoint: str, max_bytes_per_trigger: int | None = None) -> StreamingQuery:
        """Consume every file available now, then stop; call again to resume.

        ``max_bytes_per_trigger`` bounds a micro-batch by the size of its files.
        """
        self.no_records.write.mode("append").partitionBy("batch_id").parquet(self.records_path)
        if not self._has_ledger():
            self.store.start_ledger(self.start_entries)
        reader = self.spark.readStream.schema(schemas.API_PAGES)
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        return (reader.parquet(self.landing).writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .start())

    def _has_ledger(self) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.store.path("sync_ledger"))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """``repo, table_name, row_count, max_updated_at`` over the stored tables."""
    parts = []
    for name in TABLES:
        t = tables[name]
        parts.append(t.groupBy("repo").agg(
            F.count(F.lit(1)).alias("row_count"), F.max(FRESHNESS_COLUMN[name]).alias("max_updated_at"),
        ).select("repo", F.lit(name).alias("table_name"), "row_count", "max_updated_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
