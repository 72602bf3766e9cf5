"""Score documents for quality with a byte network learned from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm import byte_network, text_arrays

SAMPLE = 1500  # training documents of each label, at most
SAMPLE_BYTES = 16_000  # longer texts are not used for training
ACCEPTED = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(doc_id):
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def train_quality_network(docs: DataFrame, labels: DataFrame) -> byte_network.Network | None:
    """Learn from at most ``SAMPLE`` whole texts of either label in ``quality`` (0 or 1).

    Held-out documents, null labels and texts over ``SAMPLE_BYTES`` bytes are not
    used. The sample, at most 48 MB, is chosen by a hash of the id and learned on the
    driver. None when a label has no example.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = [
        usable.where(F.col("quality") == label)
        .select("doc_id", F.col("quality").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE)
        for label in (0, 1)
    ]
    sample = (
        docs.select("doc_id", "text")
        .where(F.octet_length("text") <= SAMPLE_BYTES)
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    known = sample.column("label").to_numpy().astype(np.float32)
    if len(np.unique(known)) < 2:
        return None
    return byte_network.train(*text_arrays.text_bytes(sample.column("text").combine_chunks()), known)


def _scores(part: pa.RecordBatch, net: byte_network.Network | None) -> np.ndarray:
    if net is None:
        return np.ones(part.num_rows)
    return byte_network.score(net, *text_arrays.text_bytes(part.column("text")))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The quality of every whole text: doc_id, held_out, score (0 to 1) and predicted (1 from 0.7 on).

    ``docs`` needs ``doc_id`` and ``text``, of which only the text is judged; ``labels``
    needs ``doc_id`` and ``quality``. A null text counts as an empty one. If the labels
    hold no example of one kind there is nothing to learn, and every score is 1.
    """
    net = docs.sparkSession.sparkContext.broadcast(train_quality_network(docs, labels))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                columns = [part.column("doc_id"), part.column("held_out"), pa.array(_scores(part, net.value), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "text")
        .mapInArrow(judge, f"doc_id {kind}, held_out boolean, score double")
        .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score of at least 0.7, with all their columns."""
    net = docs.sparkSession.sparkContext.broadcast(train_quality_network(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                yield part.filter(pa.array(_scores(part, net.value) >= ACCEPTED))

    return docs.mapInArrow(keep, docs.schema)
