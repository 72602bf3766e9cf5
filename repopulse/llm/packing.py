"""Pack documents into sequences of equal length, similar documents side by side.

Each document becomes a vector of hashed token counts, projected to a few
dimensions. A Hilbert curve through that space puts neighbours next to each other:
documents are range-sorted along it, and each task fills sequences in that order,
cutting a document where a sequence is full. What is left at the end of a range is
cut into sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from repopulse.llm import text_arrays
from repopulse.llm.encoders import byte_level, json_encoder
from repopulse.llm.staging import stage

DIMENSIONS = 4
BITS = 15  # of a key for each dimension
BUCKETS = 512
SEQUENCES = 1 << 33  # numbers kept free for the sequences of one task
PIECES_AT_ONCE = 2000  # handed back to Spark together


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of whole numbers below ``2**bits``."""
    x = [column.astype(np.int64) for column in points.T]
    for level in reversed(range(1, bits)):
        below = (1 << level) - 1
        for i in range(len(x)):
            inverted = (x[i] >> level & 1).astype(bool)
            exchanged = np.where(inverted, 0, (x[0] ^ x[i]) & below)
            x[i] = x[i] ^ exchanged
            x[0] = x[0] ^ np.where(inverted, below, exchanged)
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turned = np.zeros(len(points), np.int64)
    for level in range(1, bits):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for column in x:
            keys = keys << 1 | (column ^ turned) >> level & 1
    return keys


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    return np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS))


def places(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each document lies in a few dimensions; ``bounds`` tells where its tokens begin."""
    size = len(bounds) - 1
    document = np.repeat(np.arange(size), np.diff(bounds))
    bucket = (text_arrays.mix(tokens.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)
    weights = np.log1p(np.bincount(document * BUCKETS + bucket, minlength=size * BUCKETS).reshape(size, BUCKETS))
    return weights @ _directions() / np.maximum(np.linalg.norm(weights, axis=1), 1e-9)[:, None]


@lru_cache(maxsize=1)
def _encoder(content: str) -> Callable[[str], bytes]:
    return json_encoder(content, lambda word: byte_level(word.lower()), drops_spaces=True)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id``, ``tokens`` (little-endian unsigned 32-bit ids, ``end_id`` last) and ``place``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(content.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text_arrays.slices(batch, "text", 4 * text_arrays.SLICE_BYTES):
                ids = [encoder(text or "") + end for text in part.column("text").to_pylist()]
                bounds = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()),
                     pa.array(list(places(np.frombuffer(b"".join(ids), "<u4"), bounds)), pa.list_(pa.float64()))],
                    ["doc_id", "tokens", "place"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, tokens binary, place array<double>")


def along_curve(documents: DataFrame) -> DataFrame:
    """Add ``curve``, the Hilbert key of ``place``, each dimension spread evenly over its range."""
    spread = [s(F.get("place", F.lit(i))) for i in range(DIMENSIONS) for s in (F.avg, F.stddev_pop)]
    measured = np.array([x or 0.0 for x in documents.agg(*spread).first()]).reshape(DIMENSIONS, 2)

    @F.pandas_udf("bigint")
    def key(place: pd.Series) -> pd.Series:
        if place.empty:
            return pd.Series([], dtype="int64")
        gaps = (np.stack(place.to_numpy()) - measured[:, 0]) / np.maximum(measured[:, 1], 1e-9)
        shares = 1 / (1 + np.exp(-1.7 * np.clip(gaps, -20, 20)))  # nearly the normal distribution function
        return pd.Series(hilbert_keys((shares * ((1 << BITS) - 1)).astype(np.int64), BITS))

    return documents.withColumn("curve", key("place"))


def fill(stretches: Iterable[tuple], sizes: Iterable[int]) -> Iterator[list[tuple]]:
    """Lay stretches of documents end to end and cut them into sequences of the given sizes.

    A stretch is (doc_id, start, tokens as bytes, tokens of the whole document).
    Yields each sequence as a list of stretches; the last one may be short.
    """
    sizes = iter(sizes)
    sequence, space = [], next(sizes, 0)
    for doc_id, start, tokens, total in stretches:
        done = 0
        while done < len(tokens):
            part = tokens[done : done + 4 * space]
            sequence.append((doc_id, start + done // 4, part, total))
            done += len(part)
            space -= len(part) // 4
            if not space:
                yield sequence
                sequence, space = [], next(sizes, 0)
    if sequence:
        yield sequence


def powers_of_two(total: int) -> list[int]:
    """The falling powers of two that add up to ``total``."""
    return [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]


PIECES = [
    T.StructField("start", T.LongType()),
    T.StructField("tokens", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 2048) -> DataFrame:
    """Cut all documents into sequences of ``size`` tokens, neighbours in content together.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every document
    is its text's ids and ``end_id``, so null and empty texts take one token. Returns a
    row for each piece of a document: doc_id, start (ids of the document before it),
    tokens (little-endian unsigned 32-bit ids), doc_tokens (ids of the whole document),
    sequence_id and offset (ids of the sequence before it). Sequences are full, but for
    up to one a power of two at the end of each task. Repeated and null ids are
    documents of their own; an empty table gives no rows. ``size`` is a power of two.
    """
    documents = stage(tokenized(docs, tokenizer_path, end_id).withColumn("row", F.monotonically_increasing_id()), "tokens")
    # The row number parts the copies of a text, which all lie at the same place on the curve.
    ordered = along_curve(documents).repartitionByRange("curve", "row").sortWithinPartitions("curve", "row")
    schema = T.StructType([docs.schema["doc_id"], *PIECES])
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = (
            (doc_id.as_py(), 0, tokens.as_py(), len(tokens.as_py()) // 4)
            for batch in batches
            for doc_id, tokens in zip(batch.column("doc_id"), batch.column("tokens"), strict=True)
        )
        number, rows = TaskContext.get().partitionId() * SEQUENCES, []
        for filled in fill(stretches, repeat(size)):
            length = sum(len(tokens) for _, _, tokens, _ in filled) // 4
            for sequence in fill(filled, powers_of_two(length)):
                offset = 0
                for doc_id, start, tokens, total in sequence:
                    rows.append((doc_id, start, tokens, total, number, offset))
                    offset += len(tokens) // 4
                number += 1
            if len(rows) >= PIECES_AT_ONCE:
                yield _batch(rows, arrow)
                rows = []
        if rows:
            yield _batch(rows, arrow)

    return ordered.select("doc_id", "tokens").mapInArrow(pack, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    arrays = [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
