"""Remove lines that repeat, word for word or nearly, anywhere in a collection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from repopulse.llm import text_arrays
from repopulse.llm.similar import similar_groups
from repopulse.llm.staging import stage

WIDTH = 10  # characters in a shingle
THRESHOLD = 0.8
SPACE = " \t\r\f\v\u00a0"  # taken off both ends of a line before it is compared
BANDS, ROWS = 10, 4  # a pair at the threshold shares a band with probability 0.995


def _line_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character shingles of each line, and each line's bounds in them.

    A line shorter than a shingle is one shingle.
    """
    data, offsets = text_arrays.text_bytes(texts)
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    bounds = np.searchsorted(characters, offsets)
    stops = np.append(characters, len(data))
    places, ends = np.arange(len(characters)), np.repeat(bounds[1:], np.diff(bounds))
    at = np.flatnonzero((places + WIDTH <= ends) | (places == np.repeat(bounds[:-1], np.diff(bounds))))
    hashes = text_arrays.hash_stretches(data, characters[at], stops[np.minimum(at + WIDTH, ends[at])])
    return hashes, np.searchsorted(at, bounds)


def one_permutation_minhash(values: np.ndarray, owners: np.ndarray, lines: int, registers: int) -> np.ndarray:
    """A MinHash signature per line from one hash of each shingle.

    Every shingle falls into one register, which keeps the smallest. An empty
    register takes the value of another, chosen by a random sequence that is the
    same for all lines, so equal sets stay equal and estimates unbiased.
    """
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    kept = np.full(lines * registers, none)
    np.minimum.at(kept, owners * registers + (values % np.uint64(registers)).astype(np.int64), values)
    kept = kept.reshape(lines, registers)
    row, column = np.nonzero((kept == none) & (np.bincount(owners, minlength=lines) > 0)[:, None])
    filled, attempt = kept.copy(), 0
    while len(row):
        attempt += 1
        source = text_arrays.mix((column + registers * attempt).astype(np.uint64)) % np.uint64(registers)
        taken = kept[row, source.astype(np.int64)]
        found = taken != none
        filled[row[found], column[found]] = taken[found]
        row, column = row[~found], column[~found]
    return filled


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_arrays.slices(batch, "text"):
            values, bounds = _line_shingles(part.column("text"))
            owners = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            signature = one_permutation_minhash(values, owners, part.num_rows, BANDS * ROWS)
            keys = np.zeros((part.num_rows, BANDS), np.uint64)
            for row in range(ROWS):
                keys = text_arrays.mix(keys + signature[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
            keys = text_arrays.lists(keys.ravel().view(np.int64), np.arange(part.num_rows + 1) * BANDS)
            places = [part.column(c) for c in ("doc_id", "line", "id")]
            yield pa.RecordBatch.from_arrays([*places, keys], ["doc_id", "line", "id", "keys"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove: ``doc_id`` and ``line``, its position in the text from 0.

    Lines are compared trimmed and lower-cased; blank ones are left out. Lines are in
    one group when a chain of equal lines or of lines with a Jaccard similarity of at
    least 0.8 between their sets of ten-character shingles connects them; a shorter
    line is one shingle. The occurrence with the smallest doc_id, then position,
    stays; all others are listed.
    """
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(F.transform(F.split(F.lower("text"), "\n"), lambda line: F.trim(line, F.lit(SPACE)))).alias("line", "text"))
        .where(F.col("text").rlike(r"\S"))
        .withColumn("id", F.xxhash64("text"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = lines.mapInArrow(_band_keys, f"doc_id {kind}, line int, id bigint, keys array<bigint>")
    signatures = stage(signed, "signatures")
    places = signatures.select("doc_id", "line", "id")
    roots = similar_groups(signatures, lines, _line_shingles, THRESHOLD)
    first = F.min(F.struct("doc_id", "line")).alias("first")
    lowest = places.groupBy("id").agg(first, F.count("*").alias("places"))
    classes = stage(lowest.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "classes")
    firsts = classes.groupBy("root").agg(F.min("first").alias("first"), F.sum("places").alias("places"))
    kept = stage(firsts.where("places > 1").select("root", F.col("first").alias("kept")), "kept")
    repeated = stage(classes.join(kept, "root").select("id", "kept"), "repeated")
    return (
        places.join(repeated, "id")
        .where((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("line") != F.col("kept.line")))
        .select("doc_id", "line")
    )


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines at the given positions, in time proportional to its length."""
    out = []
    for text, positions in zip(texts, removed, strict=True):
        gone = set(positions.as_py() or ())
        text = text.as_py()
        out.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text)
    return pa.array(out, pa.string())


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All documents with repeated lines taken out of ``text``, and ``lines_removed``.

    Texts without repeated lines come back exactly as they were; null and empty
    texts stay so. Other columns are kept. ``doc_id`` must be unique; rows without
    one are returned unchanged.
    """
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
    text = F.when(removed["lines"].isNull(), docs["text"]).otherwise(_without_lines(F.when(removed["lines"].isNotNull(), docs["text"]), removed["lines"]))
    count = F.when(removed["lines"].isNull(), 0).otherwise(F.size(removed["lines"]))
    return docs.join(removed, docs["doc_id"] == removed["doc_id"], "left").select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "lines_removed"],
        count.alias("lines_removed"),
    )
