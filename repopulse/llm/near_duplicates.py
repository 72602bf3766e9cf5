"""Groups of near-duplicate documents by ProbMinHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm import text_arrays
from repopulse.llm.similar import similar_groups
from repopulse.llm.staging import stage

WIDTH = 5  # words in a shingle
THRESHOLD = 0.8
BANDS, ROWS = 25, 5  # a pair at the threshold shares a band with probability 0.99995
LENGTH = np.uint64(255)
ARRIVALS = 8  # arrivals of an element generated at a time after its first


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, texts: int, registers: int
) -> np.ndarray:
    """ProbMinHash signatures of all texts at once, one row of ``registers`` elements each.

    Every element sends arrivals as a Poisson process whose rate is its weight, each
    to a random register, and a register keeps the element that arrives first. Two
    texts agree in a register with their probability Jaccard similarity. An element
    stops once its next arrival comes later than the latest first arrival of its
    text. Texts without elements have rows of zeros.
    """
    first = np.full(texts * registers, np.inf)
    kept = np.zeros(texts * registers, np.uint64)
    active, clock, step = np.arange(len(elements)), np.zeros(len(elements)), 0
    while len(active):
        count = 1 if step == 0 else ARRIVALS
        numbers = np.arange(step + 1, step + count + 1, dtype=np.uint64) * np.uint64(text_arrays.BASE)
        random = text_arrays.mix(elements[active, None] + numbers)
        waits = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights[active, None]
        times = clock[active, None] + np.cumsum(waits, axis=1)
        register = (text_arrays.mix(random) % np.uint64(registers)).astype(np.int64)
        at = (owners[active, None] * registers + register).ravel()
        np.minimum.at(first, at, times.ravel())
        won = times.ravel() == first[at]
        kept[at[won]] = np.repeat(elements[active], count)[won]
        clock[active] = times[:, -1]
        step += count
        latest = first.reshape(texts, registers).max(axis=1)
        active = active[clock[active] < latest[owners[active]]]
    return kept.reshape(texts, registers)


def _text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed shingles of all texts and each text's bounds in them.

    The low eight bits of a hash hold the length of the shingle's words in bytes.
    """
    data, offsets = text_arrays.text_bytes(texts)
    starts, stops, bounds = text_arrays.word_spans(data, offsets)
    hashes, at = text_arrays.shingles(text_arrays.hash_stretches(data, starts, stops), bounds, WIDTH)
    # The shingles of a text begin at its first words, one after the other.
    first = np.arange(len(hashes)) + np.repeat(bounds[:-1] - at[:-1], np.diff(at))
    last = np.minimum(first + WIDTH, np.repeat(bounds[1:], np.diff(at)))
    length = np.append(0, np.cumsum(stops - starts))
    return hashes & ~LENGTH | np.minimum(length[last] - length[first], 255).astype(np.uint64), at


def shingle_weights(shingles: np.ndarray) -> np.ndarray:
    """The logarithm of a shingle's length: phrases of short, common words tell less than others."""
    return np.log2(1.0 + (shingles & LENGTH))


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_arrays.slices(batch, "text"):
            elements, _, bounds = text_arrays.distinct(*_text_shingles(part.column("text")))
            owners = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            # A shingle weighs the same however often a text repeats it, as links compare sets.
            signature = weighted_minhash(elements, shingle_weights(elements), owners, part.num_rows, BANDS * ROWS)
            keys = np.zeros((part.num_rows, BANDS), np.uint64)
            for row in range(ROWS):
                keys = text_arrays.mix(keys + signature[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
            lengths = np.where(np.diff(bounds) > 0, BANDS, 0)
            keys = text_arrays.lists(keys[lengths > 0].ravel().view(np.int64), np.append(0, np.cumsum(lengths)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("digest"), keys], ["doc_id", "digest", "keys"])


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every document: ``doc_id`` and ``class_id``, the smallest doc_id of its class.

    ``docs`` needs ``doc_id`` (bigint, unique) and ``text``; other columns are
    ignored. Documents are in one class when a chain of links connects them: equal
    texts, or a Jaccard similarity of at least 0.8 between their sets of five-word
    shingles (lower-cased; a shorter text is one shingle). Candidates are found by a
    similarity that gives longer shingles more weight; it hardly differs from the plain
    one, by which they are then judged. Texts without any word
    are linked only to equal texts. Null texts are each a class of their own, and
    rows without a doc_id are left out. Equal texts are reduced to one before any
    comparison.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    signed = stage(
        docs.where(F.col("text").isNotNull())
        .select("doc_id", F.lower("text").alias("text"), F.unhex(F.md5("text")).alias("digest"))
        .mapInArrow(_band_keys, "doc_id bigint, digest binary, keys array<bigint>"),
        "signatures",
    )
    firsts = stage(signed.groupBy("digest").agg(F.min("doc_id").alias("id")), "firsts")
    distinct = signed.join(firsts.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    distinct = stage(distinct.select(F.col("doc_id").alias("id"), "keys"), "distinct")

    texts = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").alias("id"), F.lower("text").alias("text"))
    roots = similar_groups(distinct, texts, _text_shingles, THRESHOLD)
    classes = stage(
        firsts.join(roots, "id", "left").select("digest", F.coalesce("root", "id").alias("class_id")), "classes"
    )
    found = signed.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id")
    return found.union(docs.where(F.col("text").isNull()).select("doc_id", F.col("doc_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each class, the one with the smallest doc_id, with all its columns."""
    dropped = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
