"""From shared buckets to verified links and groups, without listing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm import text_arrays
from repopulse.llm.key_filter import key_filter, may_contain
from repopulse.llm.staging import stage


SMALL = 16  # members of a bucket up to which all of them meet each other
SLOTS = 21  # 2**21 counters of how common shingles are, however many there are
Shingles = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def similarities(ones: pa.Array, others: pa.Array, shingles: Shingles) -> np.ndarray:
    """The Jaccard similarity between the shingle sets of each two texts; 0 if both are empty.

    One sort of all shingles brings equal ones of a pair together: a key holds the
    pair's number, the shingle's upper bits and, in the last bit, which text it is from.
    """
    pairs = len(ones)
    low = np.uint64(64 - pairs.bit_length())
    keys = []
    for side, texts in enumerate((ones, others)):
        values, bounds = shingles(texts)
        numbers = np.repeat(np.arange(pairs, dtype=np.uint64), np.diff(bounds))
        keys.append((numbers << low) | ((values >> (np.uint64(65) - low)) << np.uint64(1)) | np.uint64(side))
    keys = np.sort(np.concatenate(keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    numbers = (keys >> low).astype(np.int64)
    in_both = (keys[1:] >> np.uint64(1)) == (keys[:-1] >> np.uint64(1))
    common = np.bincount(numbers[1:][in_both], minlength=pairs)
    return common / np.maximum(np.bincount(numbers, minlength=pairs) - common, 1)


def _likely_texts(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """One row for each ``id`` that the filter lets pass."""
    bits = texts.sparkSession.sparkContext.broadcast(bits)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(bits.value, batch.column("id").to_numpy().view(np.uint64))))

    return texts.select("id", "text").mapInArrow(likely, "id bigint, text string").dropDuplicates(["id"])


def _shared_members(signatures: DataFrame) -> DataFrame:
    """``bucket`` and ``id`` of every item that shares a bucket, and ``met``, the members of all its buckets."""
    buckets = signatures.select("id", F.explode("keys").alias("bucket")).groupBy("bucket")
    shared = buckets.agg(F.count("*").alias("members"), F.min("id").alias("low"), F.max("id").alias("high"))
    shared = stage(shared.where("low < high").select("bucket", "members"), "shared")
    bits = signatures.sparkSession.sparkContext.broadcast(key_filter(shared, "bucket"))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            buckets = keys.flatten().to_numpy(zero_copy_only=False)
            ids = np.repeat(batch.column("id").to_numpy(), keys.value_lengths().to_numpy())
            kept = may_contain(bits.value, buckets.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(buckets[kept]), pa.array(ids[kept])], ["bucket", "id"])

    members = signatures.select("id", "keys").mapInArrow(likely, "bucket bigint, id bigint").distinct()
    members = stage(members.join(shared, "bucket"), "members")
    met = stage(members.groupBy("id").agg(F.sum("members").alias("met")), "met")
    return members.join(met, "id").select("bucket", "id", "met")


def _closest_centres(members: DataFrame) -> DataFrame:
    """For every item the one that is the centre of most of its buckets, itself aside."""
    centres = members.groupBy("bucket").agg(F.max(F.struct("met", "id")).alias("centre"))
    met = members.join(centres, "bucket").where("id != centre.id").groupBy("id", "centre").agg(F.count("*").alias("times"))
    return met.groupBy("id").agg(F.max(F.struct("times", "centre")).alias("best")).select("id", F.col("best.centre.id").alias("other"))


def _across_groups(members: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare in the buckets that still hold several groups, and the items left to the exact search.

    In buckets of up to ``SMALL`` members, all of different groups meet. In larger ones
    every member outside the group of the bucket's centre meets the centre and the most
    central members of the lowest and of the highest group, unless they are its own;
    the members of these are left to ``_remaining_pairs``.
    """
    grouped = stage(members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "grouped")
    several = grouped.groupBy("bucket").agg(
        F.max(F.struct("met", "id", "root")).alias("centre"),
        F.min(F.struct("root", (-F.col("met")).alias("unmet"), "id")).alias("low"),
        F.max(F.struct("root", "met", "id")).alias("high"),
        (F.count("*") <= SMALL).alias("small"),
    )
    mixed = stage(grouped.join(stage(several.where("low.root < high.root"), "several"), "bucket"), "mixed")
    partners = F.array(*[F.struct(f"{c}.id", f"{c}.root") for c in ("centre", "low", "high")])
    large = mixed.where("NOT small")
    outside = large.where("root != centre.root").select("id", "root", F.explode(partners).alias("other"))
    outside = outside.where("root != other.root").select("id", "other.id")
    ones = mixed.where("small").select("bucket", "id", "root")
    others = ones.toDF("bucket", "other", "other_root")
    within = ones.join(others, "bucket").where("id > other AND root != other_root").select("id", "other")
    return outside.union(within), large.select("id").distinct()


def _slots(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - SLOTS)).astype(np.int64)


def _shingle_counts(texts: DataFrame, shingles: Shingles) -> np.ndarray:
    """In how many texts the shingles of each slot occur, combined on the executors."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOTS, np.int64)
        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                values, _, _ = text_arrays.distinct(*shingles(part.column("text")))
                np.add.at(counts, _slots(values), 1)
        slots = np.flatnonzero(counts)
        for start in range(0, len(slots), 1 << 16):
            at = slots[start : start + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["slot", "texts"])

    found = texts.select("text").mapInArrow(tally, "slot bigint, texts bigint")
    found = found.groupBy("slot").agg(F.least(F.sum("texts"), F.lit(2**31 - 1)).cast("int").alias("texts")).toArrow()
    out = np.zeros(1 << SLOTS, np.int32)
    out[found.column("slot").to_numpy()] = found.column("texts").to_numpy()
    return out


def _remaining_pairs(texts: DataFrame, shingles: Shingles, threshold: float) -> DataFrame:
    """All pairs of texts of different groups that may reach the threshold: ``id`` and ``other_id``.

    ``texts`` has ``id``, ``root`` and ``text``. All shingles are put in one order, rare ones
    first, and only the beginning of each set is searched. What follows it is too little
    for two sets to reach the threshold. A pair is judged where its first common shingle
    meets: what comes before that is in one of the sets only, which may already be too
    much. No pair that reaches the threshold is left out; some come more than once.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, shingles))
    columns = ["id", "root", "shingle", "last", "last_but_one", "size", "place"]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                values, _, bounds = text_arrays.distinct(*shingles(part.column("text")))
                sizes = np.diff(bounds)
                owners = np.repeat(np.arange(part.num_rows), sizes)
                common = counts.value[_slots(values)]
                order = np.lexsort((values, common, owners))
                places = np.arange(len(values)) - bounds[owners]
                rest = np.ceil(threshold * sizes - 1e-6).astype(np.int64) - 1  # shingles after the beginning
                # A shingle that no other text has takes its place in the order but finds nothing.
                kept = np.flatnonzero((places < (sizes - rest)[owners]) & (common[order] > 1))
                ordered = values[order].view(np.int64)
                before = [pa.array(ordered[kept - i], mask=places[kept] < i) for i in (1, 2)]
                rows = pa.array(owners[kept])
                found = [part.column("id").take(rows), part.column("root").take(rows), pa.array(ordered[kept]), *before]
                found += [pa.array(sizes[owners[kept]]), pa.array(places[kept])]
                yield pa.RecordBatch.from_arrays(found, columns)

    begun = stage(texts.select("id", "root", "text").mapInArrow(begin, ", ".join(f"{c} bigint" for c in columns)), "begun")
    # Of two members of different groups at least one is outside the largest group.
    groups = begun.groupBy("shingle", "root").agg(F.count("*").alias("members")).groupBy("shingle")
    groups = groups.agg(F.max(F.struct("members", "root")).alias("largest"), F.count("*").alias("groups"))
    groups = stage(groups.where("groups > 1").select("shingle", F.col("largest.root").alias("largest")), "groups")
    ones = stage(begun.join(groups, "shingle"), "ones")
    others = ones.toDF(*[c if c == "shingle" else f"other_{c}" for c in ones.columns])
    once = (F.col("other_root") == F.col("largest")) | (F.col("id") > F.col("other_id"))
    needed = (F.col("size") + F.col("other_size")) * (threshold / (1 + threshold)) - 1e-6
    enough = F.least(F.expr("size - place"), F.expr("other_size - other_place")) >= needed
    # Where one of the two shingles before this one is common too, the pair has met already.
    met = F.expr("last IN (other_last, other_last_but_one) OR last_but_one IN (other_last, other_last_but_one)")
    return (
        ones.where("root != largest")
        .join(others, "shingle")
        .where((F.col("root") != F.col("other_root")) & once & enough & ~F.coalesce(met, F.lit(False)))
        .select("id", "other_id")
    )


def similar_groups(signatures: DataFrame, texts: DataFrame, shingles: Shingles, threshold: float) -> DataFrame:
    """Texts connected by similarities of ``threshold`` or more: ``id`` and ``root``, the smallest id of its group.

    ``signatures`` is a written table with ``id`` and ``keys``, the buckets an item is
    in; ``texts`` has ``id`` and ``text``, where an id may repeat with the same text.
    ``shingles`` returns the hashed shingles of texts end to end, and each text's
    bounds in them. Smallest ids themselves have no row.

    A bucket whose members are all in one group needs no further comparison, so a
    large group is not compared pair by pair. Every item is first compared with the
    one that is the centre of most of its buckets, a centre being the member that
    meets most others: the original among its copies. Buckets that still hold several
    groups are then compared across these: completely up to ``SMALL`` members, and beyond
    that with central members. What is still apart in a large bucket is searched by
    rare shingles, which finds every link. So all links between items that share a
    bucket count.
    """
    members = stage(_shared_members(signatures), "members")
    texts = stage(_likely_texts(texts, key_filter(members, "id")), "texts")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch, "one"):
                linked = similarities(part.column("one"), part.column("two"), shingles) >= threshold
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("other"), pa.array(linked)], ["id", "other", "linked"])

    def compare(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.select("id", F.col("text").alias("one")), "id")
        both = both.join(texts.select(F.col("id").alias("other"), F.col("text").alias("two")), "other")
        return stage(both.mapInArrow(judge, "id bigint, other bigint, linked boolean"), "compared")

    def ordered(pairs: DataFrame) -> DataFrame:
        pairs = pairs.toDF("a", "b")
        return pairs.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("other")).distinct()

    def joined(roots: DataFrame, found: DataFrame) -> DataFrame:
        return components(roots.select("id", "root").union(found.where("linked").select("id", "other")))

    compared = compare(ordered(_closest_centres(members)))
    roots = components(compared.where("linked").select("id", "other"))
    pairs, large = _across_groups(members, roots)
    found = compare(ordered(pairs).join(compared, ["id", "other"], "left_anti"))
    roots, compared = joined(roots, found), compared.union(found)
    apart = texts.join(large, "id").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    apart = stage(apart.select("id", "root", "text"), "apart")
    if apart.isEmpty():
        return roots
    pairs = ordered(_remaining_pairs(apart, shingles, threshold))
    return joined(roots, compare(pairs.join(compared, ["id", "other"], "left_anti")))


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked item is connected with: ``id`` and ``root``.

    Smallest ids themselves have no row. Union-find by alternating star steps: every
    item hands its larger neighbours, then its smaller ones, to the smallest it
    knows, until each group is a star around its smallest id.
    """
    a, b = links.columns
    edges = stage(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).distinct(),
        "edges",
    )
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        low = stage(both.groupBy("id").agg(F.min("root").alias("low")), "low")
        edges = stage(
            both.join(low, "id")
            .where(F.col("root") > F.col("id"))
            .select(F.col("root").alias("id"), F.least("id", "low").alias("root"))
            .distinct(),
            "edges",
        )
        low = stage(edges.groupBy("id").agg(F.min("root").alias("low")), "low")
        handed = edges.join(low, "id").where("root != low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        edges = stage(handed.union(low.select("id", F.col("low").alias("root"))).distinct(), "edges")
    return edges


def _are_stars(edges: DataFrame) -> bool:
    """Whether every item has one root and no root has a root of its own."""
    chained = edges.join(edges.select(F.col("id").alias("root")), "root", "left_semi")
    return chained.isEmpty() and edges.groupBy("id").count().where("count > 1").isEmpty()
