"""Mix the sources of a collection to target weights, in blocks of equal length.

The words of each source are packed end to end into blocks. Every output shard
draws how many of its slots each source fills; a pseudorandom permutation of the
source's block numbers decides which block a slot gets, so every block is used once
before any is used again. What is left of a source's words after its last whole block
comes last in each round. A source's last slot takes only as much of its block as the
target still needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm import text_arrays
from repopulse.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 128  # words
SHARDS = 64
SHARE = 1.5  # words of the mix, as a multiple of all words
MOST = 2  # times that a source may be repeated
CHUNK = 1 << 18  # slots in one row of the plan
SPREAD = 256  # least number of parts in which a source is packed
PART_ROWS = 20_000
MIX = pa.schema(
    [("shard", pa.int64()), ("slot", pa.int64()), ("source", pa.string())]
    + [("doc_id", pa.int64()), ("words", pa.int64()), ("text", pa.string())]
)


def cycling_weights(sources: list[str | None]) -> list[float]:
    """3, 1, 2 and again, over the sources by code point with null last."""
    order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
    weights = [0.0] * len(sources)
    for place, i in enumerate(order):
        weights[i] = (3.0, 1.0, 2.0)[place % 3]
    return weights


def source_targets(sizes: list[int], weights: list[float], share: float = SHARE, most: float = MOST) -> list[float]:
    """Words to take from each source.

    ``share`` of all words is divided by weight. No source gives more than ``most``
    times its size; what exceeds that is divided among the others, again by weight.
    """
    targets = [0.0] * len(sizes)
    free = {i for i in range(len(sizes)) if sizes[i] > 0 and weights[i] > 0}
    left = share * sum(sizes)
    while free:
        total = sum(weights[i] for i in sorted(free))
        over = {i for i in free if left * weights[i] / total > most * sizes[i]}
        if not over:
            for i in free:
                targets[i] = left * weights[i] / total
            break
        for i in sorted(over):
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        free -= over
    return targets


def shard_draws(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many slots of each shard each source fills (shards x sources).

    Each shard draws from a multinomial distribution whose probabilities are what
    the sources still have to give, so all shards together use up ``slots``.
    """
    random, left = np.random.default_rng(seed), slots.astype(np.int64).copy()
    drawn = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        open_slots = int(left.sum()) // (shards - shard)
        while open_slots:
            draw = np.minimum(random.multinomial(open_slots, left / left.sum()), left)
            drawn[shard] += draw
            left -= draw
            open_slots -= int(draw.sum())
    return drawn


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed pseudorandom permutation of 0 to ``size`` - 1.

    A Feistel network permutes the next power of four; numbers that land outside
    the range go through it again until they are inside.
    """
    half = np.uint64(max(1, ceil((size - 1).bit_length() / 2)))
    mask = np.uint64((1 << int(half)) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for turn in range(4):
            salt = np.uint64((key * 4 + turn) & 0xFFFFFFFFFFFFFFFF)
            left, right = right, left ^ (text_arrays.mix(text_arrays.mix(right + salt) + salt) & mask)
        return (left << half) | right

    out = once(numbers.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _packed(docs: DataFrame, sources: DataFrame, count: int) -> DataFrame:
    """Each document's first word in its source's stream of words.

    A source is packed in parts, so that a source with most of the rows is spread
    over many tasks.
    """
    parts = max(SPREAD, count // PART_ROWS)
    docs = docs.where("size > 0").join(sources, docs["source"].eqNullSafe(sources["name"]))
    docs = docs.select("doc_id", "source_no", "size", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
    stream = Window.partitionBy("source_no", "part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = stage(docs.withColumn("within", F.coalesce(F.sum("size").over(stream), F.lit(0))), "placed")
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    starts = starts.select("source_no", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    return placed.join(stage(starts, "starts"), ["source_no", "part"]).select(
        "doc_id", "source_no", "size", (F.col("start") + F.col("within")).alias("first")
    )


def slots_for(target: int, size: int) -> tuple[int, int]:
    """How many slots a source of ``size`` words needs for its target, and the words of the last one."""
    if not target:
        return 0, 0
    rounds, rest = divmod(target, size)
    slots = rounds * -(-size // BLOCK) + -(-rest // BLOCK)
    return slots, rest % BLOCK or BLOCK


def _slots(spark, plan: list[tuple[int, ...]], seed: int) -> DataFrame:
    """Source, block, shard, slot and most words of the whole mix, from runs of slots per source and shard."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                for begin in range(run["begin"], run["end"], CHUNK):
                    turns = np.arange(begin, min(begin + CHUNK, run["end"]))
                    block = turns % run["blocks"]
                    for again in np.unique(turns // run["blocks"]):
                        at = (turns // run["blocks"] == again) & (block < run["whole"])
                        key = (seed * 1_000_003 + run["source_no"]) * 1_000_003 + int(again)
                        block[at] = permute(block[at], run["whole"], key)
                    limit = np.where(turns == run["last"], run["last_words"], BLOCK)
                    columns = [np.full(len(turns), run["source_no"]), block, np.full(len(turns), run["shard"]), turns, limit]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in columns], ["source_no", "block", "shard", "slot", "limit"]
                    )

    schema = "source_no bigint, shard bigint, begin bigint, end bigint, blocks bigint, whole bigint, last bigint, last_words bigint"
    runs = spark.createDataFrame(plan, schema).repartition(max(1, min(len(plan), SHARDS)))
    return runs.mapInArrow(fill, "source_no bigint, block bigint, shard bigint, slot bigint, limit bigint")


def mix_sources(
    docs: DataFrame,
    weights: Callable[[list[str | None]], list[float]] = cycling_weights,
    share: float = SHARE,
    most: int = MOST,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix: the documents' sizes and the stretches of documents it is made of.

    ``docs`` needs ``doc_id`` (unique, not null), ``source`` and ``text``; other columns
    are ignored. Sizes are counted in words (runs without ASCII white space; null
    texts have none), and null is a source of its own.

    The first table has doc_id, size, source_size and target for every document.
    The second has one row for each use of a stretch of a document: doc_id, ``first``
    (its first word, from 0), ``words``, ``shard`` and ``slot`` (the source's running
    number of the block in the mix). A document is used at most ``most`` times, and a
    source gives its target, rounded to whole words. The same input and seed give
    the same mix. One row per source passes through the driver.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sized = stage(sized, "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in totals]
    targets = source_targets(sizes, weights([row["source"] for row in totals]), share, most)
    blocks = [-(-size // BLOCK) for size in sizes]
    slots, last_words = zip(*[slots_for(round(t), s) for t, s in zip(targets, sizes, strict=True)]) if sizes else ((), ())
    drawn = shard_draws(np.array(slots, np.int64), SHARDS, seed)
    ends = np.cumsum(drawn, axis=0)
    plan = [
        (i, shard, int(ends[shard, i] - drawn[shard, i]), int(ends[shard, i]), blocks[i],
         sizes[i] // BLOCK, slots[i] - 1, last_words[i])
        for shard in range(SHARDS)
        for i in range(len(totals))
        if drawn[shard, i]
    ]
    rows = [(row["source"], i, sizes[i], targets[i]) for i, row in enumerate(totals)]
    sources = spark.createDataFrame(rows, "name string, source_no bigint, source_size bigint, target double")

    packed = _packed(sized, sources.select("name", "source_no"), sum(row["docs"] for row in totals))
    last = (F.col("first") + F.col("size") - 1) / BLOCK
    pieces = packed.withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor(last))))
    begin = F.greatest(F.col("block") * BLOCK, "first")
    end = F.least((F.col("block") + 1) * BLOCK, F.col("first") + F.col("size"))
    pieces = pieces.select(
        "doc_id", "source_no", "block", (begin - F.col("first")).alias("first"), (end - begin).alias("words"),
        (begin - F.col("block") * BLOCK).alias("before"),
    )
    # The plan is short but the slots made from it are many: they must not be broadcast.
    used = pieces.join(_slots(spark, plan, seed).hint("merge"), ["source_no", "block"])
    used = used.withColumn("words", F.least("words", F.col("limit") - F.col("before"))).where("words > 0")
    sized = sized.join(sources, sized["source"].eqNullSafe(sources["name"]))
    return (
        sized.select("doc_id", "size", "source_size", "target"),
        used.select("doc_id", "first", "words", "shard", "slot"),
    )


def words_taken(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target (of its source) and taken."""
    sizes, used = mix_sources(docs)
    taken = used.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix itself, one row per stretch: shard, slot, source, doc_id, words and text.

    The stretches of one shard, source and slot make up a block. A stretch holds its
    words with the white space after them, the first one also with that before.
    """
    _, used = mix_sources(docs)
    uses = used.groupBy("doc_id").agg(F.collect_list(F.struct("first", "words", "shard", "slot")).alias("uses"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                data, offsets = text_arrays.text_bytes(part.column("text"))
                rows = []
                for i, row in enumerate(part.select(["doc_id", "source", "uses"]).to_pylist()):
                    text = data[offsets[i] : offsets[i + 1]]
                    inside = ~((text == 32) | ((text >= 9) & (text <= 13)))
                    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
                    edges = np.concatenate([[0], starts[1:], [len(text)]])
                    for use in row["uses"]:
                        piece = text[edges[use["first"]] : edges[use["first"] + use["words"]]].tobytes().decode()
                        rows.append((use["shard"], use["slot"], row["source"], row["doc_id"], use["words"], piece))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), MIX.types)], schema=MIX)

    return (
        docs.select("doc_id", "source", "text")
        .join(uses, "doc_id")
        .mapInArrow(cut, "shard bigint, slot bigint, source string, doc_id bigint, words bigint, text string")
    )
