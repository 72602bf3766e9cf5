"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders
(slots). Windows of eight template tokens, or a shorter question as a whole, are
matched by hash, and along each alignment of a question with a document the slots must
agree: the same value in the question always stands for the same value in the document.

A capitalised word that opens a sentence may be a name or not, so longer questions are
read in both ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm import text_arrays
from repopulse.llm.key_filter import key_filter, may_contain
from repopulse.llm.staging import stage

WINDOW = 8  # tokens
MIN_WORDS = 4  # ordinary words a window must have for its slots to take other values
SHORTEST = 3  # tokens of a question; fewer are found in any text
COVERAGE = 0.25  # share of a question's windows that must match
# Width, whether slots must keep their values, and whether sentences may open with names.
KINDS = [(width, exact, False) for width in range(WINDOW, SHORTEST - 1, -1) for exact in (False, True)]
KINDS += [(WINDOW, False, True), (WINDOW, True, True)]

UNITS = """
    mm cm m km in inch inches ft foot feet yd yard yards mi mile miles
    mg g kg lb lbs pound pounds oz ounce ounces ton tons tonne tonnes
    ml l litre litres liter liters gallon gallons cup cups
    ms s sec second seconds min minute minutes h hour hours day days week weeks month months year years
    kb mb gb tb byte bytes w kw kwh v a hz khz mhz ghz pa kpa j kj cal kcal
    percent degree degrees celsius fahrenheit kelvin
    dollar dollars cent cents euro euros usd eur gbp
""".split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (0xA5A5A5A5A5A5A5A1, 0xA5A5A5A5A5A5A5A2, 0xA5A5A5A5A5A5A5A3))
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?:\n")] = True


def _lower_case(data: np.ndarray) -> np.ndarray:
    """ASCII and Latin-1 capitals in lower case; the bytes keep their places."""
    data = data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = second[(data[second] >= 0x80) & (data[second] <= 0x9E) & (data[second] != 0x97)]
    data[second] += 32
    return data


def _hash_words(words: list[str]) -> np.ndarray:
    data, offsets = text_arrays.text_bytes(pa.array(words))
    return text_arrays.hash_stretches(data, offsets[:-1], offsets[1:])


def template_tokens(
    data: np.ndarray, offsets: np.ndarray, opening_names: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template code and slot value (0 for ordinary words) of each token, and the texts' bounds.

    A number starts with a digit and goes on over single points and commas between
    digits, a unit is a unit word right after a number, and a name is a run of words in
    title case, of which the first opens a sentence only with ``opening_names``.
    """
    starts, stops, bounds = text_arrays.word_spans(data, offsets)
    lower = _lower_case(data)
    values = text_arrays.hash_stretches(lower, starts, stops)
    codes = values.copy()
    number = (data[starts] >= 48) & (data[starts] <= 57)
    follows = np.ones(len(starts), bool)
    follows[bounds[:-1][bounds[:-1] < len(starts)]] = False
    previous = np.roll(number, 1) & follows
    unit = previous & np.isin(values, _hash_words(UNITS))
    changed = np.concatenate([[0], np.cumsum(data != lower)])
    first = changed[np.minimum(starts + 2, stops)] - changed[starts]
    title = (first == 1) & (changed[stops] - changed[starts] == 1)
    opens = ~follows | _SENTENCE_END[data[np.roll(stops, 1) % max(len(data), 1)]] | _SENTENCE_END[data[starts - 1]]
    name = title & ~number & (opening_names | ~opens)
    if len(starts):
        # Parts of one number or name become one token.
        before = np.roll(stops, 1)
        mark = data[before % len(data)]
        near = follows & (starts == before + 1)
        part = near & number & np.roll(number, 1) & ((mark == ord(".")) | (mark == ord(",")))
        part |= near & name & np.roll(name, 1) & ~opens & (mark == ord(" "))
        first = np.flatnonzero(~part)
        stops = stops[np.append(first[1:], len(starts)) - 1]
        values = text_arrays.hash_stretches(lower, starts[first], stops)
        codes, number, name, unit = values.copy(), number[first], name[first], unit[first]
        bounds = np.searchsorted(first, bounds)
    codes[number], codes[name], codes[unit] = NUMBER, NAME, UNIT
    return codes, np.where(number | name | unit, values | np.uint64(1), np.uint64(0)), bounds


def _windows(part: pa.RecordBatch, kinds: list[tuple[int, bool, bool]], bits: np.ndarray | None) -> Iterator[tuple]:
    """The kind, and row, position, hash and slots of the windows of each kind in a batch.

    Without a filter the texts are questions: each has windows of one width, and in
    each reading exact ones only if it has no others.
    """
    data, offsets = text_arrays.text_bytes(part.column("text"))
    for reading in sorted({opening for _, _, opening in kinds}):
        codes, slots, bounds = template_tokens(data, offsets, reading)
        words = np.concatenate([[0], np.cumsum(slots == 0)])
        lengths = np.diff(bounds)
        owners = np.repeat(np.arange(part.num_rows), lengths)
        served = np.zeros(part.num_rows, bool)
        for width, exact, opening in kinds:
            if opening != reading:
                continue
            hashes = text_arrays.combine(np.where(slots > 0, slots, codes) if exact else codes, width)
            hashes = text_arrays.mix(hashes + np.uint64(4 * width + 2 * opening + exact))
            at = np.arange(len(hashes))
            few = words[at + width] - words[at] < MIN_WORDS
            passing = (owners[at] == owners[at + width - 1]) & (few == exact)
            if bits is None:
                passing &= (np.minimum(lengths, WINDOW) == width)[owners[at]] & ~served[owners[at]]
            else:
                passing &= may_contain(bits, hashes)
            at = at[passing]
            served[owners[at]] = True
            kind = (width, exact, opening)
            yield kind, owners[at], at - bounds[owners[at]], hashes[at], slots[at[:, None] + np.arange(width)]


def template_windows(
    texts: DataFrame, key: str, kinds: list[tuple[int, bool, bool]] = KINDS, bits: np.ndarray | None = None
) -> DataFrame:
    """One row per window of every whole text: ``key``, ``position``, ``window``, ``slots``, ``exact`` and ``opening``.

    Exact windows have few ordinary words and match only with the same values. With
    ``opening``, capitalised words that open a sentence count as names.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                for (width, *flags), rows, positions, hashes, slots in _windows(part, kinds, shared.value):
                    slots = text_arrays.lists(slots.ravel().view(np.int64), np.arange(len(rows) + 1) * width)
                    columns = [part.column(key).take(pa.array(rows)), pa.array(positions, pa.int64())]
                    columns += [pa.array(hashes.view(np.int64)), slots]
                    columns += [pa.array(np.full(len(rows), flag)) for flag in flags]
                    yield pa.RecordBatch.from_arrays(columns, [key, "position", "window", "slots", "exact", "opening"])

    return (
        texts.where(F.col("text").isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).cast("bigint"), "text")
        .mapInArrow(cut, f"{key} bigint, position bigint, window bigint, slots array<bigint>, exact boolean, opening boolean")
    )


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark questions, one row per document and question.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns, null texts and null ids are ignored. Returns doc_id,
    item_id, ``coverage`` (the share of the question's windows found in one
    alignment) and ``verbatim`` (whether all slot values are the question's own).
    A question of fewer than eight tokens is one window, and one of fewer than three
    is left out, as any text may hold it. Questions with hardly any ordinary words are
    found only with their own values. Where a value of the question stands for several
    values in the document, only the windows that keep the question's own values count.

    Only the windows that may be in the benchmark leave the first pass over the
    documents; the join with the benchmark's windows decides.
    """
    questions = stage(template_windows(benchmark, "item_id").distinct(), "questions")
    lengths = questions.groupBy("item_id", "opening").agg(F.countDistinct("position").alias("windows"))
    kinds = [tuple(r) for r in questions.select(F.size("slots"), "exact", "opening").distinct().collect()]
    found = template_windows(docs, "doc_id", kinds, key_filter(questions, "window"))
    asked = questions.select("item_id", F.col("position").alias("start"), "window", F.col("slots").alias("asked"))
    alignment = ["doc_id", "item_id", "opening", "shift"]
    matched = (
        stage(found, "found")
        .join(asked, "window")
        .withColumn("shift", F.col("position") - F.col("start"))
        .select(*alignment, "start", "asked", "slots")
    )
    matched = stage(matched.distinct(), "matched")
    consistent = (
        matched.select(*alignment, F.explode(F.arrays_zip("asked", "slots")).alias("pair"))
        .where("pair.asked != 0")
        .groupBy(*alignment, "pair.asked")
        .agg((F.min("pair.slots") == F.max("pair.slots")).alias("one_value"))
        .groupBy(*alignment)
        .agg(F.min("one_value").alias("consistent"))
    )
    own = F.col("asked") == F.col("slots")
    return (
        matched.groupBy(*alignment)
        .agg(
            F.countDistinct("start").alias("all"),
            F.countDistinct(F.when(own, F.col("start"))).alias("own"),
        )
        .join(consistent, alignment, "left")
        .withColumn("matched", F.when(F.coalesce("consistent", F.lit(True)), F.col("all")).otherwise(F.col("own")))
        .join(lengths, ["item_id", "opening"])
        .withColumn("coverage", F.col("matched") / F.col("windows"))
        .where(F.col("coverage") >= COVERAGE)
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"), F.max(F.col("own") == F.col("all")).alias("verbatim"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question, with all their columns."""
    return docs.join(contaminated(docs, benchmark).select("doc_id"), "doc_id", "left_anti").select(docs.columns)
