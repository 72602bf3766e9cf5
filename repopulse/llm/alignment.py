"""Align the tokens that two tokenizers make of the same text.

Both sides' tokens are laid out by bytes. For each token of one side an as-of join
finds the token of the other side that covers its first byte; both directions
together give all overlaps. Where overlapping tokens also end together, the text
can be cut for both tokenizers: the tokens between two such places form a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm import text_arrays
from repopulse.llm.encoders import BYTE_CHARS, byte_level, json_encoder, piece_encoder
from repopulse.llm.staging import stage

SLICE_BYTES = 1 << 20
FREQUENT = 100_000  # pairs with at least this part of all links are broadcast; there are no more than that many
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<struct<a:int,b:int,n:int>>"


class Side:
    """One tokenizer: its encoder, and the bytes each token stands for."""

    def __init__(self, encode: Callable[[str], bytes], token_bytes: list[bytes]):
        self.encode, self.size = encode, len(token_bytes)
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.array([len(b) for b in token_bytes])

    def tokens(self, texts: list[str], wanted: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        """All ids, how many each text has, and whether their bytes are those wanted."""
        ids = [self.encode(text) for text in texts]
        counts = np.array([len(i) // 4 for i in ids], np.int64)
        flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
        written = self.token_bytes.take(pa.array(flat))
        offsets = np.frombuffer(written.buffers()[1], np.int64)[np.cumsum([0, *counts])] if len(flat) else [0] * (len(texts) + 1)
        data = memoryview(written.buffers()[2] or b"").cast("B")
        same = [data[a:b] == w for a, b, w in zip(offsets[:-1], offsets[1:], wanted, strict=True)]
        return flat, counts, same


def byte_level_side(content: str) -> Side:
    """A byte-level tokenizer's JSON; special tokens' strings in a text are ordinary text."""
    vocabulary = tokenizers.Tokenizer.from_str(content).get_vocab(with_added_tokens=True)
    byte_of = {char: byte for byte, char in enumerate(BYTE_CHARS)}
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        token_bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return Side(json_encoder(content, lambda word: byte_level(" " + word), special_as_text=True), token_bytes)


def piece_side(model: bytes) -> Side:
    """A SentencePiece model; pieces like <0x0A> are single bytes."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [(library.id_to_piece(i), library.is_byte(i)) for i in range(library.get_piece_size())]
    token_bytes = [bytes([int(p[3:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
    return Side(piece_encoder(model), token_bytes)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens that share bytes, as their row numbers ``a`` and ``b``.

    Both tables hold tokens in text order with ``document``, ``start`` and ``end``.
    A token's place is its document and first byte in one number, so that no token
    is covered by one of another document.
    """
    widest = max(a["end"].max(), b["end"].max()) + 1 if len(a) else 1
    left = pd.DataFrame({"place": a["document"] * widest + a["start"], "a": np.arange(len(a))})
    right = pd.DataFrame({"place": b["document"] * widest + b["start"], "b": np.arange(len(b))})
    under_a = pd.merge_asof(left, right, on="place")
    under_b = pd.merge_asof(right, left, on="place")
    # Tokens that begin together are found in both directions.
    later = under_b["place"].to_numpy() != left["place"].to_numpy()[under_b["a"]]
    return pd.concat([under_a[["a", "b"]], under_b.loc[later, ["a", "b"]]], ignore_index=True)


def _layout(side: Side, ids: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """Where the tokens of each document lie in its bytes."""
    document = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(side.lengths[ids])
    before = np.append(0, ends)[np.cumsum(counts) - counts]
    ends = ends - before[document]
    return pd.DataFrame({"document": document, "start": ends - side.lengths[ids], "end": ends, "id": ids})


@lru_cache(maxsize=2)
def _written(size: int) -> pa.Array:
    """Every id as text followed by nothing, a comma, a bar and a semicolon."""
    return pa.array([f"{i}{mark}" for mark in ("", ",", "|", ";") for i in range(size)], pa.large_string())


def _groups_text(a: pd.DataFrame, b: pd.DataFrame, last_a: np.ndarray, last_b: np.ndarray, size: int, texts: int) -> pa.Array:
    """The groups of each document as text; ``last_a`` and ``last_b`` end the groups, in order."""
    group_of_a = np.searchsorted(last_a, np.arange(len(a)))
    group_of_b = np.searchsorted(last_b, np.arange(len(b)))
    mark_a, mark_b = np.full(len(a), 1), np.full(len(b), 1)
    mark_a[last_a], mark_b[last_b] = 2, 3
    mark_b[np.flatnonzero(np.diff(b["document"], append=-1))] = 0
    codes = np.zeros(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.append(-1, last_b)[group_of_a] + 1] = a["id"] + size * mark_a
    codes[np.arange(len(b)) + last_a[group_of_b] + 1] = b["id"] + size * mark_b
    written = _written(size).take(pa.array(codes))
    tokens = np.bincount(a["document"], minlength=texts) + np.bincount(b["document"], minlength=texts)
    ends = np.frombuffer(written.buffers()[1], np.int64)[np.cumsum([0, *tokens])] if len(codes) else np.zeros(texts + 1, np.int64)
    return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(ends), written.buffers()[2]])


def align_texts(texts: list[str], side_a: Side, side_b: Side) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for some texts."""
    wanted = [(" " + text).encode() if text else b"" for text in texts]
    ids_a, counts_a, same_a = side_a.tokens([" " + text if text else "" for text in texts], wanted)
    ids_b, counts_b, same_b = side_b.tokens(texts, wanted)
    same = np.array(same_a) & np.array(same_b)
    ids_a, ids_b = ids_a[np.repeat(same, counts_a)], ids_b[np.repeat(same, counts_b)]
    counts_a, counts_b = counts_a * same, counts_b * same
    a, b = _layout(side_a, ids_a, counts_a), _layout(side_b, ids_b, counts_b)

    pairs = overlaps(a, b)
    together = a["end"].to_numpy()[pairs["a"]] == b["end"].to_numpy()[pairs["b"]]
    ends = pairs[together].sort_values("a")
    last_a, last_b = ends["a"].to_numpy(), ends["b"].to_numpy()
    document = a["document"].to_numpy()[last_a]

    linked = pd.DataFrame({"document": document, "pair": ids_a[last_a] * side_b.size + ids_b[last_b]})
    links = linked.groupby(["document", "pair"], sort=True).size().reset_index(name="n")
    bounds = np.searchsorted(links["document"], np.arange(len(texts) + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(
        [pa.array((links["pair"] // side_b.size).astype(np.int32)), pa.array((links["pair"] % side_b.size).astype(np.int32)),
         pa.array(links["n"].astype(np.int32))],
        ["a", "b", "n"],
    )
    return [
        pa.array(counts_a, pa.int64()),
        pa.array(counts_b, pa.int64()),
        pa.array(np.bincount(document, minlength=len(texts)), pa.int64()),
        _groups_text(a, b, last_a, last_b, max(side_a.size, side_b.size), len(texts)).cast(pa.string()),
        pa.ListArray.from_arrays(pa.array(bounds), structs),
    ]


@lru_cache(maxsize=1)
def _sides(content: str, model: bytes) -> tuple[Side, Side]:
    return byte_level_side(content), piece_side(model)


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and a SentencePiece model (b) line up.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per
    document: doc_id, n_a and n_b (tokens), n_groups, groups (``a1,a2|b1;a3|b2,b3``: the
    ids of each group in order) and links (a, b, n: how often the ids a and b end a
    group together). The first side reads the text behind a space, as the second does
    by itself. Null and empty texts have no tokens; neither have texts that one side
    does not give back byte by byte. Repeated and null ids are documents of their own.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level_path, encoding="utf-8") as one, open(piece_path, "rb") as other:
        files = context.broadcast((one.read(), other.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(*files.value)
        for batch in batches:
            for part in text_arrays.slices(batch, "text", SLICE_BYTES):
                texts = [text or "" for text in part.column("text").to_pylist()]
                columns = align_texts(texts, *sides)
                names = ["n_a", "n_b", "n_groups", "groups", "links"]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {ALIGNED}")


def link_counts(rows: DataFrame) -> DataFrame:
    """Score each row's links by how often the whole collection links the same ids.

    ``rows`` needs a unique ``row`` and ``links``. Returns row, n_links, n_best (links
    whose ids are linked as often as any with their b) and count_sum, for rows with links.
    Frequent pairs, whose number is bounded, are looked up where the rows lie; only
    rare ones are shuffled, so no frequent pair gathers in one task.
    """
    links = rows.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = stage(counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), "pairs")
    total = counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") * FREQUENT >= total
    frequent, rare = F.broadcast(counts.where(is_frequent)), counts.where(~is_frequent)
    others = links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"])
    known = links.join(frequent, ["a", "b"])
    n = F.col("n").cast("bigint")
    return known.unionByName(others).groupBy("row").agg(
        F.sum(n).alias("n_links"),
        F.sum(F.when(F.col("best"), n).otherwise(0)).alias("n_best"),
        F.sum(n * F.col("count")).alias("count_sum"),
    )
