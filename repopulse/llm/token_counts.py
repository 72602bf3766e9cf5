"""Exact token counts of a SentencePiece model, mostly by table look-up.

In a model whose pieces contain a word boundary only at their start, text
between boundaries is tokenized on its own. For every vocabulary entry that
begins with a boundary the library is asked once whether it encodes alone as
one token; these strings then count as 1 without tokenizing them. Only the other
stretches go through the merge procedure of the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from repopulse.llm import text_arrays

BOUNDARY = "▁"
REMEMBERED = 500_000  # merged stretches a worker keeps; only speed depends on it
LONGEST_REMEMBERED = 100  # characters
STRETCH = re.compile(" +[^ ]*")


class TokenCounter:
    """Counts tokens as ``SentencePieceProcessor.encode`` gives them, without added tokens."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.separable = (
            not any(re.search(f"[^{BOUNDARY}]{BOUNDARY}", piece) for piece in pieces)
            and self.library.encode("a  b ", out_type=str)[-1] == BOUNDARY  # white space is kept
            and self.library.encode(" a") != self.library.encode("a")
        )
        whole = [p[1:] for p in pieces if p[0] == BOUNDARY and len(p) > 1 and BOUNDARY not in p[1:]]
        self.single = {
            " " + text for text, ids in zip(whole, self.library.encode(whole), strict=True) if len(ids) == 1
        }
        self.separable = self.separable and " a" in self.single
        self.known = dict.fromkeys(self.single, 1)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        if not self.separable:
            return [len(ids) for ids in self.library.encode(texts, num_threads=1)]
        if len(self.known) > REMEMBERED:
            self.known = dict.fromkeys(self.single, 1)
        split = [STRETCH.findall(" " + text.replace(BOUNDARY, " ")) if text else [] for text in texts]
        rest = list({stretch for stretches in split for stretch in stretches if stretch not in self.known})
        # Each stretch is merged on its own, with a known single token in front: the library adds the
        # first boundary by itself and would not count a boundary without text.
        merged = self.library.encode(["a" + stretch for stretch in rest], num_threads=1)
        self.known.update((stretch, len(ids) - 1) for stretch, ids in zip(rest, merged, strict=True))
        counts = [sum(map(self.known.__getitem__, stretches)) for stretches in split]
        for stretch in rest:
            if len(stretch) > LONGEST_REMEMBERED:
                del self.known[stretch]
        return counts


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens), one row
    per input row. Null and empty texts have 0 of both. The model file, a few
    hundred kilobytes, is read once and travels with the tasks.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in batches:
            for part in text_arrays.slices(batch, "text", 4 * text_arrays.SLICE_BYTES):
                tokens = counter.count([text or "" for text in part.column("text").to_pylist()])
                _, offsets = text_arrays.text_bytes(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(offsets[1:] - offsets[:-1], pa.int64()),
                        pa.array(tokens, pa.int64()),
                        pa.array([n > limit for n in tokens], pa.bool_()),
                    ],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
