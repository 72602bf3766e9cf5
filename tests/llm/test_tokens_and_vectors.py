"""Whitening, token alignment and packing on small made-up rows, against the libraries and plain Python."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from repopulse.llm import alignment, eigen, encoders, jobs, packing, whitening
from repopulse.session import new_run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id bigint, text string, row string, tokens int, links string, curve int"
TEXTS = [
    (1, "Aligned tokens, twice: aligned tokens."), (2, None), (3, ""), (4, " \n  two  gaps "), (5, "▁ is no space"),
    (6, "naïve 日本 😀 <|endoftext|> </s>"), (7, "word " * 3000), (None, "no id"), (1, "Aligned tokens, twice: aligned tokens."),
]


def documents(spark, texts=TEXTS):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in texts], DOCS)


def saved(spark, table: str, frame) -> str:
    root = new_run_dir(spark, "made-up")
    frame.write.parquet(f"{root}/{table}.parquet")
    return root


def library(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(os.path.join(FOLDER, name))


# Encoders ---------------------------------------------------------------------------

def test_encoders_give_the_ids_of_the_libraries():
    byte_level, word = library("byte_bpe_50k.json"), library("word_bpe_49k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    a = encoders.json_encoder(byte_level.to_str(), lambda w: encoders.byte_level(" " + w), special_as_text=True)
    b = encoders.json_encoder(word.to_str(), lambda w: encoders.byte_level(w.lower()), drops_spaces=True)
    c = encoders.piece_encoder(pieces.serialized_model_proto())
    parts = [" ", " ", " ", "  ", "\n", "\t", "\x85", "\xa0", "\x1c", "\u0301", "a", "É", "é", "Σς", "<|endoftext|>", "</s>", "'s", "12", "...", "日本", "😀", "ß"]
    choose = random.Random(1)
    texts = ["".join(choose.choices(parts, k=choose.randrange(25))) for _ in range(3000)]
    for text in texts:
        assert a(text) == encoders.pack(byte_level.encode(text, add_special_tokens=False).ids)
        assert b(text) == encoders.pack(word.encode(text, add_special_tokens=False).ids)
        assert c(text) == encoders.pack(pieces.encode(text))


# Whitening --------------------------------------------------------------------------

def _symmetric(size: int) -> np.ndarray:
    a = np.random.default_rng(size).standard_normal((size, size))
    return a + a.T


@pytest.mark.parametrize("matrix", [
    _symmetric(1), _symmetric(2), _symmetric(24), np.eye(7), np.zeros((5, 5)), np.ones((9, 9)),
    np.diag([3.0, 3, 3, 1, 1, 0]), np.kron(np.eye(4), _symmetric(3)),
])
def test_leading_eigenpairs(matrix):
    values, vectors = eigen.leading_eigenpairs(matrix, 6)
    expected = np.linalg.eigvalsh(matrix)[::-1][:6]
    assert np.allclose(values, expected, atol=1e-13 * max(np.abs(expected).max(), 1))
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)


def test_whitened_embeddings_match_plain_numpy(spark):
    nan, wide = float("nan"), np.random.default_rng(2).standard_normal((60, 3)) * [3, 1, 0.5]
    vectors = [[*map(float, v), float(v[0])] for v in wide]  # the last entry repeats the first: 3 components
    odd = [(100, None, 1), (101, [1.0, None, 0.0, 0.0], 1), (102, [nan, 0.0, 0.0, 0.0], 1), (103, [], 1), (104, [float("inf")] * 4, 1)]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(None, vectors[0], 1), (5, vectors[5], 1)] + odd
    root = saved(spark, "embeddings", spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, vector int"))
    got = jobs.whiten_embeddings(spark, root).collect()

    x = np.floor(np.array([*vectors, vectors[0], vectors[5]]) * 64).astype(int) + 1_000_000
    centred = x - x.mean(0)
    covariance = centred.T @ centred / len(x)
    values, axes = np.linalg.eigh(covariance)
    expected = np.abs(centred @ axes[:, :0:-1] / np.sqrt(values[:0:-1]))
    assert len(got) == len(x) * 3
    for row in got:
        i = 60 if row.vec_id is None else row.vec_id
        assert row.n == len(x) and row.identity_error < 1e-9
        assert row.deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0)))
        assert abs(row.whitened) == pytest.approx(expected[i, row.component - 1], abs=1e-6)
        assert row.explained == pytest.approx(values[::-1][row.component - 1] / values.sum())


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    for rows in ([], [(1, [2, 2]), (2, [2, 2])]):
        vectors = spark.createDataFrame(rows, "id int, vector array<bigint>")
        model = whitening.fit(vectors)
        assert len(model.axes) == 0
        assert [r.whitened for r in whitening.project(vectors, model, "id").collect()] == [[]] * len(rows)


# Alignment --------------------------------------------------------------------------

def aligned_by_hand(text: str | None) -> tuple[list, list, list, list]:
    """Ids of both sides, linked ids and groups, found by comparing all ends."""
    if not text:
        return [], [], [], []
    one, other = library("byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    one.encode_special_tokens = True
    a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
    bytes_a = [bytes(encoders.BYTE_CHARS.index(c) for c in one.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], [], []
    ends_a, ends_b = list(np.cumsum([*map(len, bytes_a)])), list(np.cumsum([*map(len, bytes_b)]))
    links, groups, i, j = [], [], 0, 0
    for end in sorted({*ends_a} & {*ends_b}):
        p, q = ends_a.index(end) + 1, ends_b.index(end) + 1
        links.append((a[p - 1], b[q - 1]))
        groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
        i, j = p, q
    return a, b, links, groups


def test_alignment_matches_comparing_all_ends(spark, monkeypatch):
    by_hand = [(i, *aligned_by_hand(text)) for i, text in TEXTS]
    counts, highest = Counter(pair for row in by_hand for pair in row[3]), defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = [
        (i, len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, a, b, links, groups in by_hand
    ]
    root = saved(spark, "documents", documents(spark))
    for frequent in (alignment.FREQUENT, 20):  # with 20, most pairs are rare ones
        monkeypatch.setattr(alignment, "FREQUENT", frequent)
        got = jobs.align_document_tokens(spark, root).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_overlaps_are_all_pairs_that_share_bytes():
    choose = np.random.default_rng(3)
    sides = []
    for _ in range(2):
        frames = []
        for document in range(5):
            ends = np.append(np.unique(choose.integers(1, 40, 9)), 40)
            frames.append({"document": np.full(len(ends), document), "start": np.append(0, ends[:-1]), "end": ends})
        sides.append(alignment.pd.DataFrame({k: np.concatenate([f[k] for f in frames]) for k in frames[0]}))
    a, b = sides
    expected = {
        (i, j) for i, j in itertools.product(range(len(a)), range(len(b)))
        if a.document[i] == b.document[j] and a.start[i] < b.end[j] and b.start[j] < a.end[i]
    }
    found = [tuple(map(int, pair)) for pair in alignment.overlaps(a, b).to_numpy()]
    assert len(found) == len(expected) and set(found) == expected


# Packing ----------------------------------------------------------------------------

@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_point_in_steps_of_one(dimensions, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = packing.hilbert_keys(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert set(np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1)) == {1}


def test_packed_documents_can_be_put_together_again(spark):
    word = library("word_bpe_49k.json")
    texts = [*TEXTS[:-2], (8, "a b c"), *((100 + i, "the same text in many copies " * 30) for i in range(40))]
    wanted = {i: [*word.encode(text or "", add_special_tokens=False).ids, 1] for i, text in texts}
    got = jobs.pack_documents(spark, saved(spark, "documents", documents(spark, texts))).collect()

    found = defaultdict(int)
    for row in sorted(got, key=lambda r: (r.doc_id, r.start)):
        part = wanted[row.doc_id][row.start : row.start + row.length]
        assert row.start == found[row.doc_id] and row.doc_tokens == len(wanted[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        found[row.doc_id] += row.length
    assert found == {i: len(ids) for i, ids in wanted.items()}

    filled = defaultdict(int)
    for row in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert all(length <= 2048 and length & (length - 1) == 0 for length in filled.values())


def test_similar_documents_are_packed_side_by_side(spark):
    choose = random.Random(4)
    topics = ["river water boat fish bridge shore".split(), "oven bread flour yeast butter salt".split()]
    texts = [(i, " ".join(choose.choices(topics[i % 2], k=80))) for i in range(200)]
    pieces = packing.pack_documents(documents(spark, texts), f"{FOLDER}/word_bpe_49k.json", end_id=1).collect()
    order = [r.doc_id % 2 for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)) if r.start == 0]
    assert sum(a == b for a, b in itertools.pairwise(order)) > 0.9 * len(order)


def test_empty_tables_and_unknown_ids(spark):
    none = documents(spark, [])
    assert packing.pack_documents(none, f"{FOLDER}/word_bpe_49k.json", 1).isEmpty()
    assert jobs.align_document_tokens(spark, saved(spark, "documents", none)).isEmpty()
    twice = packing.pack_documents(documents(spark, [(None, None), (None, "a")]), f"{FOLDER}/word_bpe_49k.json", 1)
    assert sorted(r.doc_tokens for r in twice.collect()) == [1, 2]
