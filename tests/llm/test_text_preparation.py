"""The text preparation operators on small made-up rows, against plain Python where there is a rule to follow."""

from __future__ import annotations

import hashlib
import os
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from repopulse.llm import (
    byte_network,
    decontamination,
    jobs,
    licenses,
    mixture,
    near_duplicates,
    pseudonyms,
    quality,
    repeated_lines,
    text_arrays,
    token_counts,
    top_k,
    warc,
)
from repopulse.session import new_run_dir
from tests.conftest import data_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, bucket string, keys int, root string"
WORDS = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me", "ra", "so", "ti") for b in ("n", "rel", "sto", "va", "xi")]


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    random = np.random.default_rng(seed)
    return " ".join(random.choice(WORDS, words))


def table(spark, texts: dict):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, None, "x", 1, "y") for i, t in texts.items()], DOCS)


ODD = {1: None, 2: "", 3: " \n ", 4: "one", 5: "é" * 9, 6: "x" * 300_000, 7: prose(1, 60_000), 8: "", 9: None}


@pytest.mark.parametrize("texts", [{}, ODD], ids=["empty", "odd"])
def test_every_operator_takes_odd_and_empty_tables(spark, texts):
    docs = table(spark, texts)
    labels = spark.createDataFrame([(4, None), (None, 1)], "doc_id bigint, quality int")
    items = spark.createDataFrame([(1, None), (None, "a b"), (2, "")], "item_id bigint, text string")
    assert near_duplicates.near_duplicate_classes(docs).count() == len(texts)
    assert {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()} == texts
    assert {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs, "k").collect()} == texts
    assert quality.quality_scores(docs, labels).count() == len(texts)
    assert decontamination.contaminated(docs, items).isEmpty()
    assert mixture.words_taken(docs).count() == len(texts)
    assert mixture.mixed_texts(docs).where("length(text) = 0").isEmpty()
    files = docs.selectExpr("cast(doc_id as string) path", "text")
    assert licenses.file_licences(files).where("licence is not null").isEmpty()


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    random = np.random.default_rng(3)
    texts = {100 + i: "".join(random.choice(list(" \n\tabé▁<s>/0.🙂 "), 30)) for i in range(300)} | ODD
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(table(spark, texts), path).collect()}
    for i, text in texts.items():
        tokens = len(library.encode(text or ""))
        assert got[i] == (len((text or "").encode()), tokens, tokens > 4096)


@pytest.mark.parametrize(("job", "sql"), [(jobs.archive_pages, jobs.ARCHIVED_PAGES_SQL), (jobs.nearest_embeddings, jobs.NEAREST_EMBEDDINGS_SQL)])
def test_jobs_equal_their_sql(spark, job, sql):
    root = data_dir("sf0.001")
    con = duckdb.connect()
    for name in ("pages", "embeddings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    assert sorted(map(repr, map(tuple, job(spark, root).collect()))) == sorted(map(repr, con.sql(sql).fetchall()))


def test_warc_round_trip_with_pushed_down_predicates(spark):
    rows = [(1, "http://a/x\ny", "é\r\n\r\nWARC/1.1\r\n"), (2, None, None), (3, "http://b", "b" * 2000), (4, "http://a/2", "b" * 2000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = new_run_dir(spark, "warc-test")
    warc.write_warc(warc.page_records(pages, lambda df: df), folder)
    back = {r.record_id: r for r in warc.read_warc(spark, folder).collect()}
    assert bytes(back["urn:page:1"].payload).decode() == rows[0][2] and back["urn:page:2"].payload == b""
    assert (back["urn:page:3"].record_type, back["urn:page:3"].refers_to, back["urn:page:3"].payload) == ("revisit", "urn:page:4", None)
    assert back["urn:page:3"].payload_digest == "sha1:" + hashlib.sha1(b"b" * 2000).hexdigest()
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r.record_date) for r in back.values())
    found = warc.read_warc(spark, folder, payloads=False).where("record_type = 'response' and target_uri like 'http://a%'")
    assert sorted(r.record_id for r in found.collect()) == ["urn:page:1", "urn:page:4"]


def test_revisits_name_their_profile_and_pages_without_an_id_are_kept(spark):
    row = dict.fromkeys(warc.ARROW_SCHEMA.names) | {"record_type": "revisit", "record_id": "urn:page:1"}
    assert b"\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/" in warc.record_bytes(row, "2026-01-01T00:00:00Z")
    root = new_run_dir(spark, "pages-test")
    pages = spark.createDataFrame([(None, "u", "text"), (1, "u", None)], "page_id bigint, url string, html string")
    pages.write.parquet(f"{root}/pages.parquet")
    assert {(r.page_id, r.payload_bytes) for r in jobs.archive_pages(spark, root).collect()} == {(None, 4), (1, 0)}


@pytest.mark.parametrize("sizes", [[80, 80, 80], [5, 300, 7000], [128, 129, 1], [0, 40, 260]])
def test_small_sources_meet_their_targets(spark, sizes):
    docs = table(spark, {i: " ".join(["word"] * size) for i, size in enumerate(sizes)})
    docs = docs.withColumn("source", docs["doc_id"].cast("string"))
    expected = mixture.source_targets(sizes, mixture.cycling_weights(["0", "1", "2"]))
    taken = {r.doc_id: r.taken for r in mixture.words_taken(docs).collect()}
    assert all(abs(taken[i] - expected[i]) <= 0.5 and taken[i] <= 2 * sizes[i] for i in range(3))


def test_top_k_with_ties_equals_brute_force():
    random = np.random.default_rng(5)
    vectors = random.integers(-3, 4, (3000, 12)).astype(float)
    ids = random.permutation(9000)[:3000]
    found = top_k.SortedLists(ids, vectors).search(vectors[:40], ids[:40], 5)
    for i in range(40):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        best = np.lexsort((ids, -scores))[:5]
        assert (found[i][0] == ids[best]).all() and (found[i][1] == scores[best]).all()


def test_near_duplicates_are_linked_through_chains_and_copies(spark):
    words = prose(10, 300).split()
    near = words.copy()
    near[150] = "changed"
    nearer = near.copy()
    nearer[20] = nearer[280] = "altered"
    texts = {i: prose(i, 300) for i in range(20, 40)}
    texts |= {1: " ".join(words), 2: " ".join(near), 3: " ".join(nearer), 4: " ".join(words), 5: "few words", 6: "Few  words"}
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert classes == {i: i for i in texts} | {2: 1, 3: 1, 4: 1, 6: 5}
    assert near_duplicates.drop_near_duplicates(table(spark, texts)).count() == 22


def test_near_duplicates_are_found_whatever_one_of_them_repeats(spark):
    texts = {}
    for i in range(0, 60, 2):
        text = prose(200 + i, 200)
        texts |= {i: text, i + 1: f"{text} {' '.join([prose(300 + i, 30)] * 50)}"}
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert classes == {i: i - i % 2 for i in texts}


def test_weighted_minhash_estimates_probability_jaccard():
    a, b = np.arange(1, 61, dtype=np.uint64), np.arange(21, 81, dtype=np.uint64)
    owners = np.repeat([0, 1], 60)
    one, two = near_duplicates.weighted_minhash(np.concatenate([a, b]), np.ones(120), owners, 2, 4096)
    assert abs((one == two).mean() - 0.5) < 0.04


def test_repeated_lines_keep_their_first_place(spark):
    line, other = prose(1, 60), prose(2, 60)
    changed = line.replace(line.split()[30], "changed", 1)
    texts = {1: f"Heading\n{line}\nend", 2: f"Heading\n{changed}\n{other}", 3: f"{other}\n  {line.upper()} ", 4: prose(3, 60)}
    got = {r.doc_id: (r.text, r.lines_removed) for r in repeated_lines.remove_repeated_lines(table(spark, texts)).collect()}
    assert got == {1: (texts[1], 0), 2: (other, 2), 3: ("", 2), 4: (texts[4], 0)}


def test_short_lines_are_removed_too(spark):
    near = "The gate closes at ten in the evening today"
    texts = {1: f"é\n\n{near}\nab", 2: f"É\n\n{near}.\nabc", 3: " ab \n \nb"}
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(table(spark, texts)).collect()}
    assert got == {1: texts[1], 2: "\nabc", 3: " \nb"}


def repeated_by_all_pairs(lines: list[str]) -> set[int]:
    sets = [{x[i : i + 10] for i in range(len(x) - 9)} for x in lines]
    group = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i for i, g in enumerate(group) if g != i}


def test_repeated_lines_equal_a_comparison_of_all_pairs(spark):
    """Made-up lines drift away from an original, so that many are linked only through others."""
    random, lines = np.random.default_rng(4), []
    for family in range(12):
        words = prose(100 + family, 40).split()
        for _ in range(10):
            lines.append(" ".join(words))
            words = [*(lines[-1] if random.random() < 0.6 else lines[family * 10]).split()]
            words[random.integers(40)] = f"new{random.integers(1000)}"
    got = {r.doc_id for r in repeated_lines.repeated_lines(table(spark, dict(enumerate(lines)))).collect()}
    assert got == repeated_by_all_pairs(lines)


def test_pairs_in_a_large_family_are_found(spark):
    """Made-up lines share most of their words; most have one partner only that is similar enough."""
    shared, lines = prose(70, 90), []
    for pair in range(150):
        own = prose(1000 + pair, 7)
        lines += [f"{shared} {own} {prose(5000 + 2 * pair + side, 10)}" for side in (0, 1)]
    repeated = repeated_by_all_pairs(lines)
    assert 100 < len(repeated) < 200
    got = {r.doc_id for r in repeated_lines.repeated_lines(table(spark, dict(enumerate(lines)))).collect()}
    assert got == repeated


def test_benchmark_questions_are_found_with_other_values(spark):
    # Made-up questions.
    question = "A farmer named Alice has 12 baskets and each basket of Alice weighs 5 kg when it is full of ripe apples"
    other = question.replace("Alice", "Bruno").replace("12", "30").replace("5 kg", "7 lb")
    mixed = question.replace("named Alice", "named Bruno").replace("of Alice", "of Clara")
    items = spark.createDataFrame([(7, question)], "item_id bigint, text string")
    texts = {1: f"Intro. {question}. {prose(1, 50)}", 2: f"{prose(2, 50)}. {other}?", 3: prose(3, 400), 4: mixed}
    found = {r.doc_id: (r.item_id, r.verbatim) for r in decontamination.contaminated(table(spark, texts), items).collect()}
    assert found[1] == (7, True) and found[2] == (7, False) and 3 not in found


def test_short_questions_and_values_of_several_parts_are_found(spark):
    # Made-up questions.
    price = "A pen costs 2 dollars and a book costs 15 dollars. How much do both cost for Alice?"
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, price), (3, "Who was Ada Lovelace?")], "item_id bigint, text string")
    changed = price.replace("2", "2.50").replace("15", "1,200.75").replace("Alice", "Bruno Maria Stone")
    texts = {1: f"{prose(1, 50)}. What is the capital of France? Paris.", 2: f"{prose(2, 50)}. {changed}", 3: "Who was Ada Lovelace?", 4: "Who was Alan Turing?"}
    found = {(r.doc_id, r.item_id): r.coverage for r in decontamination.contaminated(table(spark, texts), items).collect()}
    assert found == {(1, 1): 1, (2, 2): 1, (3, 3): 1}


def test_mixture_meets_targets_and_repeats_exactly(spark):
    rows = [(i, prose(i, 300), ["a", "b", "c", None][i % 4 if i % 3 else 0]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = mixture.words_taken(docs).collect()
    assert sorted(taken) == sorted(mixture.words_taken(docs).collect())
    source = {i: name for i, _, name in rows}
    targets = {source[r.doc_id]: r.target for r in taken}
    for name, target in targets.items():
        assert abs(sum(r.taken for r in taken if source[r.doc_id] == name) - target) <= 0.5
    assert all(r.taken <= 2 * r.size for r in taken)
    assert abs(sum(targets.values()) - 1.5 * 300 * 200) < 1e-6
    texts = {i: text for i, text, _ in rows}
    for r in mixture.mixed_texts(docs).collect():
        assert r.text in texts[r.doc_id] and len(r.text.split()) == r.words


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutations_reach_every_number(size):
    assert sorted(mixture.permute(np.arange(size), size, 5)) == list(range(size))


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data; the card numbers are test numbers.
    text = "Call +1 (212) 555-0187 or mail jo.doe@firm.example on 2021-03-04 from 10.20.30.40, card 4111 1111 1111 1111."
    invalid = "Card 4111111111111112, day 2021-13-40, host 300.1.1.1 and 12 apples stay."
    got = [r.text for r in pseudonyms.pseudonymize(table(spark, {1: text, 2: invalid, 3: text}), "k").orderBy("doc_id").collect()]
    assert got[1] == invalid and got[0] == got[2] != text
    assert re.fullmatch(
        r"Call \+1 \(\d{3}\) \d{3}-\d{4} or mail [a-z]+@mail\.example on (\d{4}-\d\d-\d\d) from [\d.]+, card \d{4} \d{4} \d{4} \d{4}\.", got[0]
    )
    assert not any(value in got[0] for value in ("555-0187", "jo.doe", "2021-03-04", "10.20.30.40", "1111 1111"))


def test_phone_numbers_in_national_form_are_replaced(spark):
    # Made-up phone numbers.
    text = "Call (212) 555-0187, 212-555-0187, 1-212-555-0187 or 212.555.0187 now."
    invalid = "Parts 112-555-0187, 212-155-0187 and 212-555-01879 stay."
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(table(spark, {1: text, 2: invalid}), "k").collect()}
    code = r"[2-9]\d\d"
    assert re.fullmatch(rf"Call \({code}\) {code}-\d{{4}}, {code}-{code}-\d{{4}}, 1-{code}-{code}-\d{{4}} or {code}\.{code}\.\d{{4}} now\.", got[1])
    assert "0187" not in got[1] and len(set(re.findall(r"\d{4}", got[1]))) == 1 and got[2] == invalid


def test_pseudonyms_of_different_numbers_differ(spark):
    df = spark.range(1000).selectExpr("lpad(cast(id as string), 3, '0') v")
    out = [r[0] for r in df.select(pseudonyms.permute_digits("k", "test", df["v"])).collect()]
    assert len(set(out)) == 1000 and all(re.fullmatch(r"\d{3}", v) for v in out)


def test_files_inherit_the_nearest_licence(spark):
    files = {
        "p/LICENSE": "MIT\nReleased under the MIT License.",
        "p/a/x.py": "code",
        "p/b/COPYING": "This work is licensed under the GNU General Public License, version 3.",
        "p/b/c/y.py": "code",
        "p/b/z.py": "# Licensed under the Apache License, Version 2.0.",
        "q/x.py": "We must license nothing at all to anybody who reads this sentence",
    }
    rows = spark.createDataFrame(list(files.items()), "path string, text string")
    got = {r.path: (r.licence, r.licence_from) for r in licenses.file_licences(rows).collect()}
    assert got == {
        "p/LICENSE": ("MIT", "p/LICENSE"),
        "p/a/x.py": ("MIT", "p/LICENSE"),
        "p/b/COPYING": ("GPL-3.0", "p/b/COPYING"),
        "p/b/c/y.py": ("GPL-3.0", "p/b/COPYING"),
        "p/b/z.py": ("Apache-2.0", "p/b/z.py"),
        "q/x.py": (None, None),
    }


def test_quality_on_held_out_documents(spark):
    root = data_dir("sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = jobs.score_quality(spark, root).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_scores_do_not_depend_on_the_batch():
    net = byte_network.Network.random(1)
    texts = ["", "a", prose(1, 500), "é" * 128, prose(2, 30)]
    together = byte_network.score(net, *text_arrays.text_bytes(pa.array(texts)))
    alone = [byte_network.score(net, *text_arrays.text_bytes(pa.array([t])))[0] for t in texts]
    assert np.allclose(together, alone)


def test_copies_of_one_original_are_a_class_wherever_its_id_lies(spark):
    """Every copy is similar to the original only, as each has other words replaced."""
    original = prose(40, 500).split()
    texts = {50: " ".join(original)}
    for i in [*range(10, 50), *range(51, 91)]:
        copy = list(original)
        for place in np.random.default_rng(i).choice(100, 10, replace=False) * 5:
            copy[place] = f"other{i}"
        texts[i] = " ".join(copy)
    texts |= {i: prose(i, 500) for i in range(100, 110)}
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert classes == {i: 10 if i < 100 else i for i in texts}
