"""Benchmark leaks against a plain Python search, and pseudonyms of made-up personal data."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from repopulse.llm import decontamination, pseudonyms


def template(text: str, opening_names: bool) -> list[tuple[str, str | None]]:
    """Template word and slot value of each token of an ASCII text."""
    out, before = [], None
    for word in re.finditer(r"[A-Za-z0-9]+", text):
        gap = text[before.end() : word.start()] if before else "."
        opens = gap[0] in ".!?:\n" or gap[-1] in ".!?:\n"
        was_number = before is not None and before[0][0].isdigit()
        number, value, kind = word[0][0].isdigit(), word[0].lower(), None
        if re.fullmatch("[A-Z][a-z0-9]*", word[0]) and (opening_names or not opens):
            kind = "NAME"
        if number:
            kind = "NUMBER"
        if was_number and value in decontamination.UNITS:
            kind = "UNIT"
        joins = (kind == "NUMBER" and was_number and gap in (".", ",")) or (kind == "NAME" and gap == " " and not opens)
        if joins and out and out[-1][0] == kind:
            out[-1] = (kind, out[-1][1] + gap + value)
        else:
            out.append((kind or value, value if kind else None))
        before = word
    return out


def coverage(text: str, question: str) -> float:
    """The best share of a question's windows of eight tokens in one alignment with a text."""
    best = 0.0
    for reading in (False, True):
        doc, asked = template(text, reading), template(question, reading)
        starts = range(len(asked) - 7)
        loose = [s for s in starts if sum(v is None for _, v in asked[s : s + 8]) >= 4]
        shifts = defaultdict(list)
        for s in loose or starts:
            for at in range(len(doc) - 7):
                ours, theirs = asked[s : s + 8], doc[at : at + 8]
                if [t for t, _ in ours] == [t for t, _ in theirs] and (loose or ours == theirs):
                    shifts[at - s].append((ours, theirs))
        for pairs in shifts.values():
            values = defaultdict(set)
            for ours, theirs in pairs:
                for (_, a), (_, b) in zip(ours, theirs, strict=True):
                    if a is not None:
                        values[a].add(b)
            if any(len(found) > 1 for found in values.values()):
                pairs = [p for p in pairs if p[0] == p[1]]
            best = max(best, len(pairs) / len(loose or starts))
    return best if best >= decontamination.COVERAGE else 0.0


def test_leaks_equal_a_search_at_every_position(spark):
    random = np.random.default_rng(8)
    words = "the farmer buys red apples and sells some at market when it rains".split()
    names, units = ["Alice", "Bruno", "Clara"], ["kg", "days", "dollars"]

    def sentence() -> str:
        out = list(random.choice(words, 9))
        out[random.integers(9)] = random.choice(names)
        out[random.integers(9)] = f"{random.integers(2, 9)} {random.choice(units)}"
        return " ".join(out)[0].upper() + " ".join(out)[1:]

    questions = {i: f"{sentence()}. {sentence()}. {sentence()}?" for i in range(12)}
    texts = {}
    for i in range(120):
        text = questions[i % 12]
        for old in random.choice([*names, "2", "3", "4", "kg", "market"], 3):
            new = random.choice(names if old in names else ["6", "7.5", "days"])
            text = text.replace(str(old), str(new), random.integers(1, 4))
        texts[i] = f"{sentence()}. {text} {sentence()}."
    expected = {(d, q): coverage(text, asked) for d, text in texts.items() for q, asked in questions.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    items = spark.createDataFrame(list(questions.items()), "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.coverage for r in decontamination.contaminated(docs, items).collect()}
    assert got == pytest.approx({pair: share for pair, share in expected.items() if share})
    assert 60 < len(got) < 140


def test_names_that_open_sentences_contradictions_and_single_words(spark):
    # Made-up questions.
    opening = "Alice has 12 red pens. Alice buys 5 more. Alice loses 3 at school."
    farmer = "A farmer named Alice has 12 baskets and each basket of Alice weighs 5 kg when it is full of ripe apples"
    items = spark.createDataFrame([(1, opening), (2, farmer), (3, "No"), (4, "What is the capital of France?")], "item_id bigint, text string")
    texts = [
        (1, opening.replace("Alice", "Bruno").replace("12", "30")),
        (2, farmer.replace("named Alice", "named Bruno").replace("of Alice", "of Clara")),
        (3, "No, there is no such thing. No."),
        (4, "Paris is the capital of France"),
        (5, opening.lower()),
    ]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()} == {(1, 1), (5, 1)}


def replaced(spark, values: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(values)), "doc_id bigint, text string")
    return [r.text for r in pseudonyms.pseudonymize(docs, "k").orderBy("doc_id").collect()]


def test_a_phone_number_has_one_pseudonym_in_every_notation(spark):
    # Made-up phone numbers.
    forms = ["+1 212-555-0187", "212-555-0187", "(212) 555-0187", "+1 (212) 555-0187", "1-212-555-0187", "+12125550187"]
    got = replaced(spark, forms)
    assert len({re.sub(r"\D", "", v)[-10:] for v in got}) == 1 and "0187" not in got[0]
    assert [re.sub(r"\d", "0", v) for v in got] == [re.sub(r"\d", "0", v) for v in forms]
    abroad = replaced(spark, ["+44 20 7946 0018", "+442079460018", "+44 2079 460018", "+353 20 912 3456"])
    assert len({re.sub(r"\D", "", v) for v in abroad[:3]}) == 1 and abroad[0].startswith("+44 2") and abroad[3].startswith("+353 2")
    assert replaced(spark, ["+12 34 56"]) == ["+12 34 56"]


def test_valid_numbers_stay_valid_and_different(spark):
    # Made-up numbers.
    social = [f"{area:03}-{area % 99 + 1:02}-{area * 7 + 1:04}" for area in range(1, 900) if area != 666]
    got = replaced(spark, social)
    valid = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}")
    assert all(valid.fullmatch(v) for v in got) and len(set(got)) == len(social)
    assert sum(a == b for a, b in zip(got, social, strict=True)) < 3
    invalid = ["666-12-3456", "000-12-3456", "912-12-3456", "123-00-4567", "123-45-0000"]
    assert replaced(spark, invalid) == invalid


def test_other_columns_are_kept_whatever_their_names(spark):
    docs = spark.createDataFrame([("a", "on 2021-03-04", 1, "b")], "_new string, text string, replaced int, _found string")
    row = pseudonyms.pseudonymize(docs, "k").first()
    assert (row["_new"], row["_found"], row.replaced) == ("a", "b", 1) and row.text != "on 2021-03-04"
