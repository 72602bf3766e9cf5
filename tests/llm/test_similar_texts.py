"""Near duplicates and repeated lines against comparisons of all pairs of small made-up texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from repopulse.llm import near_duplicates, repeated_lines, similar


def jaccard(one: str, two: str) -> float:
    a, b = ({tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in (one.split(), two.split()))
    return len(a & b) / len(a | b)


def variants(random: np.random.Generator) -> dict[int, str]:
    """Texts of short and very long words; copies have stretches of either kind replaced."""
    texts = {}
    for family in range(25):
        words = [f"w{random.integers(10**6)}" if i % 20 < 12 else f"long{random.integers(10**12):012}" for i in range(300)]
        for _ in range(6):
            copy = list(words)
            for start in random.choice(15, random.integers(1, 4), replace=False) * 20 + random.integers(2) * 12:
                for i in range(start, min(start + 6, 300)):
                    copy[i] = copy[i][:1] + str(random.integers(10 ** (len(copy[i]) - 1)))
            texts[len(texts)] = " ".join(copy)
    return texts


def test_classes_equal_a_comparison_of_all_pairs_with_unequal_weights(spark):
    texts = variants(np.random.default_rng(21))
    weights = near_duplicates.shingle_weights(near_duplicates._text_shingles(pa.array(list(texts.values())))[0])
    assert weights.max() > 1.2 * weights.min()
    group = list(range(len(texts)))
    for i, one in texts.items():
        for j in range(i):
            if jaccard(one, texts[j]) >= 0.8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 10 < sum(i != g for i, g in enumerate(group)) < 120
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == dict(enumerate(group))


def test_signatures_estimate_the_weighted_similarity():
    elements = np.array([*range(1, 41), *range(21, 61)], np.uint64)
    weights = np.where(elements <= 30, 50, 5)
    one, two = near_duplicates.weighted_minhash(elements, weights, np.repeat([0, 1], 40), 2, 4096)
    common, union = weights[:40][20:].sum(), weights[:40].sum() + weights[60:].sum()
    assert (one == two).mean() == pytest.approx(common / union, abs=0.04)


def test_lines_are_compared_without_the_space_around_them(spark):
    texts = {1: "Home\nNews of the day\r\nend", 2: "Home\r\n\tnews of the day\r\nmore\r\n", 3: " HOME \r\n"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert got == {1: (texts[1], 0), 2: ("more\r\n", 2), 3: ("", 1)}


def joined_rows(plan) -> int:
    """How many rows the joins of an executed plan made."""
    made = plan.metrics().apply("numOutputRows").value() if "Join" in plan.nodeName() else 0
    return made + sum(joined_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_a_family_of_loosely_similar_lines_is_searched_without_listing_its_pairs(spark):
    """Made-up lines: all share most of their words, but only a few pairs reach the threshold."""
    random = np.random.default_rng(5)
    original = [f"{random.integers(10**7):07}" for _ in range(60)]
    lines = []
    for _ in range(120):
        words = list(original)
        for i in random.choice(60, random.integers(3, 6), replace=False):
            words[i] = f"{random.integers(10**7):07}"
        lines.append(" ".join(words))
    lines += [line[:-9] + " another" for line in lines[:5]]
    ones, others = np.triu_indices(len(lines), 1)
    texts = pa.array(lines)
    alike = similar.similarities(texts.take(pa.array(ones)), texts.take(pa.array(others)), repeated_lines._line_shingles)
    linked = {(int(a), int(b)) for a, b in zip(ones[alike >= 0.8], others[alike >= 0.8], strict=True)}
    assert 5 <= len(linked) < 100 and np.median(alike) > 0.5

    apart = spark.createDataFrame([(i, i, line) for i, line in enumerate(lines)], "id bigint, root bigint, text string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan that ran can be walked through
    try:
        pairs = similar._remaining_pairs(apart, repeated_lines._line_shingles, 0.8)
        found = {tuple(sorted(pair)) for pair in pairs.collect()}
        made = joined_rows(pairs._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert linked <= found
    assert made < len(ones) / 4
