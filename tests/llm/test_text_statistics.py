"""Word hashing, quality rules, near-duplicates: compared with plain Python on whole texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from ordercast.llm.components import connected_components
from ordercast.llm.divergence import jensen_shannon, quality_rules
from ordercast.llm.neardup import near_duplicates, sketch
from ordercast.llm.words import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_quality_counts_equal_plain_python(odd_docs, odd_texts):
    rows = {row["doc_id"]: row for row in quality_rules(odd_docs).collect()}
    assert len(rows) == len(odd_texts) + 1
    for k, text in enumerate(odd_texts):
        row = rows[k]
        found = (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"])
        assert found == counts(text), k
        assert row["base_failed"] == (found[0] < 50 or 100 * found[4] > 50 * found[0])
        assert not (row["base_failed"] and row["kept"])


def test_quality_rules_keep_prose_and_drop_symbol_noise(spark, prose):
    good = [(k, prose(k, 150), "aa") for k in range(30)]
    # made up for the test: every word followed by a run of symbols
    bad = [(100 + k, prose(k, 150).replace(" ", "### ").upper(), None) for k in range(3)]
    rows = quality_rules(spark.createDataFrame(good + bad, "doc_id long, text string, lang string")).collect()
    assert {row["doc_id"] for row in rows if row["kept"]} == set(range(30))


def test_no_documents(no_docs):
    assert quality_rules(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0


def test_jensen_shannon_bounds():
    p = np.array([[1.0, 0.0], [0.5, 0.5]])
    assert np.allclose(jensen_shannon(p, np.array([0.0, 1.0])), [1, 0.5579230452841438])
    assert jensen_shannon(p, np.array([1.0, 0.0]))[0] == 0


def test_sketch_fills_every_coordinate_and_estimates_similarity():
    values = mix(np.arange(3000, dtype=np.uint64))
    sets = [values[:1], values[:2000], values[500:2500]]
    found = sketch(np.array([len(x) for x in sets]), np.concatenate(sets), 512)
    assert (found != np.iinfo(np.uint64).max).all()
    assert abs((found[1] == found[2]).mean() - 1500 / 2500) < 0.1


def shingles(text):
    words = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def groups(texts):
    """Smallest linked id per document, from all pairs."""
    sets, root = {k: shingles(text) for k, text in texts.items()}, {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in texts}


def test_near_duplicates_equal_all_pairs(spark, odd_texts, prose):
    texts = dict(enumerate(odd_texts))
    passage = prose(7, 60)
    for k in range(40):
        words = prose(1000 + k % 8, 120).split()
        for j in range(k // 8 * 3):
            words[(17 * j + k) % 120] = f"new{k}x{j}"
        texts[100 + k] = " ".join(words)
        texts[200 + k] = f"{passage} {prose(2000 + k, 40)}"
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows} == groups(texts)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = {row["doc_id"]: row for row in near_duplicates(odd_docs).collect()}
    assert rows[None]["component_id"] is None and rows[None]["kept"]
    assert rows[6]["component_id"] == 5
    assert rows[0]["n_shingles"] == rows[2]["n_shingles"] == 0 and rows[2]["kept"]


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 130)]
    star = [(5, k) for k in range(10, 20)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")
    rows = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    assert rows == {**{k: 100 for k in range(100, 131)}, **{k: 5 for k in (5, *range(10, 20))}}
