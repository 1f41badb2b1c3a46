"""The Merkle manifest against a plain recomputation, on trees of every shape."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from ordercast.llm.manifest import folded, merkle_proofs, row_digest, siblings_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels: list[list[str]], k: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        run = k - k % 8
        found += level[run:k] + level[k + 1:run + 8]
        k //= 8
    return found


def test_proofs_equal_a_plain_tree(spark):
    # in bytewise order of their labels; the tree of 600 leaves has a stored level between leaves and root
    sizes = {None: 70, "aa": 1, "b": 8, "zz": 600, "é": 9}
    rows = [(1000 * i + k, lang, None if k % 5 else f"text é {k}", "x") for i, (lang, n) in enumerate(sizes.items()) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, at string").repartition(5, "text")
    proofs = merkle_proofs(docs.select("doc_id", "lang", "at", row_digest("doc_id", "lang", "text").alias("leaf")))
    found = {row["doc_id"]: row for row in proofs.select(
        "*", siblings_digest("path").alias("proof"), folded("leaf", "path").alias("folded"),
        folded(F.lit("other"), "path").alias("wrong")).collect()}
    trees = [levels_of([leaf_of(k, own, text) for k, own, text, _ in rows if own == lang]) for lang in sizes]
    top = levels_of([tree[-1][0] for tree in trees])
    assert len(found) == len(rows)
    for i, tree in enumerate(trees):
        for k, leaf in enumerate(tree[0]):
            row = found[1000 * i + k]
            assert (row["leaf"], row["subroot"], row["root"], row["at"]) == (leaf, tree[-1][0], top[-1][0], "x")
            assert row["proof"] == digest(*siblings(tree, k), *siblings(top, i))
            assert row["folded"] == row["root"] != row["wrong"]


def test_manifest_of_odd_rows(odd_docs, no_docs):
    twice = odd_docs.union(odd_docs).select("doc_id", "lang", row_digest("doc_id", "text").alias("leaf"))
    rows = merkle_proofs(twice).select("root", folded("leaf", "path").alias("folded")).collect()
    assert len(rows) == 2 * odd_docs.count() and all(row["folded"] == row["root"] for row in rows)
    assert merkle_proofs(no_docs.select("doc_id", "lang", F.lit("x").alias("leaf"))).count() == 0
