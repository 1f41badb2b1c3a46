"""Rows that the corpus tests share."""

from __future__ import annotations

import random

import pytest

# invented syllables, so that no text resembles a real one
SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro".split()


@pytest.fixture(scope="session")
def prose():
    """Makes a text of ``n`` invented words from a seed."""
    def make(seed: int, n: int) -> str:
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def odd_texts(prose):
    """Null, empty, blank, very short, repeated, non-ASCII and very long texts."""
    return [None, "", " \n\t ", "one", "One  two\nthree", prose(1, 80), prose(1, 80), "é ß ñ … 你好 ́x", prose(2, 60_000),
            "line one\nline one\n\nline two\r\nline two", "x" * 50_000, "a a a a a a a a"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Documents with those texts, a null id, and extra columns whose names results use too."""
    rows = [(k, text, "aa" if k % 2 else None, None if k % 3 else "s", 1, "x") for k, text in enumerate(odd_texts)]
    rows.append((None, "no id but some words here", "aa", "s", 1, "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, kept string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
