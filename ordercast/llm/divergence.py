"""Quality rules: counts of a text and how far its make-up lies from its language's usual one."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.llm.words import IS_SPACE, LOWER, chunks, range_hashes, repeated, sums, windows, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_CHAR_DISTANCE = 0.25
#: The word histogram of a text of n words may lie MAX_WORD_DISTANCE + SHORT_TEXT / sqrt(n) away:
#: the second part is what sampling alone adds.
MAX_WORD_DISTANCE = 0.24
SHORT_TEXT = 1.2
COMMON_WORDS = 50
WORD_SLOTS = 1 << 16

IS_SYMBOL = np.isin(np.arange(256), list(b"[#*$%&|<>]"[1:-1]))
#: Character classes: other, space, lower case, upper case, digit, sentence mark, other mark, beyond ASCII.
CLASSES = 8
CHAR_CLASS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b" \t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                b"0123456789", b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~"), 1):
    CHAR_CLASS[list(_bytes)] = _kind
CHAR_CLASS[192:] = 7
IS_CHAR = (np.arange(256) & 0xC0) != 0x80


class Reference(NamedTuple):
    """Shares of a language's characters by class and of its commonest words, the rest last."""

    chars: np.ndarray
    slots: np.ndarray
    common: np.ndarray


def _word_slots(data: np.ndarray, found) -> np.ndarray:
    return (range_hashes(LOWER[data], found.start, found.end) % np.uint64(WORD_SLOTS)).astype(np.int64)


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Characters by class (slots below zero) and words by hash for each language of a partition."""
    total = defaultdict(lambda: np.zeros(CLASSES + WORD_SLOTS, np.int64))
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        names, lang_of = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
        for first, data, offsets in chunks(batch["text"]):
            doc_lang = lang_of[first:first + len(offsets) - 1]
            found = words(data, offsets)
            slots, of_word = _word_slots(data, found), doc_lang[found.doc]
            of_char = np.repeat(doc_lang, np.diff(offsets))
            for k in np.unique(doc_lang):
                chars = data[(of_char == k) & IS_CHAR[data]]
                total[names[k]][:CLASSES] += np.bincount(CHAR_CLASS[chars], minlength=CLASSES)
                total[names[k]][CLASSES:] += np.bincount(slots[of_word == k], minlength=WORD_SLOTS)
    for name, counts in total.items():
        at = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([name] * len(at), pa.string()), "slot": at - CLASSES, "n": counts[at]})


def language_references(docs: DataFrame, common_words: int = COMMON_WORDS) -> dict[str, Reference]:
    """A reference for each ``lang`` value, from all its texts.

    Words are counted by hash, so tasks and driver hold a fixed number of counts per language.
    """
    counts = (docs.where("lang is not null").select("lang", "text")
              .mapInArrow(_histograms, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang", F.col("slot") < 0).orderBy(F.desc("n"), "slot")
    kept = (counts.withColumn("place", F.row_number().over(by_count))
            .withColumn("total", F.sum("n").over(Window.partitionBy("lang", F.col("slot") < 0)))
            .where((F.col("slot") < 0) | (F.col("place") <= common_words)).collect())
    references = {}
    for lang in sorted({row["lang"] for row in kept}):
        chars = np.zeros(CLASSES)
        common = []
        for row in kept:
            if row["lang"] == lang and row["slot"] < 0:
                chars[row["slot"] + CLASSES] = row["n"] / row["total"]
            elif row["lang"] == lang:
                common.append((row["slot"], row["n"] / row["total"]))
        slots = np.array([slot for slot, _ in sorted(common)], np.int64)
        shares = np.array([share for _, share in sorted(common)])
        references[lang] = Reference(chars, slots, np.append(shares, max(0.0, 1 - shares.sum())))
    return references


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance from 0 to 1 of each row of ``p`` to ``q``; rows are shares."""
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=-1)

    return np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _lines(data: np.ndarray, offsets: np.ndarray, found) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of each line that has a word; lines end at line feeds."""
    if not len(found.start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    feeds = np.flatnonzero(data == 10)
    begin = np.union1d(offsets[:-1], feeds + 1)
    line = np.unique(np.searchsorted(begin, found.start, "right") - 1)
    end = np.append(begin[1:], len(data))
    end = end - np.isin(end - 1, feeds)
    return range_hashes(data, begin[line], end[line]), np.searchsorted(offsets, begin[line], "right") - 1


def _judge(references: dict[str, Reference]):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch["text"]):
                rows = len(offsets) - 1
                found = words(data, offsets)
                n_words = np.bincount(found.doc, minlength=rows)
                runs, at = windows(range_hashes(data, found.start, found.end), found.doc, 3)
                twice, _ = repeated(runs, found.doc[at])
                inside = np.zeros(len(found.doc) + 2, bool)
                for k in range(3):
                    inside[at[twice] + k] = True
                n_repeat = np.bincount(found.doc[inside[:-2]], minlength=rows)
                lines, line_doc = _lines(data, offsets, found)
                _, again = repeated(lines, line_doc)
                is_char = IS_CHAR[data]

                chars = np.stack([sums((CHAR_CLASS[data] == k) & is_char, offsets) for k in range(CLASSES)], axis=1)
                slots = _word_slots(data, found)
                char_distance, word_distance, usual = np.ones(rows), np.ones(rows), np.full(rows, not references)
                word_limit = MAX_WORD_DISTANCE + SHORT_TEXT / np.sqrt(np.maximum(n_words, 1))
                for reference in references.values():
                    place = np.minimum(np.searchsorted(reference.slots, slots), len(reference.slots) - 1)
                    place = np.where(reference.slots[place] == slots, place, len(reference.slots))
                    width = len(reference.common)
                    common = np.bincount(found.doc * width + place, minlength=rows * width).reshape(rows, width)
                    by_chars = jensen_shannon(_shares(chars), reference.chars)
                    by_words = jensen_shannon(_shares(common), reference.common)
                    usual |= (by_chars <= MAX_CHAR_DISTANCE) & (by_words <= word_limit)
                    char_distance, word_distance = np.minimum(char_distance, by_chars), np.minimum(word_distance, by_words)
                failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, rows), "n_words": n_words,
                    "word_chars": sums(is_char & ~IS_SPACE[data], offsets), "n_symbols": sums(IS_SYMBOL[data], offsets),
                    "n_dup_lines": np.bincount(line_doc[again], minlength=rows), "n_repeat_words": n_repeat,
                    "base_failed": failed, "kept": ~failed & usual,
                    "char_distance": char_distance, "word_distance": word_distance})

    return judge


def quality_rules(docs: DataFrame) -> DataFrame:
    """Judge each text by simple counts and by its distance from its language's usual make-up.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored.  Returns a row per
    document with ``n_words``; ``word_chars``, the characters within words; ``n_symbols``, those of
    ``#*$%&|<>``; ``n_dup_lines``, lines with words that repeat an earlier line; ``n_repeat_words``,
    words in runs of three that occur at least twice; and the verdict.

    ``base_failed``: fewer than 50 words, or over half of them in repeated runs.  A text that
    passes is kept if its shares of character classes are within ``MAX_CHAR_DISTANCE``
    (Jensen-Shannon) of some language's, and those of its commonest words within a distance of the
    same language's that is wider for short texts.  ``lang`` only serves to build the
    references; a text is held against all of them, so missing or wrong labels do no harm.  A
    null text counts as empty and fails.  Without any labelled text only the counts decide.
    """
    references = language_references(docs)
    return docs.select("doc_id", "text").mapInArrow(
        _judge(references),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, char_distance double, word_distance double")
