"""Canonical length-limited Huffman codes for token ids, encoded and decoded with NumPy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Ids between two stored bit offsets: decoding starts at all of them at once.
CHECKPOINT = 128
LONGEST = 24


class Code(NamedTuple):
    """Length and code word of each id (length 0: not in the code); the longest length."""

    lengths: np.ndarray
    words: np.ndarray
    bits: int


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal lengths of at most ``limit`` bits for positive counts, by package-merge.

    Each of ``limit`` levels merges the single ids with pairs from the level before.  Of the last
    level the first ``2n - 2`` entries are taken; going back, the number of ids and pairs among
    the taken entries of each level tells which ids get a bit more.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.float64)
    level, singles_before = single, [np.arange(1, n + 1)]
    for _ in range(limit - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([single, pairs])
        place = np.argsort(merged, kind="stable")
        level = merged[place]
        singles_before.append(np.cumsum(place < n))
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for singles in reversed(singles_before):
        if not taken:
            break
        own = int(singles[taken - 1])
        lengths[:own] += 1
        taken = 2 * (taken - own)
    found = np.empty(n, np.int64)
    found[order] = lengths
    return found


def canonical_code(lengths: np.ndarray) -> Code:
    """Code words in order of length, then id; the lengths alone restore them."""
    words = np.zeros(len(lengths), np.int64)
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    bits = int(lengths.max(initial=1))
    # counted in units of the longest code, each word begins where the one before ends
    size = 1 << (bits - lengths[used])
    words[used] = (np.cumsum(size) - size) >> (bits - lengths[used])
    return Code(lengths.astype(np.int64), words, bits)


def build_code(counts: np.ndarray) -> Code:
    """The code for ids ``0 .. len(counts) - 1``; ids that never occur get no word."""
    used = np.flatnonzero(counts)
    limit = max(16, len(used).bit_length())
    if limit > LONGEST:
        raise ValueError(f"{len(used)} different ids need codes of over {LONGEST} bits")
    lengths = np.zeros(len(counts), np.int64)
    lengths[used] = code_lengths(counts[used], limit)
    return canonical_code(lengths)


def encode(code: Code, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode runs of ``sizes`` ids, each from a byte of its own.

    Returns the bytes, where each run ends in them, and the bit offset within its run of each id.
    """
    lengths = code.lengths[ids]
    total = np.concatenate([[0], np.cumsum(lengths)])
    ends = np.cumsum(sizes)
    bits = total[ends] - total[ends - sizes]
    byte_ends = np.cumsum((bits + 7) // 8)
    within = total[:-1] - np.repeat(total[ends - sizes], sizes)
    at = within + np.repeat(8 * (byte_ends - (bits + 7) // 8), sizes)
    word, shift = at >> 5, 32 - (at & 31) - lengths
    values = code.words[ids]
    high = np.where(shift >= 0, values << np.maximum(shift, 0), values >> np.maximum(-shift, 0))
    low = np.where(shift < 0, (values << (32 + np.minimum(shift, 0))) & 0xFFFFFFFF, 0)
    n_bytes = int(byte_ends[-1]) if len(byte_ends) else 0
    n_words = n_bytes // 4 + 2
    # no two codes share a bit, so sums are unions; they stay below 2^53 and are exact
    filled = np.bincount(word, high, n_words) + np.bincount(word + 1, low, n_words + 1)[:n_words]
    return filled.astype(">u4").view(np.uint8)[:n_bytes], byte_ends, within


def decode_tables(code: Code) -> tuple[np.ndarray, np.ndarray]:
    """Id and length for every run of ``code.bits`` bits."""
    used = np.flatnonzero(code.lengths)
    used = used[np.argsort(code.lengths[used], kind="stable")]
    repeats = 1 << (code.bits - code.lengths[used])
    missing = (1 << code.bits) - int(repeats.sum())
    ids = np.concatenate([np.repeat(used, repeats), np.zeros(missing, np.int64)])
    return ids.astype(np.uint32), np.concatenate([np.repeat(code.lengths[used], repeats), np.ones(missing, np.int64)])


def decode(tables: tuple[np.ndarray, np.ndarray], bits: int, data: np.ndarray,
           starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decode runs of ``sizes`` ids that begin at the bits ``starts``, all runs side by side."""
    ids, lengths = tables
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    ahead = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
    order = np.argsort(-sizes, kind="stable")
    at, left = starts[order].astype(np.int64), sizes[order]
    to = (np.cumsum(sizes) - sizes)[order]
    found = np.zeros(int(sizes.sum()), np.uint32)
    for step in range(int(left.max(initial=0))):
        running = int(np.searchsorted(-left, -step, "left"))
        at, to = at[:running], to[:running]
        peek = (ahead[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - bits)
        found[to + step] = ids[peek]
        at = at + lengths[peek]
    return found
