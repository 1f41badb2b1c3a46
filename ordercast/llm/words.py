"""Words and hashes of whole Arrow text columns, computed with NumPy over all documents at once.

A word is a run of bytes other than the six ASCII white-space characters.  Texts are handled in
chunks of whole documents, so memory is bounded by the chunk size or the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
U64 = np.uint64
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Chunk(NamedTuple):
    """Rows ``first .. first + len(offsets) - 2`` of a batch; nulls are empty texts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte range and document of each word, in text order."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    first = done = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        # only the chunk is copied to replace its nulls
        own = texts.slice(first, last - first)
        own = own.fill_null("") if own.null_count else own
        _, bounds, data = own.buffers()
        offsets = np.frombuffer(bounds, width)[own.offset:own.offset + len(own) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        yield Chunk(first, data[offsets[0]:offsets[-1]], offsets - offsets[0])
        first, done = last, int(ends[last - 1])


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    space = IS_SPACE[data]
    before, after = np.empty(len(data), bool), np.empty(len(data), bool)
    before[0] = after[-1] = True
    before[1:], after[:-1] = space[:-1], space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = True, True
    start = np.flatnonzero(before & ~space)
    end = np.flatnonzero(after & ~space) + 1
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64: a bijection that scrambles all 64 bits."""
    x = x.astype(U64)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def randoms(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(seed)) | U64(1)


BYTE_VALUES = randoms(256, 1)
PLACES = randoms(4096, 2)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are ascending, not empty and don't overlap."""
    if not len(start):
        return np.zeros(0, U64)
    lengths = end - start
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    longest = int(lengths.max())
    places = PLACES if longest <= len(PLACES) else randoms(longest, 2)
    values = BYTE_VALUES[data[place + np.repeat(start, lengths)]] * places[place]
    return mix(np.add.reduceat(values, first) + lengths.astype(U64))


def windows(hashes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words within a document, and where the run begins."""
    if len(hashes) < n:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    last = len(hashes) - n + 1
    total = np.zeros(last, U64)
    for k, factor in enumerate(randoms(n, 3)):
        total += hashes[k:k + last] * factor
    at = np.flatnonzero(doc[:last] == doc[n - 1:])
    return mix(total[at]), at


def sums(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per document, the sum of a value that each byte has."""
    total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether its document has it more than once, and whether it stands there before."""
    order = np.argsort(mix(keys + doc.astype(U64) * U64(0x9E3779B97F4A7C15)), kind="stable")
    same = (keys[order][1:] == keys[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again
