"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ordercast.llm.words import LOWER, U64, chunks, mix, randoms, range_hashes, windows, words

WORDS_PER_SHINGLE = 5


def shingle_sets(texts: pa.Array, size: int = WORDS_PER_SHINGLE):
    """Yield ``(first row, set sizes, hashes)`` for chunks of a text column.

    ``hashes`` holds the distinct shingles of the chunk's documents one after another, ascending
    within each.  A-Z are lower-cased.  A text with fewer words than a shingle counts as one
    shingle; a null text or one without words has none.
    """
    for first, data, offsets in chunks(texts):
        data = LOWER[data]
        start, end, doc = words(data, offsets)
        hashes = range_hashes(data, start, end)
        found, at = windows(hashes, doc, size)
        owner = doc[at]
        n_words = np.bincount(doc, minlength=len(offsets) - 1)
        short = np.flatnonzero((n_words > 0) & (n_words < size))
        if len(short):
            begin = np.cumsum(n_words) - n_words
            whole = [mix((hashes[b:b + n] * randoms(n, 3)).sum(keepdims=True) + U64(n))
                     for b, n in zip(begin[short], n_words[short], strict=True)]
            found, owner = np.concatenate([found, *whole]), np.concatenate([owner, short])
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        yield first, np.bincount(owner[new], minlength=len(offsets) - 1), found[new]
