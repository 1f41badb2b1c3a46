"""Token ids of whole texts from a tokenizer that treats white-space-separated words one by one."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordercast.llm.words import LOWER, chunks

#: Words whose ids a Python worker remembers, about 200 bytes each.
MEMORY = 1_500_000
#: Text of which the new words are encoded together.
TEXT_BYTES = 2 << 20
#: New words that are encoded in one call; the tokenizer's results are large until their ids are taken.
GROUP = 2048
IS_ALNUM = np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
IS_STOP = np.isin(np.arange(256), list(b".,!?;:|#$%&*"))
PROBES = ("ab 1\n c", "Ab, c. d.e", "a.) 1,5 ...b", "a!! b|c d### é. 9%*& $1 ò;:")


def part_stops(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a space before each stop or symbol that follows a Latin letter or a digit."""
    letter = IS_ALNUM[data]
    # two-byte letters from À to ÿ; the two bytes left out end the signs for times and divided by
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    at = np.flatnonzero(letter[:-1] & IS_STOP[data[1:]]) + 1
    return np.insert(data, at, 32), offsets + np.searchsorted(at, offsets, "left")


class WordTokenizer:
    """Encodes each different word once and joins the ids of a text's words.

    This equals encoding whole texts if the tokenizer drops white space, lets no token cross it
    and parts words from stops, which is checked.  White space beyond ASCII is left to the tokenizer.
    """

    def __init__(self, definition: str, memory: int = MEMORY):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.memory, self.known = memory, {}
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.ignores_case = self._ids("AB Zq") == self._ids("ab zq")
        for probe in PROBES:
            data = np.frombuffer(probe.encode(), np.uint8)
            parts = part_stops(data, np.array([0, len(data)]))[0].tobytes().decode().split()
            if self._ids(probe) != [x for part in parts for x in self._ids(part)]:
                raise ValueError("this tokenizer does not treat words one by one")

    def prepare(self, data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The texts with stops parted and, where case makes no difference, in lower case, so fewer words differ."""
        changed = LOWER[data] if self.ignores_case else data
        text = changed.tobytes()
        if any(token in text for token in self.special):
            # a special token is only one in its own spelling
            return data.tobytes(), offsets
        changed, offsets = part_stops(changed, offsets)
        return changed.tobytes(), offsets

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[bytes], end_id: int) -> list[bytes]:
        """Ids of each text, closed by ``end_id``, as the bytes of an array of ``dtype``."""
        if len(self.known) > self.memory:
            self.known = {}
        split = [text.split() for text in texts]
        new = list(set().union(*split).difference(self.known))
        for first in range(0, len(new), GROUP):
            self._learn(new[first:first + GROUP])
        close, get = np.array([end_id], self.dtype).tobytes(), self.known.__getitem__
        return [b"".join(map(get, own)) + close for own in split]

    def _learn(self, words: list[bytes]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        ids = np.fromiter((x for own in found for x in own), self.dtype).tobytes()
        end = 0
        for word, own in zip(words, found, strict=True):
            begin, end = end, end + len(own) * self.dtype.itemsize
            self.known[word] = ids[begin:end]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str, memory: int = MEMORY) -> WordTokenizer:
    """The tokenizer with the words that this Python worker has met in earlier tasks."""
    return WordTokenizer(definition, memory)


def forget_words() -> None:
    """Free the words that this Python worker remembers, once all texts of a job are tokenized."""
    word_tokenizer.cache_clear()
    pa.default_memory_pool().release_unused()


def encode_column(tokenizer: WordTokenizer, texts: pa.Array, end_id: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(first row, ids of each text)`` for chunks of a text column; a null counts as empty."""
    for first, data, offsets in chunks(texts, TEXT_BYTES):
        data, offsets = tokenizer.prepare(data, offsets)
        yield first, tokenizer.encode([data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], end_id)
