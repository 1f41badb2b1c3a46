"""Token counts of a unigram tokenizer, with the prefixes that words share scored once."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ordercast.llm.words import chunks

WORD_START = "▁"
#: Words whose counts a task remembers, about 150 bytes each.
MEMORY = 1_000_000
#: How far an unknown character scores below the rarest piece.
UNKNOWN_PENALTY = 10.0


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary with log probabilities.

    A merge-based vocabulary stores ranks rather than probabilities, so these follow Zipf's law:
    a piece's share is in inverse proportion to its rank, shifted by 2.7.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    total = math.log(sum(1 / (rank + 2.7) for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank + 2.7) - total for rank, piece in enumerate(pieces, 1)}


class PieceTrie:
    """Best segmentations of words, worked out along the paths of a trie.

    Words in sorted order are the leaves of their trie from left to right, so the trie needs no
    nodes: the path to the current word holds the score and number of tokens of the best
    segmentation of each of its prefixes, and the next word keeps the part they share.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=0)
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY

    def count(self, words: list[str]) -> Iterator[int]:
        """Number of tokens of each of the ``words``, which ascend."""
        pieces, longest = self.pieces, self.longest
        scores, tokens, last = [0.0], [0], ""
        for word in words:
            shared = 0
            for one, other in zip(last, word, strict=False):
                if one != other:
                    break
                shared += 1
            del scores[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # an unknown character falls back to its UTF-8 bytes
                best, n = scores[-1] + self.unknown, tokens[-1] + len(word[end - 1].encode())
                for begin in range(max(0, end - longest), end):
                    own = pieces.get(word[begin:end])
                    if own is not None and scores[begin] + own > best:
                        best, n = scores[begin] + own, tokens[begin] + 1
                scores.append(best)
                tokens.append(n)
            last = word
            yield tokens[-1]


def _counter(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = PieceTrie(shared.value), {}
        for batch in batches:
            for first, data, offsets in chunks(batch["text"]):
                data = data.tobytes()
                split = [data[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                if len(known) > MEMORY:
                    known = {}
                new = sorted(set().union(*split).difference(known))
                known.update(zip(new, trie.count([WORD_START + word.decode() for word in new]), strict=True))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, len(split)),
                    "n_words": np.array([len(own) for own in split], np.int64),
                    "n_tokens": np.array([sum(map(known.__getitem__, own)) for own in split], np.int64)})

    return count


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Number of tokens of each whole text under a unigram model with the given ``pieces``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_words`` and ``n_tokens`` per document; null and empty texts have none.  Words are parted
    at ASCII white space and segmented on their own, each different one once per task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    return docs.select("doc_id", "text").mapInArrow(_counter(shared), "doc_id long, n_words long, n_tokens long")
