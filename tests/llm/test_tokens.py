"""Token counts, Huffman codes and token files: exact comparisons with the tokenizer library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from ordercast.llm.huffman import build_code, code_lengths, decode, decode_tables, encode
from ordercast.llm.token_files import read_token_checksums, read_token_files, write_token_files
from ordercast.llm.tokens import WordTokenizer, encode_column
from ordercast.llm.unigram import PieceTrie, count_tokens
from ordercast.session import new_work_path

END = 2


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_code_lengths_are_optimal_within_the_limit():
    assert sorted(code_lengths(np.array([1, 1, 2, 4, 8]), 10).tolist()) == [1, 2, 3, 4, 4]
    short = code_lengths(2 ** np.arange(20), 5)
    assert short.max() <= 5 and (2.0 ** -short).sum() == 1


@pytest.mark.parametrize("n", [1, 2, 3, 500])
def test_codes_round_trip(n):
    numbers = np.random.default_rng(n)
    ids, sizes = numbers.zipf(1.5, 3000).clip(0, n) - 1, np.array([0, 1, 999, 2000])
    code = build_code(np.bincount(ids, minlength=n + 3))
    data, ends, _ = encode(code, ids, sizes)
    starts = 8 * np.concatenate([[0], ends[:-1]])
    assert (decode(decode_tables(code), code.bits, data, starts, sizes) == ids).all()


def test_words_one_by_one_equal_whole_texts(definition, odd_docs, odd_texts):
    import pyarrow as pa

    texts = [*odd_texts, "It's 3.5% <|endoftext|> A<|ENDOFTEXT|>b", "don't,stop!!! ÀÉ. x×, a|b ...", "ΑΣ σ.", "It's <|endofte xt|>, A!"]
    whole = Tokenizer.from_str(definition)
    tokenizer = WordTokenizer(definition)
    # chunks are looked at together, so also try each text alone
    for column in (texts, *([text] for text in texts)):
        found = [ids for _, rows in encode_column(tokenizer, pa.array(column, pa.string()), END) for ids in rows]
        for text, ids in zip(column, found, strict=True):
            expected = whole.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, tokenizer.dtype).tolist() == [*expected, END]


def test_token_files_round_trip(spark, definition, odd_docs, odd_texts, no_docs):
    path = new_work_path(spark, "test_token_files")
    write_token_files(odd_docs, path, definition, END, docs_per_part=3)
    rows = {row["doc_id"]: row for row in read_token_files(spark, path).collect()}
    sums = {row["doc_id"]: row["ids_crc32"] for row in read_token_checksums(spark, path).collect()}
    whole, start = Tokenizer.from_str(definition), rows[None]["n_tokens"]
    assert rows[None]["start"] == 0
    for k, text in enumerate(odd_texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, END]
        assert (rows[k]["start"], rows[k]["n_tokens"], rows[k]["ids"]) == (start, len(ids), ids)
        assert sums[k] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = new_work_path(spark, "test_token_files")
    write_token_files(no_docs, empty, definition, END)
    assert read_token_files(spark, empty).count() == 0


def test_trie_counts_equal_the_unigram_model(spark, odd_docs, prose):
    scores = {"▁": -3.0, "▁ba": -4.1, "ba": -4.3, "b": -5.2, "a": -5.0, "be": -4.7, "e": -5.1, "▁bab": -6.05, "kaba": -6.3, "k": -6.01,
              "d": -6.2, "i": -5.55, "o": -5.7, "l": -6.4, "m": -6.6, "n": -6.7, "r": -6.9}
    bytes_ = [(f"<0x{k:02X}>", -7.0) for k in range(256)]
    model = Tokenizer(models.Unigram([("<unk>", -7.0), *scores.items(), *bytes_], 0, True))
    words = sorted({"▁" + word for word in [*prose(3, 2000).split(), "é", "xé你ba", ""]})
    assert list(PieceTrie(scores).count(words)) == [len(x.ids) for x in model.encode_batch(words)]
    rows = {row["doc_id"]: (row["n_words"], row["n_tokens"]) for row in count_tokens(odd_docs, scores).collect()}
    assert rows[0] == rows[1] == rows[2] == (0, 0) and rows[5] == rows[6] and rows[11][0] == 8
