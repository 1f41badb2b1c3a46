"""Token files: ids of a corpus in document order, Huffman-coded in independent blocks."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.llm.huffman import CHECKPOINT, Code, build_code, canonical_code, decode, decode_tables, encode
from ordercast.llm.tokens import MEMORY, encode_column, forget_words, word_tokenizer
from ordercast.session import materialize

DOCS_PER_PART = 10_000
BLOCK_IDS = 1 << 18
#: Marks the row in which a task leaves the counts of the ids it has made.
COUNTS = -1
ENCODED = "part int, doc_id long, n_tokens long, checkpoints array<int>, code binary"
BLOCKS = "start long, doc_ids array<long>, sizes array<long>, bytes array<long>, checkpoints array<int>, code binary"


def _parts(ids: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Which range of ids each row falls in; null ids come first."""
    return np.searchsorted(bounds, ids.fill_null(np.iinfo(np.int64).min).to_numpy(), "right")


def _tokenize(shared, bounds: np.ndarray, end_id: int, memory: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value, memory)
        width, total = tokenizer.dtype.itemsize, np.zeros(end_id + 1, np.int64)
        for batch in batches:
            part = _parts(batch["doc_id"], bounds)
            for first, ids in encode_column(tokenizer, batch["text"], end_id):
                found = np.bincount(np.frombuffer(b"".join(ids), tokenizer.dtype), minlength=len(total))
                found[:len(total)] += total
                total = found
                yield pa.record_batch({
                    "part": part[first:first + len(ids)].astype(np.int32), "doc_id": batch["doc_id"].slice(first, len(ids)),
                    "width": pa.array([width] * len(ids), pa.int32()),
                    "n_tokens": pa.array([len(x) // width for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())})
        yield pa.record_batch({"part": pa.array([COUNTS], pa.int32()), "doc_id": pa.array([None], pa.int64()),
                               "width": pa.array([8], pa.int32()), "n_tokens": pa.array([0], pa.int64()),
                               "ids": pa.array([total.tobytes()], pa.binary())})

    return tokenize


def _id_chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, ids, ids per document)`` for chunks of tokenized rows."""
    if not batch.num_rows:
        return
    sizes, first, column = batch["n_tokens"].to_numpy(), 0, batch["ids"]
    ids = np.frombuffer(column.buffers()[2], f"<u{batch['width'][0].as_py()}")
    begin = np.frombuffer(column.buffers()[1], np.int32)[column.offset] // ids.itemsize
    ends = np.cumsum(sizes)
    while first < len(sizes):
        start = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, start + BLOCK_IDS, "right")))
        yield first, ids[begin + start:begin + ends[last - 1]], sizes[first:last]
        first = last


def _unpack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch["ids"]:
            total = np.frombuffer(row.as_py(), np.int64)
            used = np.flatnonzero(total)
            yield pa.record_batch({"id": used, "n": total[used]})


def _encode_documents(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # workers live on, and later jobs need the memory
        forget_words()
        for batch in batches:
            for first, ids, sizes in _id_chunks(batch):
                data, ends, within = encode(shared.value, ids, sizes)
                place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                checkpoints = within[place % CHECKPOINT == 0].astype(np.int32)
                list_ends = np.concatenate([[0], np.cumsum((sizes + CHECKPOINT - 1) // CHECKPOINT)])
                data_ends = np.concatenate([[0], ends]).astype(np.int32)
                yield pa.record_batch({
                    "part": batch["part"].slice(first, len(sizes)), "doc_id": batch["doc_id"].slice(first, len(sizes)),
                    "n_tokens": sizes, "checkpoints": pa.ListArray.from_arrays(list_ends.astype(np.int32), checkpoints),
                    "code": pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(data_ends), pa.py_buffer(data)])})

    return rows


def _pack_blocks(starts: dict[int, int]):
    """Join sorted documents into blocks that know the position of their first id."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held, n_held = None, 0, [], 0

        def block() -> pa.RecordBatch:
            ids, sizes, checkpoints, codes = zip(*held, strict=True)
            return pa.record_batch({
                "start": pa.array([start], pa.int64()), "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "bytes": pa.array([[len(x) for x in codes]], pa.list_(pa.int64())),
                "checkpoints": pa.array([np.concatenate(checkpoints)], pa.list_(pa.int32())),
                "code": pa.array([b"".join(codes)], pa.binary())})

        for batch in batches:
            for k in range(batch.num_rows):
                own, doc_id, n_tokens, checkpoints, code = (column[k] for column in batch.columns)
                if held and (own.as_py() != part or n_held >= BLOCK_IDS):
                    yield block()
                    start, held, n_held = start + n_held, [], 0
                if own.as_py() != part:
                    part = own.as_py()
                    start = starts[part]
                held.append((doc_id.as_py(), n_tokens.as_py(), checkpoints.values.to_numpy(), code.as_py()))
                n_held += n_tokens.as_py()
        if held:
            yield block()

    return pack


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int,
                      docs_per_part: int = DOCS_PER_PART, memory: int = MEMORY) -> None:
    """Write the token ids of all texts to a new folder ``path``, in ascending order of ``doc_id``.

    ``definition`` is the tokenizer's JSON text; ``end_id`` closes each document, and a null text
    is an empty one.  Null ids come first; rows that repeat an id stand next to each other.
    ``memory`` is the number of words whose ids a Python worker remembers, at about 200 bytes each.

    ``path/code`` holds the length of each id's code word.  ``path/blocks`` holds one row per
    block of whole documents: the position of its first id in the corpus, the documents' ids,
    numbers of tokens and code bytes, the bit offset of every 128th id, and the codes.  Files,
    and rows within a file, are in document order.

    Texts are tokenized once, into an intermediate table; the code is built from the counts of all
    ids, and only finished codes are shuffled.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    parts = docs.count() // docs_per_part + 1
    quantiles = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.25 / parts) if parts > 1 else []
    bounds = np.unique(np.array(quantiles, np.int64))
    tokens = materialize(docs.mapInArrow(_tokenize(spark.sparkContext.broadcast(definition), bounds, end_id, memory),
                                         "part int, doc_id long, width int, n_tokens long, ids binary"),
                         "token_files", compression="zstd")
    counts = (tokens.where(F.col("part") == COUNTS).select("ids").mapInArrow(_unpack_counts, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(int(max(counts["id"].max(), end_id) if len(counts) else end_id) + 1, np.int64)
    total[counts["id"]] = counts["n"]
    code = build_code(total)
    tokens = tokens.where("part >= 0")
    sizes = {row["part"]: row["n"] for row in tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    starts = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[k] for k in sorted(sizes))]).tolist(), strict=False))

    used = np.flatnonzero(code.lengths)
    lengths = pa.table({"id": used, "bits": code.lengths[used]})
    spark.createDataFrame(lengths, "id long, bits long").coalesce(1).write.parquet(f"{path}/code")
    (tokens.mapInArrow(_encode_documents(spark.sparkContext.broadcast(code)), ENCODED)
     .repartitionById(parts, F.col("part")).sortWithinPartitions("part", "doc_id", "n_tokens", "code")
     .mapInArrow(_pack_blocks(starts), BLOCKS).write.parquet(f"{path}/blocks"))


def _list_ids(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int32))


def _checksums(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    data, ends = memoryview(ids.astype("<u4").tobytes()), (4 * ends).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip([0, *ends], ends, strict=False)], pa.int64())


def _read_blocks(code: Code, name: str, finish):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = decode_tables(code)
        for batch in batches:
            for row in batch.to_pylist():
                sizes, n_bytes = np.array(row["sizes"], np.int64), np.array(row["bytes"], np.int64)
                runs = (sizes + CHECKPOINT - 1) // CHECKPOINT
                begin = np.repeat(8 * (np.cumsum(n_bytes) - n_bytes), runs) + np.array(row["checkpoints"], np.int64)
                lasts = np.cumsum(runs) - 1
                run_sizes = np.full(int(runs.sum()), CHECKPOINT)
                run_sizes[lasts] = sizes - (runs - 1) * CHECKPOINT
                ids = decode(tables, code.bits, np.frombuffer(row["code"], np.uint8), begin, run_sizes)
                ends = np.cumsum(sizes)
                yield pa.record_batch({"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["start"] + ends - sizes,
                                       "n_tokens": sizes, name: finish(ids, ends)})

    return read


def _read(spark: SparkSession, path: str, name: str, kind: str, finish) -> DataFrame:
    stored = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(stored["id"].max()) + 1 if len(stored) else 1, np.int64)
    lengths[stored["id"]] = stored["bits"]
    return spark.read.parquet(f"{path}/blocks").mapInArrow(
        _read_blocks(canonical_code(lengths), name, finish), f"doc_id long, start long, n_tokens long, {name} {kind}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens`` and ``ids``."""
    return _read(spark, path, "ids", "array<int>", _list_ids)


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with the CRC-32 of the ids as little-endian 32-bit integers in their place."""
    return _read(spark, path, "ids_crc32", "long", _checksums)
