"""Token ids of a corpus in compact binary files, in ascending document order.

A file is a sequence of parts: a tag, a length and a payload, each followed by a newline. The
first part holds the lengths of a canonical Huffman code made from the counts of the whole
corpus; the others are blocks of documents that decode independently. A block lists its
documents' ids, token counts and sizes, and for long documents the bit offset of every
``CHECKPOINT``-th token, so decoding can start there.

Defined cases: documents with a NULL id come first; repeated rows are written as often as they
occur; an empty table gives files without blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.binary_files import read_binary_files, write_binary_files
from ledgerlens.llm.huffman import Code, code_lengths

CHECKPOINT = 512
BLOCK_BYTES = 2 << 20
# Token ids of a file: the first as a rule, the second where the corpus would keep too few tasks busy.
FILE_TOKENS, LEAST_FILE_TOKENS = 50_000_000, 1_000_000
NO_ID = -(1 << 63)

COUNTED = "doc_id long, ids binary, counts array<struct<id: long, n: long>>"
_COUNTS = pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())]))


def with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (doc_id, ids) of a task, and at the end one without ids that counts all of them."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4")
        new = np.bincount(ids, minlength=len(total))
        new[: len(total)] += total
        total = new
        yield batch.append_column("counts", pa.nulls(batch.num_rows, _COUNTS))
    used = np.flatnonzero(total)
    counts = [{"id": i, "n": n} for i, n in zip(used.tolist(), total[used].tolist())]
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts], _COUNTS)], ["doc_id", "ids", "counts"])


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often every token id occurs; one row per id of the vocabulary reaches the driver."""
    rows = tokens.select(F.inline("counts")).groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((r[0] for r in rows), default=0) + 1, np.int64)
    for token, n in rows:
        counts[token] = n
    return counts


def _encoded(tokens: DataFrame, code_of: np.ndarray, bounds: list[int]) -> DataFrame:
    """part, doc_id, n, packed and checkpoints of every document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(code_of)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                ids = [np.frombuffer(v.as_buffer(), "<u4") for v in rows.column("ids")]
                counts = np.array([len(v) for v in ids], np.int64)
                packed, sizes, checkpoints = code.encode(np.concatenate(ids), counts, CHECKPOINT)
                cuts = np.concatenate([[0], np.cumsum(sizes)]).tolist()
                marks = np.concatenate([[0], np.cumsum((counts - 1) // CHECKPOINT)]).tolist()
                doc_ids = rows.column("doc_id")
                part = np.searchsorted(bounds, doc_ids.fill_null(NO_ID).to_numpy(), side="left")
                yield pa.RecordBatch.from_arrays([
                    pa.array(part.astype(np.int32)), doc_ids, pa.array(counts),
                    pa.array([packed[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    pa.array([checkpoints[a:b].tobytes() for a, b in zip(marks, marks[1:])], pa.binary()),
                ], ["part", "doc_id", "n", "packed", "checkpoints"])

    return tokens.select("doc_id", "ids").mapInArrow(
        encode, "part int, doc_id long, n long, packed binary, checkpoints binary")


def _part(tag: bytes, payload: bytes) -> bytes:
    return tag + struct.pack("<I", len(payload)) + payload


def _block(documents: list[tuple]) -> bytes:
    ids, counts, packed, checkpoints = zip(*documents)
    index = np.array([[NO_ID if i is None else i for i in ids], counts, [len(p) for p in packed]], "<i8")
    listed = zlib.compress(index.tobytes())
    marks = b"".join(checkpoints)
    head = struct.pack("<III", len(documents), len(listed), len(marks))
    return _part(b"DOCS", head + listed + marks + b"".join(packed))


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``tokens`` (a stored table of ``with_counts``, as it is read several times) under ``path``.

    Files take consecutive ranges of documents: their names and contents ascend by doc_id.
    """
    spark = tokens.sparkSession
    counts = id_counts(tokens)
    lengths = code_lengths(counts)
    tokens, total = tokens.where("ids is not null").select("doc_id", "ids"), int(counts.sum())
    busy = min(2 * spark.sparkContext.defaultParallelism, total // LEAST_FILE_TOKENS)
    files = max(1, busy, total // FILE_TOKENS)
    shares = [i / files for i in range(1, files)]
    bounds = tokens.select(F.percentile_approx("doc_id", shares or [0.5], 100 * files)).first()[0] or []

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(value: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([value], pa.binary())], ["part"])

        yield out(_part(b"CODE", zlib.compress(lengths.tobytes())))
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                size += len(row[2]) + 16
                if size >= BLOCK_BYTES:
                    yield out(_block(held))
                    held, size = [], 0
        if held:
            yield out(_block(held))

    ranged = _encoded(tokens, lengths, bounds if files > 1 else []).repartitionById(files, "part")
    ordered = ranged.sortWithinPartitions("doc_id").select("doc_id", "n", "packed", "checkpoints")
    write_binary_files(ordered.mapInArrow(blocks, "part binary"), path, "\n")


def _documents(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, token counts and token ids of each block of a file."""
    at, code = 0, None
    while at < len(content):
        tag, size = content[at : at + 4], struct.unpack_from("<I", content, at + 4)[0]
        payload = memoryview(content)[at + 8 : at + 8 + size]
        at += 8 + size + 1
        if tag == b"CODE":
            code = Code(np.frombuffer(zlib.decompress(payload), np.uint8))
            continue
        n, listed, marks = struct.unpack_from("<III", payload)
        index = np.frombuffer(zlib.decompress(payload[12 : 12 + listed]), "<i8").reshape(3, n)
        checkpoints = np.frombuffer(payload[12 + listed : 12 + listed + marks], "<u4")
        packed = bytes(payload[12 + listed + marks :])
        yield index[0], index[1], code.decode(packed, index[1], index[2], checkpoints, CHECKPOINT)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """file, file_start, doc_id and ids of every document; file_start counts the token ids of the
    same file before the document."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                before = 0
                for doc_ids, counts, ids in _documents(content.as_py()):
                    cuts = np.concatenate([[0], np.cumsum(counts)])
                    values = pa.Array.from_buffers(pa.binary(), len(counts), [
                        None, pa.py_buffer((4 * cuts).astype("<i4")), pa.py_buffer(ids.astype("<u4"))])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([file.as_py()] * len(counts)), pa.array(before + cuts[:-1]),
                        pa.array(doc_ids, mask=doc_ids == NO_ID), values,
                    ], ["file", "file_start", "doc_id", "ids"])
                    before += int(cuts[-1])

    return read_binary_files(spark, path).mapInArrow(
        parse, "file string, file_start long, doc_id long, ids binary")


def with_corpus_start(documents: DataFrame) -> DataFrame:
    """``documents`` (file, file_start, n_tokens, ...; stored) with ``start``: the token ids of all
    documents before, over all files. The running sum has one row per file."""
    totals = documents.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    # Files are numbered, and large numbers have more digits.
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    return documents.join(offsets, "file").withColumn("start", F.col("offset") + F.col("file_start")).drop(
        "offset")
