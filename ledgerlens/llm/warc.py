"""Web archives with a shared compression dictionary.

Every page becomes a WARC record that is a Zstandard frame of its own, so readers can start at
any record. A dictionary trained on archived pages sits in a skippable frame at the head of each
file, which makes small records compress as well as large ones. A page whose content another
record already holds becomes a revisit record that refers to it.

Defined cases: NULL html counts as empty; a NULL URL gives a record without a target; payloads
under ``MIN_REVISIT_BYTES`` are always stored; of equal larger payloads the largest page id is
stored, by every row that has this id; an empty table gives no records; other columns play no part.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.binary_files import read_binary_files, write_binary_files
from ledgerlens.llm.words import full_text

MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 64 * 1024
# The dictionary is trained on pieces of about this many pages, each up to this long.
SAMPLE_PAGES = 1000
SAMPLE_BYTES = 8 * 1024
WARC_DATE = "2026-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Zstandard's skippable frames: the one that holds a dictionary, and an empty one, which follows
# every record and which any reader passes over.
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _rows(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    payload = full_text(pages[html_col]).cast("binary")
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), payload.alias("payload"))
    return rows.withColumn("digest", F.sha1("payload"))


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """id, url, payload, digest and, for revisits, the id of the record they refer to."""
    rows = _rows(pages, id_col, url_col, html_col)
    large = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    stored_at = large.groupBy("digest").agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n"))
    # Only pages with a copy elsewhere take part in the look-up; payloads move once, by page id.
    revisits = large.select("id", "digest").join(stored_at.where("n > 1"), "digest").where(
        "id < holder or id is null").select(
        F.col("id").alias("of_id"), F.col("digest").alias("of_digest"), "holder").distinct()
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of_digest"))
    return rows.join(revisits, same, "left").select(
        "id", "url", "payload", "digest", F.col("holder").alias("refers_to"))


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None) -> bytes:
    """One WARC record; the HTTP head of a revisit still tells the length of the full payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": WARC_DATE,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                     html_col: str = "html") -> bytes:
    """A Zstandard dictionary from a bounded sample of page records; empty only without pages.

    Pages are drawn by a hash, whose limit follows from their number, and each gives a piece from
    anywhere in it. Where the pieces are too few to train with, they are the dictionary themselves.
    """
    total = pages.count()
    hashed = F.xxhash64("id", "url")
    drawn = _rows(pages, id_col, url_col, html_col).where(
        F.pmod(hashed, F.lit(1 << 32)) < min(1 << 32, (SAMPLE_PAGES << 32) // max(total, 1) + 1))
    room = F.greatest(F.octet_length("payload") - SAMPLE_BYTES + 1, F.lit(1))
    begin = F.pmod(F.xxhash64(hashed), room).cast("int") + 1
    # Rows with equal ids and URLs are drawn together, so the number still needs a bound.
    sample = drawn.select("id", "url", F.substring("payload", begin, F.lit(SAMPLE_BYTES)), "digest", F.lit(None)).limit(
        2 * SAMPLE_PAGES)
    texts = [record_bytes(*row) for row in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few, or with too little in common
        return b"".join(texts)[-DICTIONARY_BYTES:]


def write_archives(records: DataFrame, path: str, dictionary: bytes, level: int = 3) -> None:
    """One Zstandard-compressed WARC file per partition of ``records`` (see ``plan_records``)."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=shared)
        head = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            rows = zip(*(batch.column(i) for i in range(batch.num_columns)), strict=True)
            done = head + [compressor.compress(record_bytes(*(v.as_py() for v in row))) for row in rows]
            head = []
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["frame"])

    write_binary_files(records.mapInArrow(frames, "frame binary"), path, EMPTY_FRAME)


def _records(content: bytes) -> Iterator[dict]:
    """The records of one archive, in order; fails when a response is not the one its headers describe."""
    shared, start = None, 0
    if content[:4] == struct.pack("<I", DICTIONARY_FRAME):
        start = 8 + struct.unpack_from("<I", content, 4)[0]
        shared = zstandard.ZstdCompressionDict(content[8:start])
    source = io.BytesIO(content)
    source.seek(start)
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(
        source, read_across_frames=True), 1 << 20)
    while reader.readline():  # the version line
        fields = {}
        while (line := reader.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        http, _, payload = reader.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        reader.read(4)
        length = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
        digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
        # A revisit has no payload of its own, so its headers alone tell of it.
        if fields["WARC-Type"] == "response":
            stated, length, digest = (length, digest), len(payload), hashlib.sha1(payload).hexdigest()
            if stated != (length, digest):
                raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
        refers_to = fields.get("WARC-Refers-To")
        yield {
            "page_id": _page_id(fields["WARC-Record-ID"]),
            "payload_bytes": length,
            "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and _page_id(refers_to),
            "payload": payload,
        }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``; ``payloads=False`` leaves their content out."""
    columns = RECORDS if payloads else RECORDS.rpartition(",")[0]
    names = [c.split()[0] for c in columns.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in columns.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in _records(content.as_py()):
                    rows.append({n: record[n] for n in names})
                    held += len(record["payload"]) if payloads else 100
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read_binary_files(spark, path).mapInArrow(parse, columns)
