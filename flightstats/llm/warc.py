"""WARC archives of web pages: writing them, and reading them record by record.

An archive is a sequence of gzip members, one record each. Archives are rows with a `path` and a binary
`content`, as Spark's binaryFile source gives files, so they can lie in any store that Spark reads.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstats.llm.tasks import slices, stored

#: Payloads from this size on are stored once; later captures refer to the first one.
LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 4 << 20
_CHUNK = 1 << 16


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def _member(headers: dict[str, str], block: bytes) -> bytes:
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(content: bytes) -> Iterator[Record]:
    """The records of an archive, one at a time.

    Each gzip member is inflated piece by piece, framed by its Content-Length, and checked against its block
    digest. A damaged or cut-off record raises ValueError.
    """
    view, at = memoryview(content), 0
    while at < len(view):
        inflate, data = zlib.decompressobj(31), bytearray()
        while not inflate.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            piece = view[at : at + _CHUNK]
            try:
                data += inflate.decompress(piece)
            except zlib.error as error:
                raise ValueError(f"record at byte {at} is damaged: {error}") from error
            at += len(piece) - len(inflate.unused_data)
        end = data.find(b"\r\n\r\n")
        version, *lines = data[: max(end, 0)].decode("utf-8", "replace").split("\r\n")
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = headers.get("content-length", "")
        if end < 0 or not version.startswith("WARC/") or not length.isdigit() or len(data) != end + 8 + int(length):
            raise ValueError("a record's header does not frame its block")
        block = bytes(data[end + 4 : -4])
        if headers.get("warc-block-digest", _digest(block)) != _digest(block):
            raise ValueError(f"the block of {headers.get('warc-record-id')} does not match its digest")
        yield Record(headers, block)


def _digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _name(page: int) -> str:
    return f"<urn:page:{page}>"


def write_archives(pages: DataFrame) -> DataFrame:
    """`path` and `content` of archives with one record per row of `pages` (`page_id`, `url`, `html`).

    Of equal payloads of at least 1000 bytes the one with the largest page_id is stored and the others become
    revisit records that refer to it. A null html is an empty payload. Rows without a page_id are left out; a
    page_id that comes repeatedly is written as often.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload")).filter("page_id is not null")
    sized = rows.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("n")).filter(F.col("n") >= LEAST_SHARED_BYTES)
    shared = sized.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    refers = sized.join(shared.drop("n"), "digest").filter("page_id <> first_id").select("page_id", F.col("first_id")).distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0

        def archive() -> pa.RecordBatch:
            content = b"".join(members)
            return pa.RecordBatch.from_arrays([pa.array([f"{hashlib.sha1(content).hexdigest()}.warc.gz"]), pa.array([content], pa.binary())], ["path", "content"])

        for batch in (part for whole in batches for part in slices(whole)):
            for row in batch.to_pylist():
                payload, first = row["payload"], row["first_id"]
                block = payload if first is None else b""
                headers = {
                    "WARC-Type": "response" if first is None else "revisit",
                    "WARC-Record-ID": _name(row["page_id"]),
                    "WARC-Target-URI": " ".join((row["url"] or "").split()),
                    "WARC-Block-Digest": _digest(block),
                    "WARC-Payload-Digest": _digest(payload),
                } | ({} if first is None else {"WARC-Refers-To": _name(first)})
                members.append(_member(headers, block))
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    members, size = [], 0
        if members:
            yield archive()

    return rows.join(refers, "page_id", "left").select("page_id", "url", "first_id", "payload").mapInArrow(write, "path string, content binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """`record_id`, `record_type`, `target_uri`, `payload_digest` (hexadecimal), `refers_to` and `payload` of every
    record of archives given as `content`. Null contents hold nothing; a revisit has no payload of its own."""
    names = ["record_id", "record_type", "target_uri", "payload_digest", "refers_to", "payload"]
    kinds = [pa.string()] * 5 + [pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for headers, block in read_records(content.as_py() or b""):
                    digest = headers.get("warc-payload-digest", _digest(block)).partition(":")[2]
                    kind = headers.get("warc-type")
                    rows.append((headers.get("warc-record-id"), kind, headers.get("warc-target-uri"), base64.b32decode(digest).hex(), headers.get("warc-refers-to"), None if kind == "revisit" else block))
                    size += len(block)
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return archives.select("content").mapInArrow(read, ", ".join(f"{n} {'binary' if n == 'payload' else 'string'}" for n in names))


def page_records(archives: DataFrame) -> DataFrame:
    """`page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` of every page in the archives;
    the size of a revisit is that of the payload it refers to. A stored payload that does not match its digest
    raises an error."""
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    sound = F.when((F.col("record_type") == "revisit") | (F.sha1("payload") == F.col("payload_digest")), F.col("payload_digest")).otherwise(F.raise_error(F.concat(F.lit("payload does not match its digest: "), "record_id")))
    records = stored(
        read_archives(archives).select(
            page("record_id").alias("page_id"), F.length("payload").cast("long").alias("own_bytes"), sound.alias("payload_digest"), "record_type",
            F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
        ),
        "records",
    )
    sizes = records.filter("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(F.max("own_bytes").alias("there"))
    return records.join(sizes, "refers_to", "left").select("page_id", F.coalesce("own_bytes", "there").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
