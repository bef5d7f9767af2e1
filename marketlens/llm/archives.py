"""Web archives: legacy ARC files converted to WARC, and WARC files read as a table.

Archives are read and written by Spark's text source, so any store that Spark
knows will do. Compressed archives are not splittable: one task reads a file
from front to back and holds one record at a time. Record boundaries come from
the declared lengths alone, whatever the content looks like.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Where the text source cuts a file; the parser puts it back.
CUT = "\r\n\r\n"
#: Bytes of records that a task hands over at once.
HANDOVER = 8 << 20
#: Fields of an ARC header line in versions 1 and 2.
ARC_FIELDS = {1: ["url", "ip", "date", "type", "length"],
              2: ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"]}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("record_id string, record_type string, url string, date string, content_type string, "
          "http binary, payload binary, payload_digest string, refers_to string")


def split_records(chunks: Iterable[tuple[str, bytes]], end: bytes, length) -> Iterator[tuple[str, int, bytes, bytes]]:
    """File, offset, header and block of each record in a sequence of (file, bytes).

    ``end`` closes a header and ``length`` reads the block's size from it. Line
    ends between records are skipped. A record cut short by the end of its
    file raises an error.
    """
    file, at, held, head, size = None, 0, bytearray(), None, 0
    for name, chunk in chunks:
        if name != file:
            _ended(file, held)
            file, at, held, head = name, 0, bytearray(), None
        held += chunk
        while True:
            if head is None:
                blank = 0
                while blank < len(held) and held[blank] in b"\r\n":
                    blank += 1
                del held[:blank]
                at += blank
                stop = held.find(end)
                if stop < 0:
                    break
                head = bytes(held[:stop])
                size = length(head)
            whole = len(head) + len(end) + size
            if len(held) < whole:
                break
            yield file, at, head, bytes(held[len(head) + len(end):whole])
            del held[:whole]
            at += whole
            head = None
    _ended(file, held)


def _ended(file: str | None, held: bytearray) -> None:
    if held.strip(b"\r\n"):
        raise ValueError(f"{file} ends within a record")


def _chunks(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for file, value in zip(batch["file"], batch["value"]):
            yield file, bytes(value) + CUT.encode()


def _frames(rows: Iterable[tuple], columns: list[str], size) -> Iterator[pd.DataFrame]:
    """Rows in frames of bounded size."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total > HANDOVER:
            yield pd.DataFrame(held, columns=columns)
            held, total = [], 0
    yield pd.DataFrame(held, columns=columns)


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers (with their closing empty line) and payload."""
    stop = block.find(b"\r\n\r\n")
    return (block[:stop + 4], block[stop + 4:]) if block.startswith(b"HTTP/") and stop >= 0 else (b"", block)


def _iso(date: str) -> str:
    """An ARC date of 8 to 14 digits as a WARC date."""
    d = date.ljust(14, "0") if len(date) > 8 else date[:8] + "000000"
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _arc_rows(batches):
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def rows():
        fields, file = ARC_FIELDS[1], None
        for name, at, head, block in split_records(_chunks(batches), b"\n", lambda h: int(h.rsplit(b" ", 1)[1])):
            line = head.decode("utf-8", "replace").split(" ")
            if name != file or line[0].startswith("filedesc:"):
                file = name
                version = block[:1] if line[0].startswith("filedesc:") else b"1"
                fields = ARC_FIELDS[2 if version == b"2" else 1]
            # The version block itself has the five fields of version 1.
            about = dict(zip(fields if len(line) == len(fields) else ARC_FIELDS[1], line))
            key = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>"
            http, payload = _split_http(block)
            kind = "warcinfo" if line[0].startswith("filedesc:") else "response" if http else "resource"
            yield (key, kind, about["url"], _iso(about["date"]), about["type"], http, payload, digest(payload), None)

    return _frames(rows(), columns, lambda r: len(r[6]))


def _archive_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", CUT).text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").cast("binary").alias("value"))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of compressed ARC archives, with what a WARC record needs beside them.

    The version block at the head of a file tells which header fields follow.
    Identifiers derive from file name and offset, so a repeated conversion
    gives the same ones. Dates become ISO dates; a block that opens with an
    HTTP status line is a response, the version block is warcinfo, all else a
    resource.
    """
    return _archive_lines(spark, path).mapInPandas(_arc_rows, RECORD)


def _warc_text(batches):
    """WARC records, each without the two line ends that the text writer puts after it."""
    def rows():
        for batch in batches:
            for r in batch.itertuples(index=False):
                revisit = r.record_type == "revisit"
                block = bytes(r.http) if revisit else bytes(r.http) + bytes(r.payload)
                kind = ("application/warc-fields" if r.record_type == "warcinfo" else
                        r.content_type if r.record_type == "resource" else "application/http; msgtype=response")
                lines = ["WARC/1.1", f"WARC-Type: {r.record_type}", f"WARC-Record-ID: {r.record_id}", f"WARC-Date: {r.date}"]
                if r.record_type == "warcinfo":
                    block = b"software: converted from " + r.url.encode() + b"\r\n"
                else:
                    lines += [f"WARC-Target-URI: {r.url}", f"WARC-Payload-Digest: sha1:{r.payload_digest}"]
                if revisit:
                    lines += [f"WARC-Refers-To: {r.refers_to}", f"WARC-Profile: {REVISIT}"]
                lines += [f"Content-Type: {kind}", f"Content-Length: {len(block)}"]
                yield ("\r\n".join(lines).encode() + b"\r\n\r\n" + block,)

    return _frames(rows(), ["value"], lambda r: len(r[0]))


def http_field(name: str):
    """A field of a record's HTTP headers, or null."""
    found = F.regexp_extract(F.col("http").cast("string"), rf"(?im)^{name}: *([^\r\n]*)", 1)
    return F.when(found != "", found)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, rank=None, min_revisit: int = 0) -> None:
    """Write the records of ARC archives as compressed WARC archives, equal payloads once.

    Of responses with equal payloads of at least ``min_revisit`` bytes, the one
    with the largest ``rank`` (an expression over the record; by default its
    date) is written whole, and the others become revisits that name it. Ties
    go to the larger record id, a null rank is smallest. The table of repeated
    digests is summed before it is shuffled and written first, so the join to
    the records can split a payload that very many of them share.
    """
    records = read_arc(spark, arc_path)
    order = F.struct((F.col("date") if rank is None else rank).alias("rank"), "record_id")
    repeated = (F.col("record_type") == "response") & (F.length("payload") >= min_revisit)
    firsts = materialize(records.where(repeated).groupBy(F.col("payload_digest").alias("same"))
                         .agg(F.max(order).alias("first"), F.count("*").alias("n"))
                         .where("n > 1").select("same", F.col("first.record_id").alias("first")))
    other = F.col("first").isNotNull() & (F.col("first") != F.col("record_id"))
    done = (records.withColumn("same", F.when(repeated, F.col("payload_digest"))).join(firsts, "same", "left")
            .withColumn("refers_to", F.when(other, F.col("first")))
            .withColumn("record_type", F.when(other, "revisit").otherwise(F.col("record_type"))))
    columns = [c.split()[0] for c in RECORD.split(", ")]
    (done.select(*columns).mapInPandas(_warc_text, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", CUT).option("compression", "gzip").text(warc_path))


def _warc_rows(batches):
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def fields(head: bytes) -> dict[str, str]:
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {k.strip().lower(): v.strip() for k, _, v in lines}

    def rows():
        for _, _, head, block in split_records(_chunks(batches), b"\r\n\r\n", lambda h: int(fields(h)["content-length"])):
            f = fields(head)
            http, payload = _split_http(block)
            whole = f["warc-type"] != "revisit"
            known = f.get("warc-payload-digest", "").removeprefix("sha1:")
            if whole and known and digest(payload) != known:
                raise ValueError(f"payload of {f['warc-record-id']} does not match its digest")
            yield (f["warc-record-id"], f["warc-type"], f.get("warc-target-uri"), f["warc-date"], f.get("content-type"),
                   http, payload if whole else None, known or None, f.get("warc-refers-to"))

    return _frames(rows(), columns, lambda r: len(r[6] or b""))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of compressed WARC archives; payloads are checked against their digests. A revisit has no payload."""
    return _archive_lines(spark, path).mapInPandas(_warc_rows, RECORD)


def page_records(spark: SparkSession, warc_path: str, page_field: str = "X-Page-Id") -> DataFrame:
    """What the archives hold per page: full payload size and digest, record type, and the page a revisit refers to.

    The page number and, for revisits, the payload's size come from the HTTP headers.
    """
    size = F.coalesce(F.length("payload"), http_field("Content-Length")).cast("long")
    pages = materialize(read_warc(spark, warc_path).where("record_type IN ('response', 'revisit')").select(
        "record_id", "refers_to", http_field(page_field).cast("long").alias("page_id"), size.alias("payload_bytes"),
        "payload_digest", "record_type"))
    whole = pages.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first"))
    return pages.join(whole, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("first").alias("refers_to"))
