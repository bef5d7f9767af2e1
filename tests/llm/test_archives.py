import gzip
import os

import pytest
from corpus_rows import by_text

from marketlens.llm import archives

PAYLOADS = [b"<html>one</html>", b"", b"\r\n\r\nWARC/1.1\r\n\r\n", b"<html>one</html>", "é\n\n".encode() * 400, b"\n", b"\xff\x00 not text"]


def arc(version, records):
    """A legacy archive with made-up addresses."""
    fields = {1: "URL IP-address Archive-date Content-type Archive-length",
              2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    about = f"{version} 0 test\n{fields[version]}\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 19990101000000 text/plain {len(about)}\n".encode() + about + b"\n"
    for url, date, body in records:
        more = " 200 - - 0 x.arc" if version == 2 else ""
        out += f"{url} 192.0.2.7 {date} text/html{more} {len(body)}\n".encode() + body + b"\n"
    return out


@pytest.fixture
def folder(tmp_path):
    os.makedirs(tmp_path / "arc")
    for version in (1, 2):
        head = b"HTTP/1.0 200 OK\r\nX-Page-Id: %d\r\nContent-Length: %d\r\n\r\n"
        rows = [(f"http://e.example/{k}", "20010203040506", head % (10 * version + k, len(p)) + p) for k, p in enumerate(PAYLOADS)]
        rows.append(("dns:e.example", "20010203", b"192.0.2.7\n"))
        with gzip.open(tmp_path / "arc" / f"v{version}.arc.gz", "wb") as f:
            f.write(arc(version, rows))
    return str(tmp_path)


def test_both_versions_become_warc_records(spark, folder):
    archives.convert_archives(spark, f"{folder}/arc", f"{folder}/warc", archives.http_field("X-Page-Id").cast("int"))
    got = archives.read_warc(spark, f"{folder}/warc").collect()
    kinds = [r["record_type"] for r in got]
    assert (kinds.count("warcinfo"), kinds.count("resource"), len(got)) == (2, 2, 2 * len(PAYLOADS) + 4)
    assert len({r["record_id"] for r in got}) == len(got)
    assert {r["date"] for r in got} == {"1999-01-01T00:00:00Z", "2001-02-03T04:05:06Z", "2001-02-03T00:00:00Z"}
    pages = archives.page_records(spark, f"{folder}/warc").collect()
    ids = [(10 * v + k, p) for v in (1, 2) for k, p in enumerate(PAYLOADS)]
    want = []
    for i, p in ids:
        keep = max(j for j, q in ids if q == p)
        want.append((i, len(p), archives.digest(p), "response" if i == keep else "revisit", None if i == keep else keep))
    assert by_text(pages) == by_text(want)


def test_short_payloads_may_stay_whole(spark, folder):
    archives.convert_archives(spark, f"{folder}/arc", f"{folder}/warc", min_revisit=1000)
    kinds = archives.read_warc(spark, f"{folder}/warc").groupBy("record_type").count().collect()
    assert dict(map(tuple, kinds)) == {"warcinfo": 2, "resource": 2, "revisit": 1, "response": 2 * len(PAYLOADS) - 1}


def test_a_truncated_archive_is_an_error():
    data = arc(1, [("http://e.example/", "20010203040506", b"HTTP/1.0 200 OK\r\n\r\nbody")])
    length = lambda head: int(head.rsplit(b" ", 1)[1])
    chunks = [("f", data[k:k + 7]) for k in range(0, len(data), 7)]
    assert len(list(archives.split_records(chunks, b"\n", length))) == 2
    with pytest.raises(ValueError, match="ends within a record"):
        list(archives.split_records([("f", data[:-4])], b"\n", length))
