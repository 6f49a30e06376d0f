"""Web archives read back by the reader and, independently, by gzip and plain string cuts."""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid

import pytest
from pyspark.sql import functions as F

from timeweave.llm.archives import read_archives, records, write_archives

LONG = "<p>ü" + "repeated page " * 90
PAGES = [
    (1, "http://a.example/x y", LONG), (2, "http://b.example/", LONG), (9, None, LONG), (None, "http://c.example/", LONG),
    (3, "http://d.example/", "short"), (4, "http://e.example/", "short"), (5, "http://f.example/", None), (6, "http://g.example/", ""),
    (7, "http://h.example/", "\r\n\r\nWARC/1.1\r\n" * 200_000), (8, "http://h.example/", "once " * 300), (8, "http://h.example/", "once " * 300),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(3)
    return write_archives(pages, str(tmp_path_factory.mktemp("archives") / uuid.uuid4().hex), archive_bytes=1000).cache()


def test_pages_come_back_whole(archives):
    found = [r for r in read_archives(archives).collect() if r.record_type != "warcinfo"]
    want = []
    for page, url, html in PAGES:
        payload = (html or "").encode()
        again = html == LONG and page != 9
        kept = None if again else payload
        want.append(("revisit" if again else "response", url and url.replace(" ", "%20"), page, 9 if again else None, len(payload), hashlib.sha1(payload).hexdigest(), True, kept))
    assert sorted(map(str, want)) == sorted(str((r.record_type, r.url, r.page_id, r.refers_to, r.payload_bytes, r.payload_digest, r.intact, None if r.payload is None else bytes(r.payload))) for r in found)
    ids = {r.page_id: r.record_id for r in found}
    assert len(set(ids.values())) == len(ids)


def test_other_readers_find_the_same_records(archives):
    rows = archives.collect()
    assert len(rows) > 3 and sum(r.records for r in rows) == len(PAGES)
    for row in rows:
        with open(row.path, "rb") as file:
            data = file.read()
        assert len(data) == row.bytes
        rest, kinds = gzip.decompress(data), []
        while rest:
            head, _, rest = rest.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            kinds.append(fields[b"WARC-Type"])
            length = int(fields[b"Content-Length"])
            assert rest[length : length + 4] == b"\r\n\r\n"
            rest = rest[length + 4 :]
        assert kinds[0] == b"warcinfo" and len(kinds) == row.records + 1


def test_damage_is_noticed(archives):
    row = min(archives.collect(), key=lambda r: r.bytes)
    with open(row.path, "rb") as file:
        data = file.read()
    text = gzip.decompress(data)
    first = text[: text.index(b"WARC/1.1\r\n", 1)].replace(b"format: WARC", b"format: wArc")
    assert [r[7] for r in records(io.BytesIO(gzip.compress(first)), False)] == [False]
    with pytest.raises(ValueError, match="ends within"):
        list(records(io.BytesIO(data[:-9]), False))


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, str(tmp_path / "none"))).count() == 0
