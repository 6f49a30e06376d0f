"""Web pages as WARC archives: written by all tasks at once, read back record by record.

Every record is a gzip member of its own, as web archives are usually kept. A payload that
occurs several times is stored once; the other pages refer to it by revisit records. The
reader inflates one archive from start to end in small steps, frames records by their
lengths and checks their digests, so its memory does not depend on the archive's size.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.llm.storage import stored

ARCHIVES = "path string, records long, bytes long"
RECORDS = (
    "record_type string, record_id string, url string, page_id long, refers_to long, "
    "payload_bytes long, payload_digest string, intact boolean, payload binary"
)
#: Names the revisit profile in which only the payload is left out.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_STEP = 1 << 20


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _hex_digest(value: str | None) -> str | None:
    """A digest header's SHA-1 as hexadecimal text, whichever way it is written."""
    text = (value or "").partition(":")[2]
    return base64.b32decode(text).hex() if len(text) == 32 else text.lower() or None


def _record(kind: str, block: bytes, **fields: str | int | None) -> bytes:
    """A whole record as one gzip member; fields without a value are left out."""
    named = {"WARC-Type": kind, **{k.replace("_", "-"): v for k, v in fields.items()}, "WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in named.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _page_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = _digest(payload)

    def record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}').urn}>"

    fields = {
        "WARC_Record_ID": record_id(page),
        "WARC_Date": date,
        "WARC_Target_URI": url and quote(url, safe="!#$%&'()*+,/:;=?@[]~|"),
        "WARC_Payload_Digest": digest,
        "Content_Type": "application/http; msgtype=response",
        "Page_ID": page,
    }
    if refers_to is None:
        return _record("response", head + payload, **fields)
    return _record("revisit", head, **fields, WARC_Profile=_SAME_PAYLOAD, WARC_Refers_To=record_id(refers_to), Refers_To_Page_ID=refers_to)


def repeated_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` for pages (``page_id``, ``payload``) whose
    payload, of at least ``least_bytes``, a page with a larger id holds as well."""
    keyed = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("digest"))
    last = keyed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    older = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    return keyed.distinct().join(last, "digest").where(older)


def write_archives(pages: DataFrame, root: str, least_bytes: int = 1000, archive_bytes: int = 1 << 30) -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) as archives below ``root`` and
    returns their ``path``, number of ``records`` and size in ``bytes``.

    One record per row. Of equal payloads of at least ``least_bytes``, the one with the
    largest id is a response and the others are revisits; rows that repeat that id are
    responses too. A null html is an empty payload, a null url or id has no field, and a
    page without an id refers to one that has it. White space and characters beyond ASCII
    are percent-encoded in URLs. Other columns are not read. No pages give no archives.

    A task starts another archive once one holds ``archive_bytes``. Every attempt of a task
    writes files of its own, and only those of the attempt that succeeded are returned.
    """
    date = f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pafs.FileSystem.from_uri(root)
        store.create_dir(folder, recursive=True)
        out = None
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page, url, payload, refers_to = (value.as_py() for value in row)
                if out is None:
                    name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    out, records = store.open_output_stream(f"{folder}/{name}", compression=None), 0
                    out.write(_record("warcinfo", b"format: WARC File Format 1.1\r\n", WARC_Record_ID=f"<{uuid.uuid4().urn}>", WARC_Date=date, WARC_Filename=name, Content_Type="application/warc-fields"))
                out.write(_page_record(page, url, payload, refers_to, date))
                records += 1
                if out.tell() >= archive_bytes:
                    yield _archive(root, name, records, out)
                    out = None
        if out is not None:
            yield _archive(root, name, records, out)

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    repeated = stored(repeated_payloads(rows, least_bytes), "repeated-payloads").withColumnRenamed("page_id", "_page")
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.sha1("payload") == F.col("digest"))
    marked = rows.join(repeated, same, "left").select("page_id", "url", "payload", "refers_to")
    return stored(marked.mapInArrow(run, ARCHIVES), "archives")


def _archive(root: str, name: str, records: int, out: pa.NativeFile) -> pa.RecordBatch:
    size = out.tell()
    out.close()
    return pa.RecordBatch.from_pydict({"path": [f"{root}/{name}"], "records": [records], "bytes": [size]})


class Member:
    """One gzip member, inflated as it is read. ``rest`` holds what follows it."""

    def __init__(self, stream: BinaryIO, rest: bytes) -> None:
        self._stream, self._inflater = stream, zlib.decompressobj(31)
        self._next, self._ready = rest, b""

    @property
    def rest(self) -> bytes:
        return self._inflater.unused_data

    def _more(self) -> bytes:
        """The next inflated bytes; none at the member's end."""
        while not self._inflater.eof:
            data = self._next or self._stream.read(_STEP)
            found = self._inflater.decompress(data, _STEP)
            self._next = self._inflater.unconsumed_tail
            if found:
                return found
            if not data and not self._inflater.eof:
                raise ValueError("the archive ends within a record")
        return b""

    def head(self) -> bytes:
        """Everything before the next blank line."""
        while b"\r\n\r\n" not in self._ready:
            found = self._more()
            if not found:
                raise ValueError("a record has no end of its header")
            self._ready += found
        head, _, self._ready = self._ready.partition(b"\r\n\r\n")
        return head

    def body(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes in pieces."""
        while length:
            piece = self._ready or self._more()
            if not piece:
                raise ValueError("a record is shorter than it says")
            piece, self._ready = piece[:length], piece[length:]
            length -= len(piece)
            yield piece

    def close(self) -> None:
        """Checks that nothing but the end of the record is left."""
        if b"".join(self.body(4)) != b"\r\n\r\n" or self._ready or self._more():
            raise ValueError("a record is longer than it says")


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def records(stream: BinaryIO, payloads: bool) -> Iterator[tuple]:
    """All records of an archive in order, as rows of ``RECORDS``."""
    rest = stream.read(_STEP)
    while rest:
        member = Member(stream, rest)
        fields = _fields(member.head())
        length, block, payload, kept = int(fields["content-length"]), hashlib.sha1(), hashlib.sha1(), []
        size = length
        http = {}
        if fields.get("content-type", "").startswith("application/http"):
            head = member.head()
            http = _fields(head)
            block.update(head + b"\r\n\r\n")
            size -= len(head) + 4
        for piece in member.body(size):
            block.update(piece)
            payload.update(piece)
            if payloads:
                kept.append(piece)
        member.close()
        rest = member.rest or stream.read(_STEP)
        kind, stated = fields["warc-type"], _hex_digest(fields.get("warc-payload-digest"))
        intact = _hex_digest(fields.get("warc-block-digest")) in (None, block.hexdigest())
        if kind == "revisit":
            size, digest = _number(http.get("content-length")), stated
        else:
            digest = payload.hexdigest()
            intact &= stated in (None, digest)
        page, refers_to = _number(fields.get("page-id")), _number(fields.get("refers-to-page-id"))
        content = b"".join(kept) if payloads and kind != "revisit" else None
        yield kind, fields.get("warc-record-id"), fields.get("warc-target-uri"), page, refers_to, size, digest, intact, content


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of ``archives`` (``path``), one archive per task at a time.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are those of the whole payload, for a
    revisit those of the payload it refers to; its own ``payload`` is null, and so are all
    without ``payloads``. ``intact`` says whether the stated digests hold. Records of other
    writers have no ``page_id``. A null path is skipped; an archive that breaks off or whose
    lengths are wrong is refused.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.string()] * 3 + [pa.int64()] * 3 + [pa.string(), pa.bool_(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in batches:
            for path in paths.column(0).to_pylist():
                store, inner = pafs.FileSystem.from_uri(path)
                with store.open_input_stream(inner, compression=None) as stream:
                    rows, size = [], 0
                    for row in records(stream, payloads):
                        rows.append(row)
                        size += len(row[-1] or b"")
                        if len(rows) >= 4096 or size >= 8 << 20:
                            yield batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch(rows)

    paths = archives.where("path is not null").select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(run, RECORDS)
