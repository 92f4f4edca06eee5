"""Web archives: writing WARC files and reading them back in pieces.

Every record is a gzip member of its own.  A reading task gets a range of bytes, looks for the first member that begins
in it, and reads on until a member begins beyond its end.  So a large archive is read by many tasks, each record once.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbancarbon.llm.workspace import Workspace

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 20
LEAST_REVISIT = 1000
DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(number: int | None) -> str:
    return f"<urn:page:{'' if number is None else number}>"


def _number(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One record as a gzip member; a revisit carries the answer's headers only and names the record with the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": url and quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``payload``, ``refers_to`` as archives, one per partition; returns ``path`` and ``length``.

    Every attempt of a task writes a file of its own, and only those of attempts that ended well are in the result, so
    a repeated task leaves no record twice.  Save the result before reading the files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, length = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*batch.columns, strict=True):
                    length += out.write(record(page_id.as_py(), url.as_py(), (payload.as_py() or "").encode(), refers_to.as_py()))
        yield pa.RecordBatch.from_pydict({"path": [name], "length": [length]})

    return records.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "path string, length long")


class Members:
    """The gzip members of a file that begin from ``start`` to before ``end``."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.end = file, end
        self.base, self.data = start, b""
        file.seek(start)

    def _more(self) -> bool:
        got = self.file.read(READ_BYTES)
        self.data += got
        return bool(got)

    def _decode(self, at: int) -> tuple[bytes, int] | None:
        """The member at this place of the data and where it ends; None if there is none of an archive."""
        unpack, parts, fed, seen = zlib.decompressobj(31), [], at, b""
        while not unpack.eof:
            if fed == len(self.data) and not self._more():
                return None
            try:
                parts.append(unpack.decompress(self.data[fed : fed + READ_BYTES]))
            except zlib.error:
                return None
            fed = min(fed + READ_BYTES, len(self.data))
            if len(seen) < 5:
                seen += parts[-1][:5]
                if not b"WARC/".startswith(seen[:5]):
                    return None
        return b"".join(parts), fed - len(unpack.unused_data)

    def __iter__(self) -> Iterator[bytes]:
        at = 0
        while True:
            found = self.data.find(MAGIC, at)
            if found < 0:
                at = max(at, len(self.data) - len(MAGIC) + 1)
                if self.base + at >= self.end or not self._more():
                    return
                continue
            if self.base + found >= self.end:
                return
            if member := self._decode(found):
                yield member[0]
                at = member[1]
            else:
                at = found + 1
            if at > READ_BYTES:
                self.base, self.data, at = self.base + at, self.data[at:], 0


def parse(member: bytes) -> dict:
    """What a record says about its page; the payload's size and digest are taken from the payload where there is one."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([^:\r\n]+):[ \t]*(.*?)\r?$", head.decode("utf-8", "replace"), re.MULTILINE))
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    if kind == "revisit":
        size = int(re.search(rb"(?im)^content-length:\s*(\d+)", http)[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {
        "page_id": _number(fields.get("WARC-Record-ID")), "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest,
        "record_type": kind, "refers_to": _number(fields.get("WARC-Refers-To")), "payload": None if kind == "revisit" else payload,
    }


def read_warc(files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of the archives in ``files`` (``path``, ``length``), which lie on the file system of ``folder``.

    Bytes that are no whole record, such as a cut end, are passed over.
    """
    ranges = files.where("length > 0").select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(*batch.columns, strict=True):
                with store.open_input_file(path.as_py()) as file:
                    rows, size = [], 0
                    for member in Members(file, start.as_py(), start.as_py() + range_bytes):
                        rows.append(parse(member))
                        size += len(member)
                        if size > 4 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, types)

    tasks = max(files.sparkSession.sparkContext.defaultParallelism, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, schema)


def revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT) -> DataFrame:
    """``page_id`` and ``digest`` of pages whose payload another page holds, and the largest id of those as ``refers_to``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    marked = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(F.col("size") >= least_bytes)
    groups = marked.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return marked.join(groups, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write the pages as archives in the shared folder and return what their records say.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one with the largest id is stored and the
    others refer to it.  A null page has an empty payload.
    """
    work, pages = Workspace(pages.sparkSession, "warc"), pages.select("page_id", "url", "html")
    known = work.save(revisits(pages)).withColumnsRenamed({"page_id": "_id", "digest": "_digest"})
    same = (pages["page_id"] == known["_id"]) & (F.sha1(pages["html"].cast("binary")) == known["_digest"])
    records = pages.join(known, same, "left").select("page_id", "url", F.col("html").alias("payload"), "refers_to")
    folder = f"{work.path}/steps/archives"
    files = work.save(write_warc(records, folder if "://" in folder else f"file://{folder}"))
    return work.result(read_warc(files, folder if "://" in folder else f"file://{folder}").drop("payload"))
