"""Web archives (WARC) that are written with an index and read through it.

Every record is a gzip member of its own.  Writing gives a table with each
record's file, offset, length, URL and payload digest; a reader selects rows of
that table and fetches only their bytes, with neighbouring records in one read.
Pages with equal payloads are stored once: the others become revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import string
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.files import open_file, ranges_read, task_file
from snapshift.llm.tables import written
from snapshift.sources.files import new_workspace

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
)
_RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
     ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def page_uri(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def header_url(url: str) -> str:
    """The URL as a header may hold it: white space, controls and non-ASCII text in percent form."""
    return quote(url, safe=string.punctuation)


def record(page_id: int | None, url: str | None, payload: bytes, date: str, original: tuple[int, str | None] | None = None) -> bytes:
    """One WARC 1.1 record: the response, or a revisit of the ``original`` page (id and URL)."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": page_uri(page_id), "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = header_url(url)
    fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    if original:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT, "WARC-Refers-To": page_uri(original[0])}
        if original[1]:
            fields["WARC-Refers-To-Target-URI"] = header_url(original[1])
    else:
        block += payload
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def parsed(data: bytes) -> dict:
    """What a record says of its page.  A response's payload must match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    number = lambda uri: int(m[1]) if (m := re.search(r":(-?\d+)>$", uri)) else None
    return {
        "page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload_bytes": int(_fields(http)["Content-Length"]),
        "payload_digest": digest.hex(), "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To", "")), "payload": payload if response else None,
    }


def write_archives(pages: DataFrame, folder: str, date: str, least: int = 1000) -> DataFrame:
    """Write every page (``page_id``, ``url``, ``html``) as a record and return the index.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest id is the response.  A null payload counts as empty, a null URL is
    left out, and a page without id is never another one's original.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = pages.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.count("*").alias("n"), F.max(F.struct("page_id", "url")).alias("original"))
    repeated = written(repeated.where("n > 1 and original.page_id is not null").select("digest", "original"), "repeated-pages")
    rows = pages.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", "original")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, offset = None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if file is None:
                    name, file = task_file(folder, ".warc.gz")
                first = row["original"]
                original = (first["page_id"], first["url"]) if first and first["page_id"] != row["page_id"] else None
                data = gzip.compress(record(row["page_id"], row["url"], row["payload"], date, original), 5, mtime=0)
                file.write(data)
                index.append({"page_id": row["page_id"], "url": row["url"], "digest": row["digest"], "file": name, "offset": offset, "length": len(data)})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(index, _INDEX)
        if file:
            file.close()

    return written(rows.mapInArrow(write, "page_id long, url string, digest string, file string, offset long, length long"), "archive-index")


def read_archives(index: DataFrame, payloads: bool = True, task_bytes: int = 32 << 20) -> DataFrame:
    """The records that the rows of ``index`` name, all or any selection of them.

    Tasks read about ``task_bytes`` of compressed records each.
    """
    schema = _RECORD if payloads else pa.schema(list(_RECORD)[:-1])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, lengths = batch["file"].to_pylist(), batch["offset"].to_numpy(), batch["length"].to_numpy()
            cuts = [0, *(i for i in range(1, len(files)) if files[i] != files[i - 1]), len(files)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                with open_file(files[a]) as file:
                    found, size = [], 0
                    for data in ranges_read(file, offsets[a:b], lengths[a:b]):
                        found.append(parsed(gzip.decompress(data)))
                        size += found[-1]["payload_bytes"]
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found, size = [], 0
                    yield pa.RecordBatch.from_pylist(found, schema)

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * payloads
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 1) // task_bytes)
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, columns)


def page_archives(spark: SparkSession, tables: str, date: str = "2026-05-01T00:00:00Z") -> DataFrame:
    """Archive every page and report what the archives hold of it."""
    index = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), new_workspace(spark, "archives"), date)
    return read_archives(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
