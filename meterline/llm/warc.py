"""Web archives: write pages as WARC records with an index, and read selected records by byte ranges."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import keep, map_batches, small_side, text_slices
from meterline.session import scratch_dir

# A new archive file begins after this many bytes.
ARCHIVE_BYTES = 1 << 30
# Records are read together if at most so many unwanted bytes lie between them, up to a size per read.
GAP_BYTES = 1 << 16
READ_BYTES = 8 << 20

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = ("page_id long, url string, file string, offset long, length long, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string")
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder or file, given as a URI or a plain path."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as archives state payload digests."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit that names the record with the same payload and leaves it out."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest_of(payload)}", f"WARC-Payload-Length: {len(payload)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = HTTP if refers_to is not None else HTTP + payload
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and HTTP payload of one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        out, name, offset = None, "", 0
        for part in text_slices(batches, "html"):
            rows = []
            for row in part.to_pylist():
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0  # a repeated task writes files of its own
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = (row["html"] or "").encode()
                member = zlib.compressobj(4, zlib.DEFLATED, 31)
                data = member.compress(record(row["page_id"], row["url"], payload, row["refers_to"], date)) + member.flush()
                out.write(data)
                kind = "response" if row["refers_to"] is None else "revisit"
                rows.append((row["page_id"], row["url"], name, offset, len(data), kind, row["refers_to"], len(payload), digest_of(payload)))
                offset += len(data)
            yield _batch(rows, INDEX)
        if out is not None:
            out.close()

    return run


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(c.split() for c in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if t == "long" else pa.string())
                                       for c, t in zip(columns, types, strict=True)], names=list(names))


def write_archives(pages: DataFrame, folder: str | None = None) -> tuple[DataFrame, str]:
    """Archive all pages and return the index of their records, with the folder that holds the archives.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: empty payload). Of pages with equal payloads the one with the
    smallest id is written whole and the others refer to it. The index has a row per record with its file, offset,
    length, URL and payload digest. Without a folder a new one below the shared checkpoint folder is used.
    """
    pages = pages.select("page_id", "url", "html")
    folder = folder or scratch_dir(pages.sparkSession, "archives")
    payload = F.coalesce("html", F.lit(""))
    digests = keep(pages.select("page_id", F.unhex(F.sha1(payload)).alias("sha"), F.octet_length(payload).alias("size")), "payloads")
    first = digests.groupBy("sha", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
    again = digests.join(first.where("pages > 1"), ["sha", "size"]).where("page_id != refers_to").groupBy("page_id").agg(F.min("refers_to").alias("refers_to"))
    marked = pages.join(small_side(keep(again, "revisits")), "page_id", "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return keep(map_batches(marked, _write(folder, date), INDEX), "archive_index"), folder


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        name, source = None, None
        for batch in batches:
            wanted = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length", "url")), strict=True))
            start = 0
            while start < len(wanted):
                file, low, length, _ = wanted[start]
                end, high = start + 1, low + length
                while end < len(wanted) and wanted[end][0] == file and wanted[end][1] - high <= GAP_BYTES and high - low < READ_BYTES:
                    high = wanted[end][1] + wanted[end][2]
                    end += 1
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                data, rows = source.read_at(high - low, low), []
                for _, offset, size, url in wanted[start:end]:
                    fields, payload = parse(zlib.decompress(data[offset - low : offset - low + size], 31))
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and digest_of(payload) != digest:
                        raise ValueError(f"damaged record at {offset} of {file}")
                    refers = int(fields["WARC-Refers-To"][10:-1]) if revisit else None
                    rows.append((int(fields["WARC-Record-ID"][10:-1]), url, fields["WARC-Type"], refers,
                                 int(fields["WARC-Payload-Length"]), digest, None if revisit else payload.decode()))
                yield _batch(rows, RECORDS)
                start = end

    return run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists: any selection of rows of an archive index.

    Rows are sorted by file and offset; neighbours are fetched by one ranged read. Returns the fields of each record
    and its ``html``, which is null for revisits. A payload that does not match its digest fails the run.
    """
    wanted = index.select("file", "offset", "length", "url")
    parts = max(1, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    wanted = wanted.repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset")
    return map_batches(wanted, _read(folder), RECORDS)
