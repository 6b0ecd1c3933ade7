"""Write web pages as WARC archives and read archives in parallel byte ranges.

Every record is a gzip member of its own. A reading task scans its byte range
for the gzip magic number, tests each hit by decoding what follows, and keeps
the records that start inside the range, wherever they end.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least: int = 100) -> None:
    """Write one record per page (page_id, url, html) into archives under ``path``.

    Of pages with equal html of at least ``least`` bytes, the one with the
    smallest page_id is stored in full and the others refer to it. A null
    html is an empty payload; rows without a page_id are left out.
    """
    full = pages.where("page_id IS NOT NULL").select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    full = full.withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    first = full.where(F.col("size") >= least).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    full = full.join(first.where("copies > 1"), "digest", "left")
    again = F.col("first_id") != F.col("page_id")
    rows = full.select("page_id", "url", F.when(~F.coalesce(again, F.lit(False)), F.col("payload")).alias("payload"), "size", "digest", F.when(again, F.col("first_id")).alias("refers_to"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            members = []
            for page, url, payload, size, digest, refers_to in pdf.itertuples(index=False):
                member = _gzip(_record(page, url, payload, size, digest, None if pd.isna(refers_to) else int(refers_to)))
                # The text writer ends each row with a zero byte, which is also how a member
                # of under 16 MB ends; a larger one is followed by an empty member.
                members.append((member if not member[-1] else member + _gzip(b""))[:-1])
            yield pd.DataFrame({"value": members})

    rows.mapInPandas(pack, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\x00").text(path)


def _parse(data: bytes) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    length = int(size[1]) if revisit and size else len(payload)
    return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-refers-to"), fields.get("warc-payload-digest"), length, None if revisit else payload)


def _member(source, at: int, ahead: bytes) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``at`` and where it ends; None if there is none."""
    unpack, parts, seen, end = zlib.decompressobj(31), [], 0, at
    chunk = ahead
    try:
        while not unpack.eof:
            if not chunk:
                source.seek(end)
                chunk = source.read(_READ)
                if not chunk:
                    return None
            parts.append(unpack.decompress(chunk))
            end += len(chunk) - len(unpack.unused_data)
            seen += len(parts[-1])
            start = b"".join(parts[:8])[:5] if seen < 1 << 20 else b"WARC/"
            if not b"WARC/".startswith(start):
                return None
            chunk = b""
    except zlib.error:
        return None
    return (b"".join(parts), end) if seen else None


def records_in_range(source, start: int, end: int) -> Iterator[bytes]:
    """Records of an open archive whose gzip member starts at ``start <= offset < end``."""
    at = start
    source.seek(at)
    window, base = source.read(_READ), at
    while at < end:
        hit = window.find(_MAGIC, at - base)
        if hit < 0:
            at = max(at, base + len(window) - len(_MAGIC) + 1)
            source.seek(at)
            window, base = source.read(_READ), at
            if len(window) < len(_MAGIC):
                return
            continue
        at = base + hit
        if at >= end:
            return
        found = _member(source, at, window[hit:])
        if found is None:
            at += 1
            continue
        yield found[0]
        at = found[1]
        if at >= base + len(window):
            source.seek(at)
            window, base = source.read(_READ), at


def read_archives(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """One row per record of the archives in folder ``path`` (see RECORD).

    Tasks read ``split_bytes`` each, so one large archive is read in
    parallel. ``path`` needs a file system that pyarrow can open. Bytes
    between records that are no gzip member with a WARC record are skipped.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    ranges = files.where("length > 0").select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in batch.itertuples(index=False):
                system, name = pafs.FileSystem.from_uri(file)
                with system.open_input_file(name) as source:
                    rows, size = [], 0
                    for data in records_in_range(source, start, start + split_bytes):
                        rows.append(_parse(data))
                        size += len(data)
                        if size > 8 << 20:
                            yield pd.DataFrame(rows, columns=[x.split()[0] for x in RECORD.split(", ")])
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=[x.split()[0] for x in RECORD.split(", ")])

    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(spread, "path", "start").mapInPandas(read, RECORD)


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write pages to archives under ``path`` and return what reading them gives, by page.

    Returns page_id, payload_bytes and payload_digest of the full payload,
    record_type (response or revisit) and refers_to (a page_id or null).
    """
    write_archives(pages, path)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).cast("long")
    digest = F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", ""))
    return read_archives(pages.sparkSession, path).select(
        number("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to")
    )
