"""WARC archives of web pages: writing, reading, and assembling captures.

A capture is written as three records, each compressed by itself: the request, the response
(or a revisit, if its payload is archived elsewhere) and metadata; request and metadata name
the response in WARC-Concurrent-To. Reading gives one row per record; captures are put
together again by joining on those names.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.session import materialize

NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the URL namespace of RFC 4122
RECORDS = "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload binary"
# Compression level, and bytes read from an archive at a time.
LEVEL, CHUNK = 3, 1 << 16


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``digest`` and ``original`` (the page that keeps the payload) of each page
    whose payload, of at least ``min_bytes``, a page with a larger id has too."""
    keyed = pages.select("page_id", F.sha1(_payload()).alias("digest"), F.octet_length(_payload()).alias("size"))
    keyed = keyed.where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
    latest = keyed.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("first")).where("first < original")
    return keyed.join(latest, "digest").where("page_id < original").select("page_id", "digest", "original").distinct()


def _payload():
    return F.coalesce(F.col("html"), F.lit("")).cast("binary")


BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(sha1_hex: Column) -> Column:
    """A SHA-1 given in hexadecimal as WARC headers state it, in upper-case base 32."""
    letters = []
    for at in range(1, 41, 5):
        # Five hexadecimal digits are 20 bits and so four letters.
        bits = F.conv(F.substring(sha1_hex, at, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def _record(kind: str, record_id: str, uri: str, date: str, block: bytes, mime: str, **fields: str) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": uri, "Content-Type": mime}
    head |= {name.replace("_", "-"): value for name, value in fields.items()} | {"Content-Length": str(len(block))}
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in head.items())
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> DataFrame:
    """Write a capture for every row of ``pages`` (``page_id``, ``url``, ``html``) and return
    the archives' ``path`` and number of ``captures``.

    The payload is the html in UTF-8, empty if null. Of pages with equal payloads the one with
    the largest id is a response and the others revisit it; rows that share that id, and rows
    without an id, are responses of their own. A null url is written as ``about:blank``.
    ``folder`` is a URI or path that all executors reach; an archive of a repeated task has a
    name of its own, and only that of the attempt that succeeded is listed.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder.rstrip('/')}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        out, count = None, 0
        for rows in batches:
            if out is None:
                store, at = fs.FileSystem.from_uri(path)
                store.create_dir(at.rpartition("/")[0])
                out = store.open_output_stream(at, compression=None)
            for page, url, payload, original in zip(rows["page"], rows["url"], rows["payload"], rows["original"], strict=True):
                digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
                # Rows with equal ids may have different pages, and equal rows get ids of their own.
                name = f"{page}/{digest}" if page else uuid.uuid4().hex
                main = f"<urn:uuid:{uuid.uuid4()}>" if original else f"<urn:uuid:{uuid.uuid5(NAMESPACE, name)}>"
                fields = {"WARC_Payload_Digest": digest}
                status = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                if original:
                    fields["WARC_Refers_To"] = f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{original}/{digest}')}>"
                    fields["WARC_Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                ask = f"GET {url} HTTP/1.1\r\n\r\n".encode("utf-8", "replace")
                note = f"page-id: {page}\r\npayload-bytes: {len(payload)}\r\n".encode()
                other = [f"<urn:uuid:{uuid.uuid4()}>" for _ in range(2)]
                out.write(_record("request", other[0], url, date, ask, "application/http; msgtype=request", WARC_Concurrent_To=main))
                out.write(_record("revisit" if original else "response", main, url, date, status + (b"" if original else payload), "application/http; msgtype=response", **fields))
                out.write(_record("metadata", other[1], url, date, note, "application/warc-fields", WARC_Concurrent_To=main))
                count += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "captures": [count]})

    again = revisits(pages, min_bytes).select("page_id", "digest", "original")
    marked = pages.select("page_id", "url", "html", F.sha1(_payload()).alias("digest")).join(again, ["page_id", "digest"], "left")
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = marked.select(text("page_id").alias("page"), F.coalesce("url", F.lit("about:blank")).alias("url"), _payload().alias("payload"), text("original").alias("original"))
    return materialize(rows.mapInPandas(write, "path string, captures long"), "archives")


def members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    packer, parts = zlib.decompressobj(31), []
    while chunk := stream.read(CHUNK):
        while chunk:
            parts.append(packer.decompress(chunk))
            chunk = packer.unused_data
            if packer.eof:
                yield b"".join(parts)
                packer, parts = zlib.decompressobj(31), []


def read_records(archives: DataFrame) -> DataFrame:
    """One row per record of the archives listed in ``path``. ``payload`` is the body of an
    HTTP message, or the whole block of any other record."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["WARC-Record-ID", "WARC-Type", "WARC-Concurrent-To", "WARC-Refers-To", "WARC-Target-URI", "WARC-Payload-Digest"]
        columns = [field.split()[0] for field in RECORDS.split(", ")]
        for rows in batches:
            for path in rows["path"]:
                store, at = fs.FileSystem.from_uri(path)
                with store.open_input_file(at) as stream:
                    found, size = [], 0
                    for member in members(stream):
                        head, _, rest = member.partition(b"\r\n\r\n")
                        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
                        block = rest[: int(fields["Content-Length"])]
                        if fields.get("Content-Type", "").startswith("application/http"):
                            block = block.partition(b"\r\n\r\n")[2]
                        found.append([*(fields.get(name) for name in names), block])
                        size += len(block)
                        if size > CHUNK << 7:
                            yield pd.DataFrame(found, columns=columns)
                            found, size = [], 0
                    if found:
                        yield pd.DataFrame(found, columns=columns)

    # A given number of partitions is not merged, so each archive is read by a task of its own.
    return archives.select("path").repartition(max(archives.count(), 1)).mapInPandas(read, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture, with its records nested: ``record_id``, ``response`` (a response or
    revisit), ``request`` and ``metadata`` (null if missing).

    Requests and metadata are joined to the record they are concurrent to.
    """
    nested = {kind: records.where(F.col("record_type") == kind) for kind in ("request", "metadata")}
    out = records.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id", F.struct("record_type", "refers_to", "target_uri", "payload_digest", "payload").alias("response")
    )
    for kind, rows in nested.items():
        about = rows.select(F.col("concurrent_to").alias("record_id"), F.struct(F.col("record_id").alias("id"), "payload").alias(kind))
        out = out.join(about, "record_id", "left")
    return out
