"""Web archives as seekable Zstandard bundles of WARC records.

Records are gathered into frames that can be unpacked on their own.  A bundle
is one file: the frames, a record map (record id, frame, offset within the
unpacked frame) and, as the last thing, the seek table of the Zstandard
seekable format.  Both tables are skippable frames, so any Zstandard tool
unpacks a bundle to the plain WARC file.  A page whose payload equals that of
another page is written as a revisit record without the payload.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemark.llm.storage import read_binary, text_or_empty, write_binary

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 8 << 20
# Magic numbers of the skippable frames and of the seek table's end.
MAP_FRAME, TABLE_FRAME, TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _skippable(magic: int, data: bytes) -> bytes:
    return struct.pack("<II", magic, len(data)) + data


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str,
           refers_to: int | None = None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, whose HTTP head still tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = re.sub(r"[\s\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """Collects records and packs them as one seekable file."""

    def __init__(self, frame_bytes: int = FRAME_BYTES):
        self.frame_bytes, self.pack = frame_bytes, zstandard.ZstdCompressor(level=3).compress
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.places: list[tuple[int | None, int, int]] = []
        self.open = bytearray()
        self.packed = 0

    def add(self, page_id: int | None, data: bytes) -> None:
        self.places.append((page_id, len(self.frames), len(self.open)))
        self.open += data
        if len(self.open) >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.pack(bytes(self.open)))
            self.sizes.append((len(self.frames[-1]), len(self.open)))
            self.packed += len(self.frames[-1])
            self.open = bytearray()

    def to_bytes(self) -> bytes:
        self.close_frame()
        places = _skippable(MAP_FRAME, self.pack(json.dumps(self.places).encode()))
        sizes = [*self.sizes, (len(places), 0)]
        table = b"".join(struct.pack("<II", *size) for size in sizes) + struct.pack("<IBI", len(sizes), 0, TABLE_END)
        return b"".join([*self.frames, places, _skippable(TABLE_FRAME, table)])


def read_bundle(data: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int | None, bytes]]:
    """(page id, record) of a bundle's records; with ``wanted`` only those, unpacking only their frames."""
    count, _, end = struct.unpack("<IBI", data[-9:])
    if end != TABLE_END:
        raise ValueError("not a seekable bundle")
    sizes = np.frombuffer(data, "<u4", 2 * count, len(data) - 9 - 8 * count).reshape(-1, 2)
    starts = np.concatenate([[0], np.cumsum(sizes[:, 0], dtype=np.int64)]).tolist()
    unpack = zstandard.ZstdDecompressor().decompress
    places = json.loads(unpack(data[starts[-2] + 8:starts[-1]]))
    frame, unpacked = None, b""
    for place, (page_id, number, offset) in enumerate(places):
        if wanted is not None and page_id not in wanted:
            continue
        if number != frame:
            frame, unpacked = number, unpack(data[starts[number]:starts[number + 1]])
        following = places[place + 1] if place + 1 < len(places) else (None, None, None)
        yield page_id, unpacked[offset:following[2] if following[1] == number else len(unpacked)]


def read_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """WARC headers, HTTP head and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, http, payload


def write_archive(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 1000,
                  bundle_bytes: int = BUNDLE_BYTES) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) into ``folder``.

    The payload is the html in UTF-8, empty for NULL.  Of the rows that share
    a payload of at least ``min_revisit_bytes`` bytes, those with the largest
    page_id are responses and the others revisit it; if none of them has an
    id all are responses.
    """
    rows = pages.select("page_id", "url", text_or_empty("html").alias("html")) \
        .withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("largest"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    planned = rows.join(shared, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest")).cast("string").alias("refers_to"))

    def pack(batches):
        bundle = Bundle()
        for found in batches:
            for page_id, url, html, digest, other in found.itertuples(index=False):
                number = None if page_id is None else int(page_id)
                bundle.add(number, record(number, url, html.encode("utf-8", "replace"), digest, date,
                                          None if other is None else int(other)))
                if bundle.packed >= bundle_bytes:
                    yield pd.DataFrame({"data": [bundle.to_bytes()[:-1]]})
                    bundle = Bundle()
        if bundle.places:
            yield pd.DataFrame({"data": [bundle.to_bytes()[:-1]]})

    # Every bundle ends with the last byte of the seek table's end mark.
    write_binary(planned.withColumn("page_id", F.col("page_id").cast("string")).mapInPandas(pack, "data binary"),
                 "data", folder, TABLE_END.to_bytes(4, "little")[-1:], one_file_per_row=True)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive folder, one row each.

    page_id, url, payload_bytes and payload_digest (both of the full
    payload), record_type, refers_to, and the payload (NULL for revisits).
    """
    def unpack(batches):
        for bundles in batches:
            for data in bundles["content"]:
                rows = []
                for page_id, found in read_bundle(data):
                    headers, http, payload = read_record(found)
                    revisit = headers["WARC-Type"] == "revisit"
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload of page {page_id}")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    other = headers["WARC-Refers-To"][10:-1] if revisit else None
                    rows.append((None if page_id is None else str(page_id), headers["WARC-Target-URI"], length, digest,
                                 headers["WARC-Type"], other, None if revisit else payload))
                yield pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type",
                                                  "refers_to", "payload"])

    found = read_binary(spark, folder).select("content").mapInPandas(
        unpack, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, "
                "refers_to string, payload binary")
    return found.withColumns({"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")})
