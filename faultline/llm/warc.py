"""WARC archives in Zstandard: one frame per record, with a dictionary in the leading skippable frame.

Pages are written as ``response`` records. Of pages with equal payloads of
at least ``min_revisit`` bytes, the one with the largest id is a response;
the others are ``revisit`` records that name it and carry no payload.

Archives are written by Spark's own text writer, so they reach any storage
that Spark does and a failed task leaves no half archive. The writer needs
a separator between rows: an empty skippable frame, which every Zstandard
reader passes over.

The reader walks the frames of a file, decodes each with the file's
dictionary and checks version line, named fields and lengths. It also takes
archives of other writers: versions 1.0 and 1.1, compressed dictionaries, frames
that do not state their size, digests in base 32, and records that hold no HTTP
message, whose whole block is the payload. A null
payload is empty and a null URL is left out of the record; repeated rows
are written and read as often as they occur. A damaged record raises an
error that names it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.text import as_bytes

SKIPPABLE, DICTIONARY_FRAME, FRAME = 0x184D2A50, 0x184D2A5D, 0xFD2FB528
#: An empty skippable frame; all of its bytes are ASCII.
SEPARATOR = struct.pack("<II", SKIPPABLE, 0).decode("ascii")
#: The dictionary is trained on the starts of so many pages.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 8_000, 32_768
ARCHIVE_BYTES = 32_000_000
CRLF = b"\r\n"


def train_dictionary(pages: DataFrame, html: str) -> bytes:
    """A compression dictionary from a few pages; empty if they are too few. It affects size only."""
    sample = [r[0].encode() for r in pages.where(F.length(html) > 0).select(F.substring(html, 1, SAMPLE_CHARS)).limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _named(fields: dict[str, object]) -> bytes:
    return b"".join(f"{k}: {v}".encode() + CRLF for k, v in fields.items() if v is not None) + CRLF


def build_record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One record. Line breaks and blanks in the URL are percent-encoded."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK" + CRLF + _named({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block += b"" if revisit else payload
    return b"WARC/1.1" + CRLF + _named({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + CRLF + CRLF


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit: int = 1000, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write all pages to archives of about ``archive_bytes`` of payload under the new folder ``path``.

    Pages without an id are never referred to: they are responses, or
    revisits of a page with one.
    """
    dictionary = train_dictionary(pages, html)
    content = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), content.alias("html"), F.sha1(content).alias("digest"))
    long_enough = F.octet_length("html") >= min_revisit
    owners = rows.where(long_enough).groupBy("digest").agg(F.max("id").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(long_enough & ~F.col("id").eqNullSafe(F.col("owner")), F.col("owner"))
    rows = rows.join(owners, "digest", "left").select("id", "url", "html", "digest", refers_to.alias("refers_to"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        name, number, written = "", 0, archive_bytes
        for batch in batches:
            names, numbers, frames = [], [], []
            ids, urls, _, digests, owners = (c.to_pylist() if i != 2 else None for i, c in enumerate(batch.columns))
            for i, payload in enumerate(as_bytes(batch.column(2))):
                if written >= archive_bytes:
                    name, number, written = uuid.uuid4().hex, 0, 0
                    names.append(name)
                    numbers.append(number)
                    frames.append(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                number += 1
                names.append(name)
                numbers.append(number)
                frames.append(compressor.compress(build_record(ids[i], urls[i], payload, digests[i], owners[i], date)))
                written += len(payload)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(numbers, pa.int64()), pa.array(frames, pa.binary())], ["archive", "number", "frame"])

    frames = rows.mapInArrow(archive, "archive string, number long, frame binary").sortWithinPartitions("archive", "number")
    frames.select("archive", F.col("frame").cast("string")).write.partitionBy("archive").option("lineSep", SEPARATOR).text(path)


def frame_end(data: memoryview, at: int) -> int:
    """Where the frame that starts at ``at`` ends, by its block headers."""
    parameters = zstandard.get_frame_parameters(data[at:at + 18])
    at += zstandard.frame_header_size(data[at:at + 18])
    last = False
    while not last:
        header = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = bool(header & 1), header >> 1 & 3, header >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * parameters.has_checksum


def read_records(data: bytes) -> Iterator[bytes]:
    """The records of an archive."""
    view, at, decompressor = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic == FRAME:
            end = frame_end(view, at)
            yield decompressor.decompressobj().decompress(view[at:end])
            at = end
        elif magic & 0xFFFFFFF0 == SKIPPABLE:
            if at == 0 and magic == DICTIONARY_FRAME and size:
                dictionary = data[8:8 + size]
                if struct.unpack_from("<I", dictionary)[0] == FRAME:
                    dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
        else:
            raise ValueError(f"no Zstandard frame at byte {at}")


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode(errors="replace").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _sha1_digest(labelled: str | None) -> str | None:
    """The hexadecimal form of ``sha1:`` and a digest in base 16 or 32; null for other algorithms."""
    algorithm, _, value = (labelled or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def parse_record(record: bytes) -> dict:
    """A record's fields, checked: version, required fields, lengths and the payload's digest if it has one.

    A payload that was sent in chunks is returned as sent, and not checked.
    """
    head, _, rest = record.partition(CRLF + CRLF)
    version, fields = _fields(head)
    name = fields.get("warc-record-id", "?")
    if version not in ("WARC/1.0", "WARC/1.1") or not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys():
        raise ValueError(f"record {name}: bad version or missing field")
    if len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(CRLF + CRLF):
        raise ValueError(f"record {name}: wrong length")
    http, payload, kind = {}, rest[:-4], fields["warc-type"]
    if fields.get("content-type", "").startswith("application/http"):
        message, _, payload = payload.partition(CRLF + CRLF)
        http = _fields(message)[1]
    length = int(http.get("content-length", len(payload)))
    digest = _sha1_digest(fields.get("warc-payload-digest"))
    if kind != "revisit":
        found = hashlib.sha1(payload).hexdigest()
        if "transfer-encoding" not in http and (len(payload) != length or digest not in (None, found)):
            raise ValueError(f"record {name}: payload does not match its length and digest")
        digest = digest or found
    page = lambda field: (fields.get(field) or "").removeprefix("<").removesuffix(">").removeprefix("urn:page:") or None
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
            "payload_bytes": length, "payload_digest": digest, "refers_to": page("warc-refers-to"), "payload": payload}


RECORD = "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row per record of all archives under ``path``. Ids are strings; a revisit has an empty payload."""
    names = [f.split()[0] for f in RECORD.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for record in read_records(data.as_py()):
                    row = parse_record(record)
                    size += len(row["payload"])
                    if not with_payload:
                        row["payload"] = None
                    rows.append(row)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n in names])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(parse, RECORD)
