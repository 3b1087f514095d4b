"""Archives as other programs write them."""

import base64
import hashlib
import struct

import pytest
import zstandard

from faultline.llm.warc import parse_record, read_archives, read_records

PAGE = b"<p>made-up page</p>" * 20


def record(kind="response", version="1.1", block=None, **fields):
    block = b"HTTP/1.1 200 OK\r\nContent-Length:%d\r\n\r\n" % len(PAGE) + PAGE if block is None else block
    fields = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:12>", "WARC-Date": "2026-01-01T00:00:00Z", "Content-Length": len(block),
              "Content-Type": "application/http; msgtype=response"} | {k.replace("_", "-"): v for k, v in fields.items()}
    return f"WARC/{version}\r\n".encode() + b"".join(f"{k}: {v}\r\n".encode() for k, v in fields.items()) + b"\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_streamed_frames_and_compressed_dictionaries(spark, tmp_path, packed):
    dictionary = zstandard.train_dictionary(2000, [record(WARC_Target_URI=f"https://example.org/{i}") for i in range(200)])
    data = zstandard.ZstdCompressor().compress(dictionary.as_bytes()) if packed else dictionary.as_bytes()
    info = record("warcinfo", "1.0", b"software: made-up crawler\r\n", Content_Type="application/warc-fields")
    archive = struct.pack("<II", 0x184D2A5D, len(data)) + data
    for one in (info, record(version="1.0")):
        stream = zstandard.ZstdCompressor(dict_data=dictionary).compressobj()  # does not state the size
        archive += stream.compress(one) + stream.flush()
    assert list(read_records(archive)) == [info, record(version="1.0")]
    (tmp_path / "other.warc.zst").write_bytes(archive)
    rows = read_archives(spark, str(tmp_path)).collect()
    assert [(r.record_type, r.page_id, r.payload_bytes, bytes(r.payload)) for r in rows] == [
        ("warcinfo", "urn:uuid:12", 27, b"software: made-up crawler\r\n"), ("response", "urn:uuid:12", len(PAGE), PAGE)]
    assert rows[1].payload_digest == hashlib.sha1(PAGE).hexdigest()


def test_digests_are_checked_in_either_base():
    digest = hashlib.sha1(PAGE)
    for text in (base64.b32encode(digest.digest()).decode(), digest.hexdigest()):
        assert parse_record(record(WARC_Payload_Digest=f"sha1:{text}"))["payload_digest"] == digest.hexdigest()
    with pytest.raises(ValueError, match="does not match"):
        parse_record(record(WARC_Payload_Digest="sha1:" + "0" * 40))
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n0\r\n\r\n"
    assert parse_record(record(block=chunked, WARC_Payload_Digest="sha1:" + "0" * 40))["payload"].startswith(b"2\r\nhi")
    assert parse_record(record("revisit", block=b"", WARC_Refers_To="<urn:uuid:11>"))["refers_to"] == "urn:uuid:11"
