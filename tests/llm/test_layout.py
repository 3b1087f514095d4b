"""Sharding, packing, archives and the pipeline."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from faultline.llm.packing import pack_documents, plan_packing
from faultline.llm.sharding import assign_shards, grow, layout, shard_of
from faultline.llm.warc import build_record, parse_record, read_archives, read_records, write_archives
from faultline.session import work_dir
from tests.llm.corpus import as_set, documents, make_texts


def test_shards(spark):
    rows = make_texts()
    found = assign_shards(documents(spark, rows), layout(8), grow(layout(8), 8)).collect()
    assert as_set((r.doc_id, r.size, r.text_crc32) for r in found) == as_set((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.doc_id, r.shard) for r in found}) == len({r.doc_id for r in found})
    assert assign_shards(documents(spark, []), layout(8), layout(8)).count() == 0


def test_growth_moves_documents_to_the_new_shard_only(spark):
    ids = spark.range(20_000).select(shard_of(F.col("id"), layout(8)).alias("old"), shard_of(F.col("id"), grow(layout(8), 8)).alias("new")).toPandas()
    moved = ids[ids.old != ids.new]
    assert set(moved.new) == {8}
    assert 0.09 < len(moved) / len(ids) < 0.135
    assert ids.old.value_counts(normalize=True).between(0.11, 0.14).all()


def test_weight_changes_stay_in_their_region(spark):
    tree = layout(8)
    name, region = next(iter(tree.items()))
    rack, shards = next(iter(region.items()))
    first, (shard, weight) = next(iter(shards.items()))
    heavier = {**tree, name: {**region, rack: {**shards, first: (shard, 3 * weight)}}}
    ids = spark.range(20_000).select(shard_of(F.col("id"), tree).alias("old"), shard_of(F.col("id"), heavier).alias("new")).toPandas()
    moved = ids[ids.old != ids.new]
    assert len(moved) and set(moved.new) <= {s for r in region.values() for s, _ in r.values()}


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_is_valid_and_tight(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(100, rng.geometric(1 / rng.integers(3, 60), 2000))
    plan = plan_packing(dict(Counter(lengths.tolist())), 100)
    filled, placed = defaultdict(int), Counter()
    for length, _, count, sequence, offset in sorted(plan, key=lambda p: p[4]):
        placed[length] += count
        for s in range(sequence, sequence + count):
            assert filled[s] == offset
            filled[s] += length
    assert placed == Counter(lengths.tolist())
    assert max(filled.values()) <= 100
    large = sum(n for length, n in placed.items() if length > 50)
    assert len(filled) <= 1.03 * max(lengths.sum() / 100, large) + 1


def test_packed_documents_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), make_texts()
    rows += [(9000, "It's <|endoftext|> 3.5% of\u00a0THE e\u0301 \u0301x 'Ss don't."), (9001, "a\x85b\x1cc d\ufeff")]
    found = pack_documents(documents(spark, rows), path, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert (len(ids), zlib.crc32(r.ids), r.piece * 256) == (r.length, r.ids_crc32, r.start)
        pieces[r.doc_id].append((r.piece, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 256):
            assert (k // 256, ids[k:k + 256]) in pieces[doc_id]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_documents(documents(spark, []), path).count() == 0


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)


def test_archives_round_trip(spark):
    long, other = "<p>made-up page é</p>" * 80, "<b>another</b>" * 100
    rows = [(1, "http://a/1", long), (2, "http://a/2 3\r\nX: y", long), (3, None, long), (4, "http://a/4", "short"), (5, "http://a/5", "short"), (6, "u", None), (6, "u", None),
            (None, "http://a/n", other), (7, "é", other), (8, "", ""), (9, "z", "P*M\x18\x00\x00\x00\x00\r\n\r\n" * 200)]
    path = f"{work_dir(spark, 'warc-test')}/archives"
    write_archives(pages(spark, [(*r, "clash") for r in rows]), path, archive_bytes=2000)
    found = read_archives(spark, path).collect()
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        owner = max(i for i, _, h in rows if h == html and i is not None)
        revisit = len(data) >= 1000 and page_id != owner
        expected.append((None if page_id is None else str(page_id), "revisit" if revisit else "response", len(data), hashlib.sha1(data).hexdigest(), str(owner) if revisit else None, b"" if revisit else data))
    assert as_set((r.page_id, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, bytes(r.payload)) for r in found) == as_set(expected)


def test_archives_are_plain_zstandard(spark):
    """Another reader, which knows the dictionary but not the frames, decodes a whole file."""
    rows = [(i, f"http://a/{i}", f"<html>made-up page {i} {'text ' * (i % 50)}</html>", "") for i in range(600)]
    path = f"{work_dir(spark, 'warc-test')}/archives"
    write_archives(pages(spark, rows), path)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).collect()
    records = [r for f in files for r in read_records(bytes(f.content))]
    assert len(records) == 600 and len(files) <= 3
    data = bytes(files[0].content)
    known = zstandard.ZstdCompressionDict(data[8:8 + int.from_bytes(data[4:8], "little")])
    reader = zstandard.ZstdDecompressor(dict_data=known).stream_reader(data, read_across_frames=True)
    assert reader.read().count(b"WARC/1.1\r\n") == len(list(read_records(data)))


def test_damaged_records_are_refused():
    record = build_record(5, "http://a/", b"payload", hashlib.sha1(b"payload").hexdigest(), None, "2026-01-01T00:00:00Z")
    assert parse_record(record)["payload"] == b"payload"
    for damaged in (record[:-5], record.replace(b"payload", b"paylaod"), record.replace(b"WARC/1.1", b"WARC/9.9"), record.replace(b"WARC-Date", b"Other")):
        with pytest.raises(ValueError, match="record"):
            parse_record(damaged)
    with pytest.raises(ValueError, match="frame"):
        list(read_records(b"not an archive"))


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, sf_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
