"""The digests that the corpus jobs return, against plain Python over the same small tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from faultline.llm import queries
from tests.llm.corpus import documents, lower, make_texts

BLANKS = " \t\n\r\x0b\x0c"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Each id once, as in a corpus with unique ids."""
    return dict((i, t) for i, t in make_texts(seed=3) if i is not None)


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    documents(spark, list(texts.items())).write.parquet(f"{root}/documents.parquet")
    items = [(i, " ".join((text or "").split()[3:18])) for i, text in list(texts.items())[:40]]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    pages = [(i, "https://Example.org/en", "long page " * 150 if i % 4 == 0 else None if i == 5 else f"<p>{i}é") for i in range(30)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def rows(table, *columns):
    return {r[0]: tuple(r)[1:] for r in table.select(*columns).collect()}


def test_repeated_lines(spark, folder, texts):
    found_in = Counter(key for t in texts.values() for key in {lower(line.strip(BLANKS)) for line in (t or "").split("\n")} - {""})
    expected = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if found_in[lower(line.strip(BLANKS))] < 10]
        expected[i] = len(lines), len(lines) - len(kept), sha256("\n".join(kept))
    assert any(dropped for _, dropped, _ in expected.values())
    assert rows(queries.repeated_lines(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_repeated_strings(spark, folder, texts):
    first = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p:p + 50], i)
    expected = {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < i:
                gone[p:p + 50] = [True] * 50
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        expected[i] = len(data), sum(gone), spans, sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g))
    assert rows(queries.repeated_strings(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_near_duplicate_groups(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lower(text or ""))
        sets[i] = {tuple(words[p:p + 5]) for p in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert len(set(root.values())) < len(root)
    assert rows(queries.near_duplicate_groups(spark, folder), "doc_id", "n_shingles", "component_id") == {i: (len(sets[i]), root[i]) for i in sets}


def test_benchmark_overlap_counts(spark, folder, texts):
    found = rows(queries.benchmark_overlap(spark, folder), "doc_id", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found.keys() == texts.keys()
    assert any(hit for hit, *_ in found.values())
    for hit, items, digest, contaminated in found.values():
        assert contaminated == (hit > 0) == (items > 0)
        assert (digest == sha256("")) == (items == 0)


def test_shard_plan(spark, folder, texts):
    plan = rows(queries.shard_plan(spark, folder), "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
    slots = defaultdict(list)
    for i, (size, crc, shard, slot, grown) in plan.items():
        data = (texts[i] or "").encode()
        assert (size, crc) == (len(data) + 1, zlib.crc32(data)) and grown in (shard, 8)
        slots[shard].append(slot)
    assert plan.keys() == texts.keys()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_archive_round_trip(spark, folder):
    got = rows(queries.archive_round_trip(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    for i in range(30):
        html = ("long page " * 150 if i % 4 == 0 else "" if i == 5 else f"<p>{i}é").encode()
        revisit = i % 4 == 0 and i != 28
        assert got[i] == (len(html), hashlib.sha1(html).hexdigest(), "revisit" if revisit else "response", 28 if revisit else None)


def test_secret_counts_are_of_each_kind(spark, tmp_path):
    """All credentials here are made up for this test."""
    access, digits, assigned = "AKIA" + "TESTONLY" * 2, "deadbeef" * 3, "token=abcdefghijklmn"
    found = {
        1: ("", (0, 0, 0), ""), 2: (access, (0, 1, 0), "access:0:20"), 3: (digits, (0, 0, 1), "hex:0:24"),
        4: (f"{digits} {digits} {assigned} {access}", (1, 1, 2), "hex:0:24,hex:25:49,assign:50:70,access:71:91"),
    }
    documents(spark, [(i, text) for i, (text, _, _) in found.items()]).write.parquet(f"{tmp_path}/documents.parquet")
    got = rows(queries.secret_spans(spark, str(tmp_path)), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert got == {i: (*counts, sha256(spans)) for i, (_, counts, spans) in found.items()}
