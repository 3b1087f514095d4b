"""Duplicate removal against plain comparisons of everything with everything."""

import re
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest

from faultline.llm import near_duplicates, substrings
from faultline.llm.lines import _keys_of, drop_repeated_lines
from faultline.llm.near_duplicates import _describe_sets, keep_one_of_each, link_near_duplicates
from faultline.llm.substrings import remove_repeated_strings
from tests.llm.corpus import as_set, documents, lower, make_texts


@pytest.mark.parametrize("keep_first", [False, True])
def test_lines_in_many_documents_go(spark, keep_first):
    rows = make_texts()
    docs = documents(spark, rows)
    key = lambda line: lower(line.strip(" \t\n\r\x0b\x0c"))
    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")} - {""}:
            holders[k].append((doc_id is not None, doc_id or 0))
    gone = {k for k, ids in holders.items() if len(ids) >= 10}
    assert gone
    expected = []
    for doc_id, text in rows:
        lines, kept, seen = (text or "").split("\n"), [], set()
        for line in lines:
            k = key(line)
            first = keep_first and k in gone and k not in seen and min(holders[k]) == (doc_id is not None, doc_id or 0)
            seen.add(k)
            if k not in gone or first:
                kept.append(line)
        expected.append((doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = drop_repeated_lines(docs, min_docs=10, keep_first=keep_first, into="n", filter_bits=1 << 16)
    assert set(found.columns) == set(docs.columns)
    assert as_set(found.select("doc_id", "text", "n.n_lines", "n.n_dropped").collect()) == as_set(expected)


def test_a_full_filter_changes_nothing(spark):
    docs = documents(spark)
    small, large = (drop_repeated_lines(docs, filter_bits=bits).select("doc_id", "text").collect() for bits in (8, 1 << 20))
    assert as_set(small) == as_set(large)


@pytest.mark.parametrize("most_runs", [10_000, 1])
def test_strings_of_earlier_documents_go(spark, monkeypatch, most_runs):
    monkeypatch.setattr(substrings, "MAX_RUNS_PER_ANCHOR", most_runs)
    rows = make_texts()
    first: dict[bytes, float] = {}
    texts = [(float("inf") if i is None else i, i, (t or "").encode()) for i, t in rows]
    for order, _, data in texts:
        for p in range(len(data) - 49):
            first[data[p:p + 50]] = min(order, first.get(data[p:p + 50], float("inf")))
    expected = []
    for order, doc_id, data in texts:
        covered = [False] * len(data)
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < order:
                covered[p:p + 50] = [True] * 50
        spans = len(re.findall("1+", "".join("01"[c] for c in covered)))
        expected.append((doc_id, sum(covered), spans, bytes(b for b, c in zip(data, covered, strict=True) if not c)))
    found = remove_repeated_strings(documents(spark, rows), into="n").selectExpr("doc_id", "n.n_removed", "size(n.spans)", "n.kept").collect()
    assert sum(e[1] for e in expected) > 1000
    assert as_set((i, n, s, bytes(k)) for i, n, s, k in found) == as_set(expected)


def expected_groups(rows):
    """The set of each text, its group, and the smallest id of each group."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows, strict=True):
        smallest[g] += [] if doc_id is None else [doc_id]
    return sets, group, {g: min(ids, default=None) for g, ids in smallest.items()}


def expected_components(rows):
    sets, group, smallest = expected_groups(rows)
    return [(doc_id, len(s), smallest[g]) for g, s, (doc_id, _) in zip(group, sets, rows, strict=True)]


def test_near_duplicates_match_all_pairs(spark):
    rows = make_texts()
    found = link_near_duplicates(documents(spark, rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert as_set(found) == as_set(expected_components(rows))


def test_chains_and_hot_groups_are_linked(spark):
    """A chain of texts, each similar to the next only, and many variants of one text."""
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[i * 6:i * 6 + 60])) for i in range(40)]
    base = [f"v{i}" for i in range(80)]
    for i in range(150):
        variant = list(base)
        variant[i % 70] = f"other{i}"
        variant[(i * 7) % 70] = f"more{i}"
        rows.append((1000 + i, " ".join(variant)))
    found = link_near_duplicates(documents(spark, rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert as_set(found) == as_set(expected_components(rows))


def test_copies_share_their_signatures(spark):
    """However many copies a text has, it is in each signature once, also if another text quotes half of it."""
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words)) for i in range(200)] + [(200 + i, " ".join(words[:30] + [f"{i}x{k}" for k in range(30)])) for i in range(3)]
    groups = near_duplicates._Join(documents(spark, rows), "doc_id", "text", 5, 75).groups().where("signature is not null")
    assert groups.count() > 0
    assert groups.groupBy("signature", "node").count().where("count > 1").isEmpty()


def test_one_document_of_each_group_stays(spark):
    rows = make_texts()
    docs = documents(spark, rows)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert as_set(kept.select("doc_id").collect()) == as_set((i,) for i in expected_groups(rows)[2].values())


def test_different_texts_without_an_id_or_under_one_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (7, texts[2]), (5, texts[3]), (5, texts[4]), (5, texts[4]), (6, texts[4]),
            (None, texts[5] + " more"), (None, texts[5]), (None, None), (None, None), (5, " "), (5, " ")]
    kept = [(i, (t or "").removesuffix(" more")) for i, t in keep_one_of_each(documents(spark, rows)).select("doc_id", "text").collect()]
    expected = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (5, texts[3]), (5, texts[4]), (None, texts[5]), (None, ""), (None, ""), (5, " "), (5, " ")]
    assert as_set(kept) == as_set(expected)


def test_empty_tables(spark):
    docs = documents(spark, [])
    for result in (drop_repeated_lines(docs), remove_repeated_strings(docs), link_near_duplicates(docs), keep_one_of_each(docs)):
        assert result.count() == 0


@pytest.mark.parametrize("step", ["sets", "lines"])
def test_large_batches_take_little_memory_beside_their_own(step):
    # Made-up texts of 400 words in lines of ten.
    texts = ["\n".join(" ".join(f"w{(i * 7919 + j * 104729) % 99991}" for j in range(k, k + 10)) for k in range(0, 400, 10)) for i in range(4000)]
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], ["id", "hash", "text"])
    del texts
    tracemalloc.start()
    try:
        if step == "sets":
            rows = sum(len(part) for part in _describe_sets(5)(iter([batch])))
            assert rows >= len(batch)
        else:
            keys = sum(map(len, _keys_of(batch.select(["text"]))))
            assert keys == 40 * len(batch)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < (40 << 20 if step == "sets" else 8 << 20)
