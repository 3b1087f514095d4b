"""Vector codes against Lloyd's method with every distance computed."""

import random

import numpy as np
import pytest

from faultline.llm.queries import vector_codes
from faultline.llm.vector_codes import build_tree, compress_vectors, encode, entry_sums

SCHEMA = "vec_id long, embedding array<float>, code string, rows int"


def lloyd(vectors, parts, entries, rounds):
    numbers = np.floor(np.clip(np.array(vectors, np.float64), -32768, 32768) * 4096).astype(np.int64)
    codes, error, books = [], 0, []
    for part in np.split(numbers, parts, axis=1):
        book = part[:entries].copy()
        for _ in range(rounds):
            nearest = ((part[:, None] - book) ** 2).sum(-1).argmin(1)
            for k in set(nearest.tolist()):
                book[k] = [sum(column) // len(column) for column in part[nearest == k].T.tolist()]
        away = ((part[:, None] - book) ** 2).sum(-1)
        codes.append(away.argmin(1))
        error = error + away.min(1)
        books.append(book.tolist())
    return ["".join("%02x" % c for c in row) for row in zip(*codes, strict=True)], error.tolist(), books


@pytest.mark.parametrize("spread", [0, 1, 3, 10_000])
def test_trees_agree_with_all_distances(spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread + 1, (700, 4)) + 100 * spread * rng.integers(0, 4, (700, 1))
    entries = points[:9]
    away = ((points[:, None] - entries) ** 2).sum(-1)
    tree = build_tree(points)
    codes, errors = encode(tree, entries)
    assert codes.tolist() == away.argmin(1).tolist()
    assert errors.tolist() == away.min(1).tolist()
    expected = [[int((codes == k).sum()), *points[codes == k].sum(0).tolist()] for k in range(9)]
    assert entry_sums(tree, entries).tolist() == expected


def test_every_node_holds_its_vectors_within_its_radius():
    tree = build_tree(np.random.default_rng(3).integers(-50, 50, (500, 3)))
    for start, end, radius, first, children in tree.nodes.tolist():
        own = tree.points[start:end]
        assert ((own - own[0]) ** 2).sum(1).max() <= radius ** 2
        if children:
            below = tree.nodes[first:first + children]
            assert (below[0, 0], below[-1, 1]) == (start, end)
            assert (below[1:, 0] == below[:-1, 1]).all()


def test_codes_match_lloyds_method_on_odd_rows(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    good = [(i, [float(np.float32(x + rng.gauss(0, .1))) for x in rng.choice(centres)]) for i in range(600)]
    good += [(i, good[50][1]) for i in range(600, 900)] + [(900, [1e30] * 8), (None, good[7][1]), (50, good[50][1])]
    bad = [(-1, None), (-2, []), (-3, [None, *[1.0] * 7]), (-4, [float("nan")] * 8), (-5, [float("inf")] * 8), (901, [1.0] * 4)]
    rows = good + bad
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, v, "x", 3) for i, v in rows], SCHEMA).repartition(7)
    coded, books = compress_vectors(table, parts=4, entries=5, rounds=3, into="compressed")
    kept = sorted(good, key=lambda r: (r[0] is None, r[0]))
    codes, errors, expected_books = lloyd([v for _, v in kept], 4, 5, 3)
    assert [book.tolist() for book in books] == expected_books
    found = coded.select("vec_id", "compressed.code", "compressed.error", "rows").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((i, c, e, 3)) for (i, _), c, e in zip(kept, codes, errors, strict=True))


def test_few_or_no_vectors(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    coded, books = compress_vectors(table([(4, [1.0, 2.0]), (3, [0.0, 0.5])]), parts=2, entries=16)
    assert sorted((r.vec_id, r.compressed.code, r.compressed.error) for r in coded.collect()) == [(3, "0000", 0), (4, "0101", 0)]
    assert [book.tolist() for book in books] == [[[0], [4096]], [[2048], [8192]]]
    for rows in ([], [(1, None)]):
        assert compress_vectors(table(rows))[0].collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(table([(1, [1.0] * 3)]), parts=2)


def test_errors_are_summed_over_labels(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) for _ in range(16)], rng.choice([0, 1, None])) for i in range(300)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes(spark, str(tmp_path)).collect()
    label, totals = {i: k for i, _, k in rows}, {}
    for r in found:
        totals[label[r.vec_id]] = totals.get(label[r.vec_id], 0) + r.error
    assert len(found) == 300
    assert all(r.label_error == totals[label[r.vec_id]] for r in found)
    assert len({r.codebooks_sha256 for r in found}) == 1
