"""Runs of repeated words against a search by definition."""

import random

import pytest

from faultline.llm.periodic import collapse_runs, find_runs
from tests.llm.corpus import documents, make_texts


def runs_by_definition(words, min_length=24):
    """Every stretch with each lag, kept where no smaller period fits it."""
    found = []
    for lag in range(1, len(words) // 3 + 1):
        same = [words[i] == words[i + lag] for i in range(len(words) - lag)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                run = words[start:i + lag]
                if len(run) >= max(min_length, 3 * lag) and not any(run[p:] == run[:-p] for p in range(1, lag)):
                    found.append((start, len(run), lag))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def make_repetitive(rng):
    """Made-up words in loops of any length, broken off anywhere, between random ones."""
    kinds, words = rng.choice([1, 2, 3, 50]), []
    for _ in range(rng.randint(0, 5)):
        loop = [b"w%d" % rng.randint(0, kinds) for _ in range(rng.randint(1, rng.choice([3, 12, 70])))]
        words += [loop[i % len(loop)] for i in range(rng.randint(0, 5 * len(loop)))]
        words += [b"w%d" % rng.randint(0, kinds) for _ in range(rng.randint(0, 20))]
    return words


@pytest.mark.parametrize("min_length", [24, 5])
def test_runs_match_their_definition(min_length):
    rng = random.Random(min_length)
    for _ in range(30):
        texts = [make_repetitive(rng) for _ in range(6)]
        assert find_runs(texts, min_length) == [runs_by_definition(words, min_length) for words in texts]


def test_a_long_text_of_two_nested_periods():
    inner = [b"a", b"b"] * 20 + [b"c"]
    words = inner * 400
    runs = find_runs([words, [b"x"]])[0]
    assert (0, len(words), 41) in runs
    assert len(runs) == 401
    assert {r[2] for r in runs} == {2, 41}


def test_documents_keep_their_columns_and_lose_repetitions(spark):
    rows = make_texts() + [(900, "one two three " * 9 + "end"), (901, "ü\tß\n" * 12), (902, None), (903, "")]
    found = collapse_runs(documents(spark, rows), into="n").select("doc_id", "text", "key", "n.*").collect()
    assert len(found) == len(rows)
    for row in found:
        words = (row.text or "").encode().split()
        runs = runs_by_definition(words) if len(words) < 1000 else [tuple(r) for r in row.runs]
        assert [tuple(r) for r in row.runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in repeated).decode()
        assert row.key == "y"
    by_id = {r.doc_id: r.collapsed for r in found}
    assert (by_id[900], by_id[901], by_id[902], by_id[903]) == ("one two three end", "ü ß", "", "")


def test_no_documents(spark):
    assert collapse_runs(documents(spark, [])).select("periodic.runs", "periodic.collapsed").collect() == []
