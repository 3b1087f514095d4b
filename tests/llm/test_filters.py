"""Filters on documents, pages and credentials."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import decontaminate
from faultline.llm.decontaminate import find_overlaps
from faultline.llm.quality import COMMON_WORDS, QualityRules, jensen_shannon, judge_quality
from faultline.llm.secrets import describe_spans, scan_secrets
from faultline.llm.urls import UrlRule, filter_urls, host_rule, path_rule, split_url
from tests.llm.corpus import as_set, documents, lower, make_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("block_bytes", [8_000_000, 400])
def test_overlaps_match_a_search_for_every_window(spark, block_bytes):
    rows = make_texts()
    words = lambda text: WORD.findall(lower(text or ""))
    texts = [t for _, t in rows if t and len(words(t)) > 30]
    items = [(i, " - ".join(words(t)[5:5 + n]).upper() if i % 2 else " ".join(words(t)[5:5 + n])) for i, (t, n) in enumerate(zip(texts, [25, 10, 9, 3, 2, 1, 14, 30] * 3, strict=False))]
    items += [(None, " ".join(words(texts[30])[:12])), (77, None), (78, "- !"), (79, "zzz " * 12), (3, " ".join(words(texts[31])[:11]))]
    expected = []
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            for window in {tuple(v[s:s + 10]) for s in range(max(1, len(v) - 9))} if v else ():
                for p in range(len(w) - len(window) + 1):
                    if tuple(w[p:p + len(window)]) == window:
                        hit |= set(range(p, p + len(window)))
                        found |= {str(item_id)} if item_id is not None else set()
        expected.append((doc_id, len(w), len(hit), sorted(found)))
    result = find_overlaps(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), into="n", block_bytes=block_bytes)
    assert as_set(result.select("doc_id", "n.n_words", "n.n_hit", "n.items").collect()) == as_set(expected)


def test_repeated_items_are_held_once(spark, monkeypatch):
    held = []

    class Block(decontaminate.ItemBlock):
        def __init__(self, items, window):
            held.extend(items)
            super().__init__(items, window)

    monkeypatch.setattr(decontaminate, "ItemBlock", Block)
    items = spark.createDataFrame([(1, "one two three")] * 500 + [(2, "one two three")], "item_id long, text string")
    found = find_overlaps(documents(spark, [(0, "zero one two three four")]), items).select("overlap.n_hit", "overlap.items").collect()
    assert as_set(found) == as_set([(3, ["1", "2"])])
    assert sorted(held) == [("1", b"one two three"), ("2", b"one two three")]


def test_overlaps_without_items_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_overlaps(documents(spark), none).where("overlap.n_hit > 0").count() == 0
    assert find_overlaps(documents(spark, []), none).count() == 0


def test_quality_measures(spark):
    rows = make_texts()
    expected = []
    for doc_id, text in rows:
        text = text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 400 else set()
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    found = judge_quality(documents(spark, rows), into="n")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert as_set(found.select("doc_id", *[f"n.{c}" for c in names]).collect()) == as_set(expected)
    assert found.where("n.base_failed and n.kept").count() == 0
    assert judge_quality(documents(spark, [])).count() == 0


def test_quality_on_held_out_texts(spark):
    """References come from made-up prose; other prose is kept, symbol noise and word lists are not."""
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 9))) for _ in range(500)]

    def prose(lang: str) -> str:
        return " ".join((rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.45 else rng.choice(names)) + rng.choice(["", "", "", "", ".", ","]) for _ in range(200))

    def noise(_: str) -> str:
        return " ".join(rng.choice(names) + rng.choice(["###", "|", "$%", "9137"]) for _ in range(200))

    rows = [(i, prose(lang), lang) for i, lang in enumerate(list(COMMON_WORDS) * 30)]
    rows += [(1000 + i, prose(lang), None) for i, lang in enumerate(list(COMMON_WORDS) * 10)]
    rows += [(2000 + i, noise(lang), None) for i, lang in enumerate(list(COMMON_WORDS) * 10)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    kept = {r.doc_id for r in found.where("quality.kept").collect()}
    assert {i for i in range(1000, 1040)} <= kept
    assert not any(i >= 2000 for i in kept)


def test_clean_texts_in_other_languages_stay(spark):
    """Made-up prose in scripts and languages without a word list."""
    rng = random.Random(5)

    def prose(letters: str, common: list[str]) -> str:
        return " ".join(rng.choice(common) if common and rng.random() < 0.45 else "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(200))

    kinds = {"en": ("abcdefghilmnorstu", COMMON_WORDS["en"]), "ru": ("абвгдежзиклмнопрст", []), "el": ("αβγδεζηθικλμνοπρστ", []), "it": ("abcdefghilmnoprstu", [])}
    rows = [(i, prose(*kinds[lang]), lang) for i, lang in enumerate(list(kinds) * 10)] + [(100, prose(*kinds["ru"]), None)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert found.where("not quality.kept").count() == 0


def test_jensen_shannon_bounds():
    assert jensen_shannon(np.array([3, 1, 0]), np.array([6, 2, 0])) == 0
    assert jensen_shannon(np.array([1, 0]), np.array([0, 5])) == 1
    assert QualityRules().max_class_distance < 1


def test_urls(spark):
    rules = [host_rule("org/", "allow"), host_rule("example.org/es/", "block"), host_rule("example.org/en/1", "block"), path_rule("login"),
             UrlRule("ads", r"/banner[0-9]+\.", ("gif",), "block")]
    cases = {
        "http://a.example.org/es/x": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://EXAMPLE.org/en/12?x=1": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://x.org#a/b": ("x.org", "", None, "allow"),
        "https://x.com/login": ("x.com", "/login", None, "block"),
        "https://x.org/login": ("x.org", "/login", "org/", "allow"),
        "https://x.com/logins": ("x.com", "/logins", None, "allow"),
        "https://x.com/banner12.gif": ("x.com", "/banner12.gif", None, "block"),
        "no scheme.org/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1) for u in [*cases, "http://x.org#a/b"]], "url string, rule int")
    found = filter_urls(pages, rules, into="rule").select("url", "rule.*").collect()
    assert as_set(found) == as_set([(u, *v) for u, v in cases.items()] + [("http://x.org#a/b", *cases["http://x.org#a/b"])])
    assert split_url("a://É.Org:80/p?q") == ("É.org:80", "/p")


# All credentials below are made up for these tests.
ACCESS, SECRET = "AKIA" + "TESTONLY" * 2, "abcdEFGH01" * 4
CREDENTIALS = [
    "password = 'hunter2hunter2' and token:short, API_KEY=\"a.b-c=d/e+f_12\"",
    "token=secret: abcdefghijklmnop", "secret=token=abcdefghijkl é\u2028 passwd :  0123456789ab", f"x{ACCESS}y AKIA123 AKIAAKIA{'Z' * 12}",
    "é\U0001F600 deadbeefdeadbeef00 feedfacefeedfac", f"{ACCESS} {SECRET} https://db.example.com/x", f"{SECRET} https://db.example.com/x",
    f"{ACCESS} {'. ' * 500} {SECRET} https://db.example.com/x", "password=" + "k" * 5000, None, "", "abc",
]


def expected_spans(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_secret_scans_grow_with_the_number_of_matches(spark):
    """Made-up hexadecimal runs: a text of a megabyte with tens of thousands of them."""
    def seconds(count):
        text = " ".join("%020x" % i for i in range(count))
        began = time.monotonic()
        row = scan_secrets(documents(spark, [(1, text)])).first()
        took = time.monotonic() - began
        assert [(s.start, s.end) for s in row.spans] == [(21 * i, 21 * i + 20) for i in range(count)]
        return took

    seconds(10)
    assert seconds(48_000) < 4 * max(1, seconds(24_000))


def test_secrets(spark):
    rows = [*enumerate(CREDENTIALS), (0, CREDENTIALS[0]), (None, CREDENTIALS[3])]
    found = scan_secrets(documents(spark, rows))
    base = found.select("doc_id", describe_spans(F.filter("spans", lambda s: s["kind"] < 3))).collect()
    assert as_set(base) == as_set((i, expected_spans(t or "")) for i, t in rows)
    weak = {r.doc_id: r.s for r in found.select("doc_id", describe_spans(F.filter("spans", lambda s: s["kind"] > 2)).alias("s")).where("s != ''").collect()}
    assert weak == {5: "secret:21:61,endpoint:62:86"}, "weak parts count only together and within the scope"
    assert scan_secrets(documents(spark, [])).count() == 0


def test_weak_parts_next_to_an_access_identifier(spark):
    url, long = "https://db.example.com/x", "abcdEFGH01" * 50
    cases = {
        f"aws_access_key_id = {ACCESS}\naws_secret_access_key = {SECRET}": [SECRET],
        f"{SECRET} {ACCESS}": [SECRET], f"{ACCESS} {url}": [], f"{SECRET} {url}": [],
        f"{ACCESS} {long} {url}": [long, url], f"{url} {long} {ACCESS}": [url, long], f"{ACCESS} {url}{'.y' * 300} {SECRET}": [f"{url}{'.y' * 300}", SECRET],
        f"{ACCESS}{'. ' * 200}{SECRET}": [SECRET], f"{ACCESS}{'. ' * 200}.{SECRET}": [],
        f"{ACCESS} {SECRET}{'. ' * 250}{url}": [SECRET], f"{SECRET}{'. ' * 250}{ACCESS} {url}": [],
    }
    found = scan_secrets(documents(spark, list(enumerate(cases)))).collect()
    texts = list(cases)
    weak = {texts[r.doc_id]: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind > 2] for r in found}
    assert {t: sorted(w) for t, w in weak.items()} == {t: sorted(w) for t, w in cases.items()}
