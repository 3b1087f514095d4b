"""Quality rules: drop documents whose characters and common words are spread unlike any known language.

For each document two histograms are taken: its characters by class and its
words by membership in a list of common words. References are the same
histograms summed over all documents of a language that pass the base rules.
The Jensen-Shannon distance (base 2, so 0 to 1) to the nearest reference
decides. Short texts have noisy histograms, so each comparison has a
minimum length below which it is not made.

Null and empty texts have no words and fail the base rules. A document is
compared with the references of all languages in the table. Words are compared
only in languages with a word list; where the language is missing, that of the
nearest characters counts. Without any reference, only the base rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.text import as_bytes, window_hashes

#: The most frequent function words of each language with a reference.
COMMON_WORDS = {
    "en": "the of and to in a is that for it on was as be with by this are from at or an have not which".split(),
    "fr": "le la les de des du et en un une que est pour qui dans sur pas au par plus ne se ce il avec".split(),
    "de": "der die das und in den von zu mit ist des sich auf für nicht ein eine als auch es an dem im er".split(),
    "es": "el la los las de que y en un una por con no para es al lo como más se del su o pero ha".split(),
}

CONTINUATION, BLANK, NEWLINE, LOWER, UPPER, DIGIT, SYMBOL, PUNCTUATION, ACCENTED, OTHER_SCRIPT = range(10)


def _class_table() -> bytes:
    """The class of each byte of UTF-8; a character counts at its first byte."""
    def kind(b: int) -> int:
        if b in b" \t\r\x0b\x0c":
            return BLANK
        if b in b"#*$%&|<>":
            return SYMBOL
        for last, name in ((9, PUNCTUATION), (10, NEWLINE), (47, PUNCTUATION), (57, DIGIT), (64, PUNCTUATION), (90, UPPER),
                           (96, PUNCTUATION), (122, LOWER), (127, PUNCTUATION), (191, CONTINUATION), (203, ACCENTED)):
            if b <= last:
                return name
        return OTHER_SCRIPT
    return bytes(map(kind, range(256)))


CLASS_OF_BYTE = _class_table()
_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
_SLOT = {w.encode(): i + 1 for i, w in enumerate(_WORDS)}
N_CLASSES, N_SLOTS = 10, len(_WORDS) + 1


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    #: Characters and words from which on the histograms are compared.
    min_chars_compared: int = 200
    min_words_compared: int = 60
    max_class_distance: float = 0.22
    max_word_distance: float = 0.335


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def _repeat_words(words: list[bytes], size: int) -> int:
    """Words inside windows of ``size`` words that occur twice or more in the text."""
    # Python's own hash is enough here: it is only compared within this text.
    windows = window_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), size)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, twice))
    edges[starts] += 1
    np.subtract.at(edges, starts + size, 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _dup_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.strip()]
    return len(lines) - len(set(lines))


def measure(text: bytes, rules: QualityRules) -> tuple[tuple, np.ndarray, np.ndarray]:
    """The measures of one text, its characters by class and its words by common word (0: any other)."""
    words = text.split()
    classes = np.bincount(np.frombuffer(text.translate(CLASS_OF_BYTE), np.uint8), minlength=N_CLASSES)
    slots = np.bincount(np.fromiter((_SLOT.get(w, 0) for w in map(bytes.lower, words)), np.int64, len(words)), minlength=N_SLOTS)
    repeats = _repeat_words(words, rules.repeat_window)
    failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeat_percent * len(words)
    chars = int(classes[LOWER:].sum())
    return (len(words), chars, int(classes[SYMBOL]), _dup_lines(text), repeats, failed), classes[1:], slots


def language_references(docs: DataFrame, text: str, lang: str, rules: QualityRules) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Histograms by language, summed over all documents that pass the base rules.

    The result is some hundred numbers for each language.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                measures, classes, slots = measure(value, rules)
                if not measures[-1]:
                    sums[name] = sums.get(name, 0) + np.concatenate([classes, slots])
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([name for name in sums for _ in range(N_CLASSES - 1 + N_SLOTS)], pa.string()),
            "slot": np.tile(np.arange(N_CLASSES - 1 + N_SLOTS), len(sums)),
            "n": np.concatenate([np.zeros(0, np.int64), *sums.values()]),
        })

    known = docs.where(F.col(lang).isNotNull()).select(text, lang)
    rows = known.mapInArrow(totals, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).collect()
    found: dict[str, np.ndarray] = {}
    for row in rows:
        found.setdefault(row.lang, np.zeros(N_CLASSES - 1 + N_SLOTS))[row.slot] = row.n
    return {name: (v[:N_CLASSES - 1], v[N_CLASSES - 1:]) for name, v in found.items()}


def jensen_shannon(a: np.ndarray, b: np.ndarray) -> float:
    """Distance of two histograms: 0 if in the same proportions, 1 if they share nothing."""
    p, q = a / a.sum(), b / b.sum()
    mean = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = np.where(p > 0, p * np.log2(p / mean), 0).sum() + np.where(q > 0, q * np.log2(q / mean), 0).sum()
    return float(np.sqrt(max(0.0, spread / 2)))


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", into: str = "quality",
                  rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` with a struct column ``into`` (replaced if it exists).

    Its fields are the measures, ``base_failed``, the distances to the nearest
    reference (null where they are not compared) and ``kept``.
    """
    references = language_references(docs, text, lang, rules)
    by_words = [words for name, (_, words) in references.items() if name in COMMON_WORDS]

    @F.arrow_udf(f"struct<{MEASURES.replace(' ', ':').replace(',:', ', ')}, class_distance:double, word_distance:double, kept:boolean>")
    def verdict(column: pa.Array, languages: pa.Array) -> pa.Array:
        rows = []
        for value, language in zip(as_bytes(column), languages.to_pylist(), strict=True):
            measures, classes, slots = measure(value, rules)
            by_class = by_word = None
            long, wordy = measures[1] >= rules.min_chars_compared, measures[0] >= rules.min_words_compared
            if references and (long or wordy and language is None):
                distance, nearest = min((jensen_shannon(classes, c), name) for name, (c, _) in references.items())
                by_class = distance if long else None
                language = nearest if language is None else language
            if by_words and wordy and language in COMMON_WORDS:
                by_word = min(jensen_shannon(slots, w) for w in by_words)
            kept = not measures[-1] and (by_class or 0) <= rules.max_class_distance and (by_word or 0) <= rules.max_word_distance
            rows.append((*measures, by_class, by_word, kept))
        names = [field.split()[0] for field in MEASURES.split(", ")] + ["class_distance", "word_distance", "kept"]
        types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return docs.withColumn(into, verdict(F.col(text), F.col(lang)))
