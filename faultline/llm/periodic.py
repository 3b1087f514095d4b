"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period (words that far apart are
equal) that holds at least three periods, has a minimum length and cannot be
extended on either side. Page furniture, broken scrapes and loops of a
generator look like this, whatever the length of what they repeat.

Short periods are found by comparing the words with themselves, shifted by each
lag. Longer ones are found at several scales, each for periods between
``low`` and ``span``: words are hashed in groups of ``span``, and groups that
are the least of some window are kept. Inside a run the windows repeat, so
their least groups do as well, exactly one period apart, and no equal group
lies between them. Each such pair is extended word by word in both directions.
It spans two periods at least, and the stretches of a text with two or more
periods have little overlap, so the work stays near the length of the text,
however it repeats.

Null, empty and blank texts have no words and no runs. Very long texts are
searched whole; a text is never split. Rows do not affect each other.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.text import as_bytes, chunks

#: A run holds at least this many periods; the search at several scales relies on three.
PERIODS = 3
RUN = "struct<start:long, length:long, period:long>"


def _pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each ordered pair of hashes."""
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(31)
    out += right
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def _slide(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``size`` values."""
    width, out = 1, values
    while 2 * width <= size:
        out = pick(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return pick(out[:-rest], out[rest:]) if rest else out


def _equal_stretches(words: np.ndarray, lag: int, least: int) -> zip:
    """Where ``least`` or more words in a row equal those ``lag`` further on: starts and ends."""
    same = np.zeros(len(words) - lag + 2, np.int8)
    same[1:-1] = words[lag:] == words[:-lag]
    edges = np.flatnonzero(np.diff(same))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return zip(starts[long].tolist(), ends[long].tolist(), strict=True)


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values ``a`` and ``b`` share, read in growing pieces."""
    done, size = 0, 64
    while done < min(len(a), len(b)):
        n = min(size, len(a) - done, len(b) - done)
        differ = a[done:done + n] != b[done:done + n]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + n, 2 * size
    return done


def _seeds(groups: np.ndarray, window: int, low: int, high: int) -> list[tuple[int, int]]:
    """Pairs of equal neighbouring window minima, ``low`` < distance <= ``high``, as (distance, place)."""
    least = np.pad(_slide(np.minimum, groups, window), window - 1)
    places = np.flatnonzero(_slide(np.maximum, least, window) == groups)
    places = places[np.argsort(groups[places], kind="stable")]
    apart = np.diff(places)
    pairs = np.flatnonzero((groups[places[1:]] == groups[places[:-1]]) & (apart > low) & (apart <= high))
    return sorted(zip(apart[pairs].tolist(), places[pairs].tolist(), strict=True))


def find_runs(texts: list[list[bytes]], min_length: int = 24) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words: (start, length, period) by start, then period."""
    number = count().__next__
    numbers: dict[bytes, int] = {}
    by_length = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    # A number of its own after each text keeps runs from crossing texts.
    parts = []
    for i in by_length:
        parts.append(np.fromiter((numbers[w] if w in numbers else numbers.setdefault(w, number()) for w in texts[i]), np.int64, len(texts[i])))
        parts.append(np.array([number()]))
    words = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    lengths = np.array([len(texts[i]) for i in by_length], np.int64)
    ends = np.cumsum(lengths + 1)
    periods: dict[tuple[int, int], int] = {}

    def keep(start: int, length: int, period: int) -> None:
        # Of several periods of one stretch, the smallest counts.
        periods[start, length] = min(period, periods.get((start, length), period))

    def long_enough(n: int) -> int:
        """The words up to the last text of ``n`` words or more; longer texts come first."""
        texts_left = int(np.searchsorted(-lengths, -n, "right"))
        return int(ends[texts_left - 1]) if texts_left else 0

    low = max(1, min_length // PERIODS)
    searched = words[:long_enough(min_length)]
    for lag in range(1, min(low + 1, len(searched))):
        for start, end in _equal_stretches(searched, lag, max(min_length, PERIODS * lag) - lag):
            keep(start, end - start + lag, lag)

    hashes, width = _pair_hashes(words.view(np.uint64), words.view(np.uint64)), 1
    while n := long_enough(max(min_length, PERIODS * (low + 1))):
        span = max(low + 1, low * 3 // 2)
        hashes = hashes[:n]
        while 2 * width <= span:
            hashes = _pair_hashes(hashes[:-width], hashes[width:])
            width *= 2
        groups = _pair_hashes(hashes[:n - span + 1], hashes[span - width:n - width + 1])
        reached = (0, 0)
        for period, place in _seeds(groups, 2 * low + 3 - span, low, span):
            if (period, place) < reached:
                continue
            ahead = _equal_ahead(words[place:n - period], words[place + period:n])
            behind = _equal_ahead(words[:place][::-1], words[period:place + period][::-1])
            reached = (period, place + ahead)
            if ahead + behind + period >= max(min_length, PERIODS * period):
                keep(place - behind, ahead + behind + period, period)
        low = span

    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, length), period in periods.items():
        nth = int(np.searchsorted(ends, start, "right"))
        found[by_length[nth]].append((start - int(ends[nth] - lengths[nth] - 1), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by one space, without what a run repeats after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, text: str = "text", min_length: int = 24, into: str = "periodic") -> DataFrame:
    """``docs`` with a struct column ``into`` (replaced if it exists).

    Its fields are ``runs``, all runs of ``min_length`` words or more by start
    and period, and ``collapsed``, the text without their repetitions. Words are
    what ASCII white space separates, numbered from 0.
    """
    @F.arrow_udf(f"struct<runs:array<{RUN}>, collapsed:string>")
    def search(column: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for _, texts in chunks(as_bytes(column)):
            words = [value.split() for value in texts]
            for own, its in zip(words, find_runs(words, min_length), strict=True):
                runs.append(its)
                collapsed.append(collapse(own, its))
        flat = np.array([run for its in runs for run in its], np.int64).reshape(-1, 3)
        lists = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"]))
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return docs.withColumn(into, search(F.col(text)))
