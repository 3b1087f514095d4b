"""Quality scores from how well texts compress beside known good and known bad ones.

Two Zstandard dictionaries are built from labelled texts, one from good and one
from bad ones. A text is cut into short pieces, and each is compressed on its
own with either dictionary: the piece has little to learn from itself, so what
it has in common with the labelled texts decides. The difference of the two
sizes for each byte of text, beside the smaller one's own rate, goes through a
logistic curve that is fitted on labelled texts which neither dictionary has seen.

What is learned comes from at most ``LearningRules.max_labelled`` labelled
documents, picked by a hash of their ids; every text is scored whole, however
long. Null and empty texts have nothing to compress and get the share of good
labels. Labels other than 0 and 1, and those of unknown documents, are left out.
With one class only, or none, every text gets that share (half without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.text import as_bytes


@dataclass(frozen=True)
class LearningRules:
    #: Labelled documents that the classifier is fitted on, whatever the size of the corpus.
    max_labelled: int = 20_000
    #: Of each document that the dictionaries are built from, this many pieces are taken, spread over the text.
    pieces_each: int = 6
    dictionary_bytes: int = 110_000
    #: One in this many labelled documents is kept from the dictionaries, to fit the curve on.
    calibrate_one_in: int = 4


PIECE_BYTES = 256
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text (none if a class is missing) and the curve's weights."""
    dictionaries: tuple[bytes, ...]
    weights: tuple[float, ...]
    share_good: float


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def build_dictionary(pieces: list[bytes], size: int) -> bytes:
    """A dictionary of ``size`` bytes at most; too few pieces to train one serve as they are."""
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:size]


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    out = []
    for data in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))
    return out


def compressed_rates(text: bytes, dictionaries: tuple[bytes, ...]) -> tuple[float, float]:
    """By how much more the text takes with the first dictionary than with the second, and what it takes with that, for each byte."""
    bad, good = (sum(len(c.compress(piece)) for piece in _pieces(text)) for c in _compressors(dictionaries))
    return (bad - good) / len(text), good / len(text)


def fit_curve(features: np.ndarray, good: np.ndarray, steadying: float = 1e-3) -> tuple[float, ...]:
    """Weights of a logistic regression, the constant first, by Newton's method with a small penalty."""
    centre, spread = features.mean(0), features.std(0)
    spread[spread == 0] = 1
    rows = np.c_[np.ones(len(features)), (features - centre) / spread]
    penalty = steadying * len(rows) * np.diag([0.0, *[1.0] * features.shape[1]]) + 1e-9 * np.eye(rows.shape[1])
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curvature = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty
        weights += np.linalg.solve(curvature, rows.T @ (good - chance) - penalty @ weights)
    slopes = weights[1:] / spread
    return (float(weights[0] - slopes @ centre), *map(float, slopes))


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                  rules: LearningRules = LearningRules()) -> QualityModel:
    """The classifier for ``labels`` (``doc_id`` and ``label``: 1 good, 0 bad) of some of ``docs``."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("__labelled"), F.col(label).cast("int").alias("__label"))
    chosen = known.orderBy(F.xxhash64("__labelled"), "__labelled", "__label").limit(rules.max_labelled)
    # At most max_labelled small rows are broadcast, so no text is shuffled.
    examples = docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("__labelled")).where(F.octet_length(text) > 0)
    examples = examples.select("__label", F.col(text).alias("__text"), F.pmod(F.xxhash64(F.lit(1), "__labelled"), F.lit(rules.calibrate_one_in)).alias("__part"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, taken = [], []
            for its, value in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
                own = _pieces(value)
                own = own[::max(1, len(own) // rules.pieces_each)][:rules.pieces_each]
                labels += [its] * len(own)
                taken += own
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(taken, pa.binary())], ["label", "piece"])

    rows = examples.where("__part > 0").mapInArrow(pieces, "label int, piece binary").toArrow()
    by_label = [sorted(p for own, p in zip(rows["label"].to_pylist(), rows["piece"].to_pylist(), strict=True) if own == k) for k in (0, 1)]
    totals = {r["__label"]: r["count"] for r in known.groupBy("__label").count().collect()}
    share = totals.get(1, 0) / sum(totals.values()) if totals else 0.5
    if not all(by_label):
        return QualityModel((), (), share)
    dictionaries = tuple(build_dictionary(own, rules.dictionary_bytes) for own in by_label)

    @F.arrow_udf("array<double>")
    def rates(column: pa.Array) -> pa.Array:
        return pa.array([compressed_rates(value, dictionaries) for value in as_bytes(column)], pa.list_(pa.float64()))

    seen = examples.where("__part = 0").select("__label", rates("__text").alias("rates")).collect()
    # In a fixed order, so that rounding does not depend on how the table is laid out.
    rows = np.array(sorted((r["__label"], *r["rates"]) for r in seen)).reshape(-1, 3)
    if len(set(rows[:, 0].tolist())) < 2:
        return QualityModel((), (), share)
    return QualityModel(dictionaries, fit_curve(rows[:, 1:], rows[:, 0]), share)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the chance that each text is good, 0 to 1, in column ``into`` (replaced if it exists)."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = []
        for value in as_bytes(column):
            if value and model.dictionaries:
                logit = model.weights[0] + np.dot(model.weights[1:], compressed_rates(value, model.dictionaries))
                out.append(float(1 / (1 + np.exp(-np.clip(logit, -30, 30)))))
            else:
                out.append(model.share_good)
        return pa.array(out, pa.float64())

    return docs.withColumn(into, score(F.col(text)))
