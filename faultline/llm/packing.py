"""Best-fit packing: put tokenized documents into as few fixed-length sequences as possible.

Documents are cut into pieces only where they exceed a sequence. Which
pieces share a sequence depends on their lengths alone, so the plan is made
on the histogram of lengths, whatever the number of documents:

1. Pieces above a third of the capacity go at most two to a sequence. From
   the longest on, each is matched with the longest that still fits.
2. Shorter pieces, again from the longest on, go where the gap left is
   smallest.

The plan says for the n-th piece of each length where it goes. Pieces are
numbered within their length in parallel and look their place up.

A null text is empty; an empty document is its end token. Repeated rows and
ids are packed as often as they occur.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.numbering import number_rows
from faultline.llm.text import as_bytes

#: Distinct words whose ids a task keeps; about 250 MB.
CACHED_WORDS = 1_200_000


#: Words of these letters are one token run each, whatever stands around them.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Byte-level vocabularies write bytes as characters: printable ones of Latin-1 as they are, the others from U+0100 on.
_OTHERS = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_OTHERS)}
PROBES = ("the", "Hello", "tokenization", "Ñandú", "straße", "Écoutée")


class WordTokenizer(dict):
    """The token ids of words (runs without ASCII white space), encoded when first asked for.

    Joined, they equal the ids of the whole text if the tokenizer drops white
    space and joins nothing across it. Ids are little-endian 32-bit integers.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        # The model alone is faster, if it takes lower-case words in byte characters.
        self.by_model = all(self._model_ids(w) == self._ids(w) for w in PROBES)

    def _ids(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        written = word.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return [token.id for token in self.tokenizer.model.tokenize(written)]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        core = word.rstrip(b".,")
        text = core.decode()
        if self.by_model and LETTERS.fullmatch(text):
            ids = np.array(self._model_ids(text), "<u4").tobytes()
            found = ids + self[word[len(core):]] if len(core) < len(word) else ids
        else:
            found = np.array(self._ids(word.decode()), "<u4").tobytes()
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


_tokenizers: dict[str, WordTokenizer] = {}


def tokenize_pieces(docs: DataFrame, doc_id: str, text: str, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """A row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and the ``ids`` themselves."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(tokenizer_path) if tokenizer_path in _tokenizers else WordTokenizer(tokenizer_path)
        _tokenizers[tokenizer_path] = tokenizer  # tasks that reuse this process find it
        end, size = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows, pieces, ids = [], [], []
                for row, tokens in enumerate(map(tokenizer.encode, as_bytes(part.column(1)))):
                    tokens += end
                    for piece, start in enumerate(range(0, len(tokens), size)):
                        rows.append(row)
                        pieces.append(piece)
                        ids.append(tokens[start:start + size])
                piece = np.array(pieces, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(piece), pa.array(piece.astype(np.int64) * capacity),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([zlib.crc32(i) for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


@dataclass
class _Sequences:
    """``count`` sequences that all hold pieces of the same lengths."""
    lengths: list[int]
    count: int


def plan_packing(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, by length: (length, first number, count, first sequence, offset).

    Pieces numbered from the first number on take one sequence each, in order.
    """
    left = {length: n for length, n in histogram.items() if n > 0}
    by_gap: dict[int, list[_Sequences]] = {}
    gaps: list[int] = []

    def put(sequences: _Sequences) -> None:
        gap = capacity - sum(sequences.lengths)
        if gap not in by_gap:
            by_gap[gap] = []
            insort(gaps, gap)
        by_gap[gap].append(sequences)

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        fits = bisect_left(large, capacity - longest + 1) - 1
        partner = large[fits] if fits >= 0 else None
        if partner == longest and left[longest] == 1:
            partner = large[fits - 1] if fits > 0 else None
        count = left[longest] if partner is None else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        put(_Sequences([longest] if partner is None else [longest, partner], count))
        for length in (longest,) if partner is None else (longest, partner):
            left[length] -= count
            if not left[length]:
                large.remove(length)

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                put(_Sequences([], -(-left[length] // (capacity // length))))
                continue
            gap = gaps[at]
            group = by_gap[gap].pop()
            if not by_gap[gap]:
                del by_gap[gap], gaps[at]
            each = min(gap // length, left[length])
            used = min(group.count, left[length] // each)
            if used < group.count:
                put(_Sequences(group.lengths, group.count - used))
            put(_Sequences(group.lengths + [length] * each, used))
            left[length] -= each * used

    plan, numbered, sequence = [], dict.fromkeys(histogram, 0), 0
    for group in (g for gap in gaps for g in by_gap[gap] if g.lengths):
        offset = 0
        for length in group.lengths:
            plan.append((length, numbered[length], group.count, sequence, offset))
            numbered[length] += group.count
            offset += length
        sequence += group.count
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``."""
    pieces = number_rows(pieces, ["length"], "__number")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = np.array(sorted(plan_packing(histogram, capacity)), np.int64).reshape(-1, 5)

    @F.arrow_udf("struct<sequence_id:long, offset:long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = (x.to_numpy(zero_copy_only=False) for x in (lengths, numbers))
        entry = np.searchsorted((plan[:, 0] << 48) | plan[:, 1], (length << 48) | number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(plan[entry, 3] + number - plan[entry, 1]), pa.array(plan[entry, 4])], ["sequence_id", "offset"])

    placed = pieces.withColumn("__place", place("length", "__number"))
    return placed.withColumns({"sequence_id": F.col("__place.sequence_id"), "offset": F.col("__place.offset")}).drop("__place", "__number")


def pack_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 4096,
                   end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """The pieces of all documents with their sequence and their offset in it.

    Columns: doc_id, piece, start, length, ids_crc32, ids (little-endian
    32-bit; only with ``keep_ids``), sequence_id, offset.
    """
    pieces = tokenize_pieces(docs, doc_id, text, tokenizer_path, capacity, end_id)
    return pack(pieces if keep_ids else pieces.drop("ids"), capacity)
