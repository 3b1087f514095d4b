"""Small made-up documents for the tests: random words with copies, shared passages, and odd rows."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    # Columns that operators also use as names of their own.
    T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("key", T.StringType()),
])


def make_texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) + rng.choice(["", "", ".", ",", "\n"]) for _ in range(n))

    passage, line = prose(30).replace("\n", " "), "All rights reserved by the made-up press"
    texts: list[str | None] = [prose(rng.randint(5, 200)) for _ in range(60)]
    texts += texts[:6]
    for base in texts[6:26]:
        near = base.split(" ")
        near[len(near) // 2] = "changed"
        texts.append(" ".join(near))
    texts += [f"{prose(40)}\n{passage}\n{prose(40)}" for _ in range(12)]
    texts += [f"{prose(20)}\n  {line.upper() if i % 2 else line}\t\n{prose(20)}" for i in range(14)]
    texts += [None, None, "", " ", "\n\n", "a", "A a a a a a", "\x00 x\x1cy \u2028z\u00a0w", "x" * 3000, prose(3000), "Ünï " * 60, "a b c d e f g h " * 5]
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts))
    rows += [rows[3], rows[3], (rows[4][0], texts[5]), (None, texts[7]), (None, prose(50)), (None, None)]
    rng.shuffle(rows)
    return rows


def documents(spark, rows=None):
    rows = make_texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 3 else None, "x", 7, "y") for i, t in rows], SCHEMA).repartition(5)


def lower(text: str) -> str:
    """A-Z in lower case, other letters as they are."""
    return text.translate({c: c + 32 for c in range(65, 91)})


def as_set(rows) -> list[str]:
    return sorted(map(repr, map(tuple, rows)))
