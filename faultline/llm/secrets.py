"""Secret scans: find credentials in texts, linking parts that are weak evidence alone.

Three kinds are reported wherever they stand: assignments of a password,
token or key (``assign``), access identifiers (``access``) and long
hexadecimal runs (``hex``). Two kinds are weak: a long base64 run
(``secret``) and a URL (``endpoint``). A secret is reported only with an
access identifier within ``scope`` characters, an endpoint only with both.
Distances are the gaps from the end of one part to the start of the next, so
long parts do not push others out of scope. The parts of a document are joined
on that interval as a range window; the texts themselves are not shuffled.

Spans are in characters, end exclusive. Null and empty texts have none.
Every row is scanned for itself, so repeated rows give equal results.
Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds in the order in which spans with an equal start are listed.
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "secret": r"[A-Za-z0-9+/]{40,}",
    "endpoint": r"""https?://[^\s"'<>]+""",
}
BASE = ("assign", "access", "hex")
MIN_ASSIGNED = 12


def _matches(text: Column, kind: str) -> Column:
    """The matches of a kind in order, each with its length and the length of what lies between it and the one before."""
    pattern = F.lit(PATTERNS[kind])
    pairs = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    # After the last match, only a gap is left.
    pairs = F.filter(pairs, lambda x: x["match"].isNotNull())
    long_enough = (lambda m: F.length(F.regexp_extract(m, PATTERNS[kind], 2)) >= MIN_ASSIGNED) if kind == "assign" else lambda m: F.lit(True)
    found = F.transform(pairs, lambda x, i: F.struct(
        F.lit(list(PATTERNS).index(kind)).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("length"),
        long_enough(x["match"]).alias("valid")))
    none = F.array().cast("array<struct<kind:int,nth:int,gap:int,length:int,valid:boolean>>")
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = 400) -> DataFrame:
    """A row per document: ``doc_id`` and ``spans``, an array of structs (start, end, kind) by start, then kind.

    ``kind`` is the place of the kind in ``PATTERNS``.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    base, weak = (F.concat(*[_matches(F.col("text"), kind) for kind in kinds]) for kinds in (BASE, ("secret", "endpoint")))
    # Only documents with an access identifier can complete a weak part.
    matches = F.when(F.regexp_like("text", F.lit(PATTERNS["access"])), F.concat(base, weak)).otherwise(base)
    parts = rows.select("row", "doc_id", F.explode_outer(matches).alias("match")).select("row", "doc_id", "match.*").repartition("row")
    # A running sum gives the places, so the work grows with the number of matches.
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
    parts = parts.withColumn("start", F.col("end") - F.col("length"))
    in_order = Window.partitionBy("row").orderBy("start", "kind")
    is_part = F.col("kind").isin(*[list(PATTERNS).index(kind) for kind in ("access", "secret", "endpoint")])
    before = F.max(F.when(is_part, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("gap", F.when(is_part, F.greatest(F.lit(0), F.col("start") - before)))
    parts = parts.withColumn("at", F.sum("gap").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    near = Window.partitionBy("row").orderBy("at").rangeBetween(-scope, scope)
    # A secret is in its own scope, so both kinds ask for the same.
    kinds = [F.max(F.when(is_part, F.col("kind") == list(PATTERNS).index(kind))).over(near) for kind in ("access", "secret")]
    linked = parts.withColumn("linked", kinds[0] & kinds[1])
    kept = F.when(F.col("valid") & ((F.col("kind") < len(BASE)) | F.col("linked")), F.struct("start", "kind", "end"))
    found = linked.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(kept)).alias("spans"))
    return found.select("doc_id", "spans")


def describe_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
