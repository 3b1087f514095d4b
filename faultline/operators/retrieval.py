"""Similar-incident retrieval: summaries, index records, embeddings, top-k search, digests, answers.

Questions are a table, so one job answers many. Exact top-k search
scores every (question, record) pair, but never materializes the pairs:
questions and records are cut into blocks of bounded size, each block
pair is one cogroup task that scores its block with numpy (vectors) or an
Aho-Corasick automaton (keywords) and keeps only its top k per question,
and a last per-question top-k merges the block winners. Work grows with
questions x records; memory per task stays at one block pair.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.variants import allow_repeated_keys
from faultline.operators.models import COUNTER_COLUMNS, METRICS, enrich, latest_per_key
from faultline.sources.tables import RAW_COLUMNS

FACT_FIELD_COLUMNS = RAW_COLUMNS + ["region_key", "event_date"] + COUNTER_COLUMNS
EMBED_DIM = 32
#: Each record is sent to every block of questions, so these are large.
QUESTION_BLOCK = 16_384
RECORD_BLOCK = 50_000
#: Questions scored at a time inside a block pair; bounds the score matrix to some 13 MB.
QUESTION_SLICE = 64
#: Records that are ruled out together by the best score among them.
RECORD_GROUP = 32

# What to do first about any kind of incident.
STANDARD_ACTIONS = [
    "Open the runbook of the event type and follow its first checks.",
    "Compare the listed servers with healthy ones of the same group.",
    "Look for releases or configuration changes shortly before the first incident.",
    "Watch the next hour's counts and escalate if CRITICAL incidents continue.",
]
UNPARSED_TIMELINE = "Unable to parse structured timeline from model response."
KEYWORD_WARNING = "Vector search unavailable for this question; used keyword search over the local index instead."


def _text(col: Column) -> Column:
    """Value as text, 'None' for NULL."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def _number(name: str) -> Column:
    """A double in its shortest round-trip form without an exponent, as long as 38 digits hold it."""
    text = F.col(name).cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def summary_text() -> Column:
    """One sentence on a fact row."""
    region = F.when(F.col("region").isNotNull() & (F.col("region") != ""), F.col("region")).otherwise(
        _text(F.col("region_key")))
    return F.concat(
        F.lit("Incident "), _text(F.col("incident_id")), F.lit(" on server "), _text(F.col("server_id")),
        F.lit(" in region "), region, F.lit(" with event_type "), _text(F.col("event_type")),
        F.lit(" and severity "), _text(F.col("severity")), F.lit(". Metrics: cpu="), _text(_number("cpu_percent")),
        F.lit(", memory="), _text(_number("memory_percent")), F.lit(", api_latency_ms="), _text(_number("api_latency_ms")), F.lit("."))


def incident_summaries(fact: DataFrame, since: Column) -> DataFrame:
    """One sentence per fact row loaded after ``since``."""
    return fact.where(F.col("ingested_at") > since).withColumn("summary", summary_text())


def audit_index(index: DataFrame, raw: DataFrame) -> DataFrame:
    """Whether each index record still describes its incident's latest load: current, outdated or orphan."""
    known = raw.join(index.select(F.col("record_id").alias("incident_id")), "incident_id", "left_semi")
    latest = latest_per_key(enrich(known), ["incident_id"], [F.col("ingested_at").desc()]).select(
        F.col("incident_id").alias("record_id"), summary_text().alias("current_text"))
    status = F.when(F.col("current_text").isNull(), "orphan").when(
        F.col("text").eqNullSafe(F.col("current_text")), "current").otherwise("outdated")
    return index.select("record_id", "text", F.col("vector").isNotNull().alias("has_vector")).join(
        latest, "record_id", "left").select("record_id", status.alias("status"), "has_vector", "current_text")


def index_records(summaries: DataFrame) -> DataFrame:
    """record_id, text and every non-NULL fact column as text (lower-case names), plus the summary."""
    pairs = [F.struct(F.lit(c.lower()).alias("k"), (_number(c) if c in METRICS else F.col(c).cast("string")).alias("v"))
             for c in FACT_FIELD_COLUMNS]
    pairs.append(F.struct(F.lit("summary").alias("k"), F.col("summary").alias("v")))
    entries = F.filter(F.array(*pairs), lambda e: e["v"].isNotNull())
    return summaries.select(F.col("incident_id").alias("record_id"), F.col("summary").alias("text"),
                            F.map_from_entries(entries).alias("fields"))


def _unit_counts(dim: int):
    """Arrow function: how often each of ``dim`` buckets occurs in a list, scaled to length 1; NULL without any."""
    def vectors(buckets: pa.Array) -> pa.Array:
        n = len(buckets)
        sizes = pc.fill_null(pc.list_value_length(buckets), 0).to_numpy(zero_copy_only=False)
        cells = np.repeat(np.arange(n), sizes) * dim + buckets.flatten().to_numpy(zero_copy_only=False)
        counts = np.bincount(cells, minlength=n * dim).reshape(n, dim).astype(np.float64)
        norms = np.sqrt((counts * counts).sum(axis=1))
        units = (counts / np.where(norms > 0, norms, 1)[:, None]).astype(np.float32)
        return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * dim, pa.int32()), pa.array(units.ravel()), mask=pa.array(norms == 0))
    return F.arrow_udf(vectors, "array<float>")


def embed(df: DataFrame, text_col: str = "text", dim: int = EMBED_DIM) -> DataFrame:
    """Add ``vector``: normalized hashed term counts of the text (lexical, not semantic).

    Terms are hashed on the JVM and counted for a whole batch of texts at
    once; a deployment with an embedding model calls it there instead.
    """
    tokens = F.filter(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}_]+"), lambda t: t != "")
    buckets = F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(dim)).cast("int"))
    return df.withColumn("vector", _unit_counts(dim)(buckets))


def upsert_records(index: DataFrame, new: DataFrame) -> DataFrame:
    """Index records whose id is not new, unchanged, plus every new record."""
    keep = index.join(new.select("record_id"), "record_id", "left_anti")
    return keep.select("record_id", "text", "fields", "vector").unionByName(
        new.select("record_id", "text", "fields", "vector"))


def _blocks(df: DataFrame, key: str, block_size: int, name: str) -> tuple[DataFrame, int]:
    """Assign rows to hash blocks of about ``block_size`` rows (count measured on the data)."""
    n = max(1, math.ceil(df.count() / block_size))
    return df.withColumn(name, F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(n)).cast("int")), n


def _block_pairs(questions: DataFrame, records: DataFrame, qkey: str, rkey: str):
    """Replicate each question block to every record block and vice versa (one cogroup per pair)."""
    q, nq = _blocks(questions, qkey, QUESTION_BLOCK, "_qb")
    r, nr = _blocks(records, rkey, RECORD_BLOCK, "_rb")
    spark = questions.sparkSession
    rb = spark.range(nr).select(F.col("id").cast("int").alias("_rb"))
    qb = spark.range(nq).select(F.col("id").cast("int").alias("_qb"))
    return q.crossJoin(F.broadcast(rb)), r.crossJoin(F.broadcast(qb))


VECTOR_CANDIDATE = T.StructType([T.StructField("question_id", T.LongType()), T.StructField("record_id", T.StringType()),
                                 T.StructField("score", T.DoubleType())])


def _nearest(k: int):
    """A function that finds, for each row of one matrix, the ``k`` nearest rows of another.

    It returns the places of both and their scores; among equal scores, the
    first rows win. All pairs are scored in single precision. At least ``k``
    records reach the k-th best of the groups' peaks, so only groups that come
    up to it, but for rounding, are scored exactly.
    """
    def nearest(questions: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, dim = records.shape
        groups = -(-n // RECORD_GROUP)
        members = np.arange(groups * RECORD_GROUP).reshape(groups, RECORD_GROUP)
        rough = np.zeros((members.size, dim), np.float32)
        rough[:n] = records
        rounding = 1e-6 + dim * 2.0 ** -21
        found = []
        for start in range(0, len(questions), QUESTION_SLICE):
            part = questions[start:start + QUESTION_SLICE]
            scores = rough @ part.T.astype(np.float32)
            scores[n:] = -np.inf
            peaks = np.ascontiguousarray(scores.reshape(groups, RECORD_GROUP, -1).max(axis=1).T)
            floors = -np.partition(-peaks, k - 1, axis=1)[:, k - 1] - rounding if groups >= k else np.full(len(part), -np.inf)
            for i, question in enumerate(part):
                # Written so that scores that are not numbers stay in.
                rows = members[~(peaks[i] < floors[i])].ravel()
                rows = rows[rows < n]
                exact = records[rows] @ question
                best = np.lexsort((rows, -np.round(exact, 6)))[:k]
                found.append((np.full(len(best), start + i), rows[best], exact[best]))
        return tuple(map(np.concatenate, zip(*found)))

    return nearest


def vector_topk(index: DataFrame, questions: DataFrame, k: int = 5) -> DataFrame:
    """For each question with a vector, the k records of highest cosine similarity.

    Ordered by score rounded to 6 decimals (descending), then record_id.
    """
    qs = questions.where(F.col("vector").isNotNull()).select("question_id", F.col("vector").alias("qv"))
    rs = index.where(F.col("vector").isNotNull()).select("record_id", F.col("vector").alias("rv"))
    q2, r2 = _block_pairs(qs, rs, "question_id", "record_id")

    nearest = _nearest(k)

    def unit_rows(vectors: pa.ChunkedArray) -> np.ndarray:
        """A matrix with a row of length 1 per vector; zero vectors stay."""
        rows = pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
        norms = np.linalg.norm(rows, axis=1, keepdims=True)
        return rows / np.where(norms == 0, 1, norms)

    def score(q: pa.Table, r: pa.Table) -> pa.Table:
        names = VECTOR_CANDIDATE.names
        if not (len(q) and len(r)):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.string(), pa.float64())], names)
        r = r.sort_by("record_id")
        asked, near, scores = nearest(unit_rows(q["qv"]), unit_rows(r["rv"]))
        return pa.table([q["question_id"].take(pa.array(asked)), r["record_id"].take(pa.array(near)), pa.array(scores)], names)

    cands = q2.groupBy("_qb", "_rb").cogroup(r2.groupBy("_qb", "_rb")).applyInArrow(score, VECTOR_CANDIDATE)
    w = Window.partitionBy("question_id").orderBy(F.round("score", 6).desc(), F.col("record_id"))
    top = cands.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    fields = index.select("record_id", F.col("fields")["event_type"].alias("event_type"),
                          F.col("fields")["server_id"].alias("server_id"))
    return top.join(fields, "record_id", "left").select("question_id", "rank", "record_id", "score", "event_type",
                                                        "server_id")


KEYWORD_CANDIDATE = T.StructType([T.StructField("question_id", T.LongType()), T.StructField("record_id", T.StringType()),
                                  T.StructField("score", T.IntegerType()), T.StructField("_file", T.StringType()),
                                  T.StructField("_row", T.LongType())])


def question_terms(question: Column) -> Column:
    """Distinct lower-cased whitespace tokens longer than 3 characters (punctuation kept)."""
    toks = F.split(F.lower(question), r"[\s\x1c-\x1f\u0085\p{Z}]+")
    return F.array_distinct(F.filter(toks, lambda t: F.length(t) > 3))


def keyword_topk(index: DataFrame, questions: DataFrame, k: int = 5) -> DataFrame:
    """For each question, the k records whose lower-cased text contains most of its terms.

    Zero scores are returned too; a question without terms gets the first
    k records in stored order: by file name, then by row in the file, so
    ``index`` must be read from files. Within a block pair one automaton holds
    the terms of all the block's questions and each record text is scanned once.
    """
    import ahocorasick

    qs = questions.select("question_id", question_terms(F.col("question")).alias("terms"))
    rs = index.select("record_id", F.lower(F.col("text")).alias("ltext"),
                      F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    q2, r2 = _block_pairs(qs, rs, "question_id", "record_id")

    def score(qdf: pd.DataFrame, rdf: pd.DataFrame) -> pd.DataFrame:
        cols = ["question_id", "record_id", "score", "_file", "_row"]
        if qdf.empty or rdf.empty:
            return pd.DataFrame({c: [] for c in cols})
        # In stored order, the first of equal records come first.
        rdf = rdf.sort_values(["_file", "_row"], ignore_index=True)
        vocab: dict[str, int] = {}
        q_terms = []
        for terms in qdf["terms"]:
            ids = [vocab.setdefault(t, len(vocab)) for t in (terms if terms is not None else [])]
            q_terms.append(ids)
        holders: list[list[int]] = [[] for _ in vocab]
        if vocab:
            auto = ahocorasick.Automaton()
            for term, tid in vocab.items():
                auto.add_word(term, tid)
            auto.make_automaton()
            for r, text in enumerate(rdf["ltext"].fillna("")):
                for tid in {tid for _, tid in auto.iter(text)}:
                    holders[tid].append(r)
        found = [np.array(h, dtype=np.int64) for h in holders]
        # Terms of many records are faster to add up as masks.
        masks = {tid: np.bincount(h, minlength=len(rdf)).astype(np.uint8) for tid, h in enumerate(found) if len(h) * 16 > len(rdf)}
        rids, files, in_file = (rdf[c].to_numpy() for c in ("record_id", "_file", "_row"))
        rows = []
        for qid, ids in zip(qdf["question_id"].to_numpy(), q_terms):
            # Single bytes, where they hold the count, are several times faster to add up and compare.
            sc = np.zeros(len(rdf), dtype=np.uint8 if len(ids) < 256 else np.int32)
            for tid in ids:
                if tid in masks:
                    sc += masks[tid]
                else:
                    sc[found[tid]] += 1
            level, best = int(sc.max()), []
            while len(best) < k and level >= 0:
                best.extend(np.flatnonzero(sc == level)[:k - len(best)])
                level -= 1
            rows.extend((int(qid), rids[j], int(sc[j]), files[j], int(in_file[j])) for j in best)
        return pd.DataFrame(rows, columns=cols)

    cands = q2.groupBy("_qb", "_rb").cogroup(r2.groupBy("_qb", "_rb")).applyInPandas(score, KEYWORD_CANDIDATE)
    w = Window.partitionBy("question_id").orderBy(F.col("score").desc(), "_file", "_row")
    top = cands.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select("question_id", "rank", "record_id", "score")


def retrieve(index: DataFrame, questions: DataFrame, k: int = 5) -> DataFrame:
    """Vector search for questions with a vector, keyword search (with a warning) for the rest."""
    vec = vector_topk(index, questions, k).select("question_id", "rank", "record_id", F.lit("vector").alias("method"),
                                                  F.lit(None).cast("string").alias("warning"))
    kw = keyword_topk(index, questions.where(F.col("vector").isNull()), k).select(
        "question_id", "rank", "record_id", F.lit("keyword").alias("method"), F.lit(KEYWORD_WARNING).alias("warning"))
    return vec.unionByName(kw)


def _scope_top(raw: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = [F.col("timestamp").desc_nulls_last(), F.col("incident_id").asc()]
    if not keys:
        top = raw.orderBy(*order).limit(k)
        return top.withColumn("_scope_r", F.lit(None).cast("string")).withColumn("_scope_t", F.lit(None).cast("string"))
    w = Window.partitionBy(*keys).orderBy(*order)
    top = raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")
    top = top.withColumn("_scope_r", F.col("region") if "region" in keys else F.lit(None).cast("string"))
    return top.withColumn("_scope_t", F.col("event_type") if "event_type" in keys else F.lit(None).cast("string"))


def current_incidents(raw: DataFrame, questions: DataFrame, k: int = 100) -> DataFrame:
    """Per question, the k latest rows in its scope (region and/or type; a NULL scope matches all).

    The latest k rows are found per scope value with a windowed top-k
    (limited map-side), one pass per scope shape, never per question.
    """
    rows = raw.select("incident_id", "timestamp", "server_id", "region", "event_type", "severity")
    scopes = questions.select("question_id", F.col("region").alias("_qr"), F.col("event_type").alias("_qt"))
    shapes = [(["region", "event_type"], F.col("_qr").isNotNull() & F.col("_qt").isNotNull()),
              (["region"], F.col("_qr").isNotNull() & F.col("_qt").isNull()),
              (["event_type"], F.col("_qr").isNull() & F.col("_qt").isNotNull()),
              ([], F.col("_qr").isNull() & F.col("_qt").isNull())]
    parts = []
    for keys, cond in shapes:
        qs = scopes.where(cond)
        needed = rows
        if "region" in keys:
            needed = needed.join(qs.select(F.col("_qr").alias("region")).distinct(), "region", "left_semi")
        if "event_type" in keys:
            needed = needed.join(qs.select(F.col("_qt").alias("event_type")).distinct(), "event_type", "left_semi")
        top = _scope_top(needed, keys, k)
        on = F.lit(True)
        if "region" in keys:
            on = on & (qs["_qr"] == top["_scope_r"])
        if "event_type" in keys:
            on = on & (qs["_qt"] == top["_scope_t"])
        joined = qs.join(top, on, "inner") if keys else qs.crossJoin(F.broadcast(top))
        parts.append(joined.select("question_id", *rows.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def digest(questions: DataFrame, raw: DataFrame, k: int = 100) -> DataFrame:
    """Analysis without a model: what the ``k`` latest incidents in each question's scope show.

    Questions share few scopes (region and event type), so each scope is
    counted once and joined to its questions. Every question gets a row.
    """
    # ``current_incidents`` names what it answers by question_id; here that is the scope.
    scope = F.to_json(F.struct("region", "event_type"))
    scopes = questions.select("region", "event_type").distinct().withColumn("question_id", scope)
    found = current_incidents(raw, scopes, k).groupBy(F.col("question_id").alias("_scope")).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_count"),
        F.count_if(F.col("severity") == "WARNING").alias("warning_count"),
        F.slice(F.array_sort(F.array_distinct(F.filter(F.collect_list("server_id"), lambda s: s != ""))), 1, 10)
        .alias("affected_systems"), F.min("timestamp").alias("_oldest"), F.max("timestamp").alias("_newest"))
    j = questions.withColumn("_scope", scope).join(found, "_scope", "left")
    n, critical, warning = (F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                            for c in ("incident_count", "critical_count", "warning_count"))
    servers = F.coalesce(F.col("affected_systems"), F.array().cast("array<string>"))
    kind, place = F.coalesce("event_type", F.lit("incidents of any type")), F.coalesce("region", F.lit("any region"))
    cause = F.when(n == 0, F.format_string("No record of %s in %s.", kind, place)).otherwise(F.format_string(
        "%s in %s: %d of %d recent records are CRITICAL, %d are WARNING; %d or more servers report them.",
        kind, place, critical, n, warning, F.size(servers)))
    span = F.when(n == 0, F.lit("Nothing to order in time.")).otherwise(
        F.concat(F.lit("From "), _text(F.col("_oldest")), F.lit(" to "), _text(F.col("_newest")), F.lit(" UTC.")))
    return j.select("question_id", n.alias("incident_count"), critical.alias("critical_count"),
                    warning.alias("warning_count"), servers.alias("affected_systems"), cause.alias("root_cause"),
                    span.alias("timeline"), F.array(*map(F.lit, STANDARD_ACTIONS)).alias("recommended_actions"))


def prompt_context(questions: DataFrame, current: DataFrame, similar: DataFrame, index: DataFrame) -> DataFrame:
    """One JSON prompt context per question: current incidents, similar records and any warning."""
    cur = current.groupBy("question_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("timestamp").cast("string").alias("timestamp"), "incident_id", "server_id", "region", "event_type",
        "severity")), asc=False).alias("current_incidents"))
    sim = similar.join(index.select("record_id", "text", "fields"), "record_id", "left").groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "record_id", F.col("text").alias("summary"), "fields")),
                     lambda a, b: F.when(a["rank"] < b["rank"], -1).when(a["rank"] > b["rank"], 1).otherwise(0))
        .alias("similar_incidents"), F.max("warning").alias("warning"))
    j = questions.select("question_id", "question").join(cur, "question_id", "left").join(sim, "question_id", "left")
    ctx = F.to_json(F.struct("question", F.coalesce("current_incidents", F.array()).alias("current_incidents"),
                             F.coalesce("similar_incidents", F.array()).alias("similar_incidents"), "warning"),
                    {"ignoreNullFields": "false"})
    return j.select("question_id", ctx.alias("context"))


def _string_key(v: Column, key: str) -> Column:
    f = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def _string_list_key(v: Column, key: str) -> Column:
    f = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(f).isin("ARRAY<STRING>", "ARRAY<VOID>"),
                  F.try_variant_get(f, "$", "array<string>"))


def structure_answers(questions: DataFrame, replies: DataFrame, digests: DataFrame) -> DataFrame:
    """Structured answer per question from its latest reply; the digest when there is none."""
    allow_repeated_keys(replies)
    latest = replies.groupBy("question_id").agg(F.max_by("reply", "replied_at").alias("reply"))
    v = F.try_parse_json(F.col("reply"))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    j = questions.select("question_id").join(latest, "question_id", "left").join(
        digests.select("question_id", F.col("root_cause").alias("_d_root"), F.col("affected_systems").alias("_d_aff"),
                       F.col("timeline").alias("_d_tl"), F.col("recommended_actions").alias("_d_act")),
        "question_id", "left")
    has = F.col("reply").isNotNull()
    empty = F.array().cast("array<string>")
    return j.select(
        "question_id", F.when(has, "model").otherwise("digest").alias("source"),
        F.when(~has, F.col("_d_root")).when(is_obj, _string_key(v, "root_cause")).otherwise(F.col("reply"))
        .alias("root_cause"),
        F.when(~has, F.col("_d_aff")).when(is_obj, _string_list_key(v, "affected_systems")).otherwise(empty)
        .alias("affected_systems"),
        F.when(~has, F.col("_d_tl")).when(is_obj, _string_key(v, "timeline")).otherwise(F.lit(UNPARSED_TIMELINE))
        .alias("timeline"),
        F.when(~has, F.col("_d_act")).when(is_obj, _string_list_key(v, "recommended_actions")).otherwise(empty)
        .alias("recommended_actions"))


def runbook_lookup(event_types: DataFrame, runbooks: DataFrame, max_chars: int = 8000) -> DataFrame:
    """Attach a runbook per issue type: '<issue>.md' wins over '<issue>.txt' (exact names).

    The runbook table is a small fixed set of files, broadcast to the join.
    """
    issues = event_types.select("event_type").where(F.col("event_type").isNotNull()).distinct().withColumn(
        "issue_type", F.regexp_replace(F.lower("event_type"), r"[^\p{L}0-9_-]", ""))
    books = runbooks.select("file_name", "content")
    md = F.broadcast(books.select(F.col("file_name").alias("_md_name"), F.col("content").alias("_md_content")))
    txt = F.broadcast(books.select(F.col("file_name").alias("_txt_name"), F.col("content").alias("_txt_content")))
    j = issues.join(md, F.concat(F.col("issue_type"), F.lit(".md")) == F.col("_md_name"), "left").join(
        txt, F.concat(F.col("issue_type"), F.lit(".txt")) == F.col("_txt_name"), "left")
    name = F.coalesce("_md_name", "_txt_name")
    content = F.when(F.col("_md_name").isNotNull(), F.col("_md_content")).otherwise(F.col("_txt_content"))
    return j.select("event_type", "issue_type", name.alias("file_name"), content.alias("content"),
                    F.substring(content, 1, max_chars).alias("summary_input"))
