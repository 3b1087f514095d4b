"""Parameterized lookups behind the assistant's tools, row-level scoping and exports."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Collection, Iterator

from py4j.java_gateway import is_instance_of
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.regions import REGION_ROWS, region_key, timezone_of


def parse_day_count(date_range: str) -> int | None:
    """N from a range text like '7 days': the first space-separated token as a whole number.

    The unit is ignored; anything else gives None (the query then returns no rows).
    """
    token = date_range.strip().split(" ")[0] if date_range and date_range.strip() else ""
    return int(token) if re.fullmatch(r"[+-]?\d+", token) else None


def query_incidents(fact: DataFrame, region: str, event_type: str, date_range: str, as_of: dt.datetime,
                    limit: int = 500) -> DataFrame:
    """Recent fact rows of one region (by key) and type, newest dates first, at most ``limit``."""
    n = parse_day_count(date_range)
    keys = [rid for rid, name, _ in REGION_ROWS if name == region]
    cols = ["incident_id", "timestamp", "server_id", "region", "event_type", "severity", "region_key", "event_date"]
    if n is None or not keys:
        return fact.select(*cols).limit(0)
    rows = fact.where((F.col("region_key") == keys[0]) & (F.col("event_type") == event_type)
                      & (F.col("event_date") >= F.lit(as_of.date() - dt.timedelta(days=n))))
    return rows.select(*cols).orderBy(F.col("event_date").desc(), F.col("timestamp").desc(),
                                      F.col("incident_id")).limit(limit)


def incident_history(raw: DataFrame, server_id: str, days: int, as_of: dt.datetime) -> DataFrame:
    """One server's counts by date, severity and type since date(as_of) - days."""
    rows = raw.where((F.col("server_id") == server_id)
                     & (F.to_date("timestamp") >= F.lit(as_of.date() - dt.timedelta(days=days))))
    out = rows.groupBy(F.to_date("timestamp").alias("event_date"), "severity", "event_type").agg(
        F.count(F.lit(1)).alias("incident_count"))
    return out.orderBy("event_date", "severity", "event_type")


def latest_incidents(raw: DataFrame, region: str, event_type: str, k: int = 100) -> DataFrame:
    """The k newest rows for an exact raw region value and event type."""
    rows = raw.where((F.col("region") == region) & (F.col("event_type") == event_type))
    return rows.orderBy(F.col("timestamp").desc(), F.col("incident_id")).limit(k).select(
        "incident_id", "timestamp", "server_id", "region", "event_type", "severity", "metadata")


class RefusedQuery(ValueError):
    """Raised for SQL that is not one query over the given tables."""


_PLANS = "org.apache.spark.sql.catalyst.plans.logical"
_ANALYSIS = "org.apache.spark.sql.catalyst.analysis"


def _items(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _is(spark: SparkSession, node, *kinds: str) -> bool:
    return any(is_instance_of(spark.sparkContext._gateway, node, kind) for kind in kinds)


def _tables_read(spark: SparkSession, plan, known: frozenset[str]) -> Iterator[str]:
    """The tables that a parsed statement reads, besides ``known`` ones and queries that it names itself.

    A named query is known to the ones after it and to the statement below, as
    Spark resolves it; of itself it knows only if it is recursive.
    """
    if _is(spark, plan, f"{_PLANS}.Command", f"{_PLANS}.ParsedStatement", f"{_PLANS}.ScriptTransformation"):
        raise RefusedQuery(f"read-only tool: {plan.nodeName()} is not a query")
    if _is(spark, plan, f"{_ANALYSIS}.UnresolvedRelation"):
        name = ".".join(_items(plan.multipartIdentifier()))
        if name.lower() not in known:
            yield name
    below = _items(plan.innerChildren().toSeq())
    if _is(spark, plan, f"{_PLANS}.UnresolvedWith"):
        below = []
        for named in _items(plan.cteRelations()):
            name = frozenset([named._1().lower()])
            yield from _tables_read(spark, named._2(), known | name if plan.allowRecursion() else known)
            known |= name
    for expression in _items(plan.expressions()):
        _check_functions(spark, expression)
    for node in _items(plan.children().toSeq()) + below:
        if hasattr(node, "innerChildren") and _is(spark, node, f"{_PLANS}.LogicalPlan"):
            yield from _tables_read(spark, node, known)


def _check_functions(spark: SparkSession, expression) -> None:
    """Refuse functions that reach beyond the data: all but Spark's own, and of those the miscellaneous group."""
    if _is(spark, expression, f"{_ANALYSIS}.UnresolvedFunction"):
        name = ".".join(_items(expression.nameParts()))
        identifier = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        found = spark._jsparkSession.sessionState().functionRegistry().lookupFunction(identifier)
        # Among the miscellaneous functions are those that call any Java method.
        if found.isEmpty() or found.get().getSource() != "built-in" or found.get().getGroup() == "misc_funcs":
            raise RefusedQuery(f"read-only tool: function {name} is not allowed")
    for below in _items(expression.children().toSeq()):
        _check_functions(spark, below)


def check_read_only(spark: SparkSession, sql: str, tables: Collection[str]) -> None:
    """Refuse a statement unless Spark parses it as one query that reads only ``tables``.

    The parsed plan decides, so text values and comments may hold anything.
    Commands, writes, scripts, file paths, other tables, user-defined functions
    and functions that call Java methods are refused.
    """
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql or "")
    except ParseException as error:
        raise RefusedQuery(f"read-only tool: not a single SQL query: {error.getCondition()}") from error
    if unknown := sorted(set(_tables_read(spark, plan, frozenset(t.lower() for t in tables)))):
        raise RefusedQuery(f"read-only tool: no such table: {', '.join(unknown)}")


def adhoc_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run a user's query over the given tables, registered as temporary views."""
    check_read_only(spark, sql, tables)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def principal_regions(managers: DataFrame, principal: str) -> DataFrame:
    """Region keys a principal manages (addresses and names compared ignoring case)."""
    rows = managers.where(F.lower(F.col("principal")) == principal.lower())
    expr = F.lit(None).cast("bigint")
    for rid, name, _ in reversed(REGION_ROWS):
        expr = F.when(F.lower(F.col("region")) == name.lower(), F.lit(rid).cast("bigint")).otherwise(expr)
    return rows.select(expr.alias("region_key")).where(F.col("region_key").isNotNull()).distinct()


def filter_by_principal(fact: DataFrame, managers: DataFrame, principal: str) -> DataFrame:
    """Fact rows of the principal's regions (a semi join: each row at most once)."""
    keys = F.broadcast(principal_regions(managers, principal))
    return fact.join(keys, "region_key", "left_semi").select(
        "incident_id", "timestamp", "server_id", "region_key", "event_type", "severity")


def local_time(raw: DataFrame) -> DataFrame:
    """Event time as wall-clock time in the region's zone (NULL for unknown regions)."""
    key = region_key(F.col("region"))
    rows = raw.select("incident_id", "timestamp", key.alias("region_key")).withColumn(
        "timezone", timezone_of(F.col("region_key")))
    local = F.when(F.col("timezone").isNotNull(),
                   F.convert_timezone(F.lit("UTC"), F.col("timezone"), F.col("timestamp")))
    return rows.withColumn("local_timestamp", local).withColumn("local_date", F.to_date("local_timestamp"))


def _iso_text(col: F.Column) -> F.Column:
    plain = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.regexp_replace(F.date_format(col, "SSSSSS"), "0+$", "")
    return F.when(col.isNull(), F.lit(None)).when(frac == "", plain).otherwise(F.concat(plain, F.lit("."), frac))


def json_rows(df: DataFrame) -> DataFrame:
    """Each row as a JSON object: ISO dates and timestamps, decimals as numbers, NULL keys kept."""
    cols = []
    for field in df.schema.fields:
        t = field.dataType.typeName()
        c = F.col(field.name)
        if t in ("timestamp", "timestamp_ntz"):
            c = _iso_text(c)
        cols.append(c.alias(field.name))
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


def write_json_rows(df: DataFrame, path: str) -> None:
    """Write ``json_rows`` output as JSON Lines text files under ``path``."""
    json_rows(df).write.mode("overwrite").text(path)
