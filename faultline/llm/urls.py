"""URL filters: many pattern rules, of which only a few are tried on each URL.

A rule is a regular expression with a literal token (a run of letters and
digits that every URL it matches must contain as a whole). Rules with
several tokens are indexed by the one that the fewest URLs contain. The
tokens of a URL fetch its candidate rules, and only their expressions run.

Host rules (``site/path``) decide first, the longest that fits; then
pattern rules, where a fitting one blocks; all other URLs are allowed. A
null URL or one without ``://`` has an empty host and path, which fit no rule.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path together; ``tokens`` are those it needs, at least one."""
    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    host_rule: bool = False


def host_rule(rule: str, verdict: str) -> UrlRule:
    """A rule for ``host/path``: the host with all its subdomains, where the path starts with the rule's."""
    host, _, path = rule.partition("/")
    whole = f"{host}/{path}".rstrip("/")
    # The last token of the path may go on in the URL, so it can only be indexed if a slash ends it.
    tokens = TOKEN.findall(host) + (TOKEN.findall(path.lower()) if path.endswith("/") else TOKEN.findall(path.lower().rpartition("/")[0]))
    if not tokens:
        raise ValueError(f"a rule needs a literal token: {whole}")
    return UrlRule(rule, rf"\A(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(tokens), verdict, True)


def path_rule(word: str) -> UrlRule:
    """Blocks URLs with ``word`` as a whole part of the path."""
    return UrlRule(word, rf"/(?:[^/]*/)*{re.escape(word)}(?:[/.]|\Z)", tuple(TOKEN.findall(word)), "block")


#: Parts of paths that lead to forms, carts and scripts rather than text.
DEFAULT_PATTERNS = tuple(map(path_rule, ("login", "signin", "signup", "logout", "cart", "checkout", "wp-admin", "wp-login", "cgi-bin", "xmlrpc")))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path, both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return host.translate({c: c + 32 for c in range(65, 91)}), path


class RuleIndex:
    def __init__(self, rules: Sequence[UrlRule], frequency: dict[str, int]):
        self.by_token: dict[str, list[tuple[re.Pattern, UrlRule]]] = defaultdict(list)
        for rule in rules:
            rarest = min(rule.tokens, key=lambda t: (frequency.get(t, 0), t))
            self.by_token[rarest].append((re.compile(rule.pattern, re.DOTALL), rule))

    def judge(self, url: str | None) -> tuple[str, str, str | None, str]:
        host, path = split_url(url)
        place = host + path
        tokens = set(TOKEN.findall(place.lower()))
        fitting = [rule for t in tokens if t in self.by_token for pattern, rule in self.by_token[t] if pattern.search(place)]
        hosts = [rule for rule in fitting if rule.host_rule]
        if hosts:
            best = max(hosts, key=lambda rule: (len(rule.name), rule.name))
            return host, path, best.name, best.verdict
        return host, path, None, "block" if fitting else "allow"


def token_frequency(pages: DataFrame, url: str, rules: Sequence[UrlRule]) -> dict[str, int]:
    """In how many URLs each token of the rules occurs; no longer than the rules."""
    wanted = sorted({t for rule in rules for t in rule.tokens})
    tokens = pages.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(TOKEN.pattern), F.lit(0)))).alias("token"))
    return {r.token: r["count"] for r in tokens.where(F.col("token").isin(wanted)).groupBy("token").count().collect()}


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", into: str = "url_verdict") -> DataFrame:
    """``pages`` with a struct column ``into`` (replaced if it exists): host, path, rule (of host rules) and verdict."""
    index = RuleIndex(rules, token_frequency(pages, url, rules))

    @F.arrow_udf("struct<host:string, path:string, rule:string, verdict:string>")
    def judge(urls: pa.Array) -> pa.Array:
        rows = [index.judge(u) for u in urls.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(4)], ["host", "path", "rule", "verdict"])

    return pages.withColumn(into, judge(F.col(url)))
