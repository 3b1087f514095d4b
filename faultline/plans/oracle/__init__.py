"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is a SELECT over the tables registered as views
under their own names (``landed_incidents``, ``lineitem`` ...). It may use
the common table expressions of ``star_prelude.sql`` (``raw``,
``enriched``, ``dedup``, ``counters``, ``fact``, ``hourly``, ``regions``,
``servers``), which ``load`` prepends. The SQL is written independently
of the Spark code and serves as its test.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
PRELUDE_NAME = "star_prelude"


def _prelude() -> str:
    return (_HERE / f"{PRELUDE_NAME}.sql").read_text().strip().rstrip(",")


def load(name: str) -> str:
    body = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    prelude = _prelude()
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {prelude},\n{body[14:].lstrip()}"
    if body[:4].upper() == "WITH":
        return f"WITH {prelude},\n{body[4:].lstrip()}"
    return f"WITH {prelude}\n{body}"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != PRELUDE_NAME)


def load_all() -> dict[str, str]:
    return {n: load(n) for n in names()}
