"""Every job of ``faultline.plans`` by name, for callers that pick jobs at run time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faultline.plans import  incidents

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {}


def _register(module) -> None:
    for name in getattr(module, "__all__", []):
        QUERIES[name] = getattr(module, name)
