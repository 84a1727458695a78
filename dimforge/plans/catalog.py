"""Per-session cache of built models.

Building a model writes its tables once to the shared scratch area; every
report of the same session and data folder then reads those tables instead
of rebuilding them.  The cache key includes the application id, so a new
session never sees another session's files.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class Model:
    """Materialised tables of one model, with their row counts."""

    tables: dict[str, DataFrame]
    rows: dict[str, int]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


_lock = threading.Lock()
_models: dict[tuple[str, str, str], Model] = {}


def cached_model(
    spark: SparkSession, kind: str, data_dir: str, build: Callable[[], Model]
) -> Model:
    """Return the model ``kind`` for ``data_dir``, building it on first use."""
    key = (spark.sparkContext.applicationId, kind, data_dir.rstrip("/"))
    with _lock:
        model = _models.get(key)
    if model is None:
        model = build()
        with _lock:
            _models[key] = model
    return model


def forget_models() -> None:
    """Drop every cached model (the written files stay where they are)."""
    with _lock:
        _models.clear()


def build_in_levels(
    levels: list[list[str]],
    plan: Callable[[str, dict], DataFrame],
    sink: Callable[[str, DataFrame], tuple[DataFrame, int]],
) -> Model:
    """Build tables level by level; tables of one level run as concurrent jobs.

    ``plan(name, tables)`` gives a table's plan from the tables built
    in earlier levels; ``sink`` writes it and returns the written table and
    its row count.  Independent tables then share the cluster instead of
    waiting for each other.
    """
    tables: dict[str, DataFrame] = {}
    rows: dict[str, int] = {}
    for level in levels:
        known = dict(tables)
        with ThreadPoolExecutor(max_workers=max(1, len(level))) as pool:
            done = {name: pool.submit(lambda n: sink(n, plan(n, known)), name) for name in level}
            for name, fut in done.items():
                tables[name], rows[name] = fut.result()
    return Model(tables, rows)
