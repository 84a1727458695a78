"""Builds: several tables under one folder that go live together.

A build writes its tables beside the live ones and then replaces one pointer,
``_MODEL``, which lists the files of every table.  Readers so see all tables of
one build or all of the build before it.  A build that was stopped can be taken
up again: tables that it had finished are kept, and nothing of an earlier build is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dimforge.sources.storage import (
    MODEL_POINTER,
    VERSIONS_DIR,
    model_segments,
    read_text,
    segment_path,
    write_segment,
    write_text,
)

#: Names the build that runs in a folder and its input, until it is live.
OPEN_BUILD = "_BUILD"


class Build:
    """One build of tables under ``target``."""

    def __init__(self, spark: SparkSession, target: str, run: str, segments: dict[str, list[str]]):
        self.spark, self.target, self.run, self.segments = spark, target, run, segments

    @classmethod
    def begin(cls, spark: SparkSession, target: str, label: str, resume: bool = True) -> Build:
        """Start to replace all tables; with ``resume``, take up a stopped build of the same ``label``."""
        unfinished = (read_text(spark, f"{target}/{OPEN_BUILD}") or "").split()
        run = unfinished[1] if resume and unfinished[:1] == [label] else uuid.uuid4().hex[:20]
        write_text(spark, f"{target}/{OPEN_BUILD}", f"{label} {run}")
        return cls(spark, target, run, {})

    @classmethod
    def upon(cls, spark: SparkSession, target: str, run: str | None = None) -> Build:
        """Start from the live tables: those not written anew stay, and :meth:`add` appends to them.

        ``run`` labels what this build writes.
        """
        return cls(spark, target, run or uuid.uuid4().hex[:20], model_segments(spark, target))

    def _write(self, name: str, df: DataFrame, sort_by: list[str] | None) -> tuple[str, int]:
        segment = f"{self.run}.{uuid.uuid4().hex[:12]}"
        return segment, write_segment(self.spark, df, f"{self.target}/{name}/{VERSIONS_DIR}/{segment}", sort_by)

    def write(self, name: str, df: DataFrame, sort_by: list[str] | None = None, before_finish=None) -> tuple[DataFrame, int]:
        """Write a table, or read it back if this build has finished it before; returns it with its row count."""
        record = f"{self.target}/_builds/{self.run}/{name}"
        done = (read_text(self.spark, record) or "").split()
        if not done:
            segment, rows = self._write(name, df, sort_by)
            if before_finish is not None:
                before_finish(name)
            write_text(self.spark, record, f"{segment} {rows}")
            done = [segment, str(rows)]
        self.segments[name] = [done[0]]
        return self.read(name), int(done[1])

    def add(self, name: str, df: DataFrame) -> int:
        """Append rows to a table, which may be new; returns how many."""
        segment, rows = self._write(name, df, None)
        self.segments[name] = [*self.segments.get(name, []), segment]
        return rows

    def take(self, name: str, path: str) -> None:
        """Make files that lie elsewhere the first rows of a table, without copying them."""
        self.segments[name] = [path]

    def read(self, name: str) -> DataFrame:
        """A table as this build has it, live or not."""
        return self.spark.read.parquet(*[segment_path(self.target, name, s) for s in self.segments[name]])

    def commit(self) -> None:
        """Make all tables of this build the live ones."""
        lines = [" ".join([name, *segments]) for name, segments in sorted(self.segments.items())]
        write_text(self.spark, f"{self.target}/{MODEL_POINTER}", "\n".join(lines))
        write_text(self.spark, f"{self.target}/{OPEN_BUILD}", "")
