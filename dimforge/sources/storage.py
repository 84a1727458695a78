"""Shared storage: where intermediate tables live and how tables are published.

Intermediate tables (a materialised model, a label-propagation round) are
written under the session's ``spark.checkpoint.dir``, which on a cluster names
a shared file system that survives executor loss.  A local session without
one gets a private temporary folder; a cluster session without one is an
error, because a machine-local folder is not visible to other executors.

Published tables use versioned folders and a small pointer that is replaced
only after a version is completely written, so a reader never sees a
half-written table.  A table has a ``_CURRENT`` pointer of its own, or is listed
in the folder's ``_MODEL`` pointer with others that change together
(``sources.builds``).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CURRENT_POINTER = "_CURRENT"
MODEL_POINTER = "_MODEL"
VERSIONS_DIR = "_versions"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dimforge-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root that belongs to this application."""
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_root(spark), "dimforge", app, *parts])


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write a sibling, then rename over."""
    jvm = spark.sparkContext._jvm
    fs, hpath = _jvm_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # FileSystem.rename does not replace; the rename-with-overwrite option does.
    rename_option = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(rename_option, 1)
    overwrite[0] = rename_option.OVERWRITE
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        hpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    fc.rename(tmp, hpath, overwrite)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_counted(df: DataFrame, path: str, mode: str = "errorifexists", **options) -> int:
    """Write ``df`` as Parquet and return its row count from the same pass."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.parquet(path)
    return int(obs.get["rows"])


@dataclass
class Materialized:
    df: DataFrame
    rows: int
    path: str


def materialize(spark: SparkSession, df: DataFrame, *parts: str, **options) -> Materialized:
    """Write ``df`` to the shared scratch area and read it back.

    This cuts the lineage (a lost executor recomputes from the written files,
    not from the raw input) and lets several reports reuse one computation.
    """
    path = scratch_path(spark, *parts, uuid.uuid4().hex)
    rows = write_counted(df, path, **options)
    return Materialized(spark.read.parquet(path), rows, path)


def model_segments(spark: SparkSession, target: str) -> dict[str, list[str]]:
    """The files of every table that is live under ``target`` as part of a model."""
    lines = (read_text(spark, f"{target}/{MODEL_POINTER}") or "").splitlines()
    return {name: segments for name, *segments in map(str.split, lines)}


def segment_path(target: str, name: str, segment: str) -> str:
    """Where a segment lies: under its table, or anywhere if it is a whole path."""
    return segment if "/" in segment else f"{target}/{name}/{VERSIONS_DIR}/{segment}"


def _pointer(spark: SparkSession, target: str, name: str) -> list[str]:
    listed = model_segments(spark, target).get(name)
    if listed:
        return listed
    text = read_text(spark, f"{target}/{name}/{CURRENT_POINTER}")
    return [line.strip() for line in (text or "").splitlines() if line.strip()]


def current_version(spark: SparkSession, target: str, name: str) -> str | None:
    """The version (first segment's run label) of a published table, or None."""
    segments = _pointer(spark, target, name)
    return segments[0].split(".")[0] if segments else None


def published_paths(spark: SparkSession, target: str, name: str) -> list[str]:
    segments = _pointer(spark, target, name)
    if not segments:
        raise FileNotFoundError(f"table {name} has not been published under {target}")
    return [segment_path(target, name, segment) for segment in segments]


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read the current version of a published table (all its segments)."""
    return spark.read.parquet(*published_paths(spark, target, name))


def write_segment(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    sort_by: list[str] | None = None,
    partition_by: list[str] | None = None,
) -> int:
    """Write one part of a table and return its row count."""
    out = df
    if sort_by:
        order = [F.col(c).asc_nulls_first() for c in sort_by]
        out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    obs = Observation()
    writer = out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def publish(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    name: str,
    version: str,
    sort_by: list[str] | None = None,
    partition_by: list[str] | None = None,
    before_commit: Callable[[str], None] | None = None,
) -> int:
    """Write ``df`` as a new version of ``target/name`` and switch readers to it.

    The data goes to a fresh attempt folder; only after the write finished is
    the ``_CURRENT`` pointer replaced.  A crash before that leaves the previous
    version visible.  ``sort_by`` range-partitions and sorts the files so that
    min/max statistics let later readers skip row groups.
    """
    segment = f"{version}.{uuid.uuid4().hex[:12]}"
    path = f"{target}/{name}/{VERSIONS_DIR}/{segment}"
    rows = write_segment(spark, df, path, sort_by, partition_by)
    if before_commit is not None:
        before_commit(name)
    write_text(spark, f"{target}/{name}/{CURRENT_POINTER}", segment)
    return rows


def segment_labels(spark: SparkSession, target: str, name: str) -> list[str]:
    """Labels of the segments of a published table (empty if unpublished)."""
    return [seg.split(".")[0] for seg in _pointer(spark, target, name)]


def append_segment(
    spark: SparkSession, df: DataFrame, target: str, name: str, label: str | None = None
) -> int:
    """Append ``df`` to a table as a new segment; old rows stay as they are.

    A table not yet published gets its first segment.  ``label`` names the
    segment (default: the table's version label).
    """
    segments = _pointer(spark, target, name)
    if label is None:
        if not segments:
            raise FileNotFoundError(f"table {name} has not been published under {target}")
        label = segments[0].split(".")[0]
    segment = f"{label}.{uuid.uuid4().hex[:12]}"
    path = f"{target}/{name}/{VERSIONS_DIR}/{segment}"
    rows = write_segment(spark, df, path, None, None)
    write_text(spark, f"{target}/{name}/{CURRENT_POINTER}", "\n".join([*segments, segment]))
    return rows
