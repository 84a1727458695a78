"""Warehouse loads: full rebuilds, mart publishing and incremental appends.

Every load is a build (``sources.builds``): its tables are written beside the
live ones and go live together at its end, after its checks.  Readers never see
tables of two loads.  A full rebuild that was stopped and is started again on
the same input keeps the tables that it had finished.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimforge.functions.columns import INTEGER_TEXT, SALE_COLUMNS, clean, to_date, to_decimal
from dimforge.operators.keys import dense_key_by_digest, dense_key_by_number, dense_key_by_text
from dimforge.plans.audits import (
    STORED_DECIMALS,
    not_null_violations,
    reference_violations,
    unique_key_violations,
    with_failed_columns,
)
from dimforge.plans.catalog import Model
from dimforge.plans.snowflake import (
    SINGLE_LOOKUPS,
    SNOW_BUILD_ORDER,
    SNOW_ENTITIES,
    build_snowflake,
    snow_table,
)
from dimforge.plans.entities import (
    SNOW_CUSTOMER,
    SNOW_PET,
    SNOW_PRODUCT,
    SNOW_SELLER,
    SNOW_STORE,
    SNOW_SUPPLIER,
    STAR_ENTITIES,
    EntitySpec,
)
from dimforge.plans.star import build_star, star_dimension, star_fact, star_model
from dimforge.plans.star_reports import MART_SCHEMAS, MARTS
from dimforge.plans.views import register_model, view_sizes
from dimforge.sources.builds import Build
from dimforge.sources.storage import materialize, publish, read_published, scratch_path
from dimforge.sources.tables import RAW_TABLE, read_delta_sales, read_raw_sales, table_path

RAW_NAME = "mock_data"
# Bump when the model definitions change, so old outputs are not reused.
MODEL_REVISION = "1"

COUNT_SCHEMA = StructType(
    [StructField("table_name", StringType(), False), StructField("row_count", LongType(), False)]
)


def input_fingerprint(spark: SparkSession, df: DataFrame, kind: str) -> str:
    """A label for one build: the model kind and the input files' names,
    sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [kind, MODEL_REVISION]
    for f in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        parts.append(f"{f}:{status.getLen()}:{status.getModificationTime()}")
    if len(parts) == 2:  # rows without files, of which no later load can be sure
        parts.append(uuid.uuid4().hex)
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:20]


def _built(
    build: Build, make: Callable[..., Model], raw: DataFrame, before_finish: Callable[[str], None] | None = None
) -> Model:
    """A model whose tables are written to ``build``."""
    return make(build.spark, raw, lambda name, df: build.write(name, df, before_finish=before_finish))


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """Row counts recorded while writing, as a DataFrame."""
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def _new_target(spark: SparkSession, what: str) -> str:
    return scratch_path(spark, what, uuid.uuid4().hex)


# --------------------------------------------------------------- star


def load_star(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    resume: bool = True,
    before_finish: Callable[[str], None] | None = None,
) -> tuple[Model, DataFrame]:
    """Rebuild the star model under ``target``: six dimensions, then the fact.

    ``before_finish`` is called with a table's name when its rows are written,
    before the build counts it as finished.  Returns the model read back from
    ``target`` and a (table_name, row_count) table that includes the raw table
    as ``mock_data``.
    """
    build = Build.begin(spark, target, input_fingerprint(spark, raw, "star"), resume)
    model = _built(build, build_star, raw, before_finish)
    build.commit()
    raw_rows = raw.count()
    counts = [(RAW_NAME, raw_rows), *[(n, model.rows[n]) for n in model.tables]]
    return model, _counts(spark, counts)


def build_star_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Full rebuild of the star model from the raw table, with row counts.

    Its tables and views are then those of the database ``star``.
    """
    target = target or _new_target(spark, "star_warehouse")
    _, counts = load_star(spark, read_raw_sales(spark, data_dir), target)
    register_model(spark, "star", target, [table_path(data_dir, RAW_TABLE)])
    return counts


def rebuild_star_with_delta(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Full star refresh over the raw table plus the delta; keys re-ranked.

    Every delta row becomes a fact, re-sent copies included; values that do
    not parse become NULL.
    """
    target = target or _new_target(spark, "star_with_delta")
    raw = read_raw_sales(spark, data_dir)
    delta = read_delta_sales(spark, data_dir).select("source_row_id", *SALE_COLUMNS)
    model, counts = load_star(spark, raw.unionByName(delta), target)
    return counts.where(F.col("table_name") != RAW_NAME)


def append_star(spark: SparkSession, lines: DataFrame, target: str, label: str | None = None) -> None:
    """Add sale lines to the star model live under ``target``: new members, then one fact for each line.

    Members that exist keep their key and attributes; keys of new ones continue
    from the highest.  Everything goes live at once, in files that bear ``label``.
    """
    build = Build.upon(spark, target, label)
    lines = materialize(spark, lines, "arrived").df

    def extend(spec: EntitySpec) -> DataFrame:
        known = build.read(spec.table)
        fresh = star_dimension(lines, spec).join(known.select(spec.natural_key), spec.natural_key, "left_anti")
        keyed = dense_key_by_digest(fresh.drop(spec.key), spec.key, spec.natural_key, _max_key(known, spec.key) + 1)
        build.add(spec.table, keyed.select(*known.columns))
        return build.read(spec.table)

    with ThreadPoolExecutor(len(STAR_ENTITIES)) as pool:
        dims = dict(zip([spec.table for spec in STAR_ENTITIES], pool.map(extend, STAR_ENTITIES)))
    known = build.read("fact_sales")
    key = (F.col("sale_key") + _max_key(known, "sale_key")).cast(known.schema["sale_key"].dataType)
    build.add("fact_sales", star_fact(lines, dims).withColumn("sale_key", key).select(*known.columns))
    build.commit()


def facts_with_natural_keys(spark: SparkSession, target: str) -> DataFrame:
    """Facts of the star model under ``target`` with the natural keys of their members in place of the surrogate keys."""
    facts = read_published(spark, target, "fact_sales")
    for spec in STAR_ENTITIES:
        facts = facts.join(read_published(spark, target, spec.table).select(spec.key, spec.natural_key), spec.key, "left")
    measures = ["source_row_id", "sale_date", "sale_quantity", "sale_total_price", "sale_unit_price"]
    return facts.select(*measures, *[spec.natural_key for spec in STAR_ENTITIES])


class SchemaError(ValueError):
    """A mart's columns are not the declared ones."""


def with_declared_schema(name: str, mart: DataFrame, schema: str) -> DataFrame:
    """``mart``, after a check that it has the columns of ``schema`` in order and type."""
    declared = [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(schema)]
    if mart.dtypes != declared:
        raise SchemaError(f"{name} must have {declared}, not {mart.dtypes}")
    return mart


def write_marts(build: Build, model: Model) -> DataFrame:
    """Write the six report marts to ``build``, each sorted by its sort key.

    Returns (mart_name, row_count, revenue_total) read from the written marts.
    """
    frames = []
    for name, (make, sort_key, revenue_col) in MARTS.items():
        mart = with_declared_schema(name, make(model), MART_SCHEMAS[name])
        written, rows = build.write(name, mart, sort_by=sort_key)
        # Doubles hold cents exactly enough to be read back as such, but their sum would drift.
        total = F.sum(F.col(revenue_col).cast("decimal(28,2)")).cast("double").alias("revenue_total")
        frames.append(written.agg(total).select(F.lit(name).alias("mart_name"), F.lit(rows).cast("bigint").alias("row_count"), "revenue_total"))
    return reduce(DataFrame.unionByName, frames)


def publish_report_marts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Compute the six marts from the star model and publish them sorted."""
    build = Build.upon(spark, target or _new_target(spark, "marts"))
    totals = write_marts(build, star_model(spark, data_dir))
    build.commit()
    return totals


# ----------------------------------------------------------- snowflake


def strict_violations(raw: DataFrame) -> DataFrame:
    """(column, rows) of values that a strict snowflake load cannot type.

    A value counts when a row that the load keeps for that table holds it:
    entity columns on rows whose identifying column is present, sale columns
    on every row.
    """

    def failed(col: str, kind: str, p: int = 0, s: int = 0) -> F.Column:
        v = clean(col)
        if kind == "int":
            parsed = F.when(v.rlike(INTEGER_TEXT), v.try_cast("int"))
        elif kind == "decimal":
            parsed = to_decimal(v, p, s)
        else:
            parsed = to_date(v)
        if col == "sale_total_price":  # read with more places than it is stored with
            parsed = F.round(parsed, 2).try_cast(STORED_DECIMALS[col])
        return v.isNotNull() & parsed.isNull()

    checks: list[tuple[str, F.Column]] = [
        ("id", failed("id", "int")),
        ("sale_date", failed("sale_date", "date")),
        ("sale_quantity", failed("sale_quantity", "int")),
        ("sale_total_price", failed("sale_total_price", "decimal", 28, 10)),
    ]
    for spec in (SNOW_CUSTOMER, SNOW_SELLER, SNOW_PRODUCT, SNOW_STORE, SNOW_SUPPLIER, SNOW_PET):
        kept = clean(spec.required).isNotNull()
        for a in spec.attributes:
            if a.kind != "text":
                checks.append(
                    (f"{spec.table}.{a.source}", kept & failed(a.source, a.kind, a.precision, a.scale))
                )
    agg = raw.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    pairs = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column"), F.col(f"c{i}").alias("rows"))
                  for i, (n, _) in enumerate(checks)])
    )
    return agg.select(pairs.alias("p")).select("p.column", "p.rows").where(F.col("rows") > 0)


class StrictTypingError(ValueError):
    """A strict load met a value it cannot type; nothing was written."""


class ConstraintError(ValueError):
    """A loaded model broke a key, not-null or reference constraint."""


def load_snowflake(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    resume: bool = True,
    check: bool = True,
) -> tuple[Model, DataFrame]:
    """Rebuild the snowflake model under ``target``, parents before children.

    Fails before writing anything if a kept row holds a value that does not
    parse or fit, and before anything goes live if a key, not-null or reference
    constraint is broken.
    """
    bad = strict_violations(raw).collect()
    if bad:
        listing = ", ".join(f"{r['column']} ({r['rows']} rows)" for r in bad)
        raise StrictTypingError(f"unparseable values, nothing written: {listing}")
    build = Build.begin(spark, target, input_fingerprint(spark, raw, "snowflake"), resume)
    model = _built(build, build_snowflake, raw)
    if check:
        assert_constraints(model, raw)
    build.commit()
    counts = [(RAW_NAME, raw.count()), *[(n, model.rows[n]) for n in SNOW_BUILD_ORDER]]
    return model, _counts(spark, counts)


def assert_constraints(model: Model, raw: DataFrame) -> None:
    """Raise if a key, not-null or reference constraint is broken, naming how often each one is."""
    models = {"snowflake": model}
    duplicates = unique_key_violations(models).groupBy("table_name", "column_names")
    broken = [
        *duplicates.agg(F.count(F.lit(1)).alias("repeated_values")).collect(),
        *not_null_violations(models).where(F.col("null_count") > 0).collect(),
        *reference_violations(models, raw).where(F.col("orphan_count") > 0).collect(),
    ]
    if broken:
        raise ConstraintError("constraint violations: " + "; ".join(map(str, broken)))


def build_snowflake_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Full strict rebuild of the snowflake model, with row counts per table.

    Its tables and views are then those of the database ``snowflake``.
    """
    target = target or _new_target(spark, "snowflake_warehouse")
    _, counts = load_snowflake(spark, read_raw_sales(spark, data_dir), target)
    register_model(spark, "snowflake", target, [table_path(data_dir, RAW_TABLE)])
    return counts.orderBy("table_name")


# ------------------------------------------------- incremental snowflake

LOOKUP_NAMES = {"dim_country": ["country_name"], "dim_city": ["city_name", "country_key"]}
LOOKUP_NAMES.update({t: [n] for t, (_, n, _) in SINGLE_LOOKUPS.items()})
LOOKUP_KEYS = {"dim_country": "country_key", "dim_city": "city_key"}
LOOKUP_KEYS.update({t: k for t, (k, _, _) in SINGLE_LOOKUPS.items()})
ENTITY_BY_TABLE = {s.table: s for s in (SNOW_SUPPLIER, *SNOW_ENTITIES)}


def _max_key(df: DataFrame, key: str) -> int:
    row = df.agg(F.max(key).alias("m")).first()
    return int(row["m"] or 0)


def new_rows(spark: SparkSession, name: str, candidate: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``candidate`` whose identity ``existing`` lacks, keyed from its max."""
    if name == "fact_sales":
        fresh = candidate.join(existing.select("source_row_id"), "source_row_id", "left_anti")
        start = _max_key(existing, "sale_key") + 1
        return dense_key_by_number(fresh.drop("sale_key"), "sale_key", "source_row_id", start).select(
            *existing.columns
        )
    if name in LOOKUP_NAMES:
        names, key = LOOKUP_NAMES[name], LOOKUP_KEYS[name]
        fresh = candidate.select(*names).join(existing.select(*names), names, "left_anti")
        start = _max_key(existing, key) + 1
        return dense_key_by_text(fresh, key, names, start).select(*existing.columns)
    spec = ENTITY_BY_TABLE[name]
    nk, key = spec.natural_key, spec.key
    fresh = candidate.join(existing.select(nk), nk, "left_anti").drop(key)
    start = _max_key(existing, key) + 1
    return dense_key_by_digest(fresh, key, nk, start).select(*existing.columns)


def set_aside_unstorable(spark: SparkSession, delta: DataFrame, target: str) -> DataFrame:
    """Publish whole rows that the snowflake model cannot store as ``quarantine``; return the others.

    Quarantined rows keep their text as it arrived and name their failing
    columns, so they can be repaired and loaded again.
    """
    checked = with_failed_columns(delta)
    failing = F.size("failed_columns") > 0
    publish(spark, checked.where(failing), target, "quarantine", uuid.uuid4().hex[:20])
    return checked.where(~failing).drop("failed_columns")


def quarantine_delta_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Part the delta for a snowflake load: ``accepted`` rows to load, and the quarantined rows returned."""
    target = target or _new_target(spark, "delta_quarantine")
    accepted = set_aside_unstorable(spark, read_delta_sales(spark, data_dir), target)
    publish(spark, accepted, target, "accepted", uuid.uuid4().hex[:20])
    return read_published(spark, target, "quarantine")


def append_snowflake(
    spark: SparkSession, model: Model, delta: DataFrame, target: str
) -> DataFrame:
    """Add accepted delta rows to a published snowflake model; never update.

    Each table gains only identities it lacks (attributes from the lowest
    ``source_row_id`` among the new rows, keys continuing from the current
    maximum), parents first so children link to new parents; all additions go
    live together.  Rows with a value that does not parse or fit go to
    ``quarantine`` whole.  Returns
    (table_name, rows_before, rows_after).
    """
    accepted = set_aside_unstorable(spark, delta, target).select("source_row_id", *SALE_COLUMNS)
    build, tables, result = Build.upon(spark, target), dict(model.tables), []
    for name in SNOW_BUILD_ORDER:
        before = model.rows[name]
        candidate = snow_table(accepted, name, tables)
        added = build.add(name, new_rows(spark, name, candidate, tables[name]))
        tables[name] = build.read(name)
        result.append((name, before, before + added))
    build.commit()
    schema = "table_name string, rows_before bigint, rows_after bigint"
    return spark.createDataFrame(result, schema)


def append_delta_snowflake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the snowflake model from the raw table, then append the delta."""
    target = target or _new_target(spark, "snowflake_incremental")
    model, _ = load_snowflake(spark, read_raw_sales(spark, data_dir), target, check=False)
    return append_snowflake(spark, model, read_delta_sales(spark, data_dir), target)


def query_views_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both models, register their tables and report views, and read every view by its name."""
    build_star_warehouse(spark, data_dir)
    build_snowflake_warehouse(spark, data_dir)
    return view_sizes(spark, {"star": "star", "snowflake": "snowflake"})
