"""Load jobs: extract and land, refresh Silver in full, merge landed batches.

The order of every incremental step is: land the batch, store the table's new
mark (the landing's history entry), merge, log the merge.  Each step commits
by appending one history entry after its files are written, so a stop at any
point leaves the lake in a state a rerun converges from:

* a landed but unmerged batch stays in Bronze and is merged by the next run,
  in batch order;
* a merged batch is recorded durably and is not merged again (a replay would
  be harmless anyway, since the upsert replaces rows by key);
* a half-written version folder has no history entry and is never read.

Tables load independently: one table's failure is reported and the others go
on.  Only control rows, marks and per-batch counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.conform import AUDIT_COLUMNS, to_silver
from ..operators import incremental, upsert, validate
from ..operators.blocks import key_set, mark_members
from ..sources.extract import file_reader, full_extract
from ..sources.files import read_control, read_extract, read_landing, table_path
from ..sources import lakehouse
from ..sources.lakehouse import KEYS_PER_RANGE, RANGE, Lakehouse, key_range
from ..spec import EXTRACT_TABLES, FACT_LANDINGS, LANDINGS, SPECS
from .silver import RUN_LOAD_TIME

INGEST_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), True),
    T.StructField("load_type", T.StringType(), True),
    T.StructField("rows_landed", T.LongType(), True),
    T.StructField("old_watermark", T.TimestampNTZType(), True),
    T.StructField("new_watermark", T.TimestampNTZType(), True),
])

MERGE_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("batch_rows", T.LongType(), True),
    T.StructField("distinct_keys", T.LongType(), True),
    T.StructField("inserted", T.LongType(), True),
    T.StructField("updated", T.LongType(), True),
    T.StructField("action", T.StringType(), True),
    T.StructField("target_before", T.LongType(), True),
    T.StructField("rows_after", T.LongType(), True),
    T.StructField("conformed_rows", T.LongType(), True),
    T.StructField("unchanged", T.LongType(), True),
])


# Tables that later batches are merged into; they are kept in key ranges.
MERGED_TABLES = {*LANDINGS.values(), *FACT_LANDINGS.values()}
FEW_ROWS = 1_000_000  # tables up to this size are shuffled whole when written


def read_full_extracts(spark: SparkSession, source_dir: str, tables=EXTRACT_TABLES) -> dict[str, DataFrame]:
    return {t: read_extract(spark, source_dir, t) for t in tables}


def _parallel(fn, items, workers: int = 4) -> list:
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items) or 1))) as pool:
        return list(pool.map(fn, items))


# ----------------------------------------------------------- full refresh
def full_refresh_silver(lake: Lakehouse, extracts: dict[str, DataFrame], loaded_at=RUN_LOAD_TIME,
                        parallel: int = 4) -> DataFrame:
    """Conform each full extract and replace its Silver table whole.

    The bootstrap and recovery path.  An incremental batch (a frame carrying
    ``batch_id``, or extracted by its watermark) is refused: overwriting Silver with
    it would lose every other row.  Each table is written as a new version (so it can be
    replaced while it is being read), registered in schema ``silver`` and
    logged with one history entry.  Returns ``table_name, row_count``.
    """
    for name, df in extracts.items():
        if incremental.is_changes_only(df):
            raise ValueError(f"{name}: an incremental batch cannot replace a Silver table")
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS silver LOCATION '{lake.root}/_catalog/silver.db'")

    def one(name: str):
        key = SPECS[name].key if name in MERGED_TABLES else None
        entry = lake.write_table(to_silver(extracts[name], name, loaded_at), "silver", name, "OVERWRITE", key=key,
                                 gathered=key is not None and lies_in_ranges(extracts[name], key))
        return name, entry["rows_after"]

    rows = _parallel(one, sorted(extracts), parallel)
    return lake.spark.createDataFrame(rows, "table_name string, row_count bigint").orderBy("table_name")


def lies_in_ranges(rows: DataFrame, key: str) -> bool:
    """Whether the rows of a key range come from few tasks, as in an extract written in key order.

    Looks at the key column only.  Rows in key order meet one range more with each task;
    twice as many are let pass.  Small tables are better gathered into one file a range.
    """
    met = rows.groupBy(F.spark_partition_id().alias("task"), key_range(key, lakehouse.KEYS_PER_RANGE).alias("range")).agg(F.count(F.lit(1)).alias("rows"))
    r = met.agg(F.count(F.lit(1)).alias("files"), F.count_distinct("task").alias("tasks"), F.count_distinct("range").alias("ranges"), F.sum("rows").alias("rows")).first()
    return (r["rows"] or 0) > FEW_ROWS and r["files"] <= 2 * (r["tasks"] + r["ranges"])


def full_refresh_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bootstrap Silver from full extracts of the nine source tables; rows written per table."""
    lake = Lakehouse.fresh(spark, "full-refresh")
    return full_refresh_silver(lake, read_full_extracts(spark, source_dir))


def conform_to_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Silver transform of the lab results extract (decimals, two audit columns)."""
    return to_silver(read_extract(spark, source_dir, "lab_results"), "lab_results", RUN_LOAD_TIME)


def extract_full_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full extract of patients with the declared schema, within one fixed key range."""
    return full_extract(spark, table_path(source_dir, "patients"), SPECS["patients"])


# ---------------------------------------------------------------- ingest
def control_rows(control: DataFrame) -> list[dict]:
    """The active control rows, collected: a handful of configuration rows."""
    return [r.asDict() for r in incremental.active_tables(control).collect()]


def current_control(lake: Lakehouse, base_control: DataFrame) -> DataFrame:
    """The control table with every mark stored by landings in ``lake``.

    A table's mark is the one its newest extraction stored; a full reload stores
    NULL.  Batches that arrived as landings say nothing about how far the source
    was read.
    """
    newest: dict[str, dict] = {}
    for e in lake.entries("bronze"):
        if e["operation"] == "LAND" and e.get("status") == "OK" and e.get("source_batch_id") is None:
            if e["table_name"] not in newest or e["batch_id"] >= newest[e["table_name"]]["batch_id"]:
                newest[e["table_name"]] = e
    marks = lake.spark.createDataFrame([(t, e.get("watermark")) for t, e in sorted(newest.items())],
                                       "table_name string, new_watermark timestamp_ntz")
    return incremental.advance_watermarks(base_control, marks)


def ingest(lake: Lakehouse, control: DataFrame, read_source: Callable[[str], DataFrame],
           parallel: int = 4) -> DataFrame:
    """Extract every active table and land it as a new Bronze batch.

    Full reloads land every row; incremental tables land rows whose watermark
    is strictly greater than the stored mark.  The mark stored with the
    landing is the maximum landed watermark (the old mark when nothing
    landed).  Tables succeed or fail independently.  Returns one row per
    active table: ``table_name, load_type, rows_landed, old_watermark,
    new_watermark`` (NULL counts for a table that failed).
    """
    configs = control_rows(control)

    def one(cfg: dict):
        table, load_type = cfg["table_name"], cfg["load_type"]
        old = cfg["last_watermark"]
        try:
            source = read_source(table)
            full = not incremental.is_incremental(load_type)
            column = None if full else cfg["watermark_column"]
            batch = source if full else incremental.extract_changes(source, column, old)
            batch_id = next_batch_id(lake, table)
            entry = lake.land(batch, table, batch_id, watermark=None if full else old,
                              watermark_column=column)
            new = None if full else entry["watermark"]
            return (table, load_type, entry["input_rows"], old, new)
        except Exception as exc:  # a failed table must not stop the others
            lake.log_failure("bronze", table, "LAND", repr(exc)[:500])
            return (table, load_type, None, old, old if incremental.is_incremental(load_type) else None)

    rows = _parallel(one, configs, parallel)
    return lake.spark.createDataFrame(rows, INGEST_REPORT_SCHEMA).orderBy("table_name")


def next_batch_id(lake: Lakehouse, table: str) -> int:
    landed = lake.landed_batches(table)
    return (max(landed) + 1) if landed else 1


def _file_reader(spark: SparkSession, source_dir: str) -> Callable[[str], DataFrame]:
    return file_reader(spark, source_dir)


def ingest_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the extraction job over every active control row; report per table."""
    lake = Lakehouse.fresh(spark, "ingest")
    return ingest(lake, read_control(spark, source_dir), _file_reader(spark, source_dir))


def advance_watermarks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The control table after one extraction run (marks stored only after landing)."""
    lake = Lakehouse.fresh(spark, "watermarks")
    control = read_control(spark, source_dir)
    ingest(lake, control, _file_reader(spark, source_dir))
    return current_control(lake, control)


def active_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load configuration of every active source table, by table name."""
    return incremental.active_tables(read_control(spark, source_dir))


def _control_row(spark: SparkSession, source_dir: str, table: str) -> dict:
    rows = read_control(spark, source_dir).where(F.col("table_name") == table).collect()
    if not rows:
        raise LookupError(f"no control row for {table}")
    return rows[0].asDict()


def extract_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results changed since their stored mark (strictly later created_at)."""
    cfg = _control_row(spark, source_dir, "lab_results")
    return incremental.extract_changes(read_extract(spark, source_dir, "lab_results"),
                                       cfg["watermark_column"], cfg["last_watermark"])


def lookback_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results changed since three days before their stored mark."""
    cfg = _control_row(spark, source_dir, "lab_results")
    return incremental.lookback_extract(read_extract(spark, source_dir, "lab_results"),
                                        cfg["watermark_column"], cfg["last_watermark"],
                                        dt.timedelta(days=3))


# -------------------------------------------------------------- landings
def land_landing(lake: Lakehouse, landing: DataFrame, table: str, batch_ids=None) -> list[dict]:
    """Land the batches of a landing frame (all, or ``batch_ids``), one folder each."""
    spec = SPECS[table]
    rows = landing if batch_ids is None else landing.where(F.col("batch_id").isin([int(b) for b in batch_ids]))
    if batch_ids is not None and not batch_ids:
        return []
    return lake.land_batches(rows, table, spec.column_names, spec.watermark_column)


def land_new_batches(lake: Lakehouse, landing: DataFrame, table: str) -> list[dict]:
    """Land the batches of a landing that this lake has not landed yet, in order.

    They are numbered after the table's other batches, so that extracts and
    landings merge in the order in which they came.
    """
    entries = lake.landings(table)
    known = {e.get("source_batch_id") for e in entries}
    new = [b for b in batch_ids_of(landing) if b not in known]
    if not new:
        return []
    spec = SPECS[table]
    return lake.land_batches(landing.where(F.col("batch_id").isin(new)), table, spec.column_names,
                             spec.watermark_column, shift=max((e["batch_id"] for e in entries), default=0))


def landing_to_merge(spark: SparkSession, source_dir: str, landing: str) -> DataFrame:
    """A landing with its declared schema, once its own files were found to have those columns.

    A declared schema reads a missing column as NULL, and merging that would
    blank the column in Silver.
    """
    table = (LANDINGS | FACT_LANDINGS)[landing]
    check_landing_schema(spark.read.parquet(table_path(source_dir, landing)), table)
    return read_landing(spark, source_dir, landing)


def land_landing_with_manifest(lake: Lakehouse, landing: DataFrame, table: str) -> DataFrame:
    """Land every batch and store its manifest as ``_manifest.json`` in the batch folder.

    The manifest (rows, distinct keys, watermark bounds, checksum) is computed
    from the landed files, so it describes what was actually written.  Spark
    skips files starting with an underscore, so the batch reads unchanged.
    """
    spec = SPECS[table]
    land_landing(lake, landing, table)
    landed = lake.read_landings(table, spec.schema)
    rows = validate.batch_manifest(landed, table, spec.key).collect()
    for r in rows:
        lake.write_manifest(table, r["batch_id"], r.asDict())
    return lake.spark.createDataFrame(rows, validate.batch_manifest(landed, table, spec.key).schema)


def batch_ids_of(landing: DataFrame) -> list[int]:
    """Distinct batch ids of a landing (a handful of values), ascending."""
    return sorted(r[0] for r in landing.select("batch_id").distinct().collect() if r[0] is not None)


def land_batches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the patient batches, one folder per batch, and read them back typed."""
    lake = Lakehouse.fresh(spark, "land")
    land_landing(lake, read_landing(spark, source_dir, "patient_batches"), "patients")
    return lake.read_landings("patients", SPECS["patients"].schema)


# ----------------------------------------------------------------- merge
class SchemaDriftError(ValueError):
    """A landing lacks or retypes a column of its table; merging it would corrupt Silver."""


def check_landing_schema(landing: DataFrame, table: str) -> None:
    """Stop the merge of a landing whose columns break the table's declared schema.

    Added columns are tolerated (they are not merged); missing or retyped
    columns raise :class:`SchemaDriftError`.
    """
    breaking = validate.breaking_drift(validate.schema_drift(landing.schema, SPECS[table].schema, table))
    if breaking:
        raise SchemaDriftError(f"{table}: " + ", ".join(f"{r[1]} {r[2]}" for r in breaking))


def batch_stats(lake: Lakehouse, table: str, landing: DataFrame) -> dict[int, dict]:
    """What every batch of a landing brings to Silver ``table``, in one job for all.

    ``rows``, distinct ``keys``, ``null_keys``, the key ``ranges`` touched, and the keys
    ``inserted``: those that neither the table nor an earlier batch of the landing
    holds.  This does not look at what a merge writes, so the row counts can show a merge that lost or
    repeated rows.  The result has one small row per batch, so it is collected.
    """
    key, current = SPECS[table].key, lake.current("silver", table)
    width = (current or {}).get("range_width") or KEYS_PER_RANGE
    keys = landing.groupBy(key, "batch_id").agg(F.count(F.lit(1)).alias("rows"))
    keys = keys.withColumn("first", F.col("batch_id") == F.min("batch_id").over(Window.partitionBy(key)))
    if current:
        held = mark_members(lake.read_table("silver", table).select(key), key, key_set(landing, key)).where("held").select(key).distinct()
        keys = keys.join(held.withColumn("held", F.lit(True)), key, "left")
    else:
        keys = keys.withColumn("held", F.lit(None).cast("boolean"))
    rows = (keys.groupBy("batch_id")
            .agg(F.sum("rows").alias("rows"), F.count(key).alias("keys"),
                 F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("rows"))), F.lit(0)).alias("null_keys"),
                 F.count_if(F.col("first") & F.col("held").isNull() & F.col(key).isNotNull()).alias("inserted"),
                 F.collect_set(key_range(key, width)).alias("ranges"))
            .collect())
    return {r["batch_id"]: r.asDict() for r in rows if r["batch_id"] is not None}


def version_order(table: str) -> tuple[str, ...]:
    """Columns that order a key's versions inside one batch: the change timestamp."""
    spec = SPECS[table]
    if "updated_at" in spec.column_names:
        return ("updated_at",)
    return (spec.watermark_column,) if spec.watermark_column else ()


def merge_batch(lake: Lakehouse, table: str, batch: DataFrame, batch_id: int, stats: dict | None,
                loaded_at=RUN_LOAD_TIME, measure_conformed: bool = False,
                changed_only: bool = False) -> tuple:
    """Merge one landed batch into Silver ``table``; return its report row.

    ``stats`` is the batch's entry of :func:`batch_stats`; None means the batch
    has no rows.  An empty batch is ``SKIPPED`` and writes nothing.  A batch with
    a NULL key is refused.  Otherwise its versions are collapsed to one per key,
    conformed and upserted.  Only the key ranges that the batch touches are
    written anew; they and the table's other files make the new version, logged
    as ``MERGE``.  A missing target table is created.

    With ``changed_only`` a matched row is rewritten only when a business
    value (any column but the key, the change timestamps and the audit
    columns) differs; the report's ``updated`` then counts changed keys and a
    last field counts unchanged ones.
    """
    spec = SPECS[table]
    key = spec.key
    batch = batch.select(*spec.column_names)
    current = lake.current("silver", table)
    before = current["rows_after"] if current else 0
    if not stats or not stats["rows"]:
        return (table, int(batch_id), 0, 0, 0, 0, "SKIPPED", before, before, 0, 0)
    if stats["null_keys"]:
        raise ValueError(f"{table} batch {batch_id}: {stats['null_keys']} NULL key value(s)")

    conformed = to_silver(upsert.collapse_versions(batch, key, version_order(table)), table, loaded_at)
    unchanged, inserted = 0, int(stats["inserted"])
    entry = dict(batch_id=int(batch_id), input_rows=int(stats["rows"]))
    if current and changed_only:
        ignore = (*AUDIT_COLUMNS, "created_at", "updated_at")
        same = upsert.unchanged_keys(lake.read_table("silver", table), conformed, key, ignore).persist()
        unchanged = same.count()
        conformed = conformed.join(same, key, "left_anti")
    entry = upsert_into(lake, table, conformed, stats["ranges"], entry)
    if current and changed_only:
        same.unpersist()
    conformed_rows = to_silver(batch, table, loaded_at).count() if measure_conformed else int(stats["rows"])
    return (table, int(batch_id), int(stats["rows"]), int(stats["keys"]), inserted,
            int(stats["keys"]) - inserted - unchanged, "MERGED", before, entry["rows_after"], conformed_rows,
            unchanged)


def upsert_into(lake: Lakehouse, table: str, rows: DataFrame, ranges, entry: dict) -> dict:
    """Upsert conformed rows, one per key, into the key ranges that they touch; returns the history entry.

    Only the new rows are shuffled, to gather those of a range; the table's lie in ranges already.
    A small table is shuffled too, which leaves one file a range.
    """
    key, current = SPECS[table].key, lake.current("silver", table)
    if not current:
        return lake.write_table(rows, "silver", table, "MERGE", key=key, **entry)
    gathered = rows.withColumn(RANGE, key_range(key, current["range_width"] or KEYS_PER_RANGE)).hint("rebalance", RANGE)
    return lake.rewrite_ranges("silver", table, "MERGE", key, ranges, lambda target: upsert.upsert(target, gathered, key),
                               gathered=current["rows_after"] > FEW_ROWS, **entry)


def merge_pending_one_pass(lake: Lakehouse, table: str, landing: DataFrame, loaded_at=RUN_LOAD_TIME) -> dict | None:
    """Merge every not-yet-merged batch of ``landing`` in a single rewrite.

    Equal to merging them one by one in batch order (the last batch holding a
    key wins, whatever its timestamp), but the table is rewritten once
    instead of once per batch.  The history entry lists every batch merged.
    Returns that entry, or None when nothing was pending.
    """
    spec = SPECS[table]
    check_landing_schema(landing, table)
    stats = batch_stats(lake, table, landing)
    done = merged_batches(lake, table)
    pending = sorted(b for b, st in stats.items() if b not in done and st["rows"])
    if not pending:
        return None
    if any(stats[b]["null_keys"] for b in pending):
        raise ValueError(f"{table}: pending batches hold NULL keys")
    rows = landing.where(F.col("batch_id").isin(pending))
    newest = upsert.collapse_versions(rows, spec.key, ("batch_id", *version_order(table))).drop("batch_id")
    conformed = to_silver(newest.select(*spec.column_names), table, loaded_at)
    return upsert_into(lake, table, conformed, {r for b in pending for r in stats[b]["ranges"]},
                       dict(batch_id=pending[-1], input_rows=sum(int(stats[b]["rows"]) for b in pending), batch_ids=pending))


def merged_batches(lake: Lakehouse, table: str) -> set[int]:
    """Batch ids already merged into Silver ``table`` (from the history)."""
    if lake.current("silver", table) is None:
        return set()
    out = set()
    for e in lake.entries("silver", table):
        if e["operation"] == "MERGE":
            out.update(e.get("batch_ids") or [e["batch_id"]])
    return out


def merge_pending(lake: Lakehouse, table: str, landing: DataFrame, batch_ids=None,
                  loaded_at=RUN_LOAD_TIME, measure_conformed: bool = False,
                  changed_only: bool = False) -> list[tuple]:
    """Merge every not-yet-merged batch of ``landing`` into Silver, in batch order.

    ``batch_ids`` fixes the batch sequence (default: the ids present in the
    landing); an id with no rows is reported as ``SKIPPED``.
    """
    check_landing_schema(landing, table)
    done = merged_batches(lake, table)
    if done:
        landing = landing.where(~F.col("batch_id").isin(sorted(done)))
    stats = batch_stats(lake, table, landing)
    if batch_ids is None:
        batch_ids = sorted(stats)
    out = []
    for b in sorted(batch_ids):
        if b in done:
            continue
        out.append(merge_batch(lake, table, landing.where(F.col("batch_id") == b), b,
                               stats.get(b), loaded_at, measure_conformed, changed_only))
    return out


def silver_without_audit(df: DataFrame) -> DataFrame:
    return df.drop(*AUDIT_COLUMNS)


def load_with_landings(spark: SparkSession, source_dir: str, table: str, label: str,
                       measure_conformed: bool = False) -> tuple[Lakehouse, list[tuple]]:
    """Full load of ``table`` into a fresh lake, then merge its landing batch by batch."""
    landing_name = next(k for k, v in LANDINGS.items() if v == table)
    lake = Lakehouse.fresh(spark, label)
    full_refresh_silver(lake, {table: read_extract(spark, source_dir, table)})
    report = merge_pending(lake, table, landing_to_merge(spark, source_dir, landing_name),
                           measure_conformed=measure_conformed)
    return lake, report


def apply_patient_batches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver patients after the full load and every patient landing, batch by batch."""
    lake, _ = load_with_landings(spark, source_dir, "patients", "patients")
    return silver_without_audit(lake.read_table("silver", "patients"))


def apply_enrollment_batches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver enrollments after the full load and every enrollment landing, batch by batch."""
    lake, _ = load_with_landings(spark, source_dir, "enrollments", "enrollments")
    return silver_without_audit(lake.read_table("silver", "enrollments"))


def batch_range(spark: SparkSession, source_dir: str) -> list[int]:
    """The shared batch sequence of the landings: 1 to the newest batch id."""
    newest = None
    for name in LANDINGS:
        m = read_landing(spark, source_dir, name).agg(F.max("batch_id")).first()[0]
        if m is not None:
            newest = m if newest is None else max(newest, m)
    return list(range(1, (newest or 0) + 1))


def merge_batch_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the merge treated each landing of patients and enrollments, batch by batch."""
    batches = batch_range(spark, source_dir)
    rows = []
    for table, landing_name in (("patients", "patient_batches"), ("enrollments", "enrollment_batches")):
        lake = Lakehouse.fresh(spark, f"merge-{table}")
        full_refresh_silver(lake, {table: read_extract(spark, source_dir, table)})
        rows += merge_pending(lake, table, landing_to_merge(spark, source_dir, landing_name), batches)
    df = spark.createDataFrame(rows, MERGE_REPORT_SCHEMA)
    return df.select("table_name", "batch_id", "batch_rows", "distinct_keys", "inserted", "updated",
                     "action", "rows_after")


def reconcile_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed vs conformed rows and target counts around each merge, with a balance flag."""
    rows = []
    for table in ("patients", "enrollments"):
        _, report = load_with_landings(spark, source_dir, table, f"reconcile-{table}", measure_conformed=True)
        rows += report
    df = spark.createDataFrame(rows, MERGE_REPORT_SCHEMA)
    return df.select("table_name", "batch_id", F.col("batch_rows").alias("landed_rows"),
                     "conformed_rows", "target_before", F.col("rows_after").alias("target_after"),
                     "inserted",
                     (F.col("rows_after") == F.col("target_before") + F.col("inserted")).alias("balanced"))


def load_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The writes made to Silver patients by a full load and eight batch merges."""
    lake, _ = load_with_landings(spark, source_dir, "patients", "history")
    return (lake.history("silver", "patients").where(F.col("version").isNotNull())
            .select("version", "operation", "batch_id", "input_rows", "rows_after")
            .orderBy("version"))


# -------------------------------------------------------------- recovery
def resume_load(lake: Lakehouse, table: str, loaded_at=RUN_LOAD_TIME, one_pass: bool = False) -> list[tuple]:
    """Merge every landed, not yet merged Bronze batch of ``table``, in order.

    ``one_pass`` merges all pending batches in a single rewrite of the table
    (one history entry listing them) instead of one version per batch.
    """
    spec = SPECS[table]
    done = merged_batches(lake, table)
    pending = sorted({e["batch_id"] for e in lake.landings(table) if e["input_rows"]} - done)
    if not pending:
        return []
    landings = lake.read_landings(table, spec.schema).where(F.col("batch_id").isin(pending))
    if one_pass:
        entry = merge_pending_one_pass(lake, table, landings, loaded_at)
        if entry is None:
            return []
        return [(table, int(entry["batch_id"]), int(entry["input_rows"]), None, None, None, "MERGED",
                 None, int(entry["rows_after"]), None, None)]
    return merge_pending(lake, table, landings, pending, loaded_at)


def load_sources(lake: Lakehouse, control: DataFrame, read_source: Callable[[str], DataFrame]) -> list[tuple]:
    """Extract, land and merge every active table of ``control``, each by itself.

    Returns ``table_name, status, rows_extracted, rows_after, watermark`` per table.
    A table that fails keeps its mark unless its extract has landed, which the
    next run then merges; the error is in the lake's history.
    """
    def merge(r) -> tuple:
        table, status = r["table_name"], "MERGED" if r["rows_landed"] else "SKIPPED"
        if r["rows_landed"] is None:
            return table, "FAILED", None, None, r["new_watermark"]
        try:
            resume_load(lake, table, one_pass=True)
        except Exception as exc:  # a failed table must not stop the others
            lake.log_failure("silver", table, "MERGE", repr(exc)[:500])
            return table, "FAILED", None, None, r["new_watermark"]
        current = lake.current("silver", table)
        return table, status, r["rows_landed"], current["rows_after"] if current else 0, r["new_watermark"]

    extracted = ingest(lake, current_control(lake, control), read_source).collect()
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS silver LOCATION '{lake.root}/_catalog/silver.db'")
    return _parallel(merge, extracted)


def load_all_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two runs over every source that the control table names, on one lake that is opened anew for each."""
    root = Lakehouse.fresh(spark, "sources").root
    control = read_control(spark, source_dir, "source_control")
    rows = [(run, *r) for run in (1, 2) for r in load_sources(Lakehouse(spark, root), control, _file_reader(spark, source_dir))]
    return spark.createDataFrame(rows, "run int, table_name string, status string, rows_extracted bigint, rows_after bigint, watermark timestamp_ntz")


def recover_interrupted_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver patients after a load stopped part-way and restarted, then rerun.

    The batches are landed and merged in two sessions of work: the first
    lands and merges part of them and stops before merging the rest; the
    restart lands what is missing and merges every pending batch in order; a
    final rerun changes nothing.
    """
    lake = Lakehouse.fresh(spark, "recover")
    full_refresh_silver(lake, {"patients": read_extract(spark, source_dir, "patients")})
    landing = landing_to_merge(spark, source_dir, "patient_batches")
    batches = batch_ids_of(landing)
    half = batches[: len(batches) // 2]
    land_landing(lake, landing, "patients", half)
    resume_load(lake, "patients")
    # stop: the next batch lands (and its mark is stored) but is not merged
    rest = [b for b in batches if b not in half]
    land_landing(lake, landing, "patients", rest[:1])
    # restart: land what is missing, merge everything pending, rerun once more
    land_landing(lake, landing, "patients", [b for b in batches if b not in lake.landed_batches("patients")])
    resume_load(lake, "patients")
    resume_load(lake, "patients")
    return silver_without_audit(lake.read_table("silver", "patients"))


# ----------------------------------------------------------------------------
# SQL stating the result (DuckDB dialect) over the supplied tables, stating what the
# jobs above return.  Column lists come from the declared table specs.
def _cols(table: str, cast_decimals: bool = False) -> str:
    out = []
    for c in SPECS[table].columns:
        out.append(f"CAST({c.name} AS DECIMAL(12,2)) AS {c.name}"
                   if cast_decimals and c.type.startswith("decimal") else c.name)
    return ", ".join(out)


def _latest_version_sql(table: str, landing: str) -> str:
    """Each key's row after applying every batch in order (the last batch wins)."""
    spec = SPECS[table]
    others = [c for c in spec.column_names if c != spec.key]
    order = ", ".join(["batch_id DESC", "updated_at DESC NULLS LAST"]
                      + [f"{c} DESC NULLS LAST" for c in others])
    return f"""
SELECT {_cols(table, cast_decimals=True)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY {order}) AS _rn
  FROM (SELECT 0 AS batch_id, {_cols(table)} FROM {table}
        UNION ALL SELECT batch_id, {_cols(table)} FROM {landing}) s
) v WHERE _rn = 1
"""


ACTIVE_TABLES_SQL = """
SELECT table_name, primary_key_column, load_type, watermark_column, last_watermark
FROM watermark_config WHERE is_active ORDER BY table_name
"""

EXTRACT_CHANGES_SQL = f"""
SELECT {_cols('lab_results')} FROM lab_results
WHERE created_at > (SELECT coalesce(max(last_watermark), TIMESTAMP '1900-01-01 00:00:00')
                    FROM watermark_config WHERE table_name = 'lab_results')
"""

LOOKBACK_EXTRACT_SQL = f"""
SELECT {_cols('lab_results')} FROM lab_results
WHERE created_at > (SELECT coalesce(max(last_watermark), TIMESTAMP '1900-01-01 00:00:00') - INTERVAL 3 DAY
                    FROM watermark_config WHERE table_name = 'lab_results')
"""

CONFORM_TO_SILVER_SQL = f"""
SELECT {_cols('lab_results', cast_decimals=True)},
       TIMESTAMP '2026-04-01 00:00:00' AS silver_loaded_at, 'lab_results' AS source_table
FROM lab_results
"""

EXTRACT_FULL_TABLE_SQL = f"SELECT {_cols('patients')} FROM patients"

LAND_BATCHES_SQL = f"SELECT batch_id, {_cols('patients')} FROM patient_batches"

FULL_REFRESH_SILVER_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in EXTRACT_TABLES)

APPLY_PATIENT_BATCHES_SQL = _latest_version_sql("patients", "patient_batches")
APPLY_ENROLLMENT_BATCHES_SQL = _latest_version_sql("enrollments", "enrollment_batches")


def _batch_effects_sql(table: str, landing: str) -> str:
    """Per batch of a landing: rows, distinct keys, keys new to the table, rows after."""
    key = SPECS[table].key
    return f"""
batches_{table} AS (
  SELECT batch_id, COUNT(*) AS batch_rows, COUNT(DISTINCT {key}) AS distinct_keys
  FROM {landing} GROUP BY batch_id),
firsts_{table} AS (
  SELECT {key}, min(batch_id) AS first_batch FROM {landing}
  WHERE {key} NOT IN (SELECT {key} FROM {table}) GROUP BY {key}),
new_{table} AS (SELECT first_batch AS batch_id, COUNT(*) AS inserted FROM firsts_{table} GROUP BY first_batch)"""


MERGE_BATCH_REPORT_SQL = f"""
WITH {_batch_effects_sql('patients', 'patient_batches')},
{_batch_effects_sql('enrollments', 'enrollment_batches')},
ids AS (SELECT range AS batch_id FROM range(1, (SELECT max(b) + 1 FROM (
          SELECT max(batch_id) AS b FROM patient_batches UNION ALL SELECT max(batch_id) FROM enrollment_batches)))),
p AS (
  SELECT 'patients' AS table_name, ids.batch_id, coalesce(b.batch_rows, 0) AS batch_rows,
         coalesce(b.distinct_keys, 0) AS distinct_keys, coalesce(n.inserted, 0) AS inserted,
         coalesce(b.distinct_keys, 0) - coalesce(n.inserted, 0) AS updated,
         CASE WHEN coalesce(b.batch_rows, 0) = 0 THEN 'SKIPPED' ELSE 'MERGED' END AS action,
         (SELECT COUNT(*) FROM patients) + sum(coalesce(n.inserted, 0)) OVER (ORDER BY ids.batch_id) AS rows_after
  FROM ids LEFT JOIN batches_patients b USING (batch_id) LEFT JOIN new_patients n USING (batch_id)),
e AS (
  SELECT 'enrollments' AS table_name, ids.batch_id, coalesce(b.batch_rows, 0),
         coalesce(b.distinct_keys, 0), coalesce(n.inserted, 0),
         coalesce(b.distinct_keys, 0) - coalesce(n.inserted, 0),
         CASE WHEN coalesce(b.batch_rows, 0) = 0 THEN 'SKIPPED' ELSE 'MERGED' END,
         (SELECT COUNT(*) FROM enrollments) + sum(coalesce(n.inserted, 0)) OVER (ORDER BY ids.batch_id)
  FROM ids LEFT JOIN batches_enrollments b USING (batch_id) LEFT JOIN new_enrollments n USING (batch_id))
SELECT * FROM p UNION ALL SELECT * FROM e
"""

RECONCILE_LOAD_SQL = f"""
WITH {_batch_effects_sql('patients', 'patient_batches')},
{_batch_effects_sql('enrollments', 'enrollment_batches')},
r AS (
  SELECT 'patients' AS table_name, b.batch_id, b.batch_rows AS landed_rows, b.batch_rows AS conformed_rows,
         coalesce(n.inserted, 0) AS inserted,
         (SELECT COUNT(*) FROM patients) + sum(coalesce(n.inserted, 0)) OVER (ORDER BY b.batch_id) AS target_after
  FROM batches_patients b LEFT JOIN new_patients n USING (batch_id)
  UNION ALL
  SELECT 'enrollments', b.batch_id, b.batch_rows, b.batch_rows, coalesce(n.inserted, 0),
         (SELECT COUNT(*) FROM enrollments) + sum(coalesce(n.inserted, 0)) OVER (ORDER BY b.batch_id)
  FROM batches_enrollments b LEFT JOIN new_enrollments n USING (batch_id))
SELECT table_name, batch_id, landed_rows, conformed_rows, target_after - inserted AS target_before,
       target_after, inserted, true AS balanced
FROM r
"""

LOAD_HISTORY_SQL = f"""
WITH {_batch_effects_sql('patients', 'patient_batches')}
SELECT 0 AS version, 'OVERWRITE' AS operation, CAST(NULL AS BIGINT) AS batch_id,
       (SELECT COUNT(*) FROM patients) AS input_rows, (SELECT COUNT(*) FROM patients) AS rows_after
UNION ALL
SELECT row_number() OVER (ORDER BY b.batch_id), 'MERGE', b.batch_id, b.batch_rows,
       (SELECT COUNT(*) FROM patients) + sum(coalesce(n.inserted, 0)) OVER (ORDER BY b.batch_id)
FROM batches_patients b LEFT JOIN new_patients n USING (batch_id)
"""


def _change_stamps_sql() -> str:
    """Every supplied source row's table and its two change timestamps."""
    parts = []
    for t in EXTRACT_TABLES:
        names = SPECS[t].column_names
        created = "created_at" if "created_at" in names else "CAST(NULL AS TIMESTAMP)"
        updated = "updated_at" if "updated_at" in names else "CAST(NULL AS TIMESTAMP)"
        parts.append(f"SELECT '{t}' AS t, {created} AS created_at, {updated} AS updated_at FROM {t}")
    return " UNION ALL ".join(parts)


_WM_SQL = "CASE c.watermark_column WHEN 'updated_at' THEN s.updated_at WHEN 'created_at' THEN s.created_at END"
_MARK_SQL = "coalesce(c.last_watermark, TIMESTAMP '1900-01-01 00:00:00')"

INGEST_TABLES_SQL = f"""
WITH s AS ({_change_stamps_sql()}), c AS (SELECT * FROM watermark_config WHERE is_active)
SELECT c.table_name, c.load_type,
       CASE WHEN c.load_type = 'full_reload' THEN COUNT(s.t)
            ELSE COUNT(s.t) FILTER (WHERE {_WM_SQL} > {_MARK_SQL}) END AS rows_landed,
       c.last_watermark AS old_watermark,
       CASE WHEN c.load_type = 'full_reload' THEN NULL
            ELSE coalesce(max({_WM_SQL}) FILTER (WHERE {_WM_SQL} > {_MARK_SQL}), c.last_watermark) END AS new_watermark
FROM c LEFT JOIN s ON s.t = c.table_name
GROUP BY c.table_name, c.load_type, c.last_watermark, c.watermark_column
"""

ADVANCE_WATERMARKS_SQL = f"""
WITH s AS ({_change_stamps_sql()})
SELECT c.table_name, c.primary_key_column, c.load_type, c.watermark_column,
       CASE WHEN NOT coalesce(c.is_active, false) THEN c.last_watermark
            WHEN c.load_type = 'full_reload' THEN NULL
            ELSE coalesce(max({_WM_SQL}) FILTER (WHERE {_WM_SQL} > {_MARK_SQL}), c.last_watermark) END
         AS last_watermark,
       c.is_active
FROM watermark_config c LEFT JOIN s ON s.t = c.table_name
GROUP BY c.table_name, c.primary_key_column, c.load_type, c.watermark_column, c.last_watermark, c.is_active
"""
