"""What the incremental landings change, computed without replaying them.

Applying landed batches in order is a pure function of the versions each
batch applies to each key (:func:`trialhouse.operators.upsert.applied_versions`):
one aggregation over the full load (batch 0) and all landings.  From it,
windows over a key (bounded by the number of batches) give status
transitions, changed-versus-unchanged counts and the effective-dated history;
the post-landing tables feed the current and incremental enrollment marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions.conform import normalize_decimals
from ..operators import upsert
from ..operators.validate import stack
from ..sources.files import read_extract, read_landing
from ..sources.lakehouse import Lakehouse, key_range
from ..spec import FACT_LANDINGS, LANDINGS, SPECS
from . import marts


def status_transitions(base: DataFrame, landings: DataFrame, key: str = "enrollment_id",
                       column: str = "status") -> DataFrame:
    """Per key and batch: the stored value before the batch and the value it applies.

    Only keys that existed before the batch; comparison is exact and NULL-safe.
    """
    versions = upsert.applied_versions(base, landings, key)
    w = Window.partitionBy(key).orderBy("batch_id")
    return (versions.select(key, "batch_id", F.col(column).alias("new_status"),
                            F.lag(column).over(w).alias("old_status"),
                            F.lag("batch_id").over(w).alias("_prev_batch"))
            .where((F.col("batch_id") > 0) & F.col("_prev_batch").isNotNull()
                   & ~F.col("old_status").eqNullSafe(F.col("new_status")))
            .select(key, "batch_id", "old_status", "new_status"))


def late_overwrites(base: DataFrame, landings: DataFrame, key: str) -> DataFrame:
    """Keys whose applied row is not their newest known version.

    applied = the row the last batch holding the key wrote (batch 0: the full
    load); newest = the distinct row with the greatest ``updated_at`` (NULL
    lowest) among the full-load row and every landed row; keys whose greatest
    ``updated_at`` is shared by distinct rows are skipped.
    """
    cols = base.columns
    stacked = upsert.base_and_batches(base, landings)
    applied = upsert.collapse_versions(stacked, key, ("batch_id", "updated_at"))
    rows = stacked.select(*cols).distinct()
    top = rows.groupBy(key).agg(F.max("updated_at").alias("_top"))
    at_top = rows.join(top, key).where(F.col("updated_at").eqNullSafe(F.col("_top")))
    newest = (at_top.groupBy(key)
              .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*[c for c in cols if c != key])).alias("_new"))
              .where(F.col("_n") == 1))
    a = applied.alias("a")
    n = newest.alias("n")
    differs = None
    for c in cols:
        if c == key:
            continue
        term = ~F.col(f"a.{c}").eqNullSafe(F.col(f"n._new.{c}"))
        differs = term if differs is None else differs | term
    return (a.join(n, F.col(f"a.{key}") == F.col(f"n.{key}"), "inner").where(differs)
            .select(F.col(f"a.{key}").alias(key), F.col("a.updated_at").alias("applied_updated_at"),
                    F.col("n._new.updated_at").alias("newest_updated_at"),
                    F.col("a.batch_id").alias("applied_batch_id")))


def effective_dated_history(base: DataFrame, landings: DataFrame, key: str,
                            ignore: tuple[str, ...] = ("updated_at",)) -> DataFrame:
    """Every distinct version of each key with the batch range in which it was current.

    A batch's version opens a new history row when the key is new or a column
    other than ``ignore`` differs from the previously applied version.
    """
    cols = [c for c in base.columns if c != key]
    compare = [c for c in cols if c not in ignore]
    versions = upsert.with_previous(upsert.applied_versions(base, landings, key), key, compare)
    opened = versions.where(F.col("_prev").isNull() | upsert.changed_columns_differ(compare))
    w = Window.partitionBy(key).orderBy("batch_id")
    return (opened.select(key, F.col("batch_id").alias("from_batch"),
                          F.lead("batch_id").over(w).alias("to_batch"), *cols)
            .select(key, "from_batch", "to_batch", F.col("to_batch").isNull().alias("is_current"), *cols))


def value_changes(base: DataFrame, landings: DataFrame, table: str) -> DataFrame:
    """Every value that a landed batch changed in a row that Silver ``table`` already held.

    ``table_name, batch_id, key_value, column_name, old_value, new_value``, values as
    text in their Silver form.  Change timestamps are left out.  Only rows whose
    key was landed are followed; the rest of ``base`` is passed over.
    """
    from .loads import version_order
    key = SPECS[table].key
    touched = base.join(landings.select(key).distinct(), key, "left_semi")
    versions = normalize_decimals(upsert.applied_versions(touched, landings, key, version_order(table)))
    columns = [c for c in base.columns if c not in (key, "created_at", "updated_at")]
    text = versions.select("batch_id", key, *(F.col(c).cast("string").alias(c) for c in columns))
    changes = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"_prev.{c}").alias("old_value"),
                                          F.col(f"_cur.{c}").alias("new_value")) for c in columns)))
    return (upsert.with_previous(text, key, columns).where("_prev IS NOT NULL")
            .select("batch_id", F.col(key).alias("key_value"), changes).where("NOT old_value <=> new_value")
            .select(F.lit(table).alias("table_name"), "batch_id", "key_value", "column_name", "old_value", "new_value"))


AUDIT_SCHEMA = "key_value bigint, column_name string, old_value string, new_value string, table_name string, batch_id bigint"


def keep_audit_trail(lake: Lakehouse, changes: DataFrame) -> DataFrame:
    """Add ``changes`` to the lake's audit trail; returns the whole trail.

    Each table's batch has its own folder, which a replay of that batch writes
    anew, so no entry is there twice and no other batch is touched.
    """
    path = f"{lake.root}/audit/value_changes"
    (changes.repartition("table_name", "batch_id", F.pmod(F.xxhash64("key_value"), F.lit(8))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("table_name", "batch_id").parquet(path))
    return lake.spark.read.schema(AUDIT_SCHEMA).parquet(path).select(changes.columns)


# ------------------------------------------------------------------ jobs
def _base_and_landing(spark: SparkSession, source_dir: str, table: str, landing: str):
    return read_extract(spark, source_dir, table), read_landing(spark, source_dir, landing)


def status_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment status changes made by each incremental batch."""
    base, landing = _base_and_landing(spark, source_dir, "enrollments", "enrollment_batches")
    return status_transitions(base, landing)


def value_audit_trail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit trail of all landings: every changed value of every table, with old and new value."""
    changes = [value_changes(*_base_and_landing(spark, source_dir, table, landing), table)
               for landing, table in (LANDINGS | FACT_LANDINGS).items()]
    return keep_audit_trail(Lakehouse.fresh(spark, "audit"), stack(changes))


def upsert_changed_only_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the patient landings rewriting only changed rows; keys inserted, changed, unchanged per batch."""
    from .loads import MERGE_REPORT_SCHEMA, full_refresh_silver, landing_to_merge, merge_pending
    lake = Lakehouse.fresh(spark, "changed-only")
    landing = landing_to_merge(spark, source_dir, "patient_batches")
    full_refresh_silver(lake, {"patients": read_extract(spark, source_dir, "patients")})
    report = merge_pending(lake, "patients", landing, changed_only=True)
    return (spark.createDataFrame(report, MERGE_REPORT_SCHEMA)
            .select("batch_id", "inserted", F.col("updated").alias("changed"), "unchanged"))


def late_overwrite_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients whose merged row was overwritten by an older, late-landed version."""
    base, landing = _base_and_landing(spark, source_dir, "patients", "patient_batches")
    return late_overwrites(base, landing, "patient_id")


def patient_history_effective_dated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct version of each patient with the batches in which it was current."""
    base, landing = _base_and_landing(spark, source_dir, "patients", "patient_batches")
    return normalize_decimals(effective_dated_history(base, landing, "patient_id"))


def post_landing_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Patients and enrollments after every landing, in one aggregation each."""
    out = {}
    for table, landing in (("patients", "patient_batches"), ("enrollments", "enrollment_batches")):
        base, land = _base_and_landing(spark, source_dir, table, landing)
        out[table] = normalize_decimals(upsert.latest_versions(base, land, SPECS[table].key))
    return out


def _dimensions(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_extract(spark, source_dir, t) for t in ("clinical_studies", "study_arms", "research_sites")}


def current_patient_study_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enrollment mart after all landings, without patients currently flagged deleted."""
    cur = post_landing_tables(spark, source_dir)
    dims = _dimensions(spark, source_dir)
    live = cur["patients"].where(~F.coalesce(F.col("is_deleted"), F.lit(False)))
    return marts.patient_study_summary(live, cur["enrollments"], dims["clinical_studies"],
                                       dims["study_arms"], dims["research_sites"])


def affected_enrollments(enrollments_after: DataFrame, patient_landing: DataFrame,
                         enrollment_landing: DataFrame) -> DataFrame:
    """Enrollment ids whose mart row may change: landed enrollments, and those of landed patients."""
    landed = enrollment_landing.select("enrollment_id")
    via_patient = enrollments_after.join(patient_landing.select("patient_id").distinct(), "patient_id",
                                         "left_semi").select("enrollment_id")
    return landed.unionByName(via_patient).distinct()


def refresh_enrollment_mart(old_mart: DataFrame, patients_after: DataFrame, enrollments_after: DataFrame,
                            affected: DataFrame, studies: DataFrame, arms: DataFrame, sites: DataFrame,
                            as_of=marts.RUN_DATE) -> DataFrame:
    """Old mart rows of unaffected enrollments, plus the affected ones recomputed.

    Equal to a full rebuild: a mart row depends only on its enrollment, that
    enrollment's patient and the unchanged dimensions.
    """
    kept = old_mart.join(affected, "enrollment_id", "left_anti")
    redo = marts.patient_study_summary(patients_after, enrollments_after.join(affected, "enrollment_id", "left_semi"),
                                       studies, arms, sites, as_of)
    return kept.unionByName(redo).select(old_mart.columns)


def incremental_marts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the published enrollment mart after the landings.

    Only affected rows are recomputed, and only the key ranges that hold them are written.
    """
    lake = Lakehouse.fresh(spark, "incremental-mart")
    dims = _dimensions(spark, source_dir)
    patients, enrollments = read_extract(spark, source_dir, "patients"), read_extract(spark, source_dir, "enrollments")
    first = marts.patient_study_summary(patients, enrollments, dims["clinical_studies"],
                                        dims["study_arms"], dims["research_sites"])
    entry = lake.write_table(first, "gold", "patient_study_summary", "OVERWRITE", key="enrollment_id")
    cur = post_landing_tables(spark, source_dir)
    affected = affected_enrollments(cur["enrollments"], read_landing(spark, source_dir, "patient_batches"),
                                    read_landing(spark, source_dir, "enrollment_batches")).persist()
    ranges = affected.agg(F.collect_set(key_range("enrollment_id", entry["range_width"]))).first()[0]
    if ranges:
        lake.rewrite_ranges("gold", "patient_study_summary", "REFRESH", "enrollment_id", ranges, lambda old: refresh_enrollment_mart(
            old, cur["patients"], cur["enrollments"], affected, dims["clinical_studies"], dims["study_arms"], dims["research_sites"]))
    affected.unpersist()
    return lake.read_table("gold", "patient_study_summary")


# ----------------------------------------------------------------------------
# SQL stating the result (DuckDB dialect) over the supplied tables, stating what the
# jobs above return.
def _applied_sql(table: str, landing: str) -> str:
    """The version each batch (0 = full load) applies to each key, as a subquery."""
    spec = SPECS[table]
    cols = spec.column_names
    others = [c for c in cols if c != spec.key]
    order = ", ".join(["updated_at DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in others])
    return f"""(SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {spec.key}, batch_id ORDER BY {order}) AS _rn
  FROM (SELECT 0 AS batch_id, {", ".join(cols)} FROM {table}
        UNION ALL SELECT batch_id, {", ".join(cols)} FROM {landing}) s) v WHERE _rn = 1)"""


STATUS_TRANSITIONS_SQL = f"""
SELECT enrollment_id, batch_id, old_status, new_status FROM (
  SELECT enrollment_id, batch_id, status AS new_status,
         lag(status) OVER (PARTITION BY enrollment_id ORDER BY batch_id) AS old_status,
         lag(batch_id) OVER (PARTITION BY enrollment_id ORDER BY batch_id) AS prev_batch
  FROM {_applied_sql('enrollments', 'enrollment_batches')} a) t
WHERE batch_id > 0 AND prev_batch IS NOT NULL AND old_status IS DISTINCT FROM new_status
"""

_P_BUSINESS = [c for c in SPECS["patients"].column_names if c not in ("patient_id", "created_at", "updated_at")]
UPSERT_CHANGED_ONLY_SQL = f"""
WITH a AS (SELECT * FROM {_applied_sql('patients', 'patient_batches')} x),
p AS (SELECT a.*, {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _P_BUSINESS)},
             lag(batch_id) OVER w AS prev_batch
      FROM a WINDOW w AS (PARTITION BY patient_id ORDER BY batch_id))
SELECT batch_id,
       COUNT(*) FILTER (WHERE prev_batch IS NULL) AS inserted,
       COUNT(*) FILTER (WHERE prev_batch IS NOT NULL AND ({" OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in _P_BUSINESS)})) AS changed,
       COUNT(*) FILTER (WHERE prev_batch IS NOT NULL AND NOT ({" OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in _P_BUSINESS)})) AS unchanged
FROM p WHERE batch_id > 0 GROUP BY batch_id
"""

_P_COLS = SPECS["patients"].column_names
_P_NO_STAMP = [c for c in _P_COLS if c not in ("patient_id", "updated_at")]
PATIENT_HISTORY_EFFECTIVE_DATED_SQL = f"""
WITH a AS (SELECT * FROM {_applied_sql('patients', 'patient_batches')} x),
p AS (SELECT a.*, lag(batch_id) OVER w AS prev_batch,
             {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _P_NO_STAMP)}
      FROM a WINDOW w AS (PARTITION BY patient_id ORDER BY batch_id)),
o AS (SELECT * FROM p WHERE prev_batch IS NULL OR {" OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in _P_NO_STAMP)})
SELECT patient_id, batch_id AS from_batch, lead(batch_id) OVER (PARTITION BY patient_id ORDER BY batch_id) AS to_batch,
       lead(batch_id) OVER (PARTITION BY patient_id ORDER BY batch_id) IS NULL AS is_current,
       {", ".join(f"CAST({c} AS DECIMAL(12,2)) AS {c}" if c in ("weight_kg", "height_cm", "bmi") else c
                  for c in _P_COLS if c != "patient_id")}
FROM o
"""

LATE_OVERWRITE_AUDIT_SQL = f"""
WITH s AS (SELECT 0 AS batch_id, * FROM patients UNION ALL SELECT * FROM patient_batches),
applied AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY batch_id DESC,
              updated_at DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in _P_COLS if c != "patient_id")}) AS _rn
            FROM s) WHERE _rn = 1),
d AS (SELECT DISTINCT {", ".join(_P_COLS)} FROM s),
top AS (SELECT patient_id, max(updated_at) AS ts FROM d GROUP BY patient_id),
newest AS (SELECT d.* FROM d JOIN top ON d.patient_id = top.patient_id AND d.updated_at IS NOT DISTINCT FROM top.ts
           WHERE d.patient_id IN (SELECT d2.patient_id FROM d d2 JOIN top t2 ON d2.patient_id = t2.patient_id
                                  AND d2.updated_at IS NOT DISTINCT FROM t2.ts GROUP BY d2.patient_id HAVING COUNT(*) = 1))
SELECT a.patient_id, a.updated_at AS applied_updated_at, n.updated_at AS newest_updated_at, a.batch_id AS applied_batch_id
FROM applied a JOIN newest n ON a.patient_id = n.patient_id
WHERE {" OR ".join(f"a.{c} IS DISTINCT FROM n.{c}" for c in _P_COLS if c != "patient_id")}
"""
