"""Upkeep of a lake: old versions and small files, and the erasure of patients.

Both jobs can be run again at any time; a second run finds nothing left to do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import read_extract
from ..sources.lakehouse import KEYS_PER_RANGE, Lakehouse, key_range
from ..spec import LANDINGS, SPECS
from .loads import full_refresh_silver, landing_to_merge, merge_pending, read_full_extracts
from .marts import MART_NAMES, RUN_DATE
from .publish import MART_TABLES, publish_marts

KEPT_VERSIONS = 2

# Tables that hold data of patients, each after those that it refers to.
PARENTS = ("patients", "enrollments", "clinical_visits")
PATIENT_TABLES = (*PARENTS, "lab_results", "adverse_events")


# ------------------------------------------------------------ old versions
def expire_old_versions(lake: Lakehouse, tables: dict[str, str], keep: int = KEPT_VERSIONS) -> list[tuple]:
    """Keep each table's newest ``keep`` versions, join their small files and remove what nothing reads.

    ``tables`` maps each table to its layer.  Returns the table, its versions before and
    after, and the rows read from the newest version and the one before it.
    """
    out = []
    for table, layer in tables.items():
        before = len(lake.versions(layer, table))
        lake.expire(layer, table, keep)
        lake.compact(layer, table)
        kept = lake.versions(layer, table)
        counts = [lake.read_version(e).count() for e in reversed(kept[-2:])]
        out.append((table, before, len(kept), *counts, *[None] * (2 - len(counts))))
    return out


def expire_old_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions and rows of patients and enrollments after all their batches were merged and the lake was tidied."""
    lake = Lakehouse.fresh(spark, "expire")
    full_refresh_silver(lake, {t: read_extract(spark, source_dir, t) for t in LANDINGS.values()})
    for landing, table in LANDINGS.items():
        merge_pending(lake, table, landing_to_merge(spark, source_dir, landing))
    return spark.createDataFrame(expire_old_versions(lake, dict.fromkeys(LANDINGS.values(), "silver")),
                                 "table_name string, versions_before bigint, versions_after bigint, current_rows bigint, previous_rows bigint")


# ----------------------------------------------------------------- erasure
def patient_columns(table: str) -> list[tuple[str, str]]:
    """Columns of ``table`` that name a patient, an enrollment or a visit, its own key among them, and the table they name."""
    own = [(SPECS[table].key, table)] if table in PARENTS else []
    return own + [(r.column, r.parent) for r in SPECS[table].references if r.parent in PARENTS]


def erased_keys(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Keys of the patients flagged as deleted, and of the enrollments and visits that depend on them.

    A patient is erased if any of its rows is flagged.  References only lead to
    tables earlier in ``PARENTS``, so one pass in that order finds everything.
    """
    keys = {"patients": tables["patients"].where("is_deleted").select("patient_id").distinct()}
    for table in PARENTS[1:]:
        keys[table] = referring(tables[table], table, keys).select(SPECS[table].key).distinct()
    return {t: k.persist() for t, k in keys.items()}


def referring(rows: DataFrame, table: str, keys: dict[str, DataFrame]) -> DataFrame:
    """The rows that name an erased patient, enrollment or visit; a row can come more than once."""
    return reduce(DataFrame.union, (rows.join(keys[p].toDF(c), c, "left_semi").select(rows.columns) for c, p in patient_columns(table) if p in keys))


def remaining(rows: DataFrame, table: str, keys: dict[str, DataFrame]) -> DataFrame:
    """The rows that name no erased patient, enrollment or visit."""
    for column, parent in patient_columns(table):
        rows = rows.join(keys[parent].toDF(column), column, "left_anti").select(rows.columns)
    return rows


def erase_deleted_patients(lake: Lakehouse, as_of=RUN_DATE) -> list[tuple]:
    """Erase the patients flagged as deleted from the lake, with every row that depends on them.

    Only the key ranges that hold such rows are written anew.  Older versions of these
    tables and landed batches would still hold the rows, so the versions expire and the batches are
    rewritten.  The marts are rebuilt from what remains.  Returns ``table_name,
    rows_before, rows_erased, rows_after``.
    """
    tables = {t: lake.read_table("silver", t) for t in PATIENT_TABLES}
    keys, out = erased_keys(tables), []
    for table, rows in tables.items():
        before = after = lake.current("silver", table)
        key, width = SPECS[table].key, before.get("range_width") or KEYS_PER_RANGE
        ranges = referring(rows, table, keys).agg(F.collect_set(key_range(key, width))).first()[0]
        if ranges:
            after = lake.rewrite_ranges("silver", table, "ERASE", key, ranges, lambda old, t=table: remaining(old, t, keys))
        out.append((table, before["rows_after"], before["rows_after"] - after["rows_after"], after["rows_after"]))
    for table in PATIENT_TABLES:
        for landing in {e["batch_id"]: e for e in lake.landings(table)}.values():
            batch = lake.read_batch(table, landing["batch_id"], SPECS[table].schema).drop("batch_id")
            if not referring(batch, table, keys).isEmpty():
                lake.rewrite_landing(landing, remaining(batch, table, keys))
    if any(erased for _, _, erased, _ in out):
        publish_marts(lake, {t: lake.read_table("silver", t) for t in MART_TABLES}, as_of)
        for layer, table in [("silver", t) for t, _, erased, _ in out if erased] + [("gold", m) for m in MART_NAMES]:
            lake.expire(layer, table, keep=1)
    for frame in keys.values():
        frame.unpersist()
    return out


def erase_deleted_patients_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows erased from each Silver table made from the full extracts."""
    lake = Lakehouse.fresh(spark, "erase")
    full_refresh_silver(lake, read_full_extracts(spark, source_dir, MART_TABLES))
    return spark.createDataFrame(erase_deleted_patients(lake), "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")


# SQL stating the results (DuckDB dialect) over the supplied tables.
EXPIRE_OLD_VERSIONS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(DISTINCT batch_id) + 1 AS versions_before, least(count(DISTINCT batch_id) + 1, 2) AS versions_after,
       (SELECT count(*) FROM (SELECT {SPECS[table].key} FROM {table} UNION SELECT {SPECS[table].key} FROM {landing})) AS current_rows,
       CASE WHEN count(*) > 0 THEN (SELECT count(*) FROM (SELECT {SPECS[table].key} FROM {table} UNION SELECT {SPECS[table].key} FROM {landing}
                                    WHERE batch_id < (SELECT max(batch_id) FROM {landing}))) END AS previous_rows
FROM {landing}""" for landing, table in LANDINGS.items())

ERASE_DELETED_PATIENTS_SQL = """
WITH p AS (SELECT DISTINCT patient_id FROM patients WHERE is_deleted),
e AS (SELECT *, patient_id IN (SELECT patient_id FROM p) AS gone FROM enrollments),
v AS (SELECT *, coalesce(enrollment_id IN (SELECT enrollment_id FROM e WHERE gone), false) AS gone FROM clinical_visits),
l AS (SELECT coalesce(patient_id IN (SELECT patient_id FROM p), false) OR coalesce(visit_id IN (SELECT visit_id FROM v WHERE gone), false) AS gone FROM lab_results),
a AS (SELECT coalesce(patient_id IN (SELECT patient_id FROM p), false) OR coalesce(visit_id IN (SELECT visit_id FROM v WHERE gone), false)
          OR coalesce(enrollment_id IN (SELECT enrollment_id FROM e WHERE gone), false) AS gone FROM adverse_events),
n AS (SELECT 'patients' AS table_name, count(*) AS n, count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM p)) AS erased FROM patients
      UNION ALL SELECT 'enrollments', count(*), count(*) FILTER (WHERE gone) FROM e UNION ALL SELECT 'clinical_visits', count(*), count(*) FILTER (WHERE gone) FROM v
      UNION ALL SELECT 'lab_results', count(*), count(*) FILTER (WHERE gone) FROM l UNION ALL SELECT 'adverse_events', count(*), count(*) FILTER (WHERE gone) FROM a)
SELECT table_name, n AS rows_before, erased AS rows_erased, n - erased AS rows_after FROM n
"""
