"""Answers for auditors: whether Silver still equals its source, and all that is held about one patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.conform import AUDIT_COLUMNS, normalize_decimals
from ..operators import upsert
from ..operators.blocks import differing_rows
from ..operators.validate import stack
from ..sources.files import read_extract, read_landing
from ..sources.lakehouse import SEARCHED, Lakehouse
from ..spec import LANDINGS, SPECS
from .loads import MERGED_TABLES, full_refresh_silver, read_full_extracts, resume_load, land_landing, version_order


def difference_counts(source: DataFrame, copy: DataFrame, table: str) -> DataFrame:
    """One row: keys of ``source`` that ``copy`` lacks, has besides, or holds with other values."""
    found = differing_rows(source, copy, SPECS[table].key)
    return found.agg(*(F.count_if(F.col("change") == c).alias(f"{c}_keys") for c in ("missing", "surplus", "changed")))


def source_differences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How patients and enrollments in Silver differ from the source, before and after the landed batches are merged.

    The source's own state is computed from all versions at once, not by merging.  So
    the second row of each table shows only zeros, unless a merge lost or spoiled a row.
    """
    lake, out = Lakehouse.fresh(spark, "differences"), []
    full_refresh_silver(lake, read_full_extracts(spark, source_dir, LANDINGS.values()))
    for landing, table in LANDINGS.items():
        base, batches = read_extract(spark, source_dir, table), read_landing(spark, source_dir, landing)
        source = normalize_decimals(upsert.latest_versions(base, batches, SPECS[table].key, version_order(table)))
        for merged in (False, True):
            if merged:
                land_landing(lake, batches, table)
                resume_load(lake, table, one_pass=True)
            out.append(difference_counts(source, lake.read_table("silver", table).drop(*AUDIT_COLUMNS), table)
                       .select(F.lit(table).alias("table_name"), F.lit(merged).alias("merged"), "*"))
    return stack(out)


def patient_record(lake: Lakehouse, patient_id: int) -> DataFrame:
    """``table_name, key_value, record``: every Silver row that names the patient, as JSON."""
    tables = [t for t in sorted(MERGED_TABLES) if SEARCHED in SPECS[t].column_names]
    return stack([lake.read_table("silver", t).where(F.col(SEARCHED) == patient_id).select(
        F.lit(t).alias("table_name"), F.col(SPECS[t].key).alias("key_value"), F.to_json(F.struct(*SPECS[t].column_names)).alias("record")) for t in tables])


def patient_record_job(spark: SparkSession, source_dir: str, patient_id: int = 7) -> DataFrame:
    """All that Silver holds about one patient, as asked for when a participant wants to see their data."""
    lake = Lakehouse.fresh(spark, "record")
    full_refresh_silver(lake, read_full_extracts(spark, source_dir, [t for t in sorted(MERGED_TABLES) if SEARCHED in SPECS[t].column_names]))
    return patient_record(lake, patient_id)


# SQL stating the results (DuckDB dialect) over the supplied tables.
SOURCE_DIFFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, merged, CASE WHEN merged THEN 0 ELSE missing END AS missing_keys, 0 AS surplus_keys, CASE WHEN merged THEN 0 ELSE changed END AS changed_keys
FROM (SELECT count(*) FILTER (WHERE old IS NULL) AS missing, count(*) FILTER (WHERE old IS NOT NULL AND old IS DISTINCT FROM new) AS changed FROM (
  SELECT {SPECS[table].key}, max(CASE WHEN batch_id = 0 THEN v END) AS old, arg_max(v, r) AS new FROM (
    SELECT {SPECS[table].key}, batch_id, ROW({", ".join(f"CAST({c.name} AS DECIMAL(12,2))" if c.type.startswith("decimal") else c.name for c in SPECS[table].columns)})::VARCHAR AS v,
           row_number() OVER (PARTITION BY {SPECS[table].key} ORDER BY {", ".join(f"{c} NULLS FIRST" for c in ("batch_id", "updated_at", *SPECS[table].column_names))}) AS r
    FROM (SELECT 0 AS batch_id, * FROM {table} UNION ALL BY NAME SELECT * FROM {landing}))
  GROUP BY 1)), (VALUES (false), (true)) m(merged)""" for landing, table in LANDINGS.items())

PATIENT_RECORD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {SPECS[t].key} AS key_value FROM {t} WHERE patient_id = 7" for t in sorted(MERGED_TABLES) if SEARCHED in SPECS[t].column_names)
