"""Check jobs over the supplied tables: profiles, counts, keys, references and values.

Each ``*_job(spark, source_dir)`` reads the tables of ``source_dir`` with
their declared schemas and returns one result DataFrame.  Multi-table checks
stack their per-table aggregates so they run as a single Spark job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import incremental, validate
from ..sources.files import read_any, read_control, read_extract, read_landing, table_path
from ..sources.lakehouse import Lakehouse
from ..spec import EXTRACT_TABLES, LANDINGS, SERVING_WIDTHS, SPECS
from .marts import RUN_DATE

# The twelve supplied tables: control table, nine source extracts, two landings.
SUPPLIED_TABLES = ("watermark_config", *EXTRACT_TABLES, *LANDINGS)

# Category columns stored as free text, checked for spelling variants.
CATEGORY_COLUMNS = (
    ("patients", "gender"), ("patients", "ethnicity"), ("enrollments", "status"),
    ("clinical_visits", "visit_status"), ("research_sites", "status"), ("clinical_studies", "status"),
)


def _supplied(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_any(spark, source_dir, t) for t in SUPPLIED_TABLES}


def profile_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of every supplied table: position, type, row and NULL counts."""
    return validate.profile_tables(_supplied(spark, source_dir))


def row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per supplied table, as labelled rows in table-name order."""
    return validate.row_counts(_supplied(spark, source_dir))


def _key_of(table: str) -> str:
    return SPECS[LANDINGS.get(table, table)].key


def duplicate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values seen more than once in every keyed table and landing."""
    tables = [t for t in (*EXTRACT_TABLES, *LANDINGS)]
    return validate.stack([validate.duplicate_keys(read_any(spark, source_dir, t), _key_of(t), t)
                           for t in tables])


def key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NOT NULL, primary-key and unique-code violations in the extracts and landings."""
    parts = [validate.key_violations(read_extract(spark, source_dir, t), SPECS[t]) for t in EXTRACT_TABLES]
    for landing, table in LANDINGS.items():
        parts.append(validate.key_violations(read_landing(spark, source_dir, landing), SPECS[table],
                                             table=landing, batch_column="batch_id"))
    return validate.stack(parts)


def orphan_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose declared reference has no parent, for every reference between supplied tables."""
    frames = {t: read_extract(spark, source_dir, t) for t in EXTRACT_TABLES}
    parts = []
    for child in EXTRACT_TABLES:
        for ref in SPECS[child].references:
            if ref.parent in frames:
                parts.append(validate.orphans(frames[child], child, ref.column,
                                              frames[ref.parent], ref.parent, ref.parent_column))
    return validate.stack(parts)


def contract_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text longer than its declared source length or a narrower serving width."""
    parts = []
    for t in EXTRACT_TABLES:
        limits = [(c, "source", n) for c, n in SPECS[t].string_lengths.items()]
        limits += [(c, "serving", n) for (tt, c, n) in SERVING_WIDTHS if tt == t]
        parts.append(validate.length_violations(read_extract(spark, source_dir, t), t, limits))
    return validate.stack(parts)


def value_range_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking consistency rules between related values (zero counts kept)."""
    p = read_extract(spark, source_dir, "patients")
    ae = read_extract(spark, source_dir, "adverse_events")
    lab = read_extract(spark, source_dir, "lab_results")
    v = read_extract(spark, source_dir, "clinical_visits")
    as_of = F.to_date(F.lit(str(RUN_DATE)))
    outside = (F.col("result_value") < F.col("normal_range_low")) | (F.col("result_value") > F.col("normal_range_high"))
    complete = (F.col("result_value").isNotNull() & F.col("normal_range_low").isNotNull()
                & F.col("normal_range_high").isNotNull() & F.col("is_abnormal").isNotNull())
    return validate.stack([
        validate.rule_count(p, "birth_after_as_of", "patients", F.col("date_of_birth") > as_of),
        validate.rule_count(ae, "resolution_before_onset", "adverse_events",
                            F.col("resolution_date") < F.col("onset_date")),
        validate.rule_count(lab, "result_before_collection", "lab_results",
                            F.col("result_datetime") < F.col("collection_datetime")),
        validate.rule_count(v, "window_reversed", "clinical_visits",
                            F.col("visit_window_start") > F.col("visit_window_end")),
        validate.rule_count(lab, "abnormal_flag_disagrees", "lab_results",
                            complete & (F.col("is_abnormal") != outside)),
    ])


def _incremental_configs(spark: SparkSession, source_dir: str) -> list[dict]:
    rows = incremental.active_tables(read_control(spark, source_dir)).collect()
    return [r.asDict() for r in rows
            if incremental.is_incremental(r["load_type"]) and r["table_name"] in EXTRACT_TABLES]


def freshness_check_job(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Newest change per active incremental table and its age in days at the run date."""
    parts = [incremental.freshness(read_extract(spark, source_dir, c["table_name"]), c["watermark_column"], run_date)
             .select(F.lit(c["table_name"]).alias("table_name"), "newest_change", "days_stale")
             for c in _incremental_configs(spark, source_dir)]
    return validate.stack(parts)


def watermark_misses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows a strict watermark extraction can never pick up, per active incremental table."""
    parts = [incremental.watermark_misses(read_extract(spark, source_dir, c["table_name"]),
                                          c["watermark_column"], c["last_watermark"])
             .select(F.lit(c["table_name"]).alias("table_name"),
                     F.lit(c["watermark_column"]).alias("watermark_column"), "*")
             for c in _incremental_configs(spark, source_dir)]
    return validate.stack(parts)


def text_variant_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category values stored in several spellings (case, blanks, Unicode form)."""
    spellings = validate.stack([validate.text_variants(read_extract(spark, source_dir, t), t, c)
                                for t, c in CATEGORY_COLUMNS])
    return validate.variant_report(spellings)


def lab_double_entries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results entered twice: equal in every column but the id."""
    return validate.copies_of(read_extract(spark, source_dir, "lab_results"), "lab_result_id")


def decimal_rounding_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the Silver cast to two decimals alters the four-decimal lab values."""
    lab = read_extract(spark, source_dir, "lab_results")
    return validate.stack([validate.rounding_effect(lab, c)
                           for c in ("result_value", "normal_range_low", "normal_range_high")])


def schema_drift_rows(spark: SparkSession, source_dir: str) -> list[tuple]:
    """Drift of each landing's file schema against its table's file schema."""
    rows = []
    for landing, table in LANDINGS.items():
        new = spark.read.parquet(table_path(source_dir, landing)).schema
        old = spark.read.parquet(table_path(source_dir, table)).schema
        rows += validate.schema_drift(new, old, table)
    return rows


def schema_drift_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns added, missing or retyped in each landing compared with its table."""
    return spark.createDataFrame(schema_drift_rows(spark, source_dir),
                                 "table_name string, column_name string, change string, "
                                 "old_type string, new_type string")


def batch_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land both landings and store a manifest next to every batch; return the manifests."""
    from .loads import land_landing_with_manifest
    lake = Lakehouse.fresh(spark, "manifest")
    parts = []
    for landing, table in LANDINGS.items():
        manifest = land_landing_with_manifest(lake, read_landing(spark, source_dir, landing), table)
        parts.append(manifest.withColumn("table_name", F.lit(landing)))
    return validate.stack(parts)


def quarantine_batch_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys with conflicting versions inside one landed batch; held rows go to their own table."""
    lake = Lakehouse.fresh(spark, "quarantine")
    parts = []
    for landing, table in LANDINGS.items():
        df = read_landing(spark, source_dir, landing)
        key = SPECS[table].key
        conflicts = validate.conflicting_versions(df, landing, key)
        held = (df.join(conflicts.select("batch_id", F.col("key_value").alias(key)), ["batch_id", key], "left_semi")
                .withColumn("reason", F.lit("conflicting versions in one batch")))
        lake.write_table(held, "quarantine", landing, "QUARANTINE")
        parts.append(conflicts)
    return validate.stack(parts)


def latest_row_per_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest landed version of every enrollment: last batch, then latest update."""
    from ..operators.upsert import collapse_versions
    return collapse_versions(read_landing(spark, source_dir, "enrollment_batches"), "enrollment_id",
                             ("batch_id", "updated_at"))


def preview_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten lab results with the smallest ids, in id order."""
    return read_extract(spark, source_dir, "lab_results").orderBy("lab_result_id").limit(10)


def lookup_patient_job(spark: SparkSession, source_dir: str, patient_id: int = 7) -> DataFrame:
    """One patient's Silver row from a full load, by id."""
    from .silver import conformed
    return conformed(spark, source_dir, ["patients"])["patients"].where(F.col("patient_id") == patient_id)


# ----------------------------------------------------------------------------
# SQL stating the result (DuckDB dialect) over the supplied tables, stating what the
# jobs above return.  Per-table parts are generated from the declared specs.
def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


ROW_COUNTS_SQL = _union([f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in SUPPLIED_TABLES]) \
    + "\nORDER BY table_name"

DUPLICATE_KEYS_SQL = _union([
    f"SELECT '{t}' AS table_name, {_key_of(t)} AS key_value, COUNT(*) AS occurrences FROM {t} "
    f"WHERE {_key_of(t)} IS NOT NULL GROUP BY {_key_of(t)} HAVING COUNT(*) > 1"
    for t in (*EXTRACT_TABLES, *LANDINGS)])

ORPHAN_REFERENCES_SQL = _union([
    f"SELECT '{child}' AS child_table, '{r.column}' AS child_column, '{r.parent}' AS parent_table, "
    f"COUNT(*) AS orphan_rows, COUNT(DISTINCT c.{r.column}) AS orphan_values FROM {child} c "
    f"WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column})"
    for child in EXTRACT_TABLES for r in SPECS[child].references if r.parent in EXTRACT_TABLES])


def _length_parts():
    for t in EXTRACT_TABLES:
        limits = [(c, "source", n) for c, n in SPECS[t].string_lengths.items()]
        limits += [(c, "serving", n) for (tt, c, n) in SERVING_WIDTHS if tt == t]
        for c, kind, n in limits:
            yield (f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{kind}' AS limit_kind, {n} AS limit_length, "
                   f"COUNT(*) FILTER (WHERE length({c}) > {n}) AS violating_rows, max(length({c})) AS max_length "
                   f"FROM {t} HAVING COUNT(*) FILTER (WHERE length({c}) > {n}) > 0")


CONTRACT_VIOLATIONS_SQL = _union(list(_length_parts()))

VALUE_RANGE_CHECKS_SQL = """
SELECT 'birth_after_as_of' AS rule, 'patients' AS table_name,
       COUNT(*) FILTER (WHERE date_of_birth > DATE '2026-04-01') AS violating_rows FROM patients
UNION ALL SELECT 'resolution_before_onset', 'adverse_events',
       COUNT(*) FILTER (WHERE resolution_date < onset_date) FROM adverse_events
UNION ALL SELECT 'result_before_collection', 'lab_results',
       COUNT(*) FILTER (WHERE result_datetime < collection_datetime) FROM lab_results
UNION ALL SELECT 'window_reversed', 'clinical_visits',
       COUNT(*) FILTER (WHERE visit_window_start > visit_window_end) FROM clinical_visits
UNION ALL SELECT 'abnormal_flag_disagrees', 'lab_results',
       COUNT(*) FILTER (WHERE result_value IS NOT NULL AND normal_range_low IS NOT NULL
                         AND normal_range_high IS NOT NULL AND is_abnormal IS NOT NULL
                         AND is_abnormal <> (result_value < normal_range_low OR result_value > normal_range_high))
FROM lab_results
"""


def _stamp_parts(select: str):
    """One part per active incremental source table, with its control row as ``c``."""
    for t in EXTRACT_TABLES:
        for col in ("updated_at", "created_at"):
            if col in SPECS[t].column_names:
                yield select.format(t=t, col=col)


FRESHNESS_CHECK_SQL = _union(list(_stamp_parts(
    "SELECT '{t}' AS table_name, max(s.{col}) AS newest_change, "
    "CAST(date_diff('day', CAST(max(s.{col}) AS DATE), DATE '2026-04-01') AS INTEGER) AS days_stale "
    "FROM {t} s JOIN watermark_config c ON c.table_name = '{t}' AND c.is_active "
    "AND c.load_type <> 'full_reload' AND c.watermark_column = '{col}' GROUP BY c.table_name")))

WATERMARK_MISSES_SQL = _union(list(_stamp_parts(
    "SELECT '{t}' AS table_name, '{col}' AS watermark_column, "
    "COUNT(*) FILTER (WHERE s.{col} IS NULL) AS null_watermark_rows, "
    "COUNT(*) FILTER (WHERE s.{col} = c.last_watermark) AS at_mark_rows, "
    "COUNT(*) FILTER (WHERE s.{col} < c.last_watermark) AS before_mark_rows "
    "FROM {t} s JOIN watermark_config c ON c.table_name = '{t}' AND c.is_active "
    "AND c.load_type <> 'full_reload' AND c.watermark_column = '{col}' GROUP BY c.table_name")))

DECIMAL_ROUNDING_REPORT_SQL = _union([
    f"SELECT '{c}' AS column_name, COUNT({c}) AS non_null_rows, "
    f"COUNT(*) FILTER (WHERE {c} <> CAST({c} AS DECIMAL(12,2))) AS changed_rows, "
    f"COUNT(*) FILTER (WHERE {c} <> 0 AND CAST({c} AS DECIMAL(12,2)) = 0) AS to_zero_rows, "
    f"CAST(max(abs({c} - CAST({c} AS DECIMAL(12,2)))) AS DECIMAL(10,4)) AS max_abs_change FROM lab_results"
    for c in ("result_value", "normal_range_low", "normal_range_high")])

_LAB_OTHERS = [c for c in SPECS["lab_results"].column_names if c != "lab_result_id"]
LAB_DOUBLE_ENTRIES_SQL = f"""
WITH g AS (SELECT {", ".join(_LAB_OTHERS)}, min(lab_result_id) AS original_id
           FROM lab_results GROUP BY ALL HAVING COUNT(*) > 1)
SELECT l.lab_result_id, g.original_id FROM lab_results l JOIN g ON
  {" AND ".join(f"l.{c} IS NOT DISTINCT FROM g.{c}" for c in _LAB_OTHERS)}
WHERE l.lab_result_id <> g.original_id
"""

_ENR_COLS = SPECS["enrollments"].column_names
LATEST_ROW_PER_KEY_SQL = f"""
SELECT batch_id, {", ".join(_ENR_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY enrollment_id ORDER BY batch_id DESC, updated_at DESC NULLS LAST,
    {", ".join(f"{c} DESC NULLS LAST" for c in _ENR_COLS if c != "enrollment_id")}) AS _rn
  FROM enrollment_batches) v WHERE _rn = 1
"""

PREVIEW_ROWS_SQL = "SELECT * FROM lab_results ORDER BY lab_result_id LIMIT 10"

LOOKUP_PATIENT_SQL = (
    "SELECT " + ", ".join(f"CAST({c.name} AS DECIMAL(12,2)) AS {c.name}" if c.type.startswith("decimal") else c.name
                          for c in SPECS["patients"].columns)
    + ", TIMESTAMP '2026-04-01 00:00:00' AS silver_loaded_at, 'patients' AS source_table "
    "FROM patients WHERE patient_id = 7")

QUARANTINE_BATCH_KEYS_SQL = _union([
    f"SELECT '{landing}' AS table_name, batch_id, {SPECS[table].key} AS key_value, "
    f"COUNT(*) AS versions, SUM(n) AS rows FROM (SELECT *, COUNT(*) AS n FROM {landing} GROUP BY ALL) d "
    f"GROUP BY batch_id, {SPECS[table].key} HAVING COUNT(*) > 1"
    for landing, table in LANDINGS.items()])

TEXT_VARIANT_REPORT_SQL = """
WITH s AS (""" + _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS spelling, COUNT(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}" for t, c in CATEGORY_COLUMNS]) + """),
n AS (SELECT *, lower(trim(nfc_normalize(spelling), ' ' || chr(9) || chr(10) || chr(13))) AS normalized_value FROM s)
SELECT table_name, column_name, normalized_value, spelling, rows FROM n
WHERE (table_name, column_name, normalized_value) IN (
  SELECT (table_name, column_name, normalized_value) FROM n GROUP BY ALL HAVING COUNT(*) > 1)
"""


def _key_violation_parts():
    for t in (*EXTRACT_TABLES, *LANDINGS):
        spec = SPECS[LANDINGS.get(t, t)]
        for c in spec.not_null_columns:
            yield (f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'null' AS rule, CAST(NULL AS VARCHAR) AS value, "
                   f"COUNT(*) AS rows FROM {t} WHERE {c} IS NULL HAVING COUNT(*) > 0")
        within = "batch_id, " if t in LANDINGS else ""
        yield (f"SELECT '{t}', '{spec.key}', 'duplicate', CAST({spec.key} AS VARCHAR), SUM(n) FROM "
               f"(SELECT {within}{spec.key}, COUNT(*) AS n FROM {t} WHERE {spec.key} IS NOT NULL "
               f"GROUP BY ALL HAVING COUNT(*) > 1) d GROUP BY {spec.key}")
        for c in spec.unique:
            yield (f"SELECT '{t}', '{c}', 'duplicate', min(v), SUM(n) FROM "
                   f"(SELECT {within}lower(strip_accents(nfc_normalize({c}))) AS code, min({c}) AS v, COUNT(*) AS n FROM {t} "
                   f"WHERE {c} IS NOT NULL GROUP BY ALL HAVING min({spec.key}) <> max({spec.key})) d GROUP BY code")


KEY_VIOLATIONS_SQL = _union(list(_key_violation_parts()))


def _profile_parts():
    for t in SUPPLIED_TABLES:
        if t == "watermark_config":
            from ..spec import CONTROL_SCHEMA
            fields = [(f.name, f.dataType.simpleString()) for f in CONTROL_SCHEMA.fields]
        elif t in LANDINGS:
            fields = [(f.name, f.dataType.simpleString()) for f in SPECS[LANDINGS[t]].landing_schema.fields]
        else:
            fields = [(f.name, f.dataType.simpleString()) for f in SPECS[t].schema.fields]
        for i, (name, typ) in enumerate(fields, start=1):
            yield (f"SELECT '{t}' AS table_name, {i} AS ordinal, '{name}' AS column_name, '{typ}' AS data_type, "
                   f"COUNT(*) AS row_count, COUNT(*) FILTER (WHERE {name} IS NULL) AS null_count FROM {t}")


PROFILE_TABLES_SQL = _union(list(_profile_parts()))
