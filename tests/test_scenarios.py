"""Load scenarios through real files: inserts, updates, reruns, independent failures.

The rows are made up for the tests: a handful of patients and enrollments in
the declared source schemas.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from trialhouse.operators import incremental, validate
from trialhouse.plans import changes, loads, reports
from trialhouse.sources.extract import file_reader
from trialhouse.sources.lakehouse import Lakehouse
from trialhouse.spec import CONTROL_SCHEMA, SPECS

T0 = dt.datetime(2026, 1, 1, 8, 0, 0)


def patient(pid, updated, weight="70.00", deleted=False):
    return (pid, f"PT-{pid:04d}", 1, dt.date(1980, 1, 1), "Female", "White", "Unknown",
            Decimal(weight), Decimal("170.00"), Decimal("24.22"), "Never", T0, updated, deleted)


def enrollment(eid, pid, status, updated):
    return (eid, pid, 1, 1, 1, 1, dt.date(2025, 1, 1), None, None, None, True, "v1", status, T0, updated)


def dims(spark):
    studies = spark.createDataFrame([(1, "ST-1", "Study one", "Area", "II", "S", "Active", None, None, 10, 0,
                                      None, None, None, None, T0, T0)], SPECS["clinical_studies"].schema)
    arms = spark.createDataFrame([(1, 1, "Arm A", "A", None, None, 5)], SPECS["study_arms"].schema)
    sites = spark.createDataFrame([(1, "S1", "Site one", None, None, None, None, None, None, None, "Active", 50,
                                    T0, T0)], SPECS["research_sites"].schema)
    return studies, arms, sites


def test_ingest_tables_fail_independently_and_rerun_lands_nothing(spark, small_dir):
    from trialhouse.sources.files import read_extract
    lake = Lakehouse.fresh(spark, "ingest-fail")
    control = spark.createDataFrame(
        [("patients", "patient_id", "incremental", "updated_at", None, True),
         ("vital_signs", "vital_id", "incremental", "created_at", None, True)], CONTROL_SCHEMA)

    def read(table):
        if table != "patients":
            raise LookupError(f"{table} is not supplied")
        return read_extract(spark, small_dir, table)

    report = {r["table_name"]: r for r in loads.ingest(lake, control, read).collect()}
    assert report["vital_signs"]["rows_landed"] is None
    landed = report["patients"]["rows_landed"]
    assert landed == read_extract(spark, small_dir, "patients").where(F.col("updated_at").isNotNull()).count()
    after = loads.current_control(lake, control)
    rerun = {r["table_name"]: r for r in loads.ingest(lake, after, read).collect()}
    assert rerun["patients"]["rows_landed"] == 0
    assert rerun["patients"]["old_watermark"] == report["patients"]["new_watermark"]


def test_extract_changes_never_moves_the_mark_backwards(spark):
    control = spark.createDataFrame([("t", "id", "incremental", "updated_at", T0, True)], CONTROL_SCHEMA)
    marks = spark.createDataFrame([("t", None)], "table_name string, new_watermark timestamp_ntz")
    assert incremental.advance_watermarks(control, marks).first()["last_watermark"] == T0


def test_a_landing_without_a_declared_column_is_not_merged(spark):
    folder = Lakehouse.fresh(spark, "drift").root
    rows = spark.createDataFrame([(1, *patient(4, T0))], SPECS["patients"].landing_schema)
    rows.drop("bmi").write.parquet(f"{folder}/patient_batches.parquet")
    with pytest.raises(loads.SchemaDriftError, match="bmi"):
        loads.landing_to_merge(spark, folder, "patient_batches")


def test_changes_of_a_table_cannot_replace_it(spark):
    rows = spark.createDataFrame([patient(k, T0 + dt.timedelta(days=k)) for k in range(5)], SPECS["patients"].schema)
    lake = Lakehouse.fresh(spark, "changes")
    loads.full_refresh_silver(lake, {"patients": rows})
    for extract in (incremental.extract_changes, incremental.lookback_extract):
        with pytest.raises(ValueError, match="incremental"):
            loads.full_refresh_silver(lake, {"patients": extract(rows, "updated_at", T0 + dt.timedelta(days=9)).select("*")})
    assert lake.read_table("silver", "patients").count() == 5


def test_codes_shared_by_patients_within_a_batch_are_violations(spark):
    def coded(batch, key, code):
        row = patient(key, T0)
        return (batch, row[0], code, *row[2:])

    rows = [coded(1, 1, "PT-A"), coded(2, 1, "PT-A"), coded(2, 2, "pt-á"), coded(2, 3, "PT-C"), coded(3, 3, "PT-C"), coded(3, 3, "PT-C"), coded(4, 4, "PT-C")]
    found = validate.key_violations(spark.createDataFrame(rows, SPECS["patients"].landing_schema), SPECS["patients"], "patient_batches", "batch_id")
    assert [tuple(r) for r in found.where("column_name = 'patient_code'").collect()] == [("patient_batches", "patient_code", "duplicate", "PT-A", 2)]
    extract = spark.createDataFrame([coded(0, 3, "PT-C")[1:], coded(0, 3, "PT-C")[1:]], SPECS["patients"].schema)
    assert [r.column_name for r in validate.key_violations(extract, SPECS["patients"]).collect()] == ["patient_id"]


def test_quantiles_take_the_nearest_rank(spark):
    labs = spark.range(1, 201).selectExpr("explode(sequence(1L, id)) AS v", "id AS n").selectExpr("CAST(n AS string) AS lab_test_code", "CAST(v AS decimal(10,4)) AS result_value")
    for r in reports.approx_lab_value_quantiles(labs).collect():
        n = int(r.lab_test_code)
        for q, v in zip(reports.QUANTILES, (r.p05, r.p50, r.p95)):
            least = min(abs(k - q * n) for k in range(1, n + 1))
            assert abs(v - q * n) <= max(least, 0.01 * n) + 1e-9, (n, q, v)


def test_only_changed_rows_are_merged_from_whole_landings(spark):
    folder = Lakehouse.fresh(spark, "drift-changed").root
    spark.createDataFrame([patient(4, T0)], SPECS["patients"].schema).write.parquet(f"{folder}/patients.parquet")
    spark.createDataFrame([(1, *patient(4, T0))], SPECS["patients"].landing_schema).drop("bmi").write.parquet(f"{folder}/patient_batches.parquet")
    with pytest.raises(loads.SchemaDriftError, match="bmi"):
        changes.upsert_changed_only_job(spark, folder)


def test_every_declared_source_table_is_ingested_once_its_extract_is_there(spark):
    folder = Lakehouse.fresh(spark, "more-sources").root
    rows = [(k, 3, 7, T0, 120, 80, 60, None, 14, None, None, None, T0) for k in (1, 2)]
    spark.createDataFrame(rows, SPECS["vital_signs"].schema).write.parquet(f"{folder}/vital_signs.parquet")
    control = spark.createDataFrame(
        [(t, "id", "incremental", "created_at", None, True) for t in ("imaging_results", "medications", "vital_signs")], CONTROL_SCHEMA)
    lake, read = Lakehouse.fresh(spark, "more-sources-lake"), file_reader(spark, folder)
    assert {r["table_name"]: r["rows_landed"] for r in loads.ingest(lake, control, read).collect()} == {
        "imaging_results": None, "medications": None, "vital_signs": 2}
    for missing in ("imaging_results", "medications"):  # not declared; declared, but without an extract
        with pytest.raises(LookupError, match=missing):
            read(missing)
