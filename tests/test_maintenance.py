"""Upkeep of a lake: versions that expire, small files joined, patients erased.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from trialhouse.plans import loads, maintenance, publish
from trialhouse.sources import lakehouse
from trialhouse.sources.lakehouse import Lakehouse
from trialhouse.spec import SPECS

from .conftest import assert_same_rows, duck_for
from .test_scenarios import T0, dims, enrollment, patient


def parquet_files(lake, *parts):
    root = os.path.join(lake.root.removeprefix("file:"), *parts)
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.fixture
def narrow(monkeypatch):
    monkeypatch.setattr(lakehouse, "KEYS_PER_RANGE", 4)


def test_expired_versions_leave_readers_alone(spark, narrow):
    lake = Lakehouse.fresh(spark, "expire-test")
    loads.full_refresh_silver(lake, {"patients": spark.createDataFrame([patient(i, T0) for i in range(1, 20)], SPECS["patients"].schema)})
    for day in (1, 2, 3):
        rows = [(day, *patient(k, T0 + dt.timedelta(days=day), f"{60 + day}.00")) for k in (day, 30 + day)]
        loads.merge_pending(lake, "patients", spark.createDataFrame(rows, SPECS["patients"].landing_schema))
    kept = [sorted(lake.read_version(e).collect()) for e in lake.versions("silver", "patients")[-2:]]
    files = parquet_files(lake, "silver")
    assert maintenance.expire_old_versions(lake, {"patients": "silver"}) == [("patients", 4, 2, 22, 21)]
    assert [sorted(lake.read_version(e).collect()) for e in Lakehouse(spark, lake.root).versions("silver", "patients")] == kept
    assert parquet_files(lake, "silver") < files and sorted(spark.table("silver.patients").drop("key_range").collect()) == kept[1]
    assert lake.history("silver", "patients").where("operation = 'MERGE'").count() == 3
    files = parquet_files(lake, "silver")
    assert maintenance.expire_old_versions(lake, {"patients": "silver"}) == [("patients", 2, 2, 22, 21)] and parquet_files(lake, "silver") == files


def test_small_files_are_joined(spark):
    lake = Lakehouse.fresh(spark, "compact-test")
    lake.write_table(spark.range(1000).repartition(8), "silver", "numbers", "OVERWRITE")
    assert len(parquet_files(lake, "silver")) == 8 and lake.compact("silver", "numbers") == 1
    assert len(parquet_files(lake, "silver")) == 1 and lake.compact("silver", "numbers") == 0
    assert Lakehouse(spark, lake.root).read_table("silver", "numbers").count() == spark.table("silver.numbers").count() == 1000
    lake.write_table(spark.range(10), "silver", "numbers", "OVERWRITE")
    assert [e["version"] for e in lake.versions("silver", "numbers")] == [0, 1]


def test_files_of_earlier_runs_are_only_reported(spark):
    first = Lakehouse.fresh(spark, "earlier")
    for _ in range(3):
        first.write_table(spark.range(5), "silver", "numbers", "OVERWRITE")
    later, files = Lakehouse(spark, first.root), parquet_files(first, "silver")
    later.expire("silver", "numbers", 1)
    assert len(later.versions("silver", "numbers")) == 1 and parquet_files(first, "silver") == files
    assert later.history("silver", "numbers").where("operation = 'TO REMOVE'").count() == 2


def test_erasing_a_patient_leaves_no_trace(spark, narrow):
    lake, at = Lakehouse.fresh(spark, "erase-test"), dt.datetime(2026, 2, 1)
    deleted = [patient(2, T0, deleted=True), patient(3, T0, deleted=None), *(patient(k, T0) for k in (1, 4, 9))]
    visits = [(v, e, 1, 1, *[None] * 10) for v, e in ((50, 12), (51, 11), (52, 77), (53, 14))]
    rows = {"patients": deleted, "enrollments": [enrollment(10 + k, k, "Active", T0) for k in (1, 2, 4)], "clinical_visits": visits}
    labs = [(90, 50, 1), (91, 51, 2), (92, 51, 1), (93, 99, 4), (94, 53, 4)]  # by visit, by patient, neither
    events = [(70, 1, 51, 12, 1), (71, 1, 51, 11, 1), (72, 4, 99, 88, 1)]
    for table, short in (("lab_results", labs), ("adverse_events", events)):
        rows[table] = [(*r, *[None] * (len(SPECS[table].columns) - len(r))) for r in short]
    frames = {t: spark.createDataFrame([(*r[:len(SPECS[t].columns)], *[None] * (len(SPECS[t].columns) - len(r))) for r in v], SPECS[t].schema) for t, v in rows.items()}
    frames |= dict(zip(("clinical_studies", "study_arms", "research_sites"), dims(spark)))
    loads.full_refresh_silver(lake, frames)
    landing = spark.createDataFrame([(1, *patient(2, at, "99.00", True)), (1, *patient(8, at))], SPECS["patients"].landing_schema)
    loads.land_landing(lake, landing, "patients")
    loads.resume_load(lake, "patients")
    publish.publish_marts(lake, {t: lake.read_table("silver", t) for t in publish.MART_TABLES})
    assert maintenance.erase_deleted_patients(lake) == [
        ("patients", 6, 1, 5), ("enrollments", 3, 1, 2), ("clinical_visits", 4, 1, 3), ("lab_results", 5, 2, 3), ("adverse_events", 3, 1, 2)]
    for name in parquet_files(lake):
        found = spark.read.parquet(name)
        assert "patient_id" not in found.columns or found.where("patient_id = 2").isEmpty(), name
    assert {r.enrollment_id for r in lake.read_table("gold", "patient_study_summary").collect()} == {11, 14}
    versions = {t: lake.current("silver", t)["version"] for t in maintenance.PATIENT_TABLES}
    assert all(erased == 0 for _, _, erased, _ in maintenance.erase_deleted_patients(lake))
    assert versions == {t: lake.current("silver", t)["version"] for t in versions}


@pytest.mark.parametrize("job", ["expire_old_versions", "erase_deleted_patients"])
def test_jobs_match_their_sql(spark, small_dir, job):
    assert_same_rows(getattr(maintenance, f"{job}_job")(spark, small_dir), duck_for(small_dir), getattr(maintenance, f"{job.upper()}_SQL"))
