"""Tables in key ranges: a merge writes what it touches and leaves all other files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trialhouse.operators.blocks import key_set, mark_members
from trialhouse.plans import loads
from trialhouse.sources import lakehouse
from trialhouse.sources.lakehouse import Lakehouse
from trialhouse.spec import SPECS

from .conftest import assert_same_rows, duck_for
from .test_scenarios import T0, patient


def files(lake, layer, table):
    return set(lake.read_table(layer, table).select(F.input_file_name()).distinct().toPandas().iloc[:, 0])


@pytest.fixture
def narrow(monkeypatch):
    monkeypatch.setattr(lakehouse, "KEYS_PER_RANGE", 10)


def test_a_small_batch_rewrites_only_its_ranges(spark, narrow):
    lake = Lakehouse.fresh(spark, "ranges")
    loads.full_refresh_silver(lake, {"patients": spark.createDataFrame([patient(i, T0) for i in range(1, 60)], SPECS["patients"].schema)})
    before, first = files(lake, "silver", "patients"), lake.current("silver", "patients")
    assert len(first["parts"]) == 6 and first["rows_after"] == 59
    later = T0 + dt.timedelta(days=1)
    batch = spark.createDataFrame([(1, *patient(12, later, "71.00")), (1, *patient(75, later))], SPECS["patients"].landing_schema)
    row = dict(zip(loads.MERGE_REPORT_SCHEMA.fieldNames(), loads.merge_pending(Lakehouse(spark, lake.root), "patients", batch)[0]))
    assert (row["inserted"], row["updated"], row["rows_after"]) == (1, 1, 60)
    lake = Lakehouse(spark, lake.root)
    after = files(lake, "silver", "patients")
    assert {f.split("key_range=")[1].split("/")[0] for f in before - after} == {"1"}
    assert {f.split("key_range=")[1].split("/")[0] for f in after - before} == {"1", "7"}
    table = spark.table("silver.patients")
    assert table.count() == 60 and table.where("patient_id = 12 AND weight_kg = 71").count() == 1
    assert table.where("key_range = 1").count() == 10 and lake.read_version(first).where("patient_id = 12 AND weight_kg = 70").count() == 1


def test_merges_by_range_equal_merges_of_the_whole_table(spark, small_dir, narrow):
    lake, report = loads.load_with_landings(spark, small_dir, "enrollments", "ranged")
    rows = loads.silver_without_audit(lake.read_table("silver", "enrollments"))
    assert_same_rows(rows, duck_for(small_dir), loads.APPLY_ENROLLMENT_BATCHES_SQL)
    assert len(lake.current("silver", "enrollments")["parts"]) > 5
    assert_same_rows(spark.createDataFrame(report, loads.MERGE_REPORT_SCHEMA).selectExpr("batch_id", "rows_after", "target_before + inserted"), duck_for(small_dir),
                     f"SELECT batch_id, target_after, target_after FROM ({loads.RECONCILE_LOAD_SQL}) r WHERE table_name = 'enrollments'")


def test_rows_written_by_many_tasks_are_all_counted(spark, narrow):
    lake = Lakehouse.fresh(spark, "counted")
    rows = spark.range(0, 100, 1, 8).withColumnRenamed("id", "patient_id")
    entry = lake.write_table(rows, "silver", "numbers", "OVERWRITE", key="patient_id", gathered=True)
    assert entry["rows_after"] == 100 and {p["rows"] for p in entry["parts"].values()} == {10}


def test_keys_are_found_in_a_set(spark):
    keys = [-70_000, -1, 0, 1, 511, 512, 513, 32_768, 32_769, 5_000_000_000]
    held = key_set(spark.createDataFrame([(k,) for k in keys], "k bigint"), "k")
    asked = spark.createDataFrame([(n,) for k in keys for n in (k - 1, k, k + 1)] + [(None,)], "k bigint")
    got = {(r.k, r.held) for r in mark_members(asked, "k", held).collect()}
    assert got == {(n, n in keys) for k in keys for n in (k - 1, k, k + 1)} | {(None, None)}


def test_versions_share_the_ranges_that_a_merge_left_alone():
    kept, old, new = ({"location": f"lake/{v}", "rows": 3} for v in ("v0/0", "v0/1", "v1/1"))
    versions = [{"parts": {"-1": kept, "0": kept, "1": p}} for p in (old, new)]
    assert lakehouse.shared_ranges(*versions) == {"0": kept}
    assert lakehouse.shared_ranges({"parts": None}, versions[1]) == {}
