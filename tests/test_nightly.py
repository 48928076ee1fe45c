"""The nightly chain: extraction, one-pass merges, marts and reports in one run."""

from __future__ import annotations

from trialhouse.operators import upsert
from trialhouse.operators.blocks import key_set
from trialhouse.plans import loads, nightly, publish
from trialhouse.session import saved
from trialhouse.sources.files import read_extract
from trialhouse.sources.lakehouse import Lakehouse

from .conftest import assert_same_rows, duck_for


def test_nightly_refresh_converges_to_the_batch_by_batch_tables(spark, small_dir):
    lake = Lakehouse.fresh(spark, "nightly-test")
    report = {(r["step"], r["item"]): r["rows"] for r in nightly.nightly_refresh(lake, small_dir).collect()}
    con = duck_for(small_dir)
    for mart, fact in (("lab_summary", "lab_results"), ("safety_adverse_events", "adverse_events"),
                       ("visit_summary", "clinical_visits")):
        assert report[("publish", mart)] == con.execute(f"SELECT COUNT(*) FROM {fact}").fetchone()[0]
    assert {item for step, item in report if step == "report"} == set(nightly.REPORTS)
    patients = lake.read_table("silver", "patients").drop("silver_loaded_at", "source_table")
    assert_same_rows(patients, con, loads.APPLY_PATIENT_BATCHES_SQL)
    enrollments = lake.read_table("silver", "enrollments").drop("silver_loaded_at", "source_table")
    assert_same_rows(enrollments, con, loads.APPLY_ENROLLMENT_BATCHES_SQL)


def test_a_second_night_takes_only_what_is_new(spark, small_dir):
    root = Lakehouse.fresh(spark, "second-night").root
    nightly.nightly_refresh(Lakehouse(spark, root), small_dir)
    again = {(r["step"], r["item"]): r["rows"] for r in nightly.nightly_refresh(Lakehouse(spark, root), small_dir).collect()}
    full = {r["table_name"] for r in loads.active_tables_job(spark, small_dir).where("load_type = 'full_reload'").collect()}
    assert not any(step in ("bootstrap", "land") for step, _ in again)
    assert all(rows == 0 for (step, item), rows in again.items() if step in ("extract", "merge") and item not in full)


def test_three_nights_on_one_lake(spark, small_dir):
    got = {(r.run, r.table_name): r for r in nightly.consecutive_nightly_runs_job(spark, small_dir).collect()}
    assert len(got) == 27
    assert all(r.rows_added == r.rows_removed == r.rows_changed == 0 for (run, _), r in got.items() if run == 2)
    con = duck_for(small_dir)
    for table, landing, key in (("patients", "patient_batches", "patient_id"), ("enrollments", "enrollment_batches", "enrollment_id")):
        for run, batches in ((1, "batch_id <= 4"), (3, "true")):
            want = con.execute(f"SELECT count(*) FROM (SELECT {key} FROM {table} UNION SELECT {key} FROM {landing} WHERE {batches})").fetchone()[0]
            assert got[run, table].rows_after == want


def differs(a, b):
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def test_a_change_outside_the_written_keys_is_still_counted(spark):
    before = spark.range(2000).selectExpr("id", "id % 7 AS v")
    after = before.selectExpr("id", "CASE WHEN id IN (3, 1500) THEN -1 ELSE v END AS v").union(spark.createDataFrame([(2000, 1)], before.schema))
    for keys in ([3, 1500, 2000], [3], None):
        written = keys and key_set(spark.createDataFrame([(k,) for k in keys], "id bigint"), "id")
        assert tuple(nightly.table_changes(before, after, "id", written).first()) == (1, 0, 2, 2001)


def test_changes_with_repeated_and_missing_keys(spark):
    """A key's rows are compared pair by pair, and rows without a key match none, whichever rows were written."""
    before = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "n"), (5, "e"), (5, "e")], "id bigint, v string")
    after = spark.createDataFrame([(1, "a"), (1, "a"), (2, "z"), (4, "d"), (None, "n"), (5, "e"), (5, "e")], "id bigint, v string")
    # Key 1: two of four pairs differ; key 2 changed; 4 and the row without a key are added, 3 and the other one removed.
    assert tuple(nightly.table_changes(before, after, "id").first()) == (2, 2, 3, 11)
    written = key_set(spark.createDataFrame([(k,) for k in (1, 2, 3, 4)], "id bigint"), "id")
    assert tuple(nightly.table_changes(before, after, "id", written).first()) == (2, 2, 3, 9)
    empty = before.limit(0)
    assert tuple(nightly.table_changes(empty, empty, "id", written).first()) == (0, 0, 0, 0)


def test_a_comparison_reads_each_version_once(spark, small_dir):
    labs = read_extract(spark, small_dir, "lab_results")
    written = saved(key_set(labs.where("lab_result_id < 100"), "lab_result_id"))
    plan = nightly.compared(labs, labs.where("lab_result_id <> 7"), "lab_result_id", written)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("\n\n")[0].count("FileScan parquet") == 2


def test_a_merge_shuffles_only_the_new_rows(spark):
    target, batch = spark.range(5000).selectExpr("id", "'old' AS v"), spark.createDataFrame([(5, "new"), (6000, "new")], "id bigint, v string")
    merged = upsert.upsert(target.hint("merge"), batch.hint("merge"), "id")
    assert merged.where("v = 'new'").count() == 2 and merged.count() == 5001
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
