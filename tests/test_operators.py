"""Upsert, version collapsing, watermarks, checks and sketches on built rows and real tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialhouse.operators import incremental, upsert, validate
from trialhouse.plans import checks, loads, publish
from trialhouse.sources.extract import key_ranges
from trialhouse.sources.files import read_extract, read_landing

TS = dt.datetime


def test_upsert_replaces_all_values_inserts_new_and_keeps_others(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    batch = spark.createDataFrame([(2, None), (3, "c")], "k bigint, v string")
    got = sorted(tuple(r) for r in upsert.upsert(target, batch, "k").collect())
    assert got == [(1, "a"), (2, None), (3, "c")]


def test_upsert_is_idempotent_and_keeps_keys_unique(spark, small_dir):
    base = read_extract(spark, small_dir, "patients")
    landing = read_landing(spark, small_dir, "patient_batches")
    batch = upsert.collapse_versions(landing.drop("batch_id"), "patient_id")
    once = upsert.upsert(base, batch, "patient_id")
    twice = upsert.upsert(once, batch, "patient_id")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.groupBy("patient_id").count().where("count > 1").count() == 0


def test_collapse_versions_prefers_latest_update_null_lowest(spark):
    rows = [(1, "old", TS(2026, 1, 1)), (1, "new", TS(2026, 2, 1)), (1, "none", None),
            (2, "only-null", None), (2, "only-null", None)]
    df = spark.createDataFrame(rows, "k bigint, v string, updated_at timestamp_ntz")
    got = sorted(tuple(r) for r in upsert.collapse_versions(df, "k").collect())
    assert got == [(1, "new", TS(2026, 2, 1)), (2, "only-null", None)]


def test_latest_versions_equals_sequential_merge(spark, small_dir):
    base = read_extract(spark, small_dir, "enrollments")
    landing = read_landing(spark, small_dir, "enrollment_batches")
    one_pass = upsert.latest_versions(base, landing, "enrollment_id")
    current = base
    for b in sorted(r[0] for r in landing.select("batch_id").distinct().collect()):
        batch = upsert.collapse_versions(landing.where(F.col("batch_id") == b).drop("batch_id"), "enrollment_id")
        current = upsert.upsert(current, batch, "enrollment_id")
    assert sorted(map(tuple, one_pass.collect()), key=str) == sorted(map(tuple, current.collect()), key=str)


def test_extract_changes_is_strict_and_skips_null(spark):
    mark = TS(2026, 1, 1, 12, 0, 0)
    rows = [(1, mark + dt.timedelta(seconds=1)), (2, mark), (3, mark - dt.timedelta(seconds=1)), (4, None)]
    df = spark.createDataFrame(rows, "id bigint, created_at timestamp_ntz")
    assert [r[0] for r in incremental.extract_changes(df, "created_at", mark).collect()] == [1]
    assert sorted(r[0] for r in incremental.extract_changes(df, "created_at", None).collect()) == [1, 2, 3]


def test_advance_watermarks_keeps_old_mark_when_nothing_landed(spark):
    control = spark.createDataFrame(
        [("a", "id", "incremental", "updated_at", TS(2026, 1, 1), True),
         ("b", "id", "incremental", "updated_at", None, True),
         ("c", "id", "full_reload", None, None, True),
         ("d", "id", "incremental", "updated_at", TS(2025, 1, 1), False)],
        "table_name string, primary_key_column string, load_type string, watermark_column string, "
        "last_watermark timestamp_ntz, is_active boolean")
    marks = spark.createDataFrame([("a", None), ("b", TS(2026, 3, 1)), ("c", None)],
                                  "table_name string, new_watermark timestamp_ntz")
    got = {r["table_name"]: r["last_watermark"] for r in incremental.advance_watermarks(control, marks).collect()}
    assert got == {"a": TS(2026, 1, 1), "b": TS(2026, 3, 1), "c": None, "d": TS(2025, 1, 1)}


def test_key_ranges_cover_bounds_without_overlap():
    ranges = key_ranges(5, 104, 7)
    covered = [k for lo, hi in ranges for k in range(lo, hi)]
    assert covered == list(range(5, 105))
    assert key_ranges(3, 3, 8) == [(3, 4)] and key_ranges(4, 3, 8) == []


def test_multiset_checksum_ignores_order_and_sees_repeats(spark):
    rows = [(1, "a", None), (2, None, "a"), (3, "x", "y")]
    schema = "batch_id bigint, p string, q string"
    a = spark.createDataFrame(rows, schema).groupBy().agg(validate.multiset_checksum(["p", "q"]).alias("c"))
    b = spark.createDataFrame(list(reversed(rows)), schema).groupBy().agg(validate.multiset_checksum(["p", "q"]).alias("c"))
    c = spark.createDataFrame(rows + rows[:1], schema).groupBy().agg(validate.multiset_checksum(["p", "q"]).alias("c"))
    assert a.first()["c"] == b.first()["c"] != c.first()["c"]
    swapped = spark.createDataFrame([(1, None, "a")], schema).groupBy().agg(validate.multiset_checksum(["p", "q"]).alias("c"))
    single = spark.createDataFrame([(1, "a", None)], schema).groupBy().agg(validate.multiset_checksum(["p", "q"]).alias("c"))
    assert swapped.first()["c"] != single.first()["c"]


def test_batch_manifest_counts_match_the_landing(spark, small_dir):
    manifest = {(r["table_name"], r["batch_id"]): r for r in checks.batch_manifest_job(spark, small_dir).collect()}
    landing = read_landing(spark, small_dir, "patient_batches")
    for r in landing.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"),
                                             F.countDistinct("patient_id").alias("k")).collect():
        m = manifest[("patient_batches", r["batch_id"])]
        assert (m["row_count"], m["distinct_keys"]) == (r["n"], r["k"])
        assert m["checksum"] is not None


def test_schema_drift_lists_added_missing_and_retyped():
    old = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                        T.StructField("c", T.DateType())])
    new = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("b", T.IntegerType()),
                        T.StructField("a", T.LongType()), T.StructField("d", T.StringType())])
    got = sorted(validate.schema_drift(new, old, "t"))
    assert got == [("t", "b", "type", "string", "int"), ("t", "c", "missing", "date", None),
                   ("t", "d", "added", None, "string")]
    assert sorted(r[1] for r in validate.breaking_drift(got)) == ["b", "c"]


def test_supplied_landings_have_no_schema_drift(spark, small_dir):
    assert checks.schema_drift_check_job(spark, small_dir).count() == 0


def test_approx_distinct_patients_within_five_percent(spark, small_dir):
    mart = publish.mart_from_sources(spark, small_dir, "lab_summary")
    exact = {r["site_id"]: r["n"] for r in mart.groupBy("site_id").agg(F.countDistinct("patient_id").alias("n")).collect()}
    rows = publish.approx_distinct_patients_by_site_job(spark, small_dir).collect()
    assert {r["site_id"] for r in rows} == set(exact)
    for r in rows:
        assert abs(r["approx_patients"] - exact[r["site_id"]]) <= 0.05 * exact[r["site_id"]]


def test_approx_quantiles_are_values_within_rank_error(spark, small_dir):
    labs = read_extract(spark, small_dir, "lab_results").where("lab_test_code IS NOT NULL AND result_value IS NOT NULL")
    values = {}
    for r in labs.select("lab_test_code", F.col("result_value").cast("double").alias("v")).collect():
        values.setdefault(r["lab_test_code"], []).append(r["v"])
    rows = publish.approx_lab_value_quantiles_job(spark, small_dir).collect()
    assert {r["lab_test_code"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["lab_test_code"]])
        n = len(vals)
        assert r["n_values"] == n
        for q, got in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            feasible = any(abs(k / n - q) <= 0.01 for k in range(1, n + 1))
            assert ranks and (any(abs(k / n - q) <= 0.01 for k in ranks) or not feasible)


def test_full_refresh_refuses_a_batch(spark, small_dir):
    from trialhouse.sources.lakehouse import Lakehouse
    lake = Lakehouse.fresh(spark, "refuse")
    landing = read_landing(spark, small_dir, "patient_batches")
    try:
        loads.full_refresh_silver(lake, {"patients": landing})
    except ValueError:
        return
    raise AssertionError("a landing must not replace Silver")


def test_one_pass_merge_equals_batch_by_batch(spark, small_dir):
    from trialhouse.sources.lakehouse import Lakehouse
    landing = read_landing(spark, small_dir, "enrollment_batches")
    results = []
    for one_pass in (False, True):
        lake = Lakehouse.fresh(spark, "one-pass")
        loads.full_refresh_silver(lake, {"enrollments": read_extract(spark, small_dir, "enrollments")})
        loads.land_landing(lake, landing, "enrollments")
        loads.resume_load(lake, "enrollments", one_pass=one_pass)
        assert loads.resume_load(lake, "enrollments", one_pass=one_pass) == []
        table = lake.read_table("silver", "enrollments").drop("silver_loaded_at", "source_table")
        results.append(sorted(map(tuple, table.collect()), key=str))
    assert results[0] == results[1]


def test_history_survives_a_new_lake_object(spark, small_dir):
    from trialhouse.sources.lakehouse import Lakehouse
    lake = Lakehouse.fresh(spark, "reopen")
    loads.full_refresh_silver(lake, {"patients": read_extract(spark, small_dir, "patients")})
    loads.merge_pending(lake, "patients", read_landing(spark, small_dir, "patient_batches"))
    again = Lakehouse(spark, lake.root)
    assert again.current("silver", "patients")["location"] == lake.current("silver", "patients")["location"]
    assert loads.merged_batches(again, "patients") == loads.merged_batches(lake, "patients")
    assert loads.merge_pending(again, "patients", read_landing(spark, small_dir, "patient_batches")) == []


def test_merge_converges_after_a_crash_between_write_and_commit(spark, small_dir):
    from trialhouse.sources.lakehouse import Lakehouse
    landing = read_landing(spark, small_dir, "patient_batches")
    clean = Lakehouse.fresh(spark, "clean")
    loads.full_refresh_silver(clean, {"patients": read_extract(spark, small_dir, "patients")})
    loads.merge_pending(clean, "patients", landing)

    lake = Lakehouse.fresh(spark, "crash")
    loads.full_refresh_silver(lake, {"patients": read_extract(spark, small_dir, "patients")})
    commit = lake._append_history
    calls = {"n": 0}

    def failing_commit(**entry):
        calls["n"] += 1
        if entry.get("operation") == "MERGE" and calls["n"] == 3:
            raise RuntimeError("stopped before the commit")  # simulated crash for the test
        return commit(**entry)

    lake._append_history = failing_commit
    try:
        loads.merge_pending(lake, "patients", landing)
    except RuntimeError:
        pass
    lake._append_history = commit
    restarted = Lakehouse(spark, lake.root)
    loads.merge_pending(restarted, "patients", landing)
    loads.merge_pending(restarted, "patients", landing)
    got = restarted.read_table("silver", "patients").drop("silver_loaded_at", "source_table")
    want = clean.read_table("silver", "patients").drop("silver_loaded_at", "source_table")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_merge_stops_on_breaking_schema_drift(spark, small_dir):
    from trialhouse.sources.lakehouse import Lakehouse
    lake = Lakehouse.fresh(spark, "drift")
    loads.full_refresh_silver(lake, {"patients": read_extract(spark, small_dir, "patients")})
    landing = read_landing(spark, small_dir, "patient_batches").drop("bmi")
    try:
        loads.merge_pending(lake, "patients", landing)
    except loads.SchemaDriftError as exc:
        assert "bmi missing" in str(exc)
    else:
        raise AssertionError("a landing without bmi must not be merged")
    assert lake.current("silver", "patients")["version"] == 0
    listed = {r["table_name"]: r["row_count"] for r in lake.list_tables().collect()}
    assert listed == {"patients": read_extract(spark, small_dir, "patients").count()}


def test_an_empty_landed_batch_reads_back_with_its_columns(spark, small_dir):
    from trialhouse.sources.lakehouse import Lakehouse
    from trialhouse.spec import SPECS
    lake = Lakehouse.fresh(spark, "empty-batch")
    empty = read_extract(spark, small_dir, "patients").limit(0)
    entry = lake.land(empty, "patients", 4, watermark_column="updated_at")
    assert entry["input_rows"] == 0 and entry["watermark"] is None
    back = lake.read_batch("patients", 4, SPECS["patients"].schema)
    assert back.count() == 0 and back.columns == ["batch_id", *SPECS["patients"].column_names]


def test_hard_deletes_follow_a_full_extract(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    extract = spark.createDataFrame([(1, "a"), (3, "c2"), (4, "d")], "k bigint, v string")
    assert sorted(r[0] for r in upsert.deleted_keys(current, extract, "k").collect()) == [2]
    assert sorted(tuple(r) for r in upsert.apply_hard_deletes(current, extract, "k").collect()) == [(1, "a"), (3, "c")]
