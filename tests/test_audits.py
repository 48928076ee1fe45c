"""Comparisons by blocks of keys, and searches that skip row groups, on rows built here."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from trialhouse.operators.blocks import BLOCK, differing_rows, without_parent
from trialhouse.plans import audits
from trialhouse.sources.lakehouse import Lakehouse

from .conftest import assert_same_rows, duck_for


def test_references_without_parent_are_found_block_by_block(spark):
    rng = random.Random(1)
    parents = [k for k in range(-50_000, 200_000, 7)] + [None, 10 ** 12]
    children = [rng.choice(parents) for _ in range(3000)] + [None, 1, 1, 65_537, -3, 10 ** 12 + 1, 0]
    got = without_parent(spark.createDataFrame([(c, 1) for c in children], "ref long, block int"), "ref", spark.createDataFrame([(p,) for p in parents], "id long"), "id")
    held = set(parents)
    assert sorted(r.ref for r in got.collect()) == sorted(c for c in children if c is not None and c not in held)


def test_differing_rows_are_named(spark):
    schema = "id long, a string, b double"
    rows = [(k, f"v{k}", None if k % 3 else 1.5) for k in range(3 * BLOCK)] + [(None, "x", 1.0), (5, "twice", 1.0), (5, "twice", 1.0)]
    copy = [r for r in rows if r[0] != 17]
    copy[copy.index((40, "v40", None))] = (40, None, None)
    copy[copy.index((2 * BLOCK + 2, f"v{2 * BLOCK + 2}", None))] = (2 * BLOCK + 2, f"v{2 * BLOCK + 2}", 0.0)
    copy.remove((5, "twice", 1.0))
    copy += [(10 ** 9, "new", None)]
    random.Random(2).shuffle(copy)
    source, other = spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema).withColumn("more", F.lit(1))
    assert {tuple(r) for r in differing_rows(source, other, "id").collect()} == {
        (17, "missing"), (40, "changed"), (2 * BLOCK + 2, "changed"), (5, "changed"), (10 ** 9, "surplus")}
    assert differing_rows(source, source, "id").isEmpty()


def test_silver_equals_its_source_after_the_merges(spark, small_dir):
    assert_same_rows(audits.source_differences_job(spark, small_dir), duck_for(small_dir), audits.SOURCE_DIFFERENCES_SQL)


def test_a_patients_record_is_whole(spark, small_dir):
    got = audits.patient_record_job(spark, small_dir)
    assert_same_rows(got.select("table_name", "key_value"), duck_for(small_dir), audits.PATIENT_RECORD_SQL)
    assert all(json.loads(r.record)["patient_id"] == 7 for r in got.collect())


def scanned_rows(frame) -> int:
    """Rows that the scans of an executed query gave out."""
    plan = frame._jdf.queryExecution().executedPlan()
    leaves = (plan.executedPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan).collectLeaves()
    return sum(leaves.apply(k).metrics().apply("numOutputRows").value() for k in range(leaves.size()))


def test_a_search_skips_row_groups_without_the_patient(spark):
    lake = Lakehouse.fresh(spark, "bloom")
    # Every range spans all patients but the odd ones, so only a Bloom filter can tell where patient 5 is.
    rows = spark.range(40_000).selectExpr("id AS lab_result_id", "CASE WHEN id = 12345 THEN 5 ELSE (id * 7919 % 5000) * 2 END AS patient_id")
    lake.write_table(rows, "silver", "labs", "OVERWRITE", key="lab_result_id", width=4000)
    found = lake.read_table("silver", "labs").where("patient_id = 5")
    assert [r.lab_result_id for r in found.collect()] == [12345] and scanned_rows(found) <= 8000
