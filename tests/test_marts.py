"""Marts over small hand-built tables, with the rows they must give."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trialhouse.plans import loads, publish, reports
from trialhouse.sources.files import read_landing
from trialhouse.sources.lakehouse import Lakehouse
from trialhouse.spec import SPECS
from trialhouse.streaming import jobs as streaming

D = dt.date


def table(spark, name, *rows):
    """Rows of a source table; columns that are not named are null."""
    schema = SPECS[name].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


@pytest.fixture
def people(spark):
    patients = table(spark, "patients", {"patient_id": 1, "patient_code": "P-1", "gender": "F", "date_of_birth": D(1990, 4, 2)})
    enrollments = table(spark, "enrollments", {"enrollment_id": 5, "patient_id": 1, "study_id": 3, "site_id": 8})
    return patients, enrollments


def test_masked_view_hides_birth_dates(spark, small_dir):
    masked = publish.masked_serving_view_job(spark, small_dir)
    plain = publish.patient_study_summary_job(spark, small_dir)
    assert masked.count() == plain.count() and masked.where("date_of_birth IS NOT NULL").count() == 0
    assert masked.join(plain.select("patient_code"), "patient_code", "left_semi").count() == 0


def test_landing_split_over_triggers_is_merged_whole(spark, small_dir):
    lake = Lakehouse.fresh(spark, "split")
    loads.full_refresh_silver(lake, {"patients": table(spark, "patients")})
    landing = read_landing(spark, small_dir, "patient_batches").repartition(6)
    loads.land_landing(lake, landing, "patients")
    streaming.run_landing_stream(lake, "patients", f"{lake.root}/_checkpoints/split", max_files=1)
    assert lake.read_table("silver", "patients").count() == landing.select("patient_id").dropna().distinct().count()


def test_quantiles_are_within_one_percent_where_a_rank_is(spark):
    sizes = [*range(1, 301, 7), 300]
    labs = spark.range(1, 301).crossJoin(spark.createDataFrame([(n,) for n in sizes], "n long")).where("id <= n").select(
        F.col("n").cast("string").alias("lab_test_code"), F.col("id").cast("decimal(10,4)").alias("result_value"))
    for r in reports.approx_lab_value_quantiles(labs).collect():
        n = int(r.lab_test_code)
        for q, v in zip(reports.QUANTILES, (r.p05, r.p50, r.p95)):
            if any(abs(k / n - q) <= 0.01 for k in range(1, n + 1)):
                assert abs(v / n - q) <= 0.01 + 1e-9, (n, q, v)
