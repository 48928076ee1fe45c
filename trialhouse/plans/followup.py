"""Participants followed over time: lab values, time on study, events under treatment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.files import read_extract
from .marts import RUN_DATE

FOLLOW_UP_DAYS = 30  # events this long after the last visit still count as under treatment


def lab_change_from_baseline(labs: DataFrame) -> DataFrame:
    """Each lab result with the first and the previous value of its patient and test.

    Results without value, test code or collection time are left out.  A
    monitored patient can have a large share of all results, so a series is
    ordered month by month; each month then takes the baseline and the last
    value before it from the series' months, which are few.
    """
    series, order = ["patient_id", "lab_test_code"], ["collection_datetime", "lab_result_id"]
    used = (labs.select("lab_result_id", *series, "collection_datetime", "result_value").dropna()
            .withColumn("month", F.year("collection_datetime") * 12 + F.month("collection_datetime")))
    point, along = F.struct(*order, "result_value"), Window.partitionBy(*series).orderBy("month")
    months = (used.groupBy(*series, "month").agg(F.min(point).alias("first"), F.max(point).alias("last"))
              .select(*series, "month", F.first("first.result_value").over(along).alias("baseline_value"),
                      F.lag("last.result_value").over(along).alias("carried")))
    within = Window.partitionBy(*series, "month").orderBy(*order)
    return (used.withColumn("earlier", F.lag("result_value").over(within)).join(months, [*series, "month"])
            .select("lab_result_id", *series, "collection_datetime", "result_value", "baseline_value",
                    F.coalesce("earlier", "carried").alias("previous_value"),
                    (F.col("result_value") - F.col("baseline_value")).alias("change")))


def lab_change_from_baseline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results with their baseline, previous value and change, for following patients over time."""
    return lab_change_from_baseline(read_extract(spark, source_dir, "lab_results"))


def study_retention_curve(enrollments: DataFrame, visits: DataFrame, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Kaplan-Meier estimate of the share of participants that stay on study, per study and day.

    A participant is followed from enrollment to the last visit up to ``as_of``.
    Those who withdrew leave on that day; all others are censored there.  Days
    without a withdrawal have no row.  Participants are counted per study and day
    first, so the running product goes over days, not participants.
    """
    last = (visits.where(F.col("actual_visit_date") <= F.lit(as_of)).groupBy("enrollment_id")
            .agg(F.max("actual_visit_date").alias("last_visit")))
    withdrew = F.coalesce(F.lower(F.trim("status")) == "withdrawn", F.lit(False))
    days = (enrollments.join(last, "enrollment_id")
            .select("study_id", F.date_diff("last_visit", "enrollment_date").alias("day"), withdrew.alias("withdrew"))
            .where("day >= 0").groupBy("study_id", "day")
            .agg(F.count("*").alias("leaving"), F.count_if("withdrew").alias("withdrawals")))
    onward = Window.partitionBy("study_id").orderBy(F.desc("day"))
    so_far = Window.partitionBy("study_id").orderBy("day")
    return (days.withColumn("at_risk", F.sum("leaving").over(onward)).where("withdrawals > 0")
            .select("study_id", "day", "at_risk", "withdrawals",
                    F.product(1 - F.col("withdrawals") / F.col("at_risk")).over(so_far).alias("retention")))


def study_retention_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many participants remain on each study, day by day, to spot studies that lose them early."""
    return study_retention_curve(read_extract(spark, source_dir, "enrollments"), read_extract(spark, source_dir, "clinical_visits"))


def treatment_emergent_adverse_events(events: DataFrame, enrollments: DataFrame, visits: DataFrame) -> DataFrame:
    """Each adverse event with its participant's treatment period and the days since the last visit before it.

    Treatment runs from randomization to the last visit; an event up to
    ``FOLLOW_UP_DAYS`` later still emerged under treatment.  An enrollment's visit
    days are a set of dates, whose size the calendar bounds, so no event is joined
    with every visit.
    """
    days = (visits.where("actual_visit_date IS NOT NULL").groupBy("enrollment_id")
            .agg(F.collect_set("actual_visit_date").alias("visit_days")))
    treated = (enrollments.select("enrollment_id", F.col("randomization_date").alias("treatment_start")).join(days, "enrollment_id", "left")
               .withColumn("treatment_end", F.array_max("visit_days")))
    onset = F.col("onset_date")
    before = F.array_max(F.filter("visit_days", lambda day: day <= onset))
    emerged = onset.between(F.col("treatment_start"), F.date_add("treatment_end", FOLLOW_UP_DAYS))
    return (events.select("ae_id", "enrollment_id", "onset_date").join(treated, "enrollment_id", "left")
            .select("ae_id", "enrollment_id", "onset_date", "treatment_start", "treatment_end",
                    F.date_diff(onset, before).alias("days_since_visit"), F.coalesce(emerged, F.lit(False)).alias("treatment_emergent")))


def treatment_emergent_adverse_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adverse events set against treatment periods and visits, for the safety review."""
    return treatment_emergent_adverse_events(*(read_extract(spark, source_dir, t) for t in ("adverse_events", "enrollments", "clinical_visits")))


STUDY_RETENTION_CURVE_SQL = """
WITH followed AS (
    SELECT e.study_id, max(v.actual_visit_date) - any_value(e.enrollment_date) AS day,
           any_value(coalesce(lower(trim(e.status)) = 'withdrawn', false)) AS withdrew
    FROM enrollments e JOIN clinical_visits v ON v.enrollment_id = e.enrollment_id
    WHERE v.actual_visit_date <= DATE '2026-04-01' AND e.enrollment_date IS NOT NULL
    GROUP BY e.study_id, e.enrollment_id
), steps AS (
    SELECT study_id, day, count(*) FILTER (withdrew) AS withdrawals,
           (SELECT count(*) FROM followed o WHERE o.study_id = f.study_id AND o.day >= f.day) AS at_risk
    FROM followed f WHERE day >= 0 GROUP BY study_id, day
)
SELECT study_id, CAST(day AS INTEGER) AS day, at_risk, withdrawals,
       product(1 - withdrawals / at_risk) OVER (PARTITION BY study_id ORDER BY day) AS retention
FROM steps WHERE withdrawals > 0
"""

TREATMENT_EMERGENT_ADVERSE_EVENTS_SQL = """
SELECT a.ae_id, a.enrollment_id, a.onset_date, any_value(e.randomization_date) AS treatment_start,
       CASE WHEN count(e.enrollment_id) > 0 THEN max(v.actual_visit_date) END AS treatment_end,
       CAST(CASE WHEN count(e.enrollment_id) > 0 THEN a.onset_date - max(v.actual_visit_date) FILTER (v.actual_visit_date <= a.onset_date) END AS INTEGER) AS days_since_visit,
       coalesce(a.onset_date >= any_value(e.randomization_date) AND a.onset_date <= max(v.actual_visit_date) + 30, false) AS treatment_emergent
FROM adverse_events a
LEFT JOIN enrollments e ON e.enrollment_id = a.enrollment_id
LEFT JOIN clinical_visits v ON v.enrollment_id = e.enrollment_id
GROUP BY a.ae_id, a.enrollment_id, a.onset_date
"""

LAB_CHANGE_FROM_BASELINE_SQL = """
SELECT lab_result_id, patient_id, lab_test_code, collection_datetime, result_value,
       first_value(result_value) OVER series AS baseline_value, lag(result_value) OVER series AS previous_value,
       result_value - first_value(result_value) OVER series AS change
FROM lab_results
WHERE result_value IS NOT NULL AND lab_test_code IS NOT NULL AND collection_datetime IS NOT NULL
WINDOW series AS (PARTITION BY patient_id, lab_test_code ORDER BY collection_datetime, lab_result_id)
"""
