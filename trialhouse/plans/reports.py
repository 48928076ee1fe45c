"""Grouped reports over the marts.

Each report is a ``groupBy().agg()`` that Spark runs as a partial (map-side)
aggregate followed by a final one, so a hot group never reaches the shuffle
as more than one row per map task.  Grouping is exact: 'Active', 'active' and
'Active ' are different groups and NULL is a group of its own.  Sorted reports
sort ascending with NULLs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrollment_status_by_study(enrollment_mart: DataFrame) -> DataFrame:
    """Enrollments (not distinct patients) per study and enrollment status."""
    return (enrollment_mart.groupBy("study_code", "study_title", "enrollment_status")
            .agg(F.count(F.lit(1)).alias("patient_count"))
            .orderBy(F.asc_nulls_first("study_code"), F.asc_nulls_first("enrollment_status"),
                     F.asc_nulls_first("study_title")))


def adverse_event_risk_distribution(safety_mart: DataFrame) -> DataFrame:
    """Adverse events per risk category and status, largest groups first."""
    return (safety_mart.groupBy("ae_risk_category", "ae_status")
            .agg(F.count(F.lit(1)).alias("total_events"))
            .orderBy(F.desc("total_events"), "ae_risk_category", "ae_status"))


def lab_toxicity_by_study(lab_mart: DataFrame) -> DataFrame:
    """Lab results per study and toxicity risk category."""
    return (lab_mart.groupBy("study_id", "toxicity_risk_category")
            .agg(F.count(F.lit(1)).alias("total_lab_results"))
            .orderBy(F.asc_nulls_first("study_id"), F.asc_nulls_first("toxicity_risk_category")))


def visit_compliance_by_site(visit_mart: DataFrame) -> DataFrame:
    """Visits per site and timing status (on time, early, late, not completed, unknown)."""
    return (visit_mart.groupBy("site_id", "visit_timing_status")
            .agg(F.count(F.lit(1)).alias("total_visits"))
            .orderBy(F.asc_nulls_first("site_id"), F.asc_nulls_first("visit_timing_status")))


def adverse_events_by_study_grade(safety_mart: DataFrame) -> DataFrame:
    """Events and distinct affected patients per study, grade and risk category."""
    return (safety_mart.groupBy("study_id", "ctcae_grade", "ae_risk_category")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.countDistinct("patient_id").alias("patients")))


def visit_compliance_by_study_month(visit_mart: DataFrame) -> DataFrame:
    """Visits per study, scheduled month and timing status, for compliance trends."""
    return (visit_mart
            .withColumn("visit_month", F.trunc("scheduled_date", "month"))
            .groupBy("study_id", "visit_month", "visit_timing_status")
            .agg(F.count(F.lit(1)).alias("total_visits")))


def abnormal_labs_by_test(lab_mart: DataFrame) -> DataFrame:
    """Lab results per test code (exact text, NULL a group) and lab status."""
    return (lab_mart.groupBy("lab_test_code", "lab_status")
            .agg(F.count(F.lit(1)).alias("total_lab_results")))


def approx_distinct_patients_by_site(lab_mart: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact lab rows and a HyperLogLog++ estimate of distinct patients per site.

    The sketch is merged partially per task, so memory per group stays fixed
    however many patients a site has.  ``relative_error`` is the sketch's
    standard error; the default keeps estimates well inside 5%.
    """
    return (lab_mart.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("lab_rows"),
                 F.approx_count_distinct("patient_id", relative_error).cast("double").alias("approx_patients")))


def serious_adverse_events_by_site(safety_mart: DataFrame) -> DataFrame:
    """Serious adverse events per site and status, with distinct affected patients.

    For site safety monitoring; events whose enrollment is unknown form the
    NULL site group.
    """
    return (safety_mart.where(F.col("is_serious"))
            .groupBy("site_id", "ae_status")
            .agg(F.count(F.lit(1)).alias("serious_events"),
                 F.countDistinct("patient_id").alias("patients")))


def visit_compliance_by_investigator(visit_mart: DataFrame) -> DataFrame:
    """Visits per investigator and timing status, for monitoring visit conduct."""
    return (visit_mart.groupBy("investigator_id", "visit_timing_status")
            .agg(F.count(F.lit(1)).alias("total_visits")))


def abnormal_lab_rate_by_site(lab_mart: DataFrame) -> DataFrame:
    """Lab results, abnormal results and their share per site."""
    return (lab_mart.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("lab_rows"),
                 F.count_if(F.col("lab_status") == "Abnormal").alias("abnormal_rows"))
            .withColumn("abnormal_share", F.col("abnormal_rows") / F.col("lab_rows")))


def enrollments_by_site_month(enrollment_mart: DataFrame) -> DataFrame:
    """Enrollments per site and month of enrollment: the recruitment trend."""
    return (enrollment_mart.withColumn("enrollment_month", F.trunc("enrollment_date", "month"))
            .groupBy("site_id", "enrollment_month")
            .agg(F.count(F.lit(1)).alias("enrollments"),
                 F.countDistinct("patient_id").alias("patients")))


QUANTILES = (0.05, 0.5, 0.95)
NEARBY = (-0.08, -0.04, -0.02, -0.01, -0.005, 0.0, 0.005)  # percentages asked for around each quantile


def approx_lab_value_quantiles(labs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """5th, 50th and 95th percentiles of result values per test code, within 1% rank.

    ``percentile_approx`` keeps a bounded summary per group and task, merged
    across tasks, and gives the value of rank ``ceil(p * n)``.  That can lie over
    1% above ``q`` in a small group, so nearby percentages are asked for too, and
    the one whose rank is nearest to ``q * n`` is returned.
    """
    asked = [max(0.0, q + d) for q in QUANTILES for d in NEARBY]
    groups = (labs.where(F.col("lab_test_code").isNotNull() & F.col("result_value").isNotNull())
              .groupBy("lab_test_code")
              .agg(F.count(F.lit(1)).alias("n_values"),
                   F.percentile_approx(F.col("result_value").cast("double"), asked, accuracy).alias("v")))

    def nearest(k: int) -> Column:
        ranked = [F.struct(F.abs(F.greatest(F.lit(1.0), F.ceil(F.col("n_values") * asked[i]).cast("double")) - F.col("n_values") * QUANTILES[k]),
                           F.col("v")[i].alias("v")) for i in range(k * len(NEARBY), (k + 1) * len(NEARBY))]
        return F.least(*ranked)["v"]

    return groups.select("lab_test_code", "n_values", *(nearest(k).alias(n) for k, n in enumerate(("p05", "p50", "p95"))))


# SQL stating the result (DuckDB) for the exact reports, over the mart SQL of marts.py.
ENROLLMENT_STATUS_BY_STUDY_SQL = """
SELECT study_code, study_title, enrollment_status, COUNT(*) AS patient_count
FROM ({mart}) m GROUP BY study_code, study_title, enrollment_status
ORDER BY study_code NULLS FIRST, enrollment_status NULLS FIRST, study_title NULLS FIRST
"""

ADVERSE_EVENT_RISK_DISTRIBUTION_SQL = """
SELECT ae_risk_category, ae_status, COUNT(*) AS total_events
FROM ({mart}) m GROUP BY ae_risk_category, ae_status
ORDER BY total_events DESC, ae_risk_category, ae_status
"""

LAB_TOXICITY_BY_STUDY_SQL = """
SELECT study_id, toxicity_risk_category, COUNT(*) AS total_lab_results
FROM ({mart}) m GROUP BY study_id, toxicity_risk_category
ORDER BY study_id NULLS FIRST, toxicity_risk_category NULLS FIRST
"""

VISIT_COMPLIANCE_BY_SITE_SQL = """
SELECT site_id, visit_timing_status, COUNT(*) AS total_visits
FROM ({mart}) m GROUP BY site_id, visit_timing_status
ORDER BY site_id NULLS FIRST, visit_timing_status NULLS FIRST
"""

ADVERSE_EVENTS_BY_STUDY_GRADE_SQL = """
SELECT study_id, ctcae_grade, ae_risk_category, COUNT(*) AS total_events,
       COUNT(DISTINCT patient_id) AS patients
FROM ({mart}) m GROUP BY study_id, ctcae_grade, ae_risk_category
"""

VISIT_COMPLIANCE_BY_STUDY_MONTH_SQL = """
SELECT study_id, CAST(date_trunc('month', scheduled_date) AS DATE) AS visit_month,
       visit_timing_status, COUNT(*) AS total_visits
FROM ({mart}) m GROUP BY ALL
"""

ABNORMAL_LABS_BY_TEST_SQL = """
SELECT lab_test_code, lab_status, COUNT(*) AS total_lab_results
FROM ({mart}) m GROUP BY lab_test_code, lab_status
"""

SERIOUS_ADVERSE_EVENTS_BY_SITE_SQL = """
SELECT site_id, ae_status, COUNT(*) AS serious_events, COUNT(DISTINCT patient_id) AS patients
FROM ({mart}) m WHERE is_serious GROUP BY site_id, ae_status
"""

VISIT_COMPLIANCE_BY_INVESTIGATOR_SQL = """
SELECT investigator_id, visit_timing_status, COUNT(*) AS total_visits
FROM ({mart}) m GROUP BY investigator_id, visit_timing_status
"""

ABNORMAL_LAB_RATE_BY_SITE_SQL = """
SELECT site_id, COUNT(*) AS lab_rows, COUNT(*) FILTER (WHERE lab_status = 'Abnormal') AS abnormal_rows,
       COUNT(*) FILTER (WHERE lab_status = 'Abnormal') / COUNT(*) AS abnormal_share
FROM ({mart}) m GROUP BY site_id
"""

ENROLLMENTS_BY_SITE_MONTH_SQL = """
SELECT site_id, CAST(date_trunc('month', enrollment_date) AS DATE) AS enrollment_month,
       COUNT(*) AS enrollments, COUNT(DISTINCT patient_id) AS patients
FROM ({mart}) m GROUP BY ALL
"""
