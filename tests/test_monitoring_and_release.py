"""Study packages, anonymous release, the discrepancy log and monitoring, on rows written out here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from trialhouse.plans import discrepancies, release, signals
from trialhouse.session import new_run_root
from trialhouse.sources.lakehouse import Lakehouse
from trialhouse.spec import EXTRACT_TABLES, FACT_LANDINGS, LANDINGS

from .test_followup import rows


def test_packages_hold_whole_rows_and_all_that_they_name(spark):
    tables = {t: rows(spark, t) for t in EXTRACT_TABLES} | {
        "clinical_studies": rows(spark, "clinical_studies", dict(study_id=1), dict(study_id=2)),
        "enrollments": rows(spark, "enrollments", dict(enrollment_id=1, study_id=1, patient_id=1, site_id=1, investigator_id=1),
                            dict(enrollment_id=2, study_id=2, patient_id=1, site_id=1), dict(enrollment_id=3, study_id=99, patient_id=3)),
        "adverse_events": rows(spark, "adverse_events", dict(ae_id=1, enrollment_id=1, visit_id=7, reporter_investigator_id=2, ae_term="cough")),
        "clinical_visits": rows(spark, "clinical_visits", dict(visit_id=7, enrollment_id=3)),
        "lab_results": rows(spark, "lab_results", dict(lab_result_id=1, visit_id=7, patient_id=1)),
        "patients": rows(spark, "patients", dict(patient_id=1, site_id=2, gender="F"), dict(patient_id=3, site_id=3)),
        "investigators": rows(spark, "investigators", dict(investigator_id=1, site_id=1), dict(investigator_id=2, site_id=4)),
        "research_sites": rows(spark, "research_sites", *(dict(site_id=k) for k in (1, 2, 3, 4))),
    }
    root = new_run_root(spark, "packages-test")
    counts = {(r.study_id, r.table_name): r.rows for r in release.export_study_packages(tables, root).collect()}
    assert len(counts) == 27
    assert {k: n for k, n in counts.items() if n} == {
        (1, "clinical_studies"): 1, (1, "enrollments"): 1, (1, "adverse_events"): 1, (1, "patients"): 1, (1, "investigators"): 2, (1, "research_sites"): 3,
        (2, "clinical_studies"): 1, (2, "enrollments"): 1, (2, "patients"): 1, (2, "research_sites"): 2,
        (None, "enrollments"): 1, (None, "clinical_visits"): 1, (None, "lab_results"): 1, (None, "patients"): 1, (None, "research_sites"): 1}
    patient = spark.read.parquet(f"{root}/package=2/table_name=patients").collect()
    assert patient == tables["patients"].where("patient_id = 1").collect()


def test_patients_are_released_in_groups_of_five(spark):
    born = lambda year: dt.date(year, 5, 1)
    people = [dict(date_of_birth=born(1950 + k % 2), gender="F") for k in range(10)] + [dict(date_of_birth=born(1970 + k), gender="M") for k in range(5)]
    patients = rows(spark, "patients", *(dict(p, patient_id=k, site_id=1) for k, p in enumerate(people)),
                    dict(patient_id=99, site_id=1, date_of_birth=born(1950), gender="F", is_deleted=True))
    sites = rows(spark, "research_sites", dict(site_id=1, country="Chile"))
    got = release.anonymous_patient_release(patients, sites).groupBy("birth_year", "gender", "race", "country").count().collect()
    assert sorted(map(tuple, got)) == [(1950, "F", None, "Chile", 10), (1970, "M", None, "Chile", 5)]
    assert release.anonymous_patient_release(patients.limit(4), sites).count() == 0
    assert release.anonymous_patient_release(patients.limit(0), sites).count() == 0


def test_log_follows_a_discrepancy_that_returns_and_ignores_replays(spark):
    late, right = dict(window=(9, 1)), dict(window=(1, 9))

    def visit(key, enrollment, window, **more):
        start, end = (dt.date(2026, 1, d) for d in window)
        return dict(visit_id=key, enrollment_id=enrollment, visit_window_start=start, visit_window_end=end, **more)

    tables = {t: (rows(spark, t), rows(spark, t, landed=True)) for t in (LANDINGS | FACT_LANDINGS).values()}
    tables["patients"] = rows(spark, "patients", dict(patient_id=1)), tables["patients"][1]
    tables["enrollments"] = (rows(spark, "enrollments", dict(enrollment_id=1, patient_id=1)),
                             rows(spark, "enrollments", dict(batch_id=3, enrollment_id=2, patient_id=8), landed=True))
    tables["clinical_visits"] = (rows(spark, "clinical_visits", visit(1, 1, **late), visit(2, 2, **right)),
                                 rows(spark, "clinical_visits", visit(1, 1, batch_id=1, **late), visit(1, 1, batch_id=2, **right),
                                      visit(1, 1, batch_id=4, **late), visit(2, 2, batch_id=2, **right), landed=True))
    want = {("clinical_visits", 1, "date_order", 0, 2), ("clinical_visits", 1, "date_order", 4, None),
            ("clinical_visits", 2, "orphan", 0, 3), ("enrollments", 2, "orphan", 3, None)}
    changes = discrepancies.discrepancy_changes(tables).persist()
    lake = Lakehouse.fresh(spark, "log-test")
    for batch in (0, 2, 3, 4, 2, 0):  # the last two are replays
        log = discrepancies.keep_discrepancy_log(lake, changes.where(F.col("batch_id") == batch)).collect()
    assert {tuple(r) for r in log} == want and len(log) == len(want)


def test_the_shuffle_of_packages_does_not_carry_the_table_name(spark):
    rows = spark.range(10).selectExpr("id", "CAST(id % 3 AS string) AS package")
    plan = release.gathered(rows, "patients")._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("patients AS table_name") < plan.index("REBALANCE")


def test_reporting_ratio_compares_an_arm_with_the_others(spark):
    enrolled = rows(spark, "enrollments", dict(enrollment_id=1, study_id=1, arm_id=1), dict(enrollment_id=2, study_id=1, arm_id=2))
    terms = [(1, "Cough"), (1, " cough\t"), (1, "rash"), (2, "COUGH"), (2, "fever"), (2, "fever"), (2, "fever"), (2, None), (9, "cough")]
    events = rows(spark, "adverse_events", *(dict(ae_id=k, enrollment_id=e, ae_term=t) for k, (e, t) in enumerate(terms)))
    got = {(r.arm_id, r.term): (r.events, r.arm_events, r.term_events, r.ratio) for r in signals.arm_safety_signals(events, enrolled).collect()}
    assert got == {(1, "cough"): (2, 3, 3, pytest.approx(8 / 3)), (1, "rash"): (1, 3, 1, None),
                   (2, "cough"): (1, 4, 3, pytest.approx(3 / 8)), (2, "fever"): (3, 4, 3, None)}


def test_distance_sees_values_between_those_of_a_site(spark):
    values = {1: [5, 5, 20], 2: [1, 2, 10, 11, 12], 3: [13]}
    labs = rows(spark, "lab_results", *(dict(lab_result_id=site * 100 + k, visit_id=site, lab_test_code="ALT", result_value=Decimal(v))
                                        for site, held in values.items() for k, v in enumerate(held)),
                dict(lab_result_id=1, visit_id=1, lab_test_code="ONE SITE", result_value=Decimal(1)), dict(lab_result_id=2, visit_id=1, lab_test_code="ALT"))
    visits = rows(spark, "clinical_visits", *(dict(visit_id=k, enrollment_id=k) for k in values))
    enrolled = rows(spark, "enrollments", *(dict(enrollment_id=k, site_id=k) for k in values))
    got = {r.site_id: (r.results, r.other_results, r.distance) for r in signals.site_lab_monitoring(labs, visits, enrolled).collect()}
    assert set(got) == set(values)
    for site, held in values.items():
        others = [v for s, vs in values.items() if s != site for v in vs]
        share = lambda x, sample: sum(v <= x for v in sample) / len(sample)
        assert got[site] == (len(held), len(others), pytest.approx(max(abs(share(x, held) - share(x, others)) for x in held + others)))
