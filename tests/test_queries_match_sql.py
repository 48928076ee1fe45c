"""Every job with reference SQL returns exactly the rows its SQL states.

Run over the smallest supplied tables and over the odd copy (NULLs, repeated
rows and repeated keys).
"""

from __future__ import annotations

import pytest

from trialhouse.plans import changes, checks, discrepancies, followup, loads, publish, release, reports, signals
from trialhouse.streaming import jobs as streaming

from .conftest import assert_same_rows, duck_for

CASES = {
    "enrollment_status_by_study": (publish.enrollment_status_by_study_job,
                                   reports.ENROLLMENT_STATUS_BY_STUDY_SQL.format(mart="SELECT * FROM patient_study_summary")),
    "adverse_event_risk_distribution": (publish.adverse_event_risk_distribution_job,
                                        reports.ADVERSE_EVENT_RISK_DISTRIBUTION_SQL.format(mart="SELECT * FROM safety_adverse_events")),
    "lab_toxicity_by_study": (publish.lab_toxicity_by_study_job,
                              reports.LAB_TOXICITY_BY_STUDY_SQL.format(mart="SELECT * FROM lab_summary")),
    "visit_compliance_by_site": (publish.visit_compliance_by_site_job,
                                 reports.VISIT_COMPLIANCE_BY_SITE_SQL.format(mart="SELECT * FROM visit_summary")),
    "adverse_events_by_study_grade": (publish.adverse_events_by_study_grade_job,
                                      reports.ADVERSE_EVENTS_BY_STUDY_GRADE_SQL.format(mart="SELECT * FROM safety_adverse_events")),
    "visit_compliance_by_study_month": (publish.visit_compliance_by_study_month_job,
                                        reports.VISIT_COMPLIANCE_BY_STUDY_MONTH_SQL.format(mart="SELECT * FROM visit_summary")),
    "abnormal_labs_by_test": (publish.abnormal_labs_by_test_job,
                              reports.ABNORMAL_LABS_BY_TEST_SQL.format(mart="SELECT * FROM lab_summary")),
    "serious_adverse_events_by_site": (publish.serious_adverse_events_by_site_job,
                                       reports.SERIOUS_ADVERSE_EVENTS_BY_SITE_SQL.format(mart="SELECT * FROM safety_adverse_events")),
    "visit_compliance_by_investigator": (publish.visit_compliance_by_investigator_job,
                                         reports.VISIT_COMPLIANCE_BY_INVESTIGATOR_SQL.format(mart="SELECT * FROM visit_summary")),
    "abnormal_lab_rate_by_site": (publish.abnormal_lab_rate_by_site_job,
                                  reports.ABNORMAL_LAB_RATE_BY_SITE_SQL.format(mart="SELECT * FROM lab_summary")),
    "enrollments_by_site_month": (publish.enrollments_by_site_month_job,
                                  reports.ENROLLMENTS_BY_SITE_MONTH_SQL.format(mart="SELECT * FROM patient_study_summary")),
    "study_retention_curve": (followup.study_retention_curve_job, followup.STUDY_RETENTION_CURVE_SQL),
    "treatment_emergent_adverse_events": (followup.treatment_emergent_adverse_events_job, followup.TREATMENT_EMERGENT_ADVERSE_EVENTS_SQL),
    "export_study_packages": (release.export_study_packages_job, release.EXPORT_STUDY_PACKAGES_SQL),
    "anonymous_patient_release": (release.anonymous_patient_release_job, release.ANONYMOUS_PATIENT_RELEASE_SQL),
    "discrepancy_log": (discrepancies.discrepancy_log_job, discrepancies.DISCREPANCY_LOG_SQL),
    "arm_safety_signals": (signals.arm_safety_signals_job, signals.ARM_SAFETY_SIGNALS_SQL),
    "site_lab_monitoring": (signals.site_lab_monitoring_job, signals.SITE_LAB_MONITORING_SQL),
    "active_tables": (loads.active_tables_job, loads.ACTIVE_TABLES_SQL),
    "extract_changes": (loads.extract_changes_job, loads.EXTRACT_CHANGES_SQL),
    "lookback_extract": (loads.lookback_extract_job, loads.LOOKBACK_EXTRACT_SQL),
    "conform_to_silver": (loads.conform_to_silver_job, loads.CONFORM_TO_SILVER_SQL),
    "extract_full_table": (loads.extract_full_table_job, loads.EXTRACT_FULL_TABLE_SQL),
    "land_batches": (loads.land_batches_job, loads.LAND_BATCHES_SQL),
    "full_refresh_silver": (loads.full_refresh_silver_job, loads.FULL_REFRESH_SILVER_SQL),
    "apply_patient_batches": (loads.apply_patient_batches_job, loads.APPLY_PATIENT_BATCHES_SQL),
    "apply_enrollment_batches": (loads.apply_enrollment_batches_job, loads.APPLY_ENROLLMENT_BATCHES_SQL),
    "merge_batch_report": (loads.merge_batch_report_job, loads.MERGE_BATCH_REPORT_SQL),
    "reconcile_load": (loads.reconcile_load_job, loads.RECONCILE_LOAD_SQL),
    "load_history": (loads.load_history_job, loads.LOAD_HISTORY_SQL),
    "ingest_tables": (loads.ingest_tables_job, loads.INGEST_TABLES_SQL),
    "advance_watermarks": (loads.advance_watermarks_job, loads.ADVANCE_WATERMARKS_SQL),
    "recover_interrupted_load": (loads.recover_interrupted_load_job, loads.APPLY_PATIENT_BATCHES_SQL),
    "stream_landings_to_silver": (streaming.stream_landings_to_silver_job, loads.APPLY_PATIENT_BATCHES_SQL),
    "stream_visit_compliance": (streaming.stream_visit_compliance_job,
                                reports.VISIT_COMPLIANCE_BY_SITE_SQL.format(mart="SELECT * FROM visit_summary")),
    "row_counts": (checks.row_counts_job, checks.ROW_COUNTS_SQL),
    "duplicate_keys": (checks.duplicate_keys_job, checks.DUPLICATE_KEYS_SQL),
    "orphan_references": (checks.orphan_references_job, checks.ORPHAN_REFERENCES_SQL),
    "contract_violations": (checks.contract_violations_job, checks.CONTRACT_VIOLATIONS_SQL),
    "value_range_checks": (checks.value_range_checks_job, checks.VALUE_RANGE_CHECKS_SQL),
    "freshness_check": (checks.freshness_check_job, checks.FRESHNESS_CHECK_SQL),
    "watermark_misses": (checks.watermark_misses_job, checks.WATERMARK_MISSES_SQL),
    "decimal_rounding_report": (checks.decimal_rounding_report_job, checks.DECIMAL_ROUNDING_REPORT_SQL),
    "lab_double_entries": (checks.lab_double_entries_job, checks.LAB_DOUBLE_ENTRIES_SQL),
    "latest_row_per_key": (checks.latest_row_per_key_job, checks.LATEST_ROW_PER_KEY_SQL),
    "preview_rows": (checks.preview_rows_job, checks.PREVIEW_ROWS_SQL),
    "lookup_patient": (checks.lookup_patient_job, checks.LOOKUP_PATIENT_SQL),
    "quarantine_batch_keys": (checks.quarantine_batch_keys_job, checks.QUARANTINE_BATCH_KEYS_SQL),
    "text_variant_report": (checks.text_variant_report_job, checks.TEXT_VARIANT_REPORT_SQL),
    "key_violations": (checks.key_violations_job, checks.KEY_VIOLATIONS_SQL),
    "profile_tables": (checks.profile_tables_job, checks.PROFILE_TABLES_SQL),
    "status_transitions": (changes.status_transitions_job, changes.STATUS_TRANSITIONS_SQL),
    "upsert_changed_only": (changes.upsert_changed_only_job, changes.UPSERT_CHANGED_ONLY_SQL),
    "patient_history_effective_dated": (changes.patient_history_effective_dated_job,
                                        changes.PATIENT_HISTORY_EFFECTIVE_DATED_SQL),
    "late_overwrite_audit": (changes.late_overwrite_audit_job, changes.LATE_OVERWRITE_AUDIT_SQL),
    "lab_change_from_baseline": (followup.lab_change_from_baseline_job, followup.LAB_CHANGE_FROM_BASELINE_SQL),
    "publish_marts": (publish.publish_marts_job, publish.PUBLISH_MARTS_SQL),
    "row_counts_wide": (publish.row_counts_wide_job, publish.ROW_COUNTS_WIDE_SQL),
    "mart_grain_check": (publish.mart_grain_check_job, publish.MART_GRAIN_CHECK_SQL),
}

MARTS = ("patient_study_summary", "lab_summary", "safety_adverse_events", "visit_summary")
ORDERED = {"active_tables", "enrollment_status_by_study", "lab_toxicity_by_study", "visit_compliance_by_site",
           "load_history", "row_counts", "preview_rows"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    job, sql = CASES[name]
    con = duck_for(source)
    for mart in MARTS:
        if mart in sql:  # the marts themselves are tested on small tables in test_marts.py
            con.register(mart, getattr(publish, f"{mart}_job")(spark, source).toArrow())
    assert_same_rows(job(spark, source), con, sql, ordered=name in ORDERED)
