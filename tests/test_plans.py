"""Physical plans: filters reach the scan, columns are pruned, no Python runs in marts."""

from __future__ import annotations

import contextlib
import io

from trialhouse.plans import loads, publish


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_extract_changes_pushes_the_mark_into_the_scan(spark, small_dir):
    plan = _plan(loads.extract_changes_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in plan


def test_report_reads_only_the_columns_it_needs(spark, small_dir):
    plan = _plan(publish.visit_compliance_by_site_job(spark, small_dir))
    assert "ReadSchema: struct<enrollment_id:bigint,actual_visit_date:date,visit_window_start:date,visit_window_end:date>" in plan
    assert "notes" not in plan


def test_marts_and_reports_run_without_python(spark, small_dir):
    for name in ("patient_study_summary", "lab_summary", "safety_adverse_events", "visit_summary"):
        plan = _plan(publish.mart_from_sources(spark, small_dir, name))
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    plan = _plan(publish.lab_toxicity_by_study_job(spark, small_dir))
    assert "HashAggregate" in plan and "Python" not in plan


def test_lookup_is_pushed_down(spark, small_dir):
    from trialhouse.plans import checks
    plan = _plan(checks.lookup_patient_job(spark, small_dir))
    assert "EqualTo(patient_id,7)" in plan
