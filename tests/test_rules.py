"""Business rules on hand-built boundary and NULL cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from trialhouse.functions import rules
from trialhouse.functions.conform import apply_defaults, normalize_decimals, to_silver
from trialhouse.spec import SPECS

D = dt.date


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_age_years_floor_of_days_over_365_25(spark):
    rows = [(D(2024, 1, 1),), (D(2024, 1, 2),), (D(2021, 1, 1),), (D(2025, 1, 2),), (None,)]
    got = _eval(spark, rows, "dob date", rules.age_years("dob", D(2025, 1, 1)))
    assert got == [1, 0, 4, -1, None]


def test_lab_status_ignores_range_and_treats_null_as_normal(spark):
    got = _eval(spark, [(True,), (False,), (None,)], "f boolean", rules.lab_status("f"))
    assert got == ["Abnormal", "Normal", "Normal"]


def test_toxicity_risk_category(spark):
    got = _eval(spark, [(3,), (5,), (2,), (0,), (1,), (None,)], "g int", rules.toxicity_risk_category("g"))
    assert got == ["High Risk", "High Risk", "Moderate Risk", "Low Risk", "Low Risk", "Low Risk"]


def test_ae_risk_category_first_true_rule_wins(spark):
    rows = [(True, 1), (True, None), (False, 3), (None, 4), (False, 2), (False, 1), (None, None)]
    got = _eval(spark, rows, "s boolean, g int", rules.ae_risk_category("s", "g"))
    assert got == ["Serious AE", "Serious AE", "High Grade AE", "High Grade AE", "Moderate AE",
                   "Low Grade AE", "Low Grade AE"]


def test_ae_status_and_duration(spark):
    onset = D(2024, 1, 10)
    rows = [(onset, D(2024, 1, 10)), (onset, D(2024, 1, 15)), (onset, D(2024, 1, 8)), (onset, None)]
    df = spark.createDataFrame(rows, "o date, r date")
    got = [tuple(r) for r in df.select(rules.ae_status("r"), rules.ae_duration_days("o", "r")).collect()]
    assert got == [("Resolved", 0), ("Resolved", 5), ("Resolved", -2), ("Ongoing", None)]


def test_visit_timing_status_window_cases(spark):
    def j(day):
        return D(2024, 1, day)

    rows = [
        (j(7), j(7), j(13)), (j(13), j(7), j(13)), (j(6), j(7), j(13)), (j(14), j(7), j(13)),
        (None, j(7), j(13)), (j(10), None, j(13)), (j(14), None, j(13)), (j(10), j(7), None),
        (j(6), j(7), None), (j(10), j(13), j(7)),
    ]
    got = _eval(spark, rows, "a date, s date, e date", rules.visit_timing_status("a", "s", "e"))
    assert got == ["On Time", "On Time", "Early", "Late", "Not Completed", "Unknown", "Late",
                   "Unknown", "Early", "Early"]


def test_days_from_scheduled(spark):
    rows = [(D(2024, 1, 8), D(2024, 1, 10)), (D(2024, 1, 10), D(2024, 1, 10)), (None, D(2024, 1, 10))]
    got = _eval(spark, rows, "a date, s date", rules.days_from_scheduled("a", "s"))
    assert got == [-2, 0, None]


def test_mask_keeps_last_four(spark):
    rows = [("PT-000-0000007",), ("ABCD",), ("AB",), (None,), ("",)]
    got = _eval(spark, rows, "c string", rules.mask_keep_last("c"))
    assert got == ["**********0007", "ABCD", "AB", None, ""]


def test_decimals_round_half_away_from_zero(spark):
    rows = [(Decimal("1.0050"),), (Decimal("-1.0050"),), (Decimal("0.0049"),), (None,)]
    df = normalize_decimals(spark.createDataFrame(rows, "v decimal(10,4)"))
    assert df.schema["v"].dataType.simpleString() == "decimal(12,2)"
    assert [r[0] for r in df.collect()] == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.00"), None]


def test_to_silver_keeps_rows_and_appends_audit_columns(spark):
    df = spark.createDataFrame([(1, Decimal("2.3456"), True), (1, Decimal("2.3456"), True)],
                               "id bigint, v decimal(10,4), b boolean")
    out = to_silver(df, "t", "2026-04-01 00:00:00")
    assert out.columns == ["id", "v", "b", "silver_loaded_at", "source_table"]
    rows = out.collect()
    assert len(rows) == 2 and rows[0]["v"] == Decimal("2.35") and rows[0]["b"] is True
    assert rows[0]["source_table"] == "t"


def test_apply_defaults_fills_only_omitted_columns(spark):
    spec = SPECS["enrollments"]
    present = [c for c in spec.column_names if c not in ("status", "eligibility_confirmed")]
    row = {c: None for c in present}
    row.update(enrollment_id=1, patient_id=2, study_id=3, arm_id=4, site_id=5, investigator_id=6)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema.fields if f.name in present)
    df = spark.createDataFrame([tuple(row[c] for c in present)], schema)
    out = apply_defaults(df, spec)
    assert out.columns == spec.column_names
    r = out.collect()[0]
    assert r["status"] == "Active" and r["eligibility_confirmed"] is True
    assert r["consent_version"] is None  # present and NULL: left alone
    kept = apply_defaults(df.withColumn("status", F.lit(None).cast("string")), spec).collect()[0]
    assert kept["status"] is None
