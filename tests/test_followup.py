"""Audit trail, participant follow-up and repeated loads on rows written out here."""

from __future__ import annotations

import datetime as dt
import decimal

from trialhouse.plans import changes, followup
from trialhouse.sources.lakehouse import Lakehouse
from trialhouse.spec import SPECS

DAY = dt.date(2026, 1, 1)


def rows(spark, table, *values, landed=False):
    """Rows of a source table (or its landing) that hold only the given values."""
    schema = SPECS[table].landing_schema if landed else SPECS[table].schema
    return spark.createDataFrame([tuple(v.get(c) for c in schema.fieldNames()) for v in values], schema)


def test_audit_trail_holds_each_changed_value_once(spark):
    base = rows(spark, "patients", dict(patient_id=1, gender="F", weight_kg=decimal.Decimal("70.00"), is_deleted=False), dict(patient_id=2, gender="M"))
    landed = rows(spark, "patients", dict(batch_id=1, patient_id=1, gender="F", weight_kg=decimal.Decimal("72.50"), is_deleted=False),
                  dict(batch_id=1, patient_id=3, gender="M"), dict(batch_id=2, patient_id=1, gender=None, weight_kg=decimal.Decimal("70.00"), is_deleted=True),
                  dict(batch_id=2, patient_id=3, gender="M "), landed=True)
    want = {(1, 1, "weight_kg", "70.00", "72.50"), (2, 1, "weight_kg", "72.50", "70.00"), (2, 1, "gender", "F", None),
            (2, 1, "is_deleted", "false", "true"), (2, 3, "gender", "M", "M ")}
    found = changes.value_changes(base, landed, "patients")
    lake = Lakehouse.fresh(spark, "audit-test")
    changes.keep_audit_trail(lake, found.where("batch_id = 1"))
    for _ in range(2):  # the second batch comes twice
        trail = changes.keep_audit_trail(lake, found.where("batch_id = 2")).collect()
        assert sorted(map(str, (tuple(r)[1:] for r in trail))) == sorted(map(str, want))


def test_retention_counts_the_others_as_censored(spark):
    stay = [(1, 5, "Active"), (2, 10, " withdrawn "), (3, 10, "Completed"), (4, 20, "Withdrawn"), (5, 30, None), (6, -1, "Withdrawn")]
    enrolled = rows(spark, "enrollments", *(dict(enrollment_id=k, study_id=1, enrollment_date=DAY, status=s) for k, _, s in stay),
                    dict(enrollment_id=7, study_id=1, enrollment_date=DAY, status="Withdrawn"))
    visits = rows(spark, "clinical_visits", *(dict(visit_id=k, enrollment_id=k, actual_visit_date=DAY + dt.timedelta(d)) for k, d, _ in stay))
    got = [tuple(r) for r in followup.study_retention_curve(enrolled, visits).orderBy("day").collect()]
    assert got == [(1, 10, 4, 1, 0.75), (1, 20, 2, 1, 0.375)]


def test_events_emerge_until_thirty_days_after_the_last_visit(spark):
    enrolled = rows(spark, "enrollments", dict(enrollment_id=1, randomization_date=DAY), dict(enrollment_id=2, randomization_date=DAY))
    visits = rows(spark, "clinical_visits", *(dict(visit_id=d, enrollment_id=e, actual_visit_date=DAY + dt.timedelta(d)) for e, d in ((1, 3), (1, 10), (9, 3))))
    onsets = {1: (1, 40), 2: (1, 41), 3: (1, 3), 4: (1, -1), 5: (2, 3), 6: (9, 5), 7: (1, None)}
    events = rows(spark, "adverse_events", *(dict(ae_id=k, enrollment_id=e, onset_date=None if d is None else DAY + dt.timedelta(d)) for k, (e, d) in onsets.items()))
    got = {r.ae_id: (r.days_since_visit, r.treatment_emergent) for r in followup.treatment_emergent_adverse_events(events, enrolled, visits).collect()}
    assert got == {1: (30, True), 2: (31, False), 3: (0, True), 4: (None, False), 5: (None, False), 6: (None, False), 7: (None, False)}
