"""Clinical business rules as Spark Column expressions.

Every rule is a plain ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.  Rules are evaluated in order and the
first true one wins; labels are exact.  Missing grades and flags deliberately
get the mildest label, as the published marts do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels the marts publish, exactly as served.
ABNORMAL, NORMAL = "Abnormal", "Normal"
HIGH_RISK, MODERATE_RISK, LOW_RISK = "High Risk", "Moderate Risk", "Low Risk"
SERIOUS_AE, HIGH_GRADE_AE, MODERATE_AE, LOW_GRADE_AE = (
    "Serious AE", "High Grade AE", "Moderate AE", "Low Grade AE")
ONGOING, RESOLVED = "Ongoing", "Resolved"
NOT_COMPLETED, ON_TIME, EARLY, LATE, UNKNOWN = "Not Completed", "On Time", "Early", "Late", "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: dt.date | str | Column | None) -> Column:
    """A date literal for the run date; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.to_date(F.lit(str(as_of)))


def age_years(date_of_birth: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Whole years of age: floor(days since birth / 365.25), as ``bigint``.

    Negative for births after ``as_of``; NULL when the birth date is NULL.  The
    approximation can lag by one on a birthday (born 2005-01-01 is 17 on
    2023-01-01).
    """
    days = F.datediff(as_of_date(as_of), _col(date_of_birth))
    return F.floor(days / F.lit(365.25)).cast("bigint")


def lab_status(is_abnormal: Column | str) -> Column:
    """'Abnormal' when the flag is true, else 'Normal' (false or NULL)."""
    return F.when(_col(is_abnormal), F.lit(ABNORMAL)).otherwise(F.lit(NORMAL))


def toxicity_risk_category(grade: Column | str) -> Column:
    """'High Risk' for grade >= 3, 'Moderate Risk' for 2, else 'Low Risk' (NULL too)."""
    g = _col(grade)
    return (F.when(g >= 3, F.lit(HIGH_RISK))
            .when(g == 2, F.lit(MODERATE_RISK))
            .otherwise(F.lit(LOW_RISK)))


def ae_risk_category(is_serious: Column | str, ctcae_grade: Column | str) -> Column:
    """Serious first, then by CTCAE grade; NULLs fall through to 'Low Grade AE'."""
    g = _col(ctcae_grade)
    return (F.when(_col(is_serious), F.lit(SERIOUS_AE))
            .when(g >= 3, F.lit(HIGH_GRADE_AE))
            .when(g == 2, F.lit(MODERATE_AE))
            .otherwise(F.lit(LOW_GRADE_AE)))


def ae_status(resolution_date: Column | str) -> Column:
    """'Ongoing' while unresolved, else 'Resolved' (even for a future date)."""
    return F.when(_col(resolution_date).isNull(), F.lit(ONGOING)).otherwise(F.lit(RESOLVED))


def ae_duration_days(onset_date: Column | str, resolution_date: Column | str) -> Column:
    """Days from onset to resolution; 0 on the same day, may be negative."""
    return F.datediff(_col(resolution_date), _col(onset_date))


def visit_timing_status(actual: Column | str, window_start: Column | str,
                        window_end: Column | str) -> Column:
    """Timing of a visit against its inclusive window.

    Not done: 'Not Completed'.  Inside the window: 'On Time'.  Before the start:
    'Early'.  After the end: 'Late'.  A needed bound missing: 'Unknown'.  A
    reversed window with the visit between the bounds counts as 'Early'.
    """
    a, s, e = _col(actual), _col(window_start), _col(window_end)
    return (F.when(a.isNull(), F.lit(NOT_COMPLETED))
            .when(a.between(s, e), F.lit(ON_TIME))
            .when(a < s, F.lit(EARLY))
            .when(a > e, F.lit(LATE))
            .otherwise(F.lit(UNKNOWN)))


def days_from_scheduled(actual: Column | str, scheduled: Column | str) -> Column:
    """Signed days between the actual and the scheduled visit date."""
    return F.datediff(_col(actual), _col(scheduled))


def mask_keep_last(value: Column | str, keep: int = 4, mask_char: str = "*") -> Column:
    """Replace all but the last ``keep`` characters with ``mask_char``.

    Values of ``keep`` characters or fewer are unchanged; NULL stays NULL.
    """
    v = _col(value)
    n = F.char_length(v)
    masked = F.concat(F.repeat(F.lit(mask_char), n - keep), F.substring(v, -keep, keep))
    return F.when(n > keep, masked).otherwise(v)
