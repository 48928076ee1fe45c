"""Watermark-driven change extraction.

Each source table has one control row: its key, load type, watermark column
and last stored mark.  An incremental extract takes the rows whose watermark
is *strictly* greater than the mark (a NULL mark means 1900-01-01 00:00:00);
rows with a NULL watermark are never extracted, and rows stamped at or before
the mark are missed for good unless a lookback overlap is used.  The new mark
is the maximum watermark **of the extracted rows themselves**, so a row
committed after the extract can never be skipped by a mark read later.

Marks are compared as ``timestamp_ntz`` literals, so the comparison is pushed
into the Parquet or JDBC scan and no session time zone can shift it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH_MARK = dt.datetime(1900, 1, 1)  # the mark of a table that was never loaded
FULL_RELOAD = "full_reload"
CONTROL_COLUMNS = ("table_name", "primary_key_column", "load_type", "watermark_column",
                   "last_watermark")


def mark_literal(mark: dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal for a stored mark; NULL reads as 1900-01-01."""
    value = EPOCH_MARK if mark is None else mark
    return F.to_timestamp_ntz(F.lit(value.isoformat(sep=" ")))


def active_tables(control: DataFrame) -> DataFrame:
    """The load configuration of every active table, in table-name order.

    ``is_active`` false or NULL leaves a row out; text is not trimmed.
    """
    return (control.where(F.col("is_active")).select(*CONTROL_COLUMNS)
            .orderBy("table_name"))


def is_incremental(load_type: str | None) -> bool:
    """Every load type other than ``full_reload`` is incremental."""
    return load_type != FULL_RELOAD


CHANGES_ONLY = "changes_only"


def marked_as_changes(df: DataFrame, watermark_column: str) -> DataFrame:
    """``df`` with a note on its watermark column that rows are missing; later selects and filters keep it."""
    return df.withMetadata(watermark_column, {CHANGES_ONLY: True})


def is_changes_only(df: DataFrame) -> bool:
    """Whether ``df`` holds only the changes of a table, or a landed batch of them."""
    return "batch_id" in df.columns or any(f.metadata.get(CHANGES_ONLY) for f in df.schema.fields)


def extract_changes(df: DataFrame, watermark_column: str, last_mark: dt.datetime | None) -> DataFrame:
    """Rows changed since the stored mark: ``watermark > mark``, strictly."""
    return marked_as_changes(df.where(F.col(watermark_column) > mark_literal(last_mark)), watermark_column)


def lookback_extract(df: DataFrame, watermark_column: str, last_mark: dt.datetime | None,
                     lookback: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """Changed rows with an overlap window: ``watermark > mark - lookback``.

    Catches rows stamped slightly before the mark that committed late.  Every
    row :func:`extract_changes` returns is included; re-merging the overlap is
    harmless because the upsert replaces rows by key.
    """
    start = (EPOCH_MARK if last_mark is None else last_mark) - lookback
    return marked_as_changes(df.where(F.col(watermark_column) > F.to_timestamp_ntz(F.lit(start.isoformat(sep=" ")))), watermark_column)


def advance_watermarks(control: DataFrame, marks: DataFrame) -> DataFrame:
    """The control table after a run.

    ``marks`` holds ``table_name, new_watermark`` for the tables extracted in
    the run (NULL when a table landed nothing).  An active incremental table
    takes the larger of its old mark and the new one (an empty extract keeps
    the old mark); an active full reload gets NULL; inactive rows and tables
    not in ``marks`` keep their value.  Every control row is kept.
    """
    m = marks.select(F.col("table_name").alias("_t"), F.col("new_watermark").alias("_new"), F.lit(True).alias("_ran"))
    joined = control.join(m, control["table_name"] == m["_t"], "left")
    active = F.coalesce(F.col("is_active"), F.lit(False))
    ran = F.coalesce(F.col("_ran"), F.lit(False))
    new_mark = (F.when(active & ran & (F.col("load_type") == FULL_RELOAD), F.lit(None).cast("timestamp_ntz"))
                .when(active & ran, F.greatest(F.col("last_watermark"), F.col("_new")))
                .otherwise(F.col("last_watermark")))
    return joined.select("table_name", "primary_key_column", "load_type", "watermark_column",
                         new_mark.alias("last_watermark"), "is_active")


def watermark_misses(df: DataFrame, watermark_column: str, last_mark: dt.datetime | None) -> DataFrame:
    """Counts of rows a strict extraction can never pick up, in one pass.

    NULL watermarks; values equal to the mark; values below it (both 0 when
    the mark is NULL).
    """
    w = F.col(watermark_column)
    if last_mark is None:
        at_mark = before = F.lit(0).cast("bigint")
    else:
        m = mark_literal(last_mark)
        at_mark = F.count_if(w == m)
        before = F.count_if(w < m)
    return df.agg(F.count_if(w.isNull()).alias("null_watermark_rows"),
                  at_mark.alias("at_mark_rows"), before.alias("before_mark_rows"))


def freshness(df: DataFrame, watermark_column: str, run_date: dt.date) -> DataFrame:
    """Newest change a table holds and its age in days at ``run_date``."""
    newest = F.max(F.col(watermark_column))
    run = F.to_date(F.lit(str(run_date)))
    return df.agg(newest.alias("newest_change"),
                  F.datediff(run, F.to_date(newest)).alias("days_stale"))
