"""The Silver transform and other column-level conform steps.

``to_silver`` is the whole Bronze-to-Silver transform: every decimal column is
cast to ``decimal(12,2)`` (Spark rounds half away from zero) and two audit
columns are appended.  Nothing is trimmed, filtered or de-duplicated, so Silver
keeps exactly the rows of its extract.  Each step is a single ``select`` that
Catalyst collapses into the scan's projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import NOW, TableSpec

SILVER_PRECISION, SILVER_SCALE = 12, 2
AUDIT_COLUMNS = ("silver_loaded_at", "source_table")


def load_time(loaded_at: dt.datetime | str | Column | None) -> Column:
    """Load time as a session-zone ``timestamp``; ``None`` means now."""
    if loaded_at is None:
        return F.current_timestamp()
    if isinstance(loaded_at, Column):
        return loaded_at
    text = loaded_at.isoformat(sep=" ") if isinstance(loaded_at, dt.datetime) else str(loaded_at)
    return F.to_timestamp(F.lit(text))


def normalize_decimals(df: DataFrame, precision: int = SILVER_PRECISION,
                       scale: int = SILVER_SCALE) -> DataFrame:
    """Cast every top-level decimal column to ``decimal(precision, scale)``.

    Other columns and the column order are unchanged.  Under ANSI mode a value
    that does not fit raises instead of turning into NULL.
    """
    target = T.DecimalType(precision, scale)
    cols = [F.col(f.name).cast(target).alias(f.name) if isinstance(f.dataType, T.DecimalType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def add_audit_columns(df: DataFrame, table: str,
                      loaded_at: dt.datetime | str | Column | None = None) -> DataFrame:
    """Append ``silver_loaded_at`` (one value for the whole load) and ``source_table``."""
    return df.select("*", load_time(loaded_at).alias("silver_loaded_at"),
                     F.lit(table).alias("source_table"))


def to_silver(df: DataFrame, table: str, loaded_at: dt.datetime | str | Column | None = None,
              precision: int = SILVER_PRECISION, scale: int = SILVER_SCALE) -> DataFrame:
    """The Bronze-to-Silver transform: audit columns appended, decimals normalized.

    Equal to :func:`add_audit_columns` followed by :func:`normalize_decimals`,
    as one projection.
    """
    target = T.DecimalType(precision, scale)
    cols = [F.col(f.name).cast(target).alias(f.name) if isinstance(f.dataType, T.DecimalType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols, load_time(loaded_at).alias("silver_loaded_at"), F.lit(table).alias("source_table"))


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast an extract to the declared source types, in declared column order.

    Booleans stay booleans (a source ``tinyint(1)`` is never read as a number),
    timestamps are wall-clock ``timestamp_ntz``.  Columns missing from ``df``
    are an error; extra columns are dropped.
    """
    missing = [c for c in spec.column_names if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: extract lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def apply_defaults(df: DataFrame, spec: TableSpec, column_order: list[str] | None = None,
                   loaded_at: dt.datetime | str | Column | None = None) -> DataFrame:
    """Fill columns the source omitted with their declared defaults.

    Only columns absent from ``df`` are filled; a present column keeps every
    value, NULLs included.  Omitted columns without a default become typed
    NULLs.  ``column_order`` (default: ``batch_id`` if present, then the spec's
    columns) fixes the output order.
    """
    types = {f.name: f.dataType for f in spec.schema.fields}
    defaults = spec.defaults
    order = column_order or ((["batch_id"] if "batch_id" in df.columns else []) + spec.column_names)
    out = []
    for name in order:
        if name in df.columns:
            out.append(F.col(name))
            continue
        default = defaults.get(name)
        if default is NOW:
            value = load_time(loaded_at).cast(types[name])
        elif default is None:
            value = F.lit(None).cast(types[name])
        else:
            value = F.lit(default).cast(types[name])
        out.append(value.alias(name))
    return df.select(*out)
