"""Table-wide checks: profiles, counts, keys, references, lengths, value rules.

Parquet enforces none of the constraints the source database declares, so
they are checked here as Spark jobs over whole tables.  Every check is an
aggregation (combined map-side, so a hot key or value is reduced inside each
task) or an anti/semi join; per-table results are stacked with ``unionByName``
so a multi-table check runs as one job.  Nothing but the small result reaches
the driver.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import TableSpec
from .blocks import without_parent


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of frames with the same columns (by name)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _inline(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


# ------------------------------------------------------------- profiling
def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column: ordinal, name, type as read, row count, NULL count.

    One pass over the table computes every NULL count.
    """
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(i + 1).alias("ordinal"),
                     F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("_rows").alias("row_count"), F.col(f"_n{i}").alias("null_count"))
            for i, f in enumerate(fields)]
    return agg.select(_inline(rows))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return stack([profile_table(df, name) for name, df in tables.items()])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled ``(table_name, row_count)`` row per table, by table name."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return stack(parts).orderBy("table_name")


# ------------------------------------------------------------------ keys
def duplicate_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Key values occurring more than once, with their counts (NULL keys left out)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "occurrences"))


def null_violations(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rule 'null': NULLs in columns declared NOT NULL, one row per offending column."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit("null").alias("rule"), F.lit(None).cast("string").alias("value"),
                     F.col(f"_n{i}").alias("rows"))
            for i, c in enumerate(columns)]
    return agg.select(_inline(rows)).where(F.col("rows") > 0)


def key_duplicates(df: DataFrame, table: str, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Rule 'duplicate' for a primary key, optionally only within groups (e.g. a batch).

    Rows are summed over the groups in which the key repeats.
    """
    per_group = (df.where(F.col(key).isNotNull()).groupBy(*within, key)
                 .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    return (per_group.groupBy(key).agg(F.sum("_n").alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                    F.lit("duplicate").alias("rule"), F.col(key).cast("string").alias("value"),
                    F.col("rows").cast("bigint").alias("rows")))


# Case- and accent-insensitive comparison for business codes.
CODE_COLLATION = "UNICODE_CI_AI"


def code_duplicates(df: DataFrame, table: str, column: str, key: str, group_by: tuple[str, ...] = ()) -> DataFrame:
    """Rule 'duplicate' for a unique business code that rows with different keys share.

    Codes are compared ignoring case and accents, within ``group_by``.  The reported
    value is the smallest stored spelling among the rows involved.
    """
    return (df.where(F.col(column).isNotNull())
            .groupBy(*group_by, F.collate(F.col(column), CODE_COLLATION).alias("_code"))
            .agg(F.min(F.col(column)).alias("value"), F.count(F.lit(1)).alias("rows"), F.min(key).alias("_least"), F.max(key).alias("_most"))
            .where("_least <> _most")
            .groupBy("_code").agg(F.min("value").alias("value"), F.sum("rows").alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit("duplicate").alias("rule"), F.col("value").cast("string").alias("value"),
                    "rows"))


def key_violations(df: DataFrame, spec: TableSpec, table: str | None = None,
                   batch_column: str | None = None) -> DataFrame:
    """NOT NULL, primary-key and unique-code violations of one table or landing.

    For a landing (``batch_column`` set) each batch is checked by itself.
    """
    table, batches = table or spec.name, (batch_column,) if batch_column else ()
    return stack([null_violations(df, table, spec.not_null_columns), key_duplicates(df, table, spec.key, batches),
                  *(code_duplicates(df, table, c, spec.key, batches) for c in spec.unique)])


# ------------------------------------------------------------ references
def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame,
            parent_table: str, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key: rows and distinct values."""
    return without_parent(child, column, parent, parent_column).agg(F.count(F.lit(1)).alias("orphan_rows"),
                       F.countDistinct(column).alias("orphan_values")).select(
        F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"), "orphan_rows", "orphan_values")


# --------------------------------------------------------------- lengths
def length_violations(df: DataFrame, table: str, limits: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Values longer than a declared width, per (column, limit kind, width).

    ``limits`` holds ``(column, limit_kind, width)``.  Length counts
    characters; NULLs never violate; nothing is truncated.
    """
    agg = df.agg(*[F.count_if(F.char_length(c) > n).alias(f"_v{i}") for i, (c, _, n) in enumerate(limits)],
                 *[F.max(F.char_length(c)).alias(f"_m{i}") for i, (c, _, _n) in enumerate(limits)])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(kind).alias("limit_kind"), F.lit(n).alias("limit_length"),
                     F.col(f"_v{i}").alias("violating_rows"), F.col(f"_m{i}").alias("max_length"))
            for i, (c, kind, n) in enumerate(limits)]
    return agg.select(_inline(rows)).where(F.col("violating_rows") > 0)


# ------------------------------------------------------------ value rules
def rule_count(df: DataFrame, rule: str, table: str, broken: Column) -> DataFrame:
    """Rows for which ``broken`` is true (NULL means not broken)."""
    return df.agg(F.count_if(F.coalesce(broken, F.lit(False))).alias("violating_rows")).select(
        F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), "violating_rows")


# ------------------------------------------------------------- spellings
@F.pandas_udf(T.StringType())
def normalize_text(values: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower case; NULL stays NULL."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def text_variants(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct spellings of a column with their row counts, before normalization.

    Counting first means the Python normalization runs once per distinct
    spelling, not once per row.
    """
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "spelling", "rows"))


def variant_report(spellings: DataFrame) -> DataFrame:
    """Spellings whose normalized value is shared by another spelling of the same column."""
    normalized = spellings.withColumn("normalized_value", normalize_text("spelling"))
    shared = (normalized.groupBy("table_name", "column_name", "normalized_value")
              .agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") > 1)
              .drop("_spellings"))
    return (normalized.join(shared, ["table_name", "column_name", "normalized_value"], "left_semi")
            .select("table_name", "column_name", "normalized_value", "spelling", "rows"))


# ------------------------------------------------------------ row copies
def copies_of(df: DataFrame, id_column: str) -> DataFrame:
    """Rows equal in every column but the id (NULL equal to NULL) to a row with a smaller id.

    Returns ``id_column, original_id`` (the smallest id of the copies).  The
    groups of copies are found by an aggregation; only groups with at least
    two rows are joined back, with a NULL-safe join on all other columns.
    """
    others = [c for c in df.columns if c != id_column]
    groups = (df.groupBy(*others).agg(F.min(id_column).alias("original_id"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    g = groups.alias("g")
    d = df.alias("d")
    cond = None
    for c in others:
        term = F.col(f"d.{c}").eqNullSafe(F.col(f"g.{c}"))
        cond = term if cond is None else cond & term
    return (d.join(g, cond, "inner").where(F.col(f"d.{id_column}") != F.col("g.original_id"))
            .select(F.col(f"d.{id_column}").alias(id_column), F.col("g.original_id")))


# -------------------------------------------------------------- batches
def row_hash(columns: Sequence[str]) -> Column:
    """64-bit hash of a row that tells ``('a', NULL)`` from ``(NULL, 'a')``."""
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


TWO_64 = "18446744073709551616"  # 2^64
TWO_63 = "9223372036854775808"  # 2^63


def multiset_checksum(columns: Sequence[str]) -> Column:
    """Order-independent 64-bit checksum of a multiset of rows.

    The wrapping sum of row hashes: equal for the same rows in any order,
    sensitive to repeats.  Summed as a decimal so ANSI overflow cannot occur.
    """
    total = F.sum(row_hash(columns).cast("decimal(20,0)"))
    wrapped = F.pmod(total, F.lit(TWO_64).cast("decimal(20,0)"))
    signed = F.when(wrapped >= F.lit(TWO_63).cast("decimal(20,0)"),
                    wrapped - F.lit(TWO_64).cast("decimal(20,0)")).otherwise(wrapped)
    return signed.cast("bigint")


def batch_manifest(landing: DataFrame, table: str, key: str, watermark: str = "updated_at") -> DataFrame:
    """Per batch: rows, distinct keys, watermark bounds and an order-independent checksum."""
    cols = [c for c in landing.columns if c != "batch_id"]
    return (landing.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(key).alias("distinct_keys"),
                 F.min(watermark).alias("min_updated_at"), F.max(watermark).alias("max_updated_at"),
                 multiset_checksum(cols).alias("checksum"))
            .select(F.lit(table).alias("table_name"), "batch_id", "row_count", "distinct_keys",
                    "min_updated_at", "max_updated_at", "checksum"))


def conflicting_versions(landing: DataFrame, table: str, key: str) -> DataFrame:
    """Keys holding differing rows inside one batch: versions and rows per (batch, key).

    Identical copies count as one version; keys spread over batches are fine.
    """
    distinct_rows = landing.groupBy(*landing.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy("batch_id", key)
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").cast("bigint").alias("rows"))
            .where(F.col("versions") > 1)
            .select(F.lit(table).alias("table_name"), "batch_id", F.col(key).alias("key_value"),
                    "versions", "rows"))


# ---------------------------------------------------------------- schema
def schema_drift(landing_schema: T.StructType, table_schema: T.StructType, table: str,
                 ignore: Sequence[str] = ("batch_id",)) -> list[tuple]:
    """Columns added, missing or retyped in a landing compared with its table.

    Columns match by exact name; order does not count.  Returns rows
    ``(table_name, column_name, change, old_type, new_type)``.
    """
    new = {f.name: f.dataType.simpleString() for f in landing_schema.fields if f.name not in ignore}
    old = {f.name: f.dataType.simpleString() for f in table_schema.fields}
    rows = []
    for name, typ in new.items():
        if name not in old:
            rows.append((table, name, "added", None, typ))
        elif old[name] != typ:
            rows.append((table, name, "type", old[name], typ))
    for name, typ in old.items():
        if name not in new:
            rows.append((table, name, "missing", typ, None))
    return rows


def breaking_drift(rows: list[tuple]) -> list[tuple]:
    """Differences an upsert cannot absorb: a missing or retyped column."""
    return [r for r in rows if r[2] in ("missing", "type")]


# --------------------------------------------------------------- decimals
def rounding_effect(df: DataFrame, column: str, precision: int = 12, scale: int = 2) -> DataFrame:
    """How casting a decimal column to ``decimal(precision, scale)`` alters it."""
    v = F.col(column)
    r = v.cast(T.DecimalType(precision, scale))
    src = df.schema[column].dataType
    return df.agg(
        F.count(v).alias("non_null_rows"),
        F.count_if(v != r).alias("changed_rows"),
        F.count_if((v != 0) & (r == 0)).alias("to_zero_rows"),
        F.max(F.abs(v - r)).cast(src).alias("max_abs_change"),
    ).select(F.lit(column).alias("column_name"), "*")
