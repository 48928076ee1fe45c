"""Read source extracts and landings from Parquet with their declared schema.

A source folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``.
Schemas are declared, never inferred, so an empty or drifting file cannot
change the types downstream.  Filters and projections applied to the returned
DataFrames are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..spec import CONTROL_SCHEMA, FACT_LANDINGS, LANDINGS, SPECS


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A source table's extract with its declared schema."""
    return spark.read.schema(SPECS[table].schema).parquet(table_path(source_dir, table))


def read_landing(spark: SparkSession, source_dir: str, landing: str) -> DataFrame:
    """An incremental landing (``batch_id`` + source columns) with its declared schema."""
    table = (LANDINGS | FACT_LANDINGS)[landing]
    return spark.read.schema(SPECS[table].landing_schema).parquet(table_path(source_dir, landing))


def read_control(spark: SparkSession, source_dir: str, table: str = "watermark_config") -> DataFrame:
    """The load control table: one row per source table."""
    return spark.read.schema(CONTROL_SCHEMA).parquet(table_path(source_dir, table))


def read_any(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Any supplied table by name: control table, landing or source extract."""
    if table == "watermark_config":
        return read_control(spark, source_dir)
    if table in LANDINGS:
        return read_landing(spark, source_dir, table)
    return read_extract(spark, source_dir, table)
