"""Full extracts of a source table, split into primary-key ranges.

The split follows the way a partitioned JDBC read works: fix the key bounds
once, before reading, then give every task one half-open key range.  Ranges do
not overlap and cover ``[min, max]`` exactly, so no row is read twice or
missed, and rows committed above the fixed upper bound after the bounds were
taken are left for the next run.  Only the two bounds reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.conform import conform_types
from ..spec import TableSpec
from .files import read_extract


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings of a relational source read over JDBC."""

    url: str
    properties: dict
    schema_prefix: str = ""

    def table(self, name: str) -> str:
        return f"{self.schema_prefix}{name}"


def key_ranges(lower: int, upper: int, parts: int) -> list[tuple[int, int]]:
    """Half-open ranges ``[lo, hi)`` covering ``[lower, upper]`` in ``parts`` pieces."""
    if upper < lower:
        return []
    parts = max(1, min(parts, upper - lower + 1))
    width = (upper - lower + 1 + parts - 1) // parts
    out, lo = [], lower
    while lo <= upper:
        hi = min(lo + width, upper + 1)
        out.append((lo, hi))
        lo = hi
    return out


def range_predicates(key: str, ranges: list[tuple[int, int]]) -> list[str]:
    return [f"{key} >= {lo} AND {key} < {hi}" for lo, hi in ranges]


def _bounds(df: DataFrame, key: str) -> tuple[int | None, int | None]:
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return row["lo"], row["hi"]


def full_extract(spark: SparkSession, source, spec: TableSpec, parts: int = 8) -> DataFrame:
    """Read all rows of ``spec``'s table with its declared schema, split by key range.

    ``source`` is a :class:`JdbcSource` or the path of a Parquet dataset.
    Rows with a NULL key cannot fall into any range; a declared primary key
    is never NULL, and :func:`trialhouse.operators.validate.key_violations`
    reports any that are.
    """
    key = spec.key
    if isinstance(source, JdbcSource):
        bounds_query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source.table(spec.name)}) b"
        row = spark.read.jdbc(source.url, bounds_query, properties=source.properties).first()
        lo, hi = row["lo"], row["hi"]
        if lo is None:
            return spark.createDataFrame([], spec.schema)
        preds = range_predicates(key, key_ranges(int(lo), int(hi), parts))
        raw = spark.read.jdbc(source.url, source.table(spec.name), predicates=preds,
                              properties=source.properties)
        return conform_types(raw, spec)

    # A Parquet source is already split by Spark into byte-range tasks, so one
    # scan bounded by the fixed key range reads every file once; key-range
    # pieces would each rescan files whose row groups are not key-ordered.
    scan = spark.read.schema(spec.schema).parquet(source)
    lo, hi = _bounds(scan, key)
    if lo is None:
        return scan.limit(0)
    return scan.where(F.col(key).between(lo, hi))


def jdbc_reader(spark: SparkSession, source: JdbcSource, parts: int = 8):
    """A ``table -> DataFrame`` reader for :func:`trialhouse.plans.loads.ingest` over JDBC.

    Each table is read in ``parts`` primary-key ranges fixed before reading,
    cast to its declared schema.  Filters applied afterwards (the watermark
    predicate of an incremental extract) are pushed into every range query.
    """
    from ..spec import SPECS

    def read(table: str) -> DataFrame:
        return full_extract(spark, source, SPECS[table], parts)
    return read


def file_reader(spark: SparkSession, source_dir: str):
    """A ``table -> DataFrame`` reader over a folder of Parquet extracts.

    It reads every source table with a declared schema whose extract is there;
    any other raises ``LookupError``.
    """
    from ..spec import SPECS

    def read(table: str) -> DataFrame:
        if table in SPECS:
            try:
                return read_extract(spark, source_dir, table)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        raise LookupError(f"source table {table} is not supplied")
    return read
