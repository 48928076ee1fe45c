"""The discrepancy log: when each fault in the trial data appeared, and which batch resolved it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.upsert import collapse_versions
from ..operators.validate import stack
from ..sources.files import read_extract, read_landing
from ..sources.lakehouse import Lakehouse
from ..spec import FACT_LANDINGS, LANDINGS, SPECS
from .loads import version_order

PARENTS = {"enrollments": ("patient_id", "patients"), "clinical_visits": ("enrollment_id", "enrollments"),
           "lab_results": ("visit_id", "clinical_visits"), "adverse_events": ("enrollment_id", "enrollments")}
DATES = {"clinical_visits": ("visit_window_start", "visit_window_end"), "adverse_events": ("onset_date", "resolution_date")}
STANDS = 2**62  # closing batch of what still stands, while spells are compared
LOG = "table_name string, key_value bigint, check_name string, stands boolean, batch_id bigint"


def held_versions(base: DataFrame, landing: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``key_value``, ``columns`` and the batches ``[opened, closed)`` in which Silver held that version; the full load is batch 0.

    Only landed keys are ordered; other rows just take the batch that replaces them.
    """
    key = SPECS[table].key
    landed = (collapse_versions(landing, key, version_order(table), group_by=("batch_id",))
              .select(F.col(key).alias("key_value"), *columns, F.col("batch_id").alias("opened"),
                      F.lead("batch_id", 1, STANDS).over(Window.partitionBy(key).orderBy("batch_id")).alias("closed")))
    replaced = landed.groupBy("key_value").agg(F.min("opened").alias("closed"))
    first = (base.select(F.col(key).alias("key_value"), *columns, F.lit(0).cast("bigint").alias("opened"))
             .join(replaced, "key_value", "left").withColumn("closed", F.coalesce("closed", F.lit(STANDS))))
    return first.unionByName(landed)


def discrepancy_changes(tables: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Every opening (``stands``) and closing of a discrepancy, with its batch, over the full load and all landings.

    ``tables`` maps a table to its extract and its landing.  A row is an ``orphan``
    from its own batch until the first batch that brings its parent, as merges delete
    nothing.  ``date_order`` depends on the row alone.  So no batch is replayed.
    """
    found = []
    for table, (column, parent) in PARENTS.items():
        held = held_versions(*tables[table], table, [column, *DATES.get(table, ())])
        base, landing = tables[parent]
        key = SPECS[parent].key
        arrived = (base.select(F.col(key).alias(column), F.lit(0).cast("bigint").alias("batch_id"))
                   .union(landing.select(key, "batch_id")).groupBy(column).agg(F.min("batch_id").alias("arrived")))
        name = F.lit(table).alias("table_name")
        found.append(held.where(F.col(column).isNotNull()).join(arrived, column, "left")
                     .select(name, "key_value", F.lit("orphan").alias("check_name"), "opened", F.least("closed", "arrived").alias("closed")))
        if table in DATES:
            start, end = DATES[table]
            found.append(held.where(F.col(end) < F.col(start)).select(name, "key_value", F.lit("date_order").alias("check_name"), "opened", "closed"))
    one = ["table_name", "key_value", "check_name"]
    along = Window.partitionBy(*one).orderBy("opened", "closed")
    spells = (stack(found).where("opened < closed")
              .withColumn("until", F.max("closed").over(along.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("spell", F.count_if(F.col("until").isNull() | (F.col("until") < F.col("opened"))).over(along.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*one, "spell").agg(F.min("opened").alias("opened"), F.max("closed").alias("closed")))
    ends = F.array(F.struct(F.lit(True).alias("stands"), F.col("opened").alias("batch_id")), F.struct(F.lit(False).alias("stands"), F.col("closed").alias("batch_id")))
    return spells.select(*one, F.inline(ends)).where(F.col("batch_id") < STANDS)


def keep_discrepancy_log(lake: Lakehouse, changes: DataFrame) -> DataFrame:
    """Add ``changes`` to the lake's log; returns one row per discrepancy and unbroken time it stood.

    Each batch has its own folder, which a replay of that batch writes anew, so the log stays the same.
    """
    path = f"{lake.root}/audit/discrepancies"
    (changes.hint("rebalance", F.col("batch_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
    one = ["table_name", "key_value", "check_name"]
    return (lake.spark.read.schema(LOG).parquet(path)
            .withColumn("closed_batch", F.lead("batch_id").over(Window.partitionBy(*one).orderBy("batch_id")))
            .where("stands").select(*one, F.col("batch_id").alias("opened_batch"), "closed_batch"))


def discrepancy_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphaned rows and reversed dates in the full load and all landed batches, with the batches that opened and closed them."""
    tables = {t: (read_extract(spark, source_dir, t), read_landing(spark, source_dir, landing)) for landing, t in (LANDINGS | FACT_LANDINGS).items()}
    return keep_discrepancy_log(Lakehouse.fresh(spark, "discrepancies"), discrepancy_changes(tables))


# SQL stating the result (DuckDB dialect): every table as it stands after each batch, checked whole.
def _standing_sql(landing: str, table: str) -> str:
    """Rows of ``table`` that break a check after batch ``b``."""
    key, (column, parent) = SPECS[table].key, PARENTS[table]
    parent_key, landed_parent = SPECS[parent].key, {t: s for s, t in (LANDINGS | FACT_LANDINGS).items()}[parent]
    newest = ", ".join(f"{c} DESC NULLS LAST" for c in ("batch_id", *version_order(table), *SPECS[table].column_names))
    held = f"""(SELECT b, s.*, row_number() OVER (PARTITION BY b, {key} ORDER BY {newest}) AS place, max(batch_id) OVER (PARTITION BY b, {key}) AS newest
                FROM batches JOIN (SELECT 0 AS batch_id, * FROM {table} UNION ALL BY NAME SELECT * FROM {landing}) s ON batch_id <= b
                QUALIFY batch_id = newest AND (place = 1 OR batch_id = 0)) h"""
    checks = {"orphan": f"""{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT {parent_key} AS k, 0 AS since FROM {parent}
                            UNION ALL SELECT {parent_key}, batch_id FROM {landed_parent}) WHERE k = h.{column} AND since <= h.b)"""}
    if table in DATES:
        checks["date_order"] = "{1} < {0}".format(*DATES[table])
    return " UNION ".join(f"SELECT '{table}' AS table_name, {key} AS key_value, '{name}' AS check_name, b FROM {held} WHERE {broken}" for name, broken in checks.items())


DISCREPANCY_LOG_SQL = f"""
WITH ids AS (SELECT 0 AS b UNION {" UNION ".join(f"SELECT batch_id FROM {landing}" for landing in LANDINGS | FACT_LANDINGS)}),
batches AS (SELECT b, row_number() OVER (ORDER BY b) AS i, lead(b) OVER (ORDER BY b) AS next FROM ids),
standing AS ({" UNION ".join(_standing_sql(s, t) for s, t in (LANDINGS | FACT_LANDINGS).items() if t in PARENTS)}),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY table_name, key_value, check_name ORDER BY i) AS run FROM standing JOIN batches USING (b))
SELECT table_name, key_value, check_name, min(b) AS opened_batch, arg_max(struct_pack(n := next), b).n AS closed_batch
FROM runs GROUP BY table_name, key_value, check_name, run
"""
