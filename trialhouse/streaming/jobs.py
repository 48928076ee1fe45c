"""Structured Streaming versions of the load, report and mart jobs.

All three read files as a stream and keep their progress in a
checkpoint folder under the lake, so a restart resumes where the last run
stopped.  ``trigger(availableNow=True)`` processes every file present and
then stops, which is how a scheduled run uses them.

* Landings to Silver: the stream tells which landings were committed; they are
  merged whole and in ``batch_id`` order by the same merge as the batch job.  A
  landing already recorded as merged is skipped, so a micro-batch replayed
  after a failure applies nothing twice.
* Visit compliance: a stream-static join to enrollments (the site; the
  patient lookup of the visit mart does not change counts) and a streaming
  aggregate whose state lives in the checkpoint; every trigger publishes the
  complete counts.
* Lab mart: stream-static joins to Silver patients, visits and enrollments;
  rows are appended to Gold through the file sink, whose commit log makes the
  output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.conform import AUDIT_COLUMNS, to_silver
from ..plans import marts
from ..plans.loads import RUN_LOAD_TIME, full_refresh_silver, land_landing, landing_to_merge, resume_load
from ..plans.silver import conformed
from ..sources.files import read_extract
from ..sources.lakehouse import Lakehouse
from ..spec import SPECS


def read_table_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A source table's Parquet files in ``source_dir`` as a stream, declared schema."""
    reader = spark.readStream.schema(SPECS[table].schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream reads folders: a table of part files is one, a single file is picked out of its own.
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{table}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


def landing_stream(lake: Lakehouse, table: str, max_files: int | None = None) -> DataFrame:
    """The committed landings of a table as a stream of their history entries.

    An entry appears at once and only after all files of its landing, so no
    landing is ever seen in part.
    """
    reader = lake.spark.readStream.schema("operation string, status string, batch_id long")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    entries = reader.option("pathGlobFilter", f"entry-bronze.{table}~*.json").json(lake.history_path)
    return entries.where("operation = 'LAND' AND status = 'OK'").select("batch_id")


def merge_stream_batch(lake: Lakehouse, table: str, loaded_at=RUN_LOAD_TIME):
    """``foreachBatch`` function: merge every landing that is committed and not merged yet, in order."""
    def apply(micro: DataFrame, epoch_id: int) -> None:
        resume_load(lake, table, loaded_at)
    return apply


def run_landing_stream(lake: Lakehouse, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Merge every landing present in Bronze, then stop; resumable from ``checkpoint``."""
    query = (landing_stream(lake, table, max_files).writeStream
             .foreachBatch(merge_stream_batch(lake, table))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_landings_to_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver patients kept current by a stream of landings, run in two restarts.

    The first run merges the landings present, the second resumes from the
    checkpoint after more landings arrived, and a third finds nothing new.
    """
    lake = Lakehouse.fresh(spark, "stream-landings")
    full_refresh_silver(lake, {"patients": read_extract(spark, source_dir, "patients")})
    landing = landing_to_merge(spark, source_dir, "patient_batches")
    ids = sorted(r[0] for r in landing.select("batch_id").distinct().collect())
    checkpoint = f"{lake.root}/_checkpoints/landings-patients"
    first, rest = ids[: len(ids) // 2], ids[len(ids) // 2:]
    land_landing(lake, landing, "patients", first)
    run_landing_stream(lake, "patients", checkpoint)
    land_landing(lake, landing, "patients", rest)
    run_landing_stream(lake, "patients", checkpoint)
    run_landing_stream(lake, "patients", checkpoint)
    return lake.read_table("silver", "patients").drop(*AUDIT_COLUMNS)


def stream_visit_compliance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The site visit-compliance counts maintained by a stream of visits."""
    lake = Lakehouse.fresh(spark, "stream-visits")
    visits = to_silver(read_table_stream(spark, source_dir, "clinical_visits"), "clinical_visits", RUN_LOAD_TIME)
    static = conformed(spark, source_dir, ["enrollments"])
    mart = marts.visit_timing(visits, static["enrollments"])
    counts = mart.groupBy("site_id", "visit_timing_status").agg(F.count(F.lit(1)).alias("total_visits"))

    def publish(micro: DataFrame, epoch_id: int) -> None:
        lake.write_table(micro, "gold", "visit_compliance_by_site", "STREAM_COMPLETE", batch_id=epoch_id)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{lake.root}/_checkpoints/visit-compliance")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return lake.read_table("gold", "visit_compliance_by_site")


def stream_lab_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lab mart built by a stream of lab results, appended to Gold exactly once."""
    lake = Lakehouse.fresh(spark, "stream-labs")
    labs = to_silver(read_table_stream(spark, source_dir, "lab_results"), "lab_results", RUN_LOAD_TIME)
    static = conformed(spark, source_dir, ["patients", "clinical_visits", "enrollments"])
    mart = marts.lab_summary(labs, static["patients"], static["clinical_visits"], static["enrollments"])
    sink = f"{lake.root}/gold/lab_summary/stream"
    query = (mart.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{lake.root}/_checkpoints/lab-summary")
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    lake.register("gold", "lab_summary", sink, mart.schema)
    return spark.read.schema(mart.schema).parquet(sink)
