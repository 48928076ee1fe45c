"""Publish the Gold marts and answer the reports, starting from a source folder.

Every ``*_job(spark, source_dir)`` reads the source extracts in
``source_dir`` (one Parquet dataset per table), takes their Silver form and
returns one result DataFrame.  Jobs that publish write into a fresh lake under
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators.blocks import mark_members
from ..operators.validate import stack
from ..sources.lakehouse import Lakehouse
from . import marts, reports
from .silver import conformed

MART_INPUTS = {
    "patient_study_summary": ("patients", "enrollments", "clinical_studies", "study_arms", "research_sites"),
    "lab_summary": ("lab_results", "patients", "clinical_visits", "enrollments"),
    "safety_adverse_events": ("adverse_events", "patients", "enrollments"),
    "visit_summary": ("clinical_visits", "enrollments", "patients"),
}
MART_TABLES = ("adverse_events", "clinical_studies", "clinical_visits", "enrollments",
               "lab_results", "patients", "research_sites", "study_arms")

# Serving views expose date columns as timestamps at midnight of the date.
SERVING_DATE_COLUMNS = {
    "patient_study_summary": ("date_of_birth", "enrollment_date"),
    "lab_summary": (),
    "safety_adverse_events": ("onset_date", "resolution_date"),
    "visit_summary": ("scheduled_date", "actual_visit_date", "visit_window_start", "visit_window_end"),
}


def mart_from_sources(spark: SparkSession, source_dir: str, name: str, as_of=marts.RUN_DATE) -> DataFrame:
    """A mart computed from the Silver form of the extracts, not written."""
    return marts.build_mart(name, conformed(spark, source_dir, MART_INPUTS[name]), as_of)


def publish_mart(lake: Lakehouse, name: str, silver: dict[str, DataFrame], as_of=marts.RUN_DATE,
                 basis: dict[str, str] | None = None) -> dict:
    """Rebuild one Gold mart in full as the next version of ``gold.<name>``."""
    mart = marts.build_mart(name, silver, as_of)
    return lake.write_table(mart, "gold", name, "OVERWRITE", basis=basis)


def mart_basis(name: str, versions: dict[str, dict], as_of) -> dict[str, str]:
    """What a mart built from these Silver versions (history entries) depends on."""
    return {"as_of": str(as_of)} | {t: str(versions[t]["version"]) for t in MART_INPUTS[name]}


def refresh_mart(lake: Lakehouse, name: str, silver: dict[str, DataFrame], stale: DataFrame, as_of=marts.RUN_DATE,
                 basis: dict[str, str] | None = None) -> dict:
    """The next version of a mart in which only the rows of ``stale`` facts (a key set) are computed anew.

    All others are copied without a shuffle.  Rows without a key count as stale.
    """
    fact, grain = marts.MART_FACT[name], marts.MART_GRAIN[name]
    kept = mark_members(lake.read_table("gold", name), grain, stale).where("NOT held").drop("held")
    facts = mark_members(silver[fact], grain, stale).where("held IS NOT FALSE").drop("held")
    anew = marts.build_mart(name, silver | {fact: facts}, as_of)
    return lake.write_table(kept.unionByName(anew), "gold", name, "REFRESH", basis=basis)


def publish_marts(lake: Lakehouse, silver: dict[str, DataFrame], as_of=marts.RUN_DATE,
                  parallel: int = 4, versions: dict[str, dict] | None = None) -> DataFrame:
    """Rebuild all four marts with one as-of date; report rows published per mart.

    Marts are independent, so they are written concurrently as separate Spark
    jobs; each replaces its table whole, schema included.  ``versions`` are the history
    entries of ``silver``, if it was read from the lake: later runs can then refresh the marts.
    """
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS gold LOCATION '{lake.root}/_catalog/gold.db'")
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        entries = list(pool.map(lambda n: publish_mart(lake, n, silver, as_of, versions and mart_basis(n, versions, as_of)), marts.MART_NAMES))
    rows = [(e["table_name"], e["rows_after"]) for e in entries]
    return lake.spark.createDataFrame(rows, "mart_name string, row_count bigint")


def _lab_core(spark: SparkSession, source_dir: str) -> DataFrame:
    s = conformed(spark, source_dir, ("lab_results", "clinical_visits", "enrollments"))
    return marts.lab_core(s["lab_results"], s["clinical_visits"], s["enrollments"])


def _visit_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    s = conformed(spark, source_dir, ("clinical_visits", "enrollments"))
    return marts.visit_timing(s["clinical_visits"], s["enrollments"])


def _publish_one_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    mart = mart_from_sources(spark, source_dir, name)
    lake = Lakehouse.fresh(spark, name)
    entry = lake.write_table(mart, "gold", name, "OVERWRITE")
    return spark.read.schema(mart.schema).parquet(entry["location"])


def patient_study_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the enrollment mart: one row per enrollment with context and age."""
    return _publish_one_job(spark, source_dir, "patient_study_summary")


def lab_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the lab mart: one row per lab result with two safety labels."""
    return _publish_one_job(spark, source_dir, "lab_summary")


def safety_adverse_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the safety mart: one row per adverse event."""
    return _publish_one_job(spark, source_dir, "safety_adverse_events")


def visit_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the visit mart: one row per visit with its timing status."""
    return _publish_one_job(spark, source_dir, "visit_summary")


def enrollment_status_by_study_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollments per study and enrollment status."""
    s = conformed(spark, source_dir, ("patients", "enrollments", "clinical_studies"))
    return reports.enrollment_status_by_study(
        marts.enrollment_core(s["patients"], s["enrollments"], s["clinical_studies"]))


def adverse_event_risk_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adverse events per risk category and status, largest first."""
    s = conformed(spark, source_dir, ("adverse_events",))
    return reports.adverse_event_risk_distribution(marts.adverse_event_labels(s["adverse_events"]))


def lab_toxicity_by_study_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results per study and toxicity risk category."""
    return reports.lab_toxicity_by_study(_lab_core(spark, source_dir))


def visit_compliance_by_site_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per site and timing status."""
    return reports.visit_compliance_by_site(_visit_timing(spark, source_dir))


def adverse_events_by_study_grade_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and affected patients per study, grade and risk category."""
    s = conformed(spark, source_dir, ("adverse_events", "enrollments"))
    return reports.adverse_events_by_study_grade(marts.adverse_event_core(s["adverse_events"], s["enrollments"]))


def visit_compliance_by_study_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per study, scheduled month and timing status."""
    return reports.visit_compliance_by_study_month(_visit_timing(spark, source_dir))


def abnormal_labs_by_test_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results per test code and lab status."""
    s = conformed(spark, source_dir, ("lab_results",))
    return reports.abnormal_labs_by_test(marts.lab_labels(s["lab_results"]))


def serious_adverse_events_by_site_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serious adverse events and affected patients per site and status."""
    s = conformed(spark, source_dir, ("adverse_events", "enrollments"))
    return reports.serious_adverse_events_by_site(marts.adverse_event_core(s["adverse_events"], s["enrollments"]))


def visit_compliance_by_investigator_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per investigator and timing status."""
    return reports.visit_compliance_by_investigator(_visit_timing(spark, source_dir))


def abnormal_lab_rate_by_site_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results, abnormal results and their share per site."""
    return reports.abnormal_lab_rate_by_site(_lab_core(spark, source_dir))


def enrollments_by_site_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollments and patients per site and month of enrollment."""
    return reports.enrollments_by_site_month(mart_from_sources(spark, source_dir, "patient_study_summary"))


def approx_distinct_patients_by_site_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients with lab results per site."""
    return reports.approx_distinct_patients_by_site(_lab_core(spark, source_dir))


def approx_lab_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 5th/50th/95th percentiles of result values per lab test."""
    from ..sources.files import read_extract
    return reports.approx_lab_value_quantiles(read_extract(spark, source_dir, "lab_results"))


def publish_marts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh Silver from full extracts, then rebuild the four marts from Silver only."""
    from .loads import full_refresh_silver, read_full_extracts
    lake = Lakehouse.fresh(spark, "publish")
    full_refresh_silver(lake, read_full_extracts(spark, source_dir, MART_TABLES))
    silver = {t: lake.read_table("silver", t) for t in MART_TABLES}
    return publish_marts(lake, silver)


def serving_select(name: str, columns: list[str]) -> list[str]:
    dates = SERVING_DATE_COLUMNS[name]
    return [f"CAST({c} AS TIMESTAMP_NTZ) AS {c}" if c in dates else c for c in columns]


def create_serving_views(lake: Lakehouse) -> list[str]:
    """One typed view per published mart in schema ``serving``, over the Gold files."""
    spark = lake.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS serving LOCATION '{lake.root}/_catalog/serving.db'")
    names = []
    for name in marts.MART_NAMES:
        cur = lake.current("gold", name)
        cols = lake.read_table("gold", name).columns
        lake.register("gold", name, cur["location"], lake.read_table("gold", name).schema)
        spark.sql(f"CREATE OR REPLACE VIEW serving.{name} AS SELECT "
                  + ", ".join(serving_select(name, cols)) + f" FROM gold.{name}")
        names.append(f"serving.{name}")
    return names


def serving_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the marts and serve each under its typed column list; returns the visit view."""
    lake = Lakehouse.fresh(spark, "serving")
    silver = conformed(spark, source_dir, MART_TABLES)
    publish_marts(lake, silver)
    create_serving_views(lake)
    return spark.table("serving.visit_summary")


def describe_view(view: DataFrame, name: str) -> DataFrame:
    """One row per column: place, name, type, rows, rows with a value, longest text.  One pass over the view."""
    fields = view.schema.fields
    text = [f.dataType.simpleString() == "string" for f in fields]
    counts = view.agg(F.count("*").alias("rows"), *(F.count(f.name).alias(f"n{i}") for i, f in enumerate(fields)),
                      *(F.max(F.length(f.name)).alias(f"m{i}") for i, f in enumerate(fields) if text[i]))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("view_name"), F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col("rows").alias("row_count"), F.col(f"n{i}").alias("non_null_rows"),
                 (F.col(f"m{i}") if text[i] else F.lit(None).cast("int")).alias("max_length"))
        for i, f in enumerate(fields)))))


def serving_views_all_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and serve all marts, and describe every served column for their readers."""
    lake = Lakehouse.fresh(spark, "serving")
    publish_marts(lake, conformed(spark, source_dir, MART_TABLES))
    return stack([describe_view(spark.table(view), view.split(".")[1]) for view in create_serving_views(lake)])


MASKED_PATIENT_CODE_EXPR = ("CASE WHEN char_length(patient_code) > 4 THEN "
                           "concat(repeat('*', char_length(patient_code) - 4), right(patient_code, 4)) "
                           "ELSE patient_code END")


def masked_serving_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the enrollment mart and serve it with patient identifiers masked."""
    lake = Lakehouse.fresh(spark, "masked")
    silver = conformed(spark, source_dir, MART_INPUTS["patient_study_summary"])
    cur = publish_mart(lake, "patient_study_summary", silver)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS serving LOCATION '{lake.root}/_catalog/serving.db'")
    cols = lake.read_table("gold", "patient_study_summary").columns
    select = [f"{MASKED_PATIENT_CODE_EXPR} AS patient_code" if c == "patient_code"
              else "CAST(NULL AS DATE) AS date_of_birth" if c == "date_of_birth" else c for c in cols]
    spark.sql("CREATE OR REPLACE VIEW serving.patient_study_summary_masked AS SELECT "
              + ", ".join(select) + " FROM gold.patient_study_summary")
    return spark.table("serving.patient_study_summary_masked")


def mart_counts(mart_frames: dict[str, DataFrame]) -> DataFrame:
    """Row counts of several marts as one row, one ``<mart>_rows`` column each.

    The counts are stacked and pivoted in a single job, with no cross join.
    """
    stacked = None
    for name, df in mart_frames.items():
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("mart"), "n")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(*[F.max(F.when(F.col("mart") == name, F.col("n"))).alias(f"{name}_rows")
                         for name in mart_frames])


def row_counts_wide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The row counts of the four marts as one row."""
    silver = conformed(spark, source_dir, MART_TABLES)
    return mart_counts({n: marts.build_mart(n, silver) for n in marts.MART_NAMES})


def mart_grain_check(mart_frames: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Per mart: rows, distinct grain values, rows expected from its fact table, ok flag.

    Every count is a one-row aggregate; they are stacked as (mart, measure,
    value) rows and pivoted into one row per mart in the same job.
    """
    e, p, s = silver["enrollments"], silver["patients"], silver["clinical_studies"]
    expected_m1 = (e.join(p.select("patient_id"), "patient_id", "left_semi")
                   .join(s.select("study_id"), "study_id", "left_semi"))
    expected = {
        "patient_study_summary": expected_m1,
        "lab_summary": silver["lab_results"],
        "safety_adverse_events": silver["adverse_events"],
        "visit_summary": silver["clinical_visits"],
    }
    parts = []
    for name in marts.MART_NAMES:
        grain = marts.MART_GRAIN[name]
        m = mart_frames[name].agg(F.count(F.lit(1)).alias("mart_rows"),
                                  F.countDistinct(grain).alias("distinct_grain"))
        parts.append(m.select(F.lit(name).alias("mart_name"), F.lit("mart_rows").alias("measure"),
                              F.col("mart_rows").alias("value")))
        parts.append(m.select(F.lit(name).alias("mart_name"), F.lit("distinct_grain").alias("measure"),
                              F.col("distinct_grain").alias("value")))
        parts.append(expected[name].agg(F.count(F.lit(1)).alias("value"))
                     .select(F.lit(name).alias("mart_name"), F.lit("expected_rows").alias("measure"), "value"))
    stacked = parts[0]
    for q in parts[1:]:
        stacked = stacked.unionByName(q)
    measure = {k: F.max(F.when(F.col("measure") == k, F.col("value"))).alias(k)
               for k in ("mart_rows", "distinct_grain", "expected_rows")}
    grains = F.create_map(*[x for n in marts.MART_NAMES for x in (F.lit(n), F.lit(marts.MART_GRAIN[n]))])
    return (stacked.groupBy("mart_name").agg(*measure.values())
            .select("mart_name", grains[F.col("mart_name")].alias("grain_column"),
                    "mart_rows", "distinct_grain", "expected_rows",
                    ((F.col("mart_rows") == F.col("distinct_grain"))
                     & (F.col("distinct_grain") == F.col("expected_rows"))).alias("ok")))


def mart_grain_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each mart's grain key is unique and matches its fact table one to one."""
    silver = conformed(spark, source_dir, MART_TABLES)
    return mart_grain_check({n: marts.build_mart(n, silver) for n in marts.MART_NAMES}, silver)


# ----------------------------------------------------------------------------
# SQL stating the result (DuckDB dialect) over the supplied tables and the marts' own tables.
PUBLISH_MARTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS mart_name, COUNT(*) AS row_count FROM {n} m" for n in marts.MART_NAMES)

ROW_COUNTS_WIDE_SQL = "SELECT " + ", ".join(
    f"(SELECT COUNT(*) FROM {n} m) AS {n}_rows" for n in marts.MART_NAMES)

MART_GRAIN_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS mart_name, '{marts.MART_GRAIN[n]}' AS grain_column, COUNT(*) AS mart_rows, "
    f"COUNT(DISTINCT {marts.MART_GRAIN[n]}) AS distinct_grain, x.n AS expected_rows, "
    f"COUNT(*) = COUNT(DISTINCT {marts.MART_GRAIN[n]}) AND COUNT(DISTINCT {marts.MART_GRAIN[n]}) = x.n AS ok "
    f"FROM {n} m, ("
    + ("SELECT COUNT(*) AS n FROM enrollments e WHERE e.patient_id IN (SELECT patient_id FROM patients) "
       "AND e.study_id IN (SELECT study_id FROM clinical_studies)" if n == "patient_study_summary"
       else f"SELECT COUNT(*) AS n FROM {marts.MART_FACT[n]}")
    + ") x GROUP BY x.n" for n in marts.MART_NAMES)
