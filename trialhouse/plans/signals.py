"""First screens for trouble in running trials: side effects of an arm, unusual lab values of a site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.files import read_extract


def arm_safety_signals(events: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Proportional reporting ratio of each adverse event term, per study arm.

    The share of a term among an arm's events, against its share in the study's
    other arms; NULL if no other arm reports it.  Terms are compared in lower case
    without surrounding white space.  Events are counted first, so the sums go over terms.
    """
    term = F.regexp_replace(F.lower("ae_term"), r"(?U)^\s+|\s+$", "")
    counts = (events.where("ae_term IS NOT NULL").select("enrollment_id", term.alias("term"))
              .join(enrollments.select("enrollment_id", "study_id", "arm_id"), "enrollment_id")
              .groupBy("study_id", "arm_id", "term").agg(F.count("*").alias("events")))
    arms = (counts.groupBy("study_id", "arm_id").agg(F.sum("events").alias("arm_events"))
            .withColumn("total", F.sum("arm_events").over(Window.partitionBy("study_id"))))
    ratio = F.expr("events / arm_events / (nullif(term_events - events, 0) / nullif(total - arm_events, 0))")
    return (counts.withColumn("term_events", F.sum("events").over(Window.partitionBy("study_id", "term")))
            .join(arms, ["study_id", "arm_id"])
            .select("study_id", "arm_id", "term", "events", "arm_events", "term_events", ratio.alias("ratio")))


def arm_safety_signals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adverse events that one arm of a study reports more often than the others do."""
    return arm_safety_signals(read_extract(spark, source_dir, "adverse_events"), read_extract(spark, source_dir, "enrollments"))


def site_lab_monitoring(labs: DataFrame, visits: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance between a site's values of a lab test and all other sites'.

    A few tests can make up most results, so values are cut into blocks of
    neighbouring values.  Running counts are taken within a block and raised by the counts of
    the blocks before it.  Between two values of a site its own share stands still while the
    others' grows, so the greatest distance lies at one of the site's values or just before it.
    """
    counts = (labs.select("visit_id", "lab_test_code", "result_value").dropna()
              .groupBy("visit_id", "lab_test_code", "result_value").agg(F.count("*").alias("n"))
              .join(visits.select("visit_id", "enrollment_id"), "visit_id")
              .join(enrollments.select("enrollment_id", "site_id").dropna(), "enrollment_id")
              .groupBy("site_id", "lab_test_code", "result_value").agg(F.sum("n").alias("n")))
    checkpoint_root(labs.sparkSession)
    # Block numbers depend on sampled bounds, so they are computed once and kept.
    blocks = counts.repartitionByRange("lab_test_code", "result_value").withColumn("block", F.spark_partition_id()).checkpoint()

    def earlier(by: list[str], name: str) -> DataFrame:
        """Results in the blocks before each block, and in all of them."""
        whole = Window.partitionBy(*by)
        before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        return (blocks.groupBy(*by, "block").agg(F.sum("n").alias("own"))
                .select(*by, "block", F.coalesce(F.sum("own").over(before), F.lit(0)).alias(f"{name}_before"), F.sum("own").over(whole).alias(f"{name}_results")))

    site, test = ["site_id", "lab_test_code"], ["lab_test_code"]
    at = Window.partitionBy(*test, "block", "result_value")
    seen = (blocks.withColumn("all_here", F.sum("n").over(at))
            .withColumn("all_seen", F.sum("n").over(Window.partitionBy(*test, "block").orderBy("result_value")))
            .withColumn("site_seen", F.sum("n").over(Window.partitionBy(*site, "block").orderBy("result_value")))
            .join(earlier(site, "site"), [*site, "block"]).join(earlier(test, "all"), [*test, "block"])
            .withColumn("others", F.col("all_results") - F.col("site_results")).where("others > 0")
            .withColumn("s", F.col("site_before") + F.col("site_seen")).withColumn("a", F.col("all_before") + F.col("all_seen")))
    gap = F.greatest(F.expr("abs(s / site_results - (a - s) / others)"),
                     F.expr("abs((s - n) / site_results - (a - all_here - s + n) / others)"))
    return (seen.groupBy(*site, F.col("site_results").alias("results"), F.col("others").alias("other_results")).agg(F.max(gap).alias("distance"))
            .withColumn("score", F.col("distance") * F.sqrt(F.col("results") * (F.col("other_results") / (F.col("results") + F.col("other_results"))))))


def site_lab_monitoring_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites whose lab values are distributed unlike other sites': faulty devices, wrong units, invented data."""
    return site_lab_monitoring(*(read_extract(spark, source_dir, t) for t in ("lab_results", "clinical_visits", "enrollments")))


# SQL stating the results (DuckDB dialect) over the supplied tables.
ARM_SAFETY_SIGNALS_SQL = r"""
WITH e AS (SELECT study_id, arm_id, regexp_replace(lower(ae_term), '^\s+|\s+$', '', 'g') AS term
           FROM adverse_events JOIN enrollments USING (enrollment_id) WHERE ae_term IS NOT NULL),
c AS (SELECT study_id, arm_id, term, count(*) AS events,
             (SELECT count(*) FROM e x WHERE x.study_id = e.study_id AND x.arm_id = e.arm_id) AS arm_events,
             (SELECT count(*) FROM e x WHERE x.study_id = e.study_id AND x.term = e.term) AS term_events,
             (SELECT count(*) FROM e x WHERE x.study_id = e.study_id) AS total
      FROM e GROUP BY study_id, arm_id, term)
SELECT study_id, arm_id, term, events, arm_events, term_events,
       CASE WHEN term_events > events THEN (events / arm_events) / ((term_events - events) / (total - arm_events)) END AS ratio
FROM c
"""

SITE_LAB_MONITORING_SQL = """
WITH c AS (SELECT site_id, lab_test_code, result_value, count(*) AS k
           FROM lab_results l JOIN clinical_visits v USING (visit_id) JOIN enrollments e ON e.enrollment_id = v.enrollment_id
           WHERE site_id IS NOT NULL AND lab_test_code IS NOT NULL AND result_value IS NOT NULL GROUP BY ALL),
t AS (SELECT lab_test_code, result_value, sum(k) AS k FROM c GROUP BY ALL),
n AS (SELECT site_id, lab_test_code, CAST(sum(k) AS BIGINT) AS n FROM c GROUP BY ALL),
s AS (SELECT *, CAST(sum(n) OVER (PARTITION BY lab_test_code) - n AS BIGINT) AS m FROM n),
shares AS (SELECT s.*, sum(coalesce(c.k, 0)) OVER up AS own, sum(t.k) OVER up AS every
           FROM s JOIN t USING (lab_test_code)
           LEFT JOIN c ON c.site_id = s.site_id AND c.lab_test_code = s.lab_test_code AND c.result_value = t.result_value
           WHERE m > 0 WINDOW up AS (PARTITION BY s.site_id, s.lab_test_code ORDER BY t.result_value))
SELECT site_id, lab_test_code, n AS results, m AS other_results, max(abs(own / n - (every - own) / m)) AS distance,
       max(abs(own / n - (every - own) / m)) * sqrt(n * m / (n + m)) AS score
FROM shares GROUP BY site_id, lab_test_code, n, m
"""
