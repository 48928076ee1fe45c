"""Data handed to others: one package per study for its sponsor, anonymous patients for researchers."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_root
from ..sources.files import read_extract
from ..spec import EXTRACT_TABLES, SPECS

# Each table's column that decides its packages.  A table comes after all those that name its rows.
PACKAGED_BY = {
    "clinical_studies": "study_id", "study_arms": "study_id", "enrollments": "study_id",
    "clinical_visits": "enrollment_id", "lab_results": "visit_id", "adverse_events": "enrollment_id",
    "patients": "patient_id", "investigators": "investigator_id", "research_sites": "site_id",
}
UNPACKAGED = "none"


def gathered(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with those of a package in few tasks.  The table's name is added after the shuffle, which need not carry it."""
    return rows.hint("rebalance", F.col("package")).withColumn("table_name", F.lit(table))


def export_study_packages(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write all tables under ``root`` as ``package=<study_id>/table_name=<table>``; returns rows per study and table.

    A study's package holds its arms, enrollments, visits, lab results and adverse
    events, and the patients, investigators and sites that these or each other name.
    Rows that several packages need are in each.  Rows that none needs are in
    ``package=none``, counted under study NULL.  Each table is written once, and later
    tables look up their packages in what was written.
    """
    spark = tables["clinical_studies"].sparkSession

    def written(table: str) -> DataFrame:
        schema = SPECS[table].schema.add("package", "string").add("table_name", "string")
        return spark.read.schema(schema).parquet(root).where((F.col("table_name") == table) & (F.col("package") != UNPACKAGED))

    done = []
    for table, key in PACKAGED_BY.items():
        rows = tables[table]
        if done:
            named = [written(t).select(F.col(c).alias(key), "package") for t in done for c in SPECS[t].column_names
                     if c == key or key == "investigator_id" and c.endswith(key)]
            rows = rows.join(reduce(DataFrame.union, named).distinct(), key, "left")
        else:
            rows = rows.withColumn("package", F.col(key).cast("string"))
        rows = rows.select(*tables[table].columns, F.coalesce("package", F.lit(UNPACKAGED)).alias("package"))
        gathered(rows, table).write.mode("append").partitionBy("package", "table_name").parquet(root)
        done.append(table)
    counts = spark.read.schema("package string, table_name string").parquet(root).groupBy("package", "table_name").agg(F.count("*").alias("rows"))
    packages = (tables["clinical_studies"].select(F.col("study_id").cast("string").alias("package")).distinct()
                .union(spark.range(1).select(F.lit(UNPACKAGED))))
    return (packages.select("package", F.explode(F.array(*map(F.lit, PACKAGED_BY))).alias("table_name"))
            .join(counts, ["package", "table_name"], "left")
            .select(F.when(F.col("package") != UNPACKAGED, F.col("package")).cast("bigint").alias("study_id"), "table_name",
                    F.coalesce("rows", F.lit(0)).alias("rows")))


def export_study_packages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole trial database as one self-contained package per study, for hand-over to its sponsor."""
    return export_study_packages({t: read_extract(spark, source_dir, t) for t in EXTRACT_TABLES}, new_run_root(spark, "packages"))


SMALLEST_GROUP = 5
MOST_WITHHELD = 0.05
LEVELS = {"birth_year": 4, "gender": 2, "race": 2, "country": 2}


def coarsened(level: dict) -> list:
    """The four identifying columns at the given levels (numbers or columns); the last level of each is NULL."""
    year = F.col("birth_year")
    at = {c: F.lit(v) if isinstance(v, int) else v for c, v in level.items()}
    by_years = F.when(at["birth_year"] == 0, year).when(at["birth_year"] == 1, year - year % 5).when(at["birth_year"] == 2, year - year % 10)
    return [by_years.alias("birth_year"), *(F.when(at[c] == 0, F.col(c)).alias(c) for c in ("gender", "race", "country"))]


def anonymous_patient_release(patients: DataFrame, sites: DataFrame) -> DataFrame:
    """Patients without identifiers, each alike at least ``SMALLEST_GROUP`` - 1 others in year of birth, gender, race and country.

    The levels of detail are chosen so that most groups remain while at most
    ``MOST_WITHHELD`` of the patients are withheld.  All combinations are tried on counts
    of equal patients, whose number does not grow with the patients.  Patients flagged as
    deleted are left out.  Without a fitting combination nothing is released.
    """
    known = (patients.where("is_deleted IS NOT TRUE").join(sites.select("site_id", "country"), "site_id", "left")
             .select(F.year("date_of_birth").alias("birth_year"), "gender", "race", "country", "smoking_status", "bmi"))
    columns = list(LEVELS)
    combinations = F.array(*(F.struct(*(F.lit(v).alias(c) for c, v in zip(columns, values))) for values in product(*map(range, LEVELS.values()))))
    groups = (known.groupBy(*columns).agg(F.count("*").alias("n")).withColumn("level", F.explode(combinations))
              .select("level", "n", *coarsened({c: F.col(f"level.{c}") for c in columns}))
              .groupBy("level", *columns).agg(F.sum("n").alias("n")))
    best = (groups.groupBy("level").agg(F.count_if(F.col("n") >= SMALLEST_GROUP).alias("released"), F.sum("n").alias("all"),
                                        F.sum(F.when(F.col("n") < SMALLEST_GROUP, F.col("n")).otherwise(0)).alias("withheld"))
            .where(F.col("withheld") <= F.col("all") * MOST_WITHHELD).orderBy(F.desc("released"), "level").first())
    if best is None:
        return known.limit(0)
    shown = known.select(*coarsened(best["level"].asDict()), "smoking_status", "bmi")
    large = shown.groupBy(*columns).count().where(F.col("count") >= SMALLEST_GROUP).select(F.struct(*columns).alias("large"))
    return shown.join(large, F.struct(*columns).eqNullSafe(F.col("large")), "left_semi")


def anonymous_patient_release_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients for outside researchers, as detailed as possible while nobody can be singled out."""
    return anonymous_patient_release(read_extract(spark, source_dir, "patients"), read_extract(spark, source_dir, "research_sites"))


# SQL stating the results (DuckDB dialect) over the supplied tables.
EXPORT_STUDY_PACKAGES_SQL = """
WITH s AS (SELECT study_id AS package FROM clinical_studies),
e AS (SELECT package, enrollments.* FROM enrollments JOIN s ON package = study_id),
v AS (SELECT DISTINCT package, clinical_visits.* FROM clinical_visits JOIN e USING (enrollment_id)),
l AS (SELECT DISTINCT package, lab_results.* FROM lab_results JOIN v USING (visit_id)),
a AS (SELECT DISTINCT package, adverse_events.* FROM adverse_events JOIN e USING (enrollment_id)),
p AS (SELECT package, patient_id FROM e UNION SELECT package, patient_id FROM l UNION SELECT package, patient_id FROM a),
i AS (SELECT package, investigator_id FROM e UNION SELECT package, investigator_id FROM v UNION SELECT package, reporter_investigator_id FROM a),
r AS (SELECT package, site_id FROM e UNION SELECT package, site_id FROM p JOIN patients USING (patient_id)
      UNION SELECT package, site_id FROM i JOIN investigators USING (investigator_id)),
found AS (
    SELECT 'clinical_studies' AS table_name, study_id AS package FROM clinical_studies
    UNION ALL SELECT 'study_arms', package FROM study_arms LEFT JOIN s ON package = study_id
    UNION ALL SELECT 'enrollments', package FROM enrollments LEFT JOIN s ON package = study_id
    UNION ALL SELECT 'clinical_visits', package FROM clinical_visits LEFT JOIN (SELECT DISTINCT package, enrollment_id FROM e) USING (enrollment_id)
    UNION ALL SELECT 'lab_results', package FROM lab_results LEFT JOIN (SELECT DISTINCT package, visit_id FROM v) USING (visit_id)
    UNION ALL SELECT 'adverse_events', package FROM adverse_events LEFT JOIN (SELECT DISTINCT package, enrollment_id FROM e) USING (enrollment_id)
    UNION ALL SELECT 'patients', package FROM patients LEFT JOIN p USING (patient_id)
    UNION ALL SELECT 'investigators', package FROM investigators LEFT JOIN i USING (investigator_id)
    UNION ALL SELECT 'research_sites', package FROM research_sites LEFT JOIN r USING (site_id))
SELECT k.package AS study_id, k.table_name, count(found.table_name) AS rows
FROM (SELECT DISTINCT o.package, t.table_name FROM (SELECT package FROM s UNION SELECT NULL) o, (SELECT DISTINCT table_name FROM found) t) k
LEFT JOIN found ON found.table_name = k.table_name AND found.package IS NOT DISTINCT FROM k.package
GROUP BY ALL
"""

ANONYMOUS_PATIENT_RELEASE_SQL = """
WITH p AS (SELECT year(date_of_birth) AS y, gender, race, country, smoking_status, bmi
           FROM patients LEFT JOIN research_sites USING (site_id) WHERE is_deleted IS NOT TRUE),
every AS (SELECT b.l AS lb, g.l AS lg, r.l AS lr, c.l AS lc,
                 CASE b.l WHEN 0 THEN y WHEN 1 THEN y // 5 * 5 WHEN 2 THEN y // 10 * 10 END AS birth_year,
                 CASE WHEN g.l = 0 THEN gender END AS gender, CASE WHEN r.l = 0 THEN race END AS race,
                 CASE WHEN c.l = 0 THEN country END AS country, smoking_status, bmi
          FROM p, range(4) b(l), range(2) g(l), range(2) r(l), range(2) c(l)),
sized AS (SELECT *, count(*) OVER (PARTITION BY lb, lg, lr, lc, birth_year, gender, race, country) AS n FROM every),
best AS (SELECT lb, lg, lr, lc FROM sized GROUP BY ALL HAVING count(*) FILTER (WHERE n < 5) * 20 <= count(*)
         ORDER BY count(DISTINCT (birth_year, gender, race, country)) FILTER (WHERE n >= 5) DESC, lb, lg, lr, lc LIMIT 1)
SELECT CAST(birth_year AS INTEGER) AS birth_year, gender, race, country, smoking_status, bmi
FROM sized JOIN best USING (lb, lg, lr, lc) WHERE n >= 5
"""
