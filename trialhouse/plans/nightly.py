"""The whole chain in one run: extract, merge pending batches, publish, report.

1. Bootstrap Silver from full extracts when the lake has no Silver yet.
2. Extract every active table since the mark its last extraction stored and
   land the batches (Bronze).
3. Land the batches that arrived for patients and enrollments since the last run.
4. Merge every pending Bronze batch into Silver, table by table: all pending
   batches of a table in one rewrite, equal to merging them in batch order.
5. Rebuild the four Gold marts from Silver with one as-of date.
6. Answer the four reports from Gold.

The result is a run report: one row per step and item with the rows it
produced, so an operator can see at a glance what the run did.

A scheduled run opens the same lake every night, ``Lakehouse(spark, root)``;
its history holds the marks and which batches were landed and merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.conform import AUDIT_COLUMNS
from ..operators.blocks import key_set, mark_members
from ..session import saved
from ..sources.files import read_control, read_extract
from ..sources.lakehouse import Lakehouse, shared_ranges
from ..spec import EXTRACT_TABLES, FACT_LANDINGS, LANDINGS, SPECS
from . import marts, reports
from .loads import (
    _file_reader, _parallel, current_control, full_refresh_silver, ingest, land_new_batches, landing_to_merge, read_full_extracts,
    resume_load,
)
from .publish import MART_INPUTS, MART_TABLES, mart_basis, publish_mart, publish_marts, refresh_mart

REPORTS = {
    "enrollment_status_by_study": ("patient_study_summary", reports.enrollment_status_by_study),
    "adverse_event_risk_distribution": ("safety_adverse_events", reports.adverse_event_risk_distribution),
    "lab_toxicity_by_study": ("lab_summary", reports.lab_toxicity_by_study),
    "visit_compliance_by_site": ("visit_summary", reports.visit_compliance_by_site),
}


def nightly_refresh(lake: Lakehouse, source_dir: str, as_of=marts.RUN_DATE) -> DataFrame:
    spark = lake.spark
    out: list[tuple] = []
    if not all(lake.has_table("silver", t) for t in EXTRACT_TABLES):
        for r in full_refresh_silver(lake, {t: read_extract(spark, source_dir, t) for t in EXTRACT_TABLES}).collect():
            out.append(("bootstrap", r["table_name"], r["row_count"]))

    control = current_control(lake, read_control(spark, source_dir))
    for r in ingest(lake, control, _file_reader(spark, source_dir)).collect():
        out.append(("extract", r["table_name"], r["rows_landed"]))

    for landing, table in LANDINGS.items():
        for e in land_new_batches(lake, landing_to_merge(spark, source_dir, landing), table):
            out.append(("land", table, e["input_rows"]))

    for table in sorted(EXTRACT_TABLES):
        merged = [r for r in resume_load(lake, table, one_pass=True) if r[6] == "MERGED"]
        out.append(("merge", table, sum(r[2] for r in merged)))

    silver = {t: lake.read_table("silver", t) for t in EXTRACT_TABLES}
    for r in publish_marts(lake, silver, as_of).collect():
        out.append(("publish", r["mart_name"], r["row_count"]))

    for name, (mart, build) in REPORTS.items():
        rows = build(lake.read_table("gold", mart)).count()
        out.append(("report", name, rows))
    return spark.createDataFrame(out, "step string, item string, rows bigint")


def nightly_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole chain over the supplied tables in a fresh lake; report per step."""
    return nightly_refresh(Lakehouse.fresh(spark, "nightly"), source_dir)


def refresh_from_landings(lake: Lakehouse, landings: dict[str, DataFrame], as_of=marts.RUN_DATE) -> dict[tuple, DataFrame | None]:
    """Land and merge the batches that are new to the lake, and refresh the marts they reach.

    ``landings`` maps a Silver table to its landing.  A table without new
    batches is not written, nor is a mart none of whose tables changed.  Of a mart that
    was up to date before, only rows that the batches reach are computed anew; any other
    is rebuilt whole.  Returns the ``(layer, table)`` written, each with the set of keys
    whose rows are new (None: all).
    """
    before = {t: lake.current("silver", t) for t in MART_TABLES}

    def merge(table: str) -> DataFrame | None:
        land_new_batches(lake, landings[table], table)
        if not resume_load(lake, table, one_pass=True):
            return None
        merged = lake.read_landings(table, SPECS[table].schema).where(F.col("batch_id").isin(lake.current("silver", table)["batch_ids"]))
        return saved(key_set(merged, SPECS[table].key))

    landed = {t: keys for t, keys in zip(landings, _parallel(merge, list(landings))) if keys is not None}
    after = {t: lake.current("silver", t) for t in MART_TABLES}
    silver = {t: lake.read_version(e) for t, e in after.items()}
    written = {("silver", t): keys for t, keys in landed.items()}
    stale = stale_facts({t: before[t] and lake.read_version(before[t]) for t in landed}, silver, landed) if landed else {}

    def refresh(mart: str) -> None:
        inputs, basis = MART_INPUTS[mart], mart_basis(mart, after, as_of)
        built_from = (lake.current("gold", mart) or {}).get("basis")
        if built_from == basis or not built_from and not landed.keys() & set(inputs):
            return
        if all(before[t] for t in inputs) and built_from == mart_basis(mart, before, as_of):
            written["gold", mart] = stale[marts.MART_FACT[mart]]
            refresh_mart(lake, mart, silver, written["gold", mart], as_of, basis)
        else:
            written["gold", mart] = None
            publish_mart(lake, mart, silver, as_of, basis)

    _parallel(refresh, list(MART_INPUTS))
    return written


def stale_facts(before: dict[str, DataFrame | None], after: dict[str, DataFrame], landed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each table the keys (a key set) whose mart rows may differ after a merge.

    These are the landed keys, and the rows whose lookups lead to a new row or to one with
    other values in the columns that marts read.  ``landed`` holds the landed keys of each table merged.
    """
    stale, moved = {}, {}
    for table, parents in marts.LOOKUPS.items():
        key, columns = SPECS[table].key, marts.LOOKED_UP.get(table, ())
        follow = {column: moved[parent] for column, parent in parents.items() if parent in moved}
        rows = after[table].select(key, *dict.fromkeys([*follow, *columns]))
        marks = {f"held{i}": (column, keys) for i, (column, keys) in enumerate(follow.items())}
        if table in landed:
            marks["landed"] = key, landed[table]
        for mark, (column, keys) in marks.items():
            rows = mark_members(rows, column, keys, mark)
        # The few rows that a batch reaches are looked for once; both sets of keys come from them.
        met = saved(rows.where(" OR ".join(marks))) if marks else rows.limit(0)
        stale[table] = saved(key_set(met, key))
        if table in marts.LOOKED_UP:
            keys = met.where(" OR ".join(m for m in marks if m != "landed") or "false").select(key)
            if table in landed:
                new = met.where("landed")
                keys = keys.union(new.select(key) if before[table] is None else changed_keys(before[table], new, key, columns, landed[table]))
            moved[table] = saved(key_set(keys, key))
    return stale


def changed_keys(before: DataFrame, after: DataFrame, key: str, columns, among: DataFrame) -> DataFrame:
    """Keys in the key set ``among`` that are new or hold other values in ``columns``."""
    old, new = (mark_members(df.select(key, *columns), key, among).where("held").select(key, F.struct(*columns).alias(name))
                for df, name in ((before, "old"), (after, "new")))
    return new.join(old, key, "left").where("NOT new <=> old").select(key)


CHANGES = "rows_added bigint, rows_removed bigint, rows_changed bigint, rows_after bigint"


def table_changes(before: DataFrame, after: DataFrame, key: str, written: DataFrame | None = None) -> DataFrame:
    """One row: keys added, removed and changed between two versions of a table, and its rows now.

    With ``written``, the set of keys whose rows a run wrote, only those rows are matched by
    key.  All others are compared by their number and two 64-bit checksums; should these
    differ, every row is matched.
    """
    found = compared(before, after, key, written).first()
    if found["unlike"]:
        found = compared(before, after, key).first()
    return before.sparkSession.createDataFrame([found[:4]], CHANGES)


def compared(before: DataFrame, after: DataFrame, key: str, written: DataFrame | None = None) -> DataFrame:
    """The counts of :func:`table_changes`, and ``unlike``: whether rows differ that were not matched.

    Each version is read once.  Rows of a key are compared by 128-bit hashes, so only keys
    and hashes are shuffled.
    """
    values = [c for c in after.columns if c != key and c not in AUDIT_COLUMNS]
    rows = (before.select(key, *values, F.lit(1).alias("old"), F.lit(0).alias("new"))
            .union(after.select(key, *values, F.lit(0).alias("old"), F.lit(1).alias("new"))))
    # A hash passes over NULLs, so it is also told where they are.
    seen = [x for c in values for x in (F.col(c), F.col(c).isNull())]
    rows = rows.select(F.col(key).alias("key"), "old", "new", *(F.xxhash64(F.lit(k), key, *seen).alias(f"h{k}") for k in (1, 2)))
    rows = rows.withColumn("held", F.lit(True)) if written is None else mark_members(rows, "key", written)
    # Equal rows of a key are counted first, since a key may repeat.  Rows not matched share one group.
    matched = F.expr("held IS NOT FALSE")
    equal = (rows.groupBy(matched.alias("matched"), *(F.when(matched, F.col(c)).alias(n) for c, n in (("key", "id"), ("h1", "v1"), ("h2", "v2"))))
             .agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2")))
    keys = (equal.groupBy("matched", "id")
            .agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.sum(F.col("old") * F.col("new")).alias("same"),
                 F.bit_xor("x1").alias("x1"), F.bit_xor("x2").alias("x2"))
            .withColumn("paired", F.expr("id IS NOT NULL AND old > 0 AND new > 0")))
    return keys.agg(F.expr("coalesce(sum(new) FILTER (WHERE matched AND NOT paired), 0)").alias("rows_added"),
                    F.expr("coalesce(sum(old) FILTER (WHERE matched AND NOT paired), 0)").alias("rows_removed"),
                    F.expr("coalesce(sum(old * new - same) FILTER (WHERE paired), 0)").alias("rows_changed"),
                    F.expr("coalesce(sum(IF(paired, old * new, new)), 0)").alias("rows_after"),
                    F.expr("count_if(NOT matched AND (old <> new OR x1 <> 0 OR x2 <> 0)) > 0").alias("unlike"))


def consecutive_nightly_runs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What three nights on one lake changed: batches 1 to 4 arrive, then nothing, then the rest.

    Every night opens the lake anew and knows only what the lake's history says.
    """
    root = Lakehouse.fresh(spark, "nights").root
    lake = Lakehouse(spark, root)
    full_refresh_silver(lake, read_full_extracts(spark, source_dir, MART_TABLES))
    publish_marts(lake, {t: lake.read_table("silver", t) for t in MART_TABLES}, versions={t: lake.current("silver", t) for t in MART_TABLES})
    landings = {table: landing_to_merge(spark, source_dir, name) for name, table in (LANDINGS | FACT_LANDINGS).items()}
    watched = [("silver", t, SPECS[t].key) for t in landings] + [("gold", m, marts.MART_GRAIN[m]) for m in marts.MART_NAMES]
    counts = []
    for run, arrived in ((1, "batch_id <= 4"), (2, "batch_id <= 4"), (3, "true")):
        lake = Lakehouse(spark, root)
        before = {(layer, t): lake.current(layer, t) for layer, t, _ in watched}
        written = refresh_from_landings(lake, {t: df.where(arrived) for t, df in landings.items()})

        def changes(item: tuple) -> tuple:
            layer, t, key = item
            old, now = before[layer, t], lake.current(layer, t)
            if now["version"] == old["version"]:
                return run, layer, t, 0, 0, 0, now["rows_after"]
            shared = shared_ranges(old, now)
            rows = (lake.read_version(e, ranges=(e.get("parts") or {}).keys() - shared.keys()) for e in (old, now))
            *changed, rows_after = table_changes(*rows, key, written[layer, t]).first()
            return run, layer, t, *changed, rows_after + sum(p["rows"] for p in shared.values())

        counts += _parallel(changes, watched)
    return spark.createDataFrame(counts, f"run int, layer string, table_name string, {CHANGES}")
