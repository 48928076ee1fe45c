"""Bronze landings, versioned Silver/Gold tables and the load history.

Plain Parquet tables have no transaction log, so a table is replaced by
writing a **new folder per version** and then pointing the catalog table at
it.  Readers of the old version are never disturbed (a Parquet path cannot be
overwritten from its own scan), and a crash mid-write leaves only an unused
folder.  The commit point of every write is one appended row of the load
history, which records the operation, the batch, the row counts, the folder
of the version and, for landings, the new watermark.  A new session finds the
current version of every table, and the current marks, from that history.

A table written with its ``key`` is kept in **key ranges**, one folder each.  A
later write of a few ranges (:meth:`Lakehouse.rewrite_ranges`) makes new folders for
those only; the new version names them and the untouched folders of the versions
before, so a small batch costs what it touches, not what the table holds.

Layout under the lake root::

    bronze/<table>/batch_id=<n>/     one folder per landed batch (Snappy Parquet)
    <layer>/<table>/v<version>-<id>/ one folder per table version (per write attempt)
        key_range=<n>/               one folder per key range written in that version
    _history/                        append-only load history
    _catalog/<layer>.db              catalog schemas (silver, gold)

Versions that are no longer needed expire: their history entries stay, and files that no
readable version names are removed.  A lake object removes only what it has
written itself; folders of earlier runs are entered in the history as ``TO REMOVE``, for
whoever owns the storage.

One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import file_sizes, move_folder, new_run_root, read_small_files, remove_folder, write_small_file

# Keys in one range of a table that takes merges: some hundred MB of rows.
KEYS_PER_RANGE = 1_000_000
RANGE = "key_range"
# Rows are looked up by this column in every table; Bloom filters let such a search skip row groups.
SEARCHED = "patient_id"
# Files that a task may write at once; with more ranges than these it sorts its other rows first.
OPEN_FILES = 16
PARTS = T.MapType(T.StringType(), T.StructType([T.StructField("location", T.StringType()), T.StructField("rows", T.LongType())]))


def folders(entry: dict) -> list[str]:
    """The folders that hold a version's files."""
    return [entry["location"]] if entry.get("parts") is None else [p["location"] for p in entry["parts"].values()]


def shared_ranges(old: dict, new: dict) -> dict:
    """The key ranges that two versions hold in the same files.  Rows without a key are never among them."""
    before = old.get("parts") or {}
    return {r: p for r, p in (new.get("parts") or {}).items() if r != "-1" and before.get(r) == p}


def key_range(key: str, width: int) -> Column:
    """The number of a key's range; rows without a key lie in range -1."""
    return F.expr(f"coalesce({key} DIV {int(width)}, -1L)")


HISTORY_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType(), True),
    T.StructField("table_name", T.StringType(), True),
    T.StructField("version", T.LongType(), True),
    T.StructField("operation", T.StringType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("input_rows", T.LongType(), True),
    T.StructField("rows_after", T.LongType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("watermark", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("written_at", T.TimestampType(), True),
    T.StructField("batch_ids", T.ArrayType(T.LongType()), True),
    T.StructField("schema_json", T.StringType(), True),
    T.StructField("source_batch_id", T.LongType(), True),
    T.StructField("range_width", T.LongType(), True),
    T.StructField("parts", PARTS, True),
    T.StructField("expired", T.ArrayType(T.LongType()), True),
    T.StructField("basis", T.MapType(T.StringType(), T.StringType()), True),
])


class Lakehouse:
    """Tables of one lake root: landings, versioned tables and their history."""

    def __init__(self, spark: SparkSession, root: str, empty: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self._empty = empty  # a lake made in this run: nothing to look up yet
        self._next_version: dict[tuple[str, str], int] = {}
        self._current: dict[tuple[str, str], dict] = {}
        self._made: set[str] = set()  # folders written by this object

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lake") -> "Lakehouse":
        """A new, empty lake under the session's shared checkpoint folder."""
        return cls(spark, new_run_root(spark, label), empty=True)

    # ------------------------------------------------------------------ paths
    @property
    def history_path(self) -> str:
        return f"{self.root}/_history"

    def bronze_path(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def batch_path(self, table: str, batch_id: int) -> str:
        return f"{self.bronze_path(table)}/batch_id={int(batch_id)}"

    def version_path(self, layer: str, table: str, version: int) -> str:
        """A fresh folder for one attempt at writing ``version``.

        The attempt suffix keeps a retry after a crash (files written, no
        history entry) from colliding with the orphaned folder.
        """
        return f"{self.root}/{layer}/{table}/v{int(version):05d}-{uuid.uuid4().hex[:8]}"

    # --------------------------------------------------------------- history
    def entries(self, layer: str | None = None, table: str | None = None) -> list[dict]:
        """History entries as dicts, oldest first (read on the driver: metadata only).

        Entry files are named after their table, so looking up one table opens
        only that table's entries.
        """
        out = []
        prefix = "entry-" + (f"{layer}." if layer else "") + (f"{table}~" if layer and table else "")
        for text in read_small_files(self.spark, self.history_path, ".json", prefix):
            e = json.loads(text)
            if (layer is None or e["layer"] == layer) and (table is None or e["table_name"] == table):
                for k in ("watermark",):
                    if e.get(k):
                        e[k] = dt.datetime.fromisoformat(e[k])
                if e.get("written_at"):
                    e["written_at"] = dt.datetime.fromisoformat(e["written_at"])
                out.append(e)
        return out

    def history(self, layer: str | None = None, table: str | None = None) -> DataFrame:
        """The load history, optionally of one table, oldest first."""
        rows = [{f.name: e.get(f.name) for f in HISTORY_SCHEMA.fields} for e in self.entries(layer, table)]
        df = self.spark.createDataFrame(rows, HISTORY_SCHEMA)
        return df.orderBy("layer", "table_name", F.asc_nulls_first("version"), "written_at")

    def _append_history(self, **entry) -> None:
        """Commit one history entry: one small JSON file, written atomically."""
        row = {f.name: entry.get(f.name) for f in HISTORY_SCHEMA.fields}
        now = dt.datetime.now(dt.timezone.utc)
        row["written_at"] = now.isoformat()
        if isinstance(row.get("watermark"), dt.datetime):
            row["watermark"] = row["watermark"].isoformat()
        name = f"entry-{row['layer']}.{row['table_name']}~{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
        write_small_file(self.spark, self.history_path, name, json.dumps(row))

    def _versions(self, layer: str, table: str) -> int:
        key = (layer, table)
        if key not in self._next_version and self._empty:
            self._next_version[key] = 0
        if key not in self._next_version:
            versions = [e["version"] for e in self.entries(layer, table) if e.get("version") is not None]
            self._next_version[key] = max(versions) + 1 if versions else 0
        return self._next_version[key]

    def current(self, layer: str, table: str) -> dict | None:
        """The newest committed version of a table: its history entry, or None."""
        key = (layer, table)
        if key not in self._current and self._empty:
            return None
        if key not in self._current:
            versions = self.versions(layer, table)
            if not versions:
                return None
            self._current[key] = versions[-1]
        return self._current[key]

    def versions(self, layer: str, table: str) -> list[dict]:
        """The versions of a table that can still be read, oldest first."""
        entries = self.entries(layer, table)
        gone = {v for e in entries for v in e.get("expired") or []}
        newest = {e["version"]: e for e in entries if e.get("version") is not None and e["version"] not in gone}
        return [newest[v] for v in sorted(newest)]

    def list_tables(self) -> DataFrame:
        """Every table written in the lake: its current version, rows and folder."""
        newest: dict[tuple[str, str], dict] = {}
        for e in self.entries():
            if e.get("version") is None:
                continue
            k = (e["layer"], e["table_name"])
            if k not in newest or e["version"] > newest[k]["version"]:
                newest[k] = e
        rows = [(k[0], k[1], e["version"], e["operation"], e["rows_after"], e["location"])
                for k, e in sorted(newest.items())]
        return self.spark.createDataFrame(rows, "layer string, table_name string, version bigint, "
                                                "operation string, row_count bigint, location string")

    def log_failure(self, layer: str, table: str, operation: str, message: str) -> None:
        """Record a failed step; it commits nothing and changes no table."""
        self._append_history(layer=layer, table_name=table, operation=operation,
                             status=f"FAILED: {message}")

    # ---------------------------------------------------------------- tables
    def write_table(self, df: DataFrame, layer: str, table: str, operation: str,
                    batch_id: int | None = None, input_rows: int | None = None,
                    rows_after: int | None = None, register: bool = True,
                    batch_ids: list[int] | None = None, key: str | None = None,
                    width: int | None = None, kept: dict | None = None, gathered: bool = False,
                    basis: dict[str, str] | None = None) -> dict:
        """Write ``df`` as the next version of ``layer.table`` and commit it.

        The data goes to a new folder; the history entry appended afterwards
        is the commit.  The rows written are counted while writing (an
        observed metric), those of key ranges from the files written.  ``input_rows`` defaults to the rows
        written (a full overwrite writes exactly its input).  Returns that entry.

        With a ``key`` the rows are kept in ranges of ``width`` keys; ``kept`` holds the
        ranges of earlier versions that this one takes over as they are.  Rows already
        ``gathered``, each range in few tasks, are written without a shuffle.  ``basis`` says
        what a derived table was built from.
        """
        version = self._versions(layer, table)
        location = self.version_path(layer, table, version)
        self._made.add(location)
        schema, parts = df.schema, None
        if key:
            width = width or KEYS_PER_RANGE
            # Few files a range, and large ranges split.
            ranged = df.withColumn(RANGE, key_range(key, width))
            if not gathered:
                ranged = ranged.hint("rebalance", RANGE)
            elif self.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0":
                self.spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))
            (ranged.write.mode("errorifexists").partitionBy(RANGE).option("compression", "zstd")
             .option(f"parquet.bloom.filter.enabled#{SEARCHED}", "true").option("parquet.bloom.filter.adaptive.enabled", "true").parquet(location))
            # Rows are counted from the files' footers; no column is read.
            counts = self.spark.read.schema(T.StructType([T.StructField(RANGE, T.LongType())])).parquet(location).groupBy(RANGE).count().collect()
            own = {str(r[RANGE]): {"location": f"{location}/{RANGE}={r[RANGE]}", "rows": r["count"]} for r in sorted(counts)}
            parts = (kept or {}) | own
            rows_after = sum(p["rows"] for p in parts.values())
        else:
            written = Observation(f"write_{layer}_{table}_{version}_{uuid.uuid4().hex[:6]}")
            df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd").parquet(location)
            if rows_after is None:
                rows_after = int(written.get["rows"])
        if input_rows is None:
            input_rows = rows_after
        entry = dict(layer=layer, table_name=table, version=version, operation=operation,
                     batch_id=batch_id, input_rows=input_rows, rows_after=rows_after,
                     location=location, status="OK", batch_ids=batch_ids, schema_json=schema.json(),
                     range_width=width if key else None, parts=parts, basis=basis)
        self._append_history(**entry)
        self._next_version[(layer, table)] = version + 1
        self._current[(layer, table)] = entry
        if register:
            self.register(layer, table, location, schema, parts)
        return entry

    def rewrite_ranges(self, layer: str, table: str, operation: str, key: str, ranges: Iterable[int],
                       change: Callable[[DataFrame], DataFrame], **entry) -> dict:
        """Write the next version of a table by changing the rows of some key ranges.

        ``change`` gets the rows of ``ranges`` and returns those to keep there.  The files of
        all other ranges are taken over unread.  A table that has no ranges yet is
        rewritten whole, once.  Further arguments go into the history entry.
        """
        current = self.current(layer, table)
        if current.get("parts") is None:
            return self.write_table(change(self.read_table(layer, table)), layer, table, operation, key=key, **entry | {"gathered": False})
        touched = {str(r) for r in ranges}
        kept = {r: p for r, p in current["parts"].items() if r not in touched}
        return self.write_table(change(self.read_version(current, ranges=touched)), layer, table, operation,
                                key=key, width=current["range_width"], kept=kept, **entry)

    def read_table(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of a table, read by path."""
        cur = self.current(layer, table)
        if cur is None:
            raise LookupError(f"{layer}.{table} has not been written in {self.root}")
        return self.read_version(cur, schema)

    def read_version(self, entry: dict, schema: T.StructType | None = None, ranges: Iterable[str] | None = None) -> DataFrame:
        """The version that a history entry wrote, or some key ranges of it."""
        if schema is None and entry.get("schema_json"):
            schema = T.StructType.fromJson(json.loads(entry["schema_json"]))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if entry.get("parts") is None:
            return reader.parquet(entry["location"])
        paths = [p["location"] for r, p in entry["parts"].items() if ranges is None or r in ranges]
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def expire(self, layer: str, table: str, keep: int) -> list[dict]:
        """Keep a table's newest versions and remove the files that only older ones need; returns those kept.

        The history entry comes first, so a stop in between leaves unread files, never a
        version without files.
        """
        versions = self.versions(layer, table)
        old, kept = versions[:-keep], versions[-keep:]
        if old:
            self._append_history(layer=layer, table_name=table, operation="EXPIRE", status="OK", expired=[e["version"] for e in old])
            needed = {f for e in kept for f in folders(e)}
            self.remove(layer, table, sorted({f for e in old for f in folders(e)} - needed))
        return kept

    def remove(self, layer: str, table: str, paths: list[str]) -> None:
        """Remove folders that this object wrote; enter the others in the history."""
        for path in paths:
            if any(path == made or path.startswith(f"{made}/") for made in self._made):
                remove_folder(self.spark, path)
            else:
                self._append_history(layer=layer, table_name=table, operation="TO REMOVE", location=path, status="OK")

    def compact(self, layer: str, table: str, file_bytes: int = 256 << 20) -> int:
        """Rewrite folders of many small files as few files of about ``file_bytes``; returns how many folders.

        Every readable version keeps its number and its rows, and names the new folders.
        """
        versions, moved = self.versions(layer, table), {}
        for version in versions:
            for folder in folders(version):
                sizes = file_sizes(self.spark, folder, ".parquet") if folder not in moved else []
                files = max(1, round(sum(sizes) / file_bytes))
                if len(sizes) > 2 * files - 1:
                    moved[folder] = f"{self.version_path(layer, table, version['version'])}"
                    self._made.add(moved[folder])
                    self.read_version(version | {"parts": None, "location": folder}).repartition(files).write.parquet(moved[folder])
        for version in versions:
            if moved.keys() & set(folders(version)):
                parts = version.get("parts")
                new = version | {"operation": "COMPACT", "location": moved.get(version["location"], version["location"]),
                                 "parts": parts and {r: p | {"location": moved.get(p["location"], p["location"])} for r, p in parts.items()}}
                self._append_history(**new)
                self._current.pop((layer, table), None)
                self._empty = False
        if moved:
            current = self.current(layer, table)
            self.register(layer, table, current["location"], T.StructType.fromJson(json.loads(current["schema_json"])), current.get("parts"))
            self.remove(layer, table, sorted(moved))
        return len(moved)

    def has_table(self, layer: str, table: str) -> bool:
        return self.current(layer, table) is not None

    def register(self, layer: str, table: str, location: str,
                 schema: T.StructType | None = None, parts: dict | None = None) -> None:
        """Point catalog table ``layer.table`` at ``location`` (creating schema and table).

        A table whose columns are unchanged is moved with ``SET LOCATION``;
        otherwise it is dropped (external: files stay) and created again.  A table in
        key ranges is partitioned by them, and each partition has its own location;
        after a merge only the partitions under ``location`` move.
        """
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/_catalog/{layer}.db'")
        name = f"{layer}.{table}"
        if schema is None:
            schema = spark.read.parquet(location).schema
        if parts is not None:
            self._register_ranges(name, location, schema, parts)
            return
        if spark.catalog.tableExists(name):
            old = [(f.name, f.dataType) for f in spark.table(name).schema.fields]
            if old == [(f.name, f.dataType) for f in schema.fields]:
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
                return
            spark.sql(f"DROP TABLE {name}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")

    def _register_ranges(self, name: str, location: str, schema: T.StructType, parts: dict) -> None:
        spark = self.spark
        columns = [(f.name, f.dataType) for f in schema.fields] + [(RANGE, T.LongType())]
        moved = parts
        if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema.fields] == columns and \
                spark.sql(f"SHOW TBLPROPERTIES {name} ('lake')").first()["value"] == self.root:
            known = {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
            moved = {r: p for r, p in parts.items() if p["location"].startswith(f"{location}/") or r not in known}
            for r in moved.keys() & known:
                spark.sql(f"ALTER TABLE {name} PARTITION ({RANGE}={r}) SET LOCATION '{moved[r]['location']}'")
            for r in known - parts.keys():
                spark.sql(f"ALTER TABLE {name} DROP PARTITION ({RANGE}={r})")
            moved = {r: p for r, p in moved.items() if r not in known}
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            cols = ", ".join(f"`{n}` {t.simpleString()}" for n, t in columns)
            spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({RANGE}) LOCATION '{location}' TBLPROPERTIES ('lake' = '{self.root}')")
        if moved:
            spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"PARTITION ({RANGE}={r}) LOCATION '{p['location']}'" for r, p in moved.items()))

    # --------------------------------------------------------------- landings
    def land(self, df: DataFrame, table: str, batch_id: int, watermark=None,
             watermark_column: str | None = None) -> dict:
        """Land one extract as Snappy Parquet in the batch's own folder.

        Landing a batch again replaces that folder only.  The history entry,
        which also stores the batch's new watermark, is written after the
        files, so a mark never moves past rows that did not land.
        """
        path = self.batch_path(table, batch_id)
        self._made.add(path)
        metrics = [F.count(F.lit(1)).alias("rows")]
        if watermark_column:
            metrics.append(F.max(watermark_column).alias("mark"))
        landed = Observation(f"land_{table}_{batch_id}")
        (df.observe(landed, *metrics).write.mode("overwrite")
         .option("compression", "snappy").parquet(path))
        rows = int(landed.get["rows"])
        mark = landed.get.get("mark") if watermark_column else None
        if mark is None:
            mark = watermark
        entry = dict(layer="bronze", table_name=table, version=None, operation="LAND",
                     batch_id=int(batch_id), input_rows=rows, rows_after=None, location=path,
                     watermark=mark, status="OK")
        self._append_history(**entry)
        return entry

    def land_batches(self, df: DataFrame, table: str, columns: list[str],
                     watermark_column: str | None = None, shift: int | None = None) -> list[dict]:
        """Land many batches at once: ``df`` carries ``batch_id``; one folder per batch.

        With ``shift``, the batches are numbered anew, ``shift`` higher, and
        their entries keep the old number as ``source_batch_id``.

        One write job partitions the rows by ``batch_id``; only the folders of
        the batches present are replaced (dynamic partition overwrite).  The
        per-batch row counts and marks are then read from the landed files in
        one aggregation, and each batch's history entry is committed.
        """
        written = Observation(f"land_{table}_{uuid.uuid4().hex[:8]}")
        df = df.select(*columns, (F.col("batch_id") + F.lit(shift or 0)).alias("batch_id"))
        (df.observe(written, F.collect_set("batch_id").alias("ids"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
         .partitionBy("batch_id").parquet(self.bronze_path(table)))
        schema = df.select(*columns).schema
        ids = sorted(int(b) for b in (written.get["ids"] or []))
        if not ids:
            return []
        landed = self.read_landings(table, schema).where(F.col("batch_id").isin(ids))
        metrics = [F.count(F.lit(1)).alias("rows")]
        if watermark_column:
            metrics.append(F.max(watermark_column).alias("mark"))
        stats = landed.groupBy("batch_id").agg(*metrics).collect()
        entries = []
        for r in sorted(stats, key=lambda r: r["batch_id"]):
            if ids is not None and r["batch_id"] not in ids:
                continue
            self._made.add(self.batch_path(table, r["batch_id"]))
            entry = dict(layer="bronze", table_name=table, version=None, operation="LAND",
                         batch_id=int(r["batch_id"]), input_rows=int(r["rows"]), rows_after=None,
                         location=self.batch_path(table, r["batch_id"]),
                         watermark=r["mark"] if watermark_column else None, status="OK",
                         source_batch_id=None if shift is None else int(r["batch_id"]) - shift)
            self._append_history(**entry)
            entries.append(entry)
        return entries

    def rewrite_landing(self, landing: dict, rows: DataFrame) -> None:
        """Replace a landed batch by some of its own rows; its marks and numbers stay.

        The rows are written beside the batch first, since a folder cannot be overwritten
        from its own scan.  A batch that an earlier run landed is only entered as ``TO REMOVE``.
        """
        table, path = landing["table_name"], landing["location"]
        if path in self._made:
            beside = f"{self.root}/_rewritten/{uuid.uuid4().hex}"
            written = Observation(f"rewrite_{table}_{uuid.uuid4().hex[:8]}")
            rows.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(beside)
            self.remove("bronze", table, [path])
            move_folder(self.spark, beside, path)
            self._append_history(**landing | {"input_rows": int(written.get["rows"])})
        else:
            self.remove("bronze", table, [path])

    def write_manifest(self, table: str, batch_id: int, manifest: dict) -> str:
        """Store a batch's manifest as ``_manifest.json`` inside the batch folder."""
        doc = {k: (v.isoformat() if isinstance(v, dt.datetime) else v) for k, v in manifest.items()}
        return write_small_file(self.spark, self.batch_path(table, batch_id), "_manifest.json", json.dumps(doc))

    def landed_batches(self, table: str) -> list[int]:
        """Ids of the batches whose landing was committed; a folder alone may be half written."""
        return sorted({e["batch_id"] for e in self.landings(table)})

    def landings(self, table: str) -> list[dict]:
        """History entries of the table's committed landings, oldest first."""
        return [e for e in self.entries("bronze", table) if e["operation"] == "LAND" and e["status"] == "OK"]

    def read_batch(self, table: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """One landed batch with the declared source schema (zero rows if empty)."""
        return (self.spark.read.schema(schema).parquet(self.batch_path(table, batch_id))
                .select(F.lit(int(batch_id)).cast("bigint").alias("batch_id"), "*"))

    def read_landings(self, table: str, schema: T.StructType) -> DataFrame:
        """Every landed batch of a table, ``batch_id`` first, declared types."""
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
        df = (self.spark.read.schema(full).option("basePath", self.bronze_path(table))
              .parquet(self.bronze_path(table)))
        return df.select("batch_id", *schema.fieldNames())
