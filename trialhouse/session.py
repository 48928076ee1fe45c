"""Spark session settings and the shared folder where jobs keep their tables.

Jobs that write (landings, Silver and Gold tables, load history, stream
checkpoints) keep everything under one *lake root*.  On a cluster the root
must be shared storage, so it is taken from the session's checkpoint folder
(``spark.checkpoint.dir``).  Only a local-mode session without one gets a fresh
folder of its own, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing, skew-join splitting), UTC as the session zone so that
# wall-clock literals mean the same everywhere, ANSI arithmetic.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "trialhouse", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``shuffle_partitions`` should follow the data: a few hundred MB per
    partition.  Adaptive execution coalesces small shuffles at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in conf.items():
        builder = builder.config(k.replace("_", "."), v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or the ``spark.checkpoint.dir`` setting.  A
    local-mode session without one gets a fresh folder; a cluster session
    without one is refused, since a machine-local folder would not survive the
    loss of an executor or be visible to the others.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running write jobs")
    folder = tempfile.mkdtemp(prefix="trialhouse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def saved(df: DataFrame) -> DataFrame:
    """Compute a small table once, into the shared checkpoint folder.

    Plans that use it start from its rows; with ``persist`` each would carry, and
    plan again, all steps that led to them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/runs/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_small_file(spark: SparkSession, folder: str, name: str, text: str) -> str:
    """Write a small metadata file atomically: a hidden temporary name, then a rename.

    Readers listing ``folder`` see the file whole or not at all.
    """
    jvm = spark.sparkContext._jvm
    tmp, fs = _fs(spark, f"{folder}/.{name}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    final = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    if not fs.rename(tmp, final):
        raise OSError(f"could not commit {folder}/{name}")
    return f"{folder}/{name}"


def read_small_files(spark: SparkSession, folder: str, suffix: str, prefix: str = "") -> list[str]:
    """Contents of the files in ``folder`` named ``prefix...suffix``, by name order."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    texts = []
    statuses = sorted(fs.listStatus(hpath), key=lambda st: st.getPath().getName())
    for st in statuses:
        name = st.getPath().getName()
        if st.isDirectory() or not name.endswith(suffix) or not name.startswith(prefix) or name.startswith("."):
            continue
        stream = fs.open(st.getPath())
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            texts.append("\n".join(lines))
        finally:
            stream.close()
    return texts


def file_sizes(spark: SparkSession, folder: str, suffix: str) -> list[int]:
    """Bytes of each file in ``folder`` with that ending."""
    hpath, fs = _fs(spark, folder)
    return [st.getLen() for st in fs.listStatus(hpath) if st.isFile() and st.getPath().getName().endswith(suffix)]


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder with its files.  Callers pass only folders that they wrote themselves."""
    hpath, fs = _fs(spark, folder)
    fs.delete(hpath, True)


def move_folder(spark: SparkSession, folder: str, to: str) -> None:
    """Rename a folder; ``to`` must not exist."""
    hpath, fs = _fs(spark, folder)
    if not fs.rename(hpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(to)):
        raise OSError(f"could not move {folder} to {to}")
