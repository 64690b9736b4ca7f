"""Spark session settings and the shared work folder.

Jobs need a folder for checkpoints, stream state and stored tables.  On a
cluster that folder is the shared one named by ``spark.checkpoint.dir``; it is
read from the session.  Only a local session without the setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: wall-clock timestamps without zone shifts,
# runtime re-planning (broadcast of sides measured small at run time, skew
# splitting, partition coalescing) and ANSI arithmetic.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "loadscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Uses ``spark.checkpoint.dir`` from the session.  A local session without
    it gets a new temporary folder, which is then set as the checkpoint folder.
    A cluster session without it is an error: a machine-local folder would be
    lost with its executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loadscope jobs")
    folder = tempfile.mkdtemp(prefix="loadscope-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the work folder for one run of one job."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Operators that run pandas functions on executors call this first.  In a
    local session the package is zipped once per application into the work
    folder and added with ``addPyFile``, so the workers do not depend on the
    driver's working directory.  A cluster session is expected to have the
    package shipped with ``--py-files`` or installed on its nodes.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    if not (sc.master or "").startswith("local"):
        # Cluster deployments ship the package with spark-submit --py-files (or install it on the nodes).
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    base = work_dir(spark)
    local_base = base[len("file:"):] if base.startswith("file:") else base
    os.makedirs(local_base, exist_ok=True)
    target = os.path.join(local_base, f"loadscope-code-{uuid.uuid4().hex[:12]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, parent))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it read back.

    Later steps then all see the same rows, whatever is recomputed after a lost
    executor, and their plans start from the stored table.  Use it where a value
    depends on how the rows were dealt out (a partition number) or where several
    steps share costly work.
    """
    spark = df.sparkSession
    folder = run_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
