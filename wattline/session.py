"""Session helpers: sensible defaults, the shared checkpoint folder and output folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.wattline.output.dir"

#: The application that already has the package on its executors.
_shipped: dict[str, str] = {}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "wattline", driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive query execution re-plans joins and coalesces partitions at run time, and skew
    join splitting handles hot meter labels and stations. All timestamps in the data are naive
    and the jobs never pass them through a zone; UTC is set only so that printed values read
    the same everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, named by ``spark.checkpoint.dir``.

    Where the setting is absent, a folder given to ``setCheckpointDir`` is used; a local session
    without either gets a fresh temporary folder. On a cluster a missing folder is an error,
    because executors could not read each other's files.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattline-ckpt-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, name: str) -> str:
    """A new version folder of the published table ``name``.

    Every table has a fixed place, ``<output folder>/<name>``, where each run adds a version and
    deletes none; ``latest_output`` finds the newest. ``spark.wattline.output.dir`` names the
    output folder; otherwise it lies under the shared checkpoint folder.
    """
    version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(_output_root(spark), name, f"{version}-{uuid.uuid4().hex[:8]}")


def _output_root(spark: SparkSession) -> str:
    return spark.conf.get(OUTPUT_CONF, None) or os.path.join(shared_dir(spark), "outputs")


def latest_output(spark: SparkSession, name: str, part: str = "") -> str | None:
    """Folder of the newest complete version of the published table ``name``, or None.

    ``part`` is the table's folder within the version, for jobs that publish several together.
    """
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(os.path.join(_output_root(spark), name))
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    versions = sorted((status.getPath().toString() for status in files.listStatus(place)), reverse=True)
    tables = (os.path.join(version, part) if part else version for version in versions)
    return next((t for t in tables if files.exists(jvm.org.apache.hadoop.fs.Path(t, "_SUCCESS"))), None)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan that reads it.

    Used after expensive, reused intermediate results (label resolution, region mapping) so
    that a lost executor recomputes from the checkpoint instead of the whole upstream plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of its own in the output folder and return a plan that reads it.

    Does what ``cut_lineage`` does in a compressed, columnar form: better for large intermediate
    results, of which later steps read only some columns. Zstandard streams through the heap,
    while the default codec holds memory outside it for every open column until the next
    garbage collection, which adds up over many small partitions.
    """
    path = output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by the Arrow-batched functions).

    The package is zipped once per session on the driver and registered with ``addPyFile``,
    from where Spark hands it to every executor, whatever storage the cluster shares.
    """
    sc = spark.sparkContext
    if _shipped.get("application") == sc.applicationId:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="wattline-ship-"), "wattline.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _shipped["application"] = sc.applicationId
