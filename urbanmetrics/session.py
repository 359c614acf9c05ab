"""Spark session helpers and the shared work folder.

Jobs that write (landings, exports, new table versions, quarantines, stream
checkpoints) put their output under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a lost
executor never takes written output with it.  Only when the setting is absent
in local mode (tests, a laptop) is a private folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "urbanmetrics", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions; the busy station that holds a
    tenth of all rows is the reason skew handling stays on.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a private folder
    is created and registered as the checkpoint folder.  On a cluster a missing
    setting is an error: a machine-local folder would lose output when the
    executor holding it is lost.
    """
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        try:
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = ""
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="urbanmetrics-")
    spark.conf.set("spark.checkpoint.dir", root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one job run under the shared root."""
    root = checkpoint_root(spark)
    folder = f"{root}/urbanmetrics/{name}-{uuid.uuid4().hex[:12]}"
    fs, target = _file_system(spark, folder)
    fs.mkdirs(target)
    return folder


def ensure_spark_checkpoint(spark: SparkSession) -> None:
    """Register the shared folder for ``DataFrame.checkpoint()``."""
    root = checkpoint_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path and the path in it.

    Spark resolves a path without a scheme against the cluster's default file
    system, and so does this; it may not be the local one.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file, replacing it if it exists."""
    fs, target = _file_system(spark, path)
    stream = fs.create(target, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _file_system(spark, path)
    return fs.exists(target)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of this run's own intermediate files."""
    fs, target = _file_system(spark, path)
    fs.delete(target, True)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, folder = _file_system(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(folder)) if fs.exists(folder) else []


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Operators that run Python (entity decoding, sentiment scoring,
    tessellation) call this before building their plan.  The package is
    zipped once per application into the shared folder and registered with
    ``addPyFile``.
    """
    import io
    import zipfile
    from pathlib import Path

    try:
        key = spark.sparkContext.applicationId
    except Exception:
        key = "connect"
    if key in _SHIPPED:
        return
    package_dir = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package_dir.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts and path.suffix in (".py", ".sql"):
                zf.write(path, path.relative_to(package_dir.parent).as_posix())
    archive = f"{new_run_folder(spark, 'pyfiles')}/urbanmetrics.zip"
    write_bytes(spark, archive, buffer.getvalue())
    try:
        spark.sparkContext.addPyFile(archive)
    except Exception:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(key)
