"""Session helpers: a tuned local session and a shared work folder."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "ledgerprint") -> SparkSession:
    """A local session configured the way the jobs expect to run on a cluster.

    AQE is on (coalescing and skew-join splitting), the session clock is UTC and
    the web UI stays off.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  Only when
    it is unset (a local run) is a fresh folder created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to storage every executor can reach; "
                         "a folder on one machine does not survive a lost executor")
    local = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def session_zone(spark: SparkSession) -> str:
    """The session time zone, in which timestamps are cast and formatted."""
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Code run through ``mapInPandas`` or a ``pandas_udf`` imports the package
    on the executors.  The package is zipped once per application into the
    shared work folder and registered with ``addPyFile``; a package already
    installed on the cluster simply takes precedence.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    from pyarrow import fs

    package = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(package.rglob("*")):
            if file.is_file() and "__pycache__" not in file.parts:
                archive.write(file, file.relative_to(package.parent).as_posix())
    target = f"{work_folder(spark, 'pyfiles')}/{package.name}.zip"
    filesystem, inner = (fs.FileSystem.from_uri(target) if "://" in target
                         else (fs.LocalFileSystem(), target))
    with filesystem.open_output_stream(inner) as out:
        out.write(buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
