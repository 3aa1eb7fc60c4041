"""Spark session defaults and shared-folder resolution for the loads."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on. AQE re-plans joins and shuffle sizes
# from runtime statistics; the session time zone is pinned so timestamps
# render the same on every executor.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHIPPED_FLAG = "flatload.package.shipped"


def build_session(master: str | None = None, app_name: str = "flatload",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_importable(spark)
    return spark


def ensure_importable(spark: SparkSession) -> None:
    """Make the ``flatload`` package importable by Python workers.

    Workers unpickle the UDFs by module name. When the package is installed
    on every node (``flatload.shipPackage=false``) nothing is done; otherwise
    the package is zipped once per application and added with ``addPyFile``.
    """
    conf = spark.sparkContext.getConf()
    if conf.get("flatload.shipPackage", "true") == "false":
        return
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="flatload-pkg-")
    archive = os.path.join(staging, "flatload.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    arc = os.path.join("flatload", os.path.relpath(full, package_dir))
                    zf.write(full, arc)
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream checkpoints.

    This is ``spark.checkpoint.dir`` as the cluster names it (or the
    SparkContext's checkpoint folder). Only a local-mode session without one
    gets a fresh folder of its own, as tests do.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="flatload-shared-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    return current.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/flatload/{purpose}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Steps after it then start from files: neither a lost executor nor a second use computes it again.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
