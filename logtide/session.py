"""Session settings the jobs rely on, and where they keep durable intermediate data.

Every job calls :func:`prepare` first. It pins the session time zone to UTC (all log times are
UTC instants, and minute/hour/day buckets must not move with the machine's zone) and makes JSON
parsing keep the last value of a repeated key, which is how log producers' payloads are read.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Rows travel to Python in batches of at most so many bytes, however large single records are.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the application's workers, once, so that they need no installed copy.

    Spark hands the archive out itself; the executors need not share a folder with this process.
    """
    package = os.path.dirname(os.path.abspath(__file__))
    if spark.sparkContext.applicationId in _SHIPPED or not os.path.isdir(package):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="logtide-"), "logtide.zip")
    with zipfile.ZipFile(archive, "w") as files:
        for folder, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    files.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(spark.sparkContext.applicationId)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need and send the package to the workers; cheap to call repeatedly."""
    ship_package(spark)
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (falling back to the SparkContext's setting). On a
    cluster a session without one is an error: jobs never invent a machine-local folder there.
    Only a local-mode session, where the one machine's disk is the shared storage, gets a fresh
    folder of its own when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="logtide-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs "
            "that write intermediate tables or stream checkpoints"
        )
    return str(root).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's intermediate output."""
    return "/".join([checkpoint_root(spark), "logtide", *parts, uuid.uuid4().hex])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder so retries never recompute upstream."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def ship_by_value(*modules) -> None:
    """Serialise these modules' functions with the tasks that use them, as they are now.

    An older installed copy on a worker then has no effect on them.
    """
    from pyspark import cloudpickle

    for module in modules:
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass
