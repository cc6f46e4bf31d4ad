"""Session settings and shared working folders.

Jobs that materialise intermediate tables (stream sinks, checkpoints,
keyed-table batches, exports) write them under the folder that the cluster
names in ``spark.checkpoint.dir``, which must be shared storage on a real
cluster.  Only a local session without that setting gets a private folder,
since its executors share the machine.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (partition
# coalescing and skew-join splitting at run time) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Applications whose Python workers already have this library.
_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this library to the Python workers of the session, once per application."""
    sc, package = spark.sparkContext, Path(__file__).parent
    if sc.applicationId not in _shipped and package.is_dir():
        archive = Path(tempfile.mkdtemp(prefix="touchline-")) / package.name
        sc.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
    _shipped.add(sc.applicationId)


def build_session(master: str | None = None, app_name: str = "touchline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh private folder; a cluster
    session without one is an error, because a machine-local folder would
    not be visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="touchline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
