"""Spark session defaults and the shared folders jobs write to.

Jobs write their results (and cut lineage) under the folder the cluster names
in ``spark.checkpoint.dir``. On a cluster that folder must be shared storage;
only a local-mode session without the setting falls back to a fresh local
folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


# Settings for a large cluster: shuffles start wide and adaptive execution
# merges partitions towards the advisory size, so one setting serves small and
# very large inputs; scans split files at the same size.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.shuffle.partitions": "4000",
}


def build_session(
    app_name: str = "cropcast",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    cluster: bool = False,
) -> SparkSession:
    """A session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions; the session time zone is UTC so
    dates derived from zone-less timestamps do not shift. ``cluster`` adds
    :data:`CLUSTER_SETTINGS` for inputs of many terabytes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if cluster:
        conf.update(CLUSTER_SETTINGS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent the session must be local; a fresh local
    folder is then made once per process and registered as the checkpoint
    folder of the context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that "
            "every executor can reach"
        )
    if master not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="cropcast-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_FALLBACK[master] = folder
    return _LOCAL_FALLBACK[master]


def standing_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a table that runs over ``source`` continue, the same for each run."""
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/cropcast/standing/{name}/{key}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root.

    Every run gets its own folder, so reruns never overwrite or delete the
    output of an earlier run.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/cropcast/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
