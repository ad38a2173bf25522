"""Session settings and the shared working folder used by jobs that write."""

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library is designed around; a cluster's own values take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


MiB = 1024 * 1024


def scale_settings(input_bytes, total_cores, target_partition_bytes=256 * MiB):
    """Partition settings for a run over ``input_bytes`` on ``total_cores`` cores.

    Scans split files into ``target_partition_bytes`` pieces. The widest shuffles (a
    whole-history state, deduplication) move about as much data as they read, so the
    initial shuffle partition count covers the input at the target size, rounded up to
    a multiple of the core count; adaptive execution then coalesces small partitions
    and splits skewed ones at run time.
    """
    partitions = max(total_cores, -(-int(input_bytes) // target_partition_bytes))
    partitions = -(-partitions // total_cores) * total_cores
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master="local[*]", app_name="tripkit", shuffle_partitions=8, extra=None):
    """A session with adaptive execution on and no web UI.

    Started by ``spark-submit``, the application keeps every setting of its launcher, such
    as the master and the number of partitions; the arguments fill in what it leaves open.
    """
    queries = {"spark.sql.shuffle.partitions": str(shuffle_partitions), **RECOMMENDED_CONF, **(extra or {})}
    if "PYSPARK_GATEWAY_PORT" in os.environ:  # spark-submit has set up the application
        spark = SparkSession.builder.getOrCreate()
        for name in queries.keys() - dict(spark.sparkContext.getConf().getAll()).keys():
            if spark.conf.isModifiable(name):
                spark.conf.set(name, queries[name])
        return spark
    application = {"spark.master": master, "spark.app.name": app_name, "spark.ui.enabled": "false"}
    return SparkSession.builder.config(map=application | queries).getOrCreate()


def checkpoint_root(spark):
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage, and it is an error if it is not. Only
    a session on one machine gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is not None and re.fullmatch(r"local(\[[^\]]*\])?", context.master) is None:
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="tripkit-")
        spark.conf.set("spark.checkpoint.dir", root)
    if context is not None:
        context.setCheckpointDir(root)
    return root


def _context(spark):
    """The SparkContext of a classic session; None where the session has none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def session_id(spark):
    """An identifier of the running application, for per-session caches."""
    context = _context(spark)
    if context is not None:
        return context.applicationId
    return spark.conf.get("spark.app.id", None) or str(id(spark))


def new_work_dir(spark, label):
    """A fresh folder under the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/tripkit/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
