"""Session helpers: building a session and finding the shared work folder.

Jobs that must cut lineage or stage output write under the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent (a local
run or a test) is a private folder created and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans shuffles at
# runtime (coalescing small partitions, splitting skewed ones) and the session
# clock is pinned so that day keys never shift with the JVM's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen event ids, live summary keys) grows with the
    # input; RocksDB keeps it on local disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Merge a visitor's sessions inside each partition before the shuffle, so
    # one very busy visitor is pre-aggregated like any hot key.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "stockflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the library's default settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context); a private temporary folder is
    registered only when neither exists and everything runs on this machine;
    on a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
        elif re.match(r"local(\[|$)", spark.sparkContext.master):
            root = tempfile.mkdtemp(prefix="stockflow-")
        else:
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run's output."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` once as a Parquet table in a new folder of the work folder
    and return it read back: the lineage is cut, later uses read the table
    instead of recomputing, and the table survives the loss of executors."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
