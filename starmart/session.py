"""Session settings and shared storage locations.

Jobs that cut lineage or write tables need a folder every executor can reach.
The library reads it from the session's ``spark.checkpoint.dir``; it never falls
back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings a deployment should carry; the values suit large inputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (one key per distinct order row) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT_DIR_CONF = "starmart.output.dir"


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL options the library is designed for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``starmart.output.dir`` when set, otherwise a folder beside the checkpoints.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/starmart-output"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from parallel threads; Spark schedules their jobs together.

    Each task is a small job (a dimension, a report table), so running them
    side by side keeps the cluster busy instead of waiting on each in turn.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
