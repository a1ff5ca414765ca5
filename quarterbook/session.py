"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written for: adaptive execution (runtime
# join strategy, partition coalescing and skew-join splitting), UTC session time
# and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "quarterbook") -> SparkSession:
    """A local session for tests and single-machine runs (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and run outputs.

    It is the folder named by ``spark.checkpoint.dir``. On a cluster that setting
    must point at shared storage; only a local session without it gets a fresh
    folder of its own, so that tests and laptop runs work out of the box.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        folder = configured.rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            # Named on the session after the context started: give it to the context too.
            spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
        return folder
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for this cluster"
        )
    folder = tempfile.mkdtemp(prefix="quarterbook-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by the Python workers on every executor.

    Jobs that run Python on executors call this first. Once per application the
    package is zipped into a folder of the driver's own, from which Spark's
    ``addPyFile`` hands it to the executors; no shared path is involved.
    """
    import zipfile
    from pathlib import Path

    shared_dir(spark)
    context = spark.sparkContext
    if _shipped.get("application") == context.applicationId:
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="quarterbook-")) / "quarterbook.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zipped:
        for path in sorted(package.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts:
                zipped.write(path, path.relative_to(package.parent).as_posix())
    context.addPyFile(str(target))
    _shipped["application"] = context.applicationId


# The application that got the package last.
_shipped: dict[str, str] = {}


def scale_conf(input_bytes: int, total_cores: int, partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of extracts on ``total_cores``.

    Shuffles start with partitions of about ``partition_bytes``, but at least two and
    at most ten for each core: the driver keeps a record for every pair of map and
    reduce task, so very large inputs get larger partitions instead of more. Scans split
    files at the resulting size. Adaptive execution coalesces small partitions and
    splits skewed ones. Broadcasts stay below 64 MB.
    """
    shuffle = min(max(2 * total_cores, -(-input_bytes // partition_bytes)), 10 * total_cores)
    partition_bytes = max(partition_bytes, -(-input_bytes // shuffle))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def run_concurrently(fn, items: list) -> list:
    """``[fn(item) for item in items]`` with each item's Spark jobs submitted from
    its own driver thread, so independent small jobs share the cluster."""
    from concurrent.futures import ThreadPoolExecutor

    if not items:
        return []
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return list(pool.map(fn, items))
