"""Publishing reports period by period, each run in a folder of its own.

A run of a period's report is written to ``<root>/dt_ref=<label>/run_ts=<run>/``. Spark
puts a ``_SUCCESS`` file there in the last step of a write, and only folders with it
count. Readers take a period's latest complete run. So a stop at any point leaves what
was published before, an empty report replaces an older one, two runs at once don't
meet, and earlier runs stay as the report's history.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.sinks.catalog import COMPRESSION

PERIOD_COLUMN = "dt_ref"
RUN_COLUMN = "run_ts"
# Files that mark a run as expired, and as being read.
EXPIRED, READING = "_EXPIRED", "_READING-"


class MissingRunError(LookupError):
    """The history doesn't hold the run that was asked for."""


def run_timestamp() -> str:
    """Sortable UTC label of a run; no two runs share one."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ-") + uuid.uuid4().hex[:8]


def publish_period(df: DataFrame, root: str, dt_ref: str, order_by: tuple[str, ...] = (), run: str | None = None) -> None:
    """Publishes ``df`` as all rows of period ``dt_ref``, in place of earlier ones.

    ``order_by`` sorts rows within each written file (no global sort, so no
    extra shuffle), which keeps files in key order for readers and exports.
    """
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    folder = run_folder(root, dt_ref, run or run_timestamp())
    _made_here.add(folder)
    df.write.parquet(folder, compression=COMPRESSION)


def in_key_order(df: DataFrame, files: int, *keys: str) -> DataFrame:
    """``df`` dealt into ``files`` parts that follow one another by the first key, each sorted by all keys.

    Written like this, a table's files don't overlap in their keys, and each file's
    statistics lead a search for one key to one file. ``df`` is read twice, since the
    limits between the parts come from a sample; store it first if it is costly.
    """
    return df.repartitionByRange(files, keys[0]).sortWithinPartitions(*keys)


def run_folder(root: str, dt_ref: str, run: str) -> str:
    return f"{root}/{PERIOD_COLUMN}={dt_ref}/{RUN_COLUMN}={run}"


def _marked(spark: SparkSession, root: str, mark: str) -> dict[str, tuple[str, str, str]]:
    """``(period, run, folder)`` of the runs that hold a file named ``mark`` (which may be a glob), by folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{PERIOD_COLUMN}=*/{RUN_COLUMN}=*/{mark}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = [status.getPath().getParent() for status in found]
    value = lambda part: part.getName().split("=", 1)[1]
    return {folder.toString(): (value(folder.getParent()), value(folder), folder.toString()) for folder in folders}


def complete_runs(spark: SparkSession, root: str) -> list[tuple[str, str, str]]:
    """``(period, run, folder)`` of every run that was written to its end and hasn't expired, in order."""
    expired = _marked(spark, root, EXPIRED)
    return sorted(run for folder, run in _marked(spark, root, "_SUCCESS").items() if folder not in expired)


# Runs that this process wrote. Only their files are ever removed.
_made_here: set[str] = set()


@contextmanager
def being_read(spark: SparkSession, folder: str):
    """While this lasts, the run in ``folder`` keeps its files, even if it expires meanwhile."""
    path = lambda name: spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    storage, mark = path("").getFileSystem(spark._jsc.hadoopConfiguration()), path(f"{READING}{uuid.uuid4().hex}")
    storage.create(mark).close()
    try:
        # The mark comes first, so a run that expires now is spared, and one that expired before is noticed.
        if storage.exists(path(EXPIRED)):
            raise MissingRunError(f"{folder} has expired")
        yield
    finally:
        storage.delete(mark, False)


def expire_runs(spark: SparkSession, root: str, keep: int = 2) -> None:
    """Leaves each period its latest ``keep`` complete runs; older and stopped ones leave the history.

    A run expires by a mark in its folder, which hides it from readers. Then its files
    are removed if this process wrote them and nobody is reading them. Files of
    other processes' runs stay, for the storage's own clean-up to find by their mark. A stop at any
    point costs no run that is to stay, and cleaning again goes on where it stopped.
    Don't clean while a run is being written: it would count as stopped.
    """
    by_period: dict[str, list[str]] = {}
    for period, _, folder in complete_runs(spark, root):
        by_period.setdefault(period, []).append(folder)
    stay = {folder for folders in by_period.values() for folder in folders[max(0, len(folders) - keep):]}
    path = lambda *parts: spark._jvm.org.apache.hadoop.fs.Path("/".join(parts))
    storage = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    written = {storage.makeQualified(path(folder)).toString(): folder for folder in _made_here}
    for folder in _marked(spark, root, "*"):
        if folder not in stay:
            storage.create(path(folder, EXPIRED)).close()
            if folder in written and folder not in _marked(spark, root, f"{READING}*"):
                storage.delete(path(written[folder]), True)
                _made_here.discard(written[folder])


def read_published(spark: SparkSession, root: str, schema: StructType,
                   dt_ref: str | None = None) -> DataFrame:
    """The latest complete run of each period (or of one), in ``schema``'s column order."""
    latest = {period: folder for period, _, folder in complete_runs(spark, root) if dt_ref in (None, period)}
    if not latest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*latest.values())


def list_runs(spark: SparkSession, root: str) -> DataFrame:
    """``dt_ref, run_ts`` of every complete run: the report's history."""
    return spark.createDataFrame([run[:2] for run in complete_runs(spark, root)],
                                 f"{PERIOD_COLUMN} string, {RUN_COLUMN} string")


def read_run(spark: SparkSession, root: str, schema: StructType, dt_ref: str, run: str) -> DataFrame:
    """One earlier run of a period as it was published."""
    return spark.read.schema(schema).parquet(run_folder(root, dt_ref, run)).withColumn(
        RUN_COLUMN, F.lit(run))


def restore_run(spark: SparkSession, root: str, dt_ref: str, run: str) -> str:
    """Makes an earlier complete run the period's current one; returns the current run's label.

    The run is published again under a new label that ends with its own, so a stop
    leaves what was current before, and restoring it once more changes nothing.
    """
    runs = [label for period, label, _ in complete_runs(spark, root) if period == dt_ref]
    if run not in runs:
        raise MissingRunError(f"{root} holds no complete run {run} of {dt_ref}")
    if runs[-1].split(".")[-1] == run.split(".")[-1]:
        return runs[-1]
    restored = f"{run_timestamp()}.{run.split('.')[-1]}"
    spark.read.parquet(run_folder(root, dt_ref, run)).write.parquet(run_folder(root, dt_ref, restored), compression=COMPRESSION)
    return restored
