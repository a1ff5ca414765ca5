"""Delivering reports as workbooks to any storage that Spark writes to, all or none.

Executors encode the workbooks, and Spark's own writer puts them into the storage, so no
other client for it is needed. They lie in a folder of their own for each delivery. Its
``_SUCCESS`` file comes last: a folder without it is no delivery, and one that fails
takes its files away again.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarterbook.session import run_dir, ship_package
from quarterbook.sinks.catalog import COMPRESSION
from quarterbook.sinks.tables import in_key_order, run_folder, run_timestamp
from quarterbook.sinks.workbook import runs_of, write_workbook

ROWS_PER_WORKBOOK = 50_000


def numbered(df: DataFrame, keys: Sequence[str], files: int) -> DataFrame:
    """``df`` in key order over the whole table, with each row's number from 0 in ``_number``.

    Rows are counted for each sorted part; only the parts' sizes are added up in one place.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, "numbered")
    in_key_order(df, files, *keys).withColumn("_id", F.monotonically_increasing_id()).write.parquet(path, compression=COMPRESSION)
    ordered = spark.read.schema(StructType([*df.schema, StructField("_id", LongType())])).parquet(path)
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return (ordered.withColumn("part", part).join(F.broadcast(sizes), "part")
            .withColumn("_number", F.col("before") + place).drop("part", "before", "_id"))


def encode_report(report: DataFrame, name: str, keys: Sequence[str], money: Sequence[str], dates: Sequence[str],
                  rows: int = ROWS_PER_WORKBOOK, files: int | None = None) -> DataFrame:
    """``file_name, content``: the report in key order as workbooks of ``rows`` rows, the last one shorter.

    The report is sorted in ``files`` parts, by default as many as shuffles have. A report
    without rows gives one workbook with its header.
    """
    spark, columns = report.sparkSession, report.columns
    ship_package(spark)

    def encoded(part: int, batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
        content = io.BytesIO()
        write_workbook(content, columns, batches, money, dates)
        return pa.RecordBatch.from_arrays([pa.array([f"{name}_{part + 1:05d}.xlsx"]), pa.array([content.getvalue()], pa.binary())],
                                          names=["file_name", "content"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, run in runs_of(batches, "_part"):
            yield encoded(part, run)

    placed = numbered(report, keys, files or int(spark.conf.get("spark.sql.shuffle.partitions"))).withColumn(
        "_part", F.floor(F.col("_number") / rows))
    if placed.isEmpty():
        return spark.createDataFrame(pa.Table.from_batches([encoded(0, [placed.toArrow()])]))
    return placed.repartition("_part").sortWithinPartitions("_part", "_number").mapInArrow(encode, "file_name string, content binary")


def deliver(files: DataFrame, root: str, dt_ref: str) -> str:
    """Puts ``file_name, content`` rows as files into a new folder for the period below ``root``; returns the folder.

    Spark writes each content as a text file whose last line ends with a newline. A
    workbook may end with a comment, so its last byte, a newline, is left to Spark.
    """
    spark, folder = files.sparkSession, run_folder(root, dt_ref, run_timestamp())
    path = lambda *parts: spark._jvm.org.apache.hadoop.fs.Path("/".join([folder, *parts]))
    storage = path().getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        without_end = F.expr("substring(content, 1, octet_length(content) - 1)").cast("string")
        files.select(without_end.alias("content"), "file_name").write.partitionBy("file_name").text(f"{folder}/_written")
        for written in storage.globStatus(path("_written", "file_name=*", "part-*")) or []:
            name = written.getPath().getParent().getName().split("=", 1)[1]
            if not storage.rename(written.getPath(), path(name)):
                raise OSError(f"{name} could not be put into {folder}")
        storage.delete(path("_written"), True)
        storage.create(path("_SUCCESS")).close()
    except BaseException:
        # Nothing but this delivery is in its folder.
        storage.delete(path(), True)
        raise
    return folder
