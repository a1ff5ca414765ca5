"""Exporting a table as UTF-8 CSV text (or as workbooks), chosen by type.

The CSV is written by the executors as part files of one folder, with a header
line per part, RFC 4180 quoting (a quote inside a value is doubled) and every
value as text: integers in plain digits and timestamps as ISO-8601 UTC with a
trailing ``Z``, truncated to whole seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

EXPORT_TYPES = ("CSV", "Excel")
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; timestamps rendered in UTC with a ``Z``.

    They are counted from the epoch without a time zone, so hours that the session's
    zone skips or repeats come out right.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, TimestampType):
            c = epoch + F.make_dt_interval(secs=F.unix_seconds(c).cast("decimal(18,6)"))
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            c = F.regexp_replace(c.cast("string"), r"^(\S+) (\d\d:\d\d:\d\d).*$", "$1T$2Z")
        cols.append(c.cast("string").alias(field.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str) -> None:
    writer = df.write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    reader = spark.read.schema(schema)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def export(spark: SparkSession, df: DataFrame, path: str, export_type: str = "CSV") -> DataFrame:
    """Writes ``df`` as ``'CSV'`` or ``'Excel'`` under ``path`` and returns what
    was written: the CSV read back as text, or the workbook manifest. Any other
    type is refused before anything is written."""
    if export_type not in EXPORT_TYPES:
        raise ValueError(f"export type {export_type!r} is not one of {EXPORT_TYPES}")
    if export_type == "Excel":
        from quarterbook.sinks.workbook import write_workbooks

        return write_workbooks(df.withColumn("_group", F.lit("export")), "_group", path)
    write_csv(as_text(df), path)
    return read_csv_text(spark, path, df.columns)
