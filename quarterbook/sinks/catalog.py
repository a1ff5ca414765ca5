"""Loading published reports into catalog tables.

Each table lives in a database whose location is a folder the caller names
(on a cluster, under the shared folder), so the load works with any catalog
implementation. Column names lose their non-ASCII characters on the way in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterbook.operators.conform import ascii_columns

LOAD_MODES = ("append", "overwrite")
# Reports are mostly repeated text, which this codec stores in about half the space of the default.
COMPRESSION = "zstd"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def load_table(df: DataFrame, database: str, table: str, mode: str, location: str) -> None:
    """Creates or appends to / replaces ``database.table`` with ``df``.

    The table's data lives at ``location/<table>``; a rerun in overwrite mode
    replaces what an earlier run (or an earlier catalog session) left there.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"load mode {mode!r} is not one of {LOAD_MODES}")
    (ascii_columns(df).write.mode(mode).format("parquet")
     .option("path", f"{location}/{table}").option("compression", COMPRESSION)
     .saveAsTable(f"`{database}`.`{table}`"))


def point_table(spark: SparkSession, database: str, table: str, schema: StructType, folder: str) -> None:
    """Makes ``database.table`` show the Parquet files in ``folder``, which stay where they are.

    An existing table changes its location in one step, so readers find either the old
    content or the new one, whole. A table with other columns is defined anew.
    """
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(name) and spark.table(name).columns != schema.names:
        spark.sql(f"DROP TABLE {name}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet", schema=schema)


def store_in_buckets(df: DataFrame, database: str, table: str, key: str, location: str) -> DataFrame:
    """Stores ``df`` as a new table in hash buckets of ``key``, sorted by it, and returns the table.

    There are as many buckets as shuffle partitions, so a join or aggregation by ``key``
    reads the buckets where they lie and shuffles the other side only.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", f"{location}/{table}").option("compression", COMPRESSION).saveAsTable(f"`{database}`.`{table}`"))
    return table_rows(spark, database, table)


def table_rows(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"`{database}`.`{table}`")


def clear_table(spark: SparkSession, database: str, table: str) -> None:
    """Removes all rows of a table; the table, its columns and their order stay.

    The tables' folders are named by the caller, and Spark doesn't truncate such
    tables, so their content is overwritten with no rows.
    """
    name = f"`{database}`.`{table}`"
    spark.createDataFrame([], spark.table(name).schema).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
