"""Taking in the extracts as the workbooks that people keep them in.

An input's workbooks lie in one folder and are named ``<input>.xlsx`` or
``<input>_<anything>.xlsx``. Each is decoded once, and the rows are stored as the Parquet
extracts that all reports read. Where rows have an order (the bridge's ``_row``), it is
that of the file names, then of the sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.session import run_concurrently
from quarterbook.sources.inputs import REPORT_INPUTS, SCHEMAS, table_path
from quarterbook.sources.workbook import read_workbooks

# More rows than a worksheet holds.
SHEET_ROWS = 1 << 21


class MissingWorkbookError(FileNotFoundError):
    """An input has no workbook."""


def workbook_pattern(name: str) -> str:
    return f"{name}{{,_*}}.[xX][lL][sS][xX]"


def read_input_workbooks(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Input ``name`` from its workbooks in ``location``, under its declared schema.

    Extra sheet columns are ignored. No workbook at all raises now; one that lacks a
    declared column raises when it is read.
    """
    schema = SCHEMAS[name]
    listing = spark.read.format("binaryFile").option("pathGlobFilter", workbook_pattern(name)).load(location)
    files = sorted(r.name for r in listing.select(F.regexp_extract("path", "[^/]*$", 0).alias("name")).collect())
    if not files:
        raise MissingWorkbookError(f"{location} holds no workbook of {name}")
    cells = StructType([f for f in schema.fields if f.name != "_row"])
    rows = read_workbooks(spark, location, cells, workbook_pattern(name), recursive=False)
    if "_row" not in schema.names:
        return rows.select(*schema.names)
    numbers = spark.createDataFrame(list(enumerate(files)), "_number long, _file string")
    return rows.join(F.broadcast(numbers), "_file").withColumn(
        "_row", F.col("_number") * SHEET_ROWS + F.col("_row")).select(*schema.names)


def store_workbooks(spark: SparkSession, location: str, folder: str, names: tuple[str, ...] = REPORT_INPUTS) -> None:
    """Stores the named inputs' workbooks as Parquet extracts in ``folder``, which is new.

    If a workbook or one of its declared columns is missing, this raises, so whatever
    comes after it doesn't begin.
    """
    inputs = {name: read_input_workbooks(spark, location, name) for name in names}
    run_concurrently(lambda name: inputs[name].write.parquet(table_path(folder, name)), list(names))
