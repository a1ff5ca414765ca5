"""Listings of storage folders: what is there to fetch.

Spark's own file sources leave out empty files and those whose names begin with ``_`` or
``.``. This listing asks the storage itself, through the same Hadoop client that Spark
reads with, so it works for any address that Spark can read. The client's ``stat`` command
writes what it finds to the shared folder, and Spark reads it from there: of the files
nothing passes through Python, and no file is opened. The folders of a level are listed
in parallel.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import set_field
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.session import run_dir

# Folders listed at once, and the most of them whose entries go into one file.
THREADS = 16
PIECE = 50_000
# Names hold no slashes, so two of them end an entry safely, whatever else is in a name.
ENTRY, END = "%Y/%b/%F/", "//\n"


class ListingError(OSError):
    """The storage couldn't list a folder."""


def storage_manifest(spark: SparkSession, location: str) -> DataFrame:
    """``folder, file_name, file_size, time_last_modified`` of every file below ``location``.

    ``folder`` is the way from ``location`` to the file's folder, empty for files that lie
    in it directly. Folders are no rows. A location that doesn't exist raises.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    storage = hadoop.Path(location).getFileSystem(conf)
    base = storage.getFileStatus(hadoop.Path(location)).getPath().toString().rstrip("/")
    stored, levels = run_dir(spark, "listing"), 0

    def entries(path: str) -> DataFrame:
        parts = F.split("value", "/", 4)
        return spark.read.text(path, lineSep=END).select(
            parts[0].cast("long").alias("modified"), parts[1].cast("long").alias("file_size"), (parts[2] == "directory").alias("is_folder"),
            F.regexp_extract(parts[3], r"(?s)^(.*)/", 1).alias("folder"), F.substring_index(parts[3], "/", -1).alias("file_name"))

    def look_into(folders: list[str], target: str) -> None:
        """Writes an entry to ``target`` for all that lies in the folders."""
        path = hadoop.Path(target)
        out = spark._jvm.java.io.PrintStream(path.getFileSystem(conf).create(path), False, "UTF-8")
        try:
            for folder in folders:
                list_folder(folder, out)
        finally:
            out.close()
        if out.checkError():
            raise ListingError(f"{target} couldn't be written")

    def list_folder(folder: str, out) -> None:
        commands = hadoop.shell.CommandFactory(conf)
        hadoop.shell.FsCommand.registerCommands(commands)
        stat, told = commands.getInstance("-stat"), spark._jvm.java.io.ByteArrayOutputStream()
        set_field(stat, "out", out)
        set_field(stat, "err", spark._jvm.java.io.PrintStream(told))
        path = f"{base}/{folder}" if folder else base
        arguments = spark.sparkContext._gateway.new_array(spark._jvm.java.lang.String, 2)
        arguments[0] = ENTRY + folder.replace("%", "%%") + "/%n//"
        arguments[1] = re.sub(r"([\\*?\[\]{}])", r"\\\1", path) + "/*"
        # The command also fails for a folder that is empty.
        if stat.run(arguments) and storage.listStatusIterator(hadoop.Path(path)).hasNext():
            raise ListingError(told.toString())

    level = [""]
    with ThreadPoolExecutor(THREADS) as pool:
        while level:
            size = min(PIECE, -(-len(level) // THREADS))
            pieces = [level[at : at + size] for at in range(0, len(level), size)]
            list(pool.map(look_into, pieces, [f"{stored}/{levels}/{number}" for number in range(len(pieces))]))
            found = entries(f"{stored}/{levels}").where("is_folder")
            level = [f"{r.folder}/{r.file_name}".lstrip("/") for r in found.select("folder", "file_name").collect()]
            levels += 1
    return entries(f"{stored}/*").where(~F.col("is_folder")).select(
        "folder", "file_name", "file_size", F.timestamp_millis("modified").alias("time_last_modified"))
