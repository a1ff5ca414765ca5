"""Running filing counts per unit and filing quarter, kept current as filings
arrive.

Filings are read as a file stream (new files in a landing folder, oldest
first) and counted per crediting unit (null is its own group) and calendar
quarter of the filing date. There is no watermark: a filing recorded years
after its date still updates its old quarter, and the state stays small (one
count per unit and quarter).

Every micro-batch's updated counts are upserted into a table keyed by unit and
quarter. The table is a log partitioned by batch id: a batch replayed after a
failure overwrites its own partition, and readers take each key's count from
its latest batch. With the checkpoint, a restart neither loses nor
double-counts a filing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterbook.period import quarter_label
from quarterbook.sources.inputs import FILINGS

BATCH_COLUMN = "batch_id"


def quarter_counts(filings: DataFrame) -> DataFrame:
    """Filings per (unit, yyyyQn of data_pedido); undated filings are left out."""
    return (filings.where(F.col("data_pedido").isNotNull())
            .groupBy("unidade_embrapii", quarter_label(F.col("data_pedido")).alias("quarter"))
            .agg(F.count(F.lit(1)).alias("filings")))


def upsert_batch(table_dir: str):
    """foreachBatch function writing a batch's updated rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COLUMN}={batch_id}"))

    return write


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: each (unit, quarter)'s count from its latest batch."""
    log = spark.read.schema(f"unidade_embrapii string, quarter string, filings long, {BATCH_COLUMN} long") \
        .parquet(table_dir)
    latest = log.groupBy("unidade_embrapii", "quarter").agg(
        F.max(F.struct(BATCH_COLUMN, "filings"))["filings"].alias("filings"))
    return latest


def start_filings_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Starts the stream over ``landing_dir`` (a folder or glob of landed files); with ``available_now`` it processes
    every file present, in micro-batches of ``files_per_trigger`` files, then stops."""
    stream = (spark.readStream.schema(FILINGS).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))
    writer = (quarter_counts(stream).writeStream.outputMode("update")
              .foreachBatch(upsert_batch(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """Processes every landed file (resuming from the checkpoint) and returns
    the keyed table."""
    query = start_filings_stream(spark, landing_dir, table_dir, checkpoint_dir, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_counts(spark, table_dir)

