"""Keeping the quarterly unit indicator history current as bridge rows and
filings arrive, instead of recomputing every quarter.

One Structured Streaming query reads the union of two file streams (bridge
rows in source-row order, filings in recording order). Each micro-batch:

1. stores its rows by unit bucket: a filing under its crediting unit, a bridge row
   under every unit that its project's portfolio rows name (one folder per batch
   id, so a replayed batch overwrites its own rows);
2. finds the touched cells: for a bridge row, every unit its project's
   portfolio rows name, from the project's first contract quarter on; for a
   filing, its crediting unit from the first quarter whose cut-off it falls
   under;
3. adds the changes that its rows make to the units' projects, values, companies
   and filings per quarter (:class:`UnitChanges`), and sums up the touched units' changes;
4. writes, for exactly the touched (quarter, unit) cells, the new rows or a
   deletion marker to an upsert log under the batch id.

The history is the latest batch's row per (dt_ref, unit), deletions removed.
A filing that arrives before any project of its unit is kept and counts as
soon as that unit's first project arrives, because that batch recomputes the
unit from all filings seen. Restarting resumes from the checkpoint: the first batch that
touches a bucket reads its earlier arrivals once, later ones only add to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarterbook.period import Period
from quarterbook.plans.reports import parsed_projects, projects_as_of
from quarterbook.plans.series import (
    MEASURE_TYPES,
    OUTPUT_TYPES,
    SERIES_COLUMNS,
    SERIES_FIRST,
    SERIES_LAST,
    company_events,
    filed_per_quarter,
    filing_events,
    project_events,
    project_versions,
    quarter_index,
    running_series,
)
from quarterbook.session import run_concurrently, run_dir
from quarterbook.sinks.catalog import ensure_database, store_in_buckets
from quarterbook.sources.inputs import BRIDGE, FILINGS, Inputs

# Folders that stored arrivals are dealt into by their units. Bridge rows of projects
# that no unit is known for wait in a bucket of their own, which every batch reads.
BUCKETS = 64
WAITING = -1

ARRIVALS_SCHEMA = ("kind string, codigo_projeto string, cnpj string, _row long, unidade_embrapii string, "
                   "data_pedido timestamp_ntz, data_registro timestamp_ntz")

STORED_SCHEMA = ARRIVALS_SCHEMA + ", buckets array<int>, bucket int"
STORED_COLUMNS = ("kind", "codigo_projeto", "cnpj", "unidade_embrapii", "data_pedido")


def arrivals(bridge: DataFrame, filings: DataFrame) -> DataFrame:
    """Bridge rows and filings as one frame of arrivals tagged by kind."""
    b = bridge.select(F.lit("bridge").alias("kind"), "codigo_projeto", "cnpj", "_row",
                      F.lit(None).cast("string").alias("unidade_embrapii"),
                      F.lit(None).cast("timestamp_ntz").alias("data_pedido"),
                      F.lit(None).cast("timestamp_ntz").alias("data_registro"))
    f = filings.select(F.lit("filing").alias("kind"), "codigo_projeto",
                       F.lit(None).cast("string").alias("cnpj"), F.lit(None).cast("long").alias("_row"),
                       "unidade_embrapii", "data_pedido", "data_registro")
    return b.unionByName(f)


def _filing_cutoff_quarter(first: Period) -> F.Column:
    ts = F.col("data_pedido")
    q = quarter_index(ts, first)
    last_midnight = F.last_day(F.add_months(F.trunc(ts, "quarter"), 2)).cast("timestamp_ntz")
    return F.greatest(F.when(ts <= last_midnight, q).otherwise(q + 1), F.lit(0))


def touched_cells(static: Inputs, new: DataFrame, first: Period) -> DataFrame:
    """(unit, from_q): units whose series may change from quarter ``from_q`` on."""
    projects = parsed_projects(static).where(F.col("data_contrato").isNotNull())
    codes = new.where(F.col("kind") == "bridge").select(F.col("codigo_projeto").alias("_c")).distinct()
    by_projects = (projects.join(codes, F.col("codigo_projeto") == F.col("_c"), "left_semi")
                   .groupBy("codigo_projeto")
                   .agg(F.min(F.greatest(quarter_index(F.col("data_contrato"), first), F.lit(0))).alias("from_q"),
                        F.collect_set("unidade_embrapii").alias("units"))
                   .select(F.explode("units").alias("unit"), "from_q"))
    by_filings = (new.where((F.col("kind") == "filing") & F.col("unidade_embrapii").isNotNull()
                            & F.col("data_pedido").isNotNull())
                  .select(F.col("unidade_embrapii").alias("unit"), _filing_cutoff_quarter(first).alias("from_q")))
    return by_projects.unionByName(by_filings).groupBy("unit").agg(F.min("from_q").alias("from_q"))


def unit_bucket(unit: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(unit), F.lit(BUCKETS)).cast("int")


def store_arrivals(static: Inputs, batch: DataFrame, state_dir: str, batch_id: int) -> DataFrame:
    """Stores a batch's rows by unit bucket and returns them.

    A row lies in each bucket of ``buckets``, all those of its units.
    """
    named = static.portfolio.where(F.col("unidade_embrapii").isNotNull())
    codes = batch.where(F.col("kind") == "bridge").select(F.col("codigo_projeto").alias("_c")).distinct()
    of_project = named.join(codes, F.col("codigo_projeto") == F.col("_c"), "left_semi").groupBy(
        F.col("codigo_projeto").alias("_code")).agg(F.collect_set(unit_bucket(F.col("unidade_embrapii"))).alias("_buckets"))
    own = F.when(F.col("kind") == "filing", F.array(unit_bucket(F.col("unidade_embrapii"))))
    placed = batch.join(of_project, (F.col("codigo_projeto") == F.col("_code")) & (F.col("kind") == "bridge"), "left").withColumn(
        "buckets", F.coalesce(own, "_buckets", F.array(F.lit(WAITING)))).drop("_code", "_buckets")
    path = f"{state_dir}/arrivals/batch_id={batch_id}"
    (placed.withColumn("bucket", F.explode("buckets")).repartition("kind", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))
    stored = batch.sparkSession.read.schema(STORED_SCHEMA).parquet(path)
    return stored.where(F.col("bucket") == F.array_min("buckets"))


def arrivals_of(spark: SparkSession, state_dir: str, batch_id: int, buckets: list[int]) -> DataFrame:
    """Each row stored in the buckets up to this batch, once. Other buckets' files aren't read."""
    wanted = F.array(*[F.lit(b) for b in (*buckets, WAITING)])
    stored = spark.read.schema(STORED_SCHEMA + ", batch_id long").parquet(f"{state_dir}/arrivals")
    return stored.where(F.col("bucket").isin(*buckets, WAITING) & (F.col("batch_id") <= batch_id)
                        & (F.col("bucket") == F.array_min(F.array_intersect("buckets", wanted))))


class UnitChanges:
    """What the units' series add up from, kept while one start of the job lasts.

    A project's figures per quarter follow from the portfolio alone, so they are worked out
    once. A batch then adds those of projects that had no bridge row before, and the
    difference that its companies make to the distinct ones of their units. So it costs
    what its own rows cost, however many came before.
    """

    def __init__(self, static: Inputs, first: Period, last: Period):
        self.spark, self.first = static.portfolio.sparkSession, first
        self.n = len(Period.quarters(first.dt_ref, last.dt_ref))
        self.root = run_dir(self.spark, "unit_changes")
        self.database = f"unit_changes_{self.root.rsplit('/', 1)[1][:12]}"
        ensure_database(self.spark, self.database, self.root)
        self.static = static.replace(portfolio=self._in_buckets("portfolio", static.portfolio.select(
            "codigo_projeto", "unidade_embrapii", "data_contrato", "data_termino",
            "valor_embrapii", "valor_empresa", "valor_unidade_embrapii", "valor_sebrae")))
        # Every bridge row of a project pairs with all its portfolio rows, so one made-up row gives its versions.
        projects = projects_as_of(self.static, None).withColumns({"_row": F.lit(0), "cnpj": F.lit(None).cast("string")})
        self.versions = self._in_buckets("versions", project_versions(
            projects, parsed_projects(self.static), first, self.n).where(F.col("unit").isNotNull()).drop("companies", "uf", "report_date"))
        self.buckets: set[int] = set()
        self.batches: list[int] = []

    def _in_buckets(self, name: str, df: DataFrame) -> DataFrame:
        return store_in_buckets(df, self.database, name, "codigo_projeto", self.root)

    def _stored(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Stores a batch's part of ``name`` and returns it."""
        path = f"{self.root}/{name}/{batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _all(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{name}/{b}" for b in self.batches])

    def add(self, new: DataFrame, state_dir: str, batch_id: int, buckets: list[int]) -> DataFrame:
        """Adds a batch's rows, which touch the units of ``buckets``, and returns the series of these units."""
        unread = sorted(set(buckets) - self.buckets)
        rows = new.select(*STORED_COLUMNS, F.lit(False).alias("_unread"))
        if unread:
            rows = rows.unionByName(arrivals_of(self.spark, state_dir, batch_id, unread).select(*STORED_COLUMNS, F.lit(True).alias("_unread")))
        # A unit takes all arrivals when its bucket is first read, and then those of each batch.
        its_own = unit_bucket(F.col("unit")).isin(unread) == F.col("_unread")
        pairs = rows.where(F.col("kind") == "bridge").select(F.col("codigo_projeto").alias("_c"), "cnpj", "_unread").distinct()
        listed = self._stored("listed", self.versions.join(pairs, F.col("codigo_projeto") == F.col("_c")).where(its_own).drop("_c", "_unread"), batch_id)
        before = self._all("listed", listed.schema) if self.batches else listed.where(F.lit(False))

        counted = before.select("codigo_projeto", "unit", "start").distinct()
        projects = listed.drop("cnpj").distinct().join(counted, ["codigo_projeto", "unit", "start"], "left_anti")
        companies = listed.where(F.col("cnpj").isNotNull()).select("unit", "cnpj", "start", "end", "report_q")
        known = before.select(*companies.columns).join(companies.select("unit", "cnpj"), ["unit", "cnpj"], "left_semi")
        taken_back = company_events(known, "unit", self.n).select("unit", "q", *[(-F.col(m)).alias(m) for m in MEASURE_TYPES])
        events = (project_events(projects, "unit", self.n).unionByName(company_events(companies.unionByName(known), "unit", self.n))
                  .unionByName(taken_back))
        changes = events.groupBy("unit", "q").agg(*[F.sum(m).cast(OUTPUT_TYPES[m]).alias(m) for m in MEASURE_TYPES])
        filings = rows.where(F.col("kind") == "filing").withColumn("unit", F.col("unidade_embrapii")).where(its_own)
        filed = filed_per_quarter(filings, self.first, self.n)
        run_concurrently(lambda part: self._stored(*part, batch_id), [("changes", changes), ("filed", filed)])
        self.buckets.update(unread)
        self.batches.append(batch_id)

        def of_touched(name: str, schema: StructType) -> DataFrame:
            return self._all(name, schema).where(unit_bucket(F.col("unit")).isin(buckets))

        seen = of_touched("changes", changes.schema)
        first_q = seen.groupBy("unit").agg(F.min("q").alias("q0"))
        return running_series(seen.unionByName(filing_events(of_touched("filed", filed.schema), first_q)),
                              seen.select("unit", F.col("q").alias("start")), "unit", self.first, self.n)


def touched_rows(series: DataFrame, touched: DataFrame, first: Period, n: int) -> DataFrame:
    """Series rows and deletion markers for exactly the touched cells."""
    series = series.withColumn("_q", quarter_index(F.to_date(F.concat(F.col("dt_ref"), F.lit("01")), "yyyyMMdd"), first))
    cells = touched.where(F.col("from_q") < n).select("unit", F.explode(F.sequence(F.col("from_q"), F.lit(n - 1))).alias("_q"))
    return (cells.join(series, ["unit", "_q"], "left")
            .select(F.coalesce(F.col("dt_ref"), _label(F.col("_q"), first)).alias("dt_ref"), "unit",
                    *[c for c in SERIES_COLUMNS[2:]], F.col("projects").isNull().alias("deleted")))


def _label(q: F.Column, first: Period) -> F.Column:
    from quarterbook.plans.series import quarter_dt_ref

    return quarter_dt_ref(q, first)


def process_batch(static: Inputs, state_dir: str, first: Period, last: Period):
    """foreachBatch function applying one micro-batch of arrivals."""
    started: list[UnitChanges] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not started:
            started.append(UnitChanges(static, first, last))
        changes = started[0]
        new = store_arrivals(changes.static, batch, state_dir, batch_id)
        touched = touched_cells(changes.static, new, first).checkpoint()
        buckets = [r.b for r in touched.select(unit_bucket(F.col("unit")).alias("b")).distinct().collect()]
        series = changes.add(new, state_dir, batch_id, buckets)
        rows = touched_rows(series, touched, first, changes.n)
        rows.write.mode("overwrite").parquet(f"{state_dir}/history/batch_id={batch_id}")

    return apply


def read_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """The indicator history: per (dt_ref, unit) the latest batch's row, deletions removed."""
    from quarterbook.plans.series import SERIES_SCHEMA

    log = spark.read.schema(SERIES_SCHEMA + ", deleted boolean, batch_id long").parquet(f"{state_dir}/history")
    latest = log.groupBy("dt_ref", "unit").agg(
        F.max(F.struct("batch_id", *[c for c in SERIES_COLUMNS[2:]], "deleted")).alias("r"))
    return latest.where(~F.col("r.deleted")).select(
        "dt_ref", "unit", *[F.col(f"r.{c}").alias(c) for c in SERIES_COLUMNS[2:]])


def start_incremental_indicators(spark: SparkSession, static: Inputs, bridge_dir: str, filings_dir: str,
                                 state_dir: str, checkpoint_dir: str, files_per_trigger: int = 1,
                                 first: str = SERIES_FIRST, last: str = SERIES_LAST) -> StreamingQuery:
    """Starts the incremental job over every file landed so far (then stops)."""
    b = spark.readStream.schema(BRIDGE).option("maxFilesPerTrigger", files_per_trigger).parquet(bridge_dir)
    f = spark.readStream.schema(FILINGS).option("maxFilesPerTrigger", files_per_trigger).parquet(filings_dir)
    return (arrivals(b, f).writeStream
            .foreachBatch(process_batch(static, state_dir, Period.of(first), Period.of(last)))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start())


def run_incremental_indicators(spark: SparkSession, static: Inputs, bridge_dir: str, filings_dir: str,
                               state_dir: str, checkpoint_dir: str, files_per_trigger: int = 1) -> DataFrame:
    query = start_incremental_indicators(spark, static, bridge_dir, filings_dir, state_dir, checkpoint_dir,
                                         files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_history(spark, state_dir)
