"""Mixing sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the tokens its source has sent up to and
including it, in shuffled order, divided by the source's weight. Sorting all
documents by finish time and cutting at the total budget gives each source its
share. A source smaller than its share is read again, up to ``MAX_PASSES`` times;
what it still lacks goes to the others by weight, since they simply last longer.

Running totals over millions of rows are taken in range-sorted partitions, so a
source holding a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarterbook.llm.text import read_corpus

MAX_PASSES = 3
WEIGHTS = (5.0, 2.0, 1.0)
WORD = r"[^\x20\x09-\x0D]+"


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all rows up to each, in the given total order.

    Rows are range-sorted over partitions once and written; each partition's sum
    shifts the next ones. Only one number for each partition is gathered.
    """
    keys = [c.alias(f"_k{k}") for k, c in enumerate(order)]
    by = [f"_k{k}" for k in range(len(keys))]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.select("*", *keys).repartitionByRange(parts, *by)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    sums = placed.groupBy("_part").agg(F.sum(value).alias("_sum"))
    shift = F.sum("_sum").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = sums.select("_part", F.coalesce(shift, F.lit(0)).alias("_shift"))
    inside = F.sum(value).over(Window.partitionBy("_part").orderBy(*by).rowsBetween(Window.unboundedPreceding, 0))
    return (placed.withColumn("_inside", inside).join(F.broadcast(shifts), "_part")
            .withColumn(name, F.col("_inside") + F.col("_shift")).drop("_part", "_inside", "_shift", *by))


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Adds ``target`` to ``source, weight, source_size`` rows.

    The targets add up to all tokens, follow the weights, and stop at
    ``max_passes`` times a source's size. All sources reach them at one level of
    virtual time. With sources in the order in which they run dry, that level is the
    largest that any number of dry sources asks for.
    """
    limits = sizes.withColumn("limit", F.col("source_size") * max_passes).withColumn("dry_at", F.col("limit") / F.col("weight"))
    order = [F.col("dry_at"), F.col("source")]
    filled = running_total(limits, order, "limit", "limits")
    filled = running_total(filled, order, "weight", "weights")
    total = sizes.agg(F.sum("source_size").alias("budget"), F.sum("weight").alias("weights")).first()
    if total.budget is None:
        return limits.select("source", "weight", "source_size", F.lit(0.0).alias("target"))
    left = total.weights - F.col("weights") + F.col("weight")
    asked = F.when(left > 1e-9, (total.budget - F.col("limits") + F.col("limit")) / left)
    level = filled.agg(F.max(asked)).first()[0]
    return limits.select("source", "weight", "source_size",
                         F.least(F.col("limit").cast("double"), F.col("weight") * level).alias("target"))


def rank_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Adds ``weight`` to each source: the weights repeat over the sources by name, null last."""
    ranked = running_total(sizes.withColumn("_one", F.lit(1)), [F.col("source").isNull(), F.col("source")], "_one", "_rank")
    table = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", F.get(table, ((F.col("_rank") - 1) % len(weights)).cast("int"))).drop("_one", "_rank")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, copies, taken``: one row for each
    row of ``docs`` (``doc_id, source, text``). Null texts have size 0, a null source
    is a source of its own, and documents without words are taken once. Reruns agree.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    shuffled = [F.col("source").isNull(), F.col("source"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")]
    sent = running_total(sized, shuffled, "size", "sent").checkpoint()
    sources = rank_weights(sent.groupBy("source").agg(F.sum("size").alias("source_size"), F.max("sent").alias("last")), weights)
    targets = source_targets(sources.select("source", "weight", "source_size"), max_passes)
    sources = (sources.drop("weight").withColumnRenamed("source_size", "_size").alias("a")
               .join(targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
               .select("b.*", (F.col("last") - F.col("_size")).alias("before")).checkpoint())
    queued = (sent.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
              .select("d.doc_id", "size", "source_size", "target", "weight", (F.col("sent") - F.col("before")).alias("sent"))
              .checkpoint())
    # One row for each pass over a document; the sorted queue is cut where the budget is used up.
    finish = lambda n: (F.col("sent") + n * F.col("source_size")) / F.col("weight")
    copies = queued.where("size > 0").select("doc_id", "size", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))).alias("pass"),
                                             "sent", "source_size", "weight").withColumn("finish", finish(F.col("pass")))
    budget = queued.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    queue = running_total(copies, [F.col("finish"), F.col("doc_id"), F.col("pass")], "size", "used")
    cut = (queue.where(F.col("used") <= budget)
           .agg(F.max(F.struct("finish", "doc_id", "pass")).alias("cut")).first().cut)
    if cut is None:
        taken = F.when(F.col("size") > 0, 0).otherwise(1)
    else:
        within = lambda n: (finish(F.lit(n)) < cut.finish) | (
            (finish(F.lit(n)) == cut.finish) & (F.struct("doc_id", F.lit(n).alias("pass")) <= F.struct(
                F.lit(cut.doc_id).alias("doc_id"), F.lit(cut["pass"]).alias("pass"))))
        taken = F.when(F.col("size") == 0, 1).otherwise(sum(within(n).cast("int") for n in range(max_passes)))
    return queued.withColumn("copies", taken).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document of ``docs``, with all its columns, as often as it is taken."""
    counts = mix(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    chosen = docs.alias("d").join(counts.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))).where("m.copies > 0")
    return chosen.select("d.*", F.explode(F.sequence(F.lit(1), F.col("m.copies"))).alias("_copy")).drop("_copy")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Query: the words that a mix of all documents takes from each."""
    return mix(read_corpus(spark, folder)).select(
        "doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"))
