"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: the text it should contribute over the text
it has. A document is then repeated a Poisson number of times with that mean,
found by inverting the distribution at a number hashed from the seed and the
document, so the same document always gets the same count, wherever and however
often its task runs. The copies are dealt out by a second hash and ordered by it,
which shuffles the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regspark.operators.sizing import broadcast_if_small

MOST_BROADCAST_SOURCES = 100_000


def source_rates(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.5,
                 total_chars: int | None = None) -> DataFrame:
    """``source, rate``: the mean number of copies of each source's documents.

    ``weights`` (source, weight) gives the targets; sources it lacks, or gives
    no positive weight, are left out of the mix. Without it a source weighs its
    size to the power ``smoothing``. The mix has ``total_chars`` characters on
    average, by default as many as the documents.
    """
    sizes = docs.groupBy("source").agg(
        F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("double").alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        given = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    weighed = weighed.withColumn("weight", F.when((F.col("size") > 0) & (F.col("weight") > 0), F.col("weight"))
                                 .otherwise(0.0))
    sums = weighed.agg(F.sum("weight").alias("weights"), F.sum("size").alias("sizes"))
    total = F.lit(float(total_chars)) if total_chars is not None else F.col("sizes")
    rate = total * F.col("weight") / F.col("weights") / F.col("size")
    # The sums are a single row.
    return weighed.join(F.broadcast(sums)).select(
        "source", F.when(F.col("weight") > 0, rate).otherwise(0.0).alias("rate"))


def poisson_table(rate: Column) -> Column:
    """Chances of at most 0, 1, 2, ... copies, up to where the rest is beyond a double's reach."""
    steps = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int"))

    def add(state: Column, i: Column) -> Column:
        log_p = state["log_p"] + F.ln(rate / i)
        at_most = F.element_at(state["table"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.concat(state["table"], F.array(at_most)).alias("table"))

    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("table"))
    return F.when(rate > 0, F.aggregate(steps, start, add, lambda s: s["table"])).otherwise(F.array(F.lit(1.0)))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """The columns of ``docs`` and ``copy`` (1, 2, ...): every document as often as its source's rate gives.

    Rows of a null source follow the rate of that source. Rows that repeat one
    id and text get the same count. A column named ``copy`` is replaced.
    """
    names = [c for c in docs.columns if c != "copy"]
    tables = broadcast_if_small(rates.select(F.col("source").alias("_source"), poisson_table(F.col("rate"))
                                             .alias("_table")), MOST_BROADCAST_SOURCES)
    even = (F.xxhash64(F.lit(seed), "doc_id", "text").cast("double") + 2.0**63) / 2.0**64
    copies = F.size(F.filter("_table", lambda c: c < F.col("_even")))
    return (docs.select(*names).withColumn("_even", even)
            .join(tables, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copies", copies)
            .select(*names, F.explode(F.when(F.col("_copies") > 0, F.sequence(F.lit(1), F.col("_copies"))))
                    .alias("copy"))
            .withColumn("_order", F.xxhash64(F.lit(seed + 1), "doc_id", "copy", "text"))
            .repartition("_order").sortWithinPartitions("_order").drop("_order"))
