"""Distinct addresses over any period, from one stored summary a month.

A month's summary is a HyperLogLog sketch of all addresses that its snapshots list.
Sketches merge, so every period is answered from the months in it, without reading a
line again, and an address listed in several months counts once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regspark.operators.sizing import broadcast_if_small, written_copy

# Two to this power registers: a standard error of 0.4 percent in 64 KB a month.
REGISTERS_LOG2 = 16


def add_to_monthly_summaries(parsed: DataFrame, files: DataFrame, folder: str) -> None:
    """Bring the summaries of the months that ``parsed`` rows belong to up to date.

    Rows whose file has no snapshot date are left out. Summaries of other months stay
    as they are, and rows that were added before change nothing.
    """
    months = broadcast_if_small(files.where("snapshot_date is not null").dropDuplicates(["file_id"])
                                .select("file_id", F.trunc("snapshot_date", "month").alias("month")))
    added = (parsed.join(months, "file_id").groupBy("month")
             .agg(F.hll_sketch_agg("address", REGISTERS_LOG2).alias("addresses")))
    added = written_copy(added, "month-summaries")
    try:
        stored = read_monthly_summaries(parsed.sparkSession, folder)
        merged = (stored.join(F.broadcast(added.select("month")), "month", "left_semi").unionByName(added)
                  .groupBy("month").agg(F.hll_union_agg("addresses").alias("addresses")))
        added = written_copy(merged, "month-summaries")
    except AnalysisException:  # the first summaries
        pass
    (added.repartition("month").write.partitionBy("month").option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").parquet(folder))


def read_monthly_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("addresses binary, month date").parquet(folder)


def distinct_addresses_by_period(summaries: DataFrame) -> DataFrame:
    """``first_month, last_month, est_addresses`` for every period from one month to the same or a later one."""
    firsts = broadcast_if_small(summaries.select(F.col("month").alias("first_month")))
    upto = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (summaries.join(firsts, F.col("first_month") <= F.col("month"))
            .select("first_month", F.col("month").alias("last_month"),
                    F.hll_sketch_estimate(F.hll_union_agg("addresses").over(upto)).cast("double").alias("est_addresses")))
