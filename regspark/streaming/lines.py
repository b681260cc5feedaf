"""Deciding which arriving lines are data lines, whatever order they arrive in.

A file's header is its first non-empty line, so a line is a data line exactly
when a non-empty line with a smaller number exists in the same file. Once such
a line has arrived the decision is final. Per file only one line can still be
undecided: the smallest non-empty line seen so far, which is the header unless
a smaller line turns up later. That pending line is the whole per-file state.

The state lives in a folder of parquet versions, one per micro-batch
(``<state>/batch=<id>``). Batch N reads version N-1, decides, and overwrites
version N; a batch replayed after a restart reads the same input version and
writes the same output, so nothing is lost or counted twice. A pending line
numbered 1 is the header for good; its file moves to an append-only set
(``<state>/final/batch=<id>``, one id pair per file) that later batches read
but never rewrite.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regspark.operators.sizing import broadcast_if_small

STATE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])


def state_path(state_root: str, batch_id: int) -> str:
    return f"{state_root.rstrip('/')}/batch={batch_id}"


def read_state(spark: SparkSession, state_root: str, batch_id: int) -> DataFrame:
    """Pending lines after ``batch_id`` (empty before the first batch)."""
    if batch_id < 0:
        return spark.createDataFrame([], STATE_SCHEMA)
    try:
        return spark.read.schema(STATE_SCHEMA).parquet(state_path(state_root, batch_id))
    except AnalysisException:
        return spark.createDataFrame([], STATE_SCHEMA)


FINAL_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("header_line_no", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def read_final_headers(spark: SparkSession, state_root: str, batch_id: int) -> DataFrame:
    """Files whose header became final in batches before ``batch_id``."""
    try:
        finals = spark.read.schema(FINAL_SCHEMA).parquet(f"{state_root.rstrip('/')}/final")
    except AnalysisException:
        return spark.createDataFrame([], FINAL_SCHEMA).drop("batch")
    return finals.where(F.col("batch") < batch_id).select("file_id", "header_line_no")


def decide_batch(batch: DataFrame, state_root: str, batch_id: int) -> DataFrame:
    """Data lines decided by this batch; writes the new pending state.

    Returns ``file_id, line_no, raw`` for every line known to follow a
    non-empty line of its file, among the pending lines and the new ones.
    A pending line numbered 1 can never be preceded, so it is the header for
    good: such files move to an append-only set (``final/batch=N``), written
    once, and only files still waiting for an earlier line stay in the state
    that each batch rewrites. A micro-batch can be read again from its
    source, so only the per-file minimum and its line are materialised.
    """
    spark = batch.sparkSession
    arrived = batch.select("file_id", "line_no", "raw").where(F.length("raw") > 0)
    finals = broadcast_if_small(read_final_headers(spark, state_root, batch_id))
    waiting = read_state(spark, state_root, batch_id - 1)
    candidates = waiting.unionByName(arrived.join(finals, "file_id", "left_anti"))
    smallest = candidates.groupBy("file_id").agg(F.min("line_no").alias("header_line_no"))
    smallest = smallest.checkpoint(eager=True)
    pending = (candidates.join(broadcast_if_small(smallest), "file_id")
               .where(F.col("line_no") == F.col("header_line_no")).select("file_id", "line_no", "raw"))
    pending = pending.checkpoint(eager=True)
    (pending.where(F.col("line_no") == 1)
     .select("file_id", F.col("line_no").alias("header_line_no"))
     .write.mode("overwrite").parquet(f"{state_root.rstrip('/')}/final/batch={batch_id}"))
    pending.where(F.col("line_no") > 1).write.mode("overwrite").parquet(state_path(state_root, batch_id))
    # A file is either final or still open, so one pass over the lines serves both.
    headers = broadcast_if_small(finals.unionByName(smallest))
    return (waiting.unionByName(arrived).join(headers, "file_id")
            .where(F.col("line_no") > F.col("header_line_no")).select("file_id", "line_no", "raw"))
