"""Streaming loads and running counts, exactly once across restarts.

Sources are parquet folders read with Structured Streaming; each micro-batch is
handled in ``foreachBatch`` with ordinary DataFrame operators. Every output of
batch N goes to a place owned by N (``.../batch=N``, written in overwrite
mode) or is guarded by a check for N's load id, so replaying a batch after a
restart repeats no row. The query's checkpoint records which batches are done.
Running counts are partial aggregates of the batches, merged as their number grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regspark import schemas
from regspark.functions.labels import merge_labels
from regspark.operators import ingest, reports
from regspark.plans.load import append_facts, append_rejects, insert_if_absent, judged_copy, number_judged
from regspark.plans.warehouse import FACILITIES_WITH_LINEAGE, Warehouse, create_tables
from regspark.operators.sizing import broadcast_if_small
from regspark.streaming.lines import decide_batch
from regspark.streaming.running import add_part, read_parts


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet folder as a stream of appended files, optionally filtered by file name."""
    reader = spark.readStream.schema(schemas.nullable(schema))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    """A table of a data folder as a stream, whether it is one file or a folder of part files.

    The last letter is written as a pattern: Spark then accepts a single file too.
    """
    return read_stream(spark, f"{folder}/{table}.parque[t]", schema)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Run ``handler`` on every micro-batch; with ``available_now`` process what exists and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _parts(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _classify(data: DataFrame) -> DataFrame:
    return ingest.classify_lines(ingest.decode_data_lines(data))


# Registry load ---------------------------------------------------------------

def stream_identity(spark: SparkSession, stream_root: str) -> str:
    """The stream's own id, drawn once and stored below its root.

    Batch numbers start at 0 for every stream, so they name a load only together
    with the stream that they belong to.
    """
    path = f"{stream_root}/identity"
    spark.range(1).select(F.lit(uuid.uuid4().hex).alias("id")).write.mode("ignore").parquet(path)
    return spark.read.parquet(path).first()["id"]


def registry_load_handler(warehouse: Warehouse, stream_root: str, prefix: str):
    """foreachBatch handler that loads each batch's decided data lines into ``warehouse``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        data = decide_batch(batch, f"{stream_root}/pending", batch_id)
        judged = judged_copy(data)
        load_id = f"{prefix}-{batch_id}"
        append_rejects(judged, warehouse, load_id)
        facts = warehouse.read("facilities", FACILITIES_WITH_LINEAGE)
        if facts.where(F.col("load_id") == load_id).isEmpty():
            numbered = number_judged(judged, warehouse)
            insert_if_absent(numbered, warehouse)
            append_facts(numbered, warehouse, load_id)

    return handle


def stream_registry_load(lines: DataFrame, warehouse: Warehouse, stream_root: str,
                         available_now: bool = True) -> StreamingQuery:
    """Load arriving registry lines continuously into the warehouse tables."""
    create_tables(warehouse)
    handler = registry_load_handler(
        warehouse, stream_root, f"stream-{stream_identity(warehouse.spark, stream_root)}")
    return run_batches(lines, handler, f"{stream_root}/checkpoint", available_now)


def stream_loaded_rows(warehouse: Warehouse, prefix: str = "stream") -> DataFrame:
    """Rows loaded so far by streams, or by the one whose load ids start with ``prefix``: ``file_id, line_no, object_id, name, region, address, date, region_id``."""
    rows = warehouse.read("facilities", FACILITIES_WITH_LINEAGE)
    return rows.where(F.col("load_id").startswith(prefix + "-")).select(
        "file_id", "line_no", "object_id", "name", "region", "address", "date", "region_id")


# Running counts over arriving lines --------------------------------------------

REGION_PARTS = T.StructType([T.StructField("region", T.StringType()),
                             T.StructField("lines", T.LongType())])
OUTCOME_PARTS = T.StructType([T.StructField("file_id", T.LongType()),
                              T.StructField("reason", T.StringType()),
                              T.StructField("lines", T.LongType())])


def _sum_lines(parts: DataFrame) -> DataFrame:
    keys = [c for c in parts.columns if c != "lines"]
    return parts.groupBy(*keys).agg(F.sum("lines").cast("long").alias("lines"))


def line_counts_handler(stream_root: str, regions: bool = True, outcomes: bool = True):
    """foreachBatch handler writing per-batch partial counts of regions and outcomes."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        data = decide_batch(batch, f"{stream_root}/pending", batch_id)
        classified = _classify(data)
        if regions and outcomes:
            classified = classified.checkpoint(eager=True)
        if regions:
            parsed = ingest.clean_rows(ingest.project_fields(classified))
            add_part(parsed.groupBy("region").agg(F.count(F.lit(1)).alias("lines")),
                     f"{stream_root}/regions", batch_id, _sum_lines)
        if outcomes:
            add_part(classified.groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("lines")),
                     f"{stream_root}/outcomes", batch_id, _sum_lines)

    return handle


def stream_line_counts(lines: DataFrame, stream_root: str, available_now: bool = True,
                       regions: bool = True, outcomes: bool = True) -> StreamingQuery:
    """Keep running region and outcome counts of the arriving line stream."""
    handler = line_counts_handler(stream_root, regions, outcomes)
    return run_batches(lines, handler, f"{stream_root}/checkpoint", available_now)


def current_region_counts(spark: SparkSession, stream_root: str) -> DataFrame:
    """Accepted lines per region over every batch processed so far."""
    return _sum_lines(read_parts(spark, f"{stream_root}/regions", REGION_PARTS))


def current_outcome_counts(spark: SparkSession, stream_root: str) -> DataFrame:
    """Data lines per file and outcome over every batch processed so far."""
    return _sum_lines(read_parts(spark, f"{stream_root}/outcomes", OUTCOME_PARTS))


# Merged histogram over arriving facts -------------------------------------------

def stream_merged_histogram(facts: DataFrame, dim: DataFrame, stream_root: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the merged histogram current as facility rows arrive.

    The stream counts names per region id in Spark's state store (one row per
    id); each trigger joins the complete per-id counts to the fixed regions,
    merges labels, ranks them and writes the histogram as that of its batch, so a
    reader finds the one before until the new one is there.
    """
    per_id = (facts.where(F.col("region_id").isNotNull())
              .groupBy("region_id").agg(F.count("name").alias("count")))
    out = f"{stream_root}/histogram"

    def handle(counts: DataFrame, batch_id: int) -> None:
        labelled = (counts.join(broadcast_if_small(dim.select("region_id", "region")), "region_id")
                    .select(merge_labels("region").alias("label"), "count")
                    .groupBy("label").agg(F.sum("count").cast("long").alias("value")))
        ranked = reports.sort_by_count(labelled, label="label", value="value")
        ranked.select("rank", F.col("label").alias("category"), "value").write.mode(
            "overwrite").parquet(f"{out}/batch={batch_id}")

    writer = (per_id.writeStream.outputMode("complete").foreachBatch(handle)
              .option("checkpointLocation", f"{stream_root}/checkpoint"))
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="30 seconds")).start()
    if available_now:
        query.awaitTermination()
    return query


HISTOGRAM = T.StructType([
    T.StructField("rank", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("value", T.LongType()), T.StructField("batch", T.LongType())])


def current_histogram(spark: SparkSession, stream_root: str) -> DataFrame:
    """The histogram of the last batch; no rows before the first one."""
    batches = _parts(spark, f"{stream_root}/histogram", HISTOGRAM)
    last = batches.agg(F.max("batch").alias("last")).first()["last"]
    return batches.where(F.col("batch") == F.lit(last).cast("long")).drop("batch")


# Load status over arriving log events --------------------------------------------

RUN_PARTS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("committed", T.BooleanType()), T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("latest_event", T.StringType()),
    T.StructField("latest_key", T.StructType([T.StructField("logged_at", T.TimestampNTZType()),
                                              T.StructField("failed", T.BooleanType())])),
])


def _merge_runs(parts: DataFrame) -> DataFrame:
    return parts.groupBy("file_id", "run_id").agg(
        F.max("committed").alias("committed"), F.min("committed_at").alias("committed_at"),
        F.max_by("latest_event", "latest_key").alias("latest_event"),
        F.max("latest_key").alias("latest_key"))


def stream_load_status(log: DataFrame, stream_root: str, available_now: bool = True) -> StreamingQuery:
    """Fold arriving load-log events into per-run summaries."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        committed = F.col("event") == "committed"
        latest_key = F.struct(F.col("logged_at"), (F.col("event") == "failed").alias("failed"))
        runs = batch.groupBy("file_id", "run_id").agg(
            F.max(committed).alias("committed"),
            F.min(F.when(committed, F.col("logged_at"))).alias("committed_at"),
            F.max_by("event", latest_key).alias("latest_event"),
            F.max(latest_key).alias("latest_key"))
        add_part(runs, f"{stream_root}/runs", batch_id, _merge_runs)

    return run_batches(log, handle, f"{stream_root}/checkpoint", available_now)


def current_load_status(spark: SparkSession, stream_root: str) -> DataFrame:
    """Per logged file: committed, else latest event ('failed' wins a tie); runs counted once."""
    per_run = _merge_runs(read_parts(spark, f"{stream_root}/runs", RUN_PARTS))
    per_file = per_run.groupBy("file_id").agg(
        F.max("committed").alias("committed"), F.min("committed_at").alias("committed_at"),
        F.max_by("latest_event", "latest_key").alias("latest_event"),
        F.count("run_id").alias("attempts"))
    status = F.when(F.col("committed"), F.lit("committed")).otherwise(F.col("latest_event"))
    return per_file.select("file_id", status.alias("status"), "committed_at",
                           F.col("attempts").cast("long"))
