"""Streams over lines arriving out of order, across restarts, against the batch results."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regspark import jobs, schemas
from regspark.operators import files, ingest
from regspark.plans import load
from regspark.plans.load import load_registry
from regspark.plans.warehouse import Warehouse
from regspark.streaming import jobs as stream_jobs
from regspark.streaming import running
from regspark.streaming.lines import decide_batch
from tests.conftest import data_root


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def shuffled_chunks(spark):
    """sf0.001 lines cut into chunks in a random order, so headers often arrive late."""
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.001", "registry_lines.parquet"))
    rows = lines.collect()
    random.Random(7).shuffle(rows)
    size = len(rows) // 5 + 1
    return lines, [rows[i:i + size] for i in range(0, len(rows), size)]


def _feed(spark, source, chunk, index):
    spark.createDataFrame(chunk, lines_schema()).coalesce(1).write.parquet(f"{source}/part-{index:03d}")


def lines_schema():
    return schemas.nullable(schemas.REGISTRY_LINES)


def test_batches_are_numbered_in_order_from_one_copy_without_moving_rows_again(spark, scratch, shuffled_chunks, monkeypatch):
    lines = spark.createDataFrame([r for chunk in shuffled_chunks[1] for r in chunk], lines_schema())
    monkeypatch.setattr(load, "LEAST_LINES", 100)  # several parts, each with accepted and refused lines
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    load.create_tables(warehouse)
    judged = load.judged_copy(ingest.data_lines(lines))
    assert len(judged.inputFiles()) > 1
    numbered = load.number_judged(judged, warehouse)
    expected = load.number_rows(ingest.parse_registry_lines(lines), warehouse)
    assert _rows(numbered, expected.columns) == _rows(expected, expected.columns)
    refused = ingest.reject_rows(ingest.classify_registry_lines(lines))
    assert _rows(ingest.reject_rows(judged), refused.columns) == _rows(refused, refused.columns)
    assert judged.where("line is not null and name is not null").isEmpty()
    assert "hashpartitioning" not in numbered._jdf.queryExecution().toString()
    assert "rangepartitioning" not in numbered._jdf.queryExecution().toString()


def test_a_batch_is_decided_in_one_pass_over_final_and_waiting_files(spark, scratch):
    batches = [[(1, 1), (1, 3), (2, 5), (2, 5), (2, 7), (3, 4)], [(1, 2), (1, 2), (2, 6), (2, 3), (4, 1), (3, 4)], [(2, 1), (3, 9)]]
    decided = []
    for number, rows in enumerate(batches):
        source = f"{scratch}/arrived-{number}"
        made = [(f, n, bytearray(f"line {f} {n}", "ascii")) for f, n in rows] + [(1, 90 + number, bytearray())]
        spark.createDataFrame(made, lines_schema()).write.parquet(source)
        data = decide_batch(spark.read.parquet(source), f"{scratch}/pending", number)
        decided.append(sorted((r["file_id"], r["line_no"]) for r in data.collect()))
    assert decided == [[(1, 3), (2, 7)], [(1, 2), (1, 2), (2, 5), (2, 5), (2, 6)], [(2, 3), (3, 9)]]
    plan = data._jdf.queryExecution().optimizedPlan().toString()
    # One scan of the waiting lines and one of the batch.
    assert len([x for x in plan.splitlines() if "Relation [" in x and "raw#" in x]) == 2


def test_line_counts_survive_restarts(spark, scratch, shuffled_chunks):
    lines, chunks = shuffled_chunks
    source, root = f"{scratch}/source", f"{scratch}/stream"
    os.makedirs(source)
    for i, chunk in enumerate(chunks):
        _feed(spark, source, chunk, i)
        stream = stream_jobs.read_stream(spark, source + "/*", schemas.REGISTRY_LINES,
                                         max_files_per_trigger=1)
        stream_jobs.stream_line_counts(stream, root)
    stream = stream_jobs.read_stream(spark, source + "/*", schemas.REGISTRY_LINES)
    stream_jobs.stream_line_counts(stream, root)

    parsed = ingest.parse_registry_lines(lines)
    expected = _rows(parsed.groupBy("region").agg(F.count(F.lit(1)).alias("lines")), ["region", "lines"])
    assert _rows(stream_jobs.current_region_counts(spark, root), ["region", "lines"]) == expected
    outcomes = files.outcome_counts(ingest.classify_registry_lines(lines))
    cols = ["file_id", "reason", "lines"]
    assert _rows(stream_jobs.current_outcome_counts(spark, root), cols) == _rows(outcomes, cols)


def test_stream_load_matches_batch_load(spark, scratch, shuffled_chunks):
    lines, chunks = shuffled_chunks
    source = f"{scratch}/source"
    os.makedirs(source)
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    for i, chunk in enumerate(chunks[:3]):
        _feed(spark, source, chunk, i)
    stream = stream_jobs.read_stream(spark, source + "/*", schemas.REGISTRY_LINES,
                                     max_files_per_trigger=1)
    stream_jobs.stream_registry_load(stream, warehouse, f"{scratch}/state")
    for i, chunk in enumerate(chunks[3:], start=3):
        _feed(spark, source, chunk, i)
    stream = stream_jobs.read_stream(spark, source + "/*", schemas.REGISTRY_LINES)
    stream_jobs.stream_registry_load(stream, warehouse, f"{scratch}/state")

    loaded = stream_jobs.stream_loaded_rows(warehouse)
    batch = load_registry(lines, Warehouse(spark, f"{scratch}/batch"))
    cols = ["file_id", "line_no", "name", "region", "address", "date"]
    assert _rows(loaded, cols) == _rows(batch, cols)
    assert loaded.select("object_id").distinct().count() == loaded.count()
    per_text = loaded.groupBy("region").agg(F.countDistinct("region_id").alias("ids"))
    assert per_text.where("ids != 1").count() == 0
    assert warehouse.regions().groupBy("region").count().where("count > 1").count() == 0


def test_replayed_batch_repeats_nothing(spark, scratch, shuffled_chunks):
    lines, chunks = shuffled_chunks
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    from regspark.plans.warehouse import create_tables
    create_tables(warehouse)
    load = stream_jobs.registry_load_handler(warehouse, f"{scratch}/load", "stream")
    counts = stream_jobs.line_counts_handler(f"{scratch}/counts")
    first = spark.createDataFrame(chunks[0], lines_schema())
    second = spark.createDataFrame(chunks[1], lines_schema())
    for handler in (load, counts):
        handler(first, 0)
        handler(second, 1)
        handler(second, 1)  # the same batch again, as after a restart
    loaded = stream_jobs.stream_loaded_rows(warehouse)
    assert loaded.count() == loaded.select("file_id", "line_no").distinct().count()
    regions = stream_jobs.current_region_counts(spark, f"{scratch}/counts")
    loaded_per_region = _rows(loaded.groupBy("region").agg(F.count(F.lit(1)).alias("lines")),
                              ["region", "lines"])
    assert _rows(regions, ["region", "lines"]) == loaded_per_region


def test_running_counts_read_few_parts_and_take_replayed_batches(spark, scratch):
    def total(parts):
        return parts.groupBy("key").agg(F.sum("lines").alias("lines"))

    want = Counter()
    for batch in range(21):
        part = spark.createDataFrame([(batch % 3, batch + 1), (None, 1)], "key long, lines long")
        for _ in range(2 if batch in (0, 7, 12) else 1):  # some batches run again, as after a restart
            running.add_part(part, scratch, batch, total)
        want.update({batch % 3: batch + 1, None: 1})
        if batch in (0, 1, 7, 14, 20):
            read = running.read_parts(spark, scratch, part.schema)
            assert running.last_batch(spark, scratch) == batch + 1
            assert {r["key"]: r["lines"] for r in total(read).collect()} == want
            assert len({f.rsplit("/", 2)[1] for f in read.inputFiles()}) == (batch + 1).bit_count()
    assert running.read_parts(spark, f"{scratch}/none", part.schema).count() == 0


def test_histogram_and_status_streams_match_batch(spark):
    folder = os.path.join(data_root(), "sf0.01")
    cols = ["rank", "category", "value"]
    assert _rows(jobs.stream_merged_histogram(spark, folder), cols) == _rows(
        jobs.merged_histogram(spark, folder), cols)
    status_cols = ["file_id", "status", "committed_at", "attempts"]
    logged = {r[0] for r in spark.read.parquet(f"{folder}/load_log.parquet").select("file_id").distinct().collect()}
    batch = jobs.load_status_by_file(spark, folder).where(F.col("file_id").isin(*logged))
    assert _rows(jobs.stream_load_status(spark, folder), status_cols) == _rows(batch, status_cols)


def test_streams_read_tables_stored_as_folders_of_part_files(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    for table in ("registry_lines", "facility_store", "load_log", "region_dim"):
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (jobs.stream_region_counts, jobs.stream_reject_summary, jobs.stream_merged_histogram,
                jobs.stream_load_status):
        whole, parts = job(spark, folder), job(spark, scratch)
        assert _rows(parts, whole.columns) == _rows(whole, whole.columns)
        assert whole.count() > 0


def test_two_streams_load_one_warehouse_and_a_replayed_batch_loads_nothing(spark, scratch):
    # Two made-up deliveries of one facility each.
    for n in (1, 2):
        spark.createDataFrame(
            [(n, 1, bytearray(b"id,name,region,address,date")), (n, 2, bytearray(b"1,n%d,R,a,d" % n))],
            "file_id long, line_no long, raw binary").write.parquet(f"{scratch}/in{n}")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    for n in (1, 2):
        lines = stream_jobs.read_stream(spark, f"{scratch}/in{n}", schemas.REGISTRY_LINES)
        stream_jobs.stream_registry_load(lines, warehouse, f"{scratch}/stream{n}")
    assert {r["name"] for r in warehouse.facilities().collect()} == {"n1", "n2"}
    own = f"stream-{stream_jobs.stream_identity(spark, f'{scratch}/stream2')}"
    replay = stream_jobs.registry_load_handler(warehouse, f"{scratch}/stream2", own)
    replay(spark.read.parquet(f"{scratch}/in2"), 0)
    assert warehouse.facilities().count() == 2
