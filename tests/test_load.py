"""Resumable imports and the load's refusals, on small made-up deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regspark import schemas
from regspark.operators import ingest
from regspark.plans import load
from regspark.plans.load import (
    append_facts, insert_if_absent, load_registry, number_rows, resume_registry_load,
)
from regspark.plans.warehouse import FACILITIES_WITH_LINEAGE, Warehouse, create_tables

# Made-up delivered files for the tests: file 1 is already committed by the log.
HEADER = b"id,name,region,address,date"


def _file(file_id, n, region=b"R"):
    rows = [(file_id, 1, HEADER)]
    rows += [(file_id, i + 1, b"%d,n%d,%s,a%d,d" % (i, i, region, i)) for i in range(1, n + 1)]
    return rows


def _lines(spark, rows):
    return spark.createDataFrame([(f, n, bytearray(r)) for f, n, r in rows],
                                 "file_id long, line_no long, raw binary")


def _files(spark, ids):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, f"f{i}.csv", "office", dt.date(2024, 1, i), base + dt.timedelta(days=10 - i), "cp1251")
            for i in ids]
    return spark.createDataFrame(rows, schemas.nullable(schemas.REGISTRY_FILES))


def _warehouse(spark, scratch, committed=(1,)):
    w = Warehouse(spark, scratch)
    log = [(i, f, "committed", dt.datetime(2024, 2, 1), None) for i, f in enumerate(committed, start=1)]
    spark.createDataFrame(log, schemas.nullable(schemas.LOAD_LOG)).write.parquet(w.path("load_log"))
    return w


def test_resume_loads_pending_files_once_in_arrival_order(spark, scratch):
    lines = _lines(spark, _file(1, 3) + _file(2, 2) + _file(3, 4))
    files = _files(spark, [1, 2, 3])
    warehouse = _warehouse(spark, scratch)
    loaded = resume_registry_load(lines, files, warehouse).collect()
    assert sorted({r["file_id"] for r in loaded}) == [2, 3]
    first_ids = {r["file_id"]: r["object_id"] for r in loaded if r["line_no"] == 2}
    assert first_ids[3] < first_ids[2]  # file 3 arrived first
    events = warehouse.read("load_log").where(F.col("file_id").isin(2, 3))
    assert sorted((r["file_id"], r["event"]) for r in events.collect()) == [
        (2, "committed"), (2, "started"), (3, "committed"), (3, "started")]
    assert resume_registry_load(lines, files, warehouse).count() == 0
    assert warehouse.facilities().count() == 6


def test_stop_between_facts_and_log_is_repaired(spark, scratch):
    lines = _lines(spark, _file(1, 3) + _file(2, 2))
    files = _files(spark, [1, 2])
    warehouse = _warehouse(spark, scratch)
    # A run that stored file 2's facts but stopped before logging the commit.
    parsed = ingest.parse_registry_lines(lines.where("file_id = 2"))
    numbered = number_rows(parsed, warehouse)
    insert_if_absent(numbered, warehouse)
    append_facts(numbered, warehouse, "interrupted")
    warehouse.append("load_log", spark.createDataFrame(
        [(9, 2, "started", dt.datetime(2024, 1, 1), "load interrupted")],
        "run_id long, file_id long, event string, logged_at timestamp_ntz, message string"))
    assert resume_registry_load(lines, files, warehouse).count() == 0
    assert warehouse.facilities().count() == 2
    committed = warehouse.read("load_log").where("event = 'committed' and file_id = 2").count()
    assert committed == 1


def test_facts_without_stored_region_are_refused(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    load_registry(_lines(spark, _file(1, 2)), warehouse)
    parsed = ingest.parse_registry_lines(_lines(spark, _file(2, 2, region=b"Unknown")))
    with pytest.raises(ValueError, match="refused"):
        append_facts(number_rows(parsed, warehouse), warehouse, "bad")
    rows = warehouse.read("facilities", FACILITIES_WITH_LINEAGE)
    assert rows.where("load_id = 'bad'").count() == 0


def test_rebuild_replaces_and_append_keeps(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    lines = _lines(spark, _file(1, 3))
    load_registry(lines, warehouse)
    load_registry(lines, warehouse)
    assert warehouse.facilities().count() == 6 and warehouse.regions().count() == 1
    load_registry(lines, warehouse, mode="overwrite")
    assert warehouse.facilities().count() == 3 and warehouse.regions().count() == 1
    ids = [r[0] for r in warehouse.facilities().select("object_id").collect()]
    assert sorted(ids) == [1, 2, 3]


def test_strict_import_stops_before_writing(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    rows = _file(1, 2) + [(1, 9, b"junk")]
    with pytest.raises(ValueError, match="no_delimiter"):
        load_registry(_lines(spark, rows), warehouse, strict=True)
    assert warehouse.facilities().count() == 0 and warehouse.regions().count() == 0
    assert load_registry(_lines(spark, rows), warehouse).count() == 2


def test_nested_lists_flatten_back(spark):
    parsed = ingest.parse_registry_lines(_lines(spark, _file(1, 5) + _file(2, 3, region=b"Q")))
    nested = ingest.nest_in_parts(parsed, max_elements=2)
    assert nested.where("region = 'R'").count() == 3
    whole = ingest.nest_by_key(parsed)
    assert {r["region"]: [o["name"] for o in r["objects"]] for r in whole.collect()} == {
        "R": ["n1", "n2", "n3", "n4", "n5"], "Q": ["n1", "n2", "n3"]}
    for lists in (nested, whole):
        assert sorted(tuple(r) for r in ingest.unnest_by_key(lists).collect()) == sorted(
            tuple(r) for r in parsed.select("region", "name", "address", "date").collect())
    firsts = {r["part"]: [o["name"] for o in r["objects"]] for r in nested.where("region = 'R'").collect()}
    assert firsts == {1: ["n1", "n2"], 2: ["n3", "n4"], 3: ["n5"]}


def test_repeated_object_ids_are_refused(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    parsed = spark.createDataFrame([(1, n, f"n{n}", "R", "a", "d") for n in range(3)],
                                   "file_id long, line_no long, name string, region string, address string, date string")
    insert_if_absent(parsed, warehouse)
    twice = parsed.withColumn("object_id", F.when(F.col("line_no") < 2, 1).otherwise(3).cast("long"))
    with pytest.raises(ValueError, match="repeat"):
        append_facts(twice, warehouse, "x")


def test_only_the_end_of_the_store_is_searched_for_the_id_before_new_ones(spark, scratch):
    def near(ids, new):
        rows = spark.createDataFrame([(i,) for i in ids], "object_id long")
        return load.largest_id_near(rows, "object_id", new)

    assert (near([1, 5, 5, None], 6), near([1, 5], 5), near([], 1), near([-4], 1)) == (5, 5, 0, -4)
    assert near([1, 5], 7) != 6 and near([], 2) != 1
    warehouse = Warehouse(spark, scratch)
    load_registry(_lines(spark, _file(1, 2)), warehouse)
    gap = warehouse.loaded_rows("none").unionByName(spark.createDataFrame(
        [(2, 2, 4, "n", "R", "a", "d", 1)], warehouse.loaded_rows("none").schema)).drop("region_id")
    with pytest.raises(ValueError, match="not dense"):
        append_facts(gap, warehouse, "x")
    assert append_facts(gap.withColumn("object_id", F.lit(3).cast("long")), warehouse, "x").count() == 1


def test_resume_after_a_plain_import_skips_no_file(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    load_registry(_lines(spark, _file(1, 2)), warehouse)  # numbers its files on its own
    resume_registry_load(_lines(spark, _file(1, 3)), _files(spark, [1]), warehouse)
    assert warehouse.facilities().count() == 5


def test_stored_facts_stand_in_for_a_lost_log_entry(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    at = dt.datetime(2024, 1, 1)
    warehouse.append("load_log", spark.createDataFrame(
        [(1, 1, "started", at, "load x"), (1, 1, "committed", at, None), (2, 2, "started", at, "load x"),
         (3, 3, "started", at, "load x"), (4, 4, "started", at, "load y")], schemas.nullable(schemas.LOAD_LOG)))
    warehouse.append("facilities", spark.createDataFrame(
        [(n, "n", "a", "d", 1, file_id, n, "R", "x") for n, file_id in enumerate([1, 2, 2, 4, 5], start=1)],
        FACILITIES_WITH_LINEAGE))
    assert sorted(r["file_id"] for r in load.committed_files(warehouse).collect()) == [1, 2]


def test_a_stop_before_the_facts_repeats_no_reject(spark, scratch, monkeypatch):
    warehouse = Warehouse(spark, scratch)
    lines = _lines(spark, [*_file(1, 2), (1, 9, b"no delimiter")])

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(load, "append_facts", stopped)
    with pytest.raises(RuntimeError):
        resume_registry_load(lines, _files(spark, [1]), warehouse)
    monkeypatch.undo()
    failed = warehouse.read("load_log").where("event = 'failed'").collect()
    assert [(r["file_id"], r["message"]) for r in failed] == [(1, "stopped")]
    resume_registry_load(lines, _files(spark, [1]), warehouse)
    assert warehouse.facilities().count() == 2
    assert [r["line_no"] for r in warehouse.read("rejects").collect()] == [9]


class _StoppedCommit(Warehouse):
    """A warehouse whose process ends while an append to one table is being published."""

    table = "facilities"

    def _publish(self, path):
        if f"/{self.table}.published" in path:
            raise KeyboardInterrupt
        super()._publish(path)


@pytest.mark.parametrize("table", ["facilities", "rejects", "regions"])
def test_a_stop_while_files_are_written_loses_and_doubles_nothing(spark, scratch, table):
    lines = _lines(spark, [*_file(1, 40), *_file(2, 30, b"Q"), (2, 99, b"no delimiter")]).repartition(6)
    files = _files(spark, [1, 2])
    stopped = _StoppedCommit(spark, scratch)
    object.__setattr__(stopped, "table", table)
    with pytest.raises(KeyboardInterrupt):
        resume_registry_load(lines, files, stopped)
    assert spark.read.parquet(f"{scratch}/{table}.parts/*").count() > 0  # written, but never named
    warehouse = Warehouse(spark, scratch)
    assert resume_registry_load(lines, files, warehouse).count() == 70
    assert warehouse.facilities().select("name", "region_id").distinct().count() == 70
    assert warehouse.facilities().count() == 70 and warehouse.regions().count() == 2
    assert [r["line_no"] for r in warehouse.read("rejects").collect()] == [99]


def test_creating_tables_twice_changes_no_row(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    assert create_tables(warehouse).count() == 7
    load_registry(_lines(spark, _file(1, 5)), warehouse)

    def rows():
        return [sorted(map(tuple, warehouse.read(t).collect())) for t in ("regions", "facilities")]

    before = rows()
    for _ in range(2):
        assert [tuple(r) for r in create_tables(warehouse).collect()] == [
            ("regions", 1, "region_id", "BIGINT", False), ("regions", 2, "region", "STRING", False),
            ("facilities", 1, "object_id", "BIGINT", False), ("facilities", 2, "name", "STRING", False),
            ("facilities", 3, "address", "STRING", False), ("facilities", 4, "date", "STRING", False),
            ("facilities", 5, "region_id", "BIGINT", True)]
        assert rows() == before and len(before[1]) == 5
