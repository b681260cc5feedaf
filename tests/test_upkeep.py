"""Merging, repairing, compacting and exporting stored tables, and the registry over time.

All facilities, dates and log events here are made up for the tests.
"""

import datetime as dt

import pytest

from regspark import schemas
from regspark.operators import history, ingest, integrity
from regspark.plans import rounds
from regspark.plans.load import load_registry
from regspark.plans.merge import merge_registry
from regspark.plans.rounds import import_in_rounds
from regspark.plans.upkeep import compact_tables, repair_store
from regspark.plans.warehouse import FACILITIES_WITH_LINEAGE, Warehouse

HEADER = "id,name,region,address,date"


def _lines(spark, files):
    rows = [(f, n, bytearray(text, "cp1251")) for f, texts in files.items()
            for n, text in enumerate([HEADER, *texts], start=1)]
    return spark.createDataFrame(rows, "file_id long, line_no long, raw binary")


def _facts(spark, rows):
    return spark.createDataFrame(rows, schemas.nullable(schemas.FACILITIES))


def _regions(spark, rows):
    return spark.createDataFrame(rows, schemas.nullable(schemas.REGIONS))


def _files(spark, rows):
    return spark.createDataFrame([(i, f"f{i}", "office", snapshot, received, "cp1251") for i, snapshot, received in rows],
                                 schemas.nullable(schemas.REGISTRY_FILES))


def _values(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_appends_new_content_once(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    load_registry(_lines(spark, {1: ["1,n1,R,a,d"]}), warehouse)
    lines = _lines(spark, {1: ["1,n1,R,a,d", "2,n2,R,a,d", "junk"], 2: ["2,n2,R,a,d", "3,n1,Q,a,d"]})
    merged = merge_registry(lines, warehouse)
    assert _values(merged.select("file_id", "line_no", "name", "region")) == [(1, 3, "n2", "R"), (2, 3, "n1", "Q")]
    assert merge_registry(lines, warehouse).count() == 0
    assert (warehouse.facilities().count(), warehouse.regions().count(), warehouse.read("rejects").count()) == (3, 2, 1)


def test_repair_keeps_every_constraint(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.append("regions", _regions(spark, [(1, "R"), (2, "Q"), (5, "R")]))
    warehouse.append("facilities", _facts(spark, [
        (1, "n", "a", "d", 1), (1, "n", "a", "d", 5), (2, None, "a", "d", 9), (3, "n", "a", "d", 9),
        (4, "n", "a", "d", None), (4, "m", "a", "d", 2), (6, "", "", "", None)]))
    repaired = _values(repair_store(warehouse).select("object_id", "region_id", "outcome"))
    assert repaired == sorted([(1, 1, "ok"), (2, 9, "null_required"), (3, 9, "orphan_region"),
                               (4, None, "duplicate_id"), (4, 2, "duplicate_id"), (6, None, "ok")], key=repr)
    report = integrity.integrity_report(warehouse.facilities(), warehouse.regions()).collect()
    assert {r["check_name"]: r["violations"] for r in report if r["violations"]} == {"null_region_id": 1}
    assert _values(repair_store(warehouse).select("object_id", "outcome")) == [(1, "ok"), (6, "ok")]


def test_a_stopped_replacement_leaves_the_old_tables(spark, scratch, monkeypatch):
    warehouse = Warehouse(spark, scratch)
    load_registry(_lines(spark, {1: ["1,n1,B,a,d"]}), warehouse)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr("regspark.plans.load.append_facts", stopped)
    with pytest.raises(RuntimeError):
        load_registry(_lines(spark, {1: ["1,n2,A,a,d"]}), warehouse, mode="overwrite")
    monkeypatch.undo()
    assert _values(warehouse.regions()) == [(1, "B")]
    assert _values(warehouse.facilities().select("name", "region_id")) == [("n1", 1)]


def test_compaction_keeps_all_rows_and_their_loads(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    for n in range(3):
        load_registry(_lines(spark, {n: [f"1,n{n},R{n},a,d", "junk"]}), warehouse, load_id=f"load{n}")
    before = _values(warehouse.read("facilities", FACILITIES_WITH_LINEAGE))
    found = {r["table_name"]: r for r in compact_tables(warehouse).collect()}
    assert {t: (r["rows"], r["files_after"]) for t, r in found.items()} == {
        "regions": (3, 1), "facilities": (3, 1), "rejects": (3, 1)}
    assert all(r["files_before"] >= 3 for r in found.values())
    assert _values(warehouse.read("facilities", FACILITIES_WITH_LINEAGE)) == before
    load_registry(_lines(spark, {7: ["1,n7,R0,a,d"]}), warehouse)
    assert warehouse.facilities().count() == 4


def test_rounds_lose_and_double_nothing(spark, scratch):
    lines = _lines(spark, {1: ["1,n1,R,a,d", "1,n1,R,a,d", "junk"], 2: ["1,n2,R,a,d"], 3: ["junk"], 4: ["1,n4,Q,a,d"]})
    files = _files(spark, [(1, None, dt.datetime(2024, 1, 1)), (2, None, dt.datetime(2022, 1, 1)),
                           (3, None, dt.datetime(2024, 5, 1))])
    warehouse = Warehouse(spark, scratch)
    want = [(1, 2024, 2, 1), (2, 2022, 1, 0), (3, 2024, 0, 1), (4, None, 1, 0)]
    assert _values(import_in_rounds(lines, files, warehouse)) == want
    assert _values(import_in_rounds(lines, files, warehouse)) == want
    assert warehouse.facilities().select("object_id").distinct().count() == 4
    assert warehouse.regions().count() == 2


def test_a_round_reads_only_its_own_lines(spark, scratch, capsys, monkeypatch):
    lines = _lines(spark, {1: ["1,n1,R,a,d"], 2: ["1,n2,R,a,d", "1,n2,R,a,d"], 3: ["junk"]})
    files = _files(spark, [(1, None, dt.datetime(2024, 1, 1)), (2, None, dt.datetime(2022, 1, 1))])
    read, resume = [], rounds.resume_registry_load

    def watched(delivered, *args, **kwargs):
        capsys.readouterr()
        delivered.explain()
        read.append((capsys.readouterr().out.partition("PartitionFilters: [")[2].partition("]")[0],
                     sorted(r["line_no"] for r in delivered.collect())))
        return resume(delivered, *args, **kwargs)

    monkeypatch.setattr(rounds, "resume_registry_load", watched)
    warehouse = Warehouse(spark, scratch)
    want = [(1, 2024, 1, 0), (2, 2022, 2, 0), (3, None, 0, 1)]
    assert _values(import_in_rounds(lines, files, warehouse)) == want
    assert [n for _, n in read] == [[1, 2, 3], [1, 2], [1, 2]]
    assert "2022" in read[0][0] and "2024" in read[1][0] and "isnull(round" in read[2][0]
    assert _values(import_in_rounds(lines, files, warehouse)) == want
    assert [n for _, n in read[3:]] == [[], [], []]


def test_rounds_take_late_headers_repeats_and_unknown_files(spark, scratch):
    empty = [(1, n, bytearray()) for n in range(1, 70)]
    lines = spark.createDataFrame([*empty, (1, 70, bytearray(b"header")), (1, 71, bytearray(b"1,n1,R,a,d")),
                                   (1, 71, bytearray(b"1,n1,R,a,d")), (2, 1, bytearray())],
                                  "file_id long, line_no long, raw binary")
    got = import_in_rounds(lines, _files(spark, []), Warehouse(spark, scratch))
    assert _values(got) == [(1, None, 2, 0), (2, None, 0, 0)]


def test_growth_counts_valid_dates_by_year(spark):
    facts = _facts(spark, [(i, "n", "a", date, 1) for i, date in enumerate(
        ["01.02.2020", "2020-03-04 23:59", "29.02.2021", "31.12.2021", "н/д", None, "01.01.2022  10:00", "01.01.2019\n"])]
        + [(90, None, "a", "01.01.2020", 1), (91, "n", "a", "01.01.2020", 7), (92, "n", "a", "2018-01-01", 2)])
    got = history.facility_growth(facts, _regions(spark, [(1, "R"), (2, "R")]))
    assert _values(got) == sorted([("R", 2018, 1, 1), ("R", 2020, 2, 3), ("R", 2021, 1, 4), ("R", None, 5, None)], key=repr)


def test_history_has_a_row_for_each_run_of_snapshots(spark):
    day = [None, dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1)]
    listed = {1: "ab", 2: "bb", 3: "ab", 4: "b", 5: "c"}
    parsed = spark.createDataFrame([(f, n, x, "R", "a", "d") for f, names in listed.items() for n, x in enumerate(names)],
                                   schemas.PARSED)
    files = _files(spark, [(i, day[i] if i < 5 else None, dt.datetime(2024, 5, 1)) for i in listed])
    got = history.facility_history(parsed, files).select("name", "valid_from", "valid_to")
    assert _values(got) == sorted([("a", day[1], day[2]), ("a", day[3], day[4]), ("b", day[1], None)], key=repr)


def test_load_history_gives_regions_to_the_earliest_run(spark):
    at = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame([(1, 1, "started", at, None), (1, 1, "started", at, None), (2, 2, "started", at, None),
                                 (3, 1, "committed", at - dt.timedelta(days=1), None)], schemas.LOAD_LOG)
    facts = _facts(spark, [(1, "n", "a", "d", 1), (1, "n", "a", "d", 1), (2, "n", "a", "d", 2), (3, "n", "a", "d", 1),
                           (4, "n", "a", "d", 3), (5, "n", "a", "d", 3), (6, "n", "a", "d", 2)])
    runs = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 2), (6, 1), (99, 1)], schemas.FACILITY_RUNS)
    classified = ingest.classify_registry_lines(_lines(spark, {1: ["1,n,R,a,d", "junk"]}))
    got = history.load_history_by_run(log, classified, runs, facts, _regions(spark, [(1, "R"), (2, "Q"), (3, "S"), (4, "T")]))
    assert _values(got) == [(1, 1, 1, 1, 2, 1), (2, 2, 0, 0, 2, 0), (3, 1, 1, 1, 1, 1)]
