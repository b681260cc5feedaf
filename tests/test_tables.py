"""Report and integrity edge cases on small stored tables built by the tests."""

import pytest
from pyspark.sql import functions as F

from regspark.functions import rounded_ratio
from regspark.operators import integrity, reports
from regspark.plans.load import insert_if_absent
from regspark.plans.warehouse import Warehouse

FACTS = "object_id long, name string, address string, date string, region_id long"
DIM = "region_id long, region string"


@pytest.fixture()
def tables(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], DIM)
    facts = spark.createDataFrame(
        [(1, "n1", "a1", "d1", 1), (2, "n2", "a2", "d2", 1), (3, "n3", "a3", "d3", 1),
         (4, "n4", "a4", "d4", 2), (5, "n5", "a5", "d5", None)], FACTS)
    return facts, dim


def test_listing_keeps_facts_without_region(tables):
    facts, dim = tables
    lines = {r["object_id"]: r["line"] for r in reports.format_lines(facts, dim).collect()}
    assert len(lines) == 5 and lines[5] == "n5, null, a5, d5"


def test_counts_skip_empty_regions_and_null_keys(tables):
    facts, dim = tables
    counts = {r["region"]: r["count"] for r in reports.count_by_group(facts, dim).collect()}
    assert counts == {"A": 3, "B": 1}
    hist = {r["category"]: r["value"] for r in reports.merged_histogram(facts, dim).collect()}
    assert hist == {"A": 3, "B": 1}
    top = [(r["rank"], r["region"]) for r in reports.top_k_groups(reports.count_by_group(facts, dim)).collect()]
    assert top == [(1, "A"), (2, "B")]


def test_average_is_a_ratio_of_table_sizes(tables):
    facts, dim = tables
    assert reports.average_per_group(facts, dim).first()["average"] == 1.67


def test_empty_tables(spark):
    facts, dim = spark.createDataFrame([], FACTS), spark.createDataFrame([], DIM)
    assert reports.average_per_group(facts, dim).first()["average"] == 0.0
    assert reports.merged_histogram(facts, dim).count() == 0
    assert reports.top_k_summary_line(reports.top_k_groups(reports.count_by_group(facts, dim))).first()[0] == ""


def test_rounding_half_up(spark):
    df = spark.createDataFrame([(1, 8), (201, 200), (2, 3), (0, 0)], "a long, b long")
    assert [r[0] for r in df.select(rounded_ratio("a", "b")).collect()] == [0.13, 1.01, 0.67, 0.0]


def test_insert_if_absent_adds_only_new_texts(spark, scratch, tables):
    _, dim = tables
    warehouse = Warehouse(spark, scratch)
    dim.write.parquet(warehouse.path("regions"))
    parsed = spark.createDataFrame([("E",), ("B",), ("D",), ("D",)], "region string")
    new = {(r["region_id"], r["region"]) for r in insert_if_absent(parsed, warehouse).collect()}
    assert new == {(4, "D"), (5, "E")}
    assert warehouse.regions().count() == 5


def test_constraint_checks_find_planted_violations(spark, tables):
    facts, dim = tables
    facts = facts.unionByName(spark.createDataFrame(
        [(6, None, "a6", "d6", 1), (7, "", "a7", "d7", 1), (8, "n8", "a8", "d8", 99)], FACTS))
    dim = dim.unionByName(spark.createDataFrame([(9, "A")], DIM))
    nulls = [(r["id"], r["column_name"]) for r in integrity.check_not_null(facts, dim).collect()]
    assert nulls == [(6, "name")]
    unique = [(r["column_name"], r["value"], r["occurrences"]) for r in integrity.check_unique(facts, dim).collect()]
    assert unique == [("region", "A", 2)]
    orphans = [(r["object_id"], r["region_id"]) for r in integrity.check_foreign_key(facts, dim).collect()]
    assert orphans == [(8, 99)]
    report = {r["check_name"]: r["violations"] for r in integrity.integrity_report(facts, dim).collect()}
    assert report == {"null_required": 1, "duplicate_object_id": 0, "duplicate_region_id": 0,
                      "duplicate_region_name": 1, "orphan_region_id": 1, "null_region_id": 1}
    dup = facts.unionByName(facts.where(F.col("object_id") == 1))
    groups = integrity.duplicate_facility_groups(dup).collect()
    assert [(r["rows"], r["ids"], r["min_object_id"]) for r in groups] == [(2, 1, 1)]
