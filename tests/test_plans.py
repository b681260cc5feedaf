"""Plan shape: no Python evaluation anywhere, facts aggregated before the dimension join."""

import os

import pytest

from regspark import jobs
from tests.conftest import data_root

NAMES = ["parse_registry_lines", "filter_valid_records", "top_k_groups", "merged_histogram",
         "average_per_group", "list_with_dimension", "integrity_report", "incoming_region_counts",
         "reject_summary_by_file", "approx_distinct_addresses_by_region", "late_files"]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", NAMES)
def test_no_python_evaluation(spark, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_counts_aggregate_before_the_join(spark, capsys):
    plan = _plan(jobs.top_k_groups(spark, os.path.join(data_root(), "sf0.001")), capsys)
    below_join = plan[plan.index("BroadcastHashJoin"):]
    assert "partial_count(name" in below_join
    assert "ReadSchema: struct<name:string,region_id:bigint>" in below_join


def test_parse_reads_only_line_columns(spark, capsys):
    plan = _plan(jobs.parse_registry_lines(spark, os.path.join(data_root(), "sf0.001")), capsys)
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,raw:binary>" in plan
    assert "Generate inline" in plan


@pytest.mark.parametrize("name", ["join_dimension", "list_with_dimension", "format_lines",
                                  "dedup_facilities", "check_foreign_key", "parse_registry_lines",
                                  "assign_surrogate_keys"])
def test_fact_rows_never_funnel_into_one_partition(spark, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")), capsys)
    assert "SinglePartition" not in plan


def test_spreading_a_small_table_keeps_its_rows(spark):
    from collections import Counter

    from regspark.sources.tables import read_table

    folder = os.path.join(data_root(), "sf0.001")
    plain = read_table(spark, folder, "registry_lines")
    spread = read_table(spark, folder, "registry_lines", spread=True)
    assert spread.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism

    def rows(df):
        return Counter((r[0], r[1], bytes(r[2])) for r in df.collect())

    assert rows(spread) == rows(plain)
