"""Each query against SQL stating its expected result, run by DuckDB over the same tables."""

import os

import pytest

from regspark import jobs
from regspark.operators import files, integrity, reports
from tests.conftest import data_root
from tests.helpers import duck_connection, duck_rows, spark_rows

CASES = {
    "join_dimension": (jobs.join_dimension, reports.JOIN_DIMENSION_SQL),
    "count_by_group": (jobs.count_by_group, reports.COUNT_BY_GROUP_SQL),
    "sort_by_count": (jobs.sort_by_count, reports.SORT_BY_COUNT_SQL),
    "top_k_groups": (jobs.top_k_groups, reports.TOP_K_GROUPS_SQL),
    "top_k_summary_line": (jobs.top_k_summary_line, reports.TOP_K_SUMMARY_LINE_SQL),
    "merged_histogram": (jobs.merged_histogram, reports.MERGED_HISTOGRAM_SQL),
    "histogram_shares": (jobs.histogram_shares, reports.HISTOGRAM_SHARES_SQL),
    "top_k_merged": (jobs.top_k_merged, reports.TOP_K_MERGED_SQL),
    "average_per_group": (jobs.average_per_group, reports.AVERAGE_PER_GROUP_SQL),
    "list_with_dimension": (jobs.list_with_dimension, reports.LIST_WITH_DIMENSION_SQL),
    "format_lines": (jobs.format_lines, reports.FORMAT_LINES_SQL),
    "top_regions_listing": (jobs.top_regions_listing, reports.TOP_REGIONS_LISTING_SQL),
    "region_counts_with_empty": (jobs.region_counts_with_empty, reports.REGION_COUNTS_WITH_EMPTY_SQL),
    "empty_regions": (jobs.empty_regions, reports.EMPTY_REGIONS_SQL),
    "merge_labels": (jobs.merge_labels, reports.MERGE_LABELS_SQL),
    "scan_table": (jobs.scan_table, reports.SCAN_TABLE_SQL),
    "count_rows": (jobs.count_rows, reports.COUNT_ROWS_SQL),
    "check_not_null": (jobs.check_not_null, integrity.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, integrity.CHECK_UNIQUE_SQL),
    "check_foreign_key": (jobs.check_foreign_key, integrity.CHECK_FOREIGN_KEY_SQL),
    "integrity_report": (jobs.integrity_report, integrity.INTEGRITY_REPORT_SQL),
    "duplicate_facility_groups": (jobs.duplicate_facility_groups,
                                  integrity.DUPLICATE_FACILITY_GROUPS_SQL),
    "dedup_facilities": (jobs.dedup_facilities, integrity.DEDUP_FACILITIES_SQL),
    "region_key_variants": (jobs.region_key_variants, integrity.REGION_KEY_VARIANTS_SQL),
    "late_files": (jobs.late_files, files.LATE_FILES_SQL),
    "latest_delivery_per_file_name": (jobs.latest_delivery_per_file_name,
                                      files.LATEST_DELIVERY_PER_FILE_NAME_SQL),
    "load_status_by_file": (jobs.load_status_by_file, files.LOAD_STATUS_BY_FILE_SQL),
    "redelivered_files": (jobs.redelivered_files, files.REDELIVERED_FILES_SQL),
    "variant_merged_histogram": (jobs.variant_merged_histogram, reports.VARIANT_MERGED_HISTOGRAM_SQL),
    "load_runs": (jobs.load_runs, files.LOAD_RUNS_SQL),
}


def _folders():
    out = [os.path.join(data_root(), "sf0.01")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, name, folder):
    job, sql = CASES[name]
    df = job(spark, folder)
    ours = spark_rows(df)
    theirs = duck_rows(duck_connection(folder), sql, df.columns)
    assert ours == theirs
