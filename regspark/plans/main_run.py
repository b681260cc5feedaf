"""The registry's main run: import the delivered lines, then the three reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark.operators import reports
from regspark.plans.load import load_registry
from regspark.plans.warehouse import Warehouse


def registry_reports(facts: DataFrame, dim: DataFrame, k: int = reports.TOP_K) -> DataFrame:
    """Histogram, average and top-k as rows of ``report, rank, label, value``."""
    histogram = reports.merged_histogram(facts, dim).select(
        F.lit("histogram").alias("report"), "rank", F.col("category").alias("label"),
        F.col("value").cast("double").alias("value"))
    average = reports.average_per_group(facts, dim).select(
        F.lit("average").alias("report"), F.lit(1).cast("long").alias("rank"),
        F.lit(None).cast("string").alias("label"), F.col("average").alias("value"))
    top = reports.top_k_groups(reports.count_by_group(facts, dim), k).select(
        F.lit("top3").alias("report"), "rank", F.col("region").alias("label"),
        F.col("count").cast("double").alias("value"))
    return histogram.unionByName(average).unionByName(top)


def registry_main_run(lines: DataFrame, warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Load ``lines`` into the warehouse, save the histogram's chart cells, return all reports."""
    load_registry(lines, warehouse, strict=strict)
    facts, dim = warehouse.facilities(), warehouse.regions()
    reports.merged_histogram(facts, dim).write.mode("overwrite").parquet(warehouse.path("chart_cells"))
    return registry_reports(facts, dim)
