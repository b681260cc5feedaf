"""Estimates: distinct counts by HyperLogLog++, heavy regions and a Bernoulli sample.

``approx_count_distinct`` keeps a fixed-size sketch per group and merges
sketches on the map side, so the shuffle carries one sketch per group and task
instead of every distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark.operators.integrity import CONTENT
from regspark.operators.sizing import materialize

# Relative standard deviations: 1% keeps every region's estimate within a few
# percent; 0.5% for the single table-wide count.
GROUP_RSD = 0.01
TABLE_RSD = 0.005


def approx_distinct_by_group(rows: DataFrame, group: str = "region", value: str = "address",
                             rsd: float = GROUP_RSD, name: str = "est_addresses") -> DataFrame:
    """Estimated distinct values of ``value`` per ``group`` (exact bytes compared)."""
    return rows.groupBy(group).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(name))


def approx_distinct_rows(facts: DataFrame, columns: tuple[str, ...] = CONTENT,
                         rsd: float = TABLE_RSD, name: str = "est_facilities") -> DataFrame:
    """One row: estimated distinct combinations of ``columns``, null equal to null."""
    combo = F.struct(*[F.col(c) for c in columns])
    return facts.agg(F.approx_count_distinct(combo, rsd).cast("double").alias(name))


def heavy_groups(rows: DataFrame, group: str = "region", share: float = 0.01,
                 name: str = "est_lines") -> DataFrame:
    """Groups holding at least ``share`` of all rows, with their row counts.

    Counts are combined per task before the shuffle, so they are exact at the
    cost of one scan. They are materialised once, and the total is a scalar
    summed over that copy, so the input is read once and no single task ever
    holds all groups, however many distinct texts dirty data brings.
    """
    counts = materialize(rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= total * F.lit(share))
            .select(group, F.col("n").cast("double").alias(name)))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (repeats drawn separately)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
