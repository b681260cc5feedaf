"""Grouped reports over the stored facilities and regions.

The regions dimension is small and does not grow with the data; it is joined
with a size-checked broadcast. Counting reports aggregate the facts by
``region_id`` first (partial aggregation on the map side, then a shuffle of one
row per id and task) and only then join the dimension and regroup by region
text, so the hottest region costs no more than any other and no fact row
crosses the network. Rankings are taken over the grouped rows, whose number is
bounded by the dimension's size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regspark.functions.labels import MOSCOW_LABELS, MOSCOW_MERGED, merge_labels
from regspark.functions.numeric import rounded_ratio
from regspark.functions.text import format_line, variant_key
from regspark.operators.sizing import broadcast_if_small

TOP_K = 3


def _dim(dim: DataFrame) -> DataFrame:
    return broadcast_if_small(dim.select("region_id", "region"))


def counts_per_region_id(facts: DataFrame, count_names: bool = True) -> DataFrame:
    """``region_id, count`` over facts with a region id; names counted when not null."""
    counted = F.count("name") if count_names else F.count(F.lit(1))
    return (facts.where(F.col("region_id").isNotNull())
            .groupBy("region_id").agg(counted.alias("count")))


def join_dimension(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts paired with their stored region; facts without a resolvable region drop out."""
    return (facts.join(_dim(dim), "region_id", "inner")
            .select("object_id", "name", "address", "date", "region_id", "region"))


def count_by_group(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Non-null facility names per region text over the joined tables, repeats counted."""
    per_id = counts_per_region_id(facts)
    return (per_id.join(_dim(dim), "region_id", "inner")
            .groupBy("region").agg(F.sum("count").cast("long").alias("count")))


def _ranked(df: DataFrame, value: str, label: str) -> DataFrame:
    order = Window.orderBy(F.col(value).desc(), F.col(label).asc())
    return df.withColumn("rank", F.row_number().over(order).cast("long"))


def sort_by_count(counts: DataFrame, label: str = "region", value: str = "count") -> DataFrame:
    """Rank groups by count descending, ties by label in binary order; ranks 1, 2, ... without gaps."""
    return _ranked(counts, value, label).select("rank", label, value)


def top_k_groups(counts: DataFrame, k: int = TOP_K, label: str = "region",
                 value: str = "count") -> DataFrame:
    """The ``k`` largest groups with their rank; fewer when fewer groups exist."""
    top = counts.orderBy(F.col(value).desc(), F.col(label).asc()).limit(k)
    return _ranked(top, value, label).select("rank", label, value)


def merged_counts(facts: DataFrame, dim: DataFrame, members: Iterable[str] = MOSCOW_LABELS,
                  merged: str = MOSCOW_MERGED) -> DataFrame:
    """``label, value``: non-null names per region label after merging ``members``."""
    per_id = counts_per_region_id(facts)
    labelled = (per_id.join(_dim(dim), "region_id", "inner")
                .select(merge_labels("region", members, merged).alias("label"), "count"))
    return labelled.groupBy("label").agg(F.sum("count").cast("long").alias("value"))


def merged_histogram(facts: DataFrame, dim: DataFrame, members: Iterable[str] = MOSCOW_LABELS,
                     merged: str = MOSCOW_MERGED) -> DataFrame:
    """Chart cells, largest first: ``rank, series, category, value`` with series = category = label."""
    ranked = _ranked(merged_counts(facts, dim, members, merged), "value", "label")
    return ranked.select("rank", F.col("label").alias("series"), F.col("label").alias("category"),
                         "value")


def histogram_shares(facts: DataFrame, dim: DataFrame, scale: int = 2) -> DataFrame:
    """Merged histogram with each label's percentage of all counted facilities."""
    counts = merged_counts(facts, dim)
    total = Window.partitionBy()  # over the labels only, whose number the dimension bounds
    ranked = _ranked(counts, "value", "label")
    return ranked.select("rank", "label", "value",
                         rounded_ratio(F.col("value"), F.sum("value").over(total), scale,
                                       factor=100).alias("share"))


def top_k_merged(facts: DataFrame, dim: DataFrame, k: int = TOP_K) -> DataFrame:
    """The first ``k`` labels of the merged histogram: ``rank, label, value``."""
    return top_k_groups(merged_counts(facts, dim), k, label="label", value="value")


def average_per_group(facts: DataFrame, dim: DataFrame, scale: int = 2) -> DataFrame:
    """Fact rows over dimension rows, rounded half up; 0.0 with no regions.

    Both sizes count every row (empty regions, null and orphan references
    included); this is not the mean of per-region counts.
    """
    regions = dim.agg(F.count(F.lit(1))).scalar()
    sizes = facts.agg(F.count(F.lit(1)).alias("facilities")).select(
        "facilities", regions.alias("regions"))
    return sizes.select("facilities", "regions",
                        rounded_ratio("facilities", "regions", scale).alias("average"))


def list_with_dimension(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact with its region name; null region when the reference is null or unknown."""
    return (facts.join(_dim(dim), "region_id", "left")
            .select("object_id", "name", "region", "address", "date"))


def format_lines(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """``object_id, line``: name, region, address and date joined by ", ", nulls as ``null``."""
    listing = list_with_dimension(facts, dim)
    return listing.select("object_id", format_line("name", "region", "address", "date").alias("line"))


def top_k_summary_line(top: DataFrame, label: str = "region", sep: str = ", ") -> DataFrame:
    """One row: the top labels in rank order joined by ``sep``; empty when there are none."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", label)))
    return top.agg(F.array_join(F.transform(ordered, lambda x: x[label]), sep).alias("summary"))


def top_regions_listing(facts: DataFrame, dim: DataFrame, k: int = TOP_K) -> DataFrame:
    """Listing lines of every fact whose region text is among the ``k`` largest groups."""
    top = top_k_groups(count_by_group(facts, dim), k)
    # ``top`` holds at most k rows by construction.
    ids = broadcast_if_small(dim.select("region_id", "region").join(F.broadcast(top), "region")
                             .select("region_id", "region", "rank"))
    return (facts.join(ids, "region_id", "inner")
            .select("rank", "object_id",
                    format_line("name", "region", "address", "date").alias("line")))


def region_counts_with_empty(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Every stored region with its number of fact rows, 0 for regions without facts."""
    per_id = counts_per_region_id(facts, count_names=False)
    return (dim.select("region_id", "region")
            .join(per_id, "region_id", "left")
            .select("region_id", "region",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("facilities")))


def empty_regions(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Stored regions no fact refers to."""
    used = facts.where(F.col("region_id").isNotNull()).select("region_id").distinct()
    return dim.select("region_id", "region").join(used, "region_id", "left_anti")


def merge_labels_table(dim: DataFrame, members: Iterable[str] = MOSCOW_LABELS,
                       merged: str = MOSCOW_MERGED) -> DataFrame:
    """``region_id, region, label`` for every stored region."""
    return dim.select("region_id", "region", merge_labels("region", members, merged).alias("label"))


def count_rows(tables: dict[str, DataFrame], dim: DataFrame,
               moscow: str = MOSCOW_LABELS[0]) -> DataFrame:
    """Rows of each named table, with the number of regions spelled exactly ``moscow``."""
    moscow_rows = dim.where(F.col("region") == moscow).agg(F.count(F.lit(1))).scalar()
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select("table_name", "rows", moscow_rows.alias("moscow_regions"))


def incoming_vs_stored_counts(parsed: DataFrame, facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per region text: accepted incoming lines and stored facilities with a name; 0 when absent."""
    incoming = parsed.groupBy("region").agg(F.count(F.lit(1)).alias("incoming"))
    stored = count_by_group(facts, dim).withColumnRenamed("count", "stored")
    return (incoming.join(stored, "region", "full")
            .select("region", F.coalesce("incoming", F.lit(0)).cast("long").alias("incoming"),
                    F.coalesce("stored", F.lit(0)).cast("long").alias("stored")))


def variant_merged_histogram(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facilities per region with spelling variants counted together.

    Stored regions whose texts differ only by quotes, surrounding spaces or
    case (the same variant key) form one group, shown under the text of the
    group's smallest region id. ``rank, variant_key, label, value``; value
    counts joined facts with a name, ties ranked by label.
    """
    keyed = dim.where(F.col("region").isNotNull()).select(
        "region_id", "region", variant_key("region").alias("variant_key"))
    label = keyed.groupBy("variant_key").agg(
        F.min_by("region", "region_id").alias("label"))
    groups = broadcast_if_small(keyed.join(label, "variant_key").select("region_id", "variant_key", "label"))
    counts = (counts_per_region_id(facts).join(groups, "region_id")
              .groupBy("variant_key", "label").agg(F.sum("count").cast("long").alias("value")))
    return _ranked(counts, "value", "label").select("rank", "variant_key", "label", "value")


# Expected-result SQL (DuckDB dialect) stating what the reports return, over tables
# registered under their stored names.

_JOINED_SQL = """
  FROM facility_store f JOIN region_dim r ON f.region_id = r.region_id"""

_MERGED_LABEL_SQL = """CASE WHEN r.region IN ('"Москва"', '"Московская область"')
              THEN '"Москва и Московская область"' ELSE r.region END"""

JOIN_DIMENSION_SQL = f"""
SELECT f.object_id, f.name, f.address, f.date, f.region_id, r.region{_JOINED_SQL}
"""

COUNT_BY_GROUP_SQL = f"""
SELECT r.region, COUNT(f.name) AS count{_JOINED_SQL}
GROUP BY r.region
"""

SORT_BY_COUNT_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY count DESC, region) AS rank, region, count
FROM ({COUNT_BY_GROUP_SQL})
"""

TOP_K_GROUPS_SQL = f"""
SELECT * FROM ({SORT_BY_COUNT_SQL}) WHERE rank <= 3
"""

TOP_K_SUMMARY_LINE_SQL = f"""
SELECT COALESCE(STRING_AGG(region, ', ' ORDER BY rank), '') AS summary FROM ({TOP_K_GROUPS_SQL})
"""

_MERGED_COUNTS_SQL = f"""
SELECT {_MERGED_LABEL_SQL} AS label, COUNT(f.name) AS value{_JOINED_SQL}
GROUP BY 1
"""

MERGED_HISTOGRAM_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY value DESC, label) AS rank,
       label AS series, label AS category, value
FROM ({_MERGED_COUNTS_SQL})
"""

HISTOGRAM_SHARES_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY value DESC, label) AS rank, label, value,
       CASE WHEN SUM(value) OVER () = 0 THEN 0.0
            ELSE ((20000 * value + SUM(value) OVER ()) // (2 * SUM(value) OVER ())) / 100.0 END AS share
FROM ({_MERGED_COUNTS_SQL})
"""

TOP_K_MERGED_SQL = f"""
SELECT rank, category AS label, value FROM ({MERGED_HISTOGRAM_SQL}) WHERE rank <= 3
"""

AVERAGE_PER_GROUP_SQL = """
SELECT f.n AS facilities, r.n AS regions,
       CASE WHEN r.n = 0 THEN 0.0 ELSE ((200 * f.n + r.n) // (2 * r.n)) / 100.0 END AS average
FROM (SELECT COUNT(*) AS n FROM facility_store) f, (SELECT COUNT(*) AS n FROM region_dim) r
"""

LIST_WITH_DIMENSION_SQL = """
SELECT f.object_id, f.name, r.region, f.address, f.date
FROM facility_store f LEFT JOIN region_dim r ON f.region_id = r.region_id
"""

FORMAT_LINES_SQL = """
SELECT f.object_id,
       CONCAT_WS(', ', COALESCE(f.name, 'null'), COALESCE(r.region, 'null'),
                 COALESCE(f.address, 'null'), COALESCE(f.date, 'null')) AS line
FROM facility_store f LEFT JOIN region_dim r ON f.region_id = r.region_id
"""

TOP_REGIONS_LISTING_SQL = f"""
SELECT t.rank, f.object_id,
       CONCAT_WS(', ', COALESCE(f.name, 'null'), r.region,
                 COALESCE(f.address, 'null'), COALESCE(f.date, 'null')) AS line
FROM facility_store f JOIN region_dim r ON f.region_id = r.region_id
JOIN ({TOP_K_GROUPS_SQL}) t ON t.region = r.region
"""

REGION_COUNTS_WITH_EMPTY_SQL = """
SELECT r.region_id, r.region, COUNT(f.object_id) AS facilities
FROM region_dim r LEFT JOIN facility_store f ON f.region_id = r.region_id
GROUP BY r.region_id, r.region
"""

EMPTY_REGIONS_SQL = """
SELECT region_id, region FROM region_dim r
WHERE NOT EXISTS (SELECT 1 FROM facility_store f WHERE f.region_id = r.region_id)
"""

MERGE_LABELS_SQL = f"""
SELECT r.region_id, r.region, {_MERGED_LABEL_SQL} AS label FROM region_dim r
"""

SCAN_TABLE_SQL = """
SELECT name, address, date, region_id FROM facility_store
"""

COUNT_ROWS_SQL = """
SELECT t.table_name, t.rows,
       (SELECT COUNT(*) FROM region_dim WHERE region = '"Москва"') AS moscow_regions
FROM (SELECT 'registry_files' AS table_name, COUNT(*) AS rows FROM registry_files
      UNION ALL SELECT 'registry_lines', COUNT(*) FROM registry_lines
      UNION ALL SELECT 'region_dim', COUNT(*) FROM region_dim
      UNION ALL SELECT 'facility_store', COUNT(*) FROM facility_store
      UNION ALL SELECT 'load_log', COUNT(*) FROM load_log) t
"""

VARIANT_MERGED_HISTOGRAM_SQL = f"""
WITH k AS (SELECT region_id, region, LOWER(TRIM(REPLACE(region, '"', ''), ' ')) AS variant_key
           FROM region_dim WHERE region IS NOT NULL),
g AS (SELECT variant_key, ARG_MIN(region, region_id) AS label FROM k GROUP BY variant_key),
c AS (SELECT k.variant_key, g.label, COUNT(f.name) AS value
      FROM facility_store f JOIN k ON f.region_id = k.region_id JOIN g USING (variant_key)
      GROUP BY k.variant_key, g.label)
SELECT ROW_NUMBER() OVER (ORDER BY value DESC, label) AS rank, variant_key, label, value FROM c
"""
