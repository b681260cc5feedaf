"""Key and constraint checks over the stored tables, and undoing repeated loads.

Parquet tables enforce no declared constraint, so each one is an explicit
check that returns its violations as rows. All checks are aggregations with
map-side partial aggregation or anti-joins against the small dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark.functions.text import variant_key
from regspark.operators.sizing import broadcast_if_small

FACT_REQUIRED = ("object_id", "name", "address", "date")
DIM_REQUIRED = ("region_id", "region")
CONTENT = ("name", "address", "date", "region_id")


def _null_rows(df: DataFrame, table: str, id_col: str, required: tuple[str, ...]) -> DataFrame:
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return (df.where(F.size(nulls) > 0)
            .select(F.col(id_col).alias("id"), F.explode(nulls).alias("column_name"))
            .groupBy("id", "column_name").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), "id", "column_name", "occurrences"))


def check_not_null(facts: DataFrame, dim: DataFrame, fact_table: str = "facility_store",
                   dim_table: str = "region_dim") -> DataFrame:
    """Per table, row id and required column: rows holding a null there. Empty strings pass."""
    return (_null_rows(facts, fact_table, "object_id", FACT_REQUIRED)
            .unionByName(_null_rows(dim, dim_table, "region_id", DIM_REQUIRED)))


def _duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "occurrences"))


def check_unique(facts: DataFrame, dim: DataFrame, fact_table: str = "facility_store",
                 dim_table: str = "region_dim") -> DataFrame:
    """Values held by more than one row: facility ids, region ids and region names."""
    return (_duplicates(facts, fact_table, "object_id")
            .unionByName(_duplicates(dim, dim_table, "region_id"))
            .unionByName(_duplicates(dim, dim_table, "region")))


def check_foreign_key(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose non-null region id the dimension lacks, repeats included."""
    ids = broadcast_if_small(dim.select("region_id").where(F.col("region_id").isNotNull()))
    return (facts.where(F.col("region_id").isNotNull())
            .join(ids, "region_id", "left_anti").select("object_id", "region_id"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations"))


def integrity_report(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """All six checks with their number of violations, 0 when none.

    Null counts are summed per task without a shuffle; each uniqueness check
    is one aggregation of its own column.
    """
    def nulls_in(df: DataFrame, required: tuple[str, ...]) -> DataFrame:
        per_row = sum((F.col(c).isNull().cast("long") for c in required), F.lit(0))
        return df.agg(F.coalesce(F.sum(per_row), F.lit(0)).alias("violations"))

    null_required = nulls_in(facts, FACT_REQUIRED).unionByName(nulls_in(dim, DIM_REQUIRED)) \
        .agg(F.sum("violations").alias("violations"))
    parts = [
        ("null_required", null_required),
        ("duplicate_object_id", _count(_duplicates(facts, "facility_store", "object_id"))),
        ("duplicate_region_id", _count(_duplicates(dim, "region_dim", "region_id"))),
        ("duplicate_region_name", _count(_duplicates(dim, "region_dim", "region"))),
        ("orphan_region_id", _count(check_foreign_key(facts, dim))),
        ("null_region_id", _count(facts.where(F.col("region_id").isNull()))),
    ]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("check_name"), F.col("violations").cast("long"))
        out = row if out is None else out.unionByName(row)
    return out


def duplicate_facility_groups(facts: DataFrame) -> DataFrame:
    """Groups of two or more fact rows with equal name, address, date and region id.

    Null equals null. Aggregated in two levels, per (content, id) and then per
    content, so a group with many rows is combined on the map side.
    """
    per_id = facts.groupBy(*CONTENT, "object_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.groupBy(*CONTENT)
            .agg(F.sum("n").cast("long").alias("rows"), F.count("object_id").alias("ids"),
                 F.min("object_id").alias("min_object_id"))
            .where(F.col("rows") >= 2)
            .select(*CONTENT, "rows", "ids", "min_object_id"))


def dedup_facilities(facts: DataFrame) -> DataFrame:
    """One fact per distinct content with the smallest object id; text is compared exactly."""
    return (facts.groupBy(*CONTENT).agg(F.min("object_id").alias("object_id"))
            .select("object_id", *CONTENT))


def region_key_variants(dim: DataFrame) -> DataFrame:
    """Stored regions whose spelling-insensitive key is shared with another region text."""
    keyed = dim.where(F.col("region").isNotNull()).select(
        variant_key("region").alias("variant_key"), "region_id", "region")
    shared = (keyed.groupBy("variant_key").agg(F.count_distinct("region").alias("texts"))
              .where(F.col("texts") > 1).select("variant_key"))
    return keyed.join(shared, "variant_key", "left_semi").select("variant_key", "region_id", "region")


# Expected-result SQL (DuckDB dialect) stating what the checks return.

def _null_sql(table: str, id_col: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, {id_col} AS id, '{column}' AS column_name, "
            f"COUNT(*) AS occurrences FROM {table} WHERE {column} IS NULL GROUP BY {id_col}")


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    [_null_sql("facility_store", "object_id", c) for c in FACT_REQUIRED]
    + [_null_sql("region_dim", "region_id", c) for c in DIM_REQUIRED])


def _dup_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST({column} AS VARCHAR) AS value, COUNT(*) AS occurrences FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING COUNT(*) > 1")


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    [_dup_sql("facility_store", "object_id"), _dup_sql("region_dim", "region_id"),
     _dup_sql("region_dim", "region")])

CHECK_FOREIGN_KEY_SQL = """
SELECT object_id, region_id FROM facility_store f
WHERE region_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM region_dim r WHERE r.region_id = f.region_id)
"""

INTEGRITY_REPORT_SQL = f"""
SELECT 'null_required' AS check_name, COALESCE(SUM(occurrences), 0) AS violations
  FROM ({CHECK_NOT_NULL_SQL})
UNION ALL SELECT 'duplicate_object_id', COUNT(*) FROM ({CHECK_UNIQUE_SQL}) WHERE column_name = 'object_id'
UNION ALL SELECT 'duplicate_region_id', COUNT(*) FROM ({CHECK_UNIQUE_SQL}) WHERE column_name = 'region_id'
UNION ALL SELECT 'duplicate_region_name', COUNT(*) FROM ({CHECK_UNIQUE_SQL}) WHERE column_name = 'region'
UNION ALL SELECT 'orphan_region_id', COUNT(*) FROM ({CHECK_FOREIGN_KEY_SQL})
UNION ALL SELECT 'null_region_id', COUNT(*) FROM facility_store WHERE region_id IS NULL
"""

DUPLICATE_FACILITY_GROUPS_SQL = """
SELECT name, address, date, region_id, COUNT(*) AS rows, COUNT(DISTINCT object_id) AS ids,
       MIN(object_id) AS min_object_id
FROM facility_store GROUP BY name, address, date, region_id HAVING COUNT(*) >= 2
"""

DEDUP_FACILITIES_SQL = """
SELECT MIN(object_id) AS object_id, name, address, date, region_id
FROM facility_store GROUP BY name, address, date, region_id
"""

REGION_KEY_VARIANTS_SQL = """
WITH k AS (SELECT LOWER(TRIM(REPLACE(region, '"', ''), ' ')) AS variant_key, region_id, region
           FROM region_dim WHERE region IS NOT NULL)
SELECT variant_key, region_id, region FROM k
WHERE variant_key IN (SELECT variant_key FROM k GROUP BY variant_key HAVING COUNT(DISTINCT region) > 1)
"""


def incoming_region_variants(parsed: DataFrame, dim: DataFrame) -> DataFrame:
    """Incoming region texts not stored exactly, with stored regions of the same variant key.

    ``region, lines, stored_region_id, stored_region``: one row per such text
    and matching stored region, so a loader can map spellings such as
    ``Москва`` or ``"Москва "`` to ``"Москва"`` before a load adds them.
    """
    stored = dim.where(F.col("region").isNotNull()).select(
        F.col("region_id").alias("stored_region_id"), F.col("region").alias("stored_region"),
        variant_key("region").alias("variant_key"))
    stored = broadcast_if_small(stored)
    incoming = parsed.groupBy("region").agg(F.count(F.lit(1)).alias("lines"))
    unknown = incoming.join(stored.select(F.col("stored_region").alias("region")), "region", "left_anti")
    return (unknown.withColumn("variant_key", variant_key("region"))
            .join(stored, "variant_key")
            .select("region", "lines", "stored_region_id", "stored_region"))
