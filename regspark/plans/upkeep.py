"""Keeping the stored tables in order: repairing their constraints and merging small files.

Both write new tables and replace the old ones at once, so readers always see
complete tables and a stop halfway changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark import schemas
from regspark.operators.sizing import broadcast_if_small, materialize, written_copy
from regspark.plans.warehouse import (
    FACILITIES_WITH_LINEAGE, LINEAGE, REJECTS_WITH_LOAD, Warehouse, create_tables,
)

ROWS_PER_FILE = 2_000_000


def repair_store(warehouse: Warehouse) -> DataFrame:
    """Make the stored tables keep their constraints; every facility left, with its ``outcome``.

    Regions of one text become the one with the smallest id, facilities move to it, and
    exact repeats become one row. Facilities without a required text, of an unknown
    region, or sharing their id with a different valid one leave the store for the
    table ``set_aside``.
    """
    create_tables(warehouse)
    dim = warehouse.regions().where(F.col("region_id").isNotNull() & F.col("region").isNotNull())
    kept = dim.groupBy("region").agg(F.min("region_id").alias("kept_id"))
    moves = materialize(dim.join(kept, "region").groupBy("region_id").agg(F.min("kept_id").alias("kept_id")))
    columns = schemas.FACILITIES.fieldNames()
    facts = (warehouse.read("facilities", FACILITIES_WITH_LINEAGE).join(broadcast_if_small(moves), "region_id", "left")
             .withColumn("orphan", F.col("region_id").isNotNull() & F.col("kept_id").isNull())
             .withColumn("region_id", F.coalesce("kept_id", "region_id"))
             .groupBy(*columns, "orphan").agg(F.max(F.struct(*LINEAGE.fieldNames())).alias("lineage")))
    missing = F.col("object_id").isNull() | F.col("name").isNull() | F.col("address").isNull() | F.col("date").isNull()
    judged = written_copy(facts.select(*columns, "lineage.*", F.when(missing, "null_required").when(
        F.col("orphan"), "orphan_region").alias("outcome")), "judged-facilities")
    repeated = (judged.where(F.col("outcome").isNull()).groupBy("object_id").count().where("count > 1")
                .select("object_id", F.lit(True).alias("repeated")))
    outcome = F.coalesce("outcome", F.when(F.col("repeated"), "duplicate_id"), F.lit("ok"))
    judged = written_copy(judged.join(repeated, "object_id", "left").withColumn("outcome", outcome)
                          .drop("repeated"), "repaired-facilities")
    version = warehouse.new_version()
    version.write("regions", kept.select(F.col("kept_id").alias("region_id"), "region"))
    version.write("facilities", judged.where("outcome = 'ok'").drop("outcome"))
    version.write("set_aside", judged.where("outcome != 'ok'"))
    warehouse.publish(version, "regions", "facilities", "set_aside")
    return judged.select(*columns, "outcome")


def compact_tables(warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge the files and appended parts of regions, facilities and rejects: ``table_name, rows, files_before, files_after``.

    The number of files follows from the number of rows. Rows keep the load that wrote
    them, so a stream goes on afterwards and still knows its finished batches.
    """
    create_tables(warehouse)
    warehouse.create_table("rejects", REJECTS_WITH_LOAD)
    tables = {"regions": schemas.REGIONS, "facilities": FACILITIES_WITH_LINEAGE, "rejects": REJECTS_WITH_LOAD}
    version, found = warehouse.new_version(), []
    for table, schema in tables.items():
        rows = warehouse.read(table, schema)
        count, before = rows.count(), len(rows.inputFiles())
        version.write(table, rows.coalesce(max(1, min(before, -(-count // rows_per_file)))))
        found.append((table, count, before, len(version.read(table, schema).inputFiles())))
    warehouse.publish(version, *tables)
    return warehouse.spark.createDataFrame(
        found, "table_name string, rows long, files_before long, files_after long")
