"""Importing deliveries year by year into one store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark import schemas
from regspark.operators.sizing import broadcast_if_small, materialize
from regspark.plans.load import committed_files, of_logged_loads, resume_registry_load
from regspark.plans.warehouse import FACILITIES_WITH_LINEAGE, REJECTS_WITH_LOAD, Warehouse, create_tables
from regspark.session import fresh_run_folder


def lines_by_round(lines: DataFrame, rounds: DataFrame) -> DataFrame:
    """The lines of the files in ``rounds`` (file_id, round), copied once with a folder for each round.

    A filter on ``round`` then reads that round's lines only, however many rounds there are.
    """
    path = fresh_run_folder(lines.sparkSession, "lines-by-round")
    placed = lines.join(broadcast_if_small(rounds), "file_id").select("file_id", "line_no", "raw", "round")
    placed.write.partitionBy("round").parquet(path)
    return lines.sparkSession.read.schema(placed.schema).parquet(path)


def import_in_rounds(lines: DataFrame, files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Import the files of each year of arrival as a round of its own; ``file_id, round, stored, refused``.

    Years come in order, files of unknown arrival last. A round knows the earlier ones
    only by the store and its log, so a stopped or repeated round loads only the files
    that are still missing. ``stored`` and ``refused`` are counted in the store.
    """
    create_tables(warehouse)
    warehouse.create_table("load_log", schemas.LOAD_LOG)
    warehouse.create_table("rejects", REJECTS_WITH_LOAD)
    years = files.dropDuplicates(["file_id"]).select("file_id", F.year("received_at").alias("round"))
    rounds = materialize(lines.select("file_id").distinct().join(broadcast_if_small(years), "file_id", "left"))
    found = [row["round"] for row in rounds.select("round").distinct().collect()]
    done = broadcast_if_small(materialize(committed_files(warehouse)))
    missing = materialize(rounds.join(done, "file_id", "left_anti"))
    delivered = lines_by_round(lines, missing)
    for year in sorted(found, key=lambda y: (y is None, y)):
        of_year = F.col("round").eqNullSafe(F.lit(year).cast("int"))
        resume_registry_load(delivered.where(of_year).drop("round"), files, warehouse,
                             file_ids=missing.where(of_year).select("file_id"))

    def count(table: str, schema, name: str) -> DataFrame:
        rows = of_logged_loads(warehouse.read(table, schema).select("file_id", "load_id"), warehouse.read("load_log"))
        return rows.groupBy("file_id").agg(F.count(F.lit(1)).alias(name))

    return (rounds.join(count("facilities", FACILITIES_WITH_LINEAGE, "stored"), "file_id", "left")
            .join(count("rejects", REJECTS_WITH_LOAD, "refused"), "file_id", "left")
            .select("file_id", "round", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stored", "refused")]))
