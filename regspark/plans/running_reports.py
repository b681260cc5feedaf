"""Histogram, average and top regions after every load run, counted once.

What a run adds to each region is counted when the run is first seen and stored in
the table ``report_changes``. The reports after any run are sums of these changes, so
no facility is ever counted twice, however many runs follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regspark.functions.labels import merge_labels
from regspark.functions.numeric import rounded_ratio
from regspark.operators.reports import TOP_K
from regspark.operators.sizing import broadcast_if_small, materialize
from regspark.plans.warehouse import Warehouse

# One row per run and region id; a run that wrote nothing has one row of zeros, and
# facilities of no logged run have a null run.
CHANGES = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("at", T.TimestampNTZType()),
                        T.StructField("region_id", T.LongType()), T.StructField("facilities", T.LongType()),
                        T.StructField("named", T.LongType())])


def record_runs(log: DataFrame, facility_runs: DataFrame, facts: DataFrame, warehouse: Warehouse) -> None:
    """Count what the runs that ``report_changes`` lacks have added, all of them in one append."""
    first = warehouse.create_table("report_changes", CHANGES)
    logged = log.groupBy("run_id").agg(F.min("logged_at").alias("at"))
    known = warehouse.read("report_changes", CHANGES).where("run_id is not null").select("run_id").distinct()
    runs = materialize(logged.join(known, "run_id", "left_anti"))
    new = facility_runs.join(broadcast_if_small(runs), "run_id")
    written = facts.select("object_id", "region_id", "name").join(new, "object_id")
    if first:
        old = facts.select("object_id", "region_id", "name").join(
            facility_runs.join(broadcast_if_small(runs), "run_id", "left_semi"), "object_id", "left_anti")
        written = written.unionByName(old, allowMissingColumns=True)
    counted = written.groupBy("run_id", "at", "region_id").agg(
        F.count(F.lit(1)).alias("facilities"), F.count("name").alias("named"))
    nothing = runs.select("run_id", "at", F.lit(None).cast("long").alias("region_id"),
                          F.lit(0).cast("long").alias("facilities"), F.lit(0).cast("long").alias("named"))
    warehouse.append("report_changes", counted.unionByName(nothing).select(*CHANGES.fieldNames()))


def reports_after_each_run(changes: DataFrame, dim: DataFrame, k: int = TOP_K) -> DataFrame:
    """``run_id, report, rank, label, value``: the main run's reports as they stood after each run.

    Runs are ordered by their first event. A region counts from the run that wrote its
    first facility on, or from the start if it has none or an older one.
    """
    # One row per run.
    runs = materialize(changes.where("run_id is not null").select("run_id", "at").distinct().select(
        "run_id", F.row_number().over(Window.orderBy("at", "run_id")).alias("turn")))
    last = runs.count()
    per_turn = materialize(changes.join(broadcast_if_small(runs), "run_id", "left")
                           .groupBy("region_id", F.coalesce("turn", F.lit(0)).alias("turn"))
                           .agg(F.sum("facilities").alias("facilities"), F.sum("named").alias("named")))
    so_far = Window.partitionBy("region_id").orderBy("turn")
    regions = dim.select("region_id", "region")
    # A region's count holds from one change until the next.
    until = F.coalesce(F.lead("turn").over(so_far), F.lit(last + 1)) - 1
    since = F.greatest("turn", F.lit(1))
    counts = (per_turn.where("region_id is not null and facilities > 0")
              .select("region_id", F.sum("named").over(so_far).alias("named"), since.alias("since"), until.alias("until"))
              .where("since <= until").join(broadcast_if_small(regions), "region_id")
              .select("region", "named", F.explode(F.sequence("since", "until")).alias("turn")))
    by_value = Window.partitionBy("turn").orderBy(F.desc("value"), "label")

    def ranked(report: str, label) -> DataFrame:
        return (counts.groupBy("turn", label.alias("label")).agg(F.sum("named").cast("double").alias("value"))
                .select("turn", F.lit(report).alias("report"), F.row_number().over(by_value).cast("long").alias("rank"),
                        "label", "value"))

    began = (per_turn.where("facilities > 0").groupBy("region_id").agg(F.min("turn").alias("turn")))
    opened = (regions.join(broadcast_if_small(began), "region_id", "left")
              .groupBy(F.coalesce("turn", F.lit(0)).alias("turn")).agg(F.count(F.lit(1)).alias("regions")))
    sizes = (per_turn.groupBy("turn").agg(F.sum("facilities").alias("facilities"))
             .join(opened, "turn", "full").select("turn", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("facilities", "regions")]))
    # One row per run: the sizes of both tables after it.
    total = Window.orderBy("turn")
    average = (sizes.join(runs.select("turn").unionByName(runs.sparkSession.createDataFrame([(0,)], "turn int")), "turn", "right")
               .select("turn", F.sum("facilities").over(total).alias("facilities"), F.sum("regions").over(total).alias("regions"))
               .where("turn > 0")
               .select("turn", F.lit("average").alias("report"), F.lit(1).cast("long").alias("rank"),
                       F.lit(None).cast("string").alias("label"), rounded_ratio("facilities", "regions", 2).alias("value")))
    reports = (ranked("histogram", merge_labels("region")).unionByName(average)
               .unionByName(ranked("top3", F.col("region")).where(F.col("rank") <= k)))
    return reports.join(broadcast_if_small(runs), "turn").select("run_id", "report", "rank", "label", "value")
