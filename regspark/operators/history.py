"""The registry over time: growth by year, facility history over snapshots, what each load run did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regspark.operators.sizing import broadcast_if_small, materialize, written_copy

FACILITY = ("name", "region", "address", "date")

# dd.mm.yyyy or yyyy-mm-dd, with or without one space and a time.
_DATE = (r"\A(?:([0-9]{2})\.([0-9]{2})\.([0-9]{4})|([0-9]{4})-([0-9]{2})-([0-9]{2}))"
         r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9])?\z")


def year_of(date: Column | str) -> Column:
    """Year of a registration date text, null if the whole text is no valid calendar date."""
    def part(*groups: int) -> Column:
        return F.concat(*[F.regexp_extract(date, _DATE, g) for g in groups])

    return F.year(F.concat_ws("-", part(3, 4), part(2, 5), part(1, 6)).try_cast("date"))


def facility_growth(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """``region, year, registered, total``: named facilities per region text and registration year.

    ``total`` adds up this and all earlier years of the region. Rows whose date is
    no valid one count under a null year, without a total.
    """
    per_id = (facts.where(F.col("name").isNotNull() & F.col("region_id").isNotNull())
              .groupBy("region_id", year_of("date").alias("year")).agg(F.count(F.lit(1)).alias("n")))
    counts = (per_id.join(broadcast_if_small(dim.select("region_id", "region")), "region_id")
              .groupBy("region", "year").agg(F.sum("n").cast("long").alias("registered")))
    # A null year sorts last and so is in no other year's total.
    upto = (Window.partitionBy("region").orderBy(F.col("year").asc_nulls_last())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("region", "year", "registered",
                         F.when(F.col("year").isNotNull(), F.sum("registered").over(upto)).alias("total"))


def facility_history(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """``name, region, address, date, valid_from, valid_to``: when each facility was listed.

    One row per facility and unbroken run of snapshots that list it; ``valid_to`` is
    the next snapshot after the run, null if there is none. Each facility keeps one
    small number per snapshot, so a single shuffle, combined on the map side, is enough.
    """
    dates = broadcast_if_small(files.where(F.col("snapshot_date").isNotNull())
                               .select("file_id", "snapshot_date").dropDuplicates(["file_id"]))
    listed = written_copy(parsed.join(dates, "file_id").select(*FACILITY, "snapshot_date"), "listed-facilities")
    # One row per snapshot date.
    numbers = materialize(listed.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("number")))
    snapshots = (listed.join(broadcast_if_small(numbers), "snapshot_date")
                 .groupBy(*FACILITY).agg(F.collect_set("number").alias("numbers")))
    first = F.array_sort(F.array_except("numbers", F.transform("numbers", lambda n: n + 1)))
    after = F.array_sort(F.array_except(F.transform("numbers", lambda n: n + 1), F.col("numbers")))
    runs = snapshots.select(*FACILITY, F.inline(F.arrays_zip(first.alias("first"), after.alias("after"))))
    begin = numbers.select(F.col("number").alias("first"), F.col("snapshot_date").alias("valid_from"))
    end = numbers.select(F.col("number").alias("after"), F.col("snapshot_date").alias("valid_to"))
    return (runs.join(broadcast_if_small(begin), "first").join(broadcast_if_small(end), "after", "left")
            .select(*FACILITY, "valid_from", "valid_to"))


def load_history_by_run(log: DataFrame, classified: DataFrame, facility_runs: DataFrame, facts: DataFrame,
                        dim: DataFrame) -> DataFrame:
    """``run_id, file_id, accepted, refused, stored, new_regions`` for each logged load run.

    ``accepted`` and ``refused`` count the data lines of the run's file, ``stored`` the
    distinct facilities that the run wrote, and ``new_regions`` the stored regions whose
    earliest facility it wrote. Facilities of no logged run are older than all runs.
    """
    runs = materialize(log.groupBy("run_id").agg(F.min("logged_at").alias("at")))
    writers = facility_runs.join(broadcast_if_small(runs), "run_id")
    # One row per facility id, region and run.
    written = facts.select("object_id", "region_id").distinct().join(writers, "object_id", "left")
    stored = (written.where(F.col("run_id").isNotNull()).groupBy("run_id")
              .agg(F.count_distinct("object_id").alias("stored")))
    order = F.struct(F.col("run_id").isNotNull().alias("logged"), "at", "run_id")
    earliest = (written.where(F.col("region_id").isNotNull()).groupBy("region_id")
                .agg(F.min(order).alias("earliest")))
    new_regions = (earliest.join(broadcast_if_small(dim.select("region_id")), "region_id")
                   .where("earliest.logged").groupBy(F.col("earliest.run_id").alias("run_id"))
                   .agg(F.count(F.lit(1)).alias("new_regions")))
    checked = classified.groupBy("file_id").agg(F.count_if(F.col("reason") == "ok").alias("accepted"),
                                                F.count_if(F.col("reason") != "ok").alias("refused"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("accepted", "refused", "stored", "new_regions")]
    return (log.select("run_id", "file_id").distinct().join(checked, "file_id", "left")
            .join(stored, "run_id", "left").join(new_regions, "run_id", "left")
            .select("run_id", "file_id", *counts))
