"""Loading delivered lines into the stored regions and facilities.

A load parses all given lines, adds a region row for every region text not
stored yet, numbers the accepted facilities above the largest stored id,
appends them with their region ids and writes the refused lines with their
reasons. Stored rows are never changed, and loading is not idempotent: loading
the same lines twice stores their facilities twice, as the registry always has.

The lines are parsed once, into a table that feeds all writes. These go in
dependency order (rejects, then regions, then facts), so a failure leaves no fact
without its region, and a load whose facts are stored is complete. Each write is a
single job. A rebuild writes new tables and then replaces the old ones at once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regspark import schemas
from regspark.operators import ingest
from regspark.operators.files import file_order
from regspark.operators.numbering import positions_by_place, with_places, with_positions
from regspark.operators.sizing import broadcast_if_small, materialize, written_copy
from regspark.plans.warehouse import FACILITIES_WITH_LINEAGE, REJECTS_WITH_LOAD, Warehouse, create_tables


def largest_id(df: DataFrame, column: str) -> int:
    """The largest value of ``column`` in ``df``, 0 when it has none."""
    return int(df.agg(F.coalesce(F.max(column), F.lit(0)).alias("m")).first()["m"])


def largest_id_near(df: DataFrame, column: str, new: int) -> int:
    """Like :func:`largest_id` if that is ``new - 1`` or more, else some other value below ``new - 1``.

    Statistics of the stored files let the scan skip smaller ids, so it stays short as the table grows.
    """
    return largest_id(df if new <= 1 else df.where(F.col(column) >= new - 1), column)


def refuse_duplicate_keys(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a new key is already stored or appears twice among the new rows (one job)."""
    found = None
    for key in keys:
        clash = new.select(key).join(stored.select(key).distinct(), key, "left_semi")
        twice = new.groupBy(key).count().where(F.col("count") > 1).select(key)
        part = clash.unionByName(twice).select(F.lit(key).alias("key"))
        found = part if found is None else found.unionByName(part)
    hit = found.limit(1).collect()
    if hit:
        raise ValueError(f"refused: new {hit[0]['key']} values collide with stored or repeated ones")


# New region texts per load are few; up to this many are numbered in one ordered window.
SMALL_NUMBERING_ROWS = 100_000


def insert_if_absent(parsed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append one region row per region text not stored yet; returns the new rows.

    New ids are dense, in region-text order, above every stored id; a stored
    text keeps its id.
    """
    create_tables(warehouse)
    stored = warehouse.regions()
    start = largest_id(stored, "region_id")
    texts = parsed.select("region").distinct()
    known = stored.select("region").where(F.col("region").isNotNull()).distinct()
    new_texts = materialize(texts.join(known, "region", "left_anti"))
    if new_texts.count() <= SMALL_NUMBERING_ROWS:
        order = Window.orderBy("region")
        numbered = new_texts.select(
            (F.lit(start) + F.row_number().over(order)).cast("long").alias("region_id"), "region")
    else:
        numbered = with_positions(new_texts, ["region"], name="region_id", start=start)
    new = materialize(numbered.select("region_id", "region"))
    refuse_duplicate_keys(stored, new, ["region_id", "region"])
    warehouse.append("regions", new)
    return new


def region_ids(warehouse: Warehouse) -> DataFrame:
    """Region text to stored id; the smallest id when a text is stored twice."""
    return (warehouse.regions().where(F.col("region").isNotNull())
            .groupBy("region").agg(F.min("region_id").alias("region_id")))


def number_rows(parsed: DataFrame, warehouse: Warehouse,
                order_cols: Sequence[str | Column] = ("file_id", "line_no"), stored_input: bool = False) -> DataFrame:
    """Parsed rows with dense ``object_id`` above the largest stored id, in ``order_cols`` order.

    The numbering reads its input twice and keeps a copy of it first, unless
    ``stored_input`` says that it is a cheap scan of a stored table.
    """
    create_tables(warehouse)
    return with_positions(parsed, list(order_cols), name="object_id",
                          start=largest_id(warehouse.facilities(), "object_id"), materialize_input=not stored_input)


# Lines that one task decodes and splits: few lines are not spread over all cores.
LEAST_LINES, MOST_LINES = 10_000, 100_000


def judged_copy(data: DataFrame) -> DataFrame:
    """Data lines (``file_id, line_no, raw``) parsed once into a table of their own, ready to be numbered.

    The lines are put in order as bytes, before their texts are decoded and split. In
    each partition the accepted ones come first, so their places have no gaps.
    """
    # Adaptive execution sizes the parts by their bytes, and may leave one more than there are cores.
    lines, cores = data.count(), data.sparkSession.sparkContext.defaultParallelism
    parts = max(min(cores, -(-lines // LEAST_LINES)), -(-lines // MOST_LINES), 1)
    ranged = data.repartitionByRange(parts, "file_id", "line_no")
    judged = ingest.judged_rows(ingest.classify_lines(ingest.decode_data_lines(ranged)))
    return written_copy(with_places(judged, [F.col("reason") != "ok", "file_id", "line_no"]), "judged-lines")


def number_judged(judged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """The accepted rows of a :func:`judged_copy`, numbered like those of :func:`number_rows`."""
    return positions_by_place(judged.where("reason = 'ok'").drop("reason", "line"), name="object_id",
                              start=largest_id(warehouse.facilities(), "object_id"))


def append_facts(numbered: DataFrame, warehouse: Warehouse, load_id: str) -> DataFrame:
    """Append numbered rows as facilities under their region's id, without deduplication.

    Regions must be inserted first. Refuses ids that are not dense above the
    stored ones and rows whose region text is not stored. Returns the written
    rows with lineage.
    """
    ids = broadcast_if_small(materialize(region_ids(warehouse)))
    facts = numbered.join(ids, "region", "left").select(
        "object_id", "name", "address", "date", "region_id",
        "file_id", "line_no", "region", F.lit(load_id).alias("load_id"))
    # Different ids are counted by bitmaps of neighbouring ids, so that no row is shuffled.
    ranges = facts.groupBy(F.bitmap_bucket_number("object_id")).agg(
        F.min("object_id").alias("lo"), F.max("object_id").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("object_id"))).alias("ids"),
        F.count(F.when(F.col("region_id").isNull(), F.lit(1))).alias("unresolved"))
    bounds = ranges.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "ids", "unresolved")]).first()
    if bounds["n"] and (bounds["lo"] != largest_id_near(warehouse.facilities(), "object_id", bounds["lo"]) + 1
                        or bounds["hi"] - bounds["lo"] + 1 != bounds["n"]):
        raise ValueError("refused: new object ids are not dense above the stored ones")
    if bounds["ids"] != bounds["n"]:
        raise ValueError("refused: new object ids repeat")
    if bounds["unresolved"]:
        raise ValueError("refused: facilities without a stored region; insert regions first")
    warehouse.append("facilities", facts)
    return warehouse.loaded_rows(load_id)


def classified_copy(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """All data lines with their fields and outcome, parsed once into a table of their own."""
    return written_copy(ingest.classify_registry_lines(lines, headers), "classified-lines")


def append_rejects(classified: DataFrame, warehouse: Warehouse, load_id: str) -> None:
    """Write the refused lines with their reasons, once for each ``load_id``."""
    warehouse.create_table("rejects", REJECTS_WITH_LOAD)
    if warehouse.read("rejects", REJECTS_WITH_LOAD).where(F.col("load_id") == load_id).isEmpty():
        warehouse.append("rejects", ingest.reject_rows(classified).withColumn("load_id", F.lit(load_id)))


def append_new_rejects(classified: DataFrame, warehouse: Warehouse, load_id: str) -> None:
    """Write the refused lines that are not stored yet, whichever load met them first."""
    warehouse.create_table("rejects", REJECTS_WITH_LOAD)
    refused = ingest.reject_rows(classified)
    # Line numbers of other imports may be the same, so the text has to agree as well.
    written = warehouse.read("rejects").distinct()
    warehouse.append("rejects", refused.join(written, refused.columns, "left_anti").withColumn("load_id", F.lit(load_id)))


def load_registry(lines: DataFrame, warehouse: Warehouse, mode: str = "append",
                  load_id: str | None = None, strict: bool = False) -> DataFrame:
    """Import delivered lines: rejected lines, then new regions, then facilities.

    ``mode='append'`` adds to the stored tables; ``mode='overwrite'`` rebuilds
    them from these lines alone and replaces all three at once. With ``strict`` a
    line with an unmapped byte, no comma or fewer than two fields stops the import
    before anything is written; otherwise such lines are only rejected. Returns the
    loaded rows: ``file_id, line_no, object_id, name, region, address, date, region_id``.
    """
    load_id = load_id or uuid.uuid4().hex
    if mode == "overwrite":
        version = warehouse.new_version()
        load_registry(lines, version, load_id=load_id, strict=strict)
        warehouse.publish(version, "regions", "facilities", "rejects")
        return warehouse.loaded_rows(load_id)
    create_tables(warehouse)
    classified = classified_copy(lines)
    if strict:
        ingest.refuse_aborting_lines(classified)
    append_rejects(classified, warehouse, load_id)
    numbered = number_rows(ingest.clean_rows(ingest.project_fields(classified)), warehouse, stored_input=True)
    insert_if_absent(numbered, warehouse)
    return append_facts(numbered, warehouse, load_id)


# Message of a 'started' event, before the load's id.
STARTED_BY = "load "


def log_events(files: DataFrame, event: str, message: str | None, at: dt.datetime) -> DataFrame:
    return files.select(F.col("run_id").cast("long"), F.col("file_id").cast("long"),
                        F.lit(event).alias("event"),
                        F.lit(at).cast("timestamp_ntz").alias("logged_at"),
                        F.lit(message).cast("string").alias("message"))


def of_logged_loads(rows: DataFrame, log: DataFrame) -> DataFrame:
    """The ``rows`` (file_id, load_id) whose load the log says was started for their file.

    Plain imports number their files on their own, so a file id alone names no file.
    """
    started = (log.where((F.col("event") == "started") & F.col("message").startswith(STARTED_BY))
               .select("file_id", F.substring("message", len(STARTED_BY) + 1, 2**31 - 1).alias("load_id")).distinct())
    return rows.join(broadcast_if_small(started), ["file_id", "load_id"], "left_semi")


def committed_files(warehouse: Warehouse) -> DataFrame:
    """Files with a committed load: by the log, or by facts whose log entry was lost."""
    log = warehouse.read("load_log")
    by_log = log.where(F.col("event") == "committed").select("file_id").distinct()
    # Only facts of files without such an entry can add one; with no such file, Spark skips their scan.
    unsettled = log.join(broadcast_if_small(by_log), "file_id", "left_anti")
    loads = warehouse.read("facilities", FACILITIES_WITH_LINEAGE).select("file_id", "load_id")
    return by_log.unionByName(of_logged_loads(loads, unsettled).select("file_id")).distinct()


def resume_registry_load(lines: DataFrame, files: DataFrame, warehouse: Warehouse,
                         load_id: str | None = None, file_ids: DataFrame | None = None) -> DataFrame:
    """Load the files that have no committed load yet, in arrival order, each at most once.

    The log gets a 'started' event per file, then come the rejected lines, then the
    facts of all pending files in one job (all or none), then a 'committed' event per
    file, or a 'failed' one with the error. A stop between the facts and the log is
    repaired on the next run: files whose facts are stored count as committed and
    get their event. ``file_ids`` has the ``file_id`` of each file in ``lines`` once;
    without it the lines are read once more for them.
    """
    load_id = load_id or uuid.uuid4().hex
    create_tables(warehouse)
    warehouse.create_table("load_log", schemas.LOAD_LOG)
    warehouse.create_table("rejects", REJECTS_WITH_LOAD)
    log = warehouse.read("load_log")
    by_log = log.where(F.col("event") == "committed").select("file_id").distinct()
    done = materialize(committed_files(warehouse))
    lost = materialize(done.join(by_log, "file_id", "left_anti"))
    if not lost.isEmpty():
        start_run = largest_id(log, "run_id")
        repaired = with_positions(lost, ["file_id"], name="run_id", start=start_run)
        warehouse.append("load_log", log_events(repaired, "committed", "recovered from stored facts",
                                                 dt.datetime.now()))
    all_files = file_ids if file_ids is not None else lines.select("file_id").distinct()
    pending = all_files.join(broadcast_if_small(done), "file_id", "left_anti")
    order = broadcast_if_small(file_order(files.dropDuplicates(["file_id"])))
    unknown = F.struct(F.lit(True).alias("unknown"),
                       F.lit(None).cast("timestamp_ntz").alias("received_at"),
                       F.col("file_id").alias("file_id"))
    pending = materialize(pending.join(order, "file_id", "left")
                          .select("file_id", F.coalesce("order_key", unknown).alias("order_key")))
    if pending.isEmpty():
        return warehouse.loaded_rows(load_id)
    runs = materialize(with_positions(pending, ["order_key"], name="run_id",
                                      start=largest_id(warehouse.read("load_log"), "run_id")))
    warehouse.append("load_log", log_events(runs, "started", f"{STARTED_BY}{load_id}", dt.datetime.now()))
    try:
        loaded = _load_pending(lines, pending, warehouse, load_id)
    except Exception as error:
        warehouse.append("load_log", log_events(runs, "failed", str(error), dt.datetime.now()))
        raise
    warehouse.append("load_log", log_events(runs, "committed", None, dt.datetime.now()))
    return loaded


def _load_pending(lines: DataFrame, pending: DataFrame, warehouse: Warehouse, load_id: str) -> DataFrame:
    """Store the rejects, new regions and facts of the ``pending`` files (file_id, order_key)."""
    todo = (lines.join(broadcast_if_small(pending.select("file_id", "order_key")), "file_id")
            .select("file_id", "line_no", "raw"))
    classified = classified_copy(todo, ingest.header_positions(todo, files=pending.select("file_id")))
    parsed = ingest.clean_rows(ingest.project_fields(classified)).join(
        broadcast_if_small(pending.select("file_id", "order_key")), "file_id")
    numbered = number_rows(parsed, warehouse, order_cols=("order_key", "file_id", "line_no"), stored_input=True)
    # Rejects first: once a file's facts are stored it counts as done. Those that a
    # stopped run has written already are not written again.
    written = of_logged_loads(warehouse.read("rejects", REJECTS_WITH_LOAD), warehouse.read("load_log")).select(
        "file_id", "line_no").distinct()
    warehouse.append("rejects", ingest.reject_rows(classified).join(written, ["file_id", "line_no"], "left_anti")
                     .withColumn("load_id", F.lit(load_id)))
    insert_if_absent(numbered, warehouse)
    return append_facts(numbered, warehouse, load_id)
