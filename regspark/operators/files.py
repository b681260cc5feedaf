"""Per-file views of deliveries: arrival order, redeliveries, load state, outcomes.

``registry_files`` and ``load_log`` hold one or a few rows per file and are
small next to the line data; line-level inputs are always aggregated per file
before they meet them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regspark.functions.codepage import decode_cp1251
from regspark.functions.fields import drop_leading_field, reject_reason, with_split_fields
from regspark.functions.numeric import rounded_ratio
from regspark.operators.sizing import broadcast_if_small, evaluate_once, materialize


def outcome_counts(classified: DataFrame) -> DataFrame:
    """``file_id, reason, lines`` over classified data lines."""
    return classified.groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("lines"))


def reject_summary_by_file(classified: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines per file and outcome, with the file's name (null if unknown)."""
    names = broadcast_if_small(files.select("file_id", "file_name").dropDuplicates(["file_id"]))
    return (outcome_counts(classified).join(names, "file_id", "left")
            .select("file_id", "file_name", "reason", "lines"))


def accepted_share_by_file(classified: DataFrame, files: DataFrame, scale: int = 2) -> DataFrame:
    """Per delivered file: data lines, accepted lines and their rounded ratio."""
    per_file = classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason") == "ok", F.lit(1))).alias("accepted"))
    counted = files.select("file_id").join(per_file, "file_id", "left")
    data_lines = F.coalesce("data_lines", F.lit(0)).cast("long")
    accepted = F.coalesce("accepted", F.lit(0)).cast("long")
    return counted.select("file_id", data_lines.alias("data_lines"), accepted.alias("accepted"),
                          rounded_ratio(accepted, data_lines, scale).alias("ratio"))


def header_rows_in_data(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines whose bytes equal their own file's header line, with their outcome.

    ``headers`` is :func:`regspark.operators.ingest.header_lines`. Lines are
    first matched on (file, hash, length) against a small table, so only
    candidate lines meet the header bytes.
    """
    keyed = headers.select(F.col("file_id").alias("h_file_id"),
                           F.col("header_line_no").alias("h_line_no"),
                           F.xxhash64("header_raw").alias("h_hash"),
                           F.length("header_raw").alias("h_length"))
    candidates = (lines.where(F.length("raw") > 0)
                  .join(broadcast_if_small(keyed),
                        (F.col("file_id") == F.col("h_file_id"))
                        & (F.xxhash64("raw") == F.col("h_hash"))
                        & (F.length("raw") == F.col("h_length"))
                        & (F.col("line_no") > F.col("h_line_no")), "left_semi"))
    header_bytes = headers.select(F.col("file_id").alias("h_file_id"), "header_raw")
    exact = (candidates.join(header_bytes, F.col("file_id") == F.col("h_file_id"))
             .where(F.col("raw") == F.col("header_raw")))
    decoded = exact.select("file_id", "line_no", decode_cp1251("raw").alias("line"))
    rest = evaluate_once(decoded.withColumn("rest", drop_leading_field("line")))
    split = with_split_fields(rest, "rest", "fields")
    return split.select("file_id", "line_no", "line", reject_reason("line", "fields").alias("reason"))


def file_order(files: DataFrame) -> DataFrame:
    """``file_id, order_key``: arrival order by received_at then file_id, unknown times last."""
    return files.select("file_id", F.struct(
        F.col("received_at").isNull().alias("unknown"), F.col("received_at"),
        F.col("file_id")).alias("order_key"))


def new_regions_by_file(parsed: DataFrame, files: DataFrame, dim: DataFrame) -> DataFrame:
    """For each region text not stored yet, the first file in arrival order that delivers it.

    Files absent from ``files`` sort last, by file id.
    """
    stored = broadcast_if_small(dim.select("region").where(F.col("region").isNotNull()).distinct())
    per_file = (parsed.select("file_id", "region").distinct()
                .join(stored, "region", "left_anti"))
    order = broadcast_if_small(file_order(files.dropDuplicates(["file_id"])))
    keyed = per_file.join(order, "file_id", "left").select(
        "region", "file_id",
        F.coalesce("order_key", F.struct(F.lit(True).alias("unknown"),
                                         F.lit(None).cast("timestamp_ntz").alias("received_at"),
                                         F.col("file_id").alias("file_id"))).alias("order_key"))
    first = keyed.groupBy("region").agg(F.min_by("file_id", "order_key").alias("file_id"))
    return first.select("file_id", "region")


def region_counts_by_snapshot(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Accepted lines per snapshot date and region, counted per file first."""
    per_file = parsed.groupBy("file_id", "region").agg(F.count(F.lit(1)).alias("n"))
    dates = broadcast_if_small(files.select("file_id", "snapshot_date").dropDuplicates(["file_id"]))
    return (per_file.join(dates, "file_id", "left")
            .groupBy("snapshot_date", "region").agg(F.sum("n").cast("long").alias("lines")))


def incoming_region_counts(parsed: DataFrame) -> DataFrame:
    """Per region text: accepted lines, distinct delivering files and the smallest file id."""
    per_file = parsed.groupBy("region", "file_id").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("region").agg(
        F.sum("n").cast("long").alias("lines"), F.count("file_id").alias("files"),
        F.min("file_id").alias("first_file_id"))


def key_exists(parsed: DataFrame, dim: DataFrame) -> DataFrame:
    """Per incoming region text: whether the dimension stores it exactly, and its line count."""
    stored = broadcast_if_small(dim.select("region").where(F.col("region").isNotNull())
                                .distinct().withColumn("stored", F.lit(True)))
    counts = parsed.groupBy("region").agg(F.count(F.lit(1)).alias("lines"))
    return counts.join(stored, "region", "left").select(
        "region", F.coalesce("stored", F.lit(False)).alias("stored"), "lines")


def resolve_foreign_key(parsed: DataFrame, dim: DataFrame) -> DataFrame:
    """Each accepted row with the smallest stored id of its region text, null when unstored."""
    ids = broadcast_if_small(dim.where(F.col("region").isNotNull())
                             .groupBy("region").agg(F.min("region_id").alias("region_id")))
    return parsed.join(ids, "region", "left").select("file_id", "line_no", "region", "region_id")


def late_files(files: DataFrame) -> DataFrame:
    """Files that arrived after a file of a strictly later snapshot.

    The earliest arrival per snapshot date is reduced to a running minimum over
    later dates; dates are few (one per extract day), so that window and the
    broadcast back to the files are small whatever the number of files.
    """
    known = files.where(F.col("snapshot_date").isNotNull() & F.col("received_at").isNotNull())
    per_date = known.groupBy("snapshot_date").agg(F.min("received_at").alias("first_received"))
    later = Window.orderBy(F.col("snapshot_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = materialize(per_date.select(
        "snapshot_date", F.min("first_received").over(later).alias("later_min_received")))
    flagged = known.join(broadcast_if_small(bounds), "snapshot_date")
    micros = F.timestamp_diff("MICROSECOND", F.col("snapshot_date").cast("timestamp_ntz"),
                              F.col("received_at"))
    hour = F.lit(3_600_000_000)
    lag_hours = F.call_function("div", micros - F.pmod(micros, hour), hour)
    return (flagged.where(F.col("later_min_received") < F.col("received_at"))
            .select("file_id", "file_name", "snapshot_date", "received_at",
                    lag_hours.cast("long").alias("lag_hours")))


def latest_delivery_per_file_name(files: DataFrame) -> DataFrame:
    """Per file name: its latest delivery (ties and nulls broken by the larger file id) and count."""
    order = F.struct(F.col("received_at").isNotNull(), F.col("received_at"), F.col("file_id"))
    latest = F.max_by(F.struct("file_id", "received_at"), order)
    return (files.groupBy("file_name")
            .agg(latest.alias("latest"), F.count(F.lit(1)).alias("deliveries"))
            .select("file_name", "latest.file_id", "latest.received_at", "deliveries"))


def redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """For each repeated delivery of a name: its first delivery and whether both are identical.

    Identical means the same set of line numbers with equal bytes at each. Lines
    are compared by (line number, SHA-256 of the bytes) in a join keyed by line,
    which spreads even one very large file over all tasks; only the lines of
    files involved in a redelivery are read into it.
    """
    first_key = F.struct(F.col("received_at").isNull(), F.col("received_at"), F.col("file_id"))
    firsts = files.groupBy("file_name").agg(F.min_by("file_id", first_key).alias("first_file_id"))
    pairs = materialize(files.join(firsts, "file_name")
                        .where(F.col("file_id") != F.col("first_file_id"))
                        .select("file_id", "first_file_id"))
    involved = broadcast_if_small(
        pairs.select("file_id").unionByName(pairs.select(F.col("first_file_id").alias("file_id")))
        .distinct())
    digests = (lines.join(involved, "file_id", "left_semi")
               .select("file_id", "line_no", F.sha2("raw", 256).alias("digest")))
    counts = digests.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    pair_b = broadcast_if_small(pairs)
    later = digests.join(pair_b, "file_id").select("file_id", "first_file_id", "line_no", "digest")
    first = digests.select(F.col("file_id").alias("first_file_id"), "line_no",
                           F.col("digest").alias("first_digest"))
    matches = (later.join(first, ["first_file_id", "line_no"])
               .where(F.col("digest") == F.col("first_digest"))
               .groupBy("file_id").agg(F.count(F.lit(1)).alias("matched")))
    n_later = counts.select("file_id", F.col("n").alias("n_later"))
    n_first = counts.select(F.col("file_id").alias("first_file_id"), F.col("n").alias("n_first"))
    return (pair_b.join(n_later, "file_id", "left").join(n_first, "first_file_id", "left")
            .join(matches, "file_id", "left")
            .select("file_id", "first_file_id",
                    ((F.coalesce("n_later", F.lit(0)) == F.coalesce("n_first", F.lit(0)))
                     & (F.coalesce("matched", F.lit(0)) == F.coalesce("n_later", F.lit(0))))
                    .alias("identical")))


def load_status_by_file(files: DataFrame, log: DataFrame, keep_unlogged: bool = True) -> DataFrame:
    """Per file: committed, else its latest logged event ('failed' wins a tie), else never.

    ``committed_at`` is the earliest committed time and ``attempts`` the number
    of distinct runs; repeated log rows change nothing.
    """
    committed = F.col("event") == "committed"
    latest_key = F.struct(F.col("logged_at"), (F.col("event") == "failed").alias("failed"))
    per_run = log.groupBy("file_id", "run_id").agg(
        F.max(committed).alias("committed"),
        F.min(F.when(committed, F.col("logged_at"))).alias("committed_at"),
        F.max_by("event", latest_key).alias("latest_event"),
        F.max(latest_key).alias("latest_key"))
    per_file = per_run.groupBy("file_id").agg(
        F.max("committed").alias("committed"), F.min("committed_at").alias("committed_at"),
        F.max_by("latest_event", "latest_key").alias("latest_event"),
        F.count("run_id").alias("attempts"))
    if keep_unlogged:
        base = files.select("file_id").distinct().join(per_file, "file_id", "left")
    else:
        base = per_file
    status = (F.when(F.col("committed"), F.lit("committed"))
              .when(F.col("latest_event").isNotNull(), F.col("latest_event"))
              .otherwise(F.lit("never")))
    return base.select("file_id", status.alias("status"), "committed_at",
                       F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))


# Spellings of the windows-1251 code page seen in declarations, after lower-casing and
# removing spaces, hyphens and underscores.
WINDOWS_1251_SPELLINGS = ("windows1251", "cp1251", "win1251", "1251", "xcp1251", "ansi1251")


def canonical_encoding(declared: Column | str) -> Column:
    """``windows-1251`` for any spelling of that code page, else the lower-cased declaration."""
    col = F.col(declared) if isinstance(declared, str) else declared
    squeezed = F.regexp_replace(F.lower(col), "[ _-]", "")
    return F.when(squeezed.isin(*WINDOWS_1251_SPELLINGS), F.lit("windows-1251")).otherwise(
        F.lower(F.trim(col)))


def declared_encodings(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered file: declared code page, its canonical name, lines, lines with an unmapped byte.

    ``unmapped_lines`` counts lines holding byte 0x98, which windows-1251 lacks,
    so a file declared as that code page with such lines is damaged or mislabelled.
    Line counts are aggregated per file before meeting ``files``.
    """
    unmapped = F.instr(F.decode("raw", "ISO-8859-1"), "\u0098") > 0
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(unmapped, F.lit(1))).alias("unmapped_lines"))
    return (files.select("file_id", "encoding").join(per_file, "file_id", "left")
            .select("file_id", "encoding", canonical_encoding("encoding").alias("canonical_encoding"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("unmapped_lines", F.lit(0)).cast("long").alias("unmapped_lines")))


def load_runs(log: DataFrame) -> DataFrame:
    """One row per load run: its file, start, end, outcome, duration and error message.

    The outcome is ``committed`` when the run logged a commit, else ``failed``
    when it logged a failure, else ``stopped`` (started and never finished).
    ``finished_at`` is the earliest commit, else the earliest failure; the
    message is that of the earliest failure. Repeated log rows change nothing.
    """
    event = F.col("event")
    first_failure = F.min_by(F.col("message"), F.when(event == "failed", F.col("logged_at")))
    runs = log.groupBy("run_id").agg(
        F.min("file_id").alias("file_id"),
        F.min(F.when(event == "started", F.col("logged_at"))).alias("started_at"),
        F.min(F.when(event == "committed", F.col("logged_at"))).alias("committed_at"),
        F.min(F.when(event == "failed", F.col("logged_at"))).alias("failed_at"),
        first_failure.alias("message"))
    outcome = (F.when(F.col("committed_at").isNotNull(), F.lit("committed"))
               .when(F.col("failed_at").isNotNull(), F.lit("failed"))
               .otherwise(F.lit("stopped")))
    finished = F.coalesce("committed_at", "failed_at")
    seconds = F.timestamp_diff("SECOND", F.col("started_at"), finished)
    return runs.select("run_id", "file_id", "started_at", finished.alias("finished_at"),
                       outcome.alias("outcome"), seconds.alias("seconds"),
                       F.when(outcome == "failed", F.col("message")).alias("message"))


# Expected-result SQL (DuckDB dialect) for the views over registry_files and load_log.

LATE_FILES_SQL = """
SELECT f.file_id, f.file_name, f.snapshot_date, f.received_at,
       CAST(FLOOR((EPOCH_US(f.received_at) - EPOCH_US(CAST(f.snapshot_date AS TIMESTAMP)))
                  / 3600000000.0) AS BIGINT) AS lag_hours
FROM registry_files f
WHERE f.snapshot_date IS NOT NULL AND f.received_at IS NOT NULL
  AND EXISTS (SELECT 1 FROM registry_files g
              WHERE g.snapshot_date > f.snapshot_date AND g.received_at < f.received_at)
"""

LATEST_DELIVERY_PER_FILE_NAME_SQL = """
SELECT file_name, file_id, received_at, deliveries FROM (
  SELECT file_name, file_id, received_at, COUNT(*) OVER (PARTITION BY file_name) AS deliveries,
         ROW_NUMBER() OVER (PARTITION BY file_name
                            ORDER BY received_at DESC NULLS LAST, file_id DESC) AS rn
  FROM registry_files) WHERE rn = 1
"""

LOAD_STATUS_BY_FILE_SQL = """
WITH s AS (
  SELECT file_id, BOOL_OR(event = 'committed') AS committed,
         MIN(CASE WHEN event = 'committed' THEN logged_at END) AS committed_at,
         COUNT(DISTINCT run_id) AS attempts
  FROM load_log GROUP BY file_id),
l AS (
  SELECT file_id, event FROM (
    SELECT file_id, event, ROW_NUMBER() OVER (PARTITION BY file_id
                                              ORDER BY logged_at DESC, (event = 'failed') DESC) AS rn
    FROM load_log) WHERE rn = 1)
SELECT f.file_id,
       CASE WHEN s.committed THEN 'committed' WHEN l.event IS NOT NULL THEN l.event ELSE 'never' END
         AS status,
       s.committed_at, COALESCE(s.attempts, 0) AS attempts
FROM (SELECT DISTINCT file_id FROM registry_files) f
LEFT JOIN s ON s.file_id = f.file_id LEFT JOIN l ON l.file_id = f.file_id
"""

REDELIVERED_FILES_SQL = """
WITH firsts AS (
  SELECT file_name, file_id AS first_file_id FROM (
    SELECT file_name, file_id,
           ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY received_at NULLS LAST, file_id) AS rn
    FROM registry_files) WHERE rn = 1),
pairs AS (
  SELECT f.file_id, p.first_file_id FROM registry_files f JOIN firsts p USING (file_name)
  WHERE f.file_id <> p.first_file_id)
SELECT p.file_id, p.first_file_id,
       NOT EXISTS (
         SELECT 1 FROM (SELECT line_no, raw FROM registry_lines WHERE file_id = p.file_id) a
         FULL JOIN (SELECT line_no, raw FROM registry_lines WHERE file_id = p.first_file_id) b
           ON a.line_no = b.line_no
         WHERE a.line_no IS NULL OR b.line_no IS NULL OR a.raw <> b.raw) AS identical
FROM pairs p
"""

LOAD_RUNS_SQL = """
WITH r AS (
  SELECT run_id, MIN(file_id) AS file_id,
         MIN(CASE WHEN event = 'started' THEN logged_at END) AS started_at,
         MIN(CASE WHEN event = 'committed' THEN logged_at END) AS committed_at,
         MIN(CASE WHEN event = 'failed' THEN logged_at END) AS failed_at,
         ARG_MIN(message, CASE WHEN event = 'failed' THEN logged_at END) AS message
  FROM load_log GROUP BY run_id)
SELECT run_id, file_id, started_at, COALESCE(committed_at, failed_at) AS finished_at,
       CASE WHEN committed_at IS NOT NULL THEN 'committed'
            WHEN failed_at IS NOT NULL THEN 'failed' ELSE 'stopped' END AS outcome,
       DATE_DIFF('second', started_at, COALESCE(committed_at, failed_at)) AS seconds,
       CASE WHEN committed_at IS NULL AND failed_at IS NOT NULL THEN message END AS message
FROM r
"""
