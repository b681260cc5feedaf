"""From delivered line bytes to validated facility rows.

Every step is a narrow projection or filter except finding each file's header
line, which is one small aggregate per file joined back to the lines with a
size-checked broadcast. The steps compose into one scan-decode-split-validate
stage with no shuffle of the line data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark.functions.codepage import decode_cp1251, has_unmapped_byte
from regspark.functions.fields import (
    CITY_MARKER_PATTERN, drop_leading_field, normalize_key, reject_reason,
    with_split_fields,
)
from regspark.operators.sizing import (
    DEFAULT_BROADCAST_ROWS, broadcast_if_small, evaluate_once, materialize,
)

# Header lines are looked for first among each file's leading lines; parquet
# statistics on line_no let the scan skip the rest. Files whose leading lines are
# all empty fall back to a scan restricted to those files.
HEADER_SEARCH_LINES = 64


def scan_encoded_lines(lines: DataFrame) -> DataFrame:
    """Every delivered line decoded from windows-1251, with ``bad`` for an unmapped byte.

    Nothing is dropped: header, blank and repeated lines are all kept.
    """
    line = decode_cp1251("raw")
    return lines.select("file_id", "line_no", line.alias("line"),
                        has_unmapped_byte(line).alias("bad"))


def header_positions(lines: DataFrame, search_lines: int = HEADER_SEARCH_LINES,
                     files: DataFrame | None = None) -> DataFrame:
    """One row per file: ``header_line_no``, its first line with at least one byte.

    Files without any non-empty line get no row. The result is materialised. ``files``
    has the ``file_id`` of each file once; without it the lines are read once more for them.
    """
    nonempty = F.length("raw") > 0
    early = (lines.where((F.col("line_no") <= search_lines) & nonempty)
             .groupBy("file_id").agg(F.min("line_no").alias("header_line_no")))
    early = materialize(early)
    files = files if files is not None else lines.select("file_id").distinct()
    pending = files.join(broadcast_if_small(early), "file_id", "left_anti")
    if pending.isEmpty():
        return early
    pending = materialize(pending)
    late = (lines.join(broadcast_if_small(pending), "file_id", "left_semi")
            .where(nonempty)
            .groupBy("file_id").agg(F.min("line_no").alias("header_line_no")))
    return materialize(early.unionByName(late))


def header_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Each file's header line with its bytes: ``file_id, header_line_no, header_raw``."""
    headers = headers if headers is not None else header_positions(lines)
    keyed = headers.select("file_id", F.col("header_line_no").alias("line_no"))
    found = lines.join(broadcast_if_small(keyed), ["file_id", "line_no"], "left_semi")
    return materialize(found.select("file_id", F.col("line_no").alias("header_line_no"),
                                    F.col("raw").alias("header_raw")))


def data_lines(lines: DataFrame, headers: DataFrame | None = None,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Lines after each file's header, without zero-byte lines, still as bytes.

    Columns of ``lines`` are kept. A header text repeated further down is data.
    """
    headers = headers if headers is not None else header_positions(lines)
    h = broadcast_if_small(headers.select("file_id", "header_line_no"), max_broadcast_rows)
    return (lines.where(F.length("raw") > 0)
            .join(h, "file_id")
            .where(F.col("line_no") > F.col("header_line_no"))
            .drop("header_line_no"))


def decode_data_lines(data: DataFrame) -> DataFrame:
    """``file_id, line_no, line`` for data lines (see :func:`data_lines`)."""
    return data.select("file_id", "line_no", decode_cp1251("raw").alias("line"))


def split_lines(decoded: DataFrame) -> DataFrame:
    """Add ``rest`` (after the first comma) and ``fields`` (split at unquoted commas).

    Each step is its own projection so that Spark evaluates the split once per
    line rather than once per reference.
    """
    rest = evaluate_once(decoded.withColumn("rest", drop_leading_field("line")))
    return with_split_fields(rest, "rest", "fields")


def classify_lines(decoded: DataFrame) -> DataFrame:
    """``file_id, line_no, line, fields, reason`` for every decoded data line."""
    split = split_lines(decoded)
    return evaluate_once(split.select("file_id", "line_no", "line", "fields",
                                      reject_reason("line", "fields").alias("reason")))


def classify_registry_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Decode, drop headers and blank lines, split and validate delivered lines."""
    return classify_lines(decode_data_lines(data_lines(lines, headers)))


def project_fields(classified: DataFrame) -> DataFrame:
    """Accepted lines with their four fields named, before any cleaning."""
    f = F.col("fields")
    return (classified.where(F.col("reason") == "ok")
            .select("file_id", "line_no",
                    F.get(f, 0).alias("name"), F.get(f, 1).alias("raw_region"),
                    F.get(f, 2).alias("address"), F.get(f, 3).alias("date")))


def judged_rows(classified: DataFrame) -> DataFrame:
    """Every data line with its ``reason``: the clean fields of accepted ones, the ``line`` of refused ones.

    A copy of this feeds both :func:`reject_rows` and the facilities, and holds each text once.
    """
    accepted = F.col("reason") == "ok"
    fields = F.when(accepted, F.col("fields"))
    return classified.select(
        "file_id", "line_no", "reason", F.when(~accepted, F.col("line")).alias("line"),
        F.get(fields, 0).alias("name"), normalize_key(F.get(fields, 1)).alias("region"),
        F.get(fields, 2).alias("address"), F.get(fields, 3).alias("date"))


def clean_rows(projected: DataFrame, pattern: str = CITY_MARKER_PATTERN,
               replacement: str = "") -> DataFrame:
    """Accepted rows with the region key cleaned: ``file_id, line_no, name, region, address, date``."""
    return projected.select("file_id", "line_no", "name",
                            normalize_key("raw_region", pattern, replacement).alias("region"),
                            "address", "date")


def parse_registry_lines(lines: DataFrame, headers: DataFrame | None = None,
                         pattern: str = CITY_MARKER_PATTERN, replacement: str = "") -> DataFrame:
    """All delivered lines to clean facility rows, one per accepted line, repeats kept."""
    return clean_rows(project_fields(classify_registry_lines(lines, headers)), pattern, replacement)


def reject_rows(classified: DataFrame) -> DataFrame:
    """Data lines a load refuses: ``file_id, line_no, line, reason``."""
    return (classified.where(F.col("reason") != "ok")
            .select("file_id", "line_no", "line", "reason"))


def key_spellings(projected: DataFrame, pattern: str = CITY_MARKER_PATTERN,
                  replacement: str = "") -> DataFrame:
    """Each distinct raw region spelling, its cleaned key and how many accepted lines use it."""
    return (projected.groupBy("raw_region").agg(F.count(F.lit(1)).alias("lines"))
            .select("raw_region", normalize_key("raw_region", pattern, replacement).alias("region"),
                    "lines"))


def nest_by_key(rows: DataFrame, key: str = "region", fields: tuple[str, ...] = ("name", "address", "date"),
                order_cols: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """One row per key with all its rows as one list ``objects`` of structs of ``fields``, in order.

    The whole list of a key is one value, so it must fit the memory of a task; for
    larger keys see :func:`nest_in_parts`.
    """
    items = F.array_sort(F.collect_list(F.struct(*order_cols, F.struct(*fields).alias("object"))))
    return rows.groupBy(key).agg(items.alias("items")).select(key, F.col("items.object").alias("objects"))


def nest_in_parts(rows: DataFrame, key: str = "region", fields: tuple[str, ...] = ("name", "address", "date"),
                  order_cols: tuple[str, ...] = ("file_id", "line_no"), max_elements: int = 50_000) -> DataFrame:
    """Like :func:`nest_by_key`, in consecutive lists of at most ``max_elements``; ``part`` counts from 1.

    A key's rows are numbered without one task holding them all (see
    :func:`regspark.operators.numbering.with_positions`), so keys of any size will do.
    """
    from regspark.operators.numbering import with_positions

    positioned = with_positions(rows.select(key, *order_cols, *fields), list(order_cols), [key], name="_pos")
    part = F.call_function("div", F.col("_pos") - 1, F.lit(max_elements)) + 1
    return nest_by_key(positioned.select(F.struct(key, part.alias("part")).alias("_key"), "_pos", *fields),
                       "_key", fields, ("_pos",)).select("_key." + key, "_key.part", "objects")


def unnest_by_key(nested: DataFrame, key: str = "region") -> DataFrame:
    """The inverse of both: one row per element, ``key`` plus the element's fields."""
    return nested.select(key, F.inline("objects"))


# Outcomes on which the registry's original loader stopped the whole import.
ABORTING_REASONS = ("bad_encoding", "no_delimiter", "too_few_fields")


def refuse_aborting_lines(classified: DataFrame) -> None:
    """Raise when a data line has an outcome on which a strict import must stop."""
    found = classified.where(F.col("reason").isin(*ABORTING_REASONS)).select("file_id", "line_no", "reason")
    first = found.limit(1).collect()
    if first:
        row = first[0]
        raise ValueError(f"strict import stopped: file {row['file_id']} line {row['line_no']} "
                         f"is {row['reason']}")
