"""Delivered registry files read straight from storage as line bytes.

The files are windows-1251 text, one record per physical line, ended by LF,
CR or CRLF. Spark's text reader splits them into lines without decoding the
bytes, and casting a line to binary gives back exactly those bytes; empty
lines are kept. The result has the shape of the ``registry_lines`` table
(``file_id, line_no, raw``), so the same ingestion operators serve both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regspark.operators.numbering import with_positions
from regspark.operators.sizing import broadcast_if_small


def read_delimited_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``file_id, line_no, raw, file_path`` for every physical line of the given files.

    ``file_id`` numbers the files by path from 1; ``line_no`` numbers each
    file's lines in order from 1, empty lines included, computed without
    moving a file's lines to one task.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.text(paths)
    tagged = text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").cast("binary").alias("raw"))
    files = with_positions(tagged.select("file_path").distinct(), ["file_path"], name="file_id")
    numbered = with_positions(tagged, ["block_start", "seq"], ["file_path"], name="line_no")
    return (numbered.join(broadcast_if_small(files), "file_path")
            .select("file_id", "line_no", "raw", "file_path"))
