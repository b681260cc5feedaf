"""Schemas of the delivered inputs and of the stored tables.

Schemas are explicit everywhere: the delivered header is never read for
column names and no schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Delivered registry extracts, one row per file.
REGISTRY_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("encoding", T.StringType()),
])

# One row per physical line of a delivered file, bytes still in the code page.
REGISTRY_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])

# Events of load runs.
LOAD_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("message", T.StringType()),
])

# Which load run wrote each stored facility.
FACILITY_RUNS = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
])

# Stored regions dimension, as declared: both columns required.
REGIONS = T.StructType([
    T.StructField("region_id", T.LongType(), nullable=False),
    T.StructField("region", T.StringType(), nullable=False),
])

# Stored facilities fact table, as declared: only the region reference may be null.
FACILITIES = T.StructType([
    T.StructField("object_id", T.LongType(), nullable=False),
    T.StructField("name", T.StringType(), nullable=False),
    T.StructField("address", T.StringType(), nullable=False),
    T.StructField("date", T.StringType(), nullable=False),
    T.StructField("region_id", T.LongType(), nullable=True,
                  metadata={"references": "regions.region_id"}),
])

# Data lines a load refused, with the first reason that applies.
REJECTS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Parsed facility rows with their position in the delivery.
PARSED = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("date", T.StringType()),
])


def nullable(schema: T.StructType) -> T.StructType:
    """The same fields, all nullable, as file sources read them."""
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])
