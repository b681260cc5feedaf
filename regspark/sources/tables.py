"""Parquet tables of a data folder, read with their declared schemas.

A data folder holds one parquet table per name (``<dir>/<name>.parquet``). Columns
are selected by name so that Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regspark import schemas

KNOWN_SCHEMAS: dict[str, T.StructType] = {
    "registry_files": schemas.REGISTRY_FILES,
    "registry_lines": schemas.REGISTRY_LINES,
    "load_log": schemas.LOAD_LOG,
    "facility_runs": schemas.FACILITY_RUNS,
    "region_dim": schemas.REGIONS,
    "facility_store": schemas.FACILITIES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one table of ``data_dir`` under its declared column types.

    With ``spread`` a table stored in fewer splits than the cluster has cores
    is spread over the cores (see :func:`regspark.operators.sizing.spread_small_input`);
    use it for tables whose rows carry costly text work.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = KNOWN_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if spread:
        from regspark.operators.sizing import spread_small_input
        df = spread_small_input(df)
    return df


def scan_table(facilities: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Project stored columns under report names, unchanged and unfiltered.

    ``columns`` maps output name to stored name; the default is the listing's
    name, address, date and region reference.
    """
    columns = columns or {"name": "name", "address": "address", "date": "date",
                          "region_id": "region_id"}
    return facilities.select(*[F.col(src).alias(dst) for dst, src in columns.items()])
