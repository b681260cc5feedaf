"""The stored tables as plain parquet folders under one root.

No metastore is needed: a table is a folder of parquet files read under its
declared schema, with the parts appended since. An append writes a part to a folder
of its own and then one small file that names it, and readers take the named parts
only: a stop while files are written leaves nothing behind that anyone reads.

Tables that must change together are replaced by a new version: they are written
to a folder of their own, which is then published in the same way. Readers find
the old tables until that file is there and all the new ones from then on. Old
versions stay, for readers that still use them. A warehouse has one writer at a time.

Facility rows written by a load also carry their lineage (``file_id``,
``line_no``, the region text and a ``load_id``) in the same files. Readers of
the facilities table select the declared columns only; the lineage lets a
resumed import see which files a load already committed, from the facts
themselves.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regspark import schemas

LINEAGE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("load_id", T.StringType()),
])

FACILITIES_WITH_LINEAGE = T.StructType(schemas.nullable(schemas.FACILITIES).fields + LINEAGE.fields)

# Refused lines with the load that met them.
REJECTS_WITH_LOAD = T.StructType([*schemas.REJECTS.fields, T.StructField("load_id", T.StringType())])

_PART = re.compile(r"/part=(\w+)/")
_PUBLISHED = re.compile(r"/version=(\d+)/folder=(\w+)/tables=([\w-]+)/")

DECLARED = {"regions": schemas.REGIONS, "facilities": schemas.FACILITIES}


@dataclass(frozen=True)
class Warehouse:
    """Paths of the regions, facilities, rejects and load-log tables below ``root``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """The table's folder in the last version that replaced it, else the one below the root."""
        replaced = [(number, folder) for number, folder, tables in self._versions() if table in tables]
        return f"{self._base}/versions/{max(replaced)[1]}/{table}" if replaced else f"{self._base}/{table}"

    @property
    def _base(self) -> str:
        return self.root.rstrip("/")

    def _names(self, folder: str, pattern: re.Pattern) -> list[re.Match]:
        """The small files in a folder that publish something; their paths say what."""
        try:
            names = self.spark.read.schema("at timestamp").parquet(folder).inputFiles()
        except AnalysisException:
            return []
        return [m for m in map(pattern.search, names) if m]

    def _publish(self, path: str) -> None:
        self.spark.range(1).select(F.current_timestamp().alias("at")).coalesce(1).write.parquet(path)

    def _versions(self) -> list[tuple[int, str, list[str]]]:
        """Number, folder and tables of each published version."""
        return [(int(m[1]), m[2], m[3].split("-")) for m in self._names(f"{self._base}/published", _PUBLISHED)]

    def new_version(self) -> Warehouse:
        """An empty warehouse to write replacing tables into, for :meth:`publish`."""
        return Warehouse(self.spark, f"{self._base}/versions/{uuid.uuid4().hex}")

    def publish(self, version: Warehouse, *tables: str) -> None:
        """Replace ``tables`` by those of ``version``, all at once."""
        number = max((n for n, _, _ in self._versions()), default=0) + 1
        self._publish(f"{self._base}/published/version={number}/folder={version.root.rsplit('/', 1)[1]}/"
                      f"tables={'-'.join(tables)}")

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException:
            return False

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or {
            "regions": schemas.REGIONS, "facilities": schemas.FACILITIES,
            "rejects": schemas.REJECTS, "load_log": schemas.LOAD_LOG,
            "facility_runs": schemas.FACILITY_RUNS,
        }[table]
        path = self.path(table)
        parts = [f"{path}.parts/{m[1]}" for m in self._names(f"{path}.published", _PART)]
        return self.spark.read.schema(schemas.nullable(schema)).parquet(path, *parts)

    def regions(self) -> DataFrame:
        return self.read("regions")

    def facilities(self) -> DataFrame:
        return self.read("facilities")

    def loaded_rows(self, load_id: str) -> DataFrame:
        """Facility rows written by one load, with their lineage."""
        rows = self.read("facilities", FACILITIES_WITH_LINEAGE)
        return rows.where(F.col("load_id") == load_id).select(
            "file_id", "line_no", "object_id", "name", "region", "address", "date", "region_id")

    def empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schemas.nullable(schema))

    def create_table(self, table: str, schema: T.StructType) -> bool:
        """Create ``table`` empty when absent; True when it was created."""
        if self.exists(table):
            return False
        self.empty(schema).write.mode("errorifexists").parquet(self.path(table))
        return True

    def append(self, table: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to ``table``, all or none."""
        self.create_table(table, df.schema)
        path, part = self.path(table), uuid.uuid4().hex
        df.write.parquet(f"{path}.parts/{part}")
        self._publish(f"{path}.published/part={part}")

    def write(self, table: str, df: DataFrame) -> None:
        """Write a table of a new version, which is published later as a whole."""
        df.write.parquet(self.path(table))


def create_tables(warehouse: Warehouse) -> DataFrame:
    """Create the regions and facilities tables when absent, keeping existing rows.

    Returns the declared columns as found in the tables: ``table_name,
    position, column_name, data_type, nullable``. Fails when a table holds a
    declared column under another type, or lacks it.
    """
    rows = []
    for table, declared in DECLARED.items():
        warehouse.create_table(table, declared)
        found = {f.name: f.dataType for f in warehouse.spark.read.parquet(warehouse.path(table)).schema}
        for position, field in enumerate(declared.fields, start=1):
            if found.get(field.name) != field.dataType:
                raise ValueError(f"table {table} holds {field.name} as {found.get(field.name)}, "
                                 f"declared {field.dataType.simpleString()}")
            rows.append((table, position, field.name, field.dataType.simpleString().upper(),
                         field.nullable))
    schema = "table_name string, position int, column_name string, data_type string, nullable boolean"
    return warehouse.spark.createDataFrame(rows, schema)
