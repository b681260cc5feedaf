"""Importing only what is not stored yet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark.operators import ingest, reports
from regspark.operators.sizing import written_copy
from regspark.plans.load import append_facts, append_new_rejects, classified_copy, insert_if_absent, number_rows
from regspark.plans.warehouse import Warehouse, create_tables

CONTENT = ("name", "region", "address", "date")


def merge_registry(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append each delivered facility that no stored one equals, once; returns the appended rows.

    Facilities are equal if name, region text, address and date are. Of repeated lines
    the one with the smallest file and line number counts. A second run over the same
    lines appends nothing, nor does one after a stop repeat what was written.
    """
    create_tables(warehouse)
    load_id = uuid.uuid4().hex
    classified = classified_copy(lines)
    append_new_rejects(classified, warehouse, load_id)
    delivered = (ingest.clean_rows(ingest.project_fields(classified)).groupBy(*CONTENT)
                 .agg(F.min(F.struct("file_id", "line_no")).alias("at")))
    stored = reports.join_dimension(warehouse.facilities(), warehouse.regions()).select(*CONTENT)
    new = written_copy(delivered.join(stored, list(CONTENT), "left_anti")
                       .select("at.file_id", "at.line_no", *CONTENT), "new-facilities")
    numbered = number_rows(new, warehouse, stored_input=True)
    insert_if_absent(numbered, warehouse)
    return append_facts(numbered, warehouse, load_id)
