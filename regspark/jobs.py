"""Ready-to-run jobs over a data folder of parquet tables.

Each job takes a session and the folder holding the registry tables
(``registry_files``, ``registry_lines``, ``region_dim``, ``facility_store``,
``load_log``) and returns a DataFrame. Jobs that must write put their tables in
a fresh folder below the session's output root (see :mod:`regspark.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regspark import schemas
from regspark.operators import approx, entity, history, ingest, integrity, reports, suggest, typos
from regspark.operators import files as file_ops
from regspark.operators.numbering import with_positions
from regspark.operators.sizing import written_copy
from regspark.plans import export, periods, rounds, running_reports
from regspark.plans.load import load_registry
from regspark.plans.warehouse import Warehouse
from regspark.session import fresh_run_folder
from regspark.sources.tables import read_table, scan_table as _scan_table
from regspark.streaming import jobs as stream_jobs


# Tables whose rows go through costly text work; they are spread over all cores when small.
_TEXT_TABLES = ("registry_lines",)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n, spread=n in _TEXT_TABLES) for n in names]


def _stored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    facts, dim = _tables(spark, data_dir, "facility_store", "region_dim")
    return facts, dim


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = _tables(spark, data_dir, "registry_lines")
    return ingest.parse_registry_lines(lines)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = _tables(spark, data_dir, "registry_lines")
    return ingest.classify_registry_lines(lines)


# Ingestion -----------------------------------------------------------------

def scan_encoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line decoded from windows-1251, flagged when it holds byte 0x98."""
    (lines,) = _tables(spark, data_dir, "registry_lines")
    return ingest.scan_encoded_lines(lines)


def skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines: each file's first non-empty line and all empty lines dropped."""
    (lines,) = _tables(spark, data_dir, "registry_lines")
    return ingest.decode_data_lines(ingest.data_lines(lines))


def drop_leading_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines without their leading row-number field."""
    split = ingest.split_lines(skip_header(spark, data_dir))
    return split.select("file_id", "line_no", "rest")


def split_quoted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of each data line that holds a comma."""
    split = ingest.split_lines(skip_header(spark, data_dir))
    return split.where(F.col("rest").isNotNull()).select("file_id", "line_no", "fields")


def filter_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation outcome of every data line."""
    return _classified(spark, data_dir).select("file_id", "line_no", "reason")


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines with their four raw fields named."""
    return ingest.project_fields(_classified(spark, data_dir))


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw region spelling of accepted lines with its cleaned key and line count."""
    return ingest.key_spellings(ingest.project_fields(_classified(spark, data_dir)))


def parse_registry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean facility rows from all delivered lines."""
    return _parsed(spark, data_dir)


def nest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted facilities of each cleaned region as one ordered list."""
    return ingest.nest_by_key(_parsed(spark, data_dir))


def nest_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted facilities of each cleaned region as ordered lists of bounded length, for regions of any size."""
    return ingest.nest_in_parts(_parsed(spark, data_dir))


# Reports over the stored tables -------------------------------------------

def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored facilities' listing columns."""
    facts, _ = _stored(spark, data_dir)
    return _scan_table(facts)


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities paired with their stored region."""
    return reports.join_dimension(*_stored(spark, data_dir))


def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities with a name per region text."""
    return reports.count_by_group(*_stored(spark, data_dir))


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All region groups ranked by facility count."""
    return reports.sort_by_count(reports.count_by_group(*_stored(spark, data_dir)))


def top_k_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three regions with the most facilities, labels not merged."""
    return reports.top_k_groups(reports.count_by_group(*_stored(spark, data_dir)))


def top_k_summary_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top three region names in rank order on one line."""
    return reports.top_k_summary_line(top_k_groups(spark, data_dir))


def merged_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart cells of facilities per label, Moscow city and oblast merged."""
    return reports.merged_histogram(*_stored(spark, data_dir))


def histogram_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged histogram with percentage shares."""
    return reports.histogram_shares(*_stored(spark, data_dir))


def top_k_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest labels after merging."""
    return reports.top_k_merged(*_stored(spark, data_dir))


def average_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities per region as the ratio of table sizes."""
    return reports.average_per_group(*_stored(spark, data_dir))


def list_with_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored facility with its region name."""
    return reports.list_with_dimension(*_stored(spark, data_dir))


def top_regions_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing lines of the facilities of the three largest regions."""
    return reports.top_regions_listing(*_stored(spark, data_dir))


def region_counts_with_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows for every stored region, zero included."""
    return reports.region_counts_with_empty(*_stored(spark, data_dir))


def empty_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored regions without facilities."""
    return reports.empty_regions(*_stored(spark, data_dir))


def merge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram label of every stored region."""
    _, dim = _stored(spark, data_dir)
    return reports.merge_labels_table(dim)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the registry tables."""
    names = ("registry_files", "registry_lines", "region_dim", "facility_store", "load_log")
    tables = dict(zip(names, _tables(spark, data_dir, *names)))
    return reports.count_rows(tables, tables["region_dim"])


def incoming_vs_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted incoming lines against stored facilities, per region text."""
    return reports.incoming_vs_stored_counts(_parsed(spark, data_dir), *_stored(spark, data_dir))


# Integrity -----------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with a null in a required column."""
    return integrity.check_not_null(*_stored(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate facility ids, region ids and region names."""
    return integrity.check_unique(*_stored(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities referring to a region id the regions table lacks."""
    return integrity.check_foreign_key(*_stored(spark, data_dir))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every key and constraint check."""
    return integrity.integrity_report(*_stored(spark, data_dir))


def duplicate_facility_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities stored more than once with the same content."""
    facts, _ = _stored(spark, data_dir)
    return integrity.duplicate_facility_groups(facts)


def region_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored region names that differ only by quotes, spaces or case."""
    _, dim = _stored(spark, data_dir)
    return integrity.region_key_variants(dim)


# Deliveries ----------------------------------------------------------------

def reject_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines per file and validation outcome."""
    (files,) = _tables(spark, data_dir, "registry_files")
    return file_ops.reject_summary_by_file(_classified(spark, data_dir), files)


def rounded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accepted data lines per delivered file."""
    (files,) = _tables(spark, data_dir, "registry_files")
    return file_ops.accepted_share_by_file(_classified(spark, data_dir), files)


def header_rows_in_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header lines repeated inside a file's data."""
    (lines,) = _tables(spark, data_dir, "registry_lines")
    return file_ops.header_rows_in_data(lines, ingest.header_lines(lines))


def new_regions_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """New region names by the file that first delivers them."""
    files, dim = _tables(spark, data_dir, "registry_files", "region_dim")
    return file_ops.new_regions_by_file(_parsed(spark, data_dir), files, dim)


def region_counts_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines per region and snapshot date."""
    (files,) = _tables(spark, data_dir, "registry_files")
    return file_ops.region_counts_by_snapshot(_parsed(spark, data_dir), files)


def incoming_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines and delivering files per region."""
    return file_ops.incoming_region_counts(_parsed(spark, data_dir))


def key_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each incoming region text is stored already."""
    _, dim = _stored(spark, data_dir)
    return file_ops.key_exists(_parsed(spark, data_dir), dim)


def resolve_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored region id of every accepted row."""
    _, dim = _stored(spark, data_dir)
    return file_ops.resolve_foreign_key(_parsed(spark, data_dir), dim)


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that arrived after a file of a later snapshot."""
    (files,) = _tables(spark, data_dir, "registry_files")
    return file_ops.late_files(files)


def latest_delivery_per_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery and number of deliveries per file name."""
    (files,) = _tables(spark, data_dir, "registry_files")
    return file_ops.latest_delivery_per_file_name(files)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each redelivery is identical to the first delivery."""
    files, lines = _tables(spark, data_dir, "registry_files", "registry_lines")
    return file_ops.redelivered_files(files, lines)


def load_status_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load state of each delivered file from the load log."""
    files, log = _tables(spark, data_dir, "registry_files", "load_log")
    return file_ops.load_status_by_file(files, log)


# Estimates -----------------------------------------------------------------

def approx_distinct_addresses_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses per region among accepted lines."""
    return approx.approx_distinct_by_group(_parsed(spark, data_dir))


def approx_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions holding at least 1% of accepted lines."""
    return approx.heavy_groups(_parsed(spark, data_dir))


def approx_distinct_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stored facilities."""
    facts, _ = _stored(spark, data_dir)
    return approx.approx_distinct_rows(facts)


def sample_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of stored facility rows, drawn independently."""
    facts, _ = _stored(spark, data_dir)
    return approx.sample_rows(facts)


# Writing jobs ---------------------------------------------------------------

def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every refused data line with its reason, written as its own table."""
    out = fresh_run_folder(spark, "rejects")
    ingest.reject_rows(_classified(spark, data_dir)).write.parquet(out)
    return spark.read.schema(schemas.nullable(schemas.REJECTS)).parquet(out)


def dedup_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored facility per distinct content, written as a new table."""
    facts, _ = _stored(spark, data_dir)
    out = fresh_run_folder(spark, "dedup")
    integrity.dedup_facilities(facts).write.parquet(out)
    return spark.read.schema(schemas.nullable(schemas.FACILITIES)).parquet(out)


def format_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable listing line of every stored facility, also written as text."""
    lines = reports.format_lines(*_stored(spark, data_dir))
    out = fresh_run_folder(spark, "listing")
    lines.write.parquet(out + "/table")
    lines.select("line").write.text(out + "/text")
    return spark.read.parquet(out + "/table")


def rebuild_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the regions and facilities tables from all delivered lines alone."""
    (lines,) = _tables(spark, data_dir, "registry_lines")
    warehouse = Warehouse(spark, fresh_run_folder(spark, "rebuild"))
    return load_registry(lines, warehouse, mode="overwrite")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense object ids above the largest stored one, in (file, line) order."""
    facts, _ = _stored(spark, data_dir)
    start = int(facts.agg(F.coalesce(F.max("object_id"), F.lit(0)).alias("m")).first()["m"])
    numbered = with_positions(_parsed(spark, data_dir), ["file_id", "line_no"], name="object_id",
                              start=start)
    return numbered.select("file_id", "line_no", "object_id")


# Streams ----------------------------------------------------------------------

def _table_stream(spark: SparkSession, data_dir: str, name: str):
    schema = {"registry_lines": schemas.REGISTRY_LINES, "facility_store": schemas.FACILITIES,
              "load_log": schemas.LOAD_LOG}[name]
    return stream_jobs.read_table_stream(spark, data_dir, name, schema)


def stream_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running accepted-line counts per region over the line stream, read when it has caught up."""
    root = fresh_run_folder(spark, "stream-regions")
    stream_jobs.stream_line_counts(_table_stream(spark, data_dir, "registry_lines"), root,
                                   outcomes=False)
    return stream_jobs.current_region_counts(spark, root)


def stream_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running validation outcome counts per file over the line stream."""
    root = fresh_run_folder(spark, "stream-outcomes")
    stream_jobs.stream_line_counts(_table_stream(spark, data_dir, "registry_lines"), root,
                                   regions=False)
    return stream_jobs.current_outcome_counts(spark, root)


def stream_merged_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged histogram kept current over the stream of stored facts."""
    root = fresh_run_folder(spark, "stream-histogram")
    _, dim = _stored(spark, data_dir)
    stream_jobs.stream_merged_histogram(_table_stream(spark, data_dir, "facility_store"), dim, root)
    return stream_jobs.current_histogram(spark, root)


def stream_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load state per file over the load log read as an event stream."""
    root = fresh_run_folder(spark, "stream-status")
    stream_jobs.stream_load_status(_table_stream(spark, data_dir, "load_log"), root)
    return stream_jobs.current_load_status(spark, root)


# Matching and suggestion --------------------------------------------------------

def facility_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of stored facility records that describe the same facility."""
    facts = read_table(spark, data_dir, "facility_store", spread=True)
    return entity.facility_clusters(facts)


def region_for_unresolved_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested regions for facilities whose region id is null or unknown."""
    return suggest.suggest_regions(*_stored(spark, data_dir))


def incoming_region_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unstored incoming region spellings that match stored regions up to quotes, spaces or case."""
    _, dim = _stored(spark, data_dir)
    return integrity.incoming_region_variants(_parsed(spark, data_dir), dim)


def variant_merged_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities per region with spelling variants of a region counted together."""
    return reports.variant_merged_histogram(*_stored(spark, data_dir))


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load run with its file, times, outcome and error message."""
    (log,) = _tables(spark, data_dir, "load_log")
    return file_ops.load_runs(log)


def declared_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared code page of each delivered file, canonicalised, with lines holding unmapped bytes."""
    files, lines = _tables(spark, data_dir, "registry_files", "registry_lines")
    return file_ops.declared_encodings(files, lines)


# The registry over time ---------------------------------------------------------

def facility_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities registered per region and year, with the running total."""
    return history.facility_growth(*_stored(spark, data_dir))


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which snapshot to which each facility was listed, written as its own table."""
    (files,) = _tables(spark, data_dir, "registry_files")
    return written_copy(history.facility_history(_parsed(spark, data_dir), files), "facility-history")


def load_history_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and refused lines, stored facilities and new regions of each load run."""
    log, runs = _tables(spark, data_dir, "load_log", "facility_runs")
    return history.load_history_by_run(log, _classified(spark, data_dir), runs, *_stored(spark, data_dir))


def export_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facilities as windows-1251 registry files that an import reads back unchanged."""
    return export.export_registry(*_stored(spark, data_dir), fresh_run_folder(spark, "export"))


def import_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files imported year by year into one new store, with what came from each file."""
    lines, files = _tables(spark, data_dir, "registry_lines", "registry_files")
    return rounds.import_in_rounds(lines, files, Warehouse(spark, fresh_run_folder(spark, "rounds")))


def reports_after_each_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram, average and top three regions as they stood after each load run."""
    log, runs = _tables(spark, data_dir, "load_log", "facility_runs")
    facts, dim = _stored(spark, data_dir)
    warehouse = Warehouse(spark, fresh_run_folder(spark, "running-reports"))
    running_reports.record_runs(log, runs, facts, warehouse)
    return running_reports.reports_after_each_run(warehouse.read("report_changes", running_reports.CHANGES), dim)


def distinct_addresses_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses listed from any month to any later one, from monthly summaries."""
    (files,) = _tables(spark, data_dir, "registry_files")
    folder = fresh_run_folder(spark, "monthly-addresses")
    periods.add_to_monthly_summaries(_parsed(spark, data_dir), files, folder)
    return periods.distinct_addresses_by_period(periods.read_monthly_summaries(spark, folder))


def facility_typing_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stored facilities whose name or address differs by a single character."""
    return typos.typing_errors(read_table(spark, data_dir, "facility_store", spread=True))
