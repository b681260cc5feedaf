"""Size-checked broadcasts and lineage cuts.

A side is broadcast only after its row count has been measured and found under
a limit; beyond the limit the join is left to Spark's shuffle joins, where
adaptive execution splits skewed partitions. Small derived tables are
materialised first with a reliable checkpoint, so that the count and the join
read the same rows and a lost executor recomputes nothing upstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast for a narrow key table (a few columns of ids and short text).
DEFAULT_BROADCAST_ROWS = 2_000_000
# Largest total size of the texts in a broadcast table.
BROADCAST_TEXT_BYTES = 256 * 2**20


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back (eager)."""
    from regspark.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written_copy(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder below the output root and read back.

    Unlike a checkpoint it is columnar: later steps read only the columns they use.
    """
    from regspark.session import fresh_run_folder
    path = fresh_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_text_bytes: int = BROADCAST_TEXT_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its rows and the bytes of its texts are within limits.

    One aggregation measures both, so pass a materialised or cheaply scanned table.
    """
    texts = [F.coalesce(F.sum(F.octet_length(F.col(f"`{name}`"))), F.lit(0))
             for name, kind in df.dtypes if kind in ("string", "binary")]
    size = df.agg(F.count(F.lit(1)).alias("rows"), sum(texts, F.lit(0)).alias("bytes")).first()
    return F.broadcast(df) if size["rows"] <= max_rows and size["bytes"] <= max_text_bytes else df


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise a derived key table and hint it for broadcast if it is small."""
    fixed = materialize(df)
    return broadcast_if_small(fixed, max_rows)


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pass every column through a one-row generator so that later filters stay above it.

    Spark pushes a filter below a projection by substituting the projected
    expressions into the condition. For costly text expressions (decoding,
    regular-expression splitting) that re-evaluates them once per reference,
    for every row. A generator's outputs cannot be substituted, so filters
    written after this point are evaluated on the computed values.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    A small table stored as one parquet row group is read by a single task, and
    the costly per-line text work would then run on one core. Large inputs have
    many more splits than cores and pass through unchanged, without a shuffle.
    Apply it to a plain scan: counting the partitions of a plan with joins
    would run their stages.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
