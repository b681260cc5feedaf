"""Reading documents, staging tables and word splitting shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regspark.session import fresh_run_folder


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder, every row and column."""
    return spark.read.parquet(f"{folder}/documents.parquet")


# Bytes of rows that Spark hands to Python at once.
BATCH_BYTES, BATCH_CONF = "4m", "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Have rows handed to Python in batches of a few MB, unless the session sets its own limit.

    An executor and each of its Python workers hold whole batches and keep the memory
    for later tasks. Spark counts up to 10,000 rows, which is a lot if they are texts.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the cluster's shared storage and read it back.

    Several later steps then read one result, and a lost executor costs a reread
    instead of a recomputation of everything before.
    """
    limit_batches(df.sparkSession)
    path = fresh_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def map_texts(docs: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str,
              rows: int = 500) -> DataFrame:
    """``docs.mapInPandas(function, schema)`` with at most ``rows`` rows turned into Python texts at a time."""
    limit_batches(docs.sparkSession)
    declared = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, rows).to_pandas() for batch in batches for at in range(0, batch.num_rows, rows))
        for found in function(parts):
            yield pa.RecordBatch.from_pandas(found, schema=declared, preserve_index=False)

    return docs.mapInArrow(run, schema)


# A-Z become a-z; ASCII characters other than letters and digits become spaces.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a text, A-Z lower-cased."""
    return [w for w in text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b" ") if w]


class WordHasher:
    """64-bit hashes of words; a word that recurs is hashed once.

    The table starts anew beyond ``most_words``, about 150 bytes each.
    """

    def __init__(self, most_words: int = 100_000):
        self.known: dict[bytes, int] = {}
        self.most_words = most_words

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > self.most_words:
            self.known = {}
        for w in set(words).difference(self.known):
            self.known[w] = xxhash.xxh3_64_intdigest(w)
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, run: int) -> np.ndarray:
    """One hash for each run of ``run`` words, from the words' hashes."""
    count = max(0, len(words) - run + 1)
    h = np.full(count, np.uint64(run))
    for i in range(run):
        h = (h ^ words[i:count + i]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h
