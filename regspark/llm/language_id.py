"""Language identification with one Bloom filter for all languages.

The filter is bit-sliced: a slot holds one bit per language, so looking up an
n-gram's slots and combining them with AND returns every language whose training
text holds that n-gram. A document's n-grams are looked up at once; the
per-language popcounts, corrected for each language's false-positive rate,
decide. An n-gram is entered for a language when it is about as frequent there
as in any other, so the counts tell related languages apart.

The filter is fitted on a bounded sample of labelled texts (``sample_docs`` different
ones per language, chosen by a hash of the text); predictions read whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark.llm.common import limit_batches

UNKNOWN = "und"
SIZES = (3, 4)
SLOT_BITS = 20
CHUNK_CHARS = 1_000_000
# N-grams counted at once when the filter is fitted.
COUNTED_GRAMS = 2_000_000
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True for each code point that is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_hashes(text: str, letters: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the character n-grams of a text's words, each word set in spaces.

    Anything that is not a letter counts as a space and runs of spaces as one.
    Long texts come in chunks that overlap, so no n-gram is lost between them.
    """
    tail = np.array([32], np.uint32)
    for at in range(0, len(text), CHUNK_CHARS):
        part = text[at:at + CHUNK_CHARS].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(letters[codes], codes, np.uint32(32))
        last = at + CHUNK_CHARS >= len(text)
        codes = np.concatenate((tail, codes, [np.uint32(32)] if last else []), dtype=np.uint32, casting="unsafe")
        new = len(tail)
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
        codes, new = codes[keep], int(keep[:new].sum())
        wide = codes.astype(np.uint64)
        for n in SIZES:
            begin = max(0, new - n + 1)
            if len(wide) - begin < n:
                continue
            h = np.full(len(wide) - begin - n + 1, np.uint64(n))
            for i in range(n):
                h = (h + wide[begin + i:len(wide) - n + 1 + i]) * _STEP
            h ^= h >> np.uint64(32)
            yield (h * _MIX) ^ (h >> np.uint64(29))
        tail = codes[-(max(SIZES) - 1):]


def _slots(h: np.ndarray) -> tuple[np.ndarray, ...]:
    """Three slots of each n-gram, from separate bits of its hash."""
    mask = np.uint64(2**SLOT_BITS - 1)
    return tuple(((h >> np.uint64(shift)) & mask).astype(np.int64) for shift in (0, 20, 40))


@dataclass
class LanguageFilter:
    """The learned languages, most documents first, and the slots: one row of bytes each."""

    languages: list[str]
    table: np.ndarray

    def __post_init__(self):
        byte = np.arange(256, dtype=np.uint8)
        self._bits = np.unpackbits(byte[:, None], axis=1, bitorder="little").astype(np.int64)
        self.false_rate = (self._popcounts(self.table) / len(self.table)) ** 3

    def _popcounts(self, rows: np.ndarray) -> np.ndarray:
        """How many of the rows have each language's bit."""
        counts = [np.bincount(rows[:, i], minlength=256) @ self._bits for i in range(rows.shape[1])]
        return np.concatenate(counts)[:len(self.languages)]

    def predict(self, text: str | None, letters: np.ndarray) -> tuple[str, float, float]:
        """Language, its share of the corrected counts, and the share of n-grams it knows."""
        if not self.languages:
            return UNKNOWN, 0.0, 0.0
        hits, total = np.zeros(len(self.languages)), 0
        for h in gram_hashes(text or "", letters):
            a, b, c = _slots(h)
            hits += self._popcounts(self.table[a] & self.table[b] & self.table[c])
            total += len(h)
        if not total or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        real = np.clip((hits / total - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = int(real.argmax())
        return self.languages[best], float(real[best] / real.sum()) if real.any() else 0.0, float(real[best])


def fit(docs: DataFrame, sample_docs: int = 1500, least_count: int = 3, share: float = 0.5) -> LanguageFilter:
    """Fit the filter on labelled ``docs`` (text, lang).

    Rows without a text or label are left out. About ``sample_docs`` different
    texts of each language are read for the n-grams, each once however often it
    is repeated; an n-gram counts for a language
    if it was seen ``least_count`` times there and its relative frequency is at
    least ``share`` of the highest among the languages.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    # One row per language; the labels are the model's own classes.
    found = labelled.groupBy("lang").agg(F.count("*").alias("docs"),
                                         F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()
    counts, texts = ({r["lang"]: r[c] for r in found} for c in ("docs", "texts"))
    languages = sorted(counts, key=lambda k: (-counts[k], k))
    width = max(1, -(-len(languages) // 8))
    table = np.zeros((2**SLOT_BITS, width), np.uint8)
    if not languages:
        return LanguageFilter([], table)
    rates = spark.createDataFrame(
        [(k, i, min(1.0, sample_docs / texts[k])) for i, k in enumerate(languages)],
        "lang string, number int, rate double")
    sample = (labelled.join(F.broadcast(rates), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("rate") * 1_000_000)
              .select("number", "text").distinct())

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = _letters()

        def counted(number: int, found: list[np.ndarray]) -> pd.DataFrame:
            h, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            return pd.DataFrame({"number": number, "gram": h.view(np.int64), "n": n})

        for batch in batches:
            for number, texts in batch.groupby("number")["text"]:
                found, size = [], 0
                for h in (h for t in texts for h in gram_hashes(t, letters)):
                    found.append(h)
                    size += len(h)
                    if size > COUNTED_GRAMS:
                        yield counted(number, found)
                        found, size = [], 0
                yield counted(number, found)

    seen = (sample.mapInPandas(grams, "number int, gram long, n long")
            .groupBy("number", "gram").agg(F.sum("n").alias("n")))
    totals = seen.groupBy("number").agg(F.sum("n").alias("total"))
    rated = seen.join(F.broadcast(totals), "number").withColumn("rate", F.col("n") / F.col("total"))
    top = rated.groupBy("gram").agg(F.max("rate").alias("top"))
    entered = (rated.join(top, "gram").where((F.col("n") >= least_count) & (F.col("rate") >= share * F.col("top")))
               .select("number", "gram"))
    # Slots, not n-grams, come to the driver: at most one row per slot and eight languages.
    slot = [F.shiftrightunsigned("gram", s).bitwiseAND(2**SLOT_BITS - 1) for s in (0, 20, 40)]
    filled = (entered.select((F.col("number") / 8).cast("int").alias("byte"),
                             F.expr("shiftleft(1, number % 8)").alias("bit"), F.explode(F.array(*slot)).alias("slot"))
              .groupBy("slot", "byte").agg(F.bit_or("bit").alias("bits")).toPandas())
    table[filled["slot"], filled["byte"]] = filled["bits"]
    return LanguageFilter(languages, table)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``known`` to ``docs`` by their whole ``text``.

    ``score`` is the language's share of all corrected counts, ``known`` the
    share of the text's n-grams that the language has. A null text or one
    without a letter gets ``und`` with zeros. Columns of ``docs`` with these
    names are replaced.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("known", pa.float64())])

    @F.arrow_udf("lang_pred string, score double, known double")
    def predicted(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = _letters()
        for texts in parts:
            # One text at a time becomes a Python string.
            yield pa.array([dict(zip(kind.names, shared.value.predict(t.as_py(), letters))) for t in texts], kind)

    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "known")]
    found = docs.select(*rest, predicted("text").alias("_found"))
    return found.select(*rest, "_found.lang_pred", "_found.score", "_found.known")
