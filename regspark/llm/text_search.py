"""Exact top-k search by BM25 over an inverted index with block-max pruning.

The index is a table of shards, each with the postings of a few thousand whole
documents. Within a shard, documents of similar wording and length stand together
in blocks of ``BLOCK``, and each posting list keeps its highest value per block. A
query first adds up these maxima: no document of a block can score more. The blocks
are scored by falling bound in growing groups. Each group raises the k-th best score
so far, and the search ends at the first block whose bound is below it. Document frequencies and the average length are those of the
whole corpus, so the shards' results merge into exactly the result of one index.

Queries are texts, all words of which count. They are sent to the shards in blocks
of bounded size, one after the other, and each block is answered by all shards. A task
goes through its shards one by one and carries each query's best documents along, so
that the limit of one shard holds for the next.

Many queries at once are scored together: the words that most documents share are the
columns of a matrix, whose products with the queries replace reading their long lists.
Blocks that no query of a batch needs are left out. These sums are single precision and
only choose the documents that may be among the best, which are then scored exactly.

Null or wordless texts are in no posting list and find nothing. Rows that repeat an
id are documents of their own; queries that repeat one are taken together. Equal
scores are ordered by id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regspark.llm.common import WordHasher, plain_words, staged, text_or_empty

K1, B = 1.2, 0.75
SHARD_DOCS, SHARD_CHARS = 4096, 16_000_000
BLOCK = 64
FIRST_BLOCKS = 4
QUERY_BLOCK_CHARS = 16_000_000
# Queries scored together, those whose rare words are added up at a time, and words that are columns. Fewer queries than FEW are scored one by one.
BATCH, AT_ONCE, COLUMNS, FEW = 128, 8, 512, 32
# Documents are compared in parts of so many; the best parts tell how high the k-th best score is at least.
PARTS = 16
# More than the relative rounding error of a sum of COLUMNS positive single-precision products.
ROUNDING = 1e-4
ARRAYS = {"docs": np.int64, "lengths": np.int32, "terms": np.int64, "offsets": np.int64, "places": np.uint16,
          "counts": np.uint32}


def _shard(doc_ids: list, words: list[np.ndarray]) -> pd.DataFrame:
    """One row with the postings of some documents, each as the bytes of an array."""
    lengths = np.array([len(w) for w in words])
    common = [np.bincount(np.unique(w, return_inverse=True)[1]).argmax() if len(w) else 0 for w in words]
    usual = np.array([np.unique(w)[c] if len(w) else 0 for w, c in zip(words, common)], np.uint64)
    order = np.lexsort((lengths, usual))
    term = np.concatenate([words[i] for i in order]).view(np.int64)
    place = np.repeat(np.arange(len(order)), lengths[order])
    terms, term = np.unique(term, return_inverse=True)
    pair, counts = np.unique(term * len(order) + place, return_counts=True)
    offsets = np.searchsorted(pair, np.arange(len(terms) + 1) * len(order))
    arrays = {"docs": np.array(doc_ids)[order], "lengths": lengths[order], "terms": terms, "offsets": offsets,
              "places": pair % len(order), "counts": counts}
    return pd.DataFrame({k: [np.asarray(v, ARRAYS[k]).tobytes()] for k, v in arrays.items()})


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text): one row for each shard."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, ids, words, chars = WordHasher(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                words.append(hasher(plain_words(text)))
                chars += len(text)
                if len(ids) == SHARD_DOCS or chars >= SHARD_CHARS:
                    yield _shard(ids, words)
                    ids, words, chars = [], [], 0
        if ids:
            yield _shard(ids, words)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return staged(rows.where("doc_id is not null").mapInPandas(index, ", ".join(f"{k} binary" for k in ARRAYS)),
                  "search-index")


def _weighed_queries(index: DataFrame, queries: DataFrame, n_docs: int) -> DataFrame:
    """``query_id, terms, weights, size, usual``: each query's words with count times inverse document frequency.

    ``usual`` is its most frequent word, by which queries of one language come together.
    """
    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for b in batches for r in b.itertuples()):
            yield pd.DataFrame({"term": np.frombuffer(row.terms, np.int64),
                                "df": np.diff(np.frombuffer(row.offsets, np.int64))})

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            for query_id, text in zip(batch["query_id"], batch["text"]):
                term, n = np.unique(hasher(plain_words(text)), return_counts=True)
                yield pd.DataFrame({"query_id": query_id, "term": term.view(np.int64), "n": n})

    asked = staged(queries.select(F.col("query_id").cast("long").alias("query_id"), text_or_empty().alias("text"))
                   .where("query_id is not null").mapInPandas(words, "query_id long, term long, n long")
                   .groupBy("query_id", "term").agg(F.sum("n").alias("n")), "query-words")
    df = (index.select("terms", "offsets").mapInPandas(frequencies, "term long, df long")
          .groupBy("term").agg(F.sum("df").alias("df")))
    idf = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    pair = F.sort_array(F.collect_list(F.struct("term", (F.col("n") * idf).alias("weight"))))
    return staged(asked.join(df, "term").groupBy("query_id").agg(pair.alias("words"), F.max_by("term", F.struct("n", "term")).alias("usual"))
                  .select("query_id", "usual", F.col("words.term").alias("terms"), F.col("words.weight").alias("weights"),
                          F.size("words").alias("size")), "weighed-queries")


class ShardSearch:
    """A shard's postings with their BM25 values and the highest value per list and block."""

    def __init__(self, row, average_length: float):
        a = {k: np.frombuffer(getattr(row, k), kind) for k, kind in ARRAYS.items()}
        self.docs, self.terms, self.offsets, self.places = a["docs"], a["terms"], a["offsets"], a["places"]
        n = a["counts"].astype(np.float64)
        self.values = n * (K1 + 1) / (n + K1 * (1 - B + B * a["lengths"][self.places] / average_length))
        # A run is the part of one posting list that lies in one block.
        block = self.places // BLOCK
        starts = np.ones(len(block), bool)
        starts[1:] = block[1:] != block[:-1]
        starts[self.offsets[:-1]] = True
        self.runs = np.append(np.flatnonzero(starts), len(block))
        self.run_block = block[self.runs[:-1]].astype(np.int64)
        self.run_most = np.maximum.reduceat(self.values, self.runs[:-1]) if len(block) else self.values
        self.term_runs = np.searchsorted(self.runs, self.offsets)
        self.n_blocks = -(-len(self.docs) // BLOCK)

    @staticmethod
    def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The numbers start, start + 1, ... of several ranges, end to end."""
        ends = np.cumsum(sizes)
        return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)

    def _score(self, scores: np.ndarray, runs: np.ndarray, weight: np.ndarray, chosen: np.ndarray) -> None:
        """Add the values of the ``chosen`` ones of a query's runs to their documents' scores."""
        r = runs[chosen]
        n = self.runs[r + 1] - self.runs[r]
        at = self._spread(self.runs[r], n)
        scores += np.bincount(self.places[at], np.repeat(weight[chosen], n) * self.values[at], len(scores))

    def top(self, places: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for words at ``places`` of the term list."""
        first = self.term_runs[places]
        sizes = self.term_runs[places + 1] - first
        runs, weight = self._spread(first, sizes), np.repeat(weights, sizes)
        blocks = self.run_block[runs]
        bound = np.bincount(blocks, weight * self.run_most[runs], self.n_blocks)
        # The runs in order of their blocks' bounds; ``ends`` tells where each block's runs end.
        order = np.argsort(-bound, kind="stable")
        rank = np.empty(self.n_blocks, np.int16)
        rank[order] = np.arange(self.n_blocks)
        ranks = rank[blocks]
        by_bound = np.argsort(ranks, kind="stable")
        ends = np.append(0, np.cumsum(np.bincount(ranks, minlength=self.n_blocks)))
        # Rounding may put a bound just below the score that it bounds.
        falling = -bound[order] * (1 + 1e-9)
        scores, best, done, group = np.zeros(self.n_blocks * BLOCK), np.zeros(k), 0, FIRST_BLOCKS
        while done < (reach := min(done + group, np.searchsorted(falling, -best[0], "right"))):
            self._score(scores, runs, weight, by_bound[ends[done]:ends[reach]])
            scored = scores.reshape(-1, BLOCK)[order[done:reach]].ravel()
            best = np.partition(np.concatenate((best, scored)), -k)[-k:]
            done, group = reach, group * 2
        found = np.flatnonzero(scores > 0)
        if len(found) > k:
            least = np.partition(scores[found], -k)[-k]
            found = found[scores[found] >= least]
        found = found[np.lexsort((self.docs[found], -scores[found]))][:k]
        return self.docs[found], scores[found]

    def prepare_batches(self, k: int) -> None:
        """Make the matrix of common words for :meth:`candidates`, and list the postings by document."""
        df = np.diff(self.offsets)
        common = np.argsort(-df, kind="stable")[:COLUMNS]
        self.column = np.full(len(df), -1, np.int32)
        self.column[common] = np.arange(len(common))
        term = np.repeat(np.arange(len(df), dtype=np.int32), df)
        column = self.column[term]
        chosen = np.flatnonzero(column >= 0)
        self.matrix = np.zeros((self.n_blocks, BLOCK, len(common)), np.float32)
        self.matrix.reshape(-1, len(common))[self.places[chosen], column[chosen]] = self.values[chosen]
        self.most = self.matrix.max(axis=1)
        order = np.argsort(self.places, kind="stable")
        self.doc_terms, self.doc_values = term[order], self.values[order]
        self.doc_starts = np.append(0, np.cumsum(np.bincount(self.places, minlength=len(self.docs))))
        # Of documents with the same words only the k smallest ids can be among the best.
        mixed = (self.doc_terms.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ self.doc_values.view(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        sums = np.append(np.uint64(0), np.cumsum(mixed ^ (mixed >> np.uint64(31)), dtype=np.uint64))[self.doc_starts]
        same = sums[1:] - sums[:-1]
        order = np.lexsort((self.docs, same))
        self.spare = np.zeros(self.n_blocks * BLOCK, bool)
        self.spare[order] = np.arange(len(order)) - np.searchsorted(same[order], same[order]) >= k

    def candidates(self, query: np.ndarray, places: np.ndarray, weights: np.ndarray, limits: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of queries and places of documents that may be among a query's ``k`` best.

        Word ``places[i]`` of the term list has ``weights[i]`` in query ``query[i]``;
        ``limits`` are the queries' k-th best scores so far.
        """
        n, column = len(limits), self.column[places]
        common, rare = np.flatnonzero(column >= 0), np.flatnonzero(column < 0)
        asked = np.zeros((n, self.matrix.shape[2]), np.float32)
        asked[query[common], column[common]] = weights[common]
        # Rare words are added up from their lists, for a few queries at a time so that the sums stay in the cache.
        first, width = self.offsets[places[rare]], self.n_blocks * BLOCK
        sizes, scores = self.offsets[places[rare] + 1] - first, np.empty((n, width), np.float32)
        ends = np.searchsorted(query[rare], np.arange(0, n + AT_ONCE, AT_ONCE))
        for i, (begin, end) in enumerate(zip(ends, ends[1:])):
            some, part = slice(begin, end), scores[i * AT_ONCE:(i + 1) * AT_ONCE]
            at = self._spread(first[some], sizes[some])
            to = np.repeat((query[rare[some]] - i * AT_ONCE) * width, sizes[some])
            to += self.places[at]
            part[:] = np.bincount(to, np.repeat(weights[rare[some]], sizes[some]) * self.values[at],
                                  part.size).reshape(part.shape)
        scores = scores.reshape(n, self.n_blocks, BLOCK)
        bound = (scores.max(axis=2) + asked @ self.most.T) * (1 + ROUNDING)
        left, group = np.argsort(-bound.sum(axis=0), kind="stable"), FIRST_BLOCKS * 2
        best, found = np.zeros((n, k), np.float32), []
        while len(left := left[(bound[:, left] >= limits[:, None]).any(axis=0)]):
            blocks, left = left[:group], left[group:]
            sums = asked @ self.matrix[blocks].reshape(-1, asked.shape[1]).T
            sums += scores[:, blocks].reshape(n, -1)
            sums = sums.reshape(n, PARTS, -1)
            parts = sums.max(axis=1)
            best = np.partition(np.concatenate((best, parts), axis=1), -k, axis=1)[:, -k:]
            limits = np.maximum(limits, best[:, 0] * (1 - ROUNDING))
            q, part = np.nonzero((parts >= (limits * (1 - ROUNDING))[:, None]) & (parts > 0))
            high = sums[q, :, part]
            i, row = np.nonzero(high >= (limits[q] * (1 - ROUNDING))[:, None])
            at = row * sums.shape[2] + part[i]
            found.append((q[i], blocks[at // BLOCK] * BLOCK + at % BLOCK, high[i, row]))
            group *= 2
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        q, place, score = map(np.concatenate, zip(*found))
        kept = (score >= limits[q] * (1 - ROUNDING)) & (score > 0) & ~self.spare[place]
        q, place, score = q[kept], place[kept], score[kept]
        # What k others of this shard exceed by more than rounding is not among the best.
        order = np.lexsort((-score, q))
        q, place, score = q[order], place[order], score[order]
        last = np.searchsorted(q, q) + k - 1
        full = last < np.searchsorted(q, q, "right")
        kept = ~full | (score >= score[np.where(full, last, 0)] * (1 - 2 * ROUNDING))
        return q[kept], place[kept]

    def exact(self, query: np.ndarray, place: np.ndarray, starts: np.ndarray, places: np.ndarray,
              weights: np.ndarray) -> np.ndarray:
        """Scores of documents at ``place`` for queries whose words lie from ``starts[query]`` on; -1 is no word."""
        order = np.argsort(place, kind="stable")
        docs, first = np.unique(place[order], return_index=True)
        values, scores = np.zeros(len(self.terms) + 1), np.zeros(len(query))
        for doc, begin, end in zip(docs, first, np.append(first[1:], len(order))):
            own = slice(self.doc_starts[doc], self.doc_starts[doc + 1])
            values[self.doc_terms[own]] = self.doc_values[own]
            for i in range(begin, end, BATCH):
                rows = order[i:min(i + BATCH, end)]
                sizes = starts[query[rows] + 1] - starts[query[rows]]
                at = self._spread(starts[query[rows]], sizes)
                scores[rows] = np.bincount(np.repeat(np.arange(len(rows)), sizes), weights[at] * values[places[at]],
                                           len(rows))
            values[self.doc_terms[own]] = 0
        return scores


class BestDocuments:
    """The ``k`` best documents of each of many queries, over one shard after another.

    Query ``q`` has the words ``terms[starts[q]:starts[q + 1]]``, places in the sorted list ``distinct``.
    """

    def __init__(self, distinct: np.ndarray, terms: np.ndarray, weights: np.ndarray, starts: np.ndarray, k: int):
        self.distinct, self.terms, self.weights, self.starts, self.k = distinct, terms, weights, starts, k
        self.limits = np.zeros(len(starts) - 1)
        self.query, self.docs, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, shard: ShardSearch) -> None:
        """Take in the documents of a shard."""
        if not len(self.distinct) or not len(shard.terms):
            return
        at = np.minimum(np.searchsorted(self.distinct, shard.terms), len(self.distinct) - 1)
        asked = np.flatnonzero(self.distinct[at] == shard.terms)
        place_of = np.full(len(self.distinct), -1, np.int32)
        place_of[at[asked]] = asked
        places = place_of[self.terms]
        query, docs, scores = (self._together if len(self.limits) >= FEW else self._one_by_one)(shard, places)
        query, docs, scores = (np.concatenate(x) for x in ((self.query, query), (self.docs, docs), (self.scores, scores)))
        order = np.lexsort((docs, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, rank = (x[rank < self.k] for x in (order, query, rank))
        self.query, self.docs, self.scores = query, docs[order], scores[order]
        last = rank == self.k - 1
        self.limits[query[last]] = self.scores[last]

    def _one_by_one(self, shard: ShardSearch, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for q in range(len(self.limits)):
            words = np.arange(self.starts[q], self.starts[q + 1])
            words = words[places[words] >= 0]
            docs, scores = shard.top(places[words], self.weights[words], self.k)
            found.append((np.full(len(docs), q), docs, scores))
        return tuple(map(np.concatenate, zip(*found)))

    def _together(self, shard: ShardSearch, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shard.prepare_batches(self.k)
        found = []
        for first in range(0, len(self.limits), BATCH):
            starts = self.starts[first:first + BATCH + 1]
            words = np.arange(starts[0], starts[-1])
            query = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            known = places[words] >= 0
            words, query = words[known], query[known]
            q, place = shard.candidates(query, places[words], self.weights[words], self.limits[first:first + BATCH], self.k)
            found.append((q + first, place))
        query, place = map(np.concatenate, zip(*found))
        return query, shard.docs[place], shard.exact(query, place, self.starts, places, self.weights)


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` best documents for each query (query_id, text)."""
    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for b in batches for r in b.itertuples()):
            n = np.frombuffer(row.lengths, np.int32)
            yield pd.DataFrame({"docs": [len(n)], "words": [int(n.sum())]})

    total = index.select("lengths").mapInPandas(lengths, "docs long, words long").agg(
        F.coalesce(F.sum("docs"), F.lit(0)).alias("docs"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    average = max(1.0, total["words"] / max(1, total["docs"]))
    weighed = _weighed_queries(index, queries, total["docs"])
    spark = index.sparkSession
    # Each block holds about QUERY_BLOCK_CHARS / 8 words, whatever the number of queries.
    size = weighed.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first()["n"]
    blocks = max(1, -(-size * 8 // QUERY_BLOCK_CHARS))
    schema = "query_id long, doc_id long, score double"

    # Each task gives one list of best documents a query, so there are as many tasks as cores, not as shards.
    shards = index.coalesce(spark.sparkContext.defaultParallelism)

    def answer(number: int) -> DataFrame:
        block = weighed.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == number).orderBy("usual").toArrow()
        terms, weights = (block[c].combine_chunks().flatten().to_numpy() for c in ("terms", "weights"))
        starts = np.append(0, np.cumsum(block["size"].to_numpy(), dtype=np.int64))
        distinct, terms = np.unique(terms, return_inverse=True)
        shared = spark.sparkContext.broadcast((block["query_id"].to_numpy(), distinct, terms.astype(np.int32), weights, starts))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, *asked = shared.value
            best = BestDocuments(*asked, k)
            for batch in batches:
                for i in range(batch.num_rows):
                    # The arrays are read where they lie; a batch may hold several shards.
                    row = SimpleNamespace(**{name: batch.column(name)[i].as_buffer() for name in ARRAYS})
                    best.add(ShardSearch(row, average))
            yield pa.RecordBatch.from_pydict({"query_id": query_ids[best.query], "doc_id": best.docs, "score": best.scores})

        return staged(shards.mapInArrow(run, schema), "shard-results")

    results = reduce(DataFrame.unionByName, [answer(i) for i in range(blocks)])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
