"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch with a smallest period q (words q apart are the same) that holds
at least two periods and ``LEAST_WORDS`` words and can't be extended. Every run holds
one square of period q, two equal halves, that no run to its right continues: its two
halves' suffixes share exactly q words. The suffix array finds these squares. For
each interval of suffixes that share a prefix of q words, the members of its smaller
part are looked up: a member at i makes a square if the suffix at i + q or i - q lies
in the other part. A square is then turned to the left, word by word, as far as the
period holds, and squares that end up as one stretch are one run with the least period.

The texts of a batch share one suffix array, kept as plain arrays of ranks. A word
that occurs once in its text can't be in a run, so only the stretches between such
words take part. A batch has about ``BATCH_WORDS`` words or one longer text; a worker
holds about 200 bytes for each word that takes part.

A null text counts as empty and has no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark.llm.common import WordHasher, map_texts, text_or_empty

LEAST_WORDS = 12
BATCH_WORDS = 300_000
# Members of intervals that are looked up at once.
LOOKED_UP = 2_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _first_of_each(sorted_keys: np.ndarray) -> np.ndarray:
    """For each place of a sorted array the first place with the same key."""
    new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _repeated(codes: np.ndarray) -> np.ndarray:
    """Whether each code occurs again."""
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    out = np.empty(len(codes), bool)
    out[order] = np.r_[False, same] | np.r_[same, False]
    return out


def stretches(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of at least ``least`` codes that all occur again, each followed by a code of its own.

    Returns the codes, small numbers, and the place of each.
    """
    again = np.r_[False, _repeated(codes), False]
    starts, ends = np.flatnonzero(~again[:-1] & again[1:]), np.flatnonzero(again[:-1] & ~again[1:])
    kept = ends - starts >= least
    starts, sizes = starts[kept], ends[kept] - starts[kept] + 1
    first = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
    _, number = np.unique(codes[np.minimum(places, len(codes) - 1)], return_inverse=True)
    last = first + sizes - 1
    number[last] = len(places) + np.arange(len(last))
    return number, places


def prefix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... codes, until all differ.

    Equal prefixes have equal ranks. The last array is the inverse suffix array. The
    last code must occur once.
    """
    order = np.argsort(codes, kind="stable")
    rank = np.empty(len(codes), np.int64)
    first = _first_of_each(codes[order])
    rank[order] = first
    levels, step = [rank], 1
    tied = order[np.bincount(first, minlength=len(codes))[first] > 1]
    while len(tied):
        # A prefix that occurs twice holds no code of its own, so the next one starts within the array.
        key = rank[tied] * len(codes) + rank[tied + step]
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        low, first = _first_of_each(key // len(codes)), _first_of_each(key)
        rank = rank.copy()
        rank[tied] += first - low
        levels.append(rank)
        tied = tied[np.bincount(first, minlength=len(tied))[first] > 1]
        step *= 2
    return levels


def common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many codes the suffixes at ``a`` and ``b`` share."""
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shared += (levels[k][a + shared] == levels[k][b + shared]) * 2**k
    return shared


def _reach(lcp: np.ndarray, nodes: np.ndarray, to_left: bool) -> np.ndarray:
    """How many values next to each of ``nodes`` are larger (to the left) or not smaller (to the right)."""
    tables = [lcp]
    while len(tables[-1]) > 2 ** (len(tables) - 1) and tables[-1].any():
        size = 2 ** (len(tables) - 1)
        tables.append(np.minimum(tables[-1][:-size], tables[-1][size:]))
    reach, value = np.zeros(len(nodes), np.int64), lcp[nodes]
    for k in range(len(tables) - 1, -1, -1):
        begin = nodes - reach - 2**k if to_left else nodes + reach + 1
        inside = (begin >= 0) & (begin < len(tables[k]))
        least = np.where(inside, tables[k][np.where(inside, begin, 0)], 0) if len(tables[k]) else 0
        reach += ((least > value) if to_left else (least >= value)) * 2**k
    return reach


def branching_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Place and period of the squares that no period continues to the right."""
    rank = levels[-1]
    suffixes = np.empty(len(rank), np.int64)
    suffixes[rank] = np.arange(len(rank))
    lcp = np.zeros(len(rank), np.int64)
    close = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    lcp[close] = common_prefixes(levels, suffixes[close - 1], suffixes[close])
    # The suffixes on both sides of such a place share a prefix of exactly lcp codes.
    left, right = _reach(lcp, close, True) + 1, _reach(lcp, close, False) + 1
    small_left = left <= right
    begin, size = np.where(small_left, close - left, close), np.minimum(left, right)
    other, other_size = np.where(small_left, close, close - left), np.maximum(left, right)
    at, periods = [], []
    turns = np.cumsum(size) // LOOKED_UP
    for turn in np.unique(turns):
        part = np.flatnonzero(turns == turn)
        who = np.repeat(part, size[part])
        within = np.arange(len(who)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        member, q = suffixes[begin[who] + within], lcp[close][who]
        for place, partner in ((member, member + q), (member - q, member - q)):
            there = rank[np.maximum(partner, 0)] - other[who]
            hit = (partner >= 0) & (there >= 0) & (there < other_size[who])
            at.append(place[hit])
            periods.append(q[hit])
    return (np.concatenate(at), np.concatenate(periods)) if at else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def find_runs(codes: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in an array of codes, by start and period."""
    number, places = stretches(codes, least) if len(codes) else (codes, codes)
    if not len(number):
        return np.zeros((0, 3), np.int64)
    levels = prefix_ranks(number)
    at, period = branching_squares(levels)
    turned = np.zeros(len(at), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        begin = at - turned - 2**k
        safe = np.maximum(begin, 0)
        turned += ((begin >= 0) & (levels[k][safe] == levels[k][safe + period])) * 2**k
    start, length = at - turned, turned + 2 * period
    long_enough = length >= least
    start, length, period = places[start[long_enough]], length[long_enough], period[long_enough]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][:len(start)]
    runs = np.stack((start[new], length[new], period[new]), axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those behind the first period of a run, joined by single spaces."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(map(words.__getitem__, np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()))


def _batch_rows(split: list[list[bytes]], hasher: WordHasher) -> Iterator[tuple]:
    """Starts, lengths and periods of each text's runs, and its collapsed text."""
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    firsts = np.cumsum(sizes) - sizes
    codes = np.concatenate([hasher(words) for words in split])
    runs = find_runs(codes + np.repeat(np.arange(len(split)).astype(np.uint64) * _MIX, sizes))
    bounds = np.searchsorted(runs[:, 0], np.r_[firsts, len(codes)])
    for i, words in enumerate(split):
        own = runs[bounds[i]:bounds[i + 1]].copy()
        own[:, 0] -= firsts[i]
        yield (*own.T, collapse(words, own).decode("utf-8", "surrogatepass"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (doc_id, text).

    ``runs`` lists ``start, length, period`` by start and period, in words numbered from
    0. ``collapsed`` is the text with only the first period of each run.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            ids, split, count = [], [], 0
            for n, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"]), 1):
                ids.append(doc_id)
                # Bytes split at the six ASCII white-space characters only.
                split.append(text.encode("utf-8", "surrogatepass").split())
                count += len(split[-1])
                if count >= BATCH_WORDS or n == len(batch):
                    yield pd.DataFrame([(i, *row) for i, row in zip(ids, _batch_rows(split, hasher))],
                                       columns=["doc_id", "start", "length", "period", "collapsed"])
                    ids, split, count = [], [], 0

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), text_or_empty().alias("text"))
    return (map_texts(texts, run, "doc_id string, start array<long>, length array<long>, period array<long>, collapsed string")
            .select(F.col("doc_id").cast("long").alias("doc_id"),
                    F.arrays_zip("start", "length", "period").alias("runs"), "collapsed"))


def summarize_runs(found: DataFrame) -> DataFrame:
    """The number of runs, the longest one and two hashes, from rows of :func:`periodic_runs`.

    Of equally long runs the first counts; ``exponent_milli`` is its length in
    thousandths of its period. ``runs_sha256`` is the hash of the runs as lines
    ``start,length,period``, ``collapsed_sha256`` that of the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("doc_id", "collapsed", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.array_join(lines, "").alias("lines"))
            .select("doc_id", "n_runs", (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.finer")).alias("period"),
                    F.expr("1000 * longest.length div -longest.finer").alias("exponent_milli"),
                    F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
