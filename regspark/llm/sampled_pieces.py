"""Sampled SentencePiece segmentations, all different, and their decoding.

A text's segmentations are the paths through its lattice of vocabulary pieces. A
path's weight is the product of its pieces' chances; summing the weights from the
end backwards gives, at every place, the chance of each next piece. The k sampled
segmentations are those with the highest Gumbel-perturbed log weight, which is
sampling without replacement. They are found best first: the sets of paths that
leave a found segmentation at one of its pieces are nodes whose highest perturbed
value is drawn from its distribution, below that of the segmentation, and the next
result comes from the node with the highest value. The value after the k-th gives
each result's inclusion score: the log of its chance to be among the results.

No piece crosses the start of a run of spaces, so the lattice of a text is a chain
of those of its words, and a word that recurs in a batch is built once. Within a word
the sums begin anew wherever no piece crosses, so unbroken text costs no more. Random
numbers are hashed from the row's key and the place in the text, so a row gets the
same samples wherever and however often its task runs.

A merge vocabulary has an order but no chances; a piece then gets one inversely
proportional to its rank. Characters outside the vocabulary become byte pieces.
Null texts count as empty, and an empty text has one segmentation, without pieces.
A text with fewer than k segmentations gives them all.
"""

from __future__ import annotations

import heapq
import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, count
from math import exp, expm1, inf, log, log1p, nextafter
from random import Random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspark.llm.common import map_texts

SPACE, PLAIN_SPACE_MARK = 0x2581, 0x10FFFF + 1
UNITS = re.compile(" +[^ ]*")
SLOT_BITS = 20
# Characters whose words share one lattice; a worker holds about 100 bytes for each in a new word.
BATCH_CHARS = 250_000
# With so few words left, or so far from the next cut, steps over arrays give way to plain loops.
FEW, FAR = 12, 200
_MIX = np.uint64(0x9E3779B97F4A7C15)


def uniform(counter: np.ndarray) -> np.ndarray:
    """Even numbers between 0 and 1 hashed from 64-bit counters."""
    z = (counter ^ (counter >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


class Vocabulary:
    """Pieces of a SentencePiece model, their log chances, and a hash table to look them up."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        ids = np.arange(self.size)
        scores = np.array([model.get_score(int(i)) for i in ids])
        special = np.array([model.is_control(int(i)) or model.is_unknown(int(i)) or model.is_byte(int(i))
                            for i in ids])
        if np.all(scores == np.round(scores)):  # merge order, not log chances
            scores = -np.log1p(np.where(special, self.size, scores.max() - scores))
            scores -= np.log(np.exp(scores[~special]).sum())
        self.log_p = scores
        texts = [model.id_to_piece(int(i)) for i in ids]
        self.bytes = [b"" if model.is_control(int(i)) or model.is_unknown(int(i)) else
                      bytes([int(t[3:5], 16)]) if model.is_byte(int(i)) else t.replace("▁", " ").encode()
                      for i, t in zip(ids, texts)]
        self.spelled = np.array([*self.bytes, None], object)[:-1]
        self.of_byte = {b[0]: int(i) for i, b in zip(ids, self.bytes) if model.is_byte(int(i))}
        if len(self.of_byte) < 256:
            raise ValueError("the vocabulary has no byte pieces")
        self.byte_pieces = np.array([self.of_byte[b] for b in range(128)])
        self.byte_log_p = float(scores[list(self.of_byte.values())].min())
        # All beginnings of pieces, numbered from 1, each in its slot of one of two tables.
        begins: dict[int, int] = {}
        for i in ids[~special]:
            h = 0
            for c in texts[i]:
                h = (h * int(_MIX) + ord(c) + 1) % 2**64
                begins.setdefault(h, 0)
            begins[h] = int(i)
        self.hashes = np.array([0, *begins], np.uint64)
        self.piece = np.array([0, *begins.values()], np.int32)
        self.tables = np.zeros((2, 2**SLOT_BITS), np.int32)
        slots = np.stack(self._slots(self.hashes), axis=1).tolist()
        for number in range(1, len(slots)):
            table = 0
            while number:  # the one that was there moves to its slot in the other table
                slot = slots[number][table]
                number, self.tables[table, slot] = int(self.tables[table, slot]), number
                table = 1 - table

    @staticmethod
    def _slots(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64),
                ((mixed >> np.uint64(20)) & np.uint64(2**SLOT_BITS - 1)).astype(np.int64))

    def find(self, h: np.ndarray) -> np.ndarray:
        """The number of the beginning with each hash, or 0."""
        first, second = self._slots(h)
        a = self.tables[0][first]
        other = np.flatnonzero(self.hashes[a] != h)
        b = self.tables[1][second[other]]
        a[other] = np.where(self.hashes[b] == h[other], b, 0)
        return a

    def decode(self, ids: np.ndarray) -> str:
        """The text of an array of piece ids."""
        return b"".join(self.spelled[ids].tolist()).decode("utf-8", "replace")[1:]


class Lattice:
    """The next pieces at every place of a batch of words, with their chances.

    Places are numbered by their distance from the next point that no piece crosses,
    so each sum needs those before it only. The pieces at place i are the entries from
    ``first[i]`` up to ``first[i + 1]``; ``to`` is the place behind a piece, -1 at a word's end.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        at, length, piece = self._pieces(codes, np.repeat(ends, lengths), vocabulary)
        crossed = np.zeros(len(codes) + 1, np.int64)
        np.add.at(crossed, at + 1, 1)
        np.subtract.at(crossed, at + length, 1)
        cuts = np.cumsum(crossed) == 0
        cuts[ends] = True
        cut = np.flatnonzero(cuts)
        before_cut = cut[np.searchsorted(cut, np.arange(len(codes)), "right")] - np.arange(len(codes))
        order = np.argsort(before_cut.astype(np.uint16) if before_cut.max() < 2**16 else before_cut, kind="stable")
        number = np.empty(len(codes) + 1, np.int32)
        number[order] = np.arange(len(codes))
        number[-1] = -1
        self.first = np.r_[0, np.cumsum(np.bincount(number[at], minlength=len(codes)))]
        # Entries come by length, so a place's next free slot is as many on as it has had already.
        slot, taken = np.empty(len(at), np.int64), self.first[:-1].copy()
        bounds = np.flatnonzero(np.r_[True, length[1:] != length[:-1], True])
        for lo, hi in zip(bounds, bounds[1:]):
            own = number[at[lo:hi]]
            slot[lo:hi] = taken[own]
            taken[own] += 1
        self.piece, self.to = np.empty(len(at), np.int32), np.empty(len(at), np.int32)
        self.piece[slot], behind = piece, at + length
        at_end = np.zeros(len(codes) + 1, bool)
        at_end[ends] = True
        self.to[slot] = np.where(at_end[behind], -1, number[behind])
        log_q = np.empty(len(at))
        log_q[slot] = np.where(piece < vocabulary.size, vocabulary.log_p[np.minimum(piece, vocabulary.size - 1)],
                               vocabulary.byte_log_p * self._utf8_length(piece - vocabulary.size))
        inner = np.empty(len(at), bool)
        inner[slot] = ~cuts[behind]
        self._weigh(log_q, inner, np.bincount(before_cut)[1:])
        self.starts = number[ends - lengths]

    @staticmethod
    def _utf8_length(code: np.ndarray) -> np.ndarray:
        return 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)

    @staticmethod
    def _pieces(codes: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
        """Place, length and piece of all pieces that fit, by length."""
        shown = np.where(codes == 32, SPACE, np.where(codes == SPACE, PLAIN_SPACE_MARK, codes)).astype(np.uint64)
        h, at, n, found = np.zeros(len(codes), np.uint64), np.arange(len(codes)), 0, []
        bare = np.ones(len(codes), bool)
        while len(at):
            h = h * _MIX + shown[at + n] + np.uint64(1)
            n += 1
            begin = vocabulary.find(h)
            piece = vocabulary.piece[begin]
            hit = np.flatnonzero(piece)
            if n == 1:  # a character without a piece becomes bytes; several bytes are numbered beyond the vocabulary
                bare[hit] = False
                bare = np.flatnonzero(bare)
                code = codes[bare]
                found.append((bare, np.ones(len(bare), np.int64),
                              np.where(code < 128, vocabulary.byte_pieces[code % 128], vocabulary.size + code)))
            found.append((at[hit], np.full(len(hit), n), piece[hit]))
            goes_on = np.flatnonzero((begin > 0) & (at + n < ends[at]))
            at, h = at[goes_on], h[goes_on]
        return tuple(np.concatenate(parts) for parts in zip(*found))

    def _weigh(self, log_q: np.ndarray, inner: np.ndarray, sizes: np.ndarray) -> None:
        """Turn the pieces' log chances into those of the next piece, given the place."""
        rest, done = np.zeros(len(self.first) - 1), 0
        for size in sizes[:FAR]:
            first = self.first[done:done + size]
            part = slice(first[0], self.first[done + size])
            value = log_q[part] + np.where(inner[part], rest[self.to[part]], 0.0)
            own = np.repeat(np.arange(size), np.diff(self.first[done:done + size + 1]))
            top = np.maximum.reduceat(value, first - first[0])
            total = top + np.log(np.add.reduceat(np.exp(value - top[own]), first - first[0]))
            rest[done:done + size], log_q[part] = total, value - total[own]
            done += size
        if done < len(rest):
            self._weigh_one_by_one(log_q, inner, rest, done)
        # Where there is another way, rounding must leave it some chance.
        several = np.repeat(np.diff(self.first) > 1, np.diff(self.first))
        self.log_q = np.where(several, np.minimum(log_q, -1e-12), 0).astype(np.float32)
        self.upto = np.exp(self.log_q)
        self.place = np.repeat(np.arange(len(rest), dtype=np.int32), np.diff(self.first))
        nth, at = 1, np.arange(len(rest))
        while len(at):
            at = at[self.first[at] + nth < self.first[at + 1]]
            self.upto[self.first[at] + nth] += self.upto[self.first[at] + nth - 1]
            nth += 1
        self.upto[self.first[1:] - 1] = 2.0  # the last piece takes what rounding leaves

    def _weigh_one_by_one(self, log_q: np.ndarray, inner: np.ndarray, rest: np.ndarray, done: int) -> None:
        begin = int(self.first[done])
        bounds = (self.first[done:] - begin).tolist()
        values, to, inside, sums = log_q[begin:].tolist(), self.to[begin:].tolist(), inner[begin:].tolist(), rest.tolist()
        for n, (lo, hi) in enumerate(zip(bounds, bounds[1:]), done):
            own = [v + sums[t] if i else v for v, t, i in zip(values[lo:hi], to[lo:hi], inside[lo:hi])]
            top = max(own)
            total = sums[n] = top + log(sum(exp(v - top) for v in own))
            values[lo:hi] = [v - total for v in own]
        log_q[begin:] = values

    def draw(self, words: np.ndarray, counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A segmentation of each word: the chosen entries end to end, and each word's count."""
        at, who = self.starts[words], np.arange(len(words))
        counts, steps, long = np.zeros(len(words), np.int64), [], {}
        while len(who) > FEW:
            drawn, entry = self._turns(counters[who], len(steps)), self.first[at]
            low = np.flatnonzero(self.upto[entry] < drawn)
            while len(low):
                entry[low] += 1
                low = low[self.upto[entry[low]] < drawn[low]]
            steps.append((who, entry))
            counts[who] += 1
            at = self.to[entry]
            going = np.flatnonzero(at >= 0)
            at, who = at[going], who[going]
        for word, place in zip(who.tolist(), at.tolist()):
            blocks = (self._turns(counters[word], np.arange(n, n + 100)).tolist() for n in count(len(steps), 100))
            long[word] = self.walk(place, chain.from_iterable(blocks))
            counts[word] += len(long[word])
        offsets = np.cumsum(counts) - counts
        out = np.empty(counts.sum(), np.int64)
        for n, (who, entry) in enumerate(steps):
            out[offsets[who] + n] = entry
        for word, entries in long.items():
            end = offsets[word] + counts[word]
            out[end - len(entries):end] = entries
        return out, counts

    @staticmethod
    def _turns(counters: np.ndarray, turn) -> np.ndarray:
        """The random numbers of words at a turn, or of one word at several."""
        return uniform(counters + np.multiply(np.asarray([turn + 1], np.uint64), _MIX)[0]).astype(np.float32)

    def walk(self, place: int, numbers: Iterator[float]) -> list[int]:
        """A random way from a place to its word's end."""
        entries, first, upto, to = [], self.first, self.upto, self.to
        while place >= 0:
            entry, drawn = int(first[place]), next(numbers)
            while upto[entry] < drawn:
                entry += 1
            entries.append(entry)
            place = int(to[entry])
        return entries

    def _others(self, barred: tuple) -> tuple[list[int], list[float]]:
        """The entries at the place of ``barred`` besides those, and their chances."""
        place = self.place[barred[0]]
        entries = [e for e in range(int(self.first[place]), int(self.first[place + 1])) if e not in barred]
        return entries, [exp(self.log_q[e]) for e in entries]

    def chance_to_leave(self, path: _Path, begin: int, end: int, barred: tuple) -> float:
        """Log chance of the paths that leave ``path`` in a range, or at ``begin`` by an entry not barred."""
        before = -float(path.fallen[begin])
        if barred:
            chance = sum(self._others(barred)[1])
            return before + log(chance) if chance else -inf
        kept = before + float(path.fallen[end])
        return before + log(-expm1(-kept)) if kept > 0 else -inf

    def other_entry(self, barred: tuple, drawn: float) -> int:
        """A random entry at the place of ``barred`` besides those."""
        entries, chances = self._others(barred)
        return entries[min(bisect(list(accumulate(chances)), drawn * sum(chances)), len(entries) - 1)]


class Sampler:
    """Samples different segmentations of texts, ``k`` each."""

    def __init__(self, vocabulary: Vocabulary, k: int):
        self.vocabulary, self.k = vocabulary, k

    def ids(self, lattice: Lattice, path: np.ndarray) -> np.ndarray:
        """Piece ids of a path; characters without a piece are spelled in bytes."""
        pieces = lattice.piece[path]
        if not (pieces >= self.vocabulary.size).any():
            return pieces.astype(np.int32)
        spelled = []
        for p in pieces.tolist():
            spelled += [p] if p < self.vocabulary.size else [
                self.vocabulary.of_byte[b] for b in chr(p - self.vocabulary.size).encode("utf-8", "surrogatepass")]
        return np.array(spelled, np.int32)

    def sample(self, texts: list[str], seeds: np.ndarray) -> Iterator[list[tuple[np.ndarray, float, float]]]:
        """For each text its samples, best first: ids, log chance and log inclusion score."""
        units = [UNITS.findall(" " + t) if t else [] for t in texts]
        flat = list(chain.from_iterable(units))
        distinct = list(dict.fromkeys(flat))
        number = dict(zip(distinct, range(len(distinct))))
        if not number:
            yield from ([(np.zeros(0, np.int32), 0.0, 0.0)] for _ in texts)
            return
        lattice = Lattice(distinct, self.vocabulary)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        words = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))
        first = np.cumsum(sizes) - sizes
        place = np.arange(len(words)) - np.repeat(first, sizes)
        base = np.repeat(seeds, sizes) + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        drawn = []
        for s in range(self.k):
            path, counts = lattice.draw(words, base ^ np.uint64((s + 1) * 0xA24BAED4963EE407 % 2**64))
            drawn.append((path, np.r_[0, np.cumsum(counts)]))
        for i in range(len(texts)):
            if not sizes[i]:
                yield [(np.zeros(0, np.int32), 0.0, 0.0)]
                continue
            lo, hi = first[i], first[i] + sizes[i]
            yield self._search(lattice, words[lo:hi], [(p[b[lo]:b[hi]], b[lo:hi + 1] - b[lo]) for p, b in drawn],
                               int(seeds[i]))

    def _search(self, lattice: Lattice, words: np.ndarray, drawn: list, seed: int) -> list:
        """Best-first search for the ``k`` highest perturbed segmentations of one text.

        A node is a set of paths that leave a found one: at any of a range of places, or
        at one place and not by the entries barred there. Along a path the chance to have
        kept to it only falls, and by as much as the chance to leave it, so the chance of
        a range is the difference between its ends.
        """
        noise = Random(seed)
        found, heap = [], []

        def push(path: _Path, begin: int, end: int, barred: tuple = ()) -> None:
            chance = lattice.chance_to_leave(path, begin, end, barred)
            if chance > -inf:
                high = chance - log(-log(noise.random() or 1e-300))
                if value < inf:  # the highest of a part is below that of the whole
                    high = -float(np.logaddexp(-value, -high))
                heapq.heappush(heap, (-high, len(found), begin, end, barred, path))

        path, value = _Path(lattice, *drawn[0]), -log(-log(noise.random() or 1e-300))
        found.append(path)
        push(path, 0, len(path.entries))
        while heap and len(found) < self.k:
            value, _, begin, end, barred, path = heapq.heappop(heap)
            value, place = -value, begin
            if not barred:
                place = path.place_left(begin, end, noise.random())
                push(path, begin, place)
                push(path, place + 1, end)
                barred = (int(path.entries[place]),)
            entry = lattice.other_entry(barred, noise.random())
            new = self._leave(lattice, words, path, place, entry, drawn[len(found)], noise)
            found.append(new)
            push(path, place, place + 1, (*barred, entry))
            push(new, place + 1, len(new.entries))
        limit = -heap[0][0] if heap else -inf
        return [(self.ids(lattice, p.entries), p.log_p, _log_inclusion(p.log_p - limit)) for p in found]

    def _leave(self, lattice: Lattice, words: np.ndarray, path: _Path, place: int, entry: int, fresh: tuple,
               noise: Random) -> _Path:
        """A path that follows ``path`` up to ``place``, takes ``entry`` there and goes on freely."""
        word = int(np.searchsorted(path.bounds, place, "right")) - 1
        own = [entry, *lattice.walk(int(lattice.to[entry]), iter(noise.random, None))]
        rest, starts = fresh
        entries = np.concatenate((path.entries[:place], own, rest[starts[word + 1]:])).astype(np.int64)
        turned = place + len(own)
        return _Path(lattice, entries, np.concatenate((path.bounds[:word + 1], turned + starts[word + 1:] - starts[word + 1])))


class _Path:
    """A text's chosen entries, the place in them where each word starts, and the falling log chance to keep to it."""

    __slots__ = ("entries", "bounds", "fallen", "log_p")

    def __init__(self, lattice: Lattice, entries: np.ndarray, bounds: np.ndarray):
        self.entries, self.bounds = entries, bounds
        self.fallen = np.zeros(len(entries) + 1)
        np.cumsum(lattice.log_q[entries], dtype=np.float64, out=self.fallen[1:])
        np.negative(self.fallen, out=self.fallen)
        self.log_p = -float(self.fallen[-1])

    def __lt__(self, other: _Path) -> bool:
        return False

    def place_left(self, begin: int, end: int, drawn: float) -> int:
        """The place in a range at which a random path leaves this one."""
        low, high = float(self.fallen[begin]), float(self.fallen[end])
        fallen = low - log1p(drawn * expm1(low - high))
        fallen = min(max(fallen, nextafter(low, inf)), high)
        return begin - 1 + int(np.searchsorted(self.fallen[begin:end + 1], fallen))


def _log_inclusion(gap: float) -> float:
    """log(1 - exp(-exp(gap))), the log chance of a value above the limit."""
    if gap < -30:
        return gap
    return float(np.log(-np.expm1(-np.exp(min(gap, 700.0))))) if gap < 4 else 0.0


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    """One vocabulary for all tasks of a Python worker."""
    return Vocabulary(path)


def sample_pieces(docs: DataFrame, model: str, k: int = 2, seed: int = 0) -> DataFrame:
    """``doc_id, sample, ids, log_p, log_inclusion, restored``: up to ``k`` rows for each row of ``docs``.

    ``restored`` tells whether decoding the ids gives the text again. ``model`` is
    the path of a SentencePiece model that every executor can open.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(model)
        sampler = Sampler(vocabulary, k)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            sizes = np.cumsum([len(t) for t in texts])
            for _, group in batch.groupby(sizes // BATCH_CHARS, sort=True):
                texts, keys = group["text"].fillna("").tolist(), group["doc_id"].tolist()
                seeds = np.array([xxhash.xxh3_64_intdigest(f"{seed}:{key}") for key in keys], np.uint64)
                rows = [(key, n + 1, ids, log_p, score, vocabulary.decode(ids) == text)
                        for key, text, found in zip(keys, texts, sampler.sample(texts, seeds))
                        for n, (ids, log_p, score) in enumerate(found)]
                yield pd.DataFrame(rows, columns=["doc_id", "sample", "ids", "log_p", "log_inclusion", "restored"])

    schema = "doc_id string, sample int, ids array<int>, log_p double, log_inclusion double, restored boolean"
    return map_texts(docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text"), run, schema).withColumn(
        "doc_id", F.col("doc_id").cast("long"))
