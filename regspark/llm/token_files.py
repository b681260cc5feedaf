"""Token ids as flat binary files that can be memory-mapped.

A written corpus is a folder of parts in ascending document order. Each part has

- ``<part>.ids``: the token ids of its documents, end to end, as little-endian
  unsigned integers (16 bits when the vocabulary fits, else 32);
- ``<part>.offsets``: n + 1 little-endian 64-bit positions, counted in ids from
  the start of the part; document i holds ids offsets[i] to offsets[i + 1];
- ``<part>.docs``: the n document ids as little-endian signed 64-bit integers
  (the smallest such integer stands for a missing id).

``parts/`` is a small Parquet table listing the parts that were written
completely, with their document and id counts. A retried or speculative task
writes under another name, and only the attempt that Spark committed is listed,
so stray files of lost executors are never read. The position of a part within
the whole corpus is the sum of the id counts before it.

Null texts count as empty and hold the end id alone. Repeated rows are written
once each. An empty table gives no parts.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regspark.llm.common import text_or_empty

NO_DOC_ID = -(2**63)
# Words kept by a worker's encoder before it starts a new table; about 200 bytes each.
CACHED_WORDS = 1_400_000
# Stands between new words that are encoded together.
MARK = "\x01"
READ_ROWS = 20_000


def _store(folder: str):
    """The file system of a folder's address and the folder's path in it."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    if folder.startswith("file:"):
        return LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
    if "://" in folder:
        return FileSystem.from_uri(folder)
    return LocalFileSystem(), folder


class WordEncoder:
    """Encodes texts word by word with a table of the words already seen.

    Right for tokenizers that drop white space and never join what it separates:
    the ids of a text are then those of its words in order, and a word that
    recurs is encoded once. Other tokenizers take ``by_word=False``.
    """

    def __init__(self, path: str, id_type: str, by_word: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.id_type, self.by_word = id_type, by_word
        self.known: dict[str, bytes] = {"": b""}
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None
        self.closing = "".join(c for c in ".,;:!?" if self._parts_from_letters(c))

    def _parts_from_letters(self, sign: str) -> bool:
        """Whether the tokenizer never joins ``sign`` to the letters before it."""
        split = self.tokenizer.pre_tokenizer
        return split is not None and [at for _, at in split.pre_tokenize_str("ab" + sign)] == [(0, 2), (2, 3)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.id_type).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from one text of all of them: quicker than a text for each."""
        if self.mark is not None:
            ids = np.frombuffer(self._encode([f" {MARK} ".join(words)])[0], self.id_type)
            ends = np.flatnonzero(ids == self.mark)
            # There are more if a word has the mark's id as well.
            if len(ends) == len(words) - 1:
                size, found = ids.itemsize, ids.tobytes()
                return [found[a:b] for a, b in zip([0, *((ends + 1) * size).tolist()],
                                                   [*(ends * size).tolist(), len(found)])]
        return self._encode(words)

    def _learn(self, words: set[str]) -> None:
        """Enter new words. Closing punctuation is encoded on its own: most such words are known without it."""
        parts, whole = [], set()
        for word in words:
            core = word.rstrip(self.closing) if self.closing else word
            if len(core) < len(word) and core and core[-1].isascii() and core[-1].isalpha():
                parts.append((word, core, word[len(core):]))
                whole.update(parts[-1][1:])
            else:
                whole.add(word)
        if new := list(whole.difference(self.known)):
            self.known.update(zip(new, self._encode_words(new)))
        for word, core, signs in parts:
            self.known[word] = self.known[core] + self.known[signs]

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._encode([text])[0]
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known = {"": b""}
                new = set(words) - {""}
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(path: str, id_type: str, by_word: bool) -> WordEncoder:
    """One encoder for all tasks of a Python worker, with the words they have seen."""
    return WordEncoder(path, id_type, by_word)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      by_word: bool = True) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into ``folder`` and return its table of parts.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    Documents are range-partitioned by id (a hash of the text parts rows that
    repeat one id) and each task streams its range into one part.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        wide = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) > 2**16
        id_type = "<u4" if wide else "<u2"
        encoder = _encoder(tokenizer, id_type, by_word)
        end = np.array([end_id], id_type).tobytes()
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        number = TaskContext.get().partitionId()
        part, n_docs, at = f"part-{number:06d}-{uuid.uuid4().hex}", 0, 0
        size = np.dtype(id_type).itemsize
        out = None
        for batch in batches:
            if out is None:
                out = {k: store.open_output_stream(f"{root}/{part}.{k}") for k in ("ids", "offsets", "docs")}
                out["offsets"].write(np.array([0], "<i8").tobytes())
            lengths = []
            for text in batch["text"]:
                ids = encoder.encode(text)
                out["ids"].write(ids + end)
                lengths.append(len(ids) // size + 1)
            offsets = at + np.cumsum(lengths)
            out["offsets"].write(offsets.astype("<i8").tobytes())
            out["docs"].write(batch["doc_id"].to_numpy("<i8").tobytes())
            n_docs, at = n_docs + len(batch), int(offsets[-1])
        if out is not None:
            for stream in out.values():
                stream.close()
            yield pd.DataFrame({"number": [number], "part": [part], "id_type": [id_type],
                                "n_docs": [n_docs], "n_ids": [at]})

    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC_ID)).alias("doc_id"),
                           text_or_empty().alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    parts = (ordered.select("doc_id", "text")
             .mapInPandas(write, "number long, part string, id_type string, n_docs long, n_ids long"))
    parts.write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files alone.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian unsigned 32-bit integers. Parts are memory-mapped
    where the folder is mounted, and read part by part elsewhere.
    """
    # One row per file: the running sum is over the list of files, not over documents.
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    based = parts.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import LocalFileSystem

        store, root = _store(folder)

        def mapped(name: str, kind: str) -> np.ndarray:
            path = f"{root}/{name}"
            if isinstance(store, LocalFileSystem):
                return np.memmap(path, kind, "r")
            with store.open_input_file(path) as f:
                return np.frombuffer(f.read(), kind)

        for row in (r for b in batches for r in b.itertuples()):
            ids = mapped(f"{row.part}.ids", row.id_type)
            offsets, docs = mapped(f"{row.part}.offsets", "<i8"), mapped(f"{row.part}.docs", "<i8")
            for lo in range(0, row.n_docs, READ_ROWS):
                hi = min(lo + READ_ROWS, row.n_docs)
                edges = np.asarray(offsets[lo:hi + 1])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(edges, edges[1:])]
                yield pd.DataFrame({"doc_id": np.asarray(docs[lo:hi]), "start": row.base + edges[:-1],
                                    "n_tokens": np.diff(edges), "ids_crc32": sums})

    count = max(1, parts.count())
    return (based.repartition(count)
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
            .withColumn("doc_id", F.when(F.col("doc_id") != NO_DOC_ID, F.col("doc_id"))))
