"""Pack documents into training sequences next to related documents.

Documents are first dealt by topic: by the word that says most about each of them, as
counted over all documents, wherever they stand in the input.  Every shard of documents gets an inverted index with BM25 weights.  The document
that opens a window is the query; its nearest unused neighbours follow until the
window is full.  The document that reaches over the end is cut there and opens the
next window, so that windows are always full.  Copies of one text don't count as
related: they go to different windows while anything else is left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.text import counted_sorted, mix, slices, word_hashes
from tillflow.llm.word_tokens import WordTokens
from tillflow.sources.tables import read_table

WINDOW = 2048
#: Id that ends every document.
END_OF_DOCUMENT = 1
#: Most documents and bytes of text in one index.
SHARD_DOCUMENTS = 1024
SHARD_BYTES = 1 << 24
_K1, _B = 1.2, 0.75
#: Terms that more than this share of a shard holds are kept as whole rows, which are faster to add up.
_COMMON = 1 / 8
#: Counters of the documents that hold a word; words share them by hash, so that their size doesn't grow.
COUNTERS = 1 << 20
TOKENIZER_FILE = "word_bpe_49k.json"


class ShardIndex:
    """BM25 weights of a shard's terms as flat posting arrays."""

    def __init__(self, documents: list[np.ndarray]) -> None:
        lengths = np.array([len(d) for d in documents], float)
        owner = np.repeat(np.arange(len(documents)), lengths.astype(np.int64))
        words = np.concatenate([*documents, np.zeros(0, np.int64)])
        pairs, uses = np.unique(words * len(documents) + owner, return_counts=True)
        term, self.document = np.divmod(pairs, max(1, len(documents)))
        new = np.flatnonzero(np.diff(term, prepend=-1))
        self.starts = np.append(new, len(term))
        holders = np.diff(self.starts)
        rarity = np.log1p((len(documents) - holders + 0.5) / (holders + 0.5))
        norm = _K1 * (1 - _B + _B * lengths / max(1.0, lengths.mean() if len(lengths) else 1.0))
        self.weight = np.repeat(rarity, holders) * uses * (_K1 + 1) / (uses + norm[self.document])
        common = holders > _COMMON * len(documents)
        self.common_row = np.where(common, np.cumsum(common) - 1, -1)
        row = np.repeat(self.common_row, holders)
        self.common_weight = np.zeros((int(common.sum()), len(documents)), np.float32)
        self.common_weight[row[row >= 0], self.document[row >= 0]] = self.weight[row >= 0]
        # each document's own terms that others hold too
        rank = np.repeat(np.arange(len(holders)), holders)
        shared = np.flatnonzero(np.repeat(holders, holders) > 1)
        order = shared[np.argsort(self.document[shared], kind="stable")]
        self.terms, self.cuts = rank[order], np.searchsorted(self.document[order], np.arange(len(documents) + 1))

    def scores(self, document: int, count: int) -> np.ndarray:
        """BM25 score of all documents for the terms of one."""
        terms = self.terms[self.cuts[document] : self.cuts[document + 1]]
        row = self.common_row[terms]
        total = self.common_weight[row[row >= 0]].sum(axis=0)
        terms = terms[row < 0]
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return total + np.bincount(self.document[at], self.weight[at], count)


def retrieval_order(documents: list[np.ndarray], sizes: list[int], room: int, window: int) -> Iterator[int]:
    """Order in which a shard's documents fill windows; ``room`` is left in the first one."""
    index, unused = ShardIndex(documents), np.ones(len(documents), bool)
    text = np.unique([hash(d.tobytes()) for d in documents], return_inverse=True)[1]
    fresh = np.ones(len(documents), bool)  # no copy of a text in the open window
    scores, seed = None, None
    for _ in documents:
        free = unused & fresh
        if not free.any():
            free = unused
        best = -1
        if seed is not None:
            if scores is None:
                scores = index.scores(seed, len(documents))
            related = np.where(free, scores, 0)
            best = int(related.argmax())
        if best < 0 or related[best] <= 0:  # nothing related is left: go on in the given order
            best = int(free.argmax())
        unused[best] = False
        yield best
        if sizes[best] >= room or seed is None:  # it opens a window, so the next ones are its neighbours
            seed, scores = best, None
            fresh[:] = True
        fresh[text == text[best]] = False
        room = window - (sizes[best] - room) % window if sizes[best] >= room else room - sizes[best]


class Windows:
    """Cut documents into gapless windows."""

    def __init__(self, window: int, first_sequence: int) -> None:
        self.window, self.sequence, self.used = window, first_sequence, 0
        self.open: list[tuple] = []
        self.done: list[tuple] = []

    def add(self, document: int, tokens: np.ndarray) -> None:
        start = 0
        while start < len(tokens):
            length = min(len(tokens) - start, self.window - self.used)
            self.open.append((document, start, length, len(tokens), tokens[start : start + length]))
            start, self.used = start + length, self.used + length
            if self.used == self.window:
                self.close([self.window])

    def close(self, sizes: list[int]) -> None:
        """Turn the open window into sequences of these sizes."""
        pieces, at = self.open[::-1], 0
        for size in sizes:
            offset = 0
            while offset < size:
                document, start, length, total, ids = pieces.pop()
                part = min(length, size - offset)
                self.done.append((document, start, part, total, self.sequence, offset, ids[:part].tobytes()))
                offset += part
                if part < length:
                    pieces.append((document, start + part, length - part, total, ids[part:]))
            self.sequence += 1
        self.open, self.used = [], 0

    def finish(self) -> None:
        """Close the last window as sequences of powers of two, which need no padding."""
        self.close([1 << i for i in range(self.used.bit_length() - 1, -1, -1) if self.used >> i & 1])

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [[]] * len(_PIECES)
        self.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)


_PIECES = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.large_binary())]
)


def count_holders(documents: DataFrame) -> np.ndarray:
    """How many of all ``documents(text)`` hold each word, in ``COUNTERS`` counters, and the number of documents at the end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(COUNTERS + 1, np.int64)
        for batch in batches:
            for _, part in slices(batch.column("text")):
                words, _, _ = counted_sorted(*word_hashes(part))
                holders[:-1] += np.bincount((words % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                holders[-1] += len(part)
        used = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(holders[used])], ["counter", "holders"])

    parts = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "counter long, holders long")
    found = parts.groupBy("counter").agg(F.sum("holders").alias("holders")).toArrow()
    holders = np.zeros(COUNTERS + 1, np.int64)
    holders[found.column("counter").to_numpy()] = found.column("holders").to_numpy()
    return holders


def topic_places(texts: pa.Array, ids: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """A number for each text that texts on one topic share.

    It stands for the word used most for its rarity, among those that other documents
    hold too.  The documents of a frequent word are dealt over several numbers by a hash
    of their ``ids``, so that about a shard's documents share one at most.  Texts without
    such a word are spread by that hash alone.
    """
    places = mix(ids.view(np.uint64) + np.uint64(1))
    for row, part in slices(texts):
        words, uses, bounds = counted_sorted(*word_hashes(part))
        held = holders[(words % np.uint64(COUNTERS)).astype(np.int64)]
        weight = np.where(held > 1, uses * np.log1p(holders[-1] / np.maximum(held, 1)) ** 2, 0)
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            continue
        most = np.maximum.reduceat(weight, bounds[:-1][filled])
        owner = np.repeat(np.arange(len(filled)), np.diff(bounds)[filled])
        top = np.flatnonzero((weight == most[owner]) & (weight > 0))
        owner, first = np.unique(owner[top], return_index=True)
        top, at = top[first], row + filled[owner]
        groups = -(-held[top] // SHARD_DOCUMENTS)
        places[at] = mix(words[top] + places[at] % groups.astype(np.uint64))
    return places.view(np.int64)


def by_topic(documents: DataFrame) -> DataFrame:
    """``documents(doc_id, text)`` dealt and sorted so that those on one topic lie together."""
    holders = documents.sparkSession.sparkContext.broadcast(count_holders(documents))

    @F.arrow_udf("long")
    def place(texts: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(topic_places(texts, ids.to_numpy(zero_copy_only=False), holders.value))

    placed = documents.withColumn("place", place("text", F.xxhash64("doc_id")))
    return placed.repartition("place").sortWithinPartitions("place", "doc_id").select("doc_id", "text")


def packed_sequences(documents: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Pieces of ``documents(doc_id, text)`` that fill sequences of ``window`` tokens.

    Each document's ids, with an end id after them, lie in one or more pieces:
    ``doc_id``, ``start`` (its ids before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` as packed little-endian
    unsigned 32-bit numbers.  All sequences are full, save the last of a task, whose
    rest makes sequences of smaller powers of two.

    Null and blank texts give the end id alone.  Rows that repeat an id are packed
    as documents of their own.  Related documents are found wherever they stand in the
    input: all texts are shuffled once, by topic.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer_file)
        windows = Windows(window, TaskContext.get().partitionId() << 33)
        end = np.array([END_OF_DOCUMENT], np.uint32)
        for batch in batches:
            for row, texts in slices(batch.column("text"), SHARD_BYTES, SHARD_DOCUMENTS):
                ids = batch.column("doc_id").slice(row, len(texts)).to_pylist()
                terms, tokens = words.encode(texts)
                tokens = [np.concatenate((t, end)) for t in tokens]
                for i in retrieval_order(terms, [len(t) for t in tokens], window - windows.used, window):
                    windows.add(ids[i], tokens[i])
                yield windows.batch()
        windows.finish()
        yield windows.batch()

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return by_topic(rows).mapInArrow(pack, schema)


def run_packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece's ids.

    The tokenizer's folder defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = packed_sequences(read_table(spark, tables_dir, "documents"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
