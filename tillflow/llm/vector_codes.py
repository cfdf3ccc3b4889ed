"""Compress vectors to one byte per part, by a codebook for each part position.

Vectors of whole numbers are cut into equal parts; a code names the nearest entry of
the codebook for each.  To compare many parts with all entries, the distinct ones form a
trie over their dimensions.  It is walked depth first: parts that begin alike share the
distances of these dimensions to every entry.  At a leaf the smallest distance
gives the code, and the part counts towards that entry as often as it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.stored import stored
from tillflow.llm.vectors import matrix, summed, usual_length, whole_numbers
from tillflow.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Leaves whose distances are held at once.
_LEAVES = 2048


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, the first on a tie, and its squared distance.

    ``parts`` are distinct rows in lexicographic order.
    """
    count, width = parts.shape
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * width * float(largest) ** 2 < 2**53:  # doubles hold all sums exactly, and multiply faster
        parts, entries = parts.astype(np.float64), entries.astype(np.float64)
    # a squared distance is the entry's square less twice the product, plus the part's own square, which is the same for all entries
    twice = np.ascontiguousarray(-2 * entries.T)
    squares = np.vstack([np.zeros_like(entries[:, :1]).T, np.cumsum(entries.T**2, axis=0)])  # of the dimensions before each
    code, distance = np.zeros(count, np.int64), (parts**2).sum(axis=1).astype(np.int64)
    branch = np.append((parts[1:] != parts[:-1]).argmax(axis=1), 0)  # first dimension in which the next row differs
    open_nodes = [(0, count, 0, squares[0])] if count else []
    while open_nodes:
        first, stop, depth, above = open_nodes.pop()
        # up to the fork all rows of the node agree
        apart = branch[first : stop - 1]
        fork = int(apart.min(initial=width))
        above = above + parts[first, depth:fork] @ twice[depth:fork] + (squares[fork] - squares[depth])
        children = np.concatenate(([first], first + 1 + np.flatnonzero(apart == fork), [stop]))
        sizes = np.diff(children)
        leaves = children[:-1][sizes == 1]
        rest = above + (squares[width] - squares[fork])
        for start in range(0, len(leaves), _LEAVES):
            some = leaves[start : start + _LEAVES]
            sums = parts[some, fork:] @ twice[fork:] + rest
            code[some] = sums.argmin(axis=1)
            distance[some] += sums.min(axis=1).astype(np.int64)
        for child in np.flatnonzero(sizes > 1).tolist():
            open_nodes.append((int(children[child]), int(children[child + 1]), fork, above))
    return code, distance


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, how often each occurs, and the place of every row among them."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))[: len(parts)]
    place = np.zeros(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], np.bincount(place), place


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Parts of all vectors, by position, vector and dimension."""
    return vectors.astype(np.int64).reshape(len(vectors), parts, vectors.shape[1] // parts).transpose(1, 0, 2)


def fit_codebooks(vectors: DataFrame, column: str, length: int, start: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks (position, entry, dimension) after some rounds from ``start``.

    Each round gives every part to its nearest entry and then moves the entry to the
    mean of its parts, rounded down; an entry without parts stays.  ``column`` holds
    arrays of ``length`` whole numbers.
    """
    books = start
    positions, entries, width = start.shape
    for _ in range(rounds if books.size else 0):

        def totals(rows: np.ndarray, books: np.ndarray = books) -> np.ndarray:
            found = np.zeros((positions, width + 1, entries), np.int64)
            for book, parts, total in zip(books, _cut(rows, positions), found):
                distinct, uses, _ = _distinct(parts)
                code, _ = nearest_entries(distinct, book)
                for into, weights in zip(total, np.vstack([distinct.T * uses, uses])):
                    np.add.at(into, code, weights)
            return found

        found = summed(vectors, column, length, totals, "bigint").reshape(positions, width + 1, entries)
        uses = found[:, -1, :, None]
        books = np.where(uses > 0, found[:, :-1].transpose(0, 2, 1) // np.maximum(uses, 1), books)
    return books


def encoded(vectors: DataFrame, column: str, length: int, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, one byte per part, and ``error``, the squared distance to what it stands for, instead of ``column``.

    ``books`` have at most 256 entries each.
    """
    kept = [c for c in vectors.columns if c != column]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.zeros((batch.num_rows, len(books)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for i, (book, parts) in enumerate(zip(books, _cut(matrix(batch.column(column), length), len(books)))):
                distinct, _, place = _distinct(parts)
                code, distance = nearest_entries(distinct, book)
                codes[:, i] = code[place]
                errors += distance[place]
            ends = pa.array(np.arange(batch.num_rows + 1) * len(books), pa.int32())
            code = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, ends.buffers()[1], pa.py_buffer(codes.tobytes())])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), code, pa.array(errors)], [*kept, "code", "error"])

    schema = vectors.select(*(f"`{c}`" for c in kept)).schema.add("code", "binary").add("error", "long")
    return vectors.mapInArrow(encode, schema)


def run_coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as four bytes, with the error of each and of all that share its label.

    Components are rounded down to 1024ths.  Embeddings that are null, of an unusual
    length or not finite throughout are left out.  The codebooks start as the
    embeddings with the smallest ids; if there are fewer than entries, codebooks are smaller.
    """
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    length = usual_length(table, "embedding")
    rows = table.select("vec_id", "label", whole_numbers(F.col("embedding"), length, 1024).cast("array<int>").alias("vector"))
    rows = stored(rows.where("vector IS NOT NULL"), "whole-vectors")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow().column(0)
    start = _cut(matrix(first.combine_chunks(), length), PARTS)
    books = fit_codebooks(rows, "vector", length, start, ROUNDS)

    found = stored(encoded(rows, "vector", length, books), "vector-codes")
    labels = found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = found.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
