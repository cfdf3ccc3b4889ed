"""Vectors in Arrow batches as numpy matrices, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usual_length(vectors: DataFrame, column: str) -> int:
    """Number of components that most vectors have, the larger on a tie; 0 if none has any."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count().where("size > 0")
    row = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return row["size"] if row else 0


def matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors of ``length`` components, without null ones, as rows of doubles; null components are NaN."""
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), length)


def arrays(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Rows of a matrix as an Arrow list array."""
    ends = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(rows.ravel(), kind))


def whole_numbers(vector: Column, length: int, scale: int, origin: int = 0, most: int = 1 << 27) -> Column:
    """Every component times ``scale``, rounded down, plus ``origin``, as an array of longs.

    Null for a null vector, one of another length and one with a null, NaN or infinite
    component.  Numbers beyond ``most`` in size count as that.
    """

    @F.arrow_udf("array<bigint>")
    def rounded(vectors: pa.Array) -> pa.Array:
        usual = pc.fill_null(pc.equal(pc.list_value_length(vectors), length), False).to_numpy(zero_copy_only=False)
        values = matrix(vectors.filter(pa.array(usual)), length)
        finite = np.isfinite(values).all(axis=1)
        numbers = np.clip(np.floor(values[finite] * scale), -most, most).astype(np.int64) + origin
        place = np.full(len(vectors), -1)
        place[np.flatnonzero(usual)[finite]] = np.arange(len(numbers))
        return arrays(numbers, pa.int64()).take(pa.array(place, mask=place < 0))

    return rounded(vector)


def summed(vectors: DataFrame, column: str, length: int, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``of(rows)`` over all rows of an array column, as one flat array of fixed size.

    ``of`` turns a matrix of any number of rows into an array.  Each task adds up its
    own; only these sums are shuffled, component by component.  No rows give no sums.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (of(matrix(batch.column(0), length)).ravel() for batch in batches if len(batch))
        total = next(parts, None)
        if total is not None:
            for part in parts:
                total = total + part
            yield pa.RecordBatch.from_arrays([arrays(total[None], pa.float64() if kind == "double" else pa.int64())], ["sums"])

    parts = vectors.select(column).mapInArrow(partial, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "part"))
    sums = parts.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    total = np.zeros(len(sums), np.float64 if kind == "double" else np.int64)
    total[sums.column("place").to_numpy()] = sums.column("total").to_numpy()
    return total
