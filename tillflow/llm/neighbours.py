"""Nearest vectors by inner product, from one small-world graph per shard.

Vectors are dealt over shards of bounded size.  Each shard's graph has layers: all
vectors lie in the lowest, a sixteenth of them in the next, and so on.  A search
walks down the layers to a good start and then keeps a beam of the best vectors
seen.  Queries visit every shard in blocks and the shards' results are merged.

One more component makes all vectors of a shard equally long without changing
their products with queries, so that vectors of any length are found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.stored import stored
from tillflow.sources.tables import read_table

SHARD_VECTORS = 16_384
QUERY_BLOCK = 1024
#: Neighbours of a vector in a layer, candidates they are chosen from, and the beam of a search.
LINKS, CANDIDATES, BEAM = 32, 48, 192
LAYER_RATIO = 16
_ROWS = 512


def _links(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of every vector, as rows of numbers padded with -1.

    Half of them are near vectors in different directions: one is passed over if it
    is nearer to a chosen neighbour than to the vector itself.  Links back and the
    nearest of the rest fill the row.
    """
    count = len(vectors)
    near = min(CANDIDATES, count - 1)
    if near < 1:
        return np.full((count, 1), -1, np.int32)
    pairs = []
    for row in range(0, count, _ROWS):
        block = vectors[row : row + _ROWS]
        own = np.arange(len(block))
        score = block @ vectors.T
        score[own, row + own] = -np.inf
        best = np.argpartition(-score, near - 1, axis=1)[:, :near]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(score, best, 1), axis=1), 1)
        to_self = np.take_along_axis(score, best, 1)
        between = np.einsum("qad,qbd->qab", vectors[best], vectors[best])
        chosen = np.zeros(best.shape, bool)
        for i in range(near):
            closer = (between[:, i] > to_self[:, i : i + 1]) & chosen
            chosen[:, i] = ~closer.any(axis=1) & (chosen.sum(axis=1) < LINKS // 2)
        # chosen links first, then near ones
        pairs.append(np.stack([np.repeat(row + own, near), best.ravel(), (~chosen).ravel() * 4.0 * np.abs(score[score > -np.inf]).max() - to_self.ravel()]))
    source, target, cost = np.concatenate(pairs, axis=1)
    ends = np.concatenate([np.stack([source, target]), np.stack([target, source])], axis=1).astype(np.int64)
    cost = np.concatenate([cost, cost])
    order = np.lexsort((cost, ends[1], ends[0]))
    key = ends[0][order] * count + ends[1][order]
    order = order[np.diff(key, prepend=-1) != 0]
    order = order[np.lexsort((cost[order], ends[0][order]))]
    source, target = ends[:, order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    links = np.full((count, LINKS), -1, np.int32)
    links[source[place < LINKS], place[place < LINKS]] = target[place < LINKS]
    return links


class ShardGraph:
    """A layered graph: layer ``i`` holds the first ``len(layers[i])`` vectors."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> ShardGraph:
        lengths = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
        extra = np.sqrt(np.maximum(lengths.max() - lengths, 0)) / np.sqrt(lengths.max())
        level = np.column_stack([vectors / np.sqrt(lengths.max()), extra]).astype(np.float32)
        layers, count = [], len(vectors)
        while count > LAYER_RATIO or not layers:
            layers.append(_links(level[:count]))
            count //= LAYER_RATIO
        return cls(vectors, layers)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the ``k`` best vectors found for each query (-1: none), and their products."""
        count, rows = len(self.vectors), np.arange(len(queries))
        top = self.vectors[: max(1, len(self.layers[-1]) // LAYER_RATIO)]
        at = (queries @ top.T).argmax(axis=1)
        for links in self.layers[:0:-1]:
            score = np.einsum("qd,qd->q", queries, self.vectors[at])
            moving = rows
            while len(moving):
                near = links[at[moving]]
                found = np.where(near < 0, -np.inf, np.einsum("qd,qnd->qn", queries[moving], self.vectors[near]))
                best = found.argmax(axis=1)
                better = found[np.arange(len(moving)), best] > score[moving]
                moving, near, found, best = moving[better], near[better], found[better], best[better]
                at[moving], score[moving] = near[np.arange(len(moving)), best], found[np.arange(len(moving)), best]
        beam = np.full((len(queries), max(BEAM, k)), -1, np.int64)
        score = np.full(beam.shape, -np.inf, np.float32)
        done = np.ones(beam.shape, bool)
        beam[:, 0], score[:, 0], done[:, 0] = at, np.einsum("qd,qd->q", queries, self.vectors[at]), False
        seen = np.zeros((len(queries), count + 1), bool)  # the last column stands for no neighbour
        seen[rows, at] = seen[:, count] = True
        moving = rows
        while len(moving):
            open_score = np.where(done[moving], -np.inf, score[moving])
            next_ = open_score.argmax(axis=1)
            going = open_score[np.arange(len(moving)), next_] > -np.inf
            moving, next_ = moving[going], next_[going]
            if not len(moving):
                break
            done[moving, next_] = True
            near = self.layers[0][beam[moving, next_]].astype(np.int64)
            near[near < 0] = count
            new = ~seen[moving[:, None], near]
            seen[moving[:, None], near] = True
            found = np.einsum("qd,qnd->qn", queries[moving], self.vectors[np.minimum(near, count - 1)])
            found[~new] = -np.inf
            all_score = np.concatenate([score[moving], found], axis=1)
            keep = np.argpartition(-all_score, beam.shape[1] - 1, axis=1)[:, : beam.shape[1]]
            score[moving] = np.take_along_axis(all_score, keep, 1)
            beam[moving] = np.take_along_axis(np.concatenate([beam[moving], near], axis=1), keep, 1)
            done[moving] = np.take_along_axis(np.concatenate([done[moving], ~new], axis=1), keep, 1)
        best = np.argsort(-score, axis=1, kind="stable")[:, :k]
        found = np.where(np.take_along_axis(score, best, 1) > -np.inf, np.take_along_axis(beam, best, 1), -1)
        exact = np.einsum("qd,qnd->qn", queries.astype(np.float64), self.vectors[found].astype(np.float64))
        return found, exact


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` without null or zero vectors and those that hold a null or a number that isn't finite."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Graphs over ``vectors(id, vector)``, one row per shard with flat arrays, written to the shared folder.

    Equal vectors are one node.  Of their ids, the smallest ``k + 1`` are kept: the
    others can't be among the ``k`` nearest of anything.
    """
    same = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    nodes = stored(first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // shard_vectors))

    def build(table: pa.Table) -> pa.Table:
        table = table.take(np.argsort(table.column("place").to_numpy()))
        graph = ShardGraph.build(_matrix(table.column("vector")))
        row = {
            "shard": table.column("shard")[0].as_py(),
            "size": len(table),
            "vectors": graph.vectors.tobytes(),
            "layers": [x.tobytes() for x in graph.layers],
            "layer_sizes": [len(x) for x in graph.layers],
            "ids": table.column("ids").to_pylist(),
        }
        return pa.Table.from_pylist([row], _GRAPH)

    place = F.xxhash64("vector", F.lit(1))
    dealt = nodes.select(F.expr(f"pmod(xxhash64(vector), {shards})").alias("shard"), place.alias("place"), "vector", "ids")
    schema = "shard long, size long, vectors binary, layers array<binary>, layer_sizes array<long>, ids array<array<long>>"
    return stored(dealt.groupBy("shard").applyInArrow(build, schema), "graphs")


_GRAPH = pa.schema(
    [("shard", pa.int64()), ("size", pa.int64()), ("vectors", pa.binary()), ("layers", pa.list_(pa.binary()))]
    + [("layer_sizes", pa.list_(pa.int64())), ("ids", pa.list_(pa.list_(pa.int64())))]
)


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``index`` for ``queries(id, vector)``: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    shards = [r["shard"] for r in index.select("shard").collect()]
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def search(graph: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(graph) or not len(asked):
            return _FOUND.empty_table()
        row = graph.to_pylist()[0]
        layers = [np.frombuffer(x, np.int32).reshape(n, -1) for x, n in zip(row["layers"], row["layer_sizes"])]
        nodes = ShardGraph(np.frombuffer(row["vectors"], np.float32).reshape(row["size"], -1), layers)
        found, score = nodes.search(_matrix(asked.column("vector")), k + 1)
        at, place = np.nonzero(found >= 0)
        ids = [row["ids"][n] for n in found[at, place].tolist()]
        return pa.table([asked.column("id").take(pa.array(at)), pa.array(ids, pa.list_(pa.int64())), pa.array(score[at, place])], schema=_FOUND)

    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", F.expr(f"cast(pmod(xxhash64(id), {blocks}) AS int)"))
    asked = asked.withColumn("shard", F.explode(F.lit(shards).cast("array<bigint>")))
    keys = ["shard", "block"]
    found = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, ids array<long>, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


_FOUND = pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query but itself, nearest first.

    Scores are exact, in double precision; ties go to the smaller id.  The search is
    approximate: a few neighbours may be missed.  See :func:`usable_vectors` for what
    takes no part; neither do vectors of another length than most.  Repeated rows
    of one id count once.
    """
    all_ = usable_vectors(vectors, id_column, vector_column).distinct()
    asked = usable_vectors(queries, id_column, vector_column).dropDuplicates(["id"])
    length = all_.agg(F.mode(F.size("vector"), True)).first()[0]
    usual = F.size("vector") == F.lit(length)
    return search_index(build_index(all_.where(usual), k), asked.where(usual), k)


def run_nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)
