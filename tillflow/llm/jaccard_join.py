"""Group documents whose sets of word shingles overlap.

Two documents link when the Jaccard similarity of their sets reaches a limit;
groups are what links connect.  The work goes down a funnel:

1. Equal sets collapse to one class, combined before any shuffle.
2. MinHash bands find classes that may be similar.  The number of bands follows
   from the similarity, so that a pair right at the limit is overlooked with a
   chance below one in ten million.  Each band key links its classes in a star,
   never in pairs.
3. What stars connect is compared in tiles of bounded size, cut by set size:
   sets that differ too much in size never meet.  In a tile, bit counts of hashed
   bitmap signatures bound the overlap from above; what passes is intersected
   exactly.  Sets already connected aren't compared again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components, shared_key_links
from tillflow.llm.membership import split_by_ids
from tillflow.llm.minhash import band_keys, bands_needed
from tillflow.llm.stored import stored
from tillflow.llm.text import mix, shingle_sets, slices
from tillflow.sources.tables import read_table

#: Chance that a pair right at the limit shares no band key.
MISSED = 1e-7
#: Minima in one band key.
ROWS_PER_BAND = 6
#: Most documents and shingles in one block of a tile.
BLOCK_DOCS = 2048
BLOCK_SHINGLES = 1_000_000
#: Documents of each block that are compared across blocks first.
PIVOTS = 8
_BITS = 1024


def set_sketches(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(id, n_shingles, digest_a, digest_b, keys)`` for every row of ``texts(id, text)``."""
    bands = bands_needed(percent / 100, ROWS_PER_BAND, MISSED)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column("text")):
                sets, bounds = shingle_sets(part, shingle_words)
                counts = np.diff(bounds)
                some = counts > 0
                cuts = np.append(bounds[:-1][some], bounds[-1])
                digests = np.zeros((2, len(part)), np.uint64)
                if some.any():
                    digests[0, some] = np.add.reduceat(sets, cuts[:-1])
                    digests[1, some] = np.add.reduceat(mix(sets), cuts[:-1])
                keys = band_keys(sets, cuts, bands, ROWS_PER_BAND)
                ends = np.concatenate(([0], np.cumsum(some) * bands)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, len(part)),
                        pa.array(counts, pa.int64()),
                        pa.array(digests[0].view(np.int64)),
                        pa.array(digests[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
                    ],
                    ["id", "n_shingles", "digest_a", "digest_b", "keys"],
                )

    schema = "id long, n_shingles long, digest_a long, digest_b long, keys array<long>"
    return texts.mapInArrow(sketch, schema)


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


def tile_links(ids: np.ndarray, labels: np.ndarray, sets: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile; ``labels`` tell which are connected already."""
    order = np.argsort(np.diff(bounds), kind="stable")
    counts, labels = np.diff(bounds)[order], labels[order].copy()
    bits = np.zeros((len(order), _BITS), bool)
    rows = np.repeat(np.argsort(order), np.diff(bounds))
    bits[rows, (sets >> np.uint64(64 - int(math.log2(_BITS)))).astype(np.int64)] = True
    maps = np.packbits(bits, axis=1).view(np.uint64)
    of = [sets[bounds[i] : bounds[i + 1]] for i in order]
    last = np.searchsorted(counts * percent, counts * 100, "right")  # the largest set that each may link with
    links = []
    for i in range(len(order)):
        others = np.arange(i + 1, last[i])
        others = others[labels[i + 1 : last[i]] != labels[i]]
        if not len(others):
            continue
        only_i = np.bitwise_count(maps[i] & ~maps[others]).sum(axis=1, dtype=np.int64)
        only_j = np.bitwise_count(~maps[i] & maps[others]).sum(axis=1, dtype=np.int64)
        both = counts[i] + counts[others]
        most = np.minimum(counts[i] - only_i, counts[others] - only_j)
        for j in others[most * (100 + percent) >= percent * both].tolist():
            if labels[i] != labels[j] and _overlap(of[i], of[j]) * (100 + percent) >= percent * int(counts[i] + counts[j]):
                links.append((int(ids[order[i]]), int(ids[order[j]])))
                labels[labels == labels[j]] = labels[i]
    return links


def _compare(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` within each tile of ``rows(tile, id, label, text)``."""

    def compare(table: pa.Table) -> pa.Table:
        parts = [(shingle_sets(part, shingle_words)) for _, part in slices(table.column("text").combine_chunks())]
        counts = np.concatenate([np.diff(b) for _, b in parts])
        found = tile_links(
            table.column("id").to_numpy(),
            table.column("label").to_numpy(),
            np.concatenate([s for s, _ in parts]),
            np.concatenate(([0], np.cumsum(counts))),
            percent,
        )
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return rows.select("tile", "id", "label", "text").groupBy("tile").applyInArrow(compare, "a long, b long")


def _relabel(rows: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links)
    return rows.drop("label").join(found, "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")


def _large_cluster_links(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """All links of clusters too large for one tile.

    Blocks are compared in themselves, then a few documents of every block with
    each other.  That connects nearly all of a large group of near copies, and
    two blocks that lie in one component need no comparison.  All other pairs of
    blocks of similar size follow, so no link is lost.
    """
    band = F.floor(F.log("n_shingles") / math.log(100 / percent)).cast("long")
    rows = rows.withColumn("band", band)
    per_band = rows.groupBy("cluster", "band").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    rows = rows.join(per_band, ["cluster", "band"])
    rows = stored(rows.withColumn("block", F.expr("pmod(xxhash64(id), blocks)")).withColumn("label", F.col("id")), "blocks")
    within = stored(_compare(rows.withColumn("tile", F.xxhash64("cluster", "band", "block")), shingle_words, percent), "links")
    labels = _relabel(rows.drop("text"), within)

    main = labels.groupBy("cluster", "band", "block").agg(F.mode("label", True).alias("label"))
    ranked = Window.partitionBy("cluster", "band", "block").orderBy(F.xxhash64("id"), "id")
    pivots = labels.join(main, ["cluster", "band", "block", "label"]).withColumn("rank", F.row_number().over(ranked))
    pivots = pivots.where(F.col("rank") <= PIVOTS).select("id", "label").join(rows.select("id", "cluster", "text"), "id")
    across = stored(_compare(pivots.withColumn("tile", F.col("cluster")), shingle_words, percent), "links")
    links = within.union(across)
    labels = _relabel(labels, links)

    # documents of the main component get blocks of their own
    main = labels.groupBy("cluster").agg(F.mode("label", True).alias("main"))
    labels = labels.join(main, "cluster").withColumn("block", F.struct(F.col("label") == F.col("main"), "block"))
    labels = stored(labels.select("id", "cluster", "band", "block", "label"), "labels")
    blocks = labels.groupBy("cluster", "band", "block").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    a, b = blocks.alias("a"), blocks.alias("b")
    pairs = a.join(
        b,
        F.expr("""a.cluster = b.cluster AND (a.band + 1 = b.band OR a.band = b.band AND a.block <= b.block)
                  AND NOT (a.low = a.high AND b.low = b.high AND a.low = b.low)"""),
    )
    ends = [F.struct(*(F.col(f"{x}.{c}").alias(c) for c in ("cluster", "band", "block"))) for x in "ab"]
    tiles = pairs.select(F.xxhash64(*ends).alias("tile"), F.explode(F.array_distinct(F.array(*ends))).alias("at"))
    tiled = labels.join(tiles.select("tile", "at.*"), ["cluster", "band", "block"]).select("tile", "id", "label")
    return links.union(_compare(tiled.join(rows.select("id", "text"), "id"), shingle_words, percent))


def similar_links(texts: DataFrame, candidates: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that connect all similar texts among candidates.

    ``texts(id, text)``; ``candidates(a, b)`` connect, directly or through
    others, all that may be similar.
    """
    clusters = connected_components(candidates).withColumnRenamed("component", "cluster")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(shingle_sets(part, shingle_words)[1]) for _, part in slices(batch.column("text"))]
            yield batch.append_column("n_shingles", pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]), pa.int64()))

    clusters = stored(clusters, "clusters")
    wanted, _ = split_by_ids(texts, "id", clusters)
    rows = clusters.join(wanted, "id").select("id", "cluster", "text")
    rows = stored(rows.mapInArrow(count, "id long, cluster long, text string, n_shingles long"), "candidates")
    load = rows.groupBy("cluster").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    large = F.expr(f"docs > {2 * BLOCK_DOCS} OR docs > 2 AND shingles > {2 * BLOCK_SHINGLES}")
    large_ones = stored(load.where(large).select("cluster"), "large-clusters")
    small = rows.join(large_ones, "cluster", "left_anti")
    links = _compare(small.withColumn("tile", F.col("cluster")).withColumn("label", F.col("id")), shingle_words, percent)
    if not large_ones.isEmpty():
        links = links.union(_large_cluster_links(rows.join(large_ones, "cluster", "left_semi"), shingle_words, percent))
    return links


def jaccard_components(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Component of every document under links of at least ``percent`` % Jaccard similarity.

    Words are folded to lower case (A-Z) and split at ASCII white space.  A
    document's set holds its distinct shingles of ``shingle_words`` words; a
    shorter text is one shingle.  Returns one row per input row: the id column,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Null and blank texts have an empty set and link with nothing.  Ids should be
    unique; a row without an id links with nothing and has no component.  Other
    columns of ``documents`` are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = stored(set_sketches(texts, shingle_words, percent), "sketches")
    equal = ["digest_a", "digest_b"]
    classes = sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*equal).agg(F.min(F.struct("id", "keys")).alias("least"))
    classes = stored(classes.select(*equal, F.col("least.id").alias("class"), "least.keys"), "classes")
    stars = shared_key_links(classes.select(F.col("class").alias("id"), F.explode("keys").alias("key")))
    found = connected_components(similar_links(texts, stars, shingle_words, percent))
    of_class = classes.select(*equal, "class").join(found.withColumnRenamed("id", "class"), "class", "left")
    of_class = of_class.select(*equal, F.coalesce("component", "class").alias("component"))
    return sketches.join(of_class, equal, "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.expr("CASE WHEN id IS NOT NULL THEN coalesce(component, id) END").alias("component_id"),
    )


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_components(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=90)
