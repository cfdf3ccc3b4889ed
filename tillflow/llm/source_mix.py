"""Mix sources to target weights in equal blocks of words.

Sources get blocks by highest quotients (Sainte-Laguë) in every shard of the
data, so that each shard needs no other to choose its blocks.  Documents of a shard
stand in seeded order; a source's blocks are taken from the start of that
order, going round again where a source is taken more than once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.stored import stored
from tillflow.sources.tables import read_table

#: Weights of the sources in code-point order, repeating; a null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and the most that a word may repeat.
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 16
#: Words in a shard, and the fewest of one source in it.
SHARD_WORDS = 4_000_000
SLICE_WORDS = 100_000


def source_targets(sizes: np.ndarray, weights: np.ndarray, share: float = SHARE, most: float = MOST_REPEATS) -> np.ndarray:
    """Words wanted of each source: ``share`` of all by weight, none above ``most`` times its size."""
    targets = np.zeros(len(sizes))
    left, free = share * sizes.sum(), sizes > 0
    while free.any() and left > 0:
        part = np.where(free, left * weights / weights[free].sum(), 0)
        full = free & (part > most * sizes)
        if not full.any():
            targets[free] = part[free]
            break
        targets[full] = most * sizes[full]
        left -= targets[full].sum()
        free &= ~full
    return targets


def apportion(targets: np.ndarray, most: np.ndarray, blocks: int) -> np.ndarray:
    """Whole blocks for each source: the highest quotients ``target / (2k + 1)`` win; at most ``most`` each."""
    source = np.repeat(np.arange(len(targets)), most)
    turn = np.arange(len(source)) - np.repeat(np.cumsum(most) - most, most)
    best = np.argsort(-targets[source] / (2 * turn + 1), kind="stable")[:blocks]
    return np.bincount(source[best], minlength=len(targets))


def mixed_documents(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS, seed: int = 1
) -> DataFrame:
    """How many words the mix takes of each document of ``documents(doc_id, source, text)``.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``,
    the source's ``target`` and ``taken`` words, repeats counted.  At most one
    document of a shard and source is taken in part: its first words.  A null or
    blank text has size 0.  Rows that repeat an id count as documents of their own.
    Equal input and seed give an equal mix.

    Only one row per source is gathered on the driver.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(documents.select("doc_id", "source", words.alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["source_size"] for r in sources], float)
    targets = source_targets(sizes, np.resize(np.array(weights, float), len(sources)), share, most)
    shards = max(1, -(-int(sizes.sum()) // SHARD_WORDS))
    rows = [
        (r["source"], r["source_size"], float(t), min(shards, max(1, r["source_size"] // SLICE_WORDS)))
        for r, t in zip(sources, targets)
    ]
    plan = documents.sparkSession.createDataFrame(rows, "of string, source_size long, target double, slices long")
    spread = "pmod(xxhash64(of) + pmod(xxhash64(doc_id), slices), {})".format(shards)
    dealt = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", F.expr(spread))

    def quotas(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("rank")
        wanted = (shard["target"] * shard["words"] / shard["source_size"].clip(lower=1)).to_numpy()
        limit = np.ceil(most * shard["words"] / BLOCK_WORDS).to_numpy(np.int64)
        blocks = apportion(wanted, limit, round(wanted.sum() / BLOCK_WORDS))
        return shard[["shard", "rank", "words"]].assign(quota=np.minimum(blocks * BLOCK_WORDS, most * shard["words"]))

    rank = F.xxhash64("of")
    dealt = dealt.withColumn("rank", rank)
    totals = dealt.groupBy("shard", "rank", "target", "source_size").agg(F.sum("size").alias("words"))
    given = totals.groupBy("shard").applyInPandas(quotas, "shard long, rank long, words long, quota long")
    order = Window.partitionBy("shard", "rank").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = dealt.join(given, ["shard", "rank"]).withColumn("before", F.coalesce(before, F.lit(0)))
    taken = F.expr("""CASE WHEN words = 0 THEN 0L
        ELSE quota div words * size + greatest(0L, least(size, quota % words - before)) END""")
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def run_mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each document."""
    return mixed_documents(read_table(spark, tables_dir, "documents"))
