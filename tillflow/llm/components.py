"""Links between rows that share a key, and connected components by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.membership import split_by_ids
from tillflow.llm.stored import stored

#: Bits of a key that are left out where keys are only counted, as short numbers take less room in a shuffle.
_UNCOUNTED_BITS = 24


def shared_key_links(keyed: DataFrame) -> DataFrame:
    """Link ids that share a key: ``(a, b)`` from the smallest id of each key to every other.

    ``keyed(id, key)`` holds longs, the keys spread evenly, and is read twice.  Most keys
    have one id only.  These are sorted out by counting shortened keys, so that just the
    others are shuffled along with their ids.
    """
    short = F.shiftrightunsigned("key", _UNCOUNTED_BITS)
    often = keyed.groupBy(short.alias("id")).count().where("count > 1").select("id")
    suspects, _ = split_by_ids(keyed.withColumn("short", short), "short", often)
    suspects = stored(suspects.select("id", "key"), "shared-keys")
    centres = suspects.groupBy("key").agg(F.min("id").alias("centre"))
    links = suspects.join(centres, "key").where("id <> centre")
    return links.select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()


def _nearest(links: DataFrame) -> DataFrame:
    """Add each ``a``'s smallest neighbour, itself included, as ``m``; combined before the shuffle."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label the nodes of ``links`` (long columns ``a``, ``b``) with the smallest node they reach.

    Returns ``(id, component)`` with one row per node that has a link; the node
    that names a component is in it.  Links may repeat and point either way;
    nulls and loops don't count.  Each round is two aggregations and two joins,
    written to the shared checkpoint folder; the number of rounds grows with the
    logarithm of the longest chain.
    """
    ab = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ab = stored(ab, "components")
    for _ in range(max_rounds):
        both = ab.union(ab.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # every larger neighbour of a node moves to the node's smallest neighbour
        large = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # every smaller neighbour and the node itself do the same
        small = _nearest(large)
        small = small.select("b", "m").union(small.select(F.col("a").alias("b"), "m")).where("b <> m")
        after = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "components")
        sizes = [_fingerprint(x) for x in (ab, after)]
        ab = after
        if sizes[0] == sizes[1]:
            nodes = ab.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return nodes.union(ab.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _fingerprint(links: DataFrame) -> tuple:
    pair = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(pair), F.sum(F.shiftrightunsigned(pair, 32))).first())
