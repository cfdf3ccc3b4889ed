"""Judge URLs by wildcard rules, all rules at once.

A canonical URL is a dot, the host and the path: ``.www.example.com/en/start``.  Rules
are globs over it, in which ``*`` stands for any run of characters without a slash and
``**`` for any run.  All globs together form one automaton with a bit for each of
their characters; every character of a URL moves all of them by a shift and two masks.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.text import bytes_of
from tillflow.sources.tables import read_table


class Rule(NamedTuple):
    """Verdict for the URLs that a glob fits, and the name to report it by."""

    verdict: str
    glob: str
    name: str


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host and all its subdomains, where the path starts with ``path``."""
    return Rule(verdict, f"*.{host}{path}**", f"{host}{path}")


#: Keeps pages of .com sites and those of .net sites, less the translated parts named here.
SITE_RULES = (
    site_rule("allow", "com"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
)


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, the first bit lowest."""
    wide = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    wide[..., : bits.shape[-1]] = bits
    return np.packbits(wide, axis=-1, bitorder="little").view("<u8")


class GlobSet:
    """Globs as one automaton: bit ``i`` is set while the characters up to the ``i``-th have been met.

    ``step`` has the bits that a byte moves on to, ``stay`` those that it leaves in place.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        size = sum(len(g.encode()) + 1 for g in globs)
        step, stay = np.zeros((256, size), bool), np.zeros((256, size), bool)
        first, self.last, bit = np.zeros(size, bool), [], 0
        for glob in globs:
            first[bit] = True
            for part in re.split(rb"(\*+)", glob.encode()):
                if part.startswith(b"*"):
                    stay[:, bit] = True
                    stay[ord("/"), bit] = len(part) > 1
                else:
                    for byte in part:
                        bit += 1
                        step[byte, bit] = True
            self.last.append(bit)
            bit += 1
        settled = np.zeros(size, bool)
        settled[self.last] = stay[:, self.last].all(axis=0)
        self.step, self.stay, self.first, self.open = _words(step), _words(stay), _words(first), ~_words(settled)

    def fits(self, texts: pa.Array) -> np.ndarray:
        """Whether each text (row) fits each glob (column)."""
        data, bounds = bytes_of(texts)
        found = np.tile(self.first, (len(texts), 1))
        row, at, stop, state = np.arange(len(texts)), bounds[:-1].copy(), bounds[1:], found.copy()
        while len(row):
            # a text is done at its end, or when no further character can change the outcome
            done = (at == stop) | ~(state & self.open).any(axis=1)
            if done.any():
                found[row[done]] = state[done]
                row, at, stop, state = row[~done], at[~done], stop[~done], state[~done]
            byte = data[at]
            moved = state << np.uint64(1)
            moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state = (moved & self.step[byte]) | (state & self.stay[byte])
            at += 1
        last = np.array(self.last, np.int64)
        return (found[:, last // 64] >> (last % 64).astype(np.uint64) & np.uint64(1)).astype(bool)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty without a ``://``.

    The host goes from there to the first slash, question mark, number sign or end,
    with A to Z in lower case; the path goes on to a question mark, number sign or end.
    """
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    whole = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    host = F.substring_index(whole, "/", 1)
    path = F.substring(whole, F.length(host) + 1, F.length(whole))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matched_rule(rules: Sequence[Rule], canonical_url: Column) -> Column:
    """``struct<rule, verdict>`` of the longest glob that fits, the first of equally long ones; nulls if none does."""
    ordered = sorted(rules, key=lambda rule: -len(rule.glob))
    globs = GlobSet([rule.glob for rule in ordered])
    names, verdicts = (pa.array([getattr(rule, part) for rule in ordered], pa.string()) for part in ("name", "verdict"))

    @F.arrow_udf("rule string, verdict string")
    def match(urls: pa.Array) -> pa.Array:
        fits = globs.fits(urls.cast(pa.large_string()))
        best = pa.array(fits.argmax(axis=1), mask=~fits.any(axis=1)) if ordered else pa.nulls(len(urls), pa.int64())
        return pa.StructArray.from_arrays([names.take(best), verdicts.take(best)], ["rule", "verdict"])

    return match(canonical_url)


def judged_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """``host``, ``path``, fitting ``rule`` and ``verdict`` for every row of ``pages(page_id, url)``.

    A URL that no rule fits has a null ``rule`` and the verdict ``default``.  So have
    null and empty URLs and those without ``://``, whose host and path are empty.
    Repeated rows are judged each; other columns of ``pages`` are left out.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = parts.withColumn("found", matched_rule(rules, F.concat(F.lit("."), "host", "path")))
    return found.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def run_judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, by their URL."""
    return judged_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)
