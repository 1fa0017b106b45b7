"""URL verdicts from lists of host and path rules held in a cascade of Bloom filters.

Method: the first filter encodes the listed keys; the second those keys of the corpus that
pass it by mistake; the third the listed keys that pass the second, and so on until no
mistake is left.  Since the levels were tried on every key that the corpus has, looking a key
up in them is exact, although they take only a few bits a key, and needs no join.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 4


class Cascade:
    """Filters by level, each as an array of 64-bit numbers."""

    def __init__(self, universe: DataFrame, listed: DataFrame, most_listed: int = 2_000_000):
        """``universe`` and ``listed`` have one column, ``key``.

        The filters are sent to every task, so a list of more than ``most_listed`` keys is
        refused; split such a list and use a cascade for each part.
        """
        listed = listed.distinct()
        count = listed.count()
        if count > most_listed:
            raise ValueError(f"{count} listed keys; a cascade takes {most_listed}")
        self.levels: list[np.ndarray] = []
        encode, other = listed, universe.distinct().join(listed, "key", "left_anti")
        while count:
            self.levels.append(self._filter(encode, count, len(self.levels)))
            passed = other.where(self._passes(F.col("key"), len(self.levels) - 1))
            encode, other, count = passed, encode, passed.count()

    @staticmethod
    def _bit(key: Column, level: int, bits: int, i: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits))

    def _filter(self, keys: DataFrame, count: int, level: int) -> np.ndarray:
        bits = 64 * math.ceil(8 * count / 64)
        at = F.explode(F.array(*(self._bit(F.col("key"), level, bits, i) for i in range(HASHES))))
        rows = (keys.select(at.alias("bit")).groupBy(F.expr("bit DIV 64").alias("place"))
                .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("value")).collect())
        words = np.zeros(bits // 64, np.int64)
        for row in rows:
            words[row["place"]] = row["value"]
        return words

    def _passes(self, key: Column, level: int) -> Column:
        words = self.levels[level]
        found = F.lit(True)
        for i in range(HASHES):
            bit = self._bit(key, level, 64 * len(words), i)
            word = F.get(F.lit(words), F.floor(bit / 64).cast("int"))
            found = found & (F.call_function("getbit", word, (bit % 64).cast("int")) == 1)
        return found

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self._passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge(pages: DataFrame, allow: list[tuple[str, str]], block: list[tuple[str, str]], default: str = "allow",
          url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, replacing such columns.

    A rule is a host and a path; it fits the host with all subdomains where the URL's path
    starts with the rule's.  The longest rule that fits decides, ``default`` where none does.
    The host is lower-cased in A-Z and, like the path, empty for a null URL or one without ``://``.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lengths = ", ".join(str(n) for n in sorted({len(p) for _, p in allow + block})) or "0"
    # every tail of the host with every beginning of the path that is as long as some rule's
    keys = F.expr(f"""flatten(transform(sequence(1, size(split(host, '[.]'))), i ->
        transform(filter(array({lengths}), n -> length(path) >= n),
                  n -> concat(array_join(slice(split(host, '[.]'), i, 1000), '.'), substr(path, 1, n)))))""")
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    universe = pages.select("host", "path").distinct().select(F.explode(keys).alias("key"))
    spark = pages.sparkSession
    lists = {name: Cascade(universe, spark.createDataFrame([(h + p,) for h, p in rules], "key string"))
             for name, rules in (("allow", allow), ("block", block))}

    def longest(name: str) -> Column:
        found = F.filter(keys, lists[name].holds)
        return F.array_max(F.transform(found, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"), F.lit(name).alias("verdict"))))

    best = F.greatest(longest("allow"), longest("block"))
    return (pages.withColumn("_best", best)
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_best"))
