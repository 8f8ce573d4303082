"""URL allow and block lists held in Bloom filter cascades.

A single Bloom filter errs on some keys. When every key that will ever be asked is
known, its errors can be encoded in a second filter, the errors of that one in a
third, and so on until none is left. The cascade then answers exactly for the whole
corpus, is far smaller than the list, and needs no join to apply.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = """SELECT * FROM VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
AS rules(host, path, verdict)"""
"""The default list."""

REFERENCE_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), p AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path,
       arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM (SELECT *, row_number() OVER () AS n FROM p) p
LEFT JOIN rules r
  ON (p.host = r.host OR suffix(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY p.n, p.page_id, p.host, p.path
"""


@dataclass(frozen=True)
class BloomFilter:
    """A bit set of ``bits`` bits in 64-bit words; each key sets ``hashes`` of them."""

    words: tuple[int, ...]
    bits: int
    hashes: int
    seed: int

    @staticmethod
    def positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(seed + i)), F.lit(bits)) for i in range(hashes)]

    @classmethod
    def of(cls, keys: DataFrame, count: int, error: float, seed: int) -> BloomFilter:
        """Encode the column ``key`` of ``keys``; what comes to the driver is the bit set, sized by ``count``."""
        hashes = max(1, round(-math.log2(error)))
        bits = 64 * max(1, math.ceil(count * hashes / math.log(2) / 64))
        at = F.explode(F.array(*cls.positions(F.col("key"), bits, hashes, seed))).alias("at")
        one = F.expr("shiftleft(1L, CAST(at % 64 AS INT))")
        found = keys.select(at).groupBy(F.expr("at div 64").alias("word")).agg(F.bit_or(one).alias("set")).collect()
        words = [0] * (bits // 64)
        for row in found:
            words[row["word"]] = row["set"]
        return cls(tuple(words), bits, hashes, seed)

    def hit(self, key: Column) -> Column:
        """Whether the filter holds ``key``, or errs on it."""
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        found = F.lit(True)
        for at in self.positions(key, self.bits, self.hashes, self.seed):
            word = F.get(words, (at / 64).cast("int"))
            found = found & (F.getbit(word, (at % 64).cast("int")) == 1)
        return found


@dataclass(frozen=True)
class Cascade:
    """Filters that in turn encode listed keys and the errors of the filter before."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, listed: DataFrame, universe: DataFrame, seed: int = 0) -> Cascade:
        """Fit on distinct ``key`` columns; answers are exact for every key of ``universe``.

        The first filter's error rate is the list's share of the universe, so about as
        many errors remain as keys are listed, however large the corpus is; later
        filters halve what is left. An empty list gives a cascade that holds nothing.
        """
        count, levels = listed.count(), []
        if not count:
            return cls(())
        error = min(0.5, count / max(1, universe.count()))
        inside, outside = listed, universe.join(listed, "key", "left_anti")
        while count:
            level = BloomFilter.of(inside, count, error, seed + 1000 * len(levels))
            levels.append(level)
            inside, outside = stored(outside.where(level.hit(F.col("key"))), "url_rules"), inside
            count, error = inside.count(), 0.5
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Whether ``key``, one of the universe's keys, is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self.levels[depth].hit(key), answer).otherwise(F.lit(depth % 2 == 1))
        return answer


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url; both empty when it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and its ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its
    host and all subdomains if the url's path starts with the rule's path. Where none
    fits, ``rule`` is null and the verdict is ``default``: the url is on neither list.
    Columns of ``pages`` with one of the four new names are replaced.
    """
    rules = rules.withColumn("key", F.concat("host", "path")).dropDuplicates(["key"])
    shape = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()
    host, path = split_url(F.col(url))
    seen = pages.withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    tails = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(shape["labels"] or 1))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    heads = F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in sorted(shape["lengths"])])
    heads = F.filter(heads.cast("array<string>"), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(tails, lambda t: F.transform(heads, lambda p: F.concat(t, p))))
    universe = stored(seen.select(F.explode(keys).alias("key")).distinct(), "url_rules")
    lists = {
        verdict: Cascade.of(rules.where(F.col("verdict") == verdict).select("key"), universe, seed)
        for verdict, seed in (("allow", 0), ("block", 500_000))
    }
    judged = F.transform(
        keys,
        lambda k: F.when(lists["block"].holds(k), F.struct(F.length(k).alias("n"), k.alias("rule"), F.lit("block").alias("verdict")))
        .when(lists["allow"].holds(k), F.struct(F.length(k).alias("n"), k.alias("rule"), F.lit("allow").alias("verdict"))),
    )
    best = F.array_max(F.filter(judged, lambda j: j.isNotNull()))
    return (
        seen.withColumn("_best", best)
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce(F.col("_best.verdict"), F.lit(default))})
        .drop("_best")
    )


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's url judged by the default allow and block list."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.sql(RULES)).select("page_id", "host", "path", "rule", "verdict")
