"""URL rules held in Bloom filter cascades, in Spark SQL functions only.

A rule is a host and a path ending in `/`, such as `example.com/en/`; it fits the
host, its subdomains and all paths that begin with its path. So a url has one
possible key for each end of its host and each start of its path, and the corpus's
keys are a complete, finite universe. Level 0 of a cascade is a Bloom filter of the
listed keys, level 1 one of the universe's other keys that pass level 0, level 2 one
of the listed keys that pass level 1, and so on until none is left. The first level
that a key fails tells exactly whether it is listed; urls are judged without a join.
The more keys a level must keep out for each one that it holds, the more hash functions
it has. So about half as many pass by mistake as it holds, and no filter outgrows the
rules, however large the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.llm.common import written

# The least that a filter has; both grow with the keys that it must keep out.
BITS_PER_KEY, HASHES = 12, 5
# Rules in one cascade, of some 2 to 6 bytes each; more are judged in passes of this many.
RULES_PER_PASS = 1_000_000


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Keys of the rules that could fit, of at most so many host labels and slashes, longest first."""
    names, parts = F.split(host, r"\.", -1), F.split(path, "/", -1)
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), ".")
    )
    slashes = F.least(F.size(parts) - 1, F.lit(depth))
    paths = F.transform(F.sequence(F.lit(0), slashes), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(F.slice(paths, 2, F.greatest(slashes, F.lit(0))), lambda p: F.concat(h, p))))
    return F.reverse(F.array_sort(F.transform(F.array_distinct(keys), lambda k: F.struct(F.length(k).alias("length"), k.alias("key")))))["key"]


def filter_size(held: int, kept_out: int) -> tuple[int, int]:
    """Bits and hash functions of a filter that lets about half as many keys pass by mistake as it holds.

    With 1.45 bits a key for each hash function, every function halves the mistakes.
    """
    hashes = max(HASHES, math.ceil(math.log2(max(1, kept_out) / held)) + 1)
    return 64 * -(-held * max(BITS_PER_KEY, math.ceil(1.45 * hashes)) // 64), hashes


def _places(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(n)), F.lit(bits)) for n in range(hashes)]


class Cascade:
    """Exact membership of keys of a known universe in a listed set."""

    def __init__(self, universe: DataFrame, name: str):
        """`universe` has distinct keys (key) and whether each is listed (listed)."""
        self.name = name
        self.levels: list[tuple[DataFrame, int, int]] = []
        passing = universe
        while True:
            level = len(self.levels)
            is_held = F.col("listed") == (level % 2 == 0)
            held, kept_out = passing.agg(F.count_if(is_held), F.count_if(~is_held)).first()
            if not held:
                break
            bits, hashes = filter_size(held, kept_out)
            place = passing.where(is_held).select(F.explode(F.array(*_places(F.col("key"), level, bits, hashes))).alias("place"))
            words = place.select(F.floor(F.col("place") / 64).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int")).alias("mask"))
            empty = universe.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("mask"))
            words = words.unionByName(empty).groupBy("word").agg(F.bit_or("mask").alias("mask"))
            filter_table = words.agg(F.array_sort(F.collect_list(F.struct("word", "mask")))["mask"].alias("words"))
            self.levels.append((written(filter_table, "filter"), bits, hashes))
            passing = written(self.loaded(passing).where(self._passes(F.col("key"), level)).select("key", "listed"), "passing")

    def loaded(self, frame: DataFrame) -> DataFrame:
        """The frame with the cascade's filters as columns, as `lists` needs them."""
        return frame.withColumns({f"{self.name}_{n}": table.scalar() for n, (table, *_) in enumerate(self.levels)})

    def _passes(self, key: Column, level: int) -> Column:
        _, bits, hashes = self.levels[level]
        words, passes = F.col(f"{self.name}_{level}"), F.lit(True)
        for place in _places(key, level, bits, hashes):
            passes = passes & (F.getbit(F.get(words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1)
        return passes

    def lists(self, key: Column) -> Column:
        """Whether a key of the universe is listed, for a frame that `loaded` gave."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._passes(key, level), answer).otherwise(level % 2 == 1)
        return answer


def judged_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Judge each url by the longest rule that fits it.

    `rules` has the columns rule (`host/path/`, ending in `/`) and verdict (allow or
    block); of a repeated rule block counts. Adds to the rows of `pages`, all kept in
    a struct `row`: host, path, rule (null if none fits) and verdict, which is allow
    for a url that no list names. Null urls and those without `://` have an empty host.
    """
    rules = written(rules.where("rule IS NOT NULL").groupBy("rule").agg(F.max(F.col("verdict") == "block").alias("block")), "rules")
    parts = F.split("rule", "/", 2)
    limits = rules.agg(
        F.coalesce(F.max(F.size(F.split(parts[0], r"\."))), F.lit(1)),
        F.coalesce(F.max(F.size(F.split("rule", "/")) - 1), F.lit(1)),
        F.count("*"),
    ).first()
    row = F.struct(*(F.col(f"`{c}`") for c in pages.columns))
    frame = pages.select(row.alias("row"), host_of(F.col(f"`{url_column}`")).alias("host"), path_of(F.col(f"`{url_column}`")).alias("path"))
    frame = frame.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit("allow"))
    corpus = frame.select("host", "path").distinct().select(F.explode(rule_keys(F.col("host"), F.col("path"), *limits[:2])).alias("key")).distinct()
    passes = max(1, -(-limits[2] // RULES_PER_PASS))

    def of_pass(key: Column, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(passes)) == n

    for n in range(passes):
        listed = rules.where(of_pass(F.col("rule"), n)).select(F.col("rule").alias("key"), F.lit(True).alias("listed"), "block")
        others = corpus.where(of_pass(F.col("key"), n)).select("key", F.lit(False).alias("listed"), F.lit(False).alias("block"))
        universe = written(listed.unionByName(others).groupBy("key").agg(F.max("listed").alias("listed"), F.max("block").alias("block")), "keys")
        any_rule = Cascade(universe.select("key", "listed"), "listing")
        blocking = Cascade(universe.where("listed").select("key", F.col("block").alias("listed")), "blocking")
        frame = blocking.loaded(any_rule.loaded(frame))
        frame = frame.withColumn("keys", rule_keys(F.col("host"), F.col("path"), *limits[:2]))
        frame = frame.withColumn("found", F.get(F.filter("keys", lambda key: of_pass(key, n) & any_rule.lists(key)), 0))
        longer = F.coalesce(F.length("found"), F.lit(0)) > F.coalesce(F.length("rule"), F.lit(0))
        verdict = F.when(blocking.lists(F.col("found")), "block").otherwise("allow")
        frame = frame.select("row", "host", "path", F.when(longer, F.col("found")).otherwise(F.col("rule")).alias("rule"), F.when(longer, verdict).otherwise(F.col("verdict")).alias("verdict"))
        if n < passes - 1:
            frame = written(frame, "judged")
    return frame
