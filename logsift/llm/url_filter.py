"""Judge URLs by lists of sites, exactly and without joining the URLs to the lists.

A Bloom filter holds a set in few bits but also accepts some keys that aren't in it.
Here all keys that will ever be asked for are known: those of the corpus.  So a second
filter holds the wrongly accepted ones, a third those listed keys that the second
accepts, and so on until none is left.  Asking the filters in turn gives exact answers
for every key of the corpus, from a few bits per listed key in each task's memory.

Long lists are dealt to several such cascades by the hash of the key.  They are asked
one after another, so a task never holds more than one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.shared import staged
from logsift.sources.tables import read_table

#: Host and start of the path, each with its verdict; a rule also holds for all subdomains.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Hosts with one of these in a name of theirs belong to sites that nobody wants to learn from.
UNWANTED_NAMES = ("ads", "bets", "casino", "pills", "spam")
#: About the most listed keys of the corpus that one cascade holds: a few megabytes.
MOST_LISTED = 2_000_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z folded, and path of a URL; both empty without ://."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "^[\\s\\S]*?://([\\s\\S]*)$", 1)
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def host_suffixes(host: Column) -> Column:
    """The host and all domains above it, longest first."""
    return F.transform(F.array(F.split(host, "\\.")), lambda names: F.transform(
        F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), ".")))[0]


def _places(key: Column, level: int, words: int, hashes: int) -> list[Column]:
    """A key's places in the filter of a level."""
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(words * 64)) for i in range(hashes)]


def _accepts(held: Column, key: Column, *shape: int) -> Column:
    found = F.lit(True)
    for place in _places(key, *shape):
        found &= F.getbit(F.get(held, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
    return found


def _filter(keys: DataFrame, *shape: int) -> Column:
    """A Bloom filter over the column `key` as an array of longs, a bit for each place."""
    places = keys.select(F.explode(F.array(*_places(F.col("key"), *shape))).alias("place"))
    words = [0] * shape[1]
    for word, bits in places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, int(place % 64))"))).collect():
        words[word] = bits
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<long>")


class Cascade:
    """Exact membership of the corpus's keys in a list: contains(key) is an expression."""

    def __init__(self, keys: DataFrame):
        """keys: every key of the corpus once, and whether it is `listed`."""
        self.levels: list[tuple[Column, int, int, int]] = []
        inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
        n, rest = inside.count(), outside.count()
        while n:
            # So many hashes that about as many others are accepted as keys are held.
            hashes = max(1, round(math.log2(max(rest, 1) / n)))
            shape = len(self.levels), math.ceil(1.44 * hashes * n / 64), hashes
            held = _filter(inside, *shape)
            self.levels.append((held, *shape))
            inside, outside = staged(outside.where(_accepts(held, F.col("key"), *shape)), "accepted"), inside
            n, rest = inside.count(), n

    def contains(self, key: Column) -> Column:
        found = F.lit(len(self.levels) % 2 == 1)
        for held, level, *shape in reversed(self.levels):
            found = F.when(_accepts(held, key, level, *shape), found).otherwise(F.lit(level % 2 == 1))
        return found


def _only_listed(urls: DataFrame, keys: DataFrame, most_listed: int) -> DataFrame:
    """The rows with `asked` reduced to listed keys.  keys: see Cascade."""
    parts = max(1, -(-keys.where("listed").count() // most_listed))

    def part_of(key: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts))

    def ask(urls: DataFrame, part: int) -> DataFrame:
        cascade = Cascade(keys.where(part_of(F.col("key")) == part))
        return urls.withColumn("asked", F.filter("asked", lambda key: (part_of(key) != part) | cascade.contains(key)))

    urls = ask(urls, 0)
    for part in range(1, parts):
        urls = ask(staged(urls, "urls"), part)
    return urls


def judge_urls(pages: DataFrame, rules: dict[str, str], sites: DataFrame, *, keep: list[str], url: str = "url",
               most_listed: int = MOST_LISTED) -> DataFrame:
    """Per page its columns `keep` in a struct `doc`, host, path, rule and verdict.

    rules: host and start of the path, such as `example.org/en/`, with `allow` or
    `block`; the longest that fits a URL decides.  sites: hosts, in one column, that
    are blocked with their subdomains where no rule fits.  All else is allowed.

    A null URL or one without :// has an empty host and path and is allowed.  Repeated
    pages are judged each; nulls and repeats among the sites change nothing.
    """
    host, path = url_parts(F.col(f"`{url}`"))
    urls = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), host.alias("host"), path.alias("path"))
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    starts = F.filter(F.array(*[F.substring("path", 1, n) for n in lengths]), lambda p: p != "")
    # What a URL could be listed as: a rule with either verdict, or a site.
    asked = F.array_distinct(F.flatten(F.transform(host_suffixes(F.col("host")), lambda h: F.concat(
        F.array(F.concat(F.lit("site "), h)),
        F.flatten(F.transform(starts, lambda p: F.array(F.concat(F.lit("allow "), h, p), F.concat(F.lit("block "), h, p))))))))
    urls = urls.withColumn("asked", asked)

    spark = pages.sparkSession
    listed = spark.createDataFrame([(f"{verdict} {rule}",) for rule, verdict in rules.items()], "key string").union(
        sites.select(F.concat(F.lit("site "), F.col(sites.columns[0])))).where("key is not null").distinct()
    corpus = urls.select(F.explode("asked").alias("key")).distinct()
    keys = staged(corpus.join(listed.withColumn("listed", F.lit(True)), "key", "left").select(
        "key", F.coalesce("listed", F.lit(False)).alias("listed")), "url-keys")
    urls = _only_listed(urls, keys, most_listed)

    fits = F.filter("asked", lambda k: ~k.startswith("site "))
    best = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))))["key"]
    return (urls.withColumn("_best", best).select(
        "doc", "host", "path", F.substring("_best", 7, 1 << 30).alias("rule"),
        F.coalesce(F.substring("_best", 1, 5), F.when(F.size("asked") > 0, "block").otherwise("allow")).alias("verdict")))


def url_report(spark: SparkSession, folder: str, unwanted_names: Sequence[str] = UNWANTED_NAMES) -> DataFrame:
    """Which pages to take by their address; sites with a name of unwanted trades are listed as blocked."""
    pages = read_table(spark, folder, "pages")
    hosts = pages.select(url_parts(F.col("url"))[0].alias("host")).distinct()
    unwanted = hosts.where(F.col("host").rlike(f"(^|[.-])({'|'.join(unwanted_names)})([.-]|$)"))
    return judge_urls(pages, RULES, unwanted, keep=["page_id"]).select("doc.page_id", "host", "path", "rule", "verdict")
