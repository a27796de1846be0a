"""Find credentials in documents and tell live ones from examples by who has them.

Patterns give candidates.  An example key is copied from tutorial to tutorial, a live
one stays with its owner: so the hashes of all candidates are counted by distinct
repositories and owners over the whole corpus.  Candidates of the named kinds are always
reported, with that verdict; long random-looking words are too common to report for
their shape alone and count only if few owners have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.shared import documents, join_hot, staged

# Kind, pattern, fewest characters of the whole match, and of the value (group 2 of the pattern) if it has one.
KINDS = (
    ("assign", "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 0, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 20, None),
    ("hex", "[0-9a-f]{24,}", 24, None),
    ("random", "(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}", 24, None),
)
#: A value that more owners have is an example.
MOST_OWNERS = 1

_SPANS = "array<struct<start: int, end: int, rank: int, kind: string, value: long>>"


def _let(value: Column, use: object) -> Column:
    return F.transform(F.array(value), lambda x: use(x))[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _sum_before(lengths: Column, blocks: Column, i: Column) -> Column:
    """The sum of the first i lengths, given the sums of each 64 of them."""
    whole = F.floor(i / 64).cast("int")
    return _total(F.slice(blocks, F.lit(1), whole)) + _total(F.slice(lengths, whole * 64 + 1, i % 64))


def _spans_of(text: Column, rank: int, kind: str, pattern: str, least: int, least_value: int | None) -> Column:
    """Places, in characters, of all matches of one kind, from left to right."""
    # Each match is taken with the text since the one before it; their lengths add up to its place.
    # \G holds it to the end of that one: without it, the text after the last match is searched again from each place.
    found = f"\\G([\\s\\S]*?)({pattern})"
    before, match = F.regexp_extract_all(text, F.lit(found), F.lit(1)), F.regexp_extract_all(text, F.lit(found), F.lit(2))
    value = match if least_value is None else F.regexp_extract_all(text, F.lit(found), F.lit(4))
    parts = F.arrays_zip(before.alias("before"), match.alias("match"), value.alias("value"))

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.length(p["before"]) + F.length(p["match"]))
        return _let(lengths, lambda lengths: _let(
            F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / 64).cast("int")), lambda b: _total(F.slice(lengths, b * 64 + 1, F.lit(64)))),
            lambda blocks: F.transform(parts, lambda p, i: _let(_sum_before(lengths, blocks, i + 1), lambda end: F.struct(
                (end - F.length(p["match"])).alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                F.when((F.length(p["match"]) >= least) & (F.length(p["value"]) >= (least_value or 0)), F.xxhash64(p["value"])).alias("value"))))))

    named = parts.cast("array<struct<before: string, match: string, value: string>>")
    kept = F.filter(_let(named, placed), lambda s: s["value"].isNotNull())
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast(_SPANS))


def find_secrets(docs: DataFrame, *, keep: list[str], repository: str, owner: str, text: str = "text",
                 most_owners: int = MOST_OWNERS) -> DataFrame:
    """Per document its columns `keep` in a struct `doc`, and its secrets.

    secrets: start, end (characters, end exclusive), kind, owners and repositories
    that have the same value, and live: whether no more than `most_owners` owners do;
    by start, then kind.  A null or empty text has none.  A null owner or repository
    isn't counted, and a value that only such documents have is live.  Repeated rows
    come out each.
    """
    text_column = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    spans = F.concat(*[_spans_of(text_column, i, *kind) for i, kind in enumerate(KINDS)])
    found = staged(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
        F.col(f"`{repository}`").alias("repository"), F.col(f"`{owner}`").alias("owner"), spans.cast(_SPANS).alias("spans")), "secrets")

    each = found.select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn("value", F.col("span.value"))
    spread = each.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    live = F.col("owners") <= most_owners
    judged = (join_hot(each, spread, ["value"], "row").where(live | (F.col("span.kind") != "random")).groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct(
                  F.col("span.start").alias("start"), F.col("span.rank").alias("rank"), F.col("span.end").alias("end"),
                  F.col("span.kind").alias("kind"), "owners", "repositories", live.alias("live")))).alias("secrets")))
    return found.select("row", "doc").join(judged, "row", "left").select("doc", F.coalesce(
        "secrets", F.array().cast(judged.schema["secrets"].dataType)).alias("secrets"))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document; a source stands for an owner and each document for a repository."""
    found = find_secrets(documents(spark, folder), keep=["doc_id"], repository="doc_id", owner="source")
    base = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(field: str, value: object) -> Column:
        return F.size(F.filter("secrets", lambda s: s[field] == F.lit(value))).cast("long")

    return found.select(
        "doc.doc_id", *[count("kind", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
        count("live", True).alias("n_live"))
