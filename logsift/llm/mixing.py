"""Mix sources to target weights by systematic sampling.

Each source gets a target in words.  Dividing it by the source's size gives how many
copies of each of its documents to expect, say 1.3.  Documents stand in a row, their
expected copies are summed up from a random offset on, and a document comes out once
for each whole number that the sum passes at it: here once or twice.  Every stretch of
the row thus gets its share, and with documents ordered by size, so do all sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.shared import documents

#: Expected copies are summed in whole numbers of this fraction, so that sums are exact.
UNIT = 1 << 24
#: About so many documents of a source stand in one stretch of its row.
STRETCH = 10_000


def n_words(text: Column) -> Column:
    """The number of runs of other characters than white space; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")).cast("long")


def mixture_targets(sizes: dict[str | None, int], weights: dict[str | None, float], share: float, most: float) -> dict[str | None, float]:
    """What each source contributes if all together give `share` times their sizes.

    Targets follow the weights, but none exceeds `most` times its source's size; what
    is over goes to the others by weight.
    """
    total, targets = share * sum(sizes.values()), {}
    left = {s: weights[s] for s in sizes if weights[s] > 0 and sizes[s] > 0}
    while left:
        unit = max(0.0, total - sum(targets.values())) / sum(left.values())
        full = [s for s, w in left.items() if unit * w >= most * sizes[s]]
        if not full:
            targets |= {s: unit * w for s, w in left.items()}
            break
        for s in full:
            targets[s] = float(most * sizes[s])
            del left[s]
    return {s: targets.get(s, 0.0) for s in sizes}


def expected_copies(docs: DataFrame, *, source: str = "source", size: str = "size",
                    weights: dict[str | None, float] | None = None, cycle: tuple[float, ...] = (1.0,),
                    share: float = 1.0, most: float = 2.0) -> DataFrame:
    """The rows with source_size, target and the copies of each document to expect.

    Sources without a weight of their own get those of `cycle` in turn, by code point
    with null last.  A mixture names its sources, so one number per source is held.
    """
    sizes = {r[0]: r[1] for r in docs.groupBy(F.col(source).alias("source")).agg(F.sum(size)).collect()}
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    own = {s: (weights or {}).get(s, cycle[i % len(cycle)]) for i, s in enumerate(ordered)}
    targets = mixture_targets(sizes, own, share, most)
    rows = [(s, sizes[s], targets[s], targets[s] / sizes[s] if sizes[s] else 0.0) for s in ordered]
    table = docs.sparkSession.createDataFrame(rows, "_source string, source_size long, target double, expected double")
    return docs.join(F.broadcast(table), docs[source].eqNullSafe(table["_source"])).drop("_source")


def systematic_copies(docs: DataFrame, *, expected: str = "expected", source: str = "source", size: str = "size",
                      key: str = "doc_id", seed: int = 0, stretch: int = STRETCH) -> DataFrame:
    """The rows with `copies`: how often each comes out.

    A document's copies are its expected number rounded down or up, and each source
    gives in total what its documents sum up to, again rounded.  The row of a source
    is cut into stretches by the hash of the key, so that no task orders all of a
    large source; the sums of earlier stretches are added to each.  The result
    depends on seed and data only.  Rows equal in source, key and size share their
    copies in any order.
    """
    counts = docs.groupBy(F.col(source).alias("_source")).agg(F.ceil(F.count("*") / stretch).alias("_stretches"))
    units = F.round(F.col(expected) * UNIT).cast("long")
    rows = (docs.join(F.broadcast(counts), docs[source].eqNullSafe(counts["_source"])).drop("_source")
            .withColumn("_stretch", F.pmod(F.xxhash64(F.lit(seed), key), "_stretches")).withColumn("_units", units))
    # One row per stretch: small enough for one window over each source.
    before = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy(F.col(source).alias("_of"), F.col("_stretch").alias("_at")).agg(F.sum("_units").alias("_sum"))
            .select("_of", "_at", (F.coalesce(F.sum("_sum").over(before), F.lit(0))
                                   + F.pmod(F.xxhash64(F.lit(seed), "_of"), F.lit(UNIT))).alias("_before")))
    row = Window.partitionBy(source, "_stretch").orderBy(size, key, expected)
    upto = F.sum("_units").over(row.rowsBetween(Window.unboundedPreceding, 0))
    summed = rows.withColumn("_upto", upto)
    passed = F.col("_before") + F.col("_upto")
    return (summed.join(sums, summed[source].eqNullSafe(sums["_of"]) & (summed["_stretch"] == sums["_at"]))
            .withColumn("copies", F.floor(passed / UNIT) - F.floor((passed - F.col("_units")) / UNIT))
            .drop("_of", "_at", "_before", "_upto", "_units", "_stretch", "_stretches"))


def _planned(docs: DataFrame, source: str, key: str, text: str, **options: object) -> DataFrame:
    """Key, source and size of each document with its copies, without its text."""
    sizes = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), n_words(F.col(f"`{text}`")).alias("size"))
    seed = options.pop("seed", 0)
    return systematic_copies(expected_copies(sizes, **options), key="key", seed=seed)


def mix_sources(docs: DataFrame, *, source: str = "source", key: str = "doc_id", text: str = "text", **options: object) -> DataFrame:
    """The documents in their own columns, each as often as the mixture takes it.

    See expected_copies for weights, share and most, and `seed` for another draw.  An
    empty table stays empty, texts without words are taken at their source's rate, and
    a source without any words is left out.  Rows that share an id share their copies.
    """
    copies = (_planned(docs, source, key, text, **options).where("copies > 0")
              .groupBy(F.col("key").alias("_key")).agg(F.max("copies").alias("_copies")))
    return (docs.join(copies, docs[f"`{key}`"].eqNullSafe(copies["_key"]))
            .withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[f"`{c}`"] for c in docs.columns]))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """What a mixture of one and a half times the corpus takes of each document, in words."""
    found = _planned(documents(spark, folder), "source", "doc_id", "text", cycle=(5.0, 2.0, 1.0), share=1.5, most=2.0)
    return found.select(F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies", "source")
