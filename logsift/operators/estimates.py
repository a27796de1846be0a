"""Approximate answers: distinct counts by sketch, quantiles, heavy hitters, sampling.

The sketches are Spark's own aggregate functions (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles).  Both merge partial
sketches map-side, so a group's shuffle cost is one fixed-size sketch per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import any_hit
from logsift.operators.keywords import tag_keywords

# Relative standard deviation of the distinct-count sketches.  With 1 % the
# 5 % tolerance of the reach reports is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_keyword_reach(records: DataFrame, keywords: Sequence[str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per keyword, the estimated number of distinct clients with a hit."""
    tagged = tag_keywords(records, list(dict.fromkeys(keywords)))
    return tagged.groupBy("keyword").agg(
        F.approx_count_distinct("client_id", rsd).cast("double").alias("n_clients_est"))


def approx_reach_by(records: DataFrame, keywords: Sequence[str], by: Sequence[str],
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group, the estimated number of distinct clients with a hit on any keyword."""
    return records.where(any_hit("record_lc", keywords)).groupBy(*by).agg(
        F.approx_count_distinct("client_id", rsd).cast("double").alias("n_clients_est"))


def heavy_clients(records: DataFrame, share: float) -> DataFrame:
    """Clients holding at least ``share`` of all given records, with their counts.

    Counts per client exactly (partial aggregation keeps the shuffle at one
    row per client and task) and compares with the grand total, computed as a
    scalar subquery over the same aggregate.  An exact count is cheaper to
    distribute than merging frequent-item sketches in a single task.
    """
    per_client = records.groupBy("client_id").agg(F.count("*").alias("n"))
    total = per_client.agg(F.sum("n")).scalar()
    return per_client.where(F.col("n") >= F.lit(share) * total).select(
        "client_id", F.col("n").cast("double").alias("n_records_est"))


def count_quantiles(counts: DataFrame, quantiles: Sequence[float], by: Sequence[str] = ("keyword",),
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group, approximate quantiles of ``n_records``, one column ``p{100q}`` each."""
    q = F.percentile_approx("n_records", list(quantiles), accuracy)
    out = counts.groupBy(*by).agg(q.alias("_q"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return out.select(*by, *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a table read from Parquet with probability ``fraction``; same seed, same sample.

    A row is known by its file and its place there, so the sample doesn't depend on
    how the read is split into tasks.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(1 << 40))
    return df.where(draw < int(fraction * (1 << 40)))
