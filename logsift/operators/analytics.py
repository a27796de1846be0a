"""Client and keyword analytics built on the per-client keyword counts.

Every operator aggregates with partial (map-side) aggregation first, and ranking
passes on only the best rows of each task, so no task ever sorts all clients of a keyword.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import distinct_in_order, hit
from logsift.operators.clients import keyword_counts, wide_keyword_counts


def keyword_reach(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (by..., keyword): distinct clients with a hit (n_clients) and their records (n_records).

    Expects per-client counts (by..., client_id, keyword, n_records), in which
    each client appears once per keyword, so counting rows counts clients.
    """
    return counts.groupBy(*by, "keyword").agg(
        F.count("*").alias("n_clients"), F.sum("n_records").alias("n_records"))


def client_keyword_profile(records: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """One row per client: a count column per keyword (named after it) and n_any.

    ``n_any`` counts records hitting at least one keyword, once per record;
    ``records`` must already be limited to such records.
    """
    aggs = [F.count_if(hit("record_lc", k)).alias(k) for k in distinct_in_order(keywords)]
    return records.groupBy("client_id").agg(*aggs, F.count("*").alias("n_any"))


def keyword_cooccurrence(records: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per unordered keyword pair (a < b in byte order): clients that hit both.

    Each client becomes one row of per-keyword flags, then at most one row per
    pair it holds, so the work is linear in clients and never pairs clients
    with each other.
    """
    kws = sorted(distinct_in_order(keywords), key=lambda k: k.encode("utf-8"))
    wide, order = wide_keyword_counts(records, kws, by=("client_id",))
    has = {k: F.col(f"_n{i}") > 0 for i, k in enumerate(order)}
    pairs = [
        F.when(has[a] & has[b], F.struct(F.lit(a).alias("keyword_a"), F.lit(b).alias("keyword_b")))
        for i, a in enumerate(kws) for b in kws[i + 1:]
    ]
    if not pairs:
        return records.select(F.lit(None).cast("string").alias("keyword_a"),
                              F.lit(None).cast("string").alias("keyword_b"),
                              F.lit(None).cast("bigint").alias("n_clients")).where(F.lit(False))
    exploded = wide.select(F.explode(F.array(*pairs)).alias("p")).where(F.col("p").isNotNull())
    return exploded.groupBy("p.keyword_a", "p.keyword_b").agg(F.count("*").alias("n_clients"))


def single_site_clients(records: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Clients whose hits all fall on exactly one keyword, with it and their count."""
    wide, kws = wide_keyword_counts(records, keywords, by=("client_id",))
    n = [F.col(f"_n{i}") for i in range(len(kws))]
    n_keywords = sum((F.when(c > 0, 1).otherwise(0) for c in n), F.lit(0))
    keyword = F.coalesce(*[F.when(c > 0, F.lit(k)) for c, k in zip(n, kws)])
    count = F.greatest(*n) if len(n) > 1 else n[0]
    return wide.where(n_keywords == 1).select("client_id", keyword.alias("keyword"),
                                              count.alias("n_records"))


def top_clients_per_group(counts: DataFrame, group: str, k: int) -> DataFrame:
    """Per group, the k clients with most records; ties go to the smaller client id by bytes.

    As the rank is limited, Spark keeps only the k best rows per group of each task
    before it shuffles by group, so a group with most of the clients is no hot spot.
    """
    order = [F.col("n_records").desc(), F.col("client_id").asc()]
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "client_id", "n_records")


def top_clients(counts: DataFrame, k: int) -> DataFrame:
    """The k clients with most records overall, ranked 1..k; ties by client id bytes.

    ``orderBy(...).limit(k)`` plans a distributed top-k: every task keeps its
    own k best rows and one task merges those, so only k rows per task move.
    """
    order = [F.col("n_records").desc(), F.col("client_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "client_id", "n_records")


def keyword_first_seen(records: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per (client, keyword): first and last log day with a hit, and the number of such days.

    Counts per (client, day, keyword) first, so the distinct-day count needs
    no distinct aggregate over records.  Expects a ``log_day`` column.
    """
    daily = keyword_counts(records, keywords, by=("client_id", "log_day"))
    return daily.groupBy("client_id", "keyword").agg(
        F.min("log_day").alias("first_day"), F.max("log_day").alias("last_day"),
        F.count("*").alias("n_days"))


def collector_keyword_totals(records: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per (collector, keyword): matching records and the files holding them.

    Expects ``collector`` and ``file_name`` columns.
    """
    per_file = keyword_counts(records, keywords, by=("collector", "file_name"))
    return per_file.groupBy("collector", "keyword").agg(
        F.sum("n_records").alias("n_records"), F.count("*").alias("n_files"))
