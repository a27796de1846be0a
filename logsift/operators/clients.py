"""Client-level aggregations: keyword counts, vetoes and their variants.

All aggregates here are algebraic (counts, sums, boolean OR), so Spark combines
them map-side before the shuffle: a client holding a large share of all records
still reaches the shuffle as one row per task.  No salting is needed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import any_hit, distinct_in_order, hit


def _empty_counts(records: DataFrame, by: Sequence[str]) -> DataFrame:
    return records.select(
        *by,
        F.lit(None).cast("string").alias("keyword"),
        F.lit(None).cast("bigint").alias("n_records"),
    ).where(F.lit(False))


def wide_keyword_counts(records: DataFrame, keywords: Sequence[str], by: Sequence[str] = ("client_id",),
                        prefix: str = "_n") -> tuple[DataFrame, list[str]]:
    """Per group, one count column per distinct keyword: records hitting it.

    Returns the frame and the distinct keywords, in first-seen order; the
    count of ``keywords[i]`` is column ``f"{prefix}{i}"``.
    """
    kws = distinct_in_order(keywords)
    aggs = [F.count_if(hit("record_lc", k)).alias(f"{prefix}{i}") for i, k in enumerate(kws)]
    return records.groupBy(*by).agg(*aggs), kws


def unpivot_counts(wide: DataFrame, ids: Sequence[str], cells: Sequence[tuple[tuple[str, ...], Column]],
                   labels: Sequence[str]) -> DataFrame:
    """Turn counter columns into rows: one row per (ids..., labels...) with n_records > 0.

    ``cells`` pairs each counter expression with its label values.  The
    unpivot plans as an ``Expand``, which stays in generated code; label
    values come from literal arrays indexed by the cell number.  (A generator
    over an array of structs followed by a filter sends constraint
    propagation into time exponential in the number of cells.)
    """
    named = wide.select(*ids, *[c.cast("bigint").alias(f"_c{j}") for j, (_, c) in enumerate(cells)])
    long = named.unpivot(list(ids), [f"_c{j}" for j in range(len(cells))], "_cell", "n_records")
    long = long.where(F.col("n_records") > 0)
    idx = F.substring("_cell", 3, 12).cast("int")
    out = [F.array(*[F.lit(lab[i]) for lab, _ in cells])[idx].alias(name) for i, name in enumerate(labels)]
    return long.select(*ids, *out, "n_records")


def keyword_counts(records: DataFrame, keywords: Sequence[str],
                   by: Sequence[str] = ("client_id",)) -> DataFrame:
    """Per (by..., keyword): records containing the keyword.

    A record counts once per keyword however often the keyword occurs in it; a
    keyword listed twice counts twice.  Pairs without a hit are absent.  With
    ``by=()`` this is a global total per keyword.

    The aggregation keeps one row per group with a counter per keyword and
    unpivots afterwards, so the hash table and the shuffle hold one row per
    group rather than one per (group, keyword).
    """
    if not keywords:
        return _empty_counts(records, by)
    times = Counter(keywords)
    wide, kws = wide_keyword_counts(records, keywords, by=by)
    cells = [((k,), F.col(f"_n{i}") * times[k]) for i, k in enumerate(kws)]
    return unpivot_counts(wide, by, cells, ("keyword",))


def sum_counts(counts: DataFrame, keys: Sequence[str] = ("client_id", "keyword")) -> DataFrame:
    """Sum ``n_records`` by key, as 64-bit integers.

    Accepts its own output, so it merges frequency results of separate runs or
    days.  Never merge exclusion results this way: a veto is not additive.
    """
    return counts.groupBy(*keys).agg(F.sum(F.col("n_records").cast("bigint")).alias("n_records"))


def summarize_clients(records: DataFrame, include: Sequence[str], exclude: Sequence[str],
                      by: Sequence[str] = ()) -> DataFrame:
    """Per client with a hit on either list: include-hit records and whether it is vetoed.

    ``n_records`` counts each record once however many include keywords it
    holds and may be 0; ``is_vetoed`` is true when any record of the client
    hits an exclude keyword, including one that also hits the include list.
    """
    inc = any_hit("record_lc", include)
    exc = any_hit("record_lc", exclude)
    return (records.where(inc | exc)
            .groupBy(*by, "client_id")
            .agg(F.count_if(inc).alias("n_records"), F.bool_or(exc).alias("is_vetoed")))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per client from those of separate parts of the input: a veto in any part holds for all."""
    return summaries.groupBy("client_id").agg(F.sum("n_records").alias("n_records"), F.bool_or("is_vetoed").alias("is_vetoed"))


def keep_qualified_clients(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clients with a positive include count and no veto."""
    return summary.where((F.col("n_records") > 0) & ~F.col("is_vetoed")).select(*by, "client_id", "n_records")


def vetoed_client_ids(records: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """The distinct clients with a record hitting an exclude keyword."""
    return records.where(any_hit("record_lc", exclude)).select("client_id").distinct()


def exclude_clients(records: DataFrame, vetoed: DataFrame) -> DataFrame:
    """Remove every record of a vetoed client (an anti join on ``client_id``).

    The vetoed set grows with the data, so it is never collected or forced
    into a broadcast; adaptive execution broadcasts it only when its measured
    size is under the broadcast threshold, and splits a skewed client's
    partition otherwise.
    """
    return records.join(vetoed.select("client_id"), "client_id", "left_anti")


def scoped_exclusion(records: DataFrame, include: Sequence[str], exclude: Sequence[str],
                     scope: Sequence[str]) -> DataFrame:
    """Exclusion where a veto only cancels hits within the same scope.

    Per (client, scope): the include count survives when it is positive and no
    record in that scope hits an exclude keyword.  Surviving scopes are summed
    per client; ``n_scopes`` counts them.
    """
    per_scope = summarize_clients(records, include, exclude, by=scope)
    surviving = per_scope.where((F.col("n_records") > 0) & ~F.col("is_vetoed"))
    return surviving.groupBy("client_id").agg(
        F.sum("n_records").alias("n_records"), F.count("*").alias("n_scopes"))


def vetoed_clients(records: DataFrame, include: Sequence[str], exclude: Sequence[str]) -> DataFrame:
    """Clients with both an include hit and a veto, with both record counts."""
    inc = any_hit("record_lc", include)
    exc = any_hit("record_lc", exclude)
    per_client = (records.where(inc | exc).groupBy("client_id")
                  .agg(F.count_if(inc).alias("n_included"), F.count_if(exc).alias("n_excluded")))
    return per_client.where((F.col("n_included") > 0) & (F.col("n_excluded") > 0))


def keyword_totals(records: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per keyword, the records across all clients.

    A global aggregate: each task sends one row of counters, so nothing is
    shuffled by client.  Equals summing the per-client counts by keyword.
    """
    return keyword_counts(records, keywords, by=())
