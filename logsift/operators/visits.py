"""Operators over time: visits, returning clients, and audiences compared between runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import distinct_in_order, hit


def client_visits(records: DataFrame, keywords: Sequence[str], gap_minutes: int = 30) -> DataFrame:
    """Per client, runs of records without a pause of more than ``gap_minutes``.

    Expects client_id, record_lc and ``time`` (a clock time).  Records in one slot of
    ``gap_minutes`` always belong to one visit, so each slot is first summed up, map-side
    too, and only slots are put in order.  A client thus never has more rows to order
    than time has slots, however many records it holds.
    """
    kws = sorted(distinct_in_order(keywords), key=lambda k: k.encode("utf-8"))
    flags = [f"_h{i}" for i in range(len(kws))]
    slots = records.groupBy("client_id", F.window("time", f"{gap_minutes} minutes").alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("n"),
        *[F.bool_or(hit("record_lc", k)).alias(f) for f, k in zip(flags, kws)])
    order = Window.partitionBy("client_id").orderBy("slot")
    pause = F.col("first") > F.lag("last").over(order) + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    visits = (slots.withColumn("begins", F.when(pause, 1).otherwise(0)).withColumn("visit", F.sum("begins").over(order))
              .groupBy("client_id", "visit").agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"),
                                                 F.sum("n").alias("n_records"), *[F.bool_or(f).alias(f) for f in flags]))
    hits = F.array_compact(F.array(*[F.when(F.col(f), F.lit(k)) for f, k in zip(flags, kws)]))
    return visits.select("client_id", "visit_start", "visit_end", "n_records", hits.alias("keywords"))


def keyword_retention(records: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per keyword and first day: how many of that day's new clients are back so many days later.

    Expects client_id, record_lc and log_day.  One aggregation keeps the days of each
    client and keyword; there is no join of records with themselves.
    """
    kws = distinct_in_order(keywords)
    days = records.groupBy("client_id").agg(*[F.collect_set(F.when(hit("record_lc", k), F.col("log_day"))).alias(f"_d{i}") for i, k in enumerate(kws)])
    long = days.select(F.explode(F.map_from_arrays(F.array(*map(F.lit, kws)), F.array(*[f"_d{i}" for i in range(len(kws))]))).alias("keyword", "days"))
    active = long.select("keyword", F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    return (active.groupBy("keyword", "first_day", F.date_diff("day", "first_day").cast("int").alias("days_later"))
            .agg(F.count("*").alias("n_clients")))


def audience_change(now: DataFrame, before: DataFrame) -> DataFrame:
    """Per keyword, the clients only in ``now``, only in ``before`` and in both.

    Both have client_id and keyword, repeated rows aside.  They are stacked and grouped
    instead of joined, so a keyword that only one of them has needs no care.
    """
    sides = [side.select("client_id", "keyword", F.lit(is_now).alias("is_now")) for side, is_now in ((now, True), (before, False))]
    clients = sides[0].union(sides[1]).groupBy("keyword", "client_id").agg(
        F.bool_or("is_now").alias("now"), F.bool_or(~F.col("is_now")).alias("before"))
    return clients.groupBy("keyword").agg(
        F.count_if(~F.col("before")).alias("n_new"), F.count_if(~F.col("now")).alias("n_gone"),
        F.count_if(F.col("now") & F.col("before")).alias("n_stayed"))
