"""Visits, returning clients, hosts and changed audiences on hand-made log lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rows import lines_frame

from logsift.functions import start_time
from logsift.operators import visits
from logsift.plans import reports

A, B, C = ("A" * 32, "B" * 32, "C" * 32)


def table(spark, folder, frames, name="access_lines"):
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)
    whole.write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_visits(spark, scratch, zone):
    # A pauses for exactly half an hour, then a second longer; one visit runs past midnight and over slots, in an hour that summer time skips.
    times = ["20240330235900", "20240331002900", "20240331005900", "20240331010000", "20240331020000", "20240331022959", "20240331025959", "20240331033000"]
    lines = [f"x|{A}|{t}|{k}" for t, k in zip(times, ["qunar", "ly", "LY", "elong", "qunar", "ctrip", "ly", "tuniu"])]
    lines += [f"x|{B}|{t}|qunar" for t in ("20240230000000", "20240331000060", "2024033100000", "202403310000000", "20240331000000")]
    table(spark, scratch, [lines_frame(spark, [*lines, f"x|{B}|20240331000000|qunar", f"x|{B}|20240331000000|other"])])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = reports.client_visits(spark, scratch)
        rows = found.select("client_id", F.col("visit_start").cast("string"), F.col("visit_end").cast("string"), "n_records", "keywords").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted((r[0][0], r[1][5:], r[2][5:], r[3], r[4]) for r in rows) == [
        ("A", "03-30 23:59:00", "03-31 01:00:00", 4, ["elong", "ly", "qunar"]),
        ("A", "03-31 02:00:00", "03-31 02:59:59", 3, ["ctrip", "ly", "qunar"]),
        ("A", "03-31 03:30:00", "03-31 03:30:00", 1, ["tuniu"]),
        ("B", "03-31 00:00:00", "03-31 00:00:00", 2, ["qunar"])]


def test_start_time_is_the_third_field(spark):
    rows = spark.createDataFrame([("|a||b\\20240101000000|c",), ("a|b",), ("a|b|2024010100000x",), ("20240101000000|a|b",)], "record string")
    assert [r[0] for r in rows.select(start_time("record").cast("string")).collect()] == ["2024-01-01 00:00:00", None, None, None]


def test_retention_and_hosts(spark, scratch):
    days = {"2024-05-01": [f"x|{A}|http://m.qunar.com:80/a", f"x|{B}|http://family.org?u=http://ly.com", f"x|{B}|ly"],
            "2024-05-02": [f"x|{C}|https://QUNAR.com|", f"x|{A}|ftp://x.org/qunar", f"x|{A}|ftp://x.org/qunar"],
            "2024-05-04": [f"x|{A}|http://m.qunar.com", f"x|{C}|nothing"]}
    table(spark, scratch, [lines_frame(spark, lines, file_name=f"col/{day}/f.log") for day, lines in days.items()])
    kept = reports.keyword_retention(spark, scratch).collect()
    assert sorted((r.keyword, str(r.first_day)[8:], r.days_later, r.n_clients) for r in kept) == [
        ("ly", "01", 0, 1), ("qunar", "01", 0, 1), ("qunar", "01", 1, 1), ("qunar", "01", 3, 1), ("qunar", "02", 0, 1)]
    assert sorted(map(tuple, reports.keyword_hosts(spark, scratch).collect())) == [
        ("ly", "", 1, 1, False), ("ly", "family.org", 1, 1, True), ("qunar", "m.qunar.com", 2, 1, True),
        ("qunar", "qunar.com", 1, 1, True), ("qunar", "x.org", 2, 1, False)]


def test_audience_change(spark):
    now = spark.createDataFrame([(A, "ly"), (B, "ly"), (A, "qunar")], "client_id string, keyword string")
    before = spark.createDataFrame([(B, "ly"), (B, "ly"), (C, "ly"), (C, "elong")], "client_id string, keyword string")
    assert sorted(map(tuple, visits.audience_change(now, before).collect())) == [("elong", 0, 1, 0), ("ly", 1, 1, 1), ("qunar", 1, 0, 0)]
