"""Streams over landed files: windows in any time zone, and a restart between two files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsift.streaming import jobs

CLIENT = "A" * 32


def land(spark, landing: str, name: str, times: list[str]) -> None:
    """A file with one made-up record for each arrival time."""
    rows = [(f"c/2024-05-01/{name}", i, f"x|{CLIENT}|qunar", t) for i, t in enumerate(times)]
    (spark.createDataFrame(rows, "file_name string, byte_offset long, line string, t string")
     .select("file_name", "byte_offset", "line", F.col("t").cast("timestamp_ntz").alias("ingest_ts"))
     .coalesce(1).write.parquet(f"{landing}/{name}"))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_hourly_windows_begin_on_whole_hours(spark, scratch, zone):
    schema = "file_name string, byte_offset long, line string, ingest_ts timestamp_ntz"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # The second file holds lines up to a day older than the newest of the first.
        for name, times in (("one", ["2024-05-01 10:05:00", "2024-05-01 10:59:59", "2024-05-01 23:00:00"]),
                            ("two", ["2024-05-01 00:10:00", "2024-05-01 10:30:00"])):
            land(spark, f"{scratch}/landing", name, times)
            lines = jobs.read_landed_lines(spark, f"{scratch}/landing/*", schema)
            query = jobs.windowed_keyword_hits_stream(lines, f"{scratch}/sink", f"{scratch}/checkpoint", "1 hour")
            query.processAllAvailable()
            query.stop()
        found = jobs.read_windowed_keyword_hits(spark, f"{scratch}/sink")
        rows = found.select(F.col("window_start").cast("string"), "keyword", "n_records").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, rows)) == [
        ("2024-05-01 00:00:00", "qunar", 1), ("2024-05-01 10:00:00", "qunar", 3), ("2024-05-01 23:00:00", "qunar", 1)]


def test_each_day_is_emitted_once_when_it_closes(spark, scratch):
    """Made-up arrivals of three log days, with a restart between any two files."""
    schema = "file_name string, byte_offset long, line string, ingest_ts timestamp_ntz"
    files = [
        [("01", "2024-05-01 10:00:00"), ("02", "2024-05-02 10:00:00")],
        [("01", "2024-05-03 23:59:59"), ("02", "2024-05-03 12:00:00")],
        [("01", "2024-05-04 00:00:00"), ("03", "2024-05-04 01:00:00")],  # the first day closes, and its last line is late
        [("01", "2024-05-03 08:00:00"), ("02", "2024-05-04 02:00:00")],  # a file out of order can't open it again
        [("03", "2024-05-05 00:00:00")],
    ]
    seen = []
    for n, rows in enumerate(files):
        (spark.createDataFrame([(f"c/2024-05-{day}/{n}", i, f"x|{CLIENT}|qunar", t) for i, (day, t) in enumerate(rows)],
                               "file_name string, byte_offset long, line string, t string")
         .select("file_name", "byte_offset", "line", F.col("t").cast("timestamp_ntz").alias("ingest_ts"))
         .coalesce(1).write.parquet(f"{scratch}/landing/file-{n}"))
        query = jobs.daily_keyword_counts_stream(jobs.read_landed_lines(spark, f"{scratch}/landing/*", schema), f"{scratch}/sink", f"{scratch}/checkpoint")
        query.processAllAvailable()
        query.stop()
        seen.append(sorted((str(r.log_day)[8:], r.n_records) for r in jobs.read_daily_keyword_counts(spark, f"{scratch}/sink").collect()))
    assert seen == [[], [], [("01", 2)], [("01", 2)], [("01", 2), ("02", 3)]]
    for _ in range(2):
        jobs.close_open_days(spark, f"{scratch}/sink")
        found = jobs.read_daily_keyword_counts(spark, f"{scratch}/sink").collect()
        assert sorted((str(r.log_day)[8:], r.keyword, r.n_records) for r in found) == [("01", "qunar", 2), ("02", "qunar", 3), ("03", "qunar", 2)]


def test_merged_changes(spark, scratch, monkeypatch):
    # Made-up visits: a client a batch, and a veto of the first client in the last one.
    monkeypatch.setattr(jobs._start_changes, "__defaults__", (2,))
    schema = "file_name string, byte_offset long, line string, ingest_ts timestamp_ntz"
    for n in range(7):
        lines = [f"x|{CLIENT}|{'ctrip' if n == 6 else 'qunar'}", f"x|{str(n) * 32}|ly"]
        (spark.createDataFrame([(f"c/2024-05-01/{n}", i, x) for i, x in enumerate(lines)], "file_name string, byte_offset long, line string")
         .withColumn("ingest_ts", F.lit("2024-05-01 10:00:00").cast("timestamp_ntz")).coalesce(1).write.parquet(f"{scratch}/landing/{n}"))
        if n in (3, 5, 6):
            query = jobs.find_and_exclude_stream(jobs.read_landed_lines(spark, f"{scratch}/landing/*", schema), f"{scratch}/sink", f"{scratch}/checkpoint")
            query.processAllAvailable()
            query.stop()
            kept = {r.client_id[0]: r.n_records for r in jobs.read_kept_clients(spark, f"{scratch}/sink").collect()}
            assert kept == {str(i): 1 for i in range(n + 1)} | ({"A": n + 1} if n < 6 else {})
    assert jobs._merged(spark, f"{scratch}/sink")[0] == 5


def test_counts_quarantine_and_copies_over_two_files(spark, scratch):
    """Made-up lines; the second file repeats one of the first, and each file is read by a new query."""
    schema = "file_name string, byte_offset long, line string, ingest_ts timestamp_ntz"
    files = [[(0, f"x|{CLIENT}|qunar x|{CLIENT}|Qunar+ly"), (1, "elong"), (2, f"x|{CLIENT}|other")],
             [(0, f"x|{CLIENT}|qunar x|{CLIENT}|Qunar+ly"), (3, f"only-ly x|{CLIENT}|ly"), (4, None)]]
    for n, rows in enumerate(files):
        (spark.createDataFrame([("c/2024-05-01/a", i, x) for i, x in rows], "file_name string, byte_offset long, line string")
         .withColumn("ingest_ts", F.lit("2024-05-01 10:00:00").cast("timestamp_ntz")).coalesce(1).write.parquet(f"{scratch}/landing/{n}"))
        for name, start in {"counts": jobs.keyword_frequency_stream, "bad": jobs.malformed_quarantine_stream,
                            "lines": jobs.deduplicate_lines_stream}.items():
            query = start(jobs.read_landed_lines(spark, f"{scratch}/landing/*", schema), f"{scratch}/{name}", f"{scratch}/{name}-log")
            query.processAllAvailable()
            query.stop()
    counts = jobs.read_keyword_frequency(spark, f"{scratch}/counts").collect()
    assert sorted((r.client_id, r.keyword, r.n_records) for r in counts) == [(CLIENT, "ly", 3), (CLIENT, "qunar", 4)]
    bad = spark.read.parquet(f"{scratch}/bad").collect()
    assert sorted((r.byte_offset, r.record_index, r.record) for r in bad) == [(1, 1, "elong"), (3, 1, "only-ly")]
    assert sorted(r.byte_offset for r in spark.read.parquet(f"{scratch}/lines").collect()) == [0, 1, 2, 3, 4]


def test_batches_by_size(spark, scratch):
    """Made-up files: six small ones fit one batch."""
    for n in range(6):
        land(spark, f"{scratch}/landing", str(n), ["2024-05-01 10:00:00"])
    schema = "file_name string, byte_offset long, line string, ingest_ts timestamp_ntz"
    lines = jobs.read_landed_lines(spark, f"{scratch}/landing/*", schema, bytes_per_batch=1 << 20)
    query = jobs.keyword_frequency_stream(lines, f"{scratch}/sink", f"{scratch}/checkpoint")
    query.processAllAvailable()
    query.stop()
    assert [r.n_records for r in jobs.read_keyword_frequency(spark, f"{scratch}/sink").collect()] == [6]
    assert spark.read.parquet(f"{scratch}/sink").select("batch_id").distinct().count() == 1


def test_a_batch_of_all_that_has_landed(spark, scratch):
    """Made-up files, of which the oldest holds the latest line: read together, none is late."""
    for n, day in enumerate(("09", "01", "05")):
        land(spark, f"{scratch}/landing", str(n), [f"2024-05-{day} 10:00:00"])
    schema = "file_name string, byte_offset long, line string, ingest_ts timestamp_ntz"
    lines = jobs.read_landed_lines(spark, f"{scratch}/landing/*", schema, files_per_batch=None)
    query = jobs.windowed_keyword_hits_stream(lines, f"{scratch}/sink", f"{scratch}/checkpoint", "1 hour")
    query.processAllAvailable()
    query.stop()
    assert [r.n_records for r in jobs.read_windowed_keyword_hits(spark, f"{scratch}/sink").collect()] == [1, 1, 1]


@pytest.mark.parametrize("name", ["find_and_exclude_stream", "keyword_frequency_stream"])
def test_a_batch_costs_what_its_own_lines_cost(spark, scratch, name):
    """Made-up visits of one client in two batches: each writes what it adds, and no other state is kept."""
    schema = "file_name string, byte_offset long, line string, ingest_ts timestamp_ntz"
    for n in range(2):
        land(spark, f"{scratch}/landing", str(n), ["2024-05-01 10:00:00"] * (n + 1))
        lines = jobs.read_landed_lines(spark, f"{scratch}/landing/*", schema)
        query = getattr(jobs, name)(lines, f"{scratch}/sink", f"{scratch}/checkpoint")
        query.processAllAvailable()
        assert not query.lastProgress["stateOperators"]
        query.stop()
    changes = spark.read.parquet(f"{scratch}/sink").collect()
    assert sorted((r.batch_id, r.n_records) for r in changes) == [(0, 1), (1, 2)]
