"""Strict jobs fail before writing; incremental jobs resume and never double-count."""

from __future__ import annotations

import os

import pytest
from compare import diff, normalize
from pyspark.sql import functions as F
from rows import lines_frame

from logsift.operators.estimates import sample_rows
from logsift.plans import incremental, jobs


def test_strict_jobs_fail_without_output(spark, sf001, scratch):
    for job in (jobs.keyword_frequency_strict, jobs.find_and_exclude_strict):
        out = os.path.join(scratch, job.__name__)
        with pytest.raises(jobs.MalformedRecordError, match="malformed record"):
            job(spark, sf001, output=out)
        assert not os.path.exists(out)


def test_strict_job_passes_clean_input(spark, scratch):
    folder = os.path.join(scratch, "clean")
    lines_frame(spark, ["x|" + "A" * 32 + "|qunar", "junk"]).write.parquet(f"{folder}/access_lines.parquet")
    out = jobs.keyword_frequency_strict(spark, folder, output=os.path.join(scratch, "out")).collect()
    assert [tuple(r) for r in out] == [("A" * 32, "qunar", 1)]


def test_restart_after_a_stop_before_commit(spark, sf001, scratch):
    state = os.path.join(scratch, "state")
    incremental.restartable_keyword_frequency(spark, sf001, state=state, max_batches=2)

    def crash(_snapshot):
        raise RuntimeError("stopped between snapshot and commit")

    with pytest.raises(RuntimeError):
        incremental.restartable_keyword_frequency(spark, sf001, state=state, before_commit=crash)
    resumed = incremental.restartable_keyword_frequency(spark, sf001, state=state)
    straight = jobs.keyword_frequency(spark, sf001)
    assert not diff(normalize(resumed.collect()), normalize(straight.collect()))


def test_reapplying_days_adds_nothing(spark, sf001, scratch):
    state = os.path.join(scratch, "totals")
    first = normalize(incremental.daily_frequency_merge(spark, sf001, state=state).collect())
    again = normalize(incremental.daily_frequency_merge(spark, sf001, state=state).collect())
    assert not diff(first, again)


def test_vetoes_of_later_days_reach_earlier_clients(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet")
    lines.where("file_name not like '%/2024-05-14/%'").write.parquet(f"{scratch}/earlier/access_lines.parquet")
    state = f"{scratch}/exclusion"
    incremental.incremental_exclusion(spark, f"{scratch}/earlier", state=state)
    for _ in range(2):  # the second time, no day is new
        found = incremental.incremental_exclusion(spark, sf001, state=state)
        assert not diff(normalize(found.collect()), normalize(jobs.find_and_exclude(spark, sf001).collect()))


def test_files_landing_later_on_a_counted_day(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet").where("file_name rlike '/2024-05-0[1-3]/'")
    lines.write.parquet(f"{scratch}/all/access_lines.parquet")
    lines.where(F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0).write.parquet(f"{scratch}/half/access_lines.parquet")
    for job, whole in ((incremental.restartable_keyword_frequency, jobs.keyword_frequency),
                       (incremental.arrival_batched_daily_counts, jobs.keyword_frequency_by_day),
                       (incremental.daily_frequency_merge, incremental.daily_frequency_merge),
                       (incremental.incremental_exclusion, jobs.find_and_exclude)):
        state = f"{scratch}/{job.__name__}"
        job(spark, f"{scratch}/half", state=state)
        assert not diff(normalize(job(spark, f"{scratch}/all", state=state).collect()), normalize(whole(spark, f"{scratch}/all").collect()))


@pytest.mark.parametrize("job", [incremental.restartable_keyword_frequency, incremental.arrival_batched_daily_counts])
def test_arrival_days_share_one_scan(spark, scratch, monkeypatch, job):
    # Made-up lines: file b arrives over two days, one of its lines is there twice, and one has no arrival time.
    rows = [("a", 0, "A", "2024-05-02"), ("b", 0, "A", "2024-05-02"), ("b", 1, "B", "2024-05-03"), ("b", 1, "B", "2024-05-03"),
            ("c", 0, None, "2024-05-05"), ("d", 0, "A", "2024-05-06"), ("e", 0, "C", None)]
    (spark.createDataFrame([(f"col/2024-05-01/{f}", n, c and f"x|{c * 32}|qunar", t) for f, n, c, t in rows],
                           "file_name string, byte_offset long, line string, t string")
     .select("file_name", "byte_offset", "line", F.col("t").cast("timestamp_ntz").alias("ingest_ts"))
     .write.parquet(f"{scratch}/access_lines.parquet"))
    scans = []
    monkeypatch.setattr(incremental, "job_records", lambda *args, **kws: scans.append(1) or jobs.job_records(*args, **kws))
    for _ in range(2):  # the second time, no file is new
        found = job(spark, scratch, state=f"{scratch}/state").collect()
        assert sorted((r.client_id[0], r.n_records) for r in found) == [("A", 3), ("B", 2)]
    assert len(scans) == 1
    batches = spark.read.parquet(f"{scratch}/state/_applied").orderBy("seq").collect()
    assert [r.batch for r in batches if r.batch != "None"] == ["2024-05-02", "2024-05-03", "2024-05-05", "2024-05-06"]


def test_sample_does_not_depend_on_tasks(spark, sf001):
    def sample() -> list:
        rows = sample_rows(spark.read.parquet(f"{sf001}/access_lines.parquet"), 0.05, 7)
        return sorted(rows.select("file_name", "byte_offset").collect())

    before, whole = spark.conf.get("spark.sql.files.maxPartitionBytes"), sample()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        assert whole and sample() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_veto_in_a_late_file(spark, scratch):
    # Made-up clients: A is kept until a file of the same day lands late, which also brings C.
    a, b, c = ("x|" + letter * 32 + "|" for letter in "ABC")
    lines_frame(spark, [f"{a}qunar", f"{b}ly", f"{b}elong"]).write.parquet(f"{scratch}/first/access_lines.parquet")
    late = lines_frame(spark, [f"{a}ctrip", f"{c}tuniu"], file_name="col-02/2024-05-01/late.log")
    spark.read.parquet(f"{scratch}/first/access_lines.parquet").union(late).write.parquet(f"{scratch}/second/access_lines.parquet")
    results = [sorted((r.client_id[0], r.n_records) for r in incremental.incremental_exclusion(spark, f"{scratch}/{day}", state=f"{scratch}/state").collect())
               for day in ("first", "second", "second")]
    assert results == [[("A", 1), ("B", 2)], [("B", 2), ("C", 1)], [("B", 2), ("C", 1)]]
    # Each batch published its own list.
    assert len(os.listdir(f"{scratch}/state/kept")) == 2


def test_batches_rewrite_only_their_buckets(spark, scratch):
    schema, merge = "client_id string, n_records bigint", incremental.add_counts(("client_id",))
    table = incremental.TotalsTable(spark, f"{scratch}/totals", schema, ("client_id",), buckets=8)
    many = spark.range(100).selectExpr("cast(id as string) as client_id", "1L as n_records")
    one = many.where("client_id = '7'")
    for n, delta in enumerate((many, one, one)):
        table.apply("day", delta, merge, spark.createDataFrame([(f"file-{n}",)], "file_name string"))
    assert {r.client_id: r.n_records for r in table.current().collect()} == {str(i): 3 if i == 7 else 1 for i in range(100)}
    assert [len(entry.touched) for entry in table.log()] == [8, 1, 1]
    # The replaced versions of the one bucket are gone: seven buckets of the first batch and one of the last are left.
    left = [len([x for x in os.listdir(entry.version) if x.startswith("bucket=")]) for entry in table.log()]
    assert left == [7, 0, 1]
    assert table.applied_files().count() == 3
