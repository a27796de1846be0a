"""Plan shape: the two jobs scan once, shuffle once and run no Python per row."""

from __future__ import annotations

from logsift.functions import EXCLUDE_KEYWORDS, FREQUENCY_KEYWORDS, INCLUDE_KEYWORDS
from logsift.operators import analytics, clients, records
from logsift.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_frequency_and_exclusion_plans(spark, sf001):
    lines = tables.access_lines(spark, sf001)
    freq = clients.keyword_counts(records.keyword_records(lines, FREQUENCY_KEYWORDS), FREQUENCY_KEYWORDS)
    kept = clients.keep_qualified_clients(clients.summarize_clients(
        records.keyword_records(lines, [*INCLUDE_KEYWORDS, *EXCLUDE_KEYWORDS]), INCLUDE_KEYWORDS, EXCLUDE_KEYWORDS))
    for df in (freq, kept):
        text = plan_text(df)
        assert text.count("FileScan") == 1, text
        assert text.count("Exchange") == 1, text
        assert "EvalPython" not in text and "PythonUDF" not in text
        assert "ReadSchema: struct<file_name:string,line:string>" in text


def test_ranking_is_limited_before_its_shuffle(spark, sf001):
    counts = clients.keyword_counts(records.keyword_records(tables.access_lines(spark, sf001), FREQUENCY_KEYWORDS), FREQUENCY_KEYWORDS)
    text = plan_text(analytics.top_clients_per_group(counts, "keyword", 10))
    assert text.count("WindowGroupLimit") == 2 and text.count("Exchange") == 2, text


def test_scan_reads_only_needed_columns(spark, sf001):
    lines = tables.access_lines(spark, sf001)
    df = clients.keyword_totals(records.keyword_records(lines, FREQUENCY_KEYWORDS), FREQUENCY_KEYWORDS)
    scan = [n for n in plan_text(df).splitlines() if "FileScan" in n][0]
    assert "ingest_ts" not in scan and "byte_offset" not in scan
