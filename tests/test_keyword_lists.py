"""Keyword lists stored as rows: splitting rules and unmatchable entries."""

from __future__ import annotations
from logsift.operators.keyword_table import label_records

SCHEMA = "list_name string, role string, position int, keyword string"


def test_more_keywords_than_a_block(spark):
    records = spark.createDataFrame([("A", "x|qunar.com/family"), ("A", "ly"), ("B", "none")], "client_id string, record_lc string")
    terms = [(f"k{i}-", "many") for i in range(12_000)] + [("ly", "ly"), ("family", "ly"), ("qunar", "site"), ("", "all"), (None, "all")]
    found = label_records(records, spark.createDataFrame(terms, "keyword string, label string"), block=5000)
    assert sorted(map(tuple, found.collect())) == [("A", "ly"), ("A", "ly"), ("A", "site")]
