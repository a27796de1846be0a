"""Rearranged texts against a plain version that cuts strings, and back again."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from logsift.llm import fill_in_middle

TEXT = "doc_id long, text string"


def arranged(doc, text, pattern, percent=100, seed=7):
    """text, form, n_units, prefix_chars, middle_chars"""
    text, digest = text or "", hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
    units = re.findall(pattern, text)
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<P>|<S>|<M>", text) or h[2] % 100 >= percent:
        return text, "plain", len(units), None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    text = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return text, form, len(units), len(prefix), len(middle)


UNITS = {"line": r"[^\n]*\n|[^\n]+", "character": r"[\s\S]"}


@pytest.mark.parametrize("unit", UNITS)
@pytest.mark.parametrize("percent", [100, 60])
def test_odd_documents(spark, odd_dir, unit, percent):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = (fill_in_middle.fill_in_middle(docs, keep=["doc_id", "text"], unit=unit, percent=percent)
             .withColumn("back", fill_in_middle.restored("text", "form")).collect())
    assert len(found) == docs.count()
    for r in found:
        assert (r.text, r.form, r.n_units, r.prefix_chars, r.middle_chars) == arranged(*r.doc, UNITS[unit], percent)
        assert r.back == (r.doc.text or "")


def test_made_up_texts(spark):
    texts = ["", None, "\n", "\n\n\n", "a", "a\n", "a\nb", "é\n漢字\n🙂🙂\n" * 5, "has <S> inside\n", "<P\n>\n<", "x\r\n\v\n \n", "one\n" * 100_000,
             "z" * 1_000_000, "<<P\n" * 9]
    rows = [(i * 10 + k, text) for i, text in enumerate(texts) for k in range(10)] + [(None, "no\nid\n"), (3, "twice\n"), (3, "twice\n")]
    docs = spark.createDataFrame(rows, TEXT).withColumn("form", F.lit("a column of the input"))
    for unit, pattern in UNITS.items():
        found = (fill_in_middle.fill_in_middle(docs, keep=["doc_id", "text", "form"], unit=unit)
                 .withColumn("back", fill_in_middle.restored("text", "form")).collect())
        assert sorted((r.doc.doc_id or 0) for r in found) == sorted((i or 0) for i, _ in rows)
        for r in found:
            assert (r.text, r.form, r.n_units, r.prefix_chars, r.middle_chars) == arranged(r.doc.doc_id, r.doc.text, pattern)
            assert r.back == (r.doc.text or "")


def test_report_restores_every_text(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = fill_in_middle.fill_in_middle_report(spark, odd_dir)
    own = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    assert found.join(docs, "doc_id").where(own == F.col("restored_sha256")).count() == docs.count()
    assert found.where("form = 'plain' and output_sha256 != restored_sha256").isEmpty()


def test_no_documents(spark):
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], TEXT), keep=["doc_id"]).collect() == []
