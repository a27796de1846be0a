"""Keyword operators: tag, filter, flag and mark records by keyword hits.

A hit is a literal substring test on the lower-cased record (``record_lc``):
no word boundaries, no wildcards, no decoding.  Keywords are not lower-cased,
so an entry with capitals never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import any_hit, hit


def tag_keywords(records: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """One row per record and keyword it contains, with a ``keyword`` column.

    A keyword listed twice tags a record twice.  The tags are built as an
    array of ``when`` expressions so the step stays in generated code.
    """
    if not keywords:
        return records.withColumn("keyword", F.lit(None).cast("string")).where(F.lit(False))
    tags = F.array(*[F.when(hit("record_lc", k), F.lit(k)) for k in keywords])
    return records.withColumn("keyword", F.explode(tags)).where(F.col("keyword").isNotNull())


def filter_included_records(records: DataFrame, include: Sequence[str]) -> DataFrame:
    """Keep each record containing any include keyword, once however many it contains."""
    return records.where(any_hit("record_lc", include))


def flag_excluded_records(records: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Add ``is_excluded``: the record contains an exclude keyword."""
    return records.withColumn("is_excluded", any_hit("record_lc", exclude))


def mark_records(records: DataFrame, include: Sequence[str], exclude: Sequence[str]) -> DataFrame:
    """Explain the exclusion: mark 1 for an include hit, mark 0 for a veto.

    A record hitting both lists gives two rows, one hitting neither none.  One
    scan: the marks are generated from an array of conditional literals.
    """
    marks = F.array(
        F.when(any_hit("record_lc", include), F.lit(1)),
        F.when(any_hit("record_lc", exclude), F.lit(0)),
    )
    return records.withColumn("mark", F.explode(marks)).where(F.col("mark").isNotNull())
