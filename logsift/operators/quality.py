"""Data-quality reports over the landed lines, the file manifest and earlier outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import any_hit, is_hidden_file, is_valid_client_id, log_day, second_field, split_records
from logsift.functions.patterns import EARLIER_COUNT_PATTERN
from logsift.operators.records import record_pairs


def file_quality_report(access_lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per landed file (hidden ones included): line, record, validity and malformed counts.

    Each line is exploded with ``posexplode_outer`` so that null and blank
    lines keep one row; a line is counted by its first (or only) row.  All
    counters are conditional counts, combined map-side before the shuffle by
    file, so a file holding a large share of the rows is no hot spot.
    """
    line = F.col("line")
    rows = access_lines.select(
        "file_name",
        line.isNull().alias("_null"),
        (line.isNotNull() & (F.size(split_records(line)) == 0)).alias("_blank"),
        F.posexplode_outer(record_pairs(line)).alias("_pos", "_rec"),
    )
    rec = F.col("_rec.record")
    cid = second_field(rec)
    hit_k = any_hit("_rec.record_lc", keywords)
    return rows.groupBy("file_name").agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("n_rows"),
        F.count_if("_null").alias("n_null"),
        F.count_if("_blank").alias("n_blank"),
        F.count(rec).alias("n_records"),
        F.count_if(is_valid_client_id(cid)).alias("n_valid"),
        F.count_if(hit_k & cid.isNull()).alias("n_malformed"),
        F.count_if(hit_k & cid.isNotNull() & ~is_valid_client_id(cid)).alias("n_bad_id_hits"),
    ).select("file_name", is_hidden_file("file_name").alias("is_hidden"), "n_rows", "n_null", "n_blank",
             "n_records", "n_valid", "n_malformed", "n_bad_id_hits")


def invalid_client_id_report(records: DataFrame) -> DataFrame:
    """Why keyword-matching records lack a usable client id.

    Expects records that hit a keyword, with ``client_id`` (null under two
    fields).  Reasons: 'missing' (no second field), 'length' (not 32 code
    points), 'characters' (32 code points, not all ASCII letters or digits).
    """
    cid = F.col("client_id")
    reason = (F.when(cid.isNull(), "missing")
              .when(F.char_length(cid) != 32, "length")
              .when(~is_valid_client_id(cid), "characters"))
    bad = records.select(reason.alias("reason"), cid).where(F.col("reason").isNotNull())
    return bad.groupBy("reason").agg(F.count("*").alias("n_records"), F.count_distinct(cid).alias("n_ids"))


def client_id_case_variants(records: DataFrame) -> DataFrame:
    """Client ids that occur in several letter-case spellings.

    Counts per spelling first, so the spelling list of a group is built from
    distinct spellings, never from its records.
    """
    per_spelling = records.groupBy(F.upper("client_id").alias("id_upper"), "client_id").agg(
        F.count("*").alias("n"))
    groups = per_spelling.groupBy("id_upper").agg(
        F.sort_array(F.collect_list("client_id")).alias("spellings"),
        F.sum("n").alias("n_records"))
    return groups.where(F.size("spellings") >= 2)


def manifest_reconciliation(access_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Files present in exactly one of the landed lines and the manifest.

    'unlisted': lines but no manifest row; 'empty': listed but no lines.  Both
    sides are counted per file before the full outer join, so the join sees
    one row per file and side.
    """
    lines = access_lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    listed = log_files.groupBy("file_name").agg(F.count("*").alias("n_listings"))
    both = lines.join(listed, "file_name", "full_outer")
    status = F.when(F.col("n_listings").isNull(), "unlisted").when(F.col("n_lines").isNull(), "empty")
    return both.where(F.col("n_lines").isNull() | F.col("n_listings").isNull()).select(
        "file_name", status.alias("status"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"))


def late_files(access_lines: DataFrame, grace_days: int = 1) -> DataFrame:
    """Files that arrived more than ``grace_days`` days after their log day ended.

    A file's arrival is its ingest_ts.  ``hours_late`` is measured from the
    end of the log day (midnight after it).
    """
    per_file = access_lines.groupBy("file_name").agg(
        F.max("ingest_ts").alias("arrived_at"), F.count("*").alias("n_lines"))
    day = log_day("file_name")
    day_end = F.date_add(day, 1).cast("timestamp_ntz")
    deadline = F.date_add(day, 1 + grace_days).cast("timestamp_ntz")
    arrived = F.col("arrived_at").cast("timestamp_ntz")
    hours = F.timestamp_diff("MICROSECOND", day_end, arrived) / F.lit(3.6e9)
    return per_file.where(arrived > deadline).select(
        "file_name", day.alias("log_day"), "arrived_at", hours.cast("double").alias("hours_late"), "n_lines")


def earlier_line_is_valid(line: str = "line"):
    """An earlier output line of the exact form 'id SPACE TAB SPACE keyword TAB count'."""
    return F.coalesce(F.col(line).rlike(EARLIER_COUNT_PATTERN), F.lit(False))


def earlier_counts_quarantine(earlier_counts: DataFrame) -> DataFrame:
    """Distinct earlier output lines that fail to parse."""
    return (earlier_counts.select("run_name", "part_file", "line").distinct()
            .where(~earlier_line_is_valid()))


def parse_earlier_counts(earlier_counts: DataFrame) -> DataFrame:
    """Valid earlier lines as (client_id, keyword, n_records); a part file loaded twice counts once."""
    valid = earlier_counts.select("run_name", "part_file", "line").distinct().where(earlier_line_is_valid())
    line = F.col("line")
    return valid.select(
        F.regexp_extract(line, EARLIER_COUNT_PATTERN, 1).alias("client_id"),
        F.regexp_extract(line, EARLIER_COUNT_PATTERN, 2).alias("keyword"),
        F.regexp_extract(line, EARLIER_COUNT_PATTERN, 3).cast("bigint").alias("n_records"),
    )
