"""Record-level operators: cut lines into records, attribute them to clients.

A line holds zero or more whitespace-separated records; a record's client id is
its second non-empty field.  These operators keep any other input columns, so a
caller can carry a file name, offset or date through them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import any_hit, is_hidden_file, is_valid_client_id, second_field, split_records
from logsift.functions.patterns import VALID_SECOND_FIELD_PATTERN


def visible_lines(access_lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Drop lines of hidden files (last path segment starting with '_' or '.')."""
    return access_lines.where(~is_hidden_file(file_col))


def record_pairs(line: Column | str) -> Column:
    """The records of a line as array<struct<record, record_lc>>, each with its lower-cased form."""
    return F.transform(split_records(line), lambda r: F.struct(r.alias("record"), F.lower(r).alias("record_lc")))


def explode_records(lines: DataFrame, line_col: str = "line", lower: bool = True) -> DataFrame:
    """One row per record of each line.

    Adds ``record_index`` (1-based position among the line's records),
    ``record`` and ``record_lc`` (the record lower-cased, which every keyword
    test reads) and drops the line itself.  Null and blank lines give no row.
    Jobs without a keyword test leave ``record_lc`` out with ``lower=False``.

    Each record is lower-cased once, inside the generator: a projected
    ``lower(record)`` would be inlined by Catalyst into every pushed-down
    keyword test and computed again.  Lower-casing records rather than whole
    lines also keeps ASCII-only records on the fast path when another record
    of the line holds non-ASCII text.
    """
    keep = [c for c in lines.columns if c != line_col]
    if not lower:
        found = lines.select(*keep, F.posexplode(split_records(line_col)).alias("_pos", "record"))
        return found.select(*keep, (F.col("_pos") + 1).cast("int").alias("record_index"), "record")
    return lines.select(*keep, F.posexplode(record_pairs(line_col)).alias("_pos", "_rec")).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("record_index"),
        F.col("_rec.record").alias("record"),
        F.col("_rec.record_lc").alias("record_lc"),
    )


def malformed_condition(keywords: Sequence[str], record_lc: str = "record_lc",
                        client_id: str = "client_id") -> Column:
    """A record with a keyword hit but fewer than two fields."""
    return any_hit(record_lc, keywords) & F.col(client_id).isNull()


def extract_client_id(records: DataFrame, record_col: str = "record",
                      fail_on: Sequence[str] | None = None) -> DataFrame:
    """Add ``client_id``: the record's second non-empty field, or null.

    With ``fail_on`` (a keyword list), a record that hits one of those keywords
    but has no second field raises an error naming it, as the original jobs
    did.  The check lives inside ``client_id`` itself so that every consumer of
    the column evaluates it and Catalyst cannot prune it away.
    """
    cid = second_field(record_col)
    if fail_on:
        bad = any_hit("record_lc", fail_on) & cid.isNull()
        cid = F.when(bad, F.raise_error(F.concat(F.lit("malformed record: "), F.col(record_col)))).otherwise(cid)
    return records.withColumn("client_id", cid)


def filter_valid_clients(records: DataFrame, client_col: str = "client_id") -> DataFrame:
    """Keep records whose client id is exactly 32 ASCII letters or digits."""
    return records.where(is_valid_client_id(client_col))


def find_malformed_records(records: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Records that hit a keyword but have fewer than two fields.

    The original jobs crashed on these; here they are a data-quality report.
    Expects ``record_lc`` and ``client_id``.
    """
    return records.where(malformed_condition(keywords))


def keyword_records(access_lines: DataFrame, keywords: Sequence[str],
                    keep: Sequence[str] = (), fail_on_malformed: bool = False) -> DataFrame:
    """The job input: records of visible lines that hit a keyword and have a valid client.

    Reads only ``line`` and the ``keep`` columns.  The keyword test runs before
    the client id is cut out, so records without a hit are never parsed.
    Malformed records (a hit, no second field) are skipped, or raise an error
    with ``fail_on_malformed``.
    """
    cols = list(dict.fromkeys([*keep, "line"]))
    lines = visible_lines(access_lines).select(*cols)
    recs = explode_records(lines).where(any_hit("record_lc", keywords))
    if fail_on_malformed:
        return filter_valid_clients(extract_client_id(recs, fail_on=keywords))
    # One anchored pattern both tests and cuts out a valid second field, so
    # the filter and the projection each run one short regex per record.
    record = F.col("record")
    return (recs.where(record.rlike(VALID_SECOND_FIELD_PATTERN))
            .withColumn("client_id", F.regexp_extract(record, VALID_SECOND_FIELD_PATTERN, 1)))


def parse_records(access_lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Stage every record of the visible lines with its parse results.

    One row per record: file_name, byte_offset, record_index, record,
    client_id (not validated; null under two fields), is_valid and
    is_malformed (under two fields and a hit on the keywords).
    """
    lines = visible_lines(access_lines).select("file_name", "byte_offset", "line")
    recs = extract_client_id(explode_records(lines))
    return recs.select(
        "file_name", "byte_offset", "record_index", "record", "client_id",
        is_valid_client_id("client_id").alias("is_valid"),
        malformed_condition(keywords).alias("is_malformed"),
    )
