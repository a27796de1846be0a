"""Column expressions for the access-log rules.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; no Python code runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.functions.patterns import (
    CLIENT_ID_PATTERN,
    HIDDEN_FILE_PATTERN,
    HOST_PATTERN,
    LOG_DAY_PATTERN,
    RECORD_PATTERN,
    SECOND_FIELD_PATTERN,
    START_TIME_PATTERN,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_records(line: Column | str) -> Column:
    """The records of a line, in order, as array<string> (null for a null line)."""
    return F.regexp_extract_all(_col(line), F.lit(RECORD_PATTERN), 0)


def second_field(record: Column | str) -> Column:
    """The second non-empty field of a record, or null if it has fewer than two."""
    field = F.regexp_extract(_col(record), SECOND_FIELD_PATTERN, 1)
    return F.when(field != "", field)


def start_time(record: Column | str) -> Column:
    """The record's third non-empty field, yyyyMMddHHmmss, as a clock time, or null if it names no real one."""
    digits = F.regexp_extract(_col(record), START_TIME_PATTERN, 1)
    parts = [F.substring(digits, at, n).try_cast("int") for at, n in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))]
    # A minute's second 60 would be taken as the next minute.
    return F.when(parts[5] < 60, F.try_make_timestamp_ntz(*parts))


def host(record_lc: Column | str) -> Column:
    """The host of the first URL in a lower-cased record, empty if there is none."""
    return F.regexp_extract(_col(record_lc), HOST_PATTERN, 1)


def is_valid_client_id(client_id: Column | str) -> Column:
    """True for exactly 32 ASCII letters or digits; false (never null) otherwise."""
    c = _col(client_id)
    return F.coalesce(c.rlike(CLIENT_ID_PATTERN), F.lit(False))


def hit(record_lc: Column | str, keyword: str) -> Column:
    """The lower-cased record contains the keyword literally."""
    return _col(record_lc).contains(keyword)


def any_hit(record_lc: Column | str, keywords: Sequence[str]) -> Column:
    """OR of hit over the keywords; false for an empty list."""
    if not keywords:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [hit(record_lc, k) for k in keywords])


def is_hidden_file(file_name: Column | str) -> Column:
    """The last path segment starts with '_' or '.'; readers of a folder skip such files."""
    return _col(file_name).rlike(HIDDEN_FILE_PATTERN)


def log_day(file_name: Column | str) -> Column:
    """The log day: the date in the middle segment of 'collector/YYYY-MM-DD/segment'."""
    return F.try_to_date(F.regexp_extract(_col(file_name), LOG_DAY_PATTERN, 1), "yyyy-MM-dd")


def collector(file_name: Column | str) -> Column:
    """The collector: the first segment of the landing path."""
    return F.substring_index(_col(file_name), "/", 1)


def distinct_in_order(values: Sequence[str]) -> list[str]:
    """The distinct values of a list, first occurrence first."""
    return list(dict.fromkeys(values))
