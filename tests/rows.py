"""Small inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt

LINE_SCHEMA = "file_name string, byte_offset bigint, line string, ingest_ts timestamp_ntz"


def lines_frame(spark, lines, file_name="col-01/2024-05-01/seg-1.log"):
    """access_lines rows for the given texts, one file, made up for the tests."""
    ts = dt.datetime(2024, 5, 2, 1, 0, 0)
    rows = [(file_name, i * 100, line, ts) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def ids(tag: str) -> str:
    """Expand <X> to 32 X's and <X*n> to n X's, as in the rule cases."""
    import re

    def rep(m):
        n = int(m.group(2)) if m.group(2) else 32
        return m.group(1) * n
    return re.sub(r"<(.)(?:\*(\d+))?>", rep, tag)
