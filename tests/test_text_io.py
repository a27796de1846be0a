"""Reading raw text logs and writing the sorted text outputs."""

from __future__ import annotations

import gzip
import os

import pytest


def write_bytes(path, data: bytes):
    with open(path, "wb") as f:
        f.write(data)


def test_jobs_from_text_to_text(spark, scratch):
    from logsift.plans import jobs

    # Made-up log lines; ids are runs of one character.
    a, b = "A" * 32, "B" * 32
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    write_bytes(os.path.join(logs, "part1.log"), f"x|{a}|qunar\r\nx|{a}|ctrip\nonly\n".encode())
    write_bytes(os.path.join(logs, "part2.log"), f"x|{a}|qunar x|{b}|ly\n".encode())
    write_bytes(os.path.join(logs, "_hidden.log"), f"x|{b}|ctrip\n".encode())
    freq_out, kept_out = os.path.join(scratch, "freq"), os.path.join(scratch, "kept")
    jobs.keyword_frequency_text(spark, logs, freq_out)
    jobs.find_and_exclude_text(spark, logs, kept_out)

    def read(folder):
        parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
        return b"".join(open(os.path.join(folder, p), "rb").read() for p in parts)

    assert read(freq_out) == f"{a} \t ctrip\t1\n{a} \t qunar\t2\n{b} \t ly\t1\n".encode()
    assert read(kept_out) == f"{b}\t1\n".encode()
    with pytest.raises(jobs.MalformedRecordError, match="only"):
        jobs.keyword_frequency_text(spark, logs, os.path.join(scratch, "strict"), strict=True)
    assert not os.path.exists(os.path.join(scratch, "strict"))
