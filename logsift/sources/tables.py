"""Readers for the landed tables, given the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("access_lines", "log_files", "keyword_lists", "earlier_counts", "keyword_catalog", "raw_logs")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``.

    Parquet keeps the scan columnar: jobs that use two of four columns read
    two, and filters on plain columns reach the scan.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines: file_name, byte_offset, line, ingest_ts."""
    return read_table(spark, folder, "access_lines")


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of landed files: file_name, collector, log_day, arrived_at, n_bytes."""
    return read_table(spark, folder, "log_files")


def keyword_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Named keyword lists: list_name, role, position, keyword."""
    return read_table(spark, folder, "keyword_lists")


def earlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Text output lines of earlier frequency runs: run_name, part_file, line."""
    return read_table(spark, folder, "earlier_counts")
