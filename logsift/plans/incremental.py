"""Incremental forms of the jobs: totals kept as a table and updated batch by batch.

A ``TotalsTable`` holds keyed rows as Parquet files in hash buckets, and a log of the
batches applied.  A batch writes new versions of the buckets that it touches, and only
then is appended to the log together with the names of the files it counted, so a stop
at any point leaves either the old or the new state.  Which files are in the log decides
what is new: a file counts once, however often a job runs, and also when it lands on a
day that has been counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logsift.functions import log_day
from logsift.operators import clients
from logsift.plans.jobs import EXC, FREQ, INC, job_records
from logsift.plans.workspace import new_folder, remove_folder
from logsift.sources import tables

Merge = Callable[[DataFrame, DataFrame], DataFrame]

#: Hash buckets of a new table; a table keeps the number it began with.
BUCKETS = 64


class TotalsTable:
    """Keyed rows in hash buckets, with a log of the batches applied.  One job at a time may write to it."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path.rstrip("/"), schema, keys, buckets
        # Folders written by this object, which may go when a later batch replaces them.
        self._made: set[str] = set()
        self._log: list[Row] | None = None

    def log(self) -> list[Row]:
        """The applied batches in order: seq, batch, version, touched, n_buckets, committed_at."""
        if self._log is None:
            self._log = self._read_log()
        return self._log

    def _read_log(self) -> list[Row]:
        try:
            return self.spark.read.parquet(f"{self.path}/_applied").orderBy("seq").collect()
        except AnalysisException as exc:
            # No folder yet, or one without a committed entry; anything else is a real problem.
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return []
            raise

    @staticmethod
    def _folders(log: list[Row]) -> dict[int, str]:
        """Where the latest version of each bucket lies."""
        return {b: f"{entry.version}/bucket={b}" for entry in log for b in entry.touched}

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        """The rows after the latest committed batch (none before the first)."""
        return self._rows(sorted(self._folders(self.log()).values()))

    def applied_files(self) -> DataFrame:
        """file_name of every file that a committed batch has counted."""
        log = self.log()
        if not log:
            return self.spark.createDataFrame([], "file_name string")
        return self.spark.read.schema("file_name string").parquet(*[f"{entry.version}-files" for entry in log])

    def apply(self, batch: str, delta: DataFrame, merge: Merge, files: DataFrame,
              before_commit: Callable[[DataFrame], None] | None = None) -> None:
        """Merge ``delta`` in and commit it with the ``files`` counted in it.

        Only buckets that hold keys of the delta are read and written again.
        ``before_commit`` is given the rows as they will be.
        """
        log = self.log()
        n = log[0].n_buckets if log else self.buckets
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(n)).cast("int")
        version = f"{self.path}/rows/{len(log) + 1:08d}-{uuid.uuid4().hex[:8]}"
        delta.write.parquet(f"{version}-delta")  # read twice, counted once
        delta = self.spark.read.schema(delta.schema).parquet(f"{version}-delta")
        touched = sorted(r[0] for r in delta.select(bucket).distinct().collect())
        before = self._folders(log)
        merged = merge(self._rows([before[b] for b in touched if b in before]), delta)
        merged.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(version)
        files.write.parquet(f"{version}-files")
        now = before | {b: f"{version}/bucket={b}" for b in touched}
        if before_commit is not None:
            before_commit(self._rows(sorted(now.values())))
        entry = Row(seq=len(log) + 1, batch=batch, version=version, touched=touched, n_buckets=n,
                    committed_at=datetime.now(timezone.utc).replace(tzinfo=None))
        (self.spark.createDataFrame([entry], "seq long, batch string, version string, touched array<int>, n_buckets int, committed_at timestamp_ntz")
         .coalesce(1).write.mode("append").parquet(f"{self.path}/_applied"))
        self._log = [*log, entry]
        replaced = self._made & (set(before.values()) - set(now.values()))
        self._made = (self._made - replaced) | {now[b] for b in touched}
        for folder in [*replaced, f"{version}-delta"]:
            remove_folder(self.spark, folder)


def add_counts(keys: Sequence[str], extra: Sequence = ()) -> Merge:
    """Merge by summing ``n_records`` per key (and applying ``extra`` aggregates)."""
    def merge(current: DataFrame, delta: DataFrame) -> DataFrame:
        both = current.unionByName(delta.select(*current.columns))
        return both.groupBy(*keys).agg(F.sum("n_records").alias("n_records"), *extra).select(*current.columns)
    return merge


def _stage_by(df: DataFrame, spark: SparkSession, name: str, part: str) -> DataFrame:
    path = new_folder(spark, name)
    # Rebalancing gives a day few files, and several writers if it is large.
    df.hint("rebalance", part).write.partitionBy(part).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _batch_keys(staged: DataFrame, part: str) -> list:
    """The distinct batch keys, ascending.  One row per batch (days), not per record."""
    return [r[0] for r in staged.select(part).distinct().orderBy(part).collect()]


def _count_by_log_day(spark: SparkSession, folder: str, table: TotalsTable, name: str, count: Callable[[DataFrame], DataFrame],
                      merge: Merge, before_commit: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Count the files that no committed batch has counted, one log day per batch, and merge them in.

    ``count`` turns lines into rows with a log_day.  They are staged by day once, so that
    a batch reads its own part instead of scanning the logs again.
    """
    lines, first = tables.access_lines(spark, folder), not table.log()
    files = lines.select("file_name").distinct()
    if not first:
        files = files.join(table.applied_files(), "file_name", "left_anti")
    files = _stage_by(files.withColumn("log_day", log_day("file_name")), spark, f"{name}-files", "log_day")
    fresh = lines if first else lines.join(files.select("file_name"), "file_name", "left_semi")
    daily = _stage_by(count(fresh), spark, f"{name}-days", "log_day")
    for day in _batch_keys(files, "log_day"):
        today = F.col("log_day").eqNullSafe(F.lit(day))
        table.apply(str(day), daily.where(today), merge, files.where(today).select("file_name"), before_commit)
    return table.current()


# --------------------------------------------------------------------- jobs

FREQ_TOTALS = "client_id string, keyword string, n_records bigint, last_day date"


def daily_frequency_merge(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Upsert each log day's per-client keyword counts into a running totals table, day by day.

    ``last_day`` is the latest day that contributed to a row.  Files already in the
    table are skipped, so re-running adds nothing, and a file that lands late on a
    counted day is added by the next run.
    """
    def count(lines: DataFrame) -> DataFrame:
        recs = job_records(spark, folder, FREQ, keep=("file_name",), lines=lines).withColumn("log_day", log_day("file_name"))
        return clients.keyword_counts(recs, FREQ, by=("log_day", "client_id")).withColumn("last_day", F.col("log_day"))

    keys = ("client_id", "keyword")
    table = TotalsTable(spark, state or new_folder(spark, "daily_frequency_merge"), FREQ_TOTALS, keys)
    return _count_by_log_day(spark, folder, table, "daily_frequency_merge", count,
                             add_counts(keys, extra=[F.max("last_day").alias("last_day")]))


EXCLUSION_STATE = "client_id string, n_records bigint, is_vetoed boolean"


def incremental_exclusion(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Keep per-client include counts and veto flags across daily batches; publish the kept clients.

    Counts add and flags OR, so a veto that arrives in a later batch, or in a late file
    of an earlier day, removes a client kept before.  Each batch's kept list is
    published in a new folder under ``kept`` before the batch is committed, so a stop
    in between publishes it again instead of never.
    """
    root = state or new_folder(spark, "incremental_exclusion")

    def count(lines: DataFrame) -> DataFrame:
        recs = job_records(spark, folder, [*INC, *EXC], keep=("file_name",), lines=lines).withColumn("log_day", log_day("file_name"))
        return clients.summarize_clients(recs, INC, EXC, by=("log_day",))

    def publish(rows: DataFrame) -> None:
        clients.keep_qualified_clients(rows).write.parquet(f"{root}/kept/{len(table.log()) + 1:08d}-{uuid.uuid4().hex[:8]}")

    table = TotalsTable(spark, f"{root}/state", EXCLUSION_STATE, ("client_id",))
    merge = add_counts(("client_id",), extra=[F.bool_or("is_vetoed").alias("is_vetoed")])
    return clients.keep_qualified_clients(_count_by_log_day(spark, folder, table, "incremental_exclusion", count, merge, publish))


def _count_by_arrival_day(spark: SparkSession, folder: str, table: TotalsTable, name: str, count: Callable[[DataFrame], DataFrame],
                          merge: Merge, max_batches: int | None = None, before_commit: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Count the files that no committed batch has counted, one arrival day per batch, and merge them in.

    A file lands as a whole, so its name tells whether it is done, also when it
    lands later on a day that has a batch already.  ``count`` turns lines with an
    arrival_day into rows with it.  They are staged by day once, so that a batch
    reads its own part instead of scanning the logs again.  The filter on
    ``ingest_ts``, a plain column, reaches the Parquet scan.
    """
    lines, first = tables.access_lines(spark, folder).withColumn("arrival_day", F.to_date("ingest_ts")), not table.log()
    files = lines.where("ingest_ts is not null").select("file_name", "arrival_day").distinct()
    if not first:
        files = files.join(table.applied_files(), "file_name", "left_anti")
    files = _stage_by(files, spark, f"{name}-files", "arrival_day")
    days = _batch_keys(files, "arrival_day")[:max_batches]
    if not days:
        return table.current()
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (days[0], days[-1] + timedelta(days=1)))
    fresh = lines.where((F.col("ingest_ts") >= start) & (F.col("ingest_ts") < end))
    if not first:
        fresh = fresh.join(files.select("file_name"), "file_name", "left_semi")
    daily = _stage_by(count(fresh), spark, f"{name}-days", "arrival_day")
    for day in days:
        today = F.col("arrival_day") == F.lit(day)
        table.apply(str(day), daily.where(today), merge, files.where(today).select("file_name"), before_commit)
    return table.current()


DAY_TOTALS = "log_day date, client_id string, keyword string, n_records bigint"


def arrival_batched_daily_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Per-day client keyword counts, merged in batches of files grouped by arrival day.

    A late file lands in a later batch but updates the log day it belongs to.
    """
    def count(lines: DataFrame) -> DataFrame:
        recs = job_records(spark, folder, FREQ, keep=("file_name", "arrival_day"), lines=lines).withColumn("log_day", log_day("file_name"))
        return clients.keyword_counts(recs, FREQ, by=("arrival_day", "log_day", "client_id"))

    keys = ("log_day", "client_id", "keyword")
    table = TotalsTable(spark, state or new_folder(spark, "arrival_batched_daily_counts"), DAY_TOTALS, keys)
    return _count_by_arrival_day(spark, folder, table, "arrival_batched_daily_counts", count, add_counts(keys))


COUNT_TOTALS = "client_id string, keyword string, n_records bigint"


def restartable_keyword_frequency(spark: SparkSession, folder: str, state: str | None = None,
                                  max_batches: int | None = None,
                                  before_commit: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The frequency job over landed files in arrival order, one arrival day per batch.

    Totals and the names of the files in them commit together, and a restart takes
    the files that are not among them.  ``max_batches`` stops after that many
    batches of this call, and ``before_commit`` runs between writing a batch's rows and
    committing them (a stop there leaves the batch to be redone).
    """
    def count(lines: DataFrame) -> DataFrame:
        recs = job_records(spark, folder, FREQ, keep=("arrival_day",), lines=lines)
        return clients.keyword_counts(recs, FREQ, by=("arrival_day", "client_id"))

    keys = ("client_id", "keyword")
    table = TotalsTable(spark, state or new_folder(spark, "restartable_keyword_frequency"), COUNT_TOTALS, keys)
    return _count_by_arrival_day(spark, folder, table, "restartable_keyword_frequency", count, add_counts(keys), max_batches, before_commit)
