"""The keyword jobs as Structured Streaming queries over arriving log lines.

Input is a streaming DataFrame with the columns of ``access_lines``.  Every
query keeps a checkpoint, so a restart neither loses nor repeats input.

Aggregating queries write each micro-batch's changes by ``foreachBatch`` into a
change table partitioned by batch id.  A replayed batch overwrites its own
partition, so the sink is exactly-once.  From time to time the changes so far are
merged into one table, so that reading doesn't take longer with every batch.

Per-client counts and vetoes add up, so a batch writes what its own lines add, and
the change table is the state: a batch costs what its lines cost, however many
clients came before.  Counts per window run in update mode with Spark's state store,
which knows when a window is final; there the latest row per key is current.
Stateless queries append to a Parquet file sink, whose commit log is exactly-once by
itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.functions import EXCLUDE_KEYWORDS, FREQUENCY_KEYWORDS, INCLUDE_KEYWORDS, log_day
from logsift.operators import clients, records
from logsift.plans.workspace import remove_folder

FREQ = FREQUENCY_KEYWORDS
INC = INCLUDE_KEYWORDS
EXC = EXCLUDE_KEYWORDS

#: Batches after which a change table is merged.
MERGE_EVERY = 50


def arrival_time(lines: DataFrame) -> DataFrame:
    """Add ``arrived``: ingest_ts as a TIMESTAMP, the type watermarks need.

    ``ingest_ts`` has no time zone and is read as UTC, whatever the session's zone,
    so windows begin on whole hours of ingest_ts.
    """
    return lines.withColumn("arrived", F.to_timestamp(F.concat(F.col("ingest_ts").cast("string"), F.lit("Z"))))


def _without_zone(time: str) -> Column:
    """The UTC clock time of a TIMESTAMP with whole seconds, the way back from ``arrived``."""
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({time}))")


def read_landed_lines(spark: SparkSession, path: str, schema, files_per_batch: int | None = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Stream Parquet files of access lines from a landing folder, oldest first.

    bytes_per_batch replaces the number of files by their size.  Each batch has fixed
    costs, so where many small files wait, this is much faster.  Without either limit, a
    batch takes all files that have landed, and their order doesn't matter.
    """
    limit = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(latestFirst="false", **limit).parquet(path)


# ------------------------------------------------------------ change tables

def _start_changes(updates: DataFrame, sink: str, checkpoint: str, name: str, summarize: Callable[[DataFrame], DataFrame],
                   merge: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Write what ``summarize`` makes of each batch; ``merge`` turns the changes of several batches into current rows."""
    made: dict[int, str] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own partition makes a replayed batch harmless.
        made[batch_id] = f"{sink}/batch_id={batch_id}"
        summarize(batch).write.mode("overwrite").parquet(made[batch_id])
        if batch_id and batch_id % merge_every == 0:
            before, _ = _merged(batch.sparkSession, sink)
            _merge_changes(batch.sparkSession, sink, merge, batch_id - 1)
            # A query that began before this merge may still read what the last one left.
            for old in [b for b in made if b <= before]:
                remove_folder(batch.sparkSession, made.pop(old))

    return (updates.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).queryName(name).start())


def _merged(spark: SparkSession, sink: str) -> tuple[int, str | None]:
    """The last batch that is merged, and the folder of the merged rows."""
    try:
        last = spark.read.schema("upto long, folder string").parquet(f"{sink}/_merges").orderBy(F.desc("upto"), "folder").first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last["upto"], last["folder"]) if last else (-1, None)


def _changes(spark: SparkSession, sink: str, upto: int | None = None) -> DataFrame:
    """The merged rows and the changes of the batches after them, with their batch_id."""
    before, folder = _merged(spark, sink)
    rows = spark.read.parquet(sink).where(F.col("batch_id") > before)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    if folder:
        rows = rows.unionByName(spark.read.parquet(folder).withColumn("batch_id", F.lit(before)))
    return rows


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest row for each key."""
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _merge_changes(spark: SparkSession, sink: str, merge: Callable[[DataFrame], DataFrame], upto: int) -> None:
    """Write the rows as they were after a batch, and only then name them as merged."""
    folder = f"{sink}/_merged/{upto}-{uuid.uuid4().hex[:8]}"
    merge(_changes(spark, sink, upto)).write.parquet(folder)
    spark.createDataFrame([(upto, folder)], "upto long, folder string").coalesce(1).write.mode("append").parquet(f"{sink}/_merges")


# ---------------------------------------------------------------- the jobs

def keyword_frequency_stream(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Per-client keyword counts, updated after each micro-batch."""
    recs = records.keyword_records(lines, FREQ).select("client_id", "record_lc")
    return _start_changes(recs, sink, checkpoint, "keyword_frequency_stream",
                          lambda batch: clients.keyword_counts(batch, FREQ), clients.sum_counts)


def read_keyword_frequency(spark: SparkSession, sink: str) -> DataFrame:
    return clients.sum_counts(_changes(spark, sink))


def find_and_exclude_stream(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Per-client include counts and veto flags, updated after each micro-batch.

    A client is vetoed if any batch has a veto, so a veto arriving after the client
    was kept retracts it from the kept list.
    """
    recs = records.keyword_records(lines, [*INC, *EXC]).select("client_id", "record_lc")
    return _start_changes(recs, sink, checkpoint, "find_and_exclude_stream",
                          lambda batch: clients.summarize_clients(batch, INC, EXC), clients.merge_summaries)


def read_kept_clients(spark: SparkSession, sink: str) -> DataFrame:
    return clients.keep_qualified_clients(clients.merge_summaries(_changes(spark, sink)))


def daily_keyword_counts_stream(lines: DataFrame, sink: str, checkpoint: str,
                                close_after_days: int = 3) -> StreamingQuery:
    """Per (log day, keyword) counts; a day's counts are emitted once, when it closes.

    A day closes ``close_after_days`` after it starts, by the clock of arrivals (the
    latest ingest_ts seen), so files must be read in arrival order.  Lines that arrive
    from then on don't count.  When the input has ended, ``close_open_days`` emits the rest.

    Each batch writes one small folder: the days it closed, and the open days with their
    counts so far, from which the next batch goes on.  A replayed batch overwrites its
    own folder, so nothing is lost or counted twice.
    """
    made: set[str] = set()

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.schema(_DAYS).parquet(_open_days(sink, batch_id - 1)) if batch_id else spark.createDataFrame([], _DAYS)
        known, latest = before.agg(F.max("clock")).first()[0], batch.agg(F.max("ingest_ts")).first()[0]
        clock = max(filter(None, (known, latest)), default=None)
        closes = F.date_add("log_day", close_after_days).cast("timestamp_ntz")
        recs = records.keyword_records(batch, FREQ, keep=("file_name", "ingest_ts")).withColumn("log_day", log_day("file_name"))
        on_time = recs.where((F.col("ingest_ts") < closes) & (F.lit(known).isNull() | (closes > F.lit(known))))
        counts = clients.keyword_counts(on_time, FREQ, by=("log_day",))
        days = clients.sum_counts(before.where("log_day is not null").select(*counts.columns).union(counts), ("log_day", "keyword"))
        # One more row keeps the clock when no day is open.
        rows = days.union(spark.createDataFrame([(None, None, 0)], days.schema)).select(
            "*", F.lit(clock).cast("timestamp_ntz").alias("clock"), F.coalesce(closes <= F.lit(clock), F.lit(False)).alias("is_closed"))
        rows.coalesce(1).write.mode("overwrite").partitionBy("is_closed").parquet(f"{sink}/batch_id={batch_id}")
        # The batch before has been committed, so what it began with isn't needed any more.
        made.add(_open_days(sink, batch_id))
        if _open_days(sink, batch_id - 2) in made:
            remove_folder(spark, _open_days(sink, batch_id - 2))

    return (lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .queryName("daily_keyword_counts_stream").start())


_DAYS = "log_day date, keyword string, n_records bigint, clock timestamp_ntz"


def _open_days(sink: str, batch_id: int) -> str:
    return f"{sink}/batch_id={batch_id}/is_closed=false"


def read_daily_keyword_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The counts of the days closed so far."""
    days = spark.read.schema(f"{_DAYS}, batch_id long, is_closed boolean").parquet(sink)
    return days.where("is_closed").select("log_day", "keyword", "n_records")


def close_open_days(spark: SparkSession, sink: str) -> None:
    """Emit the days still open, once no more input will come.  Doing so again changes nothing."""
    days = spark.read.schema(f"{_DAYS}, batch_id long, is_closed boolean").parquet(sink)
    last = days.where("batch_id >= 0").agg(F.max("batch_id")).first()[0]
    rest = days.where((F.col("batch_id") == last) & ~F.col("is_closed") & F.col("log_day").isNotNull())
    rest.select("log_day", "keyword", "n_records", "clock").coalesce(1).write.mode("overwrite").parquet(f"{sink}/batch_id=-1/is_closed=true")


def windowed_keyword_hits_stream(lines: DataFrame, sink: str, checkpoint: str, length: str,
                                 slide: str | None = None, delay: str = "2 days") -> StreamingQuery:
    """Keyword hits per arrival window of ingest_ts (tumbling, or sliding by ``slide``).

    Windows that end more than ``delay`` before the latest arrival seen are final:
    their state is dropped, and so are lines that come for them.  Files must
    therefore be read in arrival order, give or take ``delay``.
    """
    timed = arrival_time(lines).withWatermark("arrived", delay)
    recs = records.keyword_records(timed, FREQ, keep=("arrived",))
    win = F.window("arrived", length, slide) if slide else F.window("arrived", length)
    # Grouping by the window itself keeps the watermark on the key, so state
    # of finished windows is evicted.
    counts = clients.keyword_counts(recs.withColumn("window", win), FREQ, by=("window",))
    out = counts.select(_without_zone("window.start").alias("window_start"), "keyword", "n_records")
    return _start_changes(out, sink, checkpoint, f"keyword_hits_{length}_{slide}".replace(" ", ""),
                          lambda batch: batch, lambda changes: _latest(changes, ("window_start", "keyword")))


def read_windowed_keyword_hits(spark: SparkSession, sink: str) -> DataFrame:
    return _latest(_changes(spark, sink), ("window_start", "keyword"))


def malformed_quarantine_stream(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append every malformed keyword-matching record to a Parquet quarantine table."""
    visible = records.visible_lines(lines).select("file_name", "byte_offset", "line", "ingest_ts")
    recs = records.explode_records(visible)
    bad = records.find_malformed_records(records.extract_client_id(recs), FREQ)
    return (bad.select("file_name", "byte_offset", "record_index", "record", "ingest_ts")
            .writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).queryName("malformed_quarantine_stream").start())


def deduplicate_lines_stream(lines: DataFrame, sink: str, checkpoint: str, delay: str = "2 days") -> StreamingQuery:
    """Pass each (file_name, byte_offset) on once, to a Parquet table.

    Copies of a line share its ingest_ts, so the key includes it and the
    watermark bounds the state to keys seen within ``delay``.  Lines that come
    later than that after newer ones are dropped, so files must be read in arrival
    order, give or take ``delay``.
    """
    unique = (arrival_time(lines.select("file_name", "byte_offset", "line", "ingest_ts"))
              .withWatermark("arrived", delay)
              .dropDuplicates(["file_name", "byte_offset", "arrived"]))
    return (unique.drop("arrived").writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).queryName("deduplicate_lines_stream").start())
