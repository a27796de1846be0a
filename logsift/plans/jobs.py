"""End-to-end batch jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding ``access_lines.parquet``
(and the other tables it reads) and returns its result as a DataFrame.  Jobs
that publish text or tables write them under the shared work folder (see
``logsift.plans.workspace``) and return what they wrote, read back.

The two original jobs are ``keyword_frequency`` and ``find_and_exclude``; the
rest are their variants and the steps inside them, exposed on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from logsift.functions import (
    EXCLUDE_KEYWORDS,
    FREQUENCY_KEYWORDS,
    INCLUDE_KEYWORDS,
    any_hit,
    distinct_in_order,
    hit,
    log_day,
)
from logsift.functions.patterns import VALID_SECOND_FIELD_PATTERN
from logsift.operators import clients, keywords, records
from logsift.operators.keyword_lists import keyword_pieces, usable_pieces
from logsift.operators.keyword_table import label_records
from logsift.plans.workspace import new_folder
from logsift.sources import tables, text_io

FREQ = FREQUENCY_KEYWORDS
INC = INCLUDE_KEYWORDS
EXC = EXCLUDE_KEYWORDS


class MalformedRecordError(ValueError):
    """A record hits a keyword but has no second field, and the job runs in strict mode."""


def job_records(spark: SparkSession, folder: str, kws: Sequence[str], keep: Sequence[str] = (),
                strict: bool = False, lines: DataFrame | None = None) -> DataFrame:
    """Records of visible lines that hit one of ``kws`` and carry a valid client id."""
    src = tables.access_lines(spark, folder) if lines is None else lines
    return records.keyword_records(src, kws, keep=keep, fail_on_malformed=strict)


def valid_records(spark: SparkSession, folder: str, keep: Sequence[str] = ("file_name", "byte_offset"), lower: bool = True) -> DataFrame:
    """Every record of visible lines with a valid client id, hit or not."""
    lines = records.visible_lines(tables.access_lines(spark, folder)).select(*keep, "line")
    return records.filter_valid_clients(records.extract_client_id(records.explode_records(lines, lower=lower)))


def _stage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back, cutting its lineage."""
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- the two jobs

def keyword_frequency(spark: SparkSession, folder: str, kws: Sequence[str] = FREQ,
                      output: str | None = None) -> DataFrame:
    """Count, per valid client and keyword, the records containing it; write sorted text.

    One scan, one aggregation shuffle (combined map-side) and a range sort of
    the aggregated rows for the ordered text output.  Malformed records are
    skipped.  Returns the written result, parsed back.
    """
    kws = keyword_pieces("frequency", kws)
    counts = clients.keyword_counts(job_records(spark, folder, kws), kws)
    out = output or new_folder(spark, "keyword_frequency")
    text_io.write_keyword_counts(counts, out)
    return text_io.read_keyword_counts(spark, out)


def find_and_exclude(spark: SparkSession, folder: str, include: Sequence[str] = INC,
                     exclude: Sequence[str] = EXC, output: str | None = None) -> DataFrame:
    """Per client never vetoed, the records hitting any include keyword; write sorted text.

    The veto is global: the aggregation buffer carries a boolean OR, so partial
    aggregation can never lose it, whatever the file layout.
    """
    include, exclude = keyword_pieces("include", include), keyword_pieces("exclude", exclude)
    recs = job_records(spark, folder, [*include, *exclude])
    kept = clients.keep_qualified_clients(clients.summarize_clients(recs, include, exclude))
    out = output or new_folder(spark, "find_and_exclude")
    text_io.write_client_counts(kept, out)
    return text_io.read_client_counts(spark, out)


def _strict(run, spark: SparkSession, name: str):
    """Run a strict job: the aggregate is staged first, so a malformed record fails it before any output."""
    try:
        return run()
    except PySparkException as exc:
        text = str(exc)
        if "malformed record: " in text:
            detail = text.split("malformed record: ", 1)[1].split("\n", 1)[0].split(" SQLSTATE", 1)[0]
            raise MalformedRecordError(f"{name}: malformed record: {detail}") from None
        raise


def keyword_frequency_strict(spark: SparkSession, folder: str, kws: Sequence[str] = FREQ,
                             output: str | None = None) -> DataFrame:
    """The frequency job that fails, writing nothing, on a malformed matching record."""
    kws = keyword_pieces("frequency", kws)
    def run():
        counts = clients.keyword_counts(job_records(spark, folder, kws, strict=True), kws)
        staged = _stage(counts, spark, "keyword_frequency_strict-counts")
        out = output or new_folder(spark, "keyword_frequency_strict")
        text_io.write_keyword_counts(staged, out)
        return text_io.read_keyword_counts(spark, out)
    return _strict(run, spark, "keyword_frequency_strict")


def find_and_exclude_strict(spark: SparkSession, folder: str, include: Sequence[str] = INC,
                            exclude: Sequence[str] = EXC, output: str | None = None) -> DataFrame:
    """The exclusion job that fails, writing nothing, on a malformed record hitting either list."""
    include, exclude = keyword_pieces("include", include), keyword_pieces("exclude", exclude)
    def run():
        recs = job_records(spark, folder, [*include, *exclude], strict=True)
        kept = clients.keep_qualified_clients(clients.summarize_clients(recs, include, exclude))
        staged = _stage(kept, spark, "find_and_exclude_strict-kept")
        out = output or new_folder(spark, "find_and_exclude_strict")
        text_io.write_client_counts(staged, out)
        return text_io.read_client_counts(spark, out)
    return _strict(run, spark, "find_and_exclude_strict")


# ------------------------------------------------------- keyword lists as data

def _client_records(spark: SparkSession, folder: str) -> DataFrame:
    """client_id and lower-cased text of every visible record with a valid client id."""
    lines = records.visible_lines(tables.access_lines(spark, folder)).select("line")
    found = records.explode_records(lines)
    client = F.regexp_extract("record", VALID_SECOND_FIELD_PATTERN, 1)
    return found.where(F.col("record").rlike(VALID_SECOND_FIELD_PATTERN)).select(client.alias("client_id"), "record_lc")


def _frequency_by_pieces(spark: SparkSession, folder: str, pieces: DataFrame) -> DataFrame:
    """Records per list, client and keyword; each keyword counts as often as its list holds it."""
    pieces = pieces.where("role = 'frequency'")
    labelled = label_records(_client_records(spark, folder), pieces.select("keyword", F.col("keyword").alias("label")))
    counts = labelled.groupBy("client_id", F.col("label").alias("keyword")).agg(F.count("*").alias("n"))
    return counts.join(pieces, "keyword").select(
        "list_name", "client_id", "keyword", (F.col("n") * F.col("n_times")).alias("n_records"))


def _exclusion_by_pieces(spark: SparkSession, folder: str, pieces: DataFrame) -> DataFrame:
    """The exclusion per list: a record counts and vetoes once, however many keywords it contains."""
    pieces = pieces.where("role in ('include', 'exclude')")
    labelled = label_records(_client_records(spark, folder), pieces.select("keyword", F.concat_ws(" ", "role", "list_name").alias("label")))
    is_include = F.col("label").startswith("include ")
    summary = labelled.groupBy(F.substring("label", 9, 1 << 30).alias("list_name"), "client_id").agg(
        F.count_if(is_include).alias("n_records"), F.bool_or(~is_include).alias("is_vetoed"))
    return clients.keep_qualified_clients(summary, by=("list_name",))


def _catalog_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword table as one list; its entries are identified by keyword_id."""
    catalog = tables.read_table(spark, folder, "keyword_catalog")
    return usable_pieces(catalog.select(F.lit("catalog").alias("list_name"), "role", F.col("keyword_id").alias("position"), "keyword"))


def keyword_frequency_by_list(spark: SparkSession, folder: str) -> DataFrame:
    """The frequency count for every named list in ``keyword_lists``, in one scan."""
    return _frequency_by_pieces(spark, folder, usable_pieces(tables.keyword_lists(spark, folder)))


def find_and_exclude_by_list(spark: SparkSession, folder: str) -> DataFrame:
    """The exclusion job for every named list in ``keyword_lists``, in one scan.

    A list without include keywords yields no rows.
    """
    return _exclusion_by_pieces(spark, folder, usable_pieces(tables.keyword_lists(spark, folder)))


def keyword_frequency_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """The frequency count with all 'frequency' keywords of a table of thousands."""
    return _frequency_by_pieces(spark, folder, _catalog_pieces(spark, folder)).drop("list_name")


def find_and_exclude_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """The exclusion job with all include and exclude keywords of a table of thousands."""
    return _exclusion_by_pieces(spark, folder, _catalog_pieces(spark, folder)).drop("list_name")


def scan_text_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of raw log files kept byte for byte in ``raw_logs``."""
    return text_io.lines_of_files(tables.read_table(spark, folder, "raw_logs"))


# ------------------------------------------------- steps, exposed on their own

def parse_records_table(spark: SparkSession, folder: str, kws: Sequence[str] = FREQ,
                        output: str | None = None) -> DataFrame:
    """Stage every parsed record as a Parquet table for later jobs; return the table."""
    out = output or new_folder(spark, "parse_records")
    records.parse_records(tables.access_lines(spark, folder), kws).write.parquet(out)
    return spark.read.parquet(out)


def summarize_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Per client with any include or exclude hit: include-hit records and the veto flag."""
    return clients.summarize_clients(job_records(spark, folder, [*INC, *EXC]), INC, EXC)


def keep_qualified_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The HAVING step of the exclusion job: positive count and no veto."""
    return clients.keep_qualified_clients(summarize_clients(spark, folder))


def filter_included_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid-client record containing any include keyword, once."""
    recs = job_records(spark, folder, INC, keep=("file_name", "byte_offset"))
    return keywords.filter_included_records(recs, INC).select("file_name", "byte_offset", "record_index", "client_id")


def flag_excluded_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid-client record, flagged by whether it holds an exclude keyword."""
    return keywords.flag_excluded_records(valid_records(spark, folder), EXC).select(
        "file_name", "byte_offset", "record_index", "client_id", "is_excluded")


def find_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a keyword hit but no second field: the ones that crashed the original jobs."""
    lines = records.visible_lines(tables.access_lines(spark, folder)).select("file_name", "byte_offset", "line")
    recs = records.explode_records(lines).where(any_hit("record_lc", FREQ))
    return records.find_malformed_records(records.extract_client_id(recs), FREQ).select(
        "file_name", "byte_offset", "record_index", "record")


def exclude_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a valid client that never hit an exclude keyword.

    The narrow parsed records are staged once and read twice (for the vetoed
    set and for the anti join) instead of parsing the raw text twice.
    """
    staged = _stage(keywords.flag_excluded_records(valid_records(spark, folder), EXC)
                    .select("file_name", "byte_offset", "record_index", "client_id", "is_excluded"),
                    spark, "exclude_clients-records")
    vetoed = staged.where("is_excluded").select("client_id").distinct()
    return clients.exclude_clients(staged, vetoed).select("file_name", "byte_offset", "record_index", "client_id")


def keyword_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword, the valid-client records containing it across all clients."""
    return clients.keyword_totals(job_records(spark, folder, FREQ), FREQ)


def scoped_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Exclusion where a veto cancels include hits only within the same file."""
    recs = job_records(spark, folder, [*INC, *EXC], keep=("file_name",))
    return clients.scoped_exclusion(recs, INC, EXC, scope=("file_name",)).select("client_id", "n_records")


def scoped_exclusion_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exclusion where a veto cancels include hits only on the same log day."""
    recs = job_records(spark, folder, [*INC, *EXC], keep=("file_name",)).withColumn("log_day", log_day("file_name"))
    return clients.scoped_exclusion(recs, INC, EXC, scope=("log_day",)).select(
        "client_id", "n_records", F.col("n_scopes").alias("n_days"))


def mark_records(spark: SparkSession, folder: str) -> DataFrame:
    """Mark 1 per include hit and 0 per veto, two rows for a record with both."""
    recs = job_records(spark, folder, [*INC, *EXC], keep=("file_name", "byte_offset"))
    return keywords.mark_records(recs, INC, EXC).select(
        "file_name", "byte_offset", "record_index", "client_id", F.col("mark").cast("int"))


def keyword_frequency_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The frequency count per log day (the day of the file, not of times inside records)."""
    recs = job_records(spark, folder, FREQ, keep=("file_name",)).withColumn("log_day", log_day("file_name"))
    return clients.keyword_counts(recs, FREQ, by=("log_day", "client_id"))


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The frequency result ordered as its text output: client id bytes, then keyword."""
    counts = clients.keyword_counts(job_records(spark, folder, FREQ), FREQ)
    return counts.orderBy("client_id", "keyword")


def tag_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid-client record and frequency keyword it contains."""
    recs = job_records(spark, folder, FREQ, keep=("file_name", "byte_offset"))
    return keywords.tag_keywords(recs, FREQ).select("file_name", "byte_offset", "record_index", "client_id", "keyword")


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the visible lines."""
    lines = records.visible_lines(tables.access_lines(spark, folder)).select("file_name", "byte_offset", "line")
    return records.explode_records(lines, lower=False).select("file_name", "byte_offset", "record_index", "record")


def extract_client_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's second field (null under two fields), not validated."""
    lines = records.visible_lines(tables.access_lines(spark, folder)).select("file_name", "byte_offset", "line")
    return records.extract_client_id(records.explode_records(lines, lower=False)).select(
        "file_name", "byte_offset", "record_index", "client_id")


def filter_valid_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Every record whose client id is 32 ASCII letters or digits."""
    return valid_records(spark, folder, lower=False).select("file_name", "byte_offset", "record_index", "client_id")


def sum_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The frequency result assembled from per-day partial counts: partial sums merge exactly."""
    return clients.sum_counts(keyword_frequency_by_day(spark, folder))


def write_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the frequency text output, as written."""
    out = new_folder(spark, "write_keyword_counts")
    text_io.write_keyword_counts(clients.keyword_counts(job_records(spark, folder, FREQ), FREQ), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def write_client_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the exclusion text output, as written."""
    out = new_folder(spark, "write_client_counts")
    text_io.write_client_counts(keep_qualified_clients(spark, folder), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


# -------------------------------------------------------------- deduplication

def deduplicate_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per (file_name, byte_offset), all files, stored as a table.

    Rows sharing a key are copies in every column, so distinct() finds them with
    a hash aggregate and drops those within a task before the shuffle.
    """
    out = output or new_folder(spark, "deduplicate_lines")
    (tables.access_lines(spark, folder)
     .select("file_name", "byte_offset", "line", "ingest_ts")
     .distinct()
     .write.parquet(out))
    return spark.read.parquet(out)


def _distinct_hits(recs: DataFrame, flags: dict[str, object]) -> DataFrame:
    """Narrow per-record hit flags, one copy per (file_name, byte_offset, record_index).

    Only matching records are shuffled, as ids and booleans, never the text.
    """
    slim = recs.select("file_name", "byte_offset", "record_index", "client_id",
                       *[c.alias(n) for n, c in flags.items()])
    return slim.dropDuplicates(["file_name", "byte_offset", "record_index"])


def keyword_frequency_deduplicated(spark: SparkSession, folder: str, kws: Sequence[str] = FREQ) -> DataFrame:
    """The frequency job counting each landed line once."""
    kws = keyword_pieces("frequency", kws)
    distinct_kws = distinct_in_order(kws)
    recs = job_records(spark, folder, kws, keep=("file_name", "byte_offset"))
    hits = _distinct_hits(recs, {f"_h{i}": hit("record_lc", k) for i, k in enumerate(distinct_kws)})
    wide = hits.groupBy("client_id").agg(*[F.count_if(f"_h{i}").alias(f"_n{i}") for i in range(len(distinct_kws))])
    cells = [((k,), F.col(f"_n{i}") * list(kws).count(k)) for i, k in enumerate(distinct_kws)]
    return clients.unpivot_counts(wide, ("client_id",), cells, ("keyword",))


def find_and_exclude_deduplicated(spark: SparkSession, folder: str, include: Sequence[str] = INC,
                                  exclude: Sequence[str] = EXC) -> DataFrame:
    """The exclusion job counting each landed line once."""
    include, exclude = keyword_pieces("include", include), keyword_pieces("exclude", exclude)
    recs = job_records(spark, folder, [*include, *exclude], keep=("file_name", "byte_offset"))
    hits = _distinct_hits(recs, {"inc": any_hit("record_lc", include), "exc": any_hit("record_lc", exclude)})
    summary = hits.groupBy("client_id").agg(F.count_if("inc").alias("n_records"), F.bool_or("exc").alias("is_vetoed"))
    return clients.keep_qualified_clients(summary)


# -------------------------------------------------------------- time windows

def find_and_exclude_window(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """The exclusion job over the last ``days`` log days present, for hits and vetoes alike.

    The latest day is a scalar subquery over the file names (one narrow
    column), applied as a filter before any record is parsed.
    """
    lines = records.visible_lines(tables.access_lines(spark, folder)).withColumn("log_day", log_day("file_name"))
    latest = lines.select(F.max("log_day")).scalar()
    window = lines.where((F.col("log_day") > F.date_sub(latest, days)) & (F.col("log_day") <= latest))
    recs = job_records(spark, folder, [*INC, *EXC], lines=window)
    return clients.keep_qualified_clients(clients.summarize_clients(recs, INC, EXC))


# ------------------------------------------------------ raw text in, text out

def keyword_frequency_text(spark: SparkSession, input_path: str, output: str,
                           kws: Sequence[str] = FREQ, strict: bool = False) -> None:
    """The frequency job from raw text logs (a file, folder or glob) to a new text folder."""
    kws = keyword_pieces("frequency", kws)
    def run():
        lines = text_io.scan_text_logs(spark, input_path)
        counts = clients.keyword_counts(records.keyword_records(lines, kws, fail_on_malformed=strict), kws)
        if strict:
            counts = _stage(counts, spark, "keyword_frequency_text-counts")
        text_io.write_keyword_counts(counts, output)
    _strict(run, spark, "keyword_frequency_text")


def find_and_exclude_text(spark: SparkSession, input_path: str, output: str, include: Sequence[str] = INC,
                          exclude: Sequence[str] = EXC, strict: bool = False) -> None:
    """The exclusion job from raw text logs (a file, folder or glob) to a new text folder."""
    include, exclude = keyword_pieces("include", include), keyword_pieces("exclude", exclude)
    def run():
        lines = text_io.scan_text_logs(spark, input_path)
        recs = records.keyword_records(lines, [*include, *exclude], fail_on_malformed=strict)
        kept = clients.keep_qualified_clients(clients.summarize_clients(recs, include, exclude))
        if strict:
            kept = _stage(kept, spark, "find_and_exclude_text-kept")
        text_io.write_client_counts(kept, output)
    _strict(run, spark, "find_and_exclude_text")
