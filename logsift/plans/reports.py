"""Reports over the landed tables: data quality, client analytics, estimates and models.

Each function takes a SparkSession and the folder of landed tables and returns
a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import any_hit, collector, host, log_day, start_time
from logsift.operators import analytics, clients, estimates, keyword_lists, models, quality, records, visits
from logsift.plans.jobs import EXC, FREQ, INC, job_records
from logsift.plans.workspace import new_folder
from logsift.sources import tables

# ------------------------------------------------------------------ quality


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, hidden ones included: lines, records, valid, malformed and bad-id hits."""
    return quality.file_quality_report(tables.access_lines(spark, folder), FREQ)


def invalid_client_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Why keyword-matching records lack a usable client id, by reason."""
    lines = records.visible_lines(tables.access_lines(spark, folder)).select("line")
    recs = records.explode_records(lines).where(any_hit("record_lc", FREQ))
    return quality.invalid_client_id_report(records.extract_client_id(recs))


def client_id_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Client ids seen in several letter-case spellings, with all their records."""
    lines = records.visible_lines(tables.access_lines(spark, folder)).select("line")
    valid = records.filter_valid_clients(records.extract_client_id(records.explode_records(lines, lower=False)))
    return quality.client_id_case_variants(valid)


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Files with lines but no manifest row ('unlisted'), or listed without lines ('empty')."""
    return quality.manifest_reconciliation(tables.access_lines(spark, folder), tables.log_files(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that arrived more than 24 hours after their log day ended."""
    return quality.late_files(tables.access_lines(spark, folder).select("file_name", "ingest_ts"))


def unmatchable_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword list entries or pieces that can never match, with the reason."""
    return keyword_lists.unmatchable_keywords(tables.keyword_lists(spark, folder))


def earlier_counts_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier output lines that fail to parse and stay out of any merge."""
    return quality.earlier_counts_quarantine(tables.earlier_counts(spark, folder))


def merge_earlier_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All-time totals per (client, keyword): valid earlier output plus the current count.

    Invalid earlier lines are written to a quarantine table beside the merged
    totals, which are written as a new table and returned.
    """
    earlier = tables.earlier_counts(spark, folder)
    out = output or new_folder(spark, "merge_earlier_counts")
    quality.earlier_counts_quarantine(earlier).write.parquet(f"{out}/quarantine")
    current = clients.keyword_counts(job_records(spark, folder, FREQ), FREQ)
    merged = clients.sum_counts(current.unionByName(quality.parse_earlier_counts(earlier)))
    merged.write.parquet(f"{out}/totals")
    return spark.read.parquet(f"{out}/totals")


# ---------------------------------------------------------------- analytics


def keyword_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword: distinct valid clients with a hit, and the records."""
    return analytics.keyword_reach(clients.keyword_counts(job_records(spark, folder, FREQ), FREQ))


def keyword_reach_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per log day and keyword: distinct valid clients with a hit."""
    recs = job_records(spark, folder, FREQ, keep=("file_name",)).withColumn("log_day", log_day("file_name"))
    counts = clients.keyword_counts(recs, FREQ, by=("log_day", "client_id"))
    return analytics.keyword_reach(counts, by=("log_day",)).select("log_day", "keyword", "n_clients")


def client_keyword_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per client: records per keyword, and records hitting any."""
    return analytics.client_keyword_profile(job_records(spark, folder, FREQ), FREQ)


def keyword_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword pair: clients who hit both, in the same or different records."""
    return analytics.keyword_cooccurrence(job_records(spark, folder, FREQ), FREQ)


def single_site_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients whose hits all fall on one keyword."""
    return analytics.single_site_clients(job_records(spark, folder, FREQ), FREQ)


def top_clients_per_keyword(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per keyword, the k clients with the most matching records."""
    counts = clients.keyword_counts(job_records(spark, folder, FREQ), FREQ)
    return analytics.top_clients_per_group(counts, "keyword", k)


def top_kept_clients(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k never-vetoed clients with most include hits: the campaign target list."""
    recs = job_records(spark, folder, [*INC, *EXC])
    kept = clients.keep_qualified_clients(clients.summarize_clients(recs, INC, EXC))
    return analytics.top_clients(kept, k)


def vetoed_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients removed by the veto, with include-hit and exclude-hit record counts."""
    return clients.vetoed_clients(job_records(spark, folder, [*INC, *EXC]), INC, EXC)


def collector_keyword_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector and keyword: matching records and the files holding them."""
    recs = job_records(spark, folder, FREQ, keep=("file_name",)).withColumn("collector", collector("file_name"))
    return analytics.collector_keyword_totals(recs, FREQ)


def keyword_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and keyword: first and last log day with a hit, and the number of such days."""
    recs = job_records(spark, folder, FREQ, keep=("file_name",)).withColumn("log_day", log_day("file_name"))
    return analytics.keyword_first_seen(recs, FREQ)


def client_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's visits: keyword-matching records without a pause of over half an hour."""
    recs = job_records(spark, folder, FREQ).withColumn("time", start_time("record"))
    return visits.client_visits(recs.where("time is not null"), FREQ)


def keyword_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword and first log day, how many of the day's new clients come back on each later day."""
    return visits.keyword_retention(job_records(spark, folder, FREQ, keep=("file_name",)).withColumn("log_day", log_day("file_name")), FREQ)


def audience_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword, the clients that are new, gone or still there since the latest earlier run."""
    earlier = tables.earlier_counts(spark, folder)
    latest = earlier.where(F.col("run_name") == earlier.select(F.max("run_name")).scalar())
    before = quality.parse_earlier_counts(latest).where(F.col("keyword").isin(*FREQ))
    return visits.audience_change(clients.keyword_counts(job_records(spark, folder, FREQ), FREQ), before)


def keyword_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword and web host, the records and clients, and whether the host's name explains the hits.

    Clients are counted from one row per host and client, so no task holds all
    clients of a common host.
    """
    recs = job_records(spark, folder, FREQ).withColumn("host", host("record_lc"))
    reach = analytics.keyword_reach(clients.keyword_counts(recs, FREQ, by=("host", "client_id")), by=("host",))
    return reach.select("keyword", "host", "n_records", "n_clients", F.col("host").contains(F.col("keyword")).alias("in_host"))


# ---------------------------------------------------------------- estimates


def approx_keyword_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword, the estimated distinct clients with a hit (HyperLogLog++, 1 % RSD)."""
    return estimates.approx_keyword_reach(job_records(spark, folder, FREQ), FREQ)


def approx_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per log day, the estimated distinct clients with any keyword hit."""
    recs = job_records(spark, folder, FREQ, keep=("file_name",)).withColumn("log_day", log_day("file_name"))
    return estimates.approx_reach_by(recs, FREQ, by=("log_day",))


def approx_top_clients(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Clients holding at least ``share`` of all keyword-matching records."""
    return estimates.heavy_clients(job_records(spark, folder, FREQ), share)


def approx_client_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword, approximate p50, p90 and p99 of per-client matching record counts."""
    counts = clients.keyword_counts(job_records(spark, folder, FREQ), FREQ)
    return estimates.count_quantiles(counts, (0.5, 0.9, 0.99))


def sampled_keyword_totals(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per keyword, record totals estimated from a Bernoulli sample of the landed rows."""
    sample = estimates.sample_rows(tables.access_lines(spark, folder), fraction, seed)
    totals = clients.keyword_totals(job_records(spark, folder, FREQ, lines=sample), FREQ)
    return totals.select("keyword", (F.col("n_records") / F.lit(fraction)).cast("double").alias("n_records_est"))


# ------------------------------------------------------------------- models


def veto_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of a veto from include-keyword activity, for every client with a hit.

    Trained on clients whose id ends in 0-9, A or B; every client is scored.
    """
    profile = models.include_profile(job_records(spark, folder, [*INC, *EXC]), INC, EXC)
    profile = _stage_small(spark, profile, "veto_propensity-profile")
    train = F.substring("client_id", -1, 1).rlike("^[0-9AB]$")
    return models.veto_propensity(profile, train)


def client_segments(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Segments of clients by keyword mix and volume (k-means)."""
    profile = analytics.client_keyword_profile(job_records(spark, folder, FREQ), FREQ)
    profile = _stage_small(spark, profile, "client_segments-profile")
    return models.client_segments(profile, FREQ, k=k)


def _stage_small(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a per-client table once so iterative model fitting does not re-read the logs."""
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
