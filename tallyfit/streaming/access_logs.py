"""Streaming jobs that build request totals, hourly totals and a typed event table from web server logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, hour, when
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.catalog import command, query
from tallyfit.functions.columns import evaluate_once
from tallyfit.functions.numbers import sum_of_totals
from tallyfit.plans.access_logs import REQUEST_KEY, request_totals, traffic
from tallyfit.sources.access_log import is_error, parse_log_lines, parse_utc_timestamp
from tallyfit.sources.tables import read_table
from tallyfit.sources.text import read_line_stream
from tallyfit.sources.totals import TotalsSpec
from tallyfit.streaming.replay import (
    StreamingJob,
    batch_by_day,
    replay,
    run_available_now,
)
from tallyfit.streaming.sinks import (
    append_rows,
    read_appended,
    get_totals_table,
    upsert_totals,
)

REQUEST_TOTALS_SPEC = TotalsSpec(
    schema="ip string, user_name string, request string, n_requests bigint, total_bytes bigint",
    keys=REQUEST_KEY,
    merges={"n_requests": F.sum, "total_bytes": sum_of_totals},
)
HOURLY_TOTALS_SPEC = TotalsSpec(
    schema="site string, hour_start timestamp_ntz, n_requests bigint, n_errors bigint, total_bytes bigint",
    keys=["site", "hour_start"],
    merges={"n_requests": F.sum, "n_errors": F.sum, "total_bytes": sum_of_totals},
)

_ACCEPTED = "accepted"
_EVENT_FIELDS = ("ip", "user_name", "request", "status", "n_bytes")
_INGESTED_SCHEMA = (
    "line_id bigint, site string, event_day date, event_time timestamp_ntz, ip string, user_name string, "
    "request string, status int, n_bytes bigint, line string, outcome string"
)


def hourly_totals(lines: DataFrame) -> DataFrame:
    """Aggregate requests, errors and bytes by site and event-time hour (UTC)."""
    parsed_df = parse_log_lines(lines, ["time_text", "status", "n_bytes"])
    events_df = parsed_df.withColumn(
        "time", evaluate_once(parse_utc_timestamp())
    ).dropna(subset=["time"])
    midnight = col("time").cast("date").cast("timestamp_ntz")
    hour_start = midnight + hour("time") * expr("INTERVAL '1' HOUR")
    n_requests, total_bytes = traffic()
    return events_df.groupBy("site", hour_start.alias("hour_start")).agg(
        n_requests, count_if(is_error()).alias("n_errors"), total_bytes
    )


def keep_request_totals(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert each micro-batch's request and byte counts into the totals by IP address, user and request."""
    return upsert_totals(lines, folder, REQUEST_TOTALS_SPEC, request_totals)


def keep_hourly_totals(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert the :func:`hourly_totals` of each micro-batch. Late data updates its hour regardless of age."""
    return upsert_totals(lines, folder, HOURLY_TOTALS_SPEC, hourly_totals)


def ingest_events(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Append lines with a valid timestamp as events partitioned by day, and quarantine the rest with a reason.

    Events and quarantined lines are partitions of the same table, so each line is parsed once and a single
    commit writes it to exactly one of the two.
    """
    parsed_df = parse_log_lines(lines, ["time_text", *_EVENT_FIELDS]).withColumn(
        "event_time", parse_utc_timestamp()
    )
    is_accepted = col("event_time").isNotNull()
    output_df = parsed_df.select(
        "line_id",
        "site",
        col("event_time").cast("date").alias("event_day"),
        "event_time",
        *_EVENT_FIELDS,
        when(~is_accepted, col("line")).alias("line"),
        when(is_accepted, _ACCEPTED)
        .when(col("parsable"), "bad_time")
        .otherwise("unparsable")
        .alias("outcome"),
    )
    partition_cols = ["outcome", "event_day"]
    return append_rows(
        output_df.hint("rebalance", *partition_cols),
        folder,
        partition_by=partition_cols,
    )


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events accepted by :func:`ingest_events`."""
    ingested_df = read_appended(spark, folder, _INGESTED_SCHEMA)
    return ingested_df.filter(col("outcome") == _ACCEPTED).drop("line", "outcome")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined by :func:`ingest_events`, with their ``reason``: unparsable or bad_time."""
    quarantined_df = read_appended(spark, folder, _INGESTED_SCHEMA).filter(
        col("outcome") != _ACCEPTED
    )
    return quarantined_df.select(
        "line_id", "site", "line", col("outcome").alias("reason")
    )


@command
def follow_log_files(spark: SparkSession, input_path: str, folder: str) -> DataFrame:
    """Process the log files added since the last run and return the updated request totals."""
    run_available_now(keep_request_totals(read_line_stream(spark, input_path), folder))
    return get_totals_table(spark, folder, REQUEST_TOTALS_SPEC).read()


def _replay_log(spark: SparkSession, data_dir: str, job: StreamingJob) -> str:
    log_df = read_table(spark, data_dir, "access_log")
    return replay(log_df, batch_by_day(log_df, "log_day"), job)


@query
def stream_access_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``access_log`` into a totals table keyed by IP address, user and request, and return it."""
    return get_totals_table(
        spark, _replay_log(spark, data_dir, keep_request_totals), REQUEST_TOTALS_SPEC
    ).read()


@query
def stream_access_log_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``access_log`` in date order into a totals table keyed by site and event-time hour, and return it."""
    return get_totals_table(
        spark, _replay_log(spark, data_dir, keep_hourly_totals), HOURLY_TOTALS_SPEC
    ).read()


@query
def stream_access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``access_log`` into a typed table partitioned by day, quarantining bad lines, and return the events."""
    return read_events(spark, _replay_log(spark, data_dir, ingest_events))
