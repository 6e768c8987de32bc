"""Web server access log reports, and a table of request totals updated by daily incremental loads."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping,
    lag,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    timestamp_diff,
    try_sum,
    when,
)

from tallyfit.catalog import command, query
from tallyfit.functions.columns import array_literal, evaluate_once
from tallyfit.functions.numbers import sum_of_totals, sum_or_zero
from tallyfit.operators.relational import top_n_per_group
from tallyfit.operators.sketches import estimate_distinct, estimate_quantiles
from tallyfit.runtime import scratch_path
from tallyfit.sources.access_log import (
    FIELDS,
    is_anonymous,
    is_error,
    filter_parsable_lines,
    parse_log_lines,
    parse_utc_timestamp,
)
from tallyfit.sources.files import require_paths_absent
from tallyfit.sources.tables import read_spread_table, write_table
from tallyfit.sources.text import read_lines
from tallyfit.sources.totals import TotalsSpec, TotalsTable

REQUEST_KEY = ("ip", "user_name", "request")
TOP_REQUESTS_PER_SITE = 10
SIZE_PERCENTILES = (50, 90, 99)
SESSION_GAP_MINUTES = 30

DAILY_TOTALS_SPEC = TotalsSpec(
    schema="ip string, user_name string, request string, n_requests bigint, total_bytes bigint, last_day date",
    keys=REQUEST_KEY,
    merges={"n_requests": F.sum, "total_bytes": sum_of_totals, "last_day": F.max},
)

_log = logging.getLogger(__name__)


def traffic() -> list[Column]:
    """Return the ``n_requests`` and ``total_bytes`` aggregates, treating a missing byte count as 0.

    A total that overflows 64 bits is null, so an extreme value affects only its own key and does not fail the job.
    """
    return [
        count("*").alias("n_requests"),
        try_sum(coalesce("n_bytes", lit(0))).alias("total_bytes"),
    ]


def with_request_key(lines: DataFrame) -> DataFrame:
    """Add ``n_bytes`` and the request key columns, which are all null for anonymous and unparsable lines."""
    parsed_df = parse_log_lines(lines, [*REQUEST_KEY, "n_bytes"])
    return parsed_df.withColumns(
        {name: when(~is_anonymous(), col(name)) for name in REQUEST_KEY}
    )


def request_totals(lines: DataFrame) -> DataFrame:
    """Count requests and sum bytes per client IP, user and request."""
    return with_request_key(lines).groupBy(*REQUEST_KEY).agg(*traffic())


def build_client_profiles(lines: DataFrame) -> DataFrame:
    """Aggregate traffic, distinct requests, errors, and first and last seen times per client IP.

    Distinct requests are counted by grouping on IP and request first, which reduces skew from high-volume clients.
    """
    parsed_df = filter_parsable_lines(
        lines, ["ip", "time_text", "request", "status", "n_bytes"]
    )
    n_requests, total_bytes = traffic()
    return (
        parsed_df.withColumn("time", parse_utc_timestamp())
        .groupBy("ip")
        .agg(
            n_requests,
            count_distinct("request").alias("n_distinct_requests"),
            total_bytes,
            count_if(is_error()).alias("n_errors"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )


def sessions(lines: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessionize log lines per IP and user, starting a new session after a gap longer than ``gap_minutes``.

    Events are ordered by time and line ID. A time bucket of ``gap_minutes`` cannot span two sessions, so events
    are pre-aggregated per bucket. Only one row per bucket then needs sorting, even for high-volume visitors.
    """
    if gap_minutes < 1:
        raise ValueError(f"the gap must be at least a minute, got {gap_minutes}")
    visitor_key = ("ip", "user_name")
    parsed_df = filter_parsable_lines(
        lines, [*visitor_key, "time_text", "request", "n_bytes"]
    )
    events_df = parsed_df.withColumn(
        "time", evaluate_once(parse_utc_timestamp())
    ).dropna(subset=["time"])
    minute_offset = timestamp_diff(
        "MINUTE", lit("0001-01-01").cast("timestamp_ntz"), "time"
    )
    event = struct("time", "line_id", "request")
    time_buckets_df = events_df.groupBy(
        *visitor_key, floor(minute_offset / gap_minutes).alias("stretch")
    ).agg(F.min(event).alias("first"), F.max(event).alias("last"), *traffic())

    visitor_window = Window.partitionBy(*visitor_key).orderBy("stretch")
    idle_seconds = timestamp_diff(
        "SECOND", lag("last.time").over(visitor_window), "first.time"
    )
    sessionized_df = time_buckets_df.withColumn(
        "is_after_gap", idle_seconds > 60 * gap_minutes
    )
    sessionized_df = sessionized_df.withColumn(
        "session", count_if("is_after_gap").over(visitor_window)
    )
    sessions_df = sessionized_df.groupBy(*visitor_key, "session").agg(
        F.min("first.time").alias("session_start"),
        F.max("last.time").alias("session_end"),
        min_by("first.request", "stretch").alias("first_request"),
        max_by("last.request", "stretch").alias("last_request"),
        *_traffic_merge_exprs(),
    )
    return sessions_df.drop("session")


def _traffic_merge_exprs() -> list[Column]:
    return [
        F.sum("n_requests").alias("n_requests"),
        sum_of_totals("total_bytes").alias("total_bytes"),
    ]


def upsert_daily_totals(lines: DataFrame, table_path: str) -> None:
    """Upsert the request totals of a batch that contains all lines for each of its ``log_day`` values.

    Loaded days are committed together with their totals and skipped if seen again. Loads are therefore
    idempotent: one can be retried after an interruption, or overlap an earlier one, without double counting.
    """
    table = TotalsTable(lines.sparkSession, table_path, DAILY_TOTALS_SPEC)
    merged_days = table.progress.get("days", [])
    batch_days = {
        row["log_day"].isoformat(): row["log_day"]
        for row in lines.select("log_day").distinct().collect()
    }
    new_days = batch_days.keys() - set(merged_days)
    if skipped_days := sorted(batch_days.keys() - new_days):
        _log.warning(
            "passed over the days that %s already holds: %s",
            table_path,
            ", ".join(skipped_days),
        )
    if new_days:
        keyed_df = with_request_key(
            lines.filter(col("log_day").isin([batch_days[day] for day in new_days]))
        )
        totals_df = keyed_df.groupBy(*REQUEST_KEY).agg(
            *traffic(), F.max("log_day").alias("last_day")
        )
        table.upsert(totals_df, {"days": sorted([*merged_days, *new_days])})


def read_daily_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the totals written by :func:`upsert_daily_totals`, including the latest day for each key."""
    return TotalsTable(spark, table_path, DAILY_TOTALS_SPEC).read()


@command
def summarize_log_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Count requests and sum bytes per client IP, user and request in raw log files."""
    return request_totals(read_lines(spark, input_path))


@command
def merge_log_files(
    spark: SparkSession, input_path: str, day: str, table_path: str
) -> DataFrame:
    """Merge all log files for one day (YYYY-MM-DD) into the request totals table, unless that day is already loaded."""
    lines = read_lines(spark, input_path).withColumn(
        "log_day", lit(date.fromisoformat(day))
    )
    upsert_daily_totals(lines, table_path)
    return read_daily_totals(spark, table_path)


@command
def find_log_sessions(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Sessionize raw log files into a Parquet table, ending a session when inactivity exceeds the gap."""
    require_paths_absent(spark, output_path)
    return write_table(
        sessions(read_lines(spark, input_path), gap_minutes), output_path
    )


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``access_log`` table."""
    return read_spread_table(spark, data_dir, "access_log")


@query
def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into nine typed fields, flagging unparsable and anonymous lines."""
    parsed_df = parse_log_lines(read_access_log(spark, data_dir))
    return parsed_df.select(
        "line_id", "parsable", is_anonymous().alias("anonymous"), *FIELDS
    )


@query
def access_log_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grouping key of each log line: IP, user and request, or three nulls."""
    return with_request_key(read_access_log(spark, data_dir)).select(
        "line_id", *REQUEST_KEY
    )


@query
def access_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and sum bytes per IP, user and request; anonymous and unparsable lines share a null key."""
    return request_totals(read_access_log(spark, data_dir))


@query
def access_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the totals of known users from request (depth 3) to user, IP and grand total (depth 0)."""
    known_df = filter_parsable_lines(
        read_access_log(spark, data_dir), [*REQUEST_KEY, "n_bytes"]
    ).filter(~is_anonymous())
    depth = sum(1 - grouping(name) for name in REQUEST_KEY).alias("depth")
    rollup_df = (
        known_df.groupBy(*REQUEST_KEY)
        .agg(*traffic())
        .rollup(*REQUEST_KEY)
        .agg(depth, *_traffic_merge_exprs())
    )
    return rollup_df.select("depth", *REQUEST_KEY, "n_requests", "total_bytes")


@query
def access_log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sessions of each IP and user, with their start and end times, traffic, and first and last request."""
    return write_table(
        sessions(read_access_log(spark, data_dir)), scratch_path(spark, "sessions")
    )


@query
def access_log_top_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten requests by total bytes for each site."""
    parsed_df = filter_parsable_lines(
        read_access_log(spark, data_dir), ["request", "n_bytes"]
    )
    totals_df = parsed_df.groupBy("site", "request").agg(*traffic())
    top_df = top_n_per_group(
        totals_df, ["site"], [desc("total_bytes"), "request"], TOP_REQUESTS_PER_SITE
    )
    return top_df.select("site", "pos", "request", "n_requests", "total_bytes")


@query
def access_log_client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each client IP: requests, distinct requests, bytes, errors, first and last time seen."""
    return build_client_profiles(read_access_log(spark, data_dir))


@query
def validate_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparsable, anonymous, incomplete, late-arriving and duplicate lines in each site's daily file."""
    deduped_df = (
        read_access_log(spark, data_dir)
        .groupBy("site", "log_day", "line")
        .agg(count("*").alias("copies"))
    )
    parsed_df = parse_log_lines(
        deduped_df, ["user_name", "time_text", "n_bytes"]
    ).withColumn("time", parse_utc_timestamp())
    is_parsable = col("parsable")
    event_time = col("time")
    checks = {
        "n_unparsable": ~is_parsable,
        "n_anonymous": is_anonymous(),
        "n_no_bytes": is_parsable & col("n_bytes").isNull(),
        "n_bad_time": is_parsable & event_time.isNull(),
        "n_late": event_time.cast("date") < col("log_day"),
    }
    return parsed_df.groupBy("site", "log_day").agg(
        F.sum("copies").alias("n_lines"),
        *(
            sum_or_zero(when(condition, col("copies"))).alias(name)
            for name, condition in checks.items()
        ),
        F.sum(col("copies") - 1).alias("n_repeats"),
    )


@query
def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IP and request counts per site, plus a grand total row with a null site."""
    parsed_df = filter_parsable_lines(
        read_access_log(spark, data_dir), ["ip", "request"]
    )
    return estimate_distinct(parsed_df, "site", ["ip", "request"]).toDF(
        "site", "n_lines", "approx_ips", "approx_requests"
    )


@query
def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each site's response sizes."""
    sizes_df = parse_log_lines(read_access_log(spark, data_dir), ["n_bytes"])
    quantiles_df = estimate_quantiles(
        sizes_df, ["site"], "n_bytes", [pct / 100 for pct in SIZE_PERCENTILES]
    )
    bytes_by_percentile = map_from_arrays(
        array_literal(SIZE_PERCENTILES, "int"), "quantiles"
    )
    exploded_df = quantiles_df.select(
        "site", "n_rows", explode(bytes_by_percentile).alias("pct", "approx_bytes")
    )
    return exploded_df.select(
        "site", "pct", col("n_rows").alias("n_values"), "approx_bytes"
    )
