"""Parsing of web server access logs in Combined Log Format into typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    expr,
    get,
    lit,
    regexp_replace,
    size,
    split,
    try_make_timestamp_ntz,
    when,
)

from tallyfit.functions.columns import ColumnOrName, as_column, evaluate_once

# Matches the start of a Combined Log Format line, with one capture group per field. Trailing text is ignored.
LINE_PATTERN = r'^([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] "(.+?)" (\d{3}) ([\d-]+) "([^"]+)" "([^"]+)"'
FIELDS = (
    "ip",
    "ident",
    "user_name",
    "time_text",
    "request",
    "status",
    "n_bytes",
    "referer",
    "agent",
)
# User name for unauthenticated requests. The quotes are part of the value; an unquoted dash is a regular user.
ANONYMOUS_USER = '"-"'

_FIELD_TYPES = {"status": "int", "n_bytes": "bigint"}
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_TIME_PATTERN = (
    r"\A\d\d/\w{3}/(?!0000)\d{4}:\d\d:\d\d:[0-5]\d [+-](?:(?:0\d|1[0-7])[0-5]\d|1800)\z"
)


def parse_log_lines(lines: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add a ``parsable`` flag and the requested ``fields`` to a batch or streaming DataFrame with a ``line`` column.

    Malformed lines never fail the job: their fields are null, as is ``n_bytes`` when it is not a valid
    64-bit integer. The regex is matched once per line regardless of the number of fields, by replacing the
    line with its capture groups delimited by newlines, which cannot occur within a line.
    """
    replacement = "".join(f"\n${FIELDS.index(name) + 1}" for name in fields)
    delimited_groups = regexp_replace("line", LINE_PATTERN + "(?s:.*)", replacement)
    typed_columns = {
        name: get("groups", index).try_cast(_FIELD_TYPES.get(name, "string"))
        for index, name in enumerate(fields, start=1)
    }
    groups_df = lines.withColumn("groups", evaluate_once(split(delimited_groups, "\n")))
    return groups_df.withColumns(
        {"parsable": size("groups") > 1, **typed_columns}
    ).drop("groups")


def filter_parsable_lines(
    lines: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Parse the requested fields with :func:`parse_log_lines` and drop unparsable lines."""
    return parse_log_lines(lines, fields).filter("parsable").drop("parsable")


def is_anonymous(user_name: ColumnOrName = "user_name") -> Column:
    """Return whether the request was unauthenticated, or null for an unparsable line."""
    return as_column(user_name) == ANONYMOUS_USER


def is_error(status: ColumnOrName = "status") -> Column:
    """Return whether the HTTP status is a client or server error."""
    return as_column(status) >= 400


def parse_utc_timestamp(time_text: ColumnOrName = "time_text") -> Column:
    """Parse a string like ``07/Mar/2025:21:05:09 -0330`` to a ``TIMESTAMP_NTZ`` in UTC, or null if invalid.

    The timestamp is built from its components, so it is independent of the session time zone and parser policy.
    """
    text = as_column(time_text)

    def extract_int(start: int, length: int) -> Column:
        return text.substr(start, length).try_cast("int")

    month = array_position(lit(list(_MONTHS)), text.substr(4, 3)).cast("int")
    local_timestamp = try_make_timestamp_ntz(
        extract_int(8, 4),
        month,
        extract_int(1, 2),
        extract_int(13, 2),
        extract_int(16, 2),
        extract_int(19, 2),
    )
    sign = when(text.substr(22, 1) == "-", -1).otherwise(1)
    offset_minutes = sign * (extract_int(23, 2) * 60 + extract_int(25, 2))
    return when(
        text.rlike(_TIME_PATTERN),
        local_timestamp - offset_minutes * expr("INTERVAL '1' MINUTE"),
    )
