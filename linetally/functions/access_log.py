"""Fields of web server access log lines in combined log format.

``IP - USER [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD PATH PROTO" STATUS BYTES "REFERER" "AGENT"``

Nothing here assumes a line is well formed: each expression returns NULL (or
the empty client) when its part of the line is missing, so malformed lines
are dropped by the report that needs the part and counted by all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations, as written in the time stamp (case matters).
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# The bracketed time stamp [dd/Mon/yyyy:HH:MM:SS +hhmm].
STAMP_PATTERN = (
    r"\[[0-9]{2}/(?:" + MONTHS + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]"
)

# What must follow the stamp for a request to be readable:
# ' "METHOD PATH PROTO" STATUS BYTES' then a space or the end.
REQUEST_PATTERN = r' "[^ ]+ [^ ]+ [^ ]+" [0-9]{3} (?:[0-9]+|-)(?= |\z)'
# The first stamp, with the request when it follows directly.  At the first
# stamp the optional group is tried before giving up, so the match is always
# the first stamp, and it includes the request exactly when one follows it.
LOCATE_PATTERN = r"(?s)" + STAMP_PATTERN + r"(?:" + REQUEST_PATTERN + r")?"
# Length of "[dd/Mon/yyyy:HH:MM:SS +hhmm]".
STAMP_LENGTH = 28
# A whole well-formed combined log line.
WELL_FORMED_PATTERN = (
    r"^[^ \t]+ [^ \t]+ [^ \t]+ "
    + STAMP_PATTERN
    + r' "[^ \t]+ [^ \t]+ [^ \t]+" [0-9]{3} (?:[0-9]+|-) "[^"]*" "[^"]*"\z'
)
STAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def client_key(line: Column) -> Column:
    """Text before the first U+0020 space, or the whole line if it has none.

    An empty line, a line starting with a space and a line of only spaces
    all give the empty client.  No other character splits.
    """
    return F.substring_index(line, " ", 1)


def locate_request(line: Column) -> Column:
    """The first time stamp of the line and, when it follows directly, the
    ``"METHOD PATH PROTO" STATUS BYTES`` part; ``''`` if there is no stamp.

    One regular-expression pass over the line; everything else is cut from
    this short match by position, so long lines are scanned only once.
    """
    return F.regexp_extract(line, LOCATE_PATTERN, 0)


def with_located(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``located`` (see :func:`locate_request`), evaluated once per line.

    Later filters on fields cut from ``located`` would otherwise be pushed
    below the projection with the regular expression copied into them, so a
    long line would be scanned once per filter.  A one-element generator is
    a boundary that filter pushdown does not cross.
    """
    return lines.select(
        "*", F.explode(F.array(locate_request(F.col(value)))).alias("located")
    )


def stamp_time(located: Column) -> Column:
    """UTC instant of a located stamp (NULL for ``''`` or an impossible date)."""
    return F.try_to_timestamp(
        F.substring(located, 2, STAMP_LENGTH - 2), F.lit(STAMP_FORMAT)
    )


def has_request(located: Column) -> Column:
    """True when a located stamp is followed by a readable request."""
    return F.char_length(located) > STAMP_LENGTH


def request_columns(located: Column) -> dict[str, Column]:
    """``method, path, proto, status, bytes`` cut from a located request by
    position (meaningful where :func:`has_request`).  Bytes ``-`` reads as 0.

    Separate columns rather than one struct, so a report that needs only
    some of them never computes the others.
    """
    parts = F.split(F.substring(located, STAMP_LENGTH + 1, 1 << 30), " ", -1)
    proto = F.get(parts, 3)
    bytes_text = F.get(parts, 5)
    return {
        "method": F.substring(F.get(parts, 1), 2, 1 << 30),
        "path": F.get(parts, 2),
        "proto": F.substring(proto, F.lit(1), F.char_length(proto) - 1),
        "status": F.get(parts, 4).cast("int"),
        "bytes": F.when(bytes_text == "-", F.lit(0))
        .otherwise(bytes_text.try_cast("bigint"))
        .cast("bigint"),
    }


def request_of(located: Column) -> Column:
    """Struct(method, path, proto, status, bytes) of a located request, NULL
    when only the stamp was found."""
    fields = [col.alias(name) for name, col in request_columns(located).items()]
    return F.when(has_request(located), F.struct(*fields))


def event_time(line: Column) -> Column:
    """UTC instant of the first time stamp in the line, or NULL if the line
    has none or it is not a real date and time."""
    return stamp_time(locate_request(line))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def request_fields(line: Column) -> Column:
    """Struct(method, path, proto, status, bytes) of the request that follows
    the first time stamp, or NULL when the line does not continue as
    ``"METHOD PATH PROTO" STATUS BYTES``.  Bytes ``-`` reads as 0."""
    return request_of(locate_request(line))


def well_formed_access_line(line: Column) -> Column:
    """True when the whole line matches the combined log format exactly
    (false for a NULL line)."""
    return F.coalesce(line.rlike(WELL_FORMED_PATTERN), F.lit(False))
