"""Column expressions that read the fields of a pipe-delimited view log line.

A line looks like ``site|lang|<134>2024-05-01T09:00:00Z|user|/wiki?a=40&c=7``:
field 0 is the site, 1 the language, 2 a syslog priority followed by the
event time, 3 the user id and 4 the request, whose ``a`` parameter is the
article id and ``c`` the wiki id.  Fields past 4 are ignored.

Every helper returns a :class:`~pyspark.sql.Column` built only from Spark's
own expressions, so parsing stays inside whole-stage code generation and
never leaves the JVM.  Missing fields give NULL rather than an error, with
ANSI mode on or off: indexing uses ``get`` and time parsing ``try_to_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field positions in a log line, counted from 0.
SITE_FIELD = 0
LANG_FIELD = 1
TIME_FIELD = 2
USER_FIELD = 3
REQUEST_FIELD = 4

# Request parameters that carry the article id and the wiki id.
ARTICLE_KEY = "a"
WIKI_KEY = "c"

# The time field: literal priority "<134>", then year-month-day 'T'
# hour:minute:second with one or two digits each after the year, then a
# literal "Z".  Anything after the Z is ignored; fractions or offsets fail.
TIME_FIELD_PATTERN = r"^<134>(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}Z)"
# Datetime pattern for the extracted text; "X" reads the Z as UTC, so the
# result does not depend on the session time zone.
TIME_PARSE_FORMAT = "yyyy-M-d'T'H:m:sX"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(raw: str | Column = "raw") -> Column:
    """Split a line at every ``|``, keeping empty pieces (``''`` gives ``['']``)."""
    return F.split(_col(raw), r"\|", -1)


def field(tokens: str | Column, position: int) -> Column:
    """Field ``position`` of a token array; NULL when the line is too short."""
    return F.get(_col(tokens), position)


def request_parameters(tokens: str | Column = "tokens") -> Column:
    """Split the request field at every ``?`` and ``&``.

    Element 0 is the path (possibly ``''``); an empty request gives ``['']``
    and a line with fewer than five fields gives NULL.
    """
    return F.split(field(tokens, REQUEST_FIELD), "[?&]", -1)


def event_time(tokens: str | Column = "tokens") -> Column:
    """Event time of a line as a UTC instant, NULL when missing or invalid."""
    text = F.regexp_extract(field(tokens, TIME_FIELD), TIME_FIELD_PATTERN, 1)
    return F.try_to_timestamp(text, F.lit(TIME_PARSE_FORMAT))


def user_id(tokens: str | Column = "tokens") -> Column:
    """Field 3 unchanged; ``''`` stays ``''`` and a short line gives NULL."""
    return field(tokens, USER_FIELD)


def param_pattern(key: str) -> str:
    """Regex matching a request piece that starts with ``key=``, up to the end of its value.

    Pieces are separated by ``?`` and ``&``, so a piece starts at the start
    of the request or right after one of them; the value runs to the next
    ``=``, ``?`` or ``&``.  The key is quoted, so it matches literally.
    """
    return r"(^|[?&])\Q" + key + r"\E=[^?&=]*"


def request_param(key: str, request: str | Column) -> Column:
    """Value of parameter ``key`` in a request string (the first matching piece wins).

    NULL when no piece starts with ``key=`` or the request is NULL; ``key=``
    gives ``''``.  A regular expression over the request, which Spark
    compiles once and runs in generated code, with no arrays built.
    """
    match = F.nullif(F.regexp_extract(_col(request), param_pattern(key), 0), F.lit(""))
    return F.substring_index(match, "=", -1)


def param_value(key: str, parameters: str | Column = "parameters") -> Column:
    """Value of request parameter ``key`` from the split request pieces.

    The first piece that starts exactly with ``key=`` wins; its value runs
    from that ``=`` to the next ``=`` or the end.  Keys are matched
    literally and case-sensitively.  No piece, or NULL parameters, gives
    NULL; ``key=`` gives ``''``.  Nothing is URL-decoded.  Same result as
    :func:`request_param` on the unsplit request.
    """
    prefix = key + "="
    hit = F.get(F.filter(_col(parameters), lambda piece: piece.startswith(prefix)), 0)
    return F.substring_index(F.substring(hit, len(prefix) + 1, 1 << 30), "=", 1)


def param_key(piece: Column) -> Column:
    """Key of a parameter piece: its text before the first ``=``, or all of it."""
    return F.substring_index(piece, "=", 1)


def piece_value(piece: Column) -> Column:
    """Value of a parameter piece up to the next ``=``; NULL when it has no ``=``."""
    return F.when(F.instr(piece, "=") > 0, F.get(F.split(piece, "=", -1), 1))


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 UTC of an instant."""
    return F.unix_seconds(_col(ts))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / 3600) * 3600)


def arrival_hour(log_file: str | Column = "log_file") -> Column:
    """Hour a landing file arrived, from its path ``logs/YYYY/MM/DD/HH/...`` (UTC)."""
    text = F.regexp_extract(_col(log_file), r"^logs/(\d{4}/\d{2}/\d{2}/\d{2})/", 1)
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy/MM/dd/HHX"))


def arrival_date(log_file: str | Column = "log_file") -> Column:
    """Date a landing file arrived, from its path ``logs/YYYY/MM/DD/...``."""
    text = F.regexp_extract(_col(log_file), r"^logs/(\d{4}/\d{2}/\d{2})/", 1)
    return F.try_to_date(text, "yyyy/MM/dd")
