"""Scalar, array and JSON column functions.

Everything here composes built-in expressions, so it stays inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Epoch origin as a timestamp without zone.  Adding seconds to it converts
# epoch seconds to UTC wall-clock time whatever the session time zone is.
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Characters of a channel handle or user name in a link: Unicode letters and
# digits, underscore, dot and hyphen.  (Java's and RE2's \w are ASCII-only.)
HANDLE_CHARS = r"[\p{L}\p{N}_.\-]+"

# ISO-8601 UTC timestamps as the video API writes them: 2026-03-04T17:00:05Z,
# optionally with fractional seconds.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch(c: ColumnOrName) -> Column:
    """Epoch seconds to a UTC timestamp without zone; NULL stays NULL."""
    return F.timestamp_add("SECOND", _col(c), F.expr(EPOCH_NTZ))


def from_iso(c: ColumnOrName) -> Column:
    """ISO-8601 UTC text (``...Z``) to a timestamp without zone; bad text is NULL.

    The trailing ``Z`` marks UTC, so dropping it and reading the wall-clock time
    keeps the value exact regardless of the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_UTC_PATTERN),
                  F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz"))


def month_label(c: ColumnOrName) -> Column:
    """Year and month joined by a slash, such as ``2026/01``."""
    return F.date_format(_col(c), "yyyy/MM")


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_parts(ts: ColumnOrName) -> Column:
    """``struct(m, d, e)`` of a timestamp: months since year 0, day of month,
    and whether the day is the last of its month."""
    ts = _col(ts)
    return F.struct((F.year(ts) * 12 + F.month(ts)).alias("m"), F.dayofmonth(ts).alias("d"),
                    (F.to_date(ts) == F.last_day(ts)).alias("e"))


def is_recent(published: ColumnOrName, anchor: ColumnOrName, months: int = 6,
              anchor_parts: Column | None = None) -> Column:
    """Within ``months`` calendar months of ``anchor``, measured as
    ``months_between`` does.

    With d the difference of the calendar months: kept when d < months, or when
    d == months and the day of month of the post is at least the anchor's, or
    both days are the last of their months.  The time of day is ignored.  NULL
    publishing times are not recent.  ``anchor_parts`` (``month_parts`` of the
    anchor, computed once) may replace ``anchor``.
    """
    p = _col(published)
    a = anchor_parts if anchor_parts is not None else month_parts(anchor)
    mp = month_parts(p)
    d = a["m"] - mp["m"]
    keep = (d < months) | ((d == months) & ((mp["d"] >= a["d"]) | (mp["e"] & a["e"])))
    return F.coalesce(p.isNotNull() & keep, F.lit(False))


def normalize_tag(c: ColumnOrName) -> Column:
    """Trim surrounding spaces (not tabs) and lower-case a tag."""
    return F.lower(F.trim(_col(c)))


def strip_handle(c: ColumnOrName) -> Column:
    """Remove every leading ``@``; case and other characters stay."""
    return F.regexp_replace(_col(c), r"^@+", "")


def extract_handle(html: ColumnOrName) -> Column:
    """Channel handle linked from a page: the first ``youtube.com/@name``,
    else the first ``youtube.com/user/name``, else NULL.

    Channel-id (``/channel/``) and custom (``/c/``) links never count; trailing
    dots are part of the name.
    """
    html = _col(html)
    at = F.regexp_extract(html, r"youtube\.com/@(" + HANDLE_CHARS + ")", 1)
    user = F.regexp_extract(html, r"youtube\.com/user/(" + HANDLE_CHARS + ")", 1)
    return F.coalesce(F.nullif(at, F.lit("")), F.nullif(user, F.lit("")))


def parse_counter(c: ColumnOrName) -> Column:
    """API counter text to a long: absent is 0; malformed text fails the job
    (ANSI cast)."""
    return F.coalesce(_col(c), F.lit("0")).cast("long")


def join_ids(c: ColumnOrName) -> Column:
    """Comma-join a batch of ids, as the statistics endpoint takes them."""
    return F.array_join(_col(c), ",")
