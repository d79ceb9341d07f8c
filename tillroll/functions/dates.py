"""Date rules: the shop's three order-date shapes, US store dates, month offsets.

Parsing goes through ``try_cast`` to ``timestamp_ntz`` of a canonical
``yyyy-MM-dd HH:mm:ss`` text, which keeps the wall-clock value (no session time
zone applies) and gives NULL for impossible dates instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode white space included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# The accepted shapes, rewritten in one chain: a day-first date becomes year-first,
# a date alone gets midnight, single digits are padded, and only the canonical
# yyyy-MM-dd HH:mm:ss shape is then cast.
_DAY_FIRST = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"
_DATE_ONLY = r"^(\d{4}-\d{1,2}-\d{1,2})$"
_SINGLE_DIGIT = r"(?<!\d)(\d)(?!\d)"
_CANONICAL = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space of any kind (tabs, Unicode spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def standardize_timestamp(raw: Column) -> Column:
    """Order-date text to ``timestamp_ntz``; any other text or an impossible date is NULL.

    Accepted after trimming: ``yyyy-M-d H:m:s`` (that time), ``d-M-yyyy`` and
    ``yyyy-M-d`` (midnight); padding is optional.  Each step rewrites the output
    of the previous one, so every regex runs once per value.
    """
    t = trim_space(raw)
    t = F.regexp_replace(t, _DAY_FIRST, "$3-$2-$1")
    t = F.regexp_replace(t, _DATE_ONLY, "$1 0:0:0")
    t = F.regexp_replace(t, _SINGLE_DIGIT, "0$1")
    return F.when(t.rlike(_CANONICAL), t.try_cast("timestamp_ntz"))


def timestamp_text(ts: Column) -> Column:
    """A whole-second ``timestamp_ntz`` written as ``yyyy-MM-dd HH:mm:ss``.

    A plain cast keeps the wall-clock value; ``date_format`` would pass through the
    session time zone and move times inside a daylight-saving gap.
    """
    return ts.cast("string")


def text_changed(raw: Column, ts: Column) -> Column:
    """True when raw text is present and differs from its standardised rendering."""
    return F.when(raw.isNull(), F.lit(False)).otherwise(
        ts.isNull() | (raw != timestamp_text(ts))
    )


def parse_us_date(c: Column) -> Column:
    """``M/d/yyyy`` text to a date; empty or impossible text gives NULL."""
    return F.try_to_date(c, "M/d/yyyy")


def month_index(d: Column) -> Column:
    """Months since year 0, so that the difference of two is the calendar-month offset."""
    return F.year(d) * 12 + F.month(d)


def month_text(d: Column) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))


def wall_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` on the wall clock, for ``timestamp_ntz`` values.

    Built from calendar days and time of day, so no session time zone (and no
    daylight-saving jump) enters the difference.
    """
    def clock(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    return F.datediff(F.to_date(end), F.to_date(start)).cast("bigint") * 86400 + (clock(end) - clock(start))
