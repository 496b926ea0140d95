"""Column expressions shared by the pipelines.

All are built from Spark's own functions, so they stay inside generated code.
Raw feeds carry clock times, durations and some numbers as text; these
helpers read them strictly and give null, never an error, on bad text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..session import DEFAULT_LOAD_TIME

# Accepted text shapes: an ISO date, a 24-hour clock time, a whole number,
# and a lap clock of minutes, two-digit seconds and three-digit milliseconds.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK_TIME = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
WHOLE_NUMBER = r"^[0-9]+\z"
LAP_CLOCK = r"^([0-9]+):([0-9]{2})\.([0-9]{3})\z"

# Text the feeds use for a missing value besides null.
MISSING_MARKERS = ("\\N", "")


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_space(a: Column | str, b: Column | str) -> Column:
    """``a || ' ' || b``; null when either side is null (unlike concat_ws)."""
    return F.concat(col_or_name(a), F.lit(" "), col_or_name(b))


def full_name(name: Column | str = "name") -> Column:
    """Forename, one space, surname from the nested name struct."""
    n = col_or_name(name)
    return concat_space(n.getField("forename"), n.getField("surname"))


def valid_date_text(c: Column | str) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    c = col_or_name(c)
    return c.rlike(ISO_DATE) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).isNotNull()


def valid_clock_text(c: Column | str) -> Column:
    """True when the text is a 24-hour ``HH:mm:ss`` clock time."""
    c = col_or_name(c)
    return c.rlike(CLOCK_TIME) & F.try_to_timestamp(
        F.concat(F.lit("2000-01-01 "), c), F.lit("yyyy-MM-dd HH:mm:ss")
    ).isNotNull()


def start_timestamp(date: Column | str, time: Column | str) -> Column:
    """Race start from a date and a clock time, read in the session time zone
    (UTC for every job). Null when either part is missing or malformed."""
    d, t = col_or_name(date), col_or_name(time)
    return F.when(
        valid_date_text(d) & valid_clock_text(t),
        F.try_to_timestamp(concat_space(d, t), F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def whole_number(c: Column | str) -> Column:
    """Text of digits only as BIGINT; null for anything else ('\\N', '', signs)."""
    c = col_or_name(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("bigint"))


def lap_clock_ms(c: Column | str) -> Column:
    """A lap clock ``m:ss.mmm`` in milliseconds; null for other text."""
    c = col_or_name(c)
    minutes = F.regexp_extract(c, LAP_CLOCK, 1).try_cast("bigint")
    seconds = F.regexp_extract(c, LAP_CLOCK, 2).try_cast("bigint")
    millis = F.regexp_extract(c, LAP_CLOCK, 3).try_cast("bigint")
    return F.when(c.rlike(LAP_CLOCK), minutes * 60000 + seconds * 1000 + millis)


def load_stamp(load_time: dt.datetime | str | None) -> Column:
    """The load time of a run as a timestamp literal, the same in every row."""
    value = load_time if load_time is not None else DEFAULT_LOAD_TIME
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp")


def position_score(position: Column | str, top: int = 11) -> Column:
    """Leaderboard score of a finishing position: ``top - position``."""
    return (F.lit(top) - col_or_name(position)).cast("int")
