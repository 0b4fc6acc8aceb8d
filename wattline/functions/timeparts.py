"""Time expressions over naive timestamps; none depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours and minutes written 'H:mm' or 'HH:mm' with a valid clock value.
HOUR_MINUTE = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A naive timestamp literal that no session time zone can shift: a ``datetime`` (or
    ISO text) written as text and read back as ``TIMESTAMP_NTZ``."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def hours_between(start, end) -> Column:
    """Whole hours from ``start`` to ``end`` (naive timestamps), independent of time zones."""
    return F.timestamp_diff("HOUR", _col(start), _col(end))


def trunc_minute(c) -> Column:
    """Cut a naive timestamp to the minute, staying ``TIMESTAMP_NTZ``."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                                F.lit(0))


def trunc_hour(c) -> Column:
    """Cut a naive timestamp to the hour, staying ``TIMESTAMP_NTZ``."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0),
                                F.lit(0))


def month_start(c) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(_col(c)), "month")


def _pad2(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def hour_text(c) -> Column:
    """``HH:mm`` text of a naive timestamp, built from its parts (``date_format`` would pass
    the value through the session time zone and shift hours inside a daylight-saving gap)."""
    t = _col(c)
    return F.concat(_pad2(F.hour(t)), F.lit(":"), _pad2(F.minute(t)))


def at_hour(date, hour) -> Column:
    """Timestamp of ``date`` plus an ``H:mm`` hour text; null if either is missing or invalid."""
    d, h = _col(date), _col(hour)
    hh = F.regexp_extract(h, HOUR_MINUTE, 1).cast("int")
    mm = F.regexp_extract(h, HOUR_MINUTE, 2).cast("int")
    return F.when(d.isNotNull() & h.rlike(HOUR_MINUTE),
                  F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hh, mm, F.lit(0)))


def parse_iso(c) -> Column:
    """Strict parse of an ISO ``yyyy-MM-ddTHH:mm[:ss]`` text without zone; null when invalid."""
    s = _col(c)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?$"),
                  F.try_make_timestamp_ntz(
                      F.substring(s, 1, 4).cast("int"), F.substring(s, 6, 2).cast("int"),
                      F.substring(s, 9, 2).cast("int"), F.substring(s, 12, 2).cast("int"),
                      F.substring(s, 15, 2).cast("int"),
                      F.coalesce(F.substring(s, 18, 2).try_cast("int"), F.lit(0))))


def parse_day_first(c) -> Column:
    """Parse ``d/M/yyyy`` (unpadded day and month) to a date; null when invalid."""
    return F.try_to_date(_col(c), "d/M/yyyy")


def batch_label(c) -> Column:
    """Label of a run time: ``yyyy_MM_dd_H_m`` with hour and minute unpadded, built from the
    timestamp's parts so that no session time zone can shift it."""
    t = _col(c)
    return F.when(t.isNotNull(), F.concat_ws(
        "_", F.lpad(F.year(t).cast("string"), 4, "0"), _pad2(F.month(t)), _pad2(F.dayofmonth(t)),
        F.hour(t).cast("string"), F.minute(t).cast("string")))


def repair_half_hour(df, hour: str = "hour", date: str = "date", target: str = "datetime"):
    """Rewrite ``:03`` as ``:30`` in the hour text and rebuild the target time from date and hour."""
    fixed = F.replace(F.col(hour), F.lit(":03"), F.lit(":30"))
    return df.withColumn(hour, fixed).withColumn(target, at_hour(F.col(date), F.col(hour)))
