"""Formatting expressions: time stamps, sizes, templates, availability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Stamps without time zone are handled through their wall-clock fields:
# date_trunc and date_format pass through the session time zone, which
# shifts wall-clock times that fall in a daylight-saving gap.

def _fields(ts: Column | str) -> list[Column]:
    t = _col(ts)
    return [F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t)]


def stamp(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a time stamp."""
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d", *_fields(ts))


def compact_stamp(ts: Column | str) -> Column:
    """``yyyyMMdd_HHmmss`` text of a time stamp."""
    return F.format_string("%04d%02d%02d_%02d%02d%02d", *_fields(ts))


def floor_second(ts: Column | str) -> Column:
    """The stamp cut to whole seconds, still without time zone."""
    y, mo, d, h, mi, s = _fields(ts)
    return F.make_timestamp_ntz(y, mo, d, h, mi, s)


def floor_hour(ts: Column | str) -> Column:
    """The start of the stamp's hour, still without time zone."""
    y, mo, d, h, _, _ = _fields(ts)
    return F.make_timestamp_ntz(y, mo, d, h, F.lit(0), F.lit(0))


def week_start(ts: Column | str) -> Column:
    """The Monday that starts the stamp's ISO week."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(ts: Column | str) -> Column:
    """The first day of the stamp's calendar month."""
    return F.trunc(F.to_date(_col(ts)), "month")


def day(ts: Column | str) -> Column:
    """Calendar date of a time stamp without time zone."""
    return F.to_date(_col(ts))


def size_label(n_bytes: Column | str) -> Column:
    """Megabytes to two places, exact halves to even, plus `` MB``.

    131072 bytes give ``0.12 MB`` (``round`` would give 0.13); 1048576 give
    ``1.0 MB``.
    """
    mb = F.bround(_col(n_bytes).cast("double") / F.lit(1048576.0), 2)
    return F.concat(mb.cast("string"), F.lit(" MB"))


def template(fmt: str, *cols: Column | str) -> Column:
    """``printf``-style text; NULL arguments print as ``null``."""
    return F.format_string(fmt, *[_col(c) for c in cols])


def availability_mode(c: Column | str) -> Column:
    """Text before the first ``/``, or all of it."""
    return F.split_part(_col(c), F.lit("/"), F.lit(1))
