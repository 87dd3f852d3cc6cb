"""Column expressions for packet and connection traces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_last_part(c: str | Column) -> Column:
    """Text before the last '.', e.g. the host of ``a.b.c.d.port``; null without a '.'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.contains("."), F.regexp_extract(col, r"(?s)^(.*)[.]", 1))


def last_part(c: str | Column) -> Column:
    """Text after the last '.', e.g. the port of ``a.b.c.d.port``; null without a '.'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.contains("."), F.substring_index(col, ".", -1))


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole value matches the regex, case-sensitively."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(r"\A(?:" + pattern + r")\z")


# Seconds since 1970 of the first and last second that a timestamp can show (years 1 to 9999).
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def epoch_second(c: str | Column) -> Column:
    """The whole second, rounded down, of a text time in decimal seconds since 1970.

    Any number of decimals is exact, since the fraction is never turned into a
    number. Null for other texts and for times outside the years 1 to 9999.
    """
    col = F.col(c) if isinstance(c, str) else c
    whole = F.regexp_extract(col, r"\A(-?[0-9]+)(?:[.][0-9]+)?\z", 1).try_cast("bigint")
    below = col.rlike(r"\A-[0-9]+[.]0*[1-9]").cast("int")
    return F.when(whole.between(FIRST_SECOND + 1, LAST_SECOND), whole - below)


def floor_to(second: Column, width_seconds: int) -> Column:
    """The UTC timestamp starting the ``width_seconds`` bucket that holds a whole second."""
    return F.timestamp_seconds(second - F.pmod(second, F.lit(width_seconds)))


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970, rounded down, of a text time in decimal seconds; null where ``epoch_second`` is."""
    col = F.col(c) if isinstance(c, str) else c
    fraction = F.regexp_extract(col, r"[.]([0-9]+)\z", 1)
    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("bigint")
    beyond = F.substring(fraction, 7, 1 << 30).rlike("[1-9]").cast("int")
    second = epoch_second(col)
    # Below zero the fraction counts backwards from the next whole second.
    below = col.startswith("-") & ((micros + beyond) > 0)
    return second * 1_000_000 + F.when(below, 1_000_000 - micros - beyond).otherwise(micros)
