"""Display labels for prices, times and candle bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_price(price: Column | str) -> Column:
    """Two decimals, half away from zero on the price's shortest decimal spelling.

    Casting the double to a decimal goes through its shortest spelling, so
    41250.005 rounds to 41250.01 although its binary value lies just below.
    Eighteen decimals keep every spelling a price can have without rounding
    twice; a magnitude beyond 10**20 gives null rather than an error.
    """
    return F.round(_col(price).try_cast("decimal(38,18)"), 2)


def grouped_price(price: Column | str) -> Column:
    """Price with a comma every three integer digits and exactly two decimals."""
    return F.format_number(rounded_price(price), 2)


def plain_price(price: Column | str) -> Column:
    """Price with exactly two decimals and no grouping."""
    return rounded_price(price).cast("decimal(38,2)").cast("string")


def time_label(ts_ms: Column | str) -> Column:
    """Hour and minute on a 12-hour clock in UTC, such as 12:05 AM or 3:30 PM.

    Computed from epoch milliseconds directly, so the session time zone does
    not matter.
    """
    ms = _col(ts_ms)
    minute_of_day = F.pmod(F.floor(ms / 60_000), F.lit(1440))
    hour = F.floor(minute_of_day / 60).cast("int")
    minute = (minute_of_day % 60).cast("int")
    hour12 = F.pmod(hour + 11, F.lit(12)) + 1
    return F.concat(hour12.cast("string"), F.lit(":"), F.lpad(minute.cast("string"), 2, "0"),
                    F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM")))


# Greatest epoch milliseconds a timestamp can hold (microseconds in a long).
MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def utc_timestamp(ts_ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; null beyond the timestamp range instead of an error."""
    ms = _col(ts_ms)
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def utc_date(ts_ms: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ts_ms) / 86_400_000).try_cast("int"))


def candle_color(open_: Column | str, close: Column | str) -> Column:
    """Green for a candle that closed at or above its open, red below it."""
    o, c = _col(open_), _col(close)
    return F.when(o.isNull() | c.isNull(), None).when(c >= o, "green").otherwise("red")


def price_color(prev_price: Column | str, price: Column | str) -> Column:
    """Live price colour: a rise is red, anything else green (the reverse of candles)."""
    p, q = _col(prev_price), _col(price)
    return F.when(p.isNotNull() & q.isNotNull() & (p < q), "red").otherwise("green")


def direction(prev_price: Column | str, price: Column | str) -> Column:
    """up, down or flat comparing a price with the previous one; null if either is null."""
    p, q = _col(prev_price), _col(price)
    return F.when(p.isNull() | q.isNull(), None).when(q > p, "up").when(q < p, "down").otherwise("flat")
