"""Number handling: exact means of decimal prices, and lenient argument parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices carry at most this many decimals (2 for most tickers, 4 or 5 for
# small ones), so price * 10**PRICE_SCALE is an exact integer and sums of it
# are exact and independent of summation order.
PRICE_SCALE = 5

INT_MIN, INT_MAX = -2147483648, 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_price(price: Column | str, scale: int = PRICE_SCALE) -> Column:
    """The price as an integer count of 10**-scale units; null if it does not fit a long."""
    return F.round(_col(price) * (10 ** scale)).try_cast("long")


# Mean parts, carried through every level of aggregation:
#   s  exact sum of scaled prices (null once it overflows)
#   k  ticks whose scaled price fits a long
#   n  ticks
#   d  plain double sum of prices, the fallback for groups that cannot be exact
MEAN_PARTS = ["s", "k", "n", "d"]


def price_sums(price: Column | str = "price", scale: int = PRICE_SCALE) -> list[Column]:
    """Aggregates of raw prices into the mean parts."""
    scaled = scaled_price(price, scale)
    return [F.try_sum(scaled).alias("s"), F.count(scaled).alias("k"),
            F.count(F.lit(1)).alias("n"), F.sum(_col(price)).alias("d")]


def combined_sums(inside: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregates that combine mean parts of several groups; with ``inside``, only of those where it holds.

    A part whose exact sum already overflowed makes the combined sum null too.
    """
    s, k, n, d = (F.col(part) if inside is None else F.when(inside, F.col(part)) for part in MEAN_PARTS)
    overflowed = F.max(s.isNull() & (n > 0))
    return [F.when(overflowed, None).otherwise(F.try_sum(s)).alias(f"{prefix}s"), F.sum(k).alias(f"{prefix}k"),
            F.sum(n).alias(f"{prefix}n"), F.sum(d).alias(f"{prefix}d")]


def mean_price(scale: int = PRICE_SCALE, s: str = "s", k: str = "k", n: str = "n", d: str = "d") -> Column:
    """Mean price from its parts: exact (one rounding, at the end) whenever every price scaled.

    An absurd price that cannot be scaled, or a sum that overflows, makes that
    group fall back to the plain double mean instead of failing the job.
    """
    exact = F.col(s).isNotNull() & (F.col(k) == F.col(n))
    return (F.when(exact, F.col(s).cast("double") / (F.col(n) * (10 ** scale)).cast("double"))
            .otherwise(F.col(d) / F.col(n)))


# A JSON string counts as a price when it spells a plain decimal number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def leading_int(text: Column | str) -> Column:
    """The leading integer of a raw argument: optional white space, optional sign, digits.

    Anything after the digits is ignored ("5.9" and "5m" give 5, "1e1" gives 1);
    null, empty or digit-less text gives null. Values beyond the int range clamp
    to its bounds, so a huge argument still reads as too large.
    """
    text = _col(text)
    sign = F.regexp_extract(text, r"^\s*([+-]?)[0-9]", 1)
    digits = F.regexp_extract(text, r"^\s*[+-]?0*([0-9]+)", 1)
    magnitude = F.when(F.length(digits) > 10, F.lit(INT_MAX + 1).cast("long")).otherwise(digits.cast("long"))
    signed = F.when(sign == "-", -magnitude).otherwise(magnitude)
    clamped = F.least(F.greatest(signed, F.lit(INT_MIN)), F.lit(INT_MAX)).cast("int")
    return F.when(digits != "", clamped)
