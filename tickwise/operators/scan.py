"""Ordered scans within a group that do not put a whole group in one task.

Running maxima, "first so far" values and previous-row lookups are window
functions over a group ordered by arrival or write sequence. A plain
``Window.partitionBy(group)`` sends every row of a group to one task, and one
ticker can hold a third of all rows. Here each group is cut into chunks of
consecutive order values; a window runs per (group, chunk), and each chunk
starts from a carry row that summarises all earlier chunks of its group. The
carry rows come from a small aggregate per (group, chunk), so the only window
over a whole group runs on one row per chunk.

The result equals the unchunked window exactly for any chunk width.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK_CONF = "tickwise.scan.rowsPerChunk"
DEFAULT_ROWS_PER_CHUNK = 4_000_000
# A fixed chunk width in order units (for example offsets per hour of arrivals);
# when set, chunks are not measured, which saves a pass over the order column.
CHUNK_WIDTH_CONF = "tickwise.scan.chunkWidth"

_CHUNK = "__chunk"
_CARRY = "__is_carry"


@dataclass(frozen=True)
class Scan:
    """One scanned output column.

    how: ``min``, ``max``, ``sum`` (null rather than an error if an integral
    sum overflows), ``first`` (value at the smallest order) or ``last`` (value
    at the largest order). With ``exclusive`` the row itself is
    left out, so ``last`` becomes the previous row's value.
    """

    name: str
    value: Column
    how: str
    exclusive: bool = False


@dataclass(frozen=True)
class Chunking:
    """Chunks of ``width`` consecutive order values starting at ``lo``.

    With ``chunks`` set, chunk ids are clamped to ``[0, chunks)``: order
    values outside the measured range join the first or last chunk, which
    keeps chunks contiguous. A single chunk needs no carry rows at all. ``rows``
    is how many rows were measured, if they were.
    """

    lo: int
    width: int
    chunks: int | None = None
    rows: int | None = None

    def chunk_of(self, order: Column) -> Column:
        chunk = F.floor((order - F.lit(self.lo)) / F.lit(self.width)).cast("long")
        if self.chunks is not None:
            chunk = F.least(F.greatest(chunk, F.lit(0)), F.lit(self.chunks - 1))
        return chunk

    def reversed(self) -> Chunking:
        """The same chunks for a scan ordered by the negated order values."""
        return Chunking(1 - self.lo - self.width * (self.chunks or 0), self.width, self.chunks, self.rows)


def chunk_width(df: DataFrame, order_col: str, rows_per_chunk: int | None = None) -> Chunking:
    """Chunks of ``order_col`` holding about ``rows_per_chunk`` rows each.

    Runs one small aggregate (min, max, count of one column), so pass a plain
    scan of the input here rather than a shuffled result. With
    ``tickwise.scan.chunkWidth`` set, that width is used instead and nothing is
    measured.
    """
    fixed = df.sparkSession.conf.get(CHUNK_WIDTH_CONF, None)
    if fixed and rows_per_chunk is None:
        return Chunking(0, max(1, int(fixed)))
    if rows_per_chunk is None:
        rows_per_chunk = int(df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, str(DEFAULT_ROWS_PER_CHUNK)))
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    if not n:
        return Chunking(0, 1, 1, 0)
    chunks = max(1, math.ceil(n / rows_per_chunk))
    return Chunking(lo, max(1, math.ceil((hi - lo + 1) / chunks)), chunks, n)


def _chunk_agg(s: Scan, value: str, order: str) -> Column:
    if s.how == "min":
        return F.min(value)
    if s.how == "max":
        return F.max(value)
    if s.how == "sum":
        return F.try_sum(value)
    if s.how == "first":
        return F.min_by(value, order)
    if s.how == "last":
        return F.max_by(value, order)
    raise ValueError(f"unknown scan: {s.how}")


def _window_agg(how: str, value: str) -> Column:
    if how == "min":
        return F.min(value)
    if how == "max":
        return F.max(value)
    if how == "sum":
        return F.try_sum(value)
    if how == "first":
        return F.first(value)
    if how == "last":
        return F.last(value)
    raise ValueError(f"unknown scan: {how}")


def prefix_scan(df: DataFrame, keys: list[str], order: str, scans: list[Scan], width: int | Chunking,
                tiebreak: list[Column] | None = None, drop_repeats: bool = False,
                with_copies: DataFrame | None = None) -> DataFrame:
    """Add one column per ``Scan``, computed over rows of the same ``keys`` ordered by ``order``.

    ``order`` must be a non-null integral column; rows tied on it are ordered by
    ``tiebreak`` (they always fall in the same chunk). Inclusive scans cover all
    earlier rows and the row itself; exclusive scans only the earlier rows.
    ``width`` is a ``Chunking`` or a plain chunk width in order units.

    With ``drop_repeats``, rows repeating an earlier row's ``keys`` and
    ``order`` are copies: only the first is kept, inside the same window stage
    rather than with a separate shuffle. Copies do not change a min, max,
    first or last, so those are the only scans allowed then.

    The rows are read twice if there are several chunks, once for the carry
    rows. Where ``df`` comes from a shuffle that only removed copies, pass its
    input as ``with_copies``: carry rows are then taken from there, and the
    shuffle runs once. The same scans are allowed as with ``drop_repeats``.
    """
    tiebreak = tiebreak or []
    chunking = width if isinstance(width, Chunking) else Chunking(0, width)
    if (drop_repeats or with_copies is not None) and any(s.how == "sum" for s in scans):
        raise ValueError("copies would change a sum")
    inputs = {f"__in_{s.name}": s.value for s in scans}

    def with_inputs(rows: DataFrame) -> DataFrame:
        return rows.select("*", chunking.chunk_of(F.col(order)).alias(_CHUNK), *[v.alias(k) for k, v in inputs.items()])

    d = with_inputs(df)
    if chunking.chunks == 1:
        ordered = Window.partitionBy(*keys, _CHUNK).orderBy(F.col(order), *tiebreak)
        return _scan_rows(d, ordered, order, scans, drop_repeats).drop(_CHUNK, *inputs.keys())

    # One summary row per (group, chunk), then the summary of all earlier chunks.
    chunk = (d if with_copies is None else with_inputs(with_copies)).groupBy(*keys, _CHUNK).agg(
        *[_chunk_agg(s, f"__in_{s.name}", order).alias(f"__in_{s.name}") for s in scans])
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk.select(
        *keys, _CHUNK,
        F.count(F.lit(1)).over(earlier).alias("__earlier"),
        *[_window_agg(s.how, f"__in_{s.name}").over(earlier).alias(f"__in_{s.name}") for s in scans],
    ).where(F.col("__earlier") > 0).drop("__earlier").withColumn(_CARRY, F.lit(True))

    rows = d.withColumn(_CARRY, F.lit(False)).unionByName(carry, allowMissingColumns=True)
    ordered = Window.partitionBy(*keys, _CHUNK).orderBy(F.col(_CARRY).desc(), F.col(order), *tiebreak)
    out = _scan_rows(rows, ordered, order, scans, drop_repeats)
    return out.where(~F.col(_CARRY)).drop(_CHUNK, _CARRY, *inputs.keys())


def _scan_rows(rows: DataFrame, ordered, order: str, scans: list[Scan], drop_repeats: bool) -> DataFrame:
    upto_self = ordered.rowsBetween(Window.unboundedPreceding, 0)
    before_self = ordered.rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.lag(F.col(order)).over(ordered).alias("__prev_order")] if drop_repeats else []
    out = rows.select(
        "*",
        *[_window_agg(s.how, f"__in_{s.name}").over(before_self if s.exclusive else upto_self).alias(s.name)
          for s in scans],
        *extra,
    )
    if drop_repeats:
        out = out.where(F.col("__prev_order").isNull() | (F.col("__prev_order") != F.col(order))) \
            .drop("__prev_order")
    return out
