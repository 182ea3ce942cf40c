"""A polled quote source: every enabled feed's endpoint, fetched on executors.

Registered as the Python data source ``quote_feed``. Options:

- ``feeds``: path of the feeds table (Parquet), read by the tasks themselves,
  so the feed list never passes through the driver;
- ``interval_ms``: the base poll round length (default 1000); a feed with
  ``poll_ms`` of k rounds is fetched every k-th round (null means 1000 ms);
- ``buckets``: number of parallel tasks; feed ``f`` is polled by task
  ``f % buckets`` (default 8);
- ``timeout_s``: fetch timeout (default 5);
- batch reads only: ``first_round`` and ``rounds``.

A feed is polled if ``enabled`` is true, also if another one has its ticker and venue. A stream asks each feed once per micro-batch, for its newest due round: an
endpoint only has its present quote, so rounds missed during a stop are not made
up for. Each task asks several endpoints at a time, so one that doesn't answer
holds up no other. URLs are trimmed, with scheme and host lower-cased. Each fetch lands one
bronze row: the body unparsed (null when the endpoint could not be reached),
the feed's ticker, and an arrival sequence number
``offset = round * 2**24 + rank`` that rises with the poll round, where
``rank`` is the feed's position among all polled feeds by ``feed_id`` (at
most 2**24 feeds).
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

BRONZE_SCHEMA = "offset bigint, feed_id bigint, ticker string, value string, received_at timestamp"
ROUND_SHIFT = 2 ** 24
DEFAULT_POLL_MS = 1000
ASKED_AT_ONCE = 32


class PollPartition(InputPartition):
    def __init__(self, bucket: int, first_round: int, last_round: int):
        self.bucket = bucket
        self.first_round = first_round
        self.last_round = last_round


def normalize_url(url: str | None) -> str:
    """Trim white space and lower-case the scheme and host; the path keeps its case."""
    parts = urllib.parse.urlsplit((url or "").strip())
    return urllib.parse.urlunsplit((parts.scheme.lower(), parts.netloc.lower(), parts.path, parts.query,
                                    parts.fragment))


def _feeds_of_bucket(path: str, bucket: int, buckets: int) -> list[tuple[int, int, str, str, int]]:
    """(rank, feed_id, ticker, url, poll_ms) of the enabled feeds this task polls."""
    import pyarrow.parquet as pq

    columns = ["feed_id", "ticker", "url", "poll_ms"]
    table = pq.read_table(path, columns=[*columns, "enabled"])
    table = table.filter(table["enabled"])
    ranked = sorted((feed_id, ticker, normalize_url(url), poll_ms if (poll_ms or 0) >= 1 else DEFAULT_POLL_MS)
                    for feed_id, ticker, url, poll_ms in zip(*(table[c].to_pylist() for c in columns)))
    if len(ranked) > ROUND_SHIFT:
        raise ValueError(f"at most {ROUND_SHIFT} feeds can be polled")
    return [(rank, *f) for rank, f in enumerate(ranked) if f[0] % buckets == bucket]


def _fetch(url: str, timeout_s: float) -> str | None:
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            return resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError, ValueError):
        return None


def due_rounds(first_round: int, last_round: int, every: int) -> range:
    """Rounds from ``first_round`` up to, not including, ``last_round`` in which a feed is due."""
    return range(-(-first_round // every) * every, last_round, every)


def _poll(options: dict, partition: PollPartition, newest_only: bool = False):
    interval = int(options.get("interval_ms", 1000))
    buckets = int(options.get("buckets", 8))
    timeout_s = float(options.get("timeout_s", 5))
    feeds = _feeds_of_bucket(options["feeds"], partition.bucket, buckets)
    polls = []
    for rank, feed_id, ticker, url, poll_ms in feeds:
        due = due_rounds(partition.first_round, partition.last_round, max(1, poll_ms // interval))
        polls += [(rnd, rank, feed_id, ticker, url) for rnd in (due[-1:] if newest_only else due)]

    def ask(poll: tuple) -> tuple:
        rnd, rank, feed_id, ticker, url = poll
        body = _fetch(url, timeout_s)
        return rnd * ROUND_SHIFT + rank, feed_id, ticker, body, dt.datetime.now(dt.timezone.utc)

    with ThreadPoolExecutor(ASKED_AT_ONCE) as pool:
        yield from pool.map(ask, sorted(polls))


class QuoteFeedBatchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        first = int(self.options.get("first_round", 0))
        last = first + int(self.options.get("rounds", 1))
        return [PollPartition(b, first, last) for b in range(int(self.options.get("buckets", 8)))]

    def read(self, partition: PollPartition):
        yield from _poll(self.options, partition)


class QuoteFeedStreamReader(DataSourceStreamReader):
    """Offsets are poll rounds; each micro-batch asks the feeds that fell due since the last one, once."""

    def __init__(self, options: dict):
        self.options = options
        self.interval = int(options.get("interval_ms", 1000))

    def _now_round(self) -> int:
        return int(time.time() * 1000) // self.interval

    def initialOffset(self):
        return {"round": self._now_round()}

    def latestOffset(self):
        return {"round": self._now_round()}

    def partitions(self, start, end):
        return [PollPartition(b, start["round"], end["round"])
                for b in range(int(self.options.get("buckets", 8)))]

    def read(self, partition: PollPartition):
        yield from _poll(self.options, partition, newest_only=True)

    def commit(self, end):
        pass


class QuoteFeedDataSource(DataSource):
    @classmethod
    def name(cls):
        return "quote_feed"

    def schema(self):
        return BRONZE_SCHEMA

    def reader(self, schema):
        return QuoteFeedBatchReader(self.options)

    def streamReader(self, schema):
        return QuoteFeedStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``quote_feed`` available to ``spark.read`` and ``spark.readStream``."""
    # Tasks run this module's code; ship it with them so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(QuoteFeedDataSource)
