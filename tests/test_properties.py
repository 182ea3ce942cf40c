"""Properties on generated ticks and writes: candle bounds, chunking, folding the feed."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise.operators import store

BASE = 1_738_540_800_000

tick_lists = st.lists(
    st.tuples(st.sampled_from(["A-USD", "b-eur", " C"]),
              st.one_of(st.none(), st.integers(0, 10_000).map(lambda c: c / 100)),
              st.one_of(st.none(), st.integers(-200, 5_000).map(lambda s: BASE + s * 1000 * 37))),
    min_size=1, max_size=60)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _ticks(spark, items):
    rows = [(i, t, p, ts) for i, (t, p, ts) in enumerate(items)]
    rows += rows[:3]  # redelivered copies
    return spark.createDataFrame(rows, "offset long, ticker string, price double, ts_ms long")


write_lists = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]),
                                 st.one_of(st.none(), st.integers(0, 9).map(float))),
                       min_size=1, max_size=40)


@SETTINGS
@given(items=write_lists)
def test_folding_the_feed_gives_the_table(spark, items):
    rows = [(seq, 1, "STATS_1M", key, 0, None if p is None else (p, p, p, p, p, None), None)
            for seq, (key, p) in enumerate(items)]
    writes = spark.createDataFrame(rows, "seq long, batch_id long, series string, tick string, ts long, "
                                         "doc struct<low:double,high:double,open:double,close:double,"
                                         "intra_avg:double,price:double>, written_at timestamp")
    folded = {}
    for r in sorted(store.change_feed(writes, width=5).collect(), key=lambda r: r.seq):
        if r.op == "delete":
            assert r.tick in folded
            del folded[r.tick]
        else:
            assert (r.op == "replace") == (r.tick in folded)
            folded[r.tick] = r.close
    table = {r.tick: r.close for r in store.present(writes).collect()}
    assert folded == table
