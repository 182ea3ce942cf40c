"""Display labels: two-decimal prices, UTC times and colours."""

from tickwise.functions import labels


def test_price_labels(spark):
    df = spark.createDataFrame([(41250.005,), (0.5,), (-1234.5,), (None,), (1234567.891,), (0.125,)], "p double")
    got = [(r.g, r.p2) for r in df.select(labels.grouped_price("p").alias("g"),
                                          labels.plain_price("p").alias("p2")).collect()]
    assert got == [("41,250.01", "41250.01"), ("0.50", "0.50"), ("-1,234.50", "-1234.50"), (None, None),
                   ("1,234,567.89", "1234567.89"), ("0.13", "0.13")]


def test_time_label_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(0,), (1738540800000 + 5 * 60000,), (1738540800000 + 15 * 3600000 + 1800000,),
                                    (1738540800000 + 12 * 3600000,)], "ts long")
        got = [r.x for r in df.select(labels.time_label("ts").alias("x")).collect()]
        assert got == ["12:00 AM", "12:05 AM", "3:30 PM", "12:00 PM"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_colors(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (1.0, 1.0), (None, 1.0)], "a double, b double")
    got = [(r.c, r.pc, r.d) for r in df.select(labels.candle_color("a", "b").alias("c"),
                                               labels.price_color("a", "b").alias("pc"),
                                               labels.direction("a", "b").alias("d")).collect()]
    assert got == [("green", "red", "up"), ("red", "green", "down"), ("green", "green", "flat"),
                   (None, "green", None)]
