import datetime

from pyspark.sql import functions as F

from revlens.functions import parse_list, parse_wallclock, review_tokens, split_visits, whitespace_words
from revlens.functions.text import plain_words


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_wallclock_accepts_only_real_times(spark):
    values = [
        "2019-12-31 23:59:59", "2019-12-31T10:00:00", "2019-12-31", "2016-02-29 12:00:00",
        "2015-02-30 10:00:00", "2019-13-01 00:00:00", "2019-1-1", " 2019-12-31", "2019-12-31\n",
        "2019-12-31 24:00:00", "2019-12-31 10:00", "12/31/2019 10:00:00", "N/A", "", None,
        "2019-12-31 10:00:00.5",
    ]
    got = _one(spark, parse_wallclock, values)
    D = datetime.datetime
    assert got == [
        D(2019, 12, 31, 23, 59, 59), D(2019, 12, 31, 10), D(2019, 12, 31), D(2016, 2, 29, 12),
        None, None, None, None, None, None, None, None, None, None, None, None,
    ]


def test_wallclock_keeps_written_hours_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _one(spark, lambda c: F.hour(parse_wallclock(c)), ["2020-03-08 02:30:00"])
        assert got == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_list_shapes(spark):
    values = ["A, B", "A,B,", "A ,  B ", '["Food", " Cafes "]', "", "None", None, "x,x", "[bad", "[]", " ,  ,"]
    got = _one(spark, parse_list, values)
    assert got == [["A", "B"], ["A", "B"], ["A", "B"], ["Food", "Cafes"], [], [], [], ["x", "x"], [], [], []]


def test_split_visits(spark):
    got = _one(spark, split_visits, ["a, b,c", None, "", "x"])
    assert got == [["a", "b", "c"], [None], [None], ["x"]]


def test_plain_words_drop_whole_pieces(spark):
    got = _one(spark, plain_words, ["Good coffee, good  cake café ok\n don't The"])
    assert got == [["good", "good", "cake", "the"]]


def test_whitespace_words_any_script(spark):
    got = _one(spark, whitespace_words, ["Héllo\twörld  don't 3x ok\n\nfine Ωmega", None, ""])
    assert got == [["héllo", "wörld", "ok", "fine", "ωmega"], [], []]


def test_tokens(spark):
    got = _one(spark, review_tokens, ["Good coffee, good  cake don't check-in 😀 5/5", None])
    assert got == [["Good", "coffee", ",", "good", "cake", "don't", "check-in", "😀", "5", "/", "5"], []]
