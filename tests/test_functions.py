from pyspark.sql import functions as F

from staylake.functions import dmy_date, integer_text, month_ordinal, percent_change_text, round_ratio


def _one(spark, col, rows, schema="v string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_integer_text_rounds_half_away_from_zero(spark):
    values = ["2.5", "-2.5", "2.49", "50.5", "2.4999999", ".5", "+7", "120.00", "$1,200", "12 ", "null", None, "99999999999999999999"]
    got = _one(spark, integer_text("v"), [(v,) for v in values])
    assert got == [3, -3, 2, 51, 2, 1, 7, 120, None, None, None, None, None]


def test_round_ratio_is_exact(spark):
    got = spark.range(1).select(round_ratio(F.lit(23 * 100), F.lit(160), 2), round_ratio(F.lit(1), F.lit(0), 2)).first()
    assert got[0] == 14.38 and got[1] is None


def test_percent_change_text(spark):
    rows = [(8, 9), (8, 7), (0, 5), (2, 3), (None, 4), (3, 2)]
    got = _one(spark, percent_change_text(F.col("cur"), F.col("prev")), [(c, p) for p, c in rows], "cur long, prev long")
    assert got == ["13%", "-13%", None, "50%", None, "-33%"]


def test_dmy_date(spark):
    got = _one(spark, dmy_date("v").cast("string"), [("03/07/2015",), ("3/7/2015",), ("31/02/2015",), ("2015-07-03",), (None,)])
    assert got == ["2015-07-03", "2015-07-03", None, None, None]


def test_month_ordinal_is_calendar_order(spark):
    labels = ["01_2021", "05_2020", "12_2020", "bad"]
    got = _one(spark, month_ordinal("v"), [(v,) for v in labels])
    assert got[1] < got[2] < got[0] and got[3] is None
