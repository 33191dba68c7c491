import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from eventhouse.functions import scalars as X
from eventhouse.operators.facts import generate_calendar


def test_rounded_mean_matches_exact_decimal_rounding(spark):
    rng = random.Random(3)
    groups = [[rng.randint(-100, 100) for _ in range(rng.randint(1, 30))] for _ in range(300)]
    groups += [[1] * 1 + [0] * 199, [-1, -2], [3, 4], [100] * 7, [-5], [1, 0, 0, 0]]  # ties and small sums
    rows = [(g, t) for g, vals in enumerate(groups) for t in vals]
    df = spark.createDataFrame(rows, "g int, t long")
    got = {r.g: r.m for r in df.groupBy("g").agg(X.rounded_mean(F.sum("t"), F.count("t")).alias("m")).collect()}
    for g, vals in enumerate(groups):
        exact = Decimal(sum(vals)) / Decimal(10 * len(vals))
        want = exact.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(exact)
        assert got[g] == want, (g, vals)


def test_rounded_mean_is_null_without_rows(spark):
    df = spark.createDataFrame([(None, 0)], "t long, n long")
    assert df.select(X.rounded_mean("t", "n")).first()[0] is None


def test_score_cast_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("3.45",), ("-2.25",), ("-7",), ("2.25",), ("0.0",)], "s string")
    got = [r[0] for r in df.select(X.cast_decimal("s")).collect()]
    assert got == [Decimal("3.5"), Decimal("-2.3"), Decimal("-7.0"), Decimal("2.3"), Decimal("0.0")]


def test_strict_casts_fail_and_lenient_casts_give_null(spark):
    df = spark.createDataFrame([("UNKWN",)], "s string")
    with pytest.raises(Exception):
        df.select(X.cast_integer("s")).collect()
    with pytest.raises(Exception):
        df.select(X.cast_compact_date("s")).collect()
    row = df.select(X.cast_integer("s", strict=False), X.cast_compact_date("s", strict=False),
                    X.cast_decimal("s", strict=False)).first()
    assert tuple(row) == (None, None, None)


def test_compact_date_and_month(spark):
    df = spark.createDataFrame([("20190105", "201901")], "d string, m string")
    row = df.select(X.cast_compact_date("d"), X.month_substring("m")).first()
    assert row[0] == dt.date(2019, 1, 5) and row[1] == "01"


def test_calendar_edges(spark):
    cal = generate_calendar(spark, "2019-01-01", "2019-06-03")
    assert cal.count() == 154
    rows = {r.date: r for r in cal.collect()}
    sunday = rows[dt.date(2019, 1, 6)]
    assert sunday.dayofweek == 0 and sunday.dayofweekname == "Sunday   " and sunday.datekey == 20190106
    assert rows[dt.date(2019, 1, 1)].calendarmonthname == "January  "
    assert rows[dt.date(2019, 1, 1)].lastdayinmonth is None
    assert rows[dt.date(2019, 6, 3)].dayofyear == 154
    assert generate_calendar(spark, "2018-12-31", "2018-12-31").first().calendarweek == 1
    leap = generate_calendar(spark, "2024-02-28", "2024-03-01").collect()
    assert [r.date for r in leap] == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    assert generate_calendar(spark, "2019-02-01", "2019-01-01").count() == 0
