"""Column functions: rounding, 32-bit limits, dates, canonical labels."""

import unicodedata

from pyspark.sql import functions as F

from demostar.functions import canonical_label, date_parts, fits_int32, round_to_int, year_bounds, year_to_date


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.5,), (1.4999,), (None,)], "x double")
    assert [r[0] for r in df.select(round_to_int("x")).collect()] == [3, -3, 1, 1, None]


def test_int32_limits(spark):
    df = spark.createDataFrame([(2147483647.4,), (2147483647.5,), (-2147483648.5,), (None,)], "x double")
    assert [r[0] for r in df.select(fits_int32("x")).collect()] == [True, False, False, None]


def test_dates(spark):
    df = spark.createDataFrame([(2024,)], "y int")
    first, last = year_bounds("y")
    r = df.select(year_to_date("y"), first, last).first()
    assert (str(r[0]), str(r[1]), str(r[2])) == ("2024-01-01", "2024-01-01", "2024-12-31")
    p = date_parts(F.to_date(F.lit("2024-08-17")))
    r = df.select(*p.values()).first()
    assert tuple(r) == (2024, 8, 17, 3)


def test_canonical_label(spark):
    nfd = unicodedata.normalize("NFD", "85 e máis anos")
    df = spark.createDataFrame([(nfd,), (" 85 E MÁIS ANOS ",), ("85 e máis anos",), (None,)], "s string")
    got = [r[0] for r in df.select(canonical_label("s")).collect()]
    assert got == ["85 e máis anos"] * 3 + [None]
