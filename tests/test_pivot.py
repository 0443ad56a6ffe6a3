"""Pivot by sex: means of repeated cells, the missing-count marker, year floor and NULL keys."""

from demostar.operators.transforms import clean_lines, pivot_feed
from demostar.plans.facts import as_fact_types
from demostar.specs import BIRTHS, POPULATION
from conftest import feed_rows
from demostar.specs import feed_schema

LINES = [
    (1, 0, "Homes", 2020, 1, 10.0), (1, 0, "Mulleres", 2020, 1, 12.0), (1, 0, "Total", 2020, 1, 22.0),
    (1, 0, "Total", 2020, 2, 4.0), (1, 0, "Total", 2020, 2, 5.0),
    (1, 0, "Homes", 2021, 1, None), (1, 0, "Total", 2021, 1, 20.0),
    (1, 0, "Total", 2021, 2, None),
    (1, 0, "Total", 2022, 1, 9.0), (1, 0, "Total", 2022, 1, float("nan")),
    (1, 0, "Total", 1999, 1, 30.0),
    (1, 0, None, 2020, 3, 7.0), (1, 0, "Total", None, 3, 7.0), (1, 0, "Total", 2020, None, 7.0),
]


def pivot(spark, feed):
    schema = feed_schema(feed)
    rows = [tuple(r[f.name] for f in schema.fields) for r in feed_rows(LINES)]
    lines = spark.createDataFrame(rows, schema)
    out = as_fact_types(pivot_feed(clean_lines(lines, feed), feed), feed)
    return {(r[0].year, r[1]): tuple(r[2:]) for r in out.collect()}


def test_population_pivot(spark):
    got = pivot(spark, POPULATION)
    assert got == {
        (2020, 1): (22, 10, 12),
        (2020, 2): (5, None, None),      # mean 4.5 rounds half away from zero
        (2021, 1): (20, None, None),
        (2022, 1): (9, None, None),      # NaN is a missing value, not part of the mean
        (1999, 1): (30, None, None),     # no year floor for population
    }                                    # (2021, 2) has no value at all: no row


def test_births_pivot_marks_missing_counts(spark):
    got = pivot(spark, BIRTHS)
    assert got == {
        (2020, 1): (22, 10, 12),
        (2020, 2): (5, None, None),
        (2021, 1): (20, -1, None),       # a missing count becomes -1
        (2021, 2): (-1, None, None),
        (2022, 1): (4, None, None),      # 9 and -1 average to 4
    }                                    # 1999 is below the year floor
