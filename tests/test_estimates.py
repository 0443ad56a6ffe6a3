"""Estimates, quarantine and withdrawals: against SQL, values written by hand, and loads that never saw the extracts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_connection, duck_rows, spark_rows
from conftest import feed_rows, write_feed, write_table
from demostar.plans import estimates, rehearsal
from demostar.plans import warehouse as W
from demostar.plans.estimates_sql import ESTIMATES_SQL
from demostar.plans.quarantine import QUARANTINE, refresh_with_quarantine
from demostar.plans.withdrawals import withdraw_extracts
from demostar.sources.feeds import read_feed
from demostar.sources.tables import Warehouse
from demostar.specs import AGE, FACT_POBLACION, FEEDS, POPULATION, feed_schema

Y2020 = dt.date(2020, 1, 1)


def areas(spark):
    return spark.createDataFrame([(1, "Area 1"), (2, "Area 2")], "id_municipio bigint, nombre string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ESTIMATES_SQL))
def test_job_matches_sql(spark, data_dir, folder, name):
    job = getattr(estimates, name, None) or getattr(rehearsal, name)
    a, b = spark_rows(job(spark, f"{data_dir}/{folder}")), duck_rows(duck_connection(f"{data_dir}/{folder}"), ESTIMATES_SQL[name])
    assert a == b, diff(a, b)


def test_age_groups_move_up(spark):
    def label(age):
        return "85 e máis anos" if age == 85 else f"{age}-{age + 4} ANOS "

    # Every group loses a tenth in five years; there are 100 of each sex per band and 50 children up to 4.
    lines = [(1, 0, sex, year, 1, n, label(age)) for sex in ("Homes", "Mulleres") for age in range(0, 90, 5)
             for year, n in ((2019, 100.0), (2024, 50.0 if age == 0 else 180.0 if age == 85 else 90.0))]
    lines += [(1, 0, "Homes", 2024, 2, 5.0, label(0))]
    schema = feed_schema(AGE)
    made = [tuple(r["label"] if f.name == AGE.category.feed_column else r[f.name] for f in schema.fields) for r in feed_rows(lines, category=True)]
    found = {tuple(r)[:4]: r.poblacion for r in estimates.projected_population(spark.createDataFrame(made, schema), last=2034).collect()}
    assert len(found) == 2 * 2 * 2 * 18
    assert found[1, "Homes", 2029, 5] == pytest.approx(45) and found[1, "Homes", 2034, 10] == pytest.approx(40.5)
    assert found[1, "Mulleres", 2029, 85] == pytest.approx((90 + 180) * 0.9)
    # Women of 15 to 49 go from 630 to 567, and children with them.
    assert found[1, "Homes", 2029, 0] == pytest.approx(45) and found[1, "Mulleres", 2034, 0] == pytest.approx(50 * (6 * 72.9 + 0.9 * 0.9 * 90) / 630)
    assert all(n is None for key, n in found.items() if key[0] == 2)


def test_bad_lines_do_not_stop_a_refresh(spark, tmp_path):
    folder = str(tmp_path / "landing")
    # Made-up lines: an unknown area, a year without calendar and an unknown sex; a missing count is fine.
    write_feed(spark, folder, POPULATION, [(1, 0, "Total", 2020, 1, 10.0), (1, 0, "Total", 2020, 9, 1.0), (1, 0, "X", 1990, 2, 3e9), (1, 0, "Homes", 2020, 1, None)])
    for feed in FEEDS[1:]:
        write_feed(spark, folder, feed, [])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = rows(refresh_with_quarantine(spark, wh, folder, areas(spark)).select("codespazo", "motivos"))
    assert first == [(2, ["tempo", "sexo", "daton"]), (9, ["codespazo"])]
    path = wh.path(QUARANTINE.name)
    assert rows(refresh_with_quarantine(spark, wh, folder, areas(spark)).select("codespazo", "motivos")) == first
    assert wh.path(QUARANTINE.name) == path and rows(wh.read("fact_poblacion")) == [(Y2020, 1, 10, None, None)]


def test_withdrawn_extracts_leave_no_trace(spark, tmp_path):
    population = [(1, 0, "Total", 2020, 1, 10.0), (2, 9, "Total", 2020, 1, 12.0), (1, 0, "Total", 2021, 1, 11.0), (2, 9, "Total", 2020, 2, 5.0)]
    ages = [(1, 0, "Total", 2020, 1, 4.0, "0-4 anos"), (2, 9, "Total", 2020, 1, 6.0, "5-9 anos")]
    folder, wh = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "wh"))
    # Stored before any load, under a key that no extract may replace.
    write_table(spark, wh.root, "fact_poblacion", [(Y2020, 2, 7, None, None)], FACT_POBLACION.schema)
    W.create_star_schema(spark, wh, areas(spark))
    write_feed(spark, folder, POPULATION, population)
    write_feed(spark, folder, AGE, ages)
    for feed in (POPULATION, AGE):
        W.load_extracts(spark, wh, read_feed(spark, folder, feed), feed, "first")
    found = rows(withdraw_extracts(spark, wh, folder, F.col("extract_id") == 1, (POPULATION, AGE)).drop("hombres", "mujeres"))
    assert found == [("fact_poblacion", Y2020, 1, None, "changed", 12), ("fact_poblacion", dt.date(2021, 1, 1), 1, None, "removed", None),
                     ("fact_poblacion_edad", Y2020, 1, "0-4 anos", "removed", None), ("fact_poblacion_edad", Y2020, 1, "5-9 anos", "added", 6)]
    assert rows(wh.read("fact_poblacion").select("id_municipio", "poblacion_total")) == [(1, 12), (2, 7)]
    assert withdraw_extracts(spark, wh, folder, F.col("extract_id") == 1, (POPULATION, AGE)).count() == 0
    W.load_extracts(spark, wh, read_feed(spark, folder, POPULATION), POPULATION, "later")
    assert wh.read("fact_poblacion").count() == 2


def test_withdrawals_leave_other_dates_and_areas_as_they_are(spark, tmp_path):
    folder, wh = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "wh"))
    W.create_star_schema(spark, wh, areas(spark))
    write_feed(spark, folder, POPULATION, [(1, 0, "Total", 2020, 1, 10.0), (2, 9, "Total", 2020, 1, 12.0), (3, 20, "Total", 2020, 2, 5.0), (1, 0, "Total", 2018, 1, 8.0)])
    W.load_feed(spark, wh, folder, POPULATION)
    found = rows(withdraw_extracts(spark, wh, folder, F.col("extract_id") == 3, (POPULATION,)).select("id_municipio", "estado"))
    assert found == [(2, "removed")]
    assert rows(wh.read("fact_poblacion").select("poblacion_total")) == [(11,), (8,)]
    assert withdraw_extracts(spark, wh, folder, F.lit(False), (POPULATION,)).count() == 0
