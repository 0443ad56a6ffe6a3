"""Physical plans: one shuffle per pivot, pruned and filtered scans, broadcast dimensions, no Python in reports."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import write_feed
from demostar.operators.transforms import clean_lines, pivot_feed
from demostar.plans import audits, estimates, reports
from demostar.plans import warehouse as W
from demostar.plans.facts import match_keys_for, population_after_load
from demostar.sources.feeds import read_feed
from demostar.sources.tables import Warehouse
from demostar.specs import AGE, BIRTHPLACE, BIRTHS, DEATHS, FACT_POBLACION, FEEDS, POPULATION


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_pivot_has_one_shuffle_and_pushed_filters(spark, data_dir, capsys):
    sf = os.path.join(data_dir, "sf0.01")
    p = plan(pivot_feed(clean_lines(read_feed(spark, sf, POPULATION), POPULATION), POPULATION), capsys)
    assert p.count("Arguments: hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(tempo), IsNotNull(codespazo), IsNotNull(sexo)]" in p
    read_schema = [ln for ln in p.splitlines() if "ReadSchema" in ln][0]
    assert read_schema.endswith("struct<sexo:string,tempo:int,codespazo:bigint,daton:double>")


@pytest.mark.parametrize("name", ["report_share_latest", "report_focus_series", "population_change_by_area",
                                  "share_by_area_each_year", "age_band_series"])
def test_reports_stay_in_the_jvm(spark, data_dir, capsys, name):
    p = plan(getattr(reports, name)(spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_dimensions_are_broadcast(spark, data_dir, capsys):
    p = plan(reports.report_share_latest(spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p


def test_stored_key_match_reuses_the_pivot_partitioning(spark, data_dir, capsys):
    sf = os.path.join(data_dir, "sf0.01")
    batch = pivot_feed(clean_lines(read_feed(spark, sf, POPULATION), POPULATION), POPULATION,
                       count_unknown_sex=True)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(W._mark_stored(batch, Warehouse(spark, sf), POPULATION, match_keys_for(POPULATION)), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in p
    assert p.count("Arguments: hashpartitioning") == 2


def test_a_load_reads_stored_keys_of_its_own_years(spark, tmp_path, capsys):
    wh = Warehouse(spark, str(tmp_path))
    wh.create_if_missing(FACT_POBLACION)
    assert wh.read("fact_poblacion").count() == 0
    rows = [(dt.date(y, 1, 1), a, a, None, None) for y in (2020, 2021, 2022) for a in (1, 2)]
    wh.append(spark.createDataFrame(rows, FACT_POBLACION.schema), FACT_POBLACION)
    assert wh.latest_year("fact_poblacion").first().anio == 2022
    batch = spark.createDataFrame([(dt.date(2021, 1, 1), a, 0) for a in (1, 2, 3)], "id_fecha date, id_municipio bigint, unknown_sex_lines bigint")
    found = W._mark_stored(batch, wh, POPULATION, ["id_fecha", "id_municipio"], (2021, 2021))
    assert [r.id_municipio for r in found.collect()] == [3]
    assert "PartitionFilters: [isnotnull(anio" in plan(found, capsys)
    year = wh.latest_year("fact_poblacion").scalar()
    assert {r.id_fecha.year for r in wh.read_years("fact_poblacion", year, year).collect()} == {2022}


def test_tables_without_year_folders_keep_their_layout(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = [(dt.date(y, 1, 1), 1, 5, None, None) for y in (2020, 2021)]
    spark.createDataFrame(rows[:1], FACT_POBLACION.schema).write.parquet(wh.path("fact_poblacion"))
    wh.append(spark.createDataFrame(rows[1:], FACT_POBLACION.schema), FACT_POBLACION)
    assert wh.read("fact_poblacion").count() == 2 and wh.latest_year("fact_poblacion").first().anio == 2021
    assert [r.id_fecha.year for r in wh.read_years("fact_poblacion", 2021, 2021).collect()] == [2021]


def test_latest_year_reports_pivot_one_year(spark, data_dir, capsys):
    p = plan(population_after_load(spark, os.path.join(data_dir, "sf0.01"), latest=True), capsys)
    assert "(tempo" in p and " = Subquery" in p


REPEATS = {
    "exact_duplicate_lines": ("feed_poboacion", 4, 3, 1),
    "check_feed_duplicate_cells": ("feed_poboacion", 1, 2020, 1, "Total", None, 3, 1),
    "check_primary_keys": ("feed_poboacion", 1, 1),
}


@pytest.mark.parametrize("name", REPEATS)
def test_repeats_are_found_in_one_shuffle_that_keeps_neighbours_together(spark, tmp_path, capsys, name):
    for feed in FEEDS:
        write_feed(spark, str(tmp_path), feed, [])
    nan = float("nan")
    write_feed(spark, str(tmp_path), POPULATION, [(1, 0, "Total", 2020, 1, nan), (1, 0, "Total", 2020, 1, nan), (1, 0, "Total", 2020, 1, 3.0), (1, 0, None, 2020, 1, 3.0)])
    tables = [{POPULATION.table: audits.CHECKED_TABLE_KEYS[POPULATION.table]}] if name == "check_primary_keys" else []
    found = getattr(audits, name)(spark, str(tmp_path), *tables)
    assert REPEATS[name] in [tuple(r) for r in found.collect()]
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", plan(found, capsys))
    assert {re.sub(r"#\d+L?", "", keys) for keys in dealt} == {"extract_id, tempo, codespazo"}


def test_implausible_lines_are_matched_without_moving_all_lines(spark, tmp_path, capsys):
    lines = [(1, 0, "Total", 2015 + k, 1, 100.0) for k in range(5)] + [(2, 9, "Total", 2017, 1, n) for n in (900.0, 900.0, 101.0)]
    write_feed(spark, str(tmp_path), POPULATION, lines)
    found = estimates.implausible_lines(read_feed(spark, str(tmp_path), POPULATION), POPULATION)
    assert [(r.extract_id, r.tempo, r.daton, r.esperado) for r in found.collect()] == [(2, 2017, 900.0, 100.0)] * 2
    assert "hashpartitioning" not in plan(found, capsys)


@pytest.mark.parametrize("feed, full_key", [(AGE, False), (AGE, True), (POPULATION, False), (BIRTHS, False), (DEATHS, False), (BIRTHPLACE, False)])
def test_lines_of_extracts_are_dealt_out_before_they_are_combined(spark, tmp_path, capsys, feed, full_key):
    write_feed(spark, str(tmp_path), feed, [(1, 0, "Total", 2020, 1, 5.0, "0-4 anos")])
    lines = clean_lines(read_feed(spark, str(tmp_path), feed), feed)
    if feed.category:
        lines = lines.withColumn(feed.category.id_column, F.lit(1).cast("bigint") + F.length(feed.category.feed_column))
    capsys.readouterr()
    W.rows_by_extract(lines, feed, full_key).explain()
    below = capsys.readouterr().out.split("partial_avg")[-1]
    assert "Exchange hashpartitioning(id_fecha" in below[:below.index("FileScan")]
