"""Properties: batching never changes the extract rule, loading year by year equals one load, shares add up."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import feed_rows, write_feed, write_table
from demostar.plans import reports
from demostar.plans import warehouse as W
from demostar.sources.tables import Warehouse
from demostar.specs import FACT_POBLACION, POPULATION, feed_schema

AREAS = [(1, "Area 1"), (2, "Area 2"), (3, "Area 3")]

line = st.tuples(st.sampled_from(["Total", "Homes", "Mulleres"]), st.sampled_from([2019, 2020, 2021]),
                 st.sampled_from([1, 2, 3]),
                 st.one_of(st.none(), st.just(float("nan")), st.integers(0, 50).map(float)))
extracts = st.lists(st.lists(line, min_size=1, max_size=6), min_size=1, max_size=5)


def new_warehouse(spark, root):
    wh = Warehouse(spark, root)
    write_table(spark, root, "fact_poblacion", [], FACT_POBLACION.schema)
    W.create_star_schema(spark, wh, spark.createDataFrame(AREAS, "id_municipio bigint, nombre string"))
    return wh


def lines_df(spark, groups):
    schema = feed_schema(POPULATION)
    rows = []
    for i, group in enumerate(groups):
        for sexo, tempo, area, daton in group:
            rows.append((i + 1, i, sexo, tempo, area, daton))
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in feed_rows(rows)], schema)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(groups=extracts, cuts=st.lists(st.integers(1, 4), max_size=3))
def test_extract_batches_do_not_change_the_result(spark, tmp_path_factory, groups, cuts):
    whole = new_warehouse(spark, str(tmp_path_factory.mktemp("whole")))
    W.load_extracts(spark, whole, lines_df(spark, groups), POPULATION, "all")
    parts = new_warehouse(spark, str(tmp_path_factory.mktemp("parts")))
    bounds = sorted({c for c in cuts if c < len(groups)} | {0, len(groups)})
    lines = lines_df(spark, groups)
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        batch = lines.where((F.col("extract_id") > lo) & (F.col("extract_id") <= hi))
        W.load_extracts(spark, parts, batch, POPULATION, f"part-{i}")
    assert sorted(map(tuple, parts.read("fact_poblacion").collect())) == \
        sorted(map(tuple, whole.read("fact_poblacion").collect()))


def test_loading_year_by_year_equals_one_load(spark, tmp_path):
    lines = [(1, 0, s, y, a, float(10 * y + a + len(s))) for y in (2019, 2020, 2021) for a in (1, 2)
             for s in ("Total", "Homes")] + [(2, 5, "Total", 2020, 1, 7.0)]
    one = str(tmp_path / "one")
    write_table(spark, one, "lista_municipios", AREAS, "id_municipio bigint, nombre string")
    write_feed(spark, one, POPULATION, lines)
    wh_one = new_warehouse(spark, str(tmp_path / "wh-one"))
    W.load_feed(spark, wh_one, one, POPULATION)
    wh_years = new_warehouse(spark, str(tmp_path / "wh-years"))
    for y in (2019, 2020, 2021):
        folder = str(tmp_path / f"y{y}")
        write_feed(spark, folder, POPULATION, [ln for ln in lines if ln[3] == y])
        W.load_feed(spark, wh_years, folder, POPULATION)
    assert sorted(map(tuple, wh_years.read("fact_poblacion").collect())) == \
        sorted(map(tuple, wh_one.read("fact_poblacion").collect()))


def test_shares_add_up_to_one_each_year(spark, data_dir):
    df = reports.share_by_area_each_year(spark, os.path.join(data_dir, "sf0.01"))
    sums = df.groupBy("anio").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
