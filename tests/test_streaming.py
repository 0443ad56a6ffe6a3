"""Extract streams: batching and restarts do not change what is loaded."""

import datetime as dt

from conftest import write_table
from demostar.plans import warehouse as W
from demostar.sources.tables import Warehouse
from demostar.specs import DIM_GRUPO_EDAD, FACT_POBLACION, POPULATION, feed_schema
from demostar.streaming import figures
from conftest import T0, feed_rows

AREAS = [(1, "Area 1"), (2, "Area 2")]

# Extract 1 (day 0) delivers 2020 for both areas; extract 2 (day 30) revises area 1
# and adds 2021; extract 3 repeats extract 2 (landed twice); extract 4 adds area 2 2021.
POP = [
    [(1, 0, "Total", 2020, 1, 10.0), (1, 0, "Homes", 2020, 1, 4.0), (1, 0, "Total", 2020, 2, 20.0)],
    [(2, 30, "Total", 2020, 1, 11.0), (2, 30, "Total", 2021, 1, 12.0), (2, 30, "Total", 2021, 2, None)],
    [(2, 30, "Total", 2020, 1, 11.0), (2, 30, "Total", 2021, 1, 12.0), (2, 30, "Total", 2021, 2, None)],
    [(4, 60, "Total", 2021, 2, 21.0), (4, 60, "Total", 2021, 1, 99.0)],
]
EXPECTED = [(dt.date(2020, 1, 1), 1, 10, 4, None), (dt.date(2020, 1, 1), 2, 20, None, None),
            (dt.date(2021, 1, 1), 1, 12, None, None), (dt.date(2021, 1, 1), 2, 21, None, None)]


def land_extracts(spark, folder, feed, extracts):
    """One file per extract, written in extract order."""
    schema = feed_schema(feed)
    cat = feed.category.feed_column if feed.category else None
    for i, lines in enumerate(extracts):
        rows = feed_rows(lines, category=cat is not None)
        tuples = [tuple(r["label"] if (cat and f.name == cat) else r[f.name] for f in schema.fields) for r in rows]
        spark.createDataFrame(tuples, schema).coalesce(1).write.mode("append").parquet(folder)


def fresh(spark, tmp_path, name):
    land = str(tmp_path / f"{name}-landing")
    wh = Warehouse(spark, str(tmp_path / f"{name}-wh"))
    write_table(spark, wh.root, "fact_poblacion", [], FACT_POBLACION.schema)
    write_table(spark, wh.root, "dim_grupo_edad", [], DIM_GRUPO_EDAD.schema)
    areas = spark.createDataFrame(AREAS, "id_municipio bigint, nombre string")
    W.create_star_schema(spark, wh, areas)
    return land, wh


def test_replayed_batch_appends_nothing_twice(spark, tmp_path):
    land, wh = fresh(spark, tmp_path, "replay")
    land_extracts(spark, land, POPULATION, POP)
    lines = spark.read.parquet(land)
    W.load_extracts(spark, wh, lines, POPULATION, "batch-1")
    again = W.load_extracts(spark, wh, lines, POPULATION, "batch-1")
    assert again[-1].rows_added == 0
    assert sorted(tuple(r) for r in wh.read("fact_poblacion").collect()) == EXPECTED


def test_figure_history_in_any_order_split_and_resumed(spark, tmp_path):
    def day(n):
        return T0 + dt.timedelta(days=n)

    # The download of day 30 is split: its two lines average to 12. The one of day 0 arrives last.
    late, split_a, split_b, again = ([(1, 0, "Total", 2020, 1, 10.0)], [(2, 30, "Total", 2020, 1, 11.0)], [(2, 30, "Total", 2020, 1, 13.0)],
                                     [(3, 60, "Total", 2020, 1, 12.0), (3, 60, "Homes", 2020, 1, None)])
    wh, landing = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "landing")
    found = None
    for extract in (split_a, again, split_b, late):
        land_extracts(spark, f"{landing}/{POPULATION.table}.parquet", POPULATION, [extract])
        found = figures.stream_figure_history(spark, wh, landing, [POPULATION])
    assert sorted((r.valor, r.desde, r.ata) for r in found.collect()) == [(10, day(0), day(30)), (12, day(30), None)]
    assert [r.valor for r in figures.as_of(found, day(29)).collect()] == [10]
    assert figures.as_of(found, day(-1)).count() == 0


def test_figure_stream_keeps_no_state_and_counts_a_repeated_batch_once(spark, tmp_path):
    wh, landing = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "landing")
    land_extracts(spark, f"{landing}/{POPULATION.table}.parquet", POPULATION, [[(1, 0, "Total", 2020, 1, 10.0)]])
    assert figures.stream_figure_history(spark, wh, landing, [POPULATION]).count() == 1
    assert not list((tmp_path / "wh" / "_streams").glob("*/state"))
    # As if the stream had stopped after storing its first batch, and then repeated it.
    figures.stored_counts(wh, POPULATION).write.parquet(f"{wh.root}/_figure_counts/{POPULATION.table}/batch=0/try=again")
    assert figures.stored_counts(wh, POPULATION).count() == 1
