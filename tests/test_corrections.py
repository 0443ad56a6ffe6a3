"""Revisions, merged labels and CSV refreshes: expected values written by hand, stops in between, and second runs."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_connection, duck_rows, spark_rows
from conftest import feed_rows, write_feed, write_table
from demostar.operators.quality import ValidationError
from demostar.plans import consistency, rehearsal
from demostar.plans import warehouse as W
from demostar.plans.corrections_sql import CORRECTIONS_SQL
from demostar.plans.label_merge import merge_label_variants
from demostar.plans.revisions import revise_population
from demostar.sources.feeds import read_feed
from demostar.sources.tables import Warehouse
from demostar.specs import AGE, DIM_GRUPO_EDAD, FACT_POBLACION, POPULATION, feed_schema

AREAS = [(1, "Area 1"), (2, "Area 2")]
Y2020, Y2021 = dt.date(2020, 1, 1), dt.date(2021, 1, 1)


def areas(spark):
    return spark.createDataFrame(AREAS, "id_municipio bigint, nombre string")


def set_up(spark, tmp_path, stored=(), ages=()):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    write_table(spark, wh.root, "fact_poblacion", list(stored), FACT_POBLACION.schema)
    write_table(spark, wh.root, "dim_grupo_edad", list(ages), DIM_GRUPO_EDAD.schema)
    W.create_star_schema(spark, wh, areas(spark))
    return wh


def population(spark, lines):
    schema = feed_schema(POPULATION)
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in feed_rows(lines)], schema)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", sorted(CORRECTIONS_SQL))
def test_job_matches_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    job = getattr(rehearsal, name, None) or getattr(consistency, name)
    a, b = spark_rows(job(spark, folder)), duck_rows(duck_connection(folder), CORRECTIONS_SQL[name])
    assert a == b, diff(a, b)


# The second download corrects the total to 12 and 13 (mean 12.5), and no longer gives the men.
LINES = [(1, 0, "Total", 2020, 1, 10.0), (1, 0, "Homes", 2020, 1, 4.0), (2, 30, "Total", 2020, 1, 12.0),
         (2, 30, "Total", 2020, 1, 13.0), (2, 30, "Homes", 2020, 1, None), (2, 30, "Total", 2021, 2, 7.0)]
REVISED = [(Y2020, 1, 13, 4, 9), (Y2020, 2, 20, None, None), (Y2021, 2, 7, None, None)]


def test_newest_figures_replace_stored_ones(spark, tmp_path):
    wh = set_up(spark, tmp_path, [(Y2020, 1, 11, 5, 9), (Y2020, 2, 20, None, None)])
    states = {r[:2]: r[5] for r in rows(revise_population(spark, wh, population(spark, LINES)))}
    assert states == {(Y2020, 1): "updated", (Y2020, 2): "unchanged", (Y2021, 2): "inserted"}
    assert rows(wh.read("fact_poblacion")) == REVISED
    before = wh.path("fact_poblacion")
    assert {r[5] for r in rows(revise_population(spark, wh, population(spark, LINES)))} == {"unchanged"}
    assert wh.path("fact_poblacion") == before


def test_one_revision_per_download_ends_at_the_same_figures(spark, tmp_path):
    wh = set_up(spark, tmp_path, [(Y2020, 1, 11, 5, 9), (Y2020, 2, 20, None, None)])
    for extract in (1, 2):
        revise_population(spark, wh, population(spark, [x for x in LINES if x[0] == extract]))
    assert rows(wh.read("fact_poblacion")) == REVISED


def test_stopped_replacement_leaves_the_old_table(spark, tmp_path, monkeypatch):
    stored = [(Y2020, 1, 11, 5, 9)]
    wh = set_up(spark, tmp_path, stored)

    def stop(self, path):
        raise OSError("stopped")

    monkeypatch.setattr(Warehouse, "_create_file", stop)
    with pytest.raises(OSError, match="stopped"):
        revise_population(spark, wh, population(spark, LINES))
    assert rows(wh.read("fact_poblacion")) == stored
    monkeypatch.undo()
    revise_population(spark, wh, population(spark, LINES))
    assert rows(wh.read("fact_poblacion")) == [REVISED[0], REVISED[2]]


@pytest.mark.parametrize("line", [(3, 60, "Hombres", 2020, 1, 1.0), (3, 60, "Total", 2020, 9, 1.0), (3, 60, "Total", 2030, 1, 1.0), (3, 60, "Total", 2020, 1, 3e9)])
def test_bad_lines_revise_nothing(spark, tmp_path, line):
    wh = set_up(spark, tmp_path, [(Y2020, 1, 11, 5, 9)])
    with pytest.raises(ValidationError):
        revise_population(spark, wh, population(spark, [*LINES, line]))
    assert rows(wh.read("fact_poblacion")) == [(Y2020, 1, 11, 5, 9)]


def test_spellings_become_one_series(spark, tmp_path):
    wh = set_up(spark, tmp_path, ages=[(1, "0-4 anos"), (2, "Total")])
    folder = str(tmp_path / "landing")
    # Three made-up spellings of one band, one of them with a combining accent.
    write_feed(spark, folder, AGE, [(1, 0, "Total", 2020, 1, 4.0, "0-4 anos"), (2, 9, "Total", 2020, 1, 8.0, "0-4 ANOS "),
                                    (1, 0, "Total", 2020, 1, 5.0, "85 e máis"), (2, 9, "Total", 2020, 1, 7.0, "85 e máis")])
    W.load_feed(spark, wh, folder, AGE)
    assert wh.read("fact_poblacion_edad").count() == 4
    merged = rows(merge_label_variants(spark, wh, folder, [AGE]))
    assert [r[3:6] for r in merged] == [(1, "0-4 anos", 6), (3, "85 e máis", 6)]
    assert rows(wh.read("dim_grupo_edad")) == [(1, "0-4 anos"), (2, "Total"), (3, "85 e máis")]
    before = wh.path("fact_poblacion_edad"), wh.path("dim_grupo_edad")
    assert rows(merge_label_variants(spark, wh, folder, [AGE])) == merged
    assert (wh.path("fact_poblacion_edad"), wh.path("dim_grupo_edad")) == before


def test_merging_keeps_rows_the_feed_no_longer_delivers(spark, tmp_path):
    wh = set_up(spark, tmp_path)
    folder = str(tmp_path / "landing")
    write_feed(spark, folder, AGE, [(1, 0, "Total", 2020, 1, 4.0, "a"), (1, 0, "Total", 2020, 1, 8.0, "A")])
    W.load_feed(spark, wh, folder, AGE)
    write_feed(spark, folder, AGE, [(2, 9, "Total", 2021, 1, 5.0, "A")])
    assert [(r[1], r[3], r[5]) for r in rows(merge_label_variants(spark, wh, folder, [AGE]))] == [(Y2020, 1, 6), (Y2021, 1, 5)]


HEADER = "Sexo,CodTempo,Tempo,CodEspazo,Espazo,DatoN,DatoT"


def csv_files(folder, births="3"):
    """Made-up downloads: quotes, commas, accents, a split feed and another column order."""
    files = {
        "feed_poboacion/a.csv": f'{HEADER}\nTotal,2020,2020,1,"O ""Barco"", vila",10,10\n',
        "feed_poboacion/b.csv": "DatoN,Sexo,Tempo,CodTempo,Espazo,CodEspazo,DatoT\nNaN,Homes,2020,2020,A,1,..\n7,Total,2021,2021,A,1,7\n",
        "feed_nacementos/a.csv": f"{HEADER}\nTotal,2020,2020,1,A,{births},\n",
        "feed_defuncions/a.csv": f"{HEADER}\nTotal,2020,2020,2,A,,\n",
        "feed_idade/a.csv": f'{HEADER},Grupos de idade\nTotal,2020,2020,1,A,5,5," ""85"", e máis "\n',
        "feed_lugar/a.csv": f"{HEADER},Lugar de nacemento\nTotal,2020,2020,1,A,6,6,Ourense\n",
    }
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode("latin-1"))


LOADED = [("fact_defunciones", Y2020, 2, None, -1), ("fact_nacimientos", Y2020, 1, None, 3), ("fact_poblacion", Y2020, 1, None, 10),
          ("fact_poblacion", Y2021, 1, None, 7), ("fact_poblacion_edad", Y2020, 1, ' "85", e máis ', 5), ("fact_poblacion_lugar", Y2020, 1, "Ourense", 6)]


def loaded(df):
    return sorted((tuple(r)[:5] for r in df.collect()), key=str)


def test_rejected_area_name_is_rejected_again(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    long = spark.createDataFrame([(3, "x" * 150)], "id_municipio bigint, nombre string")
    for _ in range(2):
        with pytest.raises(ValidationError):
            W.create_star_schema(spark, wh, long, run_id="again")
    assert wh.read("dim_municipio").count() == 0


def test_label_keeps_its_id_after_a_stopped_sync(spark, tmp_path, monkeypatch):
    wh = set_up(spark, tmp_path)
    folder = str(tmp_path / "landing")
    write_feed(spark, folder, AGE, [(1, 0, "Total", 2020, 1, 4.0, "a"), (1, 0, "Total", 2020, 1, 8.0, "b")])
    append = Warehouse.append

    def half(self, df, spec):
        append(self, df.where(F.col("rango") == "b"), spec)
        raise OSError("stopped")

    monkeypatch.setattr(Warehouse, "append", half)
    with pytest.raises(OSError, match="stopped"):
        W.sync_dimension(spark, wh, read_feed(spark, folder, AGE), AGE, "one")
    monkeypatch.undo()
    W.sync_dimension(spark, wh, read_feed(spark, folder, AGE), AGE, "two")
    W.load_feed(spark, wh, folder, AGE)
    assert rows(wh.read("dim_grupo_edad")) == [(1, "a"), (2, "b")]
