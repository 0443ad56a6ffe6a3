"""Insert-only loads: stored rows win, reruns add nothing, bad batches write nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import write_feed, write_table
from demostar.operators.quality import ValidationError
from demostar.plans import warehouse as W
from demostar.sources.tables import Warehouse, batch_id
from demostar.specs import AGE, BIRTHS, DIM_GRUPO_EDAD, FACT_POBLACION, POPULATION

AREAS = [(1, "Area 1"), (2, "Area 2"), (15, "Region")]


def landing(spark, folder, pop=None, births=None, age=None, stored_pop=(), stored_age_dim=()):
    write_table(spark, folder, "lista_municipios", AREAS, "id_municipio bigint, nombre string")
    write_feed(spark, folder, POPULATION, pop or [(1, 0, "Total", 2020, 1, 22.0)])
    write_feed(spark, folder, BIRTHS, births or [(1, 0, "Total", 2020, 1, 3.0)])
    write_feed(spark, folder, AGE, age or [(1, 0, "Total", 2020, 1, 22.0, "Total")])
    write_table(spark, folder, "fact_poblacion", list(stored_pop), FACT_POBLACION.schema)
    write_table(spark, folder, "dim_grupo_edad", list(stored_age_dim), DIM_GRUPO_EDAD.schema)


def warehouse(spark, tmp_path, folder):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for t in ("fact_poblacion", "dim_grupo_edad"):
        Warehouse(spark, folder).read(t).write.parquet(wh.path(t))
    W.create_star_schema(spark, wh, spark.read.parquet(f"{folder}/lista_municipios.parquet"))
    return wh


def rows(wh, table):
    return sorted(tuple(r) for r in wh.read(table).collect())


def test_revision_is_ignored_and_rerun_adds_nothing(spark, tmp_path):
    folder = str(tmp_path / "landing")
    landing(spark, folder, pop=[(1, 0, "Total", 2020, 1, 25.0), (1, 0, "Total", 2021, 1, 30.0)],
            stored_pop=[(dt.date(2020, 1, 1), 1, 22, None, None)])
    wh = warehouse(spark, tmp_path, folder)
    first = W.load_feed(spark, wh, folder, POPULATION)
    assert first[-1].rows_added == 1
    second = W.load_feed(spark, wh, folder, POPULATION)
    assert second[-1].rows_added == 0
    assert rows(wh, "fact_poblacion") == [(dt.date(2020, 1, 1), 1, 22, None, None),
                                          (dt.date(2021, 1, 1), 1, 30, None, None)]


def test_create_star_schema_is_repeatable(spark, tmp_path):
    folder = str(tmp_path / "landing")
    landing(spark, folder)
    wh = warehouse(spark, tmp_path, folder)
    counts = dict((r[0], r[1]) for r in W.table_row_counts(wh).collect())
    assert counts["dim_fecha"] == 10958 and counts["dim_mes"] == 12 and counts["dim_municipio"] == 3
    again = W.create_star_schema(spark, wh, spark.read.parquet(f"{folder}/lista_municipios.parquet"))
    assert [r.rows_added for r in again] == [0, 0, 0]


def test_new_area_with_a_taken_name_fails(spark, tmp_path):
    folder = str(tmp_path / "landing")
    landing(spark, folder)
    wh = warehouse(spark, tmp_path, folder)
    clash = spark.createDataFrame([(3, "Area 1")], "id_municipio bigint, nombre string")
    with pytest.raises(ValidationError):
        W.create_star_schema(spark, wh, clash)
    assert wh.read("dim_municipio").count() == 3


def test_unknown_sex_label_fails_and_writes_nothing(spark, tmp_path):
    folder = str(tmp_path / "landing")
    landing(spark, folder, pop=[(1, 0, "Total", 2020, 1, 22.0), (1, 0, "Hombres", 2020, 1, 10.0)])
    wh = warehouse(spark, tmp_path, folder)
    with pytest.raises(ValidationError, match="unknown_sex"):
        W.load_feed(spark, wh, folder, POPULATION)
    assert wh.read("fact_poblacion").count() == 0


def test_unknown_sex_label_under_a_stored_key_still_fails(spark, tmp_path):
    folder = str(tmp_path / "landing")
    landing(spark, folder, pop=[(1, 0, "Hombres", 2020, 1, 10.0), (1, 0, "Total", 2021, 1, 5.0)],
            stored_pop=[(dt.date(2020, 1, 1), 1, 22, None, None)])
    wh = warehouse(spark, tmp_path, folder)
    with pytest.raises(ValidationError):
        W.load_feed(spark, wh, folder, POPULATION)
    assert wh.read("fact_poblacion").count() == 1


def test_orphan_year_or_area_fails(spark, tmp_path):
    folder = str(tmp_path / "landing")
    landing(spark, folder, births=[(1, 0, "Total", 2030, 1, 3.0), (1, 0, "Total", 2020, 9, 3.0)])
    wh = warehouse(spark, tmp_path, folder)
    with pytest.raises(ValidationError) as err:
        W.load_feed(spark, wh, folder, BIRTHS)
    assert "orphan_id_fecha" in str(err.value) and "orphan_id_municipio" in str(err.value)
    assert wh.read("fact_nacimientos").count() == 0


def test_long_label_fails_before_writing(spark, tmp_path):
    folder = str(tmp_path / "landing")
    landing(spark, folder, age=[(1, 0, "Total", 2020, 1, 5.0, "x" * 21)])
    wh = warehouse(spark, tmp_path, folder)
    with pytest.raises(ValidationError):
        W.load_feed(spark, wh, folder, AGE)
    assert wh.read("dim_grupo_edad").count() == 0 and wh.read("fact_poblacion_edad").count() == 0


def test_surrogate_keys_follow_first_appearance_and_never_change(spark, tmp_path):
    folder = str(tmp_path / "landing")
    landing(spark, folder, age=[(3, 2, "Total", 2020, 1, 1.0, "z"), (4, 3, "Total", 2020, 1, 1.0, "b"),
                                (5, 4, "Total", 2021, 1, 1.0, "z"), (6, 5, "Total", 2021, 1, 1.0, "a"),
                                (6, 5, "Total", 1999, 1, 1.0, "old")])
    wh = warehouse(spark, tmp_path, folder)
    W.load_feed(spark, wh, folder, AGE)
    assert rows(wh, "dim_grupo_edad") == [(1, "z"), (2, "b"), (3, "a")]
    write_feed(spark, folder, AGE, [(7, 9, "Total", 2022, 1, 1.0, "c"), (7, 9, "Total", 2022, 1, 1.0, "b")])
    W.load_feed(spark, wh, folder, AGE)
    assert rows(wh, "dim_grupo_edad") == [(1, "z"), (2, "b"), (3, "a"), (4, "c")]


def test_late_category_needs_the_full_key(spark, tmp_path):
    folder = str(tmp_path / "landing")
    landing(spark, folder, age=[(1, 0, "Total", 2020, 1, 5.0, "0-4")])
    wh = warehouse(spark, tmp_path, folder)
    W.load_feed(spark, wh, folder, AGE)
    write_feed(spark, folder, AGE, [(1, 0, "Total", 2020, 1, 5.0, "0-4"), (2, 9, "Total", 2020, 1, 7.0, "5-9")])
    late = W.load_feed(spark, wh, folder, AGE)
    assert late[0].rows_added == 1 and late[-1].rows_added == 0
    full = W.load_feed(spark, wh, folder, AGE, full_key=True)
    assert full[-1].rows_added == 1
    assert wh.read("fact_poblacion_edad").count() == 2


def test_refresh_reports_rows_added_and_reruns_add_nothing(spark, tmp_path):
    folder = str(tmp_path / "landing")
    landing(spark, folder)
    from demostar.specs import DEATHS, BIRTHPLACE, DIM_LUGAR_NACIMIENTO
    write_feed(spark, folder, DEATHS, [(1, 0, "Total", 2020, 2, 1.0)])
    write_feed(spark, folder, BIRTHPLACE, [(1, 0, "Total", 2020, 2, 1.0, "Total")])
    write_table(spark, folder, "dim_lugar_nacimiento", [], DIM_LUGAR_NACIMIENTO.schema)
    wh = Warehouse(spark, str(tmp_path / "wh2"))
    areas = spark.read.parquet(f"{folder}/lista_municipios.parquet")
    W.refresh_warehouse(spark, wh, folder, areas, run_id="one")
    got = dict((r[0], r[1]) for r in W.rows_added_report(spark, wh, "one").collect())
    assert got == {"dim_fecha": 10958, "dim_mes": 12, "dim_municipio": 3, "dim_grupo_edad": 1,
                   "dim_lugar_nacimiento": 1, "fact_poblacion": 1, "fact_nacimientos": 1,
                   "fact_defunciones": 1, "fact_poblacion_edad": 1, "fact_poblacion_lugar": 1}
    W.refresh_warehouse(spark, wh, folder, areas, run_id="two")
    again = W.rows_added_report(spark, wh, "two").agg(F.sum("rows_added")).first()[0]
    assert again == 0


def test_failed_load_keeps_earlier_loads_and_skips_later_ones(spark, tmp_path):
    from demostar.plans.warehouse import RefreshError
    from demostar.specs import BIRTHPLACE, DEATHS, DIM_LUGAR_NACIMIENTO
    folder = str(tmp_path / "landing")
    landing(spark, folder, births=[(1, 0, "Total", 2030, 1, 3.0)])
    write_feed(spark, folder, DEATHS, [(1, 0, "Total", 2020, 2, 1.0)])
    write_feed(spark, folder, BIRTHPLACE, [(1, 0, "Total", 2020, 2, 1.0, "Total")])
    write_table(spark, folder, "dim_lugar_nacimiento", [], DIM_LUGAR_NACIMIENTO.schema)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    areas = spark.read.parquet(f"{folder}/lista_municipios.parquet")
    with pytest.raises(RefreshError) as err:
        W.refresh_warehouse(spark, wh, folder, areas, run_id="bad")
    assert "feed_nacementos" in str(err.value)
    assert wh.read("fact_poblacion").count() == 1
    for t in ("fact_nacimientos", "fact_defunciones", "fact_poblacion_edad", "fact_poblacion_lugar",
              "dim_grupo_edad", "dim_lugar_nacimiento"):
        assert wh.read(t).count() == 0, t
    added = dict((r[0], r[1]) for r in W.rows_added_report(spark, wh, "bad").collect())
    assert added["fact_poblacion"] == 1 and added["fact_nacimientos"] == 0
    assert added["fact_defunciones"] == 0 and added["dim_grupo_edad"] == 0
    # The births feed is fixed; a rerun completes the refresh without repeating population.
    write_feed(spark, folder, BIRTHS, [(1, 0, "Total", 2020, 1, 3.0)])
    W.refresh_warehouse(spark, wh, folder, areas, run_id="fixed")
    added = dict((r[0], r[1]) for r in W.rows_added_report(spark, wh, "fixed").collect())
    assert added["fact_poblacion"] == 0 and added["fact_nacimientos"] == 1 and added["fact_defunciones"] == 1
    assert added["fact_poblacion_edad"] == 1 and added["fact_poblacion_lugar"] == 1


def test_replay_completes_a_half_finished_category_append(spark, tmp_path):
    folder = str(tmp_path / "landing")
    landing(spark, folder, age=[(1, 0, "Total", 2020, 1, 5.0, "0-4"), (1, 0, "Total", 2020, 1, 7.0, "5-9")])
    wh = warehouse(spark, tmp_path, folder)
    lines = spark.read.parquet(f"{folder}/{AGE.table}.parquet")
    W.load_extracts(spark, wh, lines, AGE, "run-1")
    whole = rows(wh, "fact_poblacion_edad")
    schema = wh.read("fact_poblacion_edad").schema
    spark.createDataFrame(whole[:1], schema).write.mode("overwrite").parquet(wh.path("fact_poblacion_edad"))
    spark.catalog.refreshByPath(wh.path("fact_poblacion_edad"))
    assert W.load_extracts(spark, wh, lines, AGE, "run-1")[-1].rows_added == 1
    assert len(whole) == 2 and rows(wh, "fact_poblacion_edad") == whole


def test_batches_of_a_run_are_not_those_of_a_longer_id(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    schema = FACT_POBLACION.schema
    for run in ("r1", batch_id("r1", 1), "r1-0001", "r10"):
        wh.stage(spark.createDataFrame([(dt.date(2020, 1, 1), 1, 1, 1, 1)], schema), "fact_poblacion", run, schema)
    assert [wh.read_batches("fact_poblacion", run, schema).count() for run in ("r1", "r1-0001", "r10", "r2")] == [2, 1, 1, 0]


def test_a_new_run_finishes_a_half_finished_append(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "landing")
    landing(spark, folder, age=[(1, 0, "Total", 2020, 1, 5.0, "0-4"), (1, 0, "Total", 2020, 1, 7.0, "5-9")])
    wh = warehouse(spark, tmp_path, folder)
    append = Warehouse.append

    def half(self, df, spec):
        append(self, df.limit(1) if spec.name == "fact_poblacion_edad" else df, spec)
        if spec.name == "fact_poblacion_edad":
            raise OSError("stopped")

    monkeypatch.setattr(Warehouse, "append", half)
    with pytest.raises(OSError, match="stopped"):
        W.load_feed(spark, wh, folder, AGE, "run-1")
    monkeypatch.undo()
    assert wh.read("fact_poblacion_edad").count() == 1
    W.load_feed(spark, wh, folder, AGE, "run-2")
    assert [r[3] for r in rows(wh, "fact_poblacion_edad")] == [5, 7]
    assert W.load_feed(spark, wh, folder, AGE, "run-3")[-1].rows_added == 0


def test_unlisted_area_under_a_stored_key_still_fails(spark, tmp_path):
    folder = str(tmp_path / "landing")
    landing(spark, folder, pop=[(1, 0, "Total", 2020, 99, 22.0)], stored_pop=[(dt.date(2020, 1, 1), 99, 22, None, None)])
    wh = warehouse(spark, tmp_path, folder)
    with pytest.raises(ValidationError):
        W.load_feed(spark, wh, folder, POPULATION)
    assert wh.read("fact_poblacion").count() == 1


@pytest.mark.parametrize("name", [None, "x" * 101])
def test_area_without_a_proper_name_fails(spark, tmp_path, name):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(ValidationError):
        W.create_star_schema(spark, wh, spark.createDataFrame([(3, name)], "id_municipio bigint, nombre string"))
    assert wh.read("dim_municipio").count() == 0
