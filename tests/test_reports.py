"""Report semantics: previous row, hidden years, latest year chosen over all areas, golden values."""

import datetime as dt

from conftest import write_feed, write_table
from demostar.operators.analytics import period_difference
from demostar.operators.dimensions import build_calendar
from demostar.plans import audits as A
from demostar.plans import reports as R
from demostar.specs import AGE, FACT_POBLACION, POPULATION


def fact(spark, rows):
    return spark.createDataFrame([(dt.date(y, 1, 1), a, t, None, None) for y, a, t in rows], FACT_POBLACION.schema)


def areas(spark, rows):
    return spark.createDataFrame(rows, "id_municipio bigint, nombre string")


def test_gap_year_uses_previous_row(spark):
    w = fact(spark, [(2020, 1, 100), (2021, 1, 90), (2023, 1, 95)])
    got = sorted(tuple(r) for r in period_difference(R.yearly_totals(w), "poblacion_total", "anio")
                 .select("anio", "diferencia").collect())
    assert got == [(2020, None), (2021, -10), (2023, 5)]


def test_hidden_years_still_feed_the_window(spark):
    w = fact(spark, [(2020, 1, 100), (2021, 1, 90), (2023, 1, 95)])
    assert [tuple(r) for r in R.growth(w, hide=[2020, 2021]).collect()] == [(2023, 5)]
    assert [tuple(r) for r in R.growth(w).collect()] == [(2023, 5)]


def test_latest_year_is_chosen_before_the_area_filter(spark):
    w = fact(spark, [(2024, 1, 10), (2025, 2, 20)])
    a = areas(spark, [(1, "One"), (2, "Two")])
    assert R.focus_latest(w, a, "One").first()[0] is None
    assert R.focus_latest(w, a, "Two").first()[0] == 20


def test_golden_dashboard_values(spark):
    # Latest-year figures of two areas and a district total of 24,684; the
    # split of the other 9,781 people over six areas is made up for the test.
    others = [1500, 1600, 1700, 1681, 1650, 1650]
    rows = [(2025, 1, 947), (2025, 2, 13956)] + [(2025, 3 + i, n) for i, n in enumerate(others)]
    rows += [(2024, 1, 5000)]
    w = fact(spark, rows)
    names = [(1, "Castrelo do Val"), (2, "Verín")] + [(3 + i, f"Area {i}") for i in range(6)]
    a = areas(spark, names)
    assert R.focus_latest(w, a, "Verín").first()[0] == 13956
    assert R.total_latest(w).first()[0] == 24684
    share = {r[0]: r[2] for r in R.share_latest(w, a).collect()}
    assert round(share["Castrelo do Val"], 6) == 0.038365
    assert round(share["Verín"], 6) == 0.565386
    assert abs(sum(share.values()) - 1.0) < 1e-9


def test_peer_series_keeps_only_listed_names(spark):
    w = fact(spark, [(2020, 1, 1), (2020, 2, 2), (2021, 2, 3), (2020, 3, 4)])
    a = areas(spark, [(1, "A"), (2, "B"), (3, "C")])
    got = [tuple(r) for r in R.peer_series(w, a, ["B", "C"]).collect()]
    assert got == [(2020, "B", 2), (2020, "C", 4), (2021, "B", 3)]


def test_data_year_reads_the_calendar_not_the_facts(spark, tmp_path):
    build_calendar(spark, 2029, 2030).write.parquet(f"{tmp_path}/dim_fecha.parquet")
    assert [tuple(r) for r in R.report_data_year(spark, str(tmp_path)).collect()] == [(2030,)]


def test_sex_shares_need_both_sexes(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day, 1, 9, 1, 3), (day, 2, 9, None, 3), (day, 3, 9, 0, 0), (dt.date(2023, 1, 1), 4, 9, 1, 1)]
    found = R.sex_shares_latest(spark.createDataFrame(rows, FACT_POBLACION.schema), areas(spark, [(1, "A"), (2, "B")]))
    assert sorted(map(tuple, found.collect())) == [(1, "A", 1, 3, 0.25, 0.75), (2, "B", None, 3, None, None), (3, None, 0, 0, None, None)]


def test_ageing_index_needs_every_band(spark, tmp_path):
    lines = [
        (1, 0, "Total", 2020, 1, 10.0, "0-4 anos"), (2, 9, "Total", 2020, 1, 20.0, " 0-4 ANOS"), (1, 0, "Total", 2020, 1, 5.0, "10-14 anos"),
        (1, 0, "Total", 2020, 1, 40.0, "65-69 anos"), (1, 0, "Total", 2020, 1, 99.0, "Total"), (1, 0, "Homes", 2020, 1, 7.0, "0-4 anos"),
        (1, 0, "Total", 2020, 2, 3.0, "0-4 anos"), (1, 0, "Total", 2020, 2, float("nan"), "10-14 anos"), (1, 0, "Total", 2020, 2, 6.0, "65-69 anos"),
        (1, 0, "Total", 2020, 3, 8.0, "20-24 anos"), (1, 0, "Total", 1999, 1, 8.0, "0-4 anos"), (1, 0, "Total", 2020, None, 8.0, "0-4 anos"),
    ]
    write_feed(spark, tmp_path, AGE, lines)
    found = R.ageing_index_by_area_year(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(1, 2020, 40.0, 20.0, 200.0), (2, 2020, 6.0, None, None), (3, 2020, None, None, None)]


def test_drift_lists_years_without_changes(spark, tmp_path):
    lines = [(1, 0, "Total", 2020, 1, 12.0), (1, 0, "Total", 2020, 2, 5.0), (1, 0, "Total", 2021, 1, 7.0)]
    write_feed(spark, tmp_path, POPULATION, lines)
    write_table(spark, tmp_path, "fact_poblacion", fact(spark, [(2020, 1, 10), (2020, 2, 9), (2020, 3, 1), (2021, 1, 7)]).collect(), FACT_POBLACION.schema)
    assert sorted(map(tuple, A.fact_vintage_drift(spark, str(tmp_path)).collect())) == [(2020, 3, 2, -2, 6), (2021, 1, 0, 0, 0)]
