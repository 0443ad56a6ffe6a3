"""Calendar and month dimensions."""

from demostar.operators.dimensions import build_calendar, calendar_day_count, months, register_calendar_function


def test_calendar_span_and_leap_days(spark):
    cal = build_calendar(spark, 2002, 2025)
    assert cal.count() == 8766 == calendar_day_count(2002, 2025)
    assert cal.where("mes = 2 AND dia = 29").count() == 6
    row = cal.where("id_fecha = DATE'2024-06-30'").first()
    assert (row.anio, row.mes, row.mes_nombre, row.mes_nombre_gl, row.dia, row.trimestre) == \
        (2024, 6, "Junio", "Xuño", 30, 2)


def test_months_in_both_languages(spark):
    got = [tuple(r) for r in months(spark).orderBy("id_mes").collect()]
    assert got[0] == (1, "Enero", "Xaneiro") and got[6] == (7, "Julio", "Xullo") and len(got) == 12


def test_sql_table_function_equals_calendar(spark):
    name = register_calendar_function(spark)
    sql = spark.sql(f"SELECT * FROM {name}(1996, 2025)")
    df = build_calendar(spark, 1996, 2025)
    assert sql.count() == 10958
    assert sql.exceptAll(df).count() == 0 and df.exceptAll(sql).count() == 0
