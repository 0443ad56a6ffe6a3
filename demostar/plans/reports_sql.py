"""Plain SQL statements of what the report and analytics jobs return.

Each constant is one self-contained query over the landed tables (feeds,
stored fact and dimensions registered as views under their table names).
The test suite runs them in DuckDB and compares their rows with the Spark
jobs; they restate the rules independently of the DataFrame code.
"""

from __future__ import annotations


def _pivot(feed: str, total: str, floor: bool, sentinel: bool, category: str | None = None,
           having_value: bool = False) -> str:
    """Fact rows of a feed: the mean per sex label, rounded half away from zero."""
    daton = "coalesce(CASE WHEN isnan(daton) THEN NULL ELSE daton END, -1)" if sentinel \
        else "CASE WHEN isnan(daton) THEN NULL ELSE daton END"
    where = ["tempo IS NOT NULL", "codespazo IS NOT NULL", "sexo IS NOT NULL"]
    if floor:
        where.append("tempo >= 2000")
    cat_sel, cat_grp = "", ""
    if category:
        where.append(f"{category} IS NOT NULL")
        cat_sel, cat_grp = f", {category} AS label", ", label"
    having = "HAVING count(v) > 0" if having_value else ""
    return f"""
    SELECT id_fecha, id_municipio{cat_grp},
           CAST(round(avg(CASE WHEN sexo = 'Total' THEN v END)) AS INTEGER) AS {total},
           CAST(round(avg(CASE WHEN sexo = 'Homes' THEN v END)) AS INTEGER) AS hombres,
           CAST(round(avg(CASE WHEN sexo = 'Mulleres' THEN v END)) AS INTEGER) AS mujeres
    FROM (SELECT make_date(tempo, 1, 1) AS id_fecha, codespazo AS id_municipio, sexo{cat_sel},
                 {daton} AS v
          FROM {feed} WHERE {' AND '.join(where)})
    GROUP BY id_fecha, id_municipio{cat_grp} {having}"""


# Population fact after the load: stored rows plus new (date, area) rows.
POPULATION_AFTER_LOAD_CTE = f"""
WITH feed_pivot AS ({_pivot('feed_poboacion', 'poblacion_total', False, False, having_value=True)}),
w AS (
    SELECT id_fecha, CAST(id_municipio AS BIGINT) AS id_municipio, poblacion_total, hombres, mujeres
    FROM fact_poblacion
    UNION ALL
    SELECT p.id_fecha, p.id_municipio, p.poblacion_total, p.hombres, p.mujeres FROM feed_pivot p
    WHERE NOT EXISTS (SELECT 1 FROM fact_poblacion f
                      WHERE f.id_fecha = p.id_fecha AND f.id_municipio = p.id_municipio)
),
wy AS (SELECT *, CAST(year(id_fecha) AS INTEGER) AS anio FROM w),
yearly AS (SELECT anio, CAST(sum(poblacion_total) AS BIGINT) AS poblacion_total FROM wy GROUP BY anio),
latest AS (SELECT * FROM wy WHERE anio = (SELECT max(anio) FROM wy))
"""

# Births and deaths facts as their loads build them, markers read as NULL.
BIRTHS_DEATHS_CTE = f"""
b AS (SELECT id_fecha, id_municipio, CAST(year(id_fecha) AS INTEGER) AS anio,
             nullif(nacimientos_total, -1) AS nacimientos_total
      FROM ({_pivot('feed_nacementos', 'nacimientos_total', True, True)})),
d AS (SELECT id_fecha, id_municipio, CAST(year(id_fecha) AS INTEGER) AS anio,
             nullif(defunciones_total, -1) AS defunciones_total
      FROM ({_pivot('feed_defuncions', 'defunciones_total', True, True)}))
"""


def _category_fact(feed: str, category: str) -> str:
    """A category fact by label, markers read as NULL (labels map one-to-one to ids)."""
    return f"""
WITH f AS (SELECT CAST(year(id_fecha) AS INTEGER) AS anio, label,
                  nullif(poblacion_total, -1) AS poblacion_total,
                  nullif(hombres, -1) AS hombres, nullif(mujeres, -1) AS mujeres
           FROM ({_pivot(feed, 'poblacion_total', True, True, category)})),
fl AS (SELECT * FROM f WHERE anio = (SELECT max(anio) FROM f))
"""


REPORT_GROWTH_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT anio, diferencia FROM (
    SELECT anio, poblacion_total - lag(poblacion_total) OVER (ORDER BY anio) AS diferencia FROM yearly)
WHERE anio = (SELECT max(anio) FROM yearly)
"""

REPORT_FOCUS_SERIES_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT wy.anio, m.nombre, CAST(sum(wy.poblacion_total) AS BIGINT) AS poblacion_total
FROM wy JOIN lista_municipios m ON m.id_municipio = wy.id_municipio
WHERE m.id_municipio = 15
GROUP BY wy.anio, m.nombre ORDER BY wy.anio
"""

REPORT_PEER_SERIES_SQL = POPULATION_AFTER_LOAD_CTE + """
, peers AS (SELECT nombre FROM lista_municipios WHERE id_municipio <> 15 ORDER BY id_municipio LIMIT 7)
SELECT wy.anio, m.nombre, CAST(sum(wy.poblacion_total) AS BIGINT) AS poblacion_total
FROM wy JOIN lista_municipios m ON m.id_municipio = wy.id_municipio
WHERE m.nombre IN (SELECT nombre FROM peers)
GROUP BY wy.anio, m.nombre ORDER BY wy.anio, m.nombre
"""

REPORT_FOCUS_LATEST_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT CAST(sum(poblacion_total) AS BIGINT) AS poblacion_total FROM latest WHERE id_municipio = 15
"""

REPORT_TOTAL_LATEST_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT CAST(sum(poblacion_total) AS BIGINT) AS poblacion_total FROM latest
"""

REPORT_SHARE_LATEST_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT m.nombre, CAST(l.poblacion_total AS BIGINT) AS poblacion_total,
       l.poblacion_total / nullif(CAST((SELECT sum(poblacion_total) FROM latest) AS DOUBLE), 0) AS share
FROM latest l JOIN lista_municipios m ON m.id_municipio = l.id_municipio
"""

POPULATION_PREVIOUS_YEAR_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT anio, poblacion_total, lag(poblacion_total) OVER (ORDER BY anio) AS poblacion_anterior FROM yearly
"""

POPULATION_CHANGE_BY_YEAR_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT anio, poblacion_total,
       poblacion_total - lag(poblacion_total) OVER (ORDER BY anio) AS diferencia FROM yearly
"""

POPULATION_CHANGE_BY_AREA_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT id_municipio, anio, poblacion_total,
       CAST(poblacion_total - prev AS BIGINT) AS diferencia,
       (poblacion_total - prev) / nullif(CAST(prev AS DOUBLE), 0) AS tasa
FROM (SELECT *, lag(poblacion_total) OVER (PARTITION BY id_municipio ORDER BY anio) AS prev FROM wy)
"""

SHARE_BY_AREA_EACH_YEAR_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT id_municipio, anio, poblacion_total,
       poblacion_total / nullif(CAST(sum(poblacion_total) OVER (PARTITION BY anio) AS DOUBLE), 0) AS share
FROM wy WHERE poblacion_total IS NOT NULL
"""

TOP_AREAS_BY_POPULATION_LATEST_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT CAST(row_number() OVER (ORDER BY l.poblacion_total DESC, l.id_municipio) AS INTEGER) AS rank,
       l.id_municipio, m.nombre, l.poblacion_total
FROM latest l LEFT JOIN lista_municipios m ON m.id_municipio = l.id_municipio
WHERE l.poblacion_total IS NOT NULL
ORDER BY l.poblacion_total DESC, l.id_municipio LIMIT 10
"""

DISTRICT_SERIES_BY_SEX_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT anio, CAST(sum(poblacion_total) AS BIGINT) AS poblacion_total,
       CAST(sum(hombres) AS BIGINT) AS hombres, CAST(sum(mujeres) AS BIGINT) AS mujeres
FROM wy GROUP BY anio
"""

TOTAL_SEX_MISMATCH_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT id_fecha, id_municipio, poblacion_total, hombres, mujeres,
       CAST(poblacion_total AS BIGINT) - (CAST(hombres AS BIGINT) + mujeres) AS diferencia
FROM w WHERE poblacion_total IS NOT NULL AND hombres IS NOT NULL AND mujeres IS NOT NULL
  AND poblacion_total <> hombres + mujeres
"""

MISSING_AREA_YEARS_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT CAST(m.id_municipio AS BIGINT) AS id_municipio, CAST(y.anio AS INTEGER) AS anio
FROM lista_municipios m, range(1996, 2026) y(anio)
WHERE NOT EXISTS (SELECT 1 FROM wy WHERE wy.id_municipio = m.id_municipio AND wy.anio = y.anio)
"""

LATEST_BIRTHS_YEAR_SQL = "WITH " + BIRTHS_DEATHS_CTE + """
SELECT max(anio) AS anio FROM b
"""

DRILL_ACROSS_BIRTHS_DEATHS_POPULATION_SQL = POPULATION_AFTER_LOAD_CTE + ", " + BIRTHS_DEATHS_CTE + """
, k AS (SELECT anio, id_municipio FROM wy UNION SELECT anio, id_municipio FROM b
        UNION SELECT anio, id_municipio FROM d)
SELECT k.anio, k.id_municipio, wy.poblacion_total, b.nacimientos_total, d.defunciones_total
FROM k LEFT JOIN wy ON wy.anio = k.anio AND wy.id_municipio = k.id_municipio
       LEFT JOIN b ON b.anio = k.anio AND b.id_municipio = k.id_municipio
       LEFT JOIN d ON d.anio = k.anio AND d.id_municipio = k.id_municipio
"""

NATURAL_GROWTH_BY_AREA_YEAR_SQL = "WITH " + BIRTHS_DEATHS_CTE + """
, k AS (SELECT anio, id_municipio FROM b UNION SELECT anio, id_municipio FROM d)
SELECT k.id_municipio, k.anio, b.nacimientos_total AS nacimientos, d.defunciones_total AS defunciones,
       CAST(b.nacimientos_total - d.defunciones_total AS INTEGER) AS crecimiento
FROM k LEFT JOIN b ON b.anio = k.anio AND b.id_municipio = k.id_municipio
       LEFT JOIN d ON d.anio = k.anio AND d.id_municipio = k.id_municipio
"""

NATURAL_GROWTH_BY_YEAR_SQL = "WITH " + BIRTHS_DEATHS_CTE + """
, bsum AS (SELECT anio, CAST(sum(nacimientos_total) AS BIGINT) AS n FROM b GROUP BY anio),
dy AS (SELECT anio, CAST(sum(defunciones_total) AS BIGINT) AS n FROM d GROUP BY anio)
SELECT coalesce(bsum.anio, dy.anio) AS anio, bsum.n AS nacimientos, dy.n AS defunciones,
       bsum.n - dy.n AS crecimiento
FROM bsum FULL JOIN dy ON bsum.anio = dy.anio
"""

CRUDE_BIRTH_DEATH_RATES_SQL = POPULATION_AFTER_LOAD_CTE + ", " + BIRTHS_DEATHS_CTE + """
SELECT w.id_municipio, CAST(year(w.id_fecha) AS INTEGER) AS anio,
       1000.0 * b.nacimientos_total / w.poblacion_total AS natalidade,
       1000.0 * d.defunciones_total / w.poblacion_total AS mortalidade
FROM w LEFT JOIN b ON b.id_fecha = w.id_fecha AND b.id_municipio = w.id_municipio
       LEFT JOIN d ON d.id_fecha = w.id_fecha AND d.id_municipio = w.id_municipio
WHERE w.poblacion_total > 0
"""

POPULATION_PYRAMID_LATEST_SQL = _category_fact("feed_idade", "grupos_de_idade") + """
SELECT label AS rango, CAST(sum(hombres) AS BIGINT) AS hombres, CAST(sum(mujeres) AS BIGINT) AS mujeres
FROM fl GROUP BY label
"""

BIRTHPLACE_SHARE_LATEST_SQL = _category_fact("feed_lugar", "lugar_de_nacemento") + """
, per AS (SELECT label AS nombre, CAST(sum(poblacion_total) AS BIGINT) AS poblacion_total
          FROM fl WHERE label <> 'Total' GROUP BY label)
SELECT nombre, poblacion_total,
       poblacion_total / nullif(CAST((SELECT sum(poblacion_total) FROM per) AS DOUBLE), 0) AS share
FROM per
"""

AGE_BAND_SERIES_SQL = _category_fact("feed_idade", "grupos_de_idade") + """
SELECT anio, label AS rango, CAST(sum(poblacion_total) AS BIGINT) AS poblacion_total,
       CAST(sum(hombres) AS BIGINT) AS hombres, CAST(sum(mujeres) AS BIGINT) AS mujeres
FROM f GROUP BY anio, label
"""

NET_MIGRATION_BY_AREA_YEAR_SQL = POPULATION_AFTER_LOAD_CTE + ", " + BIRTHS_DEATHS_CTE + """
, k AS (SELECT anio, id_municipio FROM b UNION SELECT anio, id_municipio FROM d),
v AS (SELECT k.anio, k.id_municipio, b.nacimientos_total AS nb, d.defunciones_total AS nd
      FROM k LEFT JOIN b USING (anio, id_municipio) LEFT JOIN d USING (anio, id_municipio))
SELECT p.id_municipio, p.anio,
       CAST(n.poblacion_total AS BIGINT) - p.poblacion_total AS variacion,
       CAST(v.nb AS BIGINT) - v.nd AS crecimiento_natural,
       (CAST(n.poblacion_total AS BIGINT) - p.poblacion_total) - (CAST(v.nb AS BIGINT) - v.nd) AS saldo_migratorio
FROM wy p JOIN wy n ON n.id_municipio = p.id_municipio AND n.anio = p.anio + 1
JOIN v ON v.id_municipio = p.id_municipio AND v.anio = p.anio
"""

SEX_RATIO_BY_AREA_YEAR_SQL = POPULATION_AFTER_LOAD_CTE + """
SELECT id_municipio, anio, hombres, mujeres,
       CASE WHEN mujeres > 0 THEN 100.0 * hombres / mujeres END AS razon
FROM wy
"""

REPORT_SQL = {
    "report_growth": REPORT_GROWTH_SQL,
    "report_focus_series": REPORT_FOCUS_SERIES_SQL,
    "report_peer_series": REPORT_PEER_SERIES_SQL,
    "report_focus_latest": REPORT_FOCUS_LATEST_SQL,
    "report_total_latest": REPORT_TOTAL_LATEST_SQL,
    "report_share_latest": REPORT_SHARE_LATEST_SQL,
    "population_previous_year": POPULATION_PREVIOUS_YEAR_SQL,
    "population_change_by_year": POPULATION_CHANGE_BY_YEAR_SQL,
    "population_change_by_area": POPULATION_CHANGE_BY_AREA_SQL,
    "share_by_area_each_year": SHARE_BY_AREA_EACH_YEAR_SQL,
    "top_areas_by_population_latest": TOP_AREAS_BY_POPULATION_LATEST_SQL,
    "district_series_by_sex": DISTRICT_SERIES_BY_SEX_SQL,
    "total_sex_mismatch": TOTAL_SEX_MISMATCH_SQL,
    "missing_area_years": MISSING_AREA_YEARS_SQL,
    "latest_births_year": LATEST_BIRTHS_YEAR_SQL,
    "drill_across_births_deaths_population": DRILL_ACROSS_BIRTHS_DEATHS_POPULATION_SQL,
    "natural_growth_by_area_year": NATURAL_GROWTH_BY_AREA_YEAR_SQL,
    "natural_growth_by_year": NATURAL_GROWTH_BY_YEAR_SQL,
    "crude_birth_death_rates": CRUDE_BIRTH_DEATH_RATES_SQL,
    "population_pyramid_latest": POPULATION_PYRAMID_LATEST_SQL,
    "birthplace_share_latest": BIRTHPLACE_SHARE_LATEST_SQL,
    "age_band_series": AGE_BAND_SERIES_SQL,
    "net_migration_by_area_year": NET_MIGRATION_BY_AREA_YEAR_SQL,
    "sex_ratio_by_area_year": SEX_RATIO_BY_AREA_YEAR_SQL,
}
