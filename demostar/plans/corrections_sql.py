"""Plain SQL statements of what the corrections and consistency jobs return, over the landed tables."""

from __future__ import annotations

from demostar.plans.audits_sql import _sync_order
from demostar.plans.reports_sql import POPULATION_AFTER_LOAD_CTE

REVISE_POPULATION_SQL = """
WITH lines AS (
    SELECT make_date(tempo, 1, 1) AS id_fecha, codespazo AS id_municipio, sexo, extracted_at, daton
    FROM feed_poboacion
    WHERE tempo IS NOT NULL AND codespazo IS NOT NULL AND sexo IS NOT NULL AND daton IS NOT NULL AND NOT isnan(daton)),
newest AS (
    SELECT id_fecha, id_municipio, sexo, CAST(round(avg(daton)) AS INTEGER) AS v
    FROM (SELECT *, max(extracted_at) OVER (PARTITION BY id_fecha, id_municipio, sexo) AS last FROM lines)
    WHERE extracted_at = last GROUP BY ALL),
n AS (
    SELECT id_fecha, id_municipio, max(v) FILTER (WHERE sexo = 'Total') AS t,
           max(v) FILTER (WHERE sexo = 'Homes') AS h, max(v) FILTER (WHERE sexo = 'Mulleres') AS m
    FROM newest GROUP BY ALL)
SELECT coalesce(f.id_fecha, n.id_fecha), CAST(coalesce(f.id_municipio, n.id_municipio) AS BIGINT),
       coalesce(t, poblacion_total), coalesce(h, hombres), coalesce(m, mujeres),
       CASE WHEN f.id_fecha IS NULL THEN 'inserted'
            WHEN (t IS NOT NULL AND t IS DISTINCT FROM poblacion_total) OR (h IS NOT NULL AND h IS DISTINCT FROM hombres)
                 OR (m IS NOT NULL AND m IS DISTINCT FROM mujeres) THEN 'updated'
            ELSE 'unchanged' END
FROM fact_poblacion f FULL JOIN n ON f.id_fecha = n.id_fecha AND f.id_municipio = n.id_municipio
"""


def _canonical(label: str) -> str:
    return f"lower(regexp_replace(nfc_normalize({label}), '^\\s+|\\s+$', '', 'g'))"


def _merged_fact(feed: str, label: str) -> str:
    """Fact rows of a category feed with all spellings of a label as one category."""
    return f"""
    SELECT make_date(tempo, 1, 1) AS id_fecha, codespazo AS id_municipio, c,
           CAST(round(avg(v) FILTER (WHERE sexo = 'Total')) AS INTEGER) AS poblacion_total,
           CAST(round(avg(v) FILTER (WHERE sexo = 'Homes')) AS INTEGER) AS hombres,
           CAST(round(avg(v) FILTER (WHERE sexo = 'Mulleres')) AS INTEGER) AS mujeres
    FROM (SELECT *, {_canonical(label)} AS c, CASE WHEN daton IS NULL OR isnan(daton) THEN -1 ELSE daton END AS v FROM {feed}
          WHERE tempo >= 2000 AND codespazo IS NOT NULL AND sexo IS NOT NULL AND {label} IS NOT NULL)
    GROUP BY ALL"""


def _merged(fact: str, feed: str, column: str, dim: str, label: str, id_column: str) -> str:
    return f"""
    SELECT '{fact}' AS fact_table, id_fecha, id_municipio, s.id, s.label, poblacion_total, hombres, mujeres
    FROM ({_merged_fact(feed, column)}) f
    JOIN (SELECT {_canonical(label)} AS c, min({id_column}) AS id, arg_min({label}, {id_column}) AS label
          FROM ({_sync_order(feed, column, dim, label, id_column)}) GROUP BY 1) s ON s.c = f.c"""


MERGE_LABEL_VARIANTS_SQL = (
    _merged("fact_poblacion_edad", "feed_idade", "grupos_de_idade", "dim_grupo_edad", "rango", "id_grupo_edad")
    + "\nUNION ALL\n"
    + _merged("fact_poblacion_lugar", "feed_lugar", "lugar_de_nacemento", "dim_lugar_nacimiento", "nombre", "id_lugar_nacimiento"))

BUILD_CALENDAR_SQL = """
WITH months AS (
    SELECT unnest(range(1, 13)) AS mes,
           unnest(['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
                   'Noviembre', 'Diciembre']) AS es,
           unnest(['Xaneiro', 'Febreiro', 'Marzo', 'Abril', 'Maio', 'Xuño', 'Xullo', 'Agosto', 'Setembro', 'Outubro',
                   'Novembro', 'Decembro']) AS gl)
SELECT id_fecha, anio, mes, mes_nombre, mes_nombre_gl, dia, trimestre FROM dim_fecha
UNION ALL
SELECT d, CAST(year(d) AS INTEGER), CAST(m.mes AS INTEGER), es, gl, CAST(day(d) AS INTEGER), CAST(quarter(d) AS INTEGER)
FROM (SELECT CAST(unnest(range(DATE '1996-01-01', DATE '2028-01-01', INTERVAL 1 DAY)) AS DATE) AS d) x
JOIN months m ON m.mes = month(d) WHERE d NOT IN (SELECT id_fecha FROM dim_fecha)
"""

POPULATION_BY_TERRITORY_LEVEL_SQL = f"""
{POPULATION_AFTER_LOAD_CTE},
levels AS (SELECT unnest(['provincia', 'municipio', 'distrito']) AS nivel, unnest([2, 5, 7]) AS digits),
listed AS (
    SELECT nivel, CAST(left(CAST(id_municipio AS VARCHAR), digits) AS BIGINT) AS codigo, count(*) AS n
    FROM lista_municipios, levels WHERE length(CAST(id_municipio AS VARCHAR)) = 10 GROUP BY ALL)
SELECT anio, s.nivel, s.codigo, t, h, m, k, coalesce(n, 0)
FROM (SELECT anio, nivel, CAST(left(CAST(id_municipio AS VARCHAR), digits) AS BIGINT) AS codigo,
             CAST(sum(poblacion_total) AS BIGINT) AS t, CAST(sum(hombres) AS BIGINT) AS h, CAST(sum(mujeres) AS BIGINT) AS m,
             count(poblacion_total) AS k
      FROM wy, levels WHERE length(CAST(id_municipio AS VARCHAR)) = 10 GROUP BY ALL) s
LEFT JOIN listed USING (nivel, codigo)
"""


def _figures(name: str, feed: str, label: str) -> str:
    return f"""{name} AS (
    SELECT id_fecha, id_municipio, max(v) FILTER (WHERE c = 'total') AS whole,
           CASE WHEN count(*) FILTER (WHERE c <> 'total' AND v IS NULL) = 0 THEN CAST(sum(v) FILTER (WHERE c <> 'total') AS BIGINT) END AS parts
    FROM (SELECT *, nullif(poblacion_total, -1) AS v FROM ({_merged_fact(feed, label)})) GROUP BY ALL)"""


RECONCILE_POPULATION_FACTS_SQL = f"""
{POPULATION_AFTER_LOAD_CTE},
{_figures('e', 'feed_idade', 'grupos_de_idade')},
{_figures('l', 'feed_lugar', 'lugar_de_nacemento')},
k AS (SELECT id_fecha, id_municipio FROM w UNION SELECT id_fecha, id_municipio FROM e UNION SELECT id_fecha, id_municipio FROM l),
f AS (
    SELECT CAST(year(id_fecha) AS INTEGER) AS anio, id_municipio, w.poblacion_total AS p, e.whole AS et, e.parts AS es, l.whole AS lt, l.parts AS ls
    FROM k LEFT JOIN w USING (id_fecha, id_municipio) LEFT JOIN e USING (id_fecha, id_municipio) LEFT JOIN l USING (id_fecha, id_municipio))
SELECT *, (SELECT CASE WHEN count(x) > 1 THEN max(x) - min(x) END FROM (SELECT unnest([p, et, es, lt, ls]) AS x)) FROM f
"""

def _values(feed: str, label: str | None) -> str:
    return f"""
    SELECT '{feed}' AS feed, tempo, codespazo, sexo, {_canonical(label) if label else 'CAST(NULL AS VARCHAR)'} AS categoria, extracted_at,
           CAST(round(avg(daton)) AS BIGINT) AS valor
    FROM {feed} WHERE tempo IS NOT NULL AND codespazo IS NOT NULL AND sexo IS NOT NULL AND daton IS NOT NULL AND NOT isnan(daton)
      AND {f'{label} IS NOT NULL' if label else 'true'}
    GROUP BY ALL"""


STREAM_FIGURE_HISTORY_SQL = f"""
WITH v AS ({' UNION ALL '.join([
    _values('feed_poboacion', None), _values('feed_nacementos', None), _values('feed_defuncions', None),
    _values('feed_idade', 'grupos_de_idade'), _values('feed_lugar', 'lugar_de_nacemento')])}),
c AS (SELECT *, lag(valor) OVER (PARTITION BY feed, tempo, codespazo, sexo, categoria ORDER BY extracted_at) AS before FROM v)
SELECT feed, tempo, codespazo, sexo, categoria, valor, extracted_at AS desde,
       lead(extracted_at) OVER (PARTITION BY feed, tempo, codespazo, sexo, categoria ORDER BY extracted_at) AS ata
FROM c WHERE valor IS DISTINCT FROM before
"""

CORRECTIONS_SQL = {
    "stream_figure_history": STREAM_FIGURE_HISTORY_SQL,
    "revise_population": REVISE_POPULATION_SQL,
    "merge_label_variants": MERGE_LABEL_VARIANTS_SQL,
    "build_calendar": BUILD_CALENDAR_SQL,
    "population_by_territory_level": POPULATION_BY_TERRITORY_LEVEL_SQL,
    "reconcile_population_facts": RECONCILE_POPULATION_FACTS_SQL,
}
