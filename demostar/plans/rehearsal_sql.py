"""Plain SQL statements of what the writer queries return, for DuckDB over the landed tables."""

from __future__ import annotations

from demostar.plans.audits_sql import (
    NEW_KEYS_PER_EXTRACT_SQL,
    STREAM_POPULATION_BY_EXTRACT_SQL,
    SYNC_AGE_DIMENSION_SQL,
    SYNC_BIRTHPLACE_DIMENSION_SQL,
    _sync_order,
)
from demostar.plans.reports_sql import _pivot

LOAD_POPULATION_SQL = f"""
SELECT p.id_fecha, CAST(p.id_municipio AS BIGINT) AS id_municipio, poblacion_total, hombres, mujeres
FROM ({_pivot('feed_poboacion', 'poblacion_total', False, False, having_value=True)}) p
WHERE NOT EXISTS (SELECT 1 FROM fact_poblacion f WHERE f.id_fecha = p.id_fecha AND f.id_municipio = p.id_municipio)
"""

LOAD_BIRTHS_SQL = _pivot("feed_nacementos", "nacimientos_total", True, True)
LOAD_DEATHS_SQL = _pivot("feed_defuncions", "defunciones_total", True, True)


def _category_load(feed, col, dim, label, id_col):
    return f"""
WITH d AS ({_sync_order(feed, col, dim, label, id_col)}),
p AS ({_pivot(feed, 'poblacion_total', True, True, col)})
SELECT p.id_fecha, p.id_municipio, d.{id_col}, p.poblacion_total, p.hombres, p.mujeres
FROM p JOIN d ON d.{label} = p.label
"""


LOAD_POPULATION_BY_AGE_SQL = _category_load("feed_idade", "grupos_de_idade", "dim_grupo_edad", "rango", "id_grupo_edad")
LOAD_POPULATION_BY_BIRTHPLACE_SQL = _category_load("feed_lugar", "lugar_de_nacemento", "dim_lugar_nacimiento",
                                                   "nombre", "id_lugar_nacimiento")


def _stream_category(full_key: bool, feed: str = "feed_idade", col: str = "grupos_de_idade",
                     dim: str = "dim_grupo_edad", label: str = "rango", id_col: str = "id_grupo_edad") -> str:
    part = "id_fecha, id_municipio, label" if full_key else "id_fecha, id_municipio"
    return f"""
WITH d AS ({_sync_order(feed, col, dim, label, id_col)}),
p AS (
    SELECT make_date(tempo, 1, 1) AS id_fecha, codespazo AS id_municipio, {col} AS label,
           extracted_at, extract_id,
           CAST(round(avg(CASE WHEN sexo = 'Total' THEN v END)) AS INTEGER) AS poblacion_total,
           CAST(round(avg(CASE WHEN sexo = 'Homes' THEN v END)) AS INTEGER) AS hombres,
           CAST(round(avg(CASE WHEN sexo = 'Mulleres' THEN v END)) AS INTEGER) AS mujeres
    FROM (SELECT *, coalesce(CASE WHEN isnan(daton) THEN NULL ELSE daton END, -1) AS v FROM {feed}
          WHERE tempo >= 2000 AND codespazo IS NOT NULL AND sexo IS NOT NULL AND {col} IS NOT NULL)
    GROUP BY ALL),
r AS (SELECT *, min((extracted_at, extract_id)) OVER (PARTITION BY {part}) AS first FROM p)
SELECT r.id_fecha, r.id_municipio, d.{id_col}, r.poblacion_total, r.hombres, r.mujeres
FROM r JOIN d ON d.{label} = r.label
WHERE (r.extracted_at, r.extract_id) = first
"""


STREAM_AGE_BY_EXTRACT_SQL = _stream_category(False)
STREAM_AGE_BY_EXTRACT_FULL_KEY_SQL = _stream_category(True)

CREATE_STAR_SCHEMA_SQL = """
SELECT 'dim_fecha' AS table_name, CAST(10958 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_mes', 12
UNION ALL SELECT 'dim_municipio', (SELECT count(*) FROM lista_municipios)
UNION ALL SELECT 'dim_grupo_edad', (SELECT count(*) FROM dim_grupo_edad)
UNION ALL SELECT 'dim_lugar_nacimiento', (SELECT count(*) FROM dim_lugar_nacimiento)
UNION ALL SELECT 'fact_poblacion', (SELECT count(*) FROM fact_poblacion)
UNION ALL SELECT 'fact_nacimientos', 0
UNION ALL SELECT 'fact_defunciones', 0
UNION ALL SELECT 'fact_poblacion_edad', 0
UNION ALL SELECT 'fact_poblacion_lugar', 0
"""

REFRESH_WAREHOUSE_SQL = f"""
SELECT 'dim_fecha' AS table_name, CAST(10958 AS BIGINT) AS rows_added
UNION ALL SELECT 'dim_mes', 12
UNION ALL SELECT 'dim_municipio', (SELECT count(*) FROM lista_municipios)
UNION ALL SELECT 'dim_grupo_edad', (SELECT count(*) FROM ({SYNC_AGE_DIMENSION_SQL}))
UNION ALL SELECT 'dim_lugar_nacimiento', (SELECT count(*) FROM ({SYNC_BIRTHPLACE_DIMENSION_SQL}))
UNION ALL SELECT 'fact_poblacion', (SELECT count(*) FROM ({LOAD_POPULATION_SQL}))
UNION ALL SELECT 'fact_nacimientos', (SELECT count(*) FROM ({LOAD_BIRTHS_SQL}))
UNION ALL SELECT 'fact_defunciones', (SELECT count(*) FROM ({LOAD_DEATHS_SQL}))
UNION ALL SELECT 'fact_poblacion_edad', (SELECT count(*) FROM ({LOAD_POPULATION_BY_AGE_SQL}))
UNION ALL SELECT 'fact_poblacion_lugar', (SELECT count(*) FROM ({LOAD_POPULATION_BY_BIRTHPLACE_SQL}))
"""

STREAM_REFRESH_BY_EXTRACT_SQL = f"""
SELECT 'dim_fecha' AS table_name, CAST(10958 AS BIGINT) AS rows_added
UNION ALL SELECT 'dim_mes', 12
UNION ALL SELECT 'dim_municipio', (SELECT count(*) FROM lista_municipios)
UNION ALL SELECT 'dim_grupo_edad', (SELECT count(*) FROM ({SYNC_AGE_DIMENSION_SQL}))
UNION ALL SELECT 'dim_lugar_nacimiento', (SELECT count(*) FROM ({SYNC_BIRTHPLACE_DIMENSION_SQL}))
UNION ALL SELECT 'fact_poblacion', (SELECT count(*) FROM ({STREAM_POPULATION_BY_EXTRACT_SQL}))
UNION ALL SELECT 'fact_nacimientos', (SELECT count(*) FROM ({LOAD_BIRTHS_SQL}))
UNION ALL SELECT 'fact_defunciones', (SELECT count(*) FROM ({LOAD_DEATHS_SQL}))
UNION ALL SELECT 'fact_poblacion_edad', (SELECT count(*) FROM ({STREAM_AGE_BY_EXTRACT_SQL}))
UNION ALL SELECT 'fact_poblacion_lugar', (SELECT count(*) FROM ({_stream_category(
    False, 'feed_lugar', 'lugar_de_nacemento', 'dim_lugar_nacimiento', 'nombre', 'id_lugar_nacimiento')}))
"""

WRITER_SQL = {
    "create_star_schema": CREATE_STAR_SCHEMA_SQL,
    "load_population": LOAD_POPULATION_SQL,
    "load_births": LOAD_BIRTHS_SQL,
    "load_deaths": LOAD_DEATHS_SQL,
    "sync_age_dimension": SYNC_AGE_DIMENSION_SQL,
    "sync_birthplace_dimension": SYNC_BIRTHPLACE_DIMENSION_SQL,
    "load_population_by_age": LOAD_POPULATION_BY_AGE_SQL,
    "load_population_by_birthplace": LOAD_POPULATION_BY_BIRTHPLACE_SQL,
    "refresh_warehouse": REFRESH_WAREHOUSE_SQL,
    "stream_population_by_extract": STREAM_POPULATION_BY_EXTRACT_SQL,
    "stream_age_by_extract": STREAM_AGE_BY_EXTRACT_SQL,
    "stream_age_by_extract_full_key": STREAM_AGE_BY_EXTRACT_FULL_KEY_SQL,
    "stream_refresh_by_extract": STREAM_REFRESH_BY_EXTRACT_SQL,
    "new_keys_per_extract": NEW_KEYS_PER_EXTRACT_SQL,
}
