"""Plain SQL statements of what the audit jobs return.

Self-contained queries over the landed tables, registered as views under
their table names; the test suite runs them in DuckDB against the Spark jobs.
"""

from __future__ import annotations

from demostar.plans.reports_sql import _pivot

_FEEDS = ("feed_poboacion", "feed_nacementos", "feed_defuncions", "feed_idade", "feed_lugar")
_CATEGORY = {"feed_idade": "grupos_de_idade", "feed_lugar": "lugar_de_nacemento"}


def _typed_union() -> str:
    parts = []
    for f in _FEEDS:
        cat = _CATEGORY.get(f, "CAST(NULL AS VARCHAR)")
        parts.append(f"SELECT '{f}' AS feed, extract_id, extracted_at, sexo, tempo, codespazo, "
                     f"{cat} AS categoria, CASE WHEN isnan(daton) THEN NULL ELSE daton END AS daton FROM {f}")
    return "\nUNION ALL\n".join(parts)


SCAN_FEED_TYPED_SQL = _typed_union()

SLICE_FEED_MEMBERS_SQL = """
WITH areas AS (SELECT 15 AS id UNION
               SELECT id FROM (SELECT id_municipio AS id FROM lista_municipios WHERE id_municipio <> 15
                               ORDER BY id_municipio LIMIT 7))
SELECT * FROM feed_idade
WHERE codespazo IN (SELECT id FROM areas) AND grupos_de_idade IN (SELECT rango FROM dim_grupo_edad)
"""

_PK = {
    "feed_poboacion": ("extract_id", "tempo", "codespazo", "sexo"),
    "feed_nacementos": ("extract_id", "tempo", "codespazo", "sexo"),
    "feed_defuncions": ("extract_id", "tempo", "codespazo", "sexo"),
    "feed_idade": ("extract_id", "tempo", "codespazo", "sexo", "grupos_de_idade"),
    "feed_lugar": ("extract_id", "tempo", "codespazo", "sexo", "lugar_de_nacemento"),
    "lista_municipios": ("id_municipio",),
    "dim_grupo_edad": ("id_grupo_edad",),
    "dim_lugar_nacimiento": ("id_lugar_nacimiento",),
    "fact_poblacion": ("id_fecha", "id_municipio"),
}

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
       (SELECT count(*) FROM (SELECT {', '.join(k)} FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)}
                              GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM {t} WHERE {' OR '.join(c + ' IS NULL' for c in k)}) AS null_keys"""
    for t, k in _PK.items())


def check_not_null_sql(columns: dict[str, list[str]]) -> str:
    """NULL counts per column; the column lists come from the tables' schemas."""
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS nulls FROM {t}"
        for t, cols in columns.items() for c in cols)


CHECK_COLUMN_LIMITS_SQL = "\nUNION ALL\n".join(
    [
        "SELECT 'feed_idade', 'grupos_de_idade', 20, count(*) FILTER (WHERE length(grupos_de_idade) > 20) FROM feed_idade",
        "SELECT 'feed_lugar', 'lugar_de_nacemento', 100, count(*) FILTER (WHERE length(lugar_de_nacemento) > 100) FROM feed_lugar",
        "SELECT 'lista_municipios', 'nombre', 100, count(*) FILTER (WHERE length(nombre) > 100) FROM lista_municipios",
    ] + [
        f"SELECT '{f}', 'daton', 2147483647, count(*) FILTER (WHERE NOT isnan(daton) AND "
        f"(round(daton) > 2147483647 OR round(daton) < -2147483648)) FROM {f}"
        for f in _FEEDS
    ])


def _sync_order(feed: str, col: str, dim: str, label: str, id_col: str) -> str:
    """Stored dimension plus the new labels with their next ids."""
    return f"""
    SELECT {id_col}, {label} FROM {dim}
    UNION ALL
    SELECT (SELECT coalesce(max({id_col}), 0) FROM {dim})
           + row_number() OVER (ORDER BY first_at, first_id, label) AS {id_col}, label AS {label}
    FROM (SELECT {col} AS label, arg_min(extracted_at, struct_pack(a := extracted_at, b := extract_id)) AS first_at,
                 arg_min(extract_id, struct_pack(a := extracted_at, b := extract_id)) AS first_id
          FROM {feed} WHERE tempo >= 2000 AND {col} IS NOT NULL GROUP BY {col}) c
    WHERE label NOT IN (SELECT {label} FROM {dim})"""


SYNC_AGE_DIMENSION_SQL = f"""
SELECT * FROM ({_sync_order('feed_idade', 'grupos_de_idade', 'dim_grupo_edad', 'rango', 'id_grupo_edad')})
WHERE rango NOT IN (SELECT rango FROM dim_grupo_edad)
"""

SYNC_BIRTHPLACE_DIMENSION_SQL = f"""
SELECT * FROM ({_sync_order('feed_lugar', 'lugar_de_nacemento', 'dim_lugar_nacimiento', 'nombre', 'id_lugar_nacimiento')})
WHERE nombre NOT IN (SELECT nombre FROM dim_lugar_nacimiento)
"""


def _fk_block(fact: str, pivot: str, cat: str | None = None, labels_sql: str | None = None) -> list[str]:
    out = [
        f"SELECT '{fact}' AS fact_table, 'id_fecha' AS column_name, count(*) FILTER "
        f"(WHERE id_fecha NOT BETWEEN DATE '2002-01-01' AND DATE '2025-12-31') AS orphans FROM ({pivot})",
        f"SELECT '{fact}', 'id_municipio', count(*) FILTER (WHERE id_municipio NOT IN "
        f"(SELECT id_municipio FROM lista_municipios)) FROM ({pivot})",
    ]
    if cat:
        # The synced dimension holds the stored labels and every candidate label of the feed.
        out.append(f"SELECT '{fact}', '{cat}', count(*) FILTER (WHERE label NOT IN ({labels_sql})) FROM ({pivot})")
    return out


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    _fk_block("fact_poblacion", _pivot("feed_poboacion", "poblacion_total", False, False, having_value=True))
    + _fk_block("fact_nacimientos", _pivot("feed_nacementos", "nacimientos_total", True, True))
    + _fk_block("fact_defunciones", _pivot("feed_defuncions", "defunciones_total", True, True))
    + _fk_block("fact_poblacion_edad", _pivot("feed_idade", "poblacion_total", True, True, "grupos_de_idade"),
                "id_grupo_edad", "SELECT rango FROM dim_grupo_edad UNION SELECT grupos_de_idade FROM feed_idade WHERE tempo >= 2000")
    + _fk_block("fact_poblacion_lugar", _pivot("feed_lugar", "poblacion_total", True, True, "lugar_de_nacemento"),
                "id_lugar_nacimiento",
                "SELECT nombre FROM dim_lugar_nacimiento UNION SELECT lugar_de_nacemento FROM feed_lugar WHERE tempo >= 2000"))


def _sentinel(fact: str, pivot: str, total: str) -> str:
    return (f"SELECT '{fact}' AS fact_table, CAST(year(id_fecha) AS INTEGER) AS anio, count(*) AS rows, "
            f"count(*) FILTER (WHERE {total} = -1) AS total_missing, "
            f"count(*) FILTER (WHERE {total} = -1 OR hombres = -1 OR mujeres = -1) AS any_missing "
            f"FROM ({pivot}) GROUP BY 2")


SENTINEL_CELLS_BY_FACT_SQL = "\nUNION ALL\n".join([
    _sentinel("fact_nacimientos", _pivot("feed_nacementos", "nacimientos_total", True, True), "nacimientos_total"),
    _sentinel("fact_defunciones", _pivot("feed_defuncions", "defunciones_total", True, True), "defunciones_total"),
    _sentinel("fact_poblacion_edad", _pivot("feed_idade", "poblacion_total", True, True, "grupos_de_idade"),
              "poblacion_total"),
    _sentinel("fact_poblacion_lugar", _pivot("feed_lugar", "poblacion_total", True, True, "lugar_de_nacemento"),
              "poblacion_total"),
])

IGNORED_REVISIONS_SQL = f"""
WITH p AS ({_pivot('feed_poboacion', 'poblacion_total', False, False, having_value=True)})
SELECT s.id_fecha, s.id_municipio, s.poblacion_total AS stored_total, p.poblacion_total AS feed_total,
       s.hombres AS stored_hombres, p.hombres AS feed_hombres, s.mujeres AS stored_mujeres, p.mujeres AS feed_mujeres
FROM fact_poblacion s JOIN p ON p.id_fecha = s.id_fecha AND p.id_municipio = s.id_municipio
WHERE s.poblacion_total IS DISTINCT FROM p.poblacion_total OR s.hombres IS DISTINCT FROM p.hombres
   OR s.mujeres IS DISTINCT FROM p.mujeres
"""

REVISION_DELTAS_SQL = """
WITH e AS (SELECT tempo, codespazo, sexo, extract_id, extracted_at,
                  avg(CASE WHEN isnan(daton) THEN NULL ELSE daton END) AS v
           FROM feed_poboacion WHERE tempo IS NOT NULL AND codespazo IS NOT NULL AND sexo IS NOT NULL
           GROUP BY ALL HAVING v IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY tempo, codespazo, sexo ORDER BY extracted_at, extract_id) AS rn,
             row_number() OVER (PARTITION BY tempo, codespazo, sexo ORDER BY extracted_at DESC, extract_id DESC) AS rd,
             count(*) OVER (PARTITION BY tempo, codespazo, sexo) AS n FROM e)
SELECT f.tempo, f.codespazo, f.sexo, f.v AS first_value, l.v AS last_value,
       f.extract_id AS first_extract_id, l.extract_id AS last_extract_id
FROM r f JOIN r l ON f.tempo = l.tempo AND f.codespazo = l.codespazo AND f.sexo = l.sexo
WHERE f.rn = 1 AND l.rd = 1 AND f.n >= 2 AND f.v <> l.v
"""

LATE_AREA_YEARS_SQL = f"""
WITH t AS ({_typed_union()}),
fs AS (SELECT feed, codespazo, tempo, min(extracted_at) AS first_seen FROM t
       WHERE codespazo IS NOT NULL AND tempo IS NOT NULL GROUP BY ALL),
st AS (SELECT feed, tempo, min(first_seen) AS s FROM fs GROUP BY ALL)
SELECT fs.feed, fs.codespazo, fs.tempo, fs.first_seen,
       CAST(floor((epoch_us(fs.first_seen) - epoch_us(st.s)) / 86400000000) AS INTEGER) AS delay_days
FROM fs JOIN st USING (feed, tempo)
WHERE epoch_us(fs.first_seen) - epoch_us(st.s) > 180 * 86400000000
"""

FEED_COVERAGE_BY_YEAR_SQL = f"""
WITH t AS ({_typed_union()})
SELECT feed, tempo, count(*) AS lines, count(DISTINCT codespazo) FILTER (WHERE daton IS NOT NULL) AS areas
FROM t WHERE tempo IS NOT NULL GROUP BY ALL
"""

CHECK_FEED_DUPLICATE_CELLS_SQL = f"""
WITH t AS ({_typed_union()})
SELECT feed, extract_id, tempo, codespazo, sexo, categoria, count(*) AS n_lines, count(DISTINCT daton) AS n_values
FROM t WHERE tempo IS NOT NULL AND codespazo IS NOT NULL AND sexo IS NOT NULL
  AND (categoria IS NOT NULL OR feed NOT IN ('feed_idade', 'feed_lugar'))
GROUP BY ALL HAVING count(*) > 1
"""

EXACT_DUPLICATE_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feed, (SELECT count(*) FROM {f}) AS n_lines, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {f})) AS n_distinct, "
    f"(SELECT count(*) FROM {f}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {f})) AS n_repeats"
    for f in _FEEDS)

LABEL_VARIANTS_REPORT_SQL = """
WITH s AS (SELECT 'feed_idade' AS feed, grupos_de_idade AS spelling, count(*) AS n_lines FROM feed_idade
           WHERE grupos_de_idade IS NOT NULL GROUP BY ALL
           UNION ALL
           SELECT 'feed_lugar', lugar_de_nacemento, count(*) FROM feed_lugar
           WHERE lugar_de_nacemento IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lower(trim(nfc_normalize(spelling))) AS canonical FROM s)
SELECT feed, canonical, spelling, n_lines FROM c
WHERE (feed, canonical) IN (SELECT feed, canonical FROM c GROUP BY ALL HAVING count(*) >= 2)
"""

_EXTRACT_PIVOT = """
SELECT make_date(tempo, 1, 1) AS id_fecha, codespazo AS id_municipio, extracted_at, extract_id,
       CAST(round(avg(CASE WHEN sexo = 'Total' THEN v END)) AS INTEGER) AS poblacion_total,
       CAST(round(avg(CASE WHEN sexo = 'Homes' THEN v END)) AS INTEGER) AS hombres,
       CAST(round(avg(CASE WHEN sexo = 'Mulleres' THEN v END)) AS INTEGER) AS mujeres
FROM (SELECT *, CASE WHEN isnan(daton) THEN NULL ELSE daton END AS v FROM feed_poboacion
      WHERE tempo IS NOT NULL AND codespazo IS NOT NULL AND sexo IS NOT NULL)
GROUP BY ALL HAVING count(v) > 0
"""

STREAM_POPULATION_BY_EXTRACT_SQL = f"""
WITH p AS ({_EXTRACT_PIVOT}),
r AS (SELECT *, row_number() OVER (PARTITION BY id_fecha, id_municipio ORDER BY extracted_at, extract_id) AS rn FROM p)
SELECT id_fecha, id_municipio, poblacion_total, hombres, mujeres FROM r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM fact_poblacion f WHERE f.id_fecha = r.id_fecha
                             AND f.id_municipio = r.id_municipio)
"""

NEW_KEYS_PER_EXTRACT_SQL = f"""
WITH p AS ({_EXTRACT_PIVOT}),
r AS (SELECT *, row_number() OVER (PARTITION BY id_fecha, id_municipio ORDER BY extracted_at, extract_id) AS rn FROM p),
a AS (SELECT extract_id, count(*) AS n FROM r
      WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM fact_poblacion f WHERE f.id_fecha = r.id_fecha
                                   AND f.id_municipio = r.id_municipio) GROUP BY extract_id),
l AS (SELECT extract_id, min(extracted_at) AS extracted_at, count(*) AS lines FROM feed_poboacion GROUP BY extract_id)
SELECT l.extract_id, l.extracted_at, l.lines, coalesce(a.n, 0) AS new_keys FROM l LEFT JOIN a USING (extract_id)
"""

AUDIT_SQL = {
    "scan_feed_typed": SCAN_FEED_TYPED_SQL,
    "slice_feed_members": SLICE_FEED_MEMBERS_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_column_limits": CHECK_COLUMN_LIMITS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "sentinel_cells_by_fact": SENTINEL_CELLS_BY_FACT_SQL,
    "ignored_revisions": IGNORED_REVISIONS_SQL,
    "revision_deltas": REVISION_DELTAS_SQL,
    "late_area_years": LATE_AREA_YEARS_SQL,
    "feed_coverage_by_year": FEED_COVERAGE_BY_YEAR_SQL,
    "check_feed_duplicate_cells": CHECK_FEED_DUPLICATE_CELLS_SQL,
    "exact_duplicate_lines": EXACT_DUPLICATE_LINES_SQL,
    "label_variants_report": LABEL_VARIANTS_REPORT_SQL,
    "new_keys_per_extract": NEW_KEYS_PER_EXTRACT_SQL,
}
