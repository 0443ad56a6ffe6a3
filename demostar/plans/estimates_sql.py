"""Plain SQL statements of what the estimates and the quarantine return, over the landed tables."""

from __future__ import annotations

from demostar.plans.reports_sql import POPULATION_AFTER_LOAD_CTE

COMPLETE_POPULATION_SERIES_SQL = f"""
{POPULATION_AFTER_LOAD_CTE},
known AS (SELECT DISTINCT id_municipio, year(id_fecha) AS y, poblacion_total AS n FROM w WHERE poblacion_total IS NOT NULL),
grid AS (SELECT DISTINCT id_municipio, anio FROM known, (SELECT unnest(range(min(year(id_fecha)), max(year(id_fecha)) + 1)) AS anio FROM w)),
ends AS (SELECT g.id_municipio, anio, max(y) FILTER (WHERE y <= anio) AS a, min(y) FILTER (WHERE y >= anio) AS b
         FROM grid g JOIN known k ON g.id_municipio = k.id_municipio GROUP BY ALL)
SELECT e.id_municipio, CAST(anio AS INTEGER),
       CASE WHEN a IS NULL THEN r.n WHEN b IS NULL OR a = b THEN l.n ELSE l.n + (r.n - l.n) * (anio - a) / (b - a) END::DOUBLE,
       CASE WHEN a = anio THEN 'reported' WHEN a IS NULL OR b IS NULL THEN 'carried' ELSE 'interpolated' END
FROM ends e LEFT JOIN known l ON l.id_municipio = e.id_municipio AND l.y = a LEFT JOIN known r ON r.id_municipio = e.id_municipio AND r.y = b
"""

_LABELS = {"feed_poboacion": None, "feed_nacementos": None, "feed_defuncions": None, "feed_idade": ("grupos_de_idade", 20), "feed_lugar": ("lugar_de_nacemento", 100)}


def _implausible(feed: str, label: str | None) -> str:
    series = f"lower(regexp_replace(nfc_normalize({label}), '^\\s+|\\s+$', '', 'g'))" if label else "''"
    return f"""
    SELECT '{feed}' AS feed, extract_id, extracted_at, tempo, codespazo, sexo, {label or 'NULL::VARCHAR'} AS categoria, daton,
           median(daton) OVER (PARTITION BY codespazo, sexo, {series} ORDER BY tempo RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS m
    FROM {feed}
    WHERE tempo IS NOT NULL AND codespazo IS NOT NULL AND sexo IS NOT NULL AND daton IS NOT NULL AND NOT isnan(daton)
          {f'AND {label} IS NOT NULL' if label else ''}"""


IMPLAUSIBLE_FEED_LINES_SQL = f"""
SELECT * FROM ({' UNION ALL '.join(_implausible(feed, x and x[0]) for feed, x in _LABELS.items())})
WHERE abs(daton - m) > abs(m) / 10 AND abs(daton - m) > 5 * sqrt(abs(m) + 1)
"""


def _aside(feed: str, label: tuple[str, int] | None) -> str:
    category = f"CASE WHEN {label[0]} IS NULL OR length({label[0]}) > {label[1]} THEN 'categoria' END," if label else ""
    return f"""
    SELECT '{feed}' AS feed, extract_id, extracted_at, tempo, codespazo, sexo, {label[0] if label else 'NULL::VARCHAR'} AS categoria,
           CASE WHEN NOT isnan(daton) THEN daton END AS daton,
           list_filter([CASE WHEN tempo IS NULL OR tempo NOT BETWEEN 1996 AND 2025 THEN 'tempo' END,
                        CASE WHEN codespazo IS NULL OR codespazo NOT IN (SELECT id_municipio FROM lista_municipios) THEN 'codespazo' END,
                        CASE WHEN sexo IS NULL OR sexo NOT IN ('Homes', 'Mulleres', 'Total') THEN 'sexo' END, {category}
                        CASE WHEN NOT isnan(daton) AND round(daton) NOT BETWEEN -2147483648 AND 2147483647 THEN 'daton' END],
                       lambda x: x IS NOT NULL) AS motivos
    FROM {feed}"""


REFRESH_WITH_QUARANTINE_SQL = f"SELECT * FROM ({' UNION ALL '.join(_aside(feed, x) for feed, x in _LABELS.items())}) WHERE len(motivos) > 0"

ESTIMATES_SQL = {
    "complete_population_series": COMPLETE_POPULATION_SERIES_SQL,
    "implausible_feed_lines": IMPLAUSIBLE_FEED_LINES_SQL,
    "refresh_with_quarantine": REFRESH_WITH_QUARANTINE_SQL,
}
