"""Report and audit jobs against their plain-SQL statements on the landed tables."""

import os

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from demostar.plans import audits, reports
from demostar.plans.audits_sql import AUDIT_SQL, check_not_null_sql
from demostar.plans.reports_sql import REPORT_SQL
from demostar.specs import DIM_GRUPO_EDAD, DIM_LUGAR_NACIMIENTO, FACT_POBLACION, FEEDS, feed_schema

FOLDERS = ["sf0.01", "odd"]
JOBS = {**{n: getattr(reports, n) for n in REPORT_SQL},
        **{n: getattr(audits, n) for n in AUDIT_SQL if hasattr(audits, n)},
        "scan_feed_typed": audits.scan_feeds}


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duck_connection(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(set(REPORT_SQL) | set(AUDIT_SQL)))
def test_job_matches_sql(spark, data_dir, connections, folder, name):
    sf = os.path.join(data_dir, folder)
    sql = REPORT_SQL.get(name) or AUDIT_SQL[name]
    a = spark_rows(JOBS[name](spark, sf))
    b = duck_rows(connections[folder], sql)
    assert a == b, diff(a, b)


def test_not_null_matches_sql(spark, data_dir, connections):
    cols = {f.table: [c.name for c in feed_schema(f).fields] for f in FEEDS}
    cols["lista_municipios"] = ["id_municipio", "nombre"]
    for spec in (DIM_GRUPO_EDAD, DIM_LUGAR_NACIMIENTO, FACT_POBLACION):
        cols[spec.name] = spec.columns
    sf = os.path.join(data_dir, "sf0.01")
    assert spark_rows(audits.check_not_null(spark, sf)) == duck_rows(connections["sf0.01"], check_not_null_sql(cols))
