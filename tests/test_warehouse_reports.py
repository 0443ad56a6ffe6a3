"""Reports on a refreshed warehouse root equal the same reports computed from the landed tables."""

import os

import pytest

from compare import spark_rows
from demostar.plans import reports
from demostar.plans import warehouse as W
from demostar.sources.tables import Warehouse

REPORTS = ["report_share_latest", "report_growth", "population_change_by_area", "natural_growth_by_year",
           "crude_birth_death_rates", "age_band_series", "birthplace_share_latest", "net_migration_by_area_year"]


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    landing = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    src = Warehouse(spark, landing)
    for t in ("fact_poblacion", "dim_grupo_edad", "dim_lugar_nacimiento"):
        src.read(t).write.parquet(wh.path(t))
    W.refresh_warehouse(spark, wh, landing, spark.read.parquet(f"{landing}/lista_municipios.parquet"))
    return landing, wh.root


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_warehouse_equals_report_on_landing(spark, loaded, name):
    landing, root = loaded
    job = getattr(reports, name)
    assert spark_rows(job(spark, root)) == spark_rows(job(spark, landing))
