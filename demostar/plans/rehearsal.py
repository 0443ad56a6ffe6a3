"""Rehearse the jobs that write: run them on a copy of the stored tables and return what they would write.

Each job copies the stored tables of a folder into a new warehouse under the session's checkpoint folder, runs there
against the folder's landed feeds, and reads back what it wrote. The folder itself is never changed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demostar.plans import label_merge, quarantine, revisions, withdrawals
from demostar.plans import warehouse as W
from demostar.sources.feeds import read_feed
from demostar.sources.tables import Warehouse, new_run_id, scratch_root
from demostar.specs import AGE, BIRTHPLACE, BIRTHS, DEATHS, POPULATION
from demostar.streaming import extracts as S
from demostar.streaming import figures

STORED_TABLES = ("dim_grupo_edad", "dim_lugar_nacimiento", "fact_poblacion")


def fresh_warehouse(spark: SparkSession, source_dir: str, tables=STORED_TABLES) -> Warehouse:
    """A new warehouse with copies of the stored tables."""
    wh = Warehouse(spark, f"{scratch_root(spark)}/warehouse-{new_run_id()}")
    src = Warehouse(spark, source_dir)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda t: src.read(t).write.mode("errorifexists").parquet(wh.path(t)), tables))
    return wh


def _areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/lista_municipios.parquet")


def _set_up(spark: SparkSession, source_dir: str) -> Warehouse:
    wh = fresh_warehouse(spark, source_dir)
    W.create_star_schema(spark, wh, _areas(spark, source_dir), run_id="setup")
    return wh


def create_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, source_dir)
    W.create_star_schema(spark, wh, _areas(spark, source_dir))
    return W.table_row_counts(wh)


def _load(spark, source_dir, feed) -> DataFrame:
    wh = _set_up(spark, source_dir)
    results = W.load_feed(spark, wh, source_dir, feed)
    return results[-1].batch


def load_population(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, POPULATION)


def load_births(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, BIRTHS)


def load_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, DEATHS)


def load_population_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, AGE)


def load_population_by_birthplace(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, BIRTHPLACE)


def _sync(spark, source_dir, feed) -> DataFrame:
    wh = fresh_warehouse(spark, source_dir)
    res = W.sync_dimension(spark, wh, read_feed(spark, source_dir, feed), feed, new_run_id())
    spec = feed.category.dim
    return res.batch.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


def sync_age_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sync(spark, source_dir, AGE)


def sync_birthplace_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sync(spark, source_dir, BIRTHPLACE)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, source_dir)
    run_id = new_run_id()
    W.refresh_warehouse(spark, wh, source_dir, _areas(spark, source_dir), run_id=run_id)
    return W.rows_added_report(spark, wh, run_id)


def stream_population_by_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _set_up(spark, source_dir)
    name = S.run_extract_stream(spark, wh, S.feed_landing_pattern(source_dir, POPULATION), POPULATION)
    return S.stream_rows(wh, POPULATION, name)


def stream_age_by_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _set_up(spark, source_dir)
    name = S.run_extract_stream(spark, wh, S.feed_landing_pattern(source_dir, AGE), AGE)
    return S.stream_rows(wh, AGE, name)


def stream_age_by_extract_full_key(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _set_up(spark, source_dir)
    name = S.run_extract_stream(spark, wh, S.feed_landing_pattern(source_dir, AGE), AGE, full_key=True)
    return S.stream_rows(wh, AGE, name)


def stream_refresh_by_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, source_dir)
    run_id = new_run_id()
    S.stream_refresh(spark, wh, source_dir, _areas(spark, source_dir), run_id=run_id)
    return W.rows_added_report(spark, wh, run_id)


def revise_population(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _set_up(spark, source_dir)
    return revisions.revise_population(spark, wh, read_feed(spark, source_dir, POPULATION))


def merge_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _set_up(spark, source_dir)
    for feed in (AGE, BIRTHPLACE):
        W.sync_dimension(spark, wh, read_feed(spark, source_dir, feed), feed, new_run_id())
    return label_merge.merge_label_variants(spark, wh, source_dir)


def build_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, source_dir, ("dim_fecha",))
    W.extend_calendar(spark, wh, first_year=1996, last_year=2027)
    return wh.read("dim_fecha")


def stream_figure_history(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, f"{scratch_root(spark)}/warehouse-{new_run_id()}")
    return figures.stream_figure_history(spark, wh, source_dir)


def refresh_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, source_dir)
    return quarantine.refresh_with_quarantine(spark, wh, source_dir, _areas(spark, source_dir))


def withdraw_extracts(spark: SparkSession, source_dir: str, years=(2021, 2026)) -> DataFrame:
    """Withdraw the extracts downloaded in some years (UTC) after all of them were loaded."""
    wh = fresh_warehouse(spark, source_dir)
    S.stream_refresh(spark, wh, source_dir, _areas(spark, source_dir))
    downloaded = F.year(F.convert_timezone(None, F.lit("UTC"), F.col("extracted_at")))
    return withdrawals.withdraw_extracts(spark, wh, source_dir, downloaded.isin(*years))
