"""Dashboard reports and yearly analytics over the population, births and deaths facts.

Every job takes the Spark session and the folder holding the landed feeds
and the stored warehouse tables, and returns a DataFrame. ``W`` below is the
population fact as the population load leaves it (stored rows plus the rows
it appends). Filters on members and the top year run before aggregation,
windows after it, and hidden members only after the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demostar.functions.counts import nan_to_null
from demostar.functions.dates import year_of
from demostar.operators.analytics import (
    drill_across,
    filter_member,
    global_sum,
    grouped_sum,
    hide_members,
    order_series,
    percent_of_total,
    period_difference,
    previous_period,
    star_join,
    top_n_periods,
)
from demostar.plans.facts import (
    births_fact,
    category_fact_labelled,
    deaths_fact,
    population_after_load,
    with_year,
    without_markers,
)
from demostar.sources.feeds import read_feed
from demostar.sources.tables import Warehouse
from demostar.specs import AGE, BIRTHPLACE, CALENDAR_LAST_YEAR, DIM_FECHA, REGION_AGGREGATE, SEX_TOTAL

AREA_LIST = "lista_municipios"


def area_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area names by id, from the area list (or the area dimension of a loaded warehouse)."""
    wh = Warehouse(spark, source_dir)
    table = AREA_LIST if wh.exists(AREA_LIST) else "dim_municipio"
    return wh.read(table).select(F.col("id_municipio").cast("bigint"), F.col("nombre").cast("string"))


def yearly_totals(w: DataFrame, measure: str = "poblacion_total") -> DataFrame:
    """Sum over all areas per year (one row per year)."""
    return grouped_sum(with_year(w), ["anio"], measure).withColumn(measure, F.col(measure).cast("bigint"))


def latest_year_rows(w: DataFrame) -> DataFrame:
    """Rows of the latest year of the fact, the year chosen over every area."""
    return top_n_periods(w, year_of("id_fecha"), 1)


# Reports of the dashboard -------------------------------------------------


def report_data_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """'Data as of': the last year of the stored calendar, whatever facts are loaded (NULL when it is empty)."""
    return Warehouse(spark, source_dir).read(DIM_FECHA.name).agg(F.max("anio").cast("int").alias("anio"))


def growth(w: DataFrame, hide=None) -> DataFrame:
    """Change of the all-area total on the previous year present.

    Every year enters the window; ``hide=None`` then shows only the latest
    year, a list hides those years instead.
    """
    totals = period_difference(yearly_totals(w), "poblacion_total", "anio")
    if hide is None:
        shown = totals.where(F.col("anio").isNotNull()).orderBy(F.desc("anio")).limit(1)
    else:
        shown = hide_members(totals, "anio", hide)
    return shown.select(F.col("anio").cast("int"), F.col("diferencia").cast("bigint"))


def report_growth(spark: SparkSession, source_dir: str, hide=None) -> DataFrame:
    return growth(population_after_load(spark, source_dir), hide)


def area_series(w: DataFrame, areas: DataFrame) -> DataFrame:
    """Population per area name and year."""
    named = star_join(w, [(areas, "id_municipio")])
    out = grouped_sum(with_year(named), ["anio", "nombre"], "poblacion_total")
    return out.select(F.col("anio").cast("int"), "nombre", F.col("poblacion_total").cast("bigint"))


def focus_series(w: DataFrame, areas: DataFrame, focus) -> DataFrame:
    """One area's series; ``focus`` is an area id or an exact name."""
    col = "id_municipio" if isinstance(focus, int) else "nombre"
    return order_series(area_series(w, filter_member(areas, col, focus)), ["anio"])


def report_focus_series(spark: SparkSession, source_dir: str, focus=REGION_AGGREGATE) -> DataFrame:
    return focus_series(population_after_load(spark, source_dir), area_names(spark, source_dir), focus)


def default_peers(areas: DataFrame, n: int = 7, focus_id: int = REGION_AGGREGATE) -> DataFrame:
    """The n areas with the smallest ids other than the focus, by name."""
    return (areas.where(F.col("id_municipio") != F.lit(focus_id))
            .orderBy("id_municipio").limit(n).select("nombre"))


def peer_series(w: DataFrame, areas: DataFrame, names) -> DataFrame:
    """Series of a listed set of areas, matched by exact name."""
    if isinstance(names, DataFrame):
        listed = areas.join(F.broadcast(names.select("nombre")), "nombre", "left_semi")
    else:
        listed = areas.where(F.col("nombre").isin(list(names)))
    return order_series(area_series(w, listed), ["anio", "nombre"])


def report_peer_series(spark: SparkSession, source_dir: str, names=None) -> DataFrame:
    areas = area_names(spark, source_dir)
    return peer_series(population_after_load(spark, source_dir), areas,
                       names if names is not None else default_peers(areas))


def focus_latest(w: DataFrame, areas: DataFrame, focus) -> DataFrame:
    """The focus area's total in the latest year chosen over all areas."""
    col = "id_municipio" if isinstance(focus, int) else "nombre"
    latest = latest_year_rows(w).join(filter_member(areas, col, focus), "id_municipio", "inner")
    return global_sum(latest, "poblacion_total").select(F.col("poblacion_total").cast("bigint"))


def report_focus_latest(spark: SparkSession, source_dir: str, focus=REGION_AGGREGATE) -> DataFrame:
    return focus_latest(population_after_load(spark, source_dir, reuse=True, latest=True), area_names(spark, source_dir), focus)


def total_latest(w: DataFrame) -> DataFrame:
    return global_sum(latest_year_rows(w), "poblacion_total").select(F.col("poblacion_total").cast("bigint"))


def report_total_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_latest(population_after_load(spark, source_dir, reuse=True, latest=True))


def share_latest(w: DataFrame, areas: DataFrame) -> DataFrame:
    """Count and share of the year's total per area in the latest year."""
    latest = latest_year_rows(w).join(areas, "id_municipio", "inner")
    per_area = grouped_sum(latest, ["id_municipio", "nombre"], "poblacion_total")
    out = percent_of_total(per_area, "poblacion_total")
    return out.select("nombre", F.col("poblacion_total").cast("bigint"), F.col("share").cast("double"))


def report_share_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return share_latest(population_after_load(spark, source_dir, reuse=True, latest=True), area_names(spark, source_dir))


def sex_shares_latest(w: DataFrame, areas: DataFrame) -> DataFrame:
    """Men and women per area in the latest year, each as a share of both together."""
    both = F.col("hombres").cast("bigint") + F.col("mujeres")
    shares = [F.try_divide(F.col(c).cast("double"), both).alias(f"share_{c}") for c in ("hombres", "mujeres")]
    # A share is NULL when either sex is, as their sum then is too.
    named = latest_year_rows(w).join(areas, "id_municipio", "left")
    return named.select("id_municipio", "nombre", "hombres", "mujeres", *shares)


def population_by_sex_share_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return sex_shares_latest(population_after_load(spark, source_dir, reuse=True, latest=True), area_names(spark, source_dir))


# Yearly analytics ----------------------------------------------------------


def population_previous_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-area total per year next to the total of the previous year present."""
    totals = yearly_totals(population_after_load(spark, source_dir))
    out = previous_period(totals, "poblacion_total", "anio", alias="poblacion_anterior")
    return out.select(F.col("anio").cast("int"), "poblacion_total", F.col("poblacion_anterior").cast("bigint"))


def population_change_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-area total per year and its change on the previous year present."""
    totals = period_difference(yearly_totals(population_after_load(spark, source_dir)),
                               "poblacion_total", "anio")
    return totals.select(F.col("anio").cast("int"), "poblacion_total", "diferencia")


def population_change_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area and year: population, change on the area's previous year, relative change.

    The window is partitioned by area, so it spreads over as many tasks as
    there are areas; each area holds only its years.
    """
    w = with_year(population_after_load(spark, source_dir))
    d = period_difference(previous_period(w, "poblacion_total", "anio", by=["id_municipio"],
                                          alias="__prev"),
                          "poblacion_total", "anio", by=["id_municipio"])
    return d.select(
        "id_municipio", F.col("anio").cast("int"), F.col("poblacion_total").cast("int"),
        F.col("diferencia").cast("bigint"),
        F.try_divide(F.col("diferencia").cast("double"), F.col("__prev").cast("double")).alias("tasa"))


def share_by_area_each_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each area's share of the all-area total of its year."""
    w = with_year(population_after_load(spark, source_dir, reuse=True)).where(F.col("poblacion_total").isNotNull())
    out = percent_of_total(w, "poblacion_total", by=["anio"])
    return out.select("id_municipio", F.col("anio").cast("int"), F.col("poblacion_total").cast("int"),
                      F.col("share").cast("double"))


def top_areas_by_population_latest(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n most populous areas in the latest year, ties by smaller id.

    Top-n is the feature here: each task keeps its n best rows and only
    those are merged.
    """
    w = population_after_load(spark, source_dir, reuse=True, latest=True)
    top = (latest_year_rows(w).where(F.col("poblacion_total").isNotNull())
           .orderBy(F.col("poblacion_total").desc(), F.col("id_municipio").asc()).limit(n))
    from pyspark.sql import Window
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("poblacion_total").desc(), F.col("id_municipio").asc())).cast("int"))
    named = ranked.join(area_names(spark, source_dir), "id_municipio", "left")
    return named.select("rank", "id_municipio", "nombre", F.col("poblacion_total").cast("int"))


def district_series_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-area totals per year for the total, men and women, summed independently."""
    w = with_year(population_after_load(spark, source_dir))
    return w.groupBy(F.col("anio").cast("int").alias("anio")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("poblacion_total", "hombres", "mujeres")])


def total_sex_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population rows whose total differs from men plus women (a rule loads never check)."""
    w = population_after_load(spark, source_dir)
    diff = F.col("poblacion_total").cast("bigint") - (F.col("hombres").cast("bigint") + F.col("mujeres").cast("bigint"))
    return (w.where(F.col("poblacion_total").isNotNull() & F.col("hombres").isNotNull()
                    & F.col("mujeres").isNotNull())
            .withColumn("diferencia", diff).where(F.col("diferencia") != 0)
            .select("id_fecha", "id_municipio", "poblacion_total", "hombres", "mujeres", "diferencia"))


def missing_area_years(spark: SparkSession, source_dir: str, first_year: int = 1996,
                       last_year: int = CALENDAR_LAST_YEAR) -> DataFrame:
    """Area-year pairs of the area list without a population row.

    Each area explodes into its years (a fixed factor per area, not a cross
    join), then stored and new keys are anti-joined.
    """
    areas = area_names(spark, source_dir).select("id_municipio")
    grid = areas.select("id_municipio", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("anio"))
    present = with_year(population_after_load(spark, source_dir)).select("id_municipio", "anio")
    return grid.join(present, ["id_municipio", "anio"], "left_anti").select(
        "id_municipio", F.col("anio").cast("int"))


# Births, deaths and population side by side --------------------------------


def _births(spark, source_dir) -> DataFrame:
    return without_markers(births_fact(spark, source_dir), ["nacimientos_total", "hombres", "mujeres"])


def _deaths(spark, source_dir) -> DataFrame:
    return without_markers(deaths_fact(spark, source_dir), ["defunciones_total", "hombres", "mujeres"])


def latest_births_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The largest year of the births fact (NULL when it is empty)."""
    return births_fact(spark, source_dir).agg(F.max(year_of("id_fecha")).cast("int").alias("anio"))


def drill_across_births_deaths_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population, births and deaths per year and area; a key of any fact appears once."""
    keys = ["anio", "id_municipio"]
    w = with_year(population_after_load(spark, source_dir)).select(*keys, "poblacion_total")
    b = with_year(_births(spark, source_dir)).select(*keys, "nacimientos_total")
    d = with_year(_deaths(spark, source_dir)).select(*keys, "defunciones_total")
    out = drill_across([w, b, d], keys)
    return out.select(F.col("anio").cast("int"), "id_municipio",
                      *[F.col(c).cast("int") for c in ("poblacion_total", "nacimientos_total", "defunciones_total")])


def natural_growth_by_area_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Births, deaths and their difference per area and year."""
    keys = ["id_municipio", "anio"]
    b = with_year(_births(spark, source_dir)).select(*keys, F.col("nacimientos_total").alias("nacimientos"))
    d = with_year(_deaths(spark, source_dir)).select(*keys, F.col("defunciones_total").alias("defunciones"))
    out = drill_across([b, d], keys)
    return out.select("id_municipio", F.col("anio").cast("int"),
                      F.col("nacimientos").cast("int"), F.col("defunciones").cast("int"),
                      (F.col("nacimientos") - F.col("defunciones")).cast("int").alias("crecimiento"))


def natural_growth_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-area births, deaths and their difference per year."""
    b = yearly_totals(_births(spark, source_dir), "nacimientos_total").withColumnRenamed("nacimientos_total", "nacimientos")
    d = yearly_totals(_deaths(spark, source_dir), "defunciones_total").withColumnRenamed("defunciones_total", "defunciones")
    out = b.join(d, "anio", "full")
    return out.select(F.col("anio").cast("int"), "nacimientos", "defunciones",
                      (F.col("nacimientos") - F.col("defunciones")).cast("bigint").alias("crecimiento"))


def crude_birth_death_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Births and deaths per thousand inhabitants for each population row with people."""
    keys = ["id_fecha", "id_municipio"]
    w = population_after_load(spark, source_dir).where(F.col("poblacion_total") > 0)
    b = _births(spark, source_dir).select(*keys, "nacimientos_total")
    d = _deaths(spark, source_dir).select(*keys, "defunciones_total")
    out = w.join(b, keys, "left").join(d, keys, "left")
    pop = F.col("poblacion_total").cast("double")
    return out.select("id_municipio", year_of("id_fecha").alias("anio"),
                      (F.lit(1000.0) * F.col("nacimientos_total") / pop).alias("natalidade"),
                      (F.lit(1000.0) * F.col("defunciones_total") / pop).alias("mortalidade"))


# Category facts --------------------------------------------------------------


def _category_fact(spark, source_dir, feed, latest: bool = False) -> DataFrame:
    fact = category_fact_labelled(spark, source_dir, feed, reuse=latest, latest=latest)
    return with_year(without_markers(fact, ["poblacion_total", "hombres", "mujeres"]))


def population_pyramid_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Men and women per age band over all areas in the latest year of the age fact."""
    latest = _category_fact(spark, source_dir, AGE, latest=True)
    return latest.groupBy("rango").agg(F.sum("hombres").cast("bigint").alias("hombres"),
                                       F.sum("mujeres").cast("bigint").alias("mujeres"))


def birthplace_share_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population by birthplace in the latest year, with shares of the non-total labels."""
    latest = _category_fact(spark, source_dir, BIRTHPLACE, latest=True)
    per = (latest.where(F.col("nombre") != F.lit(SEX_TOTAL)).groupBy("nombre")
           .agg(F.sum("poblacion_total").cast("bigint").alias("poblacion_total")))
    return percent_of_total(per, "poblacion_total").select("nombre", "poblacion_total", "share")


def age_band_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-area population per year and age band."""
    fact = _category_fact(spark, source_dir, AGE)
    return fact.groupBy(F.col("anio").cast("int").alias("anio"), "rango").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("poblacion_total", "hombres", "mujeres")])


# Components of change ---------------------------------------------------------


def net_migration_by_area_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net migration per area and year from the balancing equation.

    Population is counted on 1 January, births and deaths over the year, so
    the change from 1 January of a year to 1 January of the next, minus the
    year's births and deaths, is what moves in or out:
    ``net = P(y + 1) - P(y) - (B(y) - D(y))``. One row per area and year
    with populations on both dates and a births or deaths row; a NULL
    component gives a NULL balance. The next year is joined on the key
    (shifted by one year), never by position, so a gap gives no row.
    """
    keys = ["id_municipio", "anio"]
    w = with_year(population_after_load(spark, source_dir)).select(*keys, "poblacion_total")
    nxt = w.select("id_municipio", (F.col("anio") - 1).alias("anio"),
                   F.col("poblacion_total").alias("poblacion_siguiente"))
    b = with_year(_births(spark, source_dir)).select(*keys, F.col("nacimientos_total").alias("nacimientos"))
    d = with_year(_deaths(spark, source_dir)).select(*keys, F.col("defunciones_total").alias("defunciones"))
    vital = drill_across([b, d], keys)
    out = w.join(nxt, keys, "inner").join(vital, keys, "inner")
    change = F.col("poblacion_siguiente").cast("bigint") - F.col("poblacion_total").cast("bigint")
    natural = F.col("nacimientos").cast("bigint") - F.col("defunciones").cast("bigint")
    return out.select("id_municipio", F.col("anio").cast("int"),
                      change.alias("variacion"), natural.alias("crecimiento_natural"),
                      (change - natural).alias("saldo_migratorio"))


def sex_ratio_by_area_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Men per 100 women per area and year; NULL without a positive count of women."""
    w = with_year(population_after_load(spark, source_dir))
    return w.select("id_municipio", F.col("anio").cast("int"), "hombres", "mujeres",
                    F.try_divide(F.lit(100.0) * F.col("hombres"),
                                 F.when(F.col("mujeres") > 0, F.col("mujeres").cast("double"))).alias("razon"))


def ageing_index(lines: DataFrame, first_year: int = 2000, old: int = 65, young: int = 15) -> DataFrame:
    """People from the age ``old`` on per hundred below ``young``, per area and year of age feed lines.

    A band is known by the first number of its label, so spelling variants
    count as one band. A side is NULL if one of its bands, of those that occur
    anywhere, has no count for the area and year.
    """
    age = F.regexp_extract("grupos_de_idade", "([0-9]+)", 1).try_cast("bigint")
    lines = (lines.where((F.col("tempo") >= first_year) & (F.col("sexo") == SEX_TOTAL) & F.col("codespazo").isNotNull())
             .select(F.col("codespazo").alias("id_municipio"), F.col("tempo").cast("int").alias("anio"),
                     age.alias("age"), nan_to_null("daton").alias("n"))
             .where(F.col("age").isNotNull()))
    sides = {"maiores": F.col("age") >= old, "menores": F.col("age") < young}
    bands = {c: lines.agg(F.count_distinct(F.when(side, F.col("age")))).scalar() for c, side in sides.items()}
    counts = lines.groupBy("id_municipio", "anio", "age").agg(F.avg("n").alias("n")).groupBy("id_municipio", "anio").agg(
        *[F.sum(F.when(side, F.col("n"))).alias(c) for c, side in sides.items()],
        *[F.count(F.when(side, F.col("n"))).alias(f"counted_{c}") for c, side in sides.items()])
    whole = counts.withColumns({c: F.when(F.col(f"counted_{c}") == bands[c], F.col(c)) for c in sides})
    return whole.select("id_municipio", "anio", *sides, F.try_divide(100 * F.col("maiores"), F.col("menores")).alias("indice"))


def ageing_index_by_area_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return ageing_index(read_feed(spark, source_dir, AGE))
