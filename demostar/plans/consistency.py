"""Do the facts cover the same people? Sums over territories, and the population as three facts give it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demostar.functions.counts import null_marker
from demostar.functions.dates import year_of
from demostar.operators.transforms import pivot_feed
from demostar.plans.facts import PAIR_KEYS, cleaned_lines, population_after_load
from demostar.plans.label_merge import with_canonical_label
from demostar.sources.tables import Warehouse
from demostar.specs import AGE, BIRTHPLACE, SEX_TOTAL, FeedSpec

# Digits of a ten-digit section code that name the larger area it lies in.
TERRITORY_DIGITS = {"provincia": 2, "municipio": 5, "distrito": 7}
SECTION_DIGITS = 10


def _code(area: str | Column, digits: int, of: int = SECTION_DIGITS) -> Column:
    return F.floor((F.col(area) if isinstance(area, str) else area) / F.lit(10 ** (of - digits))).cast("bigint")


def _levels(rows: DataFrame) -> DataFrame:
    """Each district's row once per territory it lies in."""
    most = max(TERRITORY_DIGITS.values())
    levels = [F.struct(F.lit(name).alias("nivel"), _code("distrito", digits, most).alias("codigo")) for name, digits in TERRITORY_DIGITS.items()]
    return rows.withColumn("level", F.explode(F.array(*levels))).select("*", "level.*")


def population_by_territory_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population per year of every province, municipality and district, with how many of their sections are known.

    Only ten-digit section codes count, so that aggregates are not added twice. Sections are summed once, per district;
    the larger territories add up districts. ``secciones`` counts sections with a total that year, ``secciones_lista``
    those the area list has.
    """
    def sections(df: DataFrame) -> DataFrame:
        return df.where(F.length(F.col("id_municipio").cast("string")) == SECTION_DIGITS).withColumn("distrito", _code("id_municipio", TERRITORY_DIGITS["distrito"]))

    measures = ("poblacion_total", "hombres", "mujeres")
    districts = sections(population_after_load(spark, source_dir)).groupBy(year_of("id_fecha").alias("anio"), "distrito").agg(
        *[F.sum(m).alias(m) for m in measures], F.count("poblacion_total").alias("secciones"))
    sums = _levels(districts).groupBy("anio", "nivel", "codigo").agg(*[F.sum(c).alias(c) for c in (*measures, "secciones")])
    wh = Warehouse(spark, source_dir)
    areas = spark.read.parquet(f"{source_dir}/lista_municipios.parquet") if wh.exists("lista_municipios") else wh.read("dim_municipio")
    listed = _levels(sections(areas).groupBy("distrito").agg(F.count("id_municipio").alias("n"))).groupBy("nivel", "codigo").agg(F.sum("n").alias("n"))
    return sums.join(listed, ["nivel", "codigo"], "left").select("anio", "nivel", "codigo", *measures, "secciones", F.coalesce("n", F.lit(0)).cast("bigint").alias("secciones_lista"))


def _category_figures(spark: SparkSession, source_dir: str, feed: FeedSpec, name: str) -> DataFrame:
    """Per date and area, the population of the category Total and the sum over all others; all spellings are one category."""
    rows = pivot_feed(with_canonical_label(cleaned_lines(spark, source_dir, feed), feed), feed, "canonical")
    figure, whole = null_marker(feed.total_column), F.col("canonical") == SEX_TOTAL.lower()
    known = F.count_if(~whole & figure.isNull()) == 0
    return rows.groupBy(*PAIR_KEYS).agg(F.max(F.when(whole, figure)).cast("int").alias(f"{name}_total"),
                                        F.when(known, F.sum(F.when(~whole, figure))).cast("bigint").alias(f"{name}_suma"))


def reconcile_population_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The population of every area and year as the population, age and birthplace facts give it, and how far they are apart.

    ``diferencia`` is the largest minus the smallest known figure, NULL if fewer than two are known. The category facts
    count all spellings of a label as one category, as after ``merge_label_variants``.
    """
    facts = [population_after_load(spark, source_dir).select(*PAIR_KEYS, F.col("poblacion_total").alias("poblacion")),
             _category_figures(spark, source_dir, AGE, "edad"), _category_figures(spark, source_dir, BIRTHPLACE, "lugar")]
    rows = reduce(lambda a, b: a.join(b, list(PAIR_KEYS), "full"), facts)
    names = ("poblacion", "edad_total", "edad_suma", "lugar_total", "lugar_suma")
    figures = [F.col(c).cast("bigint") for c in names]
    known = sum((c.isNotNull().cast("int") for c in figures), F.lit(0))
    return rows.select(year_of("id_fecha").alias("anio"), "id_municipio", *names, F.when(known > 1, F.greatest(*figures) - F.least(*figures)).alias("diferencia"))
