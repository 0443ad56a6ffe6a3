"""Estimates from the landed series: missing years, later years, and counts that do not fit their neighbours."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demostar.functions.counts import nan_to_null
from demostar.functions.dates import year_of
from demostar.operators.sizing import broadcast_if_small, kept_together
from demostar.plans.facts import population_after_load
from demostar.plans.label_merge import with_canonical_label
from demostar.sources.feeds import read_feed
from demostar.specs import AGE, FEEDS, SEX_MEN, SEX_WOMEN, FeedSpec

# Lowest ages of the five-year bands; the last one is open.
AGES = tuple(range(0, 90, 5))
FERTILE_AGES = range(15, 50, 5)
STEP = 5


def complete_population_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The population of every area in every year of the fact, estimated where it is missing.

    Between two known years the estimate lies on the straight line between them (``interpolated``); before the first
    and after the last it is their figure (``carried``). Each known row brings the years up to the next one, so the job
    shuffles known rows only. Areas without any known figure are left out.
    """
    w = population_after_load(spark, source_dir, reuse=True).select("id_municipio", year_of("id_fecha").alias("y"), "poblacion_total")
    first, last = (w.agg(f("y")).scalar() for f in (F.min, F.max))
    known = w.where(F.col("poblacion_total").isNotNull()).groupBy("id_municipio", "y").agg(F.max("poblacion_total").cast("double").alias("n"))
    by_area = Window.partitionBy("id_municipio").orderBy("y")
    known = known.select("*", F.lead("y").over(by_area).alias("next_y"), F.lead("n").over(by_area).alias("next_n"), F.lag("y").over(by_area).isNull().alias("earliest"))
    years = F.sequence(F.when(F.col("earliest"), first).otherwise(F.col("y")), F.coalesce(F.col("next_y") - 1, last))
    line = F.col("n") + (F.col("next_n") - F.col("n")) * (F.col("anio") - F.col("y")) / (F.col("next_y") - F.col("y"))
    inside = (F.col("anio") > F.col("y")) & F.col("next_y").isNotNull()
    return known.withColumn("anio", F.explode(years)).select(
        "id_municipio", F.col("anio").cast("int"), F.when(inside, line).otherwise(F.col("n")).alias("poblacion"),
        F.when(F.col("anio") == F.col("y"), "reported").when(inside, "interpolated").otherwise("carried").alias("orixe"))


def _age_counts(lines: DataFrame, base: int) -> DataFrame:
    """Per area the counts of each band as arrays by lowest age, for both sexes, in the base year and five years before."""
    lines = lines.where(F.col("tempo").isin(base - STEP, base) & F.col("sexo").isin(SEX_MEN, SEX_WOMEN) & F.col("codespazo").isNotNull())
    bands = {f"{a}-{a + STEP - 1} anos": a for a in AGES[:-1]} | {f"{AGES[-1]} e máis anos": AGES[-1]}
    listed = F.create_map(*[F.lit(x) for pair in bands.items() for x in pair])
    aged = with_canonical_label(lines.where(F.col(AGE.category.feed_column).isNotNull()), AGE).withColumn("age", listed[F.col("canonical")])
    means = aged.where(F.col("age").isNotNull()).groupBy("codespazo", "sexo", "tempo", "age").agg(F.avg(nan_to_null("daton")).alias("n"))

    def counts(sex: str, year: int) -> Column:
        here = (F.col("sexo") == sex) & (F.col("tempo") == year)
        return F.array(*[F.max(F.when(here & (F.col("age") == a), F.col("n"))) for a in AGES])

    arrays = [counts(sex, year).alias(name) for sex, s in ((SEX_MEN, "men"), (SEX_WOMEN, "women")) for year, name in ((base, s), (base - STEP, f"{s}_before"))]
    return means.groupBy("codespazo").agg(*arrays, F.count(F.when(F.col("tempo") == base, F.col("n"))).alias("known")).where("known > 0").drop("known")


def projected_population(lines: DataFrame, base: int = 2024, last: int = 2044) -> DataFrame:
    """Men and women per area and five-year age band after the base year, from lines of the age feed.

    Each band is the next younger one five years earlier, times how that age group grew or shrank in the five years
    before the base year (Hamilton-Perry). Those of 80 and over together become those of 85 and over. The youngest band
    keeps its ratio to women of 15 to 49. A missing count or an empty group leaves every figure that needs it NULL.
    """
    get = lambda name, k: F.get(F.col(name), F.lit(k))
    top = len(AGES) - 1
    fertile = [AGES.index(a) for a in FERTILE_AGES]
    mothers = lambda name: reduce(Column.__add__, [get(name, k) for k in fertile])
    rows, years = _age_counts(lines, base), range(base + STEP, last + 1, STEP)
    for s in ("men", "women"):
        growth = [F.try_divide(get(s, k + 1), get(f"{s}_before", k)) for k in range(top - 1)]
        growth.append(F.try_divide(get(s, top), get(f"{s}_before", top - 1) + get(f"{s}_before", top)))
        rows = rows.withColumns({f"{s}_growth": F.array(*growth), f"{s}_births": F.try_divide(get(s, 0), mothers("women"))})
    now = {"men": "men", "women": "women"}
    for year in years:
        older = {}
        for s, name in now.items():
            moved = [get(name, k) * get(f"{s}_growth", k) for k in range(top - 1)]
            older[f"{s}_{year}"] = F.array(*moved, (get(name, top - 1) + get(name, top)) * get(f"{s}_growth", top - 1))
        # The youngest band comes first, so women of band k are one place further down before it is added.
        rows = rows.withColumns(older)
        born = reduce(Column.__add__, [get(f"women_{year}", k - 1) for k in fertile])
        rows = rows.withColumns({f"{s}_{year}": F.concat(F.array(born * F.col(f"{s}_births")), F.col(f"{s}_{year}")) for s in now})
        now = {s: f"{s}_{year}" for s in now}
    series = [F.struct(F.lit(sex).alias("sexo"), F.lit(year).alias("anio"), F.col(f"{s}_{year}").alias("n")) for sex, s in ((SEX_MEN, "men"), (SEX_WOMEN, "women")) for year in years]
    out = rows.select(F.col("codespazo").alias("id_municipio"), F.explode(F.array(*series)).alias("s")).select("id_municipio", "s.sexo", "s.anio", F.posexplode("s.n").alias("k", "poblacion"))
    return out.select("id_municipio", "sexo", "anio", (F.col("k") * STEP).cast("int").alias("idade"), "poblacion")


def project_population_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Men and women per area and age band in 2029, 2034, 2039 and 2044."""
    return projected_population(read_feed(spark, source_dir, AGE))


def implausible_lines(lines: DataFrame, feed: FeedSpec, years: int = 2) -> DataFrame:
    """Lines whose count is far from the median of the same series at most ``years`` years away.

    Far is more than a tenth of the median and more than five times its square root. A series is an area, a sex and, in
    feeds by category, a label however spelled. Equal counts of a year are added up before a window over the neighbouring
    years, so a series that every extract repeats stays small, and only the few counts found return to their lines.
    """
    known = lines.withColumn("daton", nan_to_null("daton")).dropna(subset=["tempo", "codespazo", "sexo", "daton"])
    label = F.lit(None).cast("string")
    if feed.category:
        label = F.col(feed.category.feed_column)
        known = with_canonical_label(known.where(label.isNotNull()), feed)
    else:
        known = known.withColumn("canonical", F.lit(""))
    series = ["codespazo", "sexo", "canonical"]
    # Lines of an area, sex and year are next to each other in the files; their equal counts are added up first.
    counts = kept_together(known.select(*series, "tempo", "daton"), ["codespazo", "sexo", "tempo"]).groupBy(*series, "tempo", "daton").agg(F.count(F.lit(1)).alias("times"))
    near = Window.partitionBy(*series).orderBy("tempo").rangeBetween(-years, years)
    expected = kept_together(counts, ["codespazo", "sexo"]).withColumn("esperado", F.percentile("daton", 0.5, F.col("times")).over(near))
    size, apart = F.abs("esperado"), F.abs(F.col("daton") - F.col("esperado"))
    wrong = broadcast_if_small(expected.where((apart > size / 10) & (apart > 5 * F.sqrt(size + 1))).drop("times"), materialize=True)
    far = known.join(wrong, [*series, "tempo", "daton"])
    return far.select(F.lit(feed.table).alias("feed"), "extract_id", "extracted_at", "tempo", "codespazo", "sexo", label.alias("categoria"), "daton", "esperado")


def implausible_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed counts of all five feeds that do not fit the neighbouring years."""
    return reduce(DataFrame.unionByName, [implausible_lines(read_feed(spark, source_dir, feed), feed) for feed in FEEDS])
