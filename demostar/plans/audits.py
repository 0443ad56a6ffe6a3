"""Data-quality audits of the landed feeds and the warehouse tables.

Each job takes the Spark session and the folder of landed tables and returns
a DataFrame of findings. Checks over several tables are unions of per-table
single-pass aggregations, planned as one Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demostar.functions.counts import nan_to_null
from demostar.functions.dates import year_of
from demostar.functions.labels import canonical_label
from demostar.operators.delivery import EXTRACT_ORDER, first_delivery
from demostar.operators.dimensions import build_calendar
from demostar.operators.quality import check_not_null as _check_not_null
from demostar.operators.quality import check_primary_key, count_orphans_by_key, int32_violations, length_violations
from demostar.operators.sizing import REPEAT, broadcast_if_small, kept_together, numbered_repeats
from demostar.operators.transforms import anti_join_new_rows, clean_lines, pivot_feed
from demostar.plans.facts import (
    PAIR_KEYS,
    as_fact_types,
    category_fact_labelled,
    fact_after_load,
    fact_batch,
    synced_dimension,
    union_all,
)
from demostar.sources.feeds import read_feed, scan_feed_typed
from demostar.sources.tables import Warehouse
from demostar.specs import (
    AGE,
    BIRTHPLACE,
    BIRTHS,
    DEATHS,
    FEEDS,
    NOT_AVAILABLE,
    POPULATION,
    AUDIT_CALENDAR_FIRST_YEAR,
    AUDIT_CALENDAR_LAST_YEAR,
    REGION_AGGREGATE,
)

AREA_LIST = "lista_municipios"

# Lines of an extract that share these follow each other in the landed files.
LINES_TOGETHER = ("extract_id", "tempo", "codespazo")

# Tables whose constraints the checks cover, with their keys.
CHECKED_TABLE_KEYS: dict[str, tuple[str, ...]] = {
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


def _raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def scan_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five feeds as one typed long table (see ``sources.feeds.scan_feed_typed``)."""
    return scan_feed_typed(spark, source_dir)


def slice_feed_members(spark: SparkSession, source_dir: str, n_areas: int = 7) -> DataFrame:
    """Age feed lines of the requested areas and bands, all columns unchanged.

    Areas: the region aggregate and the n other smallest area ids; bands: the
    stored age dimension's labels, matched exactly. Both member sets are
    small and joined as broadcast semi-joins.
    """
    areas = Warehouse(spark, source_dir).read(AREA_LIST).select("id_municipio")
    others = areas.where(F.col("id_municipio") != F.lit(REGION_AGGREGATE)).orderBy("id_municipio").limit(n_areas)
    wanted_areas = others.unionByName(
        spark.createDataFrame([(REGION_AGGREGATE,)], "id_municipio bigint")).distinct()
    bands = broadcast_if_small(Warehouse(spark, source_dir).read("dim_grupo_edad").select(F.col("rango")).distinct())
    feed = _raw(spark, source_dir, AGE.table)
    return (feed.join(F.broadcast(wanted_areas), feed.codespazo == wanted_areas.id_municipio, "left_semi")
            .join(bands, feed.grupos_de_idade == bands.rango, "left_semi"))


# Constraint checks ----------------------------------------------------------


def check_primary_keys(spark: SparkSession, source_dir: str, tables=None) -> DataFrame:
    """Repeated and NULL keys per table, as key constraints would reject them."""
    tables = tables or CHECKED_TABLE_KEYS
    parts = [check_primary_key(_raw(spark, source_dir, t), keys).select(F.lit(t).alias("table_name"), "*")
             for t, keys in tables.items()]
    return union_all(parts)


def check_not_null(spark: SparkSession, source_dir: str, tables=None) -> DataFrame:
    """NULLs per column of every table, one pass per table."""
    tables = tables or list(CHECKED_TABLE_KEYS)
    parts = [_check_not_null(_raw(spark, source_dir, t)).select(
        F.lit(t).alias("table_name"), "column_name", F.col("nulls").cast("bigint")) for t in tables]
    return union_all(parts)


def check_column_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels longer than the warehouse columns and counts that overflow 32 bits."""
    checks = [
        (AGE.table, "grupos_de_idade", 20, "length"),
        (BIRTHPLACE.table, "lugar_de_nacemento", 100, "length"),
        (AREA_LIST, "nombre", 100, "length"),
    ] + [(f.table, "daton", 2147483647, "int32") for f in FEEDS]
    parts = []
    for table, col, limit, kind in checks:
        df = _raw(spark, source_dir, table)
        cond = length_violations(df, col, limit) if kind == "length" else int32_violations(col)
        parts.append(df.agg(F.count_if(cond).cast("bigint").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.lit(limit).cast("bigint").alias("max_allowed"), "violations"))
    return union_all(parts)


def check_foreign_keys(spark: SparkSession, source_dir: str,
                       first_year: int = AUDIT_CALENDAR_FIRST_YEAR,
                       last_year: int = AUDIT_CALENDAR_LAST_YEAR) -> DataFrame:
    """Orphan counts of the twelve foreign keys of the facts the loads build.

    The calendar has a size fixed by its years and is broadcast; the area
    list grows with the data, so the planner picks the join by its size.
    """
    calendar = build_calendar(spark, first_year, last_year).select("id_fecha")
    areas = Warehouse(spark, source_dir).read(AREA_LIST).select("id_municipio")
    parts = []
    for feed in FEEDS:
        dim = broadcast_if_small(synced_dimension(spark, source_dir, feed), materialize=True) if feed.category else None
        fact = fact_batch(spark, source_dir, feed, dim, dim_sized=True)
        checks = [("id_fecha", calendar, "id_fecha", True), ("id_municipio", areas, "id_municipio", False)]
        if feed.category:
            checks.append((feed.category.id_column, dim, feed.category.id_column, False))
        parts.append(count_orphans_by_key(fact, checks).select(
            F.lit(feed.fact.name).alias("fact_table"), "column_name", "orphans"))
    return union_all(parts)


def sentinel_cells_by_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows carrying the not-available marker, per fact and year."""
    parts = []
    for feed in (BIRTHS, DEATHS, AGE, BIRTHPLACE):
        fact = (category_fact_labelled(spark, source_dir, feed) if feed.category
                else fact_after_load(spark, source_dir, feed))
        m = [F.col(c) == F.lit(NOT_AVAILABLE) for c in feed.measure_columns]
        any_m = m[0] | m[1] | m[2]
        parts.append(fact.groupBy(F.year("id_fecha").cast("int").alias("anio")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(m[0]).alias("total_missing"),
            F.count_if(any_m).alias("any_missing")).select(
            F.lit(feed.fact.name).alias("fact_table"), "anio",
            *[F.col(c).cast("bigint") for c in ("rows", "total_missing", "any_missing")]))
    return union_all(parts)


# Revisions and delivery ------------------------------------------------------


def ignored_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored population rows that the current feed revises (insert-only never applies them)."""
    feed = as_fact_types(fact_batch(spark, source_dir, POPULATION), POPULATION)
    stored = Warehouse(spark, source_dir).read(POPULATION.fact.name)
    j = stored.alias("s").join(feed.alias("f"), list(PAIR_KEYS), "inner")
    pairs = [("poblacion_total", "total"), ("hombres", "hombres"), ("mujeres", "mujeres")]
    differs = None
    for c, _ in pairs:
        d = ~F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}"))
        differs = d if differs is None else differs | d
    cols = []
    for c, short in pairs:
        cols += [F.col(f"s.{c}").alias(f"stored_{short}"), F.col(f"f.{c}").alias(f"feed_{short}")]
    return j.where(differs).select("id_fecha", "id_municipio", *cols)


def fact_vintage_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the stored population rows, those that the feed revises, and by how much their totals changed."""
    stored = Warehouse(spark, source_dir).read(POPULATION.fact.name).groupBy(year_of("id_fecha").alias("anio")).agg(F.count("*").alias("filas"))
    change = F.col("feed_total").cast("bigint") - F.col("stored_total")
    revised = ignored_revisions(spark, source_dir).groupBy(year_of("id_fecha").alias("anio")).agg(
        F.count("*").alias("filas_distintas"), F.sum(change).alias("diferencia_neta"), F.sum(F.abs(change)).alias("diferencia_absoluta"))
    sums = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("filas_distintas", "diferencia_neta", "diferencia_absoluta")]
    return stored.join(revised, "anio", "left").select(F.col("anio").cast("int"), "filas", *sums)


def revision_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population cells whose value differs between the first and last extract with a value.

    Per cell and extract the mean is aggregated; the first and last
    extracts then come from min/max of a struct led by the extract order,
    both partial aggregations, so the region aggregate's cells (delivered by
    every extract) do not gather in one task.
    """
    lines = read_feed(spark, source_dir, POPULATION).where(
        F.col("tempo").isNotNull() & F.col("codespazo").isNotNull() & F.col("sexo").isNotNull())
    cell = ["tempo", "codespazo", "sexo"]
    per_extract = (lines.groupBy(*cell, *EXTRACT_ORDER)
                   .agg(F.avg(nan_to_null("daton")).alias("v"))
                   .where(F.col("v").isNotNull()))
    packed = F.struct(*[F.col(c) for c in EXTRACT_ORDER], F.col("v"))
    per_cell = per_extract.groupBy(*cell).agg(
        F.min(packed).alias("first"), F.max(packed).alias("last"),
        F.count(F.lit(1)).alias("n"))
    return (per_cell.where((F.col("n") >= 2) & (F.col("first.v") != F.col("last.v")))
            .select(*cell, F.col("first.v").alias("first_value"), F.col("last.v").alias("last_value"),
                    F.col("first.extract_id").alias("first_extract_id"),
                    F.col("last.extract_id").alias("last_extract_id")))


def late_area_years(spark: SparkSession, source_dir: str, max_delay_days: int = 180) -> DataFrame:
    """Area-years first delivered more than ``max_delay_days`` after their year's first delivery."""
    lines = scan_feed_typed(spark, source_dir).where(
        F.col("codespazo").isNotNull() & F.col("tempo").isNotNull())
    first = lines.groupBy("feed", "codespazo", "tempo").agg(F.min("extracted_at").alias("first_seen"))
    start = first.groupBy("feed", "tempo").agg(F.min("first_seen").alias("__start"))
    # One row per feed and year: few rows whatever the data size, so broadcast.
    delay_us = F.unix_micros("first_seen") - F.unix_micros("__start")
    day_us = 86400 * 1_000_000
    return (first.join(F.broadcast(start), ["feed", "tempo"], "inner")
            .where(delay_us > F.lit(max_delay_days * day_us))
            .select("feed", "codespazo", "tempo", "first_seen",
                    F.floor(delay_us / F.lit(day_us)).cast("int").alias("delay_days")))


def feed_coverage_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per feed and year, and the areas with at least one usable count."""
    lines = scan_feed_typed(spark, source_dir).where(F.col("tempo").isNotNull())
    per_area = lines.groupBy("feed", "tempo", "codespazo").agg(
        F.count(F.lit(1)).alias("n"), F.count("daton").alias("usable"))
    return per_area.groupBy("feed", "tempo").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count_if(F.col("codespazo").isNotNull() & (F.col("usable") > 0)).cast("bigint").alias("areas"))


def check_feed_duplicate_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells delivered more than once within one extract, with their distinct values."""
    lines = scan_feed_typed(spark, source_dir)
    key_ok = F.col("tempo").isNotNull() & F.col("codespazo").isNotNull() & F.col("sexo").isNotNull()
    cat_ok = F.col("categoria").isNotNull() | ~F.col("feed").isin(AGE.table, BIRTHPLACE.table)
    cell = ["feed", "extract_id", "tempo", "codespazo", "sexo", "categoria"]
    found = kept_together(lines.where(key_ok & cat_ok).select(*cell, "daton"), LINES_TOGETHER)
    # Most cells have one line and drop out before any grouping.
    repeated = found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*cell))).where("n > 1").drop("n")
    per_value = repeated.groupBy(*cell, "daton").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy(*cell).agg(F.sum("n").cast("bigint").alias("n_lines"),
                                         F.count("daton").cast("bigint").alias("n_values")))


def exact_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines repeating another line exactly (NULL equals NULL, NaN equals NaN)."""
    parts = []
    for f in FEEDS:
        raw = _raw(spark, source_dir, f.table)
        lines = numbered_repeats(raw, LINES_TOGETHER)
        parts.append(lines.agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                               F.count_if(F.col(REPEAT) == 1).cast("bigint").alias("n_distinct"))
                     .select(F.lit(f.table).alias("feed"), "n_lines", "n_distinct",
                             (F.col("n_lines") - F.col("n_distinct")).alias("n_repeats")))
    return union_all(parts)


def label_variants_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category labels spelled more than one way (NFC, trimmed, lower-cased alike).

    Lines are first counted per raw spelling, so the Python normaliser only
    sees distinct labels.
    """
    parts = []
    for f in (AGE, BIRTHPLACE):
        col = f.category.feed_column
        spellings = (_raw(spark, source_dir, f.table).where(F.col(col).isNotNull())
                     .groupBy(F.col(col).alias("spelling")).agg(F.count(F.lit(1)).cast("bigint").alias("n_lines")))
        parts.append(spellings.select(F.lit(f.table).alias("feed"), canonical_label("spelling").alias("canonical"),
                                      "spelling", "n_lines"))
    labels = union_all(parts)
    groups = (labels.groupBy("feed", "canonical").agg(F.count(F.lit(1)).alias("__k"))
              .where(F.col("__k") >= 2).drop("__k"))
    return labels.join(groups, ["feed", "canonical"], "left_semi").select("feed", "canonical", "spelling", "n_lines")


def extract_pivot(spark: SparkSession, source_dir: str, feed=POPULATION) -> DataFrame:
    """The feed pivoted per extract: one row per key and extract, by the load's rule."""
    clean = clean_lines(read_feed(spark, source_dir, feed), feed)
    return pivot_feed(clean, feed, extra_keys=EXTRACT_ORDER)


def first_delivered_rows(spark: SparkSession, source_dir: str, feed=POPULATION) -> DataFrame:
    """Rows an extract-by-extract load appends: each new pair from its first extract."""
    rows = extract_pivot(spark, source_dir, feed)
    firsts = first_delivery(rows, PAIR_KEYS, feed.measure_columns)
    wh = Warehouse(spark, source_dir)
    if wh.exists(feed.fact.name):
        firsts = anti_join_new_rows(firsts, wh.read_keys(feed.fact.name, PAIR_KEYS), PAIR_KEYS)
    return firsts


def new_keys_per_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per population extract: its landed lines and the fact rows it adds when loaded in order."""
    lines = (read_feed(spark, source_dir, POPULATION).groupBy("extract_id")
             .agg(F.min("extracted_at").alias("extracted_at"), F.count(F.lit(1)).cast("bigint").alias("lines")))
    added = (first_delivered_rows(spark, source_dir).groupBy("extract_id")
             .agg(F.count(F.lit(1)).cast("bigint").alias("new_keys")))
    return (lines.join(added, "extract_id", "left")
            .select("extract_id", "extracted_at", "lines", F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys")))
