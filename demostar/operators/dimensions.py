"""Dimensions: calendar and month seeds, growing label dimensions, key lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demostar.functions.dates import date_parts, year_bounds
from demostar.specs import (
    CALENDAR_FIRST_YEAR,
    CALENDAR_LAST_YEAR,
    DIM_MES,
    DIM_MUNICIPIO,
    MONTHS_ES,
    MONTHS_GL,
    CategorySpec,
)


def seed_dimension(spark: SparkSession, rows, schema) -> DataFrame:
    """A dimension from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def months(spark: SparkSession) -> DataFrame:
    """The twelve months with their Spanish and Galician names."""
    rows = [(i + 1, es, gl) for i, (es, gl) in enumerate(zip(MONTHS_ES, MONTHS_GL))]
    return seed_dimension(spark, rows, DIM_MES.schema)


def areas_from_list(area_list: DataFrame) -> DataFrame:
    """The area dimension from an area list (id, name)."""
    return area_list.select(F.col("id_municipio").cast("bigint"), F.col("nombre").cast("string"))


def generate_days(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """One row per day of the years, both ends included.

    One row per year is generated and each explodes into its days, so the
    work spreads over as many tasks as there are years.
    """
    years = spark.range(first_year, last_year + 1, numPartitions=max(1, min(64, last_year - first_year + 1)))
    start, end = year_bounds(F.col("id").cast("int"))
    return years.select(F.explode(F.sequence(start, end)).alias("id_fecha"))


def join_month_names(days: DataFrame, month_dim: DataFrame) -> DataFrame:
    """Add month names in both languages by the month of each date."""
    return days.join(F.broadcast(month_dim), F.month("id_fecha") == F.col("id_mes"), "inner")


def build_calendar(spark: SparkSession, first_year: int = CALENDAR_FIRST_YEAR,
                   last_year: int = CALENDAR_LAST_YEAR, month_dim: DataFrame | None = None) -> DataFrame:
    """The daily date dimension with year, month, names, day and quarter."""
    month_dim = month_dim if month_dim is not None else months(spark)
    days = generate_days(spark, first_year, last_year)
    parts = date_parts("id_fecha")
    return join_month_names(days, month_dim).select(
        "id_fecha", parts["anio"].alias("anio"), parts["mes"].alias("mes"),
        F.col("nombre_es").alias("mes_nombre"), F.col("nombre_gl").alias("mes_nombre_gl"),
        parts["dia"].alias("dia"), parts["trimestre"].alias("trimestre"))


def calendar_day_count(first_year: int, last_year: int) -> int:
    """Rows of a calendar, known without running it (bounds broadcasts)."""
    import calendar as _cal
    return sum(366 if _cal.isleap(y) else 365 for y in range(first_year, last_year + 1))


def first_appearance(lines: DataFrame, label_col: str, order_cols=("extracted_at", "extract_id")) -> DataFrame:
    """Distinct labels with the position of their first appearance.

    The position is the smallest (download time, extract id). Lines are first
    reduced to one row per label and extract with a hash aggregation; only
    those few rows reach the struct minimum, which Spark runs as a sort-based
    aggregation.
    """
    per_extract = (lines.where(F.col(label_col).isNotNull())
                   .select(F.col(label_col).alias("label"), *order_cols).distinct())
    return per_extract.groupBy("label").agg(F.min(F.struct(*order_cols)).alias("first"))


def find_new_members(labels: DataFrame, dim: DataFrame, dim_label: str) -> DataFrame:
    """Labels absent from a dimension; exact, case- and accent-sensitive match."""
    return labels.join(dim.select(F.col(dim_label).alias("label")), "label", "left_anti")


def assign_surrogate_keys(new: DataFrame, dim: DataFrame, id_col: str, label_col: str,
                          order_cols=("first.extracted_at", "first.extract_id")) -> DataFrame:
    """Give new members the next integer ids after the largest stored id.

    Ids follow first appearance, ties by label in code point order. The
    window runs over distinct new labels only, a set bounded by the label
    vocabulary rather than by the data.
    """
    next_base = dim.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    w = Window.orderBy(*[F.col(c) for c in order_cols], F.col("label"))
    return new.select(
        (next_base + F.row_number().over(w)).cast("bigint").alias(id_col),
        F.col("label").alias(label_col))


def new_dimension_members(lines: DataFrame, dim: DataFrame, cat: CategorySpec,
                          min_year: int | None) -> DataFrame:
    """Feed labels the dimension lacks, with the ids they will get."""
    cand = lines
    if min_year is not None:
        cand = cand.where(F.col("tempo") >= F.lit(min_year))
    labels = first_appearance(cand, cat.feed_column)
    new = find_new_members(labels, dim, cat.label_column)
    return assign_surrogate_keys(new, dim, cat.id_column, cat.label_column)


def lookup_surrogate_key(df: DataFrame, dim: DataFrame, left_on: str, right_on: str,
                         id_col: str, broadcast: bool = True) -> DataFrame:
    """Swap a label for its id (left join; an unknown label gets NULL)."""
    d = dim.select(F.col(right_on).alias("__label"), F.col(id_col))
    d = F.broadcast(d) if broadcast else d
    return df.join(d, F.col(left_on) == F.col("__label"), "left").drop("__label")


def area_dimension(area_list: DataFrame) -> DataFrame:
    return areas_from_list(area_list).select(*DIM_MUNICIPIO.columns)


def register_calendar_function(spark: SparkSession, name: str = "calendar_days") -> str:
    """Register the calendar generator as a SQL table function of the session.

    ``SELECT * FROM calendar_days(2002, 2025)`` then returns the same rows as
    ``build_calendar(spark, 2002, 2025)``, for callers that work in SQL.
    """
    es = ", ".join(f"'{m}'" for m in MONTHS_ES)
    gl = ", ".join(f"'{m}'" for m in MONTHS_GL)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(first_year INT, last_year INT)
        RETURNS TABLE (id_fecha DATE, anio INT, mes INT, mes_nombre STRING, mes_nombre_gl STRING,
                       dia INT, trimestre INT)
        RETURN SELECT d, year(d), month(d), element_at(array({es}), month(d)),
                      element_at(array({gl}), month(d)), day(d), quarter(d)
        FROM (SELECT explode(sequence(make_date(y, 1, 1), make_date(y, 12, 31))) AS d
              FROM (SELECT explode(sequence(first_year, last_year)) AS y))""")
    return name
