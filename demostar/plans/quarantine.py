"""Refreshes that set bad lines aside with their reasons, so that one of them never stops the others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demostar.functions.counts import fits_int32, nan_to_null
from demostar.operators.sizing import broadcast_if_small
from demostar.plans.warehouse import refresh_warehouse
from demostar.sources.feeds import category_column, read_feed
from demostar.sources.tables import Warehouse
from demostar.specs import CALENDAR_FIRST_YEAR, CALENDAR_LAST_YEAR, FEEDS, SEX_LABELS, FeedSpec, TableSpec

QUARANTINE = TableSpec("lines_set_aside", T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("extract_id", T.LongType()), T.StructField("extracted_at", T.TimestampType()),
    T.StructField("tempo", T.IntegerType()), T.StructField("codespazo", T.LongType()), T.StructField("sexo", T.StringType()),
    T.StructField("categoria", T.StringType()), T.StructField("daton", T.DoubleType()), T.StructField("motivos", T.ArrayType(T.StringType()))]), key=())


def with_reasons(lines: DataFrame, feed: FeedSpec, areas: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Add ``motivos``: the columns for which a line cannot be loaded. A missing count is no reason.

    ``areas`` holds each known area once, in the column ``listed``.
    """
    fails: dict[str, Column] = {
        "tempo": ~F.col("tempo").between(first_year, last_year),
        "codespazo": F.col("listed").isNull(),
        "sexo": ~F.col("sexo").isin(*SEX_LABELS),
        "daton": ~fits_int32(nan_to_null("daton")),
    }
    wrong = {name: F.coalesce(test, F.lit(name != "daton")) for name, test in fails.items()}
    if feed.category:
        wrong["categoria"] = F.coalesce(F.length(feed.category.feed_column) > feed.category.max_length, F.lit(True))
    order = [name for name in ("tempo", "codespazo", "sexo", "categoria", "daton") if name in wrong]
    reasons = F.array_compact(F.array(*[F.when(wrong[name], F.lit(name)) for name in order]))
    return lines.join(areas, F.col("codespazo") == F.col("listed"), "left").withColumn("motivos", reasons).drop("listed")


def refresh_with_quarantine(spark: SparkSession, wh: Warehouse, landing_dir: str, area_list: DataFrame,
                            first_year: int = CALENDAR_FIRST_YEAR, last_year: int = CALENDAR_LAST_YEAR, run_id: str | None = None) -> DataFrame:
    """Load the five feeds without the lines that cannot be loaded, and return those with their reasons.

    They are stored in the table ``lines_set_aside``, which always holds what is wrong in the feeds as they are landed
    now: a second run finds the same lines and writes none again, and lines that were corrected at the source leave it.
    """
    areas = broadcast_if_small(area_list.select(F.col("id_municipio").cast("bigint").alias("listed")).distinct())
    checked = [(feed, with_reasons(read_feed(spark, landing_dir, feed), feed, areas, first_year, last_year)) for feed in FEEDS]
    aside = [lines.where(F.size("motivos") > 0).select(F.lit(feed.table).alias("feed"), "extract_id", "extracted_at", "tempo", "codespazo", "sexo",
                                                       category_column(feed).alias("categoria"), nan_to_null("daton").alias("daton"), "motivos")
             for feed, lines in checked]
    wh.create_if_missing(QUARANTINE)
    wh.replace(reduce(DataFrame.unionByName, aside), QUARANTINE)
    good = {feed.table: lines.where(F.size("motivos") == 0).drop("motivos") for feed, lines in checked}
    refresh_warehouse(spark, wh, landing_dir, area_list, run_id=run_id, lines=good, first_year=first_year, last_year=last_year)
    return wh.read(QUARANTINE.name, QUARANTINE)
