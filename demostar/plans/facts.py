"""Fact rows as the loads build them, as lazy DataFrames.

Reports and audits read the warehouse as a load would leave it: the stored
fact plus the rows the feed would append. Nothing here writes; the loads in
``plans.warehouse`` stage, check and append the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demostar.functions.counts import null_marker
from demostar.functions.dates import year_of, year_to_date
from demostar.operators.sizing import broadcast_if_small, materialize_for_reuse
from demostar.operators.dimensions import lookup_surrogate_key, new_dimension_members
from demostar.operators.transforms import anti_join_new_rows, clean_lines, pivot_feed
from demostar.sources.feeds import feed_path, read_feed
from demostar.sources.tables import Warehouse, path_exists
from demostar.specs import BIRTHS, DEATHS, POPULATION, FeedSpec

# Key columns that decide whether a fact row is already stored.
PAIR_KEYS = ("id_fecha", "id_municipio")


def match_keys_for(feed: FeedSpec, full_key: bool = False) -> list[str]:
    """Stored rows are matched on (date, area); ``full_key`` adds the category."""
    if full_key and feed.category:
        return list(feed.fact.key)
    return list(PAIR_KEYS)


def cleaned_lines(spark: SparkSession, landing_dir: str, feed: FeedSpec, year: Column | None = None) -> DataFrame:
    lines = clean_lines(read_feed(spark, landing_dir, feed), feed)
    return lines if year is None else lines.where(F.col("tempo") == year)


def latest_year(spark: SparkSession, source_dir: str, feed: FeedSpec) -> Column:
    """The last year of the fact as the load leaves it, without building its rows."""
    wh, found = Warehouse(spark, source_dir), []
    if path_exists(spark, feed_path(source_dir, feed)):
        lines = cleaned_lines(spark, source_dir, feed)
        # Without a marker for missing counts, lines without a count give no row.
        lines = lines.where(F.col("daton").isNotNull()) if feed.sentinel is None else lines
        found.append(lines.agg(F.max(year_of(year_to_date("tempo"))).alias("anio")))
    if wh.exists(feed.fact.name):
        found.append(wh.latest_year(feed.fact.name))
    return union_all(found).agg(F.max("anio")).scalar()


def synced_dimension(spark: SparkSession, source_dir: str, feed: FeedSpec) -> DataFrame:
    """The category dimension after the feed's new labels were added."""
    cat = feed.category
    dim = Warehouse(spark, source_dir).read(cat.dim.name)
    new = new_dimension_members(read_feed(spark, source_dir, feed), dim, cat, feed.min_year)
    return dim.unionByName(new)


def fact_batch(spark: SparkSession, landing_dir: str, feed: FeedSpec,
               dim: DataFrame | None = None, dim_sized: bool = False, year: Column | None = None) -> DataFrame:
    """The feed pivoted to fact rows (before the anti-join), measures as bigint.

    ``dim_sized`` says the dimension already went through ``broadcast_if_small``.
    """
    clean = cleaned_lines(spark, landing_dir, feed, year)
    if feed.category:
        cat = feed.category
        small = dim if dim_sized else broadcast_if_small(dim, materialize=True)
        clean = lookup_surrogate_key(clean, small, cat.feed_column, cat.label_column, cat.id_column,
                                     broadcast=False)
        return pivot_feed(clean, feed, cat.id_column)
    return pivot_feed(clean, feed)


def as_fact_types(df: DataFrame, feed: FeedSpec) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in feed.fact.schema.fields])


def fact_after_load(spark: SparkSession, source_dir: str, feed: FeedSpec,
                    dim: DataFrame | None = None, dim_sized: bool = False,
                    reuse: bool = False, latest: bool = False) -> DataFrame:
    """Stored fact rows (if the table exists) plus the rows the load would add.

    A folder without the landed feed is a loaded warehouse: its stored fact
    is read as it is, so every report also runs on a warehouse root. With
    ``reuse`` (for jobs that read the result several times) rows built from
    the feed are checkpointed once instead of pivoting the feed per use.
    With ``latest`` only the last year is read and pivoted.
    """
    wh = Warehouse(spark, source_dir)
    year = latest_year(spark, source_dir, feed) if latest else None
    if not path_exists(spark, feed_path(source_dir, feed)):
        return _stored(wh, feed, year)
    out = _fact_from_feed(spark, source_dir, feed, wh, dim, dim_sized, year)
    return materialize_for_reuse(out) if reuse else out


def _stored(wh: Warehouse, feed: FeedSpec, year: Column | None) -> DataFrame:
    return wh.read(feed.fact.name) if year is None else wh.read_years(feed.fact.name, year, year)


def _fact_from_feed(spark, source_dir, feed, wh, dim, dim_sized, year) -> DataFrame:
    if feed.category and dim is None:
        dim = synced_dimension(spark, source_dir, feed)
    batch = fact_batch(spark, source_dir, feed, dim, dim_sized, year)
    if not wh.exists(feed.fact.name):
        return as_fact_types(batch, feed)
    stored = _stored(wh, feed, year)
    new = anti_join_new_rows(batch, stored.select(*PAIR_KEYS), PAIR_KEYS)
    return stored.unionByName(as_fact_types(new, feed))


def population_after_load(spark: SparkSession, source_dir: str, reuse: bool = False, latest: bool = False) -> DataFrame:
    """W: the stored population fact plus the rows the population load appends; with ``latest`` those of its last year."""
    return fact_after_load(spark, source_dir, POPULATION, reuse=reuse, latest=latest)


def births_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_after_load(spark, source_dir, BIRTHS)


def deaths_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_after_load(spark, source_dir, DEATHS)


def without_markers(df: DataFrame, cols) -> DataFrame:
    """Read the not-available marker -1 as NULL in the given measures."""
    return df.withColumns({c: null_marker(c) for c in cols})


def category_fact_labelled(spark: SparkSession, source_dir: str, feed: FeedSpec,
                           reuse: bool = False, latest: bool = False) -> DataFrame:
    """The category fact with its dimension label next to the id.

    The synced dimension holds every candidate label exactly once, so the
    exact-label id lookup is one-to-one and grouping by id equals grouping by
    label. Without a stored category fact, the rows the load would build are
    therefore pivoted on the label itself, which spares two scans of the feed
    that deriving the dimension takes; with one, ids are mapped back through
    the synced dimension (small and bounded, broadcast).
    """
    cat = feed.category
    wh = Warehouse(spark, source_dir)
    year = latest_year(spark, source_dir, feed) if latest else None
    if not path_exists(spark, feed_path(source_dir, feed)):
        dim = wh.read(cat.dim.name)
        labels = broadcast_if_small(dim.select(cat.id_column, F.col(cat.label_column).alias("__label")))
        return (_stored(wh, feed, year).join(labels, cat.id_column, "left")
                .withColumnRenamed("__label", cat.label_column))
    if not wh.exists(feed.fact.name):
        rows = pivot_feed(cleaned_lines(spark, source_dir, feed, year), feed, cat.feed_column).select(
            "id_fecha", "id_municipio", F.col(cat.feed_column).alias(cat.label_column),
            *[F.col(m).cast("int").alias(m) for m in feed.measure_columns])
        return materialize_for_reuse(rows) if reuse else rows
    dim = synced_dimension(spark, source_dir, feed)
    dim = broadcast_if_small(dim, materialize=True)
    fact = fact_after_load(spark, source_dir, feed, dim, dim_sized=True, latest=latest)
    labels = dim.select(cat.id_column, F.col(cat.label_column).alias("__label"))
    return fact.join(labels, cat.id_column, "left").withColumnRenamed("__label", cat.label_column)


def with_year(df: DataFrame, date_col: str = "id_fecha") -> DataFrame:
    return df.withColumn("anio", year_of(date_col))


def union_all(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
