"""Repair category dimensions where one label is stored in several spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demostar.functions.counts import round_to_int
from demostar.functions.labels import canonical_label
from demostar.operators.quality import batch_violations, raise_on_violations
from demostar.operators.sizing import broadcast_if_small, materialize_for_reuse
from demostar.operators.transforms import UNKNOWN_SEX, clean_lines, pivot_feed
from demostar.plans.facts import PAIR_KEYS
from demostar.plans.warehouse import foreign_keys, unlisted_areas
from demostar.sources.feeds import read_feed
from demostar.sources.tables import Warehouse
from demostar.specs import AGE, BIRTHPLACE, FeedSpec


def canonical_labels(clean: DataFrame, feed: FeedSpec) -> DataFrame:
    """Each label of the lines as spelled, and its canonical spelling; normalised once per label, not per line."""
    labels = clean.select(F.col(feed.category.feed_column).alias("spelled")).distinct()
    return broadcast_if_small(labels.select("spelled", canonical_label("spelled").alias("canonical")), materialize=True)


def with_canonical_label(clean: DataFrame, feed: FeedSpec) -> DataFrame:
    """Lines with a column ``canonical``, which all spellings of a category share."""
    return clean.join(canonical_labels(clean, feed), F.col(feed.category.feed_column) == F.col("spelled")).drop("spelled")


def staying_members(dim: DataFrame, feed: FeedSpec) -> DataFrame:
    """For each member its id, the canonical label, and the member with the smallest id among those that share it."""
    cat = feed.category
    named = materialize_for_reuse(dim.select(cat.id_column, cat.label_column, canonical_label(cat.label_column).alias("canonical")))
    stays = named.groupBy("canonical").agg(F.min(F.struct(cat.id_column, cat.label_column)).alias("stays"))
    return named.select(F.col(cat.id_column).alias("member"), "canonical").join(stays, "canonical").select("member", "canonical", "stays.*")


def _rest(stored: DataFrame, rebuilt: DataFrame, members: DataFrame, feed: FeedSpec) -> DataFrame:
    """Stored rows of dates and areas that the feed no longer delivers, under the ids that stay; several spellings are averaged."""
    cat = feed.category
    ids = members.select("member", F.col(cat.id_column).alias("stays"))
    left = stored.join(rebuilt.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS), "left_anti").join(ids, F.col(cat.id_column) == F.col("member"))
    means = [round_to_int(F.avg(m)).alias(m) for m in feed.measure_columns]
    return left.groupBy(*PAIR_KEYS, F.col("stays").alias(cat.id_column)).agg(*means)


def merge_variants(wh: Warehouse, lines: DataFrame, feed: FeedSpec) -> bool:
    """Make one member of all spellings of each category and build the feed's fact anew; False if nothing changed.

    Labels that agree in canonical spelling are one category; its member with the smallest id stays, label unchanged.
    Every mean runs over the lines of all spellings. The fact is replaced before the dimension, so that no fact row ever
    points to a missing member, wherever the job stops; running it again completes it.
    """
    cat, fact = feed.category, feed.fact
    members = materialize_for_reuse(staying_members(wh.read(cat.dim.name), feed))
    stays = members.select("canonical", cat.id_column, cat.label_column).distinct()
    clean = clean_lines(lines, feed)
    keyed = with_canonical_label(clean, feed).join(broadcast_if_small(stays.select("canonical", cat.id_column)), "canonical", "left")
    rebuilt = materialize_for_reuse(pivot_feed(keyed, feed, cat.id_column, count_unknown_sex=True))
    counts = batch_violations(wh.spark, rebuilt, fact.key, fact.not_null, fact.int_columns,
                              foreign_keys(wh, feed, stays), extra={UNKNOWN_SEX: F.sum(UNKNOWN_SEX)})
    counts["orphan_id_municipio"] = max(counts["orphan_id_municipio"], unlisted_areas(wh, clean))
    raise_on_violations(fact.name, counts)
    rows = rebuilt.select(*fact.columns).unionByName(_rest(wh.read(fact.name), rebuilt, members, feed).select(*fact.columns))
    changed = wh.replace(rows, fact)
    return wh.replace(stays.select(*cat.dim.columns), cat.dim) or changed


def merge_label_variants(spark: SparkSession, wh: Warehouse, landing_dir: str, feeds=(AGE, BIRTHPLACE)) -> DataFrame:
    """Merge the spelling variants of both category dimensions; returns the rows of both facts with their labels.

    The dimensions must know the feeds' labels (``sync_dimension``). A second run changes nothing.
    """
    parts = []
    for feed in feeds:
        cat = feed.category
        merge_variants(wh, read_feed(spark, landing_dir, feed), feed)
        rows = wh.read(feed.fact.name).join(wh.read(cat.dim.name), cat.id_column)
        parts.append(rows.select(F.lit(feed.fact.name).alias("fact_table"), *PAIR_KEYS, F.col(cat.id_column).alias("id_categoria"),
                                 F.col(cat.label_column).alias("categoria"), *feed.measure_columns))
    return reduce(DataFrame.unionByName, parts)
