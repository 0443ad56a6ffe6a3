"""Undo faulty extracts after they were loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demostar.functions.dates import year_of
from demostar.operators.delivery import EXTRACT_ORDER
from demostar.operators.dimensions import lookup_surrogate_key
from demostar.operators.sizing import broadcast_if_small, materialize_for_reuse
from demostar.operators.transforms import clean_lines, with_fact_keys
from demostar.plans.facts import PAIR_KEYS
from demostar.plans.warehouse import rows_by_extract, without_withdrawn
from demostar.sources.feeds import read_feed
from demostar.sources.tables import Warehouse
from demostar.specs import FEEDS, WITHDRAWN_EXTRACTS, FeedSpec


def _touched(wh: Warehouse, lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Dates and areas that loads brought and that a withdrawn extract delivers; no other row can change."""
    withdrawn = wh.read(WITHDRAWN_EXTRACTS.name, WITHDRAWN_EXTRACTS).where(F.col("feed") == feed.table)
    gone = clean_lines(lines, feed).join(withdrawn.select(*EXTRACT_ORDER), list(EXTRACT_ORDER), "left_semi")
    pairs = with_fact_keys(gone).select(*PAIR_KEYS).distinct()
    return materialize_for_reuse(pairs.join(wh.loaded_keys(feed.fact.name, PAIR_KEYS), list(PAIR_KEYS), "left_semi"))


def _corrected(wh: Warehouse, lines: DataFrame, feed: FeedSpec, touched: DataFrame, years: tuple[int, int]) -> DataFrame:
    """The fact in some years as loads by extract would have left it with these lines alone.

    Only touched dates and areas are built anew, from the lines of their years; rows that were stored before any load
    stay, and what was landed but not loaded yet is left to the next load.
    """
    fact, clean = feed.fact, clean_lines(lines, feed).where(F.col("tempo").between(*years))
    if cat := feed.category:
        clean = lookup_surrogate_key(clean, broadcast_if_small(wh.read(cat.dim.name)), cat.feed_column, cat.label_column, cat.id_column, broadcast=False)
    kept = wh.read_years(fact.name, *years).join(touched, list(PAIR_KEYS), "left_anti")
    rebuilt = rows_by_extract(clean, feed, choose=lambda rows: rows.join(touched, list(PAIR_KEYS), "left_semi"))
    return kept.select(*fact.columns).unionByName(rebuilt.select(*fact.columns))


def _differences(before: DataFrame, after: DataFrame, feed: FeedSpec, labels: DataFrame | None) -> DataFrame:
    """Rows that were added, removed or changed, with their figures afterwards."""
    key = list(feed.fact.key)
    old, new = (df.select(*key, F.struct(*feed.measure_columns).alias(name)) for df, name in ((before, "old"), (after, "new")))
    rows = old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    state = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    label = F.lit(None).cast("string")
    if feed.category:
        rows, label = rows.join(labels, feed.category.id_column, "left"), F.col(feed.category.label_column)
    measures = [F.col(f"new.{c}").alias(name) for c, name in zip(feed.measure_columns, ("total", "hombres", "mujeres"), strict=True)]
    return rows.select(F.lit(feed.fact.name).alias("fact_table"), *PAIR_KEYS, label.alias("categoria"), state.alias("estado"), *measures)


def withdraw_extracts(spark: SparkSession, wh: Warehouse, landing_dir: str, chosen: Column, feeds=FEEDS) -> DataFrame:
    """Bring the facts to the state they would have had if the chosen extracts had never landed; returns what differs.

    ``chosen`` is a condition on ``extract_id`` and ``extracted_at``. The extracts are listed in the table
    ``withdrawn_extracts`` first, which all later loads leave out, then each fact is replaced. A run that was stopped is
    completed by the next one, and a second run changes nothing. Dimension members keep their ids.
    """
    wh.create_if_missing(WITHDRAWN_EXTRACTS)
    extracts = [read_feed(spark, landing_dir, feed).where(chosen).select(F.lit(feed.table).alias("feed"), "extract_id", "extracted_at") for feed in feeds]
    listed = wh.read(WITHDRAWN_EXTRACTS.name, WITHDRAWN_EXTRACTS)
    wh.replace(reduce(DataFrame.unionByName, extracts, listed).distinct(), WITHDRAWN_EXTRACTS)
    found = []
    for feed in feeds:
        lines = read_feed(spark, landing_dir, feed)
        touched = _touched(wh, lines, feed)
        first, last = touched.agg(F.min(year_of("id_fecha")), F.max(year_of("id_fecha"))).first()
        # Without any touched row, no year is compared.
        years = (first, last) if first is not None else (0, 0)
        before = wh.read_years(feed.fact.name, *years)
        if first is not None:
            other_years = wh.read(feed.fact.name).where(~F.coalesce(year_of("id_fecha").between(*years), F.lit(False)))
            wh.replace(_corrected(wh, without_withdrawn(wh, lines, feed), feed, touched, years), feed.fact, other_years)
        labels = wh.read(feed.category.dim.name) if feed.category else None
        found.append(_differences(before, wh.read_years(feed.fact.name, *years), feed, labels))
    return reduce(DataFrame.unionByName, found)
