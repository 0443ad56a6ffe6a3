"""Keep the population fact at the feed's newest figures: insert or update instead of insert only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demostar.operators.quality import batch_violations, raise_on_violations
from demostar.operators.sizing import materialize_for_reuse
from demostar.operators.transforms import UNKNOWN_SEX, clean_lines, pivot_feed
from demostar.plans.warehouse import foreign_keys, unlisted_areas
from demostar.sources.tables import Warehouse
from demostar.specs import POPULATION, FeedSpec

INSERTED, UPDATED, UNCHANGED = "inserted", "updated", "unchanged"


def newest_figures(lines: DataFrame, feed: FeedSpec = POPULATION) -> DataFrame:
    """Per date and area, each measure as the latest download that holds it gives it.

    Lines of one download time are averaged first; a missing count counts as no figure, so an older one stands.
    Lines with an unknown sex label are counted in ``unknown_sex_lines``.
    """
    rows = pivot_feed(clean_lines(lines, feed), feed, extra_keys=["extracted_at"], count_unknown_sex=True)
    latest = [F.max(F.when(F.col(m).isNotNull(), F.struct("extracted_at", m)))[m].alias(m) for m in feed.measure_columns]
    return rows.groupBy("id_fecha", "id_municipio").agg(*latest, F.sum(UNKNOWN_SEX).alias(UNKNOWN_SEX))


def revised(stored: DataFrame, newest: DataFrame, feed: FeedSpec = POPULATION) -> DataFrame:
    """Stored and new rows together with ``estado``: inserted, updated (a measure changed) or unchanged.

    A measure without a newest figure keeps its stored value, and stored rows without feed lines stay.
    """
    key = ["id_fecha", "id_municipio"]
    old = stored.select(*key, *[F.col(m).alias(f"old_{m}") for m in feed.measure_columns], F.lit(True).alias("stored"))
    both = old.join(newest.select(*key, *feed.measure_columns), key, "full")
    changed = F.lit(False)
    for m in feed.measure_columns:
        changed = changed | (F.col(m).isNotNull() & ~F.col(m).eqNullSafe(F.col(f"old_{m}")))
    state = F.when(F.col("stored").isNull(), INSERTED).when(changed, UPDATED).otherwise(UNCHANGED)
    return both.select(*key, *[F.coalesce(m, f"old_{m}").cast("int").alias(m) for m in feed.measure_columns], state.alias("estado"))


def revise_population(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Bring the stored population fact to the newest figures of the lines; returns the whole fact with ``estado``.

    The same rules as for a load are checked first, and a violation leaves the table as it is. The revised rows then
    replace the table in one step: a stop at any moment leaves the old table or the new one. Revising again with the
    same lines changes nothing, and revising once per download, in order, ends at the same figures.
    """
    feed = POPULATION
    newest = materialize_for_reuse(newest_figures(lines, feed))
    counts = batch_violations(spark, newest, feed.fact.key, feed.fact.not_null, feed.fact.int_columns,
                              foreign_keys(wh, feed, None), extra={UNKNOWN_SEX: F.sum(UNKNOWN_SEX)})
    counts["orphan_id_municipio"] = max(counts["orphan_id_municipio"], unlisted_areas(wh, clean_lines(lines, feed)))
    raise_on_violations(feed.fact.name, counts)
    result = materialize_for_reuse(revised(wh.read(feed.fact.name), newest, feed))
    if result.where(F.col("estado") != UNCHANGED).limit(1).count():
        wh.replace(result, feed.fact)
    return result
