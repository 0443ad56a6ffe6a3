"""Feed transforms: column hygiene, year floor, missing-count marker, pivot by sex."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demostar.functions.counts import nan_to_null, round_half_away
from demostar.functions.dates import year_to_date
from demostar.specs import SEX_LABELS, FeedSpec, TableSpec


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Drop columns; unlike ``DataFrame.drop`` a missing name is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"cannot drop missing columns {missing}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def filter_min_year(df: DataFrame, col: str = "tempo", year: int = 2000) -> DataFrame:
    """Keep lines from a year on; a NULL year is dropped."""
    return df.where(F.col(col) >= F.lit(year))


def fill_sentinel(df: DataFrame, col: str = "daton", value: float = -1.0) -> DataFrame:
    """A NULL or NaN count becomes the not-available marker."""
    return df.withColumn(col, F.coalesce(nan_to_null(col), F.lit(value)))


def clean_lines(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Feed lines ready to pivot.

    Lines with a NULL year, area or sex (or category label) are ignored, the
    year floor applies, NaN counts become NULL, and feeds with a marker get it
    in place of every missing count, so the marker can enter a mean.
    """
    keys = [F.col("tempo").isNotNull(), F.col("codespazo").isNotNull(), F.col("sexo").isNotNull()]
    if feed.category:
        keys.append(F.col(feed.category.feed_column).isNotNull())
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    out = lines.where(cond)
    if feed.min_year is not None:
        out = filter_min_year(out, "tempo", feed.min_year)
    if feed.sentinel is not None:
        out = fill_sentinel(out, "daton", feed.sentinel)
    else:
        out = out.withColumn("daton", nan_to_null("daton"))
    return out


def pivot_mean(df: DataFrame, keys, column: str, values: dict[str, str], measure: str,
               keep_empty: bool = True, extra_aggs=(), keep_also=None) -> DataFrame:
    """Long to wide: one column per listed value, the mean of its measures.

    Written as ``avg(when(column = value, measure))`` per value, which plans a
    single partial + final aggregation (``pivot`` would add a second shuffle).
    The mean is decomposable, so a hot key is combined map-side before the
    shuffle. With ``keep_empty=False`` a group without any value gives no row
    unless ``keep_also`` (a condition on the ``extra_aggs``) holds for it.
    """
    aggs = [F.avg(F.when(F.col(column) == F.lit(v), F.col(measure))).alias(name)
            for v, name in values.items()]
    aggs += list(extra_aggs)
    if not keep_empty:
        aggs.append(F.count(measure).alias("__n_values"))
    out = df.groupBy(*keys).agg(*aggs)
    if not keep_empty:
        keep = F.col("__n_values") > 0
        if keep_also is not None:
            keep = keep | keep_also
        out = out.where(keep).drop("__n_values")
    return out


def fact_keys(feed: FeedSpec, category_id: str | None = None) -> list:
    """Grouping expressions of a fact row, named as the fact's key columns.

    The date and area keys are formed before the aggregation, so its output
    is already partitioned the way the anti-join with stored keys needs it.
    """
    keys = [year_to_date("tempo").alias("id_fecha"), F.col("codespazo").alias("id_municipio")]
    if category_id:
        keys.append(F.col(category_id))
    return keys


UNKNOWN_SEX = "unknown_sex_lines"


def unknown_sex_lines() -> Column:
    """Number of lines with a sex label that no measure takes."""
    return F.count_if(~F.col("sexo").isin(*SEX_LABELS)).cast("bigint").alias(UNKNOWN_SEX)


def with_fact_keys(clean: DataFrame) -> DataFrame:
    """Cleaned lines with the date and area of their fact row, so that they can be joined and dealt out by them."""
    return clean.withColumns({"id_fecha": year_to_date("tempo"), "id_municipio": F.col("codespazo")})


def pivot_feed(clean: DataFrame, feed: FeedSpec, category_key: str | None = None,
               extra_keys=(), count_unknown_sex: bool = False) -> DataFrame:
    """Fact rows of cleaned lines: one row per key with the mean per sex label.

    Means are rounded half away from zero and kept as bigint, so that limits
    can be checked before the cast to the stored int columns. Lines of any
    other sex label take part in no measure; with ``count_unknown_sex`` they
    are counted per row in the same aggregation (and keep their row), so a
    load can reject them without another pass over the feed. Lines that went
    through ``with_fact_keys`` are grouped where they are if they were dealt
    out by some of the keys.
    """
    keys = list(feed.fact.key[:2]) + [category_key] * bool(category_key) if "id_fecha" in clean.columns else fact_keys(feed, category_key)
    keys += [F.col(k) for k in extra_keys]
    extra, keep_also = [], None
    if count_unknown_sex:
        extra = [unknown_sex_lines()]
        keep_also = F.col(UNKNOWN_SEX) > 0
    wide = pivot_mean(clean, keys, "sexo", feed.sex_columns, "daton",
                      keep_empty=feed.sentinel is not None, extra_aggs=extra, keep_also=keep_also)
    return wide.select(
        *[c for c in wide.columns if c not in feed.measure_columns],
        *[round_half_away(m).cast("bigint").alias(m) for m in feed.measure_columns])


def anti_join_new_rows(batch: DataFrame, stored_keys: DataFrame, keys) -> DataFrame:
    """Rows of a batch whose key is not stored yet (insert-only loading)."""
    return batch.join(stored_keys, list(keys), "left_anti")


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the table's schema by name; counts are rounded before the cast."""
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        if f.name in spec.int_columns:
            c = F.round(c.cast("double"), 0)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
