"""Report building blocks: member filters, sums, previous-period windows, shares, top years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_member(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def filter_members(df: DataFrame, col: str, values) -> DataFrame:
    """Keep a listed set of members (a list, not 'all but one')."""
    return df.where(F.col(col).isin(list(values)))


def hide_members(df: DataFrame, col: str, values) -> DataFrame:
    """Hide members from the output; apply after any window that must see them."""
    return df.where(~F.col(col).isin(list(values)))


def grouped_sum(df: DataFrame, keys, measure: str, alias: str | None = None) -> DataFrame:
    """Sum per group; NULLs are skipped and an all-NULL group sums to NULL."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(alias or measure))


def global_sum(df: DataFrame, measure: str, alias: str | None = None) -> DataFrame:
    """One row with the total, NULL over no rows."""
    return df.agg(F.sum(measure).alias(alias or measure))


def global_max(df: DataFrame, col: str | Column, alias: str) -> DataFrame:
    return df.agg(F.max(col).alias(alias))


def previous_period(df: DataFrame, measure: str, order: str, by=(), alias: str = "anterior") -> DataFrame:
    """The previous row's value along the order; a gap period is skipped over.

    Partitioned by ``by``; without it the window runs over already aggregated
    rows (one per period), never over raw facts.
    """
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    return df.withColumn(alias, F.lag(measure).over(w))


def period_difference(df: DataFrame, measure: str, order: str, by=(), alias: str = "diferencia") -> DataFrame:
    """Value minus the previous row's value; NULL on the first row."""
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    return df.withColumn(alias, F.col(measure).cast("bigint") - F.lag(measure).over(w).cast("bigint"))


def percent_of_total(df: DataFrame, measure: str, by=(), alias: str = "share",
                     few_groups: bool = True) -> DataFrame:
    """Each row's share of the total of its group, on a 0-1 scale.

    Group totals are aggregated separately (partial aggregation) and joined
    back, so no task ever holds a whole group; without ``by`` the grand total
    is a scalar subquery. With ``few_groups`` (groups such as years, whose
    number does not grow with the data) the totals are broadcast: a shuffle
    join on a handful of keys would leave one task per key. A NULL or zero
    total gives a NULL share.
    """
    if by:
        totals = df.groupBy(*by).agg(F.sum(measure).alias("__total"))
        out = df.join(F.broadcast(totals) if few_groups else totals, list(by), "left")
        return out.withColumn(alias, F.try_divide(F.col(measure).cast("double"),
                                                  F.col("__total").cast("double"))).drop("__total")
    total = df.agg(F.sum(measure).cast("double")).scalar()
    return df.withColumn(alias, F.try_divide(F.col(measure).cast("double"), total))


def latest_period(df: DataFrame, period: Column) -> Column:
    """Scalar subquery: the largest period over all rows."""
    return df.agg(F.max(period)).scalar()


def top_n_periods(df: DataFrame, period: Column, n: int = 1) -> DataFrame:
    """All rows of the n latest periods, chosen over every row of the input.

    The periods are ranked in a small aggregated frame (one row per period)
    and joined back with a broadcast semi-join.
    """
    periods = df.select(period.alias("__p")).distinct().orderBy(F.col("__p").desc()).limit(n)
    return df.join(F.broadcast(periods), period == F.col("__p"), "left_semi")


def order_series(df: DataFrame, keys) -> DataFrame:
    """Sort the final output of a series."""
    return df.orderBy(*keys)


def star_join(fact: DataFrame, dims) -> DataFrame:
    """Many-to-one joins from a fact to its dimensions on shared key names.

    ``dims`` is a list of (dimension, key) pairs. The planner broadcasts a
    dimension when its size estimate is small and falls back to a shuffle
    join otherwise; adaptive execution revisits that at run time.
    """
    return reduce(lambda acc, d: acc.join(d[0], d[1], "inner"), dims, fact)


def drill_across(facts, keys) -> DataFrame:
    """Facts side by side on shared keys without fan-out.

    Each fact is first reduced to one row per key, then the facts are full
    outer joined, so a key present in any fact appears once.
    """
    keys = list(keys)

    def one(df: DataFrame) -> DataFrame:
        measures = [c for c in df.columns if c not in keys]
        return df.groupBy(*keys).agg(*[F.first(m).alias(m) for m in measures])

    return reduce(lambda a, b: a.join(b, keys, "full"), [one(f) for f in facts])
