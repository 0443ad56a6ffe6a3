"""Integrity rules as operators that count violations.

Parquet tables enforce no key, NOT NULL or foreign-key constraint, so loads
run these checks on each batch and raise before anything is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demostar.functions.counts import fits_int32
from demostar.operators.sizing import REPEAT, numbered_repeats


def _all(conds):
    return reduce(lambda a, b: a & b, conds)


def _any(conds):
    return reduce(lambda a, b: a | b, conds)


def check_primary_key(df: DataFrame, keys) -> DataFrame:
    """One row: duplicate_keys (distinct non-NULL keys on more than one row)
    and null_keys (rows with any NULL key column).

    One shuffle and one sort (see ``sizing.numbered_repeats``); a key counts where its second row stands.
    """
    keys = list(keys)
    rows = numbered_repeats(df.select(*keys), keys[:3])
    has_null = _any([F.col(k).isNull() for k in keys])
    return rows.agg(F.count_if(~has_null & (F.col(REPEAT) == 2)).cast("bigint").alias("duplicate_keys"),
                    F.count_if(has_null).cast("bigint").alias("null_keys"))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Values of a column found on more than one row (NULLs ignored)."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .where(F.col("count") > 1))


def check_not_null(df: DataFrame, cols=None) -> DataFrame:
    """NULL count per column, all columns in a single pass; one row per column.

    A NaN is a value, not a NULL, and so is an empty string.
    """
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "nulls")


def check_foreign_key(fact: DataFrame, fk_col: str, dim: DataFrame, dim_col: str,
                      broadcast_dim: bool = False) -> DataFrame:
    """Rows whose non-NULL key is absent from the dimension."""
    d = dim.select(F.col(dim_col).alias(fk_col)).distinct()
    d = F.broadcast(d) if broadcast_dim else d
    return fact.where(F.col(fk_col).isNotNull()).join(d, fk_col, "left_anti")


def count_orphans(fact: DataFrame, fk_col: str, dim: DataFrame, dim_col: str,
                  broadcast_dim: bool = False) -> DataFrame:
    """One row with the number of orphan rows (zero when there are none)."""
    return check_foreign_key(fact, fk_col, dim, dim_col, broadcast_dim).agg(
        F.count(F.lit(1)).cast("bigint").alias("orphans"))


def count_orphans_by_key(fact: DataFrame, foreign_keys) -> DataFrame:
    """Orphan rows of several foreign keys of one fact, in one pass over the fact.

    ``foreign_keys`` is a list of (column, dimension frame, dimension column,
    broadcast?) tuples. Each dimension's distinct keys are left-joined with an
    indicator; one aggregation counts the rows whose non-NULL key found no
    match. One row per key column: column_name, orphans.
    """
    df = fact
    aggs = []
    for i, (col, dim, dim_col, bc) in enumerate(foreign_keys):
        d = dim.select(F.col(dim_col).alias(f"__k{i}")).distinct().withColumn(f"__m{i}", F.lit(True))
        d = F.broadcast(d) if bc else d
        df = df.join(d, F.col(col) == F.col(f"__k{i}"), "left")
        aggs.append(F.count_if(F.col(col).isNotNull() & F.col(f"__m{i}").isNull()).cast("bigint").alias(col))
    cols = [fk[0] for fk in foreign_keys]
    return df.agg(*aggs).unpivot([], cols, "column_name", "orphans")


def length_violations(df: DataFrame, col: str, max_len: int):
    """Condition: a label longer than allowed, counted in code points."""
    return F.length(F.col(col)) > F.lit(max_len)


def int32_violations(col: str):
    """Condition: a count that, rounded half away from zero, does not fit 32 bits.

    NULL and NaN are not violations.
    """
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & ~fits_int32(c)


def check_column_limits(df: DataFrame, max_lengths: dict[str, int] | None = None,
                        int_columns=()) -> DataFrame:
    """Violations of text lengths and 32-bit counts; one row per checked column."""
    max_lengths = max_lengths or {}
    aggs, rows = [], []
    for c, n in max_lengths.items():
        aggs.append(F.count_if(length_violations(df, c, n)).cast("bigint").alias(c))
        rows.append((c, n))
    for c in int_columns:
        aggs.append(F.count_if(int32_violations(c)).cast("bigint").alias(c))
        rows.append((c, 2147483647))
    counts = df.agg(*aggs).unpivot([], [r[0] for r in rows], "column_name", "violations")
    spark = df.sparkSession
    limits = spark.createDataFrame(rows, "column_name string, max_allowed bigint")
    return counts.join(F.broadcast(limits), "column_name")


class ValidationError(RuntimeError):
    """A batch breaks a warehouse constraint; nothing was written."""


def batch_violations(spark: SparkSession, batch: DataFrame, key, not_null, int_columns,
                     foreign_keys, extra=None) -> dict[str, int]:
    """Count every rule a batch breaks, in one job.

    ``foreign_keys`` is a list of (column, dimension frame, dimension column,
    broadcast?) tuples. Each dimension is joined once with an indicator
    column; rows that repeat the key of another are counted where equal keys
    stand side by side (see ``sizing.numbered_repeats``); ``extra`` adds named
    aggregates. ``rows`` is the batch size.
    """
    df = batch
    flags = []
    for i, (col, dim, dim_col, bc) in enumerate(foreign_keys):
        ind = f"__fk{i}"
        d = dim.select(F.col(dim_col).alias(f"__k{i}")).distinct().withColumn(ind, F.lit(True))
        d = F.broadcast(d) if bc else d
        df = df.join(d, F.col(col) == F.col(f"__k{i}"), "left")
        flags.append((f"orphan_{col}", F.col(col).isNotNull() & F.col(ind).isNull()))
    repeats = numbered_repeats(batch.select(*key), list(key)[:2]).agg(F.count_if(F.col(REPEAT) > 1))
    aggs = [F.count(F.lit(1)).alias("rows"), repeats.scalar().alias("duplicate_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null]
    aggs += [F.count_if(F.col(c).isNotNull() & ~fits_int32(c)).alias(f"limit_{c}") for c in int_columns]
    aggs += [F.count_if(cond).alias(name) for name, cond in flags]
    aggs += [agg.alias(name) for name, agg in (extra or {}).items()]
    row = df.agg(*aggs).first().asDict()
    return {k: int(v or 0) for k, v in row.items()}


def raise_on_violations(table: str, counts: dict[str, int]) -> None:
    bad = {k: v for k, v in counts.items() if v and k != "rows"}
    if bad:
        raise ValidationError(f"{table}: batch rejected, nothing written: {bad}")
