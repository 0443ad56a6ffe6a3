"""Reproducible shuffle into shards: a keyed permutation of global row numbers, from which shard and slot are computed.

Rows get global numbers in the order of a hash bucket and of their key, so the numbers depend on the rows alone and not
on files, partitions or retries. A Feistel network permutes a power of two that is just large enough; numbers that land
outside the table walk on along their cycle until they are inside, which makes it a permutation of exactly the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demostar.llm.words import mixed

#: Hash buckets that are numbered on their own; their counts are the only table that is broadcast.
BUCKETS = 4096
ROUNDS = 6


def permute(rows: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where each row number below `n` goes in the permutation of 0 to n - 1 that `seed` picks."""
    bits = max(2, int(n - 1).bit_length())
    low_bits = np.uint64(bits // 2)
    low_mask, high_mask = np.uint64((1 << (bits // 2)) - 1), np.uint64((1 << (bits - bits // 2)) - 1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 48)) * np.uint64(64))
    out = rows.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        low, high = out[walking] & low_mask, out[walking] >> low_bits
        for k in range(0, ROUNDS, 2):
            high = high ^ (mixed(low + keys[k]) & high_mask)
            low = low ^ (mixed(high + keys[k + 1]) & low_mask)
        out[walking] = (high << low_bits) | low
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def _permuted(row: Column, n: Column, seed: int) -> Column:
    @F.arrow_udf("bigint")
    def place(row: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array(permute(row.to_numpy(zero_copy_only=False), n[0].as_py(), seed)) if len(row) else row

    return place(row, n)


def numbered(df: DataFrame, keys: list[str], into: str, total: str) -> DataFrame:
    """Add the global row number from 0 and the number of rows. Rows with equal keys are ordered by all they hold."""
    keyed = df.withColumn("__bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)))
    counts = keyed.groupBy("__bucket").count()
    before = F.sum("count").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("__bucket", F.coalesce(before, F.lit(0)).alias("__start"), F.sum("count").over(Window.partitionBy()).alias(total))
    ties = [F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind])]
    within = F.row_number().over(Window.partitionBy("__bucket").orderBy(*keys, *ties))
    return keyed.withColumn("__within", within).join(F.broadcast(starts), "__bucket").withColumn(into, F.col("__start") + F.col("__within") - 1).drop("__bucket", "__within", "__start")


def with_shards(docs: DataFrame, shards: int, *, keys: tuple[str, ...] = ("doc_id",), seed: int = 1, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add the shard and the slot in it, both from 0: shards differ by one row at most and slots have no gaps.

    The same rows, keys, seed and number of shards always give the same places. Null keys count as a value; rows that
    are equal in every column are interchangeable. Columns already called `shard` or `slot` are replaced.
    """
    rows = numbered(docs.drop(shard, slot), list(keys), "__row", "__rows")
    placed = rows.withColumn("__place", _permuted(F.col("__row"), F.col("__rows"), seed))
    return placed.withColumn(shard, (F.col("__place") % shards).cast("int")).withColumn(slot, F.floor(F.col("__place") / shards).cast("long")).drop("__row", "__rows", "__place")
