"""Mixing sources to target weights: temperature on the sources' token shares, realised by passes over permuted blocks.

A source with share p of all tokens gets a weight proportional to p ** exponent. An exponent of 1 keeps the shares, 0
makes all sources equal; in between it is bisected until the mix meets a limit on repetition or a target entropy.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demostar.llm.scratch import written

#: Hash blocks per source. A source's budget is met to within one of them, and a large source is spread over all.
BLOCKS = 256
SECTIONS = 16


def bisect(meets: Callable[[list[float]], list[bool]], passes: int = 5) -> float:
    """The least exponent from 0 to 1 that meets a condition which holds for all larger ones; tries several at once."""
    low, high = 0.0, 1.0
    for _ in range(passes):
        tried = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        good = meets(tried)
        first = next((k for k, x in enumerate(good) if x), SECTIONS)
        low, high = tried[max(0, first - 1)], tried[first]
    return high


def entropies(shares: DataFrame, exponents: list[float]) -> list[float]:
    """Entropy in bits of the weights under each exponent, in one pass over the sources."""
    sums = [x for e in exponents for x in (F.sum(F.pow("p", F.lit(e))), F.sum(F.pow("p", F.lit(e)) * F.log2("p")))]
    found = shares.agg(*[x.alias(f"s{k}") for k, x in enumerate(sums)]).first()
    return [math.log2(z) - e * s / z for e, z, s in zip(exponents, found[::2], found[1::2], strict=True)]


def mixed_sources(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    max_repeats: float = 2.0,
    min_entropy: float | None = None,
    budget: int | None = None,
    seed: int = 1,
) -> DataFrame:
    """Every document once for each pass over its source that takes it, with the columns `mix_pass` and `mix_block`.

    The mix is as even as it can be while no source is read over `max_repeats` times as often as another; with
    `min_entropy` (bits) it is instead as close to the sources' own shares as that entropy allows. Without a `budget` of
    tokens, the total is the least at which every document occurs at least once. Each pass reads a source's blocks in an
    order of its own (`mix_block`), and the last one stops where the source's budget ends. Tokens are words and one end
    per text, so empty and null texts count too. A null source is a source. Columns of those two names are replaced.
    """
    docs = docs.drop("mix_pass", "mix_block")
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(BLOCKS)).cast("int")
    tokens = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1
    blocks = written(docs.groupBy(F.col(source).alias("s"), block.alias("b")).agg(F.sum(tokens).alias("tokens")), "source-blocks")
    totals = blocks.groupBy("s").agg(F.sum("tokens").alias("total"))
    everything, least, most = totals.agg(F.sum("total"), F.min("total"), F.max("total")).first()
    if everything is None:
        return docs.withColumns({"mix_pass": F.lit(0), "mix_block": F.lit(0)})
    if min_entropy is None:
        exponent = bisect(lambda tried: [(most / least) ** (1 - e) <= max_repeats for e in tried])
    else:
        shares = totals.select((F.col("total") / everything).alias("p"))
        exponent = 1 - bisect(lambda tried: [h >= min_entropy for h in entropies(shares, [1 - e for e in tried])])
    # Passes over a source are in proportion to total ** (exponent - 1); the largest source has the fewest.
    passes = F.pow(F.col("total") / most, F.lit(exponent - 1))
    if budget is not None:
        passes = passes * budget / totals.agg(F.sum(F.col("total") * passes)).first()[0]
    plan = blocks.join(totals.select(F.col("s").alias("t"), "total", F.round(passes, 9).alias("passes")), F.col("s").eqNullSafe(F.col("t")))
    plan = plan.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes") - 1, F.lit(0)).cast("int"))).alias("mix_pass"))
    order = Window.partitionBy("s", "mix_pass").orderBy(F.xxhash64(F.lit(seed), "mix_pass", "b"), "b")
    plan = plan.withColumn("mix_block", F.row_number().over(order) - 1).withColumn("read", F.sum("tokens").over(order))
    plan = plan.where(F.col("read") <= F.round((F.col("passes") - F.col("mix_pass")) * F.col("total"))).select("s", "b", "mix_pass", "mix_block")
    plan = written(plan, "mixing-plan").withColumnsRenamed({"s": "__source", "b": "__block"})
    found = docs.withColumn("__b", block).join(plan, F.col(source).eqNullSafe(F.col("__source")) & (F.col("__b") == F.col("__block")))
    return found.drop("__source", "__block", "__b")
