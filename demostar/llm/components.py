"""Connected components of a link table, by joins that halve the distance to each group's least member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demostar.llm.scratch import written


def _linked(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller member."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _closer(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a member, then every smaller one, to the least of them all."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    larger = _linked(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    return _linked(larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")))


def components(links: DataFrame) -> DataFrame:
    """`node` and `root` for every linked member that is not itself the least of its group. `links` has columns a and b."""
    before = None
    links = written(_linked(links), "links")
    while True:
        state = tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, links = state, written(_closer(links), "links")
