"""Every published figure with all its revisions, kept up by streams of landed extracts.

A figure is one count of a feed: year, area, sex and, where the feed has it, category. Each batch of a stream stores the
counts it read, without combining them, so it costs what its own lines cost. The history is built from the counts of all
batches, so an extract may arrive in any order, split over files and batches, without changing the outcome.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demostar.functions.counts import nan_to_null, round_half_away
from demostar.functions.labels import canonical_label
from demostar.operators.sizing import broadcast_if_small, kept_together
from demostar.sources.feeds import category_column
from demostar.sources.tables import Warehouse, new_run_id
from demostar.specs import FEEDS, FeedSpec, TableSpec
from demostar.streaming.extracts import extract_stream, feed_landing_pattern

FIGURE = ("feed", "tempo", "codespazo", "sexo", "categoria")
COUNTS = T.StructType([T.StructField("tempo", T.IntegerType()), T.StructField("codespazo", T.LongType()), T.StructField("sexo", T.StringType()),
                       T.StructField("categoria", T.StringType()), T.StructField("extracted_at", T.TimestampType()), T.StructField("daton", T.DoubleType())])
FIGURE_HISTORY = TableSpec("figure_history", T.StructType([
    T.StructField("feed", T.StringType()), *COUNTS.fields[:4], T.StructField("valor", T.LongType()),
    T.StructField("desde", T.TimestampType()), T.StructField("ata", T.TimestampType())]), key=(*FIGURE, "desde"))


def figure_counts(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """The counts of figures. Lines without year, area, sex, category or count are ignored."""
    named = ["tempo", "codespazo", "sexo"] + ([feed.category.feed_column] if feed.category else [])
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in named])
    counts = lines.where(whole).select("tempo", "codespazo", "sexo", category_column(feed).alias("categoria"), "extracted_at", nan_to_null("daton").alias("daton"))
    return counts.where(F.col("daton").isNotNull())


def start_figure_stream(spark: SparkSession, wh: Warehouse, landing_path: str, feed: FeedSpec, max_files_per_trigger: int | None = None):
    """Start (or resume) the stream of one feed's figures until all landed extracts are read.

    A batch repeated after a stop stores its counts in another folder of the same number, of which one is read.
    """
    def save(counts: DataFrame, number: int) -> None:
        counts.write.parquet(f"{wh.root}/{_store(feed)}/batch={number}/try={new_run_id()}")

    counts = figure_counts(extract_stream(spark, landing_path, feed, max_files_per_trigger), feed)
    return (counts.writeStream.foreachBatch(save)
            .option("checkpointLocation", f"{wh.root}/_streams/figure-counts-{feed.table}").trigger(availableNow=True).start())


def _store(feed: FeedSpec) -> str:
    return f"_figure_counts/{feed.table}"


def stored_counts(wh: Warehouse, feed: FeedSpec) -> DataFrame:
    """The counts of all batches, each batch once."""
    complete = {path.split("/")[2]: path for path in wh._found(f"{_store(feed)}/batch=*/try=*/_SUCCESS")}
    paths = [f"{wh.root}/{path.removesuffix('/_SUCCESS')}" for path in complete.values()]
    return wh.spark.read.schema(COUNTS).parquet(*paths) if paths else wh.spark.createDataFrame([], COUNTS)


def figure_values(wh: Warehouse, feed: FeedSpec) -> DataFrame:
    """The value of each figure at each download time: the mean of its lines, whatever the spelling of the category."""
    key = ["tempo", "codespazo", "sexo", "categoria", "extracted_at"]
    counts = stored_counts(wh, feed)
    if feed.category:
        labels = counts.select(F.col("categoria").alias("spelled")).distinct()
        labels = broadcast_if_small(labels.select("spelled", canonical_label("spelled").alias("canonical")), materialize=True)
        counts = counts.join(labels, F.col("categoria") == F.col("spelled")).withColumn("categoria", F.col("canonical")).select(*key, "daton")
    # The means and the versions over time are both found within an area, year and sex.
    means = kept_together(counts, key[:3]).groupBy(*key).agg(round_half_away(F.avg("daton")).cast("long").alias("valor"))
    return means.select(F.lit(feed.table).alias("feed"), *key, "valor")


def versions(values: DataFrame) -> DataFrame:
    """A version per figure and change of its value: ``valor`` holds from ``desde`` until ``ata``, which is NULL for the current one."""
    in_time = Window.partitionBy(*FIGURE).orderBy("extracted_at")
    changes = values.withColumn("before", F.lag("valor").over(in_time)).where(~F.col("valor").eqNullSafe(F.col("before")))
    return changes.select(*FIGURE, "valor", F.col("extracted_at").alias("desde"), F.lead("extracted_at").over(in_time).alias("ata"))


def as_of(history: DataFrame, when) -> DataFrame:
    """The figures as they stood at a time, to reproduce a report of that date."""
    at = F.lit(when).cast("timestamp")
    return history.where((F.col("desde") <= at) & (F.col("ata").isNull() | (F.col("ata") > at))).drop("desde", "ata")


def stream_figure_history(spark: SparkSession, wh: Warehouse, landing_dir: str, feeds=FEEDS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what has landed since the last call, store the history as table ``figure_history`` and return it."""
    queries = [start_figure_stream(spark, wh, feed_landing_pattern(landing_dir, f), f, max_files_per_trigger) for f in feeds]
    for query in queries:
        query.awaitTermination()
    wh.create_if_missing(FIGURE_HISTORY)
    wh.replace(reduce(DataFrame.unionByName, [versions(figure_values(wh, f)) for f in feeds]), FIGURE_HISTORY)
    return wh.read(FIGURE_HISTORY.name, FIGURE_HISTORY)
