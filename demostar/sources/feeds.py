"""Landed feeds, read by column name into typed long tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demostar.functions.counts import nan_to_null
from demostar.operators.transforms import drop_columns, rename_columns
from demostar.specs import FEED_COLUMNS, FEEDS, FeedSpec, feed_schema

# Header names of the statistics office CSV files and the landed column names.
CSV_HEADER_NAMES = {
    "Sexo": "sexo",
    "CodTempo": "codtempo",
    "Tempo": "tempo",
    "CodEspazo": "codespazo",
    "Espazo": "espazo",
    "DatoN": "daton",
    "DatoT": "datot",
    "Grupos de idade": "grupos_de_idade",
    "Lugar de nacemento": "lugar_de_nacemento",
}

# Spellings of a missing count in the CSV files.
CSV_MISSING_COUNTS = ("", "NA", "NaN")


def feed_path(landing_dir: str, feed: FeedSpec) -> str:
    return f"{landing_dir.rstrip('/')}/{feed.table}.parquet"


def bind_feed_columns(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Select and cast the feed columns by name; a missing column is an error."""
    schema = feed_schema(feed)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{feed.table}: missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, landing_dir: str, feed: FeedSpec) -> DataFrame:
    """All landed lines of one feed, typed, columns bound by name."""
    return bind_feed_columns(spark.read.parquet(feed_path(landing_dir, feed)), feed)


def category_column(feed: FeedSpec) -> Column:
    if feed.category:
        return F.col(feed.category.feed_column)
    return F.lit(None).cast("string")


def scan_feed_typed(spark: SparkSession, landing_dir: str, feeds=FEEDS) -> DataFrame:
    """All five feeds as one typed long table.

    One row per landed line, repeats included. The category column holds the
    age band or birthplace label (NULL for feeds without one), NaN counts turn
    into NULL, and the columns the loads discard are dropped.
    """
    parts = [
        drop_columns(read_feed(spark, landing_dir, f), ["codtempo", "espazo", "datot"]).select(
            F.lit(f.table).alias("feed"),
            "extract_id", "extracted_at", "sexo", "tempo", "codespazo",
            category_column(f).alias("categoria"),
            nan_to_null("daton").alias("daton"),
        )
        for f in feeds
    ]
    return reduce(DataFrame.unionByName, parts)


def slice_feed(df: DataFrame, members: dict[str, DataFrame | list]) -> DataFrame:
    """Keep lines whose columns take one of the requested members.

    A member list becomes an IN filter (pushed into the scan); a DataFrame of
    members becomes a semi-join, which suits long lists.
    """
    for col, wanted in members.items():
        if isinstance(wanted, DataFrame):
            key = wanted.columns[0]
            df = df.join(wanted.select(F.col(key).alias("__member")).distinct(),
                         F.col(col) == F.col("__member"), "left_semi")
        else:
            df = df.where(F.col(col).isin(list(wanted)))
    return df


def _files_by_header(spark: SparkSession, path: str, encoding: str) -> dict[str, list[str]]:
    """The files of a path by their first line, since downloads of one feed may order their columns differently."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    found: dict[str, list[str]] = {}
    for status in fs.listStatus(root):
        file = status.getPath()
        if file.getName().startswith(("_", ".")) or not status.getLen():
            continue
        codec = codecs.getCodec(file)
        stream = codec.createInputStream(fs.open(file)) if codec else fs.open(file)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, encoding))
        found.setdefault(reader.readLine() or "", []).append(file.toString())
        reader.close()
    return found


def _read_csv(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """All fields of CSV files as text. A quoted field may hold commas and doubled quotes; outer spaces stay."""
    reader = (spark.read.option("header", True).option("encoding", encoding).option("quote", '"').option("escape", '"')
              .option("mode", "FAILFAST").option("enforceSchema", False))
    return reduce(DataFrame.unionByName, [reader.csv(files) for files in _files_by_header(spark, path, encoding).values()])


def scan_csv_feed(spark: SparkSession, path: str, feed: FeedSpec,
                  encoding: str = "ISO-8859-1", extract_id: int | None = None,
                  extracted_at: str | None = None, strict: bool = False) -> DataFrame:
    """Read a statistics office CSV feed (comma separated, with a header).

    Every field is read as text and bound to the landed column names by the
    header, never by position; then it is cast. An empty field is missing, and
    so are NA and NaN as a count. Any other count that is not a number fails the
    job that reads it if ``strict``; otherwise it is missing too, for a look at
    files that ``unparsable_counts`` reports. Optional extract id and download time are stamped on each line.
    """
    raw = _read_csv(spark, path, encoding)
    renamed = rename_columns(raw, {h: n for h, n in CSV_HEADER_NAMES.items() if h in raw.columns})
    renamed = renamed.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in renamed.columns])
    dato = F.trim(F.col("daton"))
    number = dato.try_cast("double")
    wrong = F.lit(None) if not strict else F.raise_error(F.concat(F.lit(f"{feed.table}: a count is not a number: "), dato)).cast("double")
    renamed = renamed.withColumn("daton", F.when(~dato.isin(*CSV_MISSING_COUNTS), F.coalesce(number, wrong)))
    renamed = renamed.withColumn("extract_id", F.lit(extract_id).cast(FEED_COLUMNS["extract_id"]))
    renamed = renamed.withColumn(
        "extracted_at",
        F.lit(extracted_at).cast("timestamp") if extracted_at else F.current_timestamp())
    return bind_feed_columns(renamed, feed)


def unparsable_counts(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> int:
    """Number of CSV lines whose count is text that is neither a number nor missing."""
    dato = F.trim(F.col("DatoN"))
    bad = dato.isNotNull() & ~dato.isin(*CSV_MISSING_COUNTS) & dato.try_cast("double").isNull()
    return _read_csv(spark, path, encoding).agg(F.count_if(bad)).first()[0]


def land_csv_extract(spark: SparkSession, csv_path: str, landing_dir: str, feed: FeedSpec,
                     extract_id: int, extracted_at: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Append one downloaded CSV extract to the feed's landing folder as Parquet.

    The lines are typed by header name and stamped with the extract id and
    download time, so batch loads and extract streams pick them up like any
    landed extract. Returns the landed lines. A count that is neither a number
    nor missing fails the job, and nothing is landed.
    """
    if bad := unparsable_counts(spark, csv_path, encoding):
        raise ValueError(f"{csv_path}: {bad} counts are not numbers; nothing landed")
    lines = scan_csv_feed(spark, csv_path, feed, encoding, extract_id, extracted_at)
    path = feed_path(landing_dir, feed)
    lines.write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("extract_id") == F.lit(extract_id))
