"""Relational database connector: read stored keys and append new fact rows over JDBC.

Reads split on a numeric or date column into parallel range queries; appends
go out in parallel partitions, each its own transaction (a JDBC append is
not atomic across partitions, so loads stage and check the batch first and
match on keys, which makes a retried append add only what is missing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demostar.operators.transforms import anti_join_new_rows
from demostar.specs import TableSpec


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    columns=None, partition_column: str | None = None, lower_bound=None,
                    upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """A database table (or only some columns), read in parallel when a partition column is given."""
    source = table if not columns else f"(SELECT {', '.join(columns)} FROM {table}) AS t"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict, num_partitions: int | None = None,
                batch_size: int = 10_000) -> None:
    """Append rows by column name; ``num_partitions`` caps concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def append_new_rows_jdbc(spark: SparkSession, batch: DataFrame, spec: TableSpec, url: str, properties: dict,
                         keys=None, **read_options) -> DataFrame:
    """Append the batch rows whose key the database table lacks; returns those rows.

    Only the key columns travel from the database; the anti-join runs in Spark.
    """
    keys = list(keys or spec.key)
    stored = read_jdbc_table(spark, url, spec.name, properties, columns=keys, **read_options)
    # Checkpointed before the append, so the rows are not recomputed against the grown table.
    new = anti_join_new_rows(batch.select(*spec.columns), stored, keys).checkpoint()
    append_jdbc(new, url, spec.name, properties)
    return new
