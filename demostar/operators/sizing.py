"""Broadcast only behind a size check."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demostar.sources.tables import scratch_root

# Largest table broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000

# Column with a row's number among equal rows.
REPEAT = "__repeat"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       materialize: bool = False) -> DataFrame:
    """A broadcast hint when the frame is proven to hold at most ``max_rows`` rows.

    The proof is a count that stops after ``max_rows + 1`` rows. A larger frame
    comes back without a hint, so the planner picks a shuffle join. With
    ``materialize`` the frame is first written to the session's checkpoint
    folder, so the count and the join do not both recompute it.
    """
    if materialize:
        df = materialize_for_reuse(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize_for_reuse(df: DataFrame) -> DataFrame:
    """Write a frame that a job reads several times, so it is computed once.

    Written as Parquet under the session's checkpoint folder (a shared folder
    on a cluster) and read back, which also cuts its lineage; later reads
    prune columns and push filters like any table.
    """
    path = f"{scratch_root(df.sparkSession)}/reuse-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_together(df: DataFrame, cols) -> DataFrame:
    """Deal rows out by a few columns before they are compared by these and more.

    Rows that follow each other in the files share these columns, travel side by side and compress well, and every
    grouping or window whose keys include them needs no further shuffle. Combining rows before the shuffle would fill
    the memory of the reading tasks instead, since most keys of a table occur once.
    """
    return df.repartition(*cols)


def numbered_repeats(df: DataFrame, together) -> DataFrame:
    """Add the column ``REPEAT``: 1 for the first row of equal ones, 2 for the second and so on.

    NULL equals NULL and NaN equals NaN. ``together`` are columns that neighbouring rows share.
    """
    same = Window.partitionBy(*df.columns).orderBy(df.columns[0])
    return kept_together(df, together).withColumn(REPEAT, F.row_number().over(same))
