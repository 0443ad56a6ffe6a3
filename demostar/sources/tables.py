"""Parquet warehouse tables: typed reads, appends, insert-if-absent and staging.

A warehouse is a root folder holding one Parquet dataset per table at
``<root>/<table>.parquet``. A folder of landed tables exported from a stored
warehouse has the same layout, so it can be read as a (read-only) warehouse.
Loads are insert-only: rows are appended and never updated. A job that corrects
stored rows replaces the whole table by a new version under ``_versions/``.
New facts are stored in a folder per year, so that readers of some years skip
all others; tables stored without such folders keep their layout.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from demostar.functions.dates import year_bounds, year_of
from demostar.specs import TABLES_BY_NAME, TableSpec

APPEND_STARTED, APPEND_COMPLETED = "APPEND_STARTED", "APPEND_COMPLETED"

# Stands between the id of a run and the name of one of its batches; run ids may not contain it.
BATCH_SEPARATOR = "~"

# Marks a version of a replaced table that holds all its rows.
VERSION_COMPLETE = "_VERSION_COMPLETE"

# Names the folders per year of a fact.
YEAR = "anio"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any Hadoop file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def batch_id(run_id: str, batch: str | int) -> str:
    """Id of one batch of a run that loads several, such as a stream."""
    name = f"{batch:010d}" if isinstance(batch, int) else batch
    return f"{run_id}{BATCH_SEPARATOR}{name}"


def content(df: DataFrame) -> tuple[int, int]:
    """Row count and checksum of a frame; equal for the same rows in any order."""
    cols = df.columns
    row = F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])
    n, total = df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first()
    return n, int(total or 0)


def new_run_id() -> str:
    """Unique, time-ordered id of one job run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for job state, taken from the session's checkpoint folder; only a session inside one process may leave it unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="scratch-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class Warehouse:
    """Typed access to the tables under one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Batches this object staged itself; only these may be discarded.
        self._staged_here: set[tuple[str, str]] = set()

    def _found(self, pattern: str) -> list[str]:
        """Paths that match a pattern, relative to the root."""
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jpath)
        parts = pattern.count("/") + 1
        return sorted("/".join(f.getPath().toString().split("/")[-parts:]) for f in found or [])

    def path(self, table: str) -> str:
        """Where the rows of a table are: its newest complete version, or the folder it was created in."""
        versions = self._found(f"_versions/{table}/v=*/{VERSION_COMPLETE}")
        return f"{self.root}/{versions[-1].removesuffix(f'/{VERSION_COMPLETE}')}" if versions else f"{self.root}/{table}.parquet"

    def replace(self, df: DataFrame, spec: TableSpec, other_years: DataFrame | None = None) -> bool:
        """Make ``df`` the whole content of a table; False when it holds the same rows already.

        ``other_years`` are the rows of a fact whose years ``df`` leaves out. They are copied as they lie.

        The rows are written as a new version beside the old one, and one empty
        file makes it the current version. So readers and later runs see either
        the old table or the new one, wherever a run stops. Older versions stay.
        """
        taken = self._found(f"_versions/{spec.name}/v=*")
        number = int(taken[-1].rpartition("v=")[2]) + 1 if taken else 1
        path = f"{self.root}/_versions/{spec.name}/v={number:08d}"
        self._write(df, spec, path, "errorifexists", spec.by_year)
        if other_years is not None:
            self._write(other_years, spec, path, "append", spec.by_year, spread=not self._has_years(self.path(spec.name)))
        new = self.spark.read.schema(spec.schema).parquet(path).select(*spec.columns)
        if content(new) == content(self.read(spec.name, spec)):
            return False
        self._create_file(f"{path}/{VERSION_COMPLETE}")
        return True

    def _create_file(self, path: str) -> None:
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(jpath, True).close()

    def mark_step(self, run_id: str, step: str) -> None:
        """Record that a step of a run is done (an empty file named after it)."""
        self._create_file(f"{self.root}/_runs/run={run_id}/{step}")

    def steps(self, run_id: str) -> set[str]:
        """Steps of a run recorded as done."""
        return {x.rpartition("/")[2] for x in self._found(f"_runs/run={run_id}/*")}

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def _has_years(self, path: str) -> bool:
        return bool(self._found(f"{path.removeprefix(self.root + '/')}/{YEAR}=*"))

    def _write(self, df: DataFrame, spec: TableSpec, path: str, mode: str, by_year: bool, spread: bool = True) -> None:
        """Write rows by column name, cast to the table schema.

        Years are spread over tasks by their size: a large one over many, many small ones over few.
        Rows that lie by year already need no spreading. Within a file rows are sorted by key, which takes less room.
        """
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        if by_year:
            out = out.withColumn(YEAR, year_of("id_fecha"))
            out = out.hint("rebalance", YEAR) if spread else out
            out.sortWithinPartitions(YEAR, *spec.key).write.mode(mode).partitionBy(YEAR).parquet(path)
        else:
            out.write.mode(mode).parquet(path)

    def latest_year(self, table: str) -> DataFrame:
        """The last year of a fact, in one row; names of folders tell it where there are any."""
        path = self.path(table)
        if self._has_years(path):
            return self.spark.read.schema(T.StructType([T.StructField(YEAR, T.IntegerType())])).parquet(path).agg(F.max(YEAR).alias(YEAR))
        return self.read(table).agg(F.max(year_of("id_fecha")).alias(YEAR))

    def read_years(self, table: str, first: int | Column, last: int | Column) -> DataFrame:
        """The rows of a fact from one year to another; no other year's folder is read."""
        spec, path = TABLES_BY_NAME[table], self.path(table)
        if not self._has_years(path):
            begin, end = year_bounds(F.lit(first))[0], year_bounds(F.lit(last))[1]
            return self.read(table).where(F.col("id_fecha").between(begin, end))
        schema = T.StructType([*spec.schema.fields, T.StructField(YEAR, T.IntegerType())])
        return self.spark.read.schema(schema).parquet(path).where(F.col(YEAR).between(first, last)).select(*spec.columns)

    def read(self, table: str, spec: TableSpec | None = None) -> DataFrame:
        """A table with its declared schema, columns bound by name."""
        spec = spec or TABLES_BY_NAME.get(table)
        if spec is None:
            return self.spark.read.parquet(self.path(table))
        df = self.spark.read.schema(spec.schema).parquet(self.path(table))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    def read_keys(self, table: str, keys) -> DataFrame:
        """Only the key columns of a stored table (the scan reads nothing else)."""
        return self.read(table).select(*keys)

    def create_if_missing(self, spec: TableSpec) -> bool:
        """Create an empty typed table unless one exists; True when created."""
        if self.exists(spec.name):
            return False
        self._write(self.spark.createDataFrame([], spec.schema), spec, self.path(spec.name), "ignore", spec.by_year)
        return True

    def append(self, df: DataFrame, spec: TableSpec) -> None:
        """Append rows by column name, cast to the table schema."""
        path = self.path(spec.name)
        # A fact without rows has no folders yet.
        by_year = self._has_years(path) or (spec.by_year and not self._found(f"{path.removeprefix(self.root + '/')}/part-*"))
        self._write(df, spec, path, "append", by_year)

    def batch_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/_batches/{table}/run={run_id}"

    def stage(self, df: DataFrame, table: str, run_id: str, schema=None) -> DataFrame:
        """Materialise a batch before it is checked and appended.

        The staged copy cuts the lineage: the batch is computed once, against
        the table as it was before the append, and survives lost executors.
        It is kept as the log of rows that run added.
        """
        path = self.batch_path(table, run_id)
        self._staged_here.add((table, run_id))
        df.write.mode("overwrite").parquet(path)
        return self.read_staged(table, run_id, schema or df.schema)

    def discard_staged(self, table: str, run_id: str) -> bool:
        """Remove a batch that was staged but never appended.

        Only batches staged through this object in this run are removed;
        a batch left by an earlier run stays. True when one was removed.
        """
        if (table, run_id) not in self._staged_here:
            return False
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.batch_path(table, run_id))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        self._staged_here.discard((table, run_id))
        return bool(fs.delete(jpath, True))

    def read_staged(self, table: str, run_id: str, schema) -> DataFrame | None:
        """A run's staged batch, or None when that run staged nothing yet."""
        path = self.batch_path(table, run_id)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return None
        return self.spark.read.schema(schema).parquet(path)

    def mark_batch(self, table: str, run_id: str, state: str) -> None:
        """Record that the append of a batch was started or completed (an empty file, which reads of the batch ignore)."""
        self._create_file(f"{self.batch_path(table, run_id)}/_{state}")

    def unfinished_runs(self, table: str) -> list[str]:
        """Runs whose append to a table was started but not completed."""
        def marked(state: str) -> set[str]:
            return {x.split("/")[2].removeprefix("run=") for x in self._found(f"_batches/{table}/run=*/_{state}")}

        return sorted(marked(APPEND_STARTED) - marked(APPEND_COMPLETED))

    def read_batches(self, table: str, run_id: str, schema) -> DataFrame:
        """All staged batches of one run."""
        base = f"{self.root}/_batches/{table}"
        cols = [f.name for f in schema.fields]
        try:
            df = self.spark.read.schema(schema).option("basePath", base).parquet(f"{base}/run={{{run_id},{run_id}{BATCH_SEPARATOR}*}}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return df.select(*cols)

    def loaded_keys(self, table: str, keys) -> DataFrame:
        """Distinct keys that any run's batches brought to a table; rows with other keys were there before."""
        spec, base = TABLES_BY_NAME[table], f"{self.root}/_batches/{table}"
        schema = T.StructType([f for f in spec.schema.fields if f.name in keys])
        if not path_exists(self.spark, base):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(base).select(*keys).distinct()


def insert_ignore(wh: Warehouse, rows: DataFrame, spec: TableSpec, key=None) -> DataFrame:
    """Rows whose key the table lacks; the stored row wins on a clash.

    The batch is first reduced to one row per key (the smallest row), then
    anti-joined with the stored keys.
    """
    key = list(key or spec.key)
    others = [c for c in rows.columns if c not in key]
    one = rows
    if others:
        one = rows.groupBy(*key).agg(F.min(F.struct(*others)).alias("__r")).select(*key, "__r.*")
    else:
        one = rows.dropDuplicates(key)
    return one.join(wh.read_keys(spec.name, key), key, "left_anti")
