"""Warehouse set-up and insert-only loads of the five feeds.

Every write goes through a staged batch: the rows to add are computed once,
written under ``_batches/<table>/run=<run id>``, checked there, and only then
appended to the table. The staged copy cuts the lineage (the batch is never
recomputed after the table changed, even when executors are lost) and stays
as the log of what each run added.

Loads never update: a key already stored keeps its row, so running a load
twice adds nothing, and a stopped refresh completes on its next run.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demostar.operators.delivery import EXTRACT_ORDER, first_delivery, first_extracts
from demostar.operators.dimensions import (
    area_dimension,
    build_calendar,
    calendar_day_count,
    lookup_surrogate_key,
    months,
    new_dimension_members,
)
from demostar.operators.quality import (
    ValidationError,
    batch_violations,
    raise_on_violations,
)
from demostar.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small, kept_together
from demostar.operators.transforms import (
    UNKNOWN_SEX,
    anti_join_new_rows,
    clean_lines,
    conform_types,
    pivot_feed,
    unknown_sex_lines,
    with_fact_keys,
)
from demostar.plans.facts import match_keys_for
from demostar.session import finished_shuffles_removed
from demostar.sources.feeds import read_feed
from demostar.sources.tables import APPEND_COMPLETED, APPEND_STARTED, Warehouse, insert_ignore, new_run_id
from demostar.specs import (
    CALENDAR_FIRST_YEAR,
    CALENDAR_LAST_YEAR,
    DIM_FECHA,
    DIM_MES,
    DIM_MUNICIPIO,
    FEEDS,
    SEX_LABELS,
    WAREHOUSE_TABLES,
    WITHDRAWN_EXTRACTS,
    FeedSpec,
    TableSpec,
)



@dataclass
class LoadResult:
    table: str
    run_id: str
    rows_added: int
    batch: DataFrame


class RefreshError(RuntimeError):
    """A load of a refresh failed; the loads before it are kept."""

    def __init__(self, message: str, results: list[LoadResult]):
        super().__init__(message)
        self.results = results


def staging_schema(spec: TableSpec) -> T.StructType:
    """The table schema with counts widened to bigint, so limits are checked before the cast."""
    return T.StructType([T.StructField(f.name, T.LongType() if f.name in spec.int_columns else f.dataType, True)
                         for f in spec.schema.fields])


def _stage_or_reuse(wh: Warehouse, batch: DataFrame, spec: TableSpec, run_id: str) -> tuple[DataFrame, bool]:
    """The staged batch of a run; a replayed run reuses what it staged before."""
    schema = staging_schema(spec)
    staged = wh.read_staged(spec.name, run_id, schema)
    if staged is not None:
        return staged, True
    cast = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return wh.stage(cast, spec.name, run_id, schema), False


def _append_staged(wh: Warehouse, staged: DataFrame, spec: TableSpec, run_id: str, replay: bool,
                   key=None, n: int | None = None) -> int:
    """Append a checked batch; on a replay only the rows not stored yet.

    ``n`` is the batch size when the checks already counted it.
    """
    rows = staged
    if replay:
        key = list(key or spec.key)
        rows = anti_join_new_rows(staged, wh.read_keys(spec.name, key), key)
        n = None
    if n is None:
        n = rows.count()
    if n:
        wh.mark_batch(spec.name, run_id, APPEND_STARTED)
        wh.append(rows, spec)
    if n or replay:
        wh.mark_batch(spec.name, run_id, APPEND_COMPLETED)
    return n


def finish_appends(wh: Warehouse, feed: FeedSpec, run_id: str, facts: bool = True) -> int:
    """Append what is missing of checked batches whose append an earlier run started and did not complete.

    Without this a stopped append could leave some categories of a date and area, and later loads would take
    the pair as stored; or a label would get another id than the one it was given first. Loads of one table
    must not run at the same time.
    """
    tables = [(feed.category.dim, [feed.category.label_column])] if feed.category else []
    n = 0
    for spec, key in tables + ([(feed.fact, feed.fact.key)] if facts else []):
        for run in wh.unfinished_runs(spec.name):
            if run != run_id:
                staged = wh.read_staged(spec.name, run, staging_schema(spec))
                n += _append_staged(wh, staged, spec, run, replay=True, key=key)
    return n


# Set-up -----------------------------------------------------------------------


def _count_and_clashes(stored: DataFrame, staged: DataFrame, unique_col: str | None) -> tuple[int, int]:
    """Rows of a staged batch and the values of a unique column it would repeat, in one job."""
    if unique_col is None:
        return staged.count(), 0
    u = (stored.select(F.col(unique_col).alias("__v"), F.lit(0).alias("__new"))
         .unionByName(staged.select(F.col(unique_col).alias("__v"), F.lit(1).alias("__new"))))
    row = (u.groupBy("__v").agg(F.count(F.lit(1)).alias("__n"), F.sum("__new").alias("__k"))
           .agg(F.coalesce(F.sum("__k"), F.lit(0)), F.count_if(F.col("__n") > 1)).first())
    return int(row[0]), int(row[1])


def _unstored(wh: Warehouse, staged: DataFrame, spec: TableSpec, key, replay: bool) -> DataFrame:
    """Rows of a staged batch still to be appended; on a replay, an earlier try may have appended some."""
    return anti_join_new_rows(staged, wh.read_keys(spec.name, list(key)), key) if replay else staged


def _insert_seed(wh: Warehouse, rows: DataFrame, spec: TableSpec, run_id: str) -> LoadResult:
    new = insert_ignore(wh, rows, spec)
    staged, replay = _stage_or_reuse(wh, new, spec, run_id)
    try:
        missing = [F.count_if(F.col(c).isNull()).alias(f"{c} NULL") for c in spec.not_null]
        long = [F.count_if(F.length(c) > most).alias(f"{c} longer than {most}") for c, most in spec.max_lengths.items()]
        raise_on_violations(spec.name, staged.agg(*missing, *long).first().asDict())
        left = _unstored(wh, staged, spec, spec.key, replay)
        n, clash = _count_and_clashes(wh.read(spec.name), left, spec.unique[0] if spec.unique else None)
        if clash:
            raise ValidationError(f"{spec.name}: {clash} {spec.unique[0]} values would repeat; nothing written")
    except ValidationError:
        wh.discard_staged(spec.name, run_id)
        raise
    n = _append_staged(wh, staged, spec, run_id, replay, n=n)
    return LoadResult(spec.name, run_id, n, staged)


def create_star_schema(spark: SparkSession, wh: Warehouse, area_list: DataFrame,
                       first_year: int = CALENDAR_FIRST_YEAR, last_year: int = CALENDAR_LAST_YEAR,
                       run_id: str | None = None) -> list[LoadResult]:
    """Create missing tables, seed months and areas, build the calendar.

    Stored tables are kept as they are; seeds insert only absent ids (the
    stored row wins) and a new id whose name another id has fails the job.
    A rerun writes nothing.
    """
    run_id = run_id or new_run_id()
    # Independent tables are written as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(WAREHOUSE_TABLES)) as pool:
        list(pool.map(wh.create_if_missing, WAREHOUSE_TABLES))

    def months_and_calendar() -> list[LoadResult]:
        out = [_insert_seed(wh, months(spark), DIM_MES, run_id)]
        cal = build_calendar(spark, first_year, last_year, wh.read(DIM_MES.name))
        return out + [_insert_seed(wh, cal, DIM_FECHA, run_id)]

    with ThreadPoolExecutor(max_workers=2) as pool:
        dated = pool.submit(months_and_calendar)
        areas = pool.submit(_insert_seed, wh, area_dimension(area_list), DIM_MUNICIPIO, run_id)
        mes, fecha = dated.result()
        return [mes, areas.result(), fecha]


def extend_calendar(spark: SparkSession, wh: Warehouse, first_year: int, last_year: int,
                    run_id: str | None = None) -> LoadResult:
    """Add the days of a range of years that the stored calendar lacks; stored days keep every value."""
    return _insert_seed(wh, build_calendar(spark, first_year, last_year), DIM_FECHA, run_id or new_run_id())


def table_row_counts(wh: Warehouse, tables=WAREHOUSE_TABLES) -> DataFrame:
    """Row count per warehouse table, one Spark job over all tables."""
    parts = [wh.read(t.name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(t.name).alias("table_name"), "row_count") for t in tables]
    return reduce(DataFrame.unionByName, parts)


# Growing dimensions --------------------------------------------------------


def stage_dimension_members(spark: SparkSession, wh: Warehouse, lines: DataFrame, feed: FeedSpec,
                            run_id: str) -> tuple[DataFrame, bool, int | None]:
    """Stage the feed's labels the dimension lacks, with the next ids, and check them.

    A label longer than the column allows, or one that would repeat, fails
    the job before anything is written.
    """
    cat = feed.category
    spec = cat.dim
    dim = wh.read(spec.name)
    new = new_dimension_members(lines, dim, cat, feed.min_year)
    staged, replay = _stage_or_reuse(wh, new, spec, run_id)
    try:
        row = staged.agg(F.count_if(F.length(cat.label_column) > F.lit(cat.max_length))).first()
        if row[0]:
            raise ValidationError(f"{spec.name}: {row[0]} labels longer than {cat.max_length}; nothing written")
        n, clash = _count_and_clashes(dim, _unstored(wh, staged, spec, [cat.label_column], replay), cat.label_column)
        if clash:
            raise ValidationError(f"{spec.name}: {clash} labels would repeat; nothing written")
    except ValidationError:
        wh.discard_staged(spec.name, run_id)
        raise
    return staged, replay, n


def sync_dimension(spark: SparkSession, wh: Warehouse, lines: DataFrame, feed: FeedSpec,
                   run_id: str) -> LoadResult:
    """Append the feed's labels the dimension lacks, with the next ids; stored ids never change."""
    finish_appends(wh, feed, run_id, facts=False)
    staged, replay, n = stage_dimension_members(spark, wh, lines, feed, run_id)
    spec = feed.category.dim
    n = _append_staged(wh, staged, spec, run_id, replay, key=[feed.category.label_column], n=n)
    return LoadResult(spec.name, run_id, n, staged)


# Fact loads ----------------------------------------------------------------


def without_withdrawn(wh: Warehouse, lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """The lines of a feed without those of withdrawn extracts."""
    if not wh.exists(WITHDRAWN_EXTRACTS.name):
        return lines
    gone = wh.read(WITHDRAWN_EXTRACTS.name, WITHDRAWN_EXTRACTS).where(F.col("feed") == feed.table)
    return lines.join(gone.select(*EXTRACT_ORDER), list(EXTRACT_ORDER), "left_anti")


def rows_by_extract(clean: DataFrame, feed: FeedSpec, full_key: bool = False,
                    choose: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Fact rows of cleaned lines (labels swapped for ids), each key from the earliest extract that delivers it.

    On (date, area) matching, the earliest extract of a pair brings all its categories. Unknown sex lines of every
    extract are summed per key, not only the first delivery's. ``choose`` narrows rows by their matching keys and may
    add columns.

    Lines are dealt out by key before they are combined: while they are read, a task would hold a row for nearly
    every key of its files in memory. Only lines of the earliest extract are pivoted where it is known beforehand.
    """
    cat_key = feed.category.id_column if feed.category else None
    keys = match_keys_for(feed, full_key)
    choose = choose or (lambda rows: rows)
    lines = with_fact_keys(clean)
    if cat_key and not full_key:
        counted = lines if feed.sentinel is not None else lines.where(F.col("daton").isNotNull() | ~F.col("sexo").isin(*SEX_LABELS))
        firsts = choose(first_extracts(counted, keys, unknown_sex_lines()))
        delivered = lines.join(firsts.hint("shuffle_hash"), [*keys, *EXTRACT_ORDER])
        return pivot_feed(delivered, feed, cat_key, extra_keys=[c for c in firsts.columns if c not in keys]).drop(*EXTRACT_ORDER)
    rows = pivot_feed(kept_together(lines, keys), feed, cat_key, extra_keys=EXTRACT_ORDER, count_unknown_sex=True)
    return choose(first_delivery(rows, keys, feed.measure_columns, totals=[UNKNOWN_SEX]).drop(*EXTRACT_ORDER))


def foreign_keys(wh: Warehouse, feed: FeedSpec, dim: DataFrame | None):
    first, last = CALENDAR_FIRST_YEAR, CALENDAR_LAST_YEAR
    cal = wh.read(DIM_FECHA.name)
    fks = [("id_fecha", cal, "id_fecha", calendar_day_count(first, last) <= BROADCAST_MAX_ROWS),
           ("id_municipio", wh.read(DIM_MUNICIPIO.name), "id_municipio", False)]
    if feed.category:
        fks.append((feed.category.id_column, dim, feed.category.id_column, False))
    return fks


def _mark_stored(batch: DataFrame, wh: Warehouse, feed: FeedSpec, keys, years: tuple[int, int] | None = None) -> DataFrame:
    """Flag rows whose key is stored; keep only new rows and rows with unknown sex lines.

    ``years`` are the first and last year of the batch, the only ones whose stored keys are read.
    A left join with an indicator instead of an anti-join, so that lines with
    an unknown sex label are seen (and rejected) even under a stored key.
    """
    stored = wh.read_years(feed.fact.name, *years) if years else wh.read(feed.fact.name)
    stored = stored.select(*keys).distinct().withColumn(STORED, F.lit(True))
    marked = batch.join(stored, list(keys), "left")
    return marked.where(F.col(STORED).isNull() | (F.col(UNKNOWN_SEX) > 0))


def areas_and_years(wh: Warehouse, clean: DataFrame) -> tuple[int, tuple[int, int] | None]:
    """How many areas of the lines the area dimension lacks, also under stored keys, and the lines' first and last year.

    A small job over the distinct area ids. Without lines there are no years.
    """
    areas = clean.groupBy(F.col("codespazo").alias("id_municipio")).agg(F.min("tempo").alias("first"), F.max("tempo").alias("last"))
    listed = wh.read_keys(DIM_MUNICIPIO.name, ["id_municipio"]).withColumn("listed", F.lit(True))
    found = areas.join(listed, "id_municipio", "left").agg(F.count_if(F.col("listed").isNull()), F.min("first"), F.max("last")).first()
    return found[0], None if found[1] is None else (found[1], found[2])


def unlisted_areas(wh: Warehouse, clean: DataFrame) -> int:
    return areas_and_years(wh, clean)[0]


STORED = "stored_key"


def _fact_staging_schema(spec: TableSpec) -> T.StructType:
    return T.StructType(staging_schema(spec).fields + [
        T.StructField(UNKNOWN_SEX, T.LongType(), True), T.StructField(STORED, T.BooleanType(), True)])


def stage_and_append(spark: SparkSession, wh: Warehouse, batch: DataFrame, feed: FeedSpec,
                     run_id: str, dim: DataFrame | None = None,
                     before_append=None, gate=None, unlisted_areas: int = 0) -> LoadResult:
    """Stage a fact batch, check every constraint on it, then append it.

    ``batch`` comes from ``_mark_stored``. One job counts every violation:
    unknown sex lines, repeated or NULL keys, orphan keys and 32-bit limits;
    ``unlisted_areas`` were counted on the lines before.
    ``gate`` runs once the batch passed and may block (to keep an order of
    appends) or raise (to skip the append); ``before_append`` runs next,
    before the fact is written (the category dimension is appended there).
    """
    spec = feed.fact
    schema = _fact_staging_schema(spec)
    staged = wh.read_staged(spec.name, run_id, schema)
    replay = staged is not None
    if not replay:
        cast = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        staged = wh.stage(cast, spec.name, run_id, schema)
    counts = batch_violations(spark, staged, spec.key, spec.not_null, spec.int_columns,
                              foreign_keys(wh, feed, dim),
                              extra={"unknown_sex": F.sum(UNKNOWN_SEX), "stored_keys": F.count_if(F.col(STORED))})
    n = counts.pop("rows")
    counts["orphan_id_municipio"] = max(counts["orphan_id_municipio"], unlisted_areas)
    raise_on_violations(spec.name, counts)
    if gate is not None:
        gate()
    if before_append is not None:
        before_append()
    rows = staged.select(*spec.columns)
    # A stopped append may have left some categories of a stored date and area, so a replay compares the whole key.
    n = _append_staged(wh, rows, spec, run_id, replay, n=n)
    return LoadResult(spec.name, run_id, n, conform_types(rows, spec))


def _category_lookup(spark, wh, lines, clean, feed, run_id):
    """Stage new members, then swap labels for ids against stored plus staged members."""
    cat = feed.category
    staged, replay, n = stage_dimension_members(spark, wh, lines, feed, run_id)
    dim = broadcast_if_small(wh.read(cat.dim.name).unionByName(staged.select(*cat.dim.columns)))
    clean = lookup_surrogate_key(clean, dim, cat.feed_column, cat.label_column, cat.id_column,
                                 broadcast=False)
    result = {}

    def append_members():
        m = _append_staged(wh, staged, cat.dim, run_id, replay, key=[cat.label_column], n=n)
        result["members"] = LoadResult(cat.dim.name, run_id, m, staged)

    return clean, dim, append_members, result


def _discard_unapplied(wh: Warehouse, feed: FeedSpec, run_id: str) -> None:
    """Drop this run's staged batches of a load that did not append, keeping the run log exact."""
    wh.discard_staged(feed.fact.name, run_id)
    if feed.category:
        wh.discard_staged(feed.category.dim.name, run_id)


def load_feed(spark: SparkSession, wh: Warehouse, landing_dir: str, feed: FeedSpec,
              run_id: str | None = None, full_key: bool = False,
              lines: DataFrame | None = None, gate=None) -> list[LoadResult]:
    """Load one feed into its fact table (and grow its category dimension).

    Lines are cleaned (NULL keys dropped, year floor, missing-count marker),
    pivoted by sex with the mean of repeated cells, keyed on 1 January and
    the area, matched with the stored keys, staged, checked and appended.
    New category members are staged first and appended only once the fact
    batch passed its checks, so a rejected load writes nothing. Stored rows
    are matched on (date, area) unless ``full_key`` is set.
    """
    run_id = run_id or new_run_id()
    finish_appends(wh, feed, run_id)
    lines = without_withdrawn(wh, lines if lines is not None else read_feed(spark, landing_dir, feed), feed)
    clean = clean_lines(lines, feed)
    unlisted, years = areas_and_years(wh, clean)
    dim, append_members, result = None, None, {}
    appending = {"started": False}

    def gate_then_mark():
        if gate is not None:
            gate()
        appending["started"] = True

    try:
        if feed.category:
            clean, dim, append_members, result = _category_lookup(spark, wh, lines, clean, feed, run_id)
        batch = pivot_feed(clean, feed, feed.category.id_column if feed.category else None, count_unknown_sex=True)
        keys = match_keys_for(feed, full_key)
        fact = stage_and_append(spark, wh, _mark_stored(batch, wh, feed, keys, years), feed, run_id, dim,
                                before_append=append_members, gate=gate_then_mark, unlisted_areas=unlisted)
    except BaseException:
        if not appending["started"]:
            _discard_unapplied(wh, feed, run_id)
        raise
    return ([result["members"]] if "members" in result else []) + [fact]


def load_extracts(spark: SparkSession, wh: Warehouse, lines: DataFrame, feed: FeedSpec,
                  run_id: str, full_key: bool = False) -> list[LoadResult]:
    """Load lines of one or more extracts as if each extract came alone, in order.

    Each extract is pivoted by itself. A key takes its values from the
    earliest extract (download time, then id) that delivers it and is not
    stored yet; on (date, area) matching, the earliest extract of a pair
    brings all its categories and later extracts add none for that pair.
    The outcome does not depend on how extracts are grouped into batches,
    as long as batches arrive in extract order.
    """
    finish_appends(wh, feed, run_id)
    lines = without_withdrawn(wh, lines, feed)
    clean = clean_lines(lines, feed)
    unlisted, years = areas_and_years(wh, clean)
    dim, append_members, result = None, None, {}
    appending = {"started": False}

    def mark():
        appending["started"] = True

    try:
        if feed.category:
            clean, dim, append_members, result = _category_lookup(spark, wh, lines, clean, feed, run_id)
        keys = match_keys_for(feed, full_key)
        batch = rows_by_extract(clean, feed, full_key, lambda rows: _mark_stored(rows, wh, feed, keys, years))
        fact = stage_and_append(spark, wh, batch, feed, run_id, dim, before_append=append_members, gate=mark, unlisted_areas=unlisted)
    except BaseException:
        if not appending["started"]:
            _discard_unapplied(wh, feed, run_id)
        raise
    return ([result["members"]] if "members" in result else []) + [fact]


class _Skipped(RuntimeError):
    """A load skipped because a load before it failed."""


def refresh_warehouse(spark: SparkSession, wh: Warehouse, landing_dir: str, area_list: DataFrame,
                      first_year: int = CALENDAR_FIRST_YEAR, last_year: int = CALENDAR_LAST_YEAR,
                      run_id: str | None = None, feeds=FEEDS,
                      lines: dict[str, DataFrame] | None = None) -> list[LoadResult]:
    """Set up the warehouse, then load the five feeds, appending in the given order.

    ``lines`` may hold the lines of feeds by table name instead of the landing folder. Each step is recorded
    under the run id: a stopped run that is started again with its id goes on with the first step that is open.

    The loads write disjoint tables and read no table another load writes,
    so their staging and checks run as concurrent Spark jobs; appends happen
    strictly in order. No transaction spans tables: when a load fails, the
    loads before it are kept, the ones after it append nothing (their staged
    batches are discarded), and a RefreshError carries what was added.
    Running the refresh again completes it without repeats.
    """
    run_id = run_id or new_run_id()
    done = wh.steps(run_id)
    years = f"years-{first_year}-{last_year}"
    if other := {x for x in done if x.startswith("years-")} - {years}:
        raise ValueError(f"run {run_id} was started with other calendar years: {min(other)}")
    wh.mark_step(run_id, years)
    results = [] if "tables" in done else create_star_schema(spark, wh, area_list, first_year, last_year, run_id)
    wh.mark_step(run_id, "tables")
    feeds = [f for f in feeds if f.table not in done]
    if not feeds:
        return results
    turns = [threading.Event() for _ in feeds]
    turns[0].set()
    state: list[str | None] = [None] * len(feeds)

    def run(i: int, feed: FeedSpec):
        def gate():
            turns[i].wait()
            if any(st != "ok" for st in state[:i]):
                raise _Skipped(feed.table)

        try:
            out = load_feed(spark, wh, landing_dir, feed, run_id, gate=gate, lines=(lines or {}).get(feed.table))
            wh.mark_step(run_id, feed.table)
            state[i] = "ok"
            return out
        except _Skipped:
            state[i] = "skipped"
            return None
        except BaseException:
            state[i] = "failed"
            raise
        finally:
            turns[i].wait()
            if i + 1 < len(feeds):
                turns[i + 1].set()

    with finished_shuffles_removed(spark), ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        futures = [pool.submit(run, i, f) for i, f in enumerate(feeds)]
        outcomes = []
        for fut in futures:
            try:
                outcomes.append((fut.result(), None))
            except BaseException as exc:
                outcomes.append((None, exc))
    for feed, (out, exc) in zip(feeds, outcomes):
        if exc is not None:
            raise RefreshError(f"load of {feed.table} failed: {exc}", results) from exc
        if out is not None:
            results += out
    return results


def rows_added_report(spark: SparkSession, wh: Warehouse, run_id: str,
                      tables=WAREHOUSE_TABLES) -> DataFrame:
    """Rows each table gained over all batches of a run.

    Counted from the staged batches, which hold exactly what was appended
    (replays reuse their batch, so nothing counts twice).
    """
    parts = [wh.read_batches(t.name, run_id, staging_schema(t)).agg(F.count(F.lit(1)).cast("bigint").alias("rows_added"))
             .select(F.lit(t.name).alias("table_name"), "rows_added") for t in tables]
    return reduce(DataFrame.unionByName, parts)
