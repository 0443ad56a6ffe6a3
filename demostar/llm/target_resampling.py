"""Importance resampling: draw the documents that look most like a target set.

Runs of one to three words fall into hash buckets. How much more often the target uses a bucket than the corpus is the
bucket's gain, and an array of all gains weighs whole texts in one pass. Each document adds Gumbel noise to its weight, so
that the highest scores are a sample without replacement. The lowest score still drawn is found by quickselect over all
tasks: random rows serve as pivots, exact counts below, at and above them leave one interval, and so on until a pivot is the
row looked for. Only the drawn rows are then sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demostar.llm.scratch import written
from demostar.llm.words import ALPHANUMERIC, find_words, slices

LONGEST_RUN = 3
SLICE_BYTES = 2 << 20
#: Rows that split what is left of the search at once.
PIVOTS = 24
#: Order of the draw: the highest score first, then the smallest key, then the row's number.
ORDER = ("under", "key", "row")


def _crc_table() -> np.ndarray:
    """Change of a CRC-32 by one more byte, per value of the byte and the lowest eight bits together."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()


def _zeros_after(count: int) -> np.ndarray:
    """For up to `count` zero bytes after a text: what each of the four bytes of its checksum adds to the new one."""
    tables = np.empty((count + 1, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for k in range(count):
        tables[k + 1] = CRC[tables[k] & 0xFF] ^ tables[k] >> 8
    return tables


SHORT = 64
_ZEROS = _zeros_after(SHORT)


def moved(crc: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The checksum's share in that of a text which is `by` bytes longer."""
    crc, left = crc.copy(), by.copy()
    while len(more := np.flatnonzero(left > SHORT)):
        crc[more] = _moved(crc[more], np.full(len(more), SHORT))
        left[more] -= SHORT
    return _moved(crc, left)


def _moved(crc: np.ndarray, by: np.ndarray) -> np.ndarray:
    flat, at = _ZEROS.reshape(-1), by.astype(np.int64) * 1024
    parts = [flat[at + 256 * k + (crc >> np.uint32(8 * k) & np.uint32(0xFF))] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def word_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each word with A-Z lower-cased, all words together letter by letter."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    crc = np.full(len(start), 0xFFFFFFFF, np.uint32)
    order = np.argsort(start - end, kind="stable")
    at, sizes = start[order], (end - start)[order]
    state, k, going = crc[order], 0, len(order)
    while going := int(np.searchsorted(-sizes[:going], -k, side="left")):
        state[:going] = CRC[(state[:going] ^ lower[data[at[:going] + k]]) & 0xFF] ^ state[:going] >> 8
        k += 1
    crc[order] = ~state
    return crc


def run_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per row, and the row and the bucket of every run of one to three words.

    The bucket is the CRC-32 of the run's words joined by spaces, modulo `buckets`.
    """
    words = find_words(texts, ALPHANUMERIC)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    crc, size = word_checksums(words.data, words.start, words.end), words.end - words.start
    spaced = moved(np.full(len(crc), zlib.crc32(b" "), np.uint32), size) ^ crc
    rows, found, run = [row], [crc % buckets], crc
    for k in range(1, LONGEST_RUN):
        run = moved(run[:-1], size[k:] + 1) ^ spaced[k:]
        same = row[k:] == row[:-k]
        rows.append(row[k:][same])
        found.append(run[same] % buckets)
    return np.diff(words.first), np.concatenate(rows), np.concatenate(found)


def bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket. Every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch["text"], SLICE_BYTES):
                total += np.bincount(run_buckets(part, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return total


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both shares per bucket, each count plus one."""
    n, t, s = len(target), int(target.sum()), int(corpus.sum())
    return np.array([math.floor(1000 * math.log((x + 1) * (s + n) / ((y + 1) * (t + n)))) for x, y in zip(target.tolist(), corpus.tolist(), strict=True)], np.int64)


def _weighed(text: Column, gain: np.ndarray) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for part in slices(batch, SLICE_BYTES):
                words, rows, found = run_buckets(part, len(gain))
                found = words, np.bincount(rows, minlength=len(part)), np.bincount(rows, gain[found], len(part))
                parts.append(pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in found], fields=list(kind)))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    weigh.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(weigh, "struct<n_words:bigint,n_features:bigint,weight:bigint>")(text)


def _place(row: Row, schema: T.StructType) -> Column:
    return F.struct(*[F.lit(row[c]).cast(schema[c].dataType).alias(c) for c in ORDER])


def kth(rows: DataFrame, k: int) -> Row | None:
    """The k-th row (from 1) of `rows` by `ORDER`, whose values must be unique. None if there are fewer rows or k is 0."""
    if k < 1:
        return None
    place, left, turn = F.struct(*ORDER), rows.select(*ORDER), 0
    while True:
        pivots = left.orderBy(F.xxhash64("row", F.lit(turn))).limit(PIVOTS).orderBy(*ORDER).collect()
        places = [_place(p, left.schema) for p in pivots]
        # Odd numbers are the pivots themselves, even ones the intervals between them.
        side = sum(((place >= p).cast("int") + (place > p).cast("int") for p in places), F.lit(0))
        counts = {r.side: r["count"] for r in left.groupBy(side.alias("side")).count().collect()}
        for at in range(2 * len(pivots) + 1):
            if k <= counts.get(at, 0):
                break
            k -= counts.get(at, 0)
        else:
            return None
        if at % 2:
            return pivots[at // 2]
        if at:
            left = left.where(place > places[at // 2 - 1])
        if at // 2 < len(pivots):
            left = left.where(place < places[at // 2])
        turn += 1


def ranked(rows: DataFrame, name: str) -> DataFrame:
    """Add `rank`, from 1 by `ORDER`. Rows are sorted in ranges, and each range starts where those before it end."""
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = written(rows.repartitionByRange(parts, *ORDER).withColumn("part", F.spark_partition_id()), name)
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = dealt.groupBy("part").agg(F.count("row").alias("n")).select("part", before.alias("before"))
    own = F.row_number().over(Window.partitionBy("part").orderBy(*ORDER))
    return dealt.withColumn("own", own).join(F.broadcast(starts), "part").withColumn("rank", (F.col("before") + F.col("own")).cast("long")).drop("part", "own", "before")


def resampled(docs: DataFrame, target: DataFrame, *, key: str = "doc_id", text: str = "text", target_text: str = "text", percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """For each row `key`, `n_words`, `n_features`, `weight`, `score` and `rank`.

    Words are letters, digits and all characters outside ASCII, without the case of A-Z. `n_features` counts the runs of one
    to three words, and `weight` adds up their gains. `score` is the weight plus noise that `seed` and the key decide. Of all
    rows with a key and at least `min_words` words, `percent` in a hundred are drawn; `rank` is their place from the highest
    score on, with equal scores in the order of their keys, and null in the rows left out.

    Null and empty texts have no features and weight 0. A row with a null key has a null score and is never drawn. Rows with
    the same key and text are drawn one by one. Texts of any length are read whole.
    """
    gain = gains(bucket_counts(target, target_text, buckets), bucket_counts(docs, text, buckets))
    drawn_from = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn_from + 0.5) / 4294967296.0)))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), _weighed(F.col(text), gain).alias("x")).select("row", "key", "x.*")
    scores = written(rows.withColumn("score", F.col("weight") + noise).withColumn("under", -F.col("score")), "target-scores")

    eligible = F.col("key").isNotNull() & (F.col("n_words") >= min_words)
    last = kth(scores.where(eligible), scores.where(eligible).count() * percent // 100)
    drawn = F.lit(False) if last is None else F.coalesce(eligible & (F.struct(*ORDER) <= _place(last, scores.schema)), F.lit(False))
    names = ["key", "n_words", "n_features", "weight", "score", "rank"]
    winners = ranked(scores.where(drawn), "drawn-documents").select(*names)
    return scores.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(*names).unionByName(winners)
