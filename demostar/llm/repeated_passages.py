"""Passages that documents share, found by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends at a word where its value falls below a bound. The value
depends on the last 24 bytes alone, so text inserted before a passage shifts no boundary inside it. Chunks that occur in
several documents are joined into passages, and every document but the first to hold a passage can drop it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demostar.llm.scratch import written
from demostar.llm.words import BY_SPACE, MULTIPLIER, find_words, mixed, power_tables, slices

CHUNKS = "array<struct<digest:bigint,start:int,words:int>>"
SLICE_BYTES = 8 << 20
#: One word end in four may end a chunk, but not right after another one that may.
CANDIDATES = (1 << 16) // 4
APART = 1
#: In a run of one and the same word, where the hash stays as it is, a chunk ends after this many.
RUN = 6

_GEAR = (BY_SPACE ^ np.uint64(MULTIPLIER)).astype(np.uint32)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: twice the last value plus the byte's own, modulo 2 ** 32."""
    out = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        out[step:] = out[step:] + (out[:-step] << np.uint32(step))
    return out


def chunk_ends(data: np.ndarray, word_ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Numbers of words after which a chunk of the text ends, the last word included."""
    candidate = (rolling_hash(data)[word_ends - 1] >> np.uint32(8)) & np.uint32(0xFFFF) < CANDIDATES
    ends = candidate.copy()
    for k in range(1, APART + 1):
        ends[k:] &= ~candidate[:-k]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    sizes = np.diff(np.append(first, len(hashes)))
    for a, n in zip(first[sizes >= RUN], sizes[sizes >= RUN], strict=True):
        ends[a : a + n] = False
        ends[a + RUN - 1 : a + n : RUN] = ends[a + n - 1] = True
        ends[max(0, a - 1)] |= a > 0
    ends[-1] = True
    return np.flatnonzero(ends) + 1


def chunks(texts: pa.Array) -> Iterator[list[tuple[int, int, int]]]:
    """Digest, first word and number of words of each text's chunks."""
    words = find_words(texts)
    for a, b in zip(words.first, words.first[1:], strict=False):
        if a == b:
            yield []
            continue
        at, to = words.start[a], words.end[b - 1]
        ends = chunk_ends(words.data[at:to], words.end[a:b] - at, words.hashes[a:b])
        starts = np.concatenate([[0], ends[:-1]])
        power, inverse = power_tables(int(b - a) + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes[a:b] * power[: b - a])])
        digest = mixed((total[ends] - total[starts]) * inverse[starts]).view(np.int64)
        yield list(zip(digest.tolist(), starts.tolist(), (ends - starts).tolist(), strict=True))


def _chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("digest", pa.int64()), ("start", pa.int32()), ("words", pa.int32())]))
    for batch in batches:
        yield pa.array([[{"digest": d, "start": s, "words": n} for d, s, n in found] for part in slices(batch, SLICE_BYTES) for found in chunks(part)], kind)


def repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_words: int = 12) -> DataFrame:
    """A row for each passage of at least `min_words` words that a document with a smaller key holds too.

    Columns: `key`, `md5` (of the text), `first_key` (the least document that holds its first chunk), `start_word` and
    `end_word` (exclusive; words are what stands between white space). The case of A-Z does not count. Whole copies are
    one long passage. Text that only repeats inside one document is no match; rows with a null key, and texts without
    words, have and give none.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.unhex(F.md5(F.col(text).cast("binary"))).alias("md5"), F.arrow_udf(_chunks, CHUNKS)(F.col(text)).alias("chunks"))
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "chunks")
    parts = rows.select("row", "key", F.explode("chunks").alias("c")).select("row", "key", "c.*")
    shared = parts.groupBy("digest").agg(F.min("key").alias("first_key"), F.max("key").alias("last_key")).where("first_key < last_key")
    found = parts.join(shared.select("digest", "first_key"), "digest").where("first_key < key")
    order = Window.partitionBy("row").orderBy("start")
    starts = F.coalesce((F.lag(F.col("start") + F.col("words")).over(order) != F.col("start")).cast("int"), F.lit(1))
    found = found.withColumn("new", starts).withColumn("passage", F.sum("new").over(order))
    passages = found.groupBy("row", "passage").agg(F.min(F.struct("start", "first_key"))["first_key"].alias("first_key"), F.min("start").alias("start_word"), F.max(F.col("start") + F.col("words")).alias("end_word"))
    return passages.where(F.col("end_word") - F.col("start_word") >= min_words).join(rows.select("row", "key", "md5"), "row").select("key", "md5", "first_key", "start_word", "end_word")


def _without(texts: pa.Array, passages: pa.Array) -> pa.Array:
    words, out = find_words(texts), []
    for k, (text, spans) in enumerate(zip(texts, passages, strict=True)):
        if not spans.is_valid:
            out.append(text.as_py())
            continue
        raw = text.as_py().encode()
        begin = words.start[words.first[k] : words.first[k + 1]]
        offset = int(begin[0]) - (len(raw) - len(raw.lstrip(b" \t\n\x0b\f\r")))
        begin = np.append(begin - offset, len(raw))
        kept, at = [], 0
        for a, b in sorted((s["start_word"], s["end_word"]) for s in spans.as_py()):
            kept.append(raw[at : begin[a]])
            at = begin[b]
        out.append(b"".join([*kept, raw[at:]]).decode())
    return pa.array(out, pa.string())


def without_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_words: int = 12) -> DataFrame:
    """The documents without the passages that an earlier one holds; a full copy is left with an empty text."""
    passages = repeated_passages(docs, key=key, text=text, min_words=min_words)
    # Rows equal in key and text have the same passages.
    spans = passages.groupBy("key", "md5").agg(F.collect_set(F.struct("start_word", "end_word")).alias("__spans"))
    spans = spans.withColumnsRenamed({"key": "__key", "md5": "__md5"})
    found = docs.withColumn("__own", F.unhex(F.md5(F.col(text).cast("binary")))).join(spans, (F.col(key) == F.col("__key")) & (F.col("__own") == F.col("__md5")), "left")
    return found.withColumn(text, F.arrow_udf(_without, "string")(F.col(text), F.col("__spans"))).select(*docs.columns)
