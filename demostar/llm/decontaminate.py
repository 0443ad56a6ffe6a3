"""Benchmark decontamination: suffix arrays over the training text, searched for every suffix of the test items.

Each slice of documents gets a suffix array over its words. Only suffixes whose first two words also begin some test
suffix are kept in it, as no other can match. A binary search finds the range of suffixes that begin with a test
suffix's window, and matches that continue each other are joined into the longest verbatim match with its location.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from demostar.llm.words import ALPHANUMERIC, find_words, mixed, slices

#: Text per suffix array, and test text per pass over the documents.
SLICE_BYTES = 16 << 20
BENCHMARK_BYTES = 32 << 20
MATCHES = "struct<n_words:bigint,matches:array<struct<start:bigint,length:bigint,item:string,item_start:bigint>>>"
FILTER_BITS = 22


class TestSuffixes:
    """Windows of the test items: `words[i, :length[i]]` begins at word `at[i]` of item `item[i]`."""

    __test__ = False

    def __init__(self, items: list[str | None], texts: list[str | None], window: int) -> None:
        found = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        n = np.diff(found.first)
        count = np.where(n >= window, n - window + 1, (n > 0).astype(n.dtype))
        self.items, self.window = np.array(items, object), window
        self.item = np.repeat(np.arange(len(n)), count)
        self.at = np.arange(len(self.item)) - np.repeat(np.cumsum(count) - count, count)
        self.length = np.minimum(n[self.item], window)
        words = np.concatenate([found.hashes, np.zeros(window, np.uint64)])
        self.words = words[(found.first[self.item] + self.at)[:, None] + np.arange(window)]
        self.lead = int(min(2, self.length.min(initial=2)))
        self.begins = np.zeros(1 << FILTER_BITS, bool)
        self.begins[self.slot(self.words[:, 0], self.words[:, 1] if window > 1 else None)] = True

    def slot(self, one: np.ndarray, two: np.ndarray | None) -> np.ndarray:
        return ((one if self.lead < 2 else one * np.uint64(3) + two) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def suffix_array(words: np.ndarray, tests: TestSuffixes) -> np.ndarray:
    """Start positions of the suffixes that may match, in the order of their first `window` words. `words` is padded."""
    last = len(words) - tests.window
    starts = np.flatnonzero(tests.begins[tests.slot(words[:last], words[1 : last + 1] if tests.window > 1 else None)])
    return starts[np.lexsort([words[starts + k] for k in reversed(range(tests.window))])]


def search(words: np.ndarray, suffixes: np.ndarray, tests: TestSuffixes, after: bool) -> np.ndarray:
    """For each test suffix, the first place in the suffix array not below it, or with `after` the first place above it."""
    low, high = np.zeros(len(tests.item), np.int64), np.full(len(tests.item), len(suffixes))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        below, rest = np.full(len(open_), after), np.arange(len(open_))
        for k in range(tests.window):
            rest = rest[tests.length[open_[rest]] > k]
            theirs, ours = words[suffixes[middle[rest]] + k], tests.words[open_[rest], k]
            below[rest[theirs != ours]] = (theirs < ours)[theirs != ours]
            rest = rest[theirs == ours]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def find_matches(texts: pa.Array, tests: TestSuffixes) -> pa.Array:
    found = find_words(texts, ALPHANUMERIC)
    n = np.diff(found.first)
    # A zero word after each text keeps matches inside it.
    words = np.zeros(len(found.hashes) + len(n) + tests.window, np.uint64)
    row = np.repeat(np.arange(len(n)), n)
    words[np.arange(len(row)) + row] = found.hashes
    begins = found.first[:-1] + np.arange(len(n))
    suffixes = suffix_array(words, tests)
    low = search(words, suffixes, tests, False)
    count = search(words, suffixes, tests, True) - low
    test = np.repeat(np.arange(len(low)), count)
    place = suffixes[np.arange(len(test)) - np.repeat(np.cumsum(count) - count, count) + low[test]]
    item, item_at = tests.item[test], tests.at[test]
    order = np.lexsort((place, place - item_at, item))
    place, item, item_at, test = place[order], item[order], item_at[order], test[order]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(place - item_at) != 0) | (np.diff(place) != 1)
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(place))[: len(head)] - 1
    length = place[tail] - place[head] + tests.length[test[tail]] if len(head) else np.empty(0, np.int64)
    doc = np.searchsorted(begins, place[head], side="right") - 1
    order = np.lexsort((item[head], place[head], doc))
    head, doc, length = head[order], doc[order], length[order]
    match = pa.StructArray.from_arrays(
        [pa.array(place[head] - begins[doc]), pa.array(length), pa.array(tests.items[item[head]], pa.string()), pa.array(item_at[head])],
        ["start", "length", "item", "item_start"],
    )
    ends = np.searchsorted(doc, np.arange(len(n) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), match)], ["n_words", "matches"])


def _blocks(rows: Iterator[Row]) -> Iterator[list[Row]]:
    """Test items in blocks of bounded size."""
    block: list[Row] = []
    size = 0
    for row in rows:
        if block and size + len(row[1] or "") > BENCHMARK_BYTES:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row[1] or "")
    yield block


def _matcher(tests: Broadcast[TestSuffixes]) -> Callable[[Column], Column]:
    @F.arrow_udf(MATCHES)
    def matched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([find_matches(part, tests.value) for part in slices(batch, SLICE_BYTES)] or [find_matches(batch, tests.value)])

    return matched


def with_matches(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 10, into: str = "overlap") -> DataFrame:
    """Add `into`: the number of words and all longest verbatim matches of at least `window` words with a test item.

    An item shorter than `window` must occur as a whole. Words are compared without the case of A-Z. A null or empty
    text has no words and no matches; items without words match nothing; repeated items are found under each of their
    ids, and a null id stays null. A column that is already called `into` is replaced, all others stay. A benchmark
    larger than one block takes one pass over the documents per block.
    """
    parts: list[Column] = []
    for rows in _blocks(benchmark.select(F.col(item).cast("string"), F.col(item_text)).toLocalIterator()):
        tests = docs.sparkSession.sparkContext.broadcast(TestSuffixes([r[0] for r in rows], [r[1] for r in rows], window))
        parts.append(_matcher(tests)(F.col(text)))
    if len(parts) == 1:
        return docs.withColumn(into, parts[0])
    return docs.withColumn(into, F.array(*parts)).withColumn(into, F.struct(F.col(into)[0]["n_words"].alias("n_words"), F.flatten(F.col(into)["matches"]).alias("matches")))


def hit_words(matches: Column) -> Column:
    """Words inside at least one match; overlapping matches count once."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))

    def add(seen: Column, match: Column) -> Column:
        end = F.greatest(seen["end"], match["start"] + match["length"])
        return F.struct((seen["total"] + end - F.greatest(seen["end"], match["start"])).alias("total"), end.alias("end"))

    return F.aggregate(F.array_sort(matches), start, add, lambda seen: seen["total"])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, **options: str) -> DataFrame:
    """The documents that share no `window` words in a row with a test item, with their columns as they were.

    Items shorter than that drop nothing, as ordinary texts may hold them by chance.
    """
    found = with_matches(docs, benchmark, window=window, into="__overlap", **options)
    kept = found.where(~F.exists("__overlap.matches", lambda x: x["length"] >= window))
    return kept.select(*docs.columns)
