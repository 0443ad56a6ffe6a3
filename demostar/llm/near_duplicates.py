"""Near-duplicate documents by b-bit MinHash.

Every text becomes a set of word shingles and 336 minima under random permutations. Bands of seven minima name the
buckets in which candidates meet. Of 320 minima only the four lowest bits are kept, packed into 160 bytes: counting equal
bits, corrected for those equal by chance, estimates the similarity of candidates, and the likely ones are compared on
their full sets. Texts with equal sets are one node from the start. A few rounds compare each node with one member of the
largest group in its buckets; only nodes that are still apart then are compared with all they meet, in blocks. A task that
compares two blocks returns just the links that join groups, so a large group of copies costs a few rows per text and not
one per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demostar.llm.components import components
from demostar.llm.scratch import written
from demostar.llm.words import find_words, mixed, slices

#: Two texts of similarity 0.8 share none of the buckets with a probability of 1 in 80,000.
BANDS, ROWS = 48, 7
BITS, SAMPLED = 4, 320
#: Estimates are off by 0.023 (standard deviation), so this much below the threshold is still compared in full.
MARGIN = 0.1
ROUNDS = 2
#: Nodes of a bucket that are compared with as many others at once.
BLOCK = 128
SLICE_BYTES = 8 << 20
SIGNATURE = "struct<n_shingles:bigint,set:binary,bands:array<bigint>,bits:array<bigint>>"

_seeds = np.random.default_rng(7).integers(0, 1 << 63, (2, BANDS * ROWS, 1), dtype=np.uint64)
_FLIP, _TIMES = _seeds[0], _seeds[1] * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles; a text of fewer words is one shingle."""
    words = find_words(texts)

    def joined(values: np.ndarray, size: int) -> np.ndarray:
        out = values[: len(values) - size + 1]
        for k in range(1, size):
            out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + values[k : len(values) - size + 1 + k])
        return out

    shingles = joined(words.hashes, width) if len(words.hashes) >= width else words.hashes[:0]
    for a, b in zip(words.first, words.first[1:], strict=False):
        yield np.unique(shingles[a : b - width + 1]) if b - a >= width else joined(words.hashes[a:b], max(1, b - a))


def minima(shingles: np.ndarray) -> np.ndarray:
    parts = [((shingles[None, k : k + 512] ^ _FLIP) * _TIMES).min(axis=1) for k in range(0, len(shingles), 512)]
    return mixed(np.min(parts, axis=0))


def signature(shingles: np.ndarray) -> tuple[int, bytes | None, np.ndarray, np.ndarray]:
    if not len(shingles):
        return 0, None, np.empty(0, np.int64), np.empty(0, np.int64)
    least = minima(shingles)
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + row)
    low = [np.packbits((least[:SAMPLED] >> np.uint64(k) & np.uint64(1)).astype(np.uint8)) for k in range(BITS)]
    return len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), bands.view(np.int64), np.concatenate(low).view(np.int64)


def _signature(text: Column, width: int) -> Column:
    kind = pa.struct([("n_shingles", pa.int64()), ("set", pa.binary()), ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])

    @F.arrow_udf(SIGNATURE)
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [signature(s) for part in slices(batch, SLICE_BYTES) for s in shingle_sets(part, width)]
            yield pa.array([dict(zip(kind.names, x, strict=True)) for x in found], kind)

    return sign(text)


def _shingles(text: Column, width: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([s.view(np.int64) for part in slices(batch, SLICE_BYTES) for s in shingle_sets(part, width)], pa.list_(pa.int64()))

    return whole(text)


def estimated(one: str, two: str) -> Column:
    """Similarity from two packed signatures, corrected for the low bits that agree by chance."""
    longs = SAMPLED // 64
    differ = [[F.col(one)[k * longs + i].bitwiseXOR(F.col(two)[k * longs + i]) for k in range(BITS)] for i in range(longs)]
    unequal = sum((F.bit_count(reduce(Column.bitwiseOR, x)) for x in differ), F.lit(0))
    chance = 1 / (1 << BITS)
    return (1 - unequal / SAMPLED - chance) / (1 - chance)


def _nodes(block: pa.Scalar) -> tuple[np.ndarray, ...]:
    """Node, root, set size, packed signature and bands of the nodes of a block."""
    nodes = block.values
    return *[nodes.field(c).to_numpy() for c in ("node", "root", "n_shingles")], *[nodes.field(c).flatten().to_numpy().reshape(len(nodes), -1) for c in ("bits", "bands")]


def _likely(own: int, main: int, xs: pa.Scalar, ys: pa.Scalar, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs from two blocks of the bucket `own` that are in different groups and likely to be similar.

    A pair that shares several buckets counts in the first. The likeliest pairs come first.
    """
    (x, x_root, n, x_bits, x_bands), (y, y_root, m, y_bits, y_bands) = _nodes(xs), _nodes(ys)
    differ = (x_bits[:, None] ^ y_bits[None]).reshape(len(x), len(y), BITS, -1)
    equal = 1 - np.bitwise_count(np.bitwise_or.reduce(differ, axis=2).view(np.uint64)).sum(axis=2) / SAMPLED
    likely = (equal - 1 / (1 << BITS)) / (1 - 1 / (1 << BITS)) >= percent / 100 - MARGIN
    likely &= 100 * np.minimum(n[:, None], m) >= percent * np.maximum(n[:, None], m)
    likely &= (x_root[:, None] != y_root) & ((y_root == main) | (x[:, None] > y))
    i, j = np.nonzero(likely)
    shared = np.where(x_bands[i] == y_bands[j], x_bands[i], np.iinfo(np.int64).max).min(axis=1) == own
    i, j = i[shared], j[shared]
    order = np.argsort(-equal[i, j], kind="stable")
    return i[order], j[order]


def _with_partner(percent: int) -> Column:
    """The nodes of `xs` and `ys` that have a likely partner on the other side."""

    def find(bucket: pa.Array, main: pa.Array, xs: pa.Array, ys: pa.Array) -> pa.Array:
        rows = []
        for own, largest, x, y in zip(bucket.to_pylist(), main.to_pylist(), xs, ys, strict=True):
            i, j = _likely(own, largest, x, y, percent)
            rows.append(np.union1d(_nodes(x)[0][i], _nodes(y)[0][j]))
        return pa.array(rows, pa.list_(pa.int64()))

    find.__annotations__ = dict.fromkeys(("bucket", "main", "xs", "ys", "return"), pa.Array)
    return F.arrow_udf(find, "array<bigint>")("bucket", "main", "xs", "ys")


def joining(pairs: Iterator[tuple[int, int]], x_root: np.ndarray, y_root: np.ndarray, similar: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """The pairs found similar that join groups not yet joined by those before; all others would tell nothing new."""
    parent: dict[int, int] = {}

    def top(root: int) -> int:
        while (above := parent.get(root, root)) != root:
            root = above
        return root

    found = []
    for i, j in pairs:
        a, b = top(int(x_root[i])), top(int(y_root[j]))
        if a != b and similar(i, j):
            parent[a] = b
            found.append((i, j))
    return found


def _links_in_blocks(percent: int) -> Column:
    """Links between two blocks of a bucket, confirmed on full sets: as many as it takes to join the groups they join."""

    def compare(bucket: pa.Array, main: pa.Array, xs: pa.Array, ys: pa.Array) -> pa.Array:
        rows = []
        for own, largest, x_block, y_block in zip(bucket.to_pylist(), main.to_pylist(), xs, ys, strict=True):
            x_sets, y_sets = x_block.values.field("shingles"), y_block.values.field("shingles")

            def similar(i: int, j: int, x_sets: pa.Array = x_sets, y_sets: pa.Array = y_sets) -> bool:
                x, y = x_sets[i].values.to_numpy(), y_sets[j].values.to_numpy()
                common = len(np.intersect1d(x, y, assume_unique=True))
                return 100 * common >= percent * (len(x) + len(y) - common)

            (x, x_root, *_), (y, y_root, *_) = _nodes(x_block), _nodes(y_block)
            pairs = zip(*(k.tolist() for k in _likely(own, largest, x_block, y_block, percent)), strict=True)
            rows.append([{"a": int(x[i]), "b": int(y[j])} for i, j in joining(pairs, x_root, y_root, similar)])
        return pa.array(rows, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    compare.__annotations__ = dict.fromkeys(("bucket", "main", "xs", "ys", "return"), pa.Array)
    return F.arrow_udf(compare, "array<struct<a:bigint,b:bigint>>")("bucket", "main", "xs", "ys")


def _text_key(key: str, text: str) -> tuple[Column, Column]:
    return F.col(key).alias("key"), F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))).alias("md5")


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """For each row `key`, `md5` (of the text), `n_shingles`, `component_id` and `kept`.

    Two texts are linked if their sets of shingles (`shingle` words without the case of A-Z) have at least `percent` of
    their union in common. `component_id` is the least key that links lead to, and `kept` is true for the rows that have
    that key. A text without words is linked with nothing. A row with a null key is linked with nothing either: it has a
    null `component_id` and is kept.
    """
    rows = docs.select(*_text_key(key, text), _signature(F.col(text), shingle).alias("s")).select("key", "md5", "s.*")
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "signatures")
    linkable = rows.where(F.col("key").isNotNull() & F.col("set").isNotNull())
    sets = linkable.groupBy("set").agg(F.min("row").alias("node"), F.min("key").alias("least"))
    nodes = written(linkable.join(sets.select("node"), F.col("row") == F.col("node"), "left_semi").select(F.col("row").alias("node"), "key", "md5", "n_shingles", "bands", "bits"), "nodes")

    # Buckets with two nodes or more, and the full sets of those nodes.
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("node").alias("size")).where("size > 1")
    met = written(buckets.join(shared, "bucket"), "buckets")
    wanted = nodes.join(met.select("node").distinct(), "node", "left_semi").select("node", F.col("key").alias("k"), F.col("md5").alias("m"))
    texts = docs.select(*_text_key(key, text), F.col(text).alias("text")).join(wanted, (F.col("key") == F.col("k")) & (F.col("md5") == F.col("m")))
    full = written(texts.select("node", _shingles(F.col("text"), shingle).alias("shingles")), "shingle-sets").dropDuplicates(["node"])

    def confirmed(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(full.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        common = F.size(F.array_intersect("x", "y"))
        return written(sides.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"), "links")

    def alike(one: str, two: str) -> Column:
        n, m = F.col(f"{one}.n_shingles"), F.col(f"{two}.n_shingles")
        return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (estimated(f"{one}.bits", f"{two}.bits") >= percent / 100 - MARGIN)

    signed = nodes.select("node", "n_shingles", "bits")

    def apart(links: DataFrame | None, name: str) -> DataFrame:
        """The nodes of buckets that hold several groups, each with its group's root and that of the bucket's largest."""
        grouped = met.select("bucket", "node", F.col("node").alias("root")) if links is None else met.join(components(links), "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
        largest = F.max(F.struct("count", (-F.col("root")).alias("root")))["root"]
        groups = grouped.groupBy("bucket", "root").count().groupBy("bucket").agg((-largest).alias("main"), F.sum("count").alias("size"), F.count("root").alias("groups")).where("groups > 1")
        return written(grouped.join(groups.select("bucket", "main", "size"), "bucket"), name)

    links = tried = None
    for turn in range(ROUNDS):
        # Each bucket has another member to compare with, and each node takes the most similar of those it gets.
        open_ = apart(links, "open-buckets")
        hubs = open_.where("root = main").groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node"))["node"].alias("b"))
        pairs = open_.where("root <> main").select("bucket", F.col("node").alias("a")).join(hubs, "bucket").select("a", "b").distinct()
        pairs = pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti")
        pairs = pairs.join(signed.alias("x"), F.col("a") == F.col("x.node")).join(signed.alias("y"), F.col("b") == F.col("y.node")).where(alike("x", "y"))
        pairs = pairs.groupBy("a").agg(F.max(F.struct(estimated("x.bits", "y.bits").alias("likely"), "b"))["b"].alias("b"))
        pairs = written(pairs, "pairs")
        tried = pairs if tried is None else tried.union(pairs)
        links = confirmed(pairs) if links is None else links.union(confirmed(pairs))

    # What is still apart: in each bucket, the nodes outside its largest group with all nodes of other groups.
    def opposed(xs: DataFrame, ys: DataFrame, columns: list[str], found: Column) -> DataFrame:
        """Blocks of `xs` beside all blocks of `ys` in their buckets. Blocks take many times their size in the file, so none are broadcast."""
        sides = []
        for rows, name in ((xs, "xs"), (ys, "ys")):
            sizes = rows.groupBy("bucket").agg(F.ceil(F.count("node") / BLOCK).alias("blocks"))
            block = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
            own = ["bucket", "main"] if name == "xs" else ["bucket"]
            sides.append(rows.join(sizes, "bucket").groupBy(*own, block).agg(F.collect_list(F.struct(*columns)).alias(name)).drop("block"))
        return sides[0].hint("merge").join(sides[1], "bucket").select("bucket", F.explode(found).alias("found"))

    compared = ["node", "root", "n_shingles", "bits", "bands"]
    open_ = written(apart(links, "open-buckets").join(nodes.select("node", "n_shingles", "bits", "bands"), "node"), "open-nodes")
    left = written(opposed(open_.where("root <> main"), open_, compared, _with_partner(percent)).select("bucket", F.col("found").alias("node")).distinct(), "open-nodes")
    # A node needs its full set only in the buckets where its pairs with likely partners count, not in all that it shares with a large group.
    ys = written(open_.join(left, ["bucket", "node"], "left_semi").join(full, "node"), "open-sets")
    rest = written(opposed(ys.where("root <> main"), ys, [*compared, "shingles"], _links_in_blocks(percent)).select("found.*"), "links")
    roots = components(links.union(rest))

    joined = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    of_set = joined.select("set", "root").join(least, "root").select("set", "component_id")
    found = rows.select("key", "md5", "n_shingles", F.when(F.col("key").isNotNull(), F.col("set")).alias("set")).join(of_set, "set", "left")
    component = F.coalesce("component_id", "key")
    return found.select("key", "md5", "n_shingles", component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """One document of each group of near duplicates, with its columns as they were. Rows equal in key and text are copies."""
    kept = near_duplicates(docs, key=key, text=text, **options).where("kept").select(F.col("key").alias("__key"), F.col("md5").alias("__md5"))
    own_key, own_md5 = _text_key(key, text)
    keyed = docs.withColumn("__own", own_md5).join(kept, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__own") == F.col("__md5")), "left_semi")
    return keyed.dropDuplicates([key, "__own"]).select(*docs.columns)
