"""Probability of whole texts under a subword language model that sums over every way to cut words into pieces.

The pieces come from an existing tokenizer; only their probabilities are learned, by expectation maximisation over the
counts of the training words. As pieces do not cross words, each distinct word is cut once, whatever the number of texts
that hold it: a forward pass in log space over its lattice gives its marginal probability. A word that training texts
hold is also a way to read it as a whole; its count, less a discount, is the weight of that way, and the discounts of all
words are the weight of the pieces. The pieces therefore learn from each distinct word once, as they stand for new words.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demostar.llm.scratch import written
from demostar.llm.words import MULTIPLIER, find_words, power_tables, slices

SLICE_BYTES = 16 << 20
#: Frequent words whose figures every task holds (24 bytes each); all others are joined.
FREQUENT = 200_000
#: Words of more bytes are read one by one, this many positions at a time; all shorter ones together by length.
LONG_WORD = 256
STRETCH = 1 << 16
SPACE = "▁".encode()
MARK_BITS = 20
NOT_MARKED = np.uint64(64 - MARK_BITS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Pieces:
    """Pieces, found by a hash of their bytes, with their log probabilities."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray) -> None:
        self.lengths, self.logs = sorted({len(p) for p in pieces}), logs
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], order
        #: Where keys with the same first bits start, whether there are any, and how many at most.
        prefixes = (self.keys >> NOT_MARKED).astype(np.int64)
        sizes = np.bincount(prefixes, minlength=1 << MARK_BITS)
        self.begin, self.marks, self.deepest = (np.cumsum(sizes) - sizes).astype(np.int32), sizes > 0, int(sizes.max())

    @staticmethod
    def _key(piece: bytes) -> int:
        return sum((b + 1) * pow(MULTIPLIER, k, 1 << 64) for k, b in enumerate(piece, 1)) % (1 << 64)

    def _find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the keys that are a piece's, and the pieces' numbers."""
        rows = np.flatnonzero(self.marks[key >> NOT_MARKED])
        key = key[rows]
        at = self.begin[key >> NOT_MARKED]
        for _ in range(self.deepest - 1):
            at = np.minimum(at + (self.keys[at] < key), len(self.keys) - 1)
        hit = self.keys[at] == key
        return rows[hit], self.ids[at[hit]]

    def edges(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For words of one length (a row each): from, to, the rows that have such a piece and its number."""
        total, inverse = _running_sums(words.T)
        for end in range(1, words.shape[1] + 1):
            for length in self.lengths[: bisect_right(self.lengths, end)]:
                start = end - length
                rows, ids = self._find((total[end] - total[start]) * inverse[start])
                if len(rows):
                    yield start, end, rows, ids

    def forward(self, words: np.ndarray, edges: Iterable) -> np.ndarray:
        """Log probability of each prefix, all its segmentations together."""
        ahead = np.full((words.shape[1] + 1, len(words)), -np.inf)
        ahead[0] = 0
        for start, end, rows, ids in edges:
            ahead[end, rows] = np.logaddexp(ahead[end, rows], ahead[start, rows] + self.logs[ids])
        return ahead

    def expected(self, words: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, over all segmentations by their probability."""
        edges = list(self.edges(words))
        ahead = self.forward(words, edges)
        back = np.full_like(ahead, -np.inf)
        back[-1] = 0
        used = np.zeros(len(self.logs))
        for start, end, rows, ids in reversed(edges):
            path = self.logs[ids] + back[end, rows]
            back[start, rows] = np.logaddexp(back[start, rows], path)
            np.add.at(used, ids, np.exp(ahead[start, rows] + path - ahead[-1, rows]))
        return used

    def _steps(self, total: np.ndarray, inverse: np.ndarray, begin: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of the pieces of one word that end in the stretch after `begin`, by their end."""
        stop, found = min(begin + STRETCH, len(total) - 1), []
        for length in self.lengths:
            first, last = max(0, begin + 1 - length), max(0, stop + 1 - length)
            at, ids = self._find((total[first + length : last + length] - total[first:last]) * inverse[first:last])
            found.append((first + at, first + at + length, ids))
        start, end, ids = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(end, kind="stable")
        return start[order], end[order], ids[order]

    def _follow(self, logs: np.ndarray, source: np.ndarray, target: np.ndarray, ids: np.ndarray) -> None:
        """Add to each target, in order, the paths that reach it by a piece from its source."""
        low, high = int(min(source.min(), target.min())), int(max(source.max(), target.max()))
        near = logs[low : high + 1].tolist()
        for a, b, step in zip((source - low).tolist(), (target - low).tolist(), self.logs[ids].tolist(), strict=True):
            new, old = near[a] + step, near[b]
            near[b] = max(new, old) + math.log1p(math.exp(-abs(new - old)))
        logs[low : high + 1] = near

    def long_word(self, word: np.ndarray, used: np.ndarray | None = None) -> float:
        """As the last value of `forward` for one word of any length; adds what `expected` gives to `used`.

        Only the state of each position is kept, so memory grows with the word's length alone.
        """
        total, inverse = _running_sums(word)
        stretches = range(0, len(word), STRETCH)
        ahead = np.full(len(word) + 1, -np.inf)
        ahead[0] = 0
        for begin in stretches:
            self._follow(ahead, *self._steps(total, inverse, begin))
        if used is not None:
            back = np.full_like(ahead, -np.inf)
            back[-1] = 0
            for begin in reversed(stretches):
                start, end, ids = self._steps(total, inverse, begin)
                self._follow(back, end[::-1], start[::-1], ids[::-1])
                np.add.at(used, ids, np.exp(ahead[start] + self.logs[ids] + back[end] - ahead[-1]))
        return float(ahead[-1])


def _running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the bytes' hashes up to each position (first axis), and the factors that make them free of position."""
    power, inverse = power_tables(len(data) + 1)
    total = np.zeros((len(data) + 1, *data.shape[1:]), np.uint64)
    weights = power[1 : len(data) + 1].reshape(-1, *[1] * (data.ndim - 1))
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * weights, axis=0, out=total[1:])
    return total, inverse


def read_pieces(model: str) -> Pieces:
    """The pieces of a SentencePiece file that lower-case text can hold, and every single byte.

    A unigram model's scores are log probabilities already. Other models rank their pieces, and start from Zipf's law.
    """
    import sentencepiece

    file = sentencepiece.SentencePieceProcessor(model_file=model)
    scores = {}
    for i in range(file.get_piece_size()):
        piece = file.id_to_piece(i).encode()
        if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i)) and not any(65 <= b < 91 for b in piece):
            scores[piece] = file.get_score(i)
    ranked = min(scores.values()) < -1000
    weights = {p: 1 / (10 - s) if ranked else math.exp(s) for p, s in scores.items()}
    least = min(weights.values())
    weights = {bytes([b]): least for b in range(256)} | weights
    logs = np.log(np.array(list(weights.values())) / sum(weights.values()))
    return Pieces(list(weights), logs)


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as rows of bytes, with their numbers. A word starts with the mark for white space."""
    lengths = np.array([len(SPACE) + len(w) for w in words])
    for n in np.unique(lengths):
        same = np.flatnonzero(lengths == n)
        for chosen in np.array_split(same, len(same) if n > LONG_WORD else -(-len(same) // 8_000)):
            yield np.frombuffer(b"".join(SPACE + words[k] for k in chosen), np.uint8).reshape(len(chosen), n), chosen


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learn, at = batch["learn"].to_numpy(zero_copy_only=False), 0
        for texts in slices(batch["text"], SLICE_BYTES):
            words = find_words(texts)
            weights = np.repeat(learn[at : at + len(texts)], np.diff(words.first))
            at += len(texts)
            _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            raw = _LOWER[words.data].tobytes()
            found = [raw[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
            n = np.bincount(which, weights, len(first)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(n)], ["word", "n"])


def _joined(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Batches of words put together up to a bounded size, since words of one length are quicker to read the more there are."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows or sum(b.nbytes for b in held) >= SLICE_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _expect(pieces: Pieces, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    used = np.zeros(len(pieces.logs))
    for batch in _joined(batches):
        for words, _ in _by_length(batch["word"].to_pylist()):
            if words.shape[1] > LONG_WORD:
                pieces.long_word(words[0], used)
            else:
                used += pieces.expected(words)
    some = np.flatnonzero(used)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(used[some])], ["piece", "used"])


def _score(pieces: Pieces, whole: tuple[float, float, float], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _joined(batches):
        words = batch["word"].to_pylist()
        logs = np.zeros(len(words))
        for rows, which in _by_length(words):
            logs[which] = pieces.long_word(rows[0]) if rows.shape[1] > LONG_WORD else pieces.forward(rows, pieces.edges(rows))[-1]
        discount, tokens, cut = whole
        with np.errstate(divide="ignore"):
            logs = np.logaddexp(logs + cut, np.log(np.maximum(batch["n"].to_numpy() - discount, 0) / tokens))
        # No separator is inside a word, so the words joined by spaces give back their hashes in order.
        hashes = find_words(pa.array([b" ".join(words).decode()], pa.large_string())).hashes.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(hashes), batch["n"], pa.array(logs)], ["hash", "n", "log"])


def _sums(frequent: DataFrame) -> Column:
    """Sums over a text's frequent words, and the hashes of its others."""
    table = frequent.toArrow().sort_by("hash")
    shared = frequent.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("hash", "n", "log")])

    def add(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, n, log = shared.value
        for batch in batches:
            parts = []
            for texts in slices(batch, SLICE_BYTES):
                words = find_words(texts)
                row, own = np.repeat(np.arange(len(texts)), np.diff(words.first)), words.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(hashes, own), max(0, len(hashes) - 1))
                hit = hashes[at] == own if len(hashes) else np.zeros(len(own), bool)
                at, where = at[hit], row[hit]
                total = lambda x, where=where, size=len(texts): pa.array(np.bincount(where, x, size))
                rest = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[~hit], np.arange(len(texts) + 1)).astype(np.int32)), pa.array(own[~hit]))
                sums = [pa.array(np.diff(words.first)), total(n[at] > 0), total(np.log10(n[at] + 0.5)), total(log[at]), rest]
                parts.append(pa.StructArray.from_arrays(sums, ["n_words", "known", "base", "log", "rest"]))
            yield pa.concat_arrays(parts)

    add.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(add, "struct<n_words:bigint,known:double,base:double,log:double,rest:array<bigint>>")


def text_probabilities(docs: DataFrame, learn: Column, model: str, *, key: str = "doc_id", text: str = "text", passes: int = 3) -> DataFrame:
    """Log10 probability of every text, learned from those for which `learn` is true.

    Columns: `key`, `learn`, `n_tokens` (words and one end), `n_known` (tokens that training texts hold), `train_tokens`,
    `base_score` (a word model with 0.5 added to each count) and `score` (the subword model). The case of A-Z does not
    count. A null or empty text is only an end; repeated rows each get a row, and long texts and words are read whole. `model` is a SentencePiece file. Without training texts the pieces keep
    the probabilities that the file gives them.
    """
    pieces = read_pieces(model)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = written(rows.select("learn", "text").mapInArrow(_count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    texts = rows.where("learn").count()
    counts = [F.coalesce(F.sum("n"), F.lit(0)), *[F.count_if(x) for x in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2)]]
    total, distinct, once, twice = words.agg(*counts).first()
    tokens, kinds = total + texts, distinct + (texts > 0)

    stop = math.log(0.2)
    for _ in range(passes if total else 0):
        found = words.where("n > 0").mapInArrow(partial(_expect, pieces), "piece bigint, used double").groupBy("piece").agg(F.sum("used")).toArrow()
        used = np.full(len(pieces.logs), 0.01)
        used[found[0].to_numpy()] += found[1].to_numpy()
        events = used.sum() + distinct
        pieces.logs, stop = np.log(used / events), math.log(distinct / events)
    discount = (once + 1) / (once + 2 * twice + 2)
    whole = (discount, max(1, tokens), stop + math.log(discount * distinct / tokens if total else 1))
    end = math.log((texts + 0.5) / (tokens + 0.5))

    scored = written(words.mapInArrow(partial(_score, pieces, whole), "hash bigint, n bigint, log double"), "word-scores")
    sums = _sums(scored.orderBy(F.desc("n"), "hash").limit(FREQUENT))
    parts = rows.select("key", "learn", sums(F.col("text")).alias("s")).select("key", "learn", "s.*").withColumn("row", F.monotonically_increasing_id())
    parts = written(parts, "text-sums")
    rest = parts.select("row", F.explode("rest").alias("hash")).join(scored, "hash").groupBy("row")
    rest = rest.agg(F.count_if(F.col("n") > 0).alias("more_known"), F.sum(F.log10(F.col("n") + 0.5)).alias("more_base"), F.sum("log").alias("more_log"))
    both = lambda name: F.col(name) + F.coalesce(F.col(f"more_{name}"), F.lit(0))
    n = F.col("n_words") + 1
    return parts.drop("rest").join(rest, "row", "left").select(
        "key",
        "learn",
        n.alias("n_tokens"),
        (both("known") + int(texts > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (both("base") + math.log10(texts + 0.5) - n * math.log10(tokens + 0.5 * (kinds + 1))).alias("base_score"),
        ((both("log") + end) / math.log(10)).alias("score"),
    )
