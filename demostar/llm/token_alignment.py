"""Alignment of two tokenizers over the same texts, as needed to carry token scores from one vocabulary to the other.

Both tokenizers split the same bytes, so their tokens are compared by where they end. A hash join on the ends yields every
stretch of bytes between two neighbouring ends; each stretch lies in one token of either side, which are thereby linked.
Where both sides end, a group of tokens is complete. Tasks work on Arrow columns, count the id pairs of their own texts, and
Spark adds these counts up. The counts return to the texts by slice: a slice asks for each of its pairs once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demostar.llm.scratch import written
from demostar.llm.words import slices

#: How the byte-level tokenizer splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder runs out of stack on white space of a million characters; the slower one takes texts with runs of this length.
LONG_SPACE = 100_000
SLICE_BYTES = 2 << 20
#: A slice takes more memory than its texts, and Spark reads up to thousands of rows of a file together.
SLICES_PER_FILE = 4
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Aligned(NamedTuple):
    """Tokens of some texts end to end, and the stretches between neighbouring token ends."""

    #: Per side: the ids, the number of tokens before each text (one entry more than texts), and whether a group ends there.
    ids: tuple[np.ndarray, np.ndarray]
    first: tuple[np.ndarray, np.ndarray]
    closes: tuple[np.ndarray, np.ndarray]
    #: One row per link: the text's position, and the ids of both sides.
    links: pa.Table


def byte_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """The ids of a byte-level BPE file by the bytes of their tokens. The ids must follow the order of the merges."""
    model = json.loads(vocabulary)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {x["content"] for x in model["added_tokens"]}
    ids = model["model"]["vocab"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:], strict=False)):
        raise ValueError("the ids of the byte-level vocabulary do not follow the order of its merges")
    return {bytes(byte[c] for c in token): k for token, k in ids.items() if token not in special}


class Tokenizers:
    """Encodes texts with both tokenizers; side 0 is the byte-level one, side 1 the one of pieces."""

    def __init__(self, byte_file: bytes, piece_file: bytes) -> None:
        ranks = byte_ranks(byte_file)
        self.by_bytes = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.by_merges = tokenizers.Tokenizer.from_buffer(byte_file)
        self.by_merges.encode_special_tokens = True
        self.by_pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        pieces = self.by_pieces
        written_out = [pieces.id_to_piece(k) for k in range(pieces.get_piece_size())]
        own = [bytes([int(p[3:5], 16)]) if pieces.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(written_out)]
        theirs = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            theirs[k] = token
        self.tokens = tuple(pa.array(x, pa.binary()) for x in (theirs, own))
        self.sizes = tuple(pc.binary_length(x) for x in self.tokens)
        #: Every id followed by a comma, by a bar and by a semicolon.
        self.most = max(map(len, self.tokens))
        self.printed = pa.array([f"{k}{after}" for after in ",|;" for k in range(self.most)])

    def _encode_bytes(self, text: str) -> list[int]:
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return self.by_merges.encode(text, add_special_tokens=False).ids
        return self.by_bytes.encode_ordinary(text)

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Token ids of space and text. A text is without tokens on both sides if either side does not give back its bytes."""
        ids = [self._encode_bytes(f" {t}") if t else [] for t in texts], self.by_pieces.encode(texts, num_threads=1)
        sides = [pa.array(x, pa.list_(pa.int32())) for x in ids]
        expected = [f" {t}".encode() if t else b"" for t in texts]
        right = np.ones(len(texts), bool)
        for side, tokens in zip(sides, self.tokens, strict=True):
            joined = tokens.take(side.flatten())
            data = joined.buffers()[2].to_pybytes() if len(joined) else b""
            ends = np.frombuffer(joined.buffers()[1], np.int32)[side.offsets.to_numpy()] if len(joined) else np.zeros(len(texts) + 1, int)
            right &= [data[a:b] == x for a, b, x in zip(ends, ends[1:], expected, strict=False)]
        if not right.all():
            sides = [pa.array([x if ok else [] for x, ok in zip(one, right, strict=True)], pa.list_(pa.int32())) for one in ids]
        return sides[0], sides[1]


@lru_cache(maxsize=1)
def _tokenizers(byte_file: bytes, piece_file: bytes) -> Tokenizers:
    return Tokenizers(byte_file, piece_file)


def align(texts: list[str], tokenizers: Tokenizers) -> Aligned:
    sides = tokenizers.encode(texts)
    tables = []
    for name, tokens, sizes in zip("ab", sides, tokenizers.sizes, strict=True):
        ids = pc.list_flatten(tokens)
        # Both sides cover the same bytes of each text, so one running sum over all texts numbers the ends on both alike.
        end = pc.cumulative_sum(pc.cast(sizes.take(ids), pa.int64()))
        tables.append(pa.table({"end": end, f"text_{name}": pc.list_parent_indices(tokens), name: ids}))
    ends = tables[0].join(tables[1], "end", join_type="full outer", use_threads=False).sort_by("end")
    both = pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"]))
    closes = tuple(both.filter(pc.is_valid(ends[name])).to_numpy() for name in "ab")
    links = pa.table({"text": pc.coalesce(ends["text_a"], ends["text_b"]), "a": pc.fill_null_backward(ends["a"]), "b": pc.fill_null_backward(ends["b"])})
    return Aligned(tuple(t[name].to_numpy() for name, t in zip("ab", tables, strict=True)), tuple(s.offsets.to_numpy() for s in sides), closes, links)


def group_lists(found: Aligned, text: int) -> list[dict[str, list[int]]]:
    """The groups of one text, each with its ids on both sides."""
    sides = []
    for ids, first, closes in zip(found.ids, found.first, found.closes, strict=True):
        own = slice(first[text], first[text + 1])
        sides.append([x.tolist() for x in np.split(ids[own], np.flatnonzero(closes[own]) + 1)[:-1]])
    return [{"a": a, "b": b} for a, b in zip(*sides, strict=True)]


def _digests(found: Aligned, tokenizers: Tokenizers) -> list[str]:
    """SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2,b3`."""
    (a, b), (close_a, close_b) = found.ids, found.closes
    last_a, last_b = np.flatnonzero(close_a), np.flatnonzero(close_b)
    # In print, the tokens of side b follow those of side a in each group.
    before_a = np.concatenate([[0], last_b + 1])[np.cumsum(close_a) - close_a]
    before_b = (last_a + 1)[np.cumsum(close_b) - close_b] if len(b) else last_a
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + before_a] = a + tokenizers.most * close_a
    order[np.arange(len(b)) + before_b] = b + 2 * tokenizers.most * close_b
    printed = tokenizers.printed.take(pa.array(order))
    texts = found.first[0].astype(np.int64) + found.first[1]
    if not len(order):
        return [""] * (len(texts) - 1)
    data, ends = memoryview(printed.buffers()[2]), np.frombuffer(printed.buffers()[1], np.int32)[texts]
    return [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:], strict=False)]


def _slice_row(number: int, keys: pa.Array, texts: pa.Array, tokenizers: Tokenizers) -> dict[str, object]:
    """What one slice of the documents needs to be finished once the counts of its id pairs are known."""
    found = align(pc.fill_null(texts, "").to_pylist(), tokenizers)
    text = found.links["text"].to_numpy()
    pair = pc.bit_wise_or(pc.shift_left(pc.cast(found.links["a"], pa.int64()), 32), pc.cast(found.links["b"], pa.int64()))
    coded = pair.combine_chunks().dictionary_encode()
    grouped = pa.table({"text": text, "pair": coded.indices}).group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")])
    own = grouped.group_by("pair", use_threads=False).aggregate([([], "count_all")])
    docs = np.zeros(len(coded.dictionary), np.int64)
    docs[own["pair"].to_numpy()] = own["count_all"].to_numpy()
    order = np.lexsort((grouped["pair"].to_numpy(), grouped["text"].to_numpy()))
    counted = grouped["text"].to_numpy()[order]
    return {
        "slice": number,
        "keys": keys,
        "n_a": np.diff(found.first[0]),
        "n_b": np.diff(found.first[1]),
        "n_groups": np.diff(np.concatenate([[0], np.cumsum(found.closes[0])])[found.first[0]]),
        "n_links": np.bincount(text, minlength=len(texts)),
        "groups_sha256": _digests(found, tokenizers),
        "pairs": coded.dictionary,
        "pair_docs": docs,
        "text_pairs": np.bincount(counted, minlength=len(texts)),
        "pair_index": grouped["pair"].to_numpy()[order],
        "pair_links": grouped["count_all"].to_numpy()[order],
    }


def _finished(own: pa.Table, counts: pa.Table) -> pa.Table:
    """One row per document of a slice, with the corpus-wide counts of its id pairs."""
    row = {c: own[c].combine_chunks().flatten() for c in own.column_names if c != "slice"}
    docs, best = np.zeros(len(row["pairs"]), np.int64), np.zeros(len(row["pairs"]), np.int64)
    place = pc.index_in(counts["pair"], row["pairs"]).to_numpy()
    docs[place], best[place] = counts["docs"].to_numpy(), counts["best"].to_numpy()
    index, links = row["pair_index"].to_numpy(), row["pair_links"].to_numpy()
    first = np.concatenate([[0], np.cumsum(row["text_pairs"].to_numpy())])

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[first])

    best = per_text(np.where(docs == best, 1, 0)[index] * links)
    return pa.table([row["keys"], *[row[c] for c in COUNTS], best, per_text(docs[index] * links), row["groups_sha256"]], names=["key", *COUNTS, "n_best", "count_sum", "groups_sha256"])


def _contents(docs: DataFrame, path: str) -> bytes:
    """A vocabulary file, from any store that Spark reads."""
    return docs.sparkSession.read.format("binaryFile").load(path).first()["content"]


def token_links(docs: DataFrame, byte_vocabulary: str, piece_model: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row `key` and how the tokens of both tokenizers relate in its text.

    `byte_vocabulary` is the path of a byte-level BPE vocabulary (JSON), side a; `piece_model` that of a sentencepiece model,
    side b. Both encode a space and the text, without special tokens. `n_a` and `n_b` count tokens, `n_groups` the groups that
    end where tokens of both sides end, and `n_links` the pairs of tokens that share bytes. The count of an id pair is the
    number of rows that hold it linked: `count_sum` adds it up over the links, `n_best` counts the links whose pair is the most
    frequent of its id on side a. `groups_sha256` is the digest of the groups (see `token_groups`), written as `a1,a2|b1;a3|b2,b3`.

    Null and empty texts, and texts that a tokenizer does not give back byte by byte, have no tokens: zeros and an empty digest.
    Texts of any length are encoded whole. Repeated rows each count and each return; keys may be null.
    """
    files = _contents(docs, byte_vocabulary), _contents(docs, piece_model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch["text"], SLICE_BYTES):
                row = _slice_row(batch["row"][at].as_py(), batch["key"].slice(at, len(part)), part, _tokenizers(*files))
                at += len(part)
                columns = [pa.array([row["slice"]])]
                for name, value in list(row.items())[1:]:
                    values = value if isinstance(value, pa.Array) else pa.array(value, pa.string() if name == "groups_sha256" else pa.int32() if name in ints else pa.int64())
                    columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
                yield pa.RecordBatch.from_arrays(columns, list(row))

    ints = ("pair_docs", "text_pairs", "pair_index", "pair_links")
    kind = docs.schema[key].dataType
    fields = [("keys", kind), *[(c, T.LongType()) for c in COUNTS], ("groups_sha256", T.StringType()), ("pairs", T.LongType()), *[(c, T.IntegerType()) for c in ints]]
    schema = T.StructType([T.StructField("slice", T.LongType()), *[T.StructField(c, T.ArrayType(t)) for c, t in fields]])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    parts = written(rows.mapInArrow(encode, schema), "aligned-slices", SLICES_PER_FILE)

    asked = parts.select("slice", F.explode(F.arrays_zip("pairs", "pair_docs")).alias("x")).select("slice", F.col("x.pairs").alias("pair"), "x.pair_docs")
    counts = written(asked.groupBy("pair").agg(F.sum("pair_docs").alias("docs")), "pair-counts")
    side_a = F.shiftright("pair", 32)
    best = counts.groupBy(side_a.alias("a")).agg(F.max("docs").alias("best"))
    ranked = counts.join(best, side_a == F.col("a")).select("pair", "docs", "best")
    answers = asked.select(F.col("slice").alias("asker"), "pair").join(ranked, "pair")
    result = T.StructType([T.StructField("key", kind), *[T.StructField(c, T.LongType()) for c in (*COUNTS, "n_best", "count_sum")], T.StructField("groups_sha256", T.StringType())])
    return parts.groupBy("slice").cogroup(answers.groupBy("asker")).applyInArrow(_finished, result)


def token_groups(docs: DataFrame, byte_vocabulary: str, piece_model: str, *, text: str = "text", into: str = "groups") -> DataFrame:
    """Add `into`: the smallest groups of tokens, ids `a` and `b` of either tokenizer, that cover the same bytes of the text.

    The tokenizers and texts without tokens are as for `token_links`; such texts have an empty list. A column already called
    `into` is replaced.
    """
    files = _contents(docs, byte_vocabulary), _contents(docs, piece_model)

    def grouped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))
        for batch in batches:
            found = []
            for part in slices(batch, SLICE_BYTES):
                aligned = align(pc.fill_null(part, "").to_pylist(), _tokenizers(*files))
                found += [group_lists(aligned, k) for k in range(len(part))]
            yield pa.array(found, kind)

    grouped.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(into, F.arrow_udf(grouped, "array<struct<a:array<int>,b:array<int>>>")(F.col(text)))
