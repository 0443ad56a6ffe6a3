"""Personal data in texts, and the terms beside it that give it away.

Addresses and numbers are found by their form. A term near such a value discloses it if the corpus shows the two
together far more than chance would: pointwise mutual information, as a share of all the information that the value
carries. Few texts are weak evidence, so the share counts at its lower confidence bound. Terms over a threshold are
generalised to their kind, and terms that all but name the value are removed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demostar.llm.scratch import written
from demostar.llm.words import ALPHANUMERIC, find_words, mixed, slices

KINDS = ("email", "ip", "card", "phone")
#: Words on either side of a value that are looked at.
NEAR = 10
SLICE_BYTES = 16 << 20
SPANS = "array<struct<kind:string,start:int,end:int>>"
NEIGHBOURS = "array<struct<entity:bigint,term:bigint>>"
OCCURRENCES = "array<struct<entity:bigint,term:bigint,start:int,end:int>>"
#: Bits of a hash that the filter for disclosing terms looks at.
FILTER_BITS = 24
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from each @ outwards, so long runs of letters cost no more than others."""
    last = 0
    for m in _DOMAIN.finditer(text):
        before = text[last : m.start()]
        start = last + len(before.rstrip(LOCAL))
        if start < m.start():
            yield start, m.end()
            last = m.end()


def find_personal(text: str) -> list[tuple[str, int, int]]:
    """Spans (code points, end exclusive) by kind, then start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if m[2] and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.groups())]
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def free_words(text: str, spans: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (code points) of each word, and whether it is in no value."""
    words = find_words(pa.array([text], pa.string()), ALPHANUMERIC)
    character = np.cumsum((words.data & 0xC0) != 0x80)
    start, end = character[words.start] - 1, character[words.end - 1]
    free = np.ones(len(start), bool)
    for _, a, b in spans:
        free[np.searchsorted(end, a, "right") : np.searchsorted(start, b)] = False
    return words.hashes.view(np.int64), start, end, free


def entities(text: str, spans: list[tuple[str, int, int]]) -> list[int]:
    """A hash of each value, the same however it is written."""
    values = [re.sub("[^0-9]", "", text[a:b]) if kind in ("card", "phone") else text[a:b].lower() for kind, a, b in spans]
    return [int(find_words(pa.array([f"{kind}:{value}"], pa.string())).hashes.view(np.int64)[0]) for (kind, _, _), value in zip(spans, values, strict=True)]


def neighbours(text: str, spans: list[tuple[str, int, int]], values: list[int]) -> set[tuple[int, int]]:
    """Each value with each word near it that is in no value itself."""
    hashes, start, end, free = free_words(text, spans)
    out = set()
    for (_, a, b), value in zip(spans, values, strict=True):
        first, after = np.searchsorted(end, a, "right"), np.searchsorted(start, b)
        near = slice(max(0, first - NEAR), after + NEAR)
        out |= {(value, term) for term in hashes[near][free[near]].tolist()}
    return out


def _find(texts: pa.Array) -> pa.Array:
    found = []
    for text in texts.to_pylist():
        spans = find_personal(text)
        values = entities(text, spans)
        near = neighbours(text, spans, values) if spans else ()
        found.append({"spans": [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans], "values": list(set(values)), "near": [{"entity": e, "term": t} for e, t in near]})
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    near = pa.struct([("entity", pa.int64()), ("term", pa.int64())])
    return pa.array(found, pa.struct([("spans", pa.list_(span)), ("values", pa.list_(pa.int64())), ("near", pa.list_(near))]))


def _occurrences(told: DataFrame) -> Callable[[Column, Column, Column], Column]:
    """All places in a text of terms that may disclose one of its values.

    A filter of fixed size, however many pairs of value and term there are, lets through all of them and few others.
    """
    slots = F.array(*[F.shiftrightunsigned(x, 64 - FILTER_BITS).cast("int") for x in (F.col("term"), F.col("entity").bitwiseXOR(F.col("term")))])
    known = np.zeros(1 << FILTER_BITS, bool)
    known[told.select(F.explode(slots).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    shared = told.sparkSession.sparkContext.broadcast(known)

    def told_by(hashes: np.ndarray) -> np.ndarray:
        return shared.value[hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)]

    def find(texts: pa.Array, spans: pa.Array, values: pa.Array) -> pa.Array:
        found = []
        for text, own, held in zip(texts.to_pylist(), spans.to_pylist(), values.to_pylist(), strict=True):
            hashes, start, end, free = free_words(text, [(s["kind"], s["start"], s["end"]) for s in own])
            some = np.flatnonzero(free & told_by(hashes))
            hits = [(value, some[told_by(hashes[some] ^ np.int64(value))]) for value in held]
            found.append([{"entity": value, "term": int(hashes[k]), "start": int(start[k]), "end": int(end[k])} for value, at in hits for k in at])
        return pa.array(found, pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])))

    find.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "values": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, OCCURRENCES)


def _texts_with_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each batch a word occurs."""
    for batch in batches:
        for texts in slices(batch["text"], SLICE_BYTES):
            words = find_words(texts, ALPHANUMERIC)
            row = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words.first))
            _, once = np.unique(mixed(words.hashes + row * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
            terms, n = np.unique(words.hashes[once], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])


def _surely_tells(share: float, total: int, risk: float) -> Column:
    """Whether a term gives at least `share` of a value's information, by Chernoff's bound on the binomial tail.

    Of the `n` texts with the term, `texts` have the value beside it. Were the true rate only the one that `share` asks
    for, that many would occur with a probability of at most `risk`.
    """
    n, k = F.col("n"), F.col("texts")
    rate = F.col("with_value") / total * F.pow((total + 1) / F.col("with_value"), F.lit(share))
    without = F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - rate)))).otherwise(0.0)
    return (rate < k / n) & (k * F.log(k / (n * rate)) + without >= -math.log(risk))


def personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text", risk: float = 0.05, generalise: float = 0.5, remove: float = 0.9) -> DataFrame:
    """Per row `key`, `md5` (of the text) and `spans`: values by kind and start, then the terms that disclose them.

    Kinds are email, ip, card and phone, then `general` and `removed` for terms whose share of a value's information
    reaches `generalise` or `remove`, each wrong with a probability of at most `risk`. So a word that hardly any other
    text holds discloses even a value that occurs once, while a common one must stand beside the value in many texts.
    Copies of a text are no further evidence. What discloses a value is hidden wherever it stands in a text with that
    value. A null text is an empty one and has no spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.arrow_udf(_find, f"struct<spans:{SPANS},values:array<bigint>,near:{NEIGHBOURS}>")(whole)
    rows = docs.select(F.col(key).alias("key"), F.unhex(F.md5(whole.cast("binary"))).alias("md5"), whole.alias("text"), found.alias("f")).select("key", "md5", "text", "f.*")
    # Texts without a value are not read again.
    rows = written(rows.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))).withColumn("row", F.monotonically_increasing_id()), "personal-data")

    near = rows.where(F.size("near") > 0).select("row", "md5", F.explode("near").alias("c")).select("row", "md5", "c.*")
    pairs = near.groupBy("entity", "term", "md5").agg(F.count("row").alias("n")).groupBy("entity", "term").agg(F.count("n").alias("texts"), F.sum("n").alias("together"))
    values = rows.select("md5", F.explode("values").alias("entity")).distinct().groupBy("entity").agg(F.count("md5").alias("with_value"))
    terms = docs.select(whole.alias("text")).mapInArrow(_texts_with_word, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("with_term"))
    total = rows.select("md5").distinct().count()
    both = pairs.join(values, "entity").join(terms, "term").withColumn("n", F.col("with_term") - F.col("together") + F.col("texts"))
    told = written(both.where(_surely_tells(generalise, total, risk)).select("entity", "term", _surely_tells(remove, total, risk).alias("names")), "disclosing-terms")

    kind = F.when(F.bool_or("names"), "removed").otherwise("general")
    places = rows.where(F.size("spans") > 0).select("row", F.explode(_occurrences(told)("text", "spans", "values")).alias("c")).select("row", "c.*")
    hidden = places.join(told, ["entity", "term"]).groupBy("row", "start", "end").agg(kind.alias("kind"))
    hidden = hidden.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("terms"))
    more = F.transform("terms", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    spans = F.concat("spans", F.coalesce(more, F.array().cast(SPANS)))
    return rows.join(hidden, "row", "left").select("key", "md5", spans.alias("spans"))


def _hide(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if found:
            parts, at = [], 0
            for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= at:
                    word = text[s["start"] : s["end"]]
                    general = "[NUMBER]" if word.isdigit() else "[NAME]" if word[:1].isupper() else "[WORD]"
                    parts += [text[at : s["start"]], {"removed": "", "general": general}.get(s["kind"], f"[{s['kind'].upper()}]")]
                at = max(at, s["end"])
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pa.array(out, pa.string())


def sanitised(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options: float) -> DataFrame:
    """The documents with values replaced by their kind, and disclosing terms generalised or removed."""
    # Rows equal in key and text have the same spans.
    found = personal_data(docs, key=key, text=text, **options).where(F.size("spans") > 0).dropDuplicates(["key", "md5"])
    found = found.withColumnsRenamed({"key": "__key", "md5": "__md5", "spans": "__spans"})
    own = F.unhex(F.md5(F.col(text).cast("binary")))
    both = docs.withColumn("__own", own).join(found, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__own") == F.col("__md5")), "left")
    return both.withColumn(text, F.arrow_udf(_hide, "string")(F.col(text), F.col("__spans"))).select(*docs.columns)
