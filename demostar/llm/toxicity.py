"""Toxicity by a lexicon that is learned from labelled texts and also finds misspelled terms.

A trie of the lexicon is walked by a Levenshtein automaton: its states are the trie's nodes with the edits spent so far,
so a word meets all terms at once. Two neighbouring letters that are swapped are one edit. Words in quotation marks, or
after a word of reporting, count apart from direct use. A logistic regression turns the weighted sums into the
probability of the toxic label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demostar.llm.scratch import written

QUOTES = "\"'“”„«»‘’"
#: A word with the quotation mark before it.
WORD = re.compile(rf"[{QUOTES}]?[^\W\d_]+")
#: Words before a term in which a quotation mark or a word of reporting makes it a quotation.
CONTEXT = 6
REPORTING = {"said", "says", "called", "calls", "wrote", "quoted", "term", "word", "sagte", "nannte", "dijo", "llamó", "dit", "appelle"}
#: Terms shorter than this must match exactly, as one edit makes other common words of them.
SHORTEST_FUZZY = 5


#: Words whose matches a task remembers.
REMEMBERED = 500_000


class Lexicon(dict[str, tuple[float, int] | None]):
    """Terms with weights, in a trie; `match` gives the weight of the nearest term within one edit and the edits.

    As a dictionary it holds the match of each word met so far, whatever quotation mark is before it.
    """

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__()
        self.weights = weights
        self.children: list[dict[str, int]] = [{}]
        self.terms: list[str | None] = [None]
        for term in weights:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.terms.append(None)
                node = self.children[node][letter]
            self.terms[node] = term
        #: First and second halves of the terms, by the terms' length.
        self.halves: dict[int, tuple[set[str], set[str]]] = {}
        for term in weights:
            if (n := len(term)) >= SHORTEST_FUZZY:
                for half, known in zip((term[: n // 2], term[n // 2 :]), self.halves.setdefault(n, (set(), set())), strict=True):
                    known.add(half)

    def __missing__(self, word: str) -> tuple[float, int] | None:
        self[word] = match = self.match(word.lstrip(QUOTES))
        return match

    def _rest(self, node: int, word: str, at: int) -> str | None:
        """The term that the letters from `at` on lead to without further edits."""
        for letter in word[at:]:
            following = self.children[node].get(letter)
            if following is None:
                return None
            node = following
        return self.terms[node]

    def _walk(self, word: str) -> tuple[float, int] | None:
        """Follow the word without edits; from each state, spend the edit there on a letter too many, missing or wrong, or on a swap."""
        found, node = set(), 0
        for at in range(len(word) + 1):
            found.add(self._rest(node, word, at + 1))
            for child in self.children[node].values():
                found |= {self._rest(child, word, at), self._rest(child, word, at + 1)}
            swapped = self.children[node].get(word[at + 1 : at + 2])
            if swapped is not None and (swapped := self.children[swapped].get(word[at])) is not None:
                found.add(self._rest(swapped, word, at + 2))
            following = self.children[node].get(word[at : at + 1])
            if following is None:
                break
            node = following
        weights = [self.weights[t] for t in found if t and len(t) >= SHORTEST_FUZZY]
        return (max(weights), 1) if weights else None

    def match(self, word: str) -> tuple[float, int] | None:
        if word in self.weights:
            return self.weights[word], 0
        # One edit leaves either the first or the second half of the term as it is, unless it swaps the letters between them.
        size = len(word)
        half = size // 2
        if size in self.halves and word[: half - 1] + word[half] + word[half - 1] + word[half + 1 :] in self.weights:
            return self._walk(word)
        for n in (size - 1, size, size + 1):
            if n in self.halves:
                heads, tails = self.halves[n]
                if word[: n // 2] in heads or word[n // 2 - n :] in tails:
                    return self._walk(word)
        return None


def features(text: str, lexicon: Lexicon) -> list[float]:
    """Weights of exact, misspelled and quoted terms, and the share of words that are terms."""
    words = WORD.findall(text.lower())
    if len(lexicon) > REMEMBERED:
        lexicon.clear()
    found = {w: match for w in set(words) if (match := lexicon[w])}
    hits = [k for k, w in enumerate(words) if w in found] if found else []
    exact = fuzzy = quoted = 0.0
    for k in hits:
        weight, edits = found[words[k]]
        if words[k][0] in QUOTES or not REPORTING.isdisjoint(words[max(0, k - CONTEXT) : k]):
            quoted += weight
        elif edits:
            fuzzy += weight
        else:
            exact += weight
    return [np.log1p(exact), np.log1p(fuzzy), np.log1p(quoted), np.sqrt(len(hits) / max(1, len(words))), np.log1p(len(words))]


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            for word in {w.lstrip(QUOTES) for w in WORD.findall(text.lower())}:
                counts.setdefault(word, [0, 0])[toxic] += 1
        clean, toxic = zip(*counts.values(), strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())], ["term", "clean", "toxic"])


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Coefficients of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def toxicity(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", most_texts: int = 20_000, min_texts: int = 4, into: str = "toxicity") -> DataFrame:
    """Add `into`, the probability from 0 to 1 that a text is toxic as `label` marks it.

    The lexicon and the regression are learned from at most `most_texts` labelled texts, picked by a hash of their key;
    rows of `labels` with a null key or label teach nothing. Terms are all words that occur in `min_texts` toxic texts
    or more and at least four times as often in toxic as in other texts. If no text is labelled, every score is 0. Null
    and empty texts are scored as texts without terms. A column already called `into` is replaced.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("__key"), F.col(label).cast("int").alias("__label")).dropDuplicates(["__key"])
    chosen = known.orderBy(F.xxhash64("__key"), "__key").limit(most_texts)
    sample = docs.join(F.broadcast(chosen), F.col(key) == F.col("__key")).select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col("__label").alias("toxic"))
    sample = written(sample, "labelled-texts")
    sizes = dict(sample.groupBy("toxic").count().collect())
    if not sizes:
        return docs.withColumn(into, F.lit(0.0))
    clean, toxic = sizes.get(0, 0) + 1, sizes.get(1, 0) + 1
    weight = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    terms = sample.mapInArrow(_terms, "term string, clean bigint, toxic bigint").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    terms = terms.where(F.col("toxic") >= min_texts).select("term", "toxic", weight.alias("weight")).where(F.col("weight") >= float(np.log(4)))
    lexicon = Lexicon({r.term: r.weight for r in terms.collect()})

    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([features(t or "", lexicon) for t in texts.to_pylist()], pa.list_(pa.float64()))

    measure.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    measured = F.arrow_udf(measure, "array<double>")
    rows = sample.select(measured("text").alias("x"), "toxic").toArrow()
    w = fit(np.array(rows["x"].to_pylist()).reshape(len(rows), -1), rows["toxic"].to_numpy())

    def scored(x: Column) -> Column:
        total = sum((x[k] * float(v) for k, v in enumerate(w[:-1])), F.lit(float(w[-1])))
        return 1 / (1 + F.exp(-total))

    return docs.withColumn(into, measured(F.col(text))).withColumn(into, scored(F.col(into)))
