"""A quality classifier in the manner of naive Bayes support vectors.

A text is the set of its n-grams: words and pairs of words, and runs of up to four word shapes, which tell capitals, digits,
signs and repeated words apart. Each n-gram counts with the log ratio of its frequency in good and in bad texts, and a linear
model with hinge loss is fitted to these weighted indicators by dual coordinate descent. Texts that the model has not seen
turn its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demostar.llm.scratch import written
from demostar.llm.toxicity import fit
from demostar.llm.words import BY_SPACE, Words, find_words, mixed, slices

BUCKETS = 1 << 18
WORDS, SHAPES = 2, 4
SLICE_BYTES = 2 << 20
#: One labelled text in so many is kept out of the fit and turns margins into probabilities.
CALIBRATION = 5
#: The fit ends once no text that may still move is further than this from its margin.
TOLERANCE = 0.05


def _kinds() -> np.ndarray:
    """Bytes by what they look like: letters, capitals and digits are one kind each, every sign is its own."""
    kinds = np.arange(256, dtype=np.uint64)
    kinds[97:123] = kinds[128:] = 97
    kinds[65:91] = 65
    kinds[48:58] = 48
    return kinds


KINDS = _kinds()


def word_shapes(words: Words) -> np.ndarray:
    """First, second, last but one and last letter of each word by kind, and whether the word before it is the same."""
    last = words.end - 1
    letters = words.start, np.minimum(words.start + 1, last), np.maximum(last - 1, words.start), last
    shape = np.zeros(len(words.hashes), np.uint64)
    for at in letters:
        shape = shape << np.uint64(8) | KINDS[words.data[at]]
    shape[1:] |= (words.hashes[1:] == words.hashes[:-1]).astype(np.uint64) << np.uint64(40)
    return shape


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The buckets of each text's distinct n-grams."""
    words = find_words(texts, BY_SPACE)
    runs = []
    for kind, (values, longest) in enumerate(((words.hashes, WORDS), (word_shapes(words), SHAPES))):
        run = mixed(values + np.uint64(kind + 1))
        for k in range(longest):
            if k:
                run = mixed(run[:-1] * np.uint64(0x9E3779B97F4A7C15) + values[k:])
            runs.append((k, (run & np.uint64(BUCKETS - 1)).astype(np.int32)))
    seen = np.zeros(BUCKETS, np.int32)
    for a, b in zip(words.first, words.first[1:], strict=False):
        found = np.concatenate([run[a : max(a, b - k)] for k, run in runs])
        # Of equal buckets, only the last one written is still in its place.
        place = np.arange(len(found), dtype=np.int32)
        seen[found] = place
        yield found[seen[found] == place]


class Model(NamedTuple):
    """`weights` already hold the log-count ratios; `scales` are the ratios, which give a text its length."""

    weights: np.ndarray
    scales: np.ndarray
    constant: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) / _length(self.scales[found]) + self.constant


def _length(scaled: np.ndarray) -> float:
    return float(np.sqrt(scaled @ scaled)) or 1.0


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    shares = []
    for label in (True, False):
        own = [x for x, y in zip(texts, good, strict=True) if y == label]
        count = np.bincount(np.concatenate(own), minlength=BUCKETS) + 1.0 if own else np.ones(BUCKETS)
        shares.append(count / count.sum())
    return np.log(shares[0] / shares[1])


def support_vectors(texts: list[np.ndarray], good: np.ndarray, cost: float = 1.0, turns: int = 20) -> Model:
    """Fit hinge loss by dual coordinate descent: one multiplier per text, each moved to its optimum in turn.

    Errors on the rarer label cost as much more as it is rarer. Texts are scaled to length 1.
    """
    ratios = log_count_ratios(texts, good)
    scaled = [ratios[x] for x in texts]
    scaled = [x / _length(x) for x in scaled]
    weights, constant = np.zeros(BUCKETS), 0.0
    sign = np.where(good, 1.0, -1.0)
    most = cost * len(good) / (2 * np.where(good, max(1, good.sum()), max(1, (~good).sum())))
    multiplier = np.zeros(len(texts))
    order = np.random.default_rng(0)
    for _ in range(turns):
        worst = 0.0
        for k in order.permutation(len(texts)):
            found, x, y = texts[k], scaled[k], sign[k]
            slack = y * (float((weights[found] * x).sum()) + constant) - 1
            # A text has length 1 and the constant adds another 1.
            new = min(max(multiplier[k] - slack / 2, 0.0), most[k])
            step = (new - multiplier[k]) * y
            if step:
                weights[found] += step * x
                constant += step
                multiplier[k] = new
                worst = max(worst, abs(slack))
        if worst < TOLERANCE:
            break
    return Model(weights * ratios, ratios, constant)


def _ngrams(text: Column) -> Column:
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([x for part in slices(batch, SLICE_BYTES) for x in ngram_sets(part)], pa.list_(pa.int32()))

    sets.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(sets, "array<int>")(text)


def quality_scores(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality", most_texts: int = 20_000, most_ngrams: int = 20_000_000, into: str = "score") -> DataFrame:
    """Add `into`, the probability from 0 to 1 that `label` is 1 for a text.

    The model is learned from at most `most_texts` labelled texts, picked by a hash of their key, with about `most_ngrams`
    distinct n-grams in total at most; whole texts are left out to stay below that. Rows of `labels` with a null key or label
    teach nothing, and of several rows with one key, one counts. If the labelled texts do not hold both labels, every score is
    their share of label 1, or 0.5 without any. Null and empty texts are scored as texts without words. Repeated rows get equal
    scores, and texts of any length are read whole. A column already called `into` is replaced.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("__key"), (F.col(label) == 1).alias("__good")).dropDuplicates(["__key"])
    chosen = known.orderBy(F.xxhash64("__key"), "__key").limit(most_texts)
    sample = docs.join(F.broadcast(chosen), F.col(key) == F.col("__key")).select("__key", "__good", _ngrams(F.col(text)).alias("__ngrams"))
    sample = written(sample, "labelled-ngrams")
    total = sample.agg(F.sum(F.size("__ngrams"))).first()[0] or 0
    if total > most_ngrams:
        sample = sample.where(F.pmod(F.xxhash64("__key", F.lit(1)), F.lit(1_000_000)) < int(1_000_000 * most_ngrams / total))
    rows = sample.orderBy("__key").toArrow()
    good, texts = rows["__good"].to_numpy(), [x.values.to_numpy() for x in rows["__ngrams"]]
    if len(set(good.tolist())) < 2:
        return docs.withColumn(into, F.lit(float(good.mean()) if len(good) else 0.5))

    apart = np.arange(len(texts)) % CALIBRATION == 0
    if len(set(good[apart].tolist())) < 2 or len(set(good[~apart].tolist())) < 2:
        apart = np.zeros(len(texts), bool)
    model = support_vectors([x for x, y in zip(texts, apart, strict=True) if not y], good[~apart])
    unseen = apart if apart.any() else ~apart
    margins = np.array([model.margin(x) for x, y in zip(texts, unseen, strict=True) if y])
    slope, offset = fit(margins[:, None], good[unseen].astype(float))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            margin = np.array([model.margin(x) for part in slices(batch, SLICE_BYTES) for x in ngram_sets(part)])
            yield pa.array(1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30))), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(into, F.arrow_udf(score, "double")(F.col(text)))
