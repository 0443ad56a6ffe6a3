"""Text probabilities against sums over every segmentation. All texts are made up for the tests."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from demostar.llm import language_model
from demostar.llm.language_model import SPACE, Pieces, text_probabilities
from demostar.llm.quality import with_quality

NAMES = [b"a", b"b", b"ab", b"aba", b"ab" * 10, SPACE + b"a", *[bytes([x]) for x in SPACE]]


@pytest.fixture
def pieces():
    weights = np.random.default_rng(1).random(len(NAMES))
    return Pieces(NAMES, np.log(weights / weights.sum()))


def segmentations(word: bytes):
    """Every way to cut a word into pieces."""
    if not word:
        yield []
    for k, piece in enumerate(NAMES):
        if word.startswith(piece):
            yield from ([k, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.mark.parametrize("word", [b"a", b"abab", b"ab" * 11, b"baab" * 4])
def test_all_segmentations_count(pieces, word, monkeypatch):
    ways = list(segmentations(SPACE + word))
    chances = np.exp([pieces.logs[way].sum() for way in ways])
    expected = sum((p * np.bincount(way, minlength=len(NAMES)) for p, way in zip(chances, ways, strict=True)), np.zeros(len(NAMES))) / chances.sum()
    row = np.frombuffer(SPACE + word, np.uint8)
    assert pieces.forward(row[None], pieces.edges(row[None]))[-1, 0] == pytest.approx(math.log(chances.sum()))
    assert pieces.expected(row[None]) == pytest.approx(expected)
    monkeypatch.setattr(language_model, "STRETCH", 5)
    used = np.zeros(len(NAMES))
    assert pieces.long_word(row, used) == pytest.approx(math.log(chances.sum())) and used == pytest.approx(expected)


def test_long_words_are_read_whole(pieces):
    row = np.frombuffer(SPACE + b"ab" * 400, np.uint8)
    assert pieces.long_word(row) == pytest.approx(pieces.forward(row[None], pieces.edges(row[None]))[-1, 0])


def test_texts_with_odd_rows(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(1, "The cat sat"), (2, "the dog sat"), (2, "the dog sat"), (3, None), (4, ""), (5, "x" * 3000 + " cat"), (None, "the")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("learn", F.lit("another column")).withColumn("n", F.lit(0))
    found = text_probabilities(docs, F.col("doc_id") <= 4, model).collect()
    by_key = {r.key: r for r in found}
    assert len(found) == 7 and all(r.train_tokens == 14 for r in found)
    assert (by_key[5].n_tokens, by_key[5].n_known, by_key[3].n_tokens, by_key[None].n_known) == (3, 2, 1, 2)
    # Training tokens: the 3, dog 2, sat 3, cat 1 and an end for each of 5 texts.
    base = sum(math.log10((c + 0.5) / (14 + 0.5 * 6)) for c in (3, 1, 3, 5))
    assert by_key[1].base_score == pytest.approx(base)
    assert by_key[3].score == by_key[4].score and by_key[5].score < by_key[1].score < 0
    assert text_probabilities(docs.limit(0), F.lit(True), model).count() == 0


def test_lists_without_common_words_are_rejected(spark):
    nouns = "table river stone market window garden paper bridge silver engine morning doctor".split()
    listed = ", ".join(f"{a.title()} {b}" for a in nouns for b in nouns if a < b)
    prose = (
        "The old mill stood by the river until the flood of last spring, when most of its wall fell in. People from the village "
        "came to look at what was left, and some took stones for their own gardens. A teacher wrote down how the wheel had worked, "
        "so that children who never saw it turn could still build a small one for the school."
    )
    found = with_quality(spark.createDataFrame([(1, listed), (2, prose)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.quality.kept for r in found] == [False, True] and not found[0].quality.failed_counts and found[0].quality.character_distance < 0.16
