"""Document quality rules: repetition counts, and the distance of a text's histograms from those of ordinary prose.

Everything is built from Spark's own functions, row by row, so a pass over the documents needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"
WINDOW = 8

#: Of the characters of running prose that are no digits, the share of lower-case letters (and letters without case), capitals, white space and symbols; the rest is punctuation.
CHARACTERS = {
    "de": (0.786, 0.050, 0.141, 0.001),
    "en": (0.781, 0.027, 0.166, 0.001),
    "es": (0.784, 0.025, 0.164, 0.001),
    "fr": (0.776, 0.025, 0.166, 0.001),
}
LETTERS, CAPITALS, DIGITS = r"[\p{Ll}\p{Lo}]+", r"\p{Lu}+", r"\p{N}+"
SYMBOLS = "[#*$%&|<>]"

#: Occurrences of the most common words in a thousand words of running prose.
COMMON_WORDS = {
    "de": {"der": 35, "die": 34, "und": 30, "in": 18, "den": 12, "von": 11, "zu": 11, "das": 11, "mit": 10, "sich": 8, "des": 8, "auf": 8, "ist": 8, "im": 8, "dem": 7, "nicht": 7, "ein": 7, "eine": 7, "als": 6, "auch": 5},
    "en": {"the": 60, "of": 30, "and": 28, "to": 26, "in": 21, "a": 21, "is": 11, "that": 11, "for": 9, "it": 9, "with": 7, "as": 7, "was": 7, "on": 7, "be": 6, "by": 5, "this": 5, "at": 5, "from": 4, "are": 4},
    "es": {"de": 60, "la": 38, "que": 28, "el": 27, "en": 26, "y": 24, "los": 15, "se": 12, "del": 12, "las": 10, "un": 10, "por": 9, "con": 9, "una": 8, "para": 7, "es": 7, "su": 7, "al": 6, "lo": 5, "como": 5},
    "fr": {"de": 55, "la": 30, "le": 25, "et": 24, "les": 20, "des": 19, "en": 15, "un": 12, "du": 12, "une": 11, "que": 9, "est": 9, "pour": 8, "dans": 8, "qui": 7, "par": 6, "sur": 6, "au": 6, "pas": 5, "plus": 5},
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def divergence_part(p: Column, q: Column) -> Column:
    """What one histogram bin adds to the Jensen-Shannon divergence, in bits."""
    half = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (half(p) + half(q)) / 2


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text."""

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
        add = lambda seen, at: F.struct((seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last"))
        return F.aggregate(F.sort_array(places), start, add, lambda seen: seen["n"])

    def repeats(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        same = lambda all_, x, k: (x["h"] == F.get(all_, k - 1)["h"]) | (x["h"] == F.get(all_, k + 1)["h"])
        return _let(placed, lambda all_: covered(F.filter(all_, lambda x, k: F.coalesce(same(all_, x, k), F.lit(False)))["at"]))

    def windows(hashes: Column, width: int = 1) -> Column:
        """Hashes of `WINDOW` words: each step joins the windows of half the width that follow each other."""
        if width == WINDOW:
            return hashes
        n = F.size(hashes) - width
        return _let(F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(width + 1), n), lambda a, b: F.xxhash64(a, b)), lambda twice: windows(twice, 2 * width))

    none = F.lit(0).cast("long")
    found = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), repeats(w)).otherwise(none)))
    return F.when(F.size(words) > WINDOW, found).otherwise(none)


def _character_distance(text: Column, word_chars: Column, n_symbols: Column) -> Column:
    """Distance of the character classes from the nearest language."""

    def distance(capitals: Column, digits: Column, rest: Column) -> Column:
        space, total = F.length(text) - word_chars, F.length(text) - digits + rest
        counts = F.array(F.length(text) - capitals, capitals - digits, space, n_symbols, rest - space - n_symbols)
        part = lambda n, q: divergence_part(F.greatest(n, F.lit(0)) / F.greatest(total, F.lit(1)), q)
        return F.sqrt(F.greatest(F.array_min(F.transform(rows, lambda q: F.aggregate(F.zip_with(counts, q, part), F.lit(0.0), lambda a, x: a + x))), F.lit(0.0)))

    rows = F.array(*[F.array(*map(F.lit, (*row, 1 - sum(row)))) for row in CHARACTERS.values()])
    strip = lambda value, kind, then: _let(F.regexp_replace(value, kind, ""), then)
    found = strip(text, LETTERS, lambda a: strip(a, CAPITALS, lambda b: strip(b, DIGITS, lambda c: distance(F.length(a), F.length(b), F.length(c)))))
    return F.when(F.length(text) > 0, found).otherwise(0.0)


def _word_distance(words: Column) -> Column:
    """Distance of the common words' shares from those of the language of which most common words occur.

    Words count as written, so a text in capitals has none of them.
    """
    rows = F.array(*[F.struct(F.array(*map(F.lit, row)).alias("words"), F.array(*[F.lit(n / 1000) for n in row.values()]).alias("shares")) for row in COMMON_WORDS.values()])
    known = sorted({w for row in COMMON_WORDS.values() for w in row})

    def language(hits: Column) -> Column:
        found = lambda seen: F.array_max(F.transform(rows, lambda row: F.struct(F.size(F.array_intersect(seen, row["words"])), row.alias("row"))))["row"]
        return _let(F.array_distinct(hits), found)

    def divergence(row: Column, hits: Column) -> Column:
        shares = F.transform(row["words"], lambda w: (F.size(hits) - F.size(F.array_remove(hits, w))) / F.size(words))
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        others = lambda values: F.greatest(1 - total(values), F.lit(0.0))
        return _let(shares, lambda p: total(F.zip_with(p, row["shares"], divergence_part)) + divergence_part(others(p), others(row["shares"])))

    nearest = _let(F.filter(words, lambda w: w.isin(known)), lambda hits: _let(language(hits), lambda row: divergence(row, hits)))
    return F.when(F.size(words) > 0, F.sqrt(F.greatest(nearest, F.lit(0.0)))).otherwise(1.0)


def with_quality(
    docs: DataFrame,
    *,
    text: str = "text",
    into: str = "quality",
    min_words: int = 20,
    max_repeated: float = 0.3,
    compare_from: int = 50,
    max_character_distance: float = 0.16,
    max_word_distance: float = 0.39,
) -> DataFrame:
    """Add `into`: counts of the text's words, characters and repetitions, its distances from prose, and `kept`.

    A document fails with fewer than `min_words` words, with more than `max_repeated` of its words in repeated 8-word
    windows, or when its histogram of character classes or common words is farther from every language reference than
    the limits (Jensen-Shannon distance, 0 to 1). Histograms of texts below `compare_from` words say little, so those
    texts pass that comparison. A text without any common word is 0.398 from the references, ordinary prose of 50 words
    rarely over 0.35; the limit lies between them. The verdict depends on the text alone. A null or empty text has no words and fails.
    A column that is already called `into` is replaced, all others stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
            _word_distance(words).alias("word_distance"),
        )

    trimmed = F.btrim(whole, F.lit(WHITESPACE))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, f"[{WHITESPACE}]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITESPACE))) > 0)
    measured = F.struct(
        _let(words, counts).alias("words"),
        F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        whole.alias("text"),
    )

    def verdict(m: Column) -> Column:
        return _let(_character_distance(m["text"], m["words"]["word_chars"], m["n_symbols"]), lambda d: result(m, d))

    def result(m: Column, character_distance: Column) -> Column:
        w = m["words"]
        failed = (w["n_words"] < min_words) | (w["n_repeat_words"] > max_repeated * w["n_words"])
        odd = (w["n_words"] >= compare_from) & ((character_distance > max_character_distance) | (w["word_distance"] > max_word_distance))
        return F.struct(
            *[w[c].alias(c) for c in ("n_words", "word_chars")],
            *[m[c].alias(c) for c in ("n_symbols", "n_dup_lines")],
            w["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("failed_counts"),
            character_distance.alias("character_distance"),
            w["word_distance"].alias("word_distance"),
            (~failed & ~odd).alias("kept"),
        )

    return docs.withColumn(into, _let(measured, verdict))


def good_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The documents that pass `with_quality`, with their columns as they were."""
    return with_quality(docs, into="__quality", **options).where("__quality.kept").select(*docs.columns)
