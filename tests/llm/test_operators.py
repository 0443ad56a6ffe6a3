"""The training-data operators on small tables, against plain Python versions. All texts are made up for the tests."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from demostar.llm import decontaminate, mixing, near_duplicates, personal_data, quality, repeated_passages, secrets, sharding
from demostar.llm.toxicity import Lexicon, toxicity

SCHEMA = "doc_id bigint, text string, source string, shard string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 200)
    rows = [(1, long, "a", "x"), (2, long, "a", None), (3, long + " more", "b", "x"), (4, prose(2, 80), None, "x"), (5, None, "b", "x"), (6, "", "b", "x"), (6, "", "b", "x"), (None, "one", "a", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_permutation_moves_every_row_once():
    for n in (1, 2, 3, 100, 1025):
        assert sorted(sharding.permute(np.arange(n), n, 5)) == list(range(n))


def test_shards_are_even_and_slots_have_no_gaps(spark, docs):
    found = sharding.with_shards(docs, 3).collect()
    slots = {k: sorted(r.slot for r in found if r.shard == k) for k in range(3)}
    assert sorted(map(len, slots.values())) == [2, 3, 3]
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sharding.with_shards(docs.limit(0), 3).count() == 0


def test_copies_and_near_copies_are_one_group(docs):
    found = {r.key: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[k].component_id for k in (1, 2, 3, 4, 5)] == [1, 1, 1, 4, 5]
    assert found[None].kept and found[5].n_shingles == 0


def test_passages_are_found_behind_inserted_text(spark):
    shared = prose(3, 70)
    docs = spark.createDataFrame([(1, prose(4, 30) + " " + shared), (2, "new " + prose(5, 9) + " " + shared), (3, prose(6, 90)), (4, None)], "doc_id bigint, text string")
    assert {(r.key, r.first_key) for r in repeated_passages.repeated_passages(docs).collect()} == {(2, 1)}
    left = {r.doc_id: r.text for r in repeated_passages.without_repeated_passages(docs).collect()}
    assert len(left[2].split()) < 50 and left[3] == prose(6, 90) and left[4] is None


def test_runs_of_one_word_are_found(spark):
    docs = spark.createDataFrame([(k, prose(k, 9 + k) + f" {word}" * (60 + 7 * k)) for k in (1, 2) for word in ("and", "der", "a") if (k, word) != (2, "der")], "doc_id bigint, text string")
    found = repeated_passages.repeated_passages(docs).collect()
    assert [r.key for r in found] == [2, 2] and all(r.end_word - r.start_word > 60 for r in found)


def test_benchmark_passages_are_located(spark, docs):
    words = prose(1, 200).split()
    items = spark.createDataFrame([("q", " ".join(words[20:35])), (None, None), ("r", "one")], "item_id string, text string")
    found = {r.doc_id: r.overlap for r in decontaminate.with_matches(docs, items).collect()}
    assert [tuple(m) for m in found[1].matches] == [(20, 15, "q", 0)]
    assert [m.item for m in found[None].matches] == ["r"] and found[4].matches == [] and found[5].n_words == 0


def test_short_benchmark_items_drop_no_documents(spark, docs):
    items = spark.createDataFrame([("q", " ".join(prose(2, 80).split()[20:30])), ("r", "one"), ("s", prose(1, 9))], "item_id string, text string")
    assert {r.doc_id for r in decontaminate.without_benchmark(docs, items).collect()} == {1, 2, 3, 5, 6, None}


def test_each_text_is_scanned_once_per_rule(spark, tmp_path):
    # An invented credential.
    docs = spark.createDataFrame([(1, "password = abcdef123"), (2, "password = abcdef123"), (3, None)], "doc_id bigint, text string")
    for _ in range(2):
        found = {r.doc_id: r.secrets for r in secrets.scan_versions(docs, str(tmp_path / "ledger")).collect()}
        assert [tuple(s) for s in found[1]] == [("assign", 0, 20)] == [tuple(s) for s in found[2]]
        assert found[3] == [] and spark.read.parquet(str(tmp_path / "ledger")).count() == 2


def test_quality_counts(docs):
    found = {r.doc_id: r.quality for r in quality.with_quality(docs).collect()}
    assert (found[1].n_words, found[1].word_chars, found[1].n_repeat_words) == (200, 1200, 0)
    assert found[5].n_words == 0 and not found[5].kept


def test_mix_keeps_every_document(docs):
    found = mixing.mixed_sources(docs).collect()
    assert {r.doc_id for r in found} == {1, 2, 3, 4, 5, 6, None}


def test_personal_data_spans():
    # Invented addresses and numbers.
    text = "é me@mail.example.org 10.0.0.1 999.1.1.1, 4111 1111 1111 1111 x"
    assert [(k, text[a:b]) for k, a, b in personal_data.find_personal(text)] == [("email", "me@mail.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")]


def test_rare_terms_disclose_values_that_occur_once(spark):
    # Invented names and addresses.
    texts = {0: "write to Quillfeather at me@mail.example.org today", 1: "write to Ottermole at all@mail.example.org today", 2: "write to Ottermole today"}
    rows = [(k, texts.get(k, f"write to all {k} of them today")) for k in range(900)] + [(k, texts[1]) for k in range(900, 930)]
    rows += [(k, f"Ottermole {k}") for k in range(930, 960)]
    found = {r.key: r.spans for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [(s.kind, texts[0][s.start : s.end]) for s in found[0]] == [("email", "me@mail.example.org"), ("general", "Quillfeather")]
    assert [s.kind for s in found[1]] == ["email"] and found[2] == [] == found[5]


def test_disclosing_terms_are_hidden_in_the_whole_text(spark):
    # An invented name and address.
    text = "Quillfeather " + "is here and " * 10 + "Quillfeather has me@mail.example.org " + "and is here " * 10 + "quillfeather"
    rows = [(0, text)] + [(k, f"{k} is here and has all") for k in range(1, 900)]
    found = {r.key: r.spans for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [text[s.start : s.end] for s in found[0]] == ["me@mail.example.org", "Quillfeather", "Quillfeather", "quillfeather"]


def test_misspelled_terms_match():
    lexicon = Lexicon({"rascal": 2.0, "oaf": 1.0})
    assert [lexicon.match(w) for w in ("rascal", "rascl", "rasscal", "rxscal", "rxscxl", "oaf", "oa")] == [(2.0, 0), (2.0, 1), (2.0, 1), (2.0, 1), None, (1.0, 0), None]


def test_swapped_letters_are_one_edit():
    lexicon = Lexicon({"rascal": 2.0})
    assert [lexicon.match(w) for w in ("arscal", "racsal", "rasacl", "rascla", "scraal")] == [(2.0, 1)] * 4 + [None]


def test_the_lexicon_holds_every_term_with_evidence(spark):
    terms = ["".join(t) for t in itertools.product("bcdfghjklmn", repeat=3)]
    rows = [(k, " ".join(terms) if k < 5 else "fine words") for k in range(20)] + [(20, f"{terms[0]} fine"), (21, f"{terms[-1]} fine")]
    labels = spark.createDataFrame([(k, int(k < 5)) for k in range(20)], "doc_id bigint, toxic int")
    found = {r.doc_id: r.toxicity for r in toxicity(spark.createDataFrame(rows, "doc_id bigint, text string"), labels).collect()}
    assert found[20] == pytest.approx(found[21]) and found[20] > found[19]


def test_shingles_of_short_texts():
    assert [len(s) for s in near_duplicates.shingle_sets(pa.array(["", None, "a", "a b", "a b a b"]), 2)] == [0, 0, 1, 1, 2]


def test_lexicon_finds_every_term_one_edit_away():
    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        swaps = {a[:k] + a[k + 1] + a[k] + a[k + 2 :] for k in range(len(a) - 1)}
        return 1 if a != b and b in swaps else row[-1]

    pick = random.Random(8)
    words = {"".join(pick.choices("ab", k=pick.randint(1, 9))) for _ in range(400)}
    weights = {w: pick.random() for w in sorted(words)[::9]}
    lexicon = Lexicon(weights)
    for word in words:
        near = [v for t, v in weights.items() if len(t) >= 5 and edits(word, t) == 1]
        assert lexicon.match(word) == ((weights[word], 0) if word in weights else (max(near), 1) if near else None)


def test_many_near_copies_are_grouped_as_by_brute_force(spark):
    pick = random.Random(3)
    base = prose(11, 60).split()
    texts = [" ".join(w if pick.random() > rate else "x" + w for w in base) for rate in (0.02, 0.05, 0.08) for _ in range(70)]
    sets = [{tuple(t.split()[k : k + 2]) for k in range(len(base) - 1)} for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        before = list(least)
        for i, x in enumerate(sets):
            least[i] = min(least[j] for j, y in enumerate(sets) if 100 * len(x & y) >= 80 * len(x | y))
        if least == before:
            break
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.key: r.component_id for r in near_duplicates.near_duplicates(docs, shingle=2).collect()}
    assert len(set(least)) > 5 and [found[k] for k in range(len(texts))] == least


def test_full_sets_follow_likely_pairs_and_not_the_size_of_groups(spark, monkeypatch):
    rows, keep = {}, near_duplicates.written

    def counted(df, name, *args):
        out = keep(df, name, *args)
        rows[name] = out.count()
        return out

    monkeypatch.setattr(near_duplicates, "written", counted)
    pick = random.Random(4)
    base = prose(12, 60).split()
    texts = [" ".join(w if pick.random() > rate else "x" + w for w in base) for rate, n in ((0.01, 300), (0.12, 60)) for _ in range(n)]
    near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), shingle=2)
    assert 0 < rows["open-sets"] < rows["open-buckets"] / 2
